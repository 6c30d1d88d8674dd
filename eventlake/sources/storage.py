"""Reading and writing the partitioned domain tables.

Each domain has its own table root, laid out as
``<root>/year=<y>/month=<m>/day=<d>/event_type=<t>/part-*.parquet`` with
unpadded integers.  Spark discovers these ``key=value`` directories as
partition columns, so a filter on date or type prunes whole directories.

Writers replace slices and leave every other slice alone.  There are two ways:

* :func:`write_slices` overwrites the slices present in the written rows.  It
  is for slices rebuilt from the event log.  Spark removes an old slice just
  before it moves the new one in, so after a crash at that point the slice is
  missing until the load is run again.
* :func:`replace_slices` is for contents that the table alone holds, as in
  merges.  It writes them in full to a ``_swap-<id>`` folder under the root
  before it touches a slice.  From then on :func:`read_slices` gives the new
  contents, and the next writer completes a replacement that was cut short.

A table has one writing job at a time.  Slices hold no success marker files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

SLICE_COLUMNS = ("year", "month", "day", "event_type")
HOURLY_SLICE_COLUMNS = ("year", "month", "day", "hour", "event_type")
SWAP_PREFIX = "_swap-"  # Spark's readers pass over folders that begin with an underscore
FILE_NUMBER = "_file"  # in staged rows: the new data file that a row goes to
NO_MARKERS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Characters Spark escapes as %XX in partition directory names.
_PATH_ESCAPES = set('"#%\'*/:=?\\\x7f{[]^')


def escape_partition_value(value: str) -> str:
    """Escape a partition value the way Spark names partition directories."""
    out = []
    for ch in value:
        if ch in _PATH_ESCAPES or ord(ch) < 0x20:
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return "".join(out)


def slice_path(root: str, event_type: str, day: date, hour: int | None = None) -> str:
    """Directory of one slice under a table root."""
    parts = [f"year={day.year}", f"month={day.month}", f"day={day.day}"]
    if hour is not None:
        parts.append(f"hour={hour}")
    parts.append(f"event_type={escape_partition_value(event_type)}")
    return "/".join([root.rstrip("/")] + parts)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    The folder named by ``spark.checkpoint.dir`` is shared by every executor,
    so checkpoints and tables written there survive the loss of any one
    machine.  Only a single-machine session without the setting gets a
    temporary folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="eventlake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run, under the shared checkpoint folder."""
    return f"{checkpoint_base(spark).rstrip('/')}/eventlake/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Written once to the shared scratch folder and read back, for inputs that several steps use."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_schema(flat: StructType, slice_columns: Sequence[str] = SLICE_COLUMNS) -> StructType:
    """Schema of a domain table read back: flat columns then the date parts."""
    extra = [StructField(c, IntegerType()) for c in slice_columns if c != "event_type"]
    return StructType(list(flat.fields) + extra)


def _read_schema(flat: StructType, slice_columns: Sequence[str]) -> StructType:
    data = [f for f in flat.fields if f.name not in slice_columns]
    parts = [StructField(c, StringType() if c == "event_type" else IntegerType()) for c in slice_columns]
    return StructType(data + parts)


def located(spark: SparkSession, path: str) -> tuple:
    """The file system that holds a path, and the path as that file system takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the cluster's file system."""
    files, p = located(spark, path)
    return files.exists(p)


def pending_swaps(spark: SparkSession, root: str) -> list[str]:
    """Replacements under a table root that are staged in full but not carried out."""
    files, p = located(spark, root)
    if not files.exists(p):
        return []
    names = [status.getPath().getName() for status in files.listStatus(p)]
    swaps = [f"{root.rstrip('/')}/{name}" for name in sorted(names) if name.startswith(SWAP_PREFIX)]
    return [s for s in swaps if path_exists(spark, f"{s}/slices/_SUCCESS") and not path_exists(spark, f"{s}/done")]


def read_slices(
    spark: SparkSession,
    root: str,
    flat: StructType,
    slice_columns: Sequence[str] = SLICE_COLUMNS,
) -> DataFrame:
    """Read a domain table back with its flat columns in order, then the date parts.

    The schema is declared, so partition values come back as int and string
    without an inference pass.  A root that does not exist yet reads as empty.
    Slices whose replacement was cut short are read from its staged contents.
    """
    schema = _read_schema(flat, slice_columns)
    order = [f.name for f in table_schema(flat, slice_columns).fields]
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema).select(*order)
    table = spark.read.schema(schema).option("basePath", root).parquet(root).select(*order)
    for swap in pending_swaps(spark, root):
        kept = table.join(spark.read.parquet(f"{swap}/slices"), list(SLICE_COLUMNS), "left_anti").select(*order)
        table = kept.unionByName(spark.read.parquet(f"{swap}/rows").select(*order))
    return table


def write_slices(df: DataFrame, root: str, slice_columns: Sequence[str] = SLICE_COLUMNS) -> None:
    """Replace exactly the slices present in ``df`` under ``root``, once earlier replacements are complete."""
    finish_swaps(df.sparkSession, root)
    _overwrite_slices(df, root, slice_columns)


def _overwrite_slices(df: DataFrame, root: str, slice_columns: Sequence[str]) -> None:
    """Write ``df`` over the slices it holds.

    Rows are first rebalanced by slice, so a slice is written by few tasks
    and lands in few files; adaptive execution splits a slice that holds a
    large share of all rows (a busy day) across several tasks instead of one.
    Rows that say which file they go to are written one task to a file.
    """
    if FILE_NUMBER in df.columns:
        files = df.agg(F.max(FILE_NUMBER)).first()[0]
        dealt = df.repartitionById((files or 0) + 1, F.col(FILE_NUMBER)).drop(FILE_NUMBER)
    else:
        dealt = df.hint("rebalance", *slice_columns)
    (
        dealt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**NO_MARKERS)
        .partitionBy(*slice_columns)
        .parquet(root)
    )


def overwrite_slice(
    df: DataFrame,
    root: str,
    event_type: str,
    day: date,
    slice_columns: Sequence[str] = SLICE_COLUMNS,
    hour: int | None = None,
) -> None:
    """Replace one slice with the rows of ``df``; no rows leaves the slice empty."""
    data = df.drop(*[c for c in slice_columns if c in df.columns])
    data.write.mode("overwrite").options(**NO_MARKERS).parquet(slice_path(root, event_type, day, hour))


def replace_slices(content: DataFrame, root: str, slices: DataFrame) -> None:
    """Make ``content`` the rows of the given slices; a slice it has no rows for is removed.

    ``content`` may number the data files of the new slices, from 0 over all of
    them, in the column ``FILE_NUMBER``; otherwise their size is left to Spark.
    A failure before everything is staged leaves the table as it was.  After
    that the replacement holds, whether this call or a later writer completes it.
    """
    spark = content.sparkSession
    swap = f"{root.rstrip('/')}/{SWAP_PREFIX}{uuid.uuid4().hex}"
    content.write.options(**NO_MARKERS).parquet(f"{swap}/rows")
    # The marker of this second write says that the replacement is staged in full.
    marked = dict.fromkeys(NO_MARKERS, "true")
    slices.select(*SLICE_COLUMNS).distinct().write.options(**marked).parquet(f"{swap}/slices")
    _carry_out(spark, swap, root)
    for path in (f"{swap}/slices/_SUCCESS", swap):  # without its marker, a half-removed folder is not pending
        files, p = located(spark, path)
        files.delete(p, True)


def _carry_out(spark: SparkSession, swap: str, root: str) -> None:
    """Put staged contents in place; doing so again gives the same slices."""
    rows, slices = spark.read.parquet(f"{swap}/rows"), spark.read.parquet(f"{swap}/slices")
    _overwrite_slices(rows, root, SLICE_COLUMNS)
    for key in slices.join(rows, list(SLICE_COLUMNS), "left_anti").toLocalIterator():
        empty_slice(spark, rows, root, key.event_type, date(key.year, key.month, key.day))


def finish_swaps(spark: SparkSession, root: str) -> None:
    """Complete replacements that an earlier job staged but did not carry out to the end."""
    for swap in pending_swaps(spark, root):
        _carry_out(spark, swap, root)
        files, p = located(spark, f"{swap}/done")
        files.create(p).close()


def empty_slice(spark: SparkSession, df: DataFrame, root: str, event_type: str, day: date) -> None:
    """Remove one slice and its folder; a slice with no folder is already empty."""
    path = slice_path(root, event_type, day)
    if path_exists(spark, path):
        # Written as a partitioned table, no rows make no file: the old files go and a new, empty folder stays.
        nothing = df.limit(0).withColumn("_none", F.lit(0))
        nothing.write.mode("overwrite").options(**NO_MARKERS).partitionBy("_none").parquet(path)
        files, p = located(spark, path)
        if files.exists(p) and not files.listStatus(p):
            files.delete(p, False)


def data_files(spark: SparkSession, root: str, slice_columns: Sequence[str] = SLICE_COLUMNS) -> DataFrame:
    """The Parquet files of a table by slice: the slice columns, path and length in bytes.

    Only the files' names and sizes are read.
    """
    found = (
        spark.read.format("binaryFile").option("basePath", root).option("pathGlobFilter", "*.parquet").load(root)
        if path_exists(spark, root) else None
    )
    if found is None or not set(slice_columns) <= set(found.columns):
        return spark.createDataFrame([], ", ".join([*(f"{c} {_slice_type(c)}" for c in slice_columns), "path string", "length long"]))
    return found.select(*[F.col(c).cast(_slice_type(c)).alias(c) for c in slice_columns], "path", "length")


def _slice_type(column: str) -> str:
    return "string" if column == "event_type" else "int"
