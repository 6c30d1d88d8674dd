"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Boilerplate (menus, notices, footers) repeats across documents.  Documents are
taken in batches, from the largest ids down.  Each batch reduces its lines to
one row per distinct line, leaves out the lines that earlier batches have
already settled, and adds the rest as a run sorted by line hash.  When a level
holds enough runs they are merged into one run of the next level, so a line is
rewritten a logarithmic number of times.  Going down from the largest id, a
line is settled once enough documents have it: its last holder is known and
further sightings change nothing.

Everything is DataFrame work: hashing, anti-joins, aggregation and sorting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.text import WHITE, lower_ascii, staged
from eventlake.sources.storage import read_table

RUN_SCHEMA = "line binary, n_docs bigint, last_doc bigint"


def _key(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE))


def _hash(key: Column) -> Column:
    """128 bits, so that lines of any corpus can be told apart."""
    return F.unhex(F.md5(key.cast("binary")))


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Sorted runs of (line hash, documents, largest document id), by level."""

    def __init__(self, spark: SparkSession, least_docs: int, fanout: int = 3) -> None:
        self.spark, self.least_docs, self.fanout = spark, least_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, rows: DataFrame, level: int) -> None:
        run = staged(self.spark, rows.sortWithinPartitions("line"), f"lines-{level}")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)

    def merged(self) -> DataFrame:
        """All runs as one: a row per line."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return _merge(runs)

    def settled(self) -> DataFrame:
        """Lines that enough documents have."""
        return self.merged().where(F.col("n_docs") >= self.least_docs)

    def add(self, lines: DataFrame) -> None:
        """Add a batch's lines (a row per document and distinct line) that are not settled yet."""
        own = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if any(self.levels):
            own = own.join(self.settled(), "line", "left_anti")
        self._write(own, 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                runs, self.levels[level] = self.levels[level], []
                self._write(_merge(runs), level + 1)


def _merge(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy("line").agg(
        F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")
    )


def drop_shared_lines(
    spark: SparkSession, docs: DataFrame, least_docs: int = 3, least_chars: int = 20, batches: int = 4
) -> DataFrame:
    """Drop shared lines from every text, keeping each in the document with the largest id.

    Lines are compared without white space at their ends and without regard
    to the case of A-Z.  A line of at least least_chars characters found in at
    least least_docs documents stays only in the last of them, wherever it
    stands there; all other lines stay, in order.

    Returns the columns of docs with the new text, plus n_lines (before
    dropping) and n_dropped, which replace columns of the same names.  A null
    or empty text is one empty line and stays as it is.  Repeated rows count
    as documents of their own and are cleaned alike; a document without an id
    counts towards its lines but keeps them all.
    """
    shared = F.transform(F.array_distinct(F.transform(_split(lower_ascii(F.col("text"))), _key)), lambda key: F.when(
        F.char_length(key) >= least_chars, _hash(key)))
    lines = docs.select("doc_id", F.explode(F.array_compact(shared)).alias("line"))
    lines = staged(spark, lines, "document-lines")

    runs = LineRuns(spark, least_docs)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    above = None
    for cut in [*sorted(set(cuts), reverse=True), None]:
        part = F.lit(True) if cut is None else F.col("doc_id") > cut
        if above is not None:
            part = part & (F.col("doc_id") <= above)
        if cut is None:
            part = part | F.col("doc_id").isNull()
        runs.add(lines.where(part))
        above = cut

    # Stored, so that the documents of a very common line can be split over tasks.
    settled = staged(spark, runs.settled(), "settled-lines")
    gone = (
        lines.join(settled, "line").where(F.col("doc_id") < F.col("last_doc"))
        .groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    )
    all_lines = _split(F.col("text"))
    kept = F.filter(all_lines, lambda line: ~F.array_contains("_gone", _hash(_key(lower_ascii(line)))))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    cleaned = docs.join(gone, "doc_id", "left").withColumn("_kept", F.when(F.col("_gone").isNotNull(), kept))
    n_lines = F.size(all_lines).cast("long")
    return cleaned.select(
        *others,
        F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias("text"),
        n_lines.alias("n_lines"),
        F.coalesce(n_lines - F.size("_kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of the remaining text of every document of a table folder."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(spark, docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


SHARED_LINES_SQL = r"""
WITH rows AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS pos FROM rows
), keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), shared AS (
    SELECT key, max(doc_id) AS last_doc FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT keyed.*, shared.key IS NULL OR doc_id = last_doc AS stays FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
