"""Structured Streaming jobs over an event log delivered as files.

The source is a folder that receives Parquet (or JSON Lines) files of raw
events in arrival order.  Each job keeps its progress in a checkpoint folder,
so a restarted query neither loses nor repeats a batch: Spark records which
files each batch read, and every write a batch makes is idempotent (a merge
into slices, or an overwrite of a folder named by the batch id), so a batch
replayed after a crash leaves the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlake.functions.parsing import amount_of
from eventlake.operators.dedupe import latest_version
from eventlake.operators.typed import EVENT_DATE, domain_rows
from eventlake.plans.audits import loadable, quarantine_invalid_events
from eventlake.plans.incremental import merge_into_slices, slice_form
from eventlake.registry import Registry
from eventlake.sources.json_lines import corrupt_lines, file_lines, scan_lines
from eventlake.sources.storage import NO_MARKERS
from eventlake.streaming.lateness import flag_late, hour_start


def file_stream(spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files of raw events as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def run_load_stream(
    stream: DataFrame,
    registry: Registry,
    roots: dict[str, str],
    work: str,
    checkpoint: str,
) -> StreamingQuery:
    """Keep the domain tables current as the log streams in; process what has arrived, then stop.

    Each batch's loadable rows are merged into the slices they touch (see
    :func:`eventlake.plans.incremental.merge_into_slices`), so late rows
    rewrite their old slice; rows no loader can place go to a quarantine
    folder named by the batch.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        quarantine_invalid_events(batch, registry).write.mode("overwrite").options(**NO_MARKERS).parquet(
            f"{work}/quarantine/batch={batch_id}"
        )
        for domain in registry.domains:
            merge_into_slices(spark, registry, domain, roots[domain], slice_form(domain_rows(batch, registry, domain)))
        batch.unpersist()

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return _run(query)


def run_slice_counts_stream(stream: DataFrame, registry: Registry, output: str, checkpoint: str) -> StreamingQuery:
    """Running count of distinct event ids per slice, kept in the stream's state.

    Ids are de-duplicated per slice in the state store (null ids count as one
    id), and the counts table is replaced after every batch; a restart resumes
    from the checkpointed state, so nothing is counted twice.
    """
    rows = loadable(stream, registry).select("domain", "event_type", EVENT_DATE, "event_id")
    counts = (
        rows.dropDuplicates(["domain", "event_type", EVENT_DATE, "event_id"])
        .groupBy("domain", "event_type", EVENT_DATE)
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").options(**NO_MARKERS).parquet(output)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


ACCEPTED = (
    "event_id string, event_type string, event_time timestamp, window_start timestamp, data_id string, "
    "data_to string, data_from string, data_amount decimal(10,2), received_at timestamp, day date"
)


@dataclass
class HourlyTotalsPaths:
    accepted: str
    late: str
    marks: str
    totals: str


def payment_window_rows(rows: DataFrame, registry: Registry) -> DataFrame:
    """Payment rows with event time, UTC hour window and typed amount."""
    pairs = F.lit(False)
    for d, t in registry.pairs():
        if d == "transaction":
            pairs = pairs | ((F.col("domain") == d) & (F.col("event_type") == t))
    return rows.where(pairs & F.col("event_id").isNotNull()).select(
        "event_id",
        "event_type",
        "event_time",
        hour_start(F.col("event_time")).alias("window_start"),
        F.col("data.id").alias("data_id"),
        F.col("data.to").alias("data_to"),
        F.col("data.from").alias("data_from"),
        amount_of(F.col("data.amount")).alias("data_amount"),
        "received_at",
    )


def hourly_totals(accepted: DataFrame) -> DataFrame:
    """Per payment type and hour: payments (latest version per event_id) and their amount."""
    current = latest_version(
        accepted,
        keys=["event_type", "window_start", "event_id"],
        order_by="event_time",
        tiebreak=["data_id", "data_to", "data_from", "data_amount"],
    )
    return current.groupBy("event_type", "window_start").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("data_amount").alias("amount")
    )


def run_hourly_totals_stream(
    stream: DataFrame,
    registry: Registry,
    paths: HourlyTotalsPaths,
    checkpoint: str,
    delay_hours: int = 24,
) -> StreamingQuery:
    """Hourly payment totals with late rows set aside, as a watermark would.

    Each batch's rows are marked against the high mark: the greatest event
    time of all rows that arrived strictly earlier, carried between batches
    in a small table of one mark per batch.  Rows more than ``delay_hours``
    behind go to the late table and the rest are kept.  A window is emitted
    once the high mark passes its end plus the delay; any row for it arriving
    after that is late, so an emitted window never changes.  Windows still
    open when the input ends are emitted by :func:`flush_hourly_totals`.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _high_mark(spark, paths, batch_id)
        flagged = flag_late(batch, delay_hours, F.lit(before) if before is not None else None).persist()
        flagged.where("late").select("event_id", "timestamp", "received_at", "lateness_seconds").write.mode(
            "overwrite"
        ).options(**NO_MARKERS).parquet(f"{paths.late}/batch_id={batch_id}")
        accepted = payment_window_rows(flagged.where(~F.col("late")), registry).withColumn("day", F.to_date("window_start"))
        # Rebalanced by day, so that a batch adds few files to each day, however many tasks flagged its rows.
        accepted.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").options(**NO_MARKERS).parquet(
            f"{paths.accepted}/batch_id={batch_id}"
        )
        seen = flagged.agg(F.max("event_time")).collect()[0][0]
        flagged.unpersist()
        after = max([m for m in (before, seen) if m is not None], default=None)
        spark.createDataFrame([(batch_id, after)], "batch_id long, high_mark timestamp").write.mode(
            "overwrite"
        ).options(**NO_MARKERS).parquet(f"{paths.marks}/batch={batch_id}")
        if after is not None:
            _emit(spark, paths, delay_hours, before, after, f"batch-{batch_id:09d}")

    query = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return _run(query)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _high_mark(spark: SparkSession, paths: HourlyTotalsPaths, batch_id: int | None = None) -> datetime | None:
    """The high mark after all batches before ``batch_id`` (all batches when None)."""
    if not _exists(spark, paths.marks):
        return None
    marks = spark.read.schema("batch_id long, high_mark timestamp").parquet(paths.marks)
    if batch_id is not None:
        marks = marks.where(F.col("batch_id") < batch_id)
    return marks.agg(F.max("high_mark")).collect()[0][0]


def _emit(
    spark: SparkSession,
    paths: HourlyTotalsPaths,
    delay_hours: int,
    after: datetime | None,
    upto: datetime | None,
    tag: str,
) -> None:
    """Write the totals of windows closing in (after, upto]; unbounded ends when None.

    Accepted rows are stored by the day of their window, and only days near
    the closing windows are read, however long the stream has run.
    """
    if not _exists(spark, paths.accepted):
        return
    closes = F.col("window_start") + F.expr(f"INTERVAL {delay_hours + 1} HOURS")
    accepted = spark.read.schema(ACCEPTED).parquet(paths.accepted)
    wait = timedelta(hours=delay_hours + 1)
    if after is not None:
        accepted = accepted.where((closes > F.lit(after)) & (F.col("day") >= F.lit((after - wait).date() - timedelta(days=1))))
    if upto is not None:
        accepted = accepted.where((closes <= F.lit(upto)) & (F.col("day") <= F.lit((upto - wait).date() + timedelta(days=1))))
    # Each emission has its own folder, so replaying a batch replaces what it emitted.
    hourly_totals(accepted).write.mode("overwrite").options(**NO_MARKERS).parquet(f"{paths.totals}/emitted={tag}")


def flush_hourly_totals(spark: SparkSession, paths: HourlyTotalsPaths, delay_hours: int = 24) -> None:
    """Emit every window still open once the input has ended."""
    _emit(spark, paths, delay_hours, _high_mark(spark, paths), None, "final")


def read_hourly_totals(spark: SparkSession, paths: HourlyTotalsPaths) -> DataFrame:
    """Every emitted window's totals."""
    return spark.read.parquet(paths.totals).select("event_type", "window_start", "payments", "amount")


def text_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of delivered text files as a stream, oldest file first: source_file and line."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    return file_lines(lines)


def run_json_ingest_stream(
    lines: DataFrame,
    registry: Registry,
    raw_table: str,
    quarantine: str,
    checkpoint: str,
) -> StreamingQuery:
    """Parse delivered JSON Lines as they arrive and append events to a raw table.

    ``lines`` is a stream with the text in ``line`` and any columns that say
    where it came from, as :func:`text_line_stream` gives it.  Each batch appends
    its parsed events under a folder named by the batch id (replaced, not
    added to, if the batch is replayed) and writes its bad lines to the
    quarantine folder the same way.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = events_from_lines_keyed(batch, registry)
        parsed.write.mode("overwrite").options(**NO_MARKERS).parquet(f"{raw_table}/batch_id={batch_id}")
        corrupt_lines(batch).write.mode("overwrite").options(**NO_MARKERS).parquet(f"{quarantine}/batch_id={batch_id}")

    query = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return _run(query)


def events_from_lines_keyed(lines: DataFrame, registry: Registry) -> DataFrame:
    """Parsed events of JSON-object lines, flat, with the columns that identify a line."""
    flat = scan_lines(lines, registry)
    return flat.where(F.col("corrupt_record").isNull()).drop("corrupt_record", "file_name", "line_no")


__all__ = [
    "HourlyTotalsPaths",
    "read_hourly_totals",
    "events_from_lines_keyed",
    "file_stream",
    "flush_hourly_totals",
    "hourly_totals",
    "payment_window_rows",
    "run_hourly_totals_stream",
    "run_json_ingest_stream",
    "run_load_stream",
    "run_slice_counts_stream",
    "text_line_stream",
]
