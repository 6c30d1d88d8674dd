"""Sinks: plain Parquet overwrite, JSON Lines event logs and range scans of slices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.storage import NO_MARKERS


def write_parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace a directory's contents with ``df`` as Parquet, without success markers."""
    df.write.mode("overwrite").options(**NO_MARKERS).parquet(path)


def utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss`` UTC wall-clock text, whatever the session zone."""
    seconds = F.unix_seconds(ts)
    days = F.floor(seconds / F.lit(86400))
    in_day = seconds - days * F.lit(86400)
    clock = F.format_string(
        "%02d:%02d:%02d",
        (in_day / 3600).cast("int"),
        ((in_day % 3600) / 60).cast("int"),
        (in_day % 60).cast("int"),
    )
    day = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    return F.when(ts.isNotNull(), F.concat(day, F.lit("T"), clock))


def event_line(df: DataFrame, payload: list[str], number_fields: tuple[str, ...] = ("id",)) -> Column:
    """One compact JSON line per row: envelope keys, then ``data`` with the payload fields.

    Null values are written as ``null`` and keep their key; the timestamp is
    UTC text without a zone; fields in ``number_fields`` are JSON numbers.
    """
    data = F.struct(*[F.col(f"data_{f}").alias(f) for f in payload])
    row = F.struct(
        F.col("event_id").alias("event_id"),
        utc_text(F.col("timestamp")).alias("timestamp"),
        F.col("domain").alias("domain"),
        F.col("event_type").alias("event_type"),
        data.alias("data"),
    )
    return F.to_json(row, {"ignoreNullFields": "false"})


def write_event_log(df: DataFrame, path: str, payload: list[str]) -> None:
    """Write typed rows back out as a raw JSON Lines log, replacing the folder."""
    df.select(event_line(df, payload).alias("value")).write.mode("overwrite").options(**NO_MARKERS).text(path)


def read_event_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a JSON Lines folder with the event_id each carries."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.event_id").alias("event_id"), F.col("value").alias("line"))


def scan_range(table: DataFrame, event_type: str, start: date, end: date) -> DataFrame:
    """Rows of one event type whose slice date lies in [start, end].

    The predicate references only partition columns, so Spark evaluates it
    against directory names and lists only the matching slices.
    """
    day = F.make_date("year", "month", "day")
    return table.where(
        (F.col("event_type") == F.lit(event_type)) & (day >= F.lit(start)) & (day <= F.lit(end))
    )
