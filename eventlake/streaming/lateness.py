"""Lateness against the stream's high mark, as a watermark sees it.

Rows are taken in arrival (``received_at``) order.  A row's high mark is the
greatest event time among rows that arrived strictly earlier; the row is
late when its event time lies more than ``delay`` before that mark.

The high mark is a running maximum over the whole arrival order.  It is
computed in two levels so that no task orders more than one block of
arrivals: the arrival order is cut into blocks of about as many rows each
(so a burst of arrivals is split over several blocks), each
row takes the running maximum of the earlier rows of its block, and each
block takes the maximum of all earlier blocks from a small table with one
row per block.  Only rows that arrived at the very same instant always share
a block, and they do not count towards each other's mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.parsing import instant
from eventlake.operators.blocks import with_blocks


def high_marks(rows: DataFrame, event_time: str = "event_time", start_mark: Column | None = None) -> DataFrame:
    """Adds ``high_mark``: the greatest event time among rows received strictly earlier.

    ``start_mark`` carries a mark from rows seen before ``rows`` (a previous
    micro-batch); it counts as earlier than every row here.
    """
    blocked = with_blocks(rows.withColumn("_arrival", F.unix_micros("received_at")), "_arrival")
    earlier_in_block = Window.partitionBy("_block").orderBy("_arrival").rangeBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_in_block", F.max(event_time).over(earlier_in_block))
    block_max = blocked.groupBy("_block").agg(F.max(event_time).alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block, so a millionth of the input.
    prior = block_max.select("_block", F.max("_block_max").over(before).alias("_prior"))
    marks = within.join(F.broadcast(prior), "_block", "left")
    parts = [F.col("_prior"), F.col("_in_block")] + ([start_mark] if start_mark is not None else [])
    return marks.withColumn("high_mark", F.greatest(*parts)).drop("_arrival", "_block", "_in_block", "_prior")


def flag_late(rows: DataFrame, delay_hours: int = 24, start_mark: Column | None = None) -> DataFrame:
    """Adds event_time, high_mark, late and lateness_seconds to raw rows with a readable time."""
    timed = rows.withColumn("event_time", instant("timestamp")).where(F.col("event_time").isNotNull())
    marked = high_marks(timed, "event_time", start_mark)
    behind = F.unix_micros("high_mark") - F.unix_micros("event_time")
    late = F.coalesce(behind > F.lit(delay_hours * 3600 * 1_000_000), F.lit(False))
    return marked.withColumn("late", late).withColumn(
        "lateness_seconds", F.when(late, F.floor(behind / F.lit(1_000_000))).cast("bigint")
    )


def late_rows(events: DataFrame, delay_hours: int = 24) -> DataFrame:
    """Rows arriving more than ``delay_hours`` behind the high mark, with how far behind."""
    flagged = flag_late(events, delay_hours)
    return flagged.where("late").select("event_id", "timestamp", "received_at", "lateness_seconds")


def hour_start(ts: Column) -> Column:
    """The UTC hour an instant falls in, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
