"""As-of join: for each row, the value that was valid for its key at its time.

A range join would compare every row with every value of its key.  Here both
sides are dealt by key and stretch of time (an hour, unless told otherwise)
and one ordered pass over each stretch hands the last value on to the rows
after it.  What is valid when a stretch begins comes from a table with one row
per key and stretch, so a busy key is spread over as many tasks as its rows
span hours, and no task orders more than the calendar's hours of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_SECONDS = 3600
SPREAD = 4096


def stretch_of(at: Column, seconds: int = STRETCH_SECONDS) -> Column:
    """Number of the stretch of time that an instant falls in."""
    return F.floor(F.unix_micros(at) / F.lit(seconds * 1_000_000))


def asof_join(
    rows: DataFrame,
    values: DataFrame,
    key: Column,
    at: Column,
    name: str,
    stretch_seconds: int = STRETCH_SECONDS,
) -> DataFrame:
    """rows with one more column, ``name``: the latest value of the row's key set at or before its time.

    ``values`` has key, since (timestamp) and value; two values of a key never
    begin at the same instant.  ``key`` and ``at`` are expressions over rows.
    Rows keep their columns and their number.  A row without a key or a time,
    or before its key's first value, gets null.  Both inputs are read more
    than once, so store them first if they are costly to work out.
    """
    if name in rows.columns:
        raise ValueError(f"the rows already have a column named {name!r}")
    columns = [f"`{c}`" for c in rows.columns]
    keyed = rows.select(F.struct(*columns).alias("row"), key.alias("key"), at.alias("at"))
    set_values = values.select("key", F.col("since").alias("at"), "value").where(
        F.col("key").isNotNull() & F.col("at").isNotNull() & F.col("value").isNotNull()
    )
    # Rows that can match nothing are dealt by their contents, lest they meet in one task.
    placed = F.col("key").isNotNull() & F.col("at").isNotNull()
    stretch = F.when(placed, stretch_of(F.col("at"), stretch_seconds))
    left = keyed.withColumn("stretch", F.coalesce(stretch, F.pmod(F.xxhash64("row"), F.lit(SPREAD))))
    right = set_values.withColumn("stretch", stretch)

    # What each key holds when one of its stretches begins.
    last = right.groupBy("key", "stretch").agg(F.max_by("value", "at").alias("value"))
    wanted = left.where(placed).select("key", "stretch").distinct().withColumn("value", F.lit(None).cast(last.schema["value"].dataType))
    marks = last.unionByName(wanted).groupBy("key", "stretch").agg(F.max("value").alias("value"))
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    opening = marks.select("key", "stretch", F.last("value", ignorenulls=True).over(earlier).alias("opening"))

    # Values come before rows of the same instant.
    both = left.withColumn("value", F.lit(None).cast(last.schema["value"].dataType)).withColumn("is_row", F.lit(1)).unionByName(
        right.withColumn("is_row", F.lit(0)), allowMissingColumns=True
    )
    so_far = Window.partitionBy("key", "stretch").orderBy("at", "is_row").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("value", F.last("value", ignorenulls=True).over(so_far)).where(F.col("is_row") == 1)
    out = found.join(opening.where(F.col("opening").isNotNull()), ["key", "stretch"], "left")
    value = F.when(placed, F.coalesce("value", "opening"))
    return out.select(*[F.col("row").getField(c).alias(c) for c in rows.columns], value.alias(name))
