"""Exact order statistics of groups of any size.

Spark's exact percentile gathers all distinct values of a group in one task.
Here a group is only ever counted: its values are counted in equal ranges, the
range that holds the wanted rank is cut into ranges again, and so on until it
holds one value.  Four thousand ranges a step settle any 64-bit value in six
steps, and each step returns one row per wanted rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096


def values_at_ranks(rows: DataFrame, groups: Sequence[str], value: str, ranks: DataFrame) -> DataFrame:
    """The value at each wanted rank: ``groups``, rank and ``value``.

    ``rows`` has the group columns and a bigint value, neither null, and is read
    once per step; a group's values span less than 2^63.  ``ranks`` has the group columns and rank (bigint, from 0 in
    ascending order of value) and stays small: a few ranks for a bounded number
    of groups.  A rank that its group doesn't reach gives no row.
    """
    spark = rows.sparkSession
    groups = list(groups)
    span = rows.groupBy(*groups).agg(F.min(value).alias("low"), F.max(value).alias("high"), F.count(F.lit(1)).alias("n"))
    wanted = ranks.distinct().join(span, groups).where(F.col("rank") < F.col("n")).drop("n").withColumn("left", F.col("rank"))
    schema = wanted.schema
    found, open_ = [], wanted.collect()
    while open_:
        found += [r for r in open_ if r.low == r.high]
        open_ = [r for r in open_ if r.low < r.high]
        if not open_:
            break
        sought = F.broadcast(spark.createDataFrame(open_, schema))
        inside = rows.join(sought, groups).where(F.col(value).between(F.col("low"), F.col("high")))
        part = F.expr(f"(`{value}` - low) div ((high - low) div {RANGES} + 1)")
        counts = inside.groupBy(*groups, "rank", "left", part.alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        )
        upto = F.sum("n").over(Window.partitionBy(*groups, "rank").orderBy("part"))
        holding = counts.withColumn("upto", upto).where((F.col("upto") > F.col("left")) & (F.col("upto") - F.col("n") <= F.col("left")))
        open_ = holding.withColumn("left", F.col("left") - F.col("upto") + F.col("n")).select(*schema.names).collect()
    return spark.createDataFrame(found, schema).select(*groups, "rank", F.col("low").alias(value))
