"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.text import staged


def _hook(links: DataFrame, downwards: bool) -> DataFrame:
    """Link neighbours of every node to the least of them.

    Downwards, a node hands over its smaller neighbours and itself; otherwise
    its larger neighbours.  Minima are taken before rows meet, so a node with
    very many neighbours is one row per task in the aggregation.
    """
    if downwards:
        least = links.groupBy("b").agg(F.min("a").alias("low"))
        moved = links.join(least, "b").select(F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    else:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        moved = both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b")
    return moved.where("a < b").distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and component (the least node it is linked with, directly or not) of every linked node.

    links has two columns of node ids.  Rounds go on until every node is linked
    to the least one of its component only; self-links and nulls are ignored.
    """
    a, b = links.columns
    links = staged(spark, links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        links = staged(spark, _hook(_hook(links, downwards=False), downwards=True), "links")
    nodes = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.union(links.select("a", "a").distinct())
