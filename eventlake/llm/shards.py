"""Sharding by a k-d tree over document metadata.

Training shards should be of equal size and each hold documents that are alike,
so that one can weight or skip them.  Starting from all documents, every node is
cut at the weighted median of its widest dimension, until the leaves reach the
target size.  A weight is a document's size in bytes; a median is found by
summing weights in a few thousand ranges of the cluster's rows and looking again
inside the range that holds it, so only those sums reach the driver.  Documents
with the same value are ordered by their text's checksum and then by id: copies
stay together except where a cut has to go through them.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.llm.text import staged
from eventlake.sources.storage import read_table

RANGES = 4096
SLOT_ROWS = 50_000


def metadata(docs: DataFrame) -> dict[str, Column]:
    """Dimensions of the tree, as numbers below 2^32: length, language, and bytes per thousand characters.

    All of them follow from the text and its language, so copies have the same place.
    """
    body = F.coalesce("text", F.lit(""))
    return {
        "_length": F.char_length(body).cast("long"),
        "_lang": F.crc32(F.coalesce("lang", F.lit("")).cast("binary")),
        "_width": F.floor(1000 * F.octet_length(body) / F.greatest(F.char_length(body), F.lit(1))),
    }


def _by_node(nodes: dict[int, object]) -> Column:
    """A value for each node, looked up by the column node."""
    return F.element_at(F.create_map(*(F.lit(x) for pair in nodes.items() for x in pair)), F.col("node"))


def weighted_cuts(rows: DataFrame, wanted: dict[int, int]) -> dict[int, tuple[int, int, int]]:
    """Per node, the least at whose rows up to it weigh at least wanted, the weight below it and its own.

    rows has node, at (bigint) and size.
    """
    first = rows.groupBy("node").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.sum("size").alias("size")).collect()
    span = {r["node"]: (r["low"], r["high"]) for r in first}
    below = dict.fromkeys(span, 0)
    own = {r["node"]: r["size"] for r in first}
    while open_nodes := [n for n, (low, high) in span.items() if low < high]:
        low = _by_node({n: span[n][0] for n in open_nodes})
        step = _by_node({n: (span[n][1] - span[n][0]) // RANGES + 1 for n in open_nodes})
        inside = rows.where(F.col("node").isin(open_nodes)).where(
            F.col("at").between(low, _by_node({n: span[n][1] for n in open_nodes})))
        sums = inside.groupBy("node", F.floor((F.col("at") - low) / step).alias("range")).agg(
            F.sum("size").alias("size"), F.min("at").alias("low"), F.max("at").alias("high")
        ).orderBy("node", "low").collect()
        done = set()
        for r in sums:
            n = r["node"]
            if n in done:
                continue
            if below[n] + r["size"] >= wanted[n]:
                span[n], own[n] = (r["low"], r["high"]), r["size"]
                done.add(n)
            else:
                below[n] += r["size"]
    return {n: (low, below[n], own[n]) for n, (low, _) in span.items()}


def _split(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Cut every node in two of nearly equal weight; node becomes 2 * node or 2 * node + 1."""
    stats = rows.groupBy("node").agg(F.sum("size").alias("size"), *(F.min(d).alias(f"{d}0") for d in dimensions),
                                     *(F.max(d).alias(f"{d}1") for d in dimensions)).collect()
    whole = {d: max(1, max(r[f"{d}1"] for r in stats) - min(r[f"{d}0"] for r in stats)) for d in dimensions}
    widest = {r["node"]: max(dimensions, key=lambda d: (r[f"{d}1"] - r[f"{d}0"]) / whole[d]) for r in stats}
    half = {r["node"]: (r["size"] + 1) // 2 for r in stats}
    value = F.coalesce(*(F.when(_by_node(widest) == d, F.col(d)) for d in dimensions))
    placed = rows.withColumn("at", F.shiftleft(value, 31) + F.shiftright("text_crc32", 1))
    found = weighted_cuts(placed, half)
    cut = _by_node({n: at for n, (at, _, _) in found.items()})
    # Rows with the same value at the cut are told apart by a hash of their id; the last goes to the nearer side.
    left = {n: half[n] - below for n, (_, below, _) in found.items()}
    ties = weighted_cuts(placed.where(F.col("at") == cut).withColumn("at", F.col("tie")), left)
    tie = _by_node({n: at if below + own - left[n] <= left[n] - below else at - 1 for n, (at, below, own) in ties.items()})
    right = (F.col("at") > cut) | ((F.col("at") == cut) & (F.col("tie") > tie))
    return placed.withColumn("node", 2 * F.col("node") + right.cast("int")).drop("at")


def shard(spark: SparkSession, docs: DataFrame, target_bytes: int | None = None, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of docs.

    docs has doc_id, text and lang.  A row's size is its text's UTF-8
    bytes plus one (null text: one byte).  The tree has as many levels as it
    takes for equal leaves to reach target_bytes; without a target there are
    shards leaves (a power of two).  slot numbers the rows of a shard from 0
    without gaps.  Null metadata counts as an empty value, repeated rows are
    placed one by one, and an empty table gives an empty result.
    """
    body = F.coalesce("text", F.lit(""))
    rows = staged(spark, docs.select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        *(c.alias(n) for n, c in metadata(docs).items()),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 2).alias("tie"), F.lit(0).alias("node"),
    ), "shard-rows")
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    levels = ceil(log2(max(1.0, total / target_bytes))) if target_bytes else int(log2(shards))
    for _ in range(levels if n_rows else 0):
        rows = staged(spark, _split(rows, list(metadata(docs))), "shard-rows")

    # Slots: rows are numbered within parts of a shard, and parts start where the one before ends.
    part = F.pmod(F.xxhash64("tie"), F.lit(max(1, n_rows // SLOT_ROWS)))
    rows = rows.withColumn("part", part)
    before = Window.partitionBy("node").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("node", "part").count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("node", "part").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("within", within).join(starts, ["node", "part"]).select(
        "doc_id", "size", "text_crc32", F.col("node").alias("shard"), (F.col("start") + F.col("within") - 1).alias("slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document of a table folder into one of 16 shards of equal bytes."""
    return shard(spark, read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
