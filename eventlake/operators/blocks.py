"""Cutting an ordered column into blocks of similar size, for two-level running aggregates.

A running sum or maximum over an order can't be split by hash; it is split
instead into blocks of consecutive values, computed within each block, and
stitched together with a small table holding one row per block.  Blocks are
ranges of similar size, so a burst of values (a busy minute, a busy account)
is spread over several of them.  Equal values always share a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.sources.storage import stored

# Rows of one block, which one task orders; tables with one row per block are a million times smaller than their input.
BLOCK_ROWS = 1_000_000


def with_blocks(rows: DataFrame, column: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``_block``: numbers from 0 that rise with ``column``, one for about every ``block_rows`` rows.

    Nulls are in the last block.  Spark cuts the ranges from a sample, which
    may differ when a lost task runs again, so the rows are written once and
    every later step reads the same blocks.
    """
    blocks = max(1, -(-rows.count() // block_rows))
    placed = rows.repartitionByRange(blocks, F.col(column).asc_nulls_last())
    return stored(placed.withColumn("_block", F.spark_partition_id()), "blocks")
