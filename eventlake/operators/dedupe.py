"""Keep the current version of each event.

The current version is the row with the greatest timestamp; a null timestamp
loses to any other.  Equal timestamps are settled by the remaining columns in
order, each compared descending with nulls last, so the result never depends
on input order and applying it twice changes nothing.

The plan is ``row_number() = 1`` over a window.  Spark turns that into a
partial window group limit before the shuffle, so each map task forwards at
most one row per key: a key holding a third of all rows still reaches its
reducer as one row per map task, not as the whole hot group.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def _order_key(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, MapType):
        c = F.to_json(c)
    return c.desc_nulls_last()


def latest_version(
    df: DataFrame,
    keys: Sequence[str] = ("event_id",),
    order_by: str = "timestamp",
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: greatest ``order_by``, ties broken on the later columns.

    ``tiebreak`` defaults to every column other than the keys and ``order_by``,
    in schema order.  All null keys form one group.
    """
    keys = list(keys)
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c != order_by]
    rank = f"_rank_{uuid.uuid4().hex}"
    window = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(
        _order_key(df, order_by), *[_order_key(df, c) for c in tiebreak]
    )
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)
