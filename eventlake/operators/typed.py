"""Typed domain rows: the raw log filtered, flattened and cast to a domain's schema.

Every loader builds on :func:`domain_rows`.  The event date is taken from the
raw time text before the timestamp is typed, because the date names the
slice an event belongs to even when an offset moves its instant to another
UTC day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.parsing import event_date, event_hour
from eventlake.operators.basic import conform_schema, flatten_structs
from eventlake.operators.dedupe import latest_version
from eventlake.registry import Domain, Registry

EVENT_DATE = "event_date"
EVENT_HOUR = "event_hour"


def typed_events(events: DataFrame, domain: Domain, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten raw events and cast them to the domain's flat schema.

    ``keep`` names extra input columns carried through unchanged after the
    schema's columns.  Payload fields absent from the input come out null.
    """
    return conform_schema(flatten_structs(events), domain.flat_schema(), on_missing="null", keep=keep)


def qualifying_events(
    events: DataFrame,
    registry: Registry,
    domain: str,
    event_types: Sequence[str] | None = None,
) -> DataFrame:
    """Raw rows whose domain and event type match registered values exactly."""
    d = registry.domain(domain)
    types = list(event_types) if event_types is not None else list(d.event_types)
    for t in types:
        registry.check(domain, t)
    return events.where((F.col("domain") == F.lit(domain)) & F.col("event_type").isin(types))


def domain_rows(
    events: DataFrame,
    registry: Registry,
    domain: str,
    event_types: Sequence[str] | None = None,
    hourly: bool = False,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Typed rows of one domain with their event date (and hour) attached.

    Rows keep their versions and repeats; rows without an event date keep a
    null date so callers can count them before dropping them.  Top-level
    input columns named in ``keep_columns`` (such as ``received_at``) are
    carried through after the date.
    """
    d = registry.domain(domain)
    q = qualifying_events(events, registry, domain, event_types).withColumn(EVENT_DATE, event_date("timestamp"))
    keep = [EVENT_DATE]
    if hourly:
        q = q.withColumn(EVENT_HOUR, event_hour("timestamp"))
        keep.append(EVENT_HOUR)
    return typed_events(q, d, keep=keep + list(keep_columns))


def slice_rows(typed: DataFrame, hourly: bool = False) -> DataFrame:
    """Current version per slice: one row per (event type, date[, hour], event_id).

    Rows without an event date (or hour) are dropped.  The date parts become
    the integer columns year, month and day (and hour).
    """
    keys = ["event_type", EVENT_DATE] + ([EVENT_HOUR] if hourly else []) + ["event_id"]
    dated = typed.where(F.col(EVENT_DATE).isNotNull())
    if hourly:
        dated = dated.where(F.col(EVENT_HOUR).isNotNull())
    data_cols = [c for c in typed.columns if c not in (EVENT_DATE, EVENT_HOUR)]
    tiebreak = [c for c in data_cols if c not in ("event_id", "timestamp", "event_type")]
    current = latest_version(dated, keys=keys, order_by="timestamp", tiebreak=tiebreak)
    return current.select(
        *data_cols,
        F.year(EVENT_DATE).alias("year"),
        F.month(EVENT_DATE).alias("month"),
        F.dayofmonth(EVENT_DATE).alias("day"),
        *([F.col(EVENT_HOUR).alias("hour")] if hourly else []),
    )
