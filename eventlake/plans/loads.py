"""Load jobs: daily slice loads and backfills into the partitioned domain tables.

A slice is every row of one (event date, event type) and is the unit of both
de-duplication and overwrite: an event seen on two dates, or re-filed under
another type, keeps a current row in each slice.

* :func:`load_day` rebuilds one slice and empties it when the log has no rows.
* :func:`backfill` rebuilds every slice of a domain (or of some of its types
  and dates) in one scan and one write, whatever the number of dates.
* :func:`backfill_all` does that for every registered domain.
* :func:`load_date_all_types` is the scheduled daily run over every type.

Arguments are checked before any file is touched.  Rows whose time text has
no valid date cannot be placed in a slice; they are skipped and counted.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.typed import EVENT_DATE, EVENT_HOUR, domain_rows, slice_rows
from eventlake.registry import Registry
from eventlake.sources.storage import (
    HOURLY_SLICE_COLUMNS,
    SLICE_COLUMNS,
    checkpoint_base,
    finish_swaps,
    read_slices,
    replace_slices,
    table_schema,
    write_slices,
)

# A load date as typed by a caller: year-month-day, month and day of one or two digits.
LOAD_DATE_TEXT = re.compile(r"^\d{4}-\d{1,2}-\d{1,2}$")


def parse_load_date(value: str | date | None) -> date:
    """A real calendar date from ``yyyy-M-d`` text, or ValueError."""
    if isinstance(value, date):
        return value
    if value is None or not str(value).strip():
        raise ValueError("a load date is required")
    text = str(value).strip()
    if not LOAD_DATE_TEXT.match(text):
        raise ValueError(f"load date {value!r} is not written as yyyy-MM-dd")
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return date(y, m, d)
    except ValueError as exc:
        raise ValueError(f"load date {value!r} is not a calendar date") from exc


@dataclass
class LoadResult:
    """What a load wrote: the table root, its slices and the rows it skipped."""

    domain: str
    root: str
    slices: list[tuple] = field(default_factory=list)
    undated_rows: int = 0
    hourly: bool = False

    @property
    def slice_columns(self) -> Sequence[str]:
        return HOURLY_SLICE_COLUMNS if self.hourly else SLICE_COLUMNS


def observed(observation: Observation, name: str, default):
    """A value an observation collected, or ``default`` when it reported nothing.

    Spark drops the observation from a plan it can prove empty, and then no
    metrics come back; that is the empty case, not an error.
    """
    try:
        value = observation.get.get(name)
    except Py4JJavaError as exc:
        if "AssertionError" not in str(exc):
            raise
        return default
    return default if value is None else value


def _slice_struct(hourly: bool):
    parts = ["event_type", "year", "month", "day"] + (["hour"] if hourly else [])
    return F.struct(*parts)


def _slices_from(observation: Observation, hourly: bool) -> list[tuple]:
    rows = observed(observation, "slices", [])
    out = []
    for r in rows:
        d = date(r["year"], r["month"], r["day"])
        out.append((r["event_type"], d, r["hour"]) if hourly else (r["event_type"], d))
    return sorted(out)


def backfill(
    events: DataFrame,
    registry: Registry,
    domain: str,
    root: str,
    event_types: Sequence[str] | None = None,
    dates: Sequence[date] | None = None,
    hourly: bool = False,
) -> LoadResult:
    """Rebuild every slice of a domain's types present in the log, in one pass.

    One scan of the log and one write: the window that keeps the current
    version is keyed on (event type, event date, event_id), so all dates are
    de-duplicated together and written by dynamic partition overwrite.
    Slices of dates absent from the log are left as they were.  ``dates``
    restricts the backfill to those dates; ``hourly`` narrows slices to hours.
    """
    registry.check(domain)
    for t in event_types or ():
        registry.check(domain, t)
    typed = domain_rows(events, registry, domain, event_types, hourly=hourly)
    if dates is not None:
        typed = typed.where(F.col(EVENT_DATE).isin([parse_load_date(d) for d in dates]))
    tag = uuid.uuid4().hex[:8]
    undated = Observation(f"undated_{domain}_{tag}")
    missing = F.col(EVENT_DATE).isNull() | (F.col(EVENT_HOUR).isNull() if hourly else F.lit(False))
    typed = typed.observe(undated, F.coalesce(F.sum(F.when(missing, 1).otherwise(0)), F.lit(0)).alias("rows"))
    current = slice_rows(typed, hourly=hourly)
    written = Observation(f"slices_{domain}_{tag}")
    current = current.observe(written, F.collect_set(_slice_struct(hourly)).alias("slices"))
    write_slices(current, root, HOURLY_SLICE_COLUMNS if hourly else SLICE_COLUMNS)
    return LoadResult(domain, root, _slices_from(written, hourly), int(observed(undated, "rows", 0)), hourly)


def load_day(
    events: DataFrame,
    registry: Registry,
    domain: str,
    event_type: str,
    day: str | date,
    root: str,
) -> LoadResult:
    """Rebuild one slice: rows of exactly this domain, type and date.

    The slice is replaced even when the log has no rows for it, which leaves
    it empty, as a daily load that found nothing should.  Every argument is
    validated before the write starts.  A load that fails leaves the old slice
    in place.
    """
    registry.check(domain, event_type)
    day = parse_load_date(day)
    finish_swaps(events.sparkSession, root)
    return _load_slice(events, registry, domain, event_type, day, root)


def _load_slice(events: DataFrame, registry: Registry, domain: str, event_type: str, day: date, root: str) -> LoadResult:
    prefix = day.isoformat()
    # The prefix test lets the scan skip row groups; the date test is exact.
    raw = events.where(F.col("timestamp").startswith(prefix))
    typed = domain_rows(raw, registry, domain, [event_type]).where(F.col(EVENT_DATE) == F.lit(day))
    key = events.sparkSession.createDataFrame(
        [(day.year, day.month, day.day, event_type)], "year int, month int, day int, event_type string"
    )
    replace_slices(slice_rows(typed), root, key)
    return LoadResult(domain, root, [(event_type, day)], 0)


def backfill_all(
    events: DataFrame,
    registry: Registry,
    roots: Mapping[str, str],
) -> dict[str, LoadResult]:
    """Backfill every registered domain into its own table root.

    Domains get separate roots because their payload types differ (the
    account id is an integer, the payment id text).  One job per domain; the
    jobs are independent and run concurrently, so one domain's commit
    (renaming its slice folders) overlaps the other's work.
    """
    for name in registry.domains:
        if name not in roots:
            raise ValueError(f"no table root given for domain {name!r}")
    return _concurrently({name: (lambda n=name: backfill(events, registry, n, roots[n])) for name in registry.domains})


def _concurrently(jobs: Mapping) -> dict:
    """Run independent Spark jobs from driver threads; results by key, first error raised."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = {key: pool.submit(job) for key, job in jobs.items()}
        return {key: future.result() for key, future in futures.items()}


def load_date_all_types(
    events: DataFrame,
    registry: Registry,
    day: str | date,
    roots: Mapping[str, str],
) -> dict[tuple[str, str], LoadResult]:
    """The scheduled daily run: rebuild the date's slice of every registered type.

    The log is read once: the date's rows of all registered types are
    checkpointed to the shared checkpoint folder and every slice is built
    from that copy.  Slices of types with no rows that day are emptied.
    """
    day = parse_load_date(day)
    for name in registry.domains:
        if name not in roots:
            raise ValueError(f"no table root given for domain {name!r}")
    pairs = registry.pairs()
    cond = F.lit(False)
    for d, t in pairs:
        cond = cond | ((F.col("domain") == d) & (F.col("event_type") == t))
    for name in registry.domains:
        finish_swaps(events.sparkSession, roots[name])
    checkpoint_base(events.sparkSession)
    day_rows = events.where(F.col("timestamp").startswith(day.isoformat()) & cond).checkpoint(eager=True)
    return _concurrently(
        {(d, t): (lambda d=d, t=t: _load_slice(day_rows, registry, d, t, day, roots[d])) for d, t in pairs}
    )


def read_domain_table(
    spark: SparkSession, registry: Registry, domain: str, root: str, hourly: bool = False
) -> DataFrame:
    """A domain table read back: flat columns in schema order, then the date parts."""
    flat = registry.domain(domain).flat_schema()
    return read_slices(spark, root, flat, HOURLY_SLICE_COLUMNS if hourly else SLICE_COLUMNS)


def written_rows(spark: SparkSession, registry: Registry, result: LoadResult) -> DataFrame:
    """The rows a load left in the slices it wrote, read back from storage.

    The values of each date part are a short list that Spark compares with
    folder names before it lists files; the join then selects the very slices.
    """
    table = read_domain_table(spark, registry, result.domain, result.root, result.hourly)
    if not result.slices:
        return table.limit(0)
    keys = _slice_keys(result)
    for name in keys.column_names:
        table = table.where(F.col(name).isin(keys[name].unique().to_pylist()))
    return table.join(spark.createDataFrame(keys), on=keys.column_names, how="left_semi").select(*table.columns)


def slice_report(spark: SparkSession, registry: Registry, result: LoadResult) -> DataFrame:
    """Rows each written slice holds after the load: domain, event_type, year, month, day, rows."""
    cols = list(result.slice_columns)
    counted = written_rows(spark, registry, result).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        F.lit(result.domain).alias("domain"),
        "event_type",
        "year",
        "month",
        "day",
        *(["hour"] if result.hourly else []),
        "rows",
    )


def _slice_keys(result: LoadResult) -> pa.Table:
    """The written slices, a row each; Spark knows the size of such a table when it chooses a join."""
    rows = [(d.year, d.month, d.day, *hour, t) for t, d, *hour in result.slices]
    kinds = [*[pa.int32()] * (len(result.slice_columns) - 1), pa.string()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=list(result.slice_columns))


def table_columns(registry: Registry, domain: str, hourly: bool = False) -> list[str]:
    flat = registry.domain(domain).flat_schema()
    return [f.name for f in table_schema(flat, HOURLY_SLICE_COLUMNS if hourly else SLICE_COLUMNS).fields]
