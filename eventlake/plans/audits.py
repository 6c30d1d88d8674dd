"""Audits of the raw log and the loaded tables.

Every report here is a few aggregations over the whole log.  Counting is
done in two levels where a group could be large (first per distinct row or
key, then per report key), so partial aggregation before each shuffle keeps
a hot key - one event id, account or day holding a large share of rows - to
one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.parsing import event_date, instant, strip_space, utc_literal, utc_midnight
from eventlake.operators.basic import flatten_structs, typed_value
from eventlake.operators.ranks import values_at_ranks
from eventlake.operators.typed import EVENT_DATE, domain_rows, slice_rows
from eventlake.registry import Registry
from eventlake.sources.storage import stored

RAW_COLUMNS = ("event_id", "timestamp", "domain", "event_type", "data")


def registered_pair(registry: Registry) -> Column:
    """True when (domain, event_type) is exactly a registered pair."""
    cond = F.lit(False)
    for d, t in registry.pairs():
        cond = cond | ((F.col("domain") == F.lit(d)) & (F.col("event_type") == F.lit(t)))
    return cond


def loadable(events: DataFrame, registry: Registry) -> DataFrame:
    """Raw rows the loaders place in a slice, with their event date attached."""
    return events.where(registered_pair(registry)).withColumn(EVENT_DATE, event_date("timestamp")).where(
        F.col(EVENT_DATE).isNotNull()
    )


def slice_counts(events: DataFrame, registry: Registry) -> DataFrame:
    """Per slice: rows going into de-duplication and rows kept (one per event_id)."""
    per_id = loadable(events, registry).groupBy("domain", "event_type", EVENT_DATE, "event_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_id.groupBy("domain", "event_type", EVENT_DATE).agg(
        F.sum("n").alias("rows_in"), F.count(F.lit(1)).alias("rows_out")
    )


def load_reconciliation(events: DataFrame, registry: Registry) -> DataFrame:
    """Account for every raw row of a full backfill, one row per measure.

    Measures: read, rejected (unregistered or null domain/type), no_event_date,
    written_<domain> (rows kept per slice and event_id) and dropped_versions.
    """
    d = event_date("timestamp")
    cls = F.when(~registered_pair(registry) | F.col("domain").isNull() | F.col("event_type").isNull(), "rejected")
    cls = cls.when(d.isNull(), "no_event_date").otherwise("kept")
    keyed = events.select(
        cls.alias("cls"),
        F.when(cls == "kept", F.col("domain")).alias("domain"),
        F.when(cls == "kept", F.col("event_type")).alias("event_type"),
        F.when(cls == "kept", d).alias("d"),
        F.when(cls == "kept", F.col("event_id")).alias("event_id"),
    )
    groups = keyed.groupBy("cls", "domain", "event_type", "d", "event_id").agg(F.count(F.lit(1)).alias("n"))
    kept = F.col("cls") == "kept"
    aggs = [
        F.sum("n").alias("read"),
        F.sum(F.when(F.col("cls") == "rejected", F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("cls") == "no_event_date", F.col("n")).otherwise(0)).alias("no_event_date"),
    ]
    names = ["read", "rejected", "no_event_date"]
    for name in registry.domains:
        aggs.append(F.sum(F.when(kept & (F.col("domain") == name), 1).otherwise(0)).alias(f"written_{name}"))
        names.append(f"written_{name}")
    aggs.append(
        (F.sum(F.when(kept, F.col("n")).otherwise(0)) - F.sum(F.when(kept, 1).otherwise(0))).alias("dropped_versions")
    )
    names.append("dropped_versions")
    totals = groups.agg(*[F.coalesce(a, F.lit(0)).alias(n) for a, n in zip(aggs, names)])
    return totals.unpivot([], names, "measure", "rows").select("measure", F.col("rows").cast("bigint"))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per event date: rows, rows received after the day was over, and the worst delay."""
    dated = events.select(event_date("timestamp").alias("event_date"), "received_at").where(
        F.col("event_date").isNotNull()
    )
    day_end = utc_midnight(F.date_add("event_date", 1))
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros(day_end)) / F.lit(1_000_000))
    late = F.col("received_at") >= day_end
    return dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(F.when(late, delay)).cast("bigint").alias("max_delay_seconds"),
    )


def slices_touched_since(events: DataFrame, registry: Registry, cutoff: datetime | str) -> DataFrame:
    """Slices with rows received at or after the cutoff, and whether they had older rows."""
    cut = utc_literal(cutoff)
    rows = loadable(events, registry)
    new = F.col("received_at") >= cut
    out = rows.groupBy("domain", "event_type", EVENT_DATE).agg(
        F.sum(F.when(new, 1).otherwise(0)).cast("bigint").alias("new_rows"),
        F.max(~new).alias("had_earlier"),
    )
    return out.where(F.col("new_rows") > 0)


def version_report(events: DataFrame) -> DataFrame:
    """Events delivered more than once: rows, distinct rows, time range and slices."""
    versions = events.where(F.col("event_id").isNotNull()).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    ts = instant("timestamp")
    per_id = versions.groupBy("event_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(ts).alias("first_timestamp"),
        F.max(ts).alias("last_timestamp"),
        F.count_distinct(F.struct("domain", "event_type", event_date("timestamp").alias("d"))).alias("slices"),
    )
    return per_id.where(F.col("rows") > 1)


def exact_duplicate_rows(events: DataFrame) -> DataFrame:
    """Groups of raw rows equal in every field apart from arrival time."""
    out = events.groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("received_at").alias("deliveries")
    )
    return out.where(F.col("copies") >= 2)


def _typed_loadable(events: DataFrame, registry: Registry) -> dict[str, DataFrame]:
    return {
        name: domain_rows(events, registry, name).where(F.col(EVENT_DATE).isNotNull())
        for name in registry.domains
    }


def tied_versions(events: DataFrame, registry: Registry) -> DataFrame:
    """Slices and events whose latest timestamp is shared by two or more distinct typed rows."""
    out = None
    for name, typed in _typed_loadable(events, registry).items():
        keys = ["domain", "event_type", EVENT_DATE, "event_id"]
        rows = typed.where(F.col("event_id").isNotNull() & F.col("timestamp").isNotNull())
        distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_ts = distinct_rows.groupBy(*keys, "timestamp").agg(F.count(F.lit(1)).alias("n"))
        per_key = per_ts.groupBy(*keys).agg(F.max_by("n", "timestamp").alias("tied_rows"))
        part = per_key.where(F.col("tied_rows") >= 2)
        out = part if out is None else out.unionByName(part)
    return out


def cross_slice_event_ids(events: DataFrame, registry: Registry) -> DataFrame:
    """Events with a current row in more than one slice (moved date or type)."""
    slices = (
        loadable(events, registry)
        .where(F.col("event_id").isNotNull())
        .select("domain", "event_id", "event_type", EVENT_DATE)
        .distinct()
    )
    out = slices.groupBy("domain", "event_id").agg(
        F.count(F.lit(1)).alias("slices"),
        F.count_distinct("event_type").alias("event_types"),
        F.count_distinct(EVENT_DATE).alias("dates"),
    )
    return out.where(F.col("slices") >= 2)


def orphan_landed_slices(events: DataFrame, registry: Registry, landed: dict[str, DataFrame]) -> DataFrame:
    """Landed slices the current log has no loadable rows for."""
    log_slices = (
        loadable(events, registry)
        .select(
            "domain",
            "event_type",
            F.year(EVENT_DATE).alias("year"),
            F.month(EVENT_DATE).alias("month"),
            F.dayofmonth(EVENT_DATE).alias("day"),
        )
        .distinct()
    )
    out = None
    for name, table in landed.items():
        part = table.groupBy("event_type", "year", "month", "day").agg(F.count(F.lit(1)).alias("landed_rows"))
        part = part.select(F.lit(name).alias("domain"), "event_type", "year", "month", "day", "landed_rows")
        out = part if out is None else out.unionByName(part)
    return out.join(log_slices, on=["domain", "event_type", "year", "month", "day"], how="left_anti")


def store_drift(events: DataFrame, registry: Registry, landed: DataFrame, domain: str = "account") -> DataFrame:
    """Events that differ between a landed table and a fresh load of the same slices."""
    key = ["event_type", "year", "month", "day", "event_id"]
    landed_slices = landed.select("event_type", "year", "month", "day").distinct()
    typed = domain_rows(events, registry, domain)
    day = typed[EVENT_DATE]
    landed_day = [F.year(day) == landed_slices.year, F.month(day) == landed_slices.month, F.dayofmonth(day) == landed_slices.day]
    fresh = slice_rows(typed.join(landed_slices, [typed.event_type == landed_slices.event_type, *landed_day], "left_semi"))
    data_cols = [c for c in fresh.columns if c not in key]
    f = fresh.where(F.col("event_id").isNotNull()).select(
        *key, *[F.col(c).alias(f"f_{c}") for c in data_cols], F.lit(True).alias("f_present")
    )
    lnd = landed.where(F.col("event_id").isNotNull()).select(
        *key, *[F.col(c).alias(f"l_{c}") for c in data_cols], F.lit(True).alias("l_present")
    )
    joined = lnd.join(f, on=key, how="full_outer")
    same = F.lit(True)
    for c in data_cols:
        same = same & F.col(f"l_{c}").eqNullSafe(F.col(f"f_{c}"))
    per_key = joined.groupBy(*key).agg(
        F.max(F.col("l_present").isNotNull()).alias("has_landed"),
        F.max(F.col("f_present").isNotNull()).alias("has_fresh"),
        F.min(same).alias("all_same"),
    )
    change = (
        F.when(~F.col("has_fresh"), "only_landed")
        .when(~F.col("has_landed"), "only_fresh")
        .when(~F.col("all_same"), "changed")
    )
    return per_key.select(*key, change.alias("change")).where(F.col("change").isNotNull())


def quarantine_reason(registry: Registry) -> Column:
    """First reason a raw row cannot be placed in a slice, or null when it can."""
    domains = list(registry.domains)
    in_domain = F.lit(False)
    for d, t in registry.pairs():
        in_domain = in_domain | ((F.col("domain") == d) & (F.col("event_type") == t))
    return (
        F.when(F.col("domain").isNull(), "missing_domain")
        .when(~F.col("domain").isin(domains), "unknown_domain")
        .when(F.col("event_type").isNull(), "missing_event_type")
        .when(~in_domain, "type_not_in_domain")
        .when(event_date("timestamp").isNull(), "no_event_date")
    )


def quarantine_invalid_events(events: DataFrame, registry: Registry) -> DataFrame:
    """Raw rows no loader can place, with their full payload and first reason."""
    return events.withColumn("reason", quarantine_reason(registry)).where(F.col("reason").isNotNull())


# Typed columns whose reading can fail, per domain.
CAST_CHECKS = (
    ("account", "timestamp"),
    ("account", "data_id"),
    ("transaction", "timestamp"),
    ("transaction", "data_amount"),
)


def cast_failure_report(
    events: DataFrame, registry: Registry, checks: Sequence[tuple[str, str]] = CAST_CHECKS
) -> DataFrame:
    """Values present in the raw text that become null when typed, per domain and column.

    One pass per domain: each check is a pair of conditional sums in one aggregate.
    """
    out = None
    for name in dict.fromkeys(d for d, _ in checks):
        cols = [c for d, c in checks if d == name]
        flat = flatten_structs(events.where(F.col("domain") == name))
        schema = registry.domain(name).flat_schema()
        aggs = []
        for c in cols:
            raw = F.col(f"`{c}`")
            value = typed_value(raw, flat.schema[c].dataType, schema[c].dataType)
            aggs += [
                F.sum(F.when(raw.isNotNull(), 1).otherwise(0)).cast("bigint").alias(f"p_{c}"),
                F.sum(F.when(raw.isNotNull() & value.isNull(), 1).otherwise(0)).cast("bigint").alias(f"f_{c}"),
            ]
        totals = flat.agg(*aggs)
        for c in cols:
            part = totals.select(
                F.lit(name).alias("domain"),
                F.lit(c).alias("column_name"),
                F.coalesce(F.col(f"p_{c}"), F.lit(0)).alias("present"),
                F.coalesce(F.col(f"f_{c}"), F.lit(0)).alias("failures"),
            )
            out = part if out is None else out.unionByName(part)
    return out


# Shapes of event time text, in order of test.
_PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def timestamp_form(ts: Column) -> Column:
    """Form of an event time text: null, plain, fraction, utc, offset or invalid."""
    readable = instant(ts).isNotNull()
    return (
        F.when(ts.isNull(), "null")
        .when(ts.rlike(_PLAIN + r"\z") & readable, "plain")
        .when(ts.rlike(_PLAIN + r"\.[0-9]{1,6}\z") & readable, "fraction")
        .when(ts.rlike(_PLAIN + r"Z\z") & readable, "utc")
        .when(ts.rlike(_PLAIN + r"[+-][0-9]{2}:[0-9]{2}\z") & readable, "offset")
        .otherwise("invalid")
    )


def timestamp_quality_report(events: DataFrame) -> DataFrame:
    """Count each form of event time text and the rows whose UTC date differs from the text's."""
    ts = F.col("timestamp")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(instant(ts)) / F.lit(86400)).cast("int"))
    shifted = instant(ts).isNotNull() & (utc_day != event_date(ts))
    return (
        events.select(timestamp_form(ts).alias("form"), F.when(shifted, 1).otherwise(0).alias("s"))
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("s").cast("bigint").alias("date_shifted"))
    )


def _normalise(c: Column) -> Column:
    return F.regexp_replace(F.lower(strip_space(c)), "_", "-")


def domain_type_mismatches(spark: SparkSession, events: DataFrame, registry: Registry) -> DataFrame:
    """Unregistered (domain, event_type) pairs and the registered pair each normalises to."""
    pairs = events.groupBy("domain", "event_type").agg(F.count(F.lit(1)).alias("rows"))
    pairs = pairs.where(~registered_pair(registry) | F.col("domain").isNull() | F.col("event_type").isNull())
    reg = registry.pairs_frame(spark).select(
        F.col("domain").alias("normalised_domain"), F.col("event_type").alias("normalised_event_type")
    )
    cond = (_normalise(pairs["domain"]) == reg["normalised_domain"]) & (
        _normalise(pairs["event_type"]) == reg["normalised_event_type"]
    )
    # The registry is configuration with a checked size bound, so it is broadcast.
    joined = pairs.join(F.broadcast(reg), cond, "left")
    return joined.select("domain", "event_type", "rows", "normalised_domain", "normalised_event_type")


def event_log_profile(events: DataFrame) -> DataFrame:
    """Nulls, exact distinct values and length range of every flattened text column."""
    flat = flatten_structs(events)
    text = [f.name for f in flat.schema.fields if f.dataType.simpleString() == "string"]
    long = flat.select(*[F.col(f"`{c}`") for c in text]).unpivot([], text, "column_name", "value")
    values = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    out = values.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )
    return out


def restated_payment_totals(events: DataFrame, registry: Registry) -> DataFrame:
    """Per event date and payment type, the totals of the load at midnight beside those of all rows.

    The first load of a date sees the rows received before the next day began
    (UTC), the final load sees all; each keeps its own latest version of an
    event.  Both versions come out of one aggregate over one scan: the greatest
    row of each event, once over all rows and once over those received in time.
    changed_payments counts final rows that the first load lacked or had with
    another amount.  Dates without a final row are left out.
    """
    rows = domain_rows(events, registry, "transaction", keep_columns=["received_at"]).where(F.col(EVENT_DATE).isNotNull())
    # In the order that settles which version is current; nulls are lowest.
    version = F.struct("timestamp", "domain", "data_id", "data_to", "data_from", "data_amount")
    in_time = F.col("received_at") < utc_midnight(F.date_add(EVENT_DATE, 1))
    per_event = rows.groupBy(EVENT_DATE, "event_type", "event_id").agg(
        F.max(version).alias("final"), F.max(F.when(in_time, version)).alias("first")
    )

    def total(load: str) -> Column:
        return F.coalesce(F.sum(F.col(load).getField("data_amount")), F.lit(0)).cast("decimal(20,2)")

    first, final = F.col("first"), F.col("final")
    unchanged = first.isNotNull() & first.getField("data_amount").eqNullSafe(final.getField("data_amount"))
    totals = per_event.groupBy(EVENT_DATE, "event_type").agg(
        F.count("first").alias("first_payments"), F.count("final").alias("final_payments"),
        total("first").alias("first_amount"), total("final").alias("final_amount"),
        F.count_if(~unchanged).alias("changed_payments"),
    )
    change = (F.col("final_amount") - F.col("first_amount")).cast("decimal(21,2)")
    return totals.select(
        EVENT_DATE, "event_type", "first_payments", "final_payments", "first_amount", "final_amount",
        change.alias("amount_change"), "changed_payments",
    )


def slice_freshness(events: DataFrame, registry: Registry, landed: dict[str, DataFrame]) -> DataFrame:
    """Per registered domain and type: the newest loaded date, and how late that date's events arrived.

    ``landed`` maps each domain to its stored table.  The lag of a raw row is
    its arrival minus its event time in seconds, over all deliveries of events
    of the newest loaded date.  The median is exact; no group's lags are
    gathered in one task.
    """
    spark = events.sparkSession
    pairs = registry.pairs_frame(spark)
    date_text = F.format_string("%04d-%02d-%02d", "year", "month", "day")
    loaded = None
    for domain, table in landed.items():
        part = table.groupBy(F.lit(domain).alias("domain"), "event_type", F.try_to_date(date_text, "yyyy-MM-dd").alias("loaded")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        loaded = part if loaded is None else loaded.unionByName(part)
    newest = loaded.where(F.col("loaded").isNotNull()).groupBy("domain", "event_type").agg(
        F.max("loaded").alias("newest_loaded"), F.max_by("rows", "loaded").alias("loaded_rows")
    )
    newest = stored(pairs.join(newest, ["domain", "event_type"], "left"), "newest-slices")

    dated = loadable(events, registry)
    logged = dated.groupBy("domain", "event_type").agg(F.max(EVENT_DATE).alias("newest_logged"))
    lag = F.unix_micros("received_at") - F.unix_micros(instant("timestamp"))
    lags = stored(
        dated.join(newest, ["domain", "event_type"]).where(F.col(EVENT_DATE) == F.col("newest_loaded"))
        .select("domain", "event_type", lag.alias("lag")).where(F.col("lag").isNotNull()), "lags",
    )
    sizes = lags.groupBy("domain", "event_type").agg(F.count(F.lit(1)).alias("n"), F.max("lag").alias("max_lag"))
    middle = F.explode(F.array(F.expr("(n - 1) div 2"), F.expr("n div 2")))
    middles = values_at_ranks(lags, ["domain", "event_type"], "lag", sizes.select("domain", "event_type", middle.alias("rank")))
    medians = middles.groupBy("domain", "event_type").agg(F.avg(F.col("lag") / 1e6).alias("median_lag_seconds"))
    out = newest
    for part in (logged, sizes, medians):
        out = out.join(part, ["domain", "event_type"], "left")
    return out.select(
        "domain", "event_type", "newest_loaded", F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"), "newest_logged",
        "median_lag_seconds", (F.col("max_lag") / 1e6).alias("max_lag_seconds"),
    )
