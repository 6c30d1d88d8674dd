"""Load requests: validation and running a queue of daily loads and backfills.

A request names a domain, an event type, a load date and whether it is a
backfill.  Validation names the first problem in a fixed order and runs over
the whole request table at once.

Running the queue exploits that the log does not change while it runs: every
write of a slice produces the same contents (the slice's current rows in the
log), so the final tables equal running the valid requests one by one in
order, and each domain's slices can be written in one job.  A daily request
for a date the log has no rows for still empties its slice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.typed import EVENT_DATE, domain_rows, slice_rows
from eventlake.plans.loads import observed, read_domain_table
from eventlake.registry import Registry
from eventlake.sources.storage import empty_slice, write_slices

# A load date: year-month-day with dashes, month and day of one or two digits.
LOAD_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def load_date(text: Column) -> Column:
    """The calendar date a load date text names, or null when it names none."""
    t = F.trim(text)
    return F.when(t.rlike(LOAD_DATE_PATTERN), F.try_to_date(t, "y-M-d"))


def validate_requests(requests: DataFrame, registry: Registry) -> DataFrame:
    """Adds ``valid`` and ``problem`` (the first failing rule, null when valid)."""
    domains = list(registry.domains)
    in_domain = F.lit(False)
    for d, t in registry.pairs():
        in_domain = in_domain | ((F.col("domain") == d) & (F.col("event_type") == t))
    daily = ~F.col("backfill")
    problem = (
        F.when(F.col("domain").isNull(), "missing_domain")
        .when(~F.col("domain").isin(domains), "unknown_domain")
        .when(F.col("event_type").isNull(), "missing_event_type")
        .when(~in_domain, "type_not_in_domain")
        .when(daily & (F.col("load_date").isNull() | (F.trim(F.col("load_date")) == "")), "missing_date")
        .when(daily & load_date(F.col("load_date")).isNull(), "invalid_date")
    )
    return requests.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull())


def run_requests(
    spark: SparkSession,
    requests: DataFrame,
    events: DataFrame,
    registry: Registry,
    roots: dict[str, str],
) -> DataFrame:
    """Run every valid request against the log; one row per request with what it wrote.

    Returns request_id, status ('done' or 'rejected'), slices (slices the
    request wrote) and rows (rows those slices hold afterwards).
    """
    checked = validate_requests(requests, registry).withColumn("day", load_date(F.col("load_date")))
    valid = checked.where("valid")
    wanted_daily = valid.where(~F.col("backfill")).select("domain", "event_type", "day").distinct()
    # Valid requests name registered types only, so this list is as short as the registry.
    wanted_types = valid.where(F.col("backfill")).select("domain", "event_type").distinct().collect()
    per_slice = []
    for domain in registry.domains:
        daily_dates = wanted_daily.where(F.col("domain") == domain).select("event_type", F.col("day").alias(EVENT_DATE))
        whole = [r.event_type for r in wanted_types if r.domain == domain]
        # Only rows of requested slices are de-duplicated: whole types for backfills, single dates for daily loads.
        typed = domain_rows(events, registry, domain)
        asked = typed.join(daily_dates.withColumn("_asked", F.lit(True)), ["event_type", EVENT_DATE], "left")
        needed = asked.where(F.col("event_type").isin(whole) | F.col("_asked")).select(*typed.columns)
        seen = Observation(f"request_slices_{domain}_{uuid.uuid4().hex[:8]}")
        current = slice_rows(needed).observe(seen, F.collect_set(F.struct("event_type", "year", "month", "day")).alias("s"))
        write_slices(current, roots[domain])
        written = {(r["event_type"], r["year"], r["month"], r["day"]) for r in observed(seen, "s", [])}
        # Rows per written slice, from the written files' footers.
        keys = spark.createDataFrame(sorted(written), "event_type string, year int, month int, day int")
        counts = (
            read_domain_table(spark, registry, domain, roots[domain])
            .join(keys, ["event_type", "year", "month", "day"], "left_semi")
            .groupBy("event_type", "year", "month", "day")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        counts = counts.withColumn("domain", F.lit(domain)).withColumn("slice_date", F.make_date("year", "month", "day"))
        # Daily requests for dates without rows empty their slice.
        for r in daily_dates.toLocalIterator():
            day = r[EVENT_DATE]
            if (r.event_type, day.year, day.month, day.day) not in written:
                empty_slice(spark, current, roots[domain], r.event_type, day)
        per_slice.append(counts)
    slices = per_slice[0]
    for s in per_slice[1:]:
        slices = slices.unionByName(s)
    daily_rows = checked.where("valid AND NOT backfill").join(
        slices.select("domain", "event_type", F.col("slice_date").alias("day"), "rows"),
        on=["domain", "event_type", "day"],
        how="left",
    ).select("request_id", F.lit(1).cast("bigint").alias("slices"), F.coalesce("rows", F.lit(0)).alias("rows"))
    per_type = slices.groupBy("domain", "event_type").agg(
        F.count(F.lit(1)).alias("slices"), F.sum("rows").alias("rows")
    )
    backfill_rows = checked.where("valid AND backfill").join(per_type, on=["domain", "event_type"], how="left").select(
        "request_id", F.coalesce("slices", F.lit(0)).alias("slices"), F.coalesce("rows", F.lit(0)).alias("rows")
    )
    done = daily_rows.unionByName(backfill_rows).withColumn("status", F.lit("done"))
    rejected = checked.where("NOT valid").select(
        "request_id", F.lit(0).cast("bigint").alias("slices"), F.lit(0).cast("bigint").alias("rows"), F.lit("rejected").alias("status")
    )
    return done.unionByName(rejected).select(
        "request_id", "status", F.col("slices").cast("bigint"), F.col("rows").cast("bigint")
    )
