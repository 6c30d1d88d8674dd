"""Analytics over the current (de-duplicated) domain tables.

The inputs are the same rows the loaders write: one current row per slice
and event_id.  Aggregations run with partial (map-side) aggregation, so an
account that owns a large share of all events reaches each reducer as one
partial row per map task.  Approximate reports use mergeable sketches
(HyperLogLog++, quantile summaries, heavy-hitter summaries) so that no
group's values are ever gathered in one place.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.parsing import event_date
from eventlake.operators.blocks import with_blocks
from eventlake.operators.typed import EVENT_DATE, domain_rows, slice_rows
from eventlake.registry import Registry
from eventlake.sources.storage import stored


def current_rows(events: DataFrame, registry: Registry, domain: str, event_types=None) -> DataFrame:
    """Current version per (event type, event date, event_id) of a domain, with date parts."""
    return slice_rows(domain_rows(events, registry, domain, event_types))


def _event_date(df: DataFrame):
    return F.make_date("year", "month", "day")


def daily_payment_totals(payments: DataFrame) -> DataFrame:
    """Per event date and payment type: payments, total amount and rows without an amount."""
    return payments.groupBy(_event_date(payments).alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("data_amount").alias("amount"),
        F.sum(F.when(F.col("data_amount").isNull(), 1).otherwise(0)).cast("bigint").alias("null_amounts"),
    )


def account_current_status(events: DataFrame, registry: Registry) -> DataFrame:
    """Each account's status: the new status of its latest account event.

    Latest is the greatest timestamp, then the greatest event_id, then the
    greatest status.  The pick is a max over a struct, an aggregate with a
    partial step, so a very busy account costs one row per map task.
    """
    rows = domain_rows(events, registry, "account").where(
        F.col(EVENT_DATE).isNotNull()
        & F.col("data_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("data_new_status").isNotNull()
    )
    latest = F.max(F.struct("timestamp", "event_id", "data_new_status", "event_type")).alias("latest")
    per_account = rows.groupBy("data_id").agg(latest, F.count_distinct("event_id").alias("events"))
    return per_account.select(
        F.col("data_id").alias("account_id"),
        F.col("latest.data_new_status").alias("status"),
        F.col("latest.event_type").alias("last_event_type"),
        F.col("latest.timestamp").alias("last_timestamp"),
        "events",
    )


def status_transition_counts(status_changes: DataFrame) -> DataFrame:
    """How often each (old, new) status pair occurs among current status changes."""
    return status_changes.groupBy(
        F.col("data_old_status").alias("old_status"), F.col("data_new_status").alias("new_status")
    ).agg(F.count(F.lit(1)).alias("events"))


# Status an account event must carry, per event type: (old status, new status).
# None for the old status means it must be absent.
FIXED_STATUS_RULES = {
    "account-open": (None, "PENDING"),
    "account-close": (None, "CLOSED"),
}


def invalid_status_transitions(accounts: DataFrame) -> DataFrame:
    """Current account events whose statuses break their event type's rules."""
    old, new, typ = F.col("data_old_status"), F.col("data_new_status"), F.col("event_type")
    missing = new.isNull() | ((typ == "status-change") & old.isNull())
    unchanged = (typ == "status-change") & (old == new)
    unexpected = F.lit(False)
    for event_type, (want_old, want_new) in FIXED_STATUS_RULES.items():
        bad_old = old.isNotNull() if want_old is None else ~old.eqNullSafe(F.lit(want_old))
        unexpected = unexpected | ((typ == event_type) & (bad_old | ~new.eqNullSafe(F.lit(want_new))))
    problem = F.when(missing, "missing_status").when(unchanged, "unchanged").when(unexpected, "unexpected_status")
    return accounts.select(
        "event_id", "event_type", "year", "month", "day", "data_id", "data_old_status", "data_new_status",
        problem.alias("problem"),
    ).where(F.col("problem").isNotNull())


def hot_accounts_daily(payments: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` accounts with the most current payment events on each day.

    Ranked by count, then account text ascending.  ``row_number() <= top``
    becomes a window group limit that keeps only the top rows of each day in
    every map task before the shuffle, so a busy day never moves whole.
    """
    counts = (
        payments.where(F.col("data_id").isNotNull())
        .groupBy(_event_date(payments).alias("event_date"), F.col("data_id").alias("account"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("events").desc(), F.col("account").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("event_date", "rank", "account", "events")


def account_payment_flows(payments: DataFrame) -> DataFrame:
    """Payment count and total per (paying account, receiving account) pair."""
    return (
        payments.where(F.col("data_from").isNotNull() & F.col("data_to").isNotNull())
        .groupBy(F.col("data_from").alias("from_account"), F.col("data_to").alias("to_account"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("data_amount").alias("amount"))
    )


def account_net_flow(payments: DataFrame) -> DataFrame:
    """Money received, paid and net per account; a self-payment counts once."""
    zero = F.lit(0).cast("decimal(10,2)")
    amount = F.col("data_amount")
    sides = F.array(
        F.struct(F.col("data_to").alias("account"), amount.alias("received"), zero.alias("paid"), F.lit(1).alias("n")),
        F.struct(
            F.col("data_from").alias("account"),
            zero.alias("received"),
            amount.alias("paid"),
            F.when(F.col("data_from") == F.col("data_to"), 0).otherwise(1).alias("n"),
        ),
    )
    legs = (
        payments.where(amount.isNotNull())
        .select(F.explode(sides).alias("leg"))
        .select("leg.*")
        .where(F.col("account").isNotNull())
    )
    per = legs.groupBy("account").agg(
        F.sum("received").alias("received"), F.sum("paid").alias("paid"), F.sum("n").cast("bigint").alias("payments")
    )
    return per.select(
        "account",
        F.col("received").cast("decimal(20,2)").alias("received"),
        F.col("paid").cast("decimal(20,2)").alias("paid"),
        (F.col("received") - F.col("paid")).cast("decimal(21,2)").alias("net"),
        "payments",
    )


def approx_distinct_accounts_daily(events: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """Estimated distinct accounts (payload id text) per event date, by HyperLogLog++.

    At the default relative standard deviation the estimate is within 5% of
    the exact count with a margin of ten standard deviations; each day's
    sketch is a fixed few tens of kilobytes whatever the volume.
    """
    rows = events.select(event_date("timestamp").alias("event_date"), F.col("data.id").alias("account")).where(
        F.col("event_date").isNotNull() & F.col("account").isNotNull()
    )
    return rows.groupBy("event_date").agg(
        F.approx_count_distinct("account", rsd=relative_sd).cast("double").alias("accounts")
    )


def approx_amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of current amounts per payment type.

    Quantile summaries merge across tasks; ``accuracy`` bounds the rank error
    at 1/accuracy of the row count.
    """
    q = F.percentile_approx(F.col("data_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = payments.where(F.col("data_amount").isNotNull()).groupBy("event_type").agg(q.alias("q"))
    return out.select("event_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_accounts(events: DataFrame, share: float = 0.01, counters: int = 3000) -> DataFrame:
    """Accounts owning at least ``share`` of all rows, with estimated counts, in one pass.

    Each task keeps frequent-item sketches of at most ``counters`` accounts,
    one for each of 16 groups of accounts, so that sketches are merged by
    several tasks.  A sketch counts an account too high by at most about
    2.7 / ``counters`` of its group's rows and never too low, so no account with the share
    is missed.  The row count is answered from Parquet file footers.
    """
    least = share * events.count()
    rows = events.select(F.col("data.id").alias("account")).where(F.col("account").isNotNull())
    k = min(counters, math.ceil(2 / share))
    tops = rows.groupBy(F.pmod(F.xxhash64("account"), F.lit(16))).agg(F.expr(f"approx_top_k(account, {k}, {counters})").alias("top"))
    return tops.select(F.inline("top").alias("account", "n")).where(F.col("n") >= least).select("account", F.col("n").cast("double").alias("rows"))


def sample_rows(table: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    The draw is a hash of the seed and the row's key, so the sample does not
    depend on how the rows are split into tasks.
    """
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(buckets))
    return table.where(draw < F.lit(int(fraction * buckets)))


def payment_amount_anomalies(payments: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each current payment by how unusual its amount is for its account.

    The account is the payment's own id (the account the event is about).
    Its typical amount and spread are the median and the median absolute
    deviation of its amounts, both from mergeable quantile sketches, and the
    score is the robust z-score 0.6745 * (amount - median) / MAD.  Accounts
    with fewer than three amounts, or no spread, get no score.
    """
    rows = payments.where(F.col("data_id").isNotNull() & F.col("data_amount").isNotNull()).withColumn(
        "amount", F.col("data_amount").cast("double")
    )
    # Stored sides are shuffled anew for each join, or copied if small, so a busy account can be split.
    rows = stored(rows, "payments")
    med = stored(rows.groupBy("data_id").agg(
        F.percentile_approx("amount", 0.5, 10_000).alias("median"), F.count(F.lit(1)).alias("history")
    ), "medians")
    with_med = rows.join(med, "data_id")
    mad = stored(with_med.groupBy("data_id").agg(
        F.percentile_approx(F.abs(F.col("amount") - F.col("median")), 0.5, 10_000).alias("mad")
    ), "deviations")
    scored = with_med.join(mad, "data_id")
    score = F.when((F.col("history") >= 3) & (F.col("mad") > 0), F.lit(0.6745) * (F.col("amount") - F.col("median")) / F.col("mad"))
    return scored.select(
        "event_id", "event_type", "year", "month", "day",
        F.col("data_id").alias("account"), "data_amount", "history", "median", "mad",
        score.alias("score"), (F.abs(score) > threshold).alias("anomaly"),
    )


def daily_volume_forecast(history: DataFrame, horizon: int = 7, fade: float = 0.7) -> DataFrame:
    """Forecast daily event counts per event type for the next ``horizon`` days.

    ``history`` has (event_type, event_date, events).  The forecast for a day
    is the mean count on the same weekday over the whole history, each week
    weighing ``fade`` times the week after it.  Days without events count as
    zero.  weekday_mean is the plain mean.
    """
    history = stored(history, "daily-counts")
    span = history.groupBy("event_type").agg(F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))
    days = span.select("event_type", "last_date", F.explode(F.sequence("first_date", "last_date")).alias("event_date"))
    events = F.coalesce(F.col("events"), F.lit(0))
    weight = F.pow(F.lit(fade), F.floor(F.datediff("last_date", "event_date") / 7))
    by_weekday = days.join(history, ["event_type", "event_date"], "left").groupBy(
        "event_type", F.dayofweek("event_date").alias("weekday")
    ).agg((F.sum(weight * events) / F.sum(weight)).alias("forecast"), F.avg(events).alias("weekday_mean"))
    future = span.select(
        "event_type", F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("forecast_date")
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    out = future.join(by_weekday, ["event_type", "weekday"], "left")
    return out.select(
        "event_type", "forecast_date", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("forecast", "weekday_mean")]
    )


def payment_velocity_alerts(payments: DataFrame, multiple: Decimal = Decimal("1.5")) -> DataFrame:
    """Accounts whose payments in some rolling hour exceed ``multiple`` times their own daily mean.

    The hour may begin at any instant and leaves out its end.  Payments are
    counted per account and instant first.  Each clock hour of an account is
    then a group of its own that also holds the counts of the hour after it,
    so a busy account is spread over many tasks.  peak_start is the earliest
    payment that begins an hour with the most payments.
    """
    hour = 3_600_000_000
    moments = (
        payments.where(F.col("data_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(F.col("data_id").alias("account"), F.unix_micros("timestamp").alias("at"), _event_date(payments).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    own = F.floor(F.col("at") / hour)
    spread = moments.select("account", "at", "n", own.alias("own"), F.explode(F.array(own, own - 1)).alias("clock_hour"))
    ahead = Window.partitionBy("account", "clock_hour").orderBy("at").rangeBetween(0, hour - 1)
    peaks = (
        spread.withColumn("in_hour", F.sum("n").over(ahead))
        .where(F.col("own") == F.col("clock_hour"))
        .groupBy("account")
        .agg(F.max(F.struct("in_hour", (-F.col("at")).alias("back"))).alias("peak"))
    )
    usual = (
        moments.groupBy("account", "event_date").agg(F.sum("n").alias("n"))
        .groupBy("account").agg(F.sum("n").alias("payments"), F.count("event_date").alias("active_days"))
    )
    found = usual.join(peaks, "account").where(F.col("peak.in_hour") * F.col("active_days") > F.lit(multiple) * F.col("payments"))
    return found.select(
        "account", "payments", "active_days", (F.col("payments") / F.col("active_days")).alias("daily_mean"),
        F.col("peak.in_hour").alias("peak_hour_payments"), F.timestamp_micros(-F.col("peak.back")).alias("peak_start"),
    )


def account_balance_timeline(payments: DataFrame) -> DataFrame:
    """Each account's running balance after every current payment that moves its money.

    A payment adds its amount to the receiving account and takes it from the
    paying one (a self-payment changes nothing but still appears).  Payments
    of an account are ordered by timestamp, then event_id, event type and
    slice date.  Rows without an amount or a timestamp are left out.

    The running sum is computed in two levels so that no task orders all of
    one account's payments: time is cut into blocks at quantiles of the
    payment times, sums run within (account, block), and a running sum over
    each account's block totals (at most one row per block) stitches them.
    A busy account is thus spread over as many blocks as its payments span.
    """
    amount = F.col("data_amount")
    rows = payments.where(amount.isNotNull() & F.col("timestamp").isNotNull())
    legs = rows.select(
        "event_id", "event_type", "timestamp", "year", "month", "day",
        F.explode(
            F.array_distinct(
                F.array(
                    F.struct(F.col("data_to").alias("account")),
                    F.struct(F.col("data_from").alias("account")),
                )
            )
        ).alias("leg"),
        "data_to", "data_from", "data_amount",
    ).select(
        F.col("leg.account").alias("account"), "event_id", "event_type", "timestamp", "year", "month", "day",
        (
            F.when(F.col("data_to") == F.col("leg.account"), amount).otherwise(F.lit(0))
            - F.when(F.col("data_from") == F.col("leg.account"), amount).otherwise(F.lit(0))
        ).cast("decimal(11,2)").alias("delta"),
    ).where(F.col("account").isNotNull())
    legs = with_blocks(legs, "timestamp")
    order = [F.col("timestamp"), F.col("event_id").asc_nulls_first(), F.col("event_type"), F.col("year"), F.col("month"), F.col("day")]
    within = legs.withColumn(
        "_within",
        F.sum("delta").over(
            Window.partitionBy("account", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    totals = legs.groupBy("account", "_block").agg(F.sum("delta").alias("_total"))
    earlier = Window.partitionBy("account").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("account", "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    out = within.join(offsets, ["account", "_block"])
    return out.select(
        "account", "event_id", "event_type", "timestamp", "year", "month", "day", "delta",
        (F.col("_before") + F.col("_within")).cast("decimal(20,2)").alias("balance"),
    )
