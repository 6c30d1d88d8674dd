"""Approximate and model-based analytics, checked against exact computations."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from eventlake import runs
from eventlake.plans import analytics
from eventlake.sources.storage import read_table
from tests.events import log, payment


def test_distinct_accounts_are_within_five_percent(spark, odd_tables):
    events = read_table(spark, odd_tables, "event_log")
    got = {r.event_date: r.accounts for r in analytics.approx_distinct_accounts_daily(events).collect()}
    exact = {
        r.d: r.n
        for r in events.select(F.expr("try_to_date(substring(timestamp, 1, 10), 'yyyy-MM-dd')").alias("d"),
                               F.col("timestamp").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}").alias("ok"), "data.id")
        .where("ok AND d IS NOT NULL AND id IS NOT NULL")
        .groupBy("d").agg(F.count_distinct("id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_are_within_one_percent_of_rank(spark, tables):
    payments = runs._payments(spark, tables)
    amounts = {}
    for r in payments.where("data_amount IS NOT NULL").select("event_type", "data_amount").collect():
        amounts.setdefault(r.event_type, []).append(float(r.data_amount))
    for r in analytics.approx_amount_quantiles(payments).collect():
        values = sorted(amounts[r.event_type])
        n = len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = values[max(0, int(q * n - 0.01 * n) - 1)], values[min(n - 1, int(q * n + 0.01 * n))]
            assert lo <= est <= hi


def test_heavy_accounts_match_exact_counts(spark, odd_tables):
    events = read_table(spark, odd_tables, "event_log")
    total = events.count()
    exact = {r.id: r["count"] for r in events.groupBy("data.id").count().collect() if r.id is not None}
    got = {r.account: r.rows for r in analytics.approx_heavy_accounts(events).collect()}
    assert {a for a, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[a] >= 0.009 * total and abs(got[a] - exact[a]) <= 0.001 * total for a in got)


def test_heavy_accounts_with_few_counters_still_bound_the_error(spark):
    rows = [payment(f"e{i}", "2024-03-01T00:00:00", to="x") for i in range(10)]
    events = log(spark, rows * 30).repartition(4)
    got = {r.account: r.rows for r in analytics.approx_heavy_accounts(events, share=0.01, counters=3).collect()}
    assert abs(got["1"] - 300) <= 300 / 4


def test_sample_is_repeatable_whatever_the_split(spark, tables):
    payments = runs._payments(spark, tables)
    key = ["event_type", "year", "month", "day", "event_id"]
    one = sorted(map(tuple, analytics.sample_rows(payments.coalesce(1), 0.2, 7, key).collect()), key=repr)
    many = sorted(map(tuple, analytics.sample_rows(payments.repartition(9), 0.2, 7, key).collect()), key=repr)
    assert one == many and len(set(one)) == len(one)
    n = payments.count()
    sd = (n * 0.2 * 0.8) ** 0.5
    assert abs(len(one) - 0.2 * n) <= 4 * sd


def test_anomaly_scores_match_median_and_mad(spark):
    amounts = ["10.00", "11.00", "12.00", "10.50", "11.50", "95.00"]
    rows = [payment(f"a{i}", f"2024-03-0{i + 1}T00:00:00", amount=a) for i, a in enumerate(amounts)]
    table = spark.createDataFrame(
        [(r[0], r[3], "1", r[4][6]) for r in rows], "event_id string, event_type string, data_id string, amount string"
    ).select("event_id", "event_type", F.lit(2024).alias("year"), F.lit(3).alias("month"), F.lit(1).alias("day"),
             "data_id", F.col("amount").cast("decimal(10,2)").alias("data_amount"))
    out = {r.event_id: r for r in analytics.payment_amount_anomalies(table).collect()}
    values = [float(a) for a in amounts]
    med = statistics.median_low(values)
    mad = statistics.median_low([abs(v - med) for v in values])
    for i, v in enumerate(values):
        assert abs(out[f"a{i}"].score - 0.6745 * (v - med) / mad) < 1e-9
    assert [k for k, r in out.items() if r.anomaly] == ["a5"]


def test_forecast_beats_repeating_the_last_week(spark):
    draw = random.Random(7)
    start = dt.date(2024, 3, 1)
    counts = {
        (f"type-{k}", start + dt.timedelta(days=i)): 100 + 20 * (i % 7) + draw.randint(-15, 15) for k in range(30) for i in range(84)
    }
    end = start + dt.timedelta(days=77)
    known = [(*key, n) for key, n in counts.items() if key[1] < end]
    df = spark.createDataFrame(known, "event_type string, event_date date, events long")
    got = {(r.event_type, r.forecast_date): r.forecast for r in analytics.daily_volume_forecast(df).collect()}
    held_out = {key: n for key, n in counts.items() if key[1] >= end}
    assert got.keys() == held_out.keys()
    error = sum(abs(got[key] - n) for key, n in held_out.items())
    assert error < sum(abs(counts[name, day - dt.timedelta(days=7)] - n) for (name, day), n in held_out.items())


def test_balance_timeline_matches_a_running_sum(spark, tables):
    from decimal import Decimal

    payments = runs._payments(spark, tables)
    rows = payments.where("data_amount IS NOT NULL AND timestamp IS NOT NULL").collect()
    legs = {}
    for r in rows:
        for account in {r.data_to, r.data_from} - {None}:
            delta = (r.data_amount if r.data_to == account else 0) - (r.data_amount if r.data_from == account else 0)
            legs.setdefault(account, []).append(((r.timestamp, r.event_id or "", r.event_type, r.year, r.month, r.day), delta))
    want = {}
    for account, items in legs.items():
        total = Decimal("0")
        for key, delta in sorted(items, key=lambda x: x[0]):
            total += delta
            want[(account, key[1], key[2], key[3], key[4], key[5])] = total
    got = {(r.account, r.event_id or "", r.event_type, r.year, r.month, r.day): r.balance
           for r in analytics.account_balance_timeline(payments).collect()}
    assert got == want
