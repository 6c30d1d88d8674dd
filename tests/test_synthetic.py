"""Seeded synthetic logs: shape, rules and independence from how work is split."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from eventlake.plans import loads, synthetic
from eventlake.registry import Registry

REG = Registry.default()
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_envelopes_are_fresh_uuid4s_with_registered_types(spark):
    env = synthetic.envelopes(spark, REG, 10, 4000).collect()
    assert len({r.event_id for r in env}) == 4000
    assert all(UUID4.match(r.event_id) for r in env)
    assert all(r.event_type in REG.domains[r.domain].event_types for r in env)
    share = sum(r.domain == "account" for r in env) / len(env)
    assert 0.45 < share < 0.55
    assert [r.event_id for r in synthetic.envelopes(spark, REG, 11, 5).collect()] != [r.event_id for r in env[:5]]


def test_rows_do_not_depend_on_the_number_of_tasks(spark):
    start = dt.datetime(2024, 10, 10, tzinfo=dt.timezone.utc)
    env = synthetic.envelopes(spark, REG, 123, 3000)
    one = synthetic.timeline(env.coalesce(1), 123, start, block=500).orderBy("row_id").collect()
    many = synthetic.timeline(env.repartition(7), 123, start, block=500).orderBy("row_id").collect()
    assert one == many


def test_timeline_starts_at_midnight_and_moves_forward_by_the_gaps(spark):
    start = dt.datetime(2024, 10, 10, tzinfo=dt.timezone.utc)
    rows = synthetic.timeline(synthetic.envelopes(spark, REG, 123, 1000), 123, start, block=64).orderBy("row_id").collect()
    assert rows[0].gap_seconds is None and rows[0].timestamp == "2024-10-10T00:00:00"
    times = [dt.datetime.fromisoformat(r.timestamp) for r in rows]
    for prev, cur, row in zip(times, times[1:], rows[1:]):
        assert 1 <= row.gap_seconds <= 120 and (cur - prev).total_seconds() == row.gap_seconds


def test_status_change_never_keeps_its_status(spark):
    rows = synthetic.account_payloads(spark, REG, 10, 3000).collect()
    for r in rows:
        assert 1 <= r.data_id <= 999_999 and r.data_reason.endswith(".")
        if r.event_type == "status-change":
            assert r.data_old_status in synthetic.STATUSES and r.data_new_status != r.data_old_status
        else:
            assert r.data_old_status is None
            assert r.data_new_status == {"account-open": "PENDING", "account-close": "CLOSED"}[r.event_type]


def test_payment_amounts_are_whole_cents_within_range(spark):
    rows = synthetic.transaction_payloads(spark, REG, 10, 2000).collect()
    assert all(0 <= r.data_amount <= 999 and abs(r.data_amount * 100 - round(r.data_amount * 100)) < 1e-6 for r in rows)
    assert all(1 <= v <= 999_999 for r in rows for v in (r.data_id, r.data_to, r.data_from))


def test_generated_log_keeps_null_keys_and_loads_every_row(spark, folder):
    lines = synthetic.event_lines(spark, REG, 10, 500, dt.date(2024, 10, 10))
    synthetic.write_event_log(lines, f"{folder}/raw")
    text = [r.value for r in spark.read.text(f"{folder}/raw").collect()]
    assert len(text) == 500
    assert any('"old_status":null' in t for t in text)
    events = spark.read.schema(REG.raw_schema()).json(f"{folder}/raw")
    results = loads.backfill_all(events, REG, {d: f"{folder}/{d}" for d in REG.domains})
    written = sum(loads.written_rows(spark, REG, r).count() for r in results.values())
    assert written == 500


def test_appended_batch_equals_the_tail_of_a_longer_run(spark, folder):
    start = dt.date(2024, 10, 10)
    synthetic.write_event_log(synthetic.event_lines(spark, REG, 5, 300, start), f"{folder}/log")
    first_files = sorted(p for p in os.listdir(f"{folder}/log"))
    last = spark.read.schema(synthetic.generated_schema()).json(f"{folder}/log").agg(F.max("timestamp")).collect()[0][0]
    last_time = dt.datetime.fromisoformat(last).replace(tzinfo=dt.timezone.utc)
    synthetic.write_event_log(synthetic.event_lines(spark, REG, 5, 300, start, 300, last_time), f"{folder}/log", "append")
    assert set(first_files) <= set(os.listdir(f"{folder}/log"))
    appended = sorted(r.value for r in spark.read.text(f"{folder}/log").collect())
    whole = sorted(r.value for r in synthetic.event_lines(spark, REG, 5, 600, start).collect())
    assert appended == whole
