"""Streaming jobs over small logs delivered as files, checked against batch and brute force."""

from __future__ import annotations

import datetime as dt
import random

from eventlake.operators.blocks import with_blocks
from eventlake.plans import loads
from eventlake.registry import Registry
from eventlake.streaming import jobs, lateness
from tests.events import LOG_SCHEMA, account, log, payment
from tests.oracle import spark_rows

REG = Registry.default()
UTC = dt.timezone.utc


def _deliver(df, folder, parts):
    for part in parts:
        df.where(part).coalesce(1).write.mode("append").parquet(folder)


def _log(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        day = 1 + i % 4
        arrived = dt.datetime(2024, 3, day, 12, tzinfo=UTC) + dt.timedelta(days=rng.choice([0, 0, 0, 3]), seconds=i)
        make = payment if i % 2 else account
        rows.append(make(f"e{i % 25}", f"2024-03-0{day}T0{i % 10}:00:00", received=arrived))
    rows.append(payment(None, "2024-03-02T01:00:00", received=dt.datetime(2024, 3, 9, tzinfo=UTC)))
    rows.append(payment("bad", "junk", received=dt.datetime(2024, 3, 9, tzinfo=UTC)))
    return log(spark, rows)


def test_stream_load_with_restart_equals_backfill(spark, folder):
    events = _log(spark)
    source = f"{folder}/source"
    roots = {d: f"{folder}/stream/{d}" for d in REG.domains}
    _deliver(events, source, ["received_at < '2024-03-04'"])
    jobs.run_load_stream(jobs.file_stream(spark, source, LOG_SCHEMA), REG, roots, f"{folder}/work", f"{folder}/ck")
    _deliver(events, source, ["received_at >= '2024-03-04'"])
    jobs.run_load_stream(jobs.file_stream(spark, source, LOG_SCHEMA), REG, roots, f"{folder}/work", f"{folder}/ck")
    batch = {d: f"{folder}/batch/{d}" for d in REG.domains}
    loads.backfill_all(events, REG, batch)
    for d in REG.domains:
        assert spark_rows(loads.read_domain_table(spark, REG, d, roots[d])) == spark_rows(
            loads.read_domain_table(spark, REG, d, batch[d])
        )
    assert spark.read.parquet(f"{folder}/work/quarantine").count() == 1


def test_stream_slice_counts_survive_a_restart(spark, folder):
    events = _log(spark)
    source, out, ck = f"{folder}/source", f"{folder}/counts", f"{folder}/ck"
    _deliver(events, source, ["received_at < '2024-03-04'"])
    jobs.run_slice_counts_stream(jobs.file_stream(spark, source, LOG_SCHEMA), REG, out, ck)
    _deliver(events, source, ["received_at >= '2024-03-04'"])
    jobs.run_slice_counts_stream(jobs.file_stream(spark, source, LOG_SCHEMA), REG, out, ck)
    got = {(r.domain, r.event_type, r.event_date): r.events for r in spark.read.parquet(out).collect()}
    want = {}
    for r in events.collect():
        if r.event_type not in REG.domains.get(r.domain, REG.domain("account")).event_types or r.timestamp == "junk":
            continue
        key = (r.domain, r.event_type, dt.date.fromisoformat(r.timestamp[:10]))
        want.setdefault(key, set()).add(r.event_id)
    assert got == {k: len(v) for k, v in want.items()}


def _brute_late(rows, hours=24):
    timed = []
    for r in rows:
        ts = r.timestamp
        if ts is None or len(ts) != 19:
            continue
        timed.append((r, dt.datetime.fromisoformat(ts).replace(tzinfo=UTC)))
    out = []
    for r, t in timed:
        earlier = [u for s, u in timed if s.received_at < r.received_at]
        if earlier and (max(earlier) - t).total_seconds() > hours * 3600:
            out.append((r.event_id, int((max(earlier) - t).total_seconds())))
    return sorted(out)


def test_late_rows_match_a_brute_force_scan(spark):
    rng = random.Random(3)
    rows = []
    for i in range(80):
        arrived = dt.datetime(2024, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=rng.randrange(0, 6000))
        event = arrived - dt.timedelta(hours=rng.choice([0, 1, 20, 30, 70]))
        rows.append(payment(f"e{i}", event.strftime("%Y-%m-%dT%H:%M:%S"), received=arrived))
    rows.append(payment("tie", "2024-03-01T00:00:00", received=dt.datetime(2024, 3, 1, tzinfo=UTC)))
    events = log(spark, rows)
    got = sorted((r.event_id, r.lateness_seconds) for r in lateness.late_rows(events).collect())
    assert got == _brute_late(events.collect())


def test_hourly_totals_stream_sets_late_rows_aside(spark, folder):
    arrive = dt.datetime(2024, 3, 5, tzinfo=UTC)
    rows = [
        payment("a", "2024-03-01T10:15:00", amount="1.00", received=dt.datetime(2024, 3, 1, 10, 16, tzinfo=UTC)),
        payment("a", "2024-03-01T10:20:00", amount="2.00", received=dt.datetime(2024, 3, 1, 10, 21, tzinfo=UTC)),
        payment("b", "2024-03-01T10:40:00", amount="5.00", received=dt.datetime(2024, 3, 1, 10, 41, tzinfo=UTC)),
        payment("c", "2024-03-04T09:00:00", amount="7.00", received=arrive),
        payment("d", "2024-03-01T11:00:00", amount="9.00", received=arrive + dt.timedelta(hours=1)),  # late
    ]
    events = log(spark, rows)
    source = f"{folder}/source"
    _deliver(events, source, ["received_at < '2024-03-02'", "received_at >= '2024-03-02'"])
    paths = jobs.HourlyTotalsPaths(f"{folder}/acc", f"{folder}/late", f"{folder}/marks", f"{folder}/totals")
    jobs.run_hourly_totals_stream(jobs.file_stream(spark, source, LOG_SCHEMA), REG, paths, f"{folder}/ck")
    jobs.flush_hourly_totals(spark, paths)
    got = sorted((r.window_start.hour, r.window_start.day, r.payments, str(r.amount)) for r in jobs.read_hourly_totals(spark, paths).collect())
    assert got == [(9, 4, 1, "7.00"), (10, 1, 2, "7.00")]
    assert [r.event_id for r in spark.read.parquet(paths.late).collect()] == ["d"]


def test_hourly_totals_stream_adds_one_file_to_a_day(spark, folder, monkeypatch):
    start = dt.datetime(2024, 3, 1, tzinfo=UTC)
    times = [start + dt.timedelta(hours=i) for i in range(48)]
    events = log(spark, [payment(f"e{i}", t.strftime("%Y-%m-%dT%H:%M:%S"), received=t) for i, t in enumerate(times)])
    _deliver(events, f"{folder}/source", ["true"])
    monkeypatch.setattr(lateness, "with_blocks", lambda rows, column: with_blocks(rows, column, block_rows=6))
    paths = jobs.HourlyTotalsPaths(f"{folder}/acc", f"{folder}/late", f"{folder}/marks", f"{folder}/totals")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small rows stay spread over tasks, as large ones do
    try:
        jobs.run_hourly_totals_stream(jobs.file_stream(spark, f"{folder}/source", LOG_SCHEMA), REG, paths, f"{folder}/ck")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    accepted = spark.read.parquet(paths.accepted)
    assert accepted.count() == 48
    assert len(accepted.inputFiles()) == 2


def test_json_ingest_processes_each_file_once_across_a_restart(spark, folder):
    # Made-up delivered lines, one broken, for the test.
    lines = [(1, "f1", 1, '{"event_id": "a", "domain": "account", "data": {"id": 5}}'),
             (2, "f1", 2, "{broken"),
             (3, "f2", 1, '{"event_id": "b", "domain": "transaction", "data": {"amount": 2.5}}'),
             (4, "f3", 1, '{"event_id": "a", "domain": "account", "data": {"id": 5}}')]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")
    source = f"{folder}/source"
    def ingest():
        stream = jobs.file_stream(spark, source, df.schema)
        jobs.run_json_ingest_stream(stream, REG, f"{folder}/raw", f"{folder}/bad", f"{folder}/ck")

    _deliver(df, source, ["file_name = 'f1'", "file_name = 'f2'"])
    ingest()
    _deliver(df, source, ["file_name = 'f3'"])
    ingest()
    raw = spark.read.parquet(f"{folder}/raw").collect()
    assert sorted((r.line_id, r.event_id, r.data_id, r.data_amount) for r in raw) == [
        (1, "a", "5", None), (3, "b", None, "2.5"), (4, "a", "5", None)]
    assert [r.line_id for r in spark.read.parquet(f"{folder}/bad").collect()] == [2]
