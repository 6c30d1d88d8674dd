"""Incremental merges, upserts, reloads and journal resumes."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from eventlake.plans import incremental, loads, requests
from eventlake.registry import Registry
from eventlake.sources import storage
from tests.events import account, log

REG = Registry.default()
EARLY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
LATE = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)
CUTOFF = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)


def _table(spark, root):
    return sorted(loads.read_domain_table(spark, REG, "account", root).collect())


def _store(spark, folder):
    root = f"{folder}/account"
    first = log(spark, [account("a", "2024-03-01T01:00:00", received=EARLY),
                        account("b", "2024-03-02T01:00:00", received=EARLY),
                        account("c", "2024-03-03T01:00:00", received=EARLY)])
    loads.backfill(first, REG, "account", root)
    return root


def test_merge_rewrites_only_touched_slices_and_reruns_to_the_same_table(spark, folder):
    root = _store(spark, folder)
    events = log(spark, [account("a", "2024-03-01T05:00:00", new="SUSPENDED", received=LATE),
                         account("d", "2024-03-04T01:00:00", received=LATE)])
    batch = incremental.slice_form(incremental.batch_rows(events, REG, "account", received_from=CUTOFF))
    result = incremental.merge_into_slices(spark, REG, "account", root, batch)
    assert sorted(result.slices) == [(2024, 3, 1, "status-change"), (2024, 3, 4, "status-change")]
    after = _table(spark, root)
    assert {r.event_id: r.data_new_status for r in after} == {"a": "SUSPENDED", "b": "CLOSED", "c": "CLOSED", "d": "CLOSED"}
    incremental.merge_into_slices(spark, REG, "account", root, batch)
    assert _table(spark, root) == after


def test_upsert_moves_an_event_to_its_new_slice_once(spark, folder):
    root = _store(spark, folder)
    events = log(spark, [account("b", "2024-03-05T01:00:00", received=LATE)])
    batch = incremental.slice_form(incremental.batch_rows(events, REG, "account", received_from=CUTOFF))
    moved = incremental.upsert_by_event_id(spark, REG, "account", root, batch)
    assert sorted(moved.slices) == [(2024, 3, 2, "status-change"), (2024, 3, 5, "status-change")]
    rows = _table(spark, root)
    assert sorted((r.event_id, r.day) for r in rows) == [("a", 1), ("b", 5), ("c", 3)]
    again = incremental.upsert_by_event_id(spark, REG, "account", root, batch)
    assert again.slices == [] and _table(spark, root) == rows


def _stop_half_way(monkeypatch, root, day):
    """Make the next replacement stop after it has removed one old slice."""

    def stop(spark, swap, table):
        shutil.rmtree(storage.slice_path(root, "status-change", day))
        raise InterruptedError("stopped between removing and replacing a slice")

    monkeypatch.setattr(storage, "_carry_out", stop)


def test_a_merge_that_stops_half_way_loses_nothing(spark, folder, monkeypatch):
    root = _store(spark, folder)
    batch = incremental.slice_form(incremental.batch_rows(
        log(spark, [account("d", "2024-03-01T05:00:00", received=LATE)]), REG, "account"))
    with monkeypatch.context() as patch:
        _stop_half_way(patch, root, dt.date(2024, 3, 1))
        with pytest.raises(InterruptedError):
            incremental.merge_into_slices(spark, REG, "account", root, batch)
    merged = [("a", 1), ("b", 2), ("c", 3), ("d", 1)]
    assert sorted((r.event_id, r.day) for r in _table(spark, root)) == merged
    incremental.merge_into_slices(spark, REG, "account", root, batch)
    assert storage.pending_swaps(spark, root) == []
    assert sorted((r.event_id, r.day) for r in spark.read.parquet(root).collect()) == merged


def test_a_later_load_is_not_undone_by_a_replacement_that_stopped(spark, folder, monkeypatch):
    root = _store(spark, folder)
    day = dt.date(2024, 3, 1)
    with monkeypatch.context() as patch:
        _stop_half_way(patch, root, day)
        with pytest.raises(InterruptedError):
            loads.load_day(log(spark, []), REG, "account", "status-change", day, root)
    assert [r.event_id for r in _table(spark, root)] == ["b", "c"]
    loads.backfill(log(spark, [account("z", "2024-03-01T01:00:00")]), REG, "account", root)
    assert sorted(r.event_id for r in _table(spark, root)) == ["b", "c", "z"]


def test_a_daily_load_that_fails_leaves_the_old_slice(spark, folder):
    root = _store(spark, folder)
    before = _table(spark, root)
    failing = log(spark, [account("x", "2024-03-01T01:00:00")]).withColumn("event_id", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        loads.load_day(failing, REG, "account", "status-change", "2024-03-01", root)
    assert _table(spark, root) == before


def test_resume_skips_committed_slices_and_a_second_resume_writes_nothing(spark, folder):
    events = log(spark, [account("a", "2024-03-01T01:00:00"), account("b", "2024-03-02T01:00:00"),
                         account("c", "2024-03-03T01:00:00")])
    journal = spark.createDataFrame(
        [(1, 9, "account", "status-change", dt.date(2024, 3, 1), "started", None, EARLY),
         (2, 9, "account", "status-change", dt.date(2024, 3, 1), "committed", 1, EARLY),
         (3, 9, "account", "status-change", dt.date(2024, 3, 2), "started", None, EARLY),
         (4, 9, "account", "status-change", dt.date(2024, 3, 2), "failed", None, EARLY),
         (5, 9, "account", "status-change", dt.date(2024, 3, 3), "started", None, EARLY)],
        incremental.JOURNAL_SCHEMA,
    )
    path = f"{folder}/journal"
    journal.write.parquet(path)
    roots = {"account": f"{folder}/account", "transaction": f"{folder}/transaction"}
    first = incremental.resume_backfill(spark, events, REG, path, roots)
    assert sorted((r.slice_date.day, r.rows) for r in first.collect()) == [(2, 1), (3, 1)]
    statuses = spark.read.parquet(path).where("journal_id > 5").groupBy("status").count().collect()
    assert sorted((r.status, r["count"]) for r in statuses) == [("committed", 2), ("started", 2)]
    assert incremental.resume_backfill(spark, events, REG, path, roots).count() == 0


def test_requests_validate_in_order(spark):
    rows = [(1, None, "payment-to", "2024-03-01", False), (2, "ledger", "payment-to", "2024-03-01", False),
            (3, "account", None, "2024-03-01", False), (4, "account", "payment-to", "2024-03-01", False),
            (5, "account", "status-change", " ", False), (6, "account", "status-change", "03/05/2024", False),
            (7, "account", "status-change", "2024-2-30", False), (8, "account", "status-change", "2024-3-5", False),
            (9, "account", "status-change", None, True)]
    df = spark.createDataFrame(rows, "request_id long, domain string, event_type string, load_date string, backfill boolean")
    got = {r.request_id: r.problem for r in requests.validate_requests(df, REG).collect()}
    assert got == {1: "missing_domain", 2: "unknown_domain", 3: "missing_event_type", 4: "type_not_in_domain",
                   5: "missing_date", 6: "invalid_date", 7: "invalid_date", 8: None, 9: None}


def test_request_queue_equals_running_requests_one_by_one(spark, folder):
    events = log(spark, [account("a", "2024-03-01T01:00:00"), account("b", "2024-03-02T01:00:00")])
    reqs = spark.createDataFrame(
        [(1, "account", "status-change", "2024-03-01", False), (2, "account", "status-change", "2024-03-09", False),
         (3, "account", "status-change", None, True), (4, "ledger", "x", None, True)],
        "request_id long, domain string, event_type string, load_date string, backfill boolean",
    )
    roots = {"account": f"{folder}/queue/account", "transaction": f"{folder}/queue/transaction"}
    out = {r.request_id: (r.status, r.slices, r.rows) for r in requests.run_requests(spark, reqs, events, REG, roots).collect()}
    assert out == {1: ("done", 1, 1), 2: ("done", 1, 0), 3: ("done", 2, 2), 4: ("rejected", 0, 0)}
    one = f"{folder}/one/account"
    loads.load_day(events, REG, "account", "status-change", "2024-03-01", one)
    loads.load_day(events, REG, "account", "status-change", "2024-03-09", one)
    loads.backfill(events, REG, "account", one, ["status-change"])
    assert _table(spark, roots["account"]) == _table(spark, one)
