"""Daily loads and backfills into the partitioned domain tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from eventlake.plans import loads
from eventlake.registry import Registry
from tests.events import account, log, payment

REG = Registry.default()


def _table(spark, domain, root):
    return loads.read_domain_table(spark, REG, domain, root)


def test_backfill_keeps_an_event_in_each_slice_it_reaches(spark, folder):
    events = log(spark, [
        payment("p1", "2024-03-01T23:59:30"), payment("p1", "2024-03-02T00:00:30"),  # two dates
        payment("p2", "2024-03-01T10:00:00"), payment("p2", "2024-03-01T10:00:00", "payment-from"),  # two types
        payment("p3", "2024-03-01T10:00:00", amount="1.00"), payment("p3", "2024-03-01T10:00:00", amount="2.00"),
    ])
    result = loads.backfill(events, REG, "transaction", f"{folder}/transaction")
    rows = _table(spark, "transaction", result.root).collect()
    keys = sorted((r.event_id, r.event_type, r.day) for r in rows)
    assert keys == [("p1", "payment-to", 1), ("p1", "payment-to", 2), ("p2", "payment-from", 1),
                    ("p2", "payment-to", 1), ("p3", "payment-to", 1)]
    assert [str(r.data_amount) for r in rows if r.event_id == "p3"] == ["2.00"]
    assert sorted(result.slices) == [("payment-from", dt.date(2024, 3, 1)), ("payment-to", dt.date(2024, 3, 1)),
                                     ("payment-to", dt.date(2024, 3, 2))]


def test_backfill_skips_and_counts_undated_rows_and_reruns_identically(spark, folder):
    events = log(spark, [payment("a", "junk"), payment("b", "2024-03-05T01:00:00"), payment("c", None)])
    root = f"{folder}/transaction"
    first = loads.backfill(events, REG, "transaction", root)
    assert first.undated_rows == 2
    before = sorted(_table(spark, "transaction", root).collect())
    loads.backfill(events, REG, "transaction", root)
    assert sorted(_table(spark, "transaction", root).collect()) == before


def test_layout_is_key_value_directories_with_unpadded_numbers_and_no_markers(spark, folder):
    root = f"{folder}/account"
    loads.backfill(log(spark, [account("a", "2024-03-05T01:00:00")]), REG, "account", root)
    leaf = os.path.join(root, "year=2024", "month=3", "day=5", "event_type=status-change")
    assert os.path.isdir(leaf)
    assert not any(name.startswith("_SUCCESS") for _, _, names in os.walk(root) for name in names)


def test_domains_get_their_own_roots_and_types(spark, folder):
    events = log(spark, [account("a", "2024-03-05T01:00:00"), payment("p", "2024-03-05T01:00:00")])
    roots = {"account": f"{folder}/account", "transaction": f"{folder}/transaction"}
    loads.backfill_all(events, REG, roots)
    assert dict(_table(spark, "account", roots["account"]).dtypes)["data_id"] == "int"
    assert dict(_table(spark, "transaction", roots["transaction"]).dtypes)["data_id"] == "string"


def test_daily_load_empties_its_slice_and_backfill_leaves_absent_dates(spark, folder):
    root = f"{folder}/transaction"
    loads.backfill(log(spark, [payment("a", "2024-03-05T01:00:00"), payment("b", "2024-03-06T01:00:00")]),
                   REG, "transaction", root)
    nothing = log(spark, [payment("z", "2024-03-09T01:00:00")])
    loads.load_day(nothing, REG, "transaction", "payment-to", "2024-03-05", root)
    assert sorted(r.event_id for r in _table(spark, "transaction", root).collect()) == ["b"]
    loads.backfill(nothing, REG, "transaction", root)
    assert sorted(r.event_id for r in _table(spark, "transaction", root).collect()) == ["b", "z"]


@pytest.mark.parametrize(
    "domain, event_type, day",
    [("account", "payment-to", "2024-03-05"), ("ledger", "payment-to", "2024-03-05"),
     ("transaction", "payment-to", None), ("transaction", "payment-to", "2024-02-30")],
)
def test_daily_load_rejects_bad_arguments_before_touching_files(spark, folder, domain, event_type, day):
    root = f"{folder}/transaction"
    with pytest.raises(ValueError):
        loads.load_day(log(spark, [payment("a", "2024-03-05T01:00:00")]), REG, domain, event_type, day, root)
    assert not os.path.exists(root)


def test_date_text_decides_the_slice_and_instant_keeps_the_offset(spark, folder):
    root = f"{folder}/transaction"
    loads.backfill(log(spark, [payment("a", "2024-03-01T23:30:00-05:00"), payment("b", "2024-03-01Tjunk")]),
                   REG, "transaction", root)
    rows = {r.event_id: r for r in _table(spark, "transaction", root).collect()}
    assert (rows["a"].day, rows["b"].day) == (1, 1)
    assert rows["a"].timestamp.replace(tzinfo=None) == dt.datetime(2024, 3, 2, 4, 30)
    assert rows["b"].timestamp is None


def test_backfill_equals_a_daily_load_of_every_date(spark, folder):
    events = log(spark, [payment(f"p{i}", f"2024-03-0{1 + i % 3}T0{i % 9}:00:00", amount=str(i)) for i in range(12)]
                 + [payment("p1", "2024-03-02T05:00:00", amount="99")])
    loads.backfill(events, REG, "transaction", f"{folder}/all", ["payment-to"])
    for day in ("2024-03-01", "2024-03-02", "2024-03-03"):
        loads.load_day(events, REG, "transaction", "payment-to", day, f"{folder}/daily")
    assert sorted(_table(spark, "transaction", f"{folder}/all").collect()) == sorted(
        _table(spark, "transaction", f"{folder}/daily").collect()
    )


def test_hourly_backfill_keeps_versions_in_different_hours(spark, folder):
    events = log(spark, [payment("a", "2024-03-01T10:59:00"), payment("a", "2024-03-01T11:01:00")])
    result = loads.backfill(events, REG, "transaction", f"{folder}/hourly", ["payment-to"], hourly=True)
    rows = loads.written_rows(spark, REG, result).collect()
    assert sorted(r.hour for r in rows) == [10, 11]


def test_the_daily_run_reads_the_log_once_and_writes_five_slices(spark, folder):
    events = log(spark, [payment("a", "2024-03-05T01:00:00"), account("b", "2024-03-05T02:00:00")])
    roots = {"account": f"{folder}/account", "transaction": f"{folder}/transaction"}
    results = loads.load_date_all_types(events, REG, "2024-03-05", roots)
    assert sorted(results) == sorted(REG.pairs())
    counts = {k: loads.written_rows(spark, REG, r).count() for k, r in results.items()}
    assert counts[("transaction", "payment-to")] == 1 and counts[("account", "status-change")] == 1
    assert sum(counts.values()) == 2
    with pytest.raises(ValueError):
        loads.load_date_all_types(events, REG, "2024-13-01", roots)


def test_backfill_plan_scans_once_and_limits_before_the_shuffle(spark, tables):
    from eventlake.operators.typed import domain_rows, slice_rows
    from eventlake.sources.storage import read_table

    events = read_table(spark, tables, "event_log")
    plan = slice_rows(domain_rows(events, REG, "transaction"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(domain), EqualTo(domain,transaction)" in plan


def test_backfill_of_a_domain_without_rows_writes_nothing(spark, folder):
    result = loads.backfill(log(spark, [account("a", "2024-03-01T01:00:00")]), REG, "transaction", f"{folder}/tx")
    assert (result.slices, result.undated_rows) == ([], 0)
    assert _table(spark, "transaction", f"{folder}/tx").count() == 0


def test_reading_back_a_daily_load_lists_only_its_slice(spark, folder):
    root = f"{folder}/transaction"
    events = log(spark, [payment("a", "2024-03-01T01:00:00"), payment("b", "2024-03-02T01:00:00")])
    loads.backfill(events, REG, "transaction", root)
    result = loads.load_day(events, REG, "transaction", "payment-to", "2024-03-02", root)
    back = loads.written_rows(spark, REG, result)
    assert "PartitionFilters: [" in back._jdf.queryExecution().executedPlan().toString()
    assert [r.event_id for r in back.collect()] == ["b"]
