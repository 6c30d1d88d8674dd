"""The loader on a small log of two days, and properties of the latest version."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.functions import date_path
from eventlake.operators import filter_event_type, latest_version, typed_events
from eventlake.plans import loads
from eventlake.registry import Registry
from eventlake.sources.sinks import scan_range
from tests.events import account, log, payment

REG = Registry.default()


def _two_days(spark):
    """Invented events of two days: an account's life, and payments of which one was corrected twice."""
    return log(spark, [
        account("open-1", "2023-02-27T23:58:00", "account-open", old=None, new="PENDING"),
        payment("pay-9", "2023-02-28T06:30:00", "payment-to", amount="80.00"),
        account("change-4", "2023-02-28T07:00:05", "status-change", old="PENDING", new="OPEN"),
        payment("pay-9", "2023-02-28T06:45:00", "payment-to", amount="85.50"),
        payment("pay-2", "2023-02-28T08:00:00", "payment-from", amount="3.10"),
        payment("pay-9", "2023-02-28T06:40:00", "payment-to", amount="81.00"),
        account("change-5", "2023-02-28T21:15:00", "status-change", old="OPEN", new="SUSPENDED"),
        account("close-1", "2023-02-28T22:00:00", "account-close", old=None, new="CLOSED"),
    ])


def test_schemas_list_their_eight_columns_in_order():
    assert REG.domain("account").flat_schema().fieldNames() == [
        "event_id", "timestamp", "domain", "event_type", "data_id", "data_old_status", "data_new_status", "data_reason"]
    assert REG.domain("transaction").flat_schema().fieldNames() == [
        "event_id", "timestamp", "domain", "event_type", "data_id", "data_to", "data_from", "data_amount"]


def test_one_type_is_read_with_its_domain_schema(spark):
    events = _two_days(spark)
    changed = typed_events(filter_event_type(events, "account", "status-change"), REG.domain("account"))
    assert changed.schema == REG.domain("account").flat_schema()
    assert {(r.event_id, r.data_new_status) for r in changed.collect()} == {("change-4", "OPEN"), ("change-5", "SUSPENDED")}


def test_the_latest_correction_wins_whatever_the_arrival_order(spark):
    paid = typed_events(filter_event_type(_two_days(spark), "transaction", "payment-to"), REG.domain("transaction"))
    assert [(r.event_id, str(r.data_amount)) for r in latest_version(paid).collect()] == [("pay-9", "85.50")]


def test_date_path_pads_month_and_day(spark):
    df = spark.createDataFrame([(dt.date(2023, 2, 8),)], "d date")
    assert df.select(date_path("d")).collect()[0][0] == "2023/02/08/"


def test_range_scan_prunes_partitions(spark, folder):
    root = f"{folder}/account"
    loads.backfill(_two_days(spark), REG, "account", root)
    table = loads.read_domain_table(spark, REG, "account", root)
    scan = scan_range(table, "account-open", dt.date(2023, 2, 1), dt.date(2023, 2, 27))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "event_type" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.event_id for r in scan.collect()] == ["open-1"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3), st.sampled_from(["x", "y", None])),
                min_size=1, max_size=12))
def test_latest_version_ignores_order_and_is_idempotent(spark, rows):
    base = dt.datetime(2024, 3, 1)
    data = [(i, base + dt.timedelta(minutes=m) if m else None, v) for i, m, v in rows]
    df = spark.createDataFrame(data, "event_id string, timestamp timestamp, v string")
    once = sorted(map(tuple, latest_version(df).collect()), key=repr)
    again = sorted(map(tuple, latest_version(df.orderBy(F.rand(1))).collect()), key=repr)
    assert once == again
    assert sorted(map(tuple, latest_version(latest_version(df)).collect()), key=repr) == once
    assert len(once) == len({i for i, _, _ in rows})
