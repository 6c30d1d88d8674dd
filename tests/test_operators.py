"""Filters, flattening, schema conformance and latest-version de-duplication."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from eventlake.operators import conform_schema, filter_event_date, filter_event_type, flatten_structs, latest_version
from eventlake.operators.ranks import values_at_ranks
from eventlake.registry import Registry

RAW = "event_id string, timestamp string, domain string, event_type string, data struct<id:string,amount:string>"


def test_filter_event_type_matches_exactly_and_each_argument_alone(spark):
    rows = [("a", "t", "transaction", "payment-to", None), ("b", "t", "transaction ", "payment-to", None),
            ("c", "t", "transaction", "Payment-To", None), ("d", "t", None, "payment-to", None),
            ("e", "t", "account", "payment-to", None)]
    df = spark.createDataFrame(rows, RAW)

    def ids(d):
        return sorted(r.event_id for r in d.collect())

    assert ids(filter_event_type(df, "transaction", "payment-to")) == ["a"]
    assert ids(filter_event_type(df, domain="transaction")) == ["a", "c"]
    assert ids(filter_event_type(df, event_type="payment-to")) == ["a", "b", "d", "e"]
    assert ids(filter_event_type(df)) == ["a", "b", "c", "d", "e"]


def test_filter_event_date_judges_the_text(spark):
    rows = [("a", "2024-03-01T23:30:00-05:00", "x", "y", None), ("b", "2024-03-02T00:10:00", "x", "y", None),
            ("c", "2024-03-01Tjunk", "x", "y", None), ("d", None, "x", "y", None)]
    df = spark.createDataFrame(rows, RAW)
    assert sorted(r.event_id for r in filter_event_date(df, "2024-03-01").collect()) == ["a", "c"]


def test_flatten_orders_columns_by_depth_and_keeps_arrays(spark):
    schema = "a struct<b: struct<c: int>, d: int>, e int, f array<struct<g: int>>"
    df = spark.createDataFrame([Row(a=Row(b=Row(c=1), d=2), e=3, f=[Row(g=4)]), Row(a=None, e=5, f=None)], schema)
    flat = flatten_structs(df)
    assert flat.columns == ["e", "f", "a_d", "a_b_c"]
    rows = flat.collect()
    assert (rows[0].e, rows[0].a_d, rows[0].a_b_c) == (3, 2, 1)
    assert (rows[1].a_d, rows[1].a_b_c) == (None, None)


def test_flatten_allows_dotted_names_and_rejects_collisions(spark):
    dotted = spark.createDataFrame([Row(**{"x.y": Row(z=1)})], "`x.y` struct<z: int>")
    assert flatten_structs(dotted).columns == ["x.y_z"]
    clash = spark.createDataFrame([(1, Row(b=2))], "a_b int, a struct<b: int>")
    with pytest.raises(ValueError, match="a_b"):
        flatten_structs(clash)


def test_conform_schema_casts_to_null_and_checks_missing_columns(spark):
    account = Registry.default().domain("account").flat_schema()
    df = spark.createDataFrame(
        [("e1", "2024-03-01T01:02:03", "account", "status-change", "x", "OPEN", "CLOSED", "why", "extra")],
        "event_id string, timestamp string, domain string, event_type string, data_id string, "
        "data_old_status string, data_new_status string, data_reason string, other string",
    )
    out = conform_schema(df, account)
    assert out.columns == [f.name for f in account.fields]
    assert out.schema == account
    row = out.collect()[0]
    assert row.data_id is None and row.timestamp.replace(tzinfo=None) == dt.datetime(2024, 3, 1, 1, 2, 3)
    with pytest.raises(ValueError, match="data_old_status"):
        conform_schema(df.drop("data_old_status"), account)
    assert conform_schema(df.drop("data_old_status"), account, on_missing="null").collect()[0].data_old_status is None


def _versions(spark, rows):
    return spark.createDataFrame(rows, "event_id string, timestamp timestamp, amount string, row_number int")


def test_latest_version_keeps_the_newest_and_breaks_ties_on_later_columns(spark):
    t1, t2 = dt.datetime(2024, 3, 1, 23, 59, 30), dt.datetime(2024, 3, 2, 0, 0, 30)
    rows = [("a", t1, "1.00", 7), ("a", t2, "1.00", 7),  # newer version wins
            ("b", t1, "1.00", 1), ("b", t1, "2.00", 1),  # tie: greater later column wins
            (None, t1, "x", 1), (None, t2, "y", 1),      # all null ids are one group
            ("c", None, "z", 1), ("c", t1, "w", 1)]      # a null timestamp loses
    for order in range(3):
        random.Random(order).shuffle(rows)
        got = {r.event_id: (r.timestamp, r.amount, r.row_number) for r in latest_version(_versions(spark, rows)).collect()}
        assert got == {"a": (t2, "1.00", 7), "b": (t1, "2.00", 1), None: (t2, "y", 1), "c": (t1, "w", 1)}


def test_latest_version_is_idempotent_and_keeps_a_column_named_like_a_helper(spark):
    t = dt.datetime(2024, 3, 1)
    df = _versions(spark, [("a", t, "1", 5), ("a", t, "1", 5), ("b", t, "2", 6)])
    once = latest_version(df)
    assert once.columns == df.columns
    assert sorted(once.collect()) == sorted(latest_version(once).collect())
    assert sorted(r.row_number for r in once.collect()) == [5, 6]


def test_latest_version_plan_limits_each_group_before_the_shuffle(spark):
    t = dt.datetime(2024, 3, 1)
    plan = latest_version(_versions(spark, [("a", t, "1", 1)]))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_blocks_keep_order_split_a_burst_and_grow_with_the_rows(spark):
    from eventlake.operators.blocks import with_blocks

    values = [5] * 200 + list(range(1000, 1400)) + [9999] * 3
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert {r._block for r in with_blocks(df, "v").collect()} == {0}
    rows = with_blocks(df, "v", block_rows=len(values) // 16).withColumnRenamed("_block", "b").collect()
    block = {}
    for r in rows:
        assert block.setdefault(r.v, r.b) == r.b
    ordered = [block[v] for v in sorted(block)]
    assert ordered == sorted(ordered)
    burst = [block[v] for v in range(1000, 1400)]
    assert len(set(burst)) >= 8


def test_values_at_ranks_match_sorted_groups(spark):
    rng = random.Random(3)
    groups = {"a": [rng.randrange(-10**15, 10**15) for _ in range(999)], "b": [5] * 40 + [6], "c": [-3]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v long")
    wanted = [(g, r) for g, vs in groups.items() for r in {0, len(vs) // 2, len(vs) - 1, len(vs)}]
    got = values_at_ranks(rows, ["g"], "v", spark.createDataFrame(wanted, "g string, rank long")).collect()
    assert {(r.g, r["rank"]): r.v for r in got} == {(g, r): sorted(groups[g])[r] for g, r in wanted if r < len(groups[g])}
