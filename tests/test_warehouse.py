"""Catalog tables over the domain roots."""

from __future__ import annotations

from eventlake.plans import loads, warehouse
from eventlake.registry import Registry
from tests.events import account, log

REG = Registry.default()


def test_registered_table_sees_new_slices_after_a_refresh(spark, folder):
    root = f"{folder}/account"
    loads.backfill(log(spark, [account("a", "2024-03-01T01:00:00")]), REG, "account", root)
    name = warehouse.register_table(spark, "eventlake_test_wh", "account", root, REG.domain("account").flat_schema())
    assert spark.table(name).count() == 1
    loads.backfill(log(spark, [account("b", "2024-03-02T01:00:00")]), REG, "account", root)
    warehouse.refresh_partitions(spark, name)
    rows = spark.table(name).select("event_id", "day").collect()
    assert sorted((r.event_id, r.day) for r in rows) == [("a", 1), ("b", 2)]
    by_name = warehouse.slice_counts_by_name(spark, {"account": name}).collect()
    assert sorted((r.table_name, r.day, r.rows) for r in by_name) == [("account", 1, 1), ("account", 2, 1)]
