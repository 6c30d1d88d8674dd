"""Compaction, account purges and migration: contents kept, stops survived, reruns without effect."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlake.plans import loads, maintenance, migration
from eventlake.registry import Registry
from eventlake.sources import storage

REG = Registry.default()
CUTOFF = dt.datetime(2024, 3, 15)


def _at(day):
    return dt.datetime(2024, 3, day, 12)


def _account_rows(spark, rows):
    """(event_id, day, type, account) as stored account rows."""
    full = [(e, _at(d), "account", t, a, None, "OPEN", "made-up reason", 2024, 3, d) for e, d, t, a in rows]
    return spark.createDataFrame(full, loads.read_domain_table(spark, REG, "account", "/nowhere").schema)


def _payment_rows(spark, rows):
    full = [(e, _at(d), "transaction", "payment-to", a, a, "8", None, 2024, 3, d) for e, d, a in rows]
    return spark.createDataFrame(full, loads.read_domain_table(spark, REG, "transaction", "/nowhere").schema)


def _table(spark, domain, root):
    return sorted(loads.read_domain_table(spark, REG, domain, root).collect(), key=str)


def _files(spark, root):
    return {r.path: r.length for r in storage.data_files(spark, root).collect()}


def _scattered(spark, folder):
    """A slice in six files with repeated rows, and one already in a single file."""
    root = f"{folder}/account"
    many = _account_rows(spark, [("a", 1, "status-change", None)] * 30 + [(str(i), 1, "status-change", i) for i in range(300)])
    for table in (many.repartition(6), _account_rows(spark, [("z", 2, "account-open", 1)])):
        table.write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(*storage.SLICE_COLUMNS).parquet(root)
    return root


def test_compaction_rewrites_only_slices_that_gain_and_then_nothing(spark, folder):
    root = _scattered(spark, folder)
    before, files = _table(spark, "account", root), _files(spark, root)
    done = maintenance.compact_slices(spark, REG, "account", root).collect()
    assert [(r.day, r.event_type, r.files_before) for r in done] == [(1, "status-change", 6)]
    after = _files(spark, root)
    assert _table(spark, "account", root) == before and len(after) == 2
    assert {p for p in files if "day=2" in p} <= set(after)
    assert maintenance.compact_slices(spark, REG, "account", root).collect() == []
    assert _files(spark, root) == after


def test_files_keep_to_the_target_size(spark, folder):
    root = _scattered(spark, folder)
    before, total = _table(spark, "account", root), sum(n for p, n in _files(spark, root).items() if "day=1" in p)
    maintenance.compact_slices(spark, REG, "account", root, target_bytes=total // 3 + 1)
    left = [n for p, n in _files(spark, root).items() if "day=1" in p]
    assert 1 < len(left) <= 3 and _table(spark, "account", root) == before
    assert maintenance.compact_slices(spark, REG, "account", root, target_bytes=total // 3 + 1).collect() == []


def test_a_compaction_that_stops_half_way_loses_and_repeats_nothing(spark, folder, monkeypatch):
    root = _scattered(spark, folder)
    before = _table(spark, "account", root)

    def stop(*args):
        raise InterruptedError("stopped before the slice was replaced")

    with monkeypatch.context() as patch:
        patch.setattr(storage, "_overwrite_slices", stop)
        with pytest.raises(InterruptedError):
            maintenance.compact_slices(spark, REG, "account", root)
    assert _table(spark, "account", root) == before
    maintenance.compact_slices(spark, REG, "account", root)
    assert _table(spark, "account", root) == before and len(_files(spark, root)) == 2


def test_compacting_a_table_that_does_not_exist_does_nothing(spark, folder):
    assert maintenance.compact_slices(spark, REG, "account", f"{folder}/none").collect() == []


def _stores(spark, folder):
    """Account 1 closed early, 2 closed late, 3 reopened after its closing."""
    roots = f"{folder}/account", f"{folder}/transaction"
    accounts = [("a", 1, "account-open", 1), ("b", 5, "account-close", 1), ("c", 1, "account-open", 2), ("d", 20, "account-close", 2),
                ("e", 2, "account-close", 3), ("f", 3, "status-change", 3), ("g", 5, "account-close", None)]
    storage.write_slices(_account_rows(spark, accounts), roots[0])
    storage.write_slices(_payment_rows(spark, [("p", 2, " 01"), ("q", 2, "2"), ("r", 4, "1"), ("s", 2, None)]), roots[1])
    return roots


PURGED = [("account", "account-close", 5, 1, 1), ("account", "account-open", 1, 1, 1),
          ("transaction", "payment-to", 2, 1, 2), ("transaction", "payment-to", 4, 1, 0)]


def _report(df):
    return sorted((r.domain, r.event_type, r.day, r.deleted_rows, r.kept_rows) for r in df.collect())


def test_a_purge_deletes_closed_accounts_once_and_removes_empty_slices(spark, folder):
    roots = _stores(spark, folder)
    assert _report(maintenance.purge_closed_accounts(spark, REG, *roots, CUTOFF)) == PURGED
    assert [r.event_id for r in _table(spark, "account", roots[0])] == ["c", "d", "e", "f", "g"]
    assert sorted(r.event_id for r in _table(spark, "transaction", roots[1])) == ["q", "s"]
    assert not os.path.exists(storage.slice_path(roots[1], "payment-to", dt.date(2024, 3, 4)))
    assert _report(maintenance.purge_closed_accounts(spark, REG, *roots, CUTOFF)) == []


def test_a_purge_that_stops_between_the_tables_is_completed_by_the_next(spark, folder, monkeypatch):
    roots = _stores(spark, folder)
    replace = maintenance.replace_slices

    def only_payments(content, root, slices):
        if root == roots[0]:
            raise InterruptedError("stopped after the payments")
        replace(content, root, slices)

    with monkeypatch.context() as patch:
        patch.setattr(maintenance, "replace_slices", only_payments)
        with pytest.raises(InterruptedError):
            maintenance.purge_closed_accounts(spark, REG, *roots, CUTOFF)
    assert _report(maintenance.purge_closed_accounts(spark, REG, *roots, CUTOFF)) == PURGED[:2]


def _tree(spark, folder, event_type="account-open"):
    rows = _account_rows(spark, [("a", 7, "account-open", 5), ("a", 7, "account-open", 5)]).withColumn("timestamp", F.lit(None).cast("timestamp"))
    rows.drop("year", "month", "day").write.parquet(f"{folder}/tree/2024/03/07/{event_type}")
    _payment_rows(spark, [("p", 9, "x1")]).drop("year", "month", "day").write.parquet(f"{folder}/tree/2024/03/10/payment-to")
    return f"{folder}/tree", {d: f"{folder}/{d}" for d in REG.domains}


def test_a_date_tree_is_split_by_domain_with_dates_from_its_folders(spark, folder):
    tree, roots = _tree(spark, folder)
    for _ in range(2):
        migration.migrate_date_tree(spark, REG, tree, roots)
        rows = migration.all_domains(spark, REG, roots).collect()
        assert sorted((r.event_id, r.data_id, r.year, r.month, r.day) for r in rows) == [
            ("a", "5", 2024, 3, 7), ("a", "5", 2024, 3, 7), ("p", "x1", 2024, 3, 10)]


def test_unregistered_folders_stop_a_migration_before_it_writes(spark, folder):
    tree, roots = _tree(spark, folder, "account-merge")
    with pytest.raises(ValueError, match="account-merge"):
        migration.migrate_date_tree(spark, REG, tree, roots)
    assert not any(os.path.exists(r) for r in roots.values())
