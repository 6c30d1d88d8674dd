"""Sinks: Parquet overwrite, JSON Lines event logs (round trip) and partitioned slices."""

from __future__ import annotations

import datetime as dt
import json
import os
from eventlake.plans import loads
from eventlake.registry import Registry
from eventlake.sources import sinks
from eventlake.sources.storage import write_slices
from tests.oracle import spark_rows

REG = Registry.default()
UTC = dt.timezone.utc

ROWS = [
    ("e1", dt.datetime(2024, 3, 1, 1, 2, 3, tzinfo=UTC), "account", "status-change", 42, "OPEN", "CLOSED", "Łódź café", 2024, 3, 1),
    ("e2", dt.datetime(2024, 3, 1, 23, 59, 59, 500000, tzinfo=UTC), "account", "account-open", None, None, "PENDING", None, 2024, 3, 1),
    ("e2", dt.datetime(2024, 3, 1, 23, 59, 59, 500000, tzinfo=UTC), "account", "account-open", None, None, "PENDING", None, 2024, 3, 1),
]
SCHEMA = ("event_id string, timestamp timestamp, domain string, event_type string, data_id int, data_old_status string, "
          "data_new_status string, data_reason string, year int, month int, day int")


def test_event_log_lines_keep_order_nulls_and_text(spark, folder):
    table = spark.createDataFrame(ROWS, SCHEMA)
    sinks.write_event_log(table, f"{folder}/log", ["id", "old_status", "new_status", "reason"])
    lines = sorted(r.line for r in sinks.read_event_log_lines(spark, f"{folder}/log").collect())
    assert len(lines) == 3
    first = json.loads(lines[0])
    assert list(first) == ["event_id", "timestamp", "domain", "event_type", "data"]
    assert list(first["data"]) == ["id", "old_status", "new_status", "reason"]
    assert first["timestamp"] == "2024-03-01T01:02:03" and first["data"]["id"] == 42
    assert "Łódź café" in lines[0] and " " not in lines[0].replace("Łódź café", "")
    assert json.loads(lines[1])["data"] == {"id": None, "old_status": None, "new_status": "PENDING", "reason": None}


def test_parquet_overwrite_replaces_and_leaves_no_marker(spark, folder):
    table = spark.createDataFrame(ROWS, SCHEMA)
    sinks.write_parquet_overwrite(table, f"{folder}/t")
    sinks.write_parquet_overwrite(table, f"{folder}/t")
    assert spark_rows(spark.read.parquet(f"{folder}/t")) == spark_rows(table)
    assert not any(n.startswith("_SUCCESS") for n in os.listdir(f"{folder}/t"))


def test_partitioned_write_replaces_only_present_slices(spark, folder):
    table = spark.createDataFrame(ROWS + [("e3", None, "account", "status-change", 1, "A", "B", "r", 2024, 4, 2)], SCHEMA)
    root = f"{folder}/account"
    write_slices(table, root)
    write_slices(spark.createDataFrame([("e9", None, "account", "status-change", 9, "A", "B", "r", 2024, 4, 2)], SCHEMA), root)
    back = loads.read_domain_table(spark, REG, "account", root)
    assert sorted(r.event_id for r in back.collect()) == ["e1", "e2", "e2", "e9"]
    assert back.columns == [f.name for f in spark.createDataFrame([], SCHEMA).schema.fields]
