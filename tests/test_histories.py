"""Generated account histories are coherent, seeded and of the wanted size."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from eventlake.plans import histories
from eventlake.registry import Registry

REG = Registry.default()
START = dt.date(2024, 10, 10)


def _events(spark, n, seed=5, parts=None):
    lines = histories.history_lines(spark, REG, seed, n, START)
    lines = lines.repartition(parts) if parts else lines
    return [json.loads(r.value) for r in lines.orderBy("row_id").collect()]


@pytest.mark.parametrize("n", [8, 9, 31, 60, 2000, 7013])
def test_every_event_follows_from_those_before_it(spark, n):
    events = _events(spark, n)
    assert len(events) == len({e["event_id"] for e in events}) == n
    assert min(e["timestamp"] for e in events) >= START.isoformat()
    own = defaultdict(list)
    for e in events:
        if e["domain"] == "account":
            own[e["data"]["id"]].append((e["timestamp"], e["event_type"], e["data"]))
    opened, closed = {}, {}
    for account, steps in own.items():
        steps.sort(key=lambda s: s[0])
        assert len({s[0] for s in steps}) == len(steps)
        held = None
        for number, (at, kind, data) in enumerate(steps):
            assert data["old_status"] == held and data["reason"]
            held = data["new_status"]
            if number == 0:
                assert (kind, held) == ("account-open", "PENDING")
                opened[account] = at
            elif kind == "account-close":
                assert held == "CLOSED" and number == len(steps) - 1
                closed[account] = at
            else:
                assert kind == "status-change" and held != data["old_status"] and held in histories.STATUSES
    payments = [e for e in events if e["domain"] == "transaction"]
    for e in payments:
        data = e["data"]
        assert data["to"] != data["from"]
        assert data["id"] == data["to" if e["event_type"] == "payment-to" else "from"]
        assert 0 <= data["amount"] <= 999 and round(data["amount"] * 100, 6).is_integer()
        for side in ("to", "from"):
            assert opened[data[side]] < e["timestamp"] < closed.get(data[side], "9999")
    assert len(payments) == n // 2
    if n >= 2000:
        assert min(Counter(e["event_type"] for e in events).values()) >= 0.05 * n


def test_the_log_depends_on_the_seed_alone(spark):
    assert _events(spark, 200) == _events(spark, 200, parts=7)
    assert _events(spark, 200) != _events(spark, 200, seed=6)


def test_tiny_logs_have_one_account_and_no_payments(spark):
    assert _events(spark, 0) == []
    assert [e["event_type"] for e in _events(spark, 3)] == ["account-open", "status-change", "status-change"]


def test_a_log_needs_its_event_types_registered(spark):
    with pytest.raises(ValueError, match="account-close"):
        histories.history_lines(spark, Registry.from_kinds([("account-open", "account", ["id"])] + [("status-change", "account", ["id"])]), 1, 5, START)
