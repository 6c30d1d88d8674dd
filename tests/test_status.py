"""Status histories and as-of joins against a walk through the events one by one."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from eventlake.operators.asof import asof_join
from eventlake.plans import status

START = dt.datetime(2024, 3, 1)
ACCOUNTS = "data_id int, timestamp timestamp, event_id string, data_new_status string"


def _moment(rng, hours=50):
    """Mostly whole minutes, so that several events share an instant; now and then none at all."""
    return None if rng.random() < 0.02 else START + dt.timedelta(minutes=rng.randrange(hours * 60))


def _busy_log(seed):
    """Made-up account rows, two thirds of them of one account, with missing values and ties."""
    rng = random.Random(seed)
    return [
        (None if rng.random() < 0.02 else rng.choice([1, 1, 1, 1, 2, 3]), _moment(rng),
         rng.choice([None, *"abcdef"]), rng.choice([None, "OPEN", "OPEN", "CLOSED", "PENDING"]))
        for _ in range(3000)
    ]


def _periods(rows):
    """Each account's periods, by walking through its rows in order."""
    kept = [r for r in rows if r[0] is not None and r[1] is not None and r[3] is not None]
    out = []
    for account, own in groupby(sorted(kept, key=lambda r: r[:2]), key=lambda r: r[0]):
        mine = []
        for at, tied in groupby(own, key=lambda r: r[1]):
            new = max(tied, key=lambda r: (r[2] is not None, r[2] or "", r[3]))[3]
            if mine and mine[-1][1] == new:
                mine[-1][4] += 1
            else:
                if mine:
                    mine[-1][3] = at
                mine.append([account, new, at, None, 1])
        out += map(tuple, mine)
    return sorted(out, key=lambda p: (p[0], p[2]))


@pytest.mark.parametrize("stretch", [600, 3600, 10**7])
def test_periods_match_a_walk_through_each_account(spark, stretch):
    rows = _busy_log(stretch)
    got = status.account_status_history(spark.createDataFrame(rows, ACCOUNTS), stretch).collect()
    assert sorted((tuple(r) for r in got), key=lambda p: (p[0], p[2])) == _periods(rows)


def test_an_empty_account_table_has_no_periods(spark):
    assert status.account_status_history(spark.createDataFrame([], ACCOUNTS)).collect() == []


@pytest.mark.parametrize("stretch", [600, 3600])
def test_rows_get_the_value_valid_at_their_time(spark, stretch):
    rng = random.Random(stretch)
    values = {(rng.choice([1, 2]), START + dt.timedelta(minutes=rng.randrange(3000))): rng.choice("xyz") for _ in range(60)}
    rows = [(i, rng.choice([None, 1, 1, 1, 2, 9]), _moment(rng), "kept") for i in range(2000)]
    left = spark.createDataFrame(rows, "id int, key int, at timestamp, value string")
    right = spark.createDataFrame([(k, t, v) for (k, t), v in values.items()], "key int, since timestamp, value string")

    def valid(key, at):
        held = [(t, v) for (k, t), v in values.items() if k == key and at is not None and t <= at]
        return max(held)[1] if held else None

    got = asof_join(left, right, F.col("key"), F.col("at"), "held", stretch).collect()
    assert sorted(tuple(r) for r in got) == sorted(((*r, valid(r[1], r[2])) for r in rows), key=lambda r: r[0])


def test_a_column_of_the_rows_is_never_overwritten(spark):
    left = spark.createDataFrame([(1, START)], "key int, at timestamp")
    right = spark.createDataFrame([(1, START, "x")], "key int, since timestamp, value string")
    with pytest.raises(ValueError, match="already"):
        asof_join(left, right, F.col("key"), F.col("at"), "at")


def test_payment_accounts_are_read_like_account_ids(spark):
    history = spark.createDataFrame(
        [(42, "OPEN", START, START + dt.timedelta(days=1)), (42, "CLOSED", START + dt.timedelta(days=1), None)],
        "account_id int, status string, valid_from timestamp, valid_to timestamp")
    at = START + dt.timedelta(days=1)
    rows = [("a", START, " 0042", "x"), ("b", at, "42.0", "+42"), ("c", START - dt.timedelta(seconds=1), "42", None)]
    payments = spark.createDataFrame(rows, "event_id string, timestamp timestamp, data_from string, data_to string")
    got = status.payment_account_status(payments, history).collect()
    assert sorted((r.event_id, r.from_status, r.to_status) for r in got) == [("a", "OPEN", None), ("b", None, "CLOSED"), ("c", None, None)]
