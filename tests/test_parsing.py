"""Reading rules for raw event text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from eventlake.functions import amount_of, date_path, event_date, event_hour, instant, int_of, json_problem


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_event_date_takes_the_text_before_any_zone(spark):
    values = ["2024-03-01T23:30:00-05:00", "2024-03-01Tjunk", "2024-02-30T10:00:00", "not a time", "", "  ", None,
              "03/05/2024 10:00:00", "2024-03-29T06:40:32+05:30"]
    got = _one(spark, values, event_date)
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None, None, None, dt.date(2024, 3, 29)]


def test_event_hour(spark):
    assert _one(spark, ["2024-03-01T07:59:00", "2024-03-01T24:00:00", "2024-03-01", "2024-02-30T01:00:00"], event_hour) == [
        7, None, None, None]


def test_instant_reads_zoneless_text_as_utc_and_honours_offsets(spark):
    values = ["2024-03-01T01:02:03", "2024-03-01T23:30:00-05:00", "2024-04-22T07:03:29Z",
              "2024-03-20T08:33:04.671362", "2024-03-01Tjunk", "2024-02-30T10:00:00", None, "2024-03-01 01:02:03"]
    got = [None if v is None else v.replace(tzinfo=None) for v in _one(spark, values, instant)]
    assert got == [
        dt.datetime(2024, 3, 1, 1, 2, 3),
        dt.datetime(2024, 3, 2, 4, 30),
        dt.datetime(2024, 4, 22, 7, 3, 29),
        dt.datetime(2024, 3, 20, 8, 33, 4, 671362),
        None, None, None, None,
    ]


def test_instant_does_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-01T01:02:03",)], "v string")
        secs = df.select(F.unix_seconds(instant("v"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == int(dt.datetime(2024, 3, 1, 1, 2, 3, tzinfo=dt.timezone.utc).timestamp())


def test_int_of_rejects_fractions_words_and_overflow(spark):
    values = [" 42", "-1", "+7", "7.9", "x", "3000000000", "", None, "2147483647", "1e3", "5.0"]
    assert _one(spark, values, int_of) == [42, -1, 7, None, None, None, None, None, 2147483647, None, None]


def test_amount_of_rounds_half_up_from_exact_text(spark):
    values = ["1.005", "100000000", " 5.00", "7.1e2", "-12.50", "999.999", "abc", "", "0.1", None]
    got = _one(spark, values, amount_of)
    assert got == [Decimal("1.01"), None, Decimal("5.00"), Decimal("710.00"), Decimal("-12.50"),
                   Decimal("1000.00"), None, None, Decimal("0.10"), None]


def test_date_path_is_zero_padded(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),), (dt.date(2024, 10, 10),)], "d date")
    assert [r[0] for r in df.select(date_path("d")).collect()] == ["2024/03/05/", "2024/10/10/"]


def test_json_problem_classifies_lines(spark):
    # Made-up delivered lines, some deliberately broken, for the test.
    lines = ['{"a": 1}', '  {"a": {"b": [1, 2]}}  ', '{broken', '{"a":1}}}', '{"a":1} x', '', '   ', None,
             'null', '[1, 2]', '5', '"s"', '{"event_id": }', '{"a":1},{"b":2}', '[1,2]]']
    got = _one(spark, lines, json_problem)
    assert got == [None, None, "not_json", "not_json", "not_json", "empty", "empty", "empty",
                   "not_object", "not_object", "not_object", "not_object", "not_json", "not_json", "not_json"]


def test_cutoff_text_is_read_as_utc_whatever_the_session_zone(spark):
    from eventlake.functions.parsing import utc_literal

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        secs = spark.range(1).select(F.unix_seconds(utc_literal("2024-04-10 00:00:00"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == int(dt.datetime(2024, 4, 10, tzinfo=dt.timezone.utc).timestamp())


def test_nothing_may_follow_a_json_object(spark):
    # Deliberately broken lines, made up for the test.
    lines = ['{"a":1}', '{"a":1},0]', '{"a":1},0]xyz', '{"a":1}{', "[1]", " ", None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    found = [r[0] for r in df.orderBy("i").select(json_problem("line")).collect()]
    assert found == [None, "not_json", "not_json", "not_json", "not_object", "empty", "empty"]
