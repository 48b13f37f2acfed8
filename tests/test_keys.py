"""Worked cases of the key functions, on rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sessionrec.functions import keys
from sessionrec.operators import clickstream as cs


def test_visit_id(spark):
    df = spark.createDataFrame([("12-3.4",), (None,), ("(not set)",), ("12.34",), ("1-234",)], "raw string")
    got = [r[0] for r in df.select(keys.visit_id(F.col("raw"))).collect()]
    assert got == ["GA1234", None, "GA(not set)", "GA1234", "GA1234"]


def test_normalize_segment(spark):
    df = spark.createDataFrame([("/ab-1/",), ("//a//",), ("/a b/",), (None,), ("/größe/",), ("/x/\n",), ("/",)],
                               "s string")
    spaced = [r[0] for r in df.select(keys.normalize_segment(F.col("s"), False)).collect()]
    stripped = [r[0] for r in df.select(keys.normalize_segment(F.col("s"), True)).collect()]
    assert spaced[:4] == ["AB_1", "/A/", "A B", None]
    assert spaced[4] == "GRÖSSE"
    assert spaced[5] == "X/\n"  # only a slash at the true end of text is removed
    assert spaced[6] == ""
    assert stripped[2] == "AB"


def test_key_validation(spark):
    df = spark.createDataFrame([("AB", "X_1"), ("A-B", "X"), ("", "X"), (None, "X"), ("AB", "a-b"), ("AB", "A_B"),
                                ("ÉA", "X"), ("A B", "X")], "b string, p string")
    got = [r[0] for r in df.select(keys.is_valid_brand(F.col("b")) & keys.is_valid_product(F.col("p"))).collect()]
    assert got == [True, False, False, False, False, True, False, False]


def test_minute_label_rounds_half_up_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1704153570000000,), (1704153569999999,), (0,), (-30000000,), (-30000001,)],
                                   "us long")
        got = [r[0] for r in df.select(keys.minute_label(F.col("us"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-01-02_00_00", "2024-01-01_23_59", "1970-01-01_00_00", "1970-01-01_00_00",
                   "1969-12-31_23_59"]


def test_parse_minute_label(spark):
    df = spark.createDataFrame([("2024-01-02_09_05",)], "v string")
    assert df.select(keys.parse_minute_label(F.col("v"))).first()[0] == 1704186300


def test_parse_minute_label_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2024-01-02_09_05",), ("2024-13-02_09_05",)], "v string")
    try:
        df.select(keys.parse_minute_label(F.col("v"))).collect()
    except Exception as exc:
        assert "minute" in str(exc).lower() or "parse" in str(exc).lower() or "datetime" in str(exc).lower()
    else:
        raise AssertionError("a malformed label must fail the job")


def test_recent_events_clamps_month_end(spark):
    rows = [(dt.date(2023, 2, 27),), (dt.date(2023, 2, 28),), (dt.date(2024, 2, 29),), (dt.date(2024, 3, 1),)]
    df = spark.createDataFrame(rows, "event_date date")
    kept = [r[0] for r in cs.recent_events(df, "2024-02-29").orderBy("event_date").collect()]
    assert kept == [dt.date(2023, 2, 28), dt.date(2024, 2, 29)]
