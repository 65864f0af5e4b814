"""Delimited-line, number, time and JSON parsing on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.functions.delimited import parse_double, parse_int32, split_fields
from tideline.functions.time import parse_epoch_or_iso, parse_local_datetime_utc, wall_time
from tideline.plans import pairs, readings, summaries

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def test_split_drops_empty_pieces_and_ignores_quotes(spark):
    df = spark.createDataFrame([("a,,b",), (",a,b,c",), ('"a,b",c',), ("",), (None,), (",,,",)], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [["a", "b"], ["a", "b", "c"], ['"a', 'b"', "c"], [], None, []]


def test_parse_pairs_rejects_short_lines(spark):
    rows = [(1, T0, "a,,b"), (2, T0, ",a,b,c"), (3, None, '"a,b",c'), (4, T0, "a"), (5, T0, ""), (6, T0, None)]
    df = spark.createDataFrame(rows, "line_no long, event_time timestamp, line string")
    got = {r.line_no: (r.key, r.value, r.reason) for r in pairs.parse_pairs(df).collect()}
    assert got[1] == ("a", "b", None)
    assert got[2] == ("a", "b", None)
    assert got[3] == ('"a', 'b"', None)
    for n in (4, 5, 6):
        assert got[n] == (None, None, "too_few_fields")


@pytest.mark.parametrize("text,expected", [
    ("03", 3), ("-7", -7), ("+5", 5), ("1.5", None), (" 3", None), ("2147483648", None),
    ("2147483647", 2147483647), ("x", None), ("", None)])
def test_parse_int32(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(parse_int32(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("0.5", 0.5), ("-1e3", -1000.0), ("0.5f", 0.5), (" 2.5 ", 2.5), ("1.", 1.0), (".5", 0.5),
    ("Infinity", float("inf")), ("-Infinity", float("-inf")), ("nan", None), ("inf", None),
    ("abc", None), ("1e", None), ("0x10", None), ("", None)])
def test_parse_double(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_double(F.col("s"))).first()[0]
    assert got == expected


def test_parse_double_nan(spark):
    got = spark.createDataFrame([("NaN",)], "s string").select(parse_double(F.col("s"))).first()[0]
    assert got != got


def test_measurement_reasons_in_order(spark):
    rows = [(1, T0, "1,0.5,x,y"), (2, T0, "1.5,0.5,x"), (3, T0, "2,abc,x"), (4, T0, "2,0.1"), (5, T0, None),
            (6, T0, "x,nan,t")]
    df = spark.createDataFrame(rows, "line_no long, event_time timestamp, line string")
    got = {r.line_no: (r.category, r.point, r.text, r.reason) for r in readings.parse_measurements(df).collect()}
    assert got[1] == (1, 0.5, "x", None)
    assert got[2][3] == "bad_category"
    assert got[3][3] == "bad_point"
    assert got[4][3] == "too_few_fields"
    assert got[5][3] == "too_few_fields"
    assert got[6] == (None, None, None, "bad_category")


def test_summary_reasons_and_labels(spark):
    rows = [(1, 1, "2016-08-01 14:18:00,1,-9.3,3,0.3"), (2, 1, "2016-08-01 14:18:00,2,-2.3,1,0.3"),
            (3, 1, "2016-02-30 10:00:00,1,1,1,1"), (4, 1, "2016-08-01 14:18:00,01,x,1,1"),
            (5, 1, "2016-08-01 14:18:00,1,1,3.0,1"), (6, 1, "2016-08-01 14:18:00,1,1,1,abc"),
            (7, 1, "2016-08-01T14:18:00,1,1,1,1"), (8, 1, "a,b")]
    df = spark.createDataFrame(rows, "line_no long, batch_id long, line string")
    got = {r.line_no: r for r in summaries.parse_summaries(df).collect()}
    assert (got[1].category, got[1].sum, got[1]["count"], got[1].avg) == ("one", -9.3, 3, 0.3)
    assert got[1].date == dt.datetime(2016, 8, 1, 14, 18)
    assert got[2].category == "other"
    assert [got[n].reason for n in (3, 4, 5, 6, 7, 8)] == [
        "bad_date", "bad_sum", "bad_count", "bad_avg", "bad_date", "too_few_fields"]


@pytest.mark.parametrize("text,expected", [
    ("1704067201000", T0 + dt.timedelta(seconds=1)),
    ("2024-01-01T09:00:01.5+09:00", T0 + dt.timedelta(seconds=1.5)),
    ("2024-01-01T00:00:01Z", T0 + dt.timedelta(seconds=1)),
    ("-1", dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC)),
    ("2026-13-40T00:00:00Z", None), ("1.77e12", None), ("yesterday", None), ("", None),
    ("2024-01-01T00:00:01", None)])
def test_event_time_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_epoch_or_iso(F.col("s"))).first()[0]
    want = None if expected is None else expected.astimezone(UTC).replace(tzinfo=None)
    assert got == want


def test_local_datetime_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        df = spark.createDataFrame([("2024-01-01 15:00:00",)], "s string")
        got = df.select(F.unix_seconds(parse_local_datetime_utc(F.col("s")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2024, 1, 1, 15, tzinfo=UTC).timestamp())


def test_seoul_wall_time(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 15),)], "t timestamp")
    assert df.select(wall_time(F.col("t"), "Asia/Seoul")).first()[0] == dt.datetime(2024, 1, 2, 0, 0)
