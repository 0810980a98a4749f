"""Strict parsers: malformed text becomes NULL, never an error."""

from __future__ import annotations

import datetime as dt

from fleetmart.functions.parsing import is_json_object, plain_decimal, plain_integer, strict_date, utc_timestamp


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_plain_decimal(spark):
    values = ["972.24", "-5.00", "+3", ".5", "NaN", "1,234.50", "abc", "", "12.5.1", "N/A", None, " 7.5"]
    got = _one(spark, plain_decimal, values)
    assert got == [972.24, -5.0, 3.0, 0.5, None, None, None, None, None, None, None, None]


def test_plain_decimal_trimmed(spark):
    assert _one(spark, lambda c: plain_decimal(c, trim=True), ["  10.20 ", "fast", "-"]) == [10.2, None, None]


def test_plain_integer(spark):
    values = [" 1800", "01", "63.7", "abc", "", None, "99999999999"]
    assert _one(spark, lambda c: plain_integer(c, "int"), values) == [1800, 1, None, None, None, None, None]


def test_strict_date(spark):
    values = ["2025-02-28", "2025-02-30", "31/12/2025", "20250607", "", "2025-2-3", " 2025-01-01", None]
    got = _one(spark, strict_date, values)
    assert got == [dt.date(2025, 2, 28)] + [None] * 7


def test_utc_timestamp_is_independent_of_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Guatemala")
        df = spark.createDataFrame([("2025-11-14 08:00:03",), ("2025-11-14 25:61:00",), ("soon",)], "v string")
        out = df.select(utc_timestamp("v").alias("t")).selectExpr("unix_seconds(t) AS s").collect()
        assert [r["s"] for r in out] == [1763107203, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_json_object_check(spark):
    values = ['{"a":1}', ' {"a":1} ', '{"a":1', "{broken", '{"a":1} x', "[1,2]", "", None]
    assert _one(spark, is_json_object, values) == [True, True, False, False, False, False, False, False]
