"""Numbers of any size or spelling: kept, or set aside where they can be seen."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetmart.functions.exact import MEASURE_SCALE, MONEY_SCALE, rounded_mean, rounded_sum
from fleetmart.functions.parsing import plain_decimal, utc_text
from fleetmart.functions.retail import net_amount
from fleetmart.operators.cleaning import clean_sales
from fleetmart.schemas import SALE_ROWS


def test_numeric_amounts_of_any_size_are_kept(spark):
    columns = ", ".join(f"{f.name} {'double' if f.name == 'amount' else f.dataType.simpleString()}" for f in SALE_ROWS.fields)
    row = (1, 2, 3, 4, 5.0, 0.1, "2025-01-02", "WEB", "s", "c")
    raw = spark.createDataFrame([(*row, 12_500_000.5), (9, *row[1:], 1e17)], columns)
    assert {r.amount for r in clean_sales(raw).collect()} == {12_500_000.5, 1e17}


def test_sums_of_large_values_and_means_without_nan(spark):
    rows = [("large", 1e17), ("large", 1.0), ("fast", 1e13), ("nan", 40.0), ("nan", float("nan")), ("none", None), ("huge", 1e30), ("huge", 1.0)]
    groups = spark.createDataFrame(rows, "g string, x double").groupBy("g")
    money = {r.g: r.s for r in groups.agg(rounded_sum("x", MONEY_SCALE).alias("s")).collect()}
    means = {r.g: r.m for r in groups.agg(rounded_mean("x", MEASURE_SCALE).alias("m")).collect()}
    assert money == {"large": 1e17 + 1, "fast": 1e13, "nan": 40.0, "none": None, "huge": None}
    assert means["nan"] == 40.0 and means["fast"] == 1e13 and means["huge"] is None


def test_net_amount_of_half_cents_and_odd_discounts(spark):
    # 3 x 10.05 x 0.95 = 28.6425 and 1 x 0.10 x 0.95 = 0.095 (a half-cent tie); 20 was meant as 20 %.
    rows = [(3, 10.05, 0.05), (1, 0.10, 0.05), (None, 1.0, 0.0), (1, 10.0, 20.0)]
    df = spark.createDataFrame(rows, "quantity int, unit_price double, discount double")
    assert [r[0] for r in df.select(net_amount()).collect()] == [28.64, 0.1, None, -190.0]


def test_line_break_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("7.00",), ("7.00\n",)], "x string")
    assert [r[0] for r in df.select(plain_decimal("x")).collect()] == [7.0, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_utc_text_around_a_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        seconds = spark.createDataFrame([(1741487400,), (-1,)], "s long")
        assert [r[0] for r in seconds.select(utc_text(F.timestamp_seconds("s"))).collect()] == ["2025-03-09 02:30:00", "1969-12-31 23:59:59"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
