"""Exact sums and half-up means against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetmart.functions.exact import rounded_mean, rounded_sum


def _half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


cents = st.integers(min_value=-50_000, max_value=500_000)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(cents, min_size=1, max_size=12), min_size=1, max_size=6))
def test_mean_and_sum_match_decimal(spark, groups):
    rows = [(g, c / 100) for g, values in enumerate(groups) for c in values]
    df = spark.createDataFrame(rows, "g int, amount double")
    got = {
        r["g"]: (r["total"], r["mean"])
        for r in df.groupBy("g")
        .agg(rounded_sum("amount", 2).alias("total"), rounded_mean("amount", 2).alias("mean"))
        .collect()
    }
    for g, values in enumerate(groups):
        exact = [Decimal(c) / 100 for c in values]
        total = sum(exact)
        assert got[g][0] == _half_up(total)
        assert got[g][1] == _half_up(total / len(values))


def test_half_cent_ties_round_up(spark):
    # 50.005 and 0.125 sit exactly on a tie; doubles would round them down.
    df = spark.createDataFrame([(1, 90.0), (1, 10.01), (2, 0.12), (2, 0.13)], "g int, amount double")
    got = dict(df.groupBy("g").agg(rounded_mean("amount", 2).alias("m")).select("g", "m").collect())
    assert got == {1: 50.01, 2: 0.13}


def test_negative_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(-0.125,), (None,)], "x double")
    row = df.agg(rounded_sum("x", 6).alias("s"), rounded_mean("x", 6).alias("m")).first()
    assert row["s"] == -0.13 and row["m"] == -0.13


def test_all_null_group_gives_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = df.agg(rounded_sum("x", 2).alias("s"), rounded_mean("x", 2).alias("m")).first()
    assert row["s"] is None and row["m"] is None


def test_measure_scale_keeps_more_places(spark):
    df = spark.createDataFrame([(1.004,), (1.0011,)], "x double")
    assert df.agg(rounded_sum(F.col("x"), 6).alias("s")).first()["s"] == 2.01
