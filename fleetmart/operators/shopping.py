"""What customers buy: typical tickets, reach over any span of days, and products bought together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions.exact import MEASURE_SCALE, as_decimal, rounded

# Amounts are counted in ranges of this width before any are looked at in order.
AMOUNT_RANGE = 10
# 2^14 registers: estimates are off by about 0.8 %.
SKETCH_SIZE = 14
BASKETS_PER_SET = 1000


def ticket_medians(sales: DataFrame) -> DataFrame:
    """Number of sales and exact median amount per channel and store; NULL is a value of its own.

    Equal amounts are counted first.  The counts per range of amounts then tell in which range the middle lies, and only
    the amounts of that range are put in order, so no task sees all amounts of a group.
    """
    group = ["channel", "store"]
    keyed = sales.select(F.struct(*group).alias("_group"), as_decimal("amount", MEASURE_SCALE).alias("_amount"))
    counts = keyed.groupBy("_group", "_amount").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col("_amount") / AMOUNT_RANGE))
    before = (Window.unboundedPreceding, -1)
    ranges = counts.groupBy("_group", "_range").agg(F.sum("_n").alias("_in_range"))
    by_range = Window.partitionBy("_group").orderBy("_range").rowsBetween(*before)
    ranges = ranges.withColumns(
        {"_start": F.coalesce(F.sum("_in_range").over(by_range), F.lit(0)), "sales": F.sum("_in_range").over(Window.partitionBy("_group"))}
    )
    # Places of the two middle amounts from 0; one and the same for an odd number.
    low, high = F.floor((F.col("sales") - 1) / 2), F.floor(F.col("sales") / 2)
    middle = ranges.where((F.col("_start") <= high) & (F.col("_start") + F.col("_in_range") > low))
    within = Window.partitionBy("_group", "_range").orderBy("_amount").rowsBetween(*before)
    placed = counts.join(middle, ["_group", "_range"]).withColumn("_first", F.col("_start") + F.coalesce(F.sum("_n").over(within), F.lit(0)))

    def holds(place):
        return ((F.col("_first") <= place) & (place < F.col("_first") + F.col("_n"))).cast("int")

    times = holds(low) + holds(high)
    both = placed.groupBy("_group").agg(F.first("sales").alias("sales"), F.sum(F.col("_amount") * times).cast("decimal(28,6)").alias("_sum"))
    return both.select("_group.*", "sales", rounded(F.col("_sum"), F.lit(2), MEASURE_SCALE).alias("median_ticket"))


def daily_reach(sales: DataFrame) -> DataFrame:
    """One row per sale day: its number of ``sales`` and a sketch of its ``customers`` that can be merged with others."""
    dated = sales.where(F.col("sale_date").isNotNull())
    return dated.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sales"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers")
    )


def reach(days: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Sales and estimated distinct customers of the last 1, 7, ... days before each day's end.

    ``days`` are summaries from :func:`daily_reach`; the sales themselves are not read.  Each summary is
    merged into those spans that it is part of.
    """
    last_days = days.select(F.col("sale_date").alias("last_day"))
    span = F.explode(F.array(*map(F.lit, spans))).alias("days")
    part_of = days.select("*", span).withColumn("last_day", F.explode(F.expr("sequence(sale_date, date_add(sale_date, days - 1))")))
    merged = part_of.join(last_days, "last_day", "left_semi").groupBy("last_day", "days")
    return merged.agg(F.sum("sales").alias("sales"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))


def products_bought_together(sales: DataFrame, baskets_per_set: int = BASKETS_PER_SET) -> DataFrame:
    """Sets of two or more products that at least one in ``baskets_per_set`` baskets contains, with their number of baskets.

    A basket holds the different products that a customer bought on one day.  Spark's FP-growth finds the sets: it deals
    the baskets out by their rarest frequent products, so neither large baskets nor popular products meet in one task.
    """
    known = sales.dropna(subset=["sale_date", "product_id"])
    baskets = known.groupBy("customer_id", "sale_date").agg(F.collect_set("product_id").alias("items")).select("items")
    baskets.persist()  # counted here, and read twice by the search
    try:
        n = baskets.count()
        # Slightly below the share, as the search rounds up; the exact limit follows.
        found = FPGrowth(itemsCol="items", minSupport=0.999 / baskets_per_set).fit(baskets).freqItemsets if n else None
    finally:
        baskets.unpersist()
    if found is None:
        return baskets.select(F.col("items").alias("products"), F.lit(0).cast("bigint").alias("baskets"))
    often = found.where((F.size("items") >= 2) & (F.col("freq") * baskets_per_set >= n))
    return often.select(F.sort_array("items").alias("products"), F.col("freq").alias("baskets"))
