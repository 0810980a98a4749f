"""Gold reports over Silver sales and telemetry.

Every report is one grouped aggregation: Spark aggregates partially in each
map task, so a hot customer, product or truck costs one row per task in the
shuffle.  Money and measurements are summed exactly (see
:mod:`fleetmart.functions.exact`).  Sorting is applied last, only to deliver
rows in report order; stored tables do not rely on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions.fleet import is_delayed
from fleetmart.functions.exact import MEASURE_SCALE, MONEY_SCALE, exact_sum, rounded, rounded_mean, rounded_sum, sum_of_sums

# Report orders as (column, descending) pairs; ascending keys put NULLs first.
CUSTOMER_ORDER = [("total_spent", True), ("customer_id", False)]
MONTHLY_ORDER = [("year", False), ("month", False), ("channel", False)]
PRODUCT_ORDER = [("total_sales", True), ("product_id", False)]
FLEET_ORDER = [("zone", False), ("status", False)]


def sort_columns(order: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort expressions for a report order (descending keys put NULLs last)."""
    return [F.col(name).desc_nulls_last() if desc else F.col(name).asc_nulls_first() for name, desc in order]


def _money_columns(total: str, count: str, total_name: str, count_name: str) -> list[Column]:
    return [
        rounded(F.col(total), None, MONEY_SCALE).alias(total_name),
        F.col(count).alias(count_name),
        rounded(F.col(total), F.col(count), MONEY_SCALE).alias("avg_ticket"),
    ]


def customer_value(enriched: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Spend, purchase count and average ticket per customer, segment, city."""
    agg = enriched.groupBy("customer_id", "segment", "city").agg(
        exact_sum("amount", MONEY_SCALE).alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    out = agg.select("customer_id", "segment", "city", *_money_columns("_total", "_n", "total_spent", "purchases"))
    return out.orderBy(*sort_columns(CUSTOMER_ORDER)) if ordered else out


def customer_value_from_clean(
    sales: DataFrame, customers: DataFrame, *, ordered: bool = True
) -> DataFrame:
    """:func:`customer_value` computed without materialising enriched sales.

    Sales are aggregated per customer first, then joined to the customer
    dimension: each customer has one clean row, so the result is the same as
    grouping the enriched rows, but the join sees one row per customer and a
    customer with a large share of all sales no longer skews it.
    """
    per_customer = sales.groupBy("customer_id").agg(
        exact_sum("amount", MONEY_SCALE).alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    out = customer_value_from_totals(per_customer, customers)
    return out.orderBy(*sort_columns(CUSTOMER_ORDER)) if ordered else out


def customer_value_from_totals(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`customer_value` from each customer's exact total ``_total`` and sale count ``_n``."""
    joined = per_customer.join(customers.select("customer_id", "segment", "city"), "customer_id", "left")
    return joined.select("customer_id", "segment", "city", *_money_columns("_total", "_n", "total_spent", "purchases"))


def with_calendar(sales: DataFrame) -> DataFrame:
    """Add calendar ``year`` and ``month`` of ``sale_date`` when missing."""
    if "year" in sales.columns and "month" in sales.columns:
        return sales
    return sales.withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")})


def monthly_channel_sales(sales: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Sales total, transactions and average ticket per year, month, channel.

    Accepts enriched sales or clean sales: customer attributes are not used,
    so no join is needed.
    """
    agg = with_calendar(sales).groupBy("year", "month", "channel").agg(
        exact_sum("amount", MONEY_SCALE).alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    out = monthly_sales_from_totals(agg)
    return out.orderBy(*sort_columns(MONTHLY_ORDER)) if ordered else out


def monthly_sales_from_totals(per_month: DataFrame) -> DataFrame:
    """:func:`monthly_channel_sales` from the exact total ``_total`` and sale count ``_n`` of each month and channel."""
    return per_month.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "channel",
        *_money_columns("_total", "_n", "total_sales", "transactions"),
    )


def product_sales(sales: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Sales total and units sold for every product (not a top list)."""
    agg = sales.groupBy("product_id").agg(exact_sum("amount", MONEY_SCALE).alias("_total"), F.sum("quantity").alias("_units"))
    out = product_sales_from_totals(agg)
    return out.orderBy(*sort_columns(PRODUCT_ORDER)) if ordered else out


def product_sales_from_totals(per_product: DataFrame) -> DataFrame:
    """:func:`product_sales` from each product's exact total ``_total`` and units sold ``_units``."""
    total = rounded(F.col("_total"), None, MONEY_SCALE).alias("total_sales")
    return per_product.select("product_id", total, F.col("_units").cast("bigint").alias("units_sold"))


def fleet_summary(telemetry: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Distinct trucks, tons, mean speed and mean yard fill per zone, status.

    The exact distinct count is rewritten by Spark into two aggregations, the
    first keyed by (zone, status, truck): a busy truck is reduced map-side.
    """
    out = telemetry.groupBy("zone", "status").agg(
        F.count_distinct("truck_id").cast("bigint").alias("trucks"),
        rounded_sum("tons", MEASURE_SCALE).alias("total_tons"),
        rounded_mean("speed", MEASURE_SCALE).alias("avg_speed"),
        rounded_mean("yard_capacity", 0).alias("avg_yard_capacity"),
    )
    return out.orderBy(*sort_columns(FLEET_ORDER)) if ordered else out


def first_rows(df: DataFrame, order: Sequence[tuple[str, bool]], n: int) -> DataFrame:
    """The first ``n`` rows in a report order (a top-k, not a global sort)."""
    return df.orderBy(*sort_columns(order)).limit(n)


def alerts_by_truck(telemetry: DataFrame) -> DataFrame:
    """Events and delay alerts per truck and zone, and the truck's share of all alerts in the zone.

    A NULL zone is a zone of its own.  The share is NULL in a zone without alerts.
    """
    trucks = telemetry.groupBy("truck_id", "zone").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_delayed()).alias("delay_alerts")
    )
    zones = telemetry.groupBy(F.col("zone").alias("_zone")).agg(F.count_if(is_delayed()).alias("_alerts"))
    share = F.when(F.col("_alerts") > 0, F.col("delay_alerts") / F.col("_alerts"))
    joined = trucks.join(zones, F.col("zone").eqNullSafe(F.col("_zone")))
    return joined.select("truck_id", "zone", "events", "delay_alerts", share.alias("alert_share"))


def sales_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales totals and distinct customers for every choice of month, channel, segment and city.

    ``by_month`` to ``by_city`` say which dimensions a row is broken down by; the others are
    NULL.  Within a chosen dimension NULL is a value of its own.

    ``customers`` has one row per id, so a customer has one segment and city, and customer
    counts add up over both.  To make them add up over months and channels too, one row of
    each customer is marked as the first of its month, of its channel and of all.  The cube
    is then built from sums over the finest cells, and no customer is repeated for it.
    """
    month, key = ["year", "month"], "customer_id"
    reduced = with_calendar(sales).groupBy(key, *month, "channel").agg(
        exact_sum("amount", MONEY_SCALE).alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    first = {
        "_each": F.lit(True),
        "_in_month": F.row_number().over(Window.partitionBy(key, *month).orderBy("channel")) == 1,
        "_in_channel": F.row_number().over(Window.partitionBy(key, "channel").orderBy(*month)) == 1,
        "_in_all": F.row_number().over(Window.partitionBy(key).orderBy(*month, "channel")) == 1,
    }
    joined = reduced.repartition(key).withColumns(first).join(customers.select(key, "segment", "city"), key, "left")
    cells = joined.groupBy(F.struct(*month).alias("_month"), "channel", "segment", "city").agg(
        sum_of_sums("_total").alias("_total"),
        F.sum("_n").alias("_n"),
        *[F.count_if(F.col(name) & F.col(key).isNotNull()).alias(name) for name in first],
    )
    by_month, by_channel = F.grouping("_month") == 0, F.grouping("channel") == 0
    counted = F.when(by_month & by_channel, F.sum("_each")).when(by_month, F.sum("_in_month"))
    cube = cells.cube("_month", "channel", "segment", "city").agg(
        *[(F.grouping(c) == 0).alias(f"by_{c.strip('_')}") for c in ("_month", "channel", "segment", "city")],
        rounded(sum_of_sums("_total"), None, MONEY_SCALE).alias("total_sales"),
        F.sum("_n").alias("transactions"),
        counted.when(by_channel, F.sum("_in_channel")).otherwise(F.sum("_in_all")).alias("customers"),
    )
    chosen = ["by_month", "by_channel", "by_segment", "by_city"]
    return cube.select(*chosen, "_month.year", "_month.month", "channel", "segment", "city", "total_sales", "transactions", "customers")


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """How long each customer has been silent, against the longest pause between earlier purchases.

    Several sales on one day count as one purchase day, so a customer has at most one row per
    calendar day when the pauses are measured.  Sales without a date are left out.  ``overdue``
    is NULL for customers with a single purchase day.
    """
    days = sales.where(F.col("sale_date").isNotNull()).select("customer_id", "sale_date").distinct()
    latest = days.agg(F.max("sale_date")).scalar()
    following = F.lead("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    per_customer = days.withColumn("_gap", F.date_diff(following, "sale_date")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
        F.max("_gap").alias("longest_gap"),
    )
    silent = per_customer.withColumn("silent_days", F.date_diff(latest, "last_day"))
    return silent.withColumn("overdue", F.col("silent_days") > F.col("longest_gap"))


def delay_episodes(telemetry: DataFrame) -> DataFrame:
    """Runs of delayed moments per truck: when each began and ended, and when the truck recovered.

    All rows of a truck with the same time are one moment, delayed if any of them is an alert.
    Moments are numbered by the calm ones before them: those of one episode share a number, and
    so does the calm moment that ends it.  The count runs within each day of a truck and
    starts from the total of its earlier days, so a busy truck is spread over many tasks.
    """
    moments = (
        telemetry.where(F.col("ts").isNotNull())
        .groupBy("truck_id", F.unix_date(F.to_date("ts")).alias("_day"), "ts")
        .agg(F.count_if(is_delayed()).alias("alerts"))
    )
    calm = F.count_if(F.col("alerts") == 0)
    earlier = (Window.unboundedPreceding, -1)
    days = moments.groupBy("truck_id", "_day").agg(calm.alias("_calm"))
    before_day = F.sum("_calm").over(Window.partitionBy("truck_id").orderBy("_day").rowsBetween(*earlier))
    days = days.select("truck_id", "_day", F.coalesce(before_day, F.lit(0)).alias("_before_day"))
    in_day = calm.over(Window.partitionBy("truck_id", "_day").orderBy("ts").rowsBetween(*earlier))
    numbered = moments.withColumn("_in_day", F.coalesce(in_day, F.lit(0))).join(days, ["truck_id", "_day"])
    delayed = F.col("alerts") > 0
    episodes = numbered.groupBy("truck_id", (F.col("_before_day") + F.col("_in_day")).alias("_number")).agg(
        F.min(F.when(delayed, F.col("ts"))).alias("start_time"),
        F.max(F.when(delayed, F.col("ts"))).alias("last_time"),
        F.max(F.when(~delayed, F.col("ts"))).alias("recovered_time"),
        F.sum("alerts").alias("alerts"),
    )
    return episodes.where(F.col("start_time").isNotNull()).drop("_number")
