"""Add deliveries of sales and customers to the stored tables without starting over.

Bronze keeps every delivered row.  Silver keeps one raw row per sale id and per customer id: the
survivor so far, also of sales that cleaning leaves out, since a later copy must be compared with it.
As the survivor is the copy that sorts first, it does not matter how often, in which
order or in which parts the rows arrive; a delivery that failed half-way is simply added again.

Survivors are stored in ranges of ids.  A delivery reads and rewrites only the ranges that it has ids of, so with
ids that grow over time most of the table is never touched again.  Each range of sales also keeps its totals per
customer, month and product, and the reports add those up.

Sales and customers stay apart in Silver and are joined when read.  So a customer's new segment reaches every sale,
however old, without rewriting one, and the customer report by joining one row per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.exact import MONEY_SCALE, exact_sum, sum_of_sums
from fleetmart.operators import cleaning, reports
from fleetmart.operators.dedup import first_per_key
from fleetmart.operators.joins import hot_keys
from fleetmart.session import new_workspace, run_together
from fleetmart.sources import tables as t
from fleetmart.sources.tables import TableStore

SALE_SURVIVORS = "silver_sale_survivors"
CUSTOMER_SURVIVORS = "silver_customer_survivors"
# Totals kept for each range of sales, and what they are added up by.
TOTALS_BY = {
    "silver_customer_totals": ["customer_id"],
    "silver_month_totals": ["year", "month", "channel"],
    "silver_product_totals": ["product_id"],
}
IDS_PER_RANGE = 10_000_000
RANGE = "id_range"
WITHOUT_ID = -(1 << 40)  # the range of rows without an id


def _range_of(key: str) -> Column:
    return F.coalesce(F.floor(F.col(key) / IDS_PER_RANGE), F.lit(WITHOUT_ID))


def _replace_ranges(store: TableStore, rows: DataFrame, name: str) -> None:
    """Replace those ranges of a table that ``rows`` has rows of."""
    writer = rows.write.format(store.fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(RANGE).save(store.path(name))


def stored_ranges(store: TableStore, name: str, ranges: list[int]) -> DataFrame | None:
    """The rows of some ranges; Spark lists and reads the folders of those alone."""
    stored = store.try_read(name)
    return None if stored is None else stored.where(F.col(RANGE).isin(ranges))


def _merge(store: TableStore, delivery: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Compare a delivery with the stored survivors; returns the survivors of all ranges it touches."""
    rows = delivery.select(key, *order).withColumn(RANGE, _range_of(key))
    touched = [r[0] for r in rows.select(RANGE).distinct().collect()]  # one number for every ten million ids
    stored = stored_ranges(store, name, touched)
    if stored is not None:
        rows = rows.unionByName(stored)
    # Written elsewhere first, as a table cannot be replaced while it is read.
    staged = new_workspace(store.spark, name)
    first_per_key(rows, [key], order).write.parquet(staged)
    merged = store.spark.read.schema(rows.schema).parquet(staged)
    _replace_ranges(store, merged, name)
    return merged


def _sale_survivors(store: TableStore) -> DataFrame:
    """One raw row per sale id; none before the first delivery with sales."""
    stored = store.try_read(SALE_SURVIVORS)
    return store.read(t.BRONZE_SALES).limit(0) if stored is None else stored


def _customers(store: TableStore) -> DataFrame:
    stored = store.try_read(CUSTOMER_SURVIVORS)
    return cleaning.clean_customers(store.read(t.BRONZE_CUSTOMERS).limit(0) if stored is None else stored)


def silver_sales(store: TableStore) -> DataFrame:
    """The enriched sales of all deliveries so far, each with its customer's present attributes."""
    survivors, customers = _sale_survivors(store), _customers(store)
    return cleaning.enrich_sales(cleaning.kept_sales(survivors), customers, hot_keys(survivors, "customer_id"))


def _range_totals(survivors: DataFrame, name: str) -> DataFrame:
    sales = reports.with_calendar(cleaning.kept_sales(survivors)).withColumn(RANGE, _range_of("sale_id"))
    return sales.groupBy(RANGE, *TOTALS_BY[name]).agg(
        exact_sum("amount", MONEY_SCALE).alias("total"), F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units")
    )


def _store_totals(store: TableStore, merged: DataFrame, name: str) -> None:
    """Replace the totals of the ranges that were merged."""
    # An empty row for every range, so that a range whose last clean sale is gone is replaced as well.
    marks = merged.select(RANGE).distinct().withColumn("sales", F.lit(0).cast("bigint"))
    _replace_ranges(store, _range_totals(merged, name).unionByName(marks, allowMissingColumns=True), name)


def _all_totals(store: TableStore, name: str) -> DataFrame:
    stored = store.try_read(name)
    totals = _range_totals(_sale_survivors(store), name) if stored is None else stored.where(F.col("sales") > 0)
    return totals.groupBy(*TOTALS_BY[name]).agg(
        sum_of_sums("total").alias("_total"), F.sum("sales").alias("_n"), F.sum("units").alias("_units")
    )


def add_delivery(store: TableStore, sales: DataFrame, customers: DataFrame) -> None:
    """Add one delivery, and bring Silver sales and the three sales reports up to date.

    Either part may be empty.  The reports then equal those of a full refresh over everything delivered so far.
    """
    store.append(sales, t.BRONZE_SALES)
    store.append(customers, t.BRONZE_CUSTOMERS)
    _merge(store, customers, "customer_id", cleaning.CUSTOMER_ORDER, CUSTOMER_SURVIVORS)
    merged = _merge(store, sales, "sale_id", cleaning.SALE_COLUMNS[1:], SALE_SURVIVORS)
    run_together([lambda name=name: _store_totals(store, merged, name) for name in TOTALS_BY])

    per_customer, per_month, per_product = (_all_totals(store, name) for name in TOTALS_BY)
    master = _customers(store)
    run_together(
        [
            lambda: store.overwrite(reports.customer_value_from_totals(per_customer, master), t.GOLD_CUSTOMERS),
            lambda: store.overwrite(reports.monthly_sales_from_totals(per_month), t.GOLD_MONTHLY),
            lambda: store.overwrite(reports.product_sales_from_totals(per_product), t.GOLD_PRODUCTS),
        ]
    )
