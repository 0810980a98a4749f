"""Sales and customer jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame.  Jobs that publish a table or an extract write it below
a fresh folder of the session's shared work area and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetmart.functions.exact import MONEY_SCALE, exact_sum, rounded, rounded_sum, sql_rounded
from fleetmart.functions.retail import net_amount
from fleetmart.operators import cleaning, reports, shopping
from fleetmart.operators.joins import hot_keys
from fleetmart.plans import inputs
from fleetmart.plans.refresh import Lakehouse, publish_report, stored_totals
from fleetmart.session import new_workspace
from fleetmart.sources import tables as t
from fleetmart.sources.exports import export_csv, read_export
from fleetmart.sources.tables import TableStore

TOP_CUSTOMERS = 10
FIRST_ROWS = 20
REACH_DAYS = (1, 7, 30, 90, 365)


def _clean_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sales = cleaning.clean_sales(inputs.sale_rows(spark, data_dir))
    customers = cleaning.clean_customers(inputs.customer_records(spark, data_dir))
    return sales, customers


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales: one typed row per sale id with a customer and amount > 0."""
    return cleaning.clean_sales(inputs.sale_rows(spark, data_dir))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: one row per id, default segment and city filled."""
    return cleaning.clean_customers(inputs.customer_records(spark, data_dir))


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales, written as the Silver sales table and read back."""
    lake = Lakehouse.at(spark, new_workspace(spark, "enrich-sales"))
    sales, customers = _clean_parts(spark, data_dir)
    hot = hot_keys(inputs.sale_rows(spark, data_dir), "customer_id")
    lake.store.overwrite(cleaning.enrich_sales(sales, customers, hot), t.SILVER_SALES)
    return lake.store.read(t.SILVER_SALES)


def customer_value(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Gold customer value report (written, extracted, returned sorted)."""
    lake = lake or Lakehouse.at(spark, new_workspace(spark, "customer-value"))
    sales, customers = _clean_parts(spark, data_dir)
    report = reports.customer_value_from_clean(sales, customers, ordered=False)
    return publish_report(lake, report, t.GOLD_CUSTOMERS)


def monthly_channel_sales(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Gold monthly channel report (written, extracted, returned sorted)."""
    lake = lake or Lakehouse.at(spark, new_workspace(spark, "monthly-sales"))
    report = reports.monthly_channel_sales(clean_sales(spark, data_dir), ordered=False)
    return publish_report(lake, report, t.GOLD_MONTHLY)


def product_sales(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Gold product report, every product (written, extracted, sorted)."""
    lake = lake or Lakehouse.at(spark, new_workspace(spark, "product-sales"))
    report = reports.product_sales(clean_sales(spark, data_dir), ordered=False)
    return publish_report(lake, report, t.GOLD_PRODUCTS)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-spending customers, ties by smaller customer id."""
    sales, customers = _clean_parts(spark, data_dir)
    report = reports.customer_value_from_clean(sales, customers, ordered=False)
    return reports.first_rows(report, reports.CUSTOMER_ORDER, TOP_CUSTOMERS)


def monthly_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty rows of the monthly channel report."""
    report = reports.monthly_channel_sales(clean_sales(spark, data_dir), ordered=False)
    return reports.first_rows(report, reports.MONTHLY_ORDER, FIRST_ROWS)


def _extract(spark: SparkSession, report: DataFrame, label: str, order) -> DataFrame:
    path = f"{new_workspace(spark, label)}/extract"
    export_csv(report, path, order)
    return read_export(spark, path, report.schema)


def customer_value_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer value extract's data lines, numbered in file order."""
    sales, customers = _clean_parts(spark, data_dir)
    report = reports.customer_value_from_clean(sales, customers, ordered=False)
    return _extract(spark, report, "customer-value-extract", reports.CUSTOMER_ORDER)


def monthly_channel_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly channel extract's data lines, numbered in file order."""
    report = reports.monthly_channel_sales(clean_sales(spark, data_dir), ordered=False)
    return _extract(spark, report, "monthly-extract", reports.MONTHLY_ORDER)


def product_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product sales extract's data lines, numbered in file order."""
    report = reports.product_sales(clean_sales(spark, data_dir), ordered=False)
    return _extract(spark, report, "product-extract", reports.PRODUCT_ORDER)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales rows set aside by cleaning, stored next to Silver, with reasons."""
    lake = Lakehouse.at(spark, new_workspace(spark, "sales-quarantine"))
    rejected = cleaning.sales_quarantine(inputs.sale_rows(spark, data_dir))
    lake.store.overwrite(rejected, t.SALES_QUARANTINE)
    return lake.store.read(t.SALES_QUARANTINE)


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales of customers missing from the customer master, per customer.

    Sales are reduced to one row per customer before the anti join, so the
    join never sees a customer's individual sales.
    """
    sales, customers = _clean_parts(spark, data_dir)
    per_customer = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), exact_sum("amount", MONEY_SCALE).alias("_total")
    )
    orphans = per_customer.join(customers.select("customer_id"), "customer_id", "left_anti")
    return orphans.select(
        "customer_id", "purchases", rounded(F.col("_total"), None, MONEY_SCALE).alias("total_spent")
    )


def sale_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids delivered more than once with disagreeing content.

    Ids whose copies are all identical are not reported.
    """
    return cleaning.key_conflicts(inputs.sale_rows(spark, data_dir).select(*cleaning.SALE_COLUMNS), "sale_id")


def customer_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids delivered more than once with disagreeing attributes."""
    raw = inputs.customer_records(spark, data_dir).select("customer_id", *cleaning.CUSTOMER_ORDER)
    return cleaning.key_conflicts(raw, "customer_id")


def net_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales whose amount is not quantity × price × (1 − discount).

    Silver trusts the landed amount; this check recomputes it to the cent and
    reports each clean sale where the two disagree, with the difference.
    """
    sales = cleaning.clean_sales(inputs.sale_rows(spark, data_dir))
    expected = net_amount()
    difference = F.col("amount").cast(DecimalType(18, 2)) - F.col("expected_amount").cast(DecimalType(18, 2))
    return (
        sales.select("sale_id", "quantity", "unit_price", "discount", "amount", expected.alias("expected_amount"))
        .where(F.col("expected_amount").isNotNull() & (F.col("amount") != F.col("expected_amount")))
        .withColumn("difference", difference.cast("double"))
    )


def gold_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver total against the grand totals of the three sales reports.

    Silver is stored once, and all three reports are built from the stored table.
    """
    lake = Lakehouse.at(spark, new_workspace(spark, "gold-totals"))
    sales, customers = _clean_parts(spark, data_dir)
    lake.store.overwrite(sales, t.SILVER_SALES)
    sales = lake.store.read(t.SILVER_SALES)
    lake.store.overwrite(reports.customer_value_from_clean(sales, customers, ordered=False), t.GOLD_CUSTOMERS)
    lake.store.overwrite(reports.monthly_channel_sales(sales, ordered=False), t.GOLD_MONTHLY)
    lake.store.overwrite(reports.product_sales(sales, ordered=False), t.GOLD_PRODUCTS)
    return stored_totals(lake)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by every combination of month, channel, segment and city, with all subtotals."""
    return reports.sales_cube(*_clean_parts(spark, data_dir))


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' current silence against their longest pause, to find those drifting away."""
    return reports.purchase_gaps(clean_sales(spark, data_dir))


def ticket_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical sale of each channel and store, by its exact median."""
    return shopping.ticket_medians(clean_sales(spark, data_dir))


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different customers bought in the last 1, 7, 30, 90 and 365 days, for every sale day."""
    store = TableStore(spark, new_workspace(spark, "reach"))
    store.overwrite(shopping.daily_reach(clean_sales(spark, data_dir)), t.DAILY_REACH)
    return shopping.reach(store.read(t.DAILY_REACH), REACH_DAYS)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of products that customers often buy on the same day."""
    return shopping.products_bought_together(clean_sales(spark, data_dir))


# --------------------------------------------------------------------------
# SQL statement of the result (DuckDB), over views named after the raw tables.  Each
# constant states what the job of the same name returns.

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_SALE_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in ["customer_id", "product_id", "quantity", "unit_price", "discount", "sale_date", "channel", "store", "country", "amount"]
)
_MONEY_TOTAL = "SUM(CAST(amount AS DECIMAL(18,2)))"

SALE_SURVIVORS_SQL = f"""
SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY {_SALE_ORDER}) AS rn,
       CASE WHEN regexp_full_match(amount, '{_DECIMAL}') THEN TRY_CAST(amount AS DOUBLE) END AS parsed_amount
FROM sale_rows
"""

CLEAN_SALES_SQL = f"""
SELECT sale_id, customer_id, product_id, quantity, unit_price, discount,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(sale_date AS DATE) END AS sale_date,
       channel, store, country, parsed_amount AS amount
FROM ({SALE_SURVIVORS_SQL}) ranked
WHERE rn = 1 AND customer_id IS NOT NULL AND parsed_amount > 0
"""

CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, COALESCE(segment, 'Sin segmento') AS segment, COALESCE(city, 'Sin ciudad') AS city,
       TRY_CAST(tenure_months AS INTEGER) AS tenure_months
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
        ORDER BY segment ASC NULLS LAST, city ASC NULLS LAST, tenure_months ASC NULLS LAST) AS rn
      FROM customer_records) ranked
WHERE rn = 1
"""

ENRICH_SALES_SQL = f"""
SELECT s.customer_id, s.sale_id, s.product_id, s.quantity, s.unit_price, s.discount, s.sale_date,
       s.channel, s.store, s.country, s.amount, c.segment, c.city, c.tenure_months,
       CAST(year(s.sale_date) AS INTEGER) AS year, CAST(month(s.sale_date) AS INTEGER) AS month
FROM ({CLEAN_SALES_SQL}) s LEFT JOIN ({CLEAN_CUSTOMERS_SQL}) c ON s.customer_id = c.customer_id
"""

CUSTOMER_VALUE_SQL = f"""
SELECT customer_id, segment, city,
       {sql_rounded(_MONEY_TOTAL, None, MONEY_SCALE)} AS total_spent,
       CAST(COUNT(*) AS BIGINT) AS purchases,
       {sql_rounded(_MONEY_TOTAL, "COUNT(*)", MONEY_SCALE)} AS avg_ticket
FROM ({ENRICH_SALES_SQL}) e
GROUP BY customer_id, segment, city
ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS FIRST
"""

MONTHLY_CHANNEL_SALES_SQL = f"""
SELECT year, month, channel,
       {sql_rounded(_MONEY_TOTAL, None, MONEY_SCALE)} AS total_sales,
       CAST(COUNT(*) AS BIGINT) AS transactions,
       {sql_rounded(_MONEY_TOTAL, "COUNT(*)", MONEY_SCALE)} AS avg_ticket
FROM ({ENRICH_SALES_SQL}) e
GROUP BY year, month, channel
ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST, channel ASC NULLS FIRST
"""

PRODUCT_SALES_SQL = f"""
SELECT product_id, {sql_rounded(_MONEY_TOTAL, None, MONEY_SCALE)} AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM ({ENRICH_SALES_SQL}) e
GROUP BY product_id
ORDER BY total_sales DESC NULLS LAST, product_id ASC NULLS FIRST
"""

TOP_CUSTOMERS_SQL = f"SELECT * FROM ({CUSTOMER_VALUE_SQL}) r ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS FIRST LIMIT 10"

MONTHLY_FIRST_ROWS_SQL = (
    f"SELECT * FROM ({MONTHLY_CHANNEL_SALES_SQL}) r "
    "ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST, channel ASC NULLS FIRST LIMIT 20"
)

CUSTOMER_VALUE_EXTRACT_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS FIRST) AS BIGINT) AS line, *
FROM ({CUSTOMER_VALUE_SQL}) r ORDER BY line
"""

MONTHLY_CHANNEL_EXTRACT_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST, channel ASC NULLS FIRST) AS BIGINT) AS line, *
FROM ({MONTHLY_CHANNEL_SALES_SQL}) r ORDER BY line
"""

PRODUCT_SALES_EXTRACT_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC NULLS LAST, product_id ASC NULLS FIRST) AS BIGINT) AS line, *
FROM ({PRODUCT_SALES_SQL}) r ORDER BY line
"""

SALES_QUARANTINE_SQL = f"""
SELECT sale_id, customer_id, product_id, quantity, unit_price, discount, sale_date, channel, store, country, amount,
       CASE WHEN rn > 1 THEN 'duplicate' WHEN customer_id IS NULL THEN 'no_customer' ELSE 'bad_amount' END AS reason
FROM ({SALE_SURVIVORS_SQL}) ranked
WHERE rn > 1 OR customer_id IS NULL OR NOT COALESCE(parsed_amount > 0, FALSE)
"""

ORPHAN_SALES_SQL = f"""
SELECT s.customer_id, CAST(COUNT(*) AS BIGINT) AS purchases,
       {sql_rounded(_MONEY_TOTAL, None, MONEY_SCALE)} AS total_spent
FROM ({CLEAN_SALES_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_CUSTOMERS_SQL}) c WHERE c.customer_id = s.customer_id)
GROUP BY s.customer_id
"""

SALE_ID_CONFLICTS_SQL = """
SELECT sale_id, CAST(SUM(copies) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS variants
FROM (SELECT sale_id, customer_id, product_id, quantity, unit_price, discount, sale_date, channel, store,
             country, amount, COUNT(*) AS copies
      FROM sale_rows WHERE sale_id IS NOT NULL GROUP BY ALL) v
GROUP BY sale_id HAVING COUNT(*) >= 2
"""

GOLD_TOTALS_CHECK_SQL = f"""
WITH t AS (
  SELECT (SELECT {sql_rounded(_MONEY_TOTAL, None, MONEY_SCALE)} FROM ({CLEAN_SALES_SQL}) s) AS silver_total,
         (SELECT {sql_rounded("SUM(CAST(total_spent AS DECIMAL(18,2)))", None, MONEY_SCALE)} FROM ({CUSTOMER_VALUE_SQL}) r) AS customers_total,
         (SELECT {sql_rounded("SUM(CAST(total_sales AS DECIMAL(18,2)))", None, MONEY_SCALE)} FROM ({MONTHLY_CHANNEL_SALES_SQL}) r) AS monthly_total,
         (SELECT {sql_rounded("SUM(CAST(total_sales AS DECIMAL(18,2)))", None, MONEY_SCALE)} FROM ({PRODUCT_SALES_SQL}) r) AS products_total
)
SELECT silver_total, customers_total, monthly_total, products_total,
       (silver_total IS NOT DISTINCT FROM customers_total AND silver_total IS NOT DISTINCT FROM monthly_total
        AND silver_total IS NOT DISTINCT FROM products_total) AS consistent
FROM t
"""

NET_AMOUNT_MISMATCHES_SQL = f"""
SELECT sale_id, quantity, unit_price, discount, amount, expected_amount,
       CAST(CAST(amount AS DECIMAL(18,2)) - CAST(expected_amount AS DECIMAL(18,2)) AS DOUBLE) AS difference
FROM (SELECT *, CAST(round(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(12,2))
                           * (1 - CAST(discount AS DECIMAL(3,2))), 2) AS DOUBLE) AS expected_amount
      FROM ({CLEAN_SALES_SQL}) s) c
WHERE expected_amount IS NOT NULL AND amount <> expected_amount
"""

CUSTOMER_RECORD_CONFLICTS_SQL = """
SELECT customer_id, CAST(SUM(copies) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS variants
FROM (SELECT customer_id, segment, city, tenure_months, COUNT(*) AS copies
      FROM customer_records WHERE customer_id IS NOT NULL GROUP BY ALL) v
GROUP BY customer_id HAVING COUNT(*) >= 2
"""

SALES_CUBE_SQL = f"""
SELECT GROUPING(year) = 0 AS by_month, GROUPING(channel) = 0 AS by_channel,
       GROUPING(segment) = 0 AS by_segment, GROUPING(city) = 0 AS by_city,
       year, month, channel, segment, city,
       {sql_rounded(_MONEY_TOTAL, None, MONEY_SCALE)} AS total_sales,
       CAST(COUNT(*) AS BIGINT) AS transactions, COUNT(DISTINCT customer_id) AS customers
FROM ({ENRICH_SALES_SQL}) e
GROUP BY CUBE ((year, month), channel, segment, city)
"""

CUSTOMER_PURCHASE_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT customer_id, sale_date FROM ({CLEAN_SALES_SQL}) s WHERE sale_date IS NOT NULL),
gaps AS (SELECT *, LEAD(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) - sale_date AS gap FROM days),
customers AS (
  SELECT customer_id, COUNT(*) AS purchase_days, MIN(sale_date) AS first_day, MAX(sale_date) AS last_day,
         CAST(MAX(gap) AS INTEGER) AS longest_gap,
         CAST((SELECT MAX(sale_date) FROM days) - MAX(sale_date) AS INTEGER) AS silent_days
  FROM gaps GROUP BY customer_id)
SELECT *, silent_days > longest_gap AS overdue FROM customers
"""

TICKET_MEDIANS_SQL = f"""
SELECT channel, store, n AS sales, {sql_rounded("sorted[(n + 1) // 2] + sorted[n // 2 + 1]", "2", 6)} AS median_ticket
FROM (SELECT channel, store, COUNT(*) AS n, list_sort(list(CAST(amount AS DECIMAL(28,6)))) AS sorted
      FROM ({CLEAN_SALES_SQL}) s GROUP BY channel, store) g
"""
