"""Refresh, store and file-format jobs over a folder of raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.operators import cleaning
from fleetmart.operators.joins import hot_keys
from fleetmart.plans import fleet_jobs, inputs, sales_jobs
from fleetmart.plans.fleet_jobs import CLEAN_TELEMETRY_SQL, clean_telemetry_sql, fleet_summary_sql
from fleetmart.plans.incremental import add_delivery
from fleetmart.plans.refresh import EXTRACTS, Lakehouse, bronze_report
from fleetmart.plans.refresh import bronze_ingest as land_bronze
from fleetmart.plans.refresh import medallion_refresh as refresh
from fleetmart.plans.sales_jobs import (
    CUSTOMER_VALUE_SQL,
    ENRICH_SALES_SQL,
    MONTHLY_CHANNEL_SALES_SQL,
    PRODUCT_SALES_SQL,
)
from fleetmart.schemas import CUSTOMER_RECORDS, SALE_ROWS
from fleetmart.session import new_workspace
from fleetmart.sources import tables as t
from fleetmart.sources.files import (
    CSV_READ_OPTIONS,
    read_csv,
    read_json,
    read_xml_rows,
    write_csv,
    write_json,
    write_xml,
)
from fleetmart.sources.tables import Refreshes, TableStore

PREVIEW_ROWS = 10
DELIVERIES = 3


def _sources(spark: SparkSession, data_dir: str, telemetry_path: str | None = None):
    sales = inputs.sale_rows(spark, data_dir)
    customers = inputs.customer_records(spark, data_dir)
    path = telemetry_path or inputs.table_path(data_dir, inputs.TRUCK_EVENTS_TABLE)
    return sales, customers, inputs.optional_truck_events(spark, path)


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full batch refresh; one row per stored table with its row count."""
    lake = Lakehouse.at(spark, new_workspace(spark, "refresh"))
    return refresh(lake, *_sources(spark, data_dir))


def refresh_without_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh when the telemetry location does not exist."""
    root = new_workspace(spark, "refresh-no-telemetry")
    lake = Lakehouse.at(spark, root)
    return refresh(lake, *_sources(spark, data_dir, telemetry_path=f"{root}/incoming/telemetry"))


def versioned_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one lakehouse without and then with telemetry; row counts of both versions of each table."""
    root = new_workspace(spark, "versioned-refresh")
    refreshes = Refreshes(spark, f"{root}/tables")
    for telemetry_path in (f"{root}/incoming/telemetry", None):
        refresh(Lakehouse(refreshes.begin(), f"{root}/exports"), *_sources(spark, data_dir, telemetry_path))
        refreshes.finish()
    counts = [
        refreshes.tables(version).row_counts(t.REFRESH_TABLES).select("table", F.lit(version).alias("version"), "rows")
        for version in (1, refreshes.last())
    ]
    return reduce(DataFrame.unionByName, counts)


def _add_in_deliveries(spark: SparkSession, data_dir: str, label: str, sale_parts: list[int], customer_parts: list[int]) -> TableStore:
    """Add sales and customers delivery by delivery; -1 stands for a delivery without rows of that kind."""
    store = Lakehouse.at(spark, new_workspace(spark, label)).store

    def part(rows: DataFrame, parts: list[int], delivery: int) -> DataFrame:
        # By content, so that disagreeing copies of an id come in different deliveries.
        return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(max(parts) + 1)) == parts[delivery])

    for delivery in range(len(sale_parts)):
        sales = part(inputs.sale_rows(spark, data_dir), sale_parts, delivery)
        add_delivery(store, sales, part(inputs.customer_records(spark, data_dir), customer_parts, delivery))
    return store


def incremental_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sales and customers in three deliveries; the stored customer report after the last one."""
    return _add_in_deliveries(spark, data_dir, "incremental", [0, 1, 2], [0, 1, 2]).read(t.GOLD_CUSTOMERS)


def sales_reports_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three deliveries, the last one of customers only; the rows of all three stored sales reports."""
    store = _add_in_deliveries(spark, data_dir, "upkeep", [0, 1, -1], [0, 1, 2])
    measures = {
        t.GOLD_CUSTOMERS: ("total_spent", "purchases"),
        t.GOLD_MONTHLY: ("total_sales", "transactions"),
        t.GOLD_PRODUCTS: ("total_sales", "units_sold"),
    }
    stored = [
        store.read(table).withColumnsRenamed({total: "total", number: "number"}).withColumn("table", F.lit(table))
        for table, (total, number) in measures.items()
    ]
    columns = ["table", "customer_id", "segment", "city", "year", "month", "channel", "product_id", "total", "number", "avg_ticket"]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stored).select(*columns)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three sources; per table its row count and input equality."""
    lake = Lakehouse.at(spark, new_workspace(spark, "bronze"))
    sales, customers, telemetry = _sources(spark, data_dir)
    land_bronze(lake, sales, customers, telemetry)
    return bronze_report(lake, sales, customers, telemetry)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a refresh: which expected tables exist, with exact row counts."""
    lake = Lakehouse.at(spark, new_workspace(spark, "inventory"))
    refresh(lake, *_sources(spark, data_dir))
    return lake.store.row_counts(t.EXPECTED_TABLES)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten rows of the stored Gold customers table, in no set order."""
    lake = Lakehouse.at(spark, new_workspace(spark, "preview"))
    sales_jobs.customer_value(spark, data_dir, lake)
    return lake.store.read(t.GOLD_CUSTOMERS).limit(PREVIEW_ROWS)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each Gold report twice to one lakehouse; per report, what its table and extract hold then."""
    lake = Lakehouse.at(spark, new_workspace(spark, "publish"))
    jobs = [sales_jobs.customer_value, sales_jobs.monthly_channel_sales, sales_jobs.product_sales, fleet_jobs.fleet_summary]
    for _ in range(2):
        for job in jobs:
            job(spark, data_dir, lake)
    parts = []
    for table in EXTRACTS:
        extract = lake.extract_path(table)
        files = spark.read.text(extract).agg(F.count_distinct("_metadata.file_name").alias("extract_files"))
        lines = spark.read.options(**CSV_READ_OPTIONS).csv(extract).agg(F.count(F.lit(1)).alias("extract_rows"))
        rows = lake.store.read(table).agg(F.count(F.lit(1)).alias("rows"))
        counts = rows.crossJoin(files).crossJoin(lines)  # one row each
        parts.append(counts.select(F.lit(table).alias("table"), "rows", "extract_files", "extract_rows"))
    return reduce(DataFrame.unionByName, parts)


def table_overwrite_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales overwritten into a table twice, then read back."""
    lake = Lakehouse.at(spark, new_workspace(spark, "overwrite"))
    raw = inputs.sale_rows(spark, data_dir)
    enriched = cleaning.enrich_sales(
        cleaning.clean_sales(raw),
        cleaning.clean_customers(inputs.customer_records(spark, data_dir)),
        hot_keys(raw, "customer_id"),
    )
    lake.store.overwrite(enriched, t.SILVER_SALES)
    lake.store.overwrite(enriched, t.SILVER_SALES)
    return lake.store.read(t.SILVER_SALES)


def table_append_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned telemetry appended twice to an empty table, then read back."""
    lake = Lakehouse.at(spark, new_workspace(spark, "append"))
    cleaned = cleaning.clean_telemetry(inputs.truck_events(spark, data_dir))
    lake.store.append(cleaned, t.SILVER_TELEMETRY)
    lake.store.append(cleaned, t.SILVER_TELEMETRY)
    return lake.store.read(t.SILVER_TELEMETRY)


def sales_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales written as multi-part CSV with headers and read back typed."""
    path = f"{new_workspace(spark, 'sales-csv')}/sales"
    write_csv(inputs.sale_rows(spark, data_dir), path)
    return read_csv(spark, path, SALE_ROWS)


def customers_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records written as JSON Lines and read back with inferred types."""
    path = f"{new_workspace(spark, 'customers-json')}/customers"
    write_json(inputs.customer_records(spark, data_dir).select(*CUSTOMER_RECORDS.fieldNames()), path)
    return read_json(spark, path)


def telemetry_xml_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze telemetry written as XML documents and read back as text."""
    path = f"{new_workspace(spark, 'telemetry-xml')}/telemetry"
    write_xml(inputs.truck_events(spark, data_dir), path)
    return read_xml_rows(spark, path)


# --------------------------------------------------------------------------
# SQL statement of the result (DuckDB), over views named after the raw tables.


def _counts_sql(telemetry_present: bool, with_presence: bool = False) -> str:
    telemetry = "SELECT * FROM truck_events" if telemetry_present else (
        "SELECT * FROM truck_events WHERE FALSE"
    )
    clean = clean_telemetry_sql(telemetry)
    counts = [
        ("bronze_sales", "SELECT COUNT(*) FROM sale_rows"),
        ("bronze_customers", "SELECT COUNT(*) FROM customer_records"),
        ("bronze_telemetry", f"SELECT COUNT(*) FROM ({telemetry}) x"),
        ("silver_sales", f"SELECT COUNT(*) FROM ({ENRICH_SALES_SQL}) x"),
        ("silver_telemetry", f"SELECT COUNT(*) FROM ({clean}) x"),
        ("gold_customers", f"SELECT COUNT(*) FROM ({CUSTOMER_VALUE_SQL}) x"),
        ("gold_monthly", f"SELECT COUNT(*) FROM ({MONTHLY_CHANNEL_SALES_SQL}) x"),
        ("gold_products", f"SELECT COUNT(*) FROM ({PRODUCT_SALES_SQL}) x"),
        ("gold_fleet", f"SELECT COUNT(*) FROM ({fleet_summary_sql(clean)}) x"),
    ]
    presence = ", TRUE AS present" if with_presence else ""
    parts = [f"SELECT '{name}' AS \"table\"{presence}, CAST(({sql}) AS BIGINT) AS rows" for name, sql in counts]
    if with_presence:
        parts.append("SELECT 'kpi_log' AS \"table\", FALSE AS present, CAST(NULL AS BIGINT) AS rows")
    return "\nUNION ALL\n".join(parts)


MEDALLION_REFRESH_SQL = _counts_sql(True)

REFRESH_WITHOUT_TELEMETRY_SQL = _counts_sql(False)

VERSIONED_REFRESH_SQL = f"""
SELECT "table", 1 AS version, rows FROM ({REFRESH_WITHOUT_TELEMETRY_SQL}) before
UNION ALL SELECT "table", 2, rows FROM ({MEDALLION_REFRESH_SQL}) after
"""

SALES_REPORTS_UPKEEP_SQL = f"""
SELECT 'gold_customers' AS "table", customer_id, segment, city, NULL::INT AS year, NULL::INT AS month, NULL AS channel,
       NULL::INT AS product_id, total_spent AS total, purchases AS number, avg_ticket
FROM ({CUSTOMER_VALUE_SQL}) c
UNION ALL SELECT 'gold_monthly', NULL, NULL, NULL, year, month, channel, NULL, total_sales, transactions, avg_ticket
FROM ({MONTHLY_CHANNEL_SALES_SQL}) m
UNION ALL SELECT 'gold_products', NULL, NULL, NULL, NULL, NULL, NULL, product_id, total_sales, units_sold, NULL
FROM ({PRODUCT_SALES_SQL}) p
"""

TABLE_INVENTORY_SQL = _counts_sql(True, with_presence=True)

BRONZE_INGEST_SQL = """
SELECT 'bronze_sales' AS "table", CAST(COUNT(*) AS BIGINT) AS rows, TRUE AS matches FROM sale_rows
UNION ALL SELECT 'bronze_customers', CAST(COUNT(*) AS BIGINT), TRUE FROM customer_records
UNION ALL SELECT 'bronze_telemetry', CAST(COUNT(*) AS BIGINT), TRUE FROM truck_events
"""

TABLE_OVERWRITE_READBACK_SQL = ENRICH_SALES_SQL

TABLE_APPEND_READBACK_SQL = f"{CLEAN_TELEMETRY_SQL}\nUNION ALL\n{CLEAN_TELEMETRY_SQL}"

# CSV and XML may give back empty text as NULL; the library's readers do.
SALES_CSV_ROUNDTRIP_SQL = """
SELECT sale_id, customer_id, product_id, quantity, unit_price, discount, NULLIF(sale_date, '') AS sale_date,
       NULLIF(channel, '') AS channel, NULLIF(store, '') AS store, NULLIF(country, '') AS country,
       NULLIF(amount, '') AS amount
FROM sale_rows
"""

CUSTOMERS_JSON_ROUNDTRIP_SQL = "SELECT city, customer_id, segment, tenure_months FROM customer_records"

TELEMETRY_XML_ROUNDTRIP_SQL = "SELECT * FROM truck_events"
