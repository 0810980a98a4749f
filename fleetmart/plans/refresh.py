"""The batch refresh: Bronze → Silver → Gold tables and their BI extracts.

Each layer is written, then read back to build the next one.  Reading the
stored table cuts the lineage: Gold never recomputes the raw scan, the
deduplication or the join, every Gold report sees the same Silver rows, and a
lost executor only repeats work from the last written layer.  Every table and
extract is fully overwritten on each run, so running the refresh twice gives
identical tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.exact import MONEY_SCALE, rounded_sum
from fleetmart.operators import cleaning, reports
from fleetmart.operators.joins import hot_keys
from fleetmart.schemas import TELEMETRY_FIELDS
from fleetmart.session import run_together
from fleetmart.sources import tables as t
from fleetmart.sources.exports import export_csv
from fleetmart.sources.tables import TableStore

# Extract folder names and the report order of each extract.
EXTRACTS = {
    t.GOLD_CUSTOMERS: ("customer_value", reports.CUSTOMER_ORDER),
    t.GOLD_MONTHLY: ("monthly_channel_sales", reports.MONTHLY_ORDER),
    t.GOLD_PRODUCTS: ("product_sales", reports.PRODUCT_ORDER),
    t.GOLD_FLEET: ("fleet_summary", reports.FLEET_ORDER),
}


@dataclass(frozen=True)
class Lakehouse:
    """A table store plus the folder of its BI extracts."""

    store: TableStore
    exports: str

    @classmethod
    def at(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "Lakehouse":
        root = root.rstrip("/")
        return cls(TableStore(spark, f"{root}/tables", fmt), f"{root}/exports")

    def extract_path(self, table: str) -> str:
        return f"{self.exports}/{EXTRACTS[table][0]}"


def bronze_ingest(lake: Lakehouse, sales: DataFrame, customers: DataFrame, telemetry: DataFrame) -> None:
    """Land the three sources unchanged: same columns, every row, no audit columns."""
    store = lake.store
    run_together(
        [
            lambda: store.overwrite(sales, t.BRONZE_SALES),
            lambda: store.overwrite(customers, t.BRONZE_CUSTOMERS),
            lambda: store.overwrite(telemetry.select(*TELEMETRY_FIELDS), t.BRONZE_TELEMETRY),
        ]
    )


def silver_refresh(lake: Lakehouse, *, quarantine: bool = False) -> None:
    """Enriched sales and cleaned telemetry from the stored Bronze tables."""
    store = lake.store
    raw_sales = store.read(t.BRONZE_SALES)
    raw_telemetry = store.read(t.BRONZE_TELEMETRY)

    def enriched_sales() -> None:
        enriched = cleaning.enrich_sales(
            cleaning.clean_sales(raw_sales),
            cleaning.clean_customers(store.read(t.BRONZE_CUSTOMERS)),
            hot_keys(raw_sales, "customer_id"),
        )
        store.overwrite(enriched, t.SILVER_SALES)

    actions = [
        enriched_sales,
        lambda: store.overwrite(cleaning.clean_telemetry(raw_telemetry), t.SILVER_TELEMETRY),
    ]
    if quarantine:
        actions += [
            lambda: store.overwrite(cleaning.sales_quarantine(raw_sales), t.SALES_QUARANTINE),
            lambda: store.overwrite(cleaning.telemetry_quarantine(raw_telemetry), t.TELEMETRY_QUARANTINE),
        ]
    run_together(actions)


def gold_refresh(lake: Lakehouse) -> None:
    """The four Gold reports from the stored Silver tables."""
    store = lake.store
    sales = store.read(t.SILVER_SALES)
    telemetry = store.read(t.SILVER_TELEMETRY)
    run_together(
        [
            lambda: store.overwrite(reports.customer_value(sales, ordered=False), t.GOLD_CUSTOMERS),
            lambda: store.overwrite(reports.monthly_channel_sales(sales, ordered=False), t.GOLD_MONTHLY),
            lambda: store.overwrite(reports.product_sales(sales, ordered=False), t.GOLD_PRODUCTS),
            lambda: store.overwrite(reports.fleet_summary(telemetry, ordered=False), t.GOLD_FLEET),
        ]
    )


def export_extracts(lake: Lakehouse) -> None:
    """One sorted single-file CSV extract per Gold report."""
    run_together(
        [
            (lambda table=table, order=order: export_csv(lake.store.read(table), lake.extract_path(table), order))
            for table, (_, order) in EXTRACTS.items()
        ]
    )


def medallion_refresh(
    lake: Lakehouse,
    sales: DataFrame,
    customers: DataFrame,
    telemetry: DataFrame,
    *,
    quarantine: bool = False,
    check_totals: bool = False,
) -> DataFrame:
    """Full rebuild of the nine tables and four extracts.

    ``telemetry`` may be empty (an absent input read with
    :func:`fleetmart.sources.files.optional_scan`): the telemetry tables and
    the fleet extract are then overwritten with empty content.  With
    ``check_totals`` the run fails before exporting when the stored Gold
    reports do not carry Silver's grand total (see :func:`stored_totals`).
    Returns one row per stored table with its row count after the refresh.
    """
    bronze_ingest(lake, sales, customers, telemetry)
    silver_refresh(lake, quarantine=quarantine)
    gold_refresh(lake)
    if check_totals:
        totals = stored_totals(lake).first()
        if not totals["consistent"]:
            raise ValueError(f"Gold grand totals disagree with Silver: {totals.asDict()}")
    export_extracts(lake)
    return table_counts(lake)


def publish_report(lake: Lakehouse, report: DataFrame, table: str) -> DataFrame:
    """Replace one Gold table and its CSV extract; returns the stored report in its order."""
    order = EXTRACTS[table][1]
    lake.store.overwrite(report, table)
    stored = lake.store.read(table)
    export_csv(stored, lake.extract_path(table), order)
    return stored.orderBy(*reports.sort_columns(order))


def stored_totals(lake: Lakehouse) -> DataFrame:
    """Grand totals of Silver sales and of the three stored sales reports.

    One row: the exact sums of Silver ``amount`` and of each report's money
    column, rounded half up to cents, and whether all four agree.  Reads one
    column of Silver and the small Gold tables.
    """
    store = lake.store
    sources = [
        ("silver_total", store.read(t.SILVER_SALES), "amount"),
        ("customers_total", store.read(t.GOLD_CUSTOMERS), "total_spent"),
        ("monthly_total", store.read(t.GOLD_MONTHLY), "total_sales"),
        ("products_total", store.read(t.GOLD_PRODUCTS), "total_sales"),
    ]
    parts = [
        frame.agg(rounded_sum(column, MONEY_SCALE).alias("_value")).select(F.lit(name).alias("_name"), "_value")
        for name, frame, column in sources
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    names = [name for name, _, _ in sources]
    totals = stacked.agg(*[F.max(F.when(F.col("_name") == n, F.col("_value"))).alias(n) for n in names])
    agree = F.col(names[0]).eqNullSafe(F.col(names[1]))
    for other in names[2:]:
        agree = agree & F.col(names[0]).eqNullSafe(F.col(other))
    return totals.select(*names, agree.alias("consistent"))


def table_counts(lake: Lakehouse) -> DataFrame:
    """``table`` and ``rows`` for the nine refresh tables."""
    return lake.store.row_counts(t.REFRESH_TABLES).select("table", "rows")


def bronze_report(lake: Lakehouse, sales: DataFrame, customers: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per Bronze table: stored row count and whether it equals its input.

    Equality is as multisets of rows (see :func:`same_multiset`).
    """
    pairs = [
        (t.BRONZE_SALES, sales),
        (t.BRONZE_CUSTOMERS, customers),
        (t.BRONZE_TELEMETRY, telemetry.select(*TELEMETRY_FIELDS)),
    ]
    matches: dict[str, bool] = {}

    def check(name: str, source: DataFrame) -> None:
        matches[name] = same_multiset(lake.store.read(name), source)

    run_together([lambda name=name, source=source: check(name, source) for name, source in pairs])
    parts = [
        lake.store.read(name)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), F.col("rows"), F.lit(matches[name]).alias("matches"))
        for name, _ in pairs
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def same_multiset(left: DataFrame, right: DataFrame, exact: bool = True) -> bool:
    """True when both tables hold the same rows the same number of times.

    ``exact`` compares the rows themselves: both sides are grouped together by
    content (reduced map-side, one shuffle), counting one up and the other down.
    ``exact=False`` compares the row count and two order-independent sums of
    64-bit row hashes instead; one pass over each table and no shuffle, for
    tables too large to compare row by row.  It never reports a difference
    where there is none, and misses a real one only on a hash collision.
    """
    columns = right.columns
    if sorted(left.columns) != sorted(columns):
        return False
    if not exact:
        return _fingerprint(left.select(*columns)) == _fingerprint(right.select(*columns))
    # Row counts first: cheap (Parquet footers) and decisive when they differ.
    if left.count() != right.count():
        return False
    both = left.select(*columns, F.lit(1).alias("_side")).unionByName(right.select(*columns, F.lit(-1).alias("_side")))
    return both.groupBy(*columns).agg(F.sum("_side").alias("_left_over")).where("_left_over != 0").isEmpty()


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and two sums of independent row hashes (exact decimal sums)."""
    cells = [F.col(c) for c in df.columns]
    first = F.xxhash64(*cells).cast("decimal(20,0)")
    second = F.xxhash64(F.lit("fingerprint"), *cells).cast("decimal(20,0)")
    row = df.agg(F.count(F.lit(1)), F.sum(first), F.sum(second)).first()
    return tuple(row)
