"""A layered store of tables addressed by name below one root folder.

Parquet is the default format; any format with a Spark reader and writer
(``delta`` where its connector is installed) can be named instead.  Parquet
overwrite is not atomic and keeps no versions: a reader running during an
overwrite may see a partial table.  :class:`Refreshes` has neither limit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.sources.files import is_missing_path

BRONZE_SALES = "bronze_sales"
BRONZE_CUSTOMERS = "bronze_customers"
BRONZE_TELEMETRY = "bronze_telemetry"
SILVER_SALES = "silver_sales"
SILVER_TELEMETRY = "silver_telemetry"
SALES_QUARANTINE = "silver_sales_quarantine"
TELEMETRY_QUARANTINE = "silver_telemetry_quarantine"
GOLD_CUSTOMERS = "gold_customers"
GOLD_MONTHLY = "gold_monthly"
GOLD_PRODUCTS = "gold_products"
GOLD_FLEET = "gold_fleet"
KPI_LOG = "kpi_log"
TRUCK_POSITIONS = "truck_positions"
TRUCK_TRIPS = "truck_trips"
REFRESHES = "refreshes"
DAILY_REACH = "daily_reach"

# Tables of the batch refresh, in layer order.
REFRESH_TABLES = [
    BRONZE_SALES,
    BRONZE_CUSTOMERS,
    BRONZE_TELEMETRY,
    SILVER_SALES,
    SILVER_TELEMETRY,
    GOLD_CUSTOMERS,
    GOLD_MONTHLY,
    GOLD_PRODUCTS,
    GOLD_FLEET,
]
# Every table the lakehouse is expected to hold.
EXPECTED_TABLES = REFRESH_TABLES + [KPI_LOG]


class TableStore:
    """Tables stored as ``<root>/<name>`` in one format."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def overwrite(self, df: DataFrame, name: str) -> str:
        """Replace the table's content (schema included) with ``df``."""
        df.write.format(self.fmt).mode("overwrite").save(self.path(name))
        return self.path(name)

    def append(self, df: DataFrame, name: str) -> str:
        """Add ``df``'s rows to the table, creating it if needed."""
        df.write.format(self.fmt).mode("append").save(self.path(name))
        return self.path(name)

    def read(self, name: str) -> DataFrame:
        """The table's current state."""
        return self.spark.read.format(self.fmt).load(self.path(name))

    def try_read(self, name: str) -> DataFrame | None:
        """The table, or None when it does not exist (an empty folder included)."""
        try:
            df = self.read(name)
            df.schema
            return df
        except AnalysisException as error:
            if is_missing_path(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
                return None
            raise

    def exists(self, name: str) -> bool:
        """Whether the table can be read; a missing table is not an error."""
        return self.try_read(name) is not None

    def row_counts(self, names: list[str]) -> DataFrame:
        """One row per name: ``table``, ``present`` and exact ``rows``.

        Counting runs on the executors, all tables in one job; a missing table
        reports ``present = false`` and NULL rows instead of failing.
        """
        parts = []
        for name in names:
            table = self.try_read(name)
            if table is not None:
                parts.append(
                    table.agg(F.count(F.lit(1)).alias("rows")).select(
                        F.lit(name).alias("table"), F.lit(True).alias("present"), F.col("rows")
                    )
                )
            else:
                parts.append(
                    self.spark.range(1).select(
                        F.lit(name).alias("table"),
                        F.lit(False).alias("present"),
                        F.lit(None).cast("bigint").alias("rows"),
                    )
                )
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result


class Refreshes:
    """A lakehouse whose tables keep what every refresh wrote, partitioned by the refresh's number.

    A refresh writes into its own partition of each table.  Only when it is finished does its number join the table
    ``refreshes``, and then all its tables become current at once.  One that fails stays invisible,
    and the next refresh takes its number and place.  One refresh runs at a time.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet") -> None:
        self._log = TableStore(spark, root, fmt)

    def last(self) -> int:
        """The number of the last finished refresh, 0 before the first."""
        finished = self._log.try_read(REFRESHES)
        return 0 if finished is None else finished.agg(F.max("refresh")).first()[0]

    def tables(self, refresh: int | None = None) -> TableStore:
        """The tables as one refresh left them, by default the last finished one."""
        return RefreshTables(self._log, refresh or self.last())

    def begin(self) -> TableStore:
        """Where the next refresh writes its tables and reads them back."""
        return self.tables(self.last() + 1)

    def finish(self) -> None:
        """Make the tables of the refresh that was begun the current ones."""
        finished = self._log.spark.range(1).select(F.lit(self.last() + 1).alias("refresh"), F.current_timestamp().alias("finished_at"))
        self._log.append(finished, REFRESHES)

    def history(self, name: str) -> DataFrame:
        """A table's rows of all refreshes with the column ``refresh``, to filter and compare."""
        return self._log.spark.read.format(self._log.fmt).option("mergeSchema", "true").load(self._log.path(name))


class RefreshTables(TableStore):
    """The partitions that one refresh wrote, used as a store of their own."""

    def __init__(self, store: TableStore, refresh: int) -> None:
        super().__init__(store.spark, store.root, store.fmt)
        self.refresh = refresh

    def path(self, name: str) -> str:
        return f"{super().path(name)}/refresh={self.refresh}"
