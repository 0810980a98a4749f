"""Raw input tables as the jobs receive them, read from one folder.

Each raw source is a Parquet table named after the source inside the data
folder: ``sale_rows``, ``customer_records``, ``truck_events``,
``gps_messages`` (a captured broker topic) and ``telemetry_files`` (whole XML
documents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.schemas import TRUCK_EVENTS
from fleetmart.sources.files import optional_scan
from fleetmart.sources.messages import broker_records

SALE_ROWS = "sale_rows"
CUSTOMER_RECORDS = "customer_records"
TRUCK_EVENTS_TABLE = "truck_events"
GPS_MESSAGES = "gps_messages"
TELEMETRY_FILES = "telemetry_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table read as a stream of its files.

    A file stream takes a folder or a pattern; the pattern here also fits a table that is one file.
    """
    path = table_path(data_dir, name)
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")


def sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALE_ROWS)


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_RECORDS)


def truck_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRUCK_EVENTS_TABLE)


def optional_truck_events(spark: SparkSession, path: str) -> DataFrame:
    """Telemetry rows from ``path``, or an empty eight-text-column table."""
    return optional_scan(spark, lambda: spark.read.parquet(path), TRUCK_EVENTS)


def gps_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured GPS topic with Kafka column names."""
    return broker_records(read_table(spark, data_dir, GPS_MESSAGES))


def telemetry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TELEMETRY_FILES)
