"""Command line: run a job, refresh a lakehouse from its source files, or start the KPI stream.

Examples (``spark-submit`` works the same way with this module's path)::

    python -m fleetmart job customer_value /data/raw --output /out/customer_value
    python -m fleetmart refresh --sales /in/ventas --customers /in/clientes \\
        --telemetry /in/telemetria --lake /lake
    python -m fleetmart live-kpis --bootstrap broker:9092 --topic fleet-gps --out /lake/kpi
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fleetmart.operators.windows import APPROXIMATE, EXACT
from fleetmart.plans import fleet_jobs, gps_jobs, sales_jobs, storage_jobs, stream_jobs
from fleetmart.plans.refresh import Lakehouse, medallion_refresh
from fleetmart.schemas import (
    CUSTOMER_RECORDS,
    SALE_ROWS,
    SPANISH_CUSTOMER_COLUMNS,
    SPANISH_SALES_COLUMNS,
    SPANISH_TELEMETRY_COLUMNS,
    TELEMETRY_FIELDS,
    TRUCK_EVENTS,
)
from fleetmart.session import RECOMMENDED_CONF
from fleetmart.sources.files import optional_scan, read_csv, read_json, read_xml_events, unreadable_xml_files
from fleetmart.sources.messages import GPS_TOPIC, read_kafka_stream
from fleetmart.streaming.kpi_job import KpiOutputs, start_kpi_job

JOB_MODULES = [sales_jobs, fleet_jobs, gps_jobs, storage_jobs, stream_jobs]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function of :mod:`fleetmart.plans` taking (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = function
    return found


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("fleetmart").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def _sources(spark: SparkSession, args: argparse.Namespace) -> tuple[DataFrame, DataFrame, DataFrame]:
    spanish = args.spanish_columns
    names = SPANISH_SALES_COLUMNS if spanish else None
    sales = read_csv(spark, args.sales, None if spanish else SALE_ROWS, names, multi_line=not args.split_sales_files)
    customers = read_json(
        spark, args.customers, None if spanish else CUSTOMER_RECORDS, SPANISH_CUSTOMER_COLUMNS if spanish else None
    )
    if spanish:
        fields = [k for k, v in SPANISH_TELEMETRY_COLUMNS.items() if v in TELEMETRY_FIELDS]
        row_tag, rename = "evento", SPANISH_TELEMETRY_COLUMNS
    else:
        fields, row_tag, rename = TELEMETRY_FIELDS, "event", None
    telemetry = optional_scan(
        spark, lambda: read_xml_events(spark, args.telemetry, fields, row_tag, rename), TRUCK_EVENTS
    )
    return sales, customers, telemetry


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetmart", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    job = commands.add_parser("job", help="run one job over a folder of raw Parquet tables")
    job.add_argument("name", choices=sorted(available_jobs()))
    job.add_argument("data_dir")
    job.add_argument("--output", help="write the result here as Parquet instead of printing it")
    job.add_argument("--show", type=int, default=20, help="rows to print when no output is given")

    refresh = commands.add_parser("refresh", help="full refresh from CSV sales, JSON customers, XML telemetry")
    refresh.add_argument("--sales", required=True)
    refresh.add_argument("--customers", required=True)
    refresh.add_argument("--telemetry", required=True, help="XML folder; may be absent")
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--format", default="parquet", help="table format, e.g. parquet or delta")
    refresh.add_argument("--list-files", type=int, default=100, help="damaged telemetry files to print at most")
    refresh.add_argument("--split-sales-files", action="store_true", help="read large CSV files in parallel; no value may hold a line break")
    refresh.add_argument("--spanish-columns", action="store_true", help="inputs use Spanish column and tag names")

    live = commands.add_parser("live-kpis", help="run the GPS KPI stream until stopped")
    live.add_argument("--bootstrap", required=True, help="Kafka bootstrap servers")
    live.add_argument("--topic", default=GPS_TOPIC)
    live.add_argument("--out", required=True, help="root of the KPI log, CSV parts and checkpoint")
    live.add_argument("--exact", action="store_true", help="exact distinct truck counts")
    live.add_argument("--mode", choices=["complete", "update"], default="complete")
    live.add_argument("--max-offsets-per-trigger", type=int, help="bound on messages per micro-batch")
    live.add_argument("--min-partitions", type=int, help="Spark tasks to split the topic into")

    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "job":
        result = available_jobs()[args.name](spark, args.data_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "refresh":
        counts = medallion_refresh(Lakehouse.at(spark, args.lake, args.format), *_sources(spark, args))
        counts.show(truncate=False)
        unreadable = optional_scan(spark, lambda: unreadable_xml_files(spark, args.telemetry), StructType([StructField("file", StringType())]))
        if not unreadable.isEmpty():
            print("Telemetry files that are damaged, so that events may be missing:")
            unreadable.show(args.list_files, truncate=False)
    else:
        query = start_kpi_job(
            read_kafka_stream(
                spark, args.bootstrap, args.topic, args.max_offsets_per_trigger, args.min_partitions
            ),
            KpiOutputs.under(args.out),
            distinct=EXACT if args.exact else APPROXIMATE,
            output_mode=args.mode,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
