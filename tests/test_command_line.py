"""The command line runs jobs and a refresh from CSV, JSON and XML sources."""

from __future__ import annotations

import os

from fleetmart.__main__ import available_jobs, main
from fleetmart.plans import inputs
from fleetmart.sources.files import write_csv, write_json, write_xml
from fleetmart.sources.tables import TableStore


def test_every_job_is_available():
    jobs = available_jobs()
    assert {"customer_value", "medallion_refresh", "live_fleet_kpis", "gps_decode"} <= set(jobs)


def test_job_writes_its_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "customers")
    assert main(["job", "clean_customers", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == inputs.customer_records(spark, sf0001).select("customer_id").distinct().count()


def test_refresh_from_source_files(spark, sf0001, scratch):
    sales, customers = os.path.join(scratch, "ventas"), os.path.join(scratch, "clientes")
    telemetry = os.path.join(scratch, "telemetria")
    write_csv(inputs.sale_rows(spark, sf0001), sales)
    write_json(inputs.customer_records(spark, sf0001), customers)
    write_xml(inputs.truck_events(spark, sf0001), telemetry)
    lake = os.path.join(scratch, "lake")
    args = ["refresh", "--sales", sales, "--customers", customers, "--telemetry", telemetry, "--lake", lake]
    assert main(args) == 0
    store = TableStore(spark, os.path.join(lake, "tables"))
    assert store.read("bronze_sales").count() == inputs.sale_rows(spark, sf0001).count()
    assert store.read("bronze_telemetry").count() == inputs.truck_events(spark, sf0001).count()
    assert store.read("gold_customers").count() > 0 and store.read("gold_fleet").count() > 0


def test_refresh_names_damaged_telemetry_files(spark, sf0001, scratch, capfd):
    sales, customers, telemetry = (os.path.join(scratch, n) for n in ("ventas", "clientes", "telemetria"))
    write_csv(inputs.sale_rows(spark, sf0001).limit(9), sales)
    write_json(inputs.customer_records(spark, sf0001).limit(9), customers)
    os.mkdir(telemetry)
    # Made-up documents, the second one cut off on purpose.
    for name, body in {"whole.xml": "<log><event><truck_id>A</truck_id></event></log>", "cut.xml": "<log><event><truck_id>B"}.items():
        with open(os.path.join(telemetry, name), "w", encoding="utf-8") as file:
            file.write(body)
    lake = os.path.join(scratch, "lake")
    args = ["refresh", "--sales", sales, "--customers", customers, "--telemetry", telemetry, "--lake", lake]
    assert main([*args, "--split-sales-files"]) == 0
    printed = capfd.readouterr().out
    assert "cut.xml" in printed and "whole.xml" not in printed


def test_refresh_without_telemetry_folder(spark, sf0001, scratch):
    sales, customers = os.path.join(scratch, "ventas"), os.path.join(scratch, "clientes")
    write_csv(inputs.sale_rows(spark, sf0001), sales)
    write_json(inputs.customer_records(spark, sf0001), customers)
    lake = os.path.join(scratch, "lake")
    missing = os.path.join(scratch, "no-telemetry")
    assert main(["refresh", "--sales", sales, "--customers", customers, "--telemetry", missing, "--lake", lake]) == 0
    assert TableStore(spark, os.path.join(lake, "tables")).read("gold_fleet").count() == 0


def test_refresh_from_spanish_layout(spark, sf0001, scratch):
    from fleetmart.schemas import SPANISH_CUSTOMER_COLUMNS, SPANISH_SALES_COLUMNS, SPANISH_TELEMETRY_COLUMNS

    def spanish(df, names):
        back = {english: spanish for spanish, english in names.items()}
        return df.withColumnsRenamed({c: back[c] for c in df.columns if c in back})

    sales, customers = os.path.join(scratch, "ventas"), os.path.join(scratch, "clientes")
    telemetry = os.path.join(scratch, "telemetria")
    write_csv(spanish(inputs.sale_rows(spark, sf0001), SPANISH_SALES_COLUMNS), sales)
    write_json(spanish(inputs.customer_records(spark, sf0001), SPANISH_CUSTOMER_COLUMNS), customers)
    write_xml(spanish(inputs.truck_events(spark, sf0001), SPANISH_TELEMETRY_COLUMNS), telemetry, "telemetria", "evento")
    lake = os.path.join(scratch, "lake")
    args = ["refresh", "--sales", sales, "--customers", customers, "--telemetry", telemetry, "--lake", lake]
    assert main(args + ["--spanish-columns"]) == 0
    store = TableStore(spark, os.path.join(lake, "tables"))
    assert "sale_id" in store.read("silver_sales").columns
    assert store.read("bronze_telemetry").count() == inputs.truck_events(spark, sf0001).count()
    assert store.read("gold_customers").count() > 0 and store.read("gold_fleet").count() > 0
