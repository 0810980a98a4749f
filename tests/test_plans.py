"""Physical plans: no Python evaluation, pushed-down scans, map-side reduction."""

from __future__ import annotations

import pytest

from fleetmart.operators import cleaning, reports
from fleetmart.plans import fleet_jobs, gps_jobs, inputs, sales_jobs
from fleetmart.sources.tables import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        sales_jobs.clean_sales,
        sales_jobs.top_customers,
        sales_jobs.orphan_sales,
        sales_jobs.sale_id_conflicts,
        fleet_jobs.batch_window_kpis,
        fleet_jobs.telemetry_xml_scan,
        gps_jobs.gps_decode,
        gps_jobs.gps_event_lag,
    ],
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_customers_is_a_top_k(spark, sf0001):
    df = sales_jobs.top_customers(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_dedup_limits_groups_before_the_shuffle(spark, sf0001):
    df = cleaning.clean_sales(inputs.sale_rows(spark, sf0001))
    assert "WindowGroupLimit" in _plan(df)
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in physical and "Final" in physical


def test_gold_reads_only_needed_silver_columns(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    sales = cleaning.clean_sales(inputs.sale_rows(spark, sf0001))
    customers = cleaning.clean_customers(inputs.customer_records(spark, sf0001))
    store.overwrite(cleaning.enrich_sales(sales, customers), "silver_sales")
    plan = _plan(reports.monthly_channel_sales(store.read("silver_sales"), ordered=False))
    schema = plan[plan.find("ReadSchema"):].split("\n")[0]
    assert "customer_id" not in schema and "amount" in schema and "channel" in schema


def test_customer_value_joins_one_row_per_customer(spark, sf0001):
    sales = cleaning.clean_sales(inputs.sale_rows(spark, sf0001))
    customers = cleaning.clean_customers(inputs.customer_records(spark, sf0001))
    plan = _plan(reports.customer_value_from_clean(sales, customers, ordered=False))
    join = plan.find("Join")
    assert join >= 0 and plan.find("HashAggregate", join) > join
