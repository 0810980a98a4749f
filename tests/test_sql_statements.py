"""Every job with a SQL statement of its result returns what DuckDB computes over the same tables."""

from __future__ import annotations

import os

import pytest

from fleetmart.plans import fleet_jobs, gps_jobs, sales_jobs, storage_jobs, stream_jobs
from sql_check import differences, duckdb_rows

BATCH_CASES = [
    (sales_jobs.clean_sales, sales_jobs.CLEAN_SALES_SQL),
    (sales_jobs.clean_customers, sales_jobs.CLEAN_CUSTOMERS_SQL),
    (sales_jobs.enrich_sales, sales_jobs.ENRICH_SALES_SQL),
    (sales_jobs.customer_value, sales_jobs.CUSTOMER_VALUE_SQL),
    (sales_jobs.monthly_channel_sales, sales_jobs.MONTHLY_CHANNEL_SALES_SQL),
    (sales_jobs.product_sales, sales_jobs.PRODUCT_SALES_SQL),
    (sales_jobs.top_customers, sales_jobs.TOP_CUSTOMERS_SQL),
    (sales_jobs.monthly_first_rows, sales_jobs.MONTHLY_FIRST_ROWS_SQL),
    (sales_jobs.customer_value_extract, sales_jobs.CUSTOMER_VALUE_EXTRACT_SQL),
    (sales_jobs.monthly_channel_extract, sales_jobs.MONTHLY_CHANNEL_EXTRACT_SQL),
    (sales_jobs.product_sales_extract, sales_jobs.PRODUCT_SALES_EXTRACT_SQL),
    (sales_jobs.sales_quarantine, sales_jobs.SALES_QUARANTINE_SQL),
    (sales_jobs.orphan_sales, sales_jobs.ORPHAN_SALES_SQL),
    (sales_jobs.sale_id_conflicts, sales_jobs.SALE_ID_CONFLICTS_SQL),
    (sales_jobs.gold_totals_check, sales_jobs.GOLD_TOTALS_CHECK_SQL),
    (sales_jobs.net_amount_mismatches, sales_jobs.NET_AMOUNT_MISMATCHES_SQL),
    (sales_jobs.customer_record_conflicts, sales_jobs.CUSTOMER_RECORD_CONFLICTS_SQL),
    (sales_jobs.sales_cube, sales_jobs.SALES_CUBE_SQL),
    (sales_jobs.customer_purchase_gaps, sales_jobs.CUSTOMER_PURCHASE_GAPS_SQL),
    (fleet_jobs.truck_delay_episodes, fleet_jobs.TRUCK_DELAY_EPISODES_SQL),
    (fleet_jobs.truck_event_conflicts, fleet_jobs.TRUCK_EVENT_CONFLICTS_SQL),
    (fleet_jobs.clean_telemetry, fleet_jobs.CLEAN_TELEMETRY_SQL),
    (fleet_jobs.fleet_summary, fleet_jobs.FLEET_SUMMARY_SQL),
    (fleet_jobs.fleet_first_rows, fleet_jobs.FLEET_FIRST_ROWS_SQL),
    (fleet_jobs.fleet_summary_extract, fleet_jobs.FLEET_SUMMARY_EXTRACT_SQL),
    (fleet_jobs.telemetry_quarantine, fleet_jobs.TELEMETRY_QUARANTINE_SQL),
    (fleet_jobs.batch_window_kpis, fleet_jobs.BATCH_WINDOW_KPIS_SQL),
    (fleet_jobs.telemetry_xml_scan, fleet_jobs.TELEMETRY_XML_SCAN_SQL),
    (fleet_jobs.optional_telemetry_scan, fleet_jobs.TELEMETRY_XML_SCAN_SQL),
    (fleet_jobs.xml_fleet_summary, fleet_jobs.XML_FLEET_SUMMARY_SQL),
    (gps_jobs.gps_decode, gps_jobs.GPS_DECODE_SQL),
    (gps_jobs.delay_alerts, gps_jobs.DELAY_ALERT_EVENTS_SQL),
    (gps_jobs.gps_malformed_messages, gps_jobs.GPS_MALFORMED_MESSAGES_SQL),
    (gps_jobs.gps_repeated_payloads, gps_jobs.GPS_REPEATED_PAYLOADS_SQL),
    (gps_jobs.gps_event_lag, gps_jobs.GPS_EVENT_LAG_SQL),
    (gps_jobs.event_positions, gps_jobs.EVENT_POSITIONS_SQL),
    (gps_jobs.trucks_close_together, gps_jobs.TRUCKS_CLOSE_TOGETHER_SQL),
    (sales_jobs.ticket_medians, sales_jobs.TICKET_MEDIANS_SQL),
    (storage_jobs.medallion_refresh, storage_jobs.MEDALLION_REFRESH_SQL),
    (storage_jobs.refresh_without_telemetry, storage_jobs.REFRESH_WITHOUT_TELEMETRY_SQL),
    (storage_jobs.incremental_sales_refresh, sales_jobs.CUSTOMER_VALUE_SQL),
    (storage_jobs.sales_reports_upkeep, storage_jobs.SALES_REPORTS_UPKEEP_SQL),
    (storage_jobs.versioned_refresh, storage_jobs.VERSIONED_REFRESH_SQL),
    (storage_jobs.table_inventory, storage_jobs.TABLE_INVENTORY_SQL),
    (storage_jobs.bronze_ingest, storage_jobs.BRONZE_INGEST_SQL),
    (storage_jobs.table_overwrite_readback, storage_jobs.TABLE_OVERWRITE_READBACK_SQL),
    (storage_jobs.table_append_readback, storage_jobs.TABLE_APPEND_READBACK_SQL),
    (storage_jobs.sales_csv_roundtrip, storage_jobs.SALES_CSV_ROUNDTRIP_SQL),
    (storage_jobs.customers_json_roundtrip, storage_jobs.CUSTOMERS_JSON_ROUNDTRIP_SQL),
    (storage_jobs.telemetry_xml_roundtrip, storage_jobs.TELEMETRY_XML_ROUNDTRIP_SQL),
]

STREAM_CASES = [
    (stream_jobs.live_delay_recoveries, stream_jobs.LIVE_DELAY_RECOVERIES_SQL),
    (stream_jobs.truck_trips, stream_jobs.TRUCK_TRIPS_SQL),
    (stream_jobs.truck_last_positions, stream_jobs.TRUCK_LAST_POSITIONS_SQL),
    (stream_jobs.live_fleet_kpis_exact, stream_jobs.LIVE_FLEET_KPIS_EXACT_SQL),
    (stream_jobs.kpi_stream_restart, stream_jobs.LIVE_FLEET_KPIS_EXACT_SQL),
    (stream_jobs.telemetry_stream_replay, fleet_jobs.BATCH_WINDOW_KPIS_SQL),
]


def _check(spark, data_dir, job, sql):
    df = job(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, sql)
    assert df.columns == columns
    only_spark, only_sql = differences(df.collect(), expected)
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("job,sql", BATCH_CASES, ids=[j.__name__ for j, _ in BATCH_CASES])
def test_batch_job_matches_sql(spark, sf0001, job, sql):
    _check(spark, sf0001, job, sql)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[j.__name__ for j, _ in STREAM_CASES])
def test_stream_job_matches_sql(spark, sf0001, job, sql):
    _check(spark, sf0001, job, sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (sales_jobs.customer_value, sales_jobs.CUSTOMER_VALUE_SQL),
        (sales_jobs.sales_quarantine, sales_jobs.SALES_QUARANTINE_SQL),
        (fleet_jobs.fleet_summary, fleet_jobs.FLEET_SUMMARY_SQL),
        (gps_jobs.gps_malformed_messages, gps_jobs.GPS_MALFORMED_MESSAGES_SQL),
    ],
    ids=["customer_value", "sales_quarantine", "fleet_summary", "gps_malformed_messages"],
)
def test_jobs_match_sql_at_larger_size(spark, sf001, job, sql):
    _check(spark, sf001, job, sql)


@pytest.mark.parametrize("job", [stream_jobs.live_fleet_kpis, stream_jobs.kpi_log_current], ids=["live", "current"])
def test_live_estimate_stays_within_bound(spark, sf001, job):
    got = {(r["window_start"], r["zone"]): tuple(r) for r in job(spark, sf001).collect()}
    _, exact_rows = duckdb_rows(sf001, stream_jobs.LIVE_FLEET_KPIS_EXACT_SQL)
    exact = {(r[0], r[2]): r for r in exact_rows}
    assert set(got) == set(exact)
    for key, row in exact.items():
        estimate = got[key][3]
        assert abs(estimate - row[3]) <= max(2, 0.15 * row[3])
        assert got[key][:3] + got[key][4:] == tuple(row[:3]) + tuple(row[4:])


def test_latest_windows_are_the_newest_fifty(spark, sf0001):
    rows = stream_jobs.latest_kpi_windows(spark, sf0001).collect()
    _, exact_rows = duckdb_rows(sf0001, stream_jobs.LIVE_FLEET_KPIS_EXACT_SQL)
    newest = sorted(exact_rows, key=lambda r: (-r[0].timestamp(), r[2] is not None, r[2] or ""))[:50]
    assert [(r["window_start"], r["zone"]) for r in rows] == [(r[0], r[2]) for r in newest]


def test_odd_tables_when_present(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    for job, sql in [
        (sales_jobs.clean_sales, sales_jobs.CLEAN_SALES_SQL),
        (fleet_jobs.clean_telemetry, fleet_jobs.CLEAN_TELEMETRY_SQL),
        (sales_jobs.sales_cube, sales_jobs.SALES_CUBE_SQL),
        (sales_jobs.customer_purchase_gaps, sales_jobs.CUSTOMER_PURCHASE_GAPS_SQL),
        (fleet_jobs.truck_delay_episodes, fleet_jobs.TRUCK_DELAY_EPISODES_SQL),
        (gps_jobs.gps_decode, gps_jobs.GPS_DECODE_SQL),
        (gps_jobs.event_positions, gps_jobs.EVENT_POSITIONS_SQL),
        (sales_jobs.ticket_medians, sales_jobs.TICKET_MEDIANS_SQL),
    ]:
        _check(spark, odd, job, sql)


def test_update_mode_only_drops_late_events(spark, sf0001):
    update = {(r["window_start"], r["zone"]): r["events"] for r in stream_jobs.kpi_update_mode(spark, sf0001).collect()}
    _, exact_rows = duckdb_rows(sf0001, stream_jobs.LIVE_FLEET_KPIS_EXACT_SQL)
    complete = {(r[0], r[2]): r[8] for r in exact_rows}
    assert update and set(update) <= set(complete)
    assert all(events <= complete[key] for key, events in update.items())
    assert sum(update.values()) <= sum(complete.values())
