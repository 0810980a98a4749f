"""Jobs over a handful of made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetmart.plans import fleet_jobs, gps_jobs, sales_jobs, storage_jobs
from fleetmart.schemas import SALE_ROWS, TELEMETRY_FIELDS

UTC = dt.timezone.utc


def sale(sale_id, customer, amount, channel="WEB", product=1, day="2025-03-05"):
    return sale_id, customer, product, 2, 10.0, 0.0, day, channel, "Tienda-1", "X", amount


def event(event_id, truck, zone="SUR", status="ACTIVO", speed="50.0", ts="2025-11-14 08:00:10"):
    return event_id, truck, zone, status, speed, "2.5", "60", ts


def message(offset, text, arrived):
    return "fleet-gps", 0, offset, arrived, None, bytearray(text.encode())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    sales = [
        sale(1, 1, "20.00"),
        sale(1, 1, "20.00"),  # exact copy
        sale(2, 1, "30.00", "APP", 2),
        sale(2, 1, "31.00", "APP", 2),  # disagreeing copy
        sale(3, 99, "5.50"),  # unknown customer
        sale(4, 99, "4.50", day="2025-04-01"),
        sale(5, None, "7.00"),
        sale(6, 2, "-1.00"),
    ]
    events = [
        event("1", "CAM-1"),
        event("2", "CAM-1", speed="10.0"),
        event("3", "CAM-2", status="RETRASADO", speed="30.0"),
        event("4", "CAM-2", status="RETRASADO", speed="5.0", ts="2025-11-14 08:00:30"),
        event("5", "CAM-3", zone="NORTE"),
        event("5", "CAM-3", zone="NORTE"),
        event("6", None),
    ]
    payload = '{"truck_id": "CAM-1", "zone": "SUR", "ts": "2025-11-14 08:00:00"}'
    at = dt.datetime(2025, 11, 14, 8, 0, 30, tzinfo=UTC)
    messages = [message(0, payload, at), message(1, payload, at + dt.timedelta(minutes=2)), message(2, "broken", at)]
    rows = "".join(f"<event>{''.join(f'<{k}>{v}</{k}>' for k, v in zip(TELEMETRY_FIELDS, e) if v)}</event>" for e in events)
    spark.createDataFrame(sales, SALE_ROWS).write.parquet(f"{root}/sale_rows.parquet")
    customers = [(1, "Premium", None, 3), (2, "Regular", "Y", 4)]
    spark.createDataFrame(customers, "customer_id long, segment string, city string, tenure_months long").write.parquet(f"{root}/customer_records.parquet")
    spark.createDataFrame(events, ", ".join(f"{f} string" for f in TELEMETRY_FIELDS)).write.parquet(f"{root}/truck_events.parquet")
    topic = "msg_topic string, msg_partition int, msg_offset long, msg_time timestamp, msg_key binary, msg_value binary"
    spark.createDataFrame(messages, topic).write.parquet(f"{root}/gps_messages.parquet")
    spark.createDataFrame([("f", at, f"<telemetry>{rows}</telemetry>")], "file_name string, modified_at timestamp, body string").write.parquet(f"{root}/telemetry_files.parquet")
    return root


def result(job, spark, tables) -> list[tuple]:
    return sorted((tuple(r) for r in job(spark, tables).collect()), key=str)


def utc(second: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(dt.datetime(2025, 11, 14, 8, 0, tzinfo=UTC).timestamp() + second)


EXPECTED = {
    sales_jobs.orphan_sales: [(99, 2, 10.0)],
    sales_jobs.sale_id_conflicts: [(2, 2, 2)],
    sales_jobs.gold_totals_check: [(60.0, 60.0, 60.0, 60.0, True)],
    sales_jobs.net_amount_mismatches: [
        (2, 2, 10.0, 0.0, 30.0, 20.0, 10.0),
        (3, 2, 10.0, 0.0, 5.5, 20.0, -14.5),
        (4, 2, 10.0, 0.0, 4.5, 20.0, -15.5),
    ],
    gps_jobs.gps_event_lag: [("SUR", 2, 1, 150.0)],
    gps_jobs.gps_repeated_payloads: [('{"truck_id": "CAM-1", "zone": "SUR", "ts": "2025-11-14 08:00:00"}', 2, utc(30))],
    fleet_jobs.batch_window_kpis: [
        (utc(0), utc(30), "NORTE", 1, 2.5, 50.0, 60.0, None, 1, 0),
        (utc(0), utc(30), "SUR", 2, 7.5, 30.0, 60.0, None, 3, 2),
        (utc(30), utc(60), "SUR", 1, 2.5, 5.0, 60.0, None, 1, 1),
    ],
    fleet_jobs.xml_fleet_summary: [
        ("NORTE", "ACTIVO", 1, 2.5, 50.0, 60.0),
        ("SUR", "ACTIVO", 1, 5.0, 30.0, 60.0),
        ("SUR", "RETRASADO", 1, 5.0, 17.5, 60.0),
    ],
    fleet_jobs.fleet_alerts_by_truck: [
        ("CAM-1", "SUR", 2, 1, pytest.approx(1 / 3)),
        ("CAM-2", "SUR", 2, 2, pytest.approx(2 / 3)),
        ("CAM-3", "NORTE", 1, 0, None),
    ],
    storage_jobs.table_inventory: [
        ("bronze_customers", True, 2),
        ("bronze_sales", True, 8),
        ("bronze_telemetry", True, 7),
        ("gold_customers", True, 2),
        ("gold_fleet", True, 3),
        ("gold_monthly", True, 3),
        ("gold_products", True, 2),
        ("kpi_log", False, None),
        ("silver_sales", True, 4),
        ("silver_telemetry", True, 5),
    ],
    storage_jobs.table_preview: [(1, "Premium", "Sin ciudad", 50.0, 2, 25.0), (99, None, None, 10.0, 2, 5.0)],
    storage_jobs.publish_reports: [(name, n, 1, n) for name, n in [("gold_customers", 2), ("gold_fleet", 3), ("gold_monthly", 3), ("gold_products", 2)]],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda j: j.__name__)
def test_worked_answer(spark, tables, job):
    assert result(job, spark, tables) == EXPECTED[job]
