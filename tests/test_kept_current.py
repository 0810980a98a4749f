"""Tables that jobs keep current: versions, truck positions, taken-in files, episodes over midnight.

All rows, messages and documents here are made up for the tests, the broken ones on purpose.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
import re
from collections import Counter

import pytest

from fleetmart.operators import cleaning, reports
from fleetmart.plans.incremental import SALE_SURVIVORS, add_delivery, silver_sales, stored_ranges
from fleetmart.schemas import CUSTOMER_RECORDS, SALE_ROWS, TELEMETRY_FIELDS, TELEMETRY_FILES
from fleetmart.sources.messages import BROKER_RECORDS
from fleetmart.sources.tables import GOLD_CUSTOMERS, GOLD_MONTHLY, GOLD_PRODUCTS, TRUCK_POSITIONS, Refreshes, TableStore
from fleetmart.streaming.file_intake import IntakeOutputs, read_batches, start_file_intake
from fleetmart.streaming.positions import start_position_job
from fleetmart.streaming.recoveries import RecoveryOutputs, delay_recoveries, start_recovery_job

UTC = dt.timezone.utc
ARRIVED = dt.datetime(2025, 11, 14, 9, tzinfo=UTC)


def test_refreshes_stay_readable_and_a_failed_one_changes_nothing(spark, scratch):
    refreshes = Refreshes(spark, scratch)
    assert refreshes.last() == 0 and refreshes.tables().try_read("t") is None
    first = refreshes.begin()
    first.overwrite(spark.range(3), "t")
    first.append(spark.range(2), "t")
    assert first.read("t").count() == 5 and not refreshes.tables().exists("t")
    refreshes.finish()
    failing = spark.range(4).selectExpr("raise_error('stop') AS x")
    with pytest.raises(Exception, match="stop"):
        refreshes.begin().overwrite(failing, "t")
    assert refreshes.last() == 1 and refreshes.tables().read("t").columns == ["id"]
    refreshes.begin().overwrite(spark.range(5).toDF("other"), "t")
    refreshes.finish()
    refreshes.begin().overwrite(spark.range(0), "t")
    refreshes.finish()
    assert [refreshes.tables(n).read("t").count() for n in (1, 2, 3)] == [5, 5, 0]
    assert refreshes.tables(2).read("t").columns == ["other"] and refreshes.tables().read("t").count() == 0
    assert {tuple(r) for r in refreshes.history("t").groupBy("refresh").count().collect()} == {(1, 5), (2, 5)}


def test_positions_survive_a_restart_and_late_messages(spark, scratch):
    def deliver(*messages):
        rows = [
            (None, bytearray(f'{{"truck_id": "{truck}", "ts": "2025-11-14 08:{minute}:00", "lat": {lat}, "lon": 1.5}}'.encode()), "fleet-gps", 0, offset, ARRIVED)
            for offset, truck, minute, lat in messages
        ]
        names = ["key", "value", "topic", "partition", "offset", "timestamp"]
        spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp").select(*names).write.mode("append").parquet(f"{scratch}/in")
        records = spark.readStream.schema(BROKER_RECORDS).parquet(f"{scratch}/in")
        start_position_job(records, store, f"{scratch}/checkpoint", available_now=True, state_partitions=2).awaitTermination()
        return {r["truck_id"]: r["lat"] for r in store.read(TRUCK_POSITIONS).collect()}

    store = TableStore(spark, f"{scratch}/tables")
    assert deliver((0, "A", "10", 1.0), (1, "B", "10", 2.0), (2, "C", "10", "null")) == {"A": 1.0, "B": 2.0}
    # An older event arrives late for A; B has two events at once, and the later offset counts.
    assert deliver((3, "A", "05", 9.0), (5, "B", "20", 4.0), (4, "B", "20", 3.0)) == {"A": 1.0, "B": 4.0}


def test_intake_reports_each_file_once(spark, scratch):
    def deliver(*files):
        spark.createDataFrame([(name, ARRIVED, body) for name, body in files], TELEMETRY_FILES).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(TELEMETRY_FILES).parquet(f"{scratch}/in")
        start_file_intake(stream, outputs, available_now=True).awaitTermination()
        return {r["file_name"]: (r["readable"], r["events"]) for r in read_batches(spark, outputs.register).collect()}

    outputs = IntakeOutputs.under(f"{scratch}/out")
    event = "<event><truck_id>A</truck_id><truck_id>B</truck_id><note>n</note></event>"
    first = {"whole": (True, 2), "cut": (False, 0), "empty": (False, 0)}
    assert deliver(("whole", f"<log>{event}<event/></log>"), ("cut", f"<log>{event}<event>"), ("empty", "")) == first
    second = {"none": (True, 0), "trailing": (False, 0), "marked": (True, 1), "null": (False, 0)}
    more = [("none", "<log/>"), ("trailing", f"<log>{event}</log>rest"), ("marked", f"\ufeff<log>{event}</log>"), ("null", None)]
    assert deliver(*more) == first | second
    landed = read_batches(spark, outputs.events)
    assert landed.columns == TELEMETRY_FIELDS
    assert sorted(str(r["truck_id"]) for r in landed.collect()) == ["A", "A", "None"]
    assert {r["body"] for r in read_batches(spark, outputs.unreadable).collect()} == {f"<log>{event}<event>", "", f"<log>{event}</log>rest", None}


def test_an_episode_can_last_over_midnight(spark):
    def at(day, hour):
        return dt.datetime(2025, 11, day, hour, tzinfo=UTC)

    rows = [
        ("A", at(13, 9), "ACTIVO", 50.0),
        ("A", at(13, 23), "RETRASADO", 50.0),
        ("A", at(14, 1), "ACTIVO", 5.0),
        ("A", at(14, 1), "ACTIVO", 60.0),  # the same moment, which stays delayed
        ("A", at(15, 2), "ACTIVO", 60.0),
        ("A", at(15, 3), "RETRASADO", None),
        ("B", at(14, 1), None, None),
        ("B", None, "RETRASADO", 1.0),
    ]
    telemetry = spark.createDataFrame(rows, "truck_id string, ts timestamp, status string, speed double")
    found = reports.delay_episodes(telemetry).selectExpr("truck_id", "day(start_time)", "day(last_time)", "day(recovered_time)", "alerts").collect()
    assert sorted(map(tuple, found)) == [("A", 13, 14, 15, 2), ("A", 15, 15, None, 1)]


def test_silence_is_measured_against_the_longest_pause(spark):
    days = [(1, "2025-01-01"), (1, "2025-01-01"), (1, "2025-01-04"), (1, "2025-01-05"), (2, "2025-01-10"), (3, None)]
    sales = spark.createDataFrame(days, "customer_id long, day string").selectExpr("customer_id", "to_date(day) AS sale_date")
    found = reports.purchase_gaps(sales).select("customer_id", "purchase_days", "longest_gap", "silent_days", "overdue").collect()
    assert sorted(map(tuple, found)) == [(1, 3, 3, 5, True), (2, 1, None, 0, None)]


def test_cube_keeps_missing_values_apart_from_totals(spark):
    sales = spark.sql("SELECT * FROM VALUES (1L, DATE '2025-01-05', 'WEB', 2.5D), (1L, DATE '2025-02-05', NULL, 1.0D), (9L, NULL, 'WEB', 4.0D) AS s(customer_id, sale_date, channel, amount)")
    customers = spark.sql("SELECT 1L AS customer_id, 'Premium' AS segment, 'X' AS city")
    cube = reports.sales_cube(sales, customers)
    by_channel = cube.where("by_channel AND NOT by_month AND NOT by_segment AND NOT by_city")
    assert {(r["channel"], r["total_sales"], r["transactions"], r["customers"]) for r in by_channel.collect()} == {("WEB", 6.5, 2, 2), (None, 1.0, 1, 1)}
    total = cube.where("NOT (by_channel OR by_month OR by_segment OR by_city)").collect()
    assert [(r["total_sales"], r["transactions"], r["customers"]) for r in total] == [(7.5, 3, 2)]


def test_cube_counts_customers_without_repeating_them(spark):
    sales = spark.range(600).selectExpr(
        "id % 37 AS customer_id", "date_add(DATE '2025-01-01', CAST(id * 7 % 90 AS INT)) AS sale_date", "IF(id % 5 = 0, NULL, CONCAT('C', id % 3)) AS channel", "1.0D AS amount"
    )
    customers = spark.range(30).selectExpr("id AS customer_id", "CONCAT('S', id % 2) AS segment", "CONCAT('T', id % 4) AS city")
    cube = reports.sales_cube(sales, customers)
    rows = sales.join(customers, "customer_id", "left").selectExpr("(year(sale_date), month(sale_date))", "channel", "segment", "city", "customer_id").collect()
    expected = {}
    for chosen in itertools.product((True, False), repeat=4):
        for *values, customer in rows:
            expected.setdefault((*chosen, *(tuple(v) if isinstance(v, tuple) else v for v, c in zip(values, chosen) if c)), set()).add(customer)
    found = {}
    for r in cube.collect():
        values = zip(r[:4], ((r["year"], r["month"]), r["channel"], r["segment"], r["city"]))
        found[(*r[:4], *(v for c, v in values if c))] = r["customers"]
    assert found == {key: len(ids) for key, ids in expected.items()}
    expanded = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert expanded and not any("customer_id" in line for line in expanded)


def test_a_later_copy_can_take_a_sale_away(spark, scratch):
    def deliver(sales, customers):
        rows = [(sale, customer, 1, 1, 1.0, 0.0, "2025-03-05", "WEB", "S", "X", amount) for sale, customer, amount in sales]
        add_delivery(store, spark.createDataFrame(rows, SALE_ROWS), spark.createDataFrame(customers, CUSTOMER_RECORDS))
        return {r["customer_id"]: (r["segment"], r["total_spent"], r["purchases"]) for r in store.read(GOLD_CUSTOMERS).collect()}

    store = TableStore(spark, scratch)
    far = 50_000_000  # an id in another range
    assert deliver([(1, 7, "5.00"), (far, 7, "2.00")], [(7, "Regular", "A", 1)]) == {7: ("Regular", 7.0, 2)}
    # "-1" sorts before "2.00" and is no sale; "Premium" sorts before "Regular".
    changed = {7: ("Premium", 5.0, 1)}
    assert deliver([(far, 7, "-1")], [(7, "Premium", "A", 1)]) == changed
    assert deliver([(far, 7, "2.00")], []) == changed
    assert [(r["sale_id"], r["segment"]) for r in silver_sales(store).collect()] == [(1, "Premium")]


def test_every_sales_table_equals_a_full_refresh_after_each_delivery(spark, scratch):
    draw = random.Random(4)
    sales = [
        (draw.choice([None, *range(40), 10**8]), draw.choice([None, 1, 2, 3]), draw.choice([None, 1, 2]), draw.choice([None, 1, 3]), 1.0, 0.0)
        + (draw.choice([None, "2025-01-05", "2025-02-30", "2025-02-01"]), draw.choice(["WEB", "web", None]), "S", "X", draw.choice(["1.25", "-3", "x", "7.10"]))
        for _ in range(120)
    ]
    customers = [(draw.choice([1, 2, 9]), draw.choice([None, "Premium", "Regular"]), draw.choice([None, "A", "B"]), 5) for _ in range(12)]
    deliveries = [(sales[:50], customers[:4]), ([], customers[4:]), (sales[50:], []), (sales[:70], customers[:2])]
    store, every_sale, every_customer = TableStore(spark, scratch), [], []
    for new_sales, new_customers in deliveries:
        add_delivery(store, spark.createDataFrame(new_sales, SALE_ROWS), spark.createDataFrame(new_customers, CUSTOMER_RECORDS))
        every_sale, every_customer = every_sale + new_sales, every_customer + new_customers
        clean = cleaning.clean_sales(spark.createDataFrame(every_sale, SALE_ROWS))
        enriched = cleaning.enrich_sales(clean, cleaning.clean_customers(spark.createDataFrame(every_customer, CUSTOMER_RECORDS)))
        expected = {
            GOLD_CUSTOMERS: reports.customer_value(enriched),
            GOLD_MONTHLY: reports.monthly_channel_sales(enriched),
            GOLD_PRODUCTS: reports.product_sales(enriched),
        }
        for table, report in expected.items():
            assert Counter(store.read(table).collect()) == Counter(report.collect()), table
        assert Counter(silver_sales(store).collect()) == Counter(enriched.collect())


def test_a_delivery_reads_only_the_ranges_it_touches(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [(i, 1, 1, 1, 1.0, 0.0, "2025-03-05", "WEB", "S", "X", "2.00") for i in (1, 50_000_000, 90_000_000)]
    add_delivery(store, spark.createDataFrame(rows, SALE_ROWS), spark.createDataFrame([], CUSTOMER_RECORDS))
    plan = stored_ranges(store, SALE_SURVIVORS, [5])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*id_range#\d+L? = 5", plan), plan


def test_a_first_delivery_can_lack_sales(spark, scratch):
    store = TableStore(spark, scratch)
    add_delivery(store, spark.createDataFrame([], SALE_ROWS), spark.createDataFrame([(1, "Premium", "A", 1)], CUSTOMER_RECORDS))
    assert [store.read(table).count() for table in (GOLD_CUSTOMERS, GOLD_MONTHLY, GOLD_PRODUCTS)] == [0, 0, 0]
    assert silver_sales(store).count() == 0


def test_open_delays_survive_a_restart_and_closed_ones_are_forgotten(spark, scratch):
    outputs = RecoveryOutputs.under(scratch)

    def deliver(*events):
        rows = [
            (None, bytearray(json.dumps({"truck_id": truck, "ts": f"2025-11-14 {time}", "speed": speed}).encode()), "fleet-gps", 0, i, dt.datetime.fromisoformat(f"2025-11-14 {time}+00:00") + dt.timedelta(seconds=lag))
            for i, (truck, time, speed, lag) in enumerate(events)
        ]
        spark.createDataFrame(rows, BROKER_RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        records = spark.readStream.schema(BROKER_RECORDS).parquet(f"{scratch}/in")
        start_recovery_job(records, outputs, available_now=True).awaitTermination()
        return {(r["truck_id"], f"{r['alert_time']:%H:%M}", r["recovered_time"] and f"{r['recovered_time']:%H:%M}") for r in delay_recoveries(spark, outputs).collect()}

    # 61 seconds are too late to count.
    assert deliver(("A", "08:00:00", 5, 0), ("A", "08:01:00", 50, 61), ("B", "08:02:00", 5, 1)) == {("A", "08:00", None), ("B", "08:02", None)}
    # A moment is delayed if any of its events is, also in a later batch.
    assert deliver(("B", "08:02:00", 60, 9), ("A", "08:04:00", 50, 0)) == {("A", "08:00", "08:04"), ("B", "08:02", None)}
    closed = {("A", "08:00", "08:03"), ("B", "08:02", "12:00")}
    assert deliver(("A", "08:03:00", 50, 30), ("B", "12:00:00", 50, 0)) == closed
    assert deliver(("C", "13:00:00", 50, 0)) == closed
    assert [r["truck_id"] for r in spark.read.parquet(f"{outputs.open}/batch_id=3").collect()] == ["C"]
