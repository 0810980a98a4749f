"""Silver and Gold over small hand-built inputs with odd rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetmart.operators import cleaning, reports
from fleetmart.operators.dedup import first_per_key
from fleetmart.schemas import CUSTOMER_RECORDS, SALE_ROWS, TRUCK_EVENTS

# Made-up sales: a repeated sale, a half-cent tie, an unknown customer, a sale
# without customer, a zero amount, a malformed date and a junk amount.
SALES = [
    (1, 1, 10, 2, 50.00, 0.10, "2024-01-15", "POS", "Tienda-1", "Guatemala", "90.00"),
    (1, 1, 10, 2, 50.00, 0.10, "2024-01-15", "POS", "Tienda-1", "Guatemala", "90.00"),
    (2, 1, 11, 1, 10.01, 0.00, "2024-01-31", "POS", "Tienda-2", "Guatemala", "10.01"),
    (3, 2, 10, 3, 20.00, 0.00, "2024-02-01", "WEB", "Tienda-1", "Guatemala", "60.00"),
    (4, 99, 11, 1, 40.00, 0.00, "2024-02-29", "WEB", "Tienda-3", "Guatemala", "40.00"),
    (5, None, 10, 1, 30.00, 0.00, "2024-02-10", "APP", "Tienda-1", "Guatemala", "30.00"),
    (6, 1, 10, 1, 0.00, 0.00, "2024-02-11", "APP", "Tienda-1", "Guatemala", "0.00"),
    (7, 2, 12, 1, 15.00, 0.00, "not-a-date", "APP", "Tienda-4", "Guatemala", "15.00"),
    (8, 2, 12, 1, 15.00, 0.00, "2024-02-12", "APP", "Tienda-4", "Guatemala", "abc"),
]
CUSTOMERS = [
    (1, "Premium", "Petén", 12),
    (1, "Premium", "Petén", 12),
    (2, None, None, 3),
    (3, "Nuevo", "Escuintla", 1),
]


def _sales(spark):
    return spark.createDataFrame(SALES, SALE_ROWS)


def _customers(spark):
    return spark.createDataFrame(CUSTOMERS, CUSTOMER_RECORDS)


def _enriched(spark):
    return cleaning.enrich_sales(cleaning.clean_sales(_sales(spark)), cleaning.clean_customers(_customers(spark)))


def test_clean_sales_keeps_valid_survivors(spark):
    rows = {r["sale_id"]: r for r in cleaning.clean_sales(_sales(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 7]
    assert rows[7]["sale_date"] is None and rows[1]["sale_date"] == dt.date(2024, 1, 15)
    assert rows[2]["amount"] == 10.01


def test_customer_value_report(spark):
    got = [tuple(r) for r in reports.customer_value(_enriched(spark)).collect()]
    assert got == [
        (1, "Premium", "Petén", 100.01, 2, 50.01),
        (2, "Sin segmento", "Sin ciudad", 75.0, 2, 37.5),
        (99, None, None, 40.0, 1, 40.0),
    ]


def test_pre_aggregated_customer_value_matches(spark):
    sales = cleaning.clean_sales(_sales(spark))
    customers = cleaning.clean_customers(_customers(spark))
    direct = reports.customer_value(cleaning.enrich_sales(sales, customers)).collect()
    assert reports.customer_value_from_clean(sales, customers).collect() == direct


def test_monthly_and_product_reports(spark):
    monthly = [tuple(r) for r in reports.monthly_channel_sales(_enriched(spark)).collect()]
    assert monthly == [
        (None, None, "APP", 15.0, 1, 15.0),
        (2024, 1, "POS", 100.01, 2, 50.01),
        (2024, 2, "WEB", 100.0, 2, 50.0),
    ]
    products = [tuple(r) for r in reports.product_sales(_enriched(spark)).collect()]
    assert products == [(10, 150.0, 5), (11, 50.01, 2), (12, 15.0, 1)]


def test_sales_quarantine_accounts_for_every_row(spark):
    raw = _sales(spark)
    rejected = cleaning.sales_quarantine(raw)
    reasons = sorted((r["sale_id"], r["reason"]) for r in rejected.collect())
    assert reasons == [(1, "duplicate"), (5, "no_customer"), (6, "bad_amount"), (8, "bad_amount")]
    assert rejected.count() + cleaning.clean_sales(raw).count() == raw.count()


def test_dropped_survivor_is_not_replaced(spark):
    # Made-up rows: the survivor (customer NULL sorts last, so the row with
    # customer 5 and amount 'abc' wins) is invalid; the other copy stays out.
    rows = [
        (9, 5, 1, 1, 1.0, 0.0, "2024-01-01", "POS", "T", "G", "abc"),
        (9, 6, 1, 1, 1.0, 0.0, "2024-01-01", "POS", "T", "G", "10.00"),
    ]
    raw = spark.createDataFrame(rows, SALE_ROWS)
    assert cleaning.clean_sales(raw).count() == 0


def test_null_keys_form_one_group(spark):
    rows = [(None, 2, 1, 1, 1.0, 0.0, "2024-01-01", "POS", "T", "G", "5.00"),
            (None, 1, 1, 1, 1.0, 0.0, "2024-01-01", "POS", "T", "G", "6.00")]
    kept = cleaning.clean_sales(spark.createDataFrame(rows, SALE_ROWS)).collect()
    assert [(r["sale_id"], r["customer_id"]) for r in kept] == [(None, 1)]


def test_first_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    keys = [None, 1, 2, 3] + [7] * 30  # key 7 holds most rows
    rows = [
        (rnd.choice(keys), rnd.choice([None, "a", "B", "b", "é"]), rnd.choice([None, 1, 2]), rnd.random())
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "k int, s string, n int, x double")
    got = {r["k"]: tuple(r) for r in first_per_key(df, ["k"]).collect()}

    def sort_key(row):
        return tuple((v is None, v if v is not None else 0) for v in row[1:])

    expected = {}
    for row in sorted(rows, key=sort_key):
        expected.setdefault(row[0], row)
    assert got == expected


def test_clean_customers_defaults_after_survivor(spark):
    rows = [(1, None, "X", 5), (1, "Regular", None, 7), (2, None, None, None)]
    got = sorted(tuple(r) for r in cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER_RECORDS)).collect())
    assert got == [(1, "Regular", "Sin ciudad", 7), (2, "Sin segmento", "Sin ciudad", None)]


# Made-up telemetry: an exact repeat, malformed values, a missing truck, an
# id written with a leading zero and with a space.
TELEMETRY = [
    ("1", "CAM-001", "NORTE", "ACTIVO", "40", "10", "50", "2024-01-01 08:00:00"),
    ("1", "CAM-001", "NORTE", "ACTIVO", "40", "10", "50", "2024-01-01 08:00:00"),
    ("2", "CAM-001", "NORTE", "ACTIVO", "60", "5.5", "71", "2024-01-01 08:05:00"),
    ("3", "CAM-002", "SUR", "RETRASADO", "fast", "2.25", "40", "soon"),
    ("4", None, "SUR", "ACTIVO", "30", "9", "90", "2024-01-01 08:10:00"),
    ("02", "CAM-003", "sur", "ACTIVO", " 12.5 ", "1", "63.7", " 2024-01-01 08:00:00 "),
    (" 2", "", "SUR ", "ACTIVO", "-", "1", "41", "2024-01-01 25:61:00"),
]


def test_clean_telemetry_and_fleet_summary(spark):
    raw = spark.createDataFrame(TELEMETRY, TRUCK_EVENTS)
    cleaned = {r["event_id"]: r for r in cleaning.clean_telemetry(raw).collect() if r["truck_id"] == "CAM-003"}
    (row,) = cleaned.values()
    assert row["event_id"] == 2 and row["speed"] == 12.5 and row["yard_capacity"] is None
    assert row["ts"] is not None
    summary = [tuple(r) for r in reports.fleet_summary(cleaning.clean_telemetry(raw)).collect()]
    assert summary[:2] == [("NORTE", "ACTIVO", 1, 15.5, 50.0, 60.5), ("SUR", "RETRASADO", 1, 2.25, None, 40.0)]
    assert ("SUR ", "ACTIVO", 1, 1.0, None, 41.0) in summary


def test_telemetry_quarantine(spark):
    raw = spark.createDataFrame(TELEMETRY, TRUCK_EVENTS)
    got = sorted((r["event_id"], r["reason"]) for r in cleaning.telemetry_quarantine(raw).collect())
    assert got == [("1", "duplicate"), ("4", "no_truck")]


def test_cleaning_sales_is_idempotent(spark):
    once = cleaning.clean_sales(_sales(spark))
    as_raw = once.select(
        *[F.col(c).cast("string").alias(c) if c in ("sale_date", "amount") else F.col(c) for c in once.columns]
    )
    twice = cleaning.clean_sales(as_raw)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_hot_key_join_equals_plain_left_join(spark):
    from fleetmart.operators.joins import hot_keys, left_join_spreading_hot_keys

    rnd = random.Random(11)
    # Made-up facts: key 7 holds about a third of the rows, plus NULL and
    # unmatched keys; the dimension has one row per key except key 99.
    facts = [(rnd.choice([7] * 10 + [1, 2, 3, None, 42] * 4), i, f"v{i % 5}") for i in range(3000)]
    dims = [(k, f"d{k}") for k in (1, 2, 3, 7, 99)]
    fact = spark.createDataFrame(facts, "k int, id int, v string")
    dim = spark.createDataFrame(dims, "k int, name string")
    assert 7 in hot_keys(fact, "k", 0.1)
    spread = left_join_spreading_hot_keys(fact, dim, "k", splits=8)
    plain = fact.join(dim, "k", "left")
    assert spread.columns == ["k", "id", "v", "name"]
    assert sorted(map(tuple, spread.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_a_numeric_amount_that_is_no_number_is_no_sale(spark):
    rows = spark.sql("SELECT * FROM VALUES (1L, double('NaN')), (2L, 5.0D), (3L, NULL) AS s(sale_id, amount)")
    other = {c: F.lit(1) for c in cleaning.SALE_COLUMNS if c not in rows.columns}
    assert [r["sale_id"] for r in cleaning.clean_sales(rows.withColumns(other)).collect()] == [2]
