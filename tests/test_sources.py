"""Round trips through CSV, JSON, XML, the table store and the extracts."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from fleetmart.schemas import CUSTOMER_RECORDS, SALE_ROWS, TELEMETRY_FIELDS, TRUCK_EVENTS
from fleetmart.sources.exports import export_csv, number_lines, read_export
from fleetmart.sources import files
from fleetmart.sources.files import (
    csv_cells,
    optional_scan,
    parse_xml_documents,
    read_csv,
    read_json,
    read_xml_events,
    read_xml_rows,
    values_by_header,
    write_csv,
    write_json,
    write_xml,
)
from fleetmart.sources.tables import TableStore

# Made-up rows with text that breaks naive writers: commas, quotes, surrounding
# spaces, accents, a backslash, a line break and NULLs.
TRICKY_SALES = [
    (1, 7, 1, 2, 10.5, 0.1, "2025-01-01", " POS", "Tienda-1", "Guatemala ", "1,234.50"),
    (2, None, None, None, None, None, None, 'we"b', "Tienda-2", "Río Señor", "N/A"),
    (2, None, None, None, None, None, None, 'we"b', "Tienda-2", "Río Señor", "N/A"),
    (3, 8, 3, 1, 25000000.5, 0.0, "31/12/2025", "a\\b", "line\nbreak", "x", "-5.00"),
]


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_csv_parts_stay_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 100)
    df = spark.range(0, 950, 1, 1).selectExpr("id", "CONCAT('a\\n', id) AS text")
    write_csv(df, scratch)
    assert len(glob.glob(os.path.join(scratch, "part-*.csv"))) == 10
    assert _bag(read_csv(spark, scratch, df.schema).collect()) == _bag(df.collect())


def test_csv_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame(TRICKY_SALES, SALE_ROWS)
    path = os.path.join(scratch, "sales")
    write_csv(df.repartition(2), path)
    write_csv(df.repartition(3), path)  # overwrite replaces the folder
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert all(open(p, encoding="utf-8").readline().startswith("sale_id,") for p in parts)
    assert _bag(read_csv(spark, path, SALE_ROWS).collect()) == _bag(df.collect())


def test_csv_reader_renames_columns(spark, scratch):
    path = os.path.join(scratch, "renamed")
    spark.createDataFrame([(1, "Premium")], "id_cliente bigint, segmento string").write.option(
        "header", True
    ).csv(path)
    got = read_csv(spark, path, rename={"id_cliente": "customer_id", "segmento": "segment"})
    assert got.columns == ["customer_id", "segment"]


def test_json_round_trip_infers_types(spark, scratch):
    rows = [(1, "Premium", "  San Aurelio", 3), (1, "Premium", "  San Aurelio", 3), (2, None, "Cerro Añil", None)]
    df = spark.createDataFrame(rows, CUSTOMER_RECORDS)
    path = os.path.join(scratch, "customers")
    write_json(df, path)
    back = read_json(spark, path)
    assert back.columns == ["city", "customer_id", "segment", "tenure_months"]
    assert dict(back.dtypes)["customer_id"] == "bigint"
    assert _bag(back.select(*CUSTOMER_RECORDS.fieldNames()).collect()) == _bag(df.collect())


def test_xml_round_trip(spark, scratch):
    rows = [
        ("1", "CAM-1", "NORTE", "A&B <x>", " 4.5 ", None, "63.7", "2025-11-14 08:00:00"),
        ("1", "CAM-1", "NORTE", "A&B <x>", " 4.5 ", None, "63.7", "2025-11-14 08:00:00"),
        (None, "CAM-é", None, "RETRASADO", "fast", "1", None, "soon"),
    ]
    df = spark.createDataFrame(rows, TRUCK_EVENTS)
    path = os.path.join(scratch, "xml")
    write_xml(df.repartition(2), path)
    assert _bag(read_xml_rows(spark, path).collect()) == _bag(df.collect())
    assert _bag(read_xml_events(spark, path).collect()) == _bag(df.collect())


def test_xml_documents_first_child_spaces_and_missing(spark):
    doc = (
        '<?xml version="1.0" encoding="UTF-8"?>\n<telemetry>\n'
        "<event><event_id>  7 </event_id><truck_id>CAM-1</truck_id><zone></zone><speed>40</speed>"
        "<note>ignored</note><speed>99</speed><ts>2024-01-01 08:00:00</ts></event>\n"
        "<event><event_id>8</event_id><status>R&#201;</status></event>\n</telemetry>"
    )
    docs = spark.createDataFrame([(doc,), (doc,)], "body string")
    rows = _bag(parse_xml_documents(docs).collect())
    first = ("  7 ", "CAM-1", "", None, "40", None, None, "2024-01-01 08:00:00")
    second = ("8", None, None, "R\u00c9", None, None, None, None)
    assert rows == _bag([first, first, second, second])


def test_optional_scan_missing_location(spark, scratch):
    missing = os.path.join(scratch, "nowhere")
    df = optional_scan(spark, lambda: spark.read.parquet(missing), TRUCK_EVENTS)
    assert df.count() == 0 and df.columns == TELEMETRY_FIELDS


def test_table_store_overwrite_append_exists(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    assert not store.exists("t")
    store.append(df, "t")
    store.append(df, "t")
    assert store.read("t").count() == 4
    store.overwrite(df, "t")
    store.overwrite(df, "t")
    assert _bag(store.read("t").collect()) == _bag(df.collect())
    store.overwrite(df.limit(0), "t")
    assert store.exists("t") and store.read("t").count() == 0 and store.read("t").columns == ["k", "v"]
    counts = {r["table"]: (r["present"], r["rows"]) for r in store.row_counts(["t", "u"]).collect()}
    assert counts == {"t": (True, 0), "u": (False, None)}


def test_single_file_extract_in_report_order(spark, scratch):
    rows = [(i % 7, f"name,{i}", float(i)) for i in range(50)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "k int, name string, x double").repartition(5)
    path = os.path.join(scratch, "extract")
    export_csv(df, path, [("k", False), ("x", True)])
    export_csv(df, path, [("k", False), ("x", True)])
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "k,name,x" and len(lines) == 52
    back = read_export(spark, path, df.schema).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, -(r[2] or 0)))
    assert [r["line"] for r in back] == list(range(1, 52))
    assert [tuple(r)[1:] for r in back] == expected


def test_empty_extract_has_only_header(spark, scratch):
    df = spark.createDataFrame([], "zone string, trucks bigint")
    path = os.path.join(scratch, "empty")
    export_csv(df, path, [("zone", False)])
    (only,) = glob.glob(os.path.join(path, "*.csv"))
    assert open(only, encoding="utf-8").read().splitlines() == ["zone,trucks"]
    assert read_export(spark, path, df.schema).count() == 0


def test_number_lines_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).withColumnRenamed("id", "v")
    got = number_lines(df).orderBy("line").collect()
    assert [r["line"] for r in got] == list(range(1, 1001))
    assert [r["v"] for r in got] == list(range(1000))



def test_xml_in_spanish_layout_loads_with_renames(spark, scratch):
    from fleetmart.schemas import SPANISH_TELEMETRY_COLUMNS

    folder = os.path.join(scratch, "telemetria")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.xml"), "w", encoding="utf-8") as handle:
        handle.write(
            "<telemetria><evento><id_evento>5</id_evento><id_camion>CAM-5</id_camion><zona>SUR</zona>"
            "<estado>ACTIVO</estado><velocidad>30</velocidad><toneladas>2</toneladas>"
            "<capacidad_patio>50</capacidad_patio><timestamp>2025-11-14 08:00:00</timestamp></evento></telemetria>"
        )
    spanish = [k for k, v in SPANISH_TELEMETRY_COLUMNS.items() if v in TELEMETRY_FIELDS]
    df = read_xml_events(spark, folder, spanish, "evento", SPANISH_TELEMETRY_COLUMNS)
    assert df.columns == TELEMETRY_FIELDS
    assert [tuple(r) for r in df.collect()] == [("5", "CAM-5", "SUR", "ACTIVO", "30", "2", "50", "2025-11-14 08:00:00")]


def test_file_reader_matches_document_parser(spark, sf0001, scratch):
    files = spark.read.parquet(os.path.join(sf0001, "telemetry_files.parquet"))
    folder = os.path.join(scratch, "xml-files")
    os.makedirs(folder)
    for i, row in enumerate(files.select("body").collect()):
        with open(os.path.join(folder, f"doc{i}.xml"), "w", encoding="utf-8") as handle:
            handle.write(row["body"])
    assert _bag(read_xml_events(spark, folder).collect()) == _bag(parse_xml_documents(files).collect())


def test_multi_part_extract_is_sorted_across_parts(spark, scratch):
    df = spark.range(0, 5000, 1, 6).select((F.col("id") * 7919 % 5000).alias("k"))
    path = os.path.join(scratch, "parts")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep several range partitions for this small input
    try:
        export_csv(df, path, [("k", False)], single_file=False)
    finally:
        spark.conf.set(key, previous)
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    assert len(parts) > 1
    values = []
    for part in parts:
        lines = open(part, encoding="utf-8").read().splitlines()
        assert lines[0] == "k"
        values += [int(v) for v in lines[1:]]
    assert values == sorted(values) and len(values) == 5000


def test_csv_files_with_other_column_orders(spark, scratch):
    sales = [(1, 7, 3, 2, 1.5, 0.0, "2025-01-01", " a,b\n\"c\" ", "S", "X", "3.00"), (2, None, 3, 2, 1.5, 0.0, "", None, "S", "X", "N/A")]
    table = spark.createDataFrame(sales, SALE_ROWS)
    write_csv(table, scratch, "append")
    write_csv(table.select("amount", *SALE_ROWS.names[:-2]).withColumn("other", F.lit("o")), scratch, "append")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, scratch, SALE_ROWS).collect()
    found = values_by_header(csv_cells(spark.read, scratch), SALE_ROWS, ["sale_id", "unit_price"])
    first, second = sales[0], (*sales[1][:6], None, *sales[1][7:])
    expected = [first, second] + [(*r[:9], None, r[10]) for r in (first, second)]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    spark.range(3).write.mode("append").csv(scratch)
    with pytest.raises(Exception, match="no header in"):
        values_by_header(csv_cells(spark.read, scratch), SALE_ROWS, ["sale_id"]).collect()
