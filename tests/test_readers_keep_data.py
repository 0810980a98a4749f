from __future__ import annotations

import os

import pytest

from fleetmart.sources.exports import export_csv, read_export
from fleetmart.sources.files import parse_xml_documents, read_csv, unreadable_xml_documents


def test_csv_columns_are_found_by_name(spark, scratch):
    with open(os.path.join(scratch, "sales.csv"), "w") as file:
        file.write("b,extra,a\nx,9,1\ny,8,2\n")
    for multi_line in (True, False):
        rows = read_csv(spark, scratch, spark.createDataFrame([], "a int, b string").schema, multi_line=multi_line)
        assert [tuple(r) for r in rows.collect()] == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError, match="no column c"):
        read_csv(spark, scratch, spark.createDataFrame([], "a int, c string").schema)


def test_extract_keeps_empty_text_null_and_order(spark, scratch):
    rows = [(i, ("", None, "x" * (i % 50))[i % 3]) for i in range(3000)]
    report = spark.createDataFrame(rows, "n long, t string").repartition(5)
    for single in (True, False):
        path = f"{scratch}/{single}"
        export_csv(report, path, [("n", False)], single_file=single)
        assert [(r.line - 1, r.t) for r in read_export(spark, path, report.schema).collect()] == rows


def test_broken_xml_documents_are_reported(spark):
    event = "<event><event_id>1</event_id></event>"
    bodies = {"good": f"<telemetry>{event}</telemetry>", "none": "<telemetry/>", "cut": f"<telemetry>{event}<event>", "empty": "", "text": "no xml"}
    documents = spark.createDataFrame(list(bodies.items()), "name string, body string")
    assert {r.name for r in unreadable_xml_documents(documents).collect()} == {"cut", "empty", "text"}
    assert parse_xml_documents(documents).count() == 1
