"""Round trips keep any text: generated strings through CSV, JSON and XML."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetmart.schemas import CUSTOMER_RECORDS, TRUCK_EVENTS
from fleetmart.sources.files import read_csv, read_json, read_xml_rows, write_csv, write_json, write_xml

# Text drawn from characters that break naive writers: separators, quotes,
# escapes, line breaks, spaces, markup and non-ASCII letters.
TRICKY = st.text(alphabet=st.sampled_from(list(' ,;"\'\\\n\tabcXYZ019ñéÍ€<>&/=-')), max_size=12)
# XML 1.0 normalises carriage returns and forbids most control characters.
XML_TEXT = st.text(alphabet=st.sampled_from(list(' ,;"\'\\\tabcXYZ019ñéÍ€<>&/=-')), max_size=12)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _empty_as_null(rows):
    return [tuple(None if v == "" else v for v in row) for row in rows]


@SETTINGS
@given(st.lists(st.tuples(TRICKY, st.one_of(st.none(), TRICKY)), min_size=1, max_size=6))
def test_csv_keeps_text(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-prop-"), "t")
    write_csv(df.repartition(2), path)
    back = read_csv(spark, path, df.schema).collect()
    assert _bag(back) == _bag(_empty_as_null(rows))


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-(2**40), 2**40), st.one_of(st.none(), TRICKY), TRICKY, st.integers(0, 100)),
        min_size=1,
        max_size=6,
    )
)
def test_json_keeps_text(spark, rows):
    df = spark.createDataFrame(rows, CUSTOMER_RECORDS)
    path = os.path.join(tempfile.mkdtemp(prefix="json-prop-"), "t")
    write_json(df, path)
    back = read_json(spark, path, CUSTOMER_RECORDS).collect()
    assert _bag(back) == _bag(rows)


@SETTINGS
@given(st.lists(st.tuples(*([st.one_of(st.none(), XML_TEXT)] * 8)), min_size=1, max_size=5))
def test_xml_keeps_text(spark, rows):
    df = spark.createDataFrame(rows, TRUCK_EVENTS)
    path = os.path.join(tempfile.mkdtemp(prefix="xml-prop-"), "t")
    write_xml(df, path)
    back = read_xml_rows(spark, path).collect()
    assert _bag(_empty_as_null(back)) == _bag(_empty_as_null(rows))
