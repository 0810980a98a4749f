"""Text-file sources and sinks: CSV, JSON Lines and XML.

Readers take an optional schema and an optional rename map, so files exported
with other column names still load into the library's schemas.  Writers keep
text byte for byte: no trimming, quotes escaped by doubling, UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from xml.parsers import expat

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from fleetmart.schemas import TELEMETRY_FIELDS

# CSV dialect that round-trips any text: RFC 4180 quoting, no whitespace
# trimming on either side, quoted fields may span lines.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Files whose headers differ raise an error when read together; without enforceSchema=false, values would change columns.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE", "enforceSchema": "false"}
# Most rows in one written file: files with quoted line breaks are read whole, each by one task.
CSV_FILE_ROWS = 250_000
# Columns looked at in files whose headers differ.
MOST_CSV_COLUMNS = 100

# XML layout of telemetry documents: one root, one element per event.
XML_ROOT_TAG = "telemetry"
BYTE_ORDER_MARK = "\ufeff"
XML_ROW_TAG = "event"


def _renamed(df: DataFrame, rename: Mapping[str, str] | None) -> DataFrame:
    if not rename:
        return df
    return df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    rename: Mapping[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """A CSV folder with header; types declared, or inferred when no schema.

    Declared columns are found by their name in the header, in whatever order the files
    have them; a missing one raises an error, and so do files whose headers differ (see :func:`values_by_header`).  ``multi_line=False`` lets Spark
    split large files between tasks, for files without line breaks inside a value.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS | {"multiLine": str(multi_line).lower()})
    if schema is None:
        return _renamed(reader.option("inferSchema", "true").csv(path), rename)
    header = reader.csv(path).columns
    missing = sorted(set(schema.names) - set(header))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header is {', '.join(header)}")
    as_filed = [schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in header]
    return _renamed(reader.schema(T.StructType(as_filed)).csv(path).select(*schema.names), rename)


def csv_cells(reader: DataFrameReader | DataStreamReader, path: str, columns: int = MOST_CSV_COLUMNS) -> DataFrame:
    """The lines of CSV files, headers included, as ``file`` and ``cells``; for a table or a stream of files."""
    names = [f"_c{i}" for i in range(columns)]
    options = CSV_READ_OPTIONS | {"header": "false"}
    lines = reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).options(**options).csv(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.array(*names).alias("cells"))


def values_by_header(cells: DataFrame, schema: T.StructType, named: Sequence[str]) -> DataFrame:
    """The rows of :func:`csv_cells`, each value in the column that its own file's header names.

    A file's header is the line that holds all names in ``named``, which should be those of numeric columns, as no other
    line can hold them.  A column that a file lacks is NULL, one that ``schema`` lacks is left out, and so are
    empty texts and numbers that cannot be read.  A file without a header raises an error.
    """
    is_header = F.forall(F.array(*map(F.lit, named)), lambda name: F.coalesce(F.array_contains("cells", name), F.lit(False)))
    headers = cells.where(is_header).groupBy("file").agg(F.first("cells").alias("header"))
    lines = cells.where(~is_header).join(headers, "file", "left")
    header = F.coalesce("header", F.raise_error(F.concat(F.lit("no header in "), "file")).cast("array<string>"))

    def value(field: T.StructField) -> Column:
        text = F.get("cells", (F.array_position("header", field.name) - 1).cast("int"))
        return F.nullif(text, F.lit("")).try_cast(field.dataType).alias(field.name)

    return lines.withColumn("header", header).select(*map(value, schema.fields))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A multi-part CSV folder, one header line in every part file, none with more than ``CSV_FILE_ROWS`` rows."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """JSON Lines; without a schema, Spark infers it (integers as bigint)."""
    reader = spark.read.option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    return _renamed(reader.json(path), rename)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines in UTF-8; NULL fields are left out of each object."""
    df.write.mode(mode).option("encoding", "UTF-8").json(path)


def xml_event_schema(fields: Sequence[str] = TELEMETRY_FIELDS, row_tag: str = XML_ROW_TAG) -> T.StructType:
    """Document schema: the root holds a list of row elements.

    Every child is declared as a list of texts so that a repeated child keeps
    all its occurrences in document order and the first can be taken.
    """
    row = T.StructType([T.StructField(f, T.ArrayType(T.StringType())) for f in fields])
    return T.StructType([T.StructField(row_tag, T.ArrayType(row))])


def parse_xml_documents(
    documents: DataFrame,
    body: str = "body",
    fields: Sequence[str] = TELEMETRY_FIELDS,
    row_tag: str = XML_ROW_TAG,
) -> DataFrame:
    """One row per row element directly under each document's root.

    Each column is the text of the first same-named direct child: NULL when
    the child is missing, empty text when it is empty, surrounding spaces
    kept, character references decoded.  Undeclared children are ignored.
    Documents are parsed in parallel, one per row, on the executors.
    """
    rows = documents.select(F.explode(xml_row_elements(F.col(body), fields, row_tag)).alias("_row"))
    return rows.select(*first_texts(F.col("_row"), fields))


def xml_row_elements(body: Column, fields: Sequence[str] = TELEMETRY_FIELDS, row_tag: str = XML_ROW_TAG) -> Column:
    """The row elements directly under a document's root, each a struct with a list of texts per child."""
    options = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}
    # A byte order mark may open a file; Spark's parser takes it for text outside the root.
    return F.from_xml(F.ltrim(body, F.lit(BYTE_ORDER_MARK)), xml_event_schema(fields, row_tag), options)[row_tag]


def first_texts(row: Column, fields: Sequence[str] = TELEMETRY_FIELDS) -> list[Column]:
    """One text column per child of a row element: its first occurrence."""
    return [F.element_at(row[f], 1).alias(f) for f in fields]


def is_well_formed_xml(body: Column) -> Column:
    """Whether a text is one complete, well-formed XML document, with nothing but comments after its root.

    False for NULL.  Spark's own parser stops at the end of the root and misses what follows it.
    """

    def parses(text: str | None) -> bool:
        parser = expat.ParserCreate(encoding="UTF-8")  # whatever encoding the document declares, it is text by now
        try:
            parser.Parse((text or "").encode("utf-8"), True)
        except expat.ExpatError:
            return False
        return True

    def check(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in bodies:
            yield texts.map(parses).astype(bool)

    return F.pandas_udf(check, "boolean")(body)


def unreadable_xml_documents(documents: DataFrame, body: str = "body") -> DataFrame:
    """The documents that are not one complete, well-formed XML document.

    :func:`parse_xml_documents` gives no rows for them, not even for complete events
    before the damage, so report them beside it.
    """
    return documents.where(~is_well_formed_xml(F.col(body)))


def unreadable_xml_files(spark: SparkSession, path: str) -> DataFrame:
    """The paths (``file``) of those XML files that are not one complete, well-formed document."""
    documents = spark.read.option("wholetext", "true").text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body"))
    return unreadable_xml_documents(documents).select("file")


def read_xml_events(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = TELEMETRY_FIELDS,
    row_tag: str = XML_ROW_TAG,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """XML files to one text row per row element, as :func:`parse_xml_documents`.

    Uses Spark's XML reader, which streams through each file and splits large
    ones between tasks, so no document is ever held whole in one row.  Every
    child is read as a list of texts and the first occurrence kept, spaces
    included.  The reader matches ``row_tag`` elements at any depth, which is
    the same as matching direct children of the root for flat documents.
    ``fields`` and ``row_tag`` name the elements as the files spell them;
    ``rename`` maps child names to the library's column names.
    """
    row = T.StructType([T.StructField(f, T.ArrayType(T.StringType())) for f in fields])
    rows = (
        spark.read.schema(row)
        .options(rowTag=row_tag, ignoreSurroundingSpaces="false", mode="PERMISSIVE", encoding="UTF-8")
        .xml(path)
    )
    return _renamed(rows.select(*[F.element_at(F.col(f), 1).alias(f) for f in fields]), rename)


def write_xml(
    df: DataFrame,
    path: str,
    root_tag: str = XML_ROOT_TAG,
    row_tag: str = XML_ROW_TAG,
    mode: str = "overwrite",
) -> None:
    """UTF-8 XML documents, one per partition; NULL fields are left out."""
    df.write.mode(mode).options(rootTag=root_tag, rowTag=row_tag, encoding="UTF-8").xml(path)


def read_xml_rows(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = TELEMETRY_FIELDS,
    row_tag: str = XML_ROW_TAG,
) -> DataFrame:
    """Read XML written by :func:`write_xml` with Spark's splittable reader."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return (
        spark.read.schema(schema)
        .options(rowTag=row_tag, ignoreSurroundingSpaces="false", encoding="UTF-8")
        .xml(path)
    )


def is_missing_path(error: AnalysisException) -> bool:
    """True when a read failed only because its location does not exist."""
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass", None)
    name = condition() if callable(condition) else None
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(error)


def optional_scan(
    spark: SparkSession,
    read: Callable[[], DataFrame],
    schema: T.StructType,
) -> DataFrame:
    """Run ``read``; when its location is absent, an empty table of ``schema``.

    Any other failure still raises: only absence is tolerated.
    """
    try:
        df = read()
        df.schema  # resolves the relation, which is when a missing path is found
        return df
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)
