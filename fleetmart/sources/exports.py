"""Single-file CSV extracts for BI tools, and reading them back in file order.

A BI extract is one CSV data file with one header line, written in report
order and replacing the previous extract.  One file takes one task, which also
sorts the report.  ``single_file=False`` sorts in parallel and keeps the parts
(in order of their names) for reports too large for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmart.operators.reports import sort_columns
from fleetmart.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS


# What the reader takes a value without quotes for; no text holds it.
NO_VALUE = "\x00"


def export_csv(
    report: DataFrame,
    path: str,
    order: Sequence[tuple[str, bool]],
    *,
    single_file: bool = True,
) -> str:
    """Write ``report`` sorted by ``order`` as a CSV extract with a header."""
    ordered = report.orderBy(*sort_columns(order))
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def number_lines(df: DataFrame, name: str = "line", file: Column | None = None) -> DataFrame:
    """Add the 1-based position of each row in input order.

    Rows of one ``file`` (by default, of one partition) come in order; files are ordered by
    name.  A small table with one row per file is summed into offsets and
    broadcast back, so no single task ever sees all rows.
    """
    part = F.spark_partition_id() if file is None else file
    tagged = df.withColumns({"_part": part, "_mono": F.monotonically_increasing_id()})
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    line = F.col("_offset") + F.col("_mono") - F.col("_first") + 1
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(name, line.cast("bigint"))
    return numbered.drop("_part", "_mono", "_first", "_offset")


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An extract's data lines in file order, numbered from 1 in ``line``.

    Empty text stays apart from NULL: only the latter is written without quotes.
    """
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS, nullValue=NO_VALUE).csv(path)
    numbered = number_lines(rows, file=F.col("_metadata.file_name"))
    return numbered.select("line", *[f.name for f in schema.fields]).orderBy("line")
