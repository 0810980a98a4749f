"""Take in files as they arrive: telemetry documents and sales exports.

For telemetry, every batch writes three tables: the events of readable files, a register with one row per file, and
the unreadable files with their whole text.  Each write replaces the folder of its own batch, so a batch
that is repeated after a failure leaves one copy; the checkpoint remembers which files were taken in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetmart.schemas import SALE_ROWS
from fleetmart.session import run_together
from fleetmart.sources.files import csv_cells, first_texts, is_well_formed_xml, values_by_header, xml_row_elements
from fleetmart.streaming.kpi_job import TRIGGER_INTERVAL

REGISTER_COLUMNS = ["file_name", "modified_at", "readable", "events"]


@dataclass(frozen=True)
class IntakeOutputs:
    """Where the job writes: Bronze events, file register, unreadable files, checkpoint."""

    events: str
    register: str
    unreadable: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "IntakeOutputs":
        root = root.rstrip("/")
        return cls(f"{root}/bronze_telemetry", f"{root}/file_register", f"{root}/unreadable_files", f"{root}/intake_checkpoint")


def start_file_intake(
    files: DataFrame, outputs: IntakeOutputs, *, available_now: bool = False, trigger_interval: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start the intake on a stream of ``file_name``, ``modified_at`` and ``body``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = batch.select("file_name", "modified_at", "body", is_well_formed_xml(F.col("body")).alias("readable"))
        judged = judged.withColumn("rows", F.when(F.col("readable"), xml_row_elements(F.col("body"))))
        judged = judged.withColumn("events", F.coalesce(F.array_size("rows"), F.lit(0)).cast("bigint"))
        judged.persist()
        tables = {
            outputs.events: judged.select(F.explode("rows").alias("row")).select(*first_texts(F.col("row"))),
            outputs.register: judged.select(*REGISTER_COLUMNS),
            outputs.unreadable: judged.where(~F.col("readable")).select("file_name", "modified_at", "body"),
        }
        try:
            run_together(
                [
                    lambda path=path, table=table: table.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
                    for path, table in tables.items()
                ]
            )
        finally:
            judged.unpersist()

    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", outputs.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def start_sales_intake(
    spark: SparkSession, folder: str, sales: str, checkpoint: str, *, available_now: bool = False, trigger_interval: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Add the CSV files that arrive in ``folder`` to the Bronze table ``sales``, whatever columns they have in which order."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # A file is never split between batches, so its header is always there.
        rows = values_by_header(batch, SALE_ROWS, ["sale_id", "customer_id", "unit_price"])
        rows.write.mode("overwrite").parquet(f"{sales}/batch_id={batch_id}")

    writer = csv_cells(spark.readStream, folder).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """One of the job's tables over all batches."""
    return spark.read.parquet(path).drop("batch_id")
