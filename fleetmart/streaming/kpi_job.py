"""The live fleet KPI job: GPS records in, a KPI log and CSV extract out.

Each micro-batch's result (in complete mode, the whole snapshot of every
window seen so far) is stamped with its batch id and one processing time,
appended to the KPI log table, and appended as one CSV part with its own
header.  Both writes are keyed by batch id: the log is partitioned by
``batch_id`` and overwritten per partition, the CSV part lives in a folder
named after the batch, so a batch replayed after a failure leaves one copy.
The checkpoint restores offsets, aggregation state and batch numbering.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetmart.operators.windows import (
    APPROXIMATE,
    EXACT,
    WINDOW_SIZE,
    kpis_from_totals,
    newest_per_window,
    window_totals,
)
from fleetmart.schemas import KPI_COLUMNS
from fleetmart.session import run_together
from fleetmart.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, is_missing_path
from fleetmart.streaming.decode import decode_gps

# Lateness bound declared on the event time.
WATERMARK_DELAY = "1 minute"
# Trigger interval of the continuously running job.
TRIGGER_INTERVAL = "10 seconds"
# Partitions of the state.  A query's first run on a checkpoint fixes the number for good, so it
# does not follow the size of the cluster at that moment.
STATE_PARTITIONS = 16
# Rows shown by the snapshot preview.
PREVIEW_ROWS = 50

STAMP_COLUMNS = ["batch_id", "processed_at"]

# A KPI log row: the window KPIs plus the batch stamp.
STAMPED_KPI_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("zone", T.StringType()),
        T.StructField("active_trucks", T.LongType()),
        T.StructField("total_tons", T.DoubleType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("avg_yard_capacity", T.DoubleType()),
        T.StructField("avg_trip_minutes", T.DoubleType()),
        T.StructField("events", T.LongType()),
        T.StructField("delay_alerts", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class KpiOutputs:
    """Where the job writes: KPI log table, CSV extract folder, checkpoint."""

    log: str
    csv: str
    checkpoint: str

    @property
    def trucks(self) -> str:
        """Totals per truck, which the job needs for exact counts in update mode."""
        return f"{self.log}_trucks"

    @classmethod
    def under(cls, root: str) -> "KpiOutputs":
        root = root.rstrip("/")
        return cls(log=f"{root}/kpi_log", csv=f"{root}/kpi_csv", checkpoint=f"{root}/kpi_checkpoint")


def csv_part_dir(csv_root: str, batch_id: int) -> str:
    return f"{csv_root.rstrip('/')}/batch_{batch_id:010d}"


def batch_writer(outputs: KpiOutputs, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: stamp once, write log and CSV part.

    An empty result writes nothing.  The KPIs are persisted and counted, so the
    stateful plan runs once and in parallel; both writes then take the few
    finished rows side by side, in one file each.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.count() == 0:
                return
            processed_at = dt.datetime.now(dt.timezone.utc)
            stamped = batch.select(*KPI_COLUMNS).withColumns(
                {
                    "batch_id": F.lit(batch_id).cast("bigint"),
                    "processed_at": F.lit(processed_at).cast("timestamp"),
                }
            )
            run_together(
                [
                    lambda: stamped.coalesce(1)
                    .write.format(fmt)
                    .mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .save(outputs.log),
                    lambda: stamped.coalesce(1)
                    .write.mode("overwrite")
                    .options(**CSV_WRITE_OPTIONS)
                    .csv(csv_part_dir(outputs.csv, batch_id)),
                ]
            )
        finally:
            batch.unpersist()

    return write


def with_unchanged_trucks(changed: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The totals of all trucks in those windows that a batch changed.

    In update mode a stream passes on only the trucks with new events.  The totals of every batch are
    stored by hour, and the newest ones of each truck complete the windows.  Only hours with
    changed windows are read; older ones can be deleted.
    """
    by_hour = changed.withColumns({"hour": F.floor(F.unix_timestamp("w.start") / 3600), "batch_id": F.lit(batch_id).cast("bigint")})
    by_hour.persist()  # so that the stateful plan runs once
    try:
        hours = [row["hour"] for row in by_hour.select("hour").distinct().collect()]
        if not hours:
            return changed
        writer = by_hour.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("hour", "batch_id").parquet(path)
    finally:
        by_hour.unpersist()
    folders = [f"{path}/hour={hour}" for hour in hours]
    stored = changed.sparkSession.read.schema(by_hour.schema).option("basePath", path).parquet(*folders)
    totals = [c for c in changed.columns if c not in ("w", "zone", "truck_id")]
    newest = stored.groupBy("w", "zone", "truck_id").agg(F.max_by(F.struct("batch_id", *totals), "batch_id").alias("_newest"))
    of_window = Window.partitionBy("w", "zone")
    whole = newest.withColumn("_changed", F.max("_newest.batch_id").over(of_window) == batch_id).where("_changed")
    return whole.select("w", "zone", "truck_id", *[F.col(f"_newest.{c}") for c in totals])


def fleet_totals_stream(
    records: DataFrame,
    distinct: str = APPROXIMATE,
    window: str = WINDOW_SIZE,
    watermark: str = WATERMARK_DELAY,
) -> DataFrame:
    """Decoded events with a watermark, aggregated into the totals of each window."""
    events = decode_gps(records).withWatermark("event_time", watermark)
    return window_totals(events, "event_time", window, distinct)


def start_kpi_job(
    records: DataFrame,
    outputs: KpiOutputs,
    *,
    distinct: str = APPROXIMATE,
    output_mode: str = "complete",
    available_now: bool = False,
    trigger_interval: str = TRIGGER_INTERVAL,
    window: str = WINDOW_SIZE,
    watermark: str = WATERMARK_DELAY,
    fmt: str = "parquet",
    query_name: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the KPI job on a stream of broker records.

    ``output_mode='complete'`` keeps every window and counts late events (the
    watermark then bounds nothing); ``'update'`` lets the watermark drop
    events older than the bound and evict finished windows, which keeps state
    bounded on long runs.  ``available_now`` processes what is available and
    stops; otherwise a micro-batch runs every ``trigger_interval``.

    With ``compact_every``, the log is compacted after every so many batches (see :func:`compact_log`).

    The state holds one row per window and zone (and per truck when ``distinct``
    is exact) and arrives already reduced by map-side partial aggregation.  Raise ``state_partitions`` for large fleets before the
    first run on a checkpoint; a restart keeps the number.
    """
    totals = fleet_totals_stream(records, distinct, window, watermark)
    write = batch_writer(outputs, fmt)

    def log(batch: DataFrame, batch_id: int) -> None:
        if distinct == EXACT and output_mode == "update":
            batch = with_unchanged_trucks(batch, batch_id, outputs.trucks)
        write(kpis_from_totals(batch), batch_id)
        if compact_every and batch_id % compact_every == 0:
            # This batch can still be repeated after a failure, so the one before it is the last to build on.
            compact_log(batch.sparkSession, outputs, batch_id - 1, fmt)

    writer = (
        totals.writeStream.outputMode(output_mode)
        .foreachBatch(log)
        .option("checkpointLocation", outputs.checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return start_with_state(writer, records.sparkSession, state_partitions)


def start_with_state(writer: DataStreamWriter, spark: SparkSession, state_partitions: int) -> StreamingQuery:
    """Start a query whose state has ``state_partitions`` partitions.

    The query copies the session's settings when it starts, so the shuffle partition
    count only needs to hold for that moment.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_until_caught_up(records: DataFrame, outputs: KpiOutputs, **options) -> None:
    """Process every available record, then stop (a bounded run)."""
    query = start_kpi_job(records, outputs, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_log(spark: SparkSession, outputs: KpiOutputs, fmt: str = "parquet") -> DataFrame:
    """The KPI log: every stamped snapshot row, with its ``batch_id``."""
    columns = KPI_COLUMNS + STAMP_COLUMNS
    try:
        return spark.read.format(fmt).load(outputs.log).select(*columns)
    except AnalysisException as error:
        if is_missing_path(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], STAMPED_KPI_SCHEMA)
        raise


def current_kpis(spark: SparkSession, outputs: KpiOutputs, fmt: str = "parquet") -> DataFrame:
    """Current values: the newest logged row per window and zone.

    Valid for any output mode; reads the whole log.
    """
    return newest_per_window(read_log(spark, outputs, fmt))


def compact_log(spark: SparkSession, outputs: KpiOutputs, through: int, fmt: str = "parquet") -> None:
    """Remove the rows that later batches have replaced, looking at batches up to ``through``.

    ``through`` must be a batch that the stream cannot repeat any more; newer ones are left alone, also those logged
    meanwhile.  Rows that are still current are first added to the newest batch looked at, and only then are the older
    batches emptied.  So a compaction that stops part-way leaves some rows twice, of which readers take the newest,
    and the next one finishes the work.
    """
    log = read_log(spark, outputs, fmt).where(F.col("batch_id") <= through)
    batches = sorted(row["batch_id"] for row in log.select("batch_id").distinct().collect())
    if len(batches) < 2:
        return
    *older, newest = batches
    rows = F.struct(*[c for c in log.columns if c not in ("window_start", "zone")])
    current = log.groupBy("window_start", "zone").agg(F.max_by(rows, "batch_id").alias("_row")).where(F.col("_row.batch_id") < newest)
    kept = current.select("window_start", "zone", "_row.*").select(*log.columns).drop("batch_id")
    if not kept.isEmpty():
        kept.coalesce(1).write.format(fmt).mode("append").save(f"{outputs.log}/batch_id={newest}")
    for batch_id in older:
        kept.limit(0).write.format(fmt).mode("overwrite").save(f"{outputs.log}/batch_id={batch_id}")


def newest_batch_id(spark: SparkSession, outputs: KpiOutputs, fmt: str = "parquet") -> int | None:
    """The largest batch id in the log."""
    return newest_batch(spark, outputs.log, fmt)


def newest_batch(spark: SparkSession, path: str, fmt: str = "parquet") -> int | None:
    """The largest batch id of a table partitioned by it, from its file listing (no data read)."""
    try:
        files = spark.read.format(fmt).load(path).inputFiles()
    except AnalysisException as error:
        if is_missing_path(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
    ids = [int(m.group(1)) for f in files if (m := re.search(r"batch_id=(\d+)", f))]
    return max(ids) if ids else None


def final_snapshot(spark: SparkSession, outputs: KpiOutputs, fmt: str = "parquet") -> DataFrame:
    """The newest snapshot of a complete-mode job.

    In complete mode every logged batch holds the whole result, so the newest
    batch alone is current: only its partition of the log is read, however
    long the job has run.
    """
    newest = newest_batch_id(spark, outputs, fmt)
    log = read_log(spark, outputs, fmt)
    if newest is None:
        return log.select(*KPI_COLUMNS)
    return log.where(F.col("batch_id") == F.lit(newest)).select(*KPI_COLUMNS)


def read_csv_log(spark: SparkSession, outputs: KpiOutputs) -> DataFrame:
    """Every CSV part of the extract, each read with its own header."""
    return spark.read.schema(STAMPED_KPI_SCHEMA).options(**CSV_READ_OPTIONS).csv(f"{outputs.csv}/batch_*")


def latest_windows(snapshot: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` newest window and zone rows: start descending, zone ascending."""
    return snapshot.orderBy(F.col("window_start").desc(), F.col("zone").asc_nulls_first()).limit(n)
