"""Message broker sources and sinks.

Streams are read with Spark's Kafka source when a broker is named.  A captured
topic (a table of broker records) can also be replayed from files, in broker
time order, through Spark's file stream source; both give the same columns
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``), so
the decoding and KPI code does not know which one it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.schemas import BROKER_RECORDS, CAPTURED_TOPIC_NAMES

# The topic the trucks publish to.
GPS_TOPIC = "fleet-gps"

# Producer settings for publishing: every replica acknowledges, 5 retries.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5"}


# Most records that one task lands, and later reads, as one file.
RECORDS_PER_FILE = 250_000


def broker_records(captured: DataFrame) -> DataFrame:
    """A captured topic table with the Kafka source's column names."""
    renamed = captured.withColumnsRenamed(
        {k: v for k, v in CAPTURED_TOPIC_NAMES.items() if k in captured.columns}
    )
    return renamed.select(*[f.name for f in BROKER_RECORDS.fields if f.name in renamed.columns])


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = GPS_TOPIC,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe from the earliest offset, tolerating offsets lost to retention.

    ``max_offsets_per_trigger`` bounds each micro-batch (a backlog is then
    worked off in several batches instead of one huge one);
    ``min_partitions`` splits the topic's few partitions into more Spark
    tasks when the message rate needs more parallelism than the topic has.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def read_landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Broker records landed as Parquet files, read as a stream in file order."""
    return (
        spark.readStream.schema(BROKER_RECORDS)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(landing_dir)
    )


def slice_files(records: DataFrame, slices: int) -> int:
    """Files to land each of ``slices`` equal parts of the records in."""
    return max(1, -(-records.count() // (slices * RECORDS_PER_FILE)))


def land_records(
    records: DataFrame,
    landing_dir: str,
    slices: int = 6,
    first_slice: int = 0,
    last_slice: int | None = None,
    staging_dir: str | None = None,
    files_per_slice: int | None = None,
) -> str:
    """Land broker records as files, slice by slice in broker-time order.

    The records are cut at approximate quantiles of ``timestamp`` into
    ``slices`` slices of about equal size (a few very late records do not
    leave every other slice empty); each slice is appended to ``landing_dir``
    as ``files_per_slice`` files (by default :func:`slice_files`), so a file stream
    with ``maxFilesPerTrigger`` equal to that number replays the topic one slice per
    micro-batch, and no task writes or reads more than its share of a slice.

    The slices are first written once, partitioned by slice, to a staging
    folder so that landing each slice reads only its own partition.  A first
    call (``staging_dir`` None) creates a new, uniquely named staging folder
    next to ``landing_dir`` and returns its path; a later call passes that
    path back to land the remaining slices (``first_slice`` to
    ``last_slice``), which lets a replay deliver part of the topic now and
    the rest later.
    """
    last_slice = slices - 1 if last_slice is None else last_slice
    files_per_slice = files_per_slice or slice_files(records, slices)
    if staging_dir is None:
        staging_dir = f"{landing_dir.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
        micros = records.select(F.unix_micros("timestamp").cast("double").alias("_t"))
        fractions = [i / slices for i in range(1, slices)]
        cuts = micros.approxQuantile("_t", fractions, 0.001) if fractions else []
        slice_index = F.lit(0)
        for cut in cuts:
            slice_index = slice_index + F.when(F.unix_micros("timestamp") > F.lit(cut), 1).otherwise(0)
        sliced = records.withColumn("_slice", slice_index.cast("int"))
        sliced.write.mode("errorifexists").partitionBy("_slice").parquet(staging_dir)
    spark = records.sparkSession
    for index in range(first_slice, last_slice + 1):
        part = spark.read.parquet(staging_dir).where(F.col("_slice") == index).drop("_slice")
        part.select(*[f.name for f in BROKER_RECORDS.fields]).repartition(files_per_slice).write.mode(
            "append"
        ).parquet(landing_dir)
    return staging_dir


def values_as_records(values: DataFrame, topic: str = GPS_TOPIC) -> DataFrame:
    """Unkeyed messages from a ``value`` text column, as broker records."""
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def publish_kafka(values: DataFrame, bootstrap_servers: str, topic: str = GPS_TOPIC) -> None:
    """Publish a ``value`` column as unkeyed UTF-8 messages to a Kafka topic."""
    (
        values.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**PRODUCER_OPTIONS)
        .save()
    )
