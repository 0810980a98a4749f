"""When each delayed truck ran normally again, reported while the GPS stream runs.

All events of a truck with the same time are one moment, delayed if any of them is.  A delayed moment ends with the truck's
next moment that isn't, however much later.

Every batch takes over the moments that the one before it left open, adds its own, and writes two tables: the delays whose end is
certain, and the moments still needed.  Those are the open delays and the last few minutes, in which events
can still arrive.  So what the job remembers does not grow with the delays that are over.  A batch that
is repeated after a failure replaces its own folders, and a restart goes on from the last ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetmart.functions.fleet import is_delayed
from fleetmart.streaming.decode import decode_gps
from fleetmart.streaming.kpi_job import TRIGGER_INTERVAL, newest_batch

# Later messages are left out, as in the live KPIs.
MOST_LATE_SECONDS = 60
# By how much messages may be processed out of the order in which the broker stored them.
OUT_OF_ORDER_SECONDS = 300
MOMENT = "truck_id string, event_time timestamp, delayed boolean"


@dataclass(frozen=True)
class RecoveryOutputs:
    """Where the job writes: ended delays, moments still needed, checkpoint."""

    ended: str
    open: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "RecoveryOutputs":
        root = root.rstrip("/")
        return cls(f"{root}/ended_delays", f"{root}/open_moments", f"{root}/recoveries_checkpoint")


def punctual_events(records: DataFrame) -> DataFrame:
    """The events of known trucks that the broker stored 0 to 60 seconds after their time."""
    events = decode_gps(records, keep=["timestamp"]).where(F.col("truck_id").isNotNull())
    late = F.unix_micros("timestamp") - F.unix_micros("event_time")
    punctual = events.where(late.between(0, MOST_LATE_SECONDS * 1_000_000))
    return punctual.select("truck_id", "event_time", "timestamp", is_delayed().alias("delayed"))


def with_recovery(moments: DataFrame) -> DataFrame:
    """Adds ``recovered_time``: the truck's first later moment that is not delayed.

    A truck has at most one moment a second, which bounds what one task has to sort.
    """
    merged = moments.groupBy("truck_id", "event_time").agg(F.bool_or("delayed").alias("delayed"))
    later = Window.partitionBy("truck_id").orderBy("event_time").rowsBetween(1, Window.unboundedFollowing)
    return merged.withColumn("recovered_time", F.min(F.when(~F.col("delayed"), F.col("event_time"))).over(later))


def start_recovery_job(
    records: DataFrame, outputs: RecoveryOutputs, *, available_now: bool = False, trigger_interval: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start the job on a stream of broker records."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        moments = batch.select("truck_id", "event_time", "delayed")
        if batch_id:
            moments = moments.unionByName(spark.read.schema(MOMENT).parquet(f"{outputs.open}/batch_id={batch_id - 1}"))
        # Before this time no further event can come.
        settled = F.lit(batch.agg(F.max("timestamp")).first()[0]).cast("timestamp") - F.make_dt_interval(secs=F.lit(MOST_LATE_SECONDS + OUT_OF_ORDER_SECONDS))
        judged = with_recovery(moments).withColumn("ended", F.coalesce(F.col("delayed") & (F.col("recovered_time") < settled), F.lit(False)))
        judged.persist()
        needed = F.col("delayed") | F.coalesce(F.col("event_time") >= settled, F.lit(True))
        tables = {
            outputs.ended: judged.where("ended").select("truck_id", F.col("event_time").alias("alert_time"), "recovered_time"),
            outputs.open: judged.where(~F.col("ended") & needed).select("truck_id", "event_time", "delayed"),
        }
        try:
            for path, table in tables.items():  # in this order, so that a delay is never missing from both
                table.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            judged.unpersist()
            batch.unpersist()

    writer = punctual_events(records).writeStream.foreachBatch(write).option("checkpointLocation", outputs.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def delay_recoveries(spark: SparkSession, outputs: RecoveryOutputs) -> DataFrame:
    """Every delayed moment so far (``alert_time``) with its ``recovered_time``, NULL while the delay is open."""
    ended = spark.read.parquet(outputs.ended).drop("batch_id")
    moments = spark.read.schema(MOMENT).parquet(f"{outputs.open}/batch_id={newest_batch(spark, outputs.open)}")
    still_open = with_recovery(moments).where("delayed").select("truck_id", F.col("event_time").alias("alert_time"), "recovered_time")
    return ended.unionByName(still_open.join(ended, ["truck_id", "alert_time"], "left_anti"))
