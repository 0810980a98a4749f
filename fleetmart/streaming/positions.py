"""Trucks' newest positions and their trips, kept current from the GPS stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetmart.functions.fleet import is_delayed
from fleetmart.sources.tables import TRUCK_POSITIONS, TRUCK_TRIPS, TableStore
from fleetmart.streaming.decode import decode_gps
from fleetmart.streaming.kpi_job import STATE_PARTITIONS, TRIGGER_INTERVAL, start_with_state

# What makes an event the newest: its own time first, then when and where the broker stored it.
NEWEST_BY = ["event_time", "timestamp", "offset", "partition", "topic"]
# Seconds that a truck can be silent within a trip.
LONGEST_PAUSE = 60
POSITION_COLUMNS = ["event_time", "lat", "lon", "zone", "status", "speed"]


def last_positions(records: DataFrame) -> DataFrame:
    """One row per truck with all values of its newest event that has a position.

    Works on batches and streams.  The order of the records does not matter, so a late
    message never replaces a newer position.
    """
    events = decode_gps(records, keep=NEWEST_BY[1:]).dropna(subset=["truck_id", "lat", "lon"])
    newest = F.max_by(F.struct(*POSITION_COLUMNS), F.struct(*NEWEST_BY))
    return events.groupBy("truck_id").agg(newest.alias("_newest")).select("truck_id", "_newest.*")


def keep_table_current(
    rows: DataFrame,
    store: TableStore,
    table: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    trigger_interval: str = TRIGGER_INTERVAL,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep a table of ``store`` equal to an aggregation over all that has streamed in.

    Each batch replaces the whole table, so a batch that is repeated after a failure changes nothing, and a restart
    goes on from the state in the checkpoint.
    """

    def write(current: DataFrame, batch_id: int) -> None:
        # Persisted, so that the stateful plan runs once for the check and the write.
        current.persist()
        try:
            if current.count():
                store.overwrite(current, table)
        finally:
            current.unpersist()

    writer = rows.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return start_with_state(writer, rows.sparkSession, state_partitions)


def start_position_job(records: DataFrame, store: TableStore, checkpoint: str, **options) -> StreamingQuery:
    """Keep the table ``truck_positions`` current from a stream of broker records; the state holds one row per truck."""
    return keep_table_current(last_positions(records), store, TRUCK_POSITIONS, checkpoint, **options)


def trips(records: DataFrame) -> DataFrame:
    """Each truck's trips: runs of events without a pause of more than :data:`LONGEST_PAUSE` seconds.

    Works on batches and streams.  A late message can lengthen a trip or join two.
    """
    # Event times are whole seconds, so half a second more lets a pause of exactly the limit pass.
    pause = F.session_window("event_time", f"{LONGEST_PAUSE * 1000 + 500} milliseconds")
    events = decode_gps(records).where(F.col("truck_id").isNotNull())
    return events.groupBy("truck_id", pause).agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_delayed()).alias("delay_alerts"),
    ).drop("session_window")


def start_trip_job(records: DataFrame, store: TableStore, checkpoint: str, **options) -> StreamingQuery:
    """Keep the table ``truck_trips`` current from a stream of broker records; the state holds one row per trip."""
    return keep_table_current(trips(records), store, TRUCK_TRIPS, checkpoint, **options)
