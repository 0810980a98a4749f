"""Streaming KPI jobs replayed from the captured GPS topic.

Without a broker at hand, the captured topic is landed as files in broker
time order and read back through Spark's file stream source, one slice per
micro-batch; a deployment with a broker passes
:func:`fleetmart.sources.messages.read_kafka_stream` to the same job.  Each
run processes everything available and stops; the final state is then read
from the KPI log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.fleet import gps_message_json
from fleetmart.operators.cleaning import clean_telemetry
from fleetmart.operators.windows import APPROXIMATE, EXACT
from fleetmart.plans import inputs
from fleetmart.plans.fleet_jobs import window_kpis_sql
from fleetmart.plans.gps_jobs import GPS_DECODE_SQL, GPS_EVENTS_SQL
from fleetmart.schemas import KPI_COLUMNS
from fleetmart.session import new_workspace
from fleetmart.sources.messages import broker_records, land_records, read_landed_stream, slice_files, values_as_records
from fleetmart.sources.tables import TRUCK_POSITIONS, TRUCK_TRIPS, TableStore
from fleetmart.streaming import kpi_job
from fleetmart.streaming.file_intake import IntakeOutputs, read_batches, start_file_intake
from fleetmart.streaming.kpi_job import KpiOutputs
from fleetmart.streaming.recoveries import RecoveryOutputs, delay_recoveries, start_recovery_job
from fleetmart.streaming.positions import last_positions, start_position_job, start_trip_job, trips

# Slices the captured topic is replayed in (one micro-batch each).
REPLAY_SLICES = 4


def _replay(
    spark: SparkSession,
    data_dir: str,
    label: str,
    *,
    distinct: str,
    output_mode: str = "complete",
    stop_after_slice: int | None = None,
    slices: int = REPLAY_SLICES,
    compact_every: int | None = None,
) -> KpiOutputs:
    """Land the topic, run the KPI job until caught up; optionally in two runs.

    With ``stop_after_slice``, the first run sees only the slices up to it;
    the job stops, the remaining slices arrive, and a second run resumes from
    the same checkpoint.
    """
    root = new_workspace(spark, label)
    outputs = KpiOutputs.under(root)
    landing = f"{root}/landing"
    records = inputs.gps_records(spark, data_dir)
    options = {"distinct": distinct, "output_mode": output_mode, "compact_every": compact_every}
    last = slices - 1 if stop_after_slice is None else stop_after_slice
    files = slice_files(records, slices)
    staging = land_records(records, landing, slices, 0, last, files_per_slice=files)
    kpi_job.run_until_caught_up(read_landed_stream(spark, landing, files), outputs, **options)
    if stop_after_slice is not None:
        land_records(records, landing, slices, stop_after_slice + 1, slices - 1, staging, files)
        kpi_job.run_until_caught_up(read_landed_stream(spark, landing, files), outputs, **options)
    return outputs


def live_fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final complete snapshot of the live KPI job (approximate truck counts)."""
    outputs = _replay(spark, data_dir, "live-kpis", distinct=APPROXIMATE)
    return kpi_job.final_snapshot(spark, outputs)


def live_fleet_kpis_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final complete snapshot with exact distinct truck counts."""
    outputs = _replay(spark, data_dir, "live-kpis-exact", distinct=EXACT)
    return kpi_job.final_snapshot(spark, outputs)


def kpi_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI log: every batch's stamped snapshot."""
    outputs = _replay(spark, data_dir, "kpi-log", distinct=APPROXIMATE)
    return kpi_job.read_log(spark, outputs)


def kpi_csv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI CSV extract: one part with its own header per batch, read back."""
    outputs = _replay(spark, data_dir, "kpi-csv", distinct=APPROXIMATE)
    return kpi_job.read_csv_log(spark, outputs)


def kpi_log_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current KPI values: the newest logged batch per window and zone."""
    outputs = _replay(spark, data_dir, "kpi-current", distinct=APPROXIMATE)
    return kpi_job.current_kpis(spark, outputs)


def kpi_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left in the KPI log, compacted while the job runs and once after it."""
    outputs = _replay(spark, data_dir, "kpi-compaction", distinct=APPROXIMATE, slices=6, compact_every=2)
    newest = kpi_job.newest_batch_id(spark, outputs)
    if newest is not None:
        kpi_job.compact_log(spark, outputs, through=newest)
    return kpi_job.read_log(spark, outputs).select(*KPI_COLUMNS)


def latest_kpi_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest window and zone rows of the final snapshot."""
    outputs = _replay(spark, data_dir, "kpi-latest", distinct=APPROXIMATE)
    return kpi_job.latest_windows(kpi_job.final_snapshot(spark, outputs))


def kpi_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact KPIs from a job stopped part-way and resumed on its checkpoint."""
    outputs = _replay(
        spark, data_dir, "kpi-restart", distinct=EXACT, stop_after_slice=REPLAY_SLICES // 2 - 1
    )
    return kpi_job.final_snapshot(spark, outputs)


def kpi_update_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current values of the job in update mode: late events dropped."""
    outputs = _replay(spark, data_dir, "kpi-update", distinct=APPROXIMATE, output_mode="update")
    return kpi_job.current_kpis(spark, outputs)


def telemetry_stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned telemetry published as messages and streamed through the job."""
    root = new_workspace(spark, "telemetry-replay")
    outputs = KpiOutputs.under(root)
    landing = f"{root}/landing"
    telemetry = clean_telemetry(inputs.truck_events(spark, data_dir))
    records = values_as_records(telemetry.select(gps_message_json().alias("value")))
    files = slice_files(telemetry, 1)
    land_records(records, landing, 1, files_per_slice=files)
    kpi_job.run_until_caught_up(read_landed_stream(spark, landing, files), outputs, distinct=EXACT)
    return kpi_job.final_snapshot(spark, outputs)


def truck_last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every truck's newest known position, once the whole topic has been streamed."""
    root = new_workspace(spark, "truck-positions")
    store = TableStore(spark, f"{root}/tables")
    records = broker_records(inputs.stream_table(spark, data_dir, inputs.GPS_MESSAGES))
    start_position_job(records, store, f"{root}/checkpoint", available_now=True).awaitTermination()
    stored = store.try_read(TRUCK_POSITIONS)
    return last_positions(inputs.gps_records(spark, data_dir)).limit(0) if stored is None else stored


def truck_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every truck's trips, once the whole topic has been streamed."""
    root = new_workspace(spark, "truck-trips")
    store = TableStore(spark, f"{root}/tables")
    records = broker_records(inputs.stream_table(spark, data_dir, inputs.GPS_MESSAGES))
    start_trip_job(records, store, f"{root}/checkpoint", available_now=True).awaitTermination()
    stored = store.try_read(TRUCK_TRIPS)
    return trips(inputs.gps_records(spark, data_dir)).limit(0) if stored is None else stored


def live_delay_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each delayed truck ran normally again, once the whole topic has been streamed."""
    root = new_workspace(spark, "recoveries")
    outputs = RecoveryOutputs.under(root)
    records = inputs.gps_records(spark, data_dir)
    files = slice_files(records, REPLAY_SLICES)
    land_records(records, f"{root}/landing", REPLAY_SLICES, files_per_slice=files)
    start_recovery_job(read_landed_stream(spark, f"{root}/landing", files), outputs, available_now=True).awaitTermination()
    return delay_recoveries(spark, outputs)


def telemetry_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in all telemetry files; per file whether it could be read and how many events it gave."""
    outputs = IntakeOutputs.under(new_workspace(spark, "file-intake"))
    files = inputs.stream_table(spark, data_dir, inputs.TELEMETRY_FILES)
    start_file_intake(files, outputs, available_now=True).awaitTermination()
    return read_batches(spark, outputs.register)


# --------------------------------------------------------------------------
# SQL statement of the result (DuckDB).  The final snapshot of the job with exact truck
# counts equals the batch KPI computation over the decoded events.  The jobs
# with estimated counts have no SQL statement of their result; a test checks
# their estimate against these exact counts.

LIVE_FLEET_KPIS_EXACT_SQL = window_kpis_sql(GPS_DECODE_SQL, "event_time")

TRUCK_LAST_POSITIONS_SQL = f"""
SELECT truck_id, event_time, lat, lon, zone, status, speed
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY truck_id
             ORDER BY event_time DESC, msg_time DESC, msg_offset DESC, msg_partition DESC) AS place
      FROM ({GPS_EVENTS_SQL}) e
      WHERE event_time IS NOT NULL AND truck_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL) p
WHERE place = 1
"""

TRUCK_TRIPS_SQL = f"""
SELECT truck_id, MIN(event_time) AS start_time, MAX(event_time) AS last_time, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE status = 'RETRASADO' OR speed < 20) AS BIGINT) AS delay_alerts
FROM (SELECT *, SUM(begins) OVER (PARTITION BY truck_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS trip
      FROM (SELECT *, CASE WHEN epoch(event_time) - epoch(LAG(event_time) OVER (PARTITION BY truck_id ORDER BY event_time)) <= 60
                           THEN 0 ELSE 1 END AS begins
            FROM ({GPS_DECODE_SQL}) e WHERE truck_id IS NOT NULL) b) t
GROUP BY truck_id, trip
"""

LIVE_DELAY_RECOVERIES_SQL = f"""
SELECT truck_id, event_time AS alert_time, recovered_time
FROM (SELECT *, MIN(CASE WHEN NOT delayed THEN event_time END) OVER (
               PARTITION BY truck_id ORDER BY event_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered_time
      FROM (SELECT truck_id, event_time, bool_or(COALESCE(status = 'RETRASADO', FALSE) OR COALESCE(speed < 20, FALSE)) AS delayed
            FROM ({GPS_EVENTS_SQL}) e
            WHERE truck_id IS NOT NULL AND epoch_us(msg_time) - epoch_us(event_time) BETWEEN 0 AND 60000000
            GROUP BY truck_id, event_time) m) r
WHERE delayed
"""
