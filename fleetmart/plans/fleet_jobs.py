"""Truck telemetry jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.exact import MEASURE_SCALE, sql_rounded
from fleetmart.functions.fleet import gps_message_json
from fleetmart.operators import cleaning, reports
from fleetmart.operators.windows import EXACT, fleet_window_kpis
from fleetmart.plans import inputs
from fleetmart.plans.refresh import Lakehouse, publish_report
from fleetmart.schemas import TELEMETRY_FIELDS, TELEMETRY_FILES
from fleetmart.session import new_workspace
from fleetmart.sources import tables as t
from fleetmart.sources.exports import export_csv, read_export
from fleetmart.sources.files import optional_scan, parse_xml_documents
from fleetmart.sources.messages import values_as_records

FIRST_ROWS = 20


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned telemetry, written as the Silver telemetry table and read back."""
    lake = Lakehouse.at(spark, new_workspace(spark, "clean-telemetry"))
    lake.store.overwrite(cleaning.clean_telemetry(inputs.truck_events(spark, data_dir)), t.SILVER_TELEMETRY)
    return lake.store.read(t.SILVER_TELEMETRY)


def fleet_summary(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Gold fleet report: written, extracted, returned in report order."""
    lake = lake or Lakehouse.at(spark, new_workspace(spark, "fleet-summary"))
    telemetry = cleaning.clean_telemetry(inputs.truck_events(spark, data_dir))
    return publish_report(lake, reports.fleet_summary(telemetry, ordered=False), t.GOLD_FLEET)


def fleet_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty rows of the fleet report."""
    telemetry = cleaning.clean_telemetry(inputs.truck_events(spark, data_dir))
    return reports.first_rows(reports.fleet_summary(telemetry, ordered=False), reports.FLEET_ORDER, FIRST_ROWS)


def fleet_summary_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet extract's data lines, numbered in file order."""
    telemetry = cleaning.clean_telemetry(inputs.truck_events(spark, data_dir))
    report = reports.fleet_summary(telemetry, ordered=False)
    path = f"{new_workspace(spark, 'fleet-extract')}/extract"
    export_csv(report, path, reports.FLEET_ORDER)
    return read_export(spark, path, report.schema)


def fleet_alerts_by_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay alerts per truck and zone, with each truck's share of its zone's alerts."""
    return reports.alerts_by_truck(cleaning.clean_telemetry(inputs.truck_events(spark, data_dir)))


def truck_delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each truck's delays from the first late moment to its recovery."""
    return reports.delay_episodes(cleaning.clean_telemetry(inputs.truck_events(spark, data_dir)))


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry rows set aside by cleaning, stored next to Silver."""
    lake = Lakehouse.at(spark, new_workspace(spark, "telemetry-quarantine"))
    rejected = cleaning.telemetry_quarantine(inputs.truck_events(spark, data_dir))
    lake.store.overwrite(rejected, t.TELEMETRY_QUARANTINE)
    return lake.store.read(t.TELEMETRY_QUARANTINE)


def truck_event_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event ids delivered more than once with disagreeing fields."""
    raw = inputs.truck_events(spark, data_dir).select(*TELEMETRY_FIELDS)
    return cleaning.key_conflicts(raw, "event_id")


def batch_window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet KPIs per zone and 30-second window over cleaned telemetry."""
    telemetry = cleaning.clean_telemetry(inputs.truck_events(spark, data_dir))
    timed = telemetry.where(F.col("ts").isNotNull())
    return fleet_window_kpis(timed, "ts", distinct=EXACT)


def telemetry_xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One eight-text-column row per event of the raw XML telemetry files."""
    return parse_xml_documents(inputs.telemetry_files(spark, data_dir))


def optional_telemetry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The XML scan, or an empty eight-column table when the input is absent."""
    documents = optional_scan(
        spark,
        lambda: inputs.telemetry_files(spark, data_dir),
        TELEMETRY_FILES,
    )
    return parse_xml_documents(documents)


def xml_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet report straight from raw XML files, via stored Bronze and Silver."""
    lake = Lakehouse.at(spark, new_workspace(spark, "xml-fleet"))
    events = parse_xml_documents(inputs.telemetry_files(spark, data_dir))
    lake.store.overwrite(events, t.BRONZE_TELEMETRY)
    lake.store.overwrite(cleaning.clean_telemetry(lake.store.read(t.BRONZE_TELEMETRY)), t.SILVER_TELEMETRY)
    summary = reports.fleet_summary(lake.store.read(t.SILVER_TELEMETRY), ordered=False)
    return summary.orderBy(*reports.sort_columns(reports.FLEET_ORDER))


def telemetry_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned telemetry published as unkeyed GPS messages, read back.

    Messages are appended to a file-backed topic (broker records as Parquet),
    the stand-in for :func:`fleetmart.sources.messages.publish_kafka` where no
    broker is reachable; the published values are returned as text.
    """
    telemetry = cleaning.clean_telemetry(inputs.truck_events(spark, data_dir))
    topic = f"{new_workspace(spark, 'gps-topic')}/fleet-gps"
    values_as_records(telemetry.select(gps_message_json().alias("value"))).write.mode("append").parquet(topic)
    return spark.read.parquet(topic).select(F.col("value").cast("string").alias("value"))



# --------------------------------------------------------------------------
# SQL statement of the result (DuckDB), over views named after the raw tables.

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_INTEGER = r"[+-]?[0-9]+"
_DATETIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TELEMETRY_ORDER = ", ".join(
    f"{c} ASC NULLS LAST" for c in ["truck_id", "zone", "status", "speed", "tons", "yard_capacity", "ts"]
)


def telemetry_survivors_sql(source: str) -> str:
    """Raw telemetry rows of ``source`` ranked within their event id text."""
    return f"SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY {_TELEMETRY_ORDER}) AS rn FROM ({source}) raw"


def clean_telemetry_sql(source: str) -> str:
    """Cleaned telemetry over a relation of eight raw text columns."""
    def parsed(column: str, pattern: str, to_type: str) -> str:
        return f"CASE WHEN regexp_full_match(trim({column}), '{pattern}') THEN TRY_CAST(trim({column}) AS {to_type}) END"

    return f"""
SELECT {parsed('event_id', _INTEGER, 'BIGINT')} AS event_id, truck_id, zone, status,
       {parsed('speed', _DECIMAL, 'DOUBLE')} AS speed,
       {parsed('tons', _DECIMAL, 'DOUBLE')} AS tons,
       {parsed('yard_capacity', _INTEGER, 'INTEGER')} AS yard_capacity,
       CASE WHEN regexp_full_match(trim(ts), '{_DATETIME}') THEN TRY_STRPTIME(trim(ts), '%Y-%m-%d %H:%M:%S') END AS ts
FROM ({telemetry_survivors_sql(source)}) ranked
WHERE rn = 1 AND truck_id IS NOT NULL
"""


def fleet_summary_sql(telemetry: str) -> str:
    """The fleet report over a relation of cleaned telemetry."""
    tons = "SUM(CAST(tons AS DECIMAL(18,6)))"
    speed = "SUM(CAST(speed AS DECIMAL(18,6)))"
    yard = "SUM(CAST(yard_capacity AS DECIMAL(18,0)))"
    return f"""
SELECT zone, status, CAST(COUNT(DISTINCT truck_id) AS BIGINT) AS trucks,
       {sql_rounded(tons, None, MEASURE_SCALE)} AS total_tons,
       {sql_rounded(speed, "COUNT(speed)", MEASURE_SCALE)} AS avg_speed,
       {sql_rounded(yard, "COUNT(yard_capacity)", 0)} AS avg_yard_capacity
FROM ({telemetry}) t
GROUP BY zone, status
ORDER BY zone ASC NULLS FIRST, status ASC NULLS FIRST
"""


def window_kpis_sql(events: str, time_column: str, trip_minutes: str = "trip_minutes") -> str:
    """Fleet KPIs per 30-second UTC-epoch window and zone, exact truck counts."""
    start = f"make_timestamp(CAST(floor(epoch_us({time_column}) / 30000000) * 30000000 AS BIGINT))"
    tons = "SUM(CAST(tons AS DECIMAL(18,6)))"
    speed = "SUM(CAST(speed AS DECIMAL(18,6)))"
    yard = "SUM(CAST(yard_capacity AS DECIMAL(18,0)))"
    trip = "SUM(CAST(trip AS DECIMAL(18,0)))"
    return f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, zone,
       CAST(COUNT(DISTINCT truck_id) AS BIGINT) AS active_trucks,
       {sql_rounded(tons, None, MEASURE_SCALE)} AS total_tons,
       {sql_rounded(speed, "COUNT(speed)", MEASURE_SCALE)} AS avg_speed,
       {sql_rounded(yard, "COUNT(yard_capacity)", 0)} AS avg_yard_capacity,
       {sql_rounded(trip, "COUNT(trip)", 0)} AS avg_trip_minutes,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE status = 'RETRASADO' OR speed < 20) AS BIGINT) AS delay_alerts
FROM (SELECT *, {start} AS window_start, {trip_minutes} AS trip FROM ({events}) e WHERE {time_column} IS NOT NULL) w
GROUP BY window_start, zone
ORDER BY window_start, zone NULLS FIRST
"""


def xml_events_sql(files: str = "telemetry_files") -> str:
    """Eight text fields per event element, by pattern matching the documents."""
    def field(name: str) -> str:
        found = f"regexp_extract(e, '<{name}>(.*?)</{name}>', 1)"
        text = (
            f"replace(replace(replace(replace(replace({found}, '&lt;', '<'), '&gt;', '>'), "
            f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')"
        )
        return (
            f"CASE WHEN regexp_matches(e, '<{name}>') THEN {text} "
            f"WHEN regexp_matches(e, '<{name}/>') THEN '' END AS {name}"
        )

    names = ["event_id", "truck_id", "zone", "status", "speed", "tons", "yard_capacity", "ts"]
    return f"""
SELECT {', '.join(field(n) for n in names)}
FROM (SELECT unnest(regexp_extract_all(body, '(?s)<event>(.*?)</event>', 1)) AS e FROM {files}) events
"""


CLEAN_TELEMETRY_SQL = clean_telemetry_sql("SELECT * FROM truck_events")

FLEET_SUMMARY_SQL = fleet_summary_sql(CLEAN_TELEMETRY_SQL)

FLEET_FIRST_ROWS_SQL = (
    f"SELECT * FROM ({FLEET_SUMMARY_SQL}) r ORDER BY zone ASC NULLS FIRST, status ASC NULLS FIRST LIMIT 20"
)

FLEET_SUMMARY_EXTRACT_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY zone ASC NULLS FIRST, status ASC NULLS FIRST) AS BIGINT) AS line, *
FROM ({FLEET_SUMMARY_SQL}) r ORDER BY line
"""

TELEMETRY_QUARANTINE_SQL = f"""
SELECT event_id, truck_id, zone, status, speed, tons, yard_capacity, ts,
       CASE WHEN rn > 1 THEN 'duplicate' ELSE 'no_truck' END AS reason
FROM ({telemetry_survivors_sql("SELECT * FROM truck_events")}) ranked
WHERE rn > 1 OR truck_id IS NULL
"""

BATCH_WINDOW_KPIS_SQL = window_kpis_sql(CLEAN_TELEMETRY_SQL, "ts", "CAST(NULL AS INTEGER)")

TELEMETRY_XML_SCAN_SQL = xml_events_sql()

XML_FLEET_SUMMARY_SQL = fleet_summary_sql(clean_telemetry_sql(TELEMETRY_XML_SCAN_SQL))

TRUCK_EVENT_CONFLICTS_SQL = """
SELECT event_id, CAST(SUM(copies) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS variants
FROM (SELECT event_id, truck_id, zone, status, speed, tons, yard_capacity, ts, COUNT(*) AS copies
      FROM truck_events WHERE event_id IS NOT NULL GROUP BY ALL) v
GROUP BY event_id HAVING COUNT(*) >= 2
"""

TRUCK_DELAY_EPISODES_SQL = f"""
WITH moments AS (
  SELECT truck_id, ts, COUNT(*) FILTER (WHERE status = 'RETRASADO' OR speed < 20) AS alerts
  FROM ({CLEAN_TELEMETRY_SQL}) t WHERE ts IS NOT NULL GROUP BY truck_id, ts),
neighbours AS (
  SELECT *, COALESCE(LAG(alerts) OVER truck, 0) = 0 AS begins, LEAD(ts) OVER truck AS next_ts
  FROM moments WINDOW truck AS (PARTITION BY truck_id ORDER BY ts)),
episodes AS (
  SELECT *, SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY truck_id ORDER BY ts) AS episode
  FROM neighbours WHERE alerts > 0)
SELECT truck_id, MIN(ts) AS start_time, MAX(ts) AS last_time, ARG_MAX_NULL(next_ts, ts) AS recovered_time,
       CAST(SUM(alerts) AS BIGINT) AS alerts
FROM episodes GROUP BY truck_id, episode
"""
