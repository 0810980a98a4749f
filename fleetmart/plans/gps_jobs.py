"""Batch jobs over the captured GPS topic: decoding and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.operators import places
from fleetmart.operators.cleaning import clean_telemetry
from fleetmart.plans import inputs
from fleetmart.plans.fleet_jobs import CLEAN_TELEMETRY_SQL
from fleetmart.streaming.decode import EVENT_COLUMNS, decode_gps, delay_alert_events, malformed_records

# Lateness bound of the KPI stream, in seconds.
LATENESS_SECONDS = 60


def gps_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed GPS events with an event time; undecodable records dropped."""
    return decode_gps(inputs.gps_records(spark, data_dir)).select(*EVENT_COLUMNS)


def delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded event with its delay alert flag."""
    return delay_alert_events(decode_gps(inputs.gps_records(spark, data_dir)))


def gps_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the KPI stream drops, by partition and offset, with the reason."""
    return malformed_records(inputs.gps_records(spark, data_dir))


def gps_repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered two or more times, grouped by their exact bytes."""
    records = inputs.gps_records(spark, data_dir).where(F.col("value").isNotNull())
    grouped = records.groupBy("value").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("timestamp").alias("first_time")
    )
    return grouped.where(F.col("deliveries") >= 2).select(
        F.col("value").cast("string").alias("value"), "deliveries", "first_time"
    )


def gps_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: decoded events, those later than the lateness bound, max lag."""
    events = decode_gps(inputs.gps_records(spark, data_dir), keep=["timestamp"])
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        events.select("zone", lag.alias("lag"))
        .groupBy("zone")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag") > LATENESS_SECONDS).alias("late_messages"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def event_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each telemetry event with the last position that its truck had sent by then."""
    events = clean_telemetry(inputs.truck_events(spark, data_dir)).select("event_id", "truck_id", "zone", "status", "ts")
    positions = decode_gps(inputs.gps_records(spark, data_dir), keep=places.NEWEST_BY[1:])
    placed = places.with_last_position(events, positions)
    return placed.select(*events.columns, "position_time", "lat", "lon")


def trucks_close_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of trucks that were within a kilometre of each other in the same minute."""
    return places.close_trucks(decode_gps(inputs.gps_records(spark, data_dir)))


# --------------------------------------------------------------------------
# SQL statement of the result (DuckDB), over a view ``gps_messages`` of the captured topic.

_DATETIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _json_field(name: str, kind: str) -> str:
    if kind == "string":
        return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END AS {name}"
    if kind == "double":
        return (
            f"CASE WHEN json_type(j, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{name}') AS DOUBLE) END AS {name}"
        )
    return (
        f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{name}') AS INTEGER) END AS {name}"
    )


_PAYLOAD_FIELDS = [
    ("truck_id", "string"),
    ("ts", "string"),
    ("lat", "double"),
    ("lon", "double"),
    ("zone", "string"),
    ("status", "string"),
    ("speed", "double"),
    ("tons", "double"),
    ("yard_capacity", "int"),
    ("trip_minutes", "int"),
]

GPS_PARSED_SQL = f"""
SELECT msg_partition, msg_offset, msg_time, j, is_object, {', '.join(_json_field(n, k) for n, k in _PAYLOAD_FIELDS)}
FROM (SELECT *, CASE WHEN COALESCE(json_valid(text), FALSE) THEN json_type(text) = 'OBJECT' ELSE FALSE END AS is_object,
             CASE WHEN COALESCE(json_valid(text), FALSE) THEN
                  CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS j
      FROM (SELECT *, TRY(decode(msg_value)) AS text FROM gps_messages) m) p
"""

GPS_EVENTS_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(ts, '{_DATETIME}') THEN TRY_STRPTIME(ts, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM ({GPS_PARSED_SQL}) parsed
"""

GPS_DECODE_SQL = f"""
SELECT truck_id, ts, lat, lon, zone, status, speed, tons, yard_capacity, trip_minutes, event_time
FROM ({GPS_EVENTS_SQL}) e WHERE event_time IS NOT NULL
"""

DELAY_ALERT_EVENTS_SQL = f"""
SELECT truck_id, zone, status, speed, event_time,
       CASE WHEN status = 'RETRASADO' OR speed < 20 THEN 1 ELSE 0 END AS alert
FROM ({GPS_DECODE_SQL}) e
"""

GPS_MALFORMED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, CASE WHEN NOT is_object THEN 'not_json' ELSE 'no_event_time' END AS reason
FROM ({GPS_EVENTS_SQL}) e WHERE NOT is_object OR event_time IS NULL
"""

GPS_REPEATED_PAYLOADS_SQL = """
SELECT TRY(decode(msg_value)) AS value, CAST(COUNT(*) AS BIGINT) AS deliveries, MIN(msg_time) AS first_time
FROM gps_messages WHERE msg_value IS NOT NULL
GROUP BY msg_value HAVING COUNT(*) >= 2
"""

GPS_EVENT_LAG_SQL = f"""
SELECT zone, CAST(COUNT(*) AS BIGINT) AS messages,
       CAST(COUNT(*) FILTER (WHERE lag > {LATENESS_SECONDS}) AS BIGINT) AS late_messages,
       MAX(lag) AS max_lag_seconds
FROM (SELECT zone, (epoch_us(msg_time) - epoch_us(event_time)) / 1000000.0 AS lag
      FROM ({GPS_EVENTS_SQL}) e WHERE event_time IS NOT NULL) l
GROUP BY zone
"""

EVENT_POSITIONS_SQL = f"""
WITH positions AS (
  SELECT truck_id, event_time, lat, lon FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY truck_id, event_time ORDER BY msg_time DESC, msg_offset DESC, msg_partition DESC) AS place
    FROM ({GPS_EVENTS_SQL}) e
    WHERE event_time IS NOT NULL AND truck_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL) p
  WHERE place = 1)
SELECT e.event_id, e.truck_id, e.zone, e.status, e.ts, p.event_time AS position_time, p.lat, p.lon
FROM ({CLEAN_TELEMETRY_SQL}) e ASOF LEFT JOIN positions p ON e.truck_id = p.truck_id AND e.ts >= p.event_time
"""

TRUCKS_CLOSE_TOGETHER_SQL = f"""
WITH points AS (
  SELECT DISTINCT date_trunc('minute', event_time) AS minute, truck_id, lat, lon FROM ({GPS_DECODE_SQL}) e
  WHERE truck_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT minute, truck_a, truck_b, MIN(distance_m) AS distance_m FROM (
  SELECT a.minute, a.truck_id AS truck_a, b.truck_id AS truck_b, 2 * 6371000 * asin(least(1, sqrt(
           power(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
  FROM points a JOIN points b ON a.minute = b.minute AND a.truck_id < b.truck_id) pairs
WHERE distance_m <= 1000 GROUP BY minute, truck_a, truck_b
"""
