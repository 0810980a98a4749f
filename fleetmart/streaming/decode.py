"""Decode GPS broker records into typed events with an event time.

Works unchanged on a stream or on a table of records.  A payload is parsed
against the declared fields only: an absent, null or mistyped field is NULL
without affecting the others, undeclared fields are ignored, and a value that
is not one whole JSON object gives all NULLs.  Records without a valid event
time are dropped; repeats and late records are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmart.functions.fleet import alert_flag
from fleetmart.functions.parsing import json_object, utc_timestamp, utf8_text
from fleetmart.schemas import GPS_PAYLOAD

EVENT_COLUMNS = [f.name for f in GPS_PAYLOAD.fields] + ["event_time"]

# Every field is parsed as a variant first.  A value of the wrong JSON type must read as
# NULL, while Spark's JSON reader would turn a number into text and "NaN" into a number.
PARSE_SCHEMA = T.StructType([T.StructField(f.name, T.VariantType()) for f in GPS_PAYLOAD.fields])
# How variants name the JSON types that a declared type accepts.
ACCEPTED_JSON = {"string": "STRING", "int": "BIGINT", "double": r"BIGINT|DOUBLE|FLOAT|DECIMAL\(.*"}

REASON_NOT_JSON = "not_json"
REASON_NO_EVENT_TIME = "no_event_time"


def _field(field: T.StructField) -> Column:
    """A payload field with its declared type, NULL when the JSON value has another one."""
    value, kind = F.col(f"_p.{field.name}"), field.dataType.simpleString()
    accepted = F.schema_of_variant(value).rlike(f"^({ACCEPTED_JSON[kind]})$")
    return F.when(accepted, F.try_variant_get(value, "$", kind)).alias(field.name)


def _typed_payload(records: DataFrame, value: str, keep: Sequence[str]) -> DataFrame:
    """The broker columns in ``keep``, ``_is_object`` and the typed fields; each message is parsed once."""
    parsed = records.select(*keep, F.explode(json_object(utf8_text(F.col(value)), PARSE_SCHEMA)).alias("_p"))
    return parsed.select(*keep, F.col("_p").isNotNull().alias("_is_object"), *map(_field, GPS_PAYLOAD.fields))


def decode_gps(records: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Typed GPS events with ``event_time``; broker columns dropped unless kept."""
    typed = _typed_payload(records, value, keep)
    events = typed.select(
        *[F.col(f.name) for f in GPS_PAYLOAD.fields],
        utc_timestamp(F.col("ts")).alias("event_time"),
        *[F.col(k) for k in keep],
    )
    return events.where(F.col("event_time").isNotNull())


def delay_alert_events(events: DataFrame) -> DataFrame:
    """Each decoded event with its delay alert flag (1 or 0)."""
    return events.select(
        "truck_id", "zone", "status", "speed", "event_time", alert_flag().alias("alert")
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Records the decoder drops, with the reason.

    ``not_json`` when the value is not valid UTF-8 holding one complete JSON
    object, else ``no_event_time`` when ``ts`` is absent, null, not a string
    or not a valid ``yyyy-MM-dd HH:mm:ss``.
    """
    judged = _typed_payload(records, "value", ["partition", "offset"])
    reason = F.when(~F.col("_is_object"), F.lit(REASON_NOT_JSON)).when(
        utc_timestamp(F.col("ts")).isNull(), F.lit(REASON_NO_EVENT_TIME)
    )
    return (
        judged.select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
