"""Row-level fleet rules: the delay alert and the GPS message encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmart.functions.parsing import utc_text

# Status text that marks a delayed truck, compared exactly (case and spaces).
DELAYED_STATUS = "RETRASADO"
# A truck moving slower than this (km/h) also counts as delayed.
SLOW_SPEED_LIMIT = 20.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delayed(
    status: Column | str = "status",
    speed: Column | str = "speed",
    delayed_status: str = DELAYED_STATUS,
    speed_limit: float = SLOW_SPEED_LIMIT,
) -> Column:
    """Delayed status or speed strictly below the limit; NULL parts are false."""
    by_status = F.coalesce(_col(status) == F.lit(delayed_status), F.lit(False))
    by_speed = F.coalesce(_col(speed) < F.lit(speed_limit), F.lit(False))
    return by_status | by_speed


def alert_flag(
    status: Column | str = "status",
    speed: Column | str = "speed",
    delayed_status: str = DELAYED_STATUS,
    speed_limit: float = SLOW_SPEED_LIMIT,
) -> Column:
    """1 when :func:`is_delayed` holds, else 0; never NULL."""
    return F.when(is_delayed(status, speed, delayed_status, speed_limit), 1).otherwise(0)


MESSAGE_FIELDS = ["truck_id", "ts", "zone", "status", "speed", "tons", "yard_capacity"]


def gps_message_json(ts: Column | str = "ts") -> Column:
    """A cleaned telemetry row as a GPS message payload (JSON text).

    ``ts`` is written as ``yyyy-MM-dd HH:mm:ss`` in UTC; NULL fields are left
    out of the object, and the event id is not sent.
    """
    fields = [
        F.col("truck_id"),
        utc_text(_col(ts)).alias("ts"),
        F.col("zone"),
        F.col("status"),
        F.col("speed"),
        F.col("tons"),
        F.col("yard_capacity"),
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
