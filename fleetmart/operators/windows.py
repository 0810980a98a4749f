"""Fleet KPIs per zone and event-time window, for batch and streaming input.

The same functions serve a bounded table of cleaned telemetry and a stream of
decoded GPS events.  Windows are tumbling and aligned to the UTC epoch:
``[start, start + size)``.  A NULL zone is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.exact import MEASURE_SCALE, exact_sum, rounded, value_count
from fleetmart.functions.fleet import is_delayed
from fleetmart.schemas import KPI_COLUMNS

WINDOW_SIZE = "30 seconds"

EXACT = "exact"
APPROXIMATE = "approximate"


# Measures that are summed, with the fractional digits kept.
MEASURES = {"tons": MEASURE_SCALE, "speed": MEASURE_SCALE, "yard_capacity": 0, "trip_minutes": 0}


def window_totals(
    events: DataFrame,
    time_column: str = "event_time",
    window: str = WINDOW_SIZE,
    distinct: str = APPROXIMATE,
) -> DataFrame:
    """Sums and counts per window and zone, and also per truck when ``distinct`` is exact.

    This is the part of the KPIs that a stream keeps as state.  With a row for each truck, no
    state row grows with the fleet; :func:`kpis_from_totals` brings the trucks together.
    """
    per_truck = distinct == EXACT
    if "trip_minutes" not in events.columns:
        events = events.withColumn("trip_minutes", F.lit(None).cast("int"))
    keys = [F.window(time_column, window).alias("w"), F.col("zone")]
    return events.groupBy(*keys, *([F.col("truck_id")] if per_truck else [])).agg(
        *([] if per_truck else [F.approx_count_distinct("truck_id").alias("active_trucks")]),
        *[exact_sum(c, scale).alias(f"{c}_sum") for c, scale in MEASURES.items()],
        *[value_count(c).alias(f"{c}_n") for c in MEASURES],
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_delayed()).alias("delay_alerts"),
    )


def _over_trucks(totals: DataFrame) -> DataFrame:
    """Totals per window and zone from totals per truck."""

    def total(measure: str) -> Column:
        # A sum is NULL although there are values only when one of them was too large.
        lost = F.count_if(F.col(f"{measure}_sum").isNull() & (F.col(f"{measure}_n") > 0))
        return F.when(lost == 0, F.try_sum(f"{measure}_sum")).alias(f"{measure}_sum")

    return totals.groupBy("w", "zone").agg(
        F.count("truck_id").alias("active_trucks"),
        *[total(c) for c in MEASURES],
        *[F.sum(c).alias(c) for c in [*(f"{m}_n" for m in MEASURES), "events", "delay_alerts"]],
    )


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """The seven KPIs per window and zone from :func:`window_totals`."""
    if "truck_id" in totals.columns:
        totals = _over_trucks(totals)

    def mean(measure: str) -> Column:
        return rounded(F.col(f"{measure}_sum"), F.col(f"{measure}_n"), MEASURES[measure])

    return totals.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("zone"),
        F.col("active_trucks").cast("bigint").alias("active_trucks"),
        rounded(F.col("tons_sum"), None, MEASURES["tons"]).alias("total_tons"),
        mean("speed").alias("avg_speed"),
        mean("yard_capacity").alias("avg_yard_capacity"),
        mean("trip_minutes").alias("avg_trip_minutes"),
        F.col("events"),
        F.col("delay_alerts").cast("bigint").alias("delay_alerts"),
    ).select(*KPI_COLUMNS)


def fleet_window_kpis(
    events: DataFrame,
    time_column: str = "event_time",
    window: str = WINDOW_SIZE,
    distinct: str = APPROXIMATE,
) -> DataFrame:
    """Seven KPIs per window and zone of a bounded table.

    ``active_trucks`` counts distinct trucks of any status (``distinct`` picks
    exact or approximate); tons are summed and speed, yard fill and trip time
    averaged exactly and rounded half up to two places; ``events`` counts rows
    and ``delay_alerts`` the rows that are delayed by status or speed.
    """
    return kpis_from_totals(window_totals(events, time_column, window, distinct))


def newest_per_window(log: DataFrame) -> DataFrame:
    """Current KPI values from a log of stamped snapshots.

    For each (window_start, zone) keep the row of the largest ``batch_id``.
    Computed as a grouped ``max`` over a struct led by the batch id, so Spark
    reduces map-side; a replayed batch id collapses to one row.
    """
    payload = [c for c in KPI_COLUMNS if c not in ("window_start", "zone")]
    newest = log.groupBy("window_start", "zone").agg(
        F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in payload])).alias("_row")
    )
    return newest.select(
        "window_start", "zone", *[F.col(f"_row.{c}").alias(c) for c in payload]
    ).select(*KPI_COLUMNS)
