"""Where trucks were: their position at the time of an event, and which of them were close together."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0  # metres
# What makes a position the newest: its own time first, then when and where the broker stored it.
NEWEST_BY = ["event_time", "timestamp", "offset", "partition", "topic"]
# Time ranges that a truck's events are dealt into, so that a busy truck is spread over many tasks.
RANGE_SECONDS = 600


def with_last_position(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Each event with its truck's newest position at or before ``ts``: ``position_time``, ``lat`` and ``lon``.

    An as-of join.  Events and positions are merged by truck and time range, where a running maximum finds the last
    position so far.  The last position of each range is handed on to the later ones, of which a truck
    has few.  The new columns are NULL for an event without a time or before its truck's first position.
    Repeated events stay repeated.
    """
    position = F.struct(*NEWEST_BY, "lat", "lon")
    known = positions.dropna(subset=["truck_id", "event_time", "lat", "lon"])
    merged = (
        events.where("ts IS NOT NULL")
        .select("truck_id", F.col("ts").alias("_at"), F.struct(*events.columns).alias("_event"))
        .unionByName(known.select("truck_id", F.col("event_time").alias("_at"), position.alias("_position")), allowMissingColumns=True)
        .withColumn("_range", F.floor(F.unix_timestamp("_at") / RANGE_SECONDS))
    )
    # A range frame takes in all rows of the same time, so a position counts for an event at that very moment.
    so_far = Window.partitionBy("truck_id", "_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    in_range = merged.withColumn("_own", F.max("_position").over(so_far)).where("_event IS NOT NULL")
    before = Window.partitionBy("truck_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = merged.groupBy("truck_id", "_range").agg(F.max("_position").alias("_last"))
    handed_on = ranges.select("truck_id", "_range", F.max("_last").over(before).alias("_earlier"))
    found = in_range.join(handed_on, ["truck_id", "_range"], "left").withColumn("_p", F.coalesce("_own", "_earlier"))
    placed = found.select("_event.*", F.col("_p.event_time").alias("position_time"), "_p.lat", "_p.lon")
    return placed.unionByName(events.where("ts IS NULL"), allowMissingColumns=True)


def _distance(a: str, b: str) -> Column:
    """Great-circle distance in metres between two points with ``lat`` and ``lon``, exact also for close ones."""
    lat_a, lon_a, lat_b, lon_b = (F.col(f"{point}.{c}") for point in (a, b) for c in ("lat", "lon"))
    across = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    along = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along)))


def close_trucks(events: DataFrame, metres: float = 1000.0) -> DataFrame:
    """Pairs of trucks within ``metres`` of each other in the same minute, with their smallest distance in it.

    Space is cut into cubes with edges of ``metres``, so close points lie in the same or neighbouring cubes,
    also at the poles and on both sides of the 180th meridian.  A point looks into its own cube and into one of every two
    opposite neighbours, so each pair of points meets once.  Both sides of the join are shuffled,
    which lets Spark split the cube of a busy yard between tasks.
    """
    valid = F.col("truck_id").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    points = events.where(valid).select(F.date_trunc("minute", "event_time").alias("minute"), "truck_id", "lat", "lon").distinct()
    lat, lon = F.radians("lat"), F.radians("lon")
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cube = [F.floor(EARTH_RADIUS * x / F.lit(metres * 1.001)).alias(name) for x, name in zip(place, "xyz")]
    located = points.select("minute", F.struct("truck_id", "lat", "lon").alias("a"), *cube)
    steps = [s for s in product((-1, 0, 1), repeat=3) if s >= (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(d).alias(f"d{name}") for d, name in zip(s, "xyz")]) for s in steps])
    looking = located.withColumnRenamed("a", "b").withColumn("_o", F.explode(offsets))
    own = (F.col("_o.dx") == 0) & (F.col("_o.dy") == 0) & (F.col("_o.dz") == 0)
    looking = looking.select("minute", "b", own.alias("_own"), *[(F.col(n) + F.col(f"_o.d{n}")).alias(n) for n in "xyz"])
    a, b = F.col("a.truck_id"), F.col("b.truck_id")
    met = located.join(looking, ["minute", "x", "y", "z"]).where((a != b) & (~F.col("_own") | (a < b)))
    near = met.withColumn("distance_m", _distance("a", "b")).where(F.col("distance_m") <= metres)
    pairs = near.groupBy("minute", F.least(a, b).alias("truck_a"), F.greatest(a, b).alias("truck_b"))
    return pairs.agg(F.min("distance_m").alias("distance_m"))
