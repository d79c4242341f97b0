"""Trip records out of position points: ends, fare and driven distance of each finished ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.geo import great_circle_km, on_globe

# A ride's path is measured in stretches of so many point indexes, then put together.
STRETCH = 10_000


def _path_lengths(points: DataFrame, stretch: int) -> DataFrame:
    """``(ride_id, distance_km)``: the way from point to point, over points on the globe."""
    order = ["point_idx", "timestamp", "message_id"]
    here = F.struct("latitude", "longitude")
    placed = points.where(on_globe(F.col("latitude"), F.col("longitude"))).withColumn("part", F.floor(F.col("point_idx") / stretch))
    leg = lambda a, b: F.coalesce(great_circle_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"]), F.lit(0.0))
    within = placed.withColumn("before", F.lag(here).over(Window.partitionBy("ride_id", "part").orderBy(*order)))
    parts = within.groupBy("ride_id", "part").agg(
        F.sum(leg(F.col("before"), here)).alias("km"),
        F.min_by(here, F.struct(*order)).alias("first"),
        F.max_by(here, F.struct(*order)).alias("last"),
    )
    joined = parts.withColumn("before", F.lag("last").over(Window.partitionBy("ride_id").orderBy("part")))
    return joined.groupBy("ride_id").agg(F.sum(F.col("km") + leg(F.col("before"), F.col("first"))).alias("distance_km"))


def trip_records(points: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per ride with a pickup and a dropoff, from distinct points in any order.

    Points are ordered by ``point_idx``, then time, then message id; points without a ride or
    an index are left out. The trip begins at the first pickup point and ends at the last
    dropoff point, whose meter reading is the fare. A very long ride is measured in
    stretches, by several tasks.
    """
    known = points.where(F.col("ride_id").isNotNull() & F.col("point_idx").isNotNull())
    row = F.struct("point_idx", "timestamp", "message_id", "latitude", "longitude", "meter_reading")
    ends = known.groupBy("ride_id").agg(
        F.min(F.when(F.col("ride_status") == "pickup", row)).alias("pickup"),
        F.max(F.when(F.col("ride_status") == "dropoff", row)).alias("dropoff"),
    )
    finished = ends.where(F.col("pickup").isNotNull() & F.col("dropoff").isNotNull())
    place = lambda end: [F.col(f"{end}.{c}").alias(f"{end}_{c}") for c in ("latitude", "longitude")]
    return finished.join(_path_lengths(known, stretch), "ride_id", "left").select(
        "ride_id",
        F.col("pickup.timestamp").alias("pickup_time"),
        *place("pickup"),
        F.col("dropoff.timestamp").alias("dropoff_time"),
        *place("dropoff"),
        F.col("dropoff.meter_reading").alias("fare"),
        F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
    )
