"""Neighbours within a distance on the globe, by a grid of cells.

Points become cells of a grid in space whose edge is the distance looked for. A
straight line is never longer than the way over the ground, so that two neighbours lie
in the same cell or in adjoining ones, also at the poles and across the 180th
meridian. Points are joined on their cells; there is no cross join. Points that agree
in place and group are counted first and joined as one, so that a place shared by very
many points costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The distance over the ground in metres between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cells(edge_m: float, reach: int) -> Column:
    """The point's cell, and all cells up to ``reach`` away from it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    x, y, z = (F.floor(c * (EARTH_RADIUS_M / edge_m)) for c in place)
    steps = range(-reach, reach + 1)
    return F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z")) for i in steps for j in steps for k in steps])


def count_neighbours(points: DataFrame, id_column: str, group_column: str, distance_m: float) -> DataFrame:
    """Adds to every point its neighbours at most ``distance_m`` away.

    New columns: ``neighbours``; ``other_group_neighbours``, those of another group;
    ``nearest_id``, the nearest one, any of those equally near; and ``nearest_m``,
    its distance. ``points`` has latitude and longitude in degrees, neither
    null. The ids are unique.
    """
    place = ["latitude", "longitude", "group"]
    named = points.withColumn("group", F.col(group_column))
    places = named.groupBy(*place).agg(F.count(F.lit(1)).alias("points"), F.min(id_column).alias("first_id"), F.max(id_column).alias("last_id"))
    # The edge is a little longer than the distance, so that rounding can't separate neighbours.
    edge = distance_m * 1.0001
    here = places.select(*place, "points", "first_id", "last_id", _cells(edge, 0)[0].alias("cell"))
    there = places.select(*[F.col(c).alias(f"other_{c}") for c in [*place, "points", "first_id"]], F.explode(_cells(edge, 1)).alias("cell"))
    away = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    pairs = here.join(there.hint("merge"), "cell").withColumn("away", away).where(F.col("away") <= distance_m)
    same_group = F.col("group").eqNullSafe(F.col("other_group"))
    same_place = same_group & (F.col("latitude") == F.col("other_latitude")) & (F.col("longitude") == F.col("other_longitude"))
    # Every place is found at least by itself.
    known = pairs.groupBy(*[F.col(c).alias(f"k_{c}") for c in place], "points", "first_id", "last_id").agg(
        (F.sum("other_points") - 1).alias("neighbours"),
        F.sum(F.when(same_group, 0).otherwise(F.col("other_points"))).alias("other_group_neighbours"),
        F.min(F.when(~same_place, F.struct("away", F.col("other_first_id").alias("id")))).alias("next"),
    )
    # Another point of the same place and group is as near as can be.
    twin = F.when(F.col("points") > 1, F.struct(F.lit(0.0).alias("away"), F.when(F.col(id_column) == F.col("first_id"), F.col("last_id")).otherwise(F.col("first_id")).alias("id")))
    nearest = F.least(twin, F.col("next"))
    joined = named.join(known.hint("merge"), _same_place(place))
    return joined.select(*points.columns, "neighbours", "other_group_neighbours", nearest["id"].alias("nearest_id"), nearest["away"].alias("nearest_m"))


def _same_place(place: list[str]) -> Column:
    latitude, longitude, group = (F.col(c).eqNullSafe(F.col(f"k_{c}")) for c in place)
    return latitude & longitude & group
