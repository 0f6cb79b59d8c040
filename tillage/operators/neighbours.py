"""Sums over all points within a distance of each point.

Points are placed in a grid of cubes around the globe whose edge is the distance. Whatever lies within reach
of a point is then in its own cube or one that touches it, at the poles and the date line as well. So an equi-join on
the cube finds all candidates, and the exact great-circle distance decides.

All joins here deal both sides by key. Spark's size estimates leave out that a place is sent to every cube around it, so
it would broadcast sides that are far larger than it expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions.geo import EARTH_RADIUS_KM, haversine_km


def _cube(latitude: str, longitude: str, edge: float) -> list[Column]:
    """The three whole numbers that name the cube of a point on the globe."""
    phi, lmb = F.radians(latitude), F.radians(longitude)
    axes = (F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi))
    return [F.floor(axis * EARTH_RADIUS_KM / edge) for axis in axes]


def places_within(places: DataFrame, km: float, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """Every two different rows of ``places`` at most ``km`` apart, in both orders.

    ``places`` has one row per pair of coordinates. The columns of the second row of a pair start with ``near_``.
    """
    cube = ["_x", "_y", "_z"]
    near = places.select(*(F.col(c).alias(f"near_{c}") for c in places.columns),
                         *(c.alias(n) for c, n in zip(_cube(latitude, longitude, km), cube)))
    reach = F.explode(F.array(*map(F.lit, (-1, 0, 1))))
    spread = places.select("*", *(c.alias(n) for c, n in zip(_cube(latitude, longitude, km), cube)))
    for axis in cube:
        spread = spread.withColumn("_step", reach).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    far = (F.col(latitude) != F.col(f"near_{latitude}")) | (F.col(longitude) != F.col(f"near_{longitude}"))
    distance = haversine_km(latitude, longitude, f"near_{latitude}", f"near_{longitude}")
    return spread.join(near.hint("merge"), cube).where(far & (distance <= km)).drop(*cube)


def neighbour_means(points: DataFrame, value: str, km: float, latitude: str = "latitude",
                    longitude: str = "longitude") -> DataFrame:
    """Per row of ``points``, its ``neighbours`` within ``km`` and ``neighbour_value``, their mean ``value``.

    A row is not its own neighbour, but others at the very same coordinates are. Those are first combined into one
    place, so that a spot with many points costs no more than one with a single point. Without neighbours the mean is
    null. Coordinates and values must not be null or NaN.
    """
    places = points.groupBy(latitude, longitude).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_total"))
    around = places_within(places, km, latitude, longitude).groupBy(latitude, longitude).agg(
        F.sum("near__n").alias("_around"), F.sum("near__total").alias("_around_total"))
    summed = places.join(around.hint("merge"), [latitude, longitude], "left").select(
        latitude, longitude, (F.col("_n") + F.coalesce("_around", F.lit(0)) - 1).alias("neighbours"),
        (F.col("_total") + F.coalesce("_around_total", F.lit(0.0))).alias("_sum"))
    mean = F.when(F.col("neighbours") > 0, (F.col("_sum") - F.col(value)) / F.col("neighbours"))
    return points.join(summed.hint("merge"), [latitude, longitude]).withColumn("neighbour_value", mean).drop("_sum")
