"""Positions of stations, and the distances between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
#: No two places are farther apart.
FARTHEST_M = 20_015_200


def metres_between(a: str, b: str) -> Column:
    """Great-circle distance in whole metres between the positions, in radians, of two aliased rows."""
    dlat, dlon = F.col(f"{a}.lat") - F.col(f"{b}.lat"), F.col(f"{a}.lon") - F.col(f"{b}.lon")
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(f"{a}.lat") * F.cos(f"{b}.lat") * F.pow(F.sin(dlon / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(h), F.lit(1.0)))).cast("long")


def cube_of(reach: int) -> Column:
    """The cube, with edges of ``reach`` metres, that a position in radians lies in.

    Positions are points in space.  The straight line is never longer than the
    way over the ground, so whatever is within reach lies in the same cube or
    in one beside it.
    """
    at = [F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat")]
    return F.array(*[F.floor(EARTH_RADIUS_M * axis / (reach + 1)) for axis in at])


def cubes_beside(reach: int) -> Column:
    """The cube of a position and all cubes that touch it."""
    steps = F.array(*[F.array(*[F.lit(s) for s in (x, y, z)]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    return F.transform(steps, lambda step: F.zip_with(cube_of(reach), step, lambda c, s: c + s))


def station_places(snapshots: DataFrame) -> DataFrame:
    """(station_id, lat, lon) in degrees: each station's greatest latitude and longitude, if they are on the globe."""
    places = snapshots.groupBy("station_id").agg(F.max("lat").alias("lat"), F.max("lon").alias("lon"))
    return places.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
