"""Neighbourhood zones and flow roles of stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodock.config import DEFAULT_ZONES, OTHER_ZONE, PipelineConfig, Zone
from velodock.operators.staging import TS, period_of, time_grain_columns
from velodock.operators.velocity import BIKES, DOCKS, station_velocity
from velodock.schemas import ZONED_COLUMNS

#: What zone measures read of a staged row, besides what follows from its time.
_MEASURED = ["station_id", TS, BIKES, DOCKS, "total_operational_capacity", "availability_pct", "is_critically_low_bikes", "is_critically_low_docks", "lat", "lon"]
#: Columns that only order a station's rows with equal counts in one poll.
_TIES = ["dock_pct", "is_stale_reading", "short_name", "name"]


def zone_of(lat: Column, lon: Column, zones: tuple[Zone, ...] = DEFAULT_ZONES, other: str = OTHER_ZONE) -> Column:
    """First zone rectangle containing the point, else ``other``.

    The rectangles fold into one CASE expression, so assignment is a narrow
    projection with no join.
    """
    expr = None
    for z in zones:
        cond = lat.between(z.lat_min, z.lat_max) & lon.between(z.lon_min, z.lon_max)
        expr = F.when(cond, z.name) if expr is None else expr.when(cond, z.name)
    return F.lit(other) if expr is None else expr.otherwise(other)


def assign_zone(df: DataFrame, zones: tuple[Zone, ...] = DEFAULT_ZONES, other: str = OTHER_ZONE) -> DataFrame:
    """``neighborhood_cluster`` of each row; NULL coordinates fall in ``other``."""
    return df.withColumn("neighborhood_cluster", zone_of(F.col("lat"), F.col("lon"), zones, other))


def role_of(v: Column) -> Column:
    """``source`` when draining at least 0.1 bikes/min, ``sink`` when filling
    as fast, else ``neutral`` (unknown velocity included)."""
    return F.when(v <= -0.1, "source").when(v >= 0.1, "sink").otherwise("neutral")


def station_role(df: DataFrame) -> DataFrame:
    """Label each row ``source``, ``sink`` or ``neutral`` by its bike velocity."""
    return df.withColumn("station_role", role_of(F.col("depletion_velocity_per_min")))


def zoned_stations(velocity: DataFrame, cfg: PipelineConfig | None = None) -> DataFrame:
    """Velocity rows with their zone and flow role."""
    cfg = cfg or PipelineConfig()
    return velocity.select(
        *[c for c in ZONED_COLUMNS if c in velocity.columns],
        zone_of(F.col("lat"), F.col("lon"), cfg.zones, cfg.other_zone).alias("neighborhood_cluster"),
        role_of(F.col("depletion_velocity_per_min")).alias("station_role"),
    )


def zoned_history(staged: DataFrame, cfg: PipelineConfig | None = None) -> DataFrame:
    """The columns of ``zoned_stations`` that zone measures read, for a long history.

    Times of day are added after the previous rows are found.  The columns that
    only order a station's rows with equal counts in one poll decide which of
    them has the velocity; that changes a zone's measures only if the station
    has rows in several zones, so the others travel without them.
    """
    cfg = cfg or PipelineConfig()
    zone = zone_of(F.col("lat"), F.col("lon"), cfg.zones, cfg.other_zone)
    several = staged.groupBy("station_id").agg(F.min(zone).alias("_low"), F.max(zone).alias("_high")).where("_low <> _high")
    # At most one short row for each station.
    several = F.broadcast(several.select(F.col("station_id").alias("_station")))
    found = F.col("_low").isNotNull()
    rows = staged.join(several.withColumn("_low", F.lit(1)), F.col("station_id").eqNullSafe(F.col("_station")), "left")
    narrow = rows.select(*_MEASURED, *[F.when(found, F.col(c)).alias(c) for c in _TIES])
    grain = time_grain_columns(cfg.timezone)
    return zoned_stations(station_velocity(narrow, cfg), cfg).withColumns({**grain, "time_period": period_of(grain["hour_of_day"])})
