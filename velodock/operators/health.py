"""Zone health: per zone and poll, station counts, availability, flow, a
health score and truck needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodock.functions import clamp, round_half_away
from velodock.workspace import materialize

TS = "ingested_at_utc"
ZONE_KEYS = ["neighborhood_cluster", TS, "ingested_at_cdmx", "snapshot_date", "time_period", "hour_of_day"]
COUNT_COLUMNS = [
    "total_stations",
    "stations_low_bikes",
    "stations_low_docks",
    "source_stations",
    "sink_stations",
    "neutral_stations",
    "critical_drain_stations",
    "moderate_drain_stations",
]
AVAILABILITY_COLUMNS = [
    "total_bikes_available",
    "total_docks_available",
    "total_operational_capacity",
    "cluster_availability_pct",
    "avg_station_availability_pct",
    "min_station_availability_pct",
]
FLOW_COLUMNS = ["avg_depletion_velocity", "net_cluster_flow", "min_est_minutes_to_empty", "cluster_flow_direction"]
ZONE_HEALTH_COLUMNS = (
    ZONE_KEYS
    + COUNT_COLUMNS
    + AVAILABILITY_COLUMNS
    + FLOW_COLUMNS
    + ["cluster_health_score", "recommended_truck_dispatches", "is_latest_snapshot", "system_availability_pct"]
)


def _count_aggs() -> list[Column]:
    role, band = F.col("station_role"), F.col("velocity_status")
    return [
        F.count_distinct("station_id").alias("total_stations"),
        F.count_if(F.col("is_critically_low_bikes")).alias("stations_low_bikes"),
        F.count_if(F.col("is_critically_low_docks")).alias("stations_low_docks"),
        F.count_if(role == "source").alias("source_stations"),
        F.count_if(role == "sink").alias("sink_stations"),
        F.count_if(role == "neutral").alias("neutral_stations"),
        F.count_if(band == "critical_drain").alias("critical_drain_stations"),
        F.count_if(band == "moderate_drain").alias("moderate_drain_stations"),
    ]


def _availability_aggs() -> list[Column]:
    return [
        F.sum("num_bikes_available").alias("total_bikes_available"),
        F.sum("num_docks_available").alias("total_docks_available"),
        F.sum("total_operational_capacity").alias("total_operational_capacity"),
        F.avg("availability_pct").alias("_avg_pct"),
        F.min("availability_pct").alias("_min_pct"),
    ]


def _flow_aggs() -> list[Column]:
    v = F.col("depletion_velocity_per_min")
    return [
        F.avg(v).alias("_avg_v"),
        F.sum(v).alias("_sum_v"),
        F.min("est_minutes_to_empty").alias("_min_est"),
    ]


def weighted_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away to four places; NULL when den is 0."""
    return round_half_away(F.when(den != 0, num.cast("double") / den.cast("double")))


def _availability_values() -> list[Column]:
    return [
        "total_bikes_available",
        "total_docks_available",
        "total_operational_capacity",
        weighted_ratio(F.col("total_bikes_available"), F.col("total_operational_capacity")).alias(
            "cluster_availability_pct"
        ),
        round_half_away("_avg_pct").alias("avg_station_availability_pct"),
        round_half_away("_min_pct").alias("min_station_availability_pct"),
    ]


def flow_direction(net_flow: Column) -> Column:
    """Label of a zone's summed velocity.

    The sum is rounded to nine places first, so summation order cannot push
    a value across a threshold.
    """
    s = F.round(net_flow, 9)
    return (
        F.when(s.isNull(), "unknown")
        .when(s <= -1, "strong_outflow")
        .when(s <= -0.3, "mild_outflow")
        .when(s < 0.3, "balanced")
        .when(s >= 1, "strong_inflow")
        .otherwise("mild_inflow")
    )


def _flow_values() -> list[Column]:
    return [
        round_half_away("_avg_v").alias("avg_depletion_velocity"),
        round_half_away("_sum_v").alias("net_cluster_flow"),
        round_half_away("_min_est", 1).alias("min_est_minutes_to_empty"),
        flow_direction(F.col("_sum_v")).alias("cluster_flow_direction"),
    ]


def health_score(availability: Column, low_bikes: Column, stations: Column, avg_velocity: Column) -> Column:
    """0-1 zone score: half availability, 0.3 share not low, 0.2 velocity pressure."""
    pressure = clamp(1 + F.coalesce(avg_velocity, F.lit(0.0)), 0.0, 1.0)
    return round_half_away(
        0.5 * F.coalesce(availability, F.lit(0.5))
        + 0.3 * (1 - low_bikes.cast("double") / stations.cast("double"))
        + 0.2 * pressure
    )


def truck_count(low_bikes: Column, low_docks: Column) -> Column:
    """One truck per three low stations, rounded up."""
    return F.ceil((low_bikes + low_docks).cast("double") / 3).cast("long")


def zone_station_counts(zoned: DataFrame) -> DataFrame:
    """Per zone and poll: distinct stations and rows low, sourcing, sinking or draining."""
    return zoned.groupBy(*ZONE_KEYS).agg(*_count_aggs())


def zone_low_stations(zoned: DataFrame) -> DataFrame:
    """Per zone and poll: rows low on bikes and rows low on docks."""
    return zoned.groupBy("neighborhood_cluster", TS).agg(
        F.count_if(F.col("is_critically_low_bikes")).alias("stations_low_bikes"),
        F.count_if(F.col("is_critically_low_docks")).alias("stations_low_docks"),
    )


def zone_availability(zoned: DataFrame) -> DataFrame:
    """Per zone and poll: totals, weighted availability, station mean and minimum."""
    out = zoned.groupBy("neighborhood_cluster", TS).agg(*_availability_aggs())
    return out.select("neighborhood_cluster", TS, *_availability_values())


def zone_flow(zoned: DataFrame) -> DataFrame:
    """Per zone and poll: mean and net velocity, soonest empty, flow label."""
    out = zoned.groupBy("neighborhood_cluster", TS).agg(*_flow_aggs())
    return out.select("neighborhood_cluster", TS, *_flow_values())


def _zone_aggregate(zoned: DataFrame) -> DataFrame:
    """All zone measures from one aggregation of the zoned rows."""
    agg = zoned.groupBy(*ZONE_KEYS).agg(*_count_aggs(), *_availability_aggs(), *_flow_aggs())
    return agg.select(*ZONE_KEYS, *COUNT_COLUMNS, *_availability_values(), *_flow_values())


def zone_health_score(zoned: DataFrame) -> DataFrame:
    """Per zone and poll, the 0-1 health score on the rounded measures."""
    z = _zone_aggregate(zoned)
    return z.select(
        "neighborhood_cluster",
        TS,
        health_score(
            F.col("cluster_availability_pct"),
            F.col("stations_low_bikes"),
            F.col("total_stations"),
            F.col("avg_depletion_velocity"),
        ).alias("cluster_health_score"),
    )


def truck_dispatches(counts: DataFrame) -> DataFrame:
    """Recommended trucks per zone and poll from the low-station counts."""
    return counts.select(
        "neighborhood_cluster",
        TS,
        "stations_low_bikes",
        "stations_low_docks",
        truck_count(F.col("stations_low_bikes"), F.col("stations_low_docks")).alias("recommended_truck_dispatches"),
    )


def system_availability(zones: DataFrame) -> DataFrame:
    """Capacity-weighted availability of each poll on each of its zone rows.

    The window partitions the per-zone aggregate by poll; each partition
    holds one row per zone.
    """
    per_poll = Window.partitionBy(TS)
    return zones.withColumn(
        "system_availability_pct",
        weighted_ratio(
            F.sum("total_bikes_available").over(per_poll), F.sum("total_operational_capacity").over(per_poll)
        ),
    )


def flag_latest(df: DataFrame) -> DataFrame:
    """``is_latest_snapshot``: the row's poll is the newest in the frame.

    The maximum is a one-row aggregate broadcast to every task, not an
    unpartitioned window.
    """
    latest = df.agg(F.max(TS).alias("_latest"))
    return (
        df.crossJoin(F.broadcast(latest))
        .withColumn("is_latest_snapshot", F.coalesce(F.col(TS) == F.col("_latest"), F.lit(False)))
        .drop("_latest")
    )


def zone_health(zoned: DataFrame) -> DataFrame:
    """The zone health table: counts, availability, flow, score, trucks,
    latest flag and system availability, per zone and poll.

    The per-zone aggregate (zones times polls rows) is materialised once, as
    the latest flag and the per-poll window both read it.
    """
    z = _scored(materialize(_zone_aggregate(zoned)))
    return system_availability(flag_latest(z)).select(*ZONE_HEALTH_COLUMNS)


def _scored(zones: DataFrame) -> DataFrame:
    """Zone measures with their health score and recommended trucks."""
    return zones.withColumns(
        {
            "cluster_health_score": health_score(
                F.col("cluster_availability_pct"),
                F.col("stations_low_bikes"),
                F.col("total_stations"),
                F.col("avg_depletion_velocity"),
            ),
            "recommended_truck_dispatches": truck_count(F.col("stations_low_bikes"), F.col("stations_low_docks")),
        }
    )


def zone_daily_health(zoned: DataFrame) -> DataFrame:
    """Per zone and local day: polls, mean and worst health score, the lowest
    availability and the day's total and peak recommended trucks, for the
    daily operations report.

    The per-poll zone measures are one partially combined aggregate of the
    zoned rows (zones times polls rows); the daily roll-up is a second small
    aggregate over them.
    """
    z = _scored(_zone_aggregate(zoned))
    trucks = F.col("recommended_truck_dispatches")
    return z.groupBy("neighborhood_cluster", "snapshot_date").agg(
        F.count(F.lit(1)).alias("polls"),
        round_half_away(F.avg("cluster_health_score")).alias("avg_health_score"),
        F.min("cluster_health_score").alias("min_health_score"),
        F.min("cluster_availability_pct").alias("min_cluster_availability_pct"),
        F.sum(trucks).alias("total_truck_dispatches"),
        F.max(trucks).alias("peak_truck_dispatches"),
    )
