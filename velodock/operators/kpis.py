"""System KPIs per poll, with a day-ago comparison and pipeline uptime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.operators.health import flag_latest, weighted_ratio
from velodock.functions import round_half_away
from velodock.workspace import materialize

TS = "ingested_at_utc"
TOTALS_COLUMNS = [
    TS,
    "ingested_at_cdmx",
    "stations_reporting",
    "total_bikes_available",
    "total_docks_available",
    "total_operational_capacity",
    "empty_stations",
    "full_stations",
    "stations_to_rebalance",
    "system_availability_pct",
]
COMPARED = ["system_availability_pct", "empty_stations", "full_stations", "stations_to_rebalance"]
DAY_AGO_COLUMNS = [
    "system_availability_pct_24h_ago",
    "empty_stations_24h_ago",
    "full_stations_24h_ago",
    "stations_to_rebalance_24h_ago",
    "system_availability_delta_24h",
    "empty_stations_delta_24h",
    "full_stations_delta_24h",
    "stations_to_rebalance_delta_24h",
]
KPI_COLUMNS = TOTALS_COLUMNS + DAY_AGO_COLUMNS + ["pipeline_uptime_24h", "is_latest_snapshot"]


def system_totals(staged: DataFrame) -> DataFrame:
    """Per poll: stations reporting, totals, empty, full and to-rebalance rows,
    and capacity-weighted availability."""
    out = staged.groupBy(TS, "ingested_at_cdmx").agg(
        F.count_distinct("station_id").alias("stations_reporting"),
        F.sum("num_bikes_available").alias("total_bikes_available"),
        F.sum("num_docks_available").alias("total_docks_available"),
        F.sum("total_operational_capacity").alias("total_operational_capacity"),
        F.count_if(F.col("num_bikes_available") == 0).alias("empty_stations"),
        F.count_if(F.col("num_docks_available") == 0).alias("full_stations"),
        F.count_if(F.col("is_critically_low_bikes") | F.col("is_critically_low_docks")).alias(
            "stations_to_rebalance"
        ),
    )
    return out.withColumn(
        "system_availability_pct", weighted_ratio(F.col("total_bikes_available"), F.col("total_operational_capacity"))
    ).select(*TOTALS_COLUMNS)


def day_ago_comparison(totals: DataFrame, cfg: PipelineConfig | None = None) -> DataFrame:
    """Each poll against the latest poll between 87,300 and 85,500 seconds earlier.

    A range self-join: polls are bucketed by the window width, each poll
    probes the (at most two) buckets its window touches, and the latest match
    wins.  No poll meets more than the polls of two half-hour buckets, and no
    single task sees the whole table.
    """
    cfg = cfg or PipelineConfig()
    lo_us, hi_us = cfg.day_ago_min_s * 1_000_000, cfg.day_ago_max_s * 1_000_000
    width = hi_us - lo_us
    t_us = F.unix_micros(F.col(TS))
    probes = totals.select(F.col(TS).alias("_p_ts"), t_us.alias("_p_us")).withColumn(
        "_bucket",
        F.explode(
            F.array_distinct(
                F.array(
                    F.floor((F.col("_p_us") - hi_us) / width),
                    F.floor((F.col("_p_us") - lo_us) / width),
                )
            )
        ),
    )
    earlier = totals.select(
        t_us.alias("_q_us"),
        F.floor(t_us / width).alias("_bucket"),
        F.struct(*[F.col(c).alias(c) for c in COMPARED]).alias("_q"),
    )
    matched = (
        probes.join(earlier, "_bucket")
        .filter(F.col("_q_us").between(F.col("_p_us") - hi_us, F.col("_p_us") - lo_us))
        .groupBy("_p_ts")
        .agg(F.max_by("_q", "_q_us").alias("_q"))
    )
    out = totals.join(matched, F.col(TS) == F.col("_p_ts"), "left")
    return out.select(
        TS,
        F.col("_q.system_availability_pct").alias("system_availability_pct_24h_ago"),
        F.col("_q.empty_stations").alias("empty_stations_24h_ago"),
        F.col("_q.full_stations").alias("full_stations_24h_ago"),
        F.col("_q.stations_to_rebalance").alias("stations_to_rebalance_24h_ago"),
        round_half_away(F.col("system_availability_pct") - F.col("_q.system_availability_pct")).alias(
            "system_availability_delta_24h"
        ),
        (F.col("empty_stations") - F.col("_q.empty_stations")).alias("empty_stations_delta_24h"),
        (F.col("full_stations") - F.col("_q.full_stations")).alias("full_stations_delta_24h"),
        (F.col("stations_to_rebalance") - F.col("_q.stations_to_rebalance")).alias("stations_to_rebalance_delta_24h"),
    )


def system_kpis(staged: DataFrame, uptime: DataFrame, cfg: PipelineConfig | None = None) -> DataFrame:
    """The KPI table: totals, day-ago comparison, uptime and latest flag per poll.

    ``uptime`` is the one-row result of the ingestion uptime; it is broadcast.
    The per-poll totals (one row per poll) are materialised once, since the
    comparison, the join and the latest flag all read them.
    """
    totals = materialize(system_totals(staged))
    compared = day_ago_comparison(totals, cfg)
    out = totals.join(compared, TS, "left").crossJoin(
        F.broadcast(uptime.select(F.col("pipeline_uptime_24h").cast("double").alias("pipeline_uptime_24h")))
    )
    return flag_latest(out).select(*KPI_COLUMNS)
