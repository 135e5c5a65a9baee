"""Hourly ingestion audit of the raw snapshot history.

One row per local date and hour that has rows: polls against the expected
cadence, station coverage against the best-covered hour, the stale share and
a status.  An hour with no rows at all has no audit row.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.functions import local_date, local_hour, local_wall_clock, round_half_away, whole_minutes_between
from velodock.operators.staging import in_closed_window, scan_lookback

TS = "ingested_at_utc"
HOURLY_COLUMNS = [
    "audit_date",
    "audit_hour",
    "actual_polls",
    "expected_polls",
    "stations_observed",
    "stations_renting",
    "stale_reading_rate",
    "is_system_closed",
    "is_in_progress",
]
STATUS_COLUMNS = [
    "audit_date",
    "audit_hour",
    "audit_hour_start",
    "actual_polls",
    "expected_polls",
    "stations_observed",
    "stations_renting",
    "expected_stations",
    "poll_completion_rate",
    "coverage_pct",
    "stale_reading_rate",
    "is_system_closed",
    "is_in_progress",
    "pipeline_gap_detected",
    "low_coverage_detected",
    "high_staleness_detected",
    "hour_is_healthy",
    "audit_status",
]
AUDIT_COLUMNS = STATUS_COLUMNS + ["as_of"]


def hourly_polls(snapshots: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Per local hour of the lookback: polls, stations seen and renting, stale
    share, closed and in-progress flags.  Unstaged: every row counts."""
    tz = cfg.timezone
    as_of = F.lit(cfg.as_of_utc)
    rows = scan_lookback(snapshots, cfg.as_of_utc, cfg.lookback_days).select(
        local_date(TS, tz).alias("audit_date"),
        local_hour(TS, tz).alias("audit_hour"),
        TS,
        "station_id",
        "is_renting",
        (whole_minutes_between("station_last_reported_utc", TS) > cfg.stale_minutes).alias("_stale"),
        in_closed_window(tz, cfg.closed_from_s, cfg.closed_until_s).alias("_closed"),
    )
    out = rows.groupBy("audit_date", "audit_hour").agg(
        F.count_distinct(TS).alias("actual_polls"),
        F.count_distinct("station_id").alias("stations_observed"),
        F.count_distinct(F.when(F.col("is_renting"), F.col("station_id"))).alias("stations_renting"),
        F.count_if(F.col("_stale")).alias("_stale_rows"),
        F.count(F.lit(1)).alias("_rows"),
        F.bool_and("_closed").alias("is_system_closed"),
    )
    in_progress = (F.col("audit_date") == local_date(as_of, tz)) & (F.col("audit_hour") == local_hour(as_of, tz))
    return out.select(
        "audit_date",
        "audit_hour",
        "actual_polls",
        F.lit(cfg.expected_polls_per_hour).cast("long").alias("expected_polls"),
        "stations_observed",
        "stations_renting",
        round_half_away(F.col("_stale_rows").cast("double") / F.col("_rows")).alias("stale_reading_rate"),
        "is_system_closed",
        in_progress.alias("is_in_progress"),
    )


def station_coverage(hourly: DataFrame) -> DataFrame:
    """``expected_stations`` (the best hour's count) and ``coverage_pct`` per hour.

    The best hour is a one-row aggregate, broadcast to the hourly rows.
    """
    best = hourly.agg(F.max("stations_observed").alias("expected_stations"))
    return hourly.crossJoin(F.broadcast(best)).withColumn(
        "coverage_pct",
        round_half_away(F.col("stations_observed").cast("double") / F.col("expected_stations").cast("double")),
    )


def audit_status(covered: DataFrame, cfg: PipelineConfig | None = None) -> DataFrame:
    """Judge each audited hour: in progress, gap, low coverage, closed or healthy."""
    cfg = cfg or PipelineConfig()
    polls, progress = F.col("actual_polls"), F.col("is_in_progress")
    coverage = F.col("stations_observed").cast("double") / F.col("expected_stations").cast("double")
    enough_polls = polls >= cfg.min_polls_per_hour
    covered_ok = coverage >= cfg.min_coverage
    status = (
        F.when(progress, "in_progress")
        .when(~enough_polls, "gap")
        .when(~covered_ok, "low_coverage")
        .when(F.col("is_system_closed"), "system_closed")
        .otherwise("healthy")
    )
    hour_start = F.make_timestamp_ntz(
        F.year("audit_date"), F.month("audit_date"), F.dayofmonth("audit_date"), F.col("audit_hour"), F.lit(0), F.lit(0)
    )
    return covered.select(
        "audit_date",
        "audit_hour",
        hour_start.alias("audit_hour_start"),
        "actual_polls",
        "expected_polls",
        "stations_observed",
        "stations_renting",
        "expected_stations",
        round_half_away(polls.cast("double") / F.col("expected_polls").cast("double")).alias("poll_completion_rate"),
        "coverage_pct",
        "stale_reading_rate",
        "is_system_closed",
        "is_in_progress",
        (~progress & ~enough_polls).alias("pipeline_gap_detected"),
        (coverage < cfg.min_coverage).alias("low_coverage_detected"),
        F.lit(False).alias("high_staleness_detected"),
        F.when(~progress, enough_polls & covered_ok).alias("hour_is_healthy"),
        status.alias("audit_status"),
    )


def ingestion_audit(snapshots: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """The hourly audit table, stamped with the ``as_of`` it was built at."""
    judged = audit_status(station_coverage(hourly_polls(snapshots, cfg)), cfg)
    return judged.withColumn("as_of", F.lit(cfg.as_of_utc)).select(*AUDIT_COLUMNS)


def ingestion_uptime(audit: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Share of finished hours of the last local day that were healthy or closed.

    One row; NULL when no finished hour is in range.  Hours without any poll
    have no audit row and so do not lower it.
    """
    since = local_wall_clock(F.lit(cfg.as_of_utc - timedelta(hours=24)), cfg.timezone)
    status = F.col("audit_status")
    recent = audit.filter(F.col("audit_hour_start") >= since)
    agg = recent.agg(
        F.count_if(status.isin("healthy", "system_closed")).alias("_ok"),
        F.count_if(status != "in_progress").alias("_done"),
    )
    return agg.select(
        round_half_away(F.when(F.col("_done") > 0, F.col("_ok").cast("double") / F.col("_done"))).alias(
            "pipeline_uptime_24h"
        )
    )


def audit_incidents(audit: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Today's (local date of ``as_of``) hours with a gap or low coverage, by hour."""
    today = local_date(F.lit(cfg.as_of_utc), cfg.timezone)
    return (
        audit.filter((F.col("audit_date") == today) & F.col("audit_status").isin("gap", "low_coverage"))
        .select(*AUDIT_COLUMNS)
        .orderBy("audit_hour")
    )
