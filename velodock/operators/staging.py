"""Staging of the recent history: lookback, active stations, service hours and
local time grain."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.functions import (
    local_date,
    local_hour,
    local_second_of_day,
    local_wall_clock,
    whole_minutes_between,
)
from velodock.schemas import SNAPSHOT_COLUMNS, STAGED_EXTRA

TS = "ingested_at_utc"
# Name of the UTC-day partition column of stored tables.
DAY_PARTITION = "ingest_date"


def scan_lookback(snapshots: DataFrame, as_of: datetime, days: int = 2) -> DataFrame:
    """Rows with ``as_of - days <= ingested_at_utc <= as_of``, unchanged.

    When the history is stored partitioned by UTC day, the same window is
    also applied to the day column so that whole partitions are pruned; the
    day column itself is not returned.
    """
    if as_of.tzinfo:
        as_of = as_of.astimezone(timezone.utc)
    start = as_of - timedelta(days=days)
    out = snapshots
    if DAY_PARTITION in snapshots.columns:
        out = out.filter(F.col(DAY_PARTITION).between(F.lit(start.date()), F.lit(as_of.date())))
    return out.filter(F.col(TS).between(F.lit(start), F.lit(as_of))).drop(DAY_PARTITION)


def time_grain_columns(tz: str = "America/Mexico_City") -> dict[str, Column]:
    """Local wall clock, hour, weekday (Sunday = 1) and local date text."""
    day = local_date(TS, tz)
    return {
        "ingested_at_cdmx": local_wall_clock(TS, tz),
        "hour_of_day": local_hour(TS, tz),
        "day_of_week": F.dayofweek(day),
        "snapshot_date": day.cast("string"),
    }


def period_of(hour: Column) -> Column:
    """Morning rush 7-9, evening rush 18-20, else off peak."""
    return F.when(hour.between(7, 9), "morning_rush").when(hour.between(18, 20), "evening_rush").otherwise("off_peak")


def is_stale(minutes: int = 15) -> Column:
    """The station report is more than ``minutes`` whole minutes older than the poll."""
    return whole_minutes_between("station_last_reported_utc", TS) > minutes


def local_time_grain(df: DataFrame, tz: str = "America/Mexico_City") -> DataFrame:
    """Local wall clock, hour, weekday (Sunday = 1) and local date text."""
    return df.withColumns(time_grain_columns(tz))


def rush_period(df: DataFrame, tz: str = "America/Mexico_City") -> DataFrame:
    """``hour_of_day`` and ``time_period``: morning rush 7-9, evening rush
    18-20, else off peak."""
    hour = local_hour(TS, tz)
    return df.withColumns({"hour_of_day": hour, "time_period": period_of(hour)})


def stale_readings(df: DataFrame, minutes: int = 15) -> DataFrame:
    """Flag rows whose station report is more than ``minutes`` whole minutes old."""
    return df.withColumn("is_stale_reading", is_stale(minutes))


def in_closed_window(tz: str, closed_from_s: int, closed_until_s: int):
    """True when the local time of the poll falls in the nightly closure."""
    sod = local_second_of_day(TS, tz)
    if closed_from_s <= closed_until_s:
        return (sod >= closed_from_s) & (sod < closed_until_s)
    return (sod >= closed_from_s) | (sod < closed_until_s)


def service_hours(
    df: DataFrame,
    tz: str = "America/Mexico_City",
    closed_from_s: int = 1800,
    closed_until_s: int = 18000,
) -> DataFrame:
    """Drop rows polled while the system is closed at night.

    The closure is ``[closed_from, closed_until)`` in local seconds of day and
    may cross midnight.  The day column of a stored history is not returned.
    """
    return df.filter(~in_closed_window(tz, closed_from_s, closed_until_s)).drop(DAY_PARTITION)


def staged_snapshots(snapshots: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Recent history of active stations in service hours, with time grain,
    rush period and stale-reading flag.  Stale rows are flagged, not dropped."""
    recent = snapshots
    if cfg.lookback_days is not None:
        recent = scan_lookback(snapshots, cfg.as_of_utc, cfg.lookback_days)
    kept = recent.filter(
        F.col("is_installed")
        & F.col("is_renting")
        & ~in_closed_window(cfg.timezone, cfg.closed_from_s, cfg.closed_until_s)
    )
    grain = time_grain_columns(cfg.timezone)
    extra = {
        **grain,
        "time_period": period_of(grain["hour_of_day"]),
        "is_stale_reading": is_stale(cfg.stale_minutes),
    }
    return kept.select(*SNAPSHOT_COLUMNS, *[extra[c].alias(c) for c in STAGED_EXTRA])
