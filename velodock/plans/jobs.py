"""Replay jobs: each derived table or check, computed from a folder of stored
tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``station_snapshots.parquet``, ``feed_payloads.parquet`` and
``station_info_versions.parquet``, and returns a DataFrame.  Jobs that must
write (sinks, the mart tables, ingestion) write under a fresh folder of the
session's shared scratch space and return what they wrote, read back.

Builds are evaluated at a fixed instant rather than the wall clock, so a
replay is reproducible.  The session settings ``velodock.asOf``,
``velodock.incidentsAsOf`` and ``velodock.movesAsOf`` (ISO-8601 UTC instants)
override the defaults.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.functions.geo import station_places
from velodock.operators import alerts as al
from velodock.operators import audit as au
from velodock.operators import forecast as fo
from velodock.operators import health as he
from velodock.operators import kpis as kp
from velodock.operators import moves as mo
from velodock.operators import outages as ou
from velodock.operators import outcomes as oc
from velodock.operators import quality as qa
from velodock.operators import reliability as rl
from velodock.operators import snapshots as sn
from velodock.operators import staging as st
from velodock.operators import stations as sa
from velodock.operators import targets as ta
from velodock.operators import velocity as ve
from velodock.operators import zones as zo
from velodock.operators.status import station_status as status_of
from velodock.plans import ingest as ing
from velodock.plans import marts as ma
from velodock.workspace import new_run_dir
from velodock.sources import drift as dr
from velodock.sources import feeds as fe
from velodock.sources import history as hi
from velodock.sources import sinks as sk

TS = "ingested_at_utc"

# Default evaluation instants: the nightly build at the local midnight that
# closes 22 March 2026 (America/Mexico_City), the end-of-day incident check at
# 23:50 local on 21 March 2026, and a truck plan in the rush of the next morning.
BUILD_AS_OF = datetime(2026, 3, 23, 6, 0, tzinfo=timezone.utc)
INCIDENTS_AS_OF = datetime(2026, 3, 22, 5, 50, tzinfo=timezone.utc)
MOVES_AS_OF = datetime(2026, 3, 22, 14, 35, tzinfo=timezone.utc)


def _instant(spark: SparkSession, key: str, default: datetime) -> datetime:
    text = spark.conf.get(key, None)
    if not text:
        return default
    ts = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def build_config(spark: SparkSession) -> PipelineConfig:
    """Pipeline parameters of a replay build."""
    return PipelineConfig().at(_instant(spark, "velodock.asOf", BUILD_AS_OF))


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.read_snapshots(spark, f"{tables_dir}/station_snapshots.parquet")


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.read_feed_payloads(spark, f"{tables_dir}/feed_payloads.parquet")


def info_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.read_info_versions(spark, f"{tables_dir}/station_info_versions.parquet")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.valid_snapshots(snapshots(spark, tables_dir))


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.staged_snapshots(snapshots(spark, tables_dir), build_config(spark))


def _staged_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with their zone, for reports that need no velocity and so no station window."""
    cfg = build_config(spark)
    return zo.assign_zone(_staged(spark, tables_dir), cfg.zones, cfg.other_zone)


def _whole_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All staged rows ever taken, for reports about the history."""
    return st.staged_snapshots(snapshots(spark, tables_dir), replace(build_config(spark), lookback_days=None))


def _prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ve.prior_snapshot(_staged(spark, tables_dir))


def _velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ve.station_velocity(_staged(spark, tables_dir), build_config(spark))


def _zoned(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = build_config(spark)
    return zo.zoned_stations(ve.station_velocity(_staged(spark, tables_dir), cfg), cfg)


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ma.latest_zoned_rows(_staged(spark, tables_dir), build_config(spark))


def _marts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return ma.build_marts(snapshots(spark, tables_dir), build_config(spark))


def _audit(spark: SparkSession, tables_dir: str, cfg: PipelineConfig | None = None) -> DataFrame:
    return au.ingestion_audit(snapshots(spark, tables_dir), cfg or build_config(spark))


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kp.system_totals(_staged(spark, tables_dir))


def _written_table(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Replace the table ``name`` in a fresh scratch folder and read it back."""
    part, cluster = ma.MART_LAYOUT[name]
    path = new_run_dir(spark, name)
    sk.replace_table(df, path, part, cluster)
    return spark.read.parquet(path).select(*df.columns)


# Snapshot rows and row rules.


def scan_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = build_config(spark)
    return st.scan_lookback(snapshots(spark, tables_dir), cfg.as_of_utc, cfg.lookback_days)


def availability_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.availability_ratios(snapshots(spark, tables_dir)).select(
        "station_id",
        TS,
        "num_bikes_available",
        "num_docks_available",
        "total_operational_capacity",
        "availability_pct",
        "dock_pct",
    )


def critical_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.critical_flags(snapshots(spark, tables_dir)).select(
        "station_id", TS, "availability_pct", "dock_pct", "is_critically_low_bikes", "is_critically_low_docks"
    )


def valid_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir)


def rejected_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.rejected_snapshots(snapshots(spark, tables_dir))


def active_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.active_stations(snapshots(spark, tables_dir))


def local_time_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.local_time_grain(snapshots(spark, tables_dir)).select(
        "station_id", TS, "ingested_at_cdmx", "hour_of_day", "day_of_week", "snapshot_date"
    )


def rush_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.rush_period(snapshots(spark, tables_dir)).select("station_id", TS, "hour_of_day", "time_period")


def stale_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.stale_readings(snapshots(spark, tables_dir)).select(
        "station_id", TS, "station_last_reported_utc", "is_stale_reading"
    )


def service_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.service_hours(snapshots(spark, tables_dir))


def assign_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zo.assign_zone(snapshots(spark, tables_dir)).select("station_id", TS, "lat", "lon", "neighborhood_cluster")


def station_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_of(snapshots(spark, tables_dir)).select(
        "station_id", TS, "availability_pct", "dock_pct", "lat_lon", "estado_estacion", "alert_rank", "station_status"
    )


# Per-poll reports of the history.


def snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.snapshot_summary(_valid(spark, tables_dir))


def ingestion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.ingestion_stats(snapshots(spark, tables_dir))


def critical_station_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.critical_station_lists(_valid(spark, tables_dir))


def emptiest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.emptiest_stations(_valid(spark, tables_dir))


def fullest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.fullest_stations(_valid(spark, tables_dir))


def station_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.station_reliability(snapshots(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.source_freshness(snapshots(spark, tables_dir), build_config(spark))


# Staging, velocity and zones.


def staged_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir)


def prior_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prior(spark, tables_dir).select(
        "station_id",
        TS,
        "num_bikes_available",
        "num_docks_available",
        "prior_bikes_available",
        "prior_docks_available",
        "prior_ingested_at_utc",
        "minutes_since_prior_snapshot",
    )


def depletion_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ve.depletion_velocity(_prior(spark, tables_dir)).select(
        "station_id",
        TS,
        "num_bikes_available",
        "prior_bikes_available",
        "minutes_since_prior_snapshot",
        "depletion_velocity_per_min",
    )


def dock_fill_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ve.dock_fill_velocity(_prior(spark, tables_dir)).select(
        "station_id",
        TS,
        "num_docks_available",
        "prior_docks_available",
        "minutes_since_prior_snapshot",
        "dock_fill_velocity_per_min",
    )


def minutes_to_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _velocity(spark, tables_dir).select(
        "station_id", TS, "num_bikes_available", "depletion_velocity_per_min", "est_minutes_to_empty"
    )


def velocity_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _velocity(spark, tables_dir).select("station_id", TS, "depletion_velocity_per_min", "velocity_status")


def station_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _velocity(spark, tables_dir)


def station_flow_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _whole_history(spark, tables_dir).select(*ve.FLOW_COLUMNS)
    return ve.station_flow_history(ve.station_velocity(staged, build_config(spark)))


def station_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _zoned(spark, tables_dir).select("station_id", TS, "depletion_velocity_per_min", "station_role")


def zoned_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _zoned(spark, tables_dir)


# Alerts and latest state.


def latest_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest(spark, tables_dir)


def bike_shortage_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.bike_shortage_alerts(_latest(spark, tables_dir))


def dock_overflow_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.dock_overflow_alerts(_latest(spark, tables_dir))


def critical_drain_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.critical_drain_alerts(_latest(spark, tables_dir))


def imminent_empty_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.imminent_empty_alerts(_latest(spark, tables_dir))


def union_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.union_alerts(_latest(spark, tables_dir))


def alert_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.alert_keys(al.union_alerts(_latest(spark, tables_dir)))


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.alert_keys(al.union_alerts(_latest(spark, tables_dir)))


def rebalancing_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written_table(_alerts(spark, tables_dir), spark, "rebalancing_alerts")


def latest_station_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written_table(status_of(_latest(spark, tables_dir)), spark, "latest_station_state")


def alert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oc.alert_outcomes(_whole_history(spark, tables_dir), build_config(spark))


def stock_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ou.stock_outages(oc.station_readings(_whole_history(spark, tables_dir)))


def area_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ou.area_outages(oc.station_readings(_whole_history(spark, tables_dir)), station_places(snapshots(spark, tables_dir)))


def missed_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = oc.station_readings(_whole_history(spark, tables_dir))
    return ou.missed_rides(readings, station_places(snapshots(spark, tables_dir)), build_config(spark))


def overnight_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.overnight_targets(oc.station_readings(_whole_history(spark, tables_dir)), build_config(spark))


def stock_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.stock_forecast(_whole_history(spark, tables_dir), build_config(spark))


def rebalancing_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truck plan for the newest staged poll up to the plan's instant."""
    cfg = build_config(spark).at(_instant(spark, "velodock.movesAsOf", MOVES_AS_OF))
    staged = _whole_history(spark, tables_dir).where(F.col(TS) <= F.lit(cfg.as_of_utc))
    return mo.rebalancing_moves(staged.where(F.col(TS) == staged.agg(F.max(TS)).first()[0]), cfg)


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.station_history(info_versions(spark, tables_dir))


def dispatch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.dispatch_queue(_alerts(spark, tables_dir), build_config(spark))


# Zone health.


def zone_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return he.zone_station_counts(_zoned(spark, tables_dir))


def zone_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return he.zone_availability(_staged_zones(spark, tables_dir))


def zone_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return he.zone_flow(_zoned(spark, tables_dir))


def zone_health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return he.zone_health_score(_zoned(spark, tables_dir))


def truck_dispatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return he.truck_dispatches(he.zone_low_stations(_staged_zones(spark, tables_dir)))


def system_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return he.system_availability(he.zone_availability(_staged_zones(spark, tables_dir))).select(
        "neighborhood_cluster", TS, "system_availability_pct"
    )


def zone_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written_table(he.zone_health(_zoned(spark, tables_dir)), spark, "zone_health")


def zone_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return he.zone_daily_health(zo.zoned_history(_whole_history(spark, tables_dir), build_config(spark)))


# System KPIs.


def system_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir)


def day_ago_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kp.day_ago_comparison(_totals(spark, tables_dir), build_config(spark))


def flag_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return he.flag_latest(_totals(spark, tables_dir)).select(TS, "is_latest_snapshot")


def system_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = build_config(spark)
    uptime = au.ingestion_uptime(_audit(spark, tables_dir, cfg), cfg)
    return _written_table(kp.system_kpis(_staged(spark, tables_dir), uptime, cfg), spark, "system_kpis")


# Ingestion audit.


def hourly_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.hourly_polls(snapshots(spark, tables_dir), build_config(spark))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    hourly = au.hourly_polls(snapshots(spark, tables_dir), build_config(spark))
    return au.station_coverage(hourly).select(
        "audit_date", "audit_hour", "stations_observed", "expected_stations", "coverage_pct"
    )


def audit_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = build_config(spark)
    return au.audit_status(au.station_coverage(au.hourly_polls(snapshots(spark, tables_dir), cfg)), cfg)


def ingestion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written_table(_audit(spark, tables_dir), spark, "ingestion_audit")


def ingestion_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = build_config(spark)
    return au.ingestion_uptime(_audit(spark, tables_dir, cfg), cfg)


def audit_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = build_config(spark).at(_instant(spark, "velodock.incidentsAsOf", INCIDENTS_AS_OF))
    return au.audit_incidents(_audit(spark, tables_dir, cfg), cfg)


# Data tests over the derived tables.


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.check_not_null(_marts(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.check_unique(_marts(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.check_accepted_values(_marts(spark, tables_dir))


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.check_range(_marts(spark, tables_dir))


def check_velocity_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.check_velocity_sign(_velocity(spark, tables_dir))


def check_orphan_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.check_orphan_alerts(_alerts(spark, tables_dir), _velocity(spark, tables_dir))


def check_empty_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.check_empty_priority(_alerts(spark, tables_dir))


def check_duplicate_empty_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.check_duplicate_empty_alerts(_alerts(spark, tables_dir))


def mart_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.mart_tests(_marts(spark, tables_dir))


def mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ma.mart_build(spark, snapshots(spark, tables_dir), new_run_dir(spark, "marts"), build_config(spark))


# Sinks.


def append_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = sk.append_snapshots(_valid(spark, tables_dir), new_run_dir(spark, "history"))
    return spark.range(1).select(F.lit(n).cast("long").alias("rows_written"))


def export_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.export_snapshots(_valid(spark, tables_dir), new_run_dir(spark, "export"))


def write_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    part, cluster = ma.MART_LAYOUT["station_velocity"]
    return sk.write_mart(_velocity(spark, tables_dir), new_run_dir(spark, "station_velocity"), part, cluster)


def archive_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.archive_payloads(landed(spark, tables_dir), new_run_dir(spark, "archive"))


# Feed documents and ingestion.


def feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.feed_drift(landed(spark, tables_dir))


def feed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.feed_catalog(landed(spark, tables_dir))


def parse_station_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.parse_station_status(landed(spark, tables_dir))


def parse_station_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.parse_station_information(landed(spark, tables_dir))


def missing_feed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.missing_feed_columns(landed(spark, tables_dir))


def information_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.information_as_of(landed(spark, tables_dir))


def enrich_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    status = fe.accepted_status_rows(landed(spark, tables_dir))
    info = fe.latest_information(info_versions(spark, tables_dir))
    return fe.enrich_status(status, info).select(
        "object_key",
        "system_id",
        TS,
        "station_id",
        "num_bikes_available",
        "num_docks_available",
        "name",
        "short_name",
        "lat",
        "lon",
        "capacity",
    )


def conform_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.enriched_snapshots(landed(spark, tables_dir))


def enriched_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.enriched_snapshots(landed(spark, tables_dir))


def scheduled_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "scheduled")
    return ing.scheduled_ingest(landed(spark, tables_dir), f"{run}/history", f"{run}/quarantine")


def triggered_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "triggered")
    return ing.triggered_ingest(landed(spark, tables_dir), f"{run}/history", f"{run}/log")


def replay_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "replay")
    sk.archive_payloads(landed(spark, tables_dir), f"{run}/archive")
    return ing.replay_ingest(spark, f"{run}/archive", f"{run}/history", f"{run}/quarantine")


def local_extract_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.local_extract_run(landed(spark, tables_dir), new_run_dir(spark, "extract"))


def repair_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "repair")
    return ing.repair_history(snapshots(spark, tables_dir), info_versions(spark, tables_dir), f"{run}/history", f"{run}/quarantine")
