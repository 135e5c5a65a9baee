"""The derived tables of the snapshot history, and their full rebuild.

The tables form one dependency chain::

    history -> staged -> velocity -> zoned -> alerts, latest state,
                                              zone health, KPIs
    history -> ingestion audit --------------------------^

``build_marts`` returns them as lazy DataFrames; ``mart_build`` writes each
in dependency order with its layout, reads the station velocity back so the
downstream tables start from stored rows instead of re-running the window,
and then runs every data test over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.operators.alerts import latest_poll, rebalancing_alerts
from velodock.operators.audit import ingestion_audit, ingestion_uptime
from velodock.operators.health import zone_health
from velodock.operators.kpis import system_kpis
from velodock.operators.quality import mart_tests
from velodock.operators.staging import staged_snapshots
from velodock.operators.status import station_status
from velodock.operators.velocity import station_velocity
from velodock.operators.zones import zoned_stations
from velodock.sources.sinks import replace_table

TS = "ingested_at_utc"

# Derived tables in build order.
MART_TABLES = [
    "staged_snapshots",
    "station_velocity",
    "zoned_stations",
    "rebalancing_alerts",
    "latest_station_state",
    "zone_health",
    "ingestion_audit",
    "system_kpis",
]

# Storage layout of each table: (partition column or None for the UTC day
# of the poll, cluster columns).
MART_LAYOUT: dict[str, tuple[str | None, tuple[str, ...]]] = {
    "staged_snapshots": (None, ("station_id", TS)),
    "station_velocity": (None, ("station_id", "time_period")),
    "zoned_stations": (None, ("neighborhood_cluster", "station_id")),
    "rebalancing_alerts": (None, ("neighborhood_cluster", "alert_severity")),
    "latest_station_state": (None, ("neighborhood_cluster", "station_id")),
    "zone_health": (None, ("neighborhood_cluster",)),
    "ingestion_audit": ("audit_date", ("audit_hour",)),
    "system_kpis": (None, (TS,)),
}


def latest_poll_time(staged: DataFrame) -> DataFrame:
    """One-row frame with the newest staged poll time.

    Taken from the staged rows, a narrow scan, rather than from the zoned
    rows that sit behind the station window.
    """
    return staged.agg(F.max(TS).alias("_latest"))


def latest_zoned_rows(staged: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Zoned rows of the system's latest poll, computed from a pruned input.

    Only two polls per station matter for them: the latest poll itself and
    the station's newest staged poll before it, which holds the prior of the
    latest poll's first row.  The station window then runs on those rows
    instead of the whole lookback; the result equals ``latest_poll`` of the
    full ``zoned_stations``.  The latest poll time is one scalar, so it
    becomes a literal filter that reaches the Parquet scan.
    """
    latest = staged.agg(F.max(TS)).first()[0]
    if latest is None:
        return zoned_stations(station_velocity(staged.limit(0), cfg), cfg)
    at_latest = staged.filter(F.col(TS) == F.lit(latest)).select("station_id", TS).distinct()
    before = staged.filter(F.col(TS) < F.lit(latest)).groupBy("station_id").agg(F.max(TS).alias(TS))
    keys = at_latest.unionByName(before.join(at_latest.select("station_id"), "station_id", "left_semi"))
    pruned = staged.join(keys, ["station_id", TS], "left_semi")
    zoned = zoned_stations(station_velocity(pruned, cfg), cfg)
    return zoned.filter(F.col(TS) == F.lit(latest))


def latest_station_state(zoned: DataFrame, latest_ts: DataFrame | None = None) -> DataFrame:
    """Every station row of the system's latest poll with its display status."""
    return station_status(latest_poll(zoned, latest_ts))


def marts_from_zoned(
    snapshots: DataFrame, staged: DataFrame, velocity: DataFrame, zoned: DataFrame, cfg: PipelineConfig
) -> dict[str, DataFrame]:
    latest_ts = latest_poll_time(staged)
    audit = ingestion_audit(snapshots, cfg)
    return {
        "staged_snapshots": staged,
        "station_velocity": velocity,
        "zoned_stations": zoned,
        "rebalancing_alerts": rebalancing_alerts(zoned, latest_ts),
        "latest_station_state": latest_station_state(zoned, latest_ts),
        "zone_health": zone_health(zoned),
        "ingestion_audit": audit,
        "system_kpis": system_kpis(staged, ingestion_uptime(audit, cfg), cfg),
    }


def build_marts(snapshots: DataFrame, cfg: PipelineConfig) -> dict[str, DataFrame]:
    """All derived tables as lazy DataFrames over ``snapshots``."""
    staged = staged_snapshots(snapshots, cfg)
    velocity = station_velocity(staged, cfg)
    zoned = zoned_stations(velocity, cfg)
    return marts_from_zoned(snapshots, staged, velocity, zoned, cfg)


def mart_build(spark: SparkSession, snapshots: DataFrame, out_dir: str, cfg: PipelineConfig) -> DataFrame:
    """Rebuild every derived table under ``out_dir``, replacing earlier versions,
    then run the data tests; returns ``(table_name, rows)`` per table.

    The test results are written to ``out_dir/mart_tests``.
    """
    written: dict[str, DataFrame] = {}
    counts: list[tuple[str, int]] = []

    def store(name: str, df: DataFrame) -> DataFrame:
        part, cluster = MART_LAYOUT[name]
        path = f"{out_dir}/{name}"
        rows, _ = replace_table(df, path, part, cluster)
        counts.append((name, rows))
        written[name] = spark.read.parquet(path).select(*df.columns)
        return written[name]

    staged = store("staged_snapshots", staged_snapshots(snapshots, cfg))
    velocity = store("station_velocity", station_velocity(staged, cfg))
    zoned = store("zoned_stations", zoned_stations(velocity, cfg))
    for name, df in marts_from_zoned(snapshots, staged, velocity, zoned, cfg).items():
        if name not in written:
            store(name, df)
    tests = mart_tests(written)
    tests.write.mode("overwrite").parquet(f"{out_dir}/mart_tests")
    return spark.createDataFrame(counts, "table_name string, rows long")
