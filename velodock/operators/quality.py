"""Data tests over the derived tables.

Every check returns the offending rows or counts, so an empty result (or a
zero count) is a pass.  Each declared test is an aggregate over its table;
all tests of one table share one pass over it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.functions import local_wall_clock

TS = "ingested_at_utc"

# Declared not-null tests: (table, column, only rows matching this SQL filter).
NOT_NULL_TESTS: list[tuple[str, str, str | None]] = [
    ("staged_snapshots", "station_id", None),
    ("staged_snapshots", "ingested_at_utc", None),
    ("staged_snapshots", "num_bikes_available", None),
    ("station_velocity", "station_id", None),
    ("station_velocity", "ingested_at_utc", None),
    ("station_velocity", "velocity_status", None),
    ("zoned_stations", "neighborhood_cluster", None),
    ("zoned_stations", "station_role", None),
    ("rebalancing_alerts", "alert_type", None),
    ("rebalancing_alerts", "alert_severity", None),
    ("rebalancing_alerts", "alert_label", None),
    ("rebalancing_alerts", "dispatch_priority_score", None),
    ("zone_health", "neighborhood_cluster", None),
    ("zone_health", "system_availability_pct", None),
    ("zone_health", "is_latest_snapshot", None),
    ("ingestion_audit", "audit_date", None),
    ("ingestion_audit", "hour_is_healthy", "audit_status != 'in_progress'"),
    ("ingestion_audit", "audit_status", None),
    ("system_kpis", "ingested_at_utc", None),
    ("system_kpis", "system_availability_pct", None),
    ("system_kpis", "empty_stations", None),
    ("system_kpis", "full_stations", None),
    ("system_kpis", "is_latest_snapshot", None),
    ("latest_station_state", "station_id", None),
    ("latest_station_state", "station_status", None),
]

# Declared uniqueness tests: (table, column).
UNIQUE_TESTS: list[tuple[str, str]] = [
    ("system_kpis", "ingested_at_utc"),
    ("latest_station_state", "station_id"),
]

# Declared accepted-values tests: (table, column, allowed values).
ACCEPTED_VALUES_TESTS: list[tuple[str, str, tuple[str, ...]]] = [
    ("staged_snapshots", "time_period", ("morning_rush", "evening_rush", "off_peak")),
    (
        "station_velocity",
        "velocity_status",
        ("critical_drain", "moderate_drain", "slow_drain", "stable", "refilling", "unknown"),
    ),
    ("zoned_stations", "station_role", ("source", "sink", "neutral")),
    ("rebalancing_alerts", "alert_type", ("BIKE_SHORTAGE", "DOCK_OVERFLOW", "CRITICAL_DRAIN", "IMMINENT_EMPTY")),
    ("rebalancing_alerts", "alert_severity", ("critical", "high", "medium")),
    ("rebalancing_alerts", "alert_label", ("Bike shortage", "Dock overflow", "Critical drain", "Imminent empty")),
    (
        "zone_health",
        "cluster_flow_direction",
        ("strong_outflow", "mild_outflow", "balanced", "mild_inflow", "strong_inflow", "unknown"),
    ),
    ("ingestion_audit", "audit_status", ("healthy", "system_closed", "gap", "low_coverage", "in_progress")),
    (
        "latest_station_state",
        "station_status",
        ("Empty", "Critical (<10% bikes)", "Full (<10% docks)", "Normal"),
    ),
]

# Declared zero-to-one range tests: (table, column).
RANGE_TESTS: list[tuple[str, str]] = [
    ("rebalancing_alerts", "dispatch_priority_score"),
    ("zone_health", "cluster_health_score"),
    ("zone_health", "system_availability_pct"),
    ("system_kpis", "system_availability_pct"),
    ("system_kpis", "pipeline_uptime_24h"),
]

ALERT_CHECK_COLUMNS = [
    "alert_id",
    "station_id",
    TS,
    "alert_type",
    "num_bikes_available",
    "num_docks_available",
    "dispatch_priority_score",
]

Tables = Mapping[str, DataFrame]


def _counts_per_table(
    tables: Tables, tests: list[tuple[str, str, Column]], table_col: str = "table_name"
) -> DataFrame:
    """Evaluate count tests as one aggregate per table, one output row per test."""
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for table, column, failing in tests:
        by_table.setdefault(table, []).append((column, failing))
    parts = []
    for table, checks in by_table.items():
        agg = tables[table].agg(*[F.count_if(f).alias(f"_c{i}") for i, (_, f) in enumerate(checks)])
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("failing_rows")) for i, (c, _) in enumerate(checks)]
        parts.append(agg.select(F.lit(table).alias(table_col), F.inline(F.array(*pairs))))
    return reduce(DataFrame.unionByName, parts)


def check_not_null(tables: Tables) -> DataFrame:
    """NULL count of every declared not-null column (25 rows)."""
    tests = []
    for table, column, where in NOT_NULL_TESTS:
        failing = F.col(column).isNull()
        if where:
            failing = failing & F.expr(where)
        tests.append((table, column, failing))
    return _counts_per_table(tables, tests)


def check_range(tables: Tables) -> DataFrame:
    """Values outside [0, 1] for every declared range test (5 rows); NULL passes."""
    tests = [(t, c, (F.col(c) < 0) | (F.col(c) > 1)) for t, c in RANGE_TESTS]
    return _counts_per_table(tables, tests)


def check_unique(tables: Tables) -> DataFrame:
    """Each non-NULL value occurring more than once, per declared uniqueness test."""
    parts = []
    for table, column in UNIQUE_TESTS:
        c = F.col(column)
        text = (
            F.date_format(local_wall_clock(c, "UTC"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
            if dict(tables[table].dtypes)[column] == "timestamp"
            else c.cast("string")
        )
        dup = (
            tables[table]
            .filter(c.isNotNull())
            .groupBy(text.alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
        )
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def check_accepted_values(tables: Tables) -> DataFrame:
    """Each distinct non-NULL value outside its allowed set, with its count."""
    parts = []
    for table, column, allowed in ACCEPTED_VALUES_TESTS:
        c = F.col(column)
        bad = (
            tables[table]
            .filter(c.isNotNull() & ~c.isin(*allowed))
            .groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
        parts.append(bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def check_velocity_sign(velocity: DataFrame) -> DataFrame:
    """Velocity rows whose sign contradicts the change in bikes."""
    return velocity.filter(_velocity_sign_failure()).select(
        "station_id",
        TS,
        "prior_ingested_at_utc",
        "num_bikes_available",
        "prior_bikes_available",
        "depletion_velocity_per_min",
        F.lit("velocity_sign_inconsistent_with_bike_delta").alias("failure_reason"),
    )


def check_orphan_alerts(alerts: DataFrame, velocity: DataFrame) -> DataFrame:
    """Alerts with no velocity row for their station and poll."""
    keys = velocity.select("station_id", TS).distinct()
    return alerts.join(keys, ["station_id", TS], "left_anti").select(*ALERT_CHECK_COLUMNS)


def check_empty_priority(alerts: DataFrame) -> DataFrame:
    """Shortage at zero bikes or overflow at zero docks scored below 1."""
    return alerts.filter(_empty_priority_failure()).select(*ALERT_CHECK_COLUMNS)


def check_duplicate_empty_alerts(alerts: DataFrame) -> DataFrame:
    """Drain or imminent-empty alerts at stations that already have no bikes."""
    return alerts.filter(_duplicate_empty_failure()).select(*ALERT_CHECK_COLUMNS)


def source_freshness(snapshots: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Age of the newest snapshot at ``as_of``: pass, warn after 30 min, error after 60."""
    newest = snapshots.agg(F.max(TS).alias("max_loaded_at"))
    age = (F.unix_micros(F.lit(cfg.as_of_utc)) - F.unix_micros(F.col("max_loaded_at"))) / 1_000_000
    status = (
        F.when(age > cfg.freshness_error_minutes * 60, "error")
        .when(age > cfg.freshness_warn_minutes * 60, "warn")
        .otherwise("pass")
    )
    return newest.select("max_loaded_at", age.cast("long").alias("age_seconds"), status.alias("status"))


def _velocity_sign_failure() -> Column:
    v, m = F.col("depletion_velocity_per_min"), F.col("minutes_since_prior_snapshot")
    now, prior = F.col("num_bikes_available"), F.col("prior_bikes_available")
    return (
        prior.isNotNull()
        & v.isNotNull()
        & m.isNotNull()
        & m.between(1, 30)
        & (((v < -0.001) & (now > prior)) | ((v > 0.001) & (now < prior)))
    )


def _empty_priority_failure() -> Column:
    t = F.col("alert_type")
    empty = ((t == "BIKE_SHORTAGE") & (F.col("num_bikes_available") == 0)) | (
        (t == "DOCK_OVERFLOW") & (F.col("num_docks_available") == 0)
    )
    return empty & (F.col("dispatch_priority_score") < 1)


def _duplicate_empty_failure() -> Column:
    return F.col("alert_type").isin("CRITICAL_DRAIN", "IMMINENT_EMPTY") & (F.col("num_bikes_available") == 0)


def mart_tests(tables: Tables) -> DataFrame:
    """Every declared test and assertion: test_name, failing_rows, status (45 rows).

    All tests of one table are folded into one aggregate over it, so each
    table is read once; only the uniqueness tests (a grouping) and the
    orphan check (an anti-join) need passes of their own.  For accepted
    values the count is the number of distinct disallowed values, as
    ``check_accepted_values`` lists them.
    """
    per_table: dict[str, list[tuple[str, Column]]] = {}

    def add(table: str, name: str, agg: Column) -> None:
        per_table.setdefault(table, []).append((name, agg))

    for table, column, where in NOT_NULL_TESTS:
        failing = F.col(column).isNull() & (F.expr(where) if where else F.lit(True))
        add(table, f"not_null:{table}.{column}", F.count_if(failing))
    for table, column in RANGE_TESTS:
        add(table, f"range:{table}.{column}", F.count_if((F.col(column) < 0) | (F.col(column) > 1)))
    for table, column, allowed in ACCEPTED_VALUES_TESTS:
        c = F.col(column)
        add(table, f"accepted_values:{table}.{column}", F.count_distinct(F.when(c.isNotNull() & ~c.isin(*allowed), c)))
    add("station_velocity", "check_velocity_sign", F.count_if(_velocity_sign_failure()))
    add("rebalancing_alerts", "check_empty_priority", F.count_if(_empty_priority_failure()))
    add("rebalancing_alerts", "check_duplicate_empty_alerts", F.count_if(_duplicate_empty_failure()))

    parts = []
    for table, tests in per_table.items():
        agg = tables[table].agg(*[a.cast("long").alias(f"_t{i}") for i, (_, a) in enumerate(tests)])
        pairs = [F.struct(F.lit(n).alias("test_name"), F.col(f"_t{i}").alias("failing_rows")) for i, (n, _) in enumerate(tests)]
        parts.append(agg.select(F.inline(F.array(*pairs))))
    for table, column in UNIQUE_TESTS:
        c = F.col(column)
        dups = tables[table].filter(c.isNotNull()).groupBy(c).count().filter(F.col("count") > 1)
        parts.append(dups.agg(F.count(F.lit(1)).alias("failing_rows")).select(
            F.lit(f"unique:{table}.{column}").alias("test_name"), "failing_rows"
        ))
    orphans = check_orphan_alerts(tables["rebalancing_alerts"], tables["station_velocity"])
    parts.append(orphans.agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit("check_orphan_alerts").alias("test_name"), "failing_rows"
    ))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("failing_rows") == 0, "pass").otherwise("fail"))
