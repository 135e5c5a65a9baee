"""Explicit schemas and column orders; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in spec])


# The 21-column snapshot row, one per station per poll, in table order.
SNAPSHOT_SCHEMA = _fields(
    [
        ("station_id", StringType()),
        ("short_name", StringType()),
        ("name", StringType()),
        ("lat", DoubleType()),
        ("lon", DoubleType()),
        ("capacity", LongType()),
        ("num_bikes_available", LongType()),
        ("num_bikes_disabled", LongType()),
        ("num_docks_available", LongType()),
        ("num_docks_disabled", LongType()),
        ("total_operational_capacity", LongType()),
        ("availability_pct", DoubleType()),
        ("dock_pct", DoubleType()),
        ("is_critically_low_bikes", BooleanType()),
        ("is_critically_low_docks", BooleanType()),
        ("is_installed", BooleanType()),
        ("is_renting", BooleanType()),
        ("is_returning", BooleanType()),
        ("station_last_reported_utc", TimestampType()),
        ("feed_last_updated_utc", TimestampType()),
        ("ingested_at_utc", TimestampType()),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

# Landed raw feed documents, one per landed file.
FEED_PAYLOAD_SCHEMA = _fields(
    [
        ("object_key", StringType()),
        ("system_id", StringType()),
        ("feed", StringType()),
        ("ingested_at_utc", TimestampType()),
        ("landed_at_utc", TimestampType()),
        ("payload", StringType()),
    ]
)

# Flattened station information, one row per station per fetch.
INFO_VERSION_SCHEMA = _fields(
    [
        ("station_id", StringType()),
        ("name", StringType()),
        ("short_name", StringType()),
        ("lat", DoubleType()),
        ("lon", DoubleType()),
        ("capacity", LongType()),
        ("fetched_at_utc", TimestampType()),
    ]
)

# Columns the staging step adds to the snapshot row.
STAGED_EXTRA = [
    "ingested_at_cdmx",
    "hour_of_day",
    "day_of_week",
    "snapshot_date",
    "time_period",
    "is_stale_reading",
]
STAGED_COLUMNS = SNAPSHOT_COLUMNS + STAGED_EXTRA

# Station velocity rows: staged rows without nominal capacity, disabled
# counts, status flags and report times, plus the flow columns.
VELOCITY_COLUMNS = [
    "station_id",
    "short_name",
    "name",
    "lat",
    "lon",
    "num_bikes_available",
    "num_docks_available",
    "total_operational_capacity",
    "availability_pct",
    "dock_pct",
    "is_critically_low_bikes",
    "is_critically_low_docks",
    "ingested_at_utc",
    "ingested_at_cdmx",
    "hour_of_day",
    "day_of_week",
    "snapshot_date",
    "time_period",
    "is_stale_reading",
    "prior_bikes_available",
    "prior_ingested_at_utc",
    "minutes_since_prior_snapshot",
    "depletion_velocity_per_min",
    "dock_fill_velocity_per_min",
    "est_minutes_to_empty",
    "velocity_status",
]
ZONED_COLUMNS = VELOCITY_COLUMNS + ["neighborhood_cluster", "station_role"]

# Station context carried on every alert row.
ALERT_CONTEXT_COLUMNS = [
    "station_id",
    "short_name",
    "name",
    "lat",
    "lon",
    "num_bikes_available",
    "num_docks_available",
    "total_operational_capacity",
    "availability_pct",
    "dock_pct",
    "ingested_at_utc",
    "ingested_at_cdmx",
    "hour_of_day",
    "snapshot_date",
    "time_period",
    "depletion_velocity_per_min",
    "dock_fill_velocity_per_min",
    "est_minutes_to_empty",
    "velocity_status",
    "neighborhood_cluster",
    "station_role",
]
ALERT_RULE_COLUMNS = ALERT_CONTEXT_COLUMNS + [
    "alert_type",
    "alert_description",
    "alert_severity",
    "dispatch_priority_score",
]
ALERT_COLUMNS = ["alert_id", "alert_label"] + ALERT_RULE_COLUMNS
