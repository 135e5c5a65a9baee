"""Dispatch alerts for the system's latest poll.

Four rules read the latest poll; one station may raise several alerts.  The
rules are evaluated in a single pass that emits zero to four alert rows per
station row, instead of four filtered scans glued by a union.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.functions import clamp, round_half_away
from velodock.schemas import ALERT_COLUMNS, ALERT_CONTEXT_COLUMNS, ALERT_RULE_COLUMNS
from velodock.workspace import write_once

TS = "ingested_at_utc"

# Alert types, their readable labels and their descriptions.
BIKE_SHORTAGE = "BIKE_SHORTAGE"
DOCK_OVERFLOW = "DOCK_OVERFLOW"
CRITICAL_DRAIN = "CRITICAL_DRAIN"
IMMINENT_EMPTY = "IMMINENT_EMPTY"
ALERT_LABELS = {
    BIKE_SHORTAGE: "Bike shortage",
    DOCK_OVERFLOW: "Dock overflow",
    CRITICAL_DRAIN: "Critical drain",
    IMMINENT_EMPTY: "Imminent empty",
}
ALERT_DESCRIPTIONS = {
    BIKE_SHORTAGE: "Station has fewer than 10% bikes available",
    DOCK_OVERFLOW: "Station has fewer than 10% docks available",
    CRITICAL_DRAIN: "Station is losing bikes faster than 0.5 bikes/minute",
    IMMINENT_EMPTY: "Station will run out of bikes within 15 minutes at current rate",
}


def latest_poll(zoned: DataFrame, latest_ts: DataFrame | None = None) -> DataFrame:
    """Rows of the single most recent poll of the whole system.

    ``latest_ts`` is a one-row frame holding that poll time; it defaults to
    the maximum over ``zoned``.  The one-row side is broadcast, so the
    filter costs no shuffle.
    """
    if latest_ts is None:
        latest_ts = zoned.agg(F.max(TS).alias("_latest"))
    latest_ts = latest_ts.select(F.col(latest_ts.columns[0]).alias("_latest"))
    return zoned.join(F.broadcast(latest_ts), F.col(TS) == F.col("_latest"), "left_semi")


def _urgency(pct: str, velocity: str) -> Column:
    """Score of a low-stock alert: emptier and faster-draining is more urgent."""
    pressure = F.coalesce(clamp(F.col(velocity) / F.lit(-0.5), 0.0, 1.0), F.lit(0.0))
    return round_half_away(F.coalesce(1 - F.col(pct), F.lit(1.0)) * (0.5 + 0.5 * pressure))


def alert_rules() -> list[tuple[str, Column, Column, Column]]:
    """(type, condition, severity, score) of each rule."""
    bikes, docks = F.col("num_bikes_available"), F.col("num_docks_available")
    avail, dock = F.col("availability_pct"), F.col("dock_pct")
    v, est = F.col("depletion_velocity_per_min"), F.col("est_minutes_to_empty")
    return [
        (
            BIKE_SHORTAGE,
            F.col("is_critically_low_bikes"),
            F.when(avail == 0, "critical").when(avail < 0.05, "high").otherwise("medium"),
            F.when(bikes == 0, F.lit(1.0)).otherwise(_urgency("availability_pct", "depletion_velocity_per_min")),
        ),
        (
            DOCK_OVERFLOW,
            F.col("is_critically_low_docks"),
            F.when(dock == 0, "critical").when(dock < 0.05, "high").otherwise("medium"),
            F.when(docks == 0, F.lit(1.0)).otherwise(_urgency("dock_pct", "dock_fill_velocity_per_min")),
        ),
        (
            CRITICAL_DRAIN,
            (v <= -0.5) & (bikes > 0),
            F.when(v <= -1, "critical").when(v <= -0.7, "high").otherwise("medium"),
            round_half_away(F.least(F.lit(1.0), F.abs(v)) * F.coalesce(1 - avail, F.lit(0.5))),
        ),
        (
            IMMINENT_EMPTY,
            (est <= 15) & (bikes > 0),
            F.when(est <= 5, "critical").when(est <= 10, "high").otherwise("medium"),
            round_half_away((F.lit(15.0) - est) / F.lit(15.0)),
        ),
    ]


def _alert_struct(alert_type: str, severity: Column, score: Column) -> Column:
    return F.struct(
        F.lit(alert_type).alias("alert_type"),
        F.lit(ALERT_DESCRIPTIONS[alert_type]).alias("alert_description"),
        severity.alias("alert_severity"),
        score.cast("double").alias("dispatch_priority_score"),
    )


def _single_rule(latest: DataFrame, alert_type: str) -> DataFrame:
    for t, cond, severity, score in alert_rules():
        if t == alert_type:
            a = _alert_struct(t, severity, score)
            return latest.filter(F.coalesce(cond, F.lit(False))).select(*ALERT_CONTEXT_COLUMNS, a.alias("_a")).select(
                *ALERT_CONTEXT_COLUMNS, "_a.*"
            )
    raise KeyError(alert_type)


def bike_shortage_alerts(latest: DataFrame) -> DataFrame:
    """``BIKE_SHORTAGE`` for latest-poll stations critically low on bikes."""
    return _single_rule(latest, BIKE_SHORTAGE)


def dock_overflow_alerts(latest: DataFrame) -> DataFrame:
    """``DOCK_OVERFLOW`` for latest-poll stations critically low on free docks."""
    return _single_rule(latest, DOCK_OVERFLOW)


def critical_drain_alerts(latest: DataFrame) -> DataFrame:
    """``CRITICAL_DRAIN`` for stations losing at least 0.5 bikes/min with bikes left."""
    return _single_rule(latest, CRITICAL_DRAIN)


def imminent_empty_alerts(latest: DataFrame) -> DataFrame:
    """``IMMINENT_EMPTY`` for stations expected to be empty within 15 minutes."""
    return _single_rule(latest, IMMINENT_EMPTY)


def union_alerts(latest: DataFrame) -> DataFrame:
    """Every alert of the four rules, a bag union with nothing de-duplicated.

    One pass: each station row yields an array of up to four alert structs
    (NULL where a rule does not fire), which ``inline`` turns into rows.
    """
    fired = [
        F.when(F.coalesce(cond, F.lit(False)), _alert_struct(t, sev, score)) for t, cond, sev, score in alert_rules()
    ]
    return latest.select(*ALERT_CONTEXT_COLUMNS, F.array_compact(F.array(*fired)).alias("_alerts")).select(
        *ALERT_CONTEXT_COLUMNS, F.inline("_alerts")
    ).select(*ALERT_RULE_COLUMNS)


def alert_id(station_id: Column, ts: Column, alert_type: Column) -> Column:
    """Stable 64-bit id of (station, poll time, type).

    The first 15 hex digits of an MD5 digest, so the id is non-negative, equal
    for equal triples and the same on every run and engine.
    """
    text = F.concat_ws("|", station_id, F.unix_micros(ts).cast("string"), alert_type)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def alert_keys(alerts: DataFrame) -> DataFrame:
    """Prefix ``alert_id`` and the readable ``alert_label``."""
    labels = F.create_map(*[F.lit(x) for kv in ALERT_LABELS.items() for x in kv])
    return alerts.select(
        alert_id(F.col("station_id"), F.col(TS), F.col("alert_type")).alias("alert_id"),
        labels[F.col("alert_type")].alias("alert_label"),
        *ALERT_RULE_COLUMNS,
    )


def rebalancing_alerts(zoned: DataFrame, latest_ts: DataFrame | None = None) -> DataFrame:
    """The operations alert table: keyed alerts of the latest poll."""
    return alert_keys(union_alerts(latest_poll(zoned, latest_ts))).select(*ALERT_COLUMNS)


def dispatch_queue(alerts: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Crew work list: critical and high alerts of the last 30 minutes,
    soonest-empty first, unknown estimates last, then by priority score.

    Alerts are numbered within small ranges of estimate or score; the number of
    alerts in earlier ranges is added, so no task sees the whole list.
    """
    since = cfg.as_of_utc - timedelta(minutes=cfg.dispatch_window_minutes)
    recent = alerts.filter((F.col(TS) >= F.lit(since)) & F.col("alert_severity").isin("critical", "high"))
    # Estimates are at most 999 minutes and scores lie between 0 and 1, so there are at most so many ranges:
    # hundredths of a minute, or of a score where there is no estimate.
    minute = F.coalesce(F.floor("est_minutes_to_empty"), F.lit(1000))
    hundredth = F.coalesce(F.floor(F.col("est_minutes_to_empty") % 1 * 100), -F.floor(F.col("dispatch_priority_score") * 100))
    recent = write_once(recent.withColumns({"_minute": minute, "_hundredth": hundredth}), "dispatch")
    ranges = recent.groupBy("_minute", "_hundredth").agg(F.count(F.lit(1)).alias("_held"))
    up_to_here = F.sum("_held").over(Window.partitionBy("_minute").orderBy("_hundredth"))
    minutes = ranges.groupBy("_minute").agg(F.sum("_held").alias("_held")).agg(F.collect_list(F.struct("_minute", "_held")).alias("_minutes"))
    sooner = F.filter("_minutes", lambda m: m["_minute"] < F.col("_minute"))
    before = F.aggregate(sooner, F.lit(0).cast("long"), lambda total, m: total + m["_held"]) + up_to_here - F.col("_held")
    ranges = ranges.crossJoin(F.broadcast(minutes)).select("_minute", "_hundredth", before.alias("_before"))
    order = Window.partitionBy("_minute", "_hundredth").orderBy(
        F.col("est_minutes_to_empty").asc_nulls_last(), F.col("dispatch_priority_score").desc(), "station_id", "alert_id"
    )
    numbered = recent.withColumn("_nth", F.row_number().over(order)).join(ranges, ["_minute", "_hundredth"])
    return numbered.select(*alerts.columns, (F.col("_before") + F.col("_nth")).cast("int").alias("queue_position"))
