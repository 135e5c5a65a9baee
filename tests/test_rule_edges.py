"""Values on both sides of every rule's bounds, and rows that break each data test."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from tests.rows import FEED_TIME, snapshot, snapshots_df
from velodock.config import PipelineConfig
from velodock.operators import alerts, audit, health, kpis, quality, snapshots, staging, status, velocity, zones
from velodock.plans.marts import latest_station_state

MIDNIGHT = datetime(2026, 3, 22, 6, tzinfo=timezone.utc)  # 00:00 in Mexico City


def test_active_stations_are_installed_and_renting(spark):
    flags = [(True, True, False), (True, False, True), (False, True, True)]
    rows = [snapshot(station_id=str(i), is_installed=a, is_renting=b, is_returning=c) for i, (a, b, c) in enumerate(flags)]
    assert [r["station_id"] for r in snapshots.active_stations(snapshots_df(spark, rows)).collect()] == ["0"]
    summary = snapshots.snapshot_summary(snapshots_df(spark, rows + [snapshot(station_id="3", num_bikes_available=0), snapshot(station_id="4", num_docks_available=0)])).first()
    assert tuple(summary)[-4:] == (5, 2, 1, 1)


def test_rush_hours(spark):
    clock = ["06:59", "07:00", "09:59", "10:00", "17:59", "18:00", "20:59", "21:00"]
    rows = [snapshot(station_id=t, ingested_at_utc=MIDNIGHT + timedelta(hours=int(t[:2]), minutes=int(t[3:]))) for t in clock]
    found = {r["station_id"]: r["time_period"] for r in staging.rush_period(snapshots_df(spark, rows)).collect()}
    assert [found[t] for t in clock] == ["off_peak", "morning_rush", "morning_rush", "off_peak", "off_peak", "evening_rush", "evening_rush", "off_peak"]


def test_velocity_bands_and_roles(spark):
    bands = [
        (None, "unknown", "neutral"), (-0.5, "critical_drain", "source"), (-0.499, "moderate_drain", "source"), (-0.2, "moderate_drain", "source"),
        (-0.199, "slow_drain", "source"), (-0.1, "slow_drain", "source"), (-0.099, "slow_drain", "neutral"), (-0.05, "slow_drain", "neutral"),
        (-0.049, "stable", "neutral"), (0.049, "stable", "neutral"), (0.05, "refilling", "neutral"), (0.1, "refilling", "sink"),
    ]
    df = spark.createDataFrame([(v,) for v, _, _ in bands], "depletion_velocity_per_min double")
    found = zones.station_role(velocity.velocity_status(df)).collect()
    assert [tuple(r) for r in found] == bands


def test_dock_velocity_needs_a_gap_of_one_to_thirty_minutes(spark):
    df = spark.createDataFrame([(10, 4, 0), (10, 4, 1), (4, 10, 30), (10, 4, 31), (10, None, None)], "num_docks_available long, prior_docks_available long, minutes_since_prior_snapshot long")
    assert [r["dock_fill_velocity_per_min"] for r in velocity.dock_fill_velocity(df).collect()] == [None, 6.0, -0.2, None, None]


def test_the_first_zone_that_holds_a_station_wins(spark):
    places = [
        (19.425, -99.170, "Roma / Condesa"), (19.431, -99.170, "Reforma / Polanco"), (19.405, -99.160, "Roma / Condesa"), (19.405, -99.150, "Doctores / Narvarte"),
        (19.442, -99.130, "Centro Histórico"), (19.445, -99.120, "Centro Histórico"), (19.446, -99.120, "Tlatelolco / Tepito"), (19.4, -99.0, "Otra Zona"), (None, -99.1, "Otra Zona"),
    ]
    df = spark.createDataFrame([p[:2] for p in places], "lat double, lon double")
    assert [r["neighborhood_cluster"] for r in zones.assign_zone(df).collect()] == [p[2] for p in places]


def test_station_status_takes_the_first_problem(spark):
    cases = [(0.0, 1.0, 1, "Empty"), (0.0999, 0.05, 2, "Critical (<10% bikes)"), (0.1, 0.0999, 3, "Full (<10% docks)"), (0.1, 0.1, 4, "Normal"), (None, None, 4, "Normal")]
    df = spark.createDataFrame([(1.5, -2.0, a, d) for a, d, _, _ in cases], "lat double, lon double, availability_pct double, dock_pct double")
    found = status.station_status(df).collect()
    assert [(r["alert_rank"], r["station_status"], r["lat_lon"]) for r in found] == [(rank, label, "1.5,-2.0") for _, _, rank, label in cases]


def _alerts(spark, rows):
    """Zoned rows of one poll and their keyed alerts."""
    cfg = PipelineConfig(lookback_days=None).at(FEED_TIME)
    staged = staging.staged_snapshots(snapshots_df(spark, rows), cfg)
    zoned = zones.zoned_stations(velocity.station_velocity(staged, cfg), cfg)
    return zoned, alerts.rebalancing_alerts(zoned)


def test_alert_ids_tell_station_poll_and_type_apart(spark):
    before = FEED_TIME - timedelta(minutes=10)
    rows = [snapshot(station_id=s, ingested_at_utc=t, num_bikes_available=b, num_docks_available=20) for s in "ab" for t, b in ((before, 15), (FEED_TIME, 1))]
    zoned, keyed = _alerts(spark, rows)
    ids = {(r["station_id"], r["alert_label"]): r["alert_id"] for r in keyed.collect()}
    assert {label for _, label in ids} == {"Bike shortage", "Critical drain", "Imminent empty"} and len(ids) == len(set(ids.values())) == 6
    again = {(r["station_id"], r["alert_label"]): r["alert_id"] for r in _alerts(spark, rows[::-1])[1].collect()}
    earlier = [r["alert_id"] for r in _alerts(spark, [snapshot(station_id="a", ingested_at_utc=before, num_bikes_available=1, num_docks_available=20)])[1].collect()]
    assert again == ids and earlier and not set(earlier) & set(ids.values())
    assert [r["station_id"] for r in latest_station_state(zoned).orderBy("station_id").collect()] == ["a", "b"]


def test_zone_measures(spark):
    # One zone: 2 of 20, 0 of 10 and 5 of 10 bikes; only the first two had an earlier poll.
    before = FEED_TIME - timedelta(minutes=10)
    place = {"lat": 19.41, "lon": -99.16}
    rows = [snapshot(station_id=s, num_bikes_available=b, num_docks_available=d, **place) for s, b, d in (("a", 2, 18), ("b", 0, 10), ("c", 5, 5))]
    rows += [snapshot(station_id=s, ingested_at_utc=before, num_bikes_available=b, num_docks_available=9, **place) for s, b in (("a", 8), ("b", 1))]
    zoned = _alerts(spark, rows)[0]
    latest = lambda df: df.where(df["ingested_at_utc"] == FEED_TIME).first().asDict()
    counts = latest(health.zone_station_counts(zoned))
    assert [counts[c] for c in ("total_stations", "stations_low_bikes", "stations_low_docks", "source_stations", "neutral_stations", "critical_drain_stations")] == [3, 1, 0, 2, 1, 1]
    stock = latest(health.zone_availability(zoned))
    assert (stock["total_bikes_available"], stock["cluster_availability_pct"], stock["avg_station_availability_pct"], stock["min_station_availability_pct"]) == (7, 0.175, 0.2, 0.0)
    flow = latest(health.zone_flow(zoned))
    assert (flow["avg_depletion_velocity"], flow["net_cluster_flow"], flow["cluster_flow_direction"]) == (-0.35, -0.7, "mild_outflow")
    table = latest(health.zone_health(zoned))
    assert table["is_latest_snapshot"] and table["system_availability_pct"] == 0.175 and table["recommended_truck_dispatches"] == 1


def _hour(hour, polls, stations, **kw):
    """Polls a quarter of an hour apart in one local hour, each with the given number of stations."""
    times = [MIDNIGHT + timedelta(hours=hour, minutes=15 * p) for p in range(polls)]
    return [snapshot(station_id=str(s), ingested_at_utc=t, **kw) for t in times for s in range(stations)]


def test_audited_hours(spark):
    rows = _hour(1, 4, 10) + _hour(6, 1, 10) + _hour(7, 2, 10) + _hour(8, 4, 8) + _hour(9, 4, 9, is_renting=False) + _hour(10, 1, 3)
    cfg = PipelineConfig().at(MIDNIGHT + timedelta(hours=10, minutes=20))
    table = audit.ingestion_audit(snapshots_df(spark, rows), cfg)
    found = {r["audit_hour"]: r for r in table.collect()}
    assert {h: r["audit_status"] for h, r in found.items()} == {1: "system_closed", 6: "gap", 7: "healthy", 8: "low_coverage", 9: "healthy", 10: "in_progress"}
    assert [(found[h]["coverage_pct"], found[h]["stations_renting"], found[h]["poll_completion_rate"]) for h in (6, 8, 9)] == [(1.0, 10, 0.25), (0.8, 8, 1.0), (0.9, 0, 1.0)]
    assert found[10]["hour_is_healthy"] is None and not found[10]["pipeline_gap_detected"] and found[6]["pipeline_gap_detected"]
    # 3 of the 5 finished hours were healthy or closed.
    assert audit.ingestion_uptime(table, cfg).first()[0] == 0.6
    assert [r["audit_hour"] for r in audit.audit_incidents(table, cfg).collect()] == [6, 8]
    staged = staging.staged_snapshots(snapshots_df(spark, rows), cfg)
    newest = kpis.system_kpis(staged, audit.ingestion_uptime(table, cfg), cfg).where("is_latest_snapshot").collect()
    assert [(r["stations_reporting"], r["pipeline_uptime_24h"], r["system_availability_pct"]) for r in newest] == [(3, 0.6, 0.5)]


def test_the_queue_takes_soonest_empty_first(spark):
    columns = "alert_id long, station_id string, ingested_at_utc timestamp, alert_severity string, est_minutes_to_empty double, dispatch_priority_score double"
    rows = [(1, "a", None, 0.5), (2, "b", 3.5, 0.2), (3, "c", 3.2, 0.1), (4, "d", None, 1.0), (5, "e", 999.0, 0.3), (6, "f", 3.2, 0.9), (7, "g", None, 0.505)]
    made = [(i, s, FEED_TIME, "high", est, score) for i, s, est, score in rows]
    made += [(8, "h", FEED_TIME - timedelta(minutes=31), "critical", 1.0, 1.0), (9, "i", FEED_TIME, "medium", 1.0, 1.0)]
    queue = alerts.dispatch_queue(spark.createDataFrame(made, columns), PipelineConfig().at(FEED_TIME)).collect()
    assert [r["alert_id"] for r in sorted(queue, key=lambda r: r["queue_position"])] == [6, 3, 2, 5, 4, 7, 1]
    assert sorted(r["queue_position"] for r in queue) == list(range(1, 8))


def test_data_tests_find_rows_that_break_them(spark):
    moves = spark.createDataFrame(
        [("ok", 5, 3, 0.2, 10), ("sign", 5, 3, -0.2, 10), ("other sign", 3, 5, 0.2, 10), ("long gap", 5, 3, -0.2, 31), ("tiny", 5, 3, -0.001, 10)],
        "station_id string, num_bikes_available long, prior_bikes_available long, depletion_velocity_per_min double, minutes_since_prior_snapshot long",
    ).selectExpr("*", "timestamp'2026-03-22 12:00:00' AS ingested_at_utc", "timestamp'2026-03-22 11:50:00' AS prior_ingested_at_utc")
    assert [r["station_id"] for r in quality.check_velocity_sign(moves).collect()] == ["sign", "other sign"]
    raised = spark.createDataFrame(
        [(1, "ok", "BIKE_SHORTAGE", 0, 5, 1.0), (2, "ok", "BIKE_SHORTAGE", 0, 5, 0.99), (3, "ok", "DOCK_OVERFLOW", 5, 0, 0.5), (4, "ok", "CRITICAL_DRAIN", 0, 5, 0.5),
         (5, "gone", "IMMINENT_EMPTY", 1, 5, 0.5), (6, "ok", "DOCK_OVERFLOW", 0, 5, 0.5)],
        "alert_id long, station_id string, alert_type string, num_bikes_available long, num_docks_available long, dispatch_priority_score double",
    ).selectExpr("*", "timestamp'2026-03-22 12:00:00' AS ingested_at_utc")
    ids = lambda df: sorted(r["alert_id"] for r in df.collect())
    assert ids(quality.check_empty_priority(raised)) == [2, 3]
    assert ids(quality.check_duplicate_empty_alerts(raised)) == [4]
    assert ids(quality.check_orphan_alerts(raised, moves)) == [5]


@pytest.fixture
def broken_tables(spark):
    """Tables with only the tested columns: a good row, a row of nulls, and a row of values out of bounds, twice."""
    columns: dict[str, dict[str, tuple]] = {}
    for table, column, _ in quality.NOT_NULL_TESTS:
        columns.setdefault(table, {})[column] = ("1", "9")
    for table, column in quality.RANGE_TESTS:
        columns.setdefault(table, {})[column] = ("1", "1.01")
    for table, column, allowed in quality.ACCEPTED_VALUES_TESTS:
        columns.setdefault(table, {})[column] = (allowed[0], "odd")
    made = {}
    for table, held in columns.items():
        rows = [tuple(v[0] for v in held.values()), (None,) * len(held), *[tuple(v[1] for v in held.values())] * 2]
        made[table] = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in held))
        for t, c in quality.RANGE_TESTS:
            if t == table:
                made[table] = made[table].withColumn(c, made[table][c].cast("double"))
    return made


def test_declared_column_tests_find_bad_values(broken_tables):
    nulls = {(r["table_name"], r["column_name"]): r["failing_rows"] for r in quality.check_not_null(broken_tables).collect()}
    # A null in a row without a status is not counted where the test asks for a finished hour.
    assert len(nulls) == 25 and nulls.pop(("ingestion_audit", "hour_is_healthy")) == 0 and set(nulls.values()) == {1}
    assert [r["failing_rows"] for r in quality.check_range(broken_tables).collect()] == [2] * 5
    assert sorted(tuple(r)[1:] for r in quality.check_unique(broken_tables).collect()) == [("ingested_at_utc", "9", 2), ("station_id", "9", 2)]
    odd = quality.check_accepted_values(broken_tables).collect()
    assert len(odd) == 9 and {(r["value"], r["occurrences"]) for r in odd} == {("odd", 2)}
