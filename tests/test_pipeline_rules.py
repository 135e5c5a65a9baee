"""Staging, velocity, zones, alerts, zone health and KPIs on built rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.rows import FEED_TIME, snapshot, snapshots_df, ten_station_rows
from velodock.config import PipelineConfig
from velodock.operators import alerts as al
from velodock.operators import health as he
from velodock.operators import kpis as kp
from velodock.operators import staging as st
from velodock.operators import velocity as ve
from velodock.operators import zones as zo
from velodock.plans import marts as ma

UTC = timezone.utc


def _zoned(spark, rows, as_of):
    cfg = PipelineConfig().at(as_of)
    staged = st.staged_snapshots(snapshots_df(spark, rows), cfg)
    return zo.zoned_stations(ve.station_velocity(staged, cfg), cfg), staged


def test_ten_stations_alerts_totals_and_zone(spark):
    zoned, staged = _zoned(spark, ten_station_rows(), FEED_TIME)
    rows = {r["station_id"]: r for r in zoned.collect()}
    assert all(r["depletion_velocity_per_min"] is None for r in rows.values())
    assert [s for s, r in rows.items() if r["is_stale_reading"]] == ["31"]
    assert rows["14"]["neighborhood_cluster"] == "Roma / Condesa"
    assert rows["15"]["neighborhood_cluster"] == "Centro Histórico"
    alerts = {
        (r["station_id"], r["alert_type"]): (r["alert_severity"], r["dispatch_priority_score"])
        for r in ma.marts_from_zoned(staged, staged, zoned, zoned, PipelineConfig().at(FEED_TIME))[
            "rebalancing_alerts"
        ].collect()
    }
    assert alerts == {
        ("5", "BIKE_SHORTAGE"): ("medium", 0.4722),
        ("15", "DOCK_OVERFLOW"): ("medium", 0.4546),
        ("16", "BIKE_SHORTAGE"): ("critical", 1.0),
        ("17", "BIKE_SHORTAGE"): ("critical", 1.0),
        ("19", "DOCK_OVERFLOW"): ("medium", 0.4616),
        ("22", "BIKE_SHORTAGE"): ("critical", 1.0),
        ("31", "BIKE_SHORTAGE"): ("critical", 1.0),
    }
    t = kp.system_totals(zoned).first()
    assert (t["total_bikes_available"], t["total_docks_available"]) == (67, 173)
    assert t["system_availability_pct"] == 0.2792
    assert (t["empty_stations"], t["full_stations"], t["stations_to_rebalance"]) == (4, 0, 7)
    other = he.zone_health(zoned).filter(F.col("neighborhood_cluster") == "Otra Zona").first()
    assert other["cluster_health_score"] == 0.3416
    assert other["recommended_truck_dispatches"] == 2
    assert other["is_latest_snapshot"] is True


def _local(h, m, s=0):
    # 2026-05-18 local (UTC-6).
    return datetime(2026, 5, 18, h, m, s, tzinfo=UTC) + timedelta(hours=6)


def test_service_hours_and_staleness_bounds(spark):
    times = [_local(0, 29, 59), _local(0, 30), _local(4, 59, 59), _local(5, 0)]
    rows = [snapshot(station_id=str(i), ingested_at_utc=t) for i, t in enumerate(times)]
    kept = {r["station_id"] for r in st.service_hours(snapshots_df(spark, rows)).collect()}
    assert kept == {"0", "3"}
    t = _local(12, 0)
    rows = [
        snapshot(station_id="fresh", ingested_at_utc=t, station_last_reported_utc=t - timedelta(minutes=15, seconds=59)),
        snapshot(station_id="stale", ingested_at_utc=t, station_last_reported_utc=t - timedelta(minutes=16)),
        snapshot(station_id="future", ingested_at_utc=t, station_last_reported_utc=t + timedelta(minutes=20)),
    ]
    got = {r["station_id"]: r["is_stale_reading"] for r in st.stale_readings(snapshots_df(spark, rows)).collect()}
    assert got == {"fresh": False, "stale": True, "future": False}


def test_local_grain_is_independent_of_session_zone(spark):
    rows = [snapshot(ingested_at_utc=datetime(2026, 3, 8, 5, 59, 59, tzinfo=UTC))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = st.local_time_grain(snapshots_df(spark, rows)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r["hour_of_day"], r["day_of_week"], r["snapshot_date"]) == (23, 7, "2026-03-07")
    assert r["ingested_at_cdmx"] == datetime(2026, 3, 7, 23, 59, 59)


def test_velocity_gap_bounds(spark):
    t0 = _local(12, 0)
    gaps = {"a": 59, "b": 60, "c": 30 * 60 + 59, "d": 31 * 60}
    rows = []
    for sid, g in gaps.items():
        rows.append(snapshot(station_id=sid, ingested_at_utc=t0, num_bikes_available=10, num_docks_available=10))
        rows.append(
            snapshot(station_id=sid, ingested_at_utc=t0 + timedelta(seconds=g), num_bikes_available=4, num_docks_available=16)
        )
    zoned, _ = _zoned(spark, rows, t0 + timedelta(hours=1))
    v = {
        r["station_id"]: r["depletion_velocity_per_min"]
        for r in zoned.filter(F.col("prior_bikes_available").isNotNull()).collect()
    }
    assert v["a"] is None and v["d"] is None
    assert v["b"] == -6.0 and v["c"] == -6.0 / 30


def test_drain_and_imminent_examples(spark):
    t0 = _local(12, 0)
    t1 = t0 + timedelta(minutes=15)
    rows = [
        snapshot(station_id="drain", ingested_at_utc=t0, num_bikes_available=12, num_docks_available=8),
        snapshot(station_id="drain", ingested_at_utc=t1, num_bikes_available=3, num_docks_available=17),
        snapshot(station_id="empty", ingested_at_utc=t0, num_bikes_available=10, num_docks_available=10),
        snapshot(station_id="empty", ingested_at_utc=t1, num_bikes_available=0, num_docks_available=20),
        snapshot(station_id="idle", ingested_at_utc=t0, num_bikes_available=0, num_docks_available=20),
        snapshot(station_id="idle", ingested_at_utc=t1, num_bikes_available=0, num_docks_available=20),
    ]
    zoned, staged = _zoned(spark, rows, t1)
    latest = {r["station_id"]: r for r in al.latest_poll(zoned).collect()}
    assert latest["drain"]["depletion_velocity_per_min"] == -0.6
    assert abs(latest["drain"]["est_minutes_to_empty"] - 5.0) < 1e-9
    assert latest["empty"]["est_minutes_to_empty"] == 0.0
    assert latest["idle"]["depletion_velocity_per_min"] == 0.0 and latest["idle"]["est_minutes_to_empty"] is None
    got = {
        (r["station_id"], r["alert_type"]): (r["alert_severity"], r["dispatch_priority_score"])
        for r in al.rebalancing_alerts(zoned).collect()
    }
    assert got[("drain", "CRITICAL_DRAIN")] == ("medium", 0.51)
    assert got[("drain", "IMMINENT_EMPTY")] == ("critical", 0.6667)
    assert got[("empty", "BIKE_SHORTAGE")] == ("critical", 1.0)
    assert ("empty", "CRITICAL_DRAIN") not in got and ("empty", "IMMINENT_EMPTY") not in got
    assert got[("idle", "BIKE_SHORTAGE")] == ("critical", 1.0)
    ids = [r["alert_id"] for r in al.rebalancing_alerts(zoned).collect()]
    assert len(set(ids)) == len(ids) and all(i >= 0 for i in ids)


def test_hub_with_many_rows_per_poll_gets_priors_in_order(spark):
    t0 = _local(12, 0)
    rows = []
    for k, t in enumerate([t0, t0 + timedelta(minutes=15)]):
        for bank in range(3):
            rows.append(snapshot(station_id="1", ingested_at_utc=t, num_bikes_available=bank + 2 * k, num_docks_available=9))
    zoned, _ = _zoned(spark, rows, t0 + timedelta(hours=1))
    got = sorted((r["ingested_at_utc"], r["num_bikes_available"], r["prior_bikes_available"]) for r in zoned.collect())
    priors = [p for _, _, p in got]
    assert priors == [None, 0, 1, 2, 2, 3]


def test_day_ago_takes_latest_in_window(spark):
    t = _local(12, 0)
    polls = [t - timedelta(hours=24, minutes=15), t - timedelta(hours=24), t - timedelta(hours=23, minutes=45), t]
    rows = [snapshot(station_id=str(i), ingested_at_utc=p, num_bikes_available=i, num_docks_available=10) for i, p in enumerate(polls)]
    zoned, _ = _zoned(spark, rows, t)
    totals = kp.system_totals(zoned)
    got = {r["ingested_at_utc"]: r for r in kp.day_ago_comparison(totals).collect()}
    now = got[t.replace(tzinfo=None)] if t.replace(tzinfo=None) in got else got[max(got)]
    assert now["system_availability_pct_24h_ago"] == round(2 / 12, 4)
    assert now["system_availability_delta_24h"] == round(3 / 13 - round(2 / 12, 4), 4)
    assert got[min(got)]["system_availability_pct_24h_ago"] is None


def test_system_availability_is_capacity_weighted(spark):
    zones = spark.createDataFrame(
        [("A", FEED_TIME, 9, 10), ("B", FEED_TIME, 10, 100)],
        "neighborhood_cluster string, ingested_at_utc timestamp, total_bikes_available long, total_operational_capacity long",
    )
    got = {r["neighborhood_cluster"]: r["system_availability_pct"] for r in he.system_availability(zones).collect()}
    assert got == {"A": 0.1727, "B": 0.1727}


def _r4(x):
    # Four places, halves away from zero, as the operators round.
    if x is None:
        return None
    return math.copysign(math.floor(abs(x) * 10_000 + 0.5 + 1e-7) / 10_000, x) + 0.0


def test_flow_history_and_daily_zone_health_equal_a_plain_recount(spark):
    t0 = _local(12, 0)
    bikes = {"hub": [10, 4, 4, 12, 1], "quiet": [7], "late": [9, 8]}
    rows = []
    for sid, series in bikes.items():
        for i, b in enumerate(series):
            t = t0 + timedelta(minutes=15 * i + (600 if sid == "late" else 0))
            rows.append(snapshot(station_id=sid, ingested_at_utc=t, num_bikes_available=b, num_docks_available=20 - b))
    # A poll listed twice for the hub, and one row of a NULL-position station.
    rows.append(snapshot(station_id="hub", ingested_at_utc=t0 + timedelta(minutes=30), num_bikes_available=4, num_docks_available=16))
    rows.append(snapshot(station_id="nowhere", ingested_at_utc=t0, lat=None, lon=None))
    zoned, _ = _zoned(spark, rows, t0 + timedelta(hours=11))
    seen = zoned.collect()

    expected = {}
    for r in seen:
        expected.setdefault((r["station_id"], r["hour_of_day"]), []).append(r)
    got = {(r["station_id"], r["hour_of_day"]): r for r in ve.station_flow_history(zoned).collect()}
    assert set(got) == set(expected)
    for key, group in expected.items():
        v = [r["depletion_velocity_per_min"] for r in group if r["depletion_velocity_per_min"] is not None]
        d = [r["dock_fill_velocity_per_min"] for r in group if r["dock_fill_velocity_per_min"] is not None]
        g = got[key]
        assert (g["polls"], g["measured_polls"]) == (len(group), len(v))
        assert g["avg_depletion_velocity"] == (_r4(sum(v) / len(v)) if v else None)
        assert g["avg_dock_fill_velocity"] == (_r4(sum(d) / len(d)) if d else None)
        assert g["draining_share"] == (_r4(sum(x <= -0.05 for x in v) / len(v)) if v else None)
        assert g["critical_drain_polls"] == sum(x <= -0.5 for x in v)
    assert got[("quiet", 12)]["measured_polls"] == 0 and got[("quiet", 12)]["draining_share"] is None

    per_poll = he.zone_health(zoned).collect()
    days = {}
    for r in per_poll:
        days.setdefault((r["neighborhood_cluster"], r["snapshot_date"]), []).append(r)
    got = {(r["neighborhood_cluster"], r["snapshot_date"]): r for r in he.zone_daily_health(zoned).collect()}
    assert set(got) == set(days)
    for key, group in days.items():
        scores = [r["cluster_health_score"] for r in group]
        trucks = [r["recommended_truck_dispatches"] for r in group]
        g = got[key]
        assert g["polls"] == len(group)
        assert g["avg_health_score"] == _r4(sum(scores) / len(scores))
        assert g["min_health_score"] == min(scores)
        assert g["min_cluster_availability_pct"] == min(r["cluster_availability_pct"] for r in group)
        assert (g["total_truck_dispatches"], g["peak_truck_dispatches"]) == (sum(trucks), max(trucks))


def test_large_group_of_identical_rows_gets_priors_as_a_plain_lag(spark):
    t0 = _local(12, 0)
    t1 = t0 + timedelta(minutes=15)
    copies = ve.COPY_PIECE * 2 + 451
    rows = [snapshot(station_id="hub", ingested_at_utc=t0, num_bikes_available=6, num_docks_available=4)]
    # One poll lists the same hub row thousands of times, next to rows that
    # differ only in a carried value, and a NULL ratio.
    rows += [snapshot(station_id="hub", ingested_at_utc=t1, num_bikes_available=3, num_docks_available=7)] * copies
    rows += [snapshot(station_id="hub", ingested_at_utc=t1, num_bikes_available=3, num_docks_available=7, capacity=99)] * 2
    rows += [snapshot(station_id="hub", ingested_at_utc=t1, num_bikes_available=1, num_docks_available=9)]
    rows += [snapshot(station_id="zero", ingested_at_utc=t1, num_bikes_available=0, num_docks_available=0)] * 3
    staged = st.staged_snapshots(snapshots_df(spark, rows), PipelineConfig().at(t1))
    got = ve.prior_snapshot(staged).collect()

    # Brute force: sort each station's rows by poll and then by every carried
    # value, and take the previous row.
    order = [c for c in ve.IN_POLL_ORDER if c in staged.columns] + [
        c for c in staged.columns if c not in ve.IN_POLL_ORDER and c not in ("station_id", "ingested_at_utc")
    ]

    def key(r):
        return (r["ingested_at_utc"], *[(r[c] is not None, r[c]) for c in order])

    expected = []
    for sid in {r["station_id"] for r in staged.collect()}:
        mine = sorted((r for r in staged.collect() if r["station_id"] == sid), key=key)
        for prev, r in zip([None] + mine[:-1], mine):
            expected.append((sid, r["ingested_at_utc"], r["num_bikes_available"], r["capacity"],
                             prev and prev["num_bikes_available"], prev and prev["num_docks_available"],
                             prev and prev["ingested_at_utc"]))

    def as_tuple(r):
        return (r["station_id"], r["ingested_at_utc"], r["num_bikes_available"], r["capacity"],
                r["prior_bikes_available"], r["prior_docks_available"], r["prior_ingested_at_utc"])

    assert len(got) == len(rows)
    assert Counter(map(as_tuple, got)) == Counter(expected)
    firsts = [r for r in got if r["station_id"] == "hub" and r["num_bikes_available"] == 3 and r["capacity"] == 10]
    assert sum(r["prior_bikes_available"] == 1 for r in firsts) == 1
    assert sum(r["prior_bikes_available"] == 3 and r["minutes_since_prior_snapshot"] == 0 for r in firsts) == copies - 1
