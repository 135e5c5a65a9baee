"""Row rules: ratios, flags, the row contract and per-poll reports."""

from __future__ import annotations

from datetime import timedelta, timezone

from pyspark.sql import functions as F

from tests.rows import FEED_TIME, snapshot, snapshots_df, ten_station_rows
from velodock.operators import snapshots as sn


def _by_id(df):
    return {r["station_id"]: r for r in df.collect()}


def test_ten_station_ratios(spark):
    got = _by_id(sn.critical_flags(sn.availability_ratios(snapshots_df(spark, ten_station_rows()))))
    assert (got["15"]["availability_pct"], got["15"]["dock_pct"]) == (0.9091, 0.0909)
    assert (got["16"]["availability_pct"], got["16"]["dock_pct"]) == (0.0, 1.0)
    assert (got["19"]["availability_pct"], got["19"]["dock_pct"]) == (0.9231, 0.0769)
    assert got["15"]["is_critically_low_docks"] and not got["15"]["is_critically_low_bikes"]
    assert got["16"]["is_critically_low_bikes"] and not got["16"]["is_critically_low_docks"]
    assert got["19"]["total_operational_capacity"] == 13


def test_half_even_and_zero_capacity(spark):
    rows = [
        snapshot(station_id="a", num_bikes_available=1, num_docks_available=31),
        snapshot(station_id="b", num_bikes_available=1, num_docks_available=9),
        snapshot(station_id="z", num_bikes_available=0, num_docks_available=0),
    ]
    got = _by_id(sn.critical_flags(sn.availability_ratios(snapshots_df(spark, rows))))
    assert got["a"]["availability_pct"] == 0.0312
    assert got["b"]["availability_pct"] == 0.1 and not got["b"]["is_critically_low_bikes"]
    z = got["z"]
    assert z["availability_pct"] is None and z["dock_pct"] is None
    assert z["is_critically_low_bikes"] is False and z["is_critically_low_docks"] is False


def test_row_contract_splits_the_input(spark):
    rows = [
        snapshot(station_id="ok"),
        snapshot(station_id="zero", num_bikes_available=0, num_docks_available=0),
        snapshot(station_id="neg", num_bikes_available=-1, num_docks_available=10),
        snapshot(station_id="north", lat=91.0),
        snapshot(station_id="unknown", short_name=None, name=None, lat=None, lon=None, capacity=None),
    ]
    df = snapshots_df(spark, rows)
    valid = {r["station_id"] for r in sn.valid_snapshots(df).collect()}
    rejected = {r["station_id"]: r["failed_columns"] for r in sn.rejected_snapshots(df).collect()}
    assert valid == {"ok", "zero"}
    assert set(rejected) == {"neg", "north", "unknown"}
    assert rejected["neg"] == ["availability_pct", "dock_pct", "num_bikes_available"]
    assert rejected["north"] == ["lat"]
    assert rejected["unknown"] == ["capacity", "lat", "lon", "name", "short_name"]


def test_ingestion_stats_and_lists(spark):
    later = FEED_TIME + timedelta(minutes=15)
    rows = ten_station_rows() + [snapshot(station_id="9", num_bikes_available=-1, ingested_at_utc=later)]
    df = snapshots_df(spark, rows)
    stats = {r["ingested_at_utc"]: r for r in sn.ingestion_stats(df).collect()}
    first = [s for t, s in stats.items() if t != max(stats)][0]
    assert (first["fetched"], first["valid"], first["rejected"], first["written"]) == (10, 10, 0, 10)
    assert (first["critical_bikes"], first["critical_docks"]) == (5, 2)
    lists = sn.critical_station_lists(sn.valid_snapshots(df)).collect()
    assert len(lists) == 1
    assert lists[0]["low_bike_ids"] == ["16", "17", "22", "31", "5"]
    assert lists[0]["low_dock_ids"] == ["15", "19"]


def test_emptiest_and_fullest_break_ties_by_station(spark):
    rows = ten_station_rows()
    df = sn.valid_snapshots(snapshots_df(spark, rows))
    empt = [r["station_id"] for r in sn.emptiest_stations(df, 3).orderBy("rank").collect()]
    full = [r["station_id"] for r in sn.fullest_stations(df, 2).orderBy("rank").collect()]
    assert empt == ["16", "17", "22"]
    assert full == ["19", "15"]


def test_plans_stay_in_the_jvm(spark):
    df = sn.rejected_snapshots(snapshots_df(spark, ten_station_rows()))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_station_reliability_equals_a_plain_recount(spark):
    from velodock.operators.reliability import station_reliability

    # 2026-05-18 00:10 UTC is 2026-05-17 18:10 local: one station's readings
    # straddle the local midnight, one reading is repeated.
    t0 = FEED_TIME.replace(hour=0, minute=10, second=0)
    rows = [
        snapshot(station_id="a", ingested_at_utc=t0, station_last_reported_utc=t0 - timedelta(minutes=16)),
        snapshot(station_id="a", ingested_at_utc=t0 + timedelta(minutes=15), is_renting=False, num_bikes_disabled=3),
        snapshot(station_id="a", ingested_at_utc=t0 + timedelta(minutes=15), is_renting=False, num_bikes_disabled=3),
        snapshot(station_id="a", ingested_at_utc=t0 + timedelta(hours=6), is_installed=False, num_bikes_disabled=1),
        snapshot(station_id="b", ingested_at_utc=t0, station_last_reported_utc=t0 - timedelta(minutes=15, seconds=59)),
    ]
    df = snapshots_df(spark, rows)
    seen = df.collect()

    def local_day(ts):
        return (ts.replace(tzinfo=timezone.utc) - timedelta(hours=6)).date().isoformat()

    groups = {}
    for r in seen:
        groups.setdefault((r["station_id"], local_day(r["ingested_at_utc"])), []).append(r)
    got = {(r["station_id"], r["snapshot_date"]): r for r in station_reliability(df).collect()}
    assert set(got) == set(groups) == {("a", "2026-05-17"), ("a", "2026-05-18"), ("b", "2026-05-17")}
    for key, group in groups.items():
        n = len(group)
        offline = sum(not (r["is_installed"] and r["is_renting"]) for r in group)
        stale = sum(
            (r["ingested_at_utc"] - r["station_last_reported_utc"]).total_seconds() // 60 > 15 for r in group
        )
        disabled = [r["num_bikes_disabled"] for r in group]
        g = got[key]
        assert (g["readings"], g["offline_readings"], g["stale_readings"]) == (n, offline, stale)
        assert g["offline_share"] == round(offline / n, 4) and g["stale_share"] == round(stale / n, 4)
        assert g["avg_bikes_disabled"] == round(sum(disabled) / n, 4)
        assert g["max_bikes_disabled"] == max(disabled)
    assert got[("a", "2026-05-17")]["readings"] == 3 and got[("a", "2026-05-17")]["stale_readings"] == 1
    assert got[("b", "2026-05-17")]["stale_readings"] == 0


def test_station_lists_keep_one_id_per_repeated_row_in_text_order(spark):
    low = dict(num_bikes_available=0, num_docks_available=20)
    full = dict(num_bikes_available=20, num_docks_available=0)
    rows = [snapshot(station_id="7", **low)] * 5 + [
        snapshot(station_id="10", **low),
        snapshot(station_id="2", **full),
        snapshot(station_id="2", **full),
        snapshot(station_id="3"),
        snapshot(station_id="9", ingested_at_utc=FEED_TIME + timedelta(minutes=15), **full),
    ]
    got = {r["ingested_at_utc"]: r for r in sn.critical_station_lists(snapshots_df(spark, rows)).collect()}
    first, second = sorted(got)
    assert got[first]["low_bike_ids"] == ["10", "7", "7", "7", "7", "7"]
    assert got[first]["low_dock_ids"] == ["2", "2"]
    assert got[second]["low_bike_ids"] == [] and got[second]["low_dock_ids"] == ["9"]
