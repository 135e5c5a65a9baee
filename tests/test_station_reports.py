"""Outage spells, station versions and history repair on small built rows."""

from __future__ import annotations

import tempfile
from datetime import timedelta, timezone

from tests.rows import FEED_TIME, snapshot, snapshots_df
from velodock.config import PipelineConfig
from velodock.operators.outages import stock_outages
from velodock.operators.staging import staged_snapshots
from velodock.operators.stations import fill_station_information, station_history
from velodock.operators.velocity import FLOW_COLUMNS, station_flow_history, station_velocity
from velodock.operators.zones import zoned_history, zoned_stations
from velodock.plans.ingest import repair_history
from velodock.sources.sinks import new_history

VERSIONS = "station_id string, name string, short_name string, lat double, lon double, capacity long, fetched_at_utc timestamp"


def _minute(ts):
    return ts and round((ts.astimezone(timezone.utc) - FEED_TIME).total_seconds() / 60)


def _at(minutes):
    return FEED_TIME + timedelta(minutes=minutes)


def test_outage_spells_end_at_the_next_reading_or_at_a_gap(spark):
    readings = [("a", 0, 0, 9), ("a", 15, 0, 9), ("a", 30, 3, 6), ("a", 45, -1, 9), ("a", 76, 0, 9), ("b", 0, 0, 0), ("b", 30, 0, 5), ("c", 0, None, 4)]
    rows = [(station, _at(m), bikes, docks) for station, m, bikes, docks in readings]
    df = spark.createDataFrame(rows, "station_id string, ingested_at_utc timestamp, num_bikes_available long, num_docks_available long")
    found = {
        (r["station_id"], r["outage_type"], _minute(r["started_at_utc"])): (_minute(r["last_seen_at_utc"]), _minute(r["ended_at_utc"]), r["polls"], r["duration_minutes"])
        for r in stock_outages(df).collect()
    }
    assert found == {
        ("a", "empty", 0): (15, 30, 2, 30),
        ("a", "empty", 45): (45, None, 1, 0),
        ("a", "empty", 76): (76, None, 1, 0),
        ("b", "empty", 0): (30, None, 2, 30),
        ("b", "full", 0): (0, 30, 1, 30),
    }


def test_a_station_version_lasts_until_it_changes_or_is_absent(spark):
    rows = [("a", "A", None, 1.0, 2.0, 10, _at(m)) for m in (0, 1, 1, 3)]
    rows += [("b", "B", "1", 1.0, 2.0, 10, _at(0)), ("b", "B", "1", 1.0, 2.0, 12, _at(1)), ("b", "A", "1", 1.0, 2.0, 99, _at(1)), ("b", "B", "1", 1.0, 2.0, 12, _at(2))]
    found = {(r["station_id"], _minute(r["valid_from_utc"]), _minute(r["valid_to_utc"]), r["capacity"]) for r in station_history(spark.createDataFrame(rows, VERSIONS)).collect()}
    assert found == {("a", 0, 2, 10), ("a", 3, None, 10), ("b", 0, 1, 10), ("b", 1, 3, 12)}


def test_repair_fills_gaps_counts_repeats_once_and_is_stable(spark):
    versions = spark.createDataFrame(
        [("a", "old", "1", 1.0, 2.0, 10, _at(-10)), ("a", "new", None, 1.0, 2.0, 20, _at(10)), ("late", "L", "7", 1.0, 2.0, 5, _at(10))], VERSIONS
    )
    bare = {"name": None, "short_name": None, "lat": None, "lon": None, "capacity": None}
    rows = [
        snapshot(station_id="a", **bare), snapshot(station_id="a", **bare),
        snapshot(station_id="a", ingested_at_utc=_at(20), **bare),
        snapshot(station_id="a", ingested_at_utc=_at(30), name="kept", capacity=None),
        snapshot(station_id="late", **bare), snapshot(station_id="unknown", **bare), snapshot(station_id="a", num_bikes_available=-1),
    ]
    root = tempfile.mkdtemp(prefix="velodock-repair-")
    repaired = repair_history(snapshots_df(spark, rows), versions, f"{root}/history", f"{root}/quarantine")
    found = sorted((r["station_id"], _minute(r["ingested_at_utc"]), r["name"], r["short_name"], r["capacity"]) for r in repaired.collect())
    assert found == [("a", 0, "old", "1", 10), ("a", 20, "new", "1", 20), ("a", 30, "kept", "001", 20), ("late", 0, "L", "7", 5)]
    reasons = {r["station_id"]: r["reason"] for r in spark.read.parquet(f"{root}/quarantine/rows").collect()}
    assert set(reasons) == {"unknown", "a"} and "num_bikes_available" in reasons["a"]
    again = repair_history(spark.read.parquet(f"{root}/history"), versions, f"{root}/again", f"{root}/none")
    assert sorted(map(str, again.collect())) == sorted(map(str, repaired.collect()))


def test_complete_rows_are_not_moved_to_be_repaired(spark, capsys):
    versions = spark.createDataFrame([("a", "old", "1", 1.0, 2.0, 10, _at(-10))], VERSIONS)
    rows = snapshots_df(spark, [snapshot(station_id="a"), snapshot(station_id="a"), snapshot(station_id="a", name=None)])
    fill_station_information(rows, versions).explain()
    plan = capsys.readouterr().out
    assert "Union" in plan and "Exchange" not in plan[: plan.index("Union")]
    path = tempfile.mkdtemp(prefix="velodock-repair-") + "/history"
    assert new_history(rows, path) == 2 and spark.read.parquet(path).count() == 2


def test_history_reports_need_few_columns(spark):
    # Two rows of one poll have equal counts and lie in different zones; the name decides which one has the velocity.
    polls = [[("b", 19.41, -99.17, 9)], [("b", 19.41, -99.17, 5), ("a", 19.43, -99.20, 5)], [("a", 19.43, -99.20, 2)]]
    rows = [snapshot(name=n, lat=lat, lon=lon, num_bikes_available=b, ingested_at_utc=_at(10 * i)) for i, poll in enumerate(polls) for n, lat, lon, b in poll]
    rows += [snapshot(station_id="2", num_bikes_available=b, ingested_at_utc=_at(10 * i)) for i, b in enumerate((8, 3, 3))]
    cfg = PipelineConfig(lookback_days=None)
    staged = staged_snapshots(snapshots_df(spark, rows), cfg)
    zoned = zoned_history(staged, cfg)
    assert zoned.count() == 7 and "ingested_at_cdmx" in zoned.columns
    whole = zoned_stations(station_velocity(staged, cfg), cfg).select(*[c for c in zoned.columns if c not in ("name", "short_name", "dock_pct", "is_stale_reading")])
    assert sorted(map(str, zoned.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))
    flow = [station_flow_history(station_velocity(df, cfg)).collect() for df in (staged, staged.select(*FLOW_COLUMNS))]
    assert sorted(flow[0]) == sorted(flow[1])
