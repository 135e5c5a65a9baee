"""Alert outcomes, numbers out of range, writes run twice, and builds with a local offset."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta, timezone

from tests.rows import FEED_TIME, landed_df, snapshot, snapshots_df, ten_station_rows
from velodock.config import PipelineConfig
from velodock.operators.quality import source_freshness
from velodock.operators.staging import scan_lookback, staged_snapshots
from velodock.sources import sinks as sk
from velodock.sources.feeds import latest_information
from velodock.streaming import stream_ingest


def _later(minutes, **kw):
    return snapshot(ingested_at_utc=FEED_TIME + timedelta(minutes=minutes), **kw)


def test_writes_run_twice_leave_the_same_rows(spark):
    root = tempfile.mkdtemp(prefix="velodock-rerun-")
    poll = snapshots_df(spark, ten_station_rows())
    for _ in range(2):
        assert [r["rows"] for r in sk.export_snapshots(poll, f"{root}/export").collect()] == [10]
    documents = [{"object_key": k, "feed": "gbfs", "ingested_at_utc": FEED_TIME, "payload": k} for k in "ab"]
    sk.archive_payloads(landed_df(spark, documents[:1]), f"{root}/archive")
    sk.archive_payloads(landed_df(spark, documents), f"{root}/archive")
    assert sorted(r["payload"] for r in sk.read_archive(spark, f"{root}/archive").collect()) == ["a", "b"]
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        sk.write_mart(poll, f"{root}/table")
        sk.write_mart(snapshots_df(spark, [_later(2 * 1440)]), f"{root}/table")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(f"{root}/table").count() == 1


def test_one_instant_in_two_offsets_reads_the_same_days(spark):
    path = f"{tempfile.mkdtemp(prefix='velodock-days-')}/history"
    midnight = datetime(2026, 3, 23, tzinfo=timezone.utc)
    sk.append_snapshots(snapshots_df(spark, [snapshot(ingested_at_utc=midnight + timedelta(hours=h)) for h in (-40, -1, 5)]), path)
    history = spark.read.parquet(path)
    instant = midnight + timedelta(hours=5, minutes=50)
    for moment in (instant, instant.astimezone(timezone(timedelta(hours=-6)))):
        found = scan_lookback(history, moment, 1)
        assert found.count() == 2 and "ingest_date" not in found.columns


def test_age_is_cut_to_whole_seconds_and_judged_exactly(spark):
    newest = snapshots_df(spark, [snapshot(ingested_at_utc=FEED_TIME)])
    for seconds, age, status in ((10.5, 10, "pass"), (1800, 1800, "pass"), (1800.5, 1800, "warn"), (3600.5, 3600, "error")):
        row = source_freshness(newest, PipelineConfig().at(FEED_TIME + timedelta(seconds=seconds))).first()
        assert (row["age_seconds"], row["status"]) == (age, status)


def test_numbers_out_of_range_spoil_only_their_row(spark):
    def entry(station, **changed):
        counts = dict.fromkeys(("num_bikes_disabled", "num_docks_disabled"), 0) | dict.fromkeys(("is_installed", "is_renting", "is_returning"), 1)
        return {"station_id": station, "num_bikes_available": 3, "num_docks_available": 5, "last_reported": 1779144300} | counts | changed

    def document(key, **changed):
        stations = [entry("1"), entry("2", **changed)]
        payload = json.dumps({"last_updated": 1779144370, "data": {"stations": stations}})
        return {"object_key": key, "feed": "station_status", "ingested_at_utc": FEED_TIME, "payload": payload}

    root = tempfile.mkdtemp(prefix="velodock-range-")
    names = [(s, s, s, 19.4, -99.1, 10, FEED_TIME) for s in "12"]
    information = latest_information(spark.createDataFrame(names, "station_id string, name string, short_name string, lat double, lon double, capacity long, fetched_at_utc timestamp"))
    # An epoch in microseconds and a count at the end of the number range, made up for the test.
    for wave in ([document("a", last_reported=1779144300_000000)], [document("b", num_bikes_available=2**63 - 1)], [document("c")]):
        landed_df(spark, wave).write.mode("append").parquet(f"{root}/landing")
        kept = stream_ingest(spark, f"{root}/landing", information, f"{root}/sink", f"{root}/checkpoint")
    assert sorted(r["station_id"] for r in kept.collect()) == ["1", "1", "1", "2"]
