"""Writes: history appends, per-poll export, raw archive, table replacement
and streaming ingestion with restarts."""

from __future__ import annotations

import json
import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from tests.rows import FEED_TIME, landed_df, snapshot, snapshots_df, ten_station_rows
from velodock.schemas import SNAPSHOT_SCHEMA
from velodock.sources import sinks as sk
from velodock.sources.feeds import enriched_snapshots, latest_information
from velodock.streaming import stream_ingest, status_stream_rows
from velodock.operators.snapshots import rejected_snapshots, valid_snapshots


def _dir():
    return tempfile.mkdtemp(prefix="velodock-sink-")


def test_append_counts_dry_run_and_empty(spark):
    path = f"{_dir()}/history"
    df = snapshots_df(spark, ten_station_rows())
    assert sk.append_snapshots(df, path, dry_run=True) == 10
    assert sk.append_snapshots(df.limit(0), path) == 0
    assert sk.append_snapshots(df, path) == 10
    assert sk.append_snapshots(df, path) == 10
    back = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
    assert back.count() == 20
    assert "ingest_date" in spark.read.parquet(path).columns


def test_export_one_folder_per_poll(spark):
    path = f"{_dir()}/export"
    later = FEED_TIME + timedelta(minutes=15)
    rows = ten_station_rows() + [snapshot(station_id="x", ingested_at_utc=later)]
    got = {r["stamp"]: r["rows"] for r in sk.export_snapshots(snapshots_df(spark, rows), path).collect()}
    stamp = FEED_TIME.strftime("%Y%m%dT%H%M%SZ")
    assert got[stamp] == 10 and len(got) == 2
    one = spark.read.parquet(f"{path}/stamp={stamp}")
    assert one.count() == 10 and len(one.columns) == 21


def test_write_mart_replaces_and_keeps_schema_when_empty(spark):
    path = f"{_dir()}/mart"
    df = snapshots_df(spark, ten_station_rows())
    first = sk.write_mart(df, path).collect()
    assert sum(r["rows"] for r in first) == 10
    second = sk.write_mart(df.limit(3), path).collect()
    assert sum(r["rows"] for r in second) == 3
    sk.write_mart(df.limit(0), path).collect()
    back = spark.read.parquet(path)
    assert back.count() == 0 and "station_id" in back.columns


def test_archive_round_trip_is_exact(spark):
    path = f"{_dir()}/archive"
    # Made-up documents, one of them unparsable.
    docs = landed_df(
        spark,
        [
            {"object_key": "a", "feed": "station_status", "ingested_at_utc": FEED_TIME, "payload": '{"x": "Álamo  "}'},
            {"object_key": "b", "feed": "gbfs", "ingested_at_utc": FEED_TIME + timedelta(microseconds=7), "payload": "{oops"},
        ],
    )
    counts = {r["feed"]: r["documents"] for r in sk.archive_payloads(docs, path).collect()}
    assert counts == {"station_status": 1, "gbfs": 1}
    back = sorted(tuple(r) for r in sk.read_archive(spark, path).collect())
    assert back == sorted(tuple(r) for r in docs.collect())


def _status_doc(key, ts, entries):
    payload = {"last_updated": 1779144370, "data": {"stations": entries}}
    return {"object_key": key, "feed": "station_status", "ingested_at_utc": ts, "payload": json.dumps(payload)}


def _entry(sid, bikes):
    return {
        "station_id": sid, "num_bikes_available": bikes, "num_bikes_disabled": 0, "num_docks_available": 5,
        "num_docks_disabled": 0, "is_installed": 1, "is_renting": 1, "is_returning": 1, "last_reported": 1779144300,
    }


def test_stream_matches_batch_and_restart_adds_nothing(spark):
    root = _dir()
    info = spark.createDataFrame(
        [("1", "One", "0001", 19.4, -99.15, 10, FEED_TIME), ("2", "Two", "0002", 19.41, -99.16, 10, FEED_TIME)],
        "station_id string, name string, short_name string, lat double, lon double, capacity long, fetched_at_utc timestamp",
    )
    dim = latest_information(info)
    waves = [
        [_status_doc("k1", FEED_TIME, [_entry("1", 3), _entry("2", -1)])],
        [_status_doc("k2", FEED_TIME + timedelta(minutes=15), [_entry("1", 4), _entry("2", 2)]),
         _status_doc("k2-copy", FEED_TIME + timedelta(minutes=15), [_entry("1", 4), _entry("2", 2)])],
    ]
    landing, sink, ckpt = f"{root}/landing", f"{root}/sink", f"{root}/ckpt"
    for wave in waves:
        landed_df(spark, wave).write.mode("append").parquet(landing)
        out = stream_ingest(spark, landing, dim, sink, ckpt)
    again = stream_ingest(spark, landing, dim, sink, ckpt)
    all_docs = landed_df(spark, waves[0] + waves[1])
    batch = status_stream_rows(all_docs, dim)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.collect()))
    assert out.count() == 5 and again.count() == 5


def test_station_without_information_fails_the_row_contract(spark):
    docs = landed_df(spark, [_status_doc("k", FEED_TIME, [_entry("1", 3), _entry("2", -1)])])
    enriched = enriched_snapshots(docs)
    assert valid_snapshots(enriched).count() == 0
    reasons = {r["station_id"]: r["failed_columns"] for r in rejected_snapshots(enriched).collect()}
    assert "name" in reasons["1"] and "num_bikes_available" in reasons["2"]
    assert enriched.filter(F.col("name").isNull()).count() == 2


def test_export_gathers_the_rows_of_a_poll(spark):
    path = f"{_dir()}/export"
    rows = [snapshot(station_id=str(s), ingested_at_utc=FEED_TIME + timedelta(minutes=15 * p)) for p in range(4) for s in range(40)]
    sk.export_snapshots(snapshots_df(spark, rows).repartition(8), path)
    # Each task holds a range of polls, so only polls at its ends are in two files.
    assert len(spark.read.parquet(path).inputFiles()) <= 4 + spark.sparkContext.defaultParallelism - 1
