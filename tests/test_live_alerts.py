"""Streaming alerts equal the batch result, however documents arrive."""

from __future__ import annotations

import json
import random
import tempfile
from datetime import timedelta, timezone

from tests.rows import FEED_TIME, landed_df
from velodock.sources.feeds import latest_information
from velodock.streaming import live_alerts


def _document(key, minutes, stations):
    flags = dict.fromkeys(("is_installed", "is_renting", "is_returning"), 1) | dict.fromkeys(("num_bikes_disabled", "num_docks_disabled"), 0)
    entries = [{"station_id": s, "num_bikes_available": b, "num_docks_available": d, "last_reported": 1779144300} | flags for s, b, d in stations]
    at = FEED_TIME + timedelta(minutes=minutes)
    payload = json.dumps({"last_updated": 1779144370, "data": {"stations": entries}})
    return {"object_key": key, "feed": "station_status", "ingested_at_utc": at, "payload": payload}


# Station a drains over an hour mark, b is full until a second dock bank reports, c never raises anything.
DOCUMENTS = [
    _document("1", 0, [("a", 20, 5), ("b", 20, 0), ("c", 5, 5)]),
    _document("2", 10, [("a", 12, 13), ("b", 20, 0), ("c", 5, 5)]),
    _document("2 again", 10, [("a", 12, 13), ("b", 20, 0), ("c", 5, 5)]),
    _document("2, other bank", 10, [("b", 1, 19)]),
    _document("3", 20, [("a", 2, 23), ("c", 4, 6)]),
    _document("4", 120, [("a", 0, 25), ("c", 5, 5)]),
    _document("closed at night", 600, [("a", 0, 25)]),
]
EXPECTED = {
    ("a", 10, "CRITICAL_DRAIN", "high", 0.416),
    ("a", 10, "IMMINENT_EMPTY", "medium", 0.0),
    ("a", 20, "BIKE_SHORTAGE", "medium", 0.92),
    ("a", 20, "CRITICAL_DRAIN", "critical", 0.92),
    ("a", 20, "IMMINENT_EMPTY", "critical", 0.8667),
    ("a", 120, "BIKE_SHORTAGE", "critical", 1.0),
    ("b", 0, "DOCK_OVERFLOW", "critical", 1.0),
}


def test_every_arrival_order_gives_the_same_alerts(spark):
    names = [(s, s, s, 19.4, -99.1, 10, FEED_TIME) for s in "abc"]
    information = latest_information(spark.createDataFrame(names, "station_id string, name string, short_name string, lat double, lon double, capacity long, fetched_at_utc timestamp"))
    for seed in range(3):
        root = tempfile.mkdtemp(prefix="velodock-live-")
        order = DOCUMENTS if seed == 0 else DOCUMENTS[::-1] if seed == 1 else random.Random(seed).sample(DOCUMENTS, len(DOCUMENTS))
        for wave in (order[:2], order[2:5], [], order[5:]):
            # A wave without documents is a restart with nothing new.
            for document in wave:
                landed_df(spark, [document]).coalesce(1).write.mode("append").parquet(f"{root}/landing")
            found = live_alerts(spark, f"{root}/landing", information, f"{root}/table", f"{root}/checkpoint", max_files_per_trigger=1 + seed)
        rows = found.collect()
        minutes = [int((r["ingested_at_utc"].astimezone(timezone.utc) - FEED_TIME).total_seconds() // 60) for r in rows]
        got = {(r["station_id"], m, r["alert_type"], r["alert_severity"], r["dispatch_priority_score"]) for r, m in zip(rows, minutes)}
        assert len(rows) == len(got) and got == EXPECTED
