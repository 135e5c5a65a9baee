"""Builders of small snapshot and feed rows for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from velodock.schemas import FEED_PAYLOAD_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

UTC = timezone.utc
# A Monday afternoon in Mexico City (16:46 local), inside service hours.
FEED_TIME = datetime.fromtimestamp(1779144379, UTC)


def snapshot(**kw) -> tuple:
    bikes = kw.get("num_bikes_available", 5)
    docks = kw.get("num_docks_available", 5)
    cap = bikes + docks
    ts = kw.get("ingested_at_utc", FEED_TIME)
    avail = None if cap == 0 else round(bikes / cap, 4)
    dock = None if cap == 0 else round(docks / cap, 4)
    row = {
        "station_id": "1",
        "short_name": "001",
        "name": "Station 1",
        "lat": 19.36,
        "lon": -99.17,
        "capacity": cap,
        "num_bikes_available": bikes,
        "num_bikes_disabled": 0,
        "num_docks_available": docks,
        "num_docks_disabled": 0,
        "total_operational_capacity": cap,
        "availability_pct": avail,
        "dock_pct": dock,
        "is_critically_low_bikes": avail is not None and avail < 0.10,
        "is_critically_low_docks": dock is not None and dock < 0.10,
        "is_installed": True,
        "is_renting": True,
        "is_returning": True,
        "station_last_reported_utc": ts - timedelta(minutes=1),
        "feed_last_updated_utc": ts - timedelta(seconds=5),
        "ingested_at_utc": ts,
    }
    row.update(kw)
    return tuple(row[c] for c in SNAPSHOT_COLUMNS)


def snapshots_df(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


# The ten captured stations of one poll: id, bikes, disabled bikes, docks,
# last report (epoch s), lat, lon.
TEN_STATIONS = [
    ("1", 4, 1, 34, 1779144006, 19.416795, -99.192508),
    ("5", 1, 1, 17, 1779143889, 19.367266, -99.158656),
    ("14", 12, 1, 22, 1779144117, 19.424784, -99.172119),
    ("15", 20, 1, 2, 1779144222, 19.433766, -99.130918),
    ("16", 0, 1, 26, 1779143687, 19.370566, -99.156622),
    ("17", 0, 2, 21, 1779144213, 19.376793, -99.158847),
    ("19", 12, 6, 1, 1779144115, 19.384849, -99.167040),
    ("22", 0, 2, 21, 1779143878, 19.353200, -99.174400),
    ("24", 18, 3, 14, 1779144307, 19.427600, -99.168500),
    ("31", 0, 0, 15, 1779143321, 19.362100, -99.177300),
]


def ten_station_rows() -> list[tuple]:
    out = []
    for sid, bikes, disabled, docks, reported, lat, lon in TEN_STATIONS:
        out.append(
            snapshot(
                station_id=sid,
                short_name=sid.zfill(3),
                name=f"Station {sid}",
                lat=lat,
                lon=lon,
                num_bikes_available=bikes,
                num_bikes_disabled=disabled,
                num_docks_available=docks,
                capacity=bikes + disabled + docks,
                station_last_reported_utc=datetime.fromtimestamp(reported, UTC),
            )
        )
    return out


def landed_df(spark, docs):
    """Landed documents: (object_key, system_id, feed, ingested_at, landed_at, payload)."""
    rows = []
    for d in docs:
        payload = d["payload"] if isinstance(d["payload"], str) else json.dumps(d["payload"])
        rows.append(
            (d["object_key"], d.get("system_id", "area-00"), d["feed"], d["ingested_at_utc"],
             d.get("landed_at_utc", d["ingested_at_utc"] + timedelta(seconds=2)), payload)
        )
    return spark.createDataFrame(rows, FEED_PAYLOAD_SCHEMA)
