"""Outages that spread, rides that they cost, opening stocks and feed changes, against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.rows import FEED_TIME, landed_df
from velodock.config import PipelineConfig
from velodock.operators.outages import area_outages, missed_rides, stock_outages
from velodock.operators.targets import overnight_targets
from velodock.sources.drift import document_fields, feed_drift

READING = "station_id string, ingested_at_utc timestamp, num_bikes_available long, num_docks_available long"
QUARTER = timedelta(minutes=15)
# Stations in a row, about 200 m apart, one far away and one without a place.
PLACES = {"1": (19.4, -99.1), "2": (19.4018, -99.1), "3": (19.4036, -99.1), "10": (19.4054, -99.1), "far": (19.6, -99.1)}


@pytest.fixture(scope="module")
def history(spark):
    """Two days of readings with gaps, outages and a few odd counts."""
    rng, rows = random.Random(3), []
    for station in [*PLACES, "lost"]:
        bikes = 3
        for step in range(190):
            if rng.random() < 0.9:
                bikes = min(6, max(0, bikes + rng.choice([-2, -1, 0, 0, 1, 2])))
                rows.append((station, FEED_TIME + step * QUARTER, -1 if rng.random() < 0.02 else bikes, 6 - bikes))
    return rows


def _near(a, b):
    if a == b or a not in PLACES or b not in PLACES:
        return False
    (la, lo), (lb, mo) = [tuple(map(math.radians, PLACES[s])) for s in (a, b)]
    return 6_371_000 * math.acos(min(1.0, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - mo))) <= 300


def _places(spark):
    return spark.createDataFrame([(s, *at) for s, at in PLACES.items()], "station_id string, lat double, lon double")


def _naive(t):
    return t.astimezone(FEED_TIME.tzinfo)


def test_area_outages_are_sets_of_touching_spells(spark, history):
    readings = spark.createDataFrame(history, READING)
    times = defaultdict(set)
    for station, at, *_ in history:
        times[station].add(at)
    spells = []
    for r in stock_outages(readings).collect():
        start, last = _naive(r["started_at_utc"]), _naive(r["last_seen_at_utc"])
        spells.append((r["station_id"], r["outage_type"], start, last, {t for t in times[r["station_id"]] if start <= t <= last}))
    group = list(range(len(spells)))
    for i, a in enumerate(spells):
        for j, b in enumerate(spells[:i]):
            if a[1] == b[1] and _near(a[0], b[0]) and a[4] & b[4]:
                group = [group[j] if g == group[i] else g for g in group]
    expected = set()
    for g in set(group):
        members = [s for s, own in zip(spells, group) if own == g]
        if len(members) > 1:
            start, out = min(s[2] for s in members), defaultdict(set)
            for s in members:
                for t in s[4]:
                    out[t].add(s[0])
            peak = max(map(len, out.values()))
            first = min(s[0] for s in members if s[2] == start)
            stations = tuple(sorted({s[0] for s in members}))
            expected.add((members[0][1], start, first, max(s[3] for s in members), stations, len(members), peak, min(t for t in out if len(out[t]) == peak)))
    found = area_outages(readings, _places(spark)).collect()
    assert len(expected) > 5 and any(len(e[4]) > 2 for e in expected) and len(found) == len(expected)
    assert {
        (r["outage_type"], _naive(r["started_at_utc"]), r["first_station_id"], _naive(r["last_seen_at_utc"]), tuple(r["station_ids"]), r["spells"], r["peak_stations"], _naive(r["peak_at_utc"]))
        for r in found
    } == expected
    assert area_outages(readings.limit(0), _places(spark)).count() == 0


def test_missed_rides_follow_the_usual_rides_of_the_hour(spark, history):
    stock, following = {}, {}
    for station in {r[0] for r in history}:
        own = sorted((at, max(b, 0)) for s, at, b, _ in history if s == station)
        stock |= {(station, at): b for at, b in own}
        following |= {(station, a[0]): b for a, b in zip(own, own[1:]) if (b[0] - a[0]) <= timedelta(minutes=30)}
    usual = defaultdict(lambda: [0, 0.0])
    for (station, at), (until, later) in following.items():
        if stock[station, at] > 0:
            for key in ((station, (at - timedelta(hours=6)).hour), station):
                usual[key][0] += max(0, stock[station, at] - later)
                usual[key][1] += (until - at).total_seconds() / 60
    found = {(r["station_id"], _naive(r["started_at_utc"])): (r["missed_rides"], r["nearby_rides"]) for r in missed_rides(spark.createDataFrame(history, READING), _places(spark)).collect()}
    spells = stock_outages(spark.createDataFrame(history, READING)).where("outage_type = 'empty'").collect()
    assert len(found) == len(spells) > 20
    for spell in spells:
        station, missed, nearby = spell["station_id"], 0.0, 0.0
        for (s, at), (until, _) in following.items():
            if s == station and _naive(spell["started_at_utc"]) <= at <= _naive(spell["last_seen_at_utc"]):
                hour = (station, (at - timedelta(hours=6)).hour)
                rides, minutes = usual[hour] if hour in usual else usual[station]
                part = rides / minutes * (until - at).total_seconds() / 60
                missed += part
                nearby += part if any(_near(station, other) and stock.get((other, at), 0) > 0 for other in PLACES) else 0.0
        assert found[station, _naive(spell["started_at_utc"])] == pytest.approx((missed, nearby))
    assert sum(n for _, n in found.values()) > 0


def test_overnight_targets_replay_every_opening_stock(spark, history):
    found = {r["station_id"]: tuple(r)[1:] for r in overnight_targets(spark.createDataFrame(history, READING)).collect()}
    assert set(found) == {r[0] for r in history}
    for station, row in found.items():
        own = sorted((at, b, d) for s, at, b, d in history if s == station and b >= 0)
        size, days = max(b + d for _, b, d in own), defaultdict(list)
        for at, b, _ in own:
            days[(at - timedelta(hours=11)).date()].append(b)

        def missed(stock):
            count = 0
            for day in days.values():
                level = stock
                for before, now in zip([day[0], *day], day):
                    level = min(size, max(0, level + now - before))
                    count += level in (0, size)
            return count

        now = own[-1][1]
        best = min(range(size + 1), key=lambda s: (missed(s), abs(s - now), s))
        assert row == (size, len(days), now, best, missed(best), sum(b == 0 or d == 0 for _, b, d in own))


def test_feed_drift_counts_every_path_and_type(spark):
    # Made-up feed documents: a renamed key, a flag that became text, and a broken one.
    payloads = ['{"data": {"stations": [{"id": "1", "on": 1}, {"id": "2", "on": true}]}}', '{"data": {"stations": []}, "Data": null}', '{"data": ', None]
    docs = [{"object_key": str(i), "feed": "station_status", "ingested_at_utc": FEED_TIME + i * QUARTER, "payload": p or ""} for i, p in enumerate(payloads)]
    found = {(r["path"], r["json_type"]): (r["documents"], r["documents_without"], r["occurrences"]) for r in feed_drift(landed_df(spark, docs)).collect()}
    assert found == {
        ("", "object"): (2, 2, 2), ("", "invalid"): (2, 2, 2), ("data", "object"): (2, 2, 2), ("Data", "null"): (1, 3, 1), ("data.stations", "array"): (2, 2, 2),
        ("data.stations[]", "object"): (1, 3, 2), ("data.stations[].id", "string"): (1, 3, 2), ("data.stations[].on", "number"): (1, 3, 1), ("data.stations[].on", "boolean"): (1, 3, 1),
    }


def test_odd_documents_have_fields():
    assert document_fields("9" * 5000) == document_fields("-1.5e3") == {("", "number"): 1}
    for text in (None, "", "NaN", "[1,]", "[" * 200_000, "{'a': 1}"):
        assert document_fields(text) == {("", "invalid"): 1}
    assert document_fields('{"\\ud800": 1, "?": 2, "a.b": 0, "a": {"b": 0}}')["a.b", "number"] == 2
