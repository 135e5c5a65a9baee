"""Stock forecasts and truck plans."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest
from tests.rows import FEED_TIME, snapshot, snapshots_df
from velodock.config import PipelineConfig
from velodock.operators.moves import rebalancing_moves
from velodock.operators.staging import staged_snapshots

WHOLE = PipelineConfig(lookback_days=None).at(FEED_TIME)


def _poll(spark, stations):
    rows = [snapshot(station_id=i, lat=lat, lon=lon, num_bikes_available=b, num_docks_available=d) for i, lat, lon, b, d in stations]
    return staged_snapshots(snapshots_df(spark, rows), WHOLE)


def _metres(a, b):
    (la, lo), (lb, mo) = [(math.radians(x[1]), math.radians(x[2])) for x in (a, b)]
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - mo) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h))))


def _one_by_one(stations):
    """The plan made by always moving bikes between the closest pair left."""
    spare = {s[0]: s[3] - (s[3] + s[4]) // 2 for s in stations}
    low = {s[0]: s[3] + s[4] > 0 and min(s[3], s[4]) / (s[3] + s[4]) < 0.1 for s in stations}
    pairs = sorted((_metres(a, b), a[0], b[0]) for a in stations for b in stations if spare[a[0]] > 0 > spare[b[0]] and (low[a[0]] or low[b[0]]))
    plan = set()
    for metres, a, b in pairs:
        bikes = min(spare[a], -spare[b])
        if bikes > 0:
            plan.add((a, b, bikes, metres))
            spare[a], spare[b] = spare[a] - bikes, spare[b] + bikes
    return plan


@pytest.mark.parametrize("pairs_at_once", [0, 1_000_000])
def test_moves_equal_a_plan_made_one_pair_at_a_time(spark, pairs_at_once):
    rng = random.Random(5)
    # Positions on a coarse grid, so many distances tie; two far cities and one station across the date line.
    stations = [
        (str(i), 19.4 + rng.randrange(6) / 500, -99.1 + rng.randrange(6) / 500, *rng.choice([(0, 20), (1, 30), (20, 0), (19, 1), (12, 8), (5, 9), (3, 4)]))
        for i in range(50)
    ]
    stations += [("far", -17.7, 179.99, 0, 40), ("beyond", -17.7, -179.99, 30, 2), ("pole", 90.0, 10.0, 25, 0), ("closed", 19.4, -99.1, 0, 0)]
    found = rebalancing_moves(_poll(spark, stations), WHOLE, reach=400, pairs_at_once=pairs_at_once)
    assert {tuple(r) for r in found.collect()} == _one_by_one(stations)


def test_moves_leave_out_stations_without_a_place_or_with_bad_counts(spark):
    odd = [("a", 19.4, -99.1, 0, 10), ("b", None, None, 20, 0), ("c", 99.0, 0.0, 20, 0), ("d", 19.4, -99.1, 20, -1)]
    assert rebalancing_moves(_poll(spark, odd), WHOLE).count() == 0
    assert rebalancing_moves(_poll(spark, odd).limit(0), WHOLE).count() == 0
    # A hub's dock banks count together, and a repeated row counts once: 4 to give in all.
    hub = [("hub", 19.41, -99.1, 6, 0), ("hub", 19.41, -99.1, 6, 0), ("hub", 19.41, -99.1, 3, 1)]
    assert [tuple(r)[:3] for r in rebalancing_moves(_poll(spark, odd[:1] + hub), WHOLE).collect()] == [("hub", "a", 4)]


def _readings(station, days, bikes):
    """A reading every 15 minutes over the afternoons of the days before ``FEED_TIME``."""
    times = [FEED_TIME - timedelta(days=d, minutes=15 * m) for d in range(days) for m in range(12)]
    return [snapshot(station_id=station, ingested_at_utc=t, num_bikes_available=bikes(t), num_docks_available=40) for t in times]
