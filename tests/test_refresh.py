"""A refresh after late polls equals a full rebuild."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

from tests.rows import snapshot, snapshots_df
from velodock.config import PipelineConfig
from velodock.plans import refresh
from velodock.plans.marts import MART_TABLES, mart_build
from velodock.plans.refresh import refresh_tables

AS_OF = datetime(2026, 3, 23, 6, tzinfo=timezone.utc)


def _files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_refresh_equals_a_rebuild_and_leaves_other_days_alone(spark, monkeypatch):
    computed, velocity = [], refresh.station_velocity
    monkeypatch.setattr(refresh, "station_velocity", lambda staged, cfg: computed.append(staged.count()) or velocity(staged, cfg))
    rng = random.Random(4)
    # Polls every hour of two days; the late ones are the last of 21 March and one of the next evening.
    times = [AS_OF - timedelta(hours=h, minutes=1) for h in range(47)]
    late_times = {t for t in times if t.day == 21 and t.hour == 23} | {t for t in times if t.day == 22 and t.hour == 22}
    rows = [
        snapshot(station_id=str(s), lat=19.4 + s / 100, ingested_at_utc=t, num_bikes_available=rng.randrange(12), num_docks_available=rng.randrange(12))
        for t in times for s in range(6) if s < 5 or t.hour % 3
    ]
    at = next(i for i, v in enumerate(rows[0]) if v == times[0])
    root, cfg = tempfile.mkdtemp(prefix="velodock-refresh-"), PipelineConfig().at(AS_OF)
    whole, late = snapshots_df(spark, rows), snapshots_df(spark, [r for r in rows if r[at] in late_times])
    mart_build(spark, snapshots_df(spark, [r for r in rows if r[at] not in late_times]), f"{root}/kept", cfg)
    before = _files(f"{root}/kept")
    changes = {(r["table_name"], r["day"].day): (r["rows_before"], r["rows_after"]) for r in refresh_tables(spark, whole, late, f"{root}/kept", cfg).collect()}
    # Of each of the six stations: two late polls, the poll before and the poll after each.
    assert computed == [6 * 2 * 3]
    mart_build(spark, whole, f"{root}/new", cfg)
    for name in MART_TABLES:
        kept, new = (spark.read.parquet(f"{root}/{run}/{name}") for run in ("kept", "new"))
        kept = kept.select(*new.columns)
        assert kept.exceptAll(new).isEmpty() and new.exceptAll(kept).isEmpty(), name
    held = {day: sum(r[at].day == day for r in rows) for day in (21, 22)}
    missed = {day: sum(r[at].day == day and r[at] in late_times for r in rows) for day in (21, 22)}
    assert all(changes[("staged_snapshots", day)][1] - changes[("staged_snapshots", day)][0] == missed[day] for day in held)
    # Nothing late was polled on 23 March, but its first polls follow one of the evening before or not at all.
    assert ("staged_snapshots", 23) not in changes
    untouched = {f for f in before if "/staged_snapshots/ingest_date=2026-03-23" in f}
    assert untouched and untouched <= _files(f"{root}/kept")
    assert refresh_tables(spark, whole, late, f"{root}/kept", cfg).isEmpty()
