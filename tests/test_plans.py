"""Plan shape: filters reach the scan, day partitions are pruned, and no
Python evaluation sits in the plans."""

from __future__ import annotations

import contextlib
import io
import tempfile

from tests.conftest import tables_dir
from tests.rows import snapshots_df, ten_station_rows
from velodock.config import PipelineConfig
from velodock.operators import staging as st
from velodock.plans import jobs
from velodock.sources.history import read_snapshots
from velodock.sources.sinks import append_snapshots

from tests.rows import FEED_TIME


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_lookback_filter_reaches_the_parquet_scan(spark):
    plan = _plan(jobs.staged_snapshots(spark, tables_dir("sf0.001")))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ingested_at_utc" in plan
    assert "LessThanOrEqual(ingested_at_utc" in plan


def test_day_partitions_are_pruned(spark):
    path = tempfile.mkdtemp(prefix="velodock-plan-") + "/history"
    append_snapshots(snapshots_df(spark, ten_station_rows()), path)
    history = read_snapshots(spark, path)
    assert "ingest_date" in history.columns
    staged = st.staged_snapshots(history, PipelineConfig().at(FEED_TIME))
    assert "PartitionFilters: [isnotnull(ingest_date" in _plan(staged)
    assert staged.count() == 10


def test_no_python_evaluation_in_the_main_plans(spark):
    tables = tables_dir("sf0.001")
    for name in ("staged_snapshots", "station_velocity", "union_alerts", "zone_station_counts", "hourly_polls",
                 "enriched_snapshots", "day_ago_comparison"):
        plan = _plan(getattr(jobs, name)(spark, tables))
        assert "EvalPython" not in plan, name
        assert "ReadSchema" in plan, name
