"""Bringing the stored derived tables up to date after polls were appended late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.functions import utc_day
from velodock.operators.staging import DAY_PARTITION, staged_snapshots
from velodock.operators.velocity import TS, station_velocity
from velodock.operators.zones import zoned_stations
from velodock.plans.marts import MART_LAYOUT, marts_from_zoned
from velodock.sources.sinks import replace_table
from velodock.workspace import write_once

CHANGES = "table_name string, day date, rows_before long, rows_after long"


def _days(df: DataFrame) -> list[date]:
    """The UTC days of polls in ``df``; at most the days of the lookback."""
    return sorted(row[0] for row in df.select(utc_day(TS)).distinct().collect())


def _of_days(df: DataFrame, days: list[date]) -> DataFrame:
    """Rows polled on ``days``; a table stored by day reads only these."""
    by = F.col(DAY_PARTITION) if DAY_PARTITION in df.columns else utc_day(TS)
    return df.where(by.isin(days)) if days else df.limit(0)


def _contents(df: DataFrame, day: str, columns: list[str], rows: str) -> DataFrame:
    """Number of rows of each day and a sum of their hashes, equal for equal rows in any order."""
    hashes = F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias(f"{rows}_hash")
    return df.groupBy(F.col(day).alias("day")).agg(F.count(F.lit(1)).alias(rows), hashes)


def _differing(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days whose rows differ, with the number of rows before and after, from the ``_contents`` of both."""
    differs = ~F.col("rows_before_hash").eqNullSafe(F.col("rows_after_hash")) | ~F.col("rows_before").eqNullSafe(F.col("rows_after"))
    return before.join(after, "day", "full").where(differs).select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after")])


def _write_days(rows: DataFrame, path: str, day: str, cluster: tuple[str, ...]) -> None:
    """Replace the days of a stored table that ``rows`` has; ``rows`` may be read from the table itself."""
    laid = rows.sortWithinPartitions(day, *cluster)
    laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)


def _at(df: DataFrame, polls: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` at the given polls of stations, or with ``left_anti`` all others."""
    keys = polls.select(F.col("station_id").alias("_station"), F.col(TS).alias("_poll"))
    return df.join(keys, F.col("station_id").eqNullSafe(F.col("_station")) & F.col(TS).eqNullSafe(F.col("_poll")), how)


def _replace_polls(name: str, new: DataFrame, polls: DataFrame, out_dir: str) -> list[tuple]:
    """Make the rows of a stored table at ``polls`` equal to ``new``; return the days that differed with their row counts.

    The other rows of such a day are copied as they are.
    """
    path, days = f"{out_dir}/{name}", _days(polls)
    stored = _of_days(new.sparkSession.read.parquet(path), days).select(*new.columns, DAY_PARTITION)
    fresh = new.withColumn(DAY_PARTITION, utc_day(TS))
    before, after = (_contents(df, DAY_PARTITION, new.columns, rows) for df, rows in ((_at(stored, polls), "rows_before"), (fresh, "rows_after")))
    held = stored.groupBy(F.col(DAY_PARTITION).alias("day")).agg(F.count(F.lit(1)).alias("held"))
    held_before = F.coalesce("held", F.lit(0))
    changed = _differing(before, after).join(held, "day", "left").select("day", held_before, held_before - F.col("rows_before") + F.col("rows_after")).collect()
    if changed:
        rows = _at(stored, polls, "left_anti").unionByName(fresh)
        _write_days(rows.where(F.col(DAY_PARTITION).isin([row[0] for row in changed])), path, DAY_PARTITION, MART_LAYOUT[name][1])
    return [(name, *row) for row in changed]


def _replace_days(name: str, new: DataFrame, out_dir: str) -> list[tuple]:
    """Write the days of a stored table whose rows differ from ``new``, the whole table; return them with their row counts."""
    part, cluster = MART_LAYOUT[name]
    day, path = part or DAY_PARTITION, f"{out_dir}/{name}"
    fresh = write_once(new if part else new.withColumn(day, utc_day(TS)), name)
    stored = new.sparkSession.read.parquet(path)
    before, after = (_contents(df, day, new.columns, rows) for df, rows in ((stored, "rows_before"), (fresh, "rows_after")))
    changed = _differing(before, after).collect()
    if not changed:
        return []
    if not all(row[2] for row in changed) or stored.isEmpty():
        # A day that lost all its rows goes only with the table.
        replace_table(fresh.select(*new.columns), path, part, cluster)
    else:
        _write_days(fresh.where(F.col(day).isin([row[0] for row in changed])), path, day, cluster)
    return [(name, *row) for row in changed]


def refresh_tables(spark: SparkSession, snapshots: DataFrame, late: DataFrame, out_dir: str, cfg: PipelineConfig) -> DataFrame:
    """Make the tables that ``mart_build`` wrote to ``out_dir`` equal to a rebuild from ``snapshots``.

    ``late`` holds the rows appended since; ``snapshots`` is the whole history
    with them, and ``cfg`` that of the build.  Station rows are computed anew
    for the late polls and for the poll of a station that follows them, whose
    velocity starts from a late one; other station rows stay as stored.  The
    small tables are computed from the stored station rows and compared day by
    day, since a late poll can also change a day-ago comparison or the
    best-covered hour.  Only days whose rows differ are written; they are
    returned with their row counts.
    """

    def stored(name: str, like: DataFrame) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{name}").select(*like.columns)

    late_polls = write_once(staged_snapshots(late, cfg).select("station_id", TS).distinct(), "late-polls")
    staged = write_once(_at(staged_snapshots(_of_days(snapshots, _days(late_polls)), cfg), late_polls), "late-rows")
    changes = _replace_polls("staged_snapshots", staged, late_polls, out_dir)

    kept = stored("staged_snapshots", staged)
    by_time = Window.partitionBy("station_id").orderBy(TS)
    polls = kept.select("station_id", TS).distinct()
    marked = _at(polls, late_polls).withColumn("late", F.lit(True)).unionByName(_at(polls, late_polls, "left_anti").withColumn("late", F.lit(False)))
    marked = marked.withColumn("moved", F.col("late") | F.lag("late", 1, False).over(by_time))
    # The poll before a moved one is where its velocity starts.
    needed = write_once(marked.withColumn("next_moved", F.lead("moved", 1, False).over(by_time)).where("moved OR next_moved"), "needed-polls")
    moved = needed.where("moved")
    velocity = write_once(_at(station_velocity(_at(kept, needed), cfg), moved), "moved-rows")
    changes += _replace_polls("station_velocity", velocity, moved, out_dir)
    zoned = zoned_stations(velocity, cfg)
    changes += _replace_polls("zoned_stations", zoned, moved, out_dir)

    tables = marts_from_zoned(snapshots, kept, stored("station_velocity", velocity), stored("zoned_stations", zoned), cfg)
    for name in tables.keys() - {"staged_snapshots", "station_velocity", "zoned_stations"}:
        changes += _replace_days(name, tables[name], out_dir)
    return spark.createDataFrame(changes, CHANGES)
