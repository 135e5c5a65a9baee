"""Dispatch alerts of landed status documents, kept right as documents arrive late.

The table folder holds two Parquet tables, both partitioned by the UTC hour of
the poll.  ``entries`` keeps what every landed document says about a station,
and ``readings`` the readings that follow from it with the alerts they raise.  A
batch adds its entries and then rewrites the hours whose readings they can change:
their own, and those whose velocity may start from them.  Both writes replace
what an earlier try of the same batch wrote, so a stop at any point followed by
a restart leaves the same tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.operators.alerts import alert_rules
from velodock.operators.outcomes import BANK, reading_flow, station_readings
from velodock.operators.staging import staged_snapshots
from velodock.operators.velocity import BIKES, DOCKS, TS
from velodock.schemas import FEED_PAYLOAD_SCHEMA
from velodock.streaming.ingest import status_stream_rows

HOUR = "poll_hour"
_ENTRIES = f"station_id string, {TS} timestamp, {', '.join(f'{c} long' for c in BANK[:-1])}, {BANK[-1]} timestamp, {HOUR} long, batch long"
_READINGS = (
    f"station_id string, {TS} timestamp, {BIKES} long, {DOCKS} long, "
    f"alerts array<struct<alert_type string, alert_severity string, dispatch_priority_score double>>, {HOUR} long"
)


def raised_alerts(readings: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Each reading with the list of alerts it raises by the four alert rules; the list may be empty."""
    raised = [
        F.when(condition, F.struct(F.lit(kind).alias("alert_type"), severity.alias("alert_severity"), score.cast("double").alias("dispatch_priority_score")))
        for kind, condition, severity, score in alert_rules()
    ]
    return reading_flow(readings, cfg).select("station_id", TS, BIKES, DOCKS, F.array_compact(F.array(*raised)).alias("alerts"))


def _poll_hour():
    return F.floor(F.unix_seconds(TS) / 3600).alias(HOUR)


def _replace_parts(df: DataFrame, path: str, *parts: str) -> None:
    """Replace the partitions that ``df`` has rows for and leave the others."""
    laid = df.repartitionByRange(*parts, "station_id").sortWithinPartitions(*parts, "station_id")
    laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _correct(landed: DataFrame, batch: int, information: DataFrame, table_path: str, cfg: PipelineConfig) -> None:
    """Add the documents of one batch and rewrite the hours whose alerts they can change."""
    spark, entries = landed.sparkSession, f"{table_path}/entries"
    staged = staged_snapshots(status_stream_rows(landed, information, cfg.low_stock_threshold), cfg)
    fresh = staged.select("station_id", TS, *BANK, _poll_hour(), F.lit(batch).cast("long").alias("batch")).distinct()
    _replace_parts(fresh, entries, HOUR, "batch")
    known = spark.read.schema(_ENTRIES).parquet(entries)
    changed = {row[HOUR] for row in known.where(F.col("batch") == batch).select(HOUR).distinct().collect()}
    if not changed:
        return
    # A velocity reaches back at most this many hours.
    reach = range(cfg.max_velocity_gap_minutes // 60 + 2)
    stale = {hour + step for hour in changed for step in reach}
    needed = known.where(F.col(HOUR).isin({hour - step for hour in stale for step in reach}))
    readings = raised_alerts(station_readings(needed), cfg).select("*", _poll_hour())
    _replace_parts(readings.where(F.col(HOUR).isin(stale)), f"{table_path}/readings", HOUR)


def live_alerts(
    spark: SparkSession,
    landing_path: str,
    information: DataFrame,
    table_path: str,
    checkpoint_path: str,
    cfg: PipelineConfig | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raise the alerts of every landed file not yet seen, then stop; return the alerts of all files so far.

    ``landing_path`` holds Parquet files of landed documents in any order.  A
    document that lands late gets its own alerts, and the readings after it
    take their velocities, and the alerts that depend on them, from it.  A
    document landed twice adds nothing.  However the documents arrive and
    wherever the stream stops, the same table results.
    """
    whole = replace(cfg or PipelineConfig(), lookback_days=None)
    for name, schema, parts in (("entries", _ENTRIES, (HOUR, "batch")), ("readings", _READINGS, (HOUR,))):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*parts).parquet(f"{table_path}/{name}")
    reader = spark.readStream.schema(FEED_PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing_path)
        .writeStream.foreachBatch(lambda landed, batch: _correct(landed, batch, information, table_path, whole))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_live_alerts(spark, table_path)


def read_live_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per reading and alert that it raises now."""
    readings = spark.read.schema(_READINGS).parquet(f"{table_path}/readings")
    return readings.select("station_id", TS, F.inline("alerts"), BIKES, DOCKS)
