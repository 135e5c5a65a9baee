"""Ingestion runs: landed status documents to validated history rows.

* ``scheduled_ingest`` appends every valid row of the landed documents and
  quarantines the rest with reasons.
* ``triggered_ingest`` does the same on demand and reports per-document
  run statistics; a dry run only counts.
* ``replay_ingest`` re-runs ingestion from the raw archive.
* ``local_extract_run`` validates polls, reports them and exports each
  poll's valid rows.
* ``repair_history`` fills missing station information of a history, drops
  repeated rows and quarantines what stays invalid.

The checked rows of documents are written once to the shared scratch folder;
every output of a run reads them from there, so documents are parsed and joined
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.functions import utc_day
from velodock.operators.snapshots import (
    critical_station_lists,
    emptiest_stations,
    failed_columns,
    fullest_stations,
    is_valid_row,
)
from velodock.operators.stations import fill_station_information
from velodock.schemas import SNAPSHOT_COLUMNS
from velodock.sources.feeds import enriched_snapshots, missing_feed_columns
from velodock.sources.history import read_snapshots
from velodock.sources.sinks import append_snapshots, export_snapshots, new_history, read_archive
from velodock.workspace import write_once

TS = "ingested_at_utc"
DOC = ("object_key", "system_id")


def _checked_rows(landed: DataFrame, threshold: float) -> DataFrame:
    rows = enriched_snapshots(landed, threshold, keep=DOC)
    return write_once(rows.withColumn("_valid", is_valid_row()), "checked-rows")


def _quarantine_rows(rejected_rows: DataFrame, path: str) -> None:
    rows = rejected_rows.withColumn("failed_columns", failed_columns()).withColumn(
        "reason", F.concat(F.lit("invalid: "), F.array_join("failed_columns", ", "))
    )
    rows.withColumn("ingest_date", utc_day(TS)).write.mode("append").partitionBy("ingest_date").parquet(f"{path}/rows")


def quarantine(rejected_rows: DataFrame, rejected_docs: DataFrame, path: str) -> None:
    """Append rejected rows (with failed columns and a reason) and rejected
    documents (with the missing fields) under ``path``."""
    _quarantine_rows(rejected_rows, path)
    docs = rejected_docs.groupBy("object_key", "feed").agg(F.sort_array(F.collect_list("field")).alias("missing_fields"))
    docs.write.mode("append").parquet(f"{path}/documents")


def scheduled_ingest(
    landed: DataFrame, history_path: str, quarantine_path: str, threshold: float = 0.10
) -> DataFrame:
    """Append the valid snapshot rows of the landed status documents to the
    history; quarantine invalid rows and rejected documents.

    Returns exactly the appended rows, in snapshot column order.
    """
    checked = _checked_rows(landed, threshold)
    valid = checked.filter("_valid").select(*SNAPSHOT_COLUMNS)
    append_snapshots(valid, history_path)
    quarantine(checked.filter("NOT _valid").select(*DOC, *SNAPSHOT_COLUMNS), missing_feed_columns(landed), quarantine_path)
    return valid


def triggered_ingest(
    landed: DataFrame, history_path: str, log_path: str, dry_run: bool = False, threshold: float = 0.10
) -> DataFrame:
    """Per accepted status document: entries fetched, valid, rejected, written
    and the low-stock counts; appends the valid rows unless ``dry_run``.

    Side outputs under ``log_path``: the low-stock station ids of each
    document, and every rejected document as a failed run.
    """
    checked = _checked_rows(landed, threshold)
    valid = F.col("_valid")
    stats = checked.groupBy(*DOC, TS).agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & F.col("is_critically_low_bikes")).alias("critical_bikes"),
        F.count_if(valid & F.col("is_critically_low_docks")).alias("critical_docks"),
    )
    stats = stats.select(
        *DOC,
        TS,
        "fetched",
        "valid",
        (F.col("fetched") - F.col("valid")).alias("rejected"),
        (F.lit(0) if dry_run else F.col("valid")).cast("long").alias("written"),
        "critical_bikes",
        "critical_docks",
    )
    if not dry_run:
        append_snapshots(checked.filter(valid).select(*SNAPSHOT_COLUMNS), history_path)
        critical_station_lists(checked.filter(valid), key="object_key").write.mode("append").parquet(
            f"{log_path}/low_stock"
        )
        failed = missing_feed_columns(landed).filter(F.col("feed") == "station_status")
        failed.groupBy("object_key").agg(F.sort_array(F.collect_list("field")).alias("missing_fields")).withColumn(
            "status", F.lit("failed")
        ).write.mode("append").parquet(f"{log_path}/failed_runs")
    return stats


def replay_ingest(
    spark: SparkSession, archive_path: str, history_path: str, quarantine_path: str, threshold: float = 0.10
) -> DataFrame:
    """Rebuild history rows from the raw archive, as scheduled ingestion of
    those documents appends them; the archive is only read."""
    return scheduled_ingest(read_archive(spark, archive_path), history_path, quarantine_path, threshold)


def local_extract_run(landed: DataFrame, out_dir: str, k: int = 5, threshold: float = 0.10) -> DataFrame:
    """Validate each accepted status document as a poll, export its valid rows
    by UTC stamp, write its emptiest and fullest stations, and return the
    per-poll summary keyed by document."""
    valid = _checked_rows(landed, threshold).filter("_valid")
    export_snapshots(valid.select(*SNAPSHOT_COLUMNS), f"{out_dir}/export")
    emptiest_stations(valid, k, key="object_key").write.mode("overwrite").parquet(f"{out_dir}/emptiest")
    fullest_stations(valid, k, key="object_key").write.mode("overwrite").parquet(f"{out_dir}/fullest")
    return valid.groupBy("object_key", TS).agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(~F.col("is_installed") | ~F.col("is_renting")).alias("offline"),
        F.count_if(F.col("is_critically_low_bikes")).alias("low_bikes"),
        F.count_if(F.col("is_critically_low_docks")).alias("low_docks"),
    )


def repair_history(history: DataFrame, versions: DataFrame, history_path: str, quarantine_path: str) -> DataFrame:
    """Write the repaired history to ``history_path``, a new folder, by UTC day; return its rows.

    Missing station information is filled in first, then repeated rows count
    once, and rows that stay invalid go to ``quarantine_path`` with reasons.
    Repairing the result again changes nothing.
    """
    filled = fill_station_information(history, versions)
    written = new_history(filled.where(is_valid_row()), history_path)
    _quarantine_rows(filled.where(~is_valid_row()).distinct(), quarantine_path)
    return read_snapshots(history.sparkSession, history_path).select(*SNAPSHOT_COLUMNS) if written else filled.limit(0)
