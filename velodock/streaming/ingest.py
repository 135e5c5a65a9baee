"""Streaming ingestion: landed status files to the validated history.

Every landed file is picked up once: the file source records what it has
read in the checkpoint, and the file sink commits each micro-batch
atomically in its own log, so a stop at any point followed by a restart
neither loses nor repeats rows.  Each document is one row, so parsing,
the required-field check, the stream-static join with station information
and validation are all stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.functions import utc_day
from velodock.operators.snapshots import is_valid_row
from velodock.schemas import FEED_PAYLOAD_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from velodock.sources.feeds import STATUS_FEED, accepted_status_rows, conform_snapshot, enrich_status
from velodock.operators.staging import DAY_PARTITION


def status_stream_rows(landed: DataFrame, information: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Valid snapshot rows of landed status documents, enriched with the
    static station information; works on a stream or a batch alike."""
    entries = accepted_status_rows(landed.filter(F.col("feed") == STATUS_FEED))
    rows = conform_snapshot(enrich_status(entries, information), threshold)
    return rows.filter(is_valid_row()).select(*SNAPSHOT_COLUMNS)


def stream_ingest(
    spark: SparkSession,
    landing_path: str,
    information: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    threshold: float = 0.10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landed file not yet ingested, then stop.

    ``landing_path`` holds Parquet files of landed documents.  Rows are
    appended to the Parquet table at ``sink_path``, partitioned by UTC day.
    Returns the whole table at ``sink_path`` after the run.
    """
    reader = spark.readStream.schema(FEED_PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(landing_path)
    rows = status_stream_rows(landed, information, threshold).withColumn(DAY_PARTITION, utc_day("ingested_at_utc"))
    query = (
        rows.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy(DAY_PARTITION)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_stream_sink(spark, sink_path)


def read_stream_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """The rows committed to a streaming sink, in snapshot column order."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(sink_path).select(*SNAPSHOT_COLUMNS)
