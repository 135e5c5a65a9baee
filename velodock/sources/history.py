"""Reading stored tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velodock.schemas import FEED_PAYLOAD_SCHEMA, INFO_VERSION_SCHEMA, SNAPSHOT_SCHEMA


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot history at ``path`` (a Parquet file or table folder)."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def read_feed_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw feed documents at ``path``."""
    return spark.read.schema(FEED_PAYLOAD_SCHEMA).parquet(path)


def read_info_versions(spark: SparkSession, path: str) -> DataFrame:
    """Flattened station information per fetch at ``path``."""
    return spark.read.schema(INFO_VERSION_SCHEMA).parquet(path)
