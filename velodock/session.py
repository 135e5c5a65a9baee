"""A SparkSession configured for the pipeline."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "velodock") -> SparkSession:
    """Session with UTC time, adaptive execution and no web UI.

    Adaptive execution re-plans at runtime from measured sizes: it coalesces
    small shuffle partitions, splits skewed join partitions, and turns a
    join into a broadcast only once a side is measured under the threshold.
    The configured number of shuffle partitions stays unless one is given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
