"""Writing the history, per-poll exports, raw archives and derived tables.

Files of the history hold ranges of stations within a day, so Parquet min/max
statistics let a reader of one station skip most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velodock.functions import utc_day, utc_stamp
from velodock.schemas import FEED_PAYLOAD_SCHEMA, SNAPSHOT_COLUMNS
from velodock.operators.staging import DAY_PARTITION

TS = "ingested_at_utc"
# Timestamp text with microseconds, so JSON archives round-trip exactly.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def append_snapshots(df: DataFrame, path: str, dry_run: bool = False) -> int:
    """Append snapshot rows to the history at ``path``; return the row count.

    The table is partitioned by the UTC day of the poll and grouped by
    station within each day.  A dry run only counts; an empty batch writes
    no files.  Appending twice appends twice.
    """
    return df.count() if dry_run else _write_days(df, path, "append")


def new_history(df: DataFrame, path: str) -> int:
    """Write snapshot rows as a new history, laid out like an appended one; return the row count.

    Rows equal in all columns are written once.  They are found among the rows
    that are dealt out for writing anyway, so each row moves a single time.
    There must be nothing at ``path`` yet.
    """
    return _write_days(df, path, "error", once=True)


def _write_days(df: DataFrame, path: str, mode: str, once: bool = False) -> int:
    batch = df.select(*SNAPSHOT_COLUMNS)
    if batch.isEmpty():
        return 0
    seen = Observation("history")
    order = [DAY_PARTITION, "station_id", TS]
    # The time splits a station that holds much of a day over several files.
    dealt = batch.withColumn(DAY_PARTITION, utc_day(TS)).repartitionByRange(*order)
    out = (dealt.distinct() if once else dealt).sortWithinPartitions(*order)
    out.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).partitionBy(DAY_PARTITION).parquet(path)
    return int(seen.get["rows"])


def export_snapshots(df: DataFrame, path: str) -> DataFrame:
    """Write each poll's rows to its own folder named by its compact UTC stamp.

    Folders are ``stamp=<yyyyMMdd'T'HHmmss'Z'>`` under ``path``; reading one
    back gives that poll's rows with the 21 snapshot columns.  Exporting a
    poll again replaces its folder and leaves other polls alone.  Returns one
    row per poll: time, stamp and row count.

    Rows are dealt out by poll and station first: stored files are small for
    their rows, and a task that sorted all rows of one would need far more
    memory than the file has bytes, and add a file to every poll's folder.
    """
    stamped = df.select(*SNAPSHOT_COLUMNS).withColumn("stamp", utc_stamp(TS))
    (
        stamped.repartitionByRange("stamp", "station_id")
        .sortWithinPartitions("stamp", "station_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stamp")
        .parquet(path)
    )
    # The folder may hold earlier polls, which are not part of this export.
    return stamped.groupBy(TS, "stamp").agg(F.count(F.lit(1)).alias("rows"))


def archive_payloads(landed: DataFrame, path: str) -> DataFrame:
    """Archive landed raw documents as JSON lines, by feed and UTC day.

    Payloads are kept as text, byte for byte, unparsable ones included.  A
    document whose key is in the archive already is not written again, and
    nothing archived is ever replaced.  Only the days of the new documents are
    looked up, so a run costs the same however long the archive is.  Returns
    how many of ``landed`` the archive now holds for each feed.
    """
    fresh = landed.dropDuplicates(["object_key"]).withColumn(DAY_PARTITION, utc_day(TS))
    days = [str(row[0]) for row in fresh.select(DAY_PARTITION).distinct().collect()]
    written = fresh
    if days:
        try:
            known = read_archive(landed.sparkSession, path, f"feed=*/{DAY_PARTITION}={{{','.join(days)}}}")
            written = fresh.join(known.select("object_key"), "object_key", "left_anti")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    (
        written.select(*[f.name for f in FEED_PAYLOAD_SCHEMA.fields], DAY_PARTITION)
        .sortWithinPartitions("feed", TS)
        .write.mode("append")
        .partitionBy("feed", DAY_PARTITION)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )
    return fresh.groupBy("feed").agg(F.count(F.lit(1)).alias("documents"))


def read_archive(spark: SparkSession, path: str, parts: str = "") -> DataFrame:
    """Landed documents as kept by ``archive_payloads``; ``parts`` is a pattern of the folders to read, by default all."""
    return (
        spark.read.schema(FEED_PAYLOAD_SCHEMA)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("basePath", path)
        .json(f"{path}/{parts}" if parts else path)
        .select(*[f.name for f in FEED_PAYLOAD_SCHEMA.fields])
    )


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: str | Column | None = None,
    cluster_by: Sequence[str] = (),
    partition_name: str = DAY_PARTITION,
) -> tuple[int, str]:
    """Replace the table at ``path`` with ``df``; return (rows, partition column).

    ``partition_by`` defaults to the UTC day of ``ingested_at_utc``; a
    column name partitions by that column.  The row count is observed during
    the write itself.  An empty input leaves an empty table with the input's
    schema.
    """
    if partition_by is None:
        part = utc_day(TS)
    elif isinstance(partition_by, str):
        part, partition_name = F.col(partition_by), partition_by
    else:
        part = partition_by
    laid = df.withColumn(partition_name, part)
    seen = Observation("table")
    observed = laid.observe(seen, F.count(F.lit(1)).alias("rows"))
    # Static mode also clears partitions that the new rows lack, whatever the session's setting.
    whole = {"partitionOverwriteMode": "static"}
    observed.sortWithinPartitions(partition_name, *cluster_by).write.mode("overwrite").options(**whole).partitionBy(
        partition_name
    ).parquet(path)
    rows = int(seen.get["rows"])
    if rows == 0:
        df.sparkSession.createDataFrame([], laid.schema).write.mode("overwrite").parquet(path)
    return rows, partition_name


def write_mart(
    df: DataFrame,
    path: str,
    partition_by: str | Column | None = None,
    cluster_by: Sequence[str] = (),
    partition_name: str = DAY_PARTITION,
) -> DataFrame:
    """Fully rebuild the table at ``path`` with its partition and cluster layout.

    Afterwards the table holds exactly ``df``'s rows, never older ones.
    Returns rows per partition value (as text), read back from the new table.
    """
    _, name = replace_table(df, path, partition_by, cluster_by, partition_name)
    back = df.sparkSession.read.parquet(path)
    return back.groupBy(F.col(name).cast("string").alias("partition_value")).agg(F.count(F.lit(1)).alias("rows"))


def read_mart(spark: SparkSession, path: str, like: DataFrame, partition_name: str = DAY_PARTITION) -> DataFrame:
    """A table written by ``write_mart``, with the columns of ``like``."""
    return spark.read.parquet(path).select(*like.columns)
