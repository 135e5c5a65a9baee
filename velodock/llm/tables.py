"""Reading corpus tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.workspace import new_run_dir

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Largest number of rows of a side that is sent whole to every task.
BROADCAST_ROWS = 100_000

#: Bytes of a batch of rows sent to a Python worker, beyond which the next batch starts;
#: larger where a worker joins the texts of a batch to blocks, so that the blocks fill.
BATCH_BYTES, BLOCK_BATCH_BYTES = 4 << 20, 64 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def row_batches(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> Iterator[None]:
    """Send rows to Python workers in batches of about ``batch_bytes`` in the jobs started inside.

    A batch is held several times over, in the executor and in its worker, so
    its size decides how much memory an executor needs beside its heap.  A
    longer text is a batch of its own.  The session's own setting returns after.
    """
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(batch_bytes))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own running tasks.  The files stay until the owner
    of the scratch folder clears it, since results are read lazily from them.
    """
    path = new_run_dir(df.sparkSession, name)
    with row_batches(df.sparkSession, batch_bytes):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """Send ``df`` whole to every task when its counted rows are few; else leave the join to Spark."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have, whatever the letter case."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name
