"""Embedding columns as packed vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def vector_type(df: DataFrame, vector_col: str) -> type:
    """Numpy type that holds the column's numbers exactly."""
    return np.float32 if isinstance(df.schema[vector_col].dataType.elementType, T.FloatType) else np.float64


def vector_width(df: DataFrame, vector_col: str) -> int:
    """The most frequent length of the column's vectors, the smaller of equally frequent ones; 1 if there are none."""
    sizes = df.select(F.size(vector_col).alias("width")).where("width > 0").groupBy("width").count()
    row = sizes.orderBy(F.desc("count"), "width").first()
    return row["width"] if row else 1


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, width: int | None = None) -> DataFrame:
    """(id, vector) of the vectors that can be compared, packed as bytes.

    Null ids and vectors that are null, zero or hold null or non-finite
    numbers are left out, as are lengths other than ``width``, by default the
    table's most frequent.  Of rows that repeat an id, one is used.
    """
    kind = vector_type(df, vector_col)
    read = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where("id is not null and size(v) > 0")
    width = width or vector_width(df, vector_col)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("v").flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)
            fine = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            rows = [v.tobytes() for v in vectors[fine]]
            yield pa.record_batch([batch.column("id").filter(pa.array(fine)), pa.array(rows, pa.binary())], names=["id", "vector"])

    packed = read.where(F.size("v") == width).mapInArrow(pack, "id long, vector binary")
    return packed.groupBy("id").agg(F.min("vector").alias("vector"))


def unpack_vectors(rows: list[bytes], kind: type) -> np.ndarray:
    """Packed vectors as the rows of a matrix in double precision."""
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1).astype(np.float64)


def sorted_once(entries: Column) -> Column:
    """The entries of an array in ascending order, equal ones once.

    Equal entries are neighbours after sorting; ``array_distinct`` would compare
    every two structs.
    """
    # The array of one array gives the sorted entries a name, so that they are sorted once.
    each = F.transform(F.array(F.sort_array(entries)), lambda ordered: F.filter(ordered, lambda x, i: (i == 0) | (x != F.get(ordered, i - 1))))
    return each[0]
