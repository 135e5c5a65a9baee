"""Which fields and value types the raw feed documents carry, so that a changed feed is noticed."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TS = "ingested_at_utc"
_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def document_fields(payload: str | None) -> Counter[tuple[str, str]]:
    """How often each (path, type) occurs in a JSON text; ``("", "invalid")`` if it is none.

    Paths join the keys from the top by ``.``, with ``[]`` for the elements of
    an array.  A text nested deeper than the parser goes counts as invalid.
    """
    try:
        # Whole numbers are read as floats, since only their type matters and they may be very long.
        waiting = [("", json.loads(payload or "", parse_int=float, parse_constant=_no_number))]
    except (ValueError, RecursionError):
        return Counter({("", "invalid"): 1})
    found: Counter[tuple[str, str]] = Counter()
    while waiting:
        path, value = waiting.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", v) for v in value]
    # A key may hold half a surrogate pair, which no text column can.
    readable: Counter[tuple[str, str]] = Counter()
    for (path, kind), n in found.items():
        readable[path.encode("utf-8", "replace").decode(), kind] += n
    return readable


def feed_drift(landed: DataFrame) -> DataFrame:
    """One row per system, feed, path and JSON type found in the landed documents.

    ``documents`` have a value of that type at that path and
    ``documents_without`` are the others of the same system and feed;
    ``occurrences`` counts the values, and the first and last poll that sent
    one are given.  Each document is read once and leaves its task as one small
    row per path, so long station lists are never shuffled.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [document_fields(text) for text in batch.column("payload").to_pylist()]
            rows = batch.select(["system_id", "feed", TS]).take(pa.array([i for i, f in enumerate(fields) for _ in f], pa.int64()))
            paths = pa.array([path for f in fields for path, _ in f], pa.string())
            kinds = pa.array([kind for f in fields for _, kind in f], pa.string())
            counts = pa.array([n for f in fields for n in f.values()], pa.int64())
            yield pa.record_batch([*rows.columns, paths, kinds, counts], names=["system_id", "feed", TS, "path", "json_type", "n"])

    found = landed.select("system_id", "feed", TS, "payload").mapInArrow(
        read, f"system_id string, feed string, {TS} timestamp, path string, json_type string, n long"
    )
    rows = found.groupBy("system_id", "feed", "path", "json_type").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n").alias("occurrences"), F.min(TS).alias("first_seen_utc"), F.max(TS).alias("last_seen_utc")
    )
    total = landed.groupBy(F.col("system_id").alias("system"), F.col("feed").alias("of")).agg(F.count(F.lit(1)).alias("total"))
    joined = rows.join(total, F.col("system_id").eqNullSafe(F.col("system")) & F.col("feed").eqNullSafe(F.col("of")))
    return joined.select(
        "system_id", "feed", "path", "json_type", "documents", (F.col("total") - F.col("documents")).alias("documents_without"),
        "occurrences", "first_seen_utc", "last_seen_utc",
    )
