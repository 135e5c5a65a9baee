"""Packing documents into training batches with little padding.

Documents are padded to the length of their bucket.  The bucket lengths are
the ones that waste least over the whole corpus, found by dynamic programming
over the histogram of lengths; batches of a fixed token budget are then filled
inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodock.llm.tables import stored, word_count

#: Lengths up to this are told apart exactly; longer ones to one part in FINE / 2.
FINE = 1024
#: About this many documents are numbered together when batches are formed.
GROUP_DOCS = 20_000


def length_step(length: Column) -> Column:
    """The length rounded up to a step of the histogram, which so stays bounded for any text length."""
    octave = F.floor(F.log2(F.greatest(length - 1, F.lit(1)).cast("double"))) - int(np.log2(FINE)) + 1
    step = F.pow(F.lit(2.0), F.greatest(octave, F.lit(0))).cast("long")
    return (F.ceil(length / step) * step).cast("long")


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` bucket lengths with the least padding over a histogram of distinct lengths.

    Dynamic programming: the best split of the first ``j`` lengths into ``k``
    buckets extends the best split of some shorter prefix into ``k - 1``.  A
    bucket costs its documents times its longest length.
    """
    order = np.argsort(lengths)
    lengths, counts = lengths[order].astype(float), counts[order].astype(float)
    n, docs = len(lengths), np.concatenate(([0.0], np.cumsum(counts)))
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        nearest, fresh = np.zeros(n + 1, int), np.full(n + 1, np.inf)
        for j in range(1, n + 1):
            tried = cost[:j] + (docs[j] - docs[:j]) * lengths[j - 1]
            nearest[j] = int(np.argmin(tried))
            fresh[j] = tried[nearest[j]]
        cuts.append(nearest)
        cost = fresh
    ends, at = [], n
    for nearest in reversed(cuts):
        ends.append(int(lengths[at - 1]))
        at = nearest[at]
    return sorted(ends)


def packed_batches(docs: DataFrame, buckets: int = 16, token_budget: int = 65_536, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, bucket_length, batch_id, slot) for every row of ``docs``.

    Tokens are words; a null or empty text has none and goes to a bucket of
    length at least 1.  A batch holds documents of one bucket, each padded to
    ``bucket_length``, and at most ``token_budget`` tokens with padding; a
    document longer than the budget is a batch of its own, uncut.  ``slot``
    counts from 0 within the batch.  Repeated rows are packed like others.
    """
    sized = docs.select(F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("n_tokens"))
    sized = stored(sized.withColumn("step", F.greatest(length_step(F.col("n_tokens")), F.lit(1))), "document-lengths")
    histogram = sized.groupBy("step").agg(F.count("*").alias("n"), F.max("n_tokens").alias("longest")).toPandas()
    if histogram.empty:
        return sized.select("id", "n_tokens", F.col("step").alias("bucket_length"), F.lit("").alias("batch_id"), F.lit(0).alias("slot"))
    steps = np.maximum(histogram["longest"].to_numpy(), 1)
    ends = best_lengths(steps, histogram["n"].to_numpy(), buckets)
    # Bucket lengths are longest lengths of steps, so no step is split between buckets.
    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= end, F.lit(end).cast("long")) for end in ends])
    fill = {end: int(histogram["n"][(steps <= end) & (steps > low)].sum()) for low, end in zip([0, *ends], ends)}
    groups = F.coalesce(*[F.when(F.col("bucket_length") == end, F.lit(-(-n // GROUP_DOCS)).cast("long")) for end, n in fill.items()])
    group = F.pmod(F.xxhash64("id", "row"), groups)
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("bucket_length")))
    placed = sized.select("id", "n_tokens", bucket.alias("bucket_length"), F.monotonically_increasing_id().alias("row")).withColumn("group", group)
    number = F.row_number().over(Window.partitionBy("bucket_length", "group").orderBy("id", "row")) - 1
    batch = F.concat_ws("-", "bucket_length", "group", F.floor(number / per_batch))
    return placed.select("id", "n_tokens", "bucket_length", batch.alias("batch_id"), (number % per_batch).cast("int").alias("slot"))
