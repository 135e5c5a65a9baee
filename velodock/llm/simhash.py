"""SimHash near-duplicates: fingerprints of word shingles, linked through BK-trees.

Fingerprints that differ in at most ``r`` of 64 bits agree on at least one of
``r + 1`` bit fields, so each distinct fingerprint goes to one shard per
field, keyed by the field's value.  Each shard holds a BK-tree, whose children
are keyed by their distance to the parent, and a search follows only the edges
that the triangle inequality leaves open.  A shard beyond a set size, as a
huge group of near copies makes, is linked through bit neighbourhoods instead
(see ``_crowded_links``), which finds the same links in small groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from velodock.functions.graph import component_labels
from velodock.llm.tables import stored, unused_name
from velodock.llm.words import IS_SPACE, LOWER, text_pieces, word_spans

#: Shards with more distinct fingerprints than this are linked through bit neighbourhoods.
SHARD_SIZE = 256


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """64-bit SimHash of each text as a signed integer; zero for a text without words."""
    out = np.zeros(len(texts), np.uint64)
    for first, end, data, offsets in text_pieces(texts):
        data = LOWER[data]
        starts, ends, firsts = word_spans(data, offsets)
        # The words again, joined by one space each.
        at = np.concatenate(([0], np.cumsum(ends - starts + 1)))
        joined = np.full(int(at[-1]), 0x20, np.uint8)
        inside = np.ones(len(joined), bool)
        inside[at[1:] - 1] = False
        joined[inside] = data[~IS_SPACE[data]]
        raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
        for k in range(end - first):
            low, high = int(firsts[k]), int(firsts[k + 1])
            if low == high:
                continue
            heads = at[low : max(low + 1, high - shingle + 1)].tolist()
            tails = (at[min(high, low + shingle) : high + 1] - 1).tolist()
            hashes = np.array([digest(raw[a:b], 42) for a, b in zip(heads, tails)], np.uint64)
            ones = np.zeros(64, np.int64)
            for i in range(0, len(hashes), 1 << 16):
                part = hashes[i : i + (1 << 16)].astype(">u8")
                ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            out[first + k] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
    return out.view(np.int64)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column: A-Z lower-cased, word shingles joined by a space, XXH64 with seed 42."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle))

    return simhash(text)


class BKTree:
    """Integers by Hamming distance: a child hangs on the edge of its distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        waiting = [self.root] if self.root else []
        while waiting:
            held, children = waiting.pop()
            distance = (held ^ value).bit_count()
            if distance <= radius:
                yield held
            waiting += [child for edge, child in children.items() if abs(edge - distance) <= radius]


def _fields(parts: int) -> list[tuple[int, int]]:
    """(shift, mask) of equal bit fields that cover 64 bits."""
    cuts = [64 * i // parts for i in range(parts + 1)]
    return [(low, (1 << (high - low)) - 1) for low, high in zip(cuts, cuts[1:])]


def _shard_links(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect a shard's fingerprints: one for each two classes that a search finds to touch."""
    tree, parent = BKTree(), {}

    def top(value: int) -> int:
        while parent[value] != value:
            parent[value] = value = parent[parent[value]]
        return value

    for value in members:
        parent[value] = value
        for found in tree.within(value, radius):
            if (low := top(found)) != (high := top(value)):
                parent[high] = low
                yield found, value
        tree.add(value)


def _tree_links(shards: DataFrame, radius: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for members in batch.column("members").to_pylist() for link in _shard_links(members, radius)]
            ends = zip(*links) if links else ((), ())
            yield pa.record_batch([pa.array(end, pa.int64()) for end in ends], names=["a", "b"])

    return shards.mapInArrow(search, "a long, b long")


def _crowded_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links of fingerprints in crowded shards, without comparing them pair by pair.

    Two fingerprints within ``radius`` bits share a point at most half that
    far, rounded up, from each.  All that share such a point are linked to the
    smallest of them.  For an odd radius the points of one side are a bit
    nearer, so that no link is longer than the radius.
    """
    near, far = radius // 2, radius - radius // 2

    def masks(flips: int) -> list[int]:
        found = [sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(range(64), n)]
        return [m - (1 << 64) if m >> 63 else m for m in found]

    def around(flips: int) -> DataFrame:
        mask = F.explode(F.array(*[F.lit(m).cast("long") for m in masks(flips)]))
        return prints.select("print", mask.alias("mask")).select("print", F.expr("print ^ mask").alias("point"))

    least = around(near).groupBy("point").agg(F.min("print").alias("a"))
    if near == far:
        return around(near).join(stored(least, "points"), "point").select("a", F.col("print").alias("b"))
    return around(near).join(around(far).withColumnRenamed("print", "b"), "point").select(F.col("print").alias("a"), "b")


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other."""
    fields = _fields(radius + 2)
    # Two fields kept of radius + 2: at most ``radius`` can differ, so two agree.
    keys = [
        F.struct(F.lit(i).cast("byte").alias("field"), F.xxhash64(*[F.expr(f"shiftrightunsigned(print, {s}) & {m}L") for s, m in pair]).alias("value"))
        for i, pair in enumerate(combinations(fields, 2))
    ]
    sharded = prints.select("print", F.explode(F.array(*keys)).alias("shard"))
    sizes = sharded.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
    sizes = stored(sizes, "shards")
    shared = sharded.join(sizes, "shard")
    trees = shared.where(F.col("n") <= SHARD_SIZE).groupBy("shard").agg(F.collect_list("print").alias("members"))
    crowded = shared.where(F.col("n") > SHARD_SIZE).select("print").distinct()
    return _tree_links(trees.select("members"), radius).union(_crowded_links(crowded, radius))


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, print, root, component_id) of every row: groups of documents whose fingerprints are linked.

    Fingerprints at most ``radius`` bits apart are linked, and
    ``component_id`` is the smallest id reachable; ``root`` names the group.  Null and empty texts have
    fingerprint zero and group like any other.  Repeated rows are returned as
    often as they come; a null id never is the smallest, so a group has a null
    component only if all its ids are null.  An empty table gives no rows.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("print")), "prints")
    first = stored(marked.groupBy("print").agg(F.min("id").alias("first")), "distinct-prints")
    labels = component_labels(near_links(first.select("print"), radius))
    rooted = first.join(labels.withColumnRenamed("node", "print"), "print", "left")
    rooted = stored(rooted.select("print", "first", F.coalesce("label", "print").alias("root")), "rooted-prints")
    least = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    by_print = stored(rooted.join(least, "root").select("print", "root", "component_id"), "print-components")
    return marked.join(by_print, "print").select("id", "print", "root", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    A document stored in several rows stays once.  If all ids of a group are
    null, one of its rows stays.
    """
    groups = simhash_groups(docs, shingle, radius, id_col, text_col)
    keeper, mark = unused_name(docs, "simhash_keeper"), unused_name(docs, "simhash_print")
    named = groups.where("id = component_id").groupBy(F.col("id").alias(keeper)).agg(F.count("*").alias("n"))
    named = stored(named, "kept-documents")
    # The kept ids grow with the corpus, so they are dealt out with the documents at any size.
    kept = docs.join(named.select(keeper).hint("shuffle_hash"), F.col(id_col) == F.col(keeper), "left_semi")
    if not named.where("n > 1").isEmpty():
        kept = kept.dropDuplicates([id_col])
    nameless = groups.where("component_id is null").groupBy("root").agg(F.min("print").alias(mark))
    if not nameless.isEmpty():
        rows = docs.where(F.col(id_col).isNull()).withColumn(mark, fingerprint(F.col(text_col), shingle))
        kept = kept.unionByName(rows.join(nameless.select(mark), mark, "left_semi").dropDuplicates([mark]).drop(mark))
    return kept
