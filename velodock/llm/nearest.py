"""Nearest neighbours by inner product, from balanced posting lists.

Vectors lie in lists around centroids; one near the boundary between lists is
kept in each of them.  A query walks a neighbour graph of the centroids, held
in memory, and reads the lists whose centroids are nearly as close as the
closest.  An extra coordinate turns the largest inner product into the smallest
distance, so vectors of any length can be indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.llm.tables import stored
from velodock.llm.vectors import sorted_once, unpack_vectors, usable_vectors, vector_type, vector_width

#: Vectors that the centroids are fitted to at most, the ones with the smallest hashes.
FIT_VECTORS = 20_000
#: Vectors of a list, and how many a task compares with one group of queries.
LIST_VECTORS, PART_VECTORS = 1024, 4096


def balanced_centroids(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` (a power of two) equally large clusters, by repeated halving."""
    groups = [vectors]
    while len(groups) < lists:
        halves = []
        for group in groups:
            ends = np.random.default_rng(len(group)).choice(len(group), 2, replace=False)
            low, high = group[ends]
            for _ in range(6):
                order = np.argsort(group @ (high - low), kind="stable")
                halved = group[order[: len(group) // 2]], group[order[len(group) // 2 :]]
                low, high = halved[0].mean(axis=0), halved[1].mean(axis=0)
            halves += halved
        groups = halves
    return np.stack([group.mean(axis=0) for group in groups])


class CentroidGraph:
    """Centroids linked to their nearest ones, searched best first."""

    def __init__(self, centroids: np.ndarray, degree: int = 16) -> None:
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.near = np.stack([np.argsort(squares - 2 * centroids @ c, kind="stable")[1 : degree + 1] for c in centroids])
        self.near = [set(row.tolist()) for row in self.near]
        for i, row in enumerate([*self.near]):
            for j in [*row]:
                self.near[j].add(i)
        # A ring through all centroids keeps every one reachable.
        for i in range(len(centroids)):
            self.near[i].add((i + 1) % len(centroids))
        self.links = [np.array(sorted(row)) for row in self.near]

    def search(self, query: np.ndarray, ratio: float) -> list[int]:
        """Centroids at most ``ratio`` times as far from ``query`` as the closest found.

        The walk goes on from a centroid while it is within the square of the
        ratio, so that it crosses small gaps.
        """
        seen = np.zeros(len(self.centroids), bool)
        seen[0] = True
        first = float(np.linalg.norm(self.centroids[0] - query))
        waiting, found, closest = [(first, 0)], [(first, 0)], first
        while waiting:
            distance, at = heapq.heappop(waiting)
            if distance > closest * ratio * ratio:
                break
            fresh = self.links[at][~seen[self.links[at]]]
            seen[fresh] = True
            for d, i in zip(np.linalg.norm(self.centroids[fresh] - query, axis=1).tolist(), fresh.tolist()):
                heapq.heappush(waiting, (d, i))
                found.append((d, i))
                closest = min(closest, d)
        return [i for d, i in found if d <= closest * ratio]


def _best(queries: list[dict], held: list[dict], kind: type, k: int) -> Iterator[tuple[int, list[int], list[float]]]:
    """The ``k`` held vectors with the largest inner products for each query; ties go to smaller ids."""
    ids, vectors = np.array([h["id"] for h in held]), unpack_vectors([h["vector"] for h in held], kind)
    asked = unpack_vectors([q["vector"] for q in queries], kind)
    scores = asked @ vectors.T
    for row, query, name in zip(scores, asked, (q["id"] for q in queries)):
        row[ids == name] = -np.inf
        n = min(k, int((row > -np.inf).sum()))
        if not n:
            continue
        least = np.partition(row, len(row) - n)[len(row) - n]
        # Products summed in one fixed order are equal for equal vectors, wherever they are kept.
        near = np.flatnonzero((row >= least - 1e-9 * max(1.0, abs(least))) & (row > -np.inf))
        exact = (vectors[near] * query).sum(axis=1)
        order = np.lexsort((ids[near], -exact))[:n]
        yield int(name), ids[near[order]].tolist(), exact[order].tolist()


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    ratio: float = 1.1,
    boundary: float = 1.03,
    copies: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` vectors with the largest inner product for each query.

    Both tables have the same two columns; a query's own id is no candidate.
    A vector joins up to ``copies`` lists whose centroids are at most
    ``boundary`` times as far as its nearest, and a query reads the lists
    within ``ratio`` of the closest.  Vectors that are null, zero or hold
    null or non-finite numbers take no part, nor do those whose length is not
    the most frequent one of ``vectors``.  Scores are in double precision.
    """
    kind = vector_type(vectors, vector_col)
    width = vector_width(vectors, vector_col)
    held = stored(usable_vectors(vectors, id_col, vector_col, width), "vectors")
    asked = usable_vectors(queries, id_col, vector_col, width)
    n = held.count()
    fitted = unpack_vectors([r["vector"] for r in held.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).collect()], kind) if n else np.ones((1, 1))

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                squares = (unpack_vectors(batch.column("vector").to_pylist(), kind) ** 2).sum(axis=1)
                yield pa.record_batch([pa.array([squares.max()])], names=["square"])

    most = held.select("vector").mapInArrow(longest, "square double").agg(F.max("square")).first()[0] or 0.0

    def lifted(x: np.ndarray) -> np.ndarray:
        return np.column_stack((x, np.sqrt(np.maximum(0.0, most - (x**2).sum(axis=1)))))

    lists = 1
    while 2 * lists * LIST_VECTORS <= n and 16 * lists <= len(fitted):
        lists *= 2
    centroids = balanced_centroids(lifted(fitted), lists)
    graph = CentroidGraph(centroids)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every list it lies in."""
        for batch in batches:
            if not batch.num_rows:
                continue
            x = lifted(unpack_vectors(batch.column("vector").to_pylist(), kind))
            distances = np.sqrt(np.maximum(0.0, (x**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * x @ centroids.T))
            order = np.argsort(distances, axis=1, kind="stable")[:, :copies]
            close = np.take_along_axis(distances, order, axis=1)
            row, at = np.nonzero(close <= close[:, :1] * boundary)
            rows = batch.take(pa.array(row))
            yield pa.record_batch([pa.array(order[row, at]), rows.column("id"), rows.column("vector")], names=["list", "id", "vector"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every list it reads."""
        for batch in batches:
            x = unpack_vectors(batch.column("vector").to_pylist(), kind) if batch.num_rows else np.zeros((0, 1))
            # A query as long as the longest vector orders the vectors alike and tells far lists from near ones.
            lengths = np.linalg.norm(x, axis=1, keepdims=True)
            ways = [graph.search(np.append(q, 0.0), ratio) for q in x * np.sqrt(most) / lengths]
            rows = batch.take(pa.array(np.repeat(np.arange(len(ways)), [len(w) for w in ways]).astype(np.int64)))
            flat = pa.array([i for way in ways for i in way], pa.int64())
            yield pa.record_batch([flat, rows.column("id"), rows.column("vector")], names=["list", "id", "vector"])

    def parted(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Lists cut into parts by hash, and the number of parts of each list."""
        df = stored(df, name)
        # At most a sixteenth of the fitted vectors are lists, so their sizes fit every task.
        sizes = F.broadcast(df.groupBy("list").agg(F.ceil(F.count("*") / PART_VECTORS).alias("parts")))
        part = F.pmod(F.xxhash64("id"), F.col("parts"))
        return df.join(sizes, "list").groupBy("list", part.alias(f"{name}_part")).agg(F.collect_list(F.struct("id", "vector")).alias(name)), sizes

    columns = "list long, id long, vector binary"
    lists_held, sizes = parted(held.mapInArrow(post, columns), "held")
    lists_asked, _ = parted(asked.mapInArrow(route, columns), "asked")
    # Queries go to every part of a list by itself, so that a crowded list is spread over tasks.
    lists_asked = lists_asked.join(sizes, "list").select("list", "asked", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("held_part"))
    pairs = lists_held.join(lists_asked, ["list", "held_part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = [*_best(batch.column("asked")[i].as_py(), batch.column("held")[i].as_py(), kind, k)]
                names, ids, scores = zip(*found) if found else ((), (), ())
                yield pa.record_batch([pa.array(names, pa.int64()), pa.array(ids, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64()))], names=["query_id", "ids", "scores"])

    found = pairs.select("asked", "held").mapInArrow(compare, "query_id long, ids array<long>, scores array<double>")
    each = F.transform(F.arrays_zip("ids", "scores"), lambda x: F.struct((-x["scores"]).alias("less"), x["ids"].alias("id")))
    merged = found.groupBy("query_id").agg(F.slice(sorted_once(F.flatten(F.collect_list(each))), 1, k).alias("best"))
    ranked = merged.select("query_id", F.posexplode("best").alias("at", "b"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias("id"), (-F.col("b.less")).alias("score"))
