"""Near-duplicate embeddings by neighbour descent.

Every vector starts with neighbours from a few random partitions and then
meets its neighbours' neighbours, keeping the best, until the lists settle.
Pairs at or above the threshold are links.  A list keeps the nearest links and
the nearest vectors short of a link apart, so that a crowd of close copies does
not hide the next group, and every link seen in a comparison joins its two ends,
whether or not a list has room for it.  Each linked group is then compared as a
whole, in blocks, which gives every vector's exact number of links.  An audit
compares sampled vectors with all others, and the descent starts again from new
partitions as long as it finds a link between two groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as count_up
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.functions.graph import component_labels
from velodock.llm.tables import stored
from velodock.llm.vectors import sorted_once, unpack_vectors, usable_vectors, vector_type

#: Vectors compared at once: in a starting partition, around a common neighbour, and of a linked group.
START_GROUP, MEETING, BLOCK = 128, 48, 512

#: Share of pairs at the threshold that the starting partitions may part, and most partitions of one descent.
PARTED, MOST_TREES = 0.001, 64
#: Lists have settled when a smaller share of their entries is new.
SETTLED = 0.01
#: Vectors that an audit compares with all others.
AUDITED = 1000


def _unit(rows: list[bytes], kind: type) -> np.ndarray:
    x = unpack_vectors(rows, kind)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _joined(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that it reaches."""
    first = np.arange(len(close))
    close = close | np.eye(len(close), dtype=bool)
    while True:
        least = np.where(close, first, len(close)).min(axis=1)
        least = least[least]
        if (least == first).all():
            return first
        first = least


def _meet(groups: DataFrame, kind: type, keep: int, threshold: float) -> DataFrame:
    """(id, ids, cosines, joined) for each member of each group.

    The ids are its ``keep`` nearest links and ``keep`` nearest others, and
    ``joined`` holds one member that it reaches by links within the group.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, near, cosines, joined = [], [], [], []
            for members in batch.column("members"):
                members = {m["id"]: m["vector"] for m in members.as_py()}
                ids, x = np.array([*members]), _unit([*members.values()], kind)
                if len(ids) < 2:
                    continue
                cosine = x @ x.T
                np.fill_diagonal(cosine, -np.inf)
                close = cosine >= threshold
                order = np.argsort(-cosine, axis=1, kind="stable")[:, :-1]
                for i, (row, links) in enumerate(zip(order, close.sum(axis=1))):
                    best = np.concatenate((row[: min(keep, links)], row[links : links + keep]))
                    near.append(ids[best])
                    cosines.append(cosine[i, best])
                names += ids.tolist()
                joined += [[end] if end != own else [] for own, end in zip(ids.tolist(), ids[_joined(close | close.T)].tolist())]
            columns = [pa.array(names, pa.int64()), pa.array(near, pa.list_(pa.int64())), pa.array(cosines, pa.list_(pa.float64())), pa.array(joined, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["id", "ids", "cosines", "joined"])

    return groups.mapInArrow(compare, "id long, ids array<long>, cosines array<double>, joined array<long>")


def _best_lists(found: DataFrame, keep: int, threshold: float) -> DataFrame:
    """(id, near, joined): the nearest ``keep`` links and ``keep`` others found, nearest first, and all ends joined."""
    each = F.transform(F.arrays_zip("ids", "cosines"), lambda x: F.struct((-F.round(x["cosines"], 12)).alias("far"), x["ids"].alias("id")))
    near = sorted_once(F.flatten(F.collect_list(each)))
    lists = found.groupBy("id").agg(near.alias("near"), F.array_distinct(F.flatten(F.collect_list("joined"))).alias("joined"))
    links, others = F.filter("near", lambda x: x["far"] <= -threshold), F.filter("near", lambda x: x["far"] > -threshold)
    return lists.select("id", F.concat(F.slice(links, 1, keep), F.slice(others, 1, keep)).alias("near"), "joined")


def _start(vectors: DataFrame, n: int, kind: type, keep: int, threshold: float, trees: int, turn: int) -> DataFrame:
    """First lists, from groups on the same sides of random planes; large groups are split by hash.

    More planes part more pairs, so the number of trees grows with them.
    """
    planes = max(1, ceil(log2(max(2.0, n / START_GROUP))))
    together = min(1 - PARTED, (1 - acos(max(-1.0, min(1.0, threshold))) / pi) ** planes)
    trees = max(trees, ceil(min(MOST_TREES, log(PARTED) / log(1 - together)))) if together else max(trees, MOST_TREES)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = unpack_vectors(batch.column("vector").to_pylist(), kind)
            for tree in range(trees):
                plane = np.random.default_rng((turn, tree)).standard_normal((x.shape[1], planes))
                code = ((x @ plane > 0) << np.arange(planes)).sum(axis=1) * trees + tree
                yield pa.record_batch([pa.array(code), batch.column("id"), batch.column("vector")], names=["side", "id", "vector"])

    dealt = stored(vectors.mapInArrow(sides, "side long, id long, vector binary"), "sides")
    parts = dealt.groupBy("side").agg(F.ceil(F.count("*") / (4 * START_GROUP)).alias("parts"))
    # Sides are named by tree, so each tree splits a crowded side in its own way and the pieces mix.
    part = F.pmod(F.xxhash64("id", "side", F.lit(turn)), F.col("parts")).alias("part")
    groups = dealt.join(parts, "side").groupBy("side", part).agg(F.collect_list(F.struct("id", "vector")).alias("members"))
    return _best_lists(_meet(groups, kind, keep, threshold), keep, threshold)


def _refine(lists: DataFrame, vectors: DataFrame, kind: type, keep: int, threshold: float) -> DataFrame:
    """Lists after everyone has met the neighbours of its neighbours, in both directions."""
    edges = lists.select("id", F.explode("near.id").alias("other"))
    both = stored(edges.union(edges.select("other", "id")).distinct().toDF("centre", "id"), "meetings")
    # A vector that very many have as a neighbour holds several meetings.
    parts = both.groupBy("centre").agg(F.ceil(F.count("*") / MEETING).alias("parts"))
    guests = both.join(parts, "centre").select("centre", F.pmod(F.xxhash64("id", "centre"), F.col("parts")).alias("part"), "id")
    met = guests.join(vectors, "id").groupBy("centre", "part").agg(F.collect_list(F.struct("id", "vector")).alias("members"))
    old = lists.select("id", F.col("near.id").alias("ids"), F.transform("near", lambda x: -x["far"]).alias("cosines"), "joined")
    return _best_lists(_meet(met, kind, keep, threshold).union(old), keep, threshold)


def _share_new(lists: DataFrame, before: DataFrame) -> float:
    """The share of list entries that were not in the lists before."""
    old = before.select("id", F.col("near.id").alias("old"))
    fresh = F.size(F.array_except("near.id", F.coalesce("old", F.array().cast("array<long>"))))
    row = lists.join(old, "id", "left").agg(F.sum(fresh), F.sum(F.size("near"))).first()
    return row[0] / row[1] if row[1] else 0.0


def _missed_links(vectors: DataFrame, members: DataFrame, kind: type, threshold: float, turn: int) -> DataFrame:
    """(a, b): labels of groups that a link of a sampled vector connects; each turn has its own sample."""
    grouped = vectors.join(members, F.col("id") == F.col("node"), "left").select("id", "vector", F.coalesce("label", "id").alias("label"))
    asked = grouped.orderBy(F.xxhash64("id", F.lit(turn)), "id").limit(AUDITED).collect()
    labels, x = np.array([r["label"] for r in asked]), _unit([r["vector"] for r in asked], kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                others = batch.column("label").to_numpy()
                close = x @ _unit(batch.column("vector").to_pylist(), kind).T >= threshold
                row, at = np.nonzero(close & (labels[:, None] != others))
                ends = np.unique(np.column_stack((labels[row], others[at])), axis=0)
                yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return grouped.select("vector", "label").mapInArrow(compare, "a long, b long")


def _group_links(members: DataFrame, vectors: DataFrame, kind: type, threshold: float) -> DataFrame:
    """(id, n_links): links of each member of each linked group, counted block against block.

    A vector counts for its ``copies``, its own other copies included.
    """
    sizes = stored(members.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "group-sizes")
    placed = members.join(sizes, "label").select("label", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("own"), F.col("node").alias("id"))
    placed = stored(placed.join(vectors, "id"), "group-vectors")
    held = placed.groupBy("label", F.col("own").alias("held_block")).agg(F.collect_list(F.struct("id", "vector", "copies")).alias("held"))
    # Each block is sent to every block of its group, so that the pairs of a large group are spread over tasks.
    asked = placed.groupBy("label", "blocks", F.col("own").alias("asked_block")).agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
    asked = asked.select("label", "asked", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("held_block"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, links = [], []
            for asked, held in zip(batch.column("asked"), batch.column("held")):
                asked, held = asked.as_py(), held.as_py()
                close = _unit([m["vector"] for m in asked], kind) @ _unit([m["vector"] for m in held], kind).T >= threshold
                same = np.array([m["id"] for m in asked])[:, None] == np.array([m["id"] for m in held])
                ids += [m["id"] for m in asked]
                links += ((close | same) @ np.array([m["copies"] for m in held]) - same.sum(axis=1)).tolist()
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(links, pa.int64())], names=["id", "n"])

    counted = asked.join(held, ["label", "held_block"]).select("asked", "held").mapInArrow(count, "id long, n long")
    return counted.groupBy("id").agg(F.sum("n").alias("n_links"))


def near_vector_groups(
    df: DataFrame, threshold: float = 0.95, keep: int = 12, trees: int = 6, rounds: int = 4, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(id, n_links, component_id, kept) of every row: links to other vectors, and the group's smallest id.

    Two vectors are linked if their cosine, in double precision, is at least
    ``threshold``.  Vectors that are null, zero or hold null or non-finite
    numbers link with nothing and are their own group, as is a null id.  Rows
    that repeat an id are one vector, returned as often as it comes.  ``keep``
    is the length of each part of a neighbour list, ``trees`` the least number
    of starting partitions, and ``rounds`` limits the refinements of one
    descent, which also end when the lists have settled.  Descents are repeated
    until an audit finds no link between groups.
    """
    kind = vector_type(df, vector_col)
    named = stored(usable_vectors(df, id_col, vector_col), "named-vectors")
    # Equal vectors are compared once, under their smallest id.
    vectors = stored(named.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    n = vectors.count()
    known = None
    for turn in count_up():
        lists = stored(_start(vectors, n, kind, keep, threshold, trees, turn), "neighbours")
        for _ in range(rounds if n else 0):
            before, lists = lists, stored(_refine(lists, vectors, kind, keep, threshold), "neighbours")
            if _share_new(lists, before) < SETTLED:
                break
        links = lists.select(F.col("id").alias("a"), F.explode("joined").alias("b"))
        members = stored(component_labels(known.union(links) if turn else links), "groups")
        if not n:
            break
        missed = stored(_missed_links(vectors, members, kind, threshold, turn), "missed-links")
        if missed.isEmpty():
            break
        known = members.union(missed)
    counts = _group_links(members, vectors, kind, threshold).withColumnRenamed("id", "of")
    grouped = members.join(counts, F.col("node") == F.col("of")).select("node", "label", "n_links")
    each = vectors.join(grouped, F.col("id") == F.col("node"), "left")
    each = stored(each.select("vector", F.coalesce("label", "id").alias("label"), F.coalesce("n_links", F.col("copies") - 1).alias("n_links")), "vector-links")
    found = stored(named.join(each, "vector").select(F.col("id").alias("node"), "label", "n_links"), "group-links")
    own = df.select(F.col(id_col).cast("long").alias("id"))
    joined = own.join(found, F.col("id") == F.col("node"), "left")
    label = F.coalesce("label", "id")
    return joined.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), label.alias("component_id"), F.coalesce(label == F.col("id"), F.lit(True)).alias("kept"))


def recall_of_links(df: DataFrame, found: DataFrame, threshold: float = 0.95, sample: int = 500, id_col: str = "vec_id", vector_col: str = "embedding") -> float:
    """Audit: the share of true links that ``found`` counts, for ``sample`` vectors compared with all rows."""
    kind = vector_type(df, vector_col)
    vectors = usable_vectors(df, id_col, vector_col)
    asked = vectors.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(sample).collect()
    if not asked:
        return 1.0
    ids, x = np.array([r["id"] for r in asked]), _unit([r["vector"] for r in asked], kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                close = x @ _unit(batch.column("vector").to_pylist(), kind).T >= threshold
                close &= ids[:, None] != batch.column("id").to_numpy()
                yield pa.record_batch([pa.array(ids), pa.array(close.sum(axis=1))], names=["of", "n"])

    true = vectors.mapInArrow(count, "of long, n long").groupBy("of").agg(F.sum("n").alias("n"))
    row = true.join(found.dropDuplicates(["id"]), F.col("of") == F.col("id")).agg(F.sum("n"), F.sum(F.least("n", "n_links"))).first()
    return row[1] / row[0] if row[0] else 1.0
