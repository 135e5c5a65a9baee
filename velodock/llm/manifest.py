"""Content-addressed manifest of a dataset, and proofs that rows belong to it.

Every row is a leaf; a node's digest is the hash of its children's digests.  The
rows of each group form a tree, and the tops of these trees form one more tree,
whose top is the root of the dataset.  The manifest keeps records from a digest
to what lies below it.  A record spans several levels, so that a few joins lead
from the root to any leaf.

Proofs descend from the root: a leaf's place in its group, written in digits
of the record size, says which child to follow in each record, and what lies
beside the way is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodock.llm.ranks import ranked
from velodock.llm.tables import stored

#: Levels that one record spans.
LEVELS = 10


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the text, ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Trees:
    """Trees over the nodes of each group.

    ``records`` holds, for each height from the leaves up, a digest and the
    ``levels`` below it, lowest first; ``tops`` the top of each ``group`` and
    the height of its record.
    """

    records: list[DataFrame]
    tops: DataFrame
    fanout: int


def grow_trees(nodes: DataFrame, fanout: int) -> Trees:
    """Trees over ``nodes`` (group, rank, n, digest), joining ``fanout`` consecutive nodes at a time."""
    size = fanout**LEVELS

    def joined(nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
        return F.transform(starts, lambda at: F.sha2(F.array_join(F.slice(nodes, at, fanout), ""), 256))

    def climbed(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        # Only the highest record of a group stops where one node is left.
        return F.when((F.size(top) > 1) | (F.col("n") > size), F.concat(levels, F.array(joined(top)))).otherwise(levels)

    records, tops = [], []
    while True:
        members = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].cast("array<string>")
        held = nodes.groupBy("group", F.floor(F.col("rank") / size).alias("place"), "n").agg(members.alias("members"))
        levels = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array("members").cast("array<array<string>>"), climbed)
        held = held.withColumn("levels", levels).withColumn("digest", F.element_at("levels", -1)[0])
        held = stored(held.select("group", F.col("place").alias("rank"), F.ceil(F.col("n") / size).alias("n"), "digest", "levels"), "tree-records")
        # Equal nodes have equal children, so one record serves them all.
        records.append(held.select("digest", "levels").dropDuplicates(["digest"]))
        tops.append(held.where("n = 1").select("group", "digest", F.lit(len(records)).alias("height")))
        nodes = held.where("n > 1").select("group", "rank", "n", "digest")
        if nodes.isEmpty():
            break
    found = tops[0]
    for more in tops[1:]:
        found = found.unionAll(more)
    return Trees(records, found, fanout)


def _beside(levels: Column, digit: Column, fanout: int) -> Column:
    """What lies before and after the way from a record's child up to its top, lowest level first."""

    def step(level: Column) -> Column:
        place = F.floor(digit / F.pow(F.lit(fanout), level)).cast("int")
        first = place - place % fanout
        nodes = F.get(levels, level)
        before, after = F.slice(nodes, first + 1, place - first), F.slice(nodes, place + 2, first + fanout - 1 - place)
        return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))

    return F.transform(F.slice(F.sequence(F.lit(0), F.lit(LEVELS - 1)), 1, F.size(levels) - 1), step)


def descend(trees: Trees, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (group, rank and others) with ``way``, the path segments from the root down to each.

    ``starts`` (group, way) holds the segments that lead to each group's top.
    Requests for leaves of one record travel together, at most as many as a
    record has children if no leaf is asked for twice.
    """
    size, front = trees.fanout**LEVELS, None
    tops = trees.tops.join(starts, "group").select("group", F.lit(0).cast("long").alias("rank"), "digest", "way", "height")
    for height in range(len(trees.records), 0, -1):
        here = tops.where(F.col("height") == height).drop("height")
        front = here if front is None else front.unionByName(here)
        opened = front.join(trees.records[height - 1], "digest")
        if height > 1:
            nodes = F.get("levels", F.lit(0))
            children = F.transform(nodes, lambda node, digit: F.struct((F.col("rank") * size + digit).alias("rank"), node.alias("digest"), _beside(F.col("levels"), digit, trees.fanout).alias("beside")))
            opened = opened.select("group", "way", F.explode(children).alias("child"))
            front = opened.select("group", "child.rank", "child.digest", F.concat("way", F.array("child.beside")).alias("way"))
    own = [c for c in requests.columns if c != "group"]
    asked = requests.groupBy("group", F.floor(F.col("rank") / size).alias("rank")).agg(F.collect_list(F.struct(*own)).alias("asked"))
    answers = F.transform("asked", lambda r: F.struct(r.alias("request"), _beside(F.col("levels"), r["rank"] % size, trees.fanout).alias("beside")))
    found = opened.join(asked, ["group", "rank"]).select("group", "way", F.explode(answers).alias("answer"))
    return found.select("group", "answer.request.*", F.concat("way", F.array("answer.beside")).alias("way"))


def prove_rows(rows: DataFrame, columns: Sequence[str], id_col: str, group_col: str, current: Sequence[str] | None = None, fanout: int = 2) -> DataFrame:
    """Build the manifest of ``rows`` and check each row's current values against it.

    Leaves are the digests of ``columns``; within each value of ``group_col``
    (text, null first) they ascend by ``id_col``, rows that repeat an id by
    their digest.  ``current`` names the columns that hold the values to check
    in place of ``columns``, in the same order; by default the same ones.

    Returns for each row its id, ``leaf``, ``subroot`` (of its group), ``root``,
    ``siblings`` (the digests beside its way, lowest level first, joined),
    ``folded_root`` (what the current values and the siblings hash to) and
    ``verified`` (whether that is the root).  An empty table gives no rows.
    """
    # Nulls come first, as the only group without a mark before its name.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(group.alias("group"), F.col(id_col).alias("id"), row_digest(columns).alias("digest"), row_digest(current or columns).alias("claim"))
    leaves = stored(ranked(leaves, "group", "id", "digest"), "leaves")
    trees = grow_trees(leaves.select("group", "rank", "n", "digest"), fanout)

    subroots = trees.tops.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    subroots = stored(ranked(subroots, "group", "name"), "subroots")
    crown = grow_trees(subroots.select("group", "rank", "n", "digest"), fanout)
    way = F.array().cast("array<array<struct<before:string,after:string>>>")
    groups = descend(crown, crown.tops.select("group", way.alias("way")), subroots.select("group", "rank", "name", F.col("digest").alias("subroot")))
    groups = stored(groups.select(F.col("name").alias("group"), "subroot", "way"), "ways-to-groups")

    found = descend(trees, groups.select("group", "way"), leaves.select("group", "rank", "id", "digest", "claim"))
    found = found.join(groups.select("group", "subroot"), "group").crossJoin(F.broadcast(crown.tops.select(F.col("digest").alias("root"))))
    found = found.withColumn("path", F.flatten(F.reverse("way")))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    folded = F.aggregate("path", F.col("claim"), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
    found = found.select("id", F.col("digest").alias("leaf"), "subroot", "root", siblings.alias("siblings"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
