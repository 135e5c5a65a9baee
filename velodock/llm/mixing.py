"""Mixing sources of documents to target weights, by hash thresholds.

Each source gets a target number of words.  Its documents are ordered by a
hash, and the mix takes those below a threshold; where a target exceeds the
source, every document is taken whole and the threshold picks those taken
once more.  The threshold comes from histograms of words by hash bucket: the
bucket in which a source's running total crosses the target is split into
finer buckets, and only that one, until it holds a single document.  Nothing is
sorted, and a larger target always takes all that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodock.llm.tables import small_side, stored, word_count

#: Bits of the document hash that each histogram resolves.
LEVEL_BITS = 10


def _ranked(sources: DataFrame) -> DataFrame:
    """Add ``place``: 0, 1, 2, ... by code point of the source, null last, without sorting in one task."""
    ordered = stored(sources.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id()), "ordered-sources")
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    counts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("part", before.alias("before"))
    return ordered.withColumn("part", part).join(F.broadcast(offsets), "part").select(*sources.columns, (F.col("before") + row).alias("place"))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """(source, source_size, target) from (source, source_size): the words that each source should give.

    Sources sorted by code point, null last, take ``weights`` in turn and
    share ``total_share`` of all words.  A target stops at ``max_repeats``
    times its source's size, and what it leaves is shared again by weight
    until no target is above that.
    """
    place = F.pmod("place", F.lit(len(weights))).cast("int")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1)
    weighed = stored(_ranked(sources).select("source", "source_size", weight.alias("weight")), "weighed-sources")
    most = F.col("source_size") * F.lit(float(max_repeats))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    while True:
        full = F.col("weight") * F.lit(rate) >= most
        used, open_weight = weighed.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        shared = (total * total_share - (used or 0.0)) / open_weight if open_weight else rate
        if shared <= rate:
            return weighed.select("source", "source_size", F.least(F.col("weight") * F.lit(rate), most).alias("target"))
        rate = shared


def _thresholds(sized: DataFrame, needs: DataFrame) -> DataFrame:
    """(source, below): in each source of ``needs``, the documents hashed below ``below`` sum up to about ``need`` words."""
    found = needs.select("source", "need", F.lit(0).cast("long").alias("start"), F.lit(0.0).alias("held"))
    done, n_sources, levels = None, needs.count(), 63 // LEVEL_BITS
    for level in range(1, levels + 1):
        width = 1 << (63 - level * LEVEL_BITS)
        inside = sized if level == 1 else sized.join(
            small_side(found.select(F.col("source").alias("of"), "start"), n_sources),
            F.col("source").eqNullSafe(F.col("of")) & (F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + width * (1 << LEVEL_BITS)),
        ).select("source", "place", "size")
        bucket = F.expr(f"place - pmod(place, {width}L)")
        sums = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        sums = sums.withColumn("upto", upto).withColumnRenamed("source", "of")
        crossing = found.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("held") + F.col("upto") > F.col("need")))
        first = crossing.groupBy("source", "need").agg(F.min_by(F.struct("bucket", "words", "docs", (F.col("held") + F.col("upto") - F.col("words")).alias("held")), "bucket").alias("b"))
        first = stored(first.select("source", "need", "b.*"), "boundary-buckets")
        # A bucket with one document is taken whole if that comes nearer to the target.
        last = (F.col("docs") == 1) | F.lit(level == levels)
        nearer = F.col("held") + F.col("words") - F.col("need") < F.col("need") - F.col("held")
        ended = first.where(last).select("source", (F.col("bucket") + F.when(nearer, F.lit(width)).otherwise(F.lit(0))).alias("below"))
        done = ended if done is None else done.union(ended)
        found = first.where(~last).select("source", "need", F.col("bucket").alias("start"), "held")
        if found.isEmpty():
            break
    return done


def _place(id_col: str, text_col: str) -> Column:
    """Where a document stands in its source's order: a 63-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("string"), F.col(text_col)), 1)


def _copies(place: Column) -> Column:
    return F.col("whole") + F.coalesce(place < F.col("below"), F.lit(False)).cast("int")


def mix_plan(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """(of, source_size, target, whole, below): for each source, how often all its documents are taken,
    and the hash below which they are taken once more.  ``sized`` has source, place and size."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = stored(targets.select(F.col("source").alias("of"), "source_size", "target", whole.cast("int").alias("whole")), "source-targets")
    needs = targets.select(F.col("of").alias("source"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("need"))
    below = _thresholds(sized, needs.where("need > 0"))
    return stored(targets.join(below, F.col("of").eqNullSafe(F.col("source")), "left").drop("source"), "mix-plan")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """(id, source, size, source_size, target, copies) for every row of ``docs``.

    ``size`` counts the words of the text (null: 0) and ``copies`` says how
    often the mix takes the document.  Null is a source of its own; a source
    without words has target 0 and gives no copy.  Rows that are equal in id
    and text share one decision, and reruns agree.
    """
    source = F.col(source_col).cast("string").alias("source")
    sized = docs.select(F.col(id_col).alias("id"), source, word_count(F.col(text_col)).alias("size"), _place(id_col, text_col).alias("place"))
    sized = stored(sized, "document-sizes")
    plan = mix_plan(sized, weights, total_share, max_repeats)
    joined = sized.join(small_side(plan, plan.count()), F.col("source").eqNullSafe(F.col("of")))
    return joined.select("id", "source", "size", "source_size", "target", _copies(F.col("place")).alias("copies"))


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` as the mix takes them: every row as many times as it has copies, columns unchanged."""
    source = F.col(source_col).cast("string").alias("source")
    sized = stored(docs.select(source, word_count(F.col(text_col)).alias("size"), _place(id_col, text_col).alias("place")), "document-sizes")
    plan = mix_plan(sized, weights, total_share, max_repeats)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), source, _place(id_col, text_col).alias("place"))
    taken = row.join(small_side(plan, plan.count()), F.col("source").eqNullSafe(F.col("of")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(True), _copies(F.col("place"))))).select("row.*")
