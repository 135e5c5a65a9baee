"""Quality classifier: document evidence combined with what is known of its source.

Two faults are judged, poor text and toxic text.  A classifier trained on
labelled documents gives each document's own evidence.  Every source, and
every language within a source, then gets a posterior rate of faults, shrunk
toward the level above it the more the fewer documents it has.  A document's
final odds are its own evidence shifted by how much its group differs from the
whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from velodock.llm.tables import row_batches, small_side, stored
from velodock.llm.words import LOWER, mix, text_pieces, word_hashes, word_spans

FAULTS = ("poor", "toxic")
#: Labelled documents that the classifier learns from at most, the ones with the smallest hashes.
MAX_LABELLED = 30_000
#: Words a fault's word list holds at most, and the least evidence (G squared) that a word needs.
MAX_WORDS, LEAST_EVIDENCE = 2_000, 25.0

_CLASSES = np.zeros(256, np.int8)
_CLASSES[ord("0") : ord("9") + 1] = 1
_CLASSES[ord("A") : ord("Z") + 1] = 2
_CLASSES[ord("a") : ord("z") + 1] = 3
_CLASSES[128:] = 3
for _c in b".,;:'\"()-?":
    _CLASSES[_c] = 4
for _c in b"!#$%&*+/<=>@[\\]^_`{|}~":
    _CLASSES[_c] = 5
_WORDY = np.isin(_CLASSES, (1, 2, 3))
N_SHAPES = 8


def _plain_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of lower-cased words without the signs around them."""
    letters = np.flatnonzero(_WORDY[data])
    seen = np.concatenate(([0], np.cumsum(_WORDY[data], dtype=np.int32)))
    low, high = seen[starts], seen[ends]
    some = high > low
    starts, ends = starts.copy(), ends.copy()
    starts[some], ends[some] = letters[low[some]], letters[high[some] - 1] + 1
    return word_hashes(LOWER[data], starts, ends)


def _in_own_text(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Indexes of each text's distinct words."""
    return np.unique(mix(words + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]


def text_features(texts: pa.Array, lists: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Per text: shares of signs, capitals, digits and repeats, then the weight of each list's words found.

    ``lists`` holds sorted word hashes with their weights.  Every distinct
    word of a text counts once, so its length adds no weight by itself.
    """
    out = np.zeros((len(texts), N_SHAPES + 2 * len(lists)))
    for first, end, data, offsets in text_pieces(texts):
        starts, ends, firsts = word_spans(data, offsets)
        words = _plain_words(data, starts, ends)
        kinds = np.concatenate((_CLASSES[data], [0]))
        counts = [np.concatenate(([0], np.cumsum(kinds == k, dtype=np.int32)))[offsets] for k in range(1, 6)]
        digits, capitals, small, stops, signs = [np.diff(c).astype(float) for c in counts]
        n = np.maximum(np.diff(firsts), 1).astype(float)
        letters = np.maximum(capitals + small, 1)
        again = np.zeros(len(words) + 1)
        again[1:-1] = words[1:] == words[:-1] if len(words) > 1 else 0
        repeats = np.diff(np.concatenate(([0.0], np.cumsum(again)))[firsts])
        marked = np.concatenate(([0], np.cumsum(kinds[ends - 1] == 5)))[firsts]
        lone = np.concatenate(([0], np.cumsum((ends - starts == 1) & (kinds[starts] == 5))))[firsts]
        owner = np.repeat(np.arange(end - first), np.diff(firsts))
        part = [signs / n, capitals / letters, digits / letters, repeats / n, np.diff(marked) / n, np.diff(lone) / n, stops / n, np.log1p(n)]
        for hashes, weights in lists:
            at = np.minimum(np.searchsorted(hashes, words), max(0, len(hashes) - 1))
            hits = np.flatnonzero(hashes[at] == words) if len(hashes) else np.zeros(0, int)
            hits = hits[_in_own_text(words[hits], owner[hits])]
            gain = weights[at[hits]] if len(hashes) else np.zeros(0)
            part += [np.bincount(owner[hits], gain, end - first), np.bincount(owner[hits], minlength=end - first) > 0]
        out[first:end] = np.stack(part, axis=1)
    return out


@dataclass
class Evidence:
    """Word lists, feature scales and logistic weights of each fault."""

    lists: list[tuple[np.ndarray, np.ndarray]]
    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def odds(self, texts: pa.Array) -> np.ndarray:
        """Log odds of each fault for each text."""
        x = (text_features(texts, self.lists) - self.mean) / self.scale
        return np.stack([np.clip(x @ w[1:] + w[0], -30, 30) for w in self.weights], axis=1)

    def column(self, text: Column) -> Column:
        """The log odds of a text column, one field for each fault."""
        kind = pa.struct([(fault, pa.float64()) for fault in FAULTS])

        @arrow_udf(", ".join(f"{fault} double" for fault in FAULTS))
        def odds(texts: pa.Array) -> pa.Array:
            found = self.odds(texts)
            return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(len(FAULTS))], fields=list(kind))

        return odds(text)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps with a ridge penalty; intercept first."""
    x = np.column_stack((np.ones(len(x)), x))
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [penalty] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _word_lists(sample: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each fault the words that mark it: found clearly more often in faulty documents."""

    def words(batches):
        for batch in batches:
            faults = np.stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FAULTS]).astype(np.int64)
            for first, end, data, offsets in text_pieces(batch.column("text")):
                starts, ends, firsts = word_spans(data, offsets)
                owner = np.repeat(np.arange(end - first), np.diff(firsts))
                words = _plain_words(data, starts, ends)
                own = _in_own_text(words, owner)
                word, at = np.unique(words[own], return_inverse=True)
                sums = [np.bincount(at, f[first:end][owner[own]], len(word)).astype(np.int64) for f in faults]
                yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(np.bincount(at, minlength=len(word))), *map(pa.array, sums)], names=["word", "n", *FAULTS])

    counts = sample.mapInArrow(words, "word long, n long, " + ", ".join(f"{f} long" for f in FAULTS))
    counts = counts.groupBy("word").agg(*[F.sum(c).cast("double").alias(c) for c in ("n", *FAULTS)]).where("n >= 4")
    counts = stored(counts, "labelled-words")
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(f).alias(f) for f in FAULTS]).first()
    lists = []
    for fault in FAULTS:
        share = (totals[fault] or 0) / max(totals["n"], 1)
        expected, seen = F.col("n") * F.lit(share), F.col(fault)
        rest = F.col("n") - seen
        gain = 2 * (seen * F.log(seen / expected) + F.when(rest > 0, rest * F.log(rest / (F.col("n") - expected))).otherwise(0.0))
        marks = counts.where((seen > expected) & (gain >= LEAST_EVIDENCE)).select("word", "n", fault, gain.alias("gain"))
        rows = marks.orderBy(F.desc("gain"), "word").limit(MAX_WORDS).toPandas().sort_values("word", key=lambda c: c.to_numpy().view(np.uint64))
        seen, n = rows[fault].to_numpy(), rows["n"].to_numpy()
        weight = np.log((seen + 0.5) / (n - seen + 0.5)) - np.log((share + 1e-9) / (1 - share + 1e-9))
        lists.append((rows["word"].to_numpy(np.int64).view(np.uint64), weight))
    return lists


def train_evidence(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_labelled: int = MAX_LABELLED) -> Evidence:
    """Learn both faults from ``labels`` (id, quality 0/1, toxic 0/1) on at most ``max_labelled`` documents."""
    known = labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy(F.col(id_col).alias("of")).agg((1 - F.min("quality")).alias("poor"), F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("of"), "of").limit(max_labelled)
    sample = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = stored(sample.join(F.broadcast(known), F.col("id") == F.col("of")).select("text", *FAULTS), "labelled-documents")
    lists = _word_lists(sample)

    def features(batches):
        for batch in batches:
            x = text_features(batch.column("text"), lists)
            yield pa.record_batch([pa.array(list(x), pa.list_(pa.float64())), *[batch.column(f) for f in FAULTS]], names=["x", *FAULTS])

    with row_batches(sample.sparkSession):
        rows = sample.mapInArrow(features, "x array<double>, " + ", ".join(f"{f} int" for f in FAULTS)).toPandas()
    x = np.stack(rows["x"].to_numpy()) if len(rows) else np.zeros((0, N_SHAPES + 2 * len(FAULTS)))
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(rows) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    if not len(rows):
        return Evidence(lists, mean, scale, [np.array([-3.0] + [0.0] * x.shape[1])] * len(FAULTS))
    weights = [_logistic((x - mean) / scale, rows[f].to_numpy(float)) for f in FAULTS]
    return Evidence(lists, mean, scale, weights)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def group_shifts(judged: DataFrame, strength: float = 50.0) -> DataFrame:
    """(source, lang, poor, toxic): how far each group's fault odds stand from the corpus's.

    ``judged`` has source, lang and each document's fault probabilities.  The
    rate of a source counts ``strength`` documents of the corpus's rate, and
    that of a language within it ``strength`` documents of the source's.
    """
    groups = judged.groupBy("source", "lang").agg(F.count("*").alias("n"), *[F.sum(f).alias(f) for f in FAULTS])
    groups = stored(groups, "group-faults")
    total = groups.agg(F.sum("n").alias("n"), *[F.sum(f).alias(f) for f in FAULTS]).first()
    rates = {f: (total[f] + 0.5) / (total["n"] + 1) if total["n"] else 0.5 for f in FAULTS}
    by_source = groups.groupBy(F.col("source").alias("of")).agg(F.sum("n").alias("all"), *[F.sum(f).alias(f"all_{f}") for f in FAULTS])
    both = groups.join(stored(by_source, "source-faults"), F.col("source").eqNullSafe(F.col("of")))
    shifts = []
    for f in FAULTS:
        source = (F.col(f"all_{f}") + strength * rates[f]) / (F.col("all") + strength)
        shifts.append((_logit((F.col(f) + strength * source) / (F.col("n") + strength)) - float(np.log(rates[f] / (1 - rates[f])))).alias(f))
    return both.select("source", "lang", *shifts)


def judge(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
) -> DataFrame:
    """Every row of ``docs`` as (row, poor, toxic, rejected): probabilities of both faults and the decision.

    ``row`` holds the columns of ``docs`` unchanged.  A null text counts as
    empty; null sources and languages are groups of their own.  Labels with
    nulls teach nothing, and of repeated labels the worse counts.  Without
    labels nothing is rejected.
    """
    evidence = train_evidence(docs, labels, id_col, text_col)
    source, lang = F.col(source_col).cast("string").alias("source"), F.col(lang_col).cast("string").alias("lang")
    odds = evidence.column(F.col(text_col))
    seen = docs.select(source, lang, odds.alias("odds")).select("source", "lang", *[(1 / (1 + F.exp(-F.col("odds")[f]))).alias(f) for f in FAULTS])
    shifts = stored(group_shifts(seen).select(F.col("source").alias("of"), F.col("lang").alias("in"), *[F.col(f).alias(f"shift_{f}") for f in FAULTS]), "group-shifts")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), source, lang, odds.alias("odds"))
    joined = rows.join(small_side(shifts, shifts.count()), F.col("source").eqNullSafe(F.col("of")) & F.col("lang").eqNullSafe(F.col("in")))
    chances = [(1 / (1 + F.exp(-(F.col("odds")[f] + F.col(f"shift_{f}"))))).alias(f) for f in FAULTS]
    judged = joined.select("row", *chances)
    return judged.withColumn("rejected", F.greatest(*FAULTS) > threshold)


def accepted(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **columns: str) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    return judge(docs, labels, threshold, **columns).where(~F.col("rejected")).select("row.*")
