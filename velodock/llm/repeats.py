"""Passages that repeat anywhere in a corpus, found with full-text indexes over shards.

A passage counts when ``window`` consecutive words of one document also start
elsewhere.  Documents are read in blocks.  Blocks first learn which short runs
of words (seeds) occur more than once in the corpus; stretches of repeated
seeds are the only places where a window can repeat.  These stretches are cut
into segments and dealt to shards by the smallest hash among each window's short
runs, so equal windows always meet in one shard.  Each shard builds an FM-index
of its segments and searches them by backward steps; the longest matches say
which windows repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.llm.fm_index import FMIndex
from velodock.llm.tables import BLOCK_BATCH_BYTES, stored
from velodock.llm.words import IS_SPACE, gram_hashes, packed, rows_of, run_hashes, text_pieces, unpacked, word_hashes, word_spans

BLOCK_BYTES = 2 << 20
#: Words of the corpus for each counter of seeds, and segment words for each shard.
COUNTER_WORDS, SHARD_WORDS = 4_000_000, 1_000_000
#: Words of a seed, words of the runs that choose a shard, and most windows of a segment.
SEED, ANCHOR, SEGMENT_WINDOWS = 16, 8, 28


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as blocks of their words, each followed by one space."""
    for batch in batches:
        for first, end, data, offsets in text_pieces(batch.column("text"), BLOCK_BYTES):
            starts, ends, firsts = word_spans(data, offsets)
            text = np.full(int((ends - starts).sum()) + len(starts), 0x20, np.uint8)
            inside = np.ones(len(text), bool)
            inside[np.cumsum(ends - starts + 1) - 1] = False
            text[inside] = data[~IS_SPACE[data]]
            columns = [pa.array([batch.column("id")[first:end].to_pylist()], pa.list_(pa.string())), [packed(np.diff(firsts).astype(np.uint32))], [packed(text)]]
            yield pa.record_batch([pa.array(c) if isinstance(c, list) else c for c in columns], names=["ids", "lengths", "text"])


class _Words:
    """The words of a block: bytes, hashes, and where each document's words start."""

    def __init__(self, row: dict) -> None:
        self.ids, self.lengths = row["ids"], unpacked(row["lengths"], np.uint32).astype(np.int64)
        self.text = unpacked(row["text"], np.uint8)
        ends = np.flatnonzero(self.text == 0x20)
        self.cuts = np.concatenate(([0], ends + 1))
        self.hashes = word_hashes(self.text, self.cuts[:-1], ends)
        self.firsts = np.concatenate(([0], np.cumsum(self.lengths)))

    def inside(self, size: int) -> np.ndarray:
        """For each start, whether a run of ``size`` words stays in its document."""
        left = np.repeat(self.firsts[1:], self.lengths) - np.arange(len(self.hashes))
        return left[: max(0, len(self.hashes) - size + 1)] >= size

    def digests(self, keep: np.ndarray, docs: np.ndarray) -> list[str]:
        """SHA-256 of the kept words of each of ``docs``, joined by one space."""
        counts = np.concatenate(([0], np.cumsum(np.diff(self.cuts) * keep)))[self.firsts]
        kept = self.text[np.repeat(keep, np.diff(self.cuts))].tobytes()
        return [hashlib.sha256(kept[counts[d] : max(counts[d], counts[d + 1] - 1)]).hexdigest() for d in docs]


class _Seeds:
    """Distinct seeds of a block in the order in which counters are asked."""

    def __init__(self, words: _Words, counters: int) -> None:
        self.inside = words.inside(SEED)
        seeds, self.at, self.own = np.unique(gram_hashes(words.hashes, SEED)[self.inside], return_inverse=True, return_counts=True)
        self.counter = seeds % np.uint64(counters)
        self.order = np.argsort(self.counter, kind="stable")
        self.cuts = np.searchsorted(self.counter[self.order], np.arange(counters + 1, dtype=np.uint64))
        self.keys = (seeds // np.uint64(counters) >> np.uint64(8)).astype(np.uint32)

    def repeated(self, replies: list[dict]) -> np.ndarray:
        """For each run of seed length, whether it occurs more than once in the corpus."""
        found = np.zeros(len(self.keys), bool)
        for reply in replies:
            k = reply["counter"]
            found[self.order[self.cuts[k] : self.cuts[k + 1]]] = unpacked(reply["repeated"], bool)
        out = np.zeros(len(self.inside), bool)
        out[self.inside] = found[self.at]
        return out


def _count_seeds(table: pa.Table) -> pa.Table:
    asked = table.to_pylist()
    keys = [np.frombuffer(row["keys"], np.uint32) for row in asked]
    own = np.concatenate([unpacked(row["own"], np.uint8) for row in asked])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    repeated = np.bincount(at, own, len(distinct))[at] > 1
    parts = np.split(repeated, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"counter": table.column("counter"), "block": table.column("block"), "repeated": pa.array([packed(p) for p in parts], pa.binary())})


class _Segments:
    """Stretches of candidate windows that share their smallest anchor, each distinct one once."""

    def __init__(self, words: _Words, windows: np.ndarray, window: int, shards: int) -> None:
        self.windows = np.flatnonzero(windows)
        anchors = gram_hashes(words.hashes, ANCHOR)
        span = window - ANCHOR + 1
        # Smallest of each ``span`` neighbours, from smallest of ever longer runs.
        least, reach = anchors, 1
        while reach < span:
            step = min(reach, span - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        least = least[self.windows]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (np.diff(self.windows) != 1)
        heads = np.flatnonzero(new)
        since = np.arange(len(least)) - np.repeat(heads, np.diff(np.append(heads, len(least))))
        self.heads = np.flatnonzero(since % SEGMENT_WINDOWS == 0)
        self.sizes = np.diff(np.append(self.heads, len(least)))
        starts = self.windows[self.heads]
        ends = starts + self.sizes + window - 1
        _, pick, self.at, own = np.unique(run_hashes(words.hashes, starts, ends), return_index=True, return_inverse=True, return_counts=True)
        self.starts, self.ends, self.own = starts[pick], ends[pick], np.minimum(own, 2)
        shard = least[self.heads[pick]] % np.uint64(shards)
        self.order = np.argsort(shard, kind="stable")
        self.cuts = np.searchsorted(shard[self.order], np.arange(shards + 1, dtype=np.uint64))

    def repeated(self, replies: list[dict], n: int, window: int) -> np.ndarray:
        """For each run of ``window`` words of the block, whether the shards found it repeated."""
        lengths = self.ends - self.starts - window + 1
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        found = np.zeros(int(offsets[-1]), bool)
        for reply in replies:
            own = self.order[self.cuts[reply["shard"]] : self.cuts[reply["shard"] + 1]]
            found[_spread(offsets[own], lengths[own])] = unpacked(reply["repeated"], bool)
        out = np.zeros(n, bool)
        out[self.windows] = found[_spread(offsets[self.at], self.sizes)]
        return out


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def repeated_windows(words: np.ndarray, lengths: np.ndarray, own: np.ndarray, window: int) -> np.ndarray:
    """For each window of each segment, in order, whether it occurs twice among all segments.

    ``words`` holds the segments one after the other and ``own`` how often
    each occurs.  Equal segments are indexed at most twice, which is all that
    the question needs.
    """
    starts = np.cumsum(lengths) - lengths
    names = run_hashes(words.astype(np.uint64) + np.uint64(1), starts, starts + lengths)
    _, pick, at = np.unique(names, return_index=True, return_inverse=True)
    copies = np.minimum(np.bincount(at, own, len(pick)), 2).astype(int)
    _, numbers = np.unique(words, return_inverse=True)
    listed = np.repeat(pick, copies)
    # Each indexed segment is followed by the number 0, which no pattern holds.
    sizes = lengths[listed] + 1
    text = np.zeros(int(sizes.sum()), np.int64)
    ends = np.cumsum(sizes) - 1
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = numbers[_spread(starts[listed], lengths[listed])] + 1
    index = FMIndex(text, int(lengths.max()))
    first = np.concatenate(([0], np.cumsum(copies)[:-1]))
    heads = (ends - sizes + 1)[first]
    whole = index.repeated(text, heads, heads + lengths[pick])
    counts = lengths[pick] - window + 1
    offsets = np.cumsum(counts) - counts
    found = np.repeat(whole, counts)
    # Segments that do not repeat as a whole are searched window by window.
    rest = ~whole
    places = _spread(heads[rest], counts[rest])
    found[_spread(offsets[rest], counts[rest])] = index.repeated(text, places, places + window)
    return found[_spread(offsets[at], counts[at])]


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept_sha256) of every row, without the words of repeated windows.

    A word goes if some run of ``window`` words around it, within its
    document, also starts anywhere else, the same document included.  Windows
    are judged on the input.  Null and empty texts have no words; repeated rows
    are copies of each other, so their long texts go; texts shorter than the
    window stay whole.  ``window`` is at least the seed length.
    """
    if window < SEED:
        raise ValueError(f"window must be at least {SEED} words")
    read = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    blocks = read.mapInArrow(_blocks, "ids array<string>, lengths binary, text binary").withColumn("block", F.monotonically_increasing_id())
    blocks = stored(blocks, "word-blocks", BLOCK_BATCH_BYTES)
    size = blocks.agg(F.sum(F.length("text"))).first()[0] or 0
    counters = max(8, -(-size // (2 * COUNTER_WORDS)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            seeds, out = _Seeds(_Words(row), counters), []
            for k in range(counters):
                own = seeds.order[seeds.cuts[k] : seeds.cuts[k + 1]]
                if len(own):
                    out.append((k, row["block"], seeds.keys[own].tobytes(), packed(np.minimum(seeds.own[own], 2).astype(np.uint8))))
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], names=["counter", "block", "keys", "own"])

    questions = blocks.mapInArrow(ask, "counter long, block long, keys binary, own binary")
    answers = questions.groupBy("counter").applyInArrow(_count_seeds, "counter long, block long, repeated binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("counter", "repeated")).alias("replies"))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish documents without candidate windows; pass on the words of the others."""
        for row in rows_of(batches):
            words = _Words(row)
            seeds = np.concatenate(([0], np.cumsum(_Seeds(words, counters).repeated(row["replies"] or []))))
            n = max(0, len(words.hashes) - window + 1)
            held = window - SEED + 1
            windows = (seeds[held : held + n] - seeds[:n] == held) & words.inside(window)
            some = np.concatenate(([0], np.cumsum(windows), [windows.sum()] * (len(words.hashes) - n)))[words.firsts]
            open_docs = np.diff(some) > 0
            done = np.flatnonzero(~open_docs)
            keep = np.repeat(open_docs, words.lengths)
            padded = np.concatenate((windows, np.zeros(len(words.hashes) - n, bool)))
            yield pa.record_batch(
                [
                    pa.array([row["block"]]), pa.array([[words.ids[d] for d in done]], pa.list_(pa.string())), pa.array([words.lengths[done].tolist()], pa.list_(pa.int64())),
                    pa.array([words.digests(np.ones(len(words.hashes), bool), done)], pa.list_(pa.string())), pa.array([[words.ids[d] for d in np.flatnonzero(open_docs)]], pa.list_(pa.string())),
                    pa.array([packed(words.lengths[open_docs].astype(np.uint32))]), pa.array([packed(words.text[np.repeat(keep, np.diff(words.cuts))])]),
                    pa.array([packed(padded[keep])]), pa.array([int(windows.sum())]),
                ],
                names=["block", "done", "done_words", "done_digests", "ids", "lengths", "text", "windows", "n_windows"],
            )

    kind = "block long, done array<string>, done_words array<long>, done_digests array<string>, ids array<string>, lengths binary, text binary, windows binary, n_windows long"
    screened = stored(blocks.join(answers, "block", "left").mapInArrow(screen, kind), "screened-blocks")
    still = screened.where("n_windows > 0").select("block", "ids", "lengths", "text", "windows")
    shards = max(8, -(-4 * (screened.agg(F.sum("n_windows")).first()[0] or 0) // SHARD_WORDS))

    def candidates(row: dict) -> tuple[_Words, _Segments]:
        words = _Words(row)
        return words, _Segments(words, unpacked(row["windows"], bool), window, shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            words, found = candidates(row)
            out = []
            for k in range(shards):
                own = found.order[found.cuts[k] : found.cuts[k + 1]]
                if len(own):
                    lengths = found.ends[own] - found.starts[own]
                    held = words.hashes[_spread(found.starts[own], lengths)].astype(np.uint32)
                    out.append((k, row["block"], held.tobytes(), packed(lengths.astype(np.uint8)), packed(found.own[own].astype(np.uint8))))
            yield pa.record_batch([pa.array(c) for c in zip(*out)], names=["shard", "block", "words", "lengths", "own"])

    def search(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        lengths = [unpacked(row["lengths"], np.uint8).astype(np.int64) for row in rows]
        words = np.concatenate([np.frombuffer(row["words"], np.uint32) for row in rows])
        own = np.concatenate([unpacked(row["own"], np.uint8) for row in rows])
        found = repeated_windows(words, np.concatenate(lengths), own, window)
        parts = np.split(found, np.cumsum([int((x - window + 1).sum()) for x in lengths])[:-1])
        return pa.table({"shard": table.column("shard"), "block": table.column("block"), "repeated": pa.array([packed(p) for p in parts], pa.binary())})

    dealt = still.mapInArrow(deal, "shard long, block long, words binary, lengths binary, own binary")
    matches = dealt.groupBy("shard").applyInArrow(search, "shard long, block long, repeated binary")
    matches = matches.groupBy("block").agg(F.collect_list(F.struct("shard", "repeated")).alias("replies"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            words, found = candidates(row)
            repeated = found.repeated(row["replies"], len(words.hashes), window)
            # A word is covered if a repeated window starts at it or less than a window before it.
            starts = np.concatenate((np.zeros(window, np.int64), np.cumsum(repeated)))
            keep = starts[window:] == starts[:-window]
            kept = np.concatenate(([0], np.cumsum(keep)))[words.firsts]
            removed = words.lengths - np.diff(kept)
            digests = words.digests(keep, np.arange(len(words.ids)))
            yield pa.record_batch([pa.array(words.ids, pa.string()), pa.array(words.lengths), pa.array(removed), pa.array(digests, pa.string())], names=["id", "n_words", "n_removed", "kept_sha256"])

    result = "id string, n_words long, n_removed long, kept_sha256 string"
    searched = still.join(matches, "block").mapInArrow(finish, result)
    untouched = screened.select(F.explode(F.arrays_zip("done", "done_words", "done_digests")).alias("d"))
    untouched = untouched.select(F.col("d.done").alias("id"), F.col("d.done_words").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.col("d.done_digests").alias("kept_sha256"))
    return searched.union(untouched).withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))
