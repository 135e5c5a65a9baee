"""Removes the parts of a text that an earlier document has already.

A part counts when ``window`` consecutive bytes of it also start in a document
with a smaller id.  Texts are read in blocks.  Of the short strings inside a
window, the one with the smallest hash is its anchor, so equal windows have equal
anchors.  Blocks first learn which anchors occur in more than one document.
Neighbouring windows with such an anchor are cut out as one string and dealt by
anchor; there the suffixes of all strings are sorted column by column
(``collection_bwt``), which brings equal windows together and tells the
smallest id for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.llm.collection_bwt import window_groups
from velodock.llm.tables import BLOCK_BATCH_BYTES, stored
from velodock.llm.words import packed, rows_of, text_pieces, unpacked, word_hashes

#: Bytes of an anchor, and most windows of one string.
ANCHOR, STRING_WINDOWS = 20, 40
#: Stands for a null id: later than every other document.
LAST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Sizes:
    """How the work is cut; results do not depend on it."""

    #: Bytes of a block of texts; a longer text is a block of its own.
    block: int = 2 << 20
    #: Bytes of the corpus for each counter of anchors, and for each shard of strings.
    counter: int = 64 << 20
    shard: int = 8 << 20
    #: Bytes whose suffixes are sorted together, if no anchor alone has more.
    collection: int = 1 << 16
    #: Documents with an anchor beyond which each of its windows is dealt by its own hash.
    crowd: int = 50_000


def _blocks(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Documents as blocks of their bytes, by id within a block."""
    batch = batch.sort_by("id")
    for first, end, data, offsets in text_pieces(batch.column("text"), size):
        ids = batch.column("id")[first:end].to_numpy(zero_copy_only=False)
        row = [packed(ids.astype(np.int64)), packed(np.diff(offsets)), packed(data)]
        yield pa.record_batch([pa.array([x], pa.binary()) for x in row], names=["ids", "lengths", "text"])


def _parts(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group number that occurs, with the places where it does."""
    order = np.argsort(groups, kind="stable")
    names, starts = np.unique(groups[order], return_index=True)
    yield from zip(names.tolist(), np.split(order, starts[1:]))


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Places where a sorted or adjoining run of equal entries begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


class _Block:
    """The windows of a block and their anchors."""

    def __init__(self, row: dict, window: int, counters: int) -> None:
        self.window, self.ids = window, unpacked(row["ids"], np.int64)
        self.text = unpacked(row["text"], np.uint8)
        self.cuts = np.concatenate(([0], np.cumsum(unpacked(row["lengths"], np.int64))))
        self.owner = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.cuts))
        n = max(0, len(self.text) - window + 1)
        self.inside = np.flatnonzero(self.owner[:n] == self.owner[window - 1 :])
        places = np.arange(max(0, len(self.text) - ANCHOR + 1))
        least, reach, span = word_hashes(self.text, places, places + ANCHOR), 1, window - ANCHOR + 1
        while reach < span and n:
            step = min(reach, span - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        self.least = least[self.inside]
        # Each anchor once for each document that has it.
        heads = _starts(self.least, self.owner[self.inside])
        anchors, docs = self.least[heads], self.owner[self.inside[heads]]
        order = np.lexsort((docs, anchors))
        once = order[_starts(anchors[order], docs[order])] if len(order) else order
        self.anchors, self.own = np.unique(anchors[once], return_counts=True)
        self.asked = dict(_parts(self.anchors % np.uint64(counters)))

    def questions(self, block: int, counters: int) -> Iterator[tuple]:
        keys = (self.anchors // np.uint64(counters) >> np.uint64(8)).astype(np.uint32)
        for counter, own in self.asked.items():
            yield counter, block, keys[own].tobytes(), packed(np.minimum(self.own[own], 255).astype(np.uint8))

    def strings(self, replies: list[dict], shards: int) -> _Strings:
        """The strings around anchors that several documents have."""
        shared = np.zeros(len(self.anchors), np.uint8)
        for reply in replies:
            shared[self.asked[reply["counter"]]] = unpacked(reply["shared"], np.uint8)
        shared = shared[np.searchsorted(self.anchors, self.least)]
        at, keys, crowded = self.inside[shared > 0], self.least[shared > 0], shared[shared > 0] > 1
        keys[crowded] = word_hashes(self.text, at[crowded], at[crowded] + self.window)
        return _Strings(self, at, keys, shards)


class _Strings:
    """Windows cut out as strings, each different one once, for the first document of the block that has it."""

    def __init__(self, block: _Block, at: np.ndarray, keys: np.ndarray, shards: int) -> None:
        self.block, self.at = block, at
        runs = _starts(keys, at - np.arange(len(at)))
        since = np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))
        heads = np.flatnonzero(since % STRING_WINDOWS == 0)
        self.sizes = np.diff(np.append(heads, len(at)))
        starts = at[heads]
        names = word_hashes(block.text, starts, starts + self.sizes + block.window - 1)
        # Documents are in the order of their ids, so the first place is the smallest id's.
        _, pick, self.which = np.unique(names, return_index=True, return_inverse=True)
        self.starts, self.windows, self.keys = starts[pick], self.sizes[pick], keys[heads[pick]]
        self.ids = block.ids[block.owner[self.starts]]
        self.dealt = dict(_parts(self.keys % np.uint64(shards)))

    def rows(self, number: int) -> Iterator[tuple]:
        for shard, own in self.dealt.items():
            lengths = self.windows[own] + self.block.window - 1
            text = self.block.text[_spread(self.starts[own], lengths)]
            yield shard, number, packed(text), packed(lengths.astype(np.uint16)), packed(self.ids[own]), packed((self.keys[own] >> np.uint64(32)).astype(np.uint32))

    def removed(self, replies: list[dict]) -> np.ndarray:
        """Whether each byte of the block lies in a window that an earlier document has."""
        offsets = np.cumsum(self.windows) - self.windows
        earlier = np.zeros(int(self.windows.sum()), bool)
        for reply in replies:
            own = self.dealt[reply["shard"]]
            earlier[_spread(offsets[own], self.windows[own])] = unpacked(reply["earlier"], bool)
        found = earlier[_spread(offsets[self.which], self.sizes)]
        found |= self.block.ids[self.block.owner[self.at]] > np.repeat(self.ids[self.which], self.sizes)
        change = np.zeros(len(self.block.text) + 1, np.int32)
        change[self.at[found]] += 1
        change[self.at[found] + self.block.window] -= 1
        return np.cumsum(change[:-1]) > 0


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _count_anchors(table: pa.Table, crowd: int) -> pa.Table:
    """For each anchor asked about, 0 if one document has it, 1 if several do, 2 if very many."""
    asked = table.to_pylist()
    keys = [np.frombuffer(row["keys"], np.uint32) for row in asked]
    own = np.concatenate([unpacked(row["own"], np.uint8) for row in asked])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, own, len(distinct))[at]
    shared = np.split((counts > 1).astype(np.uint8) + (counts > crowd), np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": table.column("block"), "counter": table.column("counter"), "shared": pa.array([packed(s.astype(np.uint8)) for s in shared], pa.binary())})


def first_ids(text: np.ndarray, lengths: np.ndarray, ids: np.ndarray, keys: np.ndarray, window: int, collection_bytes: int) -> np.ndarray:
    """For each window of each string, in order, the smallest id of a string that has it.

    Equal windows have equal ``keys``.  Equal strings are taken once; a string
    that is alone under its key meets no other, so its windows have its own id.
    """
    starts = np.cumsum(lengths) - lengths
    names = word_hashes(text, starts, starts + lengths)
    order = np.lexsort((ids, names, keys))
    once = _starts(names[order], keys[order])
    pick, which = order[once], np.empty(len(order), np.int64)
    which[order] = np.repeat(np.arange(len(once)), np.diff(np.append(once, len(order))))
    sizes = lengths[pick] - window + 1
    offsets, first = np.cumsum(sizes) - sizes, np.repeat(ids[pick], sizes)
    heads = _starts(keys[pick])
    members = np.diff(np.append(heads, len(pick)))
    several = np.flatnonzero(np.repeat(members > 1, members))
    # Whole keys are put together until a collection is full.
    filled = np.cumsum(lengths[pick[several]]) // collection_bytes
    key_starts = _starts(keys[pick[several]]) if len(several) else several
    collection = np.repeat(filled[key_starts], np.diff(np.append(key_starts, len(several))))
    for _, part in _parts(collection):
        own = several[part]
        own_lengths = lengths[pick[own]]
        ends = np.cumsum(own_lengths)
        # Bytes of UTF-8 texts stay below 255, which leaves 0 for the end of a string.
        symbols = text[_spread(starts[pick[own]], own_lengths)] + np.uint8(1)
        groups = window_groups(symbols, ends - own_lengths, ends, window)
        places = _spread(offsets[own], sizes[own])
        smallest = np.full(int(groups.max()) + 1, LAST)
        np.minimum.at(smallest, groups, first[places])
        first[places] = smallest[groups]
    return first[_spread(offsets[which], sizes[which])]


def remove_earlier_copies(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text", sizes: Sizes = Sizes()) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) of every row, without the bytes that earlier documents have.

    A byte goes if some ``window`` bytes around it, within its text, also start
    in a row with a smaller id; all are judged on the input.  What is removed
    may cut a character in two.  Ids are whole numbers, and a null id comes
    after all others.  Rows that repeat an id are one document and do not
    remove each other's text.  Null and empty texts have no bytes, and texts
    shorter than the window stay whole.
    """
    if window <= ANCHOR:
        raise ValueError(f"window must be above {ANCHOR} bytes")
    read = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST))).alias("id"), F.col(text_col).alias("text"))
    blocks = read.mapInArrow(lambda batches: (b for batch in batches for b in _blocks(batch, sizes.block)), "ids binary, lengths binary, text binary").withColumn("block", F.monotonically_increasing_id())
    blocks = stored(blocks, "text-blocks", BLOCK_BATCH_BYTES)
    size = blocks.agg(F.sum(F.length("text"))).first()[0] or 0
    # Packed texts take about a third of their bytes.
    counters, shards = (max(8, -(-3 * size // part)) for part in (sizes.counter, sizes.shard))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            if questions := list(_Block(row, window, counters).questions(row["block"], counters)):
                yield pa.record_batch([pa.array(c) for c in zip(*questions)], names=["counter", "block", "keys", "own"])

    questions = blocks.mapInArrow(ask, "counter long, block long, keys binary, own binary")
    answers = questions.groupBy("counter").applyInArrow(lambda table: _count_anchors(table, sizes.crowd), "block long, counter long, shared binary")
    answers = stored(answers.groupBy("block").agg(F.collect_list(F.struct("counter", "shared")).alias("shared")), "shared-anchors")
    informed = blocks.join(answers, "block", "left")

    def strings(row: dict) -> _Strings:
        return _Block(row, window, counters).strings(row["shared"] or [], shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            if rows := list(strings(row).rows(row["block"])):
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["shard", "block", "text", "lengths", "ids", "keys"])

    def search(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        text, ids = (np.concatenate([unpacked(row[c], kind) for row in rows]) for c, kind in (("text", np.uint8), ("ids", np.int64)))
        keys = np.concatenate([unpacked(row["keys"], np.uint32) for row in rows])
        lengths = [unpacked(row["lengths"], np.uint16).astype(np.int64) for row in rows]
        first = first_ids(text, np.concatenate(lengths), ids, keys, window, sizes.collection)
        earlier = first < np.repeat(ids, np.concatenate(lengths) - window + 1)
        parts = np.split(earlier, np.cumsum([int((x - window + 1).sum()) for x in lengths])[:-1])
        return pa.table({"block": table.column("block"), "shard": table.column("shard"), "earlier": pa.array([packed(p) for p in parts], pa.binary())})

    dealt = informed.mapInArrow(deal, "shard long, block long, text binary, lengths binary, ids binary, keys binary")
    matches = dealt.groupBy("shard").applyInArrow(search, "block long, shard long, earlier binary")
    matches = stored(matches.groupBy("block").agg(F.collect_list(F.struct("shard", "earlier")).alias("earlier")), "earlier-windows")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            found = strings(row)
            gone, cuts = found.removed(row["earlier"] or []), found.block.cuts
            first = gone.copy()
            first[1:] &= ~gone[:-1] | (found.block.owner[1:] != found.block.owner[:-1])
            removed, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[cuts]) for x in (gone, first))
            kept, ends = found.block.text[~gone].tobytes(), np.concatenate(([0], np.cumsum(~gone)))[cuts]
            digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([pa.array(x) for x in (found.block.ids, np.diff(cuts), removed, spans, digests)], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = informed.join(matches, "block", "left").mapInArrow(finish, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return found.withColumn("id", F.nullif("id", F.lit(int(LAST))).cast(docs.schema[id_col].dataType))
