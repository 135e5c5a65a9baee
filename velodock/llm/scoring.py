"""Language-model scores of documents by deleted interpolation.

The model mixes three estimates of the next token: its share after the
previous token, its share of all tokens, and an equal share of the
vocabulary.  The mixture weights depend on how often the previous token was
seen.  Expectation-maximisation learns them on a fold of the training
documents, whose own counts are deleted from the estimates first.

Counts cover the whole corpus without moving a row per token.  Documents are
read in blocks; each block asks for the counts of its distinct words and word
pairs in packed arrays, spread over many counters by hash, and gets counts back
in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.llm.tables import row_batches, stored
from velodock.llm.words import LOWER, mix, packed, rows_of, text_pieces, unpacked, word_hashes, word_spans

BLOCK_BYTES = 2 << 20
#: Tokens of the corpus for each counter; sizes its memory.
COUNTER_TOKENS = 2_000_000
#: Folds 0..9 by checksum of the id: 0 is held out, 1 also tunes the mixture weights.
HELD_OUT, TUNING = 0, 1
_END = np.uint64(0x5DEECE66D)
_KEEP = np.uint64((1 << 40) - 1)

_BLOCK = "tuning boolean, ids array<string>, lengths binary, trained binary, words binary, tokens binary"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and each text's number of them."""
    tokens, lengths = [], []
    for _, _, data, offsets in text_pieces(texts):
        starts, ends, firsts = word_spans(data, offsets)
        lengths.append(np.diff(firsts) + 1)
        tokens.append(np.full(int(lengths[-1].sum()), _END, np.uint64))
        inner = np.ones(len(tokens[-1]), bool)
        inner[np.cumsum(lengths[-1]) - 1] = False
        tokens[-1][inner] = word_hashes(LOWER[data], starts, ends)
    return np.concatenate(tokens), np.concatenate(lengths)


def _block(docs: pa.RecordBatch, tuning: bool) -> pa.RecordBatch:
    """One block: distinct word hashes, and each token's number among them."""
    tokens, lengths = _tokens(docs.column("text"))
    words, numbers = np.unique(tokens, return_inverse=True)
    trained = docs.column("fold").to_numpy(zero_copy_only=False) != HELD_OUT
    ids = pa.array([docs.column("id").to_pylist()], pa.list_(pa.string()))
    row = [packed(lengths.astype(np.uint32)), packed(trained), words.tobytes(), packed(numbers.astype(np.uint32))]
    return pa.record_batch([pa.array([tuning]), ids, *(pa.array([v]) for v in row)], names=["tuning", "ids", "lengths", "trained", "words", "tokens"])


def _pieces(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """The documents of some batches, cut where a block is full."""
    if not held:
        return []
    docs = pa.concat_batches(held)
    return [docs.slice(first, end - first) for first, end, *_ in text_pieces(docs.column("text"), BLOCK_BYTES)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as blocks, those of the tuning fold apart.

    A block fills over as many batches as it takes, so batches can be small.
    """
    waiting: dict[bool, list[pa.RecordBatch]] = {True: [], False: []}
    for batch in batches:
        tunes = pc.equal(batch.column("fold"), TUNING)
        for tuning, held in waiting.items():
            held.append(batch.filter(tunes if tuning else pc.invert(tunes)))
            if sum(part.column("text").nbytes for part in held) > BLOCK_BYTES:
                pieces = _pieces(held)
                # The last of several pieces may have room for texts of the next batch.
                full = pieces[:-1] or pieces
                for docs in full:
                    yield _block(docs, tuning)
                held[:] = pieces[len(full) :]
    for tuning, held in waiting.items():
        for docs in _pieces(held):
            yield _block(docs, tuning)


class _Block:
    """A block's tokens and its distinct words and pairs, in the order in which counts are asked for."""

    def __init__(self, row: dict, counters: int) -> None:
        self.lengths, trained = unpacked(row["lengths"], np.uint32).astype(np.int64), unpacked(row["trained"], bool)
        self.ids, self.trained = row["ids"], trained
        self.words, self.tokens = np.frombuffer(row["words"], np.uint64), unpacked(row["tokens"], np.uint32).astype(np.int64)
        end = int(np.searchsorted(self.words, _END))
        self.learned = np.repeat(trained, self.lengths)
        # A text starts after the end of another one.
        self.before = np.concatenate(([end], self.tokens[:-1])) if len(self.tokens) else self.tokens
        pairs, self.pair = np.unique(self.before * len(self.words) + self.tokens, return_inverse=True)
        keys = mix(self.words[pairs // len(self.words)] * np.uint64(3) + mix(self.words[pairs % len(self.words)]))
        self.own_words = np.bincount(self.tokens, self.learned, len(self.words)).astype(np.uint32)
        self.own_pairs = np.bincount(self.pair, self.learned, len(pairs)).astype(np.uint32)
        self.word_order = np.argsort(mix(self.words) % np.uint64(counters), kind="stable")
        self.pair_order = np.argsort(keys % np.uint64(counters), kind="stable")
        self.word_cuts = np.searchsorted((mix(self.words) % np.uint64(counters))[self.word_order], np.arange(counters + 1))
        self.pair_cuts = np.searchsorted((keys % np.uint64(counters))[self.pair_order], np.arange(counters + 1))
        self.pair_keys = (keys // np.uint64(counters)) & _KEEP

    def counted(self, replies: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Counts of all words and pairs of the block, from the counters' replies."""
        word_counts, pair_counts = np.zeros(len(self.words)), np.zeros(len(self.own_pairs))
        for reply in replies:
            k = reply["counter"]
            word_counts[self.word_order[self.word_cuts[k] : self.word_cuts[k + 1]]] = unpacked(reply["words"], np.uint64)
            pair_counts[self.pair_order[self.pair_cuts[k] : self.pair_cuts[k + 1]]] = unpacked(reply["pairs"], np.uint64)
        return word_counts, pair_counts


def _questions(blocks: DataFrame, counters: int) -> DataFrame:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            b = _Block(row, counters)
            out = []
            for k in range(counters):
                words, pairs = (order[cuts[k] : cuts[k + 1]] for order, cuts in ((b.word_order, b.word_cuts), (b.pair_order, b.pair_cuts)))
                if len(words) or len(pairs):
                    keys = b.pair_keys[pairs]
                    small = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes() + (keys >> np.uint64(32)).astype(np.uint8).tobytes()
                    out.append((k, row["block"], b.words[words].tobytes(), packed(b.own_words[words]), small, packed(b.own_pairs[pairs])))
            yield pa.record_batch([pa.array(c) for c in zip(*out)], names=["counter", "block", "words", "own_words", "pairs", "own_pairs"])

    return blocks.mapInArrow(ask, "counter long, block long, words binary, own_words binary, pairs binary, own_pairs binary")


def _count(table: pa.Table) -> pa.Table:
    """All questions of one counter: sum the blocks' own counts and answer each block in its order."""
    asked = table.to_pylist()
    answers: list[list[bytes]] = []
    for what in ("words", "pairs"):
        keys = []
        for row in asked:
            if what == "words":
                keys.append(np.frombuffer(row[what], np.uint64))
            else:
                n = len(row[what]) // 5
                keys.append(np.frombuffer(row[what], np.uint32, n).astype(np.uint64) | np.frombuffer(row[what], np.uint8, n, 4 * n).astype(np.uint64) << np.uint64(32))
        own = np.concatenate([unpacked(row[f"own_{what}"], np.uint32) for row in asked])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, own, len(distinct)).astype(np.uint64)
        if what == "words":
            known, tokens = int((totals > 0).sum()), int(totals.sum())
        answers.append([packed(part) for part in np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])])
    first = [1] + [0] * (len(asked) - 1)
    return pa.table({
        "counter": table.column("counter"), "block": table.column("block"), "word_counts": pa.array(answers[0], pa.binary()), "pair_counts": pa.array(answers[1], pa.binary()),
        "vocabulary": pa.array([known * f for f in first], pa.int64()), "tokens": pa.array([tokens * f for f in first], pa.int64()),
    })


def _band(contexts: np.ndarray) -> np.ndarray:
    """Bucket of a context's count: 0 for none, then one for each doubling."""
    return np.where(contexts > 0, np.floor(np.log2(np.maximum(contexts, 1))) + 1, 0).astype(int)


def _pair_share(pairs: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Share of a context's uses that its pair holds.

    Pairs are counted under shortened hashes.  In a large corpus two pairs can
    share one, and would then seem more frequent than their contexts.
    """
    return np.minimum(pairs, contexts) / np.maximum(contexts, 1)


def learn_weights(bands: np.ndarray, pair: np.ndarray, single: np.ndarray, flat: float, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights of each band by expectation-maximisation on held-out events counted in ``n``."""
    weights = np.tile([0.4, 0.5, 0.1], (65, 1))
    weights[0] = 0, 0.9, 0.1
    chances = np.column_stack((pair, single, np.full(len(pair), flat)))
    for _ in range(rounds):
        share = weights[bands] * chances
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(bands, share[:, k], 65) for k in range(3)])
        # One event spread evenly keeps every weight above zero.
        weights = (sums + 1 / 3) / (sums.sum(axis=1, keepdims=True) + 1)
        weights[0] = [0, *(weights[0][1:] / weights[0][1:].sum())]
    return weights


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    Tokens are the lower-cased words of the whole text and one end.  The model
    learns from documents whose id's CRC-32 leaves a remainder by ten; a null
    id counts as a training document.  ``n_known`` counts tokens seen in
    training, ``base_score`` is the log10 probability under single-token
    counts with 0.1 added, ``score`` the one under the mixture.  Null and
    empty texts are one end token.  Ids are returned in their own type.
    """
    fold = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 10, F.lit(2)).cast("int")
    read = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), fold.alias("fold"))
    blocks = stored(read.mapInArrow(_blocks, _BLOCK).withColumn("block", F.monotonically_increasing_id()), "token-blocks")
    size = blocks.agg(F.sum(F.length("tokens"))).first()[0] or 0
    counters = max(8, -(-size // (2 * COUNTER_TOKENS)))
    answers = _questions(blocks, counters).groupBy("counter").applyInArrow(_count, "counter long, block long, word_counts binary, pair_counts binary, vocabulary long, tokens long")
    answers = stored(answers, "token-counts")
    totals = answers.agg(F.sum("vocabulary"), F.sum("tokens")).first()
    vocabulary, tokens = totals[0] or 0, totals[1] or 0
    flat, most = 1 / (vocabulary + 1), max(tokens, 1)

    def answered(asking: DataFrame) -> DataFrame:
        reply = F.struct("counter", F.col("word_counts").alias("words"), F.col("pair_counts").alias("pairs"))
        return asking.join(answers.groupBy("block").agg(F.collect_list(reply).alias("replies")), "block")

    def events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the tuning fold's tokens by band and rounded chances, the block's own counts deleted."""
        for row in rows_of(batches):
            b = _Block(row, counters)
            words, pairs = b.counted(row["replies"])
            words, pairs = words - b.own_words, pairs - b.own_pairs
            contexts = words[b.before]
            pair = _pair_share(pairs[b.pair], contexts)
            single = words[b.tokens] / most
            steps = [np.where(p > 0, np.round(-4 * np.log2(np.maximum(p, 1e-70))), 999).astype(np.int64) for p in (pair, single)]
            cells, n = np.unique((_band(contexts) * 1000 + steps[0]) * 1000 + steps[1], return_counts=True)
            yield pa.record_batch([pa.array(cells), pa.array(n)], names=["cell", "n"])

    tuned = answered(blocks.where("tuning")).mapInArrow(events, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    with row_batches(docs.sparkSession):
        tuned = tuned.toPandas()
    cells = tuned["cell"].to_numpy(np.int64)
    pair, single = (np.where(step == 999, 0.0, 2.0 ** (-step / 4)) for step in (cells // 1000 % 1000, cells % 1000))
    weights = learn_weights(cells // 1_000_000, pair, single, flat, tuned["n"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            b = _Block(row, counters)
            words, pairs = b.counted(row["replies"])
            contexts, seen = words[b.before], words[b.tokens]
            w = weights[_band(contexts)]
            chance = w[:, 0] * _pair_share(pairs[b.pair], contexts) + w[:, 1] * seen / most + w[:, 2] * flat
            base = np.log10((seen + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
            firsts = np.cumsum(b.lengths) - b.lengths
            sums = [np.add.reduceat(x, firsts) for x in ((seen > 0).astype(np.int64), base, np.log10(chance))]
            columns = [pa.array(b.ids, pa.string()), pa.array(~b.trained), pa.array(b.lengths), pa.array(sums[0]), pa.array(np.full(len(b.ids), tokens)), *map(pa.array, sums[1:])]
            yield pa.record_batch(columns, names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scored = answered(blocks).mapInArrow(score, "id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return stored(scored, "document-scores").withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))
