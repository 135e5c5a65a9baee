"""Removal of earlier copies against a search of all windows, and the sorting of suffixes behind it."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from velodock.llm.collection_bwt import window_groups
from velodock.llm.earlier_copies import Sizes, remove_earlier_copies


def _expected(rows, window):
    texts = [(i, (text or "").encode()) for i, text in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - window + 1):
            piece = text[at : at + window]
            first[piece] = min(first.get(piece, 1 << 62), 1 << 62 if i is None else i)
    out = []
    for i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - window + 1):
            if first[text[at : at + window]] < (1 << 62 if i is None else i):
                gone[at : at + window] = [True] * window
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(text), sum(gone), spans, sha256(kept).hexdigest()))
    return sorted(out, key=str)


def _texts(rng):
    """Texts of few words with shared passages, edited copies, accents and long runs of one letter."""
    words = ["".join(rng.choice("abcdeé ") for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=40)) for _ in range(5)] + ["a" * 400, "ab" * 150]
    rows = []
    for i in rng.sample(range(1000), 60):
        parts = [rng.choice(passages)[rng.randrange(60) :] if rng.random() < 0.4 else " ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(4)]
        rows.append((i, "".join(parts)))
    copy = rows[0][1]
    rows += [(2000 + k, copy[:k] + "X" + copy[k:]) for k in range(0, 60, 7)]
    return rows + [(3000, None), (3001, ""), (3002, "short"), (3003, copy), (3003, copy), (None, copy), (None, "only here " * 9)]


@pytest.mark.parametrize("sizes", [Sizes(), Sizes(block=3000, counter=5000, shard=2000, collection=5000), Sizes(block=3000, crowd=2)])
def test_removal_equals_a_search_of_all_windows(spark, documents, sizes):
    rows = _texts(random.Random(sizes.block + sizes.crowd))
    df = documents([(i, text, "a") for i, text in rows]).repartition(3)
    found = remove_earlier_copies(df, window=50, sizes=sizes)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(rows, 50)


def test_no_rows(spark, documents):
    assert remove_earlier_copies(documents([(1, "a", "a")]).limit(0)).count() == 0


def test_equal_windows_share_a_group():
    rng = np.random.default_rng(1)
    for _ in range(100):
        window, lengths = int(rng.integers(1, 9)), rng.integers(9, 18, rng.integers(1, 12))
        text, ends = rng.integers(1, 3, lengths.sum()).astype(np.uint8), np.cumsum(lengths)
        groups = window_groups(text, ends - lengths, ends, window)
        pieces = [bytes(text[i : i + window]) for a, b in zip(ends - lengths, ends) for i in range(a, b - window + 1)]
        assert len(set(zip(pieces, groups))) == len(set(pieces)) == len(set(groups))
