"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from velodock.llm import spelling


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts, ratio):
    near = {w: [v for v in counts if _one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    # Few letters, so that most words have neighbours, runs of equal letters and shared beginnings.
    words = {"".join(rng.choice("abé") for _ in range(rng.choice((5, 6, 7)))) for _ in range(400)} | {"x" * 3000, "x" * 2999}
    counts = {w: rng.choice((3, 3, 4, 6, 9, 20, 50)) for w in words}
    rows = [(w, "a", 1) for w, n in counts.items() for _ in range(n)] + [("aaaa", "a", 1)] * 9 + [("seldom", "a", 1)] * 2 + [(None, "a", 1)] * 5
    df = spark.createDataFrame(rows, "word string, form string, n int").repartition(5)
    for size in (7, 100_000):
        # Small tasks put most beginnings across their borders.
        monkeypatch.setattr(spelling, "TASK_WORDS", size)
        found = spelling.spelling_variants(df).collect()
        assert len(found) == len(counts) and {tuple(r) for r in found} == _expected(counts, 2)
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_runs_of_letters(spark, documents):
    rows = [(1, "Don't STOP über-Äpfel x2y", "a"), (2, None, "a"), (3, "", "a"), (4, "12 !", "a")]
    found = [tuple(r) for r in spelling.letter_runs(documents(rows)).collect()]
    assert found == [(1, w) for w in ("don", "t", "stop", "über", "Äpfel", "x", "y")]
