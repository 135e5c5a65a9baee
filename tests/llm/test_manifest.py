"""Manifest proofs against a plain tree built in one list."""

from __future__ import annotations

from hashlib import sha256

import pytest

from velodock.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes, fanout):
    """The top of a list of nodes, and for each the siblings before and after its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, way in enumerate(ways):
            first = at[i] - at[i] % fanout
            way.append((nodes[first : at[i]], nodes[at[i] + 1 : first + fanout]))
            at[i] //= fanout
        nodes = [_hash("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
    return nodes[0], ways


def _expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], _leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for _, leaf in sorted(groups[g])], fanout) for g in names}
    root, crown = _tree([trees[g][0] for g in names], fanout)
    out = []
    for g, above in zip(names, crown):
        for (i, leaf), way in zip(sorted(groups[g]), trees[g][1]):
            out.append((i, leaf, trees[g][0], root, "".join(d for before, after in way + above for d in before + after)))
    return sorted(out)


@pytest.mark.parametrize("fanout, levels", [(2, 10), (2, 2), (3, 1)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i * 7 % 101, "en", f"text {i}" * (i % 3)) for i in range(101)] + [(i, "de", None) for i in range(200, 209)]
    # A language without a name, an empty one, one with a single row, and a row stored five times.
    rows += [(300, None, "über"), (301, None, ""), (302, "", "x"), (303, "é", "y")] + [(304, "fr", "same")] * 5
    df = spark.createDataFrame([(*row, row[2], "e", 5) for row in rows], "doc_id long, lang string, text string, now string, group string, rank int")
    df = df.selectExpr("*", "CASE WHEN doc_id = 207 THEN 'changed' ELSE text END AS text_now")
    found = manifest.prove_rows(df, COLUMNS, "doc_id", "lang", ["doc_id", "lang", "text_now"], fanout).collect()
    assert sorted((r["id"], r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == _expected(rows, fanout)
    assert {r["id"] for r in found if not r["verified"]} == {207}
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, text string")
    row = manifest.prove_rows(one, COLUMNS, "doc_id", "lang").first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == _leaf((1, "en", "a")) and row["siblings"] == "" and row["verified"]
    assert manifest.prove_rows(one.limit(0), COLUMNS, "doc_id", "lang").count() == 0
