"""Personal data in long and odd texts; all numbers and addresses are made up."""

from __future__ import annotations

import random
import re
import time

from velodock.llm.pii import base_spans, candidates
from velodock.llm.queries import personal_spans

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def _by_patterns(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else False, 12 <= len(digits) <= 19 and _luhn(digits), 9 <= len(digits) <= 15)
            if fits[kind]:
                found.append((*m.span(), kind))
    return sorted(found)


def test_base_spans_equal_their_patterns():
    rng = random.Random(2)
    pieces = ["1", "25", "300", "0", ".", ".", "@", "a", "b.c", "+", "-", " ", "(", ")", "4111 1111 1111 1111", "10.0.0.1", "x@y.zz", "+1 555 123 4567", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert sorted(base_spans(text)) == _by_patterns(text), text


def test_long_runs_take_seconds():
    started = time.monotonic()
    assert candidates("0" * 5000 + ".1.1.1")[0]["end"] == 5006
    assert not candidates("7" * 1_000_000)
    assert len(candidates("call 555-123-4567, " * 100_000)) == 100_000
    assert not candidates("+1" + " (" * 500_000) and not candidates("@" + "a" * 1_000_000) and not candidates("a." * 500_000)
    assert time.monotonic() - started < 60


def test_spans_are_counted_by_their_own_kind(spark, tmp_path):
    # Made-up addresses and numbers.
    text = "a@b.co c@d.org e@f.net 10.0.0.1 10.0.0.2, 4111 1111 1111 1111, +1 555 123 4567"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(row)[:5] for row in rows] == [(1, 3, 2, 1, 1), (2, 0, 0, 0, 0)]
