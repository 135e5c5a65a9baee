"""Personal data in texts: spans found by patterns and confirmed by weak supervision.

Base spans (e-mail addresses, IP addresses, payment cards, international phone
numbers) follow fixed patterns and always count.  Looser candidates, also
local phone numbers and secrets such as access keys and passwords, are voted on
by labelers: shape, checksum, word lists and context.  Expectation-maximisation
over all candidates estimates how reliable each labeler is and how likely each
candidate is real; a span classifier trained on those estimates decides.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from velodock.llm.tables import row_batches, stored

KINDS = ("email", "ip", "card", "phone", "secret")
LABELERS = ("shape", "checksum", "wordlist", "context")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Where a run of digits does not start an address, no later digit of it does.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_ASSIGNED = re.compile(r"=\s?[\"']?[^\s\"',;]{8,}")
_ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}")

#: Words near a span that speak for its kind.
_SPEAKS_FOR = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|client", re.I),
    "card": re.compile(r"card|visa|credit|payment|iban", re.I),
    "phone": re.compile(r"phone|tel\b|tel\.|call|mobile|fax", re.I),
    "secret": re.compile(r"passw|pwd|token|secret|key|AKIA", re.I),
}
#: Words near a number that speak against personal data.
_SPEAKS_AGAINST = re.compile(r"version|license|isbn|page|chapter|order|total", re.I)
_SECRET_NAME = re.compile(r"(?:password|passwd|pwd|token|secret|api_?key|access_?key)\s?$", re.I)


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all base spans; per kind leftmost and not overlapping."""
    found, after = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            after = m.end()
            found.append((start, after, 0))
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return found


def _loose_spans(text: str) -> list[tuple[int, int, int]]:
    """Further spans that may be personal data."""
    found = [(*m.span(), 2) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(_digits(m[0])) <= 19]
    found += [(*m.span(), 3) for m in _LOCAL_PHONE.finditer(text)]
    found += [(*m.span(), 4) for m in _ACCESS_KEY.finditer(text)]
    if "=" in text:
        for m in _ASSIGNED.finditer(text):
            if name := _SECRET_NAME.search(text, max(0, m.start() - 12), m.start()):
                found.append((name.start(), m.end(), 4))
    return found


def _votes(text: str, start: int, end: int, kind: int, base: bool) -> tuple[int, ...]:
    """One vote of each labeler: 1 for, -1 against, 0 for no opinion."""
    span, digits = text[start:end], _digits(text[start:end])
    near = text[max(0, start - 30) : start]
    if kind == 2:
        shape = 1 if len(digits) in (15, 16) else -1
        checksum = 1 if _luhn(digits) else 0
    elif kind == 4:
        shape = 1 if digits and len(digits) < len(span) else -1
        checksum = 1 if len(set(span)) >= 10 else -1
    else:
        shape, checksum = (1 if base else 0), (1 if len(set(digits)) > 2 or kind == 0 else -1)
    spoken = -1 if _SPEAKS_AGAINST.search(near) else 1 if _SPEAKS_FOR[KINDS[kind]].search(near if kind != 4 else near + span) else 0
    alone = not (start and text[start - 1].isalnum()) and not (end < len(text) and text[end].isalnum())
    return shape, checksum, spoken, 1 if alone else -1


def _code(kind: int, votes: tuple[int, ...]) -> int:
    code = kind
    for vote in votes:
        code = 3 * code + vote + 1
    return code


def candidates(text: str) -> list[dict]:
    """All spans of a text: start, end, kind, whether base, and the code of kind and votes."""
    base = base_spans(text)
    out = [(*span, True) for span in base]
    taken = bytearray(len(text))
    for start, end, _ in base:
        taken[start:end] = b"\1" * (end - start)
    for start, end, kind in _loose_spans(text):
        if taken.find(1, start, end) < 0:
            out.append((start, end, kind, False))
            taken[start:end] = b"\1" * (end - start)
    return [{"start": s, "end": e, "kind": k, "base": b, "code": _code(k, _votes(text, s, e, k, b))} for s, e, k, b in sorted(out)]


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("base", pa.bool_()), ("code", pa.int32())])


def candidate_column(text: Column) -> Column:
    """The candidates of a text column, by start and then kind; none for null."""

    @arrow_udf("array<struct<start int, end int, kind int, base boolean, code int>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([candidates(t.as_py() or "") for t in texts], pa.list_(_SPAN))

    return found(text)


def estimate_real(counts: pd.DataFrame, rounds: int = 100) -> np.ndarray:
    """How likely candidates of each (votes, n) row are real, by expectation-maximisation.

    Every labeler has its own vote rates for real and for false candidates;
    they start from the majority vote and are re-estimated until they settle.
    """
    votes, n = np.stack(counts["votes"].to_numpy()), counts["n"].to_numpy(float)
    real = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(rounds):
        log_odds = np.log((n @ real + 1) / (n @ (1 - real) + 1)) * np.ones(len(n))
        for i in range(votes.shape[1]):
            for vote in (-1, 0, 1):
                same = votes[:, i] == vote
                # The prior keeps a labeler's vote from ever speaking against itself.
                yes = (n[same] @ real[same] + 2 + 2 * (vote > 0)) / (n @ real + 8)
                no = (n[same] @ (1 - real[same]) + 2 + 2 * (vote < 0)) / (n @ (1 - real) + 8)
                log_odds[same] += np.log(yes / no)
        fresh = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        moved, real = np.abs(fresh - real).max(), fresh
        if moved < 1e-6:
            break
    return real


def train_span_classifier(found: DataFrame) -> list[int]:
    """Codes of the candidates to keep, learned from a table with the column ``spans``.

    Only the counts of each code leave the executors: there are at most
    405, whatever the size of the corpus.
    """
    with row_batches(found.sparkSession):
        counts = found.select(F.explode("spans").alias("s")).groupBy("s.code").agg(F.count("*").alias("n")).toPandas()
    table = pd.DataFrame([(_code(k, v), k, np.array(v)) for k in range(len(KINDS)) for v in product((-1, 0, 1), repeat=len(LABELERS))], columns=["code", "kind", "votes"])
    table = table.merge(counts, on="code", how="left").fillna({"n": 0})
    if not table["n"].sum():
        return []
    real = estimate_real(table)
    # Logistic regression on kind and votes, fitted to the estimates and weighted by counts.
    x = np.column_stack((np.eye(len(KINDS))[table["kind"]], np.stack(table["votes"].to_numpy()))).astype(float)
    w, n = np.zeros(x.shape[1]), table["n"].to_numpy(float)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + np.eye(len(w)), x.T @ (n * (real - p)) - w)
    return table["code"][x @ w > 0].tolist()


def kept_spans(spans: Column, codes: list[int]) -> Column:
    """Base spans and the candidates whose code the classifier keeps."""
    keep = F.array(*[F.lit(c) for c in codes]) if codes else F.array().cast("array<int>")
    return F.filter(spans, lambda s: s["base"] | F.array_contains(keep, s["code"]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row: start, end, kind number and whether base, by start and then kind.

    Positions count code points.  Null and empty texts have no spans, and
    repeated rows are returned as often as they come.
    """
    found = stored(docs.select(F.col(id_col).alias("id"), candidate_column(F.col(text_col)).alias("spans")), "span-candidates")
    kept = kept_spans(F.col("spans"), train_span_classifier(found))
    by_place = F.array_sort(F.transform(kept, lambda s: F.struct(s["start"], s["kind"], s["end"], s["base"])))
    return found.select("id", by_place.alias("spans"))


def masked(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each personal span of the text replaced by its kind, as in ``[email]``.

    Overlapping spans are replaced together by the kind of the first.  All
    other text and columns stay as they are; a null text stays null.
    """
    codes = train_span_classifier(docs.select(candidate_column(F.col(text_col)).alias("spans")))
    keep = frozenset(codes)

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for text in (t.as_py() for t in texts):
            parts, at = [], 0
            for s in candidates(text) if text else ():
                if not (s["base"] or s["code"] in keep):
                    continue
                if s["start"] >= at:
                    parts += [text[at : s["start"]], f"[{KINDS[s['kind']]}]"]
                at = max(at, s["end"])
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    return docs.withColumn(text_col, mask(F.col(text_col)))
