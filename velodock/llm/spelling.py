"""Groups of spelling variants: words one letter apart, led by the most frequent form.

All beginnings of all words are numbered, as nodes of a trie, and all endings,
as nodes of the trie of the reversed words.  A word without one of its letters
is then a pair of numbers, and so is a word cut in two; two words are one letter
apart exactly if they share such a pair.  A pair leaves only one letter open, so
the words that meet in it are never more than the letters of the alphabet.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodock.llm.tables import stored

#: Letters of words: A to Z in both cases, and the accented range of Latin-1.
LETTER_RUN = r"[A-Za-zÀ-ÿ]+"

#: Words of the vocabulary that one task numbers, on average.
TASK_WORDS = 100_000

#: A word that bounds the range of a task, with the numbers of its beginnings.
Cut = tuple[str, list[int]]
START: Cut = ("", [0])


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) of each run of letters in each text, A-Z in lower case; null and empty texts have none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(text_col, upper, upper.lower()), F.lit(LETTER_RUN), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))


def trie_nodes(words: Iterable[str], task: int, start: Cut = START, stop: Cut = START) -> Iterator[list[int]]:
    """For each of the sorted ``words`` of a task, the numbers of its beginnings, the empty one first.

    ``start`` and ``stop`` are the cuts around the task's range.  A beginning
    shared with one of them may occur in other tasks too, so it takes its number
    from there; all others are this task's alone.
    """
    (before, way), (beyond, after), fresh = start, stop, 0
    for word in words:
        shared, ahead = _common(before, word), _common(word, beyond)
        way = way[: shared + 1]
        for depth in range(shared + 1, len(word) + 1):
            fresh += 1
            way.append(after[depth] if depth <= ahead else task << 40 | fresh)
        before = word
        yield way


def _common(a: str, b: str) -> int:
    """Number of letters with which both words begin."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _numbered_trie(keyed: DataFrame, words_per_task: int) -> DataFrame:
    """(word, n, number, nodes): place in the order of ``key``, and the numbers of the beginnings of ``key``."""
    chosen = keyed.where(F.pmod(F.xxhash64("key"), F.lit(words_per_task)) == 0).select("key")
    words = sorted(row["key"] for row in chosen.collect())
    cuts = [START, *zip(words, trie_nodes(words, 0)), START]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tasks = [bisect_right(words, key) + 1 for key in batch.column("key").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(tasks, pa.int64())], names=[*batch.schema.names, "task"])

    def number(table: pa.Table) -> pa.Table:
        table, task = table.sort_by("key"), table.column("task")[0].as_py()
        nodes = pa.array(trie_nodes(table.column("key").to_pylist(), task, cuts[task - 1], cuts[task]), pa.list_(pa.int64()))
        numbers = pa.array(range(task << 40, (task << 40) + len(table)), pa.int64())
        return pa.table({"word": table.column("word"), "n": table.column("n"), "number": numbers, "nodes": nodes})

    dealt = keyed.mapInArrow(deal, "word string, n long, key string, task long")
    return dealt.groupBy("task").applyInArrow(number, "word string, n long, number long, nodes array<long>")


def numbered_tries(vocabulary: DataFrame, words_per_task: int | None = None) -> DataFrame:
    """``vocabulary`` (word, n) with ``number``, ascending by code point, and the numbers of the beginnings
    (``begins``) and endings (``ends``) of each word, the empty one first; ``first`` tells which letters
    differ from the one before.

    Every task numbers a range of the sorted words.  The ranges are cut at
    words chosen by their hash, one in ``words_per_task``; only these go to the driver.
    """
    size = words_per_task or TASK_WORDS
    begins = _numbered_trie(vocabulary.select("word", "n", F.col("word").alias("key")), size).withColumnRenamed("nodes", "begins")
    ends = _numbered_trie(vocabulary.select("word", "n", F.reverse("word").alias("key")), size)
    both = begins.join(ends.select("word", F.col("nodes").alias("ends")), "word").withColumn("letters", F.split("word", ""))
    first = F.transform("letters", lambda letter, i: (i == 0) | (letter != F.get("letters", i - 1)))
    return both.select("word", "n", "number", "begins", "ends", first.alias("first"))


def _near(words: DataFrame) -> DataFrame:
    """(number, n_near, best): for each word with near ones, how many there are and the most frequent of them.

    A word enters a pair for each letter left out (``open``) and for each place
    where one could be put in.  Leaving out either of two equal neighbours gives
    the same word, so only the first of them counts as an inserted letter.
    """
    size = F.length("word")

    def entries(skipped: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), size - skipped),
            lambda i: F.struct(
                F.get("begins", i).alias("begin"), F.get("ends", size - skipped - i).alias("end"), F.lit(bool(skipped)).alias("open"), (F.get("first", i) if skipped else F.lit(True)).alias("first")
            ),
        )

    placed = words.select("number", "n", F.explode(F.concat(entries(1), entries(0))).alias("at"))
    member = F.struct("n", (-F.col("number")).alias("last"), "at.open", "at.first")
    pairs = placed.groupBy("at.begin", "at.end").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)

    def partners(one: Column) -> Column:
        return F.filter("members", lambda other: (one["last"] != other["last"]) & ((one["open"] & other["open"]) | (one["first"] & other["first"])))

    met = F.transform("members", lambda one: F.struct((-one["last"]).alias("number"), F.size(partners(one)).alias("near"), F.array_max(partners(one)).alias("best")))
    met = pairs.select(F.explode(met).alias("met")).where("met.near > 0").select("met.*")
    return met.groupBy("number").agg(F.sum("near").alias("n_near"), F.max(F.struct("best.n", "best.last")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(number, root): the last form that each word of ``forms`` (number, form) leads to.

    Each step doubles the length of the way covered; frequency at least grows
    by a fixed ratio from form to form, so few steps are needed.
    """
    reached = forms.withColumnRenamed("form", "root")
    while True:
        onward = reached.select(F.col("number").alias("root"), F.col("root").alias("beyond"))
        reached = stored(reached.join(onward, "root", "left").select("number", F.coalesce("beyond", "root").alias("root"), F.isnotnull("beyond").alias("moved")), "word-roots")
        if reached.where("moved").isEmpty():
            return reached.select("number", "root")
        reached = reached.drop("moved")


def spelling_variants(words: DataFrame, word_col: str = "word", min_letters: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Each frequent word with its near words and the form it is a variant of.

    ``words`` has one row for each occurrence.  Words of at least
    ``min_letters`` code points that occur ``min_count`` times take part; nulls
    do not.  Two of them are near if one inserted, deleted or replaced code
    point turns one into the other.  A word's ``form`` is its most frequent near
    word (ties: the smallest by code point) if that is at least ``ratio`` times
    as frequent, else null; ``root`` follows forms to the last, and is the word
    itself without one.

    Returns word, form, root, n, n_near and form_n.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in circles")
    vocabulary = words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(vocabulary.where(F.col("n") >= min_count), "vocabulary")
    listed = stored(numbered_tries(vocabulary), "numbered-words")
    near = stored(_near(listed), "near-words")
    names = listed.select("number", "word", "n")
    forms = names.select("number", "n").join(near, "number").where(F.col("best.n") >= ratio * F.col("n"))
    forms = forms.select("number", (-F.col("best.last")).alias("form"), F.col("best.n").alias("form_n"))
    leads = stored(forms.join(_roots(forms.select("number", "form")), "number"), "word-forms")
    leads = leads.join(names.select(F.col("number").alias("form"), F.col("word").alias("form_word")), "form")
    leads = leads.join(names.select(F.col("number").alias("root"), F.col("word").alias("root_word")), "root")
    found = names.join(near.select("number", "n_near"), "number", "left").join(leads.select("number", "form_word", "root_word", "form_n"), "number", "left")
    return found.select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
