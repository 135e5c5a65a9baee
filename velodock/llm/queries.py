"""Corpus jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.llm import earlier_copies, html_text, mixing, near_vectors, nearest, packing, pii, quality, repeats, scoring, simhash
from velodock.llm.tables import read_table


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprint and smallest linked document."""
    groups = simhash.simhash_groups(read_table(spark, tables_dir, "documents"), shingle=3, radius=2)
    print_hex = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), print_hex.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at 150 % of their size takes."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), total_share=1.5, max_repeats=2)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken, "source", "copies")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a classifier trained on the labels rejects as poor or toxic."""
    judged = quality.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("row.doc_id", "poor", "toxic", "rejected")


def _span_list(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in pii.KINDS])
    said = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"]))
    return F.concat_ws(",", said)


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base spans, and all spans."""
    found = pii.personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    base_kinds = F.transform(base, lambda s: s["kind"])
    # Without the kind's number, only the spans of other kinds are left.
    counts = [
        (F.size(base) - F.size(F.array_remove(base_kinds, k))).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(pii.KINDS[:4])
    ]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def training_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a padded training batch of at most 65,536 tokens."""
    packed = packing.packed_batches(read_table(spark, tables_dir, "documents"), buckets=16, token_budget=65_536)
    return packed.withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the corpus, beside a single-token baseline."""
    return scoring.score_documents(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of 35 repeated words are removed."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"), window=35).withColumnRenamed("id", "doc_id")


def earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once 50 bytes that an earlier document has are removed."""
    return earlier_copies.remove_earlier_copies(read_table(spark, tables_dir, "documents"), window=50).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    texts = html_text.main_text(read_table(spark, tables_dir, "pages"))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95, and how many links each one has."""
    groups = near_vectors.near_vector_groups(read_table(spark, tables_dir, "embeddings"), threshold=0.95)
    return groups.withColumnRenamed("id", "vec_id")
