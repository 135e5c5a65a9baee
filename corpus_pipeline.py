"""From raw documents to training batches.

Five stages, each a function of (spark, docs, tables_dir) that works on all
documents the stage before it kept: reject poor and toxic documents, keep one
of each group of near copies, mask personal data, mix the sources to target
weights, and pack the mix into batches.  ``run`` writes each stage's result to
the shared scratch folder, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velodock.llm.mixing import mixed_documents
from velodock.llm.packing import packed_batches
from velodock.llm.pii import masked
from velodock.llm.quality import accepted
from velodock.llm.simhash import one_per_group
from velodock.llm.tables import read_table, stored


def reject_faulty(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return accepted(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return one_per_group(docs, shingle=3, radius=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return masked(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixed_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The batch and slot of each document."""
    return packed_batches(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", reject_faulty),
    ("near-duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_targets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
