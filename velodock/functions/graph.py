"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.workspace import write_once


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` of one type; links to itself and null
    ends are ignored, repeated links count once, and nodes without links are
    not returned.  Each turn first hangs every node's larger neighbours under
    the smallest node next to it, then a node's several smaller neighbours
    under the smallest of them, until all trees are stars.  Only minima and
    single links move, and they are written before they are joined, so Spark
    can split the links of a node that has very many.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    links = write_once(links.distinct(), "links")
    while True:
        both = links.union(links.select("high", "low")).toDF("node", "other")
        least = write_once(both.groupBy("node").agg(F.min("other").alias("least")), "least")
        hung = links.join(least, F.col("low") == F.col("node")).select(F.least("low", "least").alias("low"), "high")
        hung = write_once(hung.distinct(), "links")
        least = write_once(hung.groupBy("high").agg(F.min("low").alias("least")), "least")
        low_end = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
        links = write_once(hung.join(least, "high").select(F.col("least").alias("low"), low_end.alias("high")).distinct(), "links")
        several = links.groupBy("high").agg(F.count("*").alias("n")).where("n > 1")
        chained = links.join(links.select(F.col("high").alias("low")), "low", "left_semi")
        if several.isEmpty() and chained.isEmpty():
            roots = links.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct()
            return links.select(F.col("high").alias("node"), F.col("low").alias("label")).union(roots)
