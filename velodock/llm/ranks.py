"""Numbering the rows of sorted groups without bringing a group together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodock.llm.tables import small_side, stored


def ranked(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with ``rank``, from 0 within each ``group`` in the order of the columns ``order``, and the group's size ``n``.

    Rows are dealt to tasks by ranges of group and order, so a large group
    spans many tasks.  Each task numbers its rows; what the tasks before it
    hold of a group is added from one small row per task and group.  ``group``
    must not hold nulls.
    """
    laid = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("at", F.monotonically_increasing_id())
    laid = stored(laid, "sorted-rows")
    # The upper bits of these numbers are the task's.
    task = F.shiftright("at", 33).alias("task")
    runs = laid.groupBy(group, task).agg(F.min("at").alias("first"), F.count("*").alias("held"))
    of_group = Window.partitionBy(group)
    before = F.sum("held").over(of_group.orderBy("task")) - F.col("held")
    runs = stored(runs.select(group, "task", (before - F.col("first")).alias("shift"), F.sum("held").over(of_group).alias("n")), "runs")
    numbered = laid.withColumn("task", task).join(small_side(runs, runs.count()), [group, "task"])
    return numbered.withColumn("rank", F.col("at") + F.col("shift")).drop("at", "task", "shift")
