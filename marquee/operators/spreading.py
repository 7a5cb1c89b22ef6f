"""Joins and counts over as many tasks as they need, so that a task's memory stays bounded.

Spark sizes tasks by what they read. A join that makes many rows from few, or a count
with a group for nearly every row, needs memory for what it makes instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_A_TASK = 2_000_000


def tasks_for(rows: int | None, rows_a_task: int = ROWS_A_TASK) -> int:
    """Number of tasks among which ``rows`` are dealt."""
    return int(rows or 0) // rows_a_task + 1


def spread_join(left: DataFrame, right: DataFrame, key: str, sizes: DataFrame,
                rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """``left`` joined to ``right`` on ``key``, over tasks that each make about as many rows.

    ``sizes`` has the number of ``rows`` that each ``key`` makes. When those are too many for
    a task, several tasks share the key's rows of ``left`` and each gets those of ``right``.
    """
    tasks = tasks_for(sizes.agg(F.sum("rows")).first()[0], rows_a_task)
    large = F.broadcast(sizes.where(F.col("rows") > rows_a_task).select(
        key, (F.col("rows") / rows_a_task).cast("int").alias("_more")))
    more = F.coalesce("_more", F.lit(0))
    dealt = left.join(large, key, "left").withColumn(
        "_part", F.pmod(F.xxhash64(*left.columns), more + 1).cast("int"))
    repeated = right.join(large, key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), more)))
    return dealt.drop("_more").repartition(tasks, key, "_part").join(
        repeated.drop("_more").repartition(tasks, key, "_part"), [key, "_part"]).drop("_part")
