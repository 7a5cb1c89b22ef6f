"""Joins dealt over tasks by the rows they make."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.spreading import spread_join


def test_tasks_share_the_rows_of_a_frequent_key(spark):
    left = spark.range(1000).select(F.when(F.col("id") < 900, 0).otherwise(F.col("id")).alias("key"),
                                    F.col("id").alias("a"))
    right = spark.range(5000).select((F.col("id") % 1000).alias("key"), F.col("id").alias("b"))
    sizes = left.groupBy("key").agg((F.count(F.lit(1)) * 5).alias("rows"))
    joined = spread_join(left, right, "key", sizes, rows_a_task=500)
    assert sorted(joined.collect()) == sorted(left.join(right, "key").collect())
    a_task = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert a_task < 2500
