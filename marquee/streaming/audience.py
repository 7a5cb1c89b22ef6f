"""Distinct commenters over any range of days, from one stored summary per day.

A day's summary is a HyperLogLog sketch of its users. Sketches can be united, and adding a
user again changes nothing, so late and re-delivered comments only touch their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.components import written
from marquee.sources.tables import read_table
from marquee.streaming.tables import latest_values, write_batch
from marquee.workspace import new_folder

# A sketch has 2 ** 14 registers: at most 16 KB a day, and a standard error of 0.8%.
REGISTERS_LOG2 = 14
PERIODS = (1, 7, 30)
DAY_MICROS = 86_400_000_000


def add_comments(comments: DataFrame, table: str, batch_id: int) -> None:
    """Add ``comments`` (user_id, posted_at) to the summaries of their UTC days in ``table``.

    ``batch_id`` must grow from load to load; a load that failed is repeated under its own.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("posted_at") / DAY_MICROS).cast("int"))
    fresh = comments.groupBy(day.alias("day")).agg(
        F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("users"))
    stored = read_summaries(comments.sparkSession, table)
    if stored is not None:
        fresh = written(fresh, "days")
        known = stored.join(fresh.select("day"), "day", "left_semi")
        fresh = written(fresh.unionByName(known).groupBy("day").agg(
            F.hll_union_agg("users").alias("users")), "summaries")
    write_batch(fresh, batch_id, table)


def read_summaries(spark: SparkSession, table: str) -> DataFrame | None:
    """The current summary of every day: day, users."""
    return latest_values(spark, table, ["day"], ["users"])


def commenters_within(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct ``commenters`` of each of ``ranges`` (first_day, last_day), both included.

    Days without a comment have no summary and add nobody; a range without any has 0.
    """
    bounds = ["first_day", "last_day"]
    days = ranges.select(*bounds).distinct().withColumn(
        "day", F.explode(F.sequence(*bounds)))
    return days.join(summaries, "day", "left").groupBy(bounds).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).cast("long").alias(
            "commenters"))


def commenters_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of the active audience: commenters of the 1, 7 and 30 days up to each date."""
    table = new_folder(spark, "audience")
    add_comments(read_table(spark, tables_dir, "comment_lines"), table, 0)
    summaries = read_summaries(spark, table)
    lengths = F.explode(F.array(*map(F.lit, PERIODS)))
    ranges = summaries.select(F.col("day").alias("last_day"), lengths.alias("days")).withColumn(
        "first_day", F.date_sub("last_day", F.col("days") - 1))
    return commenters_within(summaries, ranges).select(
        "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"), "commenters")
