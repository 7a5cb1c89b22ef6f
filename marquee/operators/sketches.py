"""Bounded-memory summaries: frequent items and distinct counts."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(tokens: DataFrame, word: str = "word", support: float = 0.001,
                   counters: int = 10000) -> DataFrame:
    """Words that may reach ``support`` of all tokens, with estimated counts.

    Returns ``word`` and ``est_count``. Every task keeps a sketch of about ``counters``
    words, and the sketches are merged. An estimate is never below the true count and
    exceeds it by at most ``3.5 * 0.75 / counters`` of all tokens, so no word that
    reaches ``support`` is missed.
    """
    most = min(counters, ceil(2 / support))
    found = tokens.agg(F.expr(f"approx_top_k(`{word}`, {most}, {counters})").alias("top"),
                       F.count(word).alias("total"))
    return found.select("total", F.inline("top").alias(word, "est_count")).where(
        F.col("est_count") >= F.col("total") * support).select(word, "est_count")


def distinct_estimate(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of ``column`` with the exact row count."""
    return df.agg(F.approx_count_distinct(column, rsd).alias("distinct"),
                  F.count(F.lit(1)).alias("rows"))
