"""Titles that differ by one typing error.

Two such titles become equal when the right character is left out of one or both. So each
title is indexed by everything that leaving out one character makes of it, and only titles
that meet there are compared. The place and the character left out tell the kind of error,
so what meets by chance is told apart without computing an edit distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_year
from marquee.plans.catalog import catalog_latest_records
from marquee.plans.discussion import plain_text

SHORTEST = 4


def one_error_apart(words: DataFrame, group: str, word: str) -> DataFrame:
    """Pairs (``group``, a, b), a < b, of the distinct words of a group one typing error apart.

    An error adds, leaves out or replaces a character, or swaps two neighbours.
    """
    text = F.col(word)
    # Place 0 stands for the whole word.
    cuts = F.transform(F.sequence(F.lit(0), F.length(text)), lambda at: F.struct(
        at.alias("at"), F.substring(text, at, F.least(at, F.lit(1))).alias("cut"),
        F.when(at == 0, text).otherwise(F.concat(
            F.substring(text, F.lit(1), at - 1),
            F.substring(text, at + 1, F.length(text)))).alias("rest")))
    index = words.select(group, word).distinct().select(
        group, F.col(word).alias("word"), F.inline(cuts)).withColumn("rest", F.xxhash64("rest"))
    a, b = index.alias("a"), index.alias("b")
    added = "a.at = 0 OR b.at = 0"
    replaced = "a.at = b.at"
    swapped = "abs(a.at - b.at) = 1 AND a.cut = b.cut"
    met = a.join(b, (F.col(f"a.{group}") == F.col(f"b.{group}"))
                 & (F.col("a.rest") == F.col("b.rest")) & (F.col("a.word") < F.col("b.word"))
                 & F.expr(f"{added} OR {replaced} OR {swapped}"))
    return met.select(f"a.{group}", F.col("a.word").alias("a"), F.col("b.word").alias("b")).distinct()


def title_near_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of one year that differ by a typing error, to find misspelt catalogue entries.

    Titles are compared in lower case with single spaces. Those under ``SHORTEST``
    characters match nothing, as one letter there makes another word.
    """
    films = catalog_latest_records(spark, tables_dir).select(
        parse_year("year").alias("year"), plain_text("title").alias("title")).where(
        (F.length("title") >= SHORTEST) & F.col("year").isNotNull())
    titles = films.groupBy("year", "title").agg(F.count(F.lit(1)).alias("movies"))
    pairs = one_error_apart(titles, "year", "title").withColumnsRenamed(
        {"a": "title", "b": "other_title"})
    others = titles.withColumnsRenamed({"title": "other_title", "movies": "other_movies"})
    return pairs.join(titles, ["year", "title"]).join(others, ["year", "other_title"]).select(
        "year", "title", "other_title", "movies", "other_movies")
