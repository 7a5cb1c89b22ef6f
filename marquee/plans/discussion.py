"""Queries that join comments with the catalogue, and find films listed under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import WHITESPACE_RUN, parse_year, strip_whitespace
from marquee.operators.clean import typed_catalog
from marquee.operators.components import connected_components, written
from marquee.operators.grouping import distinct_by_key, top_n_per_group
from marquee.operators.tags import explode_tags
from marquee.operators.text import count_words, hourly_windows, tokenize
from marquee.plans.catalog import CATALOG_LATEST_RECORDS_SQL, catalog_latest_records
from marquee.plans.comments import _TOKENS
from marquee.sources.tables import read_table

RECORD_FIELDS = ("title", "year", "rating_score", "rating_count", "collect_count", "genres",
                 "directors", "summary")


def records_at(events: DataFrame, records: DataFrame, key: str, time: str, known_at: str
               ) -> DataFrame:
    """Add ``record``: the latest of ``records`` (key, known_at, record) not after ``time``.

    Events and records meet hour by hour, and the last record of every hour is carried on
    to later ones. So the busiest key is spread over its hours, and only a row per key and
    hour is ever put in one order. An event with a null key or no earlier record gets NULL.
    """
    hour = hourly_windows("_at").alias("_hour")
    met = events.withColumns({"_at": F.col(time), "_is_event": F.lit(1)}).unionByName(
        records.select(key, F.col(known_at).alias("_at"), "record", F.lit(0).alias("_is_event")),
        allowMissingColumns=True).select("*", hour)
    within = Window.partitionBy(key, "_hour").orderBy("_at", "_is_event").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = met.where(F.col(key).isNotNull()).groupBy(key, "_hour").agg(
        F.max_by("record", F.when(F.col("_is_event") == 0, F.col("_at"))).alias("_last"))
    carried = hours.select(key, "_hour", F.last("_last", ignorenulls=True).over(before).alias(
        "_carried"))
    found = met.withColumn("record", F.last("record", ignorenulls=True).over(within)).where(
        "_is_event = 1").join(carried, [key, "_hour"], "left")
    return found.select(*events.columns, F.coalesce("record", "_carried").alias("record"))


def comment_record_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment with its movie's title, score and genres as crawled before it was posted."""
    posts = read_table(spark, tables_dir, "comment_lines").select(
        "line_id", "movie_id", "posted_at").distinct()
    crawl = read_table(spark, tables_dir, "movie_crawl").where("movie_id IS NOT NULL")
    best = crawl.groupBy("movie_id", "crawled_at").agg(F.max(F.struct(*RECORD_FIELDS)).alias("best"))
    records = best.select("movie_id", "crawled_at", F.struct(
        "best.title", "best.rating_score", "best.genres", "crawled_at").alias("record"))
    return records_at(posts, records, "movie_id", "posted_at", "crawled_at").select(
        "line_id", "movie_id", "posted_at", "record.title", "record.rating_score",
        "record.genres", F.col("record.crawled_at").alias("record_crawled_at"))


def plain_text(text: str | Column) -> Column:
    """Lower case, single spaces, none at the ends; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(strip_whitespace(text), WHITESPACE_RUN, " ")),
                    F.lit(""))


def duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids that stand for one film: equal title and year, and a director in common.

    Movies with the same title, year and director are linked to the first of them, so a
    title used very often costs one link per movie.
    """
    latest = catalog_latest_records(spark, tables_dir)
    credits = latest.select(
        "movie_id", plain_text("title").alias("title"), parse_year("year").alias("year"),
        F.explode(F.split("directors", "/")).alias("director")).withColumn(
        "director", plain_text("director")).dropna()
    films = ["title", "year", "director"]
    first = credits.groupBy(films).agg(F.min("movie_id").alias("a"), F.max("movie_id").alias("last"))
    links = credits.join(first.where("a < last").drop("last"), films).select(
        "a", F.col("movie_id").alias("b"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("movie_id"), F.col("component").alias("group_id"), "group_size")


def genre_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that most set the comments on each genre apart from all others.

    Words are ranked by their log-likelihood ratio. They are counted per movie before they
    meet the movie's genres, so the text is shuffled once and as counts, which are kept.
    """
    tags = explode_tags(typed_catalog(catalog_latest_records(spark, tables_dir)), "genres",
                        "genre", keep=["movie_id"]).distinct()
    lines = distinct_by_key(read_table(spark, tables_dir, "comment_lines").where(
        "movie_id IS NOT NULL").select("line_id", "movie_id", "text"), "line_id")
    per_movie = written(count_words(tokenize(lines, "text", keep=["movie_id"]), keys=["movie_id"]).join(
        tags.select("movie_id").distinct(), "movie_id", "left_semi"), "words")
    per_word = per_movie.groupBy("word").agg(F.sum("count").alias("everywhere"))
    tokens = per_movie.agg(F.sum("count")).first()[0] or 0
    per_genre = per_movie.join(tags, "movie_id").groupBy("genre", "word").agg(
        F.sum("count").alias("count"))
    sizes = per_movie.groupBy("movie_id").agg(F.sum("count").alias("words")).join(
        tags, "movie_id").groupBy("genre").agg(F.sum("words").alias("inside"))
    a, c = F.col("count").cast("double"), F.col("inside").cast("double")
    b, d = F.col("everywhere") - a, F.lit(float(tokens)) - c
    share = F.col("everywhere") / F.lit(float(tokens))
    keyness = 2 * (a * F.ln(a / (c * share)) + F.when(b > 0, b * F.ln(b / (d * share))).otherwise(0.0))
    scored = per_genre.join(per_word, "word").join(sizes, "genre").where(a * d > b * c).select(
        "genre", "word", "count", keyness.alias("keyness"))
    ranked = top_n_per_group(scored, ["genre"], [F.desc("keyness"), F.asc("word")], 10)
    return ranked.select("genre", "rank", "word", "count", "keyness")


# DuckDB SQL stating what the queries above return; the tests compare each query with it.

COMMENT_RECORD_CONTEXT_SQL = """WITH posts AS (
  SELECT DISTINCT line_id, movie_id, posted_at FROM comment_lines),
records AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id, crawled_at ORDER BY
      title DESC NULLS LAST, year DESC NULLS LAST, rating_score DESC NULLS LAST,
      rating_count DESC NULLS LAST, collect_count DESC NULLS LAST, genres DESC NULLS LAST,
      directors DESC NULLS LAST, summary DESC NULLS LAST) AS place
    FROM movie_crawl WHERE movie_id IS NOT NULL) WHERE place = 1)
SELECT line_id, p.movie_id, posted_at, title, rating_score, genres, crawled_at AS record_crawled_at
FROM posts p ASOF LEFT JOIN records r ON p.movie_id = r.movie_id AND p.posted_at >= r.crawled_at"""

_WS = r"[\t-\r\x1c-\x20\x85\p{Z}]+"


def _plain_sql(text: str) -> str:
    return f"nullif(lower(trim(regexp_replace({text}, '{_WS}', ' ', 'g'), ' ')), '')"


DUPLICATE_MOVIES_SQL = f"""WITH RECURSIVE latest AS ({CATALOG_LATEST_RECORDS_SQL}),
credits AS (
  SELECT DISTINCT movie_id, {_plain_sql('title')} AS title,
         TRY_CAST(regexp_extract({_plain_sql('year')}, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS INTEGER) AS year,
         {_plain_sql('director')} AS director
  FROM (SELECT *, unnest(string_split(directors, '/')) AS director FROM latest)),
links AS (
  SELECT DISTINCT x.movie_id AS a, y.movie_id AS b
  FROM credits x JOIN credits y USING (title, year, director) WHERE x.movie_id != y.movie_id),
reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS movie_id, least(a, min(b)) AS group_id, COUNT(DISTINCT b) AS group_size
FROM reached GROUP BY a"""

GENRE_KEYWORDS_JOB_SQL = f"""WITH latest AS ({CATALOG_LATEST_RECORDS_SQL}),
tags AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id, unnest(string_split(
      CASE WHEN genres IS NULL OR genres = '[]' THEN 'Unknown' ELSE genres END, '/')) AS genre
    FROM latest) WHERE genre != ''),
lines AS (SELECT DISTINCT line_id, movie_id, text FROM comment_lines),
words AS (
  SELECT movie_id, unnest({_TOKENS}) AS word FROM lines
  WHERE movie_id IN (SELECT movie_id FROM tags)),
everywhere AS (SELECT word, COUNT(*) AS n FROM words GROUP BY word),
inside AS (SELECT genre, word, COUNT(*) AS a FROM words JOIN tags USING (movie_id) GROUP BY ALL),
cells AS (
  SELECT genre, word, a, CAST(n - a AS DOUBLE) AS b,
         CAST(SUM(a) OVER (PARTITION BY genre) AS DOUBLE) AS c,
         CAST((SELECT COUNT(*) FROM words) AS DOUBLE) AS total
  FROM inside JOIN everywhere USING (word)),
scored AS (
  SELECT genre, word, a, 2 * (a * ln(a / (c * (a + b) / total))
         + CASE WHEN b > 0 THEN b * ln(b / ((total - c) * (a + b) / total)) ELSE 0 END) AS keyness
  FROM cells WHERE a * (total - c) > b * c)
SELECT genre, CAST(rank AS INTEGER) AS rank, word, a AS count, keyness FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY round(keyness, 9) DESC, word) AS rank
  FROM scored) WHERE rank <= 10"""
