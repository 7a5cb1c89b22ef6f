"""Word-count queries over comment lines (``comment_lines``) and shared documents.

A token is a maximal run of non-white-space characters, with white space as
Python's ``str.split()`` defines it (U+0009..U+000D, U+001C..U+0020, U+0085 and
every Unicode separator). Case and punctuation are kept, so 'Film', 'film'
and 'film!' are three words. NULL text yields no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.grouping import top_n_per_group
from marquee.operators.sketches import distinct_estimate, frequent_items
from marquee.operators.spreading import tasks_for
from marquee.operators.text import count_words, hourly_windows, tokenize, top_words
from marquee.sources.tables import read_table

# Comment lines whose words are counted by one task.
LINES_A_TASK = 50_000


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_lines")


def comment_tokens(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Token occurrences of every comment line, re-deliveries included."""
    return tokenize(_comments(spark, tables_dir), "text", keep=keep)


def tokenize_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: line_id, 1-based position, word."""
    return tokenize(_comments(spark, tables_dir), "text", keep=["line_id"], position="position")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token over all comment lines."""
    return count_words(comment_tokens(spark, tables_dir))


def word_counts_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with re-delivered copies of a line (same line_id) counted once.

    Copies are identical rows, so distinct (line_id, text) pairs keep each line
    once; the hash aggregation drops copies inside every task before the shuffle.
    """
    lines = _comments(spark, tables_dir).select("line_id", "text").distinct()
    return count_words(tokenize(lines, "text"))


def document_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token over the text of the shared documents table."""
    docs = read_table(spark, tables_dir, "documents")
    return count_words(tokenize(docs, "text"))


def document_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent document tokens, ties by word."""
    return top_words(document_word_counts(spark, tables_dir))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent comment tokens, ties by word."""
    return top_words(word_counts(spark, tables_dir))


def _words_by_movie(lines: DataFrame, tasks: int, lines_a_task: int, kept: int) -> DataFrame:
    """Word counts of each movie, at least of its ``kept`` most frequent words.

    A movie's lines are counted together, by one task or, when they are very many, by several.
    Only those movies have words whose counts have to be summed after that.
    """
    large = lines.groupBy("movie_id").count().where(F.col("count") > lines_a_task).select(
        "movie_id", (F.col("count") / lines_a_task).cast("int").alias("more"))
    dealt = lines.select("line_id", "movie_id", "text").join(F.broadcast(large), "movie_id", "left") \
        .withColumn("more", F.coalesce("more", F.lit(0))) \
        .withColumn("part", F.pmod(F.xxhash64("line_id"), F.col("more") + 1))
    keys = ["movie_id", "more", "part"]
    counts = count_words(tokenize(dealt.repartition(tasks, "movie_id", "part"), "text", keep=keys), keys)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("count"), "word"))
    return counts.withColumn("rank", rank).where((F.col("rank") <= kept) | (F.col("more") > 0)) \
        .groupBy("movie_id", "word").agg(F.sum("count").alias("count"))


def movie_top_words(lines: DataFrame, kept: int = 3, lines_a_task: int = LINES_A_TASK) -> DataFrame:
    """The ``kept`` most frequent tokens of each movie in ``lines``: movie_id, rank, word, count.

    Nearly every word of a movie is a group of its own, so counting takes memory for all words
    that a task reads. Large tables are therefore dealt over tasks of about ``lines_a_task``.
    """
    lines = lines.where("movie_id IS NOT NULL")
    tasks = tasks_for(lines.count(), lines_a_task)
    if tasks > 1:
        counts = _words_by_movie(lines, tasks, lines_a_task, kept)
    else:
        counts = count_words(tokenize(lines, "text", keep=["movie_id"]), keys=["movie_id"])
    ranked = top_n_per_group(counts, ["movie_id"], [F.desc("count"), F.asc("word")], kept)
    return ranked.select("movie_id", "rank", "word", "count")


def top_words_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent tokens of each commented movie, ranked 1 to 3."""
    return movie_top_words(_comments(spark, tables_dir))


def hourly_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token per whole UTC hour of posting time; nothing is late."""
    lines = _comments(spark, tables_dir).withColumn("window_start", hourly_windows("posted_at"))
    return count_words(tokenize(lines, "text", keep=["window_start"]), keys=["window_start"])


def movie_hourly_comment_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment lines and distinct commenters per movie and UTC hour of posting.

    Shows bursts of discussion. Re-delivered lines count once. Lines are counted per
    commenter first, so a busy movie is reduced in every task before it is gathered.
    """
    lines = _comments(spark, tables_dir).where("movie_id IS NOT NULL").select(
        "line_id", "movie_id", "user_id", hourly_windows("posted_at").alias("hour_start")).distinct()
    per_user = lines.groupBy("movie_id", "hour_start", "user_id").agg(
        F.count(F.lit(1)).alias("lines"))
    return per_user.groupBy("movie_id", "hour_start").agg(
        F.sum("lines").alias("comments"), F.count(F.lit(1)).alias("commenters"))


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (about 1% error) and the exact token count."""
    est = distinct_estimate(comment_tokens(spark, tables_dir), "word", rsd=0.01)
    return est.select(F.col("distinct").alias("distinct_words"), F.col("rows").alias("tokens"))


def heavy_hitter_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens reaching 0.1% of all tokens, found and counted in bounded memory per task.

    With 10,000 counters per task, estimates exceed the true count by at most 0.03% of
    all tokens, so no word below 0.07% is reported.
    """
    return frequent_items(comment_tokens(spark, tables_dir), support=0.001, counters=10000)


# DuckDB SQL stating what the queries above return, over views named after the
# tables; the tests compare each query with it.

_WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
_TOKENS = f"list_filter(regexp_split_to_array(text, '{_WS}+'), lambda x: x <> '')"

TOKENIZE_COMMENTS_SQL = f"""WITH t AS (SELECT line_id, {_TOKENS} AS toks FROM comment_lines)
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS word
FROM t"""

WORD_COUNTS_SQL = f"""SELECT word, COUNT(*) AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM comment_lines) GROUP BY word"""

WORD_COUNTS_DEDUPLICATED_SQL = f"""WITH lines AS (SELECT DISTINCT line_id, text FROM comment_lines)
SELECT word, COUNT(*) AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM lines) GROUP BY word"""

DOCUMENT_WORD_COUNTS_SQL = f"""SELECT word, COUNT(*) AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM documents) GROUP BY word"""

DOCUMENT_TOP_WORDS_SQL = DOCUMENT_WORD_COUNTS_SQL + "\nORDER BY count DESC, word ASC LIMIT 10"

WORD_COUNT_JOB_SQL = WORD_COUNTS_SQL + "\nORDER BY count DESC, word ASC LIMIT 10"

TOP_WORDS_PER_MOVIE_SQL = f"""WITH counts AS (
  SELECT movie_id, word, COUNT(*) AS count
  FROM (SELECT movie_id, unnest({_TOKENS}) AS word FROM comment_lines
        WHERE movie_id IS NOT NULL)
  GROUP BY movie_id, word),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY count DESC, word ASC) AS rank
  FROM counts)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, word, count FROM ranked WHERE rank <= 3"""

HOURLY_WORD_COUNTS_SQL = f"""SELECT CAST(date_trunc('hour', posted_at) AS TIMESTAMP) AS window_start,
       word, COUNT(*) AS count
FROM (SELECT posted_at, unnest({_TOKENS}) AS word FROM comment_lines)
GROUP BY 1, 2"""

MOVIE_HOURLY_COMMENT_ACTIVITY_SQL = """SELECT movie_id,
       CAST(date_trunc('hour', posted_at) AS TIMESTAMP) AS hour_start,
       COUNT(DISTINCT line_id) AS comments, COUNT(DISTINCT user_id) AS commenters
FROM comment_lines WHERE movie_id IS NOT NULL GROUP BY 1, 2"""
