"""Movies that the comments on another movie mention by title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.components import written
from marquee.plans.catalog import CATALOG_LATEST_RECORDS_SQL, catalog_latest_records
from marquee.sources.tables import read_table

# A Han character is a word by itself, as Chinese text has no spaces.
WORD = r"\p{IsHan}|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"
# Titles are looked up by so many of their first words: the most that they have.
FIRST_WORDS = (8, 4, 2, 1)


def words_of(text: str | Column) -> Column:
    """The lower-cased words of a text, without white space and punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Where the word sequences ``phrases`` (words) stand in ``texts`` (id, words).

    Returns id, start, end and phrase, its words joined by spaces. Occurrences inside a
    longer one are left out. A hash of a phrase's first words only tells where phrases of
    which lengths may stand; there the text itself is compared. So a place costs at most one
    comparison per length, however many phrases begin alike. Repeated rows change nothing.
    """
    length = F.size("words")

    def hash_at(start: int | Column, n: int) -> Column:
        # Word by word: a slice inside transform would copy the whole text for every place.
        return F.xxhash64(*[F.get("words", F.lit(i) + start) for i in range(n)])

    def hashes(n: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(length - n, F.lit(0)))
        return F.when(length >= n, F.struct(F.lit(n).alias("n"), F.transform(
            starts, lambda at: hash_at(at, n)).alias("hashes")))

    wanted = phrases.where(length > 0).select(
        F.array_join("words", " ").alias("phrase"), length.alias("length"),
        F.coalesce(*[F.when(length >= n, F.struct(F.lit(n).alias("n"), hash_at(0, n).alias("hash")))
                     for n in FIRST_WORDS]).alias("first")).distinct()
    lengths = wanted.groupBy("first.n", "first.hash").agg(F.collect_set("length").alias("lengths"))
    places = texts.select("id", length.alias("size"), F.explode(
        F.array(*map(hashes, FIRST_WORDS))).alias("at")).select(
        "id", "size", "at.n", F.posexplode("at.hashes").alias("start", "hash"))
    maybe = places.join(lengths, ["n", "hash"]).select(
        "id", "size", "start", F.explode("lengths").alias("length")).select(
        "id", "size", "start", (F.col("start") + F.col("length")).alias("end")).where(
        F.col("end") <= F.col("size")).select("id", "start", "end").distinct()
    read = F.array_join(F.slice("words", F.col("start") + 1, F.col("end") - F.col("start")), " ")
    found = maybe.join(texts.dropDuplicates(["id"]), "id").select(
        "id", "start", "end", read.alias("phrase")).join(wanted.select("phrase"), "phrase")
    earlier = Window.partitionBy("id").orderBy("start", F.desc("end")).rowsBetween(
        Window.unboundedPreceding, -1)
    return found.withColumn("reach", F.max("end").over(earlier)).where(
        "reach IS NULL OR reach < end").select("id", "start", "end", "phrase")


def title_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie and other title, the comment lines on the movie that mention the title.

    A title inside a longer mentioned one doesn't count, even inside the movie's own.
    """
    lines = read_table(spark, tables_dir, "comment_lines").where("movie_id IS NOT NULL")
    titles = written(catalog_latest_records(spark, tables_dir).select(
        "movie_id", words_of("title").alias("words")), "titles")
    found = find_phrases(lines.select(F.struct("line_id", "movie_id").alias("id"),
                                      words_of("text").alias("words")), titles.select("words"))
    own = titles.select("movie_id", F.array_join("words", " ").alias("mentioned_title"))
    return found.select("id", F.col("phrase").alias("mentioned_title")).distinct().groupBy(
        F.col("id.movie_id").alias("movie_id"), "mentioned_title").agg(
        F.count(F.lit(1)).alias("comments")).join(own, ["movie_id", "mentioned_title"], "left_anti")


def _words_sql(text: str) -> str:
    apart = rf"regexp_replace(lower({text}), '(\p{{Han}})', ' \1 ', 'g')"
    return rf"regexp_extract_all({apart}, '[\p{{Han}}\p{{L}}\p{{M}}\p{{N}}]+')"


TITLE_MENTIONS_JOB_SQL = f"""
WITH latest AS ({CATALOG_LATEST_RECORDS_SQL}),
titles AS (SELECT movie_id, {_words_sql('title')} AS words FROM latest),
names AS (SELECT DISTINCT array_to_string(words, ' ') AS title, len(words) AS n FROM titles
          WHERE len(words) > 0),
lines AS (SELECT DISTINCT line_id, movie_id, {_words_sql('text')} AS words FROM comment_lines
          WHERE movie_id IS NOT NULL),
sequences AS (
    SELECT line_id, movie_id, n, unnest(range(1, len(words) - n + 2)) AS place, words
    FROM lines, (SELECT DISTINCT n FROM names) AS sizes WHERE len(words) >= n),
found AS (
    SELECT line_id, movie_id, place, place + s.n AS until, title
    FROM sequences AS s JOIN names ON title = array_to_string(words[place:place + s.n - 1], ' ')),
outermost AS (
    SELECT * FROM found AS f WHERE NOT EXISTS (
        SELECT 1 FROM found AS o WHERE o.line_id = f.line_id AND o.place <= f.place
        AND o.until >= f.until AND o.until - o.place > f.until - f.place))
SELECT movie_id, title AS mentioned_title, COUNT(DISTINCT line_id) AS comments
FROM outermost AS o WHERE NOT EXISTS (
    SELECT 1 FROM titles AS t WHERE t.movie_id = o.movie_id
    AND array_to_string(t.words, ' ') = o.title)
GROUP BY movie_id, title
"""
