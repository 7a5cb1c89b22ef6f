"""Queries over the crawled movie catalogue (``movie_crawl``).

Cleaning follows one set of rules: a row needs a movie key; numbers parse only
from finite decimal text; the score must lie in [1, 10]; the year keeps its
integer part; genres that are NULL or '[]' become 'Unknown'. Genre queries
split the genres cell at '/' into one row per tag occurrence, untrimmed and
case-sensitive, dropping empty pieces.

The top-ten-genres query comes in four variants that differ in the score range
check, the handling of Unknown, tag trimming and rounding; each has its own
name so every user keeps the exact answers they rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import (
    blank_to_null, parse_number, parse_year, percent, strip_whitespace,
)
from marquee.operators.clean import (
    NUMERIC_COLUMNS, SCORE_RANGE, UNKNOWN, YEAR_RANGE, clean_catalog, keep_range, typed_catalog,
)
from marquee.operators.grouping import (
    HALF_EVEN, HALF_UP, asc_key, best_per_group, desc_key, group_stats, top_k, top_k_distinct,
    top_n_per_group,
)
from marquee.operators.latest import latest_per_key
from marquee.operators.tags import explode_tags
from marquee.sources.tables import read_table

CATALOG_COLUMNS = ("movie_id", "title", "year", "rating_score", "rating_count",
                   "collect_count", "genres", "directors", "summary", "crawled_at", "crawl_day")
TAG_COLUMNS = ("movie_id", "title", "year", "rating_score")


def _crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_crawl")


def genre_occurrences(clean: DataFrame) -> DataFrame:
    """Tag occurrences of cleaned rows: movie_id, title, year, rating_score, genre."""
    return explode_tags(clean, "genres", "genre", keep=TAG_COLUMNS)


def top_genres(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags with the highest mean, ties by tag in code-point order."""
    return top_k(stats, [F.desc("avg_rating"), F.asc("genre")], k)


# Building blocks that work on any catalogue DataFrame.

def genre_ratings_from_clean(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tags by mean score rounded half up to two places, with counts."""
    stats = group_stats(genre_occurrences(clean), ["genre"], rounding=HALF_UP)
    return top_genres(stats, k)


def all_rated_rows(raw: DataFrame) -> DataFrame:
    """Keyed rows with a parsed score (no range check), genres NULL or '[]' as Unknown."""
    return typed_catalog(raw).filter(F.col("rating_score").isNotNull())


def known_only_rows(raw: DataFrame) -> DataFrame:
    """Keyed rows with a parsed score (no range check), genres NULL, '[]' or '' as Unknown."""
    return all_rated_rows(raw).withColumn(
        "genres", F.coalesce(blank_to_null("genres"), F.lit(UNKNOWN)))


def genre_ratings_all_rated_from_rated(rated: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tags by unrounded mean over rated rows; Unknown kept."""
    tags = explode_tags(rated, "genres", "genre", keep=["rating_score"])
    return top_genres(group_stats(tags, ["genre"]), k)


def genre_ratings_known_only_from_rated(rated: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tags by unrounded mean over rated rows, Unknown tags dropped."""
    tags = explode_tags(rated, "genres", "genre", keep=["rating_score"], exclude=[UNKNOWN])
    return top_genres(group_stats(tags, ["genre"]), k)


def genre_ratings_all_rated_from_raw(raw: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tags by unrounded mean over every keyed row with a parsed score."""
    return genre_ratings_all_rated_from_rated(all_rated_rows(raw), k)


def genre_ratings_known_only_from_raw(raw: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tags by unrounded mean, with empty cells Unknown and Unknown tags dropped."""
    return genre_ratings_known_only_from_rated(known_only_rows(raw), k)


def genre_ratings_trimmed_from_raw(raw: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` trimmed tags by mean rounded half to even; whole Unknown cells dropped."""
    tags = explode_tags(all_rated_rows(raw), "genres", "genre", keep=["rating_score"],
                        exclude_cells=[UNKNOWN], trim=True)
    return top_genres(group_stats(tags, ["genre"], rounding=HALF_EVEN), k)


def best_per_genre(tags: DataFrame) -> DataFrame:
    """Per tag, the occurrence with the top score, then smallest title (NULL last), then key."""
    order = [-F.col("rating_score"), asc_key("title"), F.col("movie_id")]
    return best_per_group(tags, ["genre"], order, ["title", "rating_score"])


def top_rated(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best distinct (title, score, votes, year) entries, from a bounded top-k."""
    order = [F.desc_nulls_last("rating_score"), F.desc_nulls_last("rating_count"),
             F.asc_nulls_last("title"), F.asc_nulls_last("year")]
    return top_k_distinct(clean, ["title", "rating_score", "rating_count", "year"], order, k)


def yearly_trend(clean: DataFrame, k: int = 30) -> DataFrame:
    """Count and half-up rounded mean score for the earliest ``k`` years in 1950-2020."""
    dated = keep_range(clean, "year", *YEAR_RANGE)
    stats = group_stats(dated, ["year"], rounding=HALF_UP)
    return top_k(stats, [F.asc("year")], k)


def register_views(clean: DataFrame, movies: str = "movies",
                   exploded: str = "movies_exploded") -> None:
    """Expose cleaned rows and their tag occurrences to SQL as temporary views."""
    clean.createOrReplaceTempView(movies)
    genre_occurrences(clean).createOrReplaceTempView(exploded)


# Named queries over the movie_crawl table.

def catalog_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, typed catalogue rows (repeats kept)."""
    return clean_catalog(_crawl(spark, tables_dir))


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per genre tag occurrence of the cleaned catalogue."""
    return genre_occurrences(catalog_clean(spark, tables_dir))


def genre_ratings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten genres by mean score, rounded half up to two places, with counts."""
    return genre_ratings_from_clean(catalog_clean(spark, tables_dir))


def genre_ratings_all_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten genres by unrounded mean over every keyed row with a parsed score."""
    return genre_ratings_all_rated_from_raw(_crawl(spark, tables_dir))


def genre_ratings_known_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten genres by unrounded mean, leaving out the Unknown tag."""
    return genre_ratings_known_only_from_raw(_crawl(spark, tables_dir))


def genre_ratings_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten trimmed genres by mean rounded half to even, whole Unknown cells dropped."""
    return genre_ratings_trimmed_from_raw(_crawl(spark, tables_dir))


def genre_stats_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and unrounded mean score for every genre tag."""
    return group_stats(explode_genres(spark, tables_dir), ["genre"])


def best_movie_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single highest-rated occurrence of each genre tag."""
    return best_per_genre(explode_genres(spark, tables_dir))


def top3_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest-rated occurrences of each genre tag, ranked 1 to 3."""
    order = [F.desc("rating_score"), F.asc_nulls_last("title"), F.asc("movie_id")]
    ranked = top_n_per_group(explode_genres(spark, tables_dir), ["genre"], order, 3)
    return ranked.select("genre", "rank", "movie_id", "title", "rating_score")


def genre_tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags spelled several ways that differ only by case or surrounding white space."""
    tags = explode_genres(spark, tables_dir).select("genre")
    normal = tags.withColumn("norm_tag", F.lower(strip_whitespace("genre")))
    spelled = normal.filter(F.col("norm_tag") != "").groupBy("norm_tag", "genre").count()
    variants = spelled.groupBy("norm_tag").agg(
        F.array_sort(F.collect_list("genre")).alias("spellings"),
        F.sum("count").alias("occurrences"),
    )
    return variants.filter(F.size("spellings") >= 2)


def catalog_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest crawled record of each movie, whatever order rows arrived in."""
    keyed = _crawl(spark, tables_dir).filter(F.col("movie_id").isNotNull())
    return latest_per_key(keyed, "movie_id", "crawled_at", CATALOG_COLUMNS[1:9])


def genre_ratings_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten genres by rounded mean, counting each movie once through its latest crawl."""
    return genre_ratings_from_clean(clean_catalog(catalog_latest_records(spark, tables_dir)))


def top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best distinct entries by score, then votes."""
    return top_rated(catalog_clean(spark, tables_dir))


def catalog_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows deduplicated on title, score, votes and year."""
    clean = catalog_clean(spark, tables_dir)
    return clean.select("title", "rating_score", "rating_count", "year").distinct()


def yearly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and rounded mean score for the earliest thirty years in 1950-2020."""
    return yearly_trend(catalog_clean(spark, tables_dir))


def year_stats_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and unrounded mean score for every parsed year."""
    dated = catalog_clean(spark, tables_dir).filter(F.col("year").isNotNull())
    return group_stats(dated, ["year"])


def genre_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and unrounded mean score per genre tag and year in 1950-2020."""
    tags = keep_range(explode_genres(spark, tables_dir), "year", *YEAR_RANGE)
    return group_stats(tags, ["genre", "year"])


def top_movies_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-rated row of each year in 1950-2020."""
    dated = keep_range(catalog_clean(spark, tables_dir), "year", *YEAR_RANGE)
    order = [-F.col("rating_score"), desc_key("rating_count"), asc_key("title"),
             F.col("movie_id")]
    return best_per_group(dated, ["year"], order,
                          ["movie_id", "title", "rating_score", "rating_count"])


def conflicting_movie_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose crawled records disagree on title, year or genres."""
    keyed = _crawl(spark, tables_dir).filter(F.col("movie_id").isNotNull())
    versions = keyed.groupBy("movie_id", "title", "year", "genres").count()
    per_movie = versions.groupBy("movie_id").agg(
        F.sum("count").alias("records"), F.count(F.lit(1)).alias("versions"))
    return per_movie.filter(F.col("versions") >= 2)


def genre_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre tag: count, mean, sample standard deviation, minimum and maximum score."""
    spread = {"stddev": F.stddev_samp("rating_score"), "min": F.min("rating_score"),
              "max": F.max("rating_score")}
    return group_stats(explode_genres(spark, tables_dir), ["genre"], mean_name="mean",
                       extra=spread)


def genre_rating_quantiles_approx(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Per genre tag: exact count and approximate median and 90th percentile score.

    ``percentile_approx`` returns scores that occur in the data with a rank
    error of at most ``count / accuracy``, and merges per-task sketches, so a
    dominant tag is never gathered into one task.
    """
    tags = explode_genres(spark, tables_dir)
    q = F.percentile_approx("rating_score", [0.5, 0.9], accuracy)
    stats = tags.groupBy("genre").agg(F.count(F.lit(1)).alias("count"), q.alias("_q"))
    return stats.select("genre", "count", F.col("_q")[0].alias("p50"),
                        F.col("_q")[1].alias("p90"))


def genre_distinct_movies_approx(spark: SparkSession, tables_dir: str,
                                 rsd: float = 0.01) -> DataFrame:
    """Per genre tag, a HyperLogLog++ estimate of its number of distinct movies."""
    tags = explode_genres(spark, tables_dir)
    return tags.groupBy("genre").agg(
        F.approx_count_distinct("movie_id", rsd).alias("distinct_movies"))


def null_profile(raw: DataFrame) -> DataFrame:
    """NULL count and percentage per column of ``raw``, from one scan."""
    counts = raw.agg(F.count(F.lit(1)).alias("_total"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    long = counts.unpivot("_total", raw.columns, "column_name", "nulls")
    return long.select("column_name", "nulls", F.col("_total").alias("total"),
                       percent("nulls", "_total").alias("pct"))


def catalog_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per catalogue column over keyed rows, before any cast."""
    keyed = _crawl(spark, tables_dir).filter(F.col("movie_id").isNotNull())
    return null_profile(keyed)


def numeric_summary(df: DataFrame, columns) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per numeric column."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns]))
    return wide.select(rows.alias("r")).select("r.*")


def catalog_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the cleaned numeric columns."""
    return numeric_summary(catalog_clean(spark, tables_dir), NUMERIC_COLUMNS)


def catalog_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cumulative cleaning rule, counted in one scan."""
    raw = _crawl(spark, tables_dir).select("movie_id", "rating_score", "year")
    score, year = parse_number("rating_score"), parse_year("year")
    keyed = F.col("movie_id").isNotNull()
    rated = keyed & score.isNotNull()
    in_range = keyed & score.between(*SCORE_RANGE)
    dated = in_range & year.between(*YEAR_RANGE)
    counts = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(keyed).alias("keyed"),
                     F.count_if(rated).alias("rated"), F.count_if(in_range).alias("in_range"),
                     F.count_if(dated).alias("dated"))
    stages = ["raw", "keyed", "rated", "in_range", "dated"]
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("stage"), F.col(s).alias("rows"))
        for i, s in enumerate(stages)]))
    return counts.select(rows.alias("r")).select("r.*")


def catalog_value_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric column: present-but-unparseable values and parsed values out of range."""
    keyed = _crawl(spark, tables_dir).filter(F.col("movie_id").isNotNull())
    ranges = {"year": YEAR_RANGE, "rating_score": SCORE_RANGE}
    parsers = {"year": parse_year}
    aggs, rows = [], []
    for c in NUMERIC_COLUMNS:
        parsed = parsers.get(c, parse_number)(c)
        aggs.append(F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__bad"))
        if c in ranges:
            aggs.append(F.count_if(~parsed.between(*ranges[c])).alias(f"{c}__out"))
            out = F.col(f"{c}__out")
        else:
            out = F.lit(None).cast("bigint")
        rows.append(F.struct(F.lit(c).alias("column_name"),
                             F.col(f"{c}__bad").alias("unparseable"), out.alias("out_of_range")))
    return keyed.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def movie_comment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commented movie: comment lines, distinct commenters, and its latest title and score.

    Re-delivered lines count once. Comments are aggregated per movie before
    the join (map-side, so the most commented movie arrives as one row per
    task), and both join sides then hold one row per movie, so no key is skewed.
    Movies never crawled keep NULL title and score.
    """
    lines = (read_table(spark, tables_dir, "comment_lines")
             .filter(F.col("movie_id").isNotNull())
             .select("line_id", "movie_id", "user_id").distinct())
    per_user = lines.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("_lines"))
    per_movie = per_user.groupBy("movie_id").agg(
        F.sum("_lines").cast("bigint").alias("comments"), F.count(F.lit(1)).alias("users"))
    latest = catalog_latest_records(spark, tables_dir).select(
        "movie_id", "title", parse_number("rating_score").alias("rating_score"))
    return per_movie.join(latest, "movie_id", "left") \
        .select("movie_id", "comments", "users", "title", "rating_score")


def genre_weekly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre tag and crawl week (crawl_day div 7): occurrences and exact mean score.

    Cleaning is that of ``catalog_clean``; every crawl counts, so the figures
    follow how a tag's ratings move as movies are re-crawled week by week.
    """
    raw = _crawl(spark, tables_dir)
    clean = keep_range(typed_catalog(raw), "rating_score", *SCORE_RANGE)
    weekly = clean.withColumn("crawl_week", F.floor(F.col("crawl_day") / 7).cast("int"))
    tags = explode_tags(weekly, "genres", "genre", keep=["rating_score", "crawl_week"])
    return group_stats(tags, ["genre", "crawl_week"])


# DuckDB SQL stating what the queries above return, over a view named movie_crawl;
# the tests compare each query with it.

# Python's white-space set (see marquee.functions.parsing.WHITESPACE), in RE2 syntax.
_WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(c: str) -> str:
    s = _strip(c)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END")


def _year(c: str) -> str:
    s = _strip(c)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({s}, '^[+-]?[0-9]+') AS INTEGER) END")


def _half_up(total: str, n: str) -> str:
    """Half-up rounding to two places of total / n from exact integers."""
    s10 = f"CAST(CAST({total} AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"
    d = f"CAST({n} AS HUGEINT) * 10000000000"
    return f"(({s10}) * 200 + {d}) // (2 * {d}) / 100.0"


def _half_even(total: str, n: str) -> str:
    """Half-to-even rounding to two places of total / n from exact integers."""
    q = f"CAST(CAST({total} AS DECIMAL(38,10)) * 1000000000000 AS HUGEINT)"
    d = f"(CAST({n} AS HUGEINT) * 10000000000)"
    f = f"(abs({q}) // {d})"
    r = f"(abs({q}) - {f} * {d})"
    bump = f"CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} THEN {f} % 2 ELSE 0 END"
    return f"sign({q}) * ({f} + {bump}) / 100.0"


def _exact_mean(total: str, n: str) -> str:
    """total / n unrounded, from hundredths, so that equal means give equal doubles."""
    return f"CAST(CAST({total} * 100 AS HUGEINT) AS DOUBLE) / ({n} * 100)"


_DEC = "CAST(rating_score AS DECIMAL(38,10))"
_MEAN = _exact_mean(f"SUM({_DEC})", "COUNT(*)")

TYPED_CTE = f"""typed AS (
  SELECT movie_id, title, {_year('year')} AS year,
         {_number('rating_score')} AS rating_score,
         {_number('rating_count')} AS rating_count,
         {_number('collect_count')} AS collect_count,
         CASE WHEN genres IS NULL OR genres = '[]' THEN 'Unknown' ELSE genres END AS genres,
         CAST(crawled_at AS TIMESTAMP) AS crawled_at
  FROM movie_crawl WHERE movie_id IS NOT NULL)"""

CLEAN_CTE = TYPED_CTE + """,
clean AS (SELECT * FROM typed WHERE rating_score BETWEEN 1 AND 10)"""

TAGS_CTE = CLEAN_CTE + """,
tags AS (
  SELECT movie_id, title, year, rating_score, genre
  FROM clean, unnest(string_split(genres, '/')) AS t(genre)
  WHERE genre <> '')"""

CATALOG_CLEAN_SQL = f"""WITH {CLEAN_CTE}
SELECT movie_id, title, year, rating_score, rating_count, collect_count, genres, crawled_at
FROM clean"""

EXPLODE_GENRES_SQL = f"""WITH {TAGS_CTE}
SELECT movie_id, title, year, rating_score, genre FROM tags"""

GENRE_RATINGS_REPORT_SQL = f"""WITH {TAGS_CTE}
SELECT genre, COUNT(*) AS count, {_half_up(f'SUM({_DEC})', 'COUNT(*)')} AS avg_rating
FROM tags GROUP BY genre
ORDER BY avg_rating DESC, genre ASC LIMIT 10"""

GENRE_STATS_ALL_SQL = f"""WITH {TAGS_CTE}
SELECT genre, COUNT(*) AS count, {_MEAN} AS avg_rating
FROM tags GROUP BY genre"""

GENRE_RATINGS_ALL_RATED_SQL = f"""WITH {TYPED_CTE},
tags AS (
  SELECT genre, rating_score FROM typed, unnest(string_split(genres, '/')) AS t(genre)
  WHERE rating_score IS NOT NULL AND genre <> '')
SELECT genre, COUNT(*) AS count, {_MEAN} AS avg_rating
FROM tags GROUP BY genre
ORDER BY avg_rating DESC, genre ASC LIMIT 10"""

GENRE_RATINGS_KNOWN_ONLY_SQL = f"""WITH {TYPED_CTE},
known AS (
  SELECT CASE WHEN genres = '' THEN 'Unknown' ELSE genres END AS genres, rating_score
  FROM typed WHERE rating_score IS NOT NULL),
tags AS (
  SELECT genre, rating_score FROM known, unnest(string_split(genres, '/')) AS t(genre)
  WHERE genre <> '' AND genre <> 'Unknown')
SELECT genre, COUNT(*) AS count, {_MEAN} AS avg_rating
FROM tags GROUP BY genre
ORDER BY avg_rating DESC, genre ASC LIMIT 10"""

GENRE_RATINGS_TRIMMED_SQL = f"""WITH {TYPED_CTE},
pieces AS (
  SELECT {_strip('piece')} AS genre, rating_score
  FROM typed, unnest(string_split(genres, '/')) AS t(piece)
  WHERE rating_score IS NOT NULL AND genres <> 'Unknown'),
stats AS (
  SELECT genre, COUNT(*) AS count, SUM({_DEC}) AS total
  FROM pieces WHERE genre <> '' GROUP BY genre)
SELECT genre, count, {_half_even('total', 'count')} AS avg_rating
FROM stats
ORDER BY avg_rating DESC, genre ASC LIMIT 10"""

BEST_MOVIE_PER_GENRE_SQL = f"""WITH {TAGS_CTE},
ranked AS (
  SELECT genre, title, rating_score,
         row_number() OVER (PARTITION BY genre
                            ORDER BY rating_score DESC, title ASC NULLS LAST, movie_id ASC) AS rn
  FROM tags)
SELECT genre, title, rating_score FROM ranked WHERE rn = 1"""

TOP3_MOVIES_PER_GENRE_SQL = f"""WITH {TAGS_CTE},
ranked AS (
  SELECT genre, movie_id, title, rating_score,
         row_number() OVER (PARTITION BY genre
                            ORDER BY rating_score DESC, title ASC NULLS LAST, movie_id ASC) AS rank
  FROM tags)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, rating_score
FROM ranked WHERE rank <= 3"""

GENRE_TAG_VARIANTS_SQL = f"""WITH {TAGS_CTE},
normal AS (SELECT lower({_strip('genre')}) AS norm_tag, genre FROM tags)
SELECT norm_tag, list_sort(list(DISTINCT genre)) AS spellings, COUNT(*) AS occurrences
FROM normal WHERE norm_tag <> ''
GROUP BY norm_tag HAVING COUNT(DISTINCT genre) >= 2"""

_LATEST_ORDER = """crawled_at DESC, title DESC NULLS LAST, year DESC NULLS LAST,
    rating_score DESC NULLS LAST, rating_count DESC NULLS LAST, collect_count DESC NULLS LAST,
    genres DESC NULLS LAST, directors DESC NULLS LAST, summary DESC NULLS LAST"""

CATALOG_LATEST_RECORDS_SQL = f"""WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY {_LATEST_ORDER}) AS rn
  FROM movie_crawl WHERE movie_id IS NOT NULL)
SELECT movie_id, title, year, rating_score, rating_count, collect_count, genres, directors,
       summary, CAST(crawled_at AS TIMESTAMP) AS crawled_at
FROM ranked WHERE rn = 1"""

GENRE_RATINGS_LATEST_SQL = f"""WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY {_LATEST_ORDER}) AS rn
    FROM movie_crawl WHERE movie_id IS NOT NULL) WHERE rn = 1),
typed AS (
  SELECT {_number('rating_score')} AS rating_score,
         CASE WHEN genres IS NULL OR genres = '[]' THEN 'Unknown' ELSE genres END AS genres
  FROM latest),
tags AS (
  SELECT genre, rating_score FROM typed, unnest(string_split(genres, '/')) AS t(genre)
  WHERE rating_score BETWEEN 1 AND 10 AND genre <> '')
SELECT genre, COUNT(*) AS count, {_half_up(f'SUM({_DEC})', 'COUNT(*)')} AS avg_rating
FROM tags GROUP BY genre
ORDER BY avg_rating DESC, genre ASC LIMIT 10"""

TOP_RATED_MOVIES_SQL = f"""WITH {CLEAN_CTE}
SELECT DISTINCT title, rating_score, rating_count, year FROM clean
ORDER BY rating_score DESC, rating_count DESC NULLS LAST, title ASC NULLS LAST, year ASC NULLS LAST
LIMIT 10"""

CATALOG_DISTINCT_ROWS_SQL = f"""WITH {CLEAN_CTE}
SELECT DISTINCT title, rating_score, rating_count, year FROM clean"""

YEARLY_RATING_TREND_SQL = f"""WITH {CLEAN_CTE}
SELECT year, COUNT(*) AS count, {_half_up(f'SUM({_DEC})', 'COUNT(*)')} AS avg_rating
FROM clean WHERE year BETWEEN 1950 AND 2020
GROUP BY year ORDER BY year LIMIT 30"""

YEAR_STATS_ALL_SQL = f"""WITH {CLEAN_CTE}
SELECT year, COUNT(*) AS count, {_MEAN} AS avg_rating
FROM clean WHERE year IS NOT NULL GROUP BY year"""

GENRE_YEAR_STATS_SQL = f"""WITH {TAGS_CTE}
SELECT genre, year, COUNT(*) AS count, {_MEAN} AS avg_rating
FROM tags WHERE year BETWEEN 1950 AND 2020 GROUP BY genre, year"""

TOP_MOVIES_PER_YEAR_SQL = f"""WITH {CLEAN_CTE},
ranked AS (
  SELECT year, movie_id, title, rating_score, rating_count,
         row_number() OVER (PARTITION BY year ORDER BY rating_score DESC,
                            rating_count DESC NULLS LAST, title ASC NULLS LAST, movie_id ASC) AS rn
  FROM clean WHERE year BETWEEN 1950 AND 2020)
SELECT year, movie_id, title, rating_score, rating_count FROM ranked WHERE rn = 1"""

CONFLICTING_MOVIE_RECORDS_SQL = """WITH versions AS (
  SELECT movie_id, title, year, genres, COUNT(*) AS n
  FROM movie_crawl WHERE movie_id IS NOT NULL GROUP BY movie_id, title, year, genres)
SELECT movie_id, SUM(n)::BIGINT AS records, COUNT(*) AS versions
FROM versions GROUP BY movie_id HAVING COUNT(*) >= 2"""

GENRE_RATING_SUMMARY_SQL = f"""WITH {TAGS_CTE}
SELECT genre, COUNT(*) AS count, {_MEAN} AS mean,
       stddev_samp(rating_score) AS stddev, MIN(rating_score) AS min, MAX(rating_score) AS max
FROM tags GROUP BY genre"""

CATALOG_NULL_PROFILE_SQL = """WITH keyed AS (SELECT * FROM movie_crawl WHERE movie_id IS NOT NULL),
counts AS (
  SELECT COUNT(*) AS total,
         COUNT(*) - COUNT(movie_id) AS movie_id, COUNT(*) - COUNT(title) AS title,
         COUNT(*) - COUNT(year) AS year, COUNT(*) - COUNT(rating_score) AS rating_score,
         COUNT(*) - COUNT(rating_count) AS rating_count,
         COUNT(*) - COUNT(collect_count) AS collect_count, COUNT(*) - COUNT(genres) AS genres,
         COUNT(*) - COUNT(directors) AS directors, COUNT(*) - COUNT(summary) AS summary,
         COUNT(*) - COUNT(crawled_at) AS crawled_at, COUNT(*) - COUNT(crawl_day) AS crawl_day
  FROM keyed),
long AS (
  UNPIVOT counts ON movie_id, title, year, rating_score, rating_count, collect_count, genres,
                    directors, summary, crawled_at, crawl_day
  INTO NAME column_name VALUE nulls)
SELECT column_name, nulls, total,
       CASE WHEN total > 0 THEN (nulls * 2000 + total) // (2 * total) / 10.0 END AS pct
FROM long"""

CATALOG_NUMERIC_SUMMARY_SQL = f"""WITH {CLEAN_CTE},
long AS (
  SELECT 'year' AS column_name, CAST(year AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'rating_score', rating_score FROM clean
  UNION ALL SELECT 'rating_count', rating_count FROM clean
  UNION ALL SELECT 'collect_count', collect_count FROM clean)
SELECT column_name, COUNT(v) AS count, AVG(v) AS mean, stddev_samp(v) AS stddev,
       MIN(v) AS min, MAX(v) AS max
FROM long GROUP BY column_name"""

CATALOG_CLEANING_AUDIT_SQL = f"""WITH raw AS (
  SELECT movie_id, {_number('rating_score')} AS score, {_year('year')} AS year FROM movie_crawl)
SELECT * FROM (VALUES
  (1, 'raw', (SELECT COUNT(*) FROM raw)),
  (2, 'keyed', (SELECT COUNT(*) FROM raw WHERE movie_id IS NOT NULL)),
  (3, 'rated', (SELECT COUNT(*) FROM raw WHERE movie_id IS NOT NULL AND score IS NOT NULL)),
  (4, 'in_range', (SELECT COUNT(*) FROM raw WHERE movie_id IS NOT NULL
                   AND score BETWEEN 1 AND 10)),
  (5, 'dated', (SELECT COUNT(*) FROM raw WHERE movie_id IS NOT NULL
                AND score BETWEEN 1 AND 10 AND year BETWEEN 1950 AND 2020))
) AS t(step, stage, rows)"""

CATALOG_VALUE_VALIDATION_SQL = f"""WITH keyed AS (
  SELECT year AS year_text, {_year('year')} AS year,
         rating_score AS score_text, {_number('rating_score')} AS score,
         rating_count AS votes_text, {_number('rating_count')} AS votes,
         collect_count AS saves_text, {_number('collect_count')} AS saves
  FROM movie_crawl WHERE movie_id IS NOT NULL)
SELECT 'year' AS column_name,
       COUNT(*) FILTER (WHERE year_text IS NOT NULL AND year IS NULL) AS unparseable,
       COUNT(*) FILTER (WHERE year NOT BETWEEN 1950 AND 2020) AS out_of_range FROM keyed
UNION ALL
SELECT 'rating_score', COUNT(*) FILTER (WHERE score_text IS NOT NULL AND score IS NULL),
       COUNT(*) FILTER (WHERE score NOT BETWEEN 1 AND 10) FROM keyed
UNION ALL
SELECT 'rating_count', COUNT(*) FILTER (WHERE votes_text IS NOT NULL AND votes IS NULL),
       CAST(NULL AS BIGINT) FROM keyed
UNION ALL
SELECT 'collect_count', COUNT(*) FILTER (WHERE saves_text IS NOT NULL AND saves IS NULL),
       CAST(NULL AS BIGINT) FROM keyed"""

MOVIE_COMMENT_COUNTS_SQL = f"""WITH lines AS (
  SELECT DISTINCT line_id, movie_id, user_id FROM comment_lines WHERE movie_id IS NOT NULL),
per_movie AS (
  SELECT movie_id, COUNT(*) AS comments, COUNT(DISTINCT user_id) AS users
  FROM lines GROUP BY movie_id),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY {_LATEST_ORDER}) AS rn
    FROM movie_crawl WHERE movie_id IS NOT NULL) WHERE rn = 1)
SELECT p.movie_id, p.comments, p.users, l.title, {_number('l.rating_score')} AS rating_score
FROM per_movie p LEFT JOIN latest l ON p.movie_id = l.movie_id"""

GENRE_WEEKLY_RATINGS_SQL = f"""WITH typed AS (
  SELECT {_number('rating_score')} AS rating_score,
         CASE WHEN genres IS NULL OR genres = '[]' THEN 'Unknown' ELSE genres END AS genres,
         CAST(crawl_day // 7 AS INTEGER) AS crawl_week
  FROM movie_crawl WHERE movie_id IS NOT NULL),
tags AS (
  SELECT genre, crawl_week, rating_score
  FROM typed, unnest(string_split(genres, '/')) AS t(genre)
  WHERE rating_score BETWEEN 1 AND 10 AND genre <> '')
SELECT genre, crawl_week, COUNT(*) AS count, {_MEAN} AS avg_rating
FROM tags GROUP BY genre, crawl_week"""
