"""Related movies by common commenters, and recommendations that follow from them.

Counting every pair of a user's movies is cheap for most users and hopeless for the
busiest: somebody who comments on every movie relates all of them. Their pairs are never
written out. Movies seen by the same busy users form a class, and for a given number of
common users those with the fewest commenters are the most similar, so the first few of
each class are all that can reach a list of related movies. Each movie has its busy users
as the bits of a few numbers, which makes common ones cheap to count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.components import written
from marquee.operators.grouping import top_n_per_group
from marquee.operators.spreading import spread_join, tasks_for
from marquee.sources.tables import read_table

LISTED = 10
# Users with more movies than this are busy, at most so many of them. The pairs of all
# others are counted one by one, so neither number changes a result.
BUSY_MOVIES, MOST_BUSY = 200, 128
# The pairs of a movie with more viewers than this are counted by several tasks.
VIEWERS_A_TASK = 10_000


def _with_busy_users(seen: DataFrame, busy: DataFrame) -> DataFrame:
    """``viewers`` of each movie and the busy ones among them, as bits of busy_0, busy_1, ..."""
    bits = [F.coalesce(F.bit_or(F.expr(
        f"CASE WHEN number DIV 64 = {i} THEN shiftleft(1L, number % 64) END")), F.lit(0).cast("long"))
        .alias(f"busy_{i}") for i in range(busy.count() // 64 + 1)]
    return written(seen.join(F.broadcast(busy), "user_id", "left").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("viewers"), *bits), "movies")


def _bits(movies: DataFrame) -> list[str]:
    return [c for c in movies.columns if c.startswith("busy_")]


def _common(bits: list[str]) -> Column:
    """Number of busy users that a movie shares with the other one."""
    return reduce(Column.__add__, [F.bit_count(F.col(c).bitwiseAND(F.col(f"other_{c}")))
                                   for c in bits]).cast("long")


def _others(movies: DataFrame) -> DataFrame:
    return movies.select(*[F.col(c).alias("other" if c == "movie_id" else f"other_{c}")
                           for c in movies.columns])


def _most_similar(pairs: DataFrame, listed: int) -> DataFrame:
    """The first ``listed`` others of each movie, with their ``rank`` and ``similarity``."""
    similar = pairs.withColumn("similarity", F.col("shared") / (
        F.col("viewers") + F.col("other_viewers") - F.col("shared")))
    return top_n_per_group(similar, ["movie_id"], [
        F.desc("similarity"), F.desc("shared"), F.col("other")], listed)


def _counted_pairs(seen: DataFrame, users: DataFrame, busy: DataFrame, movies: DataFrame,
                   listed: int) -> DataFrame:
    """The best pairs (movie_id, other) with a common user who isn't busy, and all they share."""
    sizes = written(users.join(F.broadcast(busy), "user_id", "left_anti").where("movies > 1").select(
        "user_id", (F.col("movies") * F.col("movies")).alias("rows")), "sizes")
    watched = written(seen.join(F.broadcast(busy), "user_id", "left_anti").join(movies, "movie_id"),
                      "watched")
    others = _others(watched).withColumnRenamed("other_user_id", "user_id")
    part = F.pmod(F.hash("other"), F.expr(f"viewers DIV {VIEWERS_A_TASK} + 1"))
    pairs = spread_join(watched, others, "user_id", sizes).where("movie_id != other").select(
        "movie_id", part.alias("part"), "viewers", "other", "other_viewers",
        _common(_bits(movies)).alias("busy"))
    # Dealt by movie before they are counted: few pairs come twice, so counting them where
    # they arise would save little and hold all of them in memory.
    tasks = tasks_for(sizes.agg(F.sum("rows")).first()[0])
    counted = pairs.repartition(tasks, "movie_id", "part").groupBy(*pairs.columns).agg(
        (F.count(F.lit(1)) + F.col("busy")).alias("shared"))
    return _most_similar(counted, listed).select(
        "movie_id", "viewers", "other", "other_viewers", "shared")


def _pairs_by_busy_users(movies: DataFrame, listed: int) -> DataFrame:
    """The best pairs (movie_id, other) that have only busy users in common."""
    bits, order = _bits(movies), [F.col("other_viewers"), F.col("other")]
    other_bits = [f"other_{c}" for c in bits]
    # One more than listed, as a movie can be among its own class's first.
    first = written(top_n_per_group(_others(movies).where(" OR ".join(f"{c} != 0" for c in other_bits)),
                                    other_bits, order, listed + 1), "first")
    heads = first.where("rank = 1").drop("rank")
    classes = heads.select(*[F.col(f"other_{c}").alias(c) for c in bits])
    # The first movies of all classes that share as many users are in the first such classes.
    met = classes.repartition(tasks_for(classes.count() ** 2), *bits).crossJoin(
        F.broadcast(heads)).withColumn("shared", _common(bits)).where("shared > 0")
    nearest = top_n_per_group(met, [*bits, "shared"], order, listed + 1).select(
        *bits, "shared", *other_bits)
    near = top_n_per_group(nearest.join(first.drop("rank"), other_bits), [*bits, "shared"], order,
                           listed + 1).drop("rank", *other_bits)
    return movies.join(near, bits).where("movie_id != other").select(
        "movie_id", "viewers", "other", "other_viewers", "shared")


def related_movies(comments: DataFrame, listed: int = LISTED, busy_movies: int = BUSY_MOVIES,
                   most_busy: int = MOST_BUSY) -> DataFrame:
    """The ``listed`` movies whose commenters overlap most with each movie's own.

    ``comments`` has movie_id and user_id. Returns movie_id, rank, related_movie_id,
    ``shared`` users and ``similarity``, their share of all users of either movie. Ties go
    by shared users, then by id. Comments without a movie are left out.
    """
    seen = written(comments.select("movie_id", "user_id").dropna().distinct(), "seen")
    users = written(seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("movies")), "users")
    busiest = users.where(F.col("movies") > busy_movies).orderBy(
        F.desc("movies"), "user_id").limit(most_busy)
    busy = written(busiest.select("user_id", (F.row_number().over(
        Window.orderBy("user_id")) - 1).alias("number")), "busy")
    movies = _with_busy_users(seen, busy)
    # A pair found both ways has its full count among the counted ones.
    pairs = _counted_pairs(seen, users, busy, movies, listed).unionByName(
        _pairs_by_busy_users(movies, listed))
    whole = pairs.groupBy("movie_id", "viewers", "other", "other_viewers").agg(
        F.max("shared").alias("shared"))
    return _most_similar(whole, listed).select(
        "movie_id", "rank", F.col("other").alias("related_movie_id"), "shared", "similarity")


def recommended_movies(comments: DataFrame, related: DataFrame, listed: int = LISTED) -> DataFrame:
    """For each user the movies that most of their own ones list as related.

    Returns user_id, rank, movie_id, ``supporters`` (how many of the user's movies list it)
    and ``similarity``, the greatest among those. Movies the user commented on stay out.
    """
    seen = written(comments.select("user_id", "movie_id").dropna().distinct(), "seen")
    lists = related.groupBy("movie_id").agg(F.count(F.lit(1)).alias("listed"))
    sizes = written(seen.groupBy("movie_id").count().join(lists, "movie_id").select(
        "movie_id", (F.col("count") * F.col("listed")).alias("rows")), "sizes")
    found = spread_join(seen, related.select("movie_id", "related_movie_id", "similarity"),
                        "movie_id", sizes).select(
        "user_id", F.col("related_movie_id").alias("movie_id"), "similarity")
    # The user's own movies come without a similarity, which tells them from new ones.
    own = seen.withColumn("similarity", F.lit(None).cast("double"))
    new = found.unionByName(own).repartition(
        tasks_for(sizes.agg(F.sum("rows")).first()[0]), "user_id").groupBy("user_id", "movie_id").agg(
        F.count("similarity").alias("supporters"), F.max("similarity").alias("similarity"),
        F.count(F.lit(1)).alias("all")).where("supporters = all")
    order = [F.desc("supporters"), F.desc("similarity"), F.col("movie_id")]
    return top_n_per_group(new, ["user_id"], order, listed).select(
        "user_id", "rank", "movie_id", "supporters", "similarity")


def related_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten related movies for every commented movie."""
    return related_movies(read_table(spark, tables_dir, "comment_lines"))


def movie_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten movies for every commenter, related to those they commented on."""
    comments = read_table(spark, tables_dir, "comment_lines")
    return recommended_movies(comments, written(related_movies(comments), "related"))


RELATED_MOVIES_JOB_SQL = """
WITH seen AS (SELECT DISTINCT movie_id, user_id FROM comment_lines WHERE movie_id IS NOT NULL),
sizes AS (SELECT movie_id, COUNT(*) AS viewers FROM seen GROUP BY movie_id),
pairs AS (
    SELECT a.movie_id, b.movie_id AS related_movie_id, COUNT(*) AS shared
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id),
similar_ones AS (
    SELECT p.*, shared / (a.viewers + b.viewers - shared)::DOUBLE AS similarity
    FROM pairs p JOIN sizes a ON a.movie_id = p.movie_id
    JOIN sizes b ON b.movie_id = p.related_movie_id)
SELECT movie_id, ROW_NUMBER() OVER (PARTITION BY movie_id
        ORDER BY similarity DESC, shared DESC, related_movie_id)::INT AS rank,
    related_movie_id, shared, similarity
FROM similar_ones QUALIFY rank <= 10
"""

MOVIE_RECOMMENDATIONS_JOB_SQL = f"""
WITH related AS ({RELATED_MOVIES_JOB_SQL}),
own AS (SELECT DISTINCT user_id, movie_id FROM comment_lines WHERE movie_id IS NOT NULL),
found AS (
    SELECT user_id, related_movie_id AS movie_id, COUNT(*) AS supporters,
        MAX(similarity) AS similarity
    FROM own JOIN related USING (movie_id) GROUP BY user_id, related_movie_id)
SELECT user_id, ROW_NUMBER() OVER (PARTITION BY user_id
        ORDER BY supporters DESC, similarity DESC, movie_id)::INT AS rank,
    movie_id, supporters, similarity
FROM found ANTI JOIN own USING (user_id, movie_id) QUALIFY rank <= 10
"""
