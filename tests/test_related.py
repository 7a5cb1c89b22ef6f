"""Related movies equal a count of all pairs, however busy some users are."""

from __future__ import annotations

import random

import duckdb
import pytest

from marquee.plans import related
from tests.conftest import duck_for, tables_dir
from tests.rowcompare import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_queries_match_sql(spark, table_set):
    folder = tables_dir(table_set)
    for query, sql in ((related.related_movies_job, related.RELATED_MOVIES_JOB_SQL),
                       (related.movie_recommendations_job, related.MOVIE_RECOMMENDATIONS_JOB_SQL)):
        assert_same_rows(rows_of_spark(query(spark, folder)), rows_of_duck(duck_for(folder), sql))


@pytest.mark.parametrize(("busy_movies", "most_busy"), [(0, 1000), (4, 1000), (4, 2), (10 ** 6, 1)])
def test_busy_users_change_nothing(spark, busy_movies, most_busy):
    rng = random.Random(7)
    movies = [f"m{i}" for i in range(60)]
    # The first user comments on every movie, a few others on many.
    rows = [(m, 0) for m in movies] + [(m, u) for u in range(1, 6) for m in rng.sample(movies, 25)]
    rows += [(rng.choice(movies[:40]), rng.randint(10, 90)) for _ in range(250)] + [(None, 3)]
    comments = spark.createDataFrame(rows + rows[:50], "movie_id string, user_id long")
    con = duckdb.connect()
    con.execute("CREATE TABLE comment_lines (movie_id VARCHAR, user_id BIGINT)")
    con.executemany("INSERT INTO comment_lines VALUES (?, ?)", rows)
    found = related.related_movies(comments, busy_movies=busy_movies, most_busy=most_busy)
    assert_same_rows(rows_of_spark(found), rows_of_duck(con, related.RELATED_MOVIES_JOB_SQL))


def test_pairs_carry_busy_users_as_bits(spark):
    # 70 users take more than one number.
    seen = spark.createDataFrame([(f"m{m}", u) for m in range(9) for u in range(70) if u % (m + 1) == 0],
                                 "movie_id string, user_id long")
    busy = spark.createDataFrame([(u, u) for u in range(70)], "user_id long, number int")
    found = related._with_busy_users(seen, busy)
    assert dict(found.dtypes) == {
        "movie_id": "string", "viewers": "bigint", "busy_0": "bigint", "busy_1": "bigint"}
    for row in found.collect():
        users = [u for u in range(70) if u % (int(row.movie_id[1:]) + 1) == 0]
        assert row.viewers == len(users)
        assert [u for u in range(70) if row[f"busy_{u // 64}"] >> u % 64 & 1] == users


def test_viewers_of_a_popular_movie_may_take_several_tasks(spark, monkeypatch):
    folder = tables_dir("odd")
    monkeypatch.setattr(related, "VIEWERS_A_TASK", 2)
    assert_same_rows(rows_of_spark(related.related_movies_job(spark, folder)),
                     rows_of_duck(duck_for(folder), related.RELATED_MOVIES_JOB_SQL))
