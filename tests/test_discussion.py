"""Queries that join comments with the catalogue, compared with SQL and with small cases."""

from __future__ import annotations

from datetime import datetime

import pytest

from marquee.plans import discussion as q
from tests.conftest import duck_for, tables_dir
from tests.rowcompare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = {
    "comment_record_context": (q.comment_record_context, q.COMMENT_RECORD_CONTEXT_SQL),
    "duplicate_movies": (q.duplicate_movies, q.DUPLICATE_MOVIES_SQL),
    "genre_keywords_job": (q.genre_keywords_job, q.GENRE_KEYWORDS_JOB_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, table_set):
    query, sql = CASES[name]
    folder = tables_dir(table_set)
    assert_same_rows(rows_of_spark(query(spark, folder)), rows_of_duck(duck_for(folder), sql),
                     rel=1e-7, tol=1e-7)


def test_record_known_at_posting_time(spark):
    def at(day, hour=0):
        return datetime(2025, 7, day, hour, 30)

    events = spark.createDataFrame(
        [(1, "m", at(1)), (2, "m", at(2)), (3, "m", at(2, 5)), (4, "m", at(9)), (5, None, at(9)),
         (6, "other", at(9))], "id int, movie string, seen timestamp")
    records = spark.createDataFrame([("m", at(2), "first"), ("m", at(2, 6), "second")],
                                    "movie string, known timestamp, record string")
    found = q.records_at(events, records, "movie", "seen", "known")
    assert {r.id: r.record for r in found.collect()} == {
        1: None, 2: "first", 3: "first", 4: "second", 5: None, 6: None}


def test_duplicate_movies_chain_through_directors(spark, tmp_path):
    def film(key, title, year, directors):
        return (key, title, year, None, None, None, None, directors, None, datetime(2025, 7, 1), 0)

    rows = [film("3", "The  Sea", "1994", "Ann Lee"), film("2", "the sea ", "1994.0", "BO / ann lee"),
            film("1", "THE SEA", " 1994 ", "Bo"), film("4", "The Sea", "1995", "Bo"),
            film("5", None, "1994", "Bo"), film("6", "The Sea", "1994", " / ")]
    spark.createDataFrame(rows, (
        "movie_id string, title string, year string, rating_score string, rating_count string, "
        "collect_count string, genres string, directors string, summary string, "
        "crawled_at timestamp, crawl_day int")).write.parquet(str(tmp_path / "movie_crawl.parquet"))
    found = q.duplicate_movies(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [("1", "1", 3), ("2", "1", 3), ("3", "1", 3)]


def test_distinct_by_key_shuffles_only_rows_that_occur_again(spark):
    from marquee.operators.grouping import distinct_by_key

    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (None, "e"), (None, "e")]
    found = distinct_by_key(spark.createDataFrame(rows, "id long, text string"), "id")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(rows), key=str)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
