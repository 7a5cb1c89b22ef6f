"""Physical-plan properties that keep the queries scalable, and partition independence."""

from __future__ import annotations

import pytest

from marquee.operators.clean import clean_catalog
from marquee.plans import catalog, comments, crawl_files
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("query", [
    catalog.catalog_clean, catalog.genre_ratings_report, catalog.genre_ratings_trimmed,
    catalog.top_rated_movies, catalog.yearly_rating_trend, catalog.best_movie_per_genre,
    catalog.top3_movies_per_genre, comments.word_count_job, comments.top_words_per_movie,
    crawl_files.parse_catalog_csv,
])
def test_no_python_in_plan(spark, query):
    plan = plan_of(query(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("query", [catalog.genre_ratings_report, catalog.top_rated_movies,
                                   catalog.yearly_rating_trend, comments.word_count_job])
def test_top_k_is_bounded(spark, query):
    assert "TakeOrderedAndProject" in plan_of(query(spark, tables_dir("sf0.001")))


@pytest.mark.parametrize("query", [catalog.top3_movies_per_genre, comments.top_words_per_movie])
def test_rank_filter_runs_before_the_shuffle(spark, query):
    plan = plan_of(query(spark, tables_dir("sf0.001")))
    partial = plan.index("row_number(), 3, Partial")
    assert plan.index("Exchange hashpartitioning") < partial


@pytest.mark.parametrize("query", [catalog.best_movie_per_genre, catalog.catalog_latest_records,
                                   catalog.genre_stats_all, comments.word_counts])
def test_groups_are_pre_aggregated(spark, query):
    assert "partial_" in plan_of(query(spark, tables_dir("sf0.001")))


def test_profile_scans_once(spark):
    plan = plan_of(catalog.catalog_null_profile(spark, tables_dir("sf0.001")))
    assert plan.count("FileScan") == 1


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(catalog.genre_ratings_all_rated(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(movie_id)]" in plan
    assert "ReadSchema: struct<movie_id:string,rating_score:string,genres:string>" in plan


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_results_do_not_depend_on_partitioning(spark, parts):
    raw = spark.read.parquet(f"{tables_dir('odd')}/movie_crawl.parquet")
    base = catalog.genre_ratings_all_rated_from_raw(raw).collect()
    moved = catalog.genre_ratings_all_rated_from_raw(raw.repartition(parts)).collect()
    assert base == moved
    stats = sorted(catalog.group_stats(catalog.genre_occurrences(clean_catalog(raw)),
                                       ["genre"]).collect())
    moved_stats = sorted(catalog.group_stats(
        catalog.genre_occurrences(clean_catalog(raw.repartition(parts))), ["genre"]).collect())
    assert stats == moved_stats


def test_cleaning_is_idempotent(spark):
    raw = spark.read.parquet(f"{tables_dir('odd')}/movie_crawl.parquet")
    once = clean_catalog(raw)
    again = clean_catalog(once.select(
        "movie_id", "title", once["year"].cast("string").alias("year"),
        once["rating_score"].cast("string").alias("rating_score"),
        once["rating_count"].cast("string").alias("rating_count"),
        once["collect_count"].cast("string").alias("collect_count"), "genres", "crawled_at"))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()),
                                                                   key=str)
