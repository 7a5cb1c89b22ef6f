"""Catalogue queries compared with their DuckDB statements on several table sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import catalog as q
from tests.conftest import duck_for, tables_dir
from tests.rowcompare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = {
    "catalog_clean": (q.catalog_clean, q.CATALOG_CLEAN_SQL, False),
    "explode_genres": (q.explode_genres, q.EXPLODE_GENRES_SQL, False),
    "genre_ratings_report": (q.genre_ratings_report, q.GENRE_RATINGS_REPORT_SQL, True),
    "genre_ratings_all_rated": (q.genre_ratings_all_rated, q.GENRE_RATINGS_ALL_RATED_SQL, True),
    "genre_ratings_known_only": (q.genre_ratings_known_only, q.GENRE_RATINGS_KNOWN_ONLY_SQL, True),
    "genre_ratings_trimmed": (q.genre_ratings_trimmed, q.GENRE_RATINGS_TRIMMED_SQL, True),
    "genre_stats_all": (q.genre_stats_all, q.GENRE_STATS_ALL_SQL, False),
    "best_movie_per_genre": (q.best_movie_per_genre, q.BEST_MOVIE_PER_GENRE_SQL, False),
    "top3_movies_per_genre": (q.top3_movies_per_genre, q.TOP3_MOVIES_PER_GENRE_SQL, False),
    "genre_tag_variants": (q.genre_tag_variants, q.GENRE_TAG_VARIANTS_SQL, False),
    "catalog_latest_records": (q.catalog_latest_records, q.CATALOG_LATEST_RECORDS_SQL, False),
    "genre_ratings_latest": (q.genre_ratings_latest, q.GENRE_RATINGS_LATEST_SQL, True),
    "top_rated_movies": (q.top_rated_movies, q.TOP_RATED_MOVIES_SQL, True),
    "catalog_distinct_rows": (q.catalog_distinct_rows, q.CATALOG_DISTINCT_ROWS_SQL, False),
    "yearly_rating_trend": (q.yearly_rating_trend, q.YEARLY_RATING_TREND_SQL, True),
    "year_stats_all": (q.year_stats_all, q.YEAR_STATS_ALL_SQL, False),
    "genre_year_stats": (q.genre_year_stats, q.GENRE_YEAR_STATS_SQL, False),
    "top_movies_per_year": (q.top_movies_per_year, q.TOP_MOVIES_PER_YEAR_SQL, False),
    "conflicting_movie_records": (q.conflicting_movie_records,
                                  q.CONFLICTING_MOVIE_RECORDS_SQL, False),
    "genre_rating_summary": (q.genre_rating_summary, q.GENRE_RATING_SUMMARY_SQL, False),
    "catalog_null_profile": (q.catalog_null_profile, q.CATALOG_NULL_PROFILE_SQL, False),
    "catalog_numeric_summary": (q.catalog_numeric_summary, q.CATALOG_NUMERIC_SUMMARY_SQL, False),
    "catalog_cleaning_audit": (q.catalog_cleaning_audit, q.CATALOG_CLEANING_AUDIT_SQL, False),
    "catalog_value_validation": (q.catalog_value_validation,
                                 q.CATALOG_VALUE_VALIDATION_SQL, False),
    "movie_comment_counts": (q.movie_comment_counts, q.MOVIE_COMMENT_COUNTS_SQL, False),
    "genre_weekly_ratings": (q.genre_weekly_ratings, q.GENRE_WEEKLY_RATINGS_SQL, False),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, table_set):
    query, sql, ordered = CASES[name]
    folder = tables_dir(table_set)
    actual = rows_of_spark(query(spark, folder))
    expected = rows_of_duck(duck_for(folder), sql)
    assert_same_rows(actual, expected, ordered=ordered, rel=1e-7, tol=1e-7)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_csv_export_round_trip(spark, table_set):
    from marquee.plans.exports import EXPORT_TYPES, catalog_csv_export

    folder = tables_dir(table_set)
    back = catalog_csv_export(spark, folder)
    assert back.dtypes == [(c, t) for c, t in EXPORT_TYPES.items()]
    original = q.catalog_clean(spark, folder).select(*EXPORT_TYPES)
    assert_same_rows(rows_of_spark(back), rows_of_spark(original), rel=0, tol=0)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, table_set):
    folder = tables_dir(table_set)
    scores = {}
    for r in q.explode_genres(spark, folder).select("genre", "rating_score").collect():
        scores.setdefault(r.genre, []).append(r.rating_score)
    got = {r.genre: r for r in q.genre_rating_quantiles_approx(spark, folder).collect()}
    assert got.keys() == scores.keys()
    for genre, values in scores.items():
        values.sort()
        n = len(values)
        row = got[genre]
        assert row["count"] == n
        for value, p in ((row.p50, 0.5), (row.p90, 0.9)):
            target = -(-p * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_movies_estimate(spark, table_set):
    folder = tables_dir(table_set)
    exact = {r.genre: r.n for r in q.explode_genres(spark, folder).groupBy("genre")
             .agg(F.countDistinct("movie_id").alias("n")).collect()}
    got = {r.genre: r.distinct_movies
           for r in q.genre_distinct_movies_approx(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for genre, n in exact.items():
        assert abs(got[genre] - n) <= (1 if n < 20 else 0.05 * n)
