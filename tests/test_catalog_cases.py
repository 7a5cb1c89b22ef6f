"""Hand-computed cases: nine catalogue rows that tell the top-genre variants apart,
plus parsing and exact rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_number, parse_year, rounded_mean
from marquee.operators.clean import clean_catalog
from marquee.plans import catalog as q

# Made-up catalogue rows; the empty fields of the original file are NULL here.
ROWS = [
    ("1", "Alpha", "1994.0", "9.0", "100", "5", "Drama/Crime"),
    ("2", "Alpha", "1994", "9.0", "100", "6", "Drama"),
    ("3", "Beta", "1949", "0.0", "0", "1", "Drama"),
    ("4", "Gamma", "2020", "8.0", "20", "2", None),
    ("5", "Delta", "n/a", "7.0", None, "3", "[]"),
    ("6", "Epsilon", "1950", "6.0", "9", "4", "Drama / Crime"),
    ("7", "Zeta", "2021", "n/a", "7", "1", "Crime"),
    (None, "Eta", "2000", "10.0", "1", "1", "Crime"),
    ("9", "Theta", "2000", "5.0", "3", "1", "Crime/Unknown//"),
]
SCHEMA = ("movie_id string, title string, year string, rating_score string, "
          "rating_count string, collect_count string, genres string, directors string, "
          "summary string, crawled_at timestamp, crawl_day int")


@pytest.fixture(scope="module")
def raw(spark):
    when = dt.datetime(2025, 7, 1)
    return spark.createDataFrame([(*r, None, None, when, 0) for r in ROWS], SCHEMA)


def as_dict(df):
    return {r.genre: (r["count"], round(r.avg_rating, 4)) for r in df.collect()}


def test_report_preset(raw):
    got = as_dict(q.genre_ratings_from_clean(clean_catalog(raw)))
    assert got == {"Drama": (2, 9.0), "Crime": (2, 7.0), "Unknown": (3, 6.67),
                   "Drama ": (1, 6.0), " Crime": (1, 6.0)}


def test_all_rated_preset(raw):
    got = as_dict(q.genre_ratings_all_rated_from_raw(raw))
    assert got == {"Drama": (3, 6.0), "Crime": (2, 7.0), "Unknown": (3, 6.6667),
                   "Drama ": (1, 6.0), " Crime": (1, 6.0)}


def test_known_only_preset(raw):
    got = as_dict(q.genre_ratings_known_only_from_raw(raw))
    assert got == {"Drama": (3, 6.0), "Crime": (2, 7.0), "Drama ": (1, 6.0),
                   " Crime": (1, 6.0)}


def test_trimmed_preset(raw):
    got = as_dict(q.genre_ratings_trimmed_from_raw(raw))
    assert got == {"Drama": (4, 6.0), "Crime": (3, 6.67), "Unknown": (1, 5.0)}


def test_cleaning_and_other_queries(raw):
    clean = clean_catalog(raw)
    assert sorted(r.movie_id for r in clean.collect()) == ["1", "2", "4", "5", "6", "9"]
    top = [r.title for r in q.top_rated(clean).collect()]
    assert top == ["Alpha", "Gamma", "Delta", "Epsilon", "Theta"]
    trend = [tuple(r) for r in q.yearly_trend(clean).collect()]
    assert trend == [(1950, 1, 6.0), (1994, 2, 9.0), (2000, 1, 5.0), (2020, 1, 8.0)]
    best = {r.genre: r.title for r in q.best_per_genre(q.genre_occurrences(clean)).collect()}
    assert best == {"Drama": "Alpha", "Crime": "Alpha", "Unknown": "Gamma",
                    "Drama ": "Epsilon", " Crime": "Epsilon"}


def test_null_profile(raw):
    keyed = raw.filter(F.col("movie_id").isNotNull()).select(
        "movie_id", "title", "year", "rating_score", "rating_count", "collect_count", "genres")
    got = {r.column_name: (r.nulls, r.total, r.pct) for r in q.null_profile(keyed).collect()}
    assert got["rating_count"] == (1, 8, 12.5) and got["genres"] == (1, 8, 12.5)
    assert got["movie_id"] == (0, 8, 0.0)


@pytest.mark.parametrize("text,number,year", [
    ("1994", 1994.0, 1994), ("1994.0", 1994.0, 1994), ("1994.7", 1994.7, 1994),
    ("-3.9", -3.9, -3), ("1e3", 1000.0, None), ("1_000", None, None), ("NaN", None, None),
    ("n/a", None, None), ("", None, None), ("1,234", None, None), (" 1994 ", 1994.0, 1994),
    ("　1994 ", 1994.0, 1994), ("1e999", None, None), (None, None, None),
])
def test_parsing(spark, text, number, year):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_number("t").alias("n"), parse_year("t").alias("y")).collect()[0]
    assert row.n == number and row.y == year


@pytest.mark.parametrize("values,half_up,half_even", [
    ([8.125], 8.13, 8.12), ([1.005], 1.01, 1.0), ([8.345], 8.35, 8.34),
    ([6.0, 7.0, 7.0], 6.67, 6.67), ([6.66, 6.67], 6.67, 6.66), ([-1.005], -1.01, -1.0),
])
def test_exact_rounding(spark, values, half_up, half_even):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    agg = df.agg(F.sum(F.col("x").cast("decimal(38,10)")).alias("s"),
                 F.count("x").alias("n"))
    row = agg.select(rounded_mean("s", "n").alias("up"),
                     rounded_mean("s", "n", half_even=True).alias("even")).collect()[0]
    assert (row.up, row.even) == (half_up, half_even)


def test_top_distinct_with_many_copies_of_the_best_rows(spark):
    from marquee.operators.grouping import top_k_distinct

    # Made-up rows: the two best entries are repeated far more often than k.
    rows = [("A", 9.9, 10.0, 2000)] * 300 + [("B", 9.8, 5.0, 2001)] * 200 + [
        (f"T{i}", 5.0 + i / 100, float(i), 1990 + i % 20) for i in range(100)] + [
        (None, 9.8, 5.0, 2001), ("C", None, None, None)]
    df = spark.createDataFrame(rows, "title string, rating_score double, rating_count double, "
                                     "year int").repartition(5)
    order = [F.desc_nulls_last("rating_score"), F.desc_nulls_last("rating_count"),
             F.asc_nulls_last("title"), F.asc_nulls_last("year")]
    cols = ["title", "rating_score", "rating_count", "year"]
    got = [tuple(r) for r in top_k_distinct(df, cols, order, 10).collect()]
    want = [tuple(r) for r in df.distinct().orderBy(*order).limit(10).collect()]
    assert got == want and got[0][0] == "A" and got[1][0] == "B" and got[2][0] is None
    everything = [tuple(r) for r in top_k_distinct(df, cols, order, 1000).collect()]
    assert len(everything) == df.distinct().count()


def test_means_include_very_large_values(spark):
    from marquee.operators.grouping import HALF_EVEN, group_stats

    rows = [("a", 1e30), ("a", 4.0), ("b", 1e20), ("c", 6.5), ("c", 7.0)]
    df = spark.createDataFrame(rows, "g string, rating_score double")
    for rounding in (None, HALF_EVEN):
        got = {r.g: r.avg_rating for r in group_stats(df, ["g"], rounding=rounding).collect()}
        assert got == {"a": 5e29, "b": 1e20, "c": 6.75}
