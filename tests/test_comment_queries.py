"""Word-count queries compared with DuckDB, and the sketches checked against exact counts."""

from __future__ import annotations

from collections import Counter

import pytest

from marquee.functions.parsing import WHITESPACE_RUN
from marquee.operators.sketches import frequent_items
from marquee.operators.text import count_words, tokenize
from marquee.plans import comments as q
from tests.conftest import duck_for, tables_dir
from tests.rowcompare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = {
    "tokenize_comments": (q.tokenize_comments, q.TOKENIZE_COMMENTS_SQL, False),
    "word_counts": (q.word_counts, q.WORD_COUNTS_SQL, False),
    "word_counts_deduplicated": (q.word_counts_deduplicated, q.WORD_COUNTS_DEDUPLICATED_SQL, False),
    "document_word_counts": (q.document_word_counts, q.DOCUMENT_WORD_COUNTS_SQL, False),
    "document_top_words": (q.document_top_words, q.DOCUMENT_TOP_WORDS_SQL, True),
    "word_count_job": (q.word_count_job, q.WORD_COUNT_JOB_SQL, True),
    "top_words_per_movie": (q.top_words_per_movie, q.TOP_WORDS_PER_MOVIE_SQL, False),
    "hourly_word_counts": (q.hourly_word_counts, q.HOURLY_WORD_COUNTS_SQL, False),
    "movie_hourly_comment_activity": (q.movie_hourly_comment_activity,
                                      q.MOVIE_HOURLY_COMMENT_ACTIVITY_SQL, False),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, table_set):
    query, sql, ordered = CASES[name]
    folder = tables_dir(table_set)
    actual = rows_of_spark(query(spark, folder))
    expected = rows_of_duck(duck_for(folder), sql)
    assert_same_rows(actual, expected, ordered=ordered)


def test_tokens_match_python_split(spark):
    # Made-up lines covering every white-space kind Python's str.split() knows.
    lines = ["hello world", "  lead and trail\t", "no break　ideographic",
             "line sep para\x1c\x1d\x1e\x1f\x85end", "", " \t\n ", None,
             "Film film film! 電影 🎬", "a\r\nb\x0bc\x0cd"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "id int, text string")
    got = Counter(r.word for r in tokenize(df, "text").collect())
    want = Counter(w for t in lines if t is not None for w in t.split())
    assert got == want
    assert WHITESPACE_RUN.endswith("+")


def test_distinct_words_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    row = q.distinct_words_approx(spark, folder).collect()[0]
    exact = q.word_counts(spark, folder).agg({"count": "sum", "*": "count"}).collect()[0]
    assert row.tokens == exact["sum(count)"]
    assert abs(row.distinct_words - exact["count(1)"]) <= 0.05 * exact["count(1)"]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, table_set):
    folder = tables_dir(table_set)
    exact = {r.word: r["count"] for r in q.word_counts(spark, folder).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_count for r in q.heavy_hitter_words_approx(spark, folder).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0005 * n
        assert abs(est - exact[w]) <= 0.0005 * n


def test_frequent_items_with_few_counters_and_skew(spark):
    # Made-up tokens: one word holds a third of all rows, the rest are spread thin.
    words = ["hot"] * 3000 + [f"w{i % 997}" for i in range(6000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    # There are twice as many distinct words as counters.
    got = {r.word: r.est_count for r in frequent_items(df, support=0.01, counters=500).collect()}
    n, exact = len(words), Counter(words)
    slack = 3.5 * 0.75 / 500 * n
    assert "hot" in got
    assert all(exact[w] <= est <= exact[w] + slack for w, est in got.items())
    assert all(exact[w] >= 0.01 * n - slack for w in got)


def test_count_words_sums_to_tokens(spark):
    folder = tables_dir("odd")
    counts = count_words(q.comment_tokens(spark, folder))
    total = counts.agg({"count": "sum"}).collect()[0][0]
    assert total == q.tokenize_comments(spark, folder).count()


def test_top_tokens_of_five_lines(spark):
    from marquee.operators.text import top_tokens

    lines = ["slow film, slow plot", "plot twist", "a twist", "film", "slow"]
    df = spark.createDataFrame([(t,) for t in lines], "text string")
    got = [tuple(r) for r in top_tokens(df, "text", 10).collect()]
    assert got == [("slow", 3), ("plot", 2), ("twist", 2), ("a", 1), ("film", 1), ("film,", 1)]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_top_words_do_not_depend_on_the_lines_a_task_counts(spark, table_set):
    folder = tables_dir(table_set)
    lines = spark.read.parquet(f"{folder}/comment_lines.parquet")
    found = q.movie_top_words(lines, lines_a_task=max(lines.count() // 20, 1))
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck_for(folder), q.TOP_WORDS_PER_MOVIE_SQL))
