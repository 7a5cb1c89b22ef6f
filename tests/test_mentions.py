"""Titles mentioned in comments, compared with SQL and with small cases."""

from __future__ import annotations

import random

import pytest

from marquee.plans.mentions import (
    TITLE_MENTIONS_JOB_SQL, find_phrases, title_mentions_job, words_of,
)
from tests.conftest import duck_for, tables_dir
from tests.rowcompare import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_sql(spark, table_set):
    folder = tables_dir(table_set)
    want = rows_of_duck(duck_for(folder), TITLE_MENTIONS_JOB_SQL)
    assert_same_rows(rows_of_spark(title_mentions_job(spark, folder)), want)


def test_words(spark):
    texts = ["Don't  STOP", "Se7en看电影2x", "  …! ", "", None, "café Ünal"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(words_of("t")).collect()
    assert [r[0] for r in found] == [["don", "t", "stop"], ["se7en", "看", "电", "影", "2x"], [], [],
                                     None, ["café", "ünal"]]


def test_phrases_equal_a_search_at_every_place(spark):
    pick = random.Random(3)

    def some(most):
        return pick.choices("abc", k=pick.randint(0, most))

    texts = {i: some(40) for i in range(60)} | {60: None, 61: ["a"] * 3000}
    phrases = [some(12) for _ in range(80)] + [["a"] * 9, ["a"] * 11, None]
    want = set()
    for i, words in texts.items():
        spans = {(s, s + len(p)) for p in phrases if p for s in range(len(words or []))
                 if words[s:s + len(p)] == p}
        longest = max((e - s for s, e in spans), default=0)
        for s, e in spans:
            around = ((a, b) for a in range(max(0, e - longest), s + 1)
                      for b in range(e, a + longest + 1) if (a, b) != (s, e))
            if not any(span in spans for span in around):
                want.add((i, s, e, " ".join(words[s:e])))
    rows = list(texts.items())
    found = find_phrases(spark.createDataFrame(rows + rows[:5], "id int, words array<string>"),
                         spark.createDataFrame([(p,) for p in phrases], "words array<string>"))
    assert sorted(map(tuple, found.collect())) == sorted(want)
