"""Set phrases, compared with SQL that counts every word sequence."""

from __future__ import annotations

import pytest

from marquee.plans.phrases import COMMENT_PHRASES_SQL, comment_phrases, frequent_phrases
from tests.conftest import duck_for, tables_dir
from tests.rowcompare import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_phrases_match_sql(spark, table_set):
    folder = tables_dir(table_set)
    expected = rows_of_duck(duck_for(folder), COMMENT_PHRASES_SQL)
    assert expected or table_set == "odd"
    assert_same_rows(rows_of_spark(comment_phrases(spark, folder)), expected)


def test_overlapping_phrases_all_count(spark):
    rows = [(line, i, word) for line, text in enumerate(["a a a b", "a a c", "b a a", "c b"])
            for i, word in enumerate(text.split(), 1)]
    found = frequent_phrases(spark.createDataFrame(rows, "line_id long, position int, word string"), 2)
    assert sorted(map(tuple, found.collect())) == [("a a", 3, 4)]


def test_only_lines_make_a_phrase_frequent(spark):
    from marquee.plans.phrases import frequent_phrases

    # Made-up lines: "a b" is in three lines, "c d" three times in one.
    lines = ["a b", "a b a b", "x a b", "c d c d c d"]
    tokens = spark.createDataFrame([(i, at, word) for i, line in enumerate(lines)
                                    for at, word in enumerate(line.split(), 1)],
                                   "line_id long, position int, word string")
    assert [tuple(r) for r in frequent_phrases(tokens, 3).collect()] == [("a b", 3, 4)]
