"""Titles one typing error apart, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from marquee.functions.parsing import parse_year
from marquee.plans.catalog import catalog_latest_records
from marquee.plans.misspelt import one_error_apart, title_near_matches
from tests.conftest import tables_dir


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1
                               and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])


def test_pairs_of_random_words(spark):
    pick = random.Random(5)
    words = {(g, "".join(pick.choices("ab猫\U0001f3ac", k=pick.randint(1, 6))))
             for g in (1, 2) for _ in range(150)}
    want = {(g, *sorted((a, b))) for (g, a), (h, b) in combinations(words, 2) if g == h and near(a, b)}
    found = one_error_apart(spark.createDataFrame(sorted(words) * 2, "g int, w string"), "g", "w")
    assert sorted(map(tuple, found.collect())) == sorted(want)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_titles_equal_a_comparison_of_all_pairs(spark, table_set):
    folder = tables_dir(table_set)
    films = catalog_latest_records(spark, folder).select("title", parse_year("year").alias("year"))
    titles = Counter((r.year, " ".join(r.title.split()).lower()) for r in films.collect()
                     if r.title is not None and r.year is not None)
    years = {}
    for year, title in titles:
        if len(title) >= 4:
            years.setdefault(year, []).append(title)
    want = {(y, a, b, titles[y, a], titles[y, b]) for y, found in years.items()
            for a, b in combinations(sorted(found), 2) if abs(len(a) - len(b)) < 2 and near(a, b)}
    assert sorted(map(tuple, title_near_matches(spark, folder).collect())) == sorted(want)
