"""The catalogue's history: same versions whatever the order of the batches."""

from __future__ import annotations

import datetime as dt

import pytest
from marquee.streaming import history
from marquee.workspace import new_folder


def test_late_record_splits_a_stored_version(spark):
    def row(hour, title, day, count="1", movie="m"):
        return (movie, title, "1999", "8.0", count, None, "Drama", None, None,
                dt.datetime(2025, 8, 1, hour), day)

    schema = ("movie_id string, title string, year string, rating_score string, rating_count string,"
              " collect_count string, genres string, directors string, summary string,"
              " crawled_at timestamp, crawl_day int")
    rows = spark.createDataFrame(
        [row(1, "A", 1), row(5, "A", 1, "2"), row(1, "B", 1, movie="n"), row(1, "X", 1, movie=None),
         row(3, "C", 2), row(9, None, 3), row(9, None, 3)], schema)
    root = new_folder(spark, "history-test")

    def versions():
        found = history.history(spark, root).where("movie_id = 'm'").orderBy("valid_from").collect()
        return [(r.title, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in found]

    assert history.merge_history(rows, root, [1]) == [1]
    assert versions() == [("A", 1, None)]
    assert history.merge_history(rows, root) == [2, 3]
    assert versions() == [("A", 1, 3), ("C", 3, 5), ("A", 5, 9), (None, 9, None)]
    assert history.merge_history(rows, root) == []
    assert history.merge_history(rows, root, [2, 1]) == [1, 2]
    assert versions() == [("A", 1, 3), ("C", 3, 5), ("A", 5, 9), (None, 9, None)]
    assert history.history(spark, root).count() == 5
