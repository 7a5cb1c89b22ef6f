"""Estimates of distinct commenters against exact counts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from marquee.streaming.audience import (
    add_comments, commenters_by_period, commenters_within, read_summaries,
)
from tests.conftest import duck_for, tables_dir

EXACT_SQL = """
WITH seen AS (SELECT DISTINCT CAST(posted_at AS DATE) AS day, user_id FROM comment_lines),
periods AS (SELECT DISTINCT day AS last_day, unnest([1, 7, 30]) AS days FROM seen)
SELECT last_day, days, COUNT(DISTINCT user_id)
FROM periods JOIN seen ON day BETWEEN last_day - (days - 1)::INTEGER AND last_day GROUP BY ALL
"""


def test_periods_are_close_to_exact_counts(spark):
    for table_set in ("sf0.01", "odd"):
        folder = tables_dir(table_set)
        exact = {(d, n): c for d, n, c in duck_for(folder).execute(EXACT_SQL).fetchall()}
        found = {(r.last_day, r.days): r.commenters
                 for r in commenters_by_period(spark, folder).collect()}
        assert found.keys() == exact.keys()
        for key, count in exact.items():
            assert abs(found[key] - count) <= (1 if count < 20 else 0.05 * count), key


def test_late_and_repeated_comments_change_their_own_day(spark, tmp_path):
    table = str(tmp_path / "days")

    def load(batch, *rows):
        add_comments(spark.createDataFrame(
            [(user, datetime(2025, 7, day, 23, 59)) for user, day in rows],
            "user_id long, posted_at timestamp"), table, batch)
        return {r.day.day: r.users for r in read_summaries(spark, table).select(
            "day", F.hll_sketch_estimate("users").alias("users")).collect()}

    assert load(0, (1, 1), (2, 1), (1, 4)) == {1: 2, 4: 1}
    assert load(1, (2, 1), (1, 4)) == {1: 2, 4: 1}
    assert load(2, (3, 1)) == {1: 3, 4: 1}
    assert load(2, (3, 1)) == {1: 3, 4: 1}
    ranges = spark.createDataFrame([(date(2025, 7, a), date(2025, 7, b)) for a, b in
                                    [(1, 1), (1, 4), (2, 3), (2, 9)]], "first_day date, last_day date")
    found = commenters_within(read_summaries(spark, table), ranges).collect()
    assert {(r.first_day.day, r.last_day.day): r.commenters for r in found} == {
        (1, 1): 3, (1, 4): 3, (2, 3): 0, (2, 9): 1}
