"""Arriving comments get the newest record loaded before their day, once each."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from marquee.streaming import context

COMMENTS = "line_id long, movie_id string, ingested_at timestamp"
CRAWL = ("movie_id string, title string, year string, rating_score string, rating_count string, "
         "collect_count string, genres string, directors string, summary string, "
         "crawled_at timestamp, crawl_day int")


def on(day, hour=12):
    return datetime(2025, 7, 1, hour) + timedelta(days=day)


def record(movie, title, day, crawled=None):
    return (movie, title, *[None] * 7, crawled or on(day), day)


def test_comments_wait_for_the_days_before_them(spark, tmp_path):
    root = str(tmp_path / "root")
    schemas = [spark.createDataFrame([], s).schema for s in (COMMENTS, CRAWL)]

    def arrive(comments, crawl):
        for name, rows, schema in zip(("comments", "crawl"), (comments, crawl), schemas):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
                str(tmp_path / name))
        context.comment_context_stream(spark, str(tmp_path / "comments"), schemas[0],
                                       str(tmp_path / "crawl"), schemas[1], root)
        found = context.read_comment_context(spark, root).collect()
        assert len(found) == len({r.line_id for r in found})
        return {r.line_id: r.title for r in found}

    # Comments run ahead: nothing is known of any crawl day.
    assert arrive([(1, "m", on(0)), (2, "m", on(2)), (2, "m", on(2)), (3, None, on(2))], []) == {}
    # A row of day 1 shows that day 0 is loaded, not day 1.
    assert arrive([], [record("m", "a", 0), record("m", "b", 1)]) == {1: None}
    # The record crawled last counts, not that loaded last.
    seen = arrive([(2, "m", on(2))], [record("m", "old", 1, on(-5)), record(None, "x", 2)])
    assert seen == {1: None, 2: "b", 3: None}
    # The crawl runs ahead: earlier comments still get what was known before their day.
    assert arrive([], [record("m", "c", 4), record("m", "d", 9), record("m", "B", 4, on(4))]) == seen
    seen = arrive([(4, "m", on(4, 23)), (5, "m", on(5, 0)), (2, "m", on(2)), (6, "m", on(12))], [])
    assert seen == {1: None, 2: "b", 3: None, 4: "b", 5: "c"}
    context.answer_waiting(spark, root)
    found = context.read_comment_context(spark, root)
    assert {r.line_id: r.title for r in found.collect()} == seen | {6: "d"}
    assert found.count() == 6
    # Only what later comments can need is kept.
    last = context._last_step(spark, root).step
    assert spark.read.parquet(f"{root}/records/step={last}").count() == 1
    assert [r.line_id for r in spark.read.parquet(f"{root}/comments/step={last}").collect()] == [6]


def test_a_completed_micro_batch_is_not_taken_twice(spark, tmp_path):
    root = str(tmp_path / "root")
    comments = spark.createDataFrame([(1, "m", on(1))], COMMENTS)
    crawl = spark.createDataFrame([record("m", "a", 0), record("m", "b", 1)], CRAWL)
    for _ in range(2):
        context._take_step(root, crawl, comments, batch_id=0)
    found = context.read_comment_context(spark, root)
    assert [r.title for r in found.collect()] == ["a"]
    assert spark.read.parquet(f"{root}/progress").agg(F.max("step")).first()[0] == 1
