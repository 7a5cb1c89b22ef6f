"""Streaming jobs on small made-up files: restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from marquee.streaming import jobs

LINE_SCHEMA = ("line_id long, movie_id string, user_id long, posted_at timestamp, "
               "ingested_at timestamp, text string")


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_windowed_counts_drop_only_late_rows(spark):
    t0 = dt.datetime(2025, 7, 1, 10, 5)
    # Made-up lines: the last file brings a line for a window closed long before.
    files = [
        [(1, "m", 1, t0, t0, "a b")],
        [(2, "m", 1, t0 + dt.timedelta(hours=3), t0 + dt.timedelta(hours=3), "a")],
        [(3, "m", 1, t0 + dt.timedelta(minutes=10), t0 + dt.timedelta(hours=4), "late")],
        [(4, "m", 1, t0 + dt.timedelta(hours=6), t0 + dt.timedelta(hours=6), "c")],
    ]
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="work-")
    schema = _lines(spark, files[0]).schema
    for rows in files:
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        jobs.windowed_word_stream(spark, landing, schema, f"{work}/out", f"{work}/ckpt",
                                  lateness="1 hour", files_per_batch=1)
    out = jobs.read_windowed_word_counts(spark, f"{work}/out")
    got = {(r.window_start.hour, r.word): r["count"] for r in out.collect()}
    assert got[(10, "a")] == 1 and got[(10, "b")] == 1
    assert got[(16, "c")] == 1 and (10, "late") not in got
    assert out.filter(F.col("word") == "late").count() == 0


def test_a_posting_time_far_ahead_closes_no_hours(spark):
    t0 = dt.datetime(2025, 7, 1, 10, 5)
    # Made-up lines: the first one's clock is a month ahead.
    files = [[(1, "m", 1, t0 + dt.timedelta(days=30), t0, "ahead")],
             [(2, "m", 1, t0, t0 + dt.timedelta(minutes=1), "a")],
             [(3, "m", 1, t0, t0 + dt.timedelta(minutes=2), "a")]]
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="work-")
    for rows in files:
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        jobs.windowed_word_stream(spark, landing, _lines(spark, rows).schema, f"{work}/out",
                                  f"{work}/ckpt", files_per_batch=1)
    out = jobs.read_windowed_word_counts(spark, f"{work}/out").collect()
    assert {(r.window_start.hour, r.word): r["count"] for r in out} == {
        (10, "ahead"): 1, (10, "a"): 2}


def test_hourly_stream_equals_batch_counts(spark):
    from marquee.operators.text import count_words, hourly_windows, tokenize

    t0 = dt.datetime(2025, 7, 1, 10, 59, 59)
    # Made-up lines arriving out of posting order, one hour apart and a day late.
    files = [
        [(1, "m", 1, t0, t0, "a b a"), (2, "m", 2, t0 + dt.timedelta(seconds=2), t0, "a")],
        [(3, "m", 3, t0 - dt.timedelta(days=1), t0, "b"), (4, "m", 4, t0, t0, None)],
        [(5, "m", 5, t0 + dt.timedelta(hours=1), t0, "a b")],
    ]
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="work-")
    schema = _lines(spark, files[0]).schema
    for rows in files:
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        jobs.hourly_word_stream(spark, landing, schema, f"{work}/t", f"{work}/ckpt")
    got = sorted(tuple(r) for r in jobs.read_hourly_word_counts(spark, f"{work}/t").collect())
    everything = _lines(spark, [r for f in files for r in f]).withColumn(
        "window_start", hourly_windows("posted_at"))
    want = sorted(tuple(r) for r in count_words(
        tokenize(everything, "text", keep=["window_start"]), keys=["window_start"]).collect())
    assert got == want and len(want) == 5
