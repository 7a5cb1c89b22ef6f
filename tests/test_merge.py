"""The day-by-day merge ends with the latest record per movie, whatever the batch order."""

from __future__ import annotations

import tempfile

from marquee.plans import catalog
from marquee.streaming.merge import applied_days, current_table, merge_days
from tests.conftest import tables_dir
from tests.rowcompare import assert_same_rows, rows_of_spark


def test_merge_query_equals_latest_records(spark):
    from marquee.streaming.merge import catalog_upsert_merge

    folder = tables_dir("odd")
    assert_same_rows(rows_of_spark(catalog_upsert_merge(spark, folder)),
                     rows_of_spark(catalog.catalog_latest_records(spark, folder)))


def test_daily_merges_restart_and_rerun(spark):
    folder = tables_dir("odd")
    rows = spark.read.parquet(f"{folder}/movie_crawl.parquet")
    days = sorted(r[0] for r in rows.select("crawl_day").distinct().collect())
    root = tempfile.mkdtemp(prefix="merge-")
    for day in days[:3]:
        merge_days(rows, root, [day])
    assert applied_days(spark, root) == set(days[:3])
    before = rows_of_spark(current_table(spark, root))
    merge_days(rows, root, [days[1]])
    assert_same_rows(rows_of_spark(current_table(spark, root)), before)
    # A later day applied out of order, then a resumed catch-up of everything left.
    merge_days(rows, root, [days[-1]])
    assert merge_days(rows, root) == days[3:-1]
    assert_same_rows(rows_of_spark(current_table(spark, root)),
                     rows_of_spark(catalog.catalog_latest_records(spark, folder)))
    assert merge_days(rows, root) == []
