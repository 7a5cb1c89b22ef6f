"""Day-by-day merge of crawl batches into a persistent table keyed by movie.

The table under ``root`` keeps, for every movie, the record with the latest
crawl time (ties: the greatest field texts, NULL lowest). That rule is a
maximum, so merging is order-independent and idempotent: a late row never
replaces a newer record, a repeated row changes nothing, and re-applying a
day leaves the table as it was.

Layout under ``root``:

* ``days/crawl_day=<d>``   - each applied day's batch, reduced to its latest
  record per movie (overwritten when a day is applied again)
* ``table/version=<k>``    - the keyed table after the k-th merge
* ``progress``             - one row per merge: version and the days it applied

A merge writes the pending days (all in one job), folds them into the previous
version, and records its progress last, so a run stopped anywhere resumes with
every day that no recorded merge has applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.latest import latest_per_key
from marquee.sources.tables import read_table
from marquee.streaming.tables import read_table_or_none
from marquee.workspace import new_folder

KEY, TIME, DAY = "movie_id", "crawled_at", "crawl_day"
FIELDS = ("title", "year", "rating_score", "rating_count", "collect_count", "genres",
          "directors", "summary")


def _progress(spark, root: str):
    done = read_table_or_none(spark, f"{root}/progress")
    if done is None:
        return None
    row = done.orderBy(F.desc("version")).limit(1).collect()
    return row[0] if row else None


def current_table(spark, root: str) -> DataFrame | None:
    """The merged table as of the last completed merge (movie_id, fields, crawled_at)."""
    last = _progress(spark, root)
    if last is None:
        return None
    return spark.read.parquet(f"{root}/table/version={last.version}")


def applied_days(spark, root: str) -> set[int]:
    """The crawl days that completed merges have applied."""
    done = read_table_or_none(spark, f"{root}/progress")
    return set() if done is None else {d for row in done.select("days").collect() for d in row.days}


def merge_days(rows: DataFrame, root: str, days: Sequence[int] | None = None) -> list[int]:
    """Merge crawl-day batches of ``rows`` (keyed movie_crawl rows) into the table at ``root``.

    ``days`` lists the days to apply; by default every day not applied yet, which
    resumes an interrupted catch-up however the earlier days were chosen. Returns the
    days applied by this call.
    """
    spark = rows.sparkSession
    last = _progress(spark, root)
    keyed = rows.filter(F.col(KEY).isNotNull())
    pending = keyed.filter(F.col(DAY).isin(list(days)) if days is not None
                           else ~F.col(DAY).isin(list(applied_days(spark, root))))
    found = sorted(r[0] for r in pending.select(DAY).distinct().collect())
    if not found:
        return []
    reduced = pending.groupBy(DAY, KEY).agg(
        F.max(F.struct(F.col(TIME).alias(TIME), *[F.col(c).alias(c) for c in FIELDS]))
        .alias("_r"))
    (reduced.select(DAY, KEY, *[F.col(f"_r.{c}").alias(c) for c in (TIME, *FIELDS)])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(f"{root}/days"))
    applied = spark.read.parquet(f"{root}/days").filter(F.col(DAY).isin(found))
    incoming = applied.select(KEY, *FIELDS, TIME)
    previous = current_table(spark, root)
    combined = incoming if previous is None else previous.unionByName(incoming)
    merged = latest_per_key(combined, KEY, TIME, FIELDS)
    version = 1 if last is None else last.version + 1
    merged.write.mode("overwrite").parquet(f"{root}/table/version={version}")
    spark.createDataFrame([(version, found)], "version int, days array<int>") \
        .write.mode("append").parquet(f"{root}/progress")
    return found


def catalog_upsert_merge(spark, tables_dir: str) -> DataFrame:
    """Merge every crawl day of ``movie_crawl`` into a fresh keyed table and return it.

    The days are applied in two runs, the second resuming after the first,
    as a daily job that was stopped and restarted would.
    """
    root = new_folder(spark, "catalog-merge")
    rows = read_table(spark, tables_dir, "movie_crawl")
    days = sorted(r[0] for r in rows.select(DAY).distinct().collect())
    if not days:
        return rows.select(KEY, *FIELDS, TIME).limit(0)
    merge_days(rows, root, days[: len(days) // 2] or None)
    merge_days(rows, root)
    return current_table(spark, root)
