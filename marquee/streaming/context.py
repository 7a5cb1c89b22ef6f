"""Arriving comments with their movie's newest catalogue record loaded before that day.

Comments and crawl rows arrive as files, each feed in order of time, but either may be ahead
of the other. A comment waits until all crawl days before its own are loaded, which a row of
a later crawl day shows; then it is written once and never revised.

Layout under ``root``:

* ``answers/step=<k>``   - the comments answered by the k-th step
* ``records/step=<k>``   - per movie, the records that comments still to come can need
* ``comments/step=<k>``  - waiting comments, and answered ones whose copies can still come
* ``progress``           - one row per step, written last
* ``checkpoint``         - how far the files are read

A step reads only what the one before it left and writes new folders, so a stopped run is
taken up where it was. Folders of earlier steps, but for the answers, are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.streaming.jobs import arriving_files
from marquee.streaming.merge import DAY, FIELDS, KEY, TIME
from marquee.streaming.tables import read_table_or_none, run_until_caught_up

# Crawl days are counted from this UTC day.
FIRST_DAY = "2025-07-01"
# Comments may arrive so many days after later ones and still meet the right record.
LATE_DAYS = 1
COMMENT = ("line_id", KEY, "ingested_at")


def crawl_day(time: str) -> Column:
    """The UTC day of a timestamp, as crawl days are counted."""
    return (F.floor(F.unix_seconds(time) / 86_400)
            - F.unix_date(F.lit(FIRST_DAY).cast("date"))).cast("int")


def newest_before(asked: DataFrame, records: DataFrame) -> DataFrame:
    """Each (movie, day) asked for with the greatest record of its movie's earlier days."""
    days = asked.select(KEY, DAY, F.lit(True).alias("asked")).unionByName(
        records, allowMissingColumns=True)
    before = Window.partitionBy(KEY).orderBy(DAY).rangeBetween(Window.unboundedPreceding, -1)
    return days.withColumn("record", F.max("record").over(before)).where("asked").select(
        KEY, DAY, "record")


def _last_step(spark: SparkSession, root: str):
    """The newest step, the crawl day it had seen, and the newest micro-batch; None at first."""
    progress = read_table_or_none(spark, f"{root}/progress")
    return None if progress is None else progress.agg(
        F.max("step").alias("step"), F.max("loaded").alias("loaded"),
        F.max("batch_id").alias("batch_id")).first()


def _take_step(root: str, crawl: DataFrame, comments: DataFrame, batch_id: int | None = None) -> None:
    """Answer what can be answered; without a batch id, all crawl rows are there."""
    spark = crawl.sparkSession
    last = _last_step(spark, root)
    if None not in (last, batch_id) and last.batch_id is not None and batch_id <= last.batch_id:
        return  # this step was completed, but stopped before the stream took note
    step = 1 if last is None else last.step + 1

    records = crawl.where(F.col(KEY).isNotNull()).groupBy(KEY, DAY).agg(
        F.max(F.struct(TIME, *FIELDS)).alias("record"))
    known = comments.select(*COMMENT, crawl_day("ingested_at").alias(DAY),
                            F.lit(False).alias("answered"))
    if last is not None:
        records = records.unionByName(spark.read.parquet(f"{root}/records/step={last.step}"))
        known = known.unionByName(spark.read.parquet(f"{root}/comments/step={last.step}"))
    # A copy of an answered comment counts as answered.
    known = known.groupBy("line_id").agg(F.max(F.struct("answered", KEY, "ingested_at", DAY)).alias(
        "c")).select("line_id", "c.*").persist()

    days = [crawl.agg(F.max(DAY)).first()[0], last and last.loaded]
    loaded = max((d for d in days if d is not None), default=None)
    ready = F.lit(True) if batch_id is None else F.coalesce(
        F.col(DAY) <= F.lit(loaded).cast("int"), F.lit(False))
    due = known.where(~F.col("answered") & ready)
    found = newest_before(due.where(F.col(KEY).isNotNull()).select(KEY, DAY).distinct(), records)
    due.join(found, [KEY, DAY], "left").select(
        *COMMENT, "record.title", "record.rating_score", "record.genres",
        F.col(f"record.{TIME}").alias("record_crawled_at")).write.mode("overwrite").parquet(
        f"{root}/answers/step={step}")

    answered = F.col("answered") | ready
    newest, waiting = known.agg(F.max(DAY), F.min(F.when(~answered, F.col(DAY)))).first()
    if newest is not None:
        # No comment of an earlier day will be asked for, so the days before become one.
        first = min(newest - LATE_DAYS, newest if waiting is None else waiting)
        records = records.withColumn(DAY, F.greatest(F.col(DAY), F.lit(first - 1)))
        known_still = known.withColumn("answered", answered).where(
            ~F.col("answered") | (F.col(DAY) >= newest - LATE_DAYS))
    else:
        known_still = known
    known_still.write.mode("overwrite").parquet(f"{root}/comments/step={step}")
    records.groupBy(KEY, DAY).agg(F.max("record").alias("record")).write.mode(
        "overwrite").parquet(f"{root}/records/step={step}")
    known.unpersist()
    spark.createDataFrame([(step, batch_id, loaded)], "step int, batch_id long, loaded int").write.mode(
        "append").parquet(f"{root}/progress")


def comment_context_stream(spark: SparkSession, comments: str, comment_schema: StructType,
                           crawl: str, crawl_schema: StructType, root: str,
                           files_per_batch: int | None = None) -> None:
    """Answer the comments arriving in one folder from the crawl rows arriving in another.

    Runs until all files present at the start are read. See ``read_comment_context``.
    """
    rows = arriving_files(spark, crawl, crawl_schema, files_per_batch).select(
        F.struct(KEY, TIME, DAY, *FIELDS).alias("crawl"))
    lines = arriving_files(spark, comments, comment_schema, files_per_batch).select(
        F.struct(*COMMENT).alias("comment"))
    both = rows.unionByName(lines, allowMissingColumns=True)

    def step(batch: DataFrame, batch_id: int) -> None:
        _take_step(root, batch.where("crawl IS NOT NULL").select("crawl.*"),
                   batch.where("comment IS NOT NULL").select("comment.*"), batch_id)

    run_until_caught_up(both.writeStream.option("checkpointLocation", f"{root}/checkpoint")
                        .foreachBatch(step))


def answer_waiting(spark: SparkSession, root: str) -> None:
    """Answer all waiting comments, once no more crawl rows of the days before them will come."""
    last = _last_step(spark, root)
    if last is not None:
        left = [spark.read.parquet(f"{root}/{t}/step={last.step}").limit(0)
                for t in ("records", "comments")]
        _take_step(root, left[0].select(KEY, DAY, "record.*"), left[1].select(*COMMENT))


def read_comment_context(spark: SparkSession, root: str) -> DataFrame | None:
    """The comments answered so far: line_id, movie_id, ingested_at and the record's fields."""
    last = _last_step(spark, root)
    return None if last is None else spark.read.parquet(f"{root}/answers").where(
        F.col("step") <= last.step).drop("step")
