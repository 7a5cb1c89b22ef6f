"""Structured Streaming jobs over folders where new files keep arriving.

Each job reads Parquet files from a landing folder as they appear (oldest
first, optionally a few files per micro-batch), keeps its progress in a
checkpoint folder, and writes results idempotently, so it can be stopped and
restarted at any point without losing or double-counting rows:

* ``word_count_stream``      - running count per token, updated every micro-batch
* ``hourly_word_stream``     - running count per token and hour of posting, late rows included
* ``genre_stats_stream``     - running count and mean score per genre tag
* ``windowed_word_stream``   - hourly counts per token with a lateness limit
* ``catalog_ingest_stream``  - delivered CSV files into a catalogue table, once per name

Running aggregations keep their state in Spark's state store (checkpointed);
for very large key sets configure the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.parsing import decimal_sum, mean_of
from marquee.operators.clean import clean_catalog
from marquee.operators.tags import explode_tags
from marquee.operators.text import hourly_windows, tokenize
from marquee.plans.crawl_files import CATALOG_FIELDS, mark_redeliveries
from marquee.sources.csv_text import parse_csv_bodies
from marquee.streaming.tables import (
    latest_values, read_table_or_none, run_until_caught_up, write_batch,
)


def arriving_files(spark: SparkSession, source: str, schema: StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing in ``source``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def word_count_stream(spark: SparkSession, source: str, schema: StructType, table: str,
                      checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep running token counts of arriving comment lines in ``table``.

    Every micro-batch writes the new totals of the words it saw; see
    ``read_word_counts``. Runs until all files present at the start are read.
    """
    lines = arriving_files(spark, source, schema, files_per_batch)
    counts = tokenize(lines, "text").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, table)))
    run_until_caught_up(writer)


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts kept by ``word_count_stream``: word, count."""
    return latest_values(spark, table, ["word"], ["count"])


def genre_stats_stream(spark: SparkSession, source: str, schema: StructType, table: str,
                       checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep running per-genre counts and exact score sums of arriving crawl rows."""
    crawl = arriving_files(spark, source, schema, files_per_batch)
    tags = explode_tags(clean_catalog(crawl), "genres", "genre", keep=["rating_score"])
    stats = tags.groupBy("genre").agg(F.count(F.lit(1)).alias("count"),
                                      decimal_sum("rating_score").alias("total"),
                                      F.count("rating_score").alias("rated"))
    writer = (stats.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, table)))
    run_until_caught_up(writer)


def read_genre_stats(spark: SparkSession, table: str) -> DataFrame:
    """Current per-genre stats kept by ``genre_stats_stream``: genre, count, avg_rating."""
    latest = latest_values(spark, table, ["genre"], ["count", "total", "rated"])
    return latest.select("genre", "count", mean_of("total", "rated").alias("avg_rating"))


def hourly_word_stream(spark: SparkSession, source: str, schema: StructType, table: str,
                       checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep running token counts per whole UTC hour of posting time, however late rows arrive.

    No watermark: every row counts in its hour whenever it arrives, so state
    holds one entry per (hour, word) seen. See ``read_hourly_word_counts``.
    """
    lines = arriving_files(spark, source, schema, files_per_batch) \
        .withColumn("window_start", hourly_windows("posted_at"))
    counts = tokenize(lines, "text", keep=["window_start"]) \
        .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, table)))
    run_until_caught_up(writer)


def read_hourly_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts kept by ``hourly_word_stream``: window_start, word, count."""
    return latest_values(spark, table, ["window_start", "word"], ["count"])


def windowed_word_stream(spark: SparkSession, source: str, schema: StructType, output: str,
                         checkpoint: str, lateness: str = "1 hour",
                         files_per_batch: int | None = None) -> None:
    """Hourly token counts by posting time, without lines that arrive too late.

    A line is late if it was ingested ``lateness`` or more after the end of its hour,
    whatever file or batch brings it. The watermark only bounds the state: lines in
    arrival order reach it before their hour is let go. A line whose posting time lies
    after its arrival counts as posted on arrival, so a wrong clock can't close the hours
    of other lines. See ``read_windowed_word_counts``.
    """
    limit = hourly_windows("posted_at") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {lateness}")
    lines = arriving_files(spark, source, schema, files_per_batch) \
        .filter(F.col("ingested_at") < limit) \
        .withColumn("posted_at", F.least("posted_at", "ingested_at")) \
        .withWatermark("posted_at", lateness)
    tokens = tokenize(lines, "text", keep=["posted_at"])
    counts = tokens.groupBy(F.window("posted_at", "1 hour"), "word") \
        .agg(F.count(F.lit(1)).alias("count"))
    out = counts.select(F.col("window.start").alias("window_start"), "word", "count")
    writer = (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, output)))
    run_until_caught_up(writer)


def read_windowed_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts kept by ``windowed_word_stream``, open hours included."""
    return latest_values(spark, table, ["window_start", "word"], ["count"])


def _ingest_batch(root: str):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        registry = f"{root}/registry"
        earlier = read_table_or_none(spark, registry)
        if earlier is not None:
            earlier = earlier.filter(F.col("batch_id") < batch_id)
        marked = mark_redeliveries(batch, earlier).persist()
        fresh = marked.filter(~F.col("skipped"))
        records = parse_csv_bodies(fresh.select("file_id", "body"), "body", keep=["file_id"],
                                   columns=CATALOG_FIELDS).persist()
        good = records.filter(~F.col("malformed") & F.col("movie_id").isNotNull())
        write_batch(good.select("file_id", "record_no", *CATALOG_FIELDS), batch_id,
                    f"{root}/catalog")
        write_batch(records.filter("malformed").select("file_id", "record_no", "field_count"),
                    batch_id, f"{root}/quarantine")
        write_batch(fresh.select("file_id", "file_name"), batch_id, registry)
        records.unpersist()
        marked.unpersist()
    return ingest


def catalog_ingest_stream(spark: SparkSession, source: str, schema: StructType, root: str,
                          checkpoint: str, files_per_batch: int | None = None) -> None:
    """Ingest arriving delivery rows (file_id, file_name, fetched_at, body) under ``root``.

    A file whose name was ingested by an earlier micro-batch, or delivered
    earlier in the same one, adds nothing. Well-formed keyed records go to
    ``root/catalog``, malformed ones to ``root/quarantine``, loaded names to
    ``root/registry``; all three are written per batch id, so a re-run batch
    replaces its own output.
    """
    files = arriving_files(spark, source, schema, files_per_batch)
    writer = (files.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_ingest_batch(root)))
    run_until_caught_up(writer)


def read_ingested_catalog(spark: SparkSession, root: str) -> DataFrame | None:
    """Records ingested by ``catalog_ingest_stream``: file_id, record_no and the nine fields."""
    table = read_table_or_none(spark, f"{root}/catalog")
    return None if table is None else table.drop("batch_id")
