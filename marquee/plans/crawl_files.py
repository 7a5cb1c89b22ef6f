"""Queries over delivered catalogue CSV files held in a table (``crawl_csv``).

Each ``crawl_csv`` row is one delivered file: an id, its object path, its
delivery time and its whole text. The files are parsed inside Spark by
``marquee.sources.csv_text.parse_csv_bodies``; every record keeps its file id
and position, so malformed records can be listed, counted and quarantined.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.components import written
from marquee.sources.csv_text import header_fields, parse_csv_bodies
from marquee.sources.tables import read_table
from marquee.streaming.tables import read_table_or_none
from marquee.workspace import checkpoint_root, new_folder

log = logging.getLogger(__name__)

# The nine catalogue fields every delivered file's header names, in file order.
CATALOG_FIELDS = ("movie_id", "title", "year", "rating_score", "rating_count",
                  "collect_count", "genres", "directors", "summary")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_csv")


def parse_files(files: DataFrame) -> DataFrame:
    """Catalogue records of delivered files with file_id, record_no, field_count, malformed."""
    return parse_csv_bodies(files.select("file_id", "body"), "body", keep=["file_id"],
                            columns=CATALOG_FIELDS)


def parse_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every delivered file (re-deliveries too) as text, malformed ones marked."""
    return parse_files(_files(spark, tables_dir))


def csv_corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose field count differs from the header's: file_id, record_no, field_count.

    Their number is logged. They are written to the work folder first, so that counting
    them does not parse the files again.
    """
    parsed = parse_catalog_csv(spark, tables_dir)
    found = written(parsed.filter("malformed").select("file_id", "record_no", "field_count"),
                    "malformed-records")
    log.info("%d malformed records", found.count())
    return found


def catalog_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of the delivered files with their positions; every field is text."""
    headers = header_fields(_files(spark, tables_dir).select("body"))
    return (headers.select("position", "column_name").distinct()
            .withColumn("data_type", F.lit("string")))


def mark_redeliveries(files: DataFrame, already_loaded: DataFrame | None = None) -> DataFrame:
    """Add ``skipped``: the file's name was delivered earlier (by fetched_at, then file_id).

    ``already_loaded`` (a ``file_name`` column) lists names loaded by earlier
    runs; their files are skipped too. The first delivery of each name is a
    ``min`` over (fetched_at, file_id), aggregated inside every task before the
    shuffle, so a file delivered very many times costs one small row per task;
    the result joins back on the unique file_id, never on the name.
    """
    first = F.min(F.struct("fetched_at", "file_id")).alias("_first")
    winners = files.select("file_name", "fetched_at", "file_id").groupBy("file_name").agg(first)
    if already_loaded is not None:
        names = already_loaded.select("file_name").distinct()
        winners = winners.join(names, "file_name", "left_anti")
    kept = winners.select(F.col("_first.file_id").alias("file_id"), F.lit(False).alias("_kept"))
    marked = files.join(kept, "file_id", "left")
    return marked.withColumn("skipped", F.col("_kept").isNull()).drop("_kept")


@dataclass
class IngestResult:
    """Where an ingest wrote its tables, and its per-file report."""

    catalog_path: str
    quarantine_path: str
    history_path: str
    report: DataFrame


def ingest_files(files: DataFrame, catalog_path: str, quarantine_path: str,
                 history_path: str | None = None) -> IngestResult:
    """Append delivered files' records to a catalogue table, once per file name.

    Well-formed keyed records go to ``catalog_path`` as text with file_name, file_id and
    record_no; malformed records go to ``quarantine_path`` with their field count.
    ``history_path`` (by default beside the catalogue) gets every delivery once and
    whether it was loaded, also for files without a usable record. Files whose name was
    delivered before, in this run or an earlier one, are skipped. Returns one report row
    per input file: file_id, skipped, records, malformed, keyless, written.

    All rows carry the run's ``load_id``. The history is written last, so the rows of a
    run that stopped halfway have an id it does not know; ``finished_rows`` omits them.
    """
    spark = files.sparkSession
    history_path = history_path or f"{catalog_path}.history"
    load_id = F.lit(uuid.uuid4().hex).alias("load_id")
    history = read_table_or_none(spark, history_path)
    # Checkpointed, so the report never re-reads the history this run appends to.
    checkpoint_root(spark)
    deliveries = files.select("file_id", "file_name", "fetched_at")
    marked = mark_redeliveries(
        deliveries, None if history is None else history.filter("loaded")).checkpoint()
    fresh = files.select("file_id", "file_name", "body").join(
        marked.filter(~F.col("skipped")), ["file_id"], "left_semi")
    records = parse_csv_bodies(fresh, "body", keep=["file_id", "file_name"],
                               columns=CATALOG_FIELDS).persist()
    good = records.filter(~F.col("malformed") & F.col("movie_id").isNotNull())
    records.filter("malformed").select("file_id", "record_no", "field_count", load_id) \
        .write.mode("append").parquet(quarantine_path)
    good.select("file_name", "file_id", "record_no", *CATALOG_FIELDS, load_id) \
        .write.mode("append").parquet(catalog_path)
    counts = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("malformed").alias("malformed"),
        F.count_if(~F.col("malformed") & F.col("movie_id").isNull()).alias("keyless")).checkpoint()
    records.unpersist()
    new = marked if history is None else marked.join(history, "file_id", "left_anti")
    new.select("file_name", "file_id", "fetched_at", (~F.col("skipped")).alias("loaded"), load_id) \
        .write.mode("append").parquet(history_path)
    report = (marked.select("file_id", "skipped").join(counts, "file_id", "left")
              .select("file_id", "skipped",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("records", "malformed", "keyless")]))
    report = report.withColumn("written", F.col("records") - F.col("malformed") - F.col("keyless"))
    return IngestResult(catalog_path, quarantine_path, history_path, report)


def finished_rows(spark: SparkSession, path: str, history_path: str) -> DataFrame:
    """Rows of an ingest table without those of runs that stopped before their end."""
    finished = spark.read.parquet(history_path).select("load_id").distinct()
    return spark.read.parquet(path).join(finished, "load_id", "left_semi").drop("load_id")


def ingest_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Per file name: the loaded delivery, when it came, and how many later ones were skipped."""
    loaded = F.min(F.when(F.col("loaded"), F.struct("fetched_at", "file_id"))).alias("first")
    return spark.read.parquet(history_path).groupBy("file_name").agg(
        loaded, F.count_if(~F.col("loaded")).alias("skipped")).select(
        "file_name", "first.file_id", F.col("first.fetched_at").alias("first_loaded_at"), "skipped")


def _ingest(spark: SparkSession, tables_dir: str) -> IngestResult:
    root = new_folder(spark, "catalog-ingest")
    result = ingest_files(_files(spark, tables_dir), f"{root}/catalog", f"{root}/quarantine")
    log.info("catalogue written to %s, quarantine to %s", result.catalog_path,
             result.quarantine_path)
    return result


def catalog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered files into a fresh catalogue table and report per-file counts."""
    return _ingest(spark, tables_dir).report


def catalog_ingest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each delivered file was first loaded, and how many later deliveries were skipped."""
    return ingest_history(spark, _ingest(spark, tables_dir).history_path)


# DuckDB SQL for the queries that need no CSV parsing: the per-file header check.
CATALOG_SCHEMA_SQL = """WITH heads AS (
  SELECT regexp_replace(regexp_replace(split_part(body, chr(10), 1), '^' || chr(65279), ''),
                        chr(13) || '$', '') AS line
  FROM crawl_csv)
SELECT DISTINCT CAST(generate_subscripts(string_split(line, ','), 1) AS INTEGER) AS position,
       unnest(string_split(line, ',')) AS column_name, 'string' AS data_type
FROM heads"""

CATALOG_INGEST_HISTORY_SQL = """SELECT file_name, file_id, fetched_at AS first_loaded_at, n - 1 AS skipped
FROM (SELECT *, COUNT(*) OVER (PARTITION BY file_name) AS n,
             row_number() OVER (PARTITION BY file_name ORDER BY fetched_at, file_id) AS place
      FROM crawl_csv) WHERE place = 1"""
