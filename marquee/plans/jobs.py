"""End-to-end catalogue jobs that read a folder of delivered CSV files.

* ``catalog_report``  - read, profile, clean, summarise, and answer the genre,
  top-movie, yearly and best-per-genre questions, with SQL views for more.
* ``genre_benchmark`` - read from any Hadoop URI (object stores included), clean,
  cache and answer the top-ten genre query over every rated row.
* ``genre_local``     - read with correct quoting, count malformed records, refuse
  an input without rated rows, and answer the top-ten genre query without Unknown.

Each job returns lazily evaluated DataFrames plus the counts it had to compute.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.functions.parsing import MEAN_SQL
from marquee.operators.clean import NUMERIC_COLUMNS, clean_catalog
from marquee.plans.catalog import (
    all_rated_rows, best_per_genre, genre_occurrences, genre_ratings_from_clean, genre_ratings_known_only_from_rated, known_only_rows,
    null_profile, numeric_summary, register_views, top_rated, yearly_trend,
)
from marquee.plans.crawl_files import CATALOG_FIELDS
from marquee.sources.csv_text import read_csv
from marquee.workspace import checkpoint_root

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"


def schema_of(df: DataFrame) -> DataFrame:
    """Column positions, names and types of ``df`` (metadata only, no scan)."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, "
                                                 "data_type string")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows, for a look at the data."""
    return df.limit(n)


@dataclass
class CatalogReport:
    schema: DataFrame
    preview: DataFrame
    null_profile: DataFrame
    numeric_summary: DataFrame
    genre_ratings: DataFrame
    top_rated: DataFrame
    yearly_trend: DataFrame
    best_per_genre: DataFrame

    def parts(self) -> dict[str, DataFrame]:
        return {"schema": self.schema, "preview": self.preview,
                "null_profile": self.null_profile, "numeric_summary": self.numeric_summary,
                "genre_ratings": self.genre_ratings, "top_rated": self.top_rated,
                "yearly_trend": self.yearly_trend, "best_per_genre": self.best_per_genre}

    def write(self, folder: str) -> None:
        """Compute every part and store it as a Parquet table under a new ``folder``."""
        for name, part in self.parts().items():
            part.write.mode("errorifexists").parquet(f"{folder}/{name}")
            log.info("report part %s written to %s/%s", name, folder, name)


def catalog_report(spark: SparkSession, csv_path: str, cache: bool = True) -> CatalogReport:
    """The catalogue analysis: every answer computed from one read of the CSV folder.

    The parsed keyed rows and the cleaned rows are cached (when ``cache``)
    because several answers read them; the cleaned rows are exposed to SQL as
    the views ``movies`` and ``movies_exploded``.
    """
    raw = read_csv(spark, csv_path).select(*CATALOG_FIELDS)
    keyed = raw.filter(F.col("movie_id").isNotNull())
    if cache:
        # One parse of the files feeds the preview, the profile and the cleaning.
        keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    clean = clean_catalog(keyed)
    if cache:
        clean = clean.cache()
    register_views(clean)
    return CatalogReport(
        schema=schema_of(raw),
        preview=preview(keyed),
        null_profile=null_profile(keyed),
        numeric_summary=numeric_summary(clean, NUMERIC_COLUMNS),
        genre_ratings=genre_ratings_from_clean(clean),
        top_rated=top_rated(clean),
        yearly_trend=yearly_trend(clean),
        best_per_genre=best_per_genre(genre_occurrences(clean)),
    )


# Top ten genre tags by unrounded mean score over a view of rated rows (genres,
# rating_score): tags split at '/', empty pieces dropped, means from exact
# decimal sums (double means where a score reaches 1e15), ties by tag in code-point order.
TOP_GENRES_SQL = """SELECT genre, count,
       CASE WHEN highest < 1e15 THEN """ + MEAN_SQL.format(total="total", count="rated") + """
            ELSE average END AS avg_rating
FROM (SELECT genre, count(1) AS count, count(rating_score) AS rated,
             max(abs(rating_score)) AS highest, avg(rating_score) AS average,
             sum(CASE WHEN abs(rating_score) < 1e15
                      THEN try_cast(rating_score AS DECIMAL(38,10)) END) AS total
      FROM {view} LATERAL VIEW explode(array_remove(split(genres, '/', -1), '')) tags AS genre
      GROUP BY genre)
ORDER BY avg_rating DESC, genre ASC
LIMIT 10"""


def materialize(df: DataFrame, view: str | None = None) -> tuple[DataFrame, int]:
    """Checkpoint, cache and count ``df``; optionally expose it as a temporary view.

    The checkpoint (in the session's shared checkpoint folder) cuts the
    lineage back to the raw files, so losing an executor re-reads the cleaned
    rows instead of re-parsing the input; the cache keeps them in memory for
    repeated queries.
    """
    checkpoint_root(df.sparkSession)
    kept = df.checkpoint().cache()
    count = kept.count()
    if view:
        kept.createOrReplaceTempView(view)
    return kept, count


def top_genres(spark: SparkSession, view: str) -> DataFrame:
    """The top-ten genre query over a view of rated rows."""
    return spark.sql(TOP_GENRES_SQL.format(view=view))


@dataclass
class GenreBenchmark:
    rated_rows: int
    result: DataFrame


def genre_benchmark(spark: SparkSession, uri: str, view: str = "rated_movies") -> GenreBenchmark:
    """Top ten genres by unrounded mean over every rated row of the CSV files at ``uri``.

    The rated rows are checkpointed, cached and counted before the query, so
    repeated runs of the query time only the aggregation. The means come from
    exact decimal sums, so the answer is the same on any number of executors.
    """
    rated = all_rated_rows(read_csv(spark, uri)).select("genres", "rating_score")
    _, count = materialize(rated, view)
    log.info("%d rated rows cached", count)
    return GenreBenchmark(count, top_genres(spark, view))


@dataclass
class GenreLocal:
    malformed_records: int
    rated_rows: int
    result: DataFrame


def genre_local(spark: SparkSession, csv_path: str) -> GenreLocal:
    """Top ten genres by unrounded mean without Unknown, after checking the input.

    Records whose field count differs from the header's are counted through
    Spark's corrupt-record column (the parsed rows are cached first, as Spark
    requires before querying that column). Raises ``ValueError`` when no row
    has a rated score.
    """
    schema = StructType([StructField(c, StringType()) for c in CATALOG_FIELDS]
                        + [StructField(CORRUPT, StringType())])
    raw = read_csv(spark, csv_path, schema=schema, corrupt_column=CORRUPT).cache()
    malformed = raw.filter(F.col(CORRUPT).isNotNull()).count()
    log.info("%d malformed records (kept, padded or cut to the header)", malformed)
    rated = known_only_rows(raw.select(*CATALOG_FIELDS)).select("genres", "rating_score").cache()
    count = rated.count()
    if count == 0:
        raise ValueError(f"no rated rows in {csv_path}: nothing to rank")
    log.info("%d rated rows cached", count)
    return GenreLocal(malformed, count, genre_ratings_known_only_from_rated(rated))
