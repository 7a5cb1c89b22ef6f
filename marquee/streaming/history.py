"""A persistent history of catalogue records: one row for each version of a movie.

A version lasts while a movie's records agree in the followed fields. Daily crawl batches
are merged in any order, and a late record takes its place by crawl time, even if that
splits a stored version.

The table is cut into parts by a hash of the movie, and a merge rewrites only the parts
that its batches touch. Layout under ``root``:

* ``records/version=<k>/part=<p>``  - the record of each movie and crawl time
* ``versions/version=<k>/part=<p>`` - the versions that follow from them
* ``progress``                      - one row per merge: version, days applied, parts written

Progress is recorded last, so a run stopped anywhere resumes with every day that no
recorded merge has applied, and readers never see half a merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.tables import read_table
from marquee.streaming.merge import DAY, FIELDS, KEY, TIME, applied_days
from marquee.streaming.tables import read_table_or_none
from marquee.workspace import new_folder

FOLLOWED = ("title", "year", "rating_score", "genres", "directors")
# Fixed for the life of a table.
PARTS = 64


def _stored(spark: SparkSession, root: str, table: str, parts: set[int] | None = None
            ) -> DataFrame | None:
    """The rows of ``table`` as of the last completed merge, or only those of some parts."""
    progress = read_table_or_none(spark, f"{root}/progress")
    if progress is None:
        return None
    newest = progress.select(F.explode("parts").alias("part"), "version").groupBy("part").agg(
        F.max("version").alias("version")).collect()
    folders = [f"{root}/{table}/version={r.version}/part={r.part}" for r in newest
               if parts is None or r.part in parts]
    return spark.read.parquet(*folders) if folders else None


def versions_of(records: DataFrame) -> DataFrame:
    """``valid_from`` and ``valid_to`` of each unbroken run of equal followed fields."""
    in_time = Window.partitionBy(KEY).orderBy(TIME)
    fields = F.struct(*FOLLOWED)
    starts = records.select(KEY, *FOLLOWED, F.col(TIME).alias("valid_from"), F.coalesce(
        ~fields.eqNullSafe(F.lag(fields).over(in_time)), F.lit(True)).alias("new")).where("new")
    return starts.drop("new").withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy(KEY).orderBy("valid_from")))


def merge_history(rows: DataFrame, root: str, days: Sequence[int] | None = None) -> list[int]:
    """Merge crawl-day batches of ``rows`` into the history at ``root``.

    ``days`` lists the days to apply, in any order and as often as one likes; by default
    every day not applied yet. Rows without a movie id are left out. Where a movie has
    several records of one crawl time, the greatest by all its fields counts, NULL being
    lowest. Returns the days applied by this call.
    """
    spark = rows.sparkSession
    wanted = F.col(DAY).isin(list(days)) if days is not None else ~F.col(DAY).isin(
        sorted(applied_days(spark, root)))
    pending = rows.where(wanted)
    found = sorted(r[0] for r in pending.select(DAY).distinct().collect())
    if not found:
        return []
    progress = read_table_or_none(spark, f"{root}/progress")
    version = 1 + ((progress.agg(F.max("version")).first()[0] or 0) if progress is not None else 0)
    incoming = pending.where(F.col(KEY).isNotNull()).select(KEY, TIME, *FIELDS)
    part = F.pmod(F.xxhash64(KEY), F.lit(PARTS)).cast("int")
    touched = {r[0] for r in incoming.select(part.alias("part")).distinct().collect()}
    if touched:
        stored = _stored(spark, root, "records", touched)
        known = incoming if stored is None else stored.unionByName(incoming)
        best = known.groupBy(KEY, TIME).agg(F.max(F.struct(*FIELDS)).alias("best")).select(
            KEY, TIME, "best.*", part.alias("part"))
        written = f"{root}/records/version={version}"
        best.write.mode("overwrite").partitionBy("part").parquet(written)
        records = spark.read.parquet(written).drop("part")
        versions_of(records).withColumn("part", part).write.mode("overwrite").partitionBy(
            "part").parquet(f"{root}/versions/version={version}")
    spark.createDataFrame([(version, found, sorted(touched))],
                          "version int, days array<int>, parts array<int>").write.mode(
        "append").parquet(f"{root}/progress")
    return found


def history(spark: SparkSession, root: str) -> DataFrame | None:
    """All versions as of the last completed merge; None before the first."""
    return _stored(spark, root, "versions")


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie's versions, from crawl days merged in two runs, the later days first."""
    root = new_folder(spark, "catalog-history")
    rows = read_table(spark, tables_dir, "movie_crawl")
    days = sorted(r[0] for r in rows.select(DAY).distinct().collect())
    merge_history(rows, root, days[len(days) // 2:])
    merge_history(rows, root)
    found = history(spark, root)
    return versions_of(rows.limit(0)) if found is None else found


CATALOG_HISTORY_SQL = """
WITH records AS (
    SELECT * FROM movie_crawl WHERE movie_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY movie_id, crawled_at ORDER BY
        title DESC NULLS LAST, year DESC NULLS LAST, rating_score DESC NULLS LAST,
        rating_count DESC NULLS LAST, collect_count DESC NULLS LAST, genres DESC NULLS LAST,
        directors DESC NULLS LAST, summary DESC NULLS LAST) = 1),
marked AS (
    SELECT *, LAG(crawled_at) OVER w IS NULL
        OR title IS DISTINCT FROM LAG(title) OVER w OR year IS DISTINCT FROM LAG(year) OVER w
        OR rating_score IS DISTINCT FROM LAG(rating_score) OVER w
        OR genres IS DISTINCT FROM LAG(genres) OVER w
        OR directors IS DISTINCT FROM LAG(directors) OVER w AS starts
    FROM records WINDOW w AS (PARTITION BY movie_id ORDER BY crawled_at))
SELECT movie_id, title, year, rating_score, genres, directors, crawled_at AS valid_from,
    LEAD(crawled_at) OVER (PARTITION BY movie_id ORDER BY crawled_at) AS valid_to
FROM marked WHERE starts
"""
