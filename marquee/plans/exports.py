"""Exporting the cleaned catalogue as a CSV folder that reads back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import catalog_clean
from marquee.sources.csv_text import read_csv, write_csv
from marquee.workspace import new_folder

EXPORT_TYPES = {"movie_id": "string", "title": "string", "year": "int",
                "rating_score": "double", "rating_count": "double",
                "collect_count": "double", "genres": "string"}


def export_catalog(clean: DataFrame, path: str) -> None:
    """Write cleaned rows (without crawl time) as CSV files with a header under ``path``."""
    write_csv(clean.select(*EXPORT_TYPES), path)


def read_exported_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported folder back with the same quoting rules and the cleaned types."""
    raw = read_csv(spark, path, keep_empty=True)
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in EXPORT_TYPES.items()])


def catalog_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned catalogue written to a fresh CSV folder and read back."""
    path = new_folder(spark, "catalog-export")
    export_catalog(catalog_clean(spark, tables_dir), path)
    return read_exported_catalog(spark, path)


# DuckDB SQL stating what the export returns: the cleaned rows without crawl time.
def _export_sql() -> str:
    from marquee.plans.catalog import CLEAN_CTE

    return (f"WITH {CLEAN_CTE}\nSELECT movie_id, title, year, rating_score, rating_count, "
            "collect_count, genres FROM clean")


CATALOG_CSV_EXPORT_SQL = _export_sql()
