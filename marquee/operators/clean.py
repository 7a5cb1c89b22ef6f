"""Cleaning the crawled catalogue: keys, parsed numbers, score range, filled genres.

All steps are one filter and one projection over the scan, so Spark runs them
in a single pipelined stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import (
    parse_number, parse_year, replace_sentinels, strip_whitespace,
)

NUMERIC_COLUMNS = ("year", "rating_score", "rating_count", "collect_count")
SCORE_RANGE = (1.0, 10.0)
YEAR_RANGE = (1950, 2020)
UNKNOWN = "Unknown"


def require(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNotNull())


def keep_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= column <= hi``; NULL fails."""
    return df.filter(F.col(column).between(lo, hi))


def typed_catalog(raw: DataFrame) -> DataFrame:
    """Keyed catalogue rows with numbers parsed, before any range check.

    Unparseable numbers are NULL, the year keeps its integer part, and genres
    that are NULL or '[]' become 'Unknown'.
    """
    keyed = require(raw, "movie_id")
    # Strip white space once per value; Spark keeps this projection separate
    # because the parses below read each stripped value more than once.
    stripped = keyed.withColumns({c: strip_whitespace(c) for c in NUMERIC_COLUMNS})
    return stripped.withColumns({
        "year": parse_year("year", stripped=True),
        "rating_score": parse_number("rating_score", stripped=True),
        "rating_count": parse_number("rating_count", stripped=True),
        "collect_count": parse_number("collect_count", stripped=True),
        "genres": replace_sentinels("genres", ["[]"], UNKNOWN),
    })


def clean_catalog(raw: DataFrame) -> DataFrame:
    """The cleaned catalogue: keyed rows whose parsed score lies in [1, 10].

    Output columns: movie_id, title, year int, rating_score, rating_count and
    collect_count as doubles, genres, and crawled_at when the input has it.
    Repeated rows stay.
    """
    cols = ["movie_id", "title", "year", "rating_score", "rating_count",
            "collect_count", "genres"]
    if "crawled_at" in raw.columns:
        cols.append("crawled_at")
    typed = typed_catalog(raw.select(*cols))
    return keep_range(typed, "rating_score", *SCORE_RANGE)
