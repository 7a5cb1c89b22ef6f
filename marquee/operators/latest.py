"""Latest record per key, independent of arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, time: str, fields: Sequence[str]) -> DataFrame:
    """One row per ``key``: the record with the greatest ``time``.

    Records sharing that time are ranked by ``fields`` compared one by one in
    the given order, NULL lowest, and the greatest wins. The choice is a
    ``max`` over a struct, a partial aggregation: every task keeps one
    candidate per key before the shuffle, so a key crawled very often costs no
    more than any other, and the answer never depends on row order.
    """
    best = F.max(F.struct(F.col(time).alias(time), *[F.col(c).alias(c) for c in fields]))
    latest = df.groupBy(key).agg(best.alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in fields],
                         F.col(f"_latest.{time}").alias(time))
