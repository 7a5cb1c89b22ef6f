"""Grouped statistics, top-k cuts and best-rows-per-group.

Group statistics use Spark's partial (map-side) aggregation, so a group holding
a third of all rows is pre-aggregated in every task before the shuffle and
never gathered into one task. The best row per group is a ``min`` over a
struct of sort keys, which aggregates the same way. Top-n per group uses
``row_number`` under a rank filter, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle, so each task forwards at most n rows
per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import decimal_sum, mean_of, rounded_mean, sums_exactly
from marquee.operators.components import written

# Rounding modes for a group mean: None keeps it unrounded.
HALF_UP = "half_up"
HALF_EVEN = "half_even"


def group_stats(df: DataFrame, keys: Sequence[str], measure: str = "rating_score",
                rounding: str | None = None, digits: int = 2,
                mean_name: str = "avg_rating", extra: Mapping[str, Column] | None = None
                ) -> DataFrame:
    """Per group: ``count`` of rows and the mean of ``measure``.

    The mean comes from an exact decimal sum, so it does not depend on how rows
    are partitioned, and ``rounding`` rounds it from the exact quotient.
    A group holding values of 1e15 or more gets its plain double mean instead.
    Rows whose measure is NULL count but do not enter the mean. ``extra``
    aggregations (by output name) are computed in the same pass and follow the mean.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        decimal_sum(measure).alias("_sum"),
        F.count(measure).alias("_n"),
        sums_exactly(measure).alias("_exact"),
        F.avg(measure).alias("_avg"),
        *[c.alias(name) for name, c in (extra or {}).items()],
    )
    if rounding is None:
        mean = mean_of("_sum", "_n")
    else:
        mean = rounded_mean("_sum", "_n", digits, half_even=(rounding == HALF_EVEN))
    mean = F.when(F.col("_exact"), mean).otherwise(F.col("_avg"))
    return agg.select(*keys, "count", F.when(F.col("_n") > 0, mean).alias(mean_name),
                      *(extra or {}))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; Spark plans it as a bounded top-k."""
    return df.orderBy(*order).limit(k)


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   columns: Sequence[str]) -> DataFrame:
    """One row per group: the first row under ``order`` (ascending sort keys).

    ``order`` lists sort-key expressions whose ascending order ranks rows; the
    minimum struct of keys plus output columns is found by a partial
    aggregation, which is safe on heavily skewed groups.
    """
    keyed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)],
                     *[F.col(c).alias(c) for c in columns])
    best = df.groupBy(*keys).agg(F.min(keyed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n without ties."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.filter(F.col(rank_name) <= n)


def desc_key(c: str) -> Column:
    """Sort key that puts larger values first and NULL last in ascending order."""
    return F.struct(F.col(c).isNull().alias("n"), (-F.col(c)).alias("v"))


def asc_key(c: str) -> Column:
    """Sort key that puts smaller values first and NULL last in ascending order."""
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def top_k_distinct(df: DataFrame, columns: Sequence[str], order: Sequence[Column], k: int
                   ) -> DataFrame:
    """The first ``k`` distinct rows of ``columns`` under ``order``.

    Copies are removed in every task before the shuffle, and each task then passes on
    at most ``k`` rows.
    """
    return df.select(*columns).distinct().orderBy(*order).limit(k)


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``df``, where few rows share a ``key``.

    Only the keys of all rows are shuffled, and the whole rows of those that occur again.
    """
    again = written(df.groupBy(key).count().where("count > 1").select(F.col(key).alias("_again")),
                    "again")
    same = F.col(key).eqNullSafe(F.col("_again"))
    return df.join(again, same, "left_anti").unionByName(
        df.join(again, same, "left_semi").distinct())
