"""Add computed columns to a DataFrame of texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.wordhash import slices
from marquee.workspace import ship_package

SAMPLE_STEPS = 1_000_000


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what a task turns into objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def append_columns(df: DataFrame, text: str, added: str,
                   compute: Callable[..., Sequence], also: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns of DDL ``added``, computed from column ``text``.

    ``compute`` gets a slice of texts, and of each column in ``also``, and returns one
    array or list for each added column. Other columns pass through; one with an added name is replaced. Select
    the columns you need first, as Spark cannot prune below this step.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(added)
    kept = [c for c in df.columns if c not in new.fieldNames() or c == text]
    names = [f"_{i}" for i in range(len(kept))]
    at, others = kept.index(text), [kept.index(c) for c in also]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(at).to_pylist()
            for lo, hi in slices(texts):
                part = batch.slice(lo, hi - lo)
                more = [part.column(i).to_pylist() for i in others]
                yield pa.RecordBatch.from_arrays(
                    part.columns + [v if isinstance(v, pa.Array) else pa.array(v)
                                    for v in compute(texts[lo:hi], *more)],
                    names + new.fieldNames())

    source = df.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(kept, names, strict=True)))
    out = source.mapInArrow(run, StructType(source.schema.fields + new.fields))
    return out.select(*(F.col(n).alias(c) for c, n in zip(kept, names, strict=True)
                        if c not in new.fieldNames()), *new.fieldNames())


def bounded_sample(df: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all of a rarer one), chosen by ``key``'s hash.

    Labels are few (classes or languages), so their counts are a small table.
    """
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
    place = F.pmod(F.xxhash64(F.lit(11), F.col(key)), F.lit(SAMPLE_STEPS))
    return df.join(F.broadcast(sizes), label).where(
        place * F.col("_rows") < F.lit(float(per_label) * SAMPLE_STEPS)).drop("_rows")


def checksum_fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of ``key`` as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted key in ``sorted_keys``, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == wanted, at, -1)
