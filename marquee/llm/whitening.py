"""Whiten embeddings: project them on their largest components, each with variance 1.

The components are eigenvectors of the covariance matrix, found interval by interval. A
contour around an interval of eigenvalues projects random vectors on the space of just
these eigenvectors: its integral is a weighted sum of solutions of shifted linear
systems. A small eigenproblem within that space then gives the components, and counts of
eigenvalues above the interval's ends prove that none is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.components import written
from marquee.sources.tables import read_table
from marquee.workspace import ship_package

COMPONENTS = 16
# Vectors are rounded down to a grid, on which sums are exact and copies are equal.
STEPS, SHIFT = 64, 1_000_000
# Eigenvalues an interval should hold, and points on the upper half of its contour.
PER_INTERVAL, POINTS = 8, 8
ROUNDING = np.finfo(float).eps


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by Sylvester's law.

    Elimination keeps the signs: there are as many positive pivots as positive
    eigenvalues. A pivot near zero would spoil the others, so the shift then moves a bit.
    """
    scale = np.abs(matrix).sum(1).max() + abs(shift)
    for step in range(1, 50):
        rest, above = matrix - shift * np.eye(len(matrix)), 0
        for i in range(len(matrix)):
            pivot = rest[i, i]
            if abs(pivot) < 1e-13 * scale:
                break
            above += pivot > 0
            row = rest[i, i + 1:]
            rest[i + 1:, i + 1:] -= np.outer(row / pivot, row)
        else:
            return above
        shift += step * 1e-13 * scale
    raise ArithmeticError("no shift near the given one has usable pivots")


def intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals with the ``wanted`` largest eigenvalues: low and high end, eigenvalues inside.

    Eigenvalues too close to tell apart share an interval, however many they are.
    """
    top = float(np.abs(matrix).sum(1).max()) * (1 + 1e-9)
    finest = 1e-9 * top
    low, high, inside = -finest, top, len(matrix)
    while inside > wanted + 4 and high - low > finest:
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        low, high, inside = (middle, high, above) if above >= wanted else (low, middle, inside)
    found, open_ones = [], [(low, top, inside)]
    while open_ones:
        low, high, inside = open_ones.pop()
        if inside <= PER_INTERVAL or high - low < finest:
            found += [(low, high, inside)] if inside else []
            continue
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle) - eigenvalues_above(matrix, high)
        open_ones += [(low, middle, inside - above), (middle, high, above)]
    return found


def interval_components(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """Eigenvectors, in columns, of the ``inside`` eigenvalues between ``low`` and ``high``."""
    size, scale = len(matrix), np.abs(matrix).sum(1).max()
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angle = np.pi * (nodes + 1) / 2
    centre, radius = (low + high) / 2, (high - low) / 2
    tries = min(size, inside + inside // 2 + 4)
    while True:
        basis = np.random.default_rng(0).normal(size=(size, tries))
        for _ in range(40):
            part = np.zeros_like(basis)
            for turn, weight in zip(np.exp(1j * angle), weights, strict=True):
                solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)
                part += weight / 2 * radius * (turn * solved).real
            space = np.linalg.qr(part)[0]
            values, turned = np.linalg.eigh(space.T @ matrix @ space)
            basis = space @ turned
            error = np.linalg.norm(matrix @ basis - basis * values, axis=0)
            chosen = (values > low) & (values <= high) & (error < 1e-6 * scale)
            if chosen.sum() == inside and error[chosen].max() < 64 * size ** 0.5 * ROUNDING * scale:
                return basis[:, chosen]
        if tries == size:
            return basis[:, np.argsort(np.abs(values - centre))[:inside]]
        tries = min(size, 2 * tries)


def largest_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors.

    There are fewer than ``wanted`` if the others are zero but for rounding.
    """
    scale = float(np.abs(matrix).max(initial=0))
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scaled = matrix / scale
    found = np.hstack([interval_components(scaled, *one) for one in intervals(
        scaled, min(wanted, len(matrix)))])
    space = np.linalg.qr(found)[0]
    values, turned = np.linalg.eigh(space.T @ scaled @ space)
    order = [i for i in np.argsort(-values)[:wanted]
             if values[i] > 16 * len(matrix) * ROUNDING * values.max()]
    vectors = space @ turned[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))])
    return values[order] * scale, vectors * signs


def _dense(column: pa.Array) -> np.ndarray:
    """A batch of equally long lists as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(rows: DataFrame, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that ``compute`` makes of batches of ``rows``.

    Tasks add up their own batches, then every row of the matrix is added up in one task,
    so the driver receives a single matrix.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute(_dense(b.column(0))) for b in batches if b.num_rows)
        if not np.isscalar(total):
            yield _matrix_rows(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, kind, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[row] = total.get(row, 0) + np.frombuffer(data, kind)
        if total:
            yield _matrix_rows(total)

    form = "row int, kind string, data binary"
    found = rows.mapInArrow(own, form).repartition("row").mapInArrow(add, form).collect()
    return np.stack([np.frombuffer(r["data"], r["kind"]) for r in sorted(found)])


def _matrix_rows(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(rows), pa.int32()), pa.array([str(r.dtype) for r in rows.values()]),
         pa.array([r.tobytes() for r in rows.values()], pa.binary())], ["row", "kind", "data"])


def on_grid(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``x``, the vector on the grid, of all usable rows.

    Null vectors, and those with null or non-finite entries, go. So do vectors of another
    length than most.
    """
    entries = F.col(vector).cast("array<double>")
    usable = vectors.select(F.col(key).alias("key"), entries.alias("x")).where(
        F.col("x").isNotNull() & F.forall("x", lambda c: F.coalesce(
            F.abs(c) < float("inf"), F.lit(False))))
    usable = written(usable.select("key", F.transform(
        "x", lambda c: F.floor(c * STEPS) + SHIFT).alias("x")), "grid")
    sizes = usable.groupBy(F.size("x").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size("x") == (usual["size"] if usual else 0)).where(F.size("x") > 0)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Each vector's value on every component, with the figures to judge the fit by.

    Mean and covariance come from the distinct vectors, so copies weigh nothing. Returns
    the key, ``component`` from 1, ``n`` distinct vectors, ``deviation`` (squared distance
    of ``n`` times the vector from the sum of all; null if too large for a long),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity at most).
    Components without variance do not appear, so equal vectors or none give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema[key].dataType.simpleString()
    form = (f"key {kind}, component int, n long, deviation long, whitened double, "
            "explained double, identity_error double")
    rows = on_grid(vectors, key, vector)
    fit = written(rows.select("x").distinct(), "fit")
    if fit.isEmpty():
        return spark.createDataFrame([], form).withColumnRenamed("key", key)
    sums = summed(fit, lambda x: np.append(x.sum(0), len(x))[None])[0]
    total, n = sums[:-1], int(sums[-1])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    def spread(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = summed(fit, spread) / n
    values, axes = largest_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], form).withColumnRenamed("key", key)
    axes, explained = axes / np.sqrt(values), values / np.trace(covariance)

    def spread_whitened(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ axes
        return white.T @ white

    error = float(np.abs(summed(fit, spread_whitened) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _dense(batch.column(1))
            apart = n * x - total
            large = (apart.astype(float) ** 2).sum(1) > 9.2e18
            deviation = pa.array((apart ** 2).sum(1), mask=large)
            row = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), n)), deviation.take(row),
                 pa.array((centred(x) @ axes).reshape(-1)), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(row), error))],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, form).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings on their sixteen largest components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
