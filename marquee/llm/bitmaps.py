"""A bitmap of 64-bit hashes that tells tasks which rows another table can match.

It has one fixed size, whatever the data. A full one lets more through than needed and
loses nothing. Tasks pack the bits, so the driver only ever holds the packed bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 2 ** 26
PIECES = 256


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The packed bits of every piece of the bitmap that this task has places of."""
    size, found = BITS // PIECES, {}
    for batch in batches:
        places = batch.column(0).to_numpy(zero_copy_only=False)
        for piece in np.unique(places // size).tolist():
            bits = found.setdefault(piece, np.zeros(size, bool))
            bits[places[places // size == piece] % size] = True
    for piece, bits in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([piece], pa.int64()), pa.array([np.packbits(bits).tobytes()], pa.binary())],
            ["piece", "bits"])


def bitmap_of(rows: DataFrame, column: str) -> np.ndarray:
    """The packed bitmap of the long hashes in ``column``."""
    places = rows.select(F.col(column).bitwiseAND(F.lit(BITS - 1)).alias("place"))
    dealt = places.repartition(F.floor(F.col("place") / (BITS // PIECES)))
    bitmap = np.zeros((PIECES, BITS // PIECES // 8), np.uint8)
    for piece, bits in dealt.mapInArrow(_pack, "piece long, bits binary").collect():
        bitmap[piece] |= np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` have their bit set."""
    place = (hashes & np.uint64(BITS - 1)).astype(np.int64)
    return (bitmap[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 > 0
