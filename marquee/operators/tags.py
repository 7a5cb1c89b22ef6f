"""Expanding '/'-joined multi-valued cells into one row per tag occurrence."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import strip_whitespace


def explode_tags(df: DataFrame, column: str = "genres", out: str = "genre", sep: str = "/",
                 keep: Iterable[str] | None = None, exclude: Iterable[str] = (),
                 exclude_cells: Iterable[str] = (), trim: bool = False) -> DataFrame:
    """One row per tag occurrence of ``column``, split at every ``sep``.

    Pieces keep case and spaces unless ``trim`` strips Unicode white space from
    both ends. Empty pieces are dropped, as are pieces listed in ``exclude``;
    rows whose whole cell is in ``exclude_cells`` are dropped before the split.
    A tag written twice in one cell yields two rows. ``keep`` selects the
    columns carried next to the tag (all but ``column`` by default).
    """
    carried = [c for c in (keep if keep is not None else df.columns) if c != column]
    cells = list(exclude_cells)
    if cells:
        df = df.filter(~F.col(column).isin(cells))
    pieces = F.split(F.col(column), re.escape(sep), -1)
    if trim:
        pieces = F.transform(pieces, strip_whitespace)
    for dropped in ["", *exclude]:
        pieces = F.array_remove(pieces, dropped)
    return df.select(*carried, F.explode(pieces).alias(out))
