"""Splitting text into white-space-separated tokens and counting them.

Tokens are the pieces between runs of Unicode white space (the set Python's
``str.split()`` uses), with case, punctuation, CJK and emoji kept. Splitting
and counting are built-in expressions, so the work stays in the JVM and the
counts use map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import WHITESPACE_RUN


def split_words(text: str | Column) -> Column:
    """Array of the non-empty white-space-separated tokens of ``text`` (NULL stays NULL)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(col, WHITESPACE_RUN, -1), "")


def tokenize(df: DataFrame, text: str = "text", keep: Sequence[str] = (),
             word: str = "word", position: str | None = None) -> DataFrame:
    """One row per token occurrence, carrying ``keep`` columns and an optional 1-based position."""
    if position is None:
        return df.select(*keep, F.explode(split_words(text)).alias(word))
    exploded = df.select(*keep, F.posexplode(split_words(text)).alias("_pos", word))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(position), word)


def count_words(tokens: DataFrame, keys: Sequence[str] = (), word: str = "word") -> DataFrame:
    """Occurrences per distinct word (per ``keys`` group when given), as ``count``."""
    return tokens.groupBy(*keys, word).agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 10, word: str = "word") -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order."""
    return counts.orderBy(F.desc("count"), F.asc(word)).limit(k)


HOUR_MICROS = 3_600_000_000


def hourly_windows(ts: str | Column) -> Column:
    """Start of the whole UTC hour holding ``ts`` (epoch-aligned, not session-time-zone)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def top_tokens(df: DataFrame, text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens of a text column, ties by word: word, count."""
    return top_words(count_words(tokenize(df, text)), k)
