"""Group spelling variants: words that one edit turns into a far more frequent word.

Comparing all words with each other is out of the question, and a word of ten letters
has hundreds of neighbours in the full alphabet. Letters are therefore hashed to a few
symbols first. Two words one edit apart are equal or one edit apart when written in
symbols, so each word generates the full one-edit neighbourhood of its symbols and
meets the words that are written like one of these. What meets is compared letter by
letter, which leaves exactly the words that differ by one edit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import small_batches
from marquee.llm.bitmaps import bitmap_of, passes
from marquee.llm.wordhash import code_points, mix, slices
from marquee.operators.components import written
from marquee.workspace import ship_package

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# Distinct words that a task counts before it sends them on.
COUNTED_WORDS = 200_000
WORDS_AT_ONCE = 2000
# More symbols mean longer neighbourhoods and fewer words that meet in vain.
SYMBOLS = 16
_BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` of all runs of letters, with A-Z in lower case. Null texts have none."""
    ship_package(docs.sparkSession)

    def counted(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()),
                                           pa.array(list(found.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in small_batches(batches):
            texts = batch.column(0).to_pylist()
            for lo, hi in slices(texts):
                found = Counter(RUN.findall("\n".join(t or "" for t in texts[lo:hi])))
                for word, n in found.items():
                    held[word.translate(LOWER) if not word.isascii() else word.lower()] += n
                if len(held) > COUNTED_WORDS:
                    yield counted(held)
                    held = Counter()
        yield counted(held)

    return docs.select(F.col(text)).mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


class Reduced:
    """Words written in ``symbols`` symbols, as hashes that can be edited in place.

    A word is a polynomial in its symbols, so every edit of every word costs a few
    operations on the sums before and after the edited place.
    """

    def __init__(self, words: list[str], symbols: int):
        lengths = np.array([len(w) for w in words], np.int64)
        self.symbols, self.lengths = symbols, lengths
        self._ends = np.cumsum(lengths)
        self._starts = self._ends - lengths
        self._at = np.arange(lengths.sum()) - np.repeat(self._starts, lengths)
        letters = mix(code_points("".join(words)).astype(np.uint64))
        self._letters = letters % np.uint64(symbols) + np.uint64(1)
        size = int(lengths.max(initial=0)) + 2
        self._powers = np.multiply.accumulate(np.array([1] + [_BASE] * size, np.uint64))
        terms = self._letters * self._powers[self._at]
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])

    def keys(self) -> np.ndarray:
        """The hash of each word as it is."""
        return mix(self._sums[self._ends] - self._sums[self._starts])

    def neighbourhood(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's own hash and those of all its one-edit neighbours: word numbers, hashes."""
        word = np.repeat(np.arange(len(self.lengths)), self.lengths)
        here = np.arange(len(word))
        start, end = self._sums[self._starts], self._sums[self._ends]
        before = self._sums[here] - start[word]
        after = end[word] - self._sums[here + 1]
        undo = np.uint64(pow(_BASE, -1, 2 ** 64))
        # A symbol can also be added after the last one.
        gap_word = np.concatenate([word, np.arange(len(self.lengths))])
        gap_before = np.concatenate([before, end - start])
        gap_power = self._powers[np.concatenate([self._at, self.lengths])]
        gap_after = np.concatenate([end[word] - self._sums[here], np.zeros(len(start), np.uint64)])
        owners = [np.arange(len(self.lengths)), word]
        values = [end - start, before + after * undo]
        for symbol in range(1, self.symbols + 1):
            other = self._letters != symbol
            owners += [word[other], gap_word]
            values += [(before + np.uint64(symbol) * self._powers[self._at] + after)[other],
                       gap_before + np.uint64(symbol) * gap_power + gap_after * np.uint64(_BASE)]
        return np.concatenate(owners), mix(np.concatenate(values))


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All ordered pairs of ``words`` (word, n) one edit apart: word, n, other, other_n."""
    ship_package(words.sparkSession)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, WORDS_AT_ONCE):
            keys = Reduced(batch.column(0).to_pylist(), symbols).keys()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))],
                                             ["other", "other_n", "key"])

    keyed = written(words.select("word", "n").mapInArrow(
        own, "other string, other_n long, key long"), "reduced")
    known = words.sparkSession.sparkContext.broadcast(bitmap_of(keyed, "key"))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, WORDS_AT_ONCE):
            owner, keys = Reduced(batch.column(0).to_pylist(), symbols).neighbourhood()
            met = passes(known.value, keys)
            owner, keys = owner[met], keys[met]
            # Edits in a run of equal symbols lead to the same neighbour.
            order = np.lexsort((keys, owner))
            owner, keys = owner[order], keys[order]
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])
            row = pa.array(owner[new])
            yield pa.RecordBatch.from_arrays(
                [*(c.take(row) for c in batch.columns), pa.array(keys[new].view(np.int64))],
                ["word", "n", "key"])

    # Spark takes the neighbours for as few as the words, and would gather them to broadcast them.
    met = words.select("word", "n").mapInArrow(around, "word string, n long, key long")
    return met.hint("merge").join(keyed, "key").where(
        F.levenshtein("word", "other", 1) == 1).drop("key")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where its chain of forms (word, form) ends.

    Every pass doubles the steps that are behind a word, so long chains need few passes.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(ahead.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 5,
                      least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word with the better known word that it may be a variant of.

    Words are runs of letters with at least ``least_length`` letters that occur
    ``least_count`` times. Returns word, ``n`` (occurrences), ``n_near`` (words one edit
    away), ``form`` (the most frequent of these if it occurs ``ratio`` times as often,
    ties by code point, else null), ``form_n`` and ``root`` (where the chain of forms
    ends; the word itself if it has none). No text gives no row.
    """
    words = written(count_words(docs, text).where(
        (F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    found = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best"))
    best_n = -F.col("best.n")
    found = written(found.select(
        "word", "n_near", F.when(best_n >= ratio * F.col("n"), F.struct(
            F.col("best.word").alias("form"), best_n.alias("form_n"))).alias("best"))
        .select("word", "n_near", "best.form", "best.form_n"), "forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    # Files of words are small, but not what they become in memory.
    return words.join(found.hint("merge"), "word", "left").join(
        roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
