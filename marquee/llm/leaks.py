"""Find benchmark items inside documents.

Every item is compared with windows of its own length. Windows and items get 64-bit
SimHash fingerprints of their word shingles. An index over blocks of the fingerprint
finds every pair within ``RADIUS`` bits: so few differences leave some block with at
most ``BLOCK_ERRORS`` of them, and the index holds every item under all such
variants of each block. The shingles themselves then decide.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import append_columns, find
from marquee.llm.wordhash import hash_words, shingles
from marquee.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.75
# A pair at the least similarity differs in 11 bits on average, with a deviation of 3.
RADIUS = 19
BLOCK_BITS = (13, 13, 13, 13, 12)
BLOCK_ERRORS = RADIUS // len(BLOCK_BITS)
# Words of benchmark text that one pass over the documents sends to every task.
WORDS_PER_PASS = 100_000
LEAK = pa.struct([("item", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                  ("similarity", pa.float64())])


@dataclass
class Items:
    """Benchmark items of one length, ``length`` shingles of ``size`` words."""

    size: int
    length: int
    ids: list[int]
    shingles: list[np.ndarray]
    prints: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]


def simhash(sums: np.ndarray) -> np.ndarray:
    """Fingerprints from each row's 64 sums of signed bits."""
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


def signed_bits(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8), axis=1)
    return 2 * bits.astype(np.int32) - 1


def _block_values(prints: np.ndarray) -> list[np.ndarray]:
    values, shift = [], 0
    for bits in BLOCK_BITS:
        values.append((prints >> np.uint64(shift)) & np.uint64(2 ** bits - 1))
        shift += bits
    return values


def index_items(ids: list[int], texts: list[str]) -> list[Items]:
    """Items by length, each with its index of fingerprint blocks. Wordless items are left out."""
    groups: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
    for item, text in zip(ids, texts, strict=True):
        words = hash_words([text])
        if len(words.hashes):
            size = min(SHINGLE, len(words.hashes))
            runs, _ = shingles(words, size)
            groups.setdefault((size, len(runs)), []).append((item, runs))
    found = []
    for (size, length), members in groups.items():
        prints = np.concatenate([simhash(signed_bits(r).sum(0, keepdims=True))
                                 for _, r in members])
        blocks = []
        for bits, values in zip(BLOCK_BITS, _block_values(prints), strict=True):
            flips = np.array([sum(1 << b for b in chosen) for n in range(BLOCK_ERRORS + 1)
                              for chosen in combinations(range(bits), n)], np.uint64)
            keys = (values[:, None] ^ flips).ravel()
            order = np.argsort(keys, kind="stable")
            blocks.append((keys[order], np.repeat(np.arange(len(members)), len(flips))[order]))
        found.append(Items(size, length, [m[0] for m in members],
                           [np.sort(m[1]) for m in members], prints, blocks))
    return found


def _within_radius(prints: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Every (window, item) whose fingerprints differ in at most ``RADIUS`` bits."""
    pairs = []
    for values, (keys, owners) in zip(_block_values(prints), items.blocks, strict=True):
        low, high = np.searchsorted(keys, values, "left"), np.searchsorted(keys, values, "right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        pairs.append(np.repeat(np.arange(len(prints)), count) * len(items.ids) + owners[at])
    window, item = np.divmod(np.unique(np.concatenate(pairs)), len(items.ids))
    near = np.bitwise_count(prints[window] ^ items.prints[item]) <= RADIUS
    return window[near], item[near]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    values, row = np.unique(np.concatenate([one, other]), return_inverse=True)
    a = np.bincount(row[:len(one)], minlength=len(values))
    b = np.bincount(row[len(one):], minlength=len(values))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def _search(texts, groups: list[Items]):
    words = hash_words(texts)
    found: list[dict[int, tuple]] = [{} for _ in texts]
    counts = np.diff(words.bounds)
    for size in {g.size for g in groups}:
        hashes, bounds = shingles(words, size)
        own = [g for g in groups if g.size == size]
        vocabulary = np.unique(np.concatenate([s for g in own for s in g.shingles]))
        hits = np.concatenate([[0], np.cumsum(find(vocabulary, hashes) >= 0)])
        if not hits[-1]:
            continue
        runs = np.diff(bounds)
        last = np.repeat(bounds[1:], runs)
        text_of = np.repeat(np.arange(len(texts)), runs)
        # Sums are only needed where a window can hold a shingle of some item.
        reach, every = max(g.length for g in own), np.arange(len(hashes))
        near = hits[np.minimum(every + reach, len(hashes))] > hits[np.maximum(every - reach, 0)]
        place = np.concatenate([[0], np.cumsum(near)])
        sums = np.concatenate([np.zeros((1, 64), np.int32),
                               np.cumsum(signed_bits(hashes[near]), axis=0, dtype=np.int32)])
        for items in own:
            start = every
            end = np.minimum(start + items.length, last)
            full = (end - start == items.length) | (start == bounds[text_of])
            # A window without any item's shingle has similarity 0.
            start = start[full & (hits[end] > hits[start]) & (counts[text_of] >= size)]
            end = np.minimum(start + items.length, last[start])
            window, item = _within_radius(simhash(sums[place[end]] - sums[place[start]]), items)
            for w, i in zip(window.tolist(), item.tolist(), strict=True):
                a, b = int(start[w]), int(end[w])
                score = likeness(hashes[a:b], items.shingles[i])
                text = int(text_of[a])
                best = found[text].get(items.ids[i])
                if score >= SIMILARITY and (best is None or score > best[2]):
                    first = words.bounds[text] + a - bounds[text]
                    begin = words.text_starts[text]
                    found[text][items.ids[i]] = (
                        int(words.starts[first] - begin),
                        int(words.ends[first + b - a + size - 2] - begin), score)
    return [pa.array([[{"item": i, "start": s, "end": e, "similarity": v}
                       for i, (s, e, v) in sorted(f.items())] for f in found], pa.list_(LEAK))]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``leaks``: the items of ``benchmark`` (item_id, text) that a document holds.

    Each has the item's id, the best window's span in code points and its similarity,
    at least 0.75. Ties go to the earliest window. Null or wordless texts and items
    match nothing; repeated items count once. Items go to the tasks in passes of
    bounded size, so a large benchmark takes more passes, not more memory.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    words = items.agg(F.sum(F.length("text") / 5 + 1)).first()[0] or 0
    passes = int(words // WORDS_PER_PASS) + 1
    added = "leaks array<struct<item: long, start: long, end: long, similarity: double>>"
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        frame = part.distinct().orderBy("item_id", "text").toPandas()
        groups = index_items(frame["item_id"].tolist(), frame["text"].tolist())
        if number:
            docs = docs.withColumnRenamed("leaks", "_leaks")
        docs = append_columns(docs, text, added, lambda texts, g=groups: _search(texts, g))
        if number:
            docs = docs.withColumn("leaks", F.concat("_leaks", "leaks")).drop("_leaks")
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.start", "leak.end", "leak.similarity")
