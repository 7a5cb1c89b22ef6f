"""Pack token sequences of a fixed length with as little padding as possible.

Best fit, in bulk-synchronous rounds. Pieces of documents and the gaps of open sequences
are put in order of size, and a sweep from the largest size down gives every piece its
successor, the smallest gap that holds it. Pieces that want the same gaps go by rank:
the first ones win, the others move on to larger gaps or wait. Then the gaps shrink and
the next round begins. Sizes are small whole numbers, so ranges of equal ones take part
as a whole: a round plans a few runs of ranks and every task moves its own gaps.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.batches import small_batches
from marquee.operators.components import written
from marquee.sources.tables import read_table
from marquee.workspace import ship_package

SIZE = 1024
END_OF_TEXT = 2
# In the first rounds a gap takes one piece, so that large pieces find tight gaps. Later
# it takes all pieces of one length that it holds, which saves rounds.
SINGLE_ROUNDS = 2
# How a byte-level tokenizer splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_GAP = re.compile(r"\s{500}")
PIECE = "piece int, start long, length int, ids_crc32 long, tokens binary"
MOVE = ("turn int, length int, first long, last long, each long, free int, gap long, end long, "
        "next_free int, next_place long")


class ByteEncoder:
    """Ids of the byte-level tokenizer in ``path``, merged by a library several times as fast.

    Text that spells a special token is ordinary text.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._plain = Tokenizer.from_file(path)
        self._plain.encode_special_tokens = True
        # The file writes printable bytes as they are and the others as characters from 256 on.
        printable = [b for b in range(33, 256) if chr(b).isprintable()]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in
                 content["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens={})

    def encode(self, text: str) -> list[int]:
        # The fast library's pattern fails on very long white space.
        if LONG_GAP.search(text):
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def _encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 size: int = SIZE, end: int = END_OF_TEXT, keep_tokens: bool = True) -> DataFrame:
    """Cut the token ids of every row of ``docs`` into pieces of at most ``size``.

    Every text ends with the id ``end``; a null text is empty. Only the first piece of a
    text may be shorter than ``size``. Returns the key, piece, start (ids of the text
    before it), length, ids_crc32 and tokens, little-endian 32-bit ids, which are null
    unless ``keep_tokens``.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in small_batches(batches):
            rows, row = [], []
            for i, one in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*encoder.encode(one or ""), end], "<u4")
                starts = [0, *range((len(ids) - 1) % size + 1, len(ids), size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    data = ids[a:b].tobytes()
                    rows.append((piece, a, b - a, zlib.crc32(data), data if keep_tokens else None))
                    row.append(i)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)),
                 *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                     pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()), strict=True))],
                ["key", "piece", "start", "length", "ids_crc32", "tokens"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, {PIECE}").withColumnRenamed("key", key)


def ranked(rows: DataFrame, size: str) -> DataFrame:
    """Add ``_place``: a number from 0 within all rows that have the same ``size``.

    Tasks number their own rows and then add how many the tasks before them have.
    """
    fields, at = rows.schema, rows.columns.index(size)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        task = TaskContext.get().partitionId()
        for batch in batches:
            here = []
            for value in batch.column(at).to_pylist():
                here.append(seen.get(value, 0))
                seen[value] = here[-1] + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task] * len(here), pa.int32()), pa.array(here, pa.int64())],
                [*batch.schema.names, "_task", "_here"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    numbered = written(rows.mapInArrow(number, f"{kinds}, _task int, _here long"), "pieces")
    earlier = Window.partitionBy(size).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = numbered.groupBy("_task", size).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_task", size, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return numbered.join(before, ["_task", size]).select(
        *rows.columns, (F.col("_here") + F.col("_before")).alias("_place"))


def successor_sweep(turn: int, pieces: np.ndarray, gaps: np.ndarray) -> list[tuple]:
    """Match pieces to gaps, both counted by size, from the largest size down.

    Changes both counts and returns the moves: the pieces of a length from rank ``first``
    to before ``last`` go, ``each`` to a gap, into the gaps of size ``free`` from rank
    ``gap`` to before ``end``, which then rank from ``next_place`` in size ``next_free``.
    """
    moves, open_gaps = [], []
    shrunk = np.zeros_like(gaps)
    for length in range(len(gaps) - 1, 0, -1):
        if gaps[length]:
            open_gaps.append(length)
        while pieces[length] and open_gaps:
            free = open_gaps[-1]
            each = min(free // length, int(pieces[length])) if turn >= SINGLE_ROUNDS else 1
            count = min(int(pieces[length]) // each, int(gaps[free]))
            pieces[length] -= count * each
            gaps[free] -= count
            left = free - each * length
            moves.append([turn, length, int(pieces[length]), int(pieces[length]) + count * each,
                          each, free, int(gaps[free]), int(gaps[free]) + count, left,
                          int(shrunk[left])])
            shrunk[left] += count
            if not gaps[free]:
                open_gaps.pop()
    for move in moves:
        # Gaps that nobody took keep the first ranks.
        move[-1] += int(gaps[move[-2]])
    gaps += shrunk
    gaps[0] = 0
    return [tuple(move) for move in moves]


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is 1 to ``size``.

    Sequences hold pieces without gaps from offset 0 on and at most ``size`` tokens. An
    empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = written(ranked(pieces, "length"), "ranked")
    waiting, gaps = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        waiting[length] = count
    sequences = spark.range(0).select(F.col("id").alias("sequence_id"), F.lit(size).alias("free"),
                                      F.col("id").alias("place"))
    moves, taken, opened, turn = [], [], 0, 0
    while waiting.any():
        # What no gap can hold needs new sequences, at least as many as it fills.
        too_long = np.arange(size + 1) > np.flatnonzero(gaps).max(initial=0)
        more = -(-int((waiting * np.arange(size + 1))[too_long].sum()) // size)
        new = spark.range(opened, opened + more).select(
            F.col("id").alias("sequence_id"), F.lit(size).alias("free"),
            (F.col("id") - opened + int(gaps[size])).alias("place"))
        gaps[size] += more
        opened += more
        here = successor_sweep(turn, waiting, gaps)
        plan = spark.createDataFrame(here, MOVE).select(
            "turn", F.col("free").alias("from"), "gap", "end", "next_free", "next_place")
        swept = written(sequences.unionByName(new).join(F.broadcast(plan), (
            F.col("free") == F.col("from")) & (F.col("place") >= F.col("gap")) & (
            F.col("place") < F.col("end")), "left"), "gaps")
        taken.append(swept.where("turn IS NOT NULL").select("turn", "free", "place", "sequence_id"))
        sequences = swept.select(
            "sequence_id", F.coalesce("next_free", "free").alias("free"),
            F.when(F.col("turn").isNull(), F.col("place")).otherwise(
                F.col("next_place") + F.col("place") - F.col("gap")).alias("place")).where("free > 0")
        moves += here
        turn += 1
    if not turn:
        return pieces.drop("_place").withColumns({
            "sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    plan = spark.createDataFrame(moves, MOVE).select(
        F.col("turn").alias("_turn"), F.col("length").alias("_length"), "first", "last", "each",
        F.col("free").alias("_free"), "gap")
    number = F.col("_place") - F.col("_move.first")
    sent = pieces.join(F.broadcast(plan.select("_length", "first", "last", F.struct(
        plan.columns).alias("_move")).withColumnsRenamed({"first": "_first", "last": "_last"})), (
        F.col("length") == F.col("_length")) & (F.col("_place") >= F.col("_first")) & (
        F.col("_place") < F.col("_last"))).select(
        *pieces.columns, F.col("_move._turn"), F.col("_move._free"),
        (F.col("_move.gap") + F.floor(number / F.col("_move.each"))).alias("_gap"),
        (size - F.col("_move._free") + number % F.col("_move.each") * F.col("length")).alias("_offset"))
    held = taken[0]
    for part in taken[1:]:
        held = held.unionByName(part)
    held = held.toDF("_turn", "_free", "_gap", "_sequence")
    kept = [c for c in pieces.columns if c not in ("_place", "sequence_id", "offset")]
    return sent.join(held, ["_turn", "_free", "_gap"]).select(
        *kept, F.col("_sequence").alias("sequence_id"), F.col("_offset").cast("long").alias("offset"))


def sequences_of(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ``tokens``, piece after piece."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_of, part: F.concat(
            all_of, part["tokens"])).alias("tokens"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    import os

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack(token_pieces(docs, tokenizer, keep_tokens=False).drop("tokens"))
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         "ids_crc32", "sequence_id", "offset")
