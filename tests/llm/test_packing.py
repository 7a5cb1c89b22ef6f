"""Packed sequences hold every token once, in few sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from marquee.llm.packing import pack, sequences_of, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_lengths(spark, lengths: list[int], size: int) -> list[list[tuple[int, int]]]:
    """Offsets and lengths of the pieces of each sequence, in order."""
    rows = spark.createDataFrame([(i, n, "x", 5) for i, n in enumerate(lengths)],
                                 "id int, length int, place string, sequence_id int").repartition(5)
    found: dict[int, list] = {}
    packed = pack(rows, size).collect()
    assert sorted((r.id, r.length) for r in packed) == list(enumerate(lengths))
    for row in packed:
        found.setdefault(row.sequence_id, []).append((row.offset, row.length))
    return [sorted(parts) for parts in found.values()]


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(2)
    for size, lengths in ((64, [rng.randint(1, 64) for _ in range(3000)]), (64, [20] * 500),
                          (10, [10, 9, 1, 1]), (8, [3])):
        sequences = packed_lengths(spark, lengths, size)
        for parts in sequences:
            assert [at for at, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
            assert sum(n for _, n in parts) <= size
        # Pieces of equal length cannot share what is left of a sequence.
        least = -(-len(lengths) // (size // lengths[0])) if len(set(lengths)) == 1 else \
            -(-sum(lengths) // size)
        assert len(sequences) <= 1.01 * least + 1


def test_documents_come_back_from_sequences(spark):
    rng = random.Random(3)
    texts = [None, "", "it's  two\n\n lines ", "<|endoftext|>", " " * 3000 + "İé中😀" * 900,
             *["".join(rng.choices("abc de\n'st,.19é中", k=rng.randint(1, 3000))) for _ in range(60)]]
    docs = spark.createDataFrame([(t, i, 1) for i, t in enumerate(texts)],
                                 "text string, doc_id long, length int")
    packed = pack(token_pieces(docs, TOKENIZER, size=100), 100).cache()
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    wanted = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    sequences = {r.sequence_id: np.frombuffer(r.tokens, "<u4") for r in sequences_of(packed).collect()}
    found: dict[int, list[int]] = {i: [] for i in range(len(texts))}
    for row in packed.orderBy("doc_id", "piece").collect():
        ids = sequences[row.sequence_id][row.offset:row.offset + row.length]
        assert row.start == len(found[row.doc_id]) and row.ids_crc32 == zlib.crc32(ids.tobytes())
        assert row.length == 100 or row.piece == 0
        found[row.doc_id] += ids.tolist()
    assert list(found.values()) == wanted


def test_no_documents_give_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, TOKENIZER)).collect() == []
