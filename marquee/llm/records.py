"""Token sequences as length-delimited binary records, with an offset index.

A record is: payload length (8 bytes), masked CRC-32 of those bytes (4), the
payload, masked CRC-32 of the payload (4), all little-endian. A payload is the document
id (8 bytes), the width of a token id (1) and the token ids, 2 bytes each if all ids of
the vocabulary fit and 4 otherwise. The index, a Parquet table, has one row per record, so that training can read
records in any order.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.batches import find, small_batches
from marquee.llm.wordhash import hash_words, slices
from marquee.sources.tables import read_table
from marquee.workspace import checkpoint_root, ship_package

END_OF_TEXT = 1
CACHED_WORDS = 1_000_000
READ_BYTES = 8_000_000
WORDS_AT_ONCE = 1000


def checksum(data: bytes | memoryview) -> int:
    """CRC-32 of ``data``, masked so that data holding its own checksums stays safe."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", checksum(length)),
                     payload, struct.pack("<I", checksum(payload))))


def unframe(data: memoryview, at: int) -> tuple[memoryview, int] | None:
    """The payload at ``at`` and where the next record begins; None if ``data`` ends before.

    Raises ValueError if a checksum does not hold.
    """
    if len(data) < at + 12:
        return None
    length, crc = struct.unpack_from("<QI", data, at)
    if checksum(data[at:at + 8]) != crc:
        raise ValueError(f"damaged record length at byte {at}")
    end = at + 12 + length
    if len(data) < end + 4:
        return None
    payload = data[at + 12:end]
    if checksum(payload) != struct.unpack_from("<I", data, end)[0]:
        raise ValueError(f"damaged record at byte {at}")
    return payload, end + 4


class Encoder:
    """Token ids of texts by a tokenizer that drops white space and folds case.

    Such a tokenizer's ids for a text are those of its words in turn, so each worker
    encodes a word once and remembers its ids, up to ``CACHED_WORDS`` words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.width = 2 if len(self._closing) <= 2 ** 16 else 4
        self._closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._known, self._at, self._count = (np.zeros(0, t) for t in (np.uint64, int, int))
        self._ids = np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order of the words, their ids in that order, and how many each word has."""
        letters = np.fromiter((w.isalpha() for w in words), bool, len(words))
        order, ids, counts = [], [], []
        alone = np.flatnonzero(~letters)
        plain = np.flatnonzero(letters)
        for group in np.array_split(plain, len(plain) // WORDS_AT_ONCE + 1):
            # A word of letters ends with its only closing token, so many share a call.
            found = np.array(self._tokenizer.encode(" ".join([words[i] for i in group.tolist()]),
                                                    add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self._closing[found]) + 1
            if len(ends) == len(group):
                order.append(group)
                ids.append(found)
                counts.append(np.diff(ends, prepend=0))
            else:
                alone = np.append(alone, group)
        encoded = [e.ids for e in self._tokenizer.encode_batch([words[i] for i in alone.tolist()],
                                                               add_special_tokens=False)]
        ids.append(np.array([i for e in encoded for i in e], np.uint32))
        counts.append(np.array([len(e) for e in encoded], int))
        return np.concatenate([*order, alone]), np.concatenate(ids), np.concatenate(counts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``width`` bytes."""
        words = hash_words(texts, "pieces")
        unique, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._known) > CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(find(self._known, unique) < 0)
        if len(new):
            joined = "\n".join(texts)
            order, ids, counts = self._encode_words(
                [joined[a:b] for a, b in zip(words.starts[first[new]].tolist(),
                                             words.ends[first[new]].tolist(), strict=True)])
            at = len(self._ids) + np.cumsum(counts) - counts
            back_in_order = np.argsort(order)
            where = np.searchsorted(self._known, unique[new])
            self._known = np.insert(self._known, where, unique[new])
            self._at = np.insert(self._at, where, at[back_in_order])
            self._count = np.insert(self._count, where, counts[back_in_order])
            self._ids = np.concatenate([self._ids, ids])
        place = find(self._known, unique)[back]
        counts = self._count[place]
        ends = np.cumsum(counts)
        pick = np.repeat(self._at[place] - ends + counts, counts) + np.arange(counts.sum())
        data = self._ids[pick].astype(f"<u{self.width}").tobytes()
        bounds = self.width * np.concatenate([[0], ends])[words.bounds]
        return [data[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:")
                                  else f"file://{folder}")


def write_records(docs: DataFrame, folder: str, tokenizer: str, end: int = END_OF_TEXT,
                  order: Sequence[Column | str] = ("doc_id", "text")) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into record files in ``folder``, in the given order.

    ``folder`` must be shared storage; ``tokenizer`` is a file every executor can read
    or one shipped with ``addFile``. A null text is empty; every document ends with id
    ``end``. Documents without an id come first, as id 0 is written for them. Returns
    the index written to ``folder/index``: file, ordinal of the file in that order,
    offset, length, doc_id and n_tokens. It names only files of tasks that succeeded;
    a retried task writes a new file.
    """
    spark = docs.sparkSession
    ship_package(spark)
    records = posixpath.join(folder, "records")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(records)
        encoder, name, out, offset = _encoder(tokenizer), f"{uuid.uuid4().hex}.rec", None, 0
        width = encoder.width
        tail = end.to_bytes(width, "little")
        for batch in small_batches(batches):
            part, keys, texts = (c.to_pylist() for c in batch.columns)
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(posixpath.join(root, name))
            for lo, hi in slices(texts):
                rows = []
                for key, ids in zip(keys[lo:hi], encoder.encode([t or "" for t in texts[lo:hi]]),
                                    strict=True):
                    record = frame(struct.pack("<qB", key or 0, width) + ids + tail)
                    out.write(record)
                    rows.append((name, part[lo], offset, len(record), key, len(ids) // width + 1))
                    offset += len(record)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) if i != 4 else pa.array(c, pa.int64())
                     for i, c in enumerate(zip(*rows, strict=True))],
                    ["file", "ordinal", "offset", "length", "doc_id", "n_tokens"])
        if out is not None:
            out.close()

    places = [c if isinstance(c, str) else f"_place{i}" for i, c in enumerate(order)]
    ordered = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        *(c.alias(p) for c, p in zip(order, places, strict=True) if not isinstance(c, str))
    ).repartitionByRange(*(p for p in places if p != "text")).sortWithinPartitions(*places)
    index = ordered.select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "text").mapInArrow(
        run, "file string, ordinal long, offset long, length long, doc_id long, n_tokens long")
    index.write.parquet(posixpath.join(folder, "index"))
    return spark.read.parquet(posixpath.join(folder, "index"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read back every record of the indexed files: doc_id, start, n_tokens and tokens.

    ``tokens`` are little-endian 32-bit ids; ``start`` counts the ids of all records
    before it. Checksums are verified and a damaged file raises ValueError.
    """
    ship_package(index.sparkSession)
    records = posixpath.join(folder, "records")
    files = index.groupBy("ordinal", "file").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
                          .alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(records)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_stream(posixpath.join(root, name)) as source:
                    rest = b""
                    while chunk := source.read(READ_BYTES):
                        data, at, rows = memoryview(rest + chunk), 0, []
                        while found := unframe(data, at):
                            payload, at = found
                            key, width = struct.unpack_from("<qB", payload)
                            ids = np.frombuffer(payload[9:], f"<u{width}")
                            rows.append((key, start, len(ids), ids.astype("<u4").tobytes()))
                            start += len(ids)
                        rest = bytes(data[at:])
                        if rows:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c) for c in zip(*rows, strict=True)],
                                ["doc_id", "start", "n_tokens", "tokens"])
                    if rest:
                        raise ValueError(f"{name} ends inside a record")

    spread = starts.repartition(F.col("file"))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, tokens binary")


def new_record_folder(spark: SparkSession) -> str:
    return posixpath.join(checkpoint_root(spark), f"records-{uuid.uuid4().hex[:12]}")


def encoded_documents(docs: DataFrame, tokenizer: str,
                      order: Sequence[Column | str] = ("doc_id", "text")) -> DataFrame:
    """Write ``docs`` as records in the shared folder and return a digest read from them."""
    folder = new_record_folder(docs.sparkSession)
    read = read_records(write_records(docs, folder, tokenizer, order=order), folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into record files and read back each one's place and checksum."""
    import os

    return encoded_documents(read_table(spark, tables_dir, "documents"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
