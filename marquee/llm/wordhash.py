"""Words and word shingles of many texts as NumPy arrays of 64-bit hashes.

Texts are joined into one array of code points, so cutting words, hashing them and
hashing runs of words cost a few vector operations for a whole slice of documents
instead of a Python step per word. A hash depends only on the word's characters,
never on the process, so tasks on different machines agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Characters handled together; a longer text forms a slice of its own.
SLICE_CHARS = 300_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_TABLED = 0x20000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * _SPREAD
    x = x ^ (x >> np.uint64(32))
    x = x * _SPREAD
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=None)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case form, is-letter and is-letter-or-digit for the first code points."""
    chars = [chr(i) for i in range(_TABLED)]
    lower = np.array([ord(s) if len(s := c.lower()) == 1 else i for i, c in enumerate(chars)],
                     np.uint32)
    return (lower, np.array([c.isalpha() for c in chars]),
            np.array([c.isalnum() for c in chars]))


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, SLICE_CHARS + 1)
        _powers, _inverses = (
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)]))
            for b in (_BASE, _INVERSE))
    return _powers, _inverses


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def lower_letters(points: np.ndarray) -> np.ndarray:
    """Code points in lower case, one for one."""
    table = _tables()[0]
    return np.where(points < _TABLED, table[np.minimum(points, _TABLED - 1)], points)


def is_letter(points: np.ndarray, or_digit: bool = False) -> np.ndarray:
    table = _tables()[2 if or_digit else 1]
    return np.where(points < _TABLED, table[np.minimum(points, _TABLED - 1)],
                    points < 0x40000)


class Hasher:
    """Hashes of any runs of one array of code points, each in constant time."""

    def __init__(self, points: np.ndarray):
        powers, self._undo = _power_tables(len(points) + 1)
        values = (points.astype(np.uint64) + np.uint64(1)) * _SPREAD
        values ^= values >> np.uint64(29)
        values *= powers[:len(points)]
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._undo[starts])


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``starts`` and ``ends``
    are positions in ``points``, where text ``i`` begins at ``text_starts[i]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray
    points: np.ndarray
    hasher: Hasher

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(texts: Sequence[str | None], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts that together hold about ``chars`` characters."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text or "") + 1
        if held and held + size > chars:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


def hash_words(texts: Sequence[str | None], kind: str = "alnum") -> Words:
    """Cut and hash the words of ``texts`` (a null text has none).

    A word is a run of letters and digits ("alnum") or of letters ("letters"), in lower
    case, or a run of anything but ASCII white space with only A-Z lower-cased
    ("plain"). "pieces" are like the last in lower case, but cut wherever a full stop
    or comma meets a letter.
    """
    texts = [t or "" for t in texts]
    points = code_points("\n".join(texts))
    lengths = np.array([len(t) for t in texts], np.int64)
    text_starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]).astype(np.int64)
    if kind == "plain":
        upper = (points >= 65) & (points <= 90)
        points = points + upper.astype(np.uint32) * np.uint32(32)
    else:
        points = lower_letters(points)
    if kind in ("plain", "pieces"):
        inside = ~((points == 32) | ((points >= 9) & (points <= 13)))
    else:
        inside = is_letter(points, or_digit=kind == "alnum")
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    if kind == "pieces":
        # In lower case, U+0130 ends with a mark that is no letter.
        mark, letter = (points == 44) | (points == 46), is_letter(points) & (points != 0x130)
        cuts = np.flatnonzero((mark[1:] & letter[:-1]) | (letter[1:] & mark[:-1])) + 1
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    hasher = Hasher(points)
    bounds = np.append(np.searchsorted(starts, text_starts), len(starts))
    return Words(hasher.runs(starts, ends), starts, ends, bounds, text_starts, points, hasher)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and the bounds of each text's runs.

    A text with fewer words than ``size`` has one run, all its words; one without
    words has none. Runs stay in text order and repeat where the text repeats.
    """
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    held = np.repeat(np.minimum(counts, size), runs)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = held.astype(np.uint64)
    short = bool((held < size).any())
    for j in range(size):
        part = padded[first + j]
        if short:
            part = np.where(j < held, part, np.uint64(0))
        total = (total ^ part) * _BASE
        total ^= total >> np.uint64(31)
    return mix(total), bounds


def distinct_sets(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct hashes in ascending order."""
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
