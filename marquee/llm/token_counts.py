"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists every vocabulary piece inside a word, and dynamic
programming over end positions keeps only the best score and its number of pieces.
Rules for ties and unknown characters are those of the ``tokenizers`` library.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.batches import append_columns
from marquee.sources.tables import read_table

WORD_MARK = "▁"
# An unknown character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 1_000_000


class PieceCounter(dict):
    """Token count of each word seen so far; a new word is counted when first looked up."""

    def __init__(self, pieces: Sequence[tuple[str, float]]):
        super().__init__()
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = WORD_MARK + word
        starts: list[list[tuple[int, float]]] = [[] for _ in text]
        for last, (length, score) in self._automaton.iter(text):
            starts[last + 1 - length].append((length, score))
        scores = [0.0] + [-math.inf] * len(text)
        counts, unknown = [0] * (len(text) + 1), [False] * (len(text) + 1)
        for at, found in enumerate(starts):
            single = False
            # Of equal scores the first found stays: the one that starts earliest.
            for length, score in found:
                single |= length == 1
                if scores[at] + score > scores[at + length]:
                    scores[at + length] = scores[at] + score
                    counts[at + length], unknown[at + length] = counts[at] + 1, False
            if not single and scores[at] + self._unknown > scores[at + 1]:
                scores[at + 1] = scores[at] + self._unknown
                # Neighbouring unknown characters are one token.
                counts[at + 1], unknown[at + 1] = counts[at] + (not unknown[at]), True
        self[word] = counts[-1]
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text whose words begin at spaces; none for a null or empty text."""
        if not text:
            return 0
        words = text.replace(WORD_MARK, " ").split(" ")
        return sum(map(self.__getitem__, words[1:] if words[0] == "" else words))


def ranked_pieces(model: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file whose scores are ranks, as a unigram vocabulary.

    Frequency falls with rank, so the n-th piece gets the log probability of Zipf's law.
    Control and byte pieces stay out.
    """
    import sentencepiece

    known = sentencepiece.SentencePieceProcessor(model_file=model)
    pieces = [known.id_to_piece(i) for i in range(known.get_piece_size())
              if not (known.is_control(i) or known.is_unknown(i) or known.is_byte(i))]
    total = sum(1 / n for n in range(1, len(pieces) + 1))
    return [(piece, -math.log(n * total)) for n, piece in enumerate(pieces, 1)]


def count_tokens(docs: DataFrame, pieces: Sequence[tuple[str, float]], text: str = "text"
                 ) -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text; 0 for a null or empty one."""
    counter: list[PieceCounter] = []

    def count(texts):
        if not counter:
            counter.append(PieceCounter(pieces))
        return [[counter[0].count(t) for t in texts]]

    return append_columns(docs, text, "n_tokens long", count)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens in every document, to plan batches and budgets before encoding anything."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(docs, pieces).select("doc_id", "n_tokens")
