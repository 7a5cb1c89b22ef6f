"""Language identification by known words, backing off to character n-grams.

A word of the lexicon counts with its log frequency in each language. An unseen word
is scored by its longest character n-grams of which the model knows one, trying
shorter ones until a length matches. The language with the highest total wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import append_columns, bounded_sample, checksum_fold, find
from marquee.llm.wordhash import hash_words, slices
from marquee.sources.tables import read_table
from marquee.workspace import ship_package

LONGEST_GRAM = 5
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log frequencies by language; ``tables[0]`` holds words, ``tables[n]`` n-grams.

    Each table is (sorted hashes, one row of log frequencies per hash).
    """

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]


def _counts(frames):
    """Counts of words (size 0) and n-grams of a task's documents, by language."""
    for frame in frames:
        for lang, group in frame.groupby("lang"):
            texts = group["text"].tolist()
            for lo, hi in slices(texts):
                words = hash_words(texts[lo:hi], "letters")
                found = [(0, words.hashes)]
                for n in range(1, LONGEST_GRAM + 1):
                    starts, _ = _grams(words.starts, words.ends, n)
                    found.append((n, words.hasher.runs(starts, starts + n)))
                for n, hashes in found:
                    unique, count = np.unique(hashes, return_counts=True)
                    yield pd.DataFrame({"size": n, "lang": lang, "hash": unique.view(np.int64),
                                        "n": count})


def _grams(starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every n-gram inside the given words, and the index of its word."""
    held = np.maximum(ends - starts - n + 1, 0)
    first = np.cumsum(held) - held
    word = np.repeat(np.arange(len(starts)), held)
    return np.arange(held.sum()) - first[word] + starts[word], word


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  key: str = "doc_id", documents: int = 2000) -> LanguageModel:
    """Learn from about ``documents`` rows of each language.

    Rows with a null text or language teach nothing. The sample bounds the model that
    every task receives. Words and n-grams seen once in a language are no evidence for it.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"),
                           F.col(lang).alias("lang")).dropna(subset=["text", "lang"])
    frame = (bounded_sample(rows, "lang", "key", documents).select("lang", "text")
             .mapInPandas(_counts, "size int, lang string, hash long, n long")
             .groupBy("size", "lang", "hash").agg(F.sum("n").alias("n"))
             .where("n > 1").toPandas())
    languages = sorted(frame["lang"].unique())
    tables = {}
    for size, part in frame.groupby("size"):
        hashes = part["hash"].to_numpy(np.int64).view(np.uint64)
        known, row = np.unique(hashes, return_inverse=True)
        n = np.zeros((len(known), len(languages)))
        n[row, np.searchsorted(languages, part["lang"])] = part["n"]
        tables[int(size)] = known, np.log(
            (n + 0.5) / (n.sum(0) + 0.5 * len(known))).astype(np.float32)
    return LanguageModel(languages, tables)


def _word_scores(words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a slice: log frequencies by language, and whether it is familiar.

    A familiar word is in the lexicon or has a known n-gram of two letters or more.
    """
    _, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
    known, logs = model.tables[0]
    at = find(known, words.hashes[first])
    scores = np.where(at[:, None] >= 0, logs[at], 0.0)
    unseen, familiar = np.flatnonzero(at < 0), at >= 0
    for n in range(LONGEST_GRAM, 0, -1):
        if n not in model.tables or not len(unseen):
            continue
        known, logs = model.tables[n]
        starts, word = _grams(words.starts[first[unseen]], words.ends[first[unseen]], n)
        at = find(known, words.hasher.runs(starts, starts + n))
        word, at = word[at >= 0], at[at >= 0]
        count = np.bincount(word, minlength=len(unseen))
        for k in range(len(model.languages)):
            total = np.bincount(word, logs[at, k], minlength=len(unseen))
            scores[unseen, k] = total / np.maximum(count, 1)
        familiar[unseen[count > 0]] = n > 1
        unseen = unseen[count == 0]
    return scores[back], familiar[back]


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score``, the winner's share of the likelihood, and
    ``familiar``, the share of words that the model has any evidence for.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if the model has seen no language. Ties go to the first language by name.
    """

    def predict(texts):
        words = hash_words(texts, "letters")
        count = len(model.languages)
        if not count or not len(words.hashes):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        scores, familiar = _word_scores(words, model)
        total = np.stack([np.bincount(words.text_of, scores[:, k], minlength=len(texts))
                          for k in range(count)], 1)
        best = total.argmax(1)
        share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        held = np.bincount(words.text_of, minlength=len(texts))
        known = np.bincount(words.text_of, familiar, minlength=len(texts)) / np.maximum(held, 1)
        lettered = np.diff(words.bounds) > 0
        return ([model.languages[b] if ok else UNDETERMINED
                 for b, ok in zip(best, lettered, strict=True)], np.where(lettered, share, 0.0),
                known)

    return append_columns(docs, text, "lang_pred string, lang_score double, familiar double",
                          predict)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = checksum_fold("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
