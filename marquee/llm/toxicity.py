"""Toxicity by multiple-instance learning: sentence scores learned from document labels.

A document is toxic if any of its sentences is. Each sentence gets a probability from
its words, and the document's is their noisy-or, 1 - prod(1 - p). Fitting that to
document labels alone teaches the sentence scorer, which then also shows where the
offending sentences are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import append_columns, bounded_sample, checksum_fold, find
from marquee.llm.wordhash import Words, hash_words, slices
from marquee.sources.tables import read_table
from marquee.workspace import ship_package

# Code points that end a sentence: line feed, "!", ".", "?", ideographic full stop.
SENTENCE_ENDS = (10, 33, 46, 63, 0x3002)


@dataclass
class ToxicityModel:
    """``weights`` of the words with the sorted hashes ``lexicon``, and a sentence's bias."""

    lexicon: np.ndarray
    weights: np.ndarray
    bias: float


def sentences(words: Words) -> np.ndarray:
    """The sentence number of every word; no sentence spans two texts."""
    ends = np.cumsum(np.isin(words.points, SENTENCE_ENDS))
    return ends[words.starts] if len(ends) else np.zeros(0, int)


def _distinct_pairs(frames):
    """Each labelled text's words as one row: label, word hashes, sentence numbers."""
    for frame in frames:
        texts = frame["text"].tolist()
        for lo, hi in slices(texts):
            words = hash_words(texts[lo:hi])
            number = sentences(words)
            rows = [(words.hashes[a:b].tobytes(), number[a:b].astype(np.int32).tobytes())
                    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            yield pd.DataFrame({"label": frame["label"].iloc[lo:hi].to_numpy(),
                                "words": [r[0] for r in rows], "sentences": [r[1] for r in rows]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                 key: str = "doc_id", documents: int = 2500, evidence: float = 5.0,
                 steps: int = 400) -> ToxicityModel:
    """Learn from the texts of about ``documents`` rows of ``labels`` of each label, 0 or 1.

    Rows with a null label or text teach nothing. Only words whose
    share of texts differs between the labels by ``evidence`` standard errors get a weight,
    as others would let the model learn single texts by heart. With no toxic example every score is 0.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna()
    # The sample is small, so no text moves before it is chosen.
    frame = (texts.join(F.broadcast(bounded_sample(known, "label", "key", documents)), "key")
             .select("label", "text").mapInPandas(_distinct_pairs, "label int, words binary, sentences binary").toPandas())
    truth = frame["label"].to_numpy(float)
    if not len(frame) or truth.min() == truth.max():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0),
                             20.0 if len(frame) and truth.max() > 0 else -20.0)
    sets = [np.frombuffer(w, np.uint64) for w in frame["words"]]
    lexicon = _telling_words([np.unique(s) for s in sets], truth, evidence)
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    number = np.concatenate([np.frombuffer(s, np.int32) for s in frame["sentences"]])
    new = np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(number) != 0)])
    sentence = np.cumsum(new) - 1
    owner = doc[new]
    column = find(lexicon, np.concatenate(sets))
    known = column >= 0
    pairs = np.unique(sentence[known] * len(lexicon) + column[known])
    row, column = np.divmod(pairs, max(len(lexicon), 1))
    weights, bias = _fit(row, column, owner, truth, len(lexicon), steps)
    return ToxicityModel(lexicon, weights, bias)


def _telling_words(sets: list[np.ndarray], truth: np.ndarray, evidence: float) -> np.ndarray:
    """Words that texts of one label hold clearly more often than the other's."""
    seen, index = np.unique(np.concatenate(sets), return_inverse=True)
    label = np.repeat(truth, [len(s) for s in sets])
    total, toxic = np.bincount(index), np.bincount(index, label)
    many, few = len(truth) - truth.sum(), truth.sum()
    share = total / len(truth)
    error = np.sqrt(share * (1 - share) * (1 / few + 1 / many)) + 1e-12
    return seen[np.abs(toxic / few - (total - toxic) / many) >= evidence * error]


def _fit(row, column, owner, truth, size: int, steps: int, rate: float = 0.1
         ) -> tuple[np.ndarray, float]:
    """Adam on the noisy-or's log loss."""
    theta = np.zeros(size + 1)
    theta[-1] = -5.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        logit = np.bincount(row, theta[column], minlength=len(owner)) + theta[-1]
        calm = np.bincount(owner, np.logaddexp(0, logit), minlength=len(truth))
        odds = np.where(truth > 0, 1 / np.maximum(np.expm1(np.minimum(calm, 50)), 1e-6), -1.0)
        slope = -odds[owner] / (1 + np.exp(-logit)) / len(truth)
        gradient = np.append(np.bincount(column, slope[row], minlength=size), slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        pace = rate * (1 - 0.9 * step / steps)
        theta -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` and the worst sentence: ``worst_start``, ``worst_end``, ``worst_score``.

    The span counts code points from the text's start, from the sentence's first word
    to its last. A null text or one without words scores 0 and has no span.
    """

    def score(texts):
        words = hash_words(texts)
        chance = np.zeros(len(texts))
        spans = [[None] * len(texts) for _ in range(3)]
        if not len(words.hashes):
            return [chance, *map(pa.array, spans, (pa.int64(), pa.int64(), pa.float64()))]
        number = sentences(words)
        owner = words.text_of
        new = np.flatnonzero(np.concatenate(
            [[True], (np.diff(owner) != 0) | (np.diff(number) != 0)]))
        sentence = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(owner))))
        column = find(model.lexicon, words.hashes)
        known = np.flatnonzero(column >= 0)
        if len(known):
            pairs = np.unique(sentence[known] * len(model.lexicon) + column[known])
            row, column = np.divmod(pairs, len(model.lexicon))
            logit = np.bincount(row, model.weights[column], minlength=len(new)) + model.bias
        else:
            logit = np.full(len(new), model.bias)
        chance = -np.expm1(-np.bincount(owner[new], np.logaddexp(0, logit), minlength=len(texts)))
        last = np.append(new[1:], len(owner)) - 1
        order = np.lexsort((-new, logit, owner[new]))
        worst = order[np.flatnonzero(np.diff(owner[new][order], append=-1))]
        for i in worst.tolist():
            at = owner[new[i]]
            begin = words.text_starts[at]
            spans[0][at] = int(words.starts[new[i]] - begin)
            spans[1][at] = int(words.ends[last[i]] - begin)
            spans[2][at] = float(1 / (1 + np.exp(-logit[i])))
        return [chance, *map(pa.array, spans, (pa.int64(), pa.int64(), pa.float64()))]

    return append_columns(docs, text, "toxicity double, worst_start long, worst_end long, "
                                      "worst_score double", score)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = checksum_fold("doc_id", 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "worst_start", "worst_end", "worst_score")
