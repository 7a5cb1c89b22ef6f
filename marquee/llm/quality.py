"""Document quality by co-training a content and a metadata classifier.

One classifier reads the words, the other what surrounds them: source, language, length
and layout. Each labels the unlabelled documents it is surest of for the other to learn
from. After some rounds both are calibrated on labels kept aside, and their combined
log odds score all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import append_columns, bounded_sample
from marquee.llm.wordhash import hash_words, is_letter, slices
from marquee.operators.components import written
from marquee.sources.tables import read_table
from marquee.workspace import ship_package

WORD_BUCKETS = 1024
NAME_BUCKETS = 64
LAYOUT = 8


def content_view(words) -> np.ndarray:
    """Square roots of the shares of hashed words, and two measures of repetition.

    These are the share of words that repeat the one before, and the commonest
    bucket's share. There is a row for each text.
    """
    rows = len(words.bounds) - 1
    place = words.text_of * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(int)
    counts = np.bincount(place, minlength=rows * WORD_BUCKETS).reshape(rows, WORD_BUCKETS)
    shares = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    text = words.text_of
    again = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    repeats = np.bincount(text[1:][again], minlength=rows) / np.maximum(np.diff(words.bounds), 1)
    return np.column_stack([shares, repeats, shares.max(1)]).astype(np.float32)


def metadata_view(texts, words, names) -> np.ndarray:
    """Layout measures and hashed source and language names, a row for each text."""
    found = np.zeros((len(texts), LAYOUT + NAME_BUCKETS), np.float32)
    ends = words.text_starts + [len(t or "") for t in texts]

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return (sums[ends] - sums[words.text_starts]) / np.maximum(ends - words.text_starts, 1)

    points = words.points
    count = np.diff(words.bounds)
    for i, values in enumerate((
            np.log1p(ends - words.text_starts) / 10, np.log1p(count) / 10,
            share(is_letter(points)), share((points >= 48) & (points <= 57)),
            10 * share(points == 10), share(points == 32),
            10 * share((points == 44) | (points == 46)), np.ones(len(texts)))):
        found[:, i] = values
    for row, parts in enumerate(zip(*names, strict=True)):
        for kind, name in enumerate(parts):
            found[row, LAYOUT + crc32(f"{kind}={name}".encode()) % NAME_BUCKETS] = 1
    return found


def _views(frames):
    for frame in frames:
        texts = frame["text"].tolist()
        for lo, hi in slices(texts):
            part, words = frame.iloc[lo:hi], hash_words(texts[lo:hi])
            meta = metadata_view(texts[lo:hi], words, (part["source"], part["lang"]))
            yield pd.DataFrame({"key": part["key"], "label": part["label"], "content": [
                r.tobytes() for r in content_view(words)], "meta": [r.tobytes() for r in meta]})


@dataclass
class View:
    """A linear classifier, standardising its input, with calibrated log odds."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def odds(self, rows: np.ndarray) -> np.ndarray:
        raw = (rows - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        return np.clip(self.slope * raw + self.offset, -15, 15)


def fit_view(rows: np.ndarray, truth: np.ndarray, penalty: float = 1e-2, steps: int = 150) -> View:
    """Logistic regression by accelerated gradient steps, with both labels weighing the same."""
    mean, scale = rows.mean(0), rows.std(0) + 1e-3
    x = np.hstack([(rows - mean) / scale, np.ones((len(rows), 1))]).astype(np.float32)
    weight = np.where(truth > 0, 0.5 / max(truth.sum(), 1), 0.5 / max((1 - truth).sum(), 1)).astype(np.float32)
    truth = truth.astype(np.float32)
    vector = np.random.default_rng(0).normal(size=x.shape[1]).astype(np.float32)
    for _ in range(10):
        vector = x.T @ (weight * (x @ vector))
        size = np.linalg.norm(vector)
        vector /= size
    pace = np.float32(1 / (size / 4 * 1.2 + penalty))
    theta = previous = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        ahead = theta + np.float32(step / (step + 3)) * (theta - previous)
        error = weight * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - truth)
        previous, theta = theta, ahead - pace * (x.T @ error + penalty * ahead)
    return View(mean, scale, theta)


def calibrate(view: View, rows: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> None:
    """Fit slope and offset to labels the view has not learned from.

    ``weight`` restores the shares that the labels have among all labelled documents.
    """
    raw = view.odds(rows)
    size = max(float(np.abs(raw).max()), 1.0)
    x, weight = np.stack([raw / size, np.ones(len(raw))], 1), weight / weight.sum()
    theta = np.array([size, 0.0])
    for _ in range(3000):
        chance = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta = theta - 2.0 * (x.T @ (weight * (chance - truth)) + 1e-4 * (theta - [size, 0]))
    view.slope, view.offset = max(float(theta[0] / size), 0.01), float(theta[1])


@dataclass
class QualityModel:
    """The two views and the log odds of a good document, which both of them contain."""

    content: View
    metadata: View
    prior: float


def _seen(docs: DataFrame, chosen: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels and both views of the ``chosen`` rows (key, label), which must be few."""
    frame = docs.join(F.broadcast(chosen), "key").mapInPandas(
        _views, "key long, label int, content binary, meta binary").toPandas().sort_values(
        ["key", "label"])
    width = WORD_BUCKETS + 2, LAYOUT + NAME_BUCKETS
    return frame["label"].to_numpy(float), *(
        np.frombuffer(b"".join(frame[c]), np.float32).reshape(-1, w)
        for c, w in zip(("content", "meta"), width, strict=True))


def _surest(docs: DataFrame, labels: DataFrame, models: list[View], share: float,
            documents: int) -> DataFrame:
    """Unlabelled rows that a view is surest of: key and ``label``, plus 2 by metadata.

    All unlabelled rows are scored, and about ``documents`` of each kind are drawn from the
    ``share`` at either end.
    """

    def odds(texts, sources, langs):
        words = hash_words(texts)
        return [models[0].odds(content_view(words)).astype(float),
                models[1].odds(metadata_view(texts, words, (sources, langs))).astype(float)]

    scored = append_columns(docs, "text", "content double, meta double", odds,
                            also=("source", "lang")).select("key", "content", "meta")
    free = written(scored.join(labels, "key", "left_anti"), "scored")
    ends = free.approxQuantile(["content", "meta"], [share, 1 - share], 0.01)
    kinds = [F.when(F.col(view) <= min(low, 0.0), 2 * i).when(F.col(view) >= max(high, 0.0), 2 * i + 1)
             for i, (view, (low, high)) in enumerate(zip(("content", "meta"), [
                 e or (0.0, 0.0) for e in ends], strict=True))]
    sure = free.select("key", F.explode(F.array(*kinds)).alias("label")).dropna()
    return bounded_sample(sure, "label", "key", documents).select("key", "label")


def co_train(docs: DataFrame, labels: DataFrame, documents: int = 2000, rounds: int = 2,
             share: float = 0.1) -> QualityModel | None:
    """Learn from ``docs`` (doc_id, text, source, lang) and ``labels`` (doc_id, label 0 or 1).

    About ``documents`` rows of each label are fitted. In each round a view labels the
    unlabelled rows it is surest of, up to ``share`` of all at either end, and the other
    view learns from about ``documents`` of each label among them too. None if only one
    label occurs.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("key"), "text", "source", "lang")
    labels = labels.select(F.col("doc_id").cast("long").alias("key"),
                           F.col("label").cast("int").alias("label")).dropna()
    truth, *views = _seen(docs, bounded_sample(labels, "label", "key", documents).select(
        "key", "label"))
    if len(set(truth)) < 2:
        return None
    aside = np.arange(len(truth)) % 5 == 0
    if len(set(truth[aside])) < 2 or len(set(truth[~aside])) < 2:
        aside = np.zeros(len(truth), bool)
    models = [fit_view(v[~aside], truth[~aside]) for v in views]
    for _ in range(rounds):
        kind, *more = _seen(docs, _surest(docs, labels, models, share, documents))
        # Each view learns what the other one labelled.
        models = [fit_view(np.vstack([v[~aside], m[kind // 2 != i]]),
                           np.append(truth[~aside], kind[kind // 2 != i] % 2))
                  for i, (v, m) in enumerate(zip(views, more, strict=True))]
    totals = dict(labels.groupBy("label").count().collect())
    tested = aside if aside.any() else ~aside
    weight = np.array([totals[int(y)] / (truth == y).sum() for y in truth[tested]])
    for model, view in zip(models, views, strict=True):
        calibrate(model, view[tested], truth[tested], weight)
    return QualityModel(*models, float(np.log(totals[1] / totals[0])))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality``, ``content_quality`` and ``metadata_quality``, from 0 to 1.

    Null texts, sources and languages are values like any other. Without a model, as
    when no label was known, every score is 0.5.
    """

    def score(texts, sources, langs):
        if model is None:
            return [np.full(len(texts), 0.5)] * 3
        words = hash_words(texts)
        content = model.content.odds(content_view(words))
        meta = model.metadata.odds(metadata_view(texts, words, (sources, langs)))
        return [1 / (1 + np.exp(-odds.astype(float)))
                for odds in (content + meta - model.prior, content, meta)]

    return append_columns(docs, "text", "quality double, content_quality double, "
                          "metadata_quality double", score, also=("source", "lang"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, co_train(docs, labels)).select(
        "doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("keep"),
        "content_quality", "metadata_quality")
