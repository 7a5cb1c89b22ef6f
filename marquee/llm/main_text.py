"""Extract a page's main text with a recurrent network over its blocks.

A bidirectional LSTM reads a page's leaf blocks in order, each as a vector of the element
and class names around it, its hashed words and a few measures, and labels every
block as main text or not, knowing the whole page. It is trained on pages made up from
common layouts, so it needs no labelled pages.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import append_columns
from marquee.llm.blocks import Block, leaf_blocks
from marquee.sources.tables import read_table

NAMES, WORDS, MEASURES, HIDDEN = 256, 24, 6, 24
INPUTS = NAMES + WORDS + MEASURES
# Blocks whose states are held at once when labelling.
BLOCKS_AT_ONCE = 20_000
REMEMBERED_WORDS = 200_000

# What surrounds main text and everything else on made-up training pages.
MAIN_NAMES = "article main content post entry body story text page blog news detail".split()
NEUTRAL_NAMES = "wrapper container row col inner box section block module site layout".split()
OTHER_PARTS = {
    "nav": "nav menu navbar navigation links topbar breadcrumb breadcrumbs tabs toc pagination pager",
    "header": "header masthead top branding logo tagline search toolbar",
    "footer": "footer bottom copyright legal colophon imprint credits",
    "aside": "sidebar aside widget related recommended popular trending tags archive teaser",
    "div": "ad ads advert advertisement banner promo sponsor sponsored cookie consent notice alert "
           "popup modal overlay share social newsletter subscribe signup login paywall",
    "form": "form search subscribe contact login signup newsletter poll survey",
    "section": "comments comment replies reply respond discussion reviews disqus feedback",
}
OTHER_WORDS = ("home about contact privacy terms cookies accept subscribe newsletter login sign "
               "share reply says comments advertisement sponsored related more read next previous "
               "copyright rights reserved search menu email follow").split()


def _place(word: str, size: int) -> int:
    return crc32(word.encode("utf-8", "surrogatepass")) % size


class _WordPlaces(dict):
    """The input of each word seen so far, without punctuation at its ends."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = place = _place(word.strip(".,:;!?"), WORDS)
        return place


_word_places = _WordPlaces()


@lru_cache(maxsize=10_000)
def _name_places(path: tuple[str, ...]) -> list[int]:
    return [_place(name, NAMES) for name in path]


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """A row for each block of a page."""
    words = [b.text.lower().split() for b in blocks]
    count = np.array([len(w) for w in words])
    places = np.fromiter(map(_word_places.__getitem__, chain.from_iterable(words)), int, count.sum())
    every = np.arange(len(blocks))
    held = np.bincount(np.repeat(every, count) * WORDS + places, minlength=len(blocks) * WORDS)
    names = [_name_places(b.path) for b in blocks]
    marks = np.array([sum(map(b.text.count, ".,;!?")) for b in blocks])
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    rows[np.repeat(every, [len(n) for n in names]), list(chain.from_iterable(names))] = 1
    rows[:, NAMES:NAMES + WORDS] = np.sqrt(held.reshape(-1, WORDS) / count[:, None])
    rows[:, NAMES + WORDS:] = np.column_stack([
        np.log1p(count) / 4, [b.linked for b in blocks], marks / count,
        [b.text[-1] in ".!?" for b in blocks], every / len(blocks), 1 / (every + 1)])
    return rows


@lru_cache(maxsize=1)
def _made_up_words() -> list[str]:
    rng = Random(1)
    return ["".join(rng.choice("bcdfglmnprstvz") + rng.choice("aeiou")
                    for _ in range(rng.randint(1, 5))) for _ in range(3000)]


def _made_up_page(rng: Random) -> tuple[list[Block], list[bool]]:
    """A page of a random common layout, with the right label for each block."""
    pick = rng.choice

    def words(count: int, special: float = 0.0) -> str:
        made = rng.choices(_made_up_words(), k=count)
        if special:
            made = [pick(OTHER_WORDS) if rng.random() < special else w for w in made]
        return " ".join(made).capitalize() + ("." if rng.random() < 0.8 else "")

    outer = ["html", "body"] + [n for _ in range(rng.randint(0, 2))
                                for n in ("div", pick(NEUTRAL_NAMES))]
    blocks, labels = [], []

    def other(inside: list[str]) -> None:
        tag = pick(list(OTHER_PARTS))
        names = OTHER_PARTS[tag].split()
        style = rng.random()
        path = inside + ([tag] if style < 0.35 and tag not in ("div", "section") else
                         [pick([tag, "div", "section", "ul"]), pick(names)]
                         + ([pick(names)] if style > 0.8 else []))
        listed = tag == "nav" or rng.random() < 0.3
        for _ in range(rng.randint(2, 8) if listed else rng.randint(1, 3)):
            linked = listed or rng.random() < 0.2
            text = words(rng.randint(1, 4) if listed else rng.randint(3, 39),
                         0.3 if rng.random() < 0.6 else 0.0)
            extra = (["ul", "li"] if listed else [pick(["p", "div", "span"])]) + ["a"] * linked
            blocks.append(Block(text, tuple(dict.fromkeys(path + extra)), float(linked)))
            labels.append(False)

    for _ in range(rng.randint(0, 3)):
        other(outer)
    style = rng.random()
    inside = outer + (["article"] if style < 0.5 else ["main"] if style < 0.6
                      else ["div", pick(MAIN_NAMES)])
    if rng.random() < 0.3:
        inside = inside + ["div", pick(MAIN_NAMES)]
    if rng.random() < 0.8:
        blocks.append(Block(words(rng.randint(1, 13)), tuple(inside + ["h1"]), 0.0))
        labels.append(True)
    for _ in range(pick([1, 2, 4, 8, 20])):
        tags = [pick(["p"] * 8 + ["h2", "li", "blockquote", "td", "pre"])]
        text = " ".join(words(rng.randint(1, 24)) for _ in range(rng.randint(1, 5)))
        linked = rng.random() * 0.3 if rng.random() < 0.1 else 0.0
        blocks.append(Block(text, tuple(dict.fromkeys(inside + tags)), linked))
        labels.append(True)
        if rng.random() < 0.12:
            other(inside)
    if rng.random() < 0.4:
        other(inside)
    for _ in range(rng.randint(0, 3)):
        other(outer)
    return blocks, labels


def _drive(weights: dict[str, np.ndarray], side: str, x: np.ndarray) -> np.ndarray:
    """What blocks add to the gates of one direction."""
    return x @ weights[side + "x"] + weights[side + "b"]


def _run(weights: dict[str, np.ndarray], side: str, drive: np.ndarray, mask: np.ndarray):
    """One direction over (page, time, gate); returns states and what training needs."""
    pages, steps, _ = drive.shape
    state = np.zeros((pages, HIDDEN), np.float32)
    cell, states, kept = state, np.zeros((pages, steps, HIDDEN), np.float32), []
    for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
        z = drive[:, t] + state @ weights[side + "h"]
        gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -30, 30)))
        take, keep, show = np.split(gates, 3, 1)
        new = np.tanh(z[:, 3 * HIDDEN:])
        on = mask[:, t, None]
        before, last = cell, state
        cell = on * (keep * cell + take * new)
        bent = np.tanh(cell)
        state = on * show * bent
        states[:, t] = state
        kept.append((t, take, keep, show, new, bent, before, last, on))
    return states, kept


def _back(weights, side, x, kept, slope, grads) -> None:
    """Add the gradients of one direction, given the slope of the loss by its states."""
    later = np.zeros((len(x), HIDDEN), np.float32)
    later_cell = np.zeros_like(later)
    slopes = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    for t, take, keep, show, new, bent, before, last, on in reversed(kept):
        d = (slope[:, t] + later) * on
        cell = (d * show * (1 - bent ** 2) + later_cell) * on
        z = np.hstack([cell * new * take * (1 - take), cell * before * keep * (1 - keep),
                       d * bent * show * (1 - show), cell * take * (1 - new ** 2)])
        slopes[:, t] = z
        grads[side + "h"] += last.T @ z
        later, later_cell = z @ weights[side + "h"].T, cell * keep
    flat = slopes.reshape(-1, 4 * HIDDEN)
    grads[side + "x"] += x.reshape(-1, INPUTS).T @ flat
    grads[side + "b"] += flat.sum(0)


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(rows), max(map(len, rows)), rows[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for i, r in enumerate(rows):
        x[i, :len(r)], mask[i, :len(r)] = r, 1
    return x, mask


@lru_cache(maxsize=1)
def train_labeller(steps: int = 400, pages: int = 32, seed: int = 5) -> dict[str, np.ndarray]:
    """Weights of the block labeller, trained on ``steps`` batches of made-up pages."""
    layouts, rng = Random(seed), np.random.default_rng(seed)
    weights = {"out": rng.normal(0, 0.1, 2 * HIDDEN), "bias": np.zeros(1)}
    for side in "fb":
        weights |= {side + "x": rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN)),
                    side + "h": rng.normal(0, 0.15, (HIDDEN, 4 * HIDDEN)),
                    side + "b": np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)}
    weights = {k: w.astype(np.float32) for k, w in weights.items()}
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        made = [_made_up_page(layouts) for _ in range(pages)]
        x, mask = _padded([block_vectors(b) for b, _ in made])
        truth = np.zeros(mask.shape, np.float32)
        for i, (_, labels) in enumerate(made):
            truth[i, :len(labels)] = labels
        runs = {side: _run(weights, side, _drive(weights, side, x), mask) for side in "fb"}
        states = np.concatenate([runs["f"][0], runs["b"][0]], 2)
        error = mask * (1 / (1 + np.exp(-(states @ weights["out"] + weights["bias"]))) - truth)
        error = error.astype(np.float32) / mask.sum()
        grads = {k: np.zeros_like(w) for k, w in weights.items()}
        grads["out"] = np.einsum("pt,pth->h", error, states)
        grads["bias"] = error.sum(keepdims=True).ravel()
        slope = error[..., None] * weights["out"]
        _back(weights, "f", x, runs["f"][1], slope[..., :HIDDEN], grads)
        _back(weights, "b", x, runs["b"][1], slope[..., HIDDEN:], grads)
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g ** 2
            weights[k] = weights[k] - np.float32(0.01 * (1 - 0.9 * step / steps)) * (
                mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)
    return weights


def label_blocks(weights: dict[str, np.ndarray], pages: list[list[Block]]) -> list[np.ndarray]:
    """Which blocks of each page are main text."""
    found = [np.zeros(len(p), bool) for p in pages]
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    while order:
        # Pages of like length share a batch; the longest comes first.
        batch = order[-max(1, BLOCKS_AT_ONCE // len(pages[order[-1]])):]
        del order[-len(batch):]
        rows = np.concatenate([block_vectors(pages[i]) for i in batch])
        cuts = np.cumsum([len(pages[i]) for i in batch])[:-1]
        states = np.concatenate([_run(weights, side, *_padded(np.split(
            _drive(weights, side, rows), cuts)))[0] for side in "fb"], 2)
        chosen = states @ weights["out"] + weights["bias"] > 0
        for row, i in enumerate(batch):
            found[i] = chosen[row, :len(pages[i])]
    return found


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``main_text``: a page's main blocks in order, joined by one space.

    Character references are decoded. A null page, or one without main text, gives "".
    """
    weights = train_labeller()

    def extract(texts):
        blocks = [leaf_blocks(t) for t in texts]
        return [[" ".join(b.text for b, on in zip(page, chosen, strict=True) if on)
                 for page, chosen in zip(blocks, label_blocks(weights, blocks), strict=True)]]

    return append_columns(pages, html, "main_text string", extract)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"),
        F.char_length("main_text").cast("long").alias("n_chars"))
