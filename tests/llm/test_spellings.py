"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marquee.llm.spellings import near_words, spelling_variants

FIELDS = ("word", "form", "root", "n", "n_near", "form_n")


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short
                                               for i in range(len(long)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts
                     for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    best = {w: min(near[w], key=lambda o: (-words[o], o), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_match_all_comparisons(spark):
    # Made-up words, with edits of edits, so that chains of forms arise.
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdéÀz", k=rng.randint(4, 9))) for _ in range(60)]
    for _ in range(340):
        word = rng.choice(words)
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", "a", "é", "zz", word[at] + "b"]) + word[at + 1:])
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=200))
             for _ in range(60)]
    texts += [None, "", " 123 ", "Aaaaa aaaaA AAAAA aaaa aaaaaa aaaaaa,aaaaaa", "ÀÀÀÀÀ ààààà " * 4,
              "x" * 5000 + " " + "y" * 4999, *["long" * 2000] * 3, *["long" * 2000 + "s"] * 3]
    docs = spark.createDataFrame([(t, i, "n") for i, t in enumerate(texts)],
                                 "text string, n long, word string")
    found = {tuple(r[f] for f in FIELDS) for r in spelling_variants(docs).collect()}
    assert found == brute_force(texts)
    assert any(w[1] and w[1] != w[2] for w in found)


@pytest.mark.parametrize("texts", [[], [None, ""], ["three three three other"]])
def test_few_words_have_no_variants(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.form for r in spelling_variants(docs).collect()} <= {None}


def test_no_table_of_words_is_broadcast(spark):
    words = spark.createDataFrame([("letter", 9), ("lettre", 4), ("leter", 3)], "word string, n long")
    for found in (near_words(words), spelling_variants(
            spark.createDataFrame([("letter letter " * 3 + "leter " * 3,)], "text string"))):
        assert found.count()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
