"""Operators for training text on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import (
    fingerprints,
    languages,
    leaks,
    mixing,
    quality,
    records,
    similar,
    token_counts,
    toxicity,
)
from marquee.llm.batches import checksum_fold
from marquee.operators.components import connected_components
from tests.conftest import tables_dir

DOCS = "doc_id long, text string, lang string, source string"
WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "lo")]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(rng.choices(WORDS, k=count))


def odd_rows() -> list[tuple]:
    """Null, empty, blank, repeated and very long texts, and a null id."""
    long_text = prose(random.Random(0), 30_000)
    return [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", None, "a"), (4, "one", "en", "b"),
            (4, "one", "en", "b"), (5, long_text, "en", None), (None, "one two three", None, "b"),
            (6, "123 ... !!!", "en", "a")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def brute_force_classes(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        words = text.encode().lower().split()
        sets[key] = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)}
                     or ({tuple(words)} if words else set()))
    name = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    return name


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(3)
    texts = {}
    for base in range(12):
        words = prose(rng, rng.choice([1, 4, 5, 6, 8, 9, 20, 60, 150])).split()
        for _ in range(5):
            edited = list(words)
            for _ in range(rng.randint(0, 2)):
                edited[rng.randrange(len(edited))] = rng.choice(WORDS)
            texts[len(texts)] = " ".join(edited[rng.randint(0, 1):])
    found = similar.similar_documents(spark.createDataFrame(
        [(k, t, None, None) for k, t in texts.items()], DOCS))
    assert {r.doc_id: r.component_id for r in found.collect()} == brute_force_classes(texts)


def test_similar_documents_splits_large_groups(spark, monkeypatch):
    monkeypatch.setattr(similar, "GROUP_SETS", 4)
    rng = random.Random(5)
    words = prose(rng, 80).split()
    texts = {}
    for key in range(30):
        edited = list(words)
        for place in rng.sample(range(80), rng.randint(0, 3)):
            edited[place] = rng.choice(WORDS)
        texts[key] = " ".join(edited)
    found = similar.similar_documents(spark.createDataFrame(
        [(k, t, None, None) for k, t in texts.items()], DOCS))
    assert {r.doc_id: r.component_id for r in found.collect()} == brute_force_classes(texts)


@pytest.mark.parametrize("common", [36, 70])
def test_a_passage_in_many_texts_fills_no_task(spark, monkeypatch, common):
    """Texts of 84 words share ``common`` ones; only each tenth is similar to the one before."""
    monkeypatch.setattr(similar, "GROUP_SETS", 8)
    largest, check = [], similar._check

    def watched(members, sets):
        largest.append(members.groupBy("lead", "part").count().agg(F.max("count")).first()[0] or 0)
        return check(members, sets)

    monkeypatch.setattr(similar, "_check", watched)
    rng = random.Random(6)
    passage, texts = prose(rng, common), {}
    for key in range(80):
        texts[key] = f"{passage} {prose(rng, 84 - common)}"
        if key % 10 == 9:
            texts[key] = texts[key - 1].rsplit(" ", 2)[0]
    found = similar.similar_documents(spark.createDataFrame(
        [(k, t, None, None) for k, t in texts.items()], DOCS))
    assert {r.doc_id: r.component_id for r in found.collect()} == brute_force_classes(texts)
    assert len(largest) > 1 and max(largest) <= 40


def test_similar_documents_odd_rows(odd, none):
    rows = [(r.doc_id, r.n_shingles, r.component_id) for r in similar.similar_documents(odd).collect()]
    assert len(rows) == 8 and rows.count((4, 1, 4)) == 2
    assert {(1, 0, 1), (2, 0, 2), (3, 0, 3)} <= set(rows)
    assert similar.similar_documents(none).count() == 0


def test_connected_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_leaks_are_found_whole_and_nearly_whole(spark, odd, none):
    rng = random.Random(7)
    item, other = prose(rng, 60), prose(rng, 60)
    edited = item.split()
    edited[30] = "changed"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "one two three"), (1, item)],
                                      "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"{other} {item.upper()}, {other}", None, None), (2, other, None, None),
         (3, f"{other}\n{' '.join(edited)}", None, None),
         (4, " ".join(item.split()[:30]), None, None)], DOCS)
    found = {r.doc_id: r.leaks for r in leaks.find_leaks(docs, benchmark).collect()}
    assert [k for k, v in found.items() if v] == [1, 3]
    start, end = found[1][0].start, found[1][0].end
    assert f"{other} {item}"[start:end] == item and found[1][0].similarity == 1
    assert 0.75 <= found[3][0].similarity < 1
    assert [r.doc_id for r in leaks.find_leaks(odd, benchmark).where(F.size("leaks") > 0).collect()
            ] == [None]
    assert leaks.find_leaks(none, benchmark).count() == 0


def test_every_fingerprint_within_the_radius_is_found():
    rng = np.random.default_rng(1)
    text = prose(random.Random(2), 40)
    items = leaks.index_items([1], [text])[0]
    for errors in range(leaks.RADIUS + 3):
        flips = sum(1 << int(b) for b in rng.choice(64, errors, replace=False))
        window, _ = leaks._within_radius(items.prints ^ np.uint64(flips), items)
        assert len(window) == (errors <= leaks.RADIUS)


def test_mix_meets_targets(spark, odd, none):
    rng = random.Random(1)
    docs = spark.createDataFrame(
        [(i, prose(rng, rng.randint(1, 400)), None, rng.choice(["a", "b", "c", None]))
         for i in range(400)] + [(900, "x y", None, "tiny")], DOCS)
    small = spark.createDataFrame(
        [(i, prose(rng, rng.randint(10, 60)), None, f"site{i // 3:03}") for i in range(600)], DOCS)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 401 and all(r.taken <= 3 * r.size for r in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.05)
    tiny = next(r for r in rows if r.source == "tiny")
    assert tiny.taken == pytest.approx(tiny.target, abs=2)
    given, targets = Counter(), {}
    for r in mixing.mix_sources(small).collect():
        given[r.source] += r.taken
        targets[r.source] = r.target
    assert len(targets) == 200
    assert all(given[s] == pytest.approx(t, rel=0.05, abs=3) for s, t in targets.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mix_sources(odd).count() == 8
    assert mixing.mix_sources(none).count() == 0


def test_taken_words_are_those_of_the_schedule(spark):
    """Playing the slots word by word takes as much of every document."""
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(1, 90)), None, rng.choice("aaab") if i else None)
            for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    sizes = docs.select("doc_id", "source", F.size(F.split("text", " ")).cast("long").alias("size"))
    sources = mixing.with_blocks(mixing.with_targets(sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")), (5, 2, 1), 3), 16).cache()
    info = {r.number: r for r in sources.collect()}
    tape = {n: [r.doc_id for r in mixing.tapes(sizes.where(F.col("source").eqNullSafe(one.source))
            .withColumn("number", F.lit(n))).orderBy("start").collect() for _ in range(r.size)]
            for n, one in info.items()}
    taken, played = Counter(), []
    for slot in mixing.schedule(sources, 3).orderBy("slot").collect():
        words, blocks = info[slot.number].source_size, info[slot.number].blocks
        part = tape[slot.number][slot.block * words // blocks:(slot.block + 1) * words // blocks]
        taken.update(part)
        played += [slot.number] * len(part)
    found = {r.doc_id: r.taken for r in mixing.mix_sources(docs, block_words=16).collect()}
    assert found == {i: taken[i] for i in range(60)}
    total = sum(r.target for r in info.values())
    for start in range(0, len(played) - 800, 200):
        for number, one in info.items():
            share = played[start:start + 800].count(number) / 800
            assert share == pytest.approx(one.target / total, abs=0.05)


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    def targets(sizes, weights):
        rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)],
                                     "source string, source_size long")
        found = mixing.with_targets(rows, weights, 3).orderBy("source").collect()
        assert [r.number for r in found] == list(range(len(sizes)))
        return [r.target for r in found]

    assert targets([10, 100, 90], [5, 2, 1]) == pytest.approx([30, 170 * 2 / 3, 170 / 3])
    assert targets([0, 0], [5, 2]) == [0, 0]


def test_records_round_trip(odd, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = records.encoded_documents(odd, path).orderBy("start").collect()
    texts = sorted(((d or 0, t or "") for d, t, *_ in odd_rows()), key=lambda r: r[0])
    start = 0
    for row, (key, text) in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert records.encoded_documents(none, path).count() == 0


def test_encoder_equals_tokenizer_on_difficult_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(5)
    texts = ["".join(rng.choices("İi̇ıI.,aBé \n'1²Σς", k=rng.randint(1, 12))) for _ in range(5000)]
    texts += ["It's ok,,, isn't.it .'s a.b,c 3.14 'S", "ΣΑΣ. İstanbul, été. x́,", "<|endoftext|>a b.",
             " a b\n\n,", "", "½, ²."]
    tokenizer, encoder = Tokenizer.from_file(path), records.Encoder(path)
    assert [np.frombuffer(i, "<u2").tolist() for i in encoder.encode(texts)] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_damaged_records_are_noticed():
    data = bytearray(records.frame(b"12345678abcd"))
    assert bytes(records.unframe(memoryview(data), 0)[0]) == b"12345678abcd"
    data[15] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        records.unframe(memoryview(data), 0)


def test_token_counts_equal_the_tokenizer(odd):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = [("<unk>", 0.0), ("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0),
              ("aba", -3.0), ("▁ab", -3.0), ("ba", -2.0)]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    counter, rng = token_counts.PieceCounter(pieces), random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices("ab xé▁", k=rng.randint(0, 12)))
        assert counter.count(text) == len(tokenizer.encode(text).ids), text
    assert token_counts.count_tokens(odd, pieces).count() == 8


def test_language_of_held_out_texts(spark, odd, none):
    # Two made-up languages with their own syllables.
    rng = random.Random(8)
    kinds = {"xa": ("ka", "lo", "mi"), "xb": ("stre", "oun", "gh")}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=rng.randint(1, 4))) for _ in range(20)), k,
             None) for i in range(200) for k in [rng.choice(list(kinds))]]
    docs = spark.createDataFrame(rows, DOCS)
    model = languages.fit_languages(docs.where("doc_id < 100"))
    found = languages.identify(docs.where("doc_id >= 100"), model)
    assert found.where("lang != lang_pred").count() == 0
    rows = languages.identify(odd, model).collect()
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3, 6}
    assert languages.identify(odd, languages.fit_languages(none)).where("lang_pred != 'und'").count() == 0


def test_corpus_keeps_texts_in_known_languages(spark):
    rng = random.Random(12)
    rows = [(i, prose(rng, 20), "xa", None) for i in range(20)] + [
        (20, "жук щит эхо", None, None), (21, "123", None, None), (22, prose(rng, 5), None, None)]
    docs = spark.createDataFrame(rows, DOCS)

    def kept(table):
        return {r.doc_id for r in corpus_pipeline.known_language(spark, table, "").collect()}

    assert kept(docs) == {*range(20), 22}
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {*range(21), 22}


def test_pipeline_stages_accept_any_columns(spark, tmp_path):
    """Columns called like those that the stages work with pass through them."""
    rng = random.Random(13)
    item = prose(rng, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(60)]
    texts += [texts[0], f"{texts[1]} {item}", "123", None]
    names = ("id", "copies", "lang_pred", "slots", "leaks", "row", "component_id", "count", "size")
    docs = spark.createDataFrame(
        [(i, t, "xa", rng.choice("abc"), *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)],
        f"{DOCS}, " + ", ".join(f"{n} string" for n in names))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "stage")
        rows = docs.collect()
        assert all(r.copies == f"copies{r.doc_id}" and r.lang_pred == f"lang_pred{r.doc_id}"
                   for r in rows)
        kept[name] = [r.doc_id for r in rows]
    assert sorted(kept["language"]) == list(range(62))
    assert sorted(kept["near duplicates"]) == [i for i in range(62) if i != 60]
    assert sorted(kept["decontamination"]) == list(range(60))
    found = corpus_pipeline.STAGES[-1][1](spark, docs, "").orderBy("start").collect()
    assert [r.doc_id for r in found] == kept["mixing"] != sorted(kept["mixing"])


def test_toxicity_learns_from_document_labels(spark, odd, none):
    # "zork" and "blag" are made-up insults.
    rng = random.Random(9)
    rows = []
    for i in range(400):
        sentences = [prose(rng, 8) for _ in range(rng.randint(2, 12))]
        if i % 3 == 0:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(["zork", "blag"])
        rows.append((i, ". ".join(sentences), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 300").drop("text"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert sum((r.toxicity >= 0.5) != r.toxic for r in found) <= 2
    worst = [r.text[r.worst_start:r.worst_end] for r in found if r.toxic and r.toxicity >= 0.5]
    assert all("zork" in s or "blag" in s for s in worst)
    assert toxicity.score_toxicity(odd, model).where("toxicity BETWEEN 0 AND 1").count() == 8
    assert toxicity.fit_toxicity(none, none.withColumn("toxic", F.lit(1))).bias < 0


def test_quality_of_labelled_texts(spark, odd, none):
    rng = random.Random(10)
    rows = [(i, prose(rng, 50) if i % 2 else " ".join(["spam %%%"] * 30), None, "a", i % 2)
            for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS + ", label int")
    models = quality.co_train(docs, docs.where("doc_id < 150"))
    found = quality.score_quality(docs, models)
    assert found.where("(quality >= 0.5) != (label = 1)").count() == 0
    assert quality.score_quality(odd, models).where("quality IS NULL").count() == 0
    assert quality.co_train(none, none.withColumn("label", F.lit(1))) is None


def test_quality_of_held_out_documents(spark):
    """Trained on four fifths of the labels, it drops most of the bad documents of the rest."""
    docs, labels = (spark.read.parquet(f"{tables_dir('sf0.1')}/{t}.parquet")
                    for t in ("documents", "labels"))
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    held_out = checksum_fold("doc_id", 5) == 0
    model = quality.co_train(docs, labels.where(~held_out))
    kept = quality.score_quality(docs.join(labels.where(held_out), "doc_id"), model).groupBy(
        "label").agg(F.avg((F.col("quality") >= 0.5).cast("int")).alias("share")).collect()
    kept = {r.label: r.share for r in kept}
    assert kept[0] < 0.3 and kept[1] > 0.95


def test_fingerprints_of_equal_and_near_texts(spark):
    rng = random.Random(11)
    texts = [prose(rng, 100) for _ in range(20)]
    near = " ".join(texts[0].split()[:90])
    rows = [(i, t) for i, t in enumerate([*texts, texts[0], near, "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = fingerprints.mid_frequency_lexicon(docs, least=0.1, most=0.9)
    found = fingerprints.with_next(docs, "doc_id", "text", lexicon).select(
        "doc_id", "codes", "next_text", fingerprints.likeness(F.col("codes"), F.col("next_codes"))
        .alias("near")).orderBy("doc_id").collect()
    assert found[0].codes == found[20].codes and found[20].near > 0.5
    assert found[22].codes == found[23].codes == [] and found[22].near == 1
    assert [r.next_text for r in found] == [*texts[1:], texts[0], near, "", "", texts[0]]
