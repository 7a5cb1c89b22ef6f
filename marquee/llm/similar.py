"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.75.

The join is exact. Shingles are hashed and ordered, and two similar sets share several
of their first ones. A set first drops what no other set holds and keeps the rarest of
the rest as keys. Small sets then enumerate pairs of their keys, which few unrelated
sets share; large sets, with too many pairs, meet in the inverted lists of single
keys. The size where one gives way to the other is the one with the least estimated work.

Sets that meet are checked in full, in groups of bounded size, and give only the links
that connect them, so a group of copies costs a link per copy and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.batches import small_batches
from marquee.llm.bitmaps import bitmap_of, passes
from marquee.operators.components import connected_components, written
from marquee.llm.wordhash import distinct_sets, hash_words, mix, shingles, slices
from marquee.sources.tables import read_table
from marquee.workspace import ship_package

# Links need 100 * intersection >= 75 * union.
PERCENT = 75
# Sets above this size always use inverted lists.
MOST_SMALL = 64
GROUP_SETS = 1024
REMEMBERED_SETS = 200_000


def least_overlap(size):
    """The least intersection of a set with any similar one."""
    return -(-PERCENT * size // 100)


def shared_prefix(size):
    """How many first common shingles two similar sets both have in their prefixes.

    Any number would do; a higher one sends more shingles and rules out more sets.
    """
    return size // 8 + 2


def _sets(texts) -> Iterator[tuple[np.ndarray, int]]:
    """Every text's sorted shingle hashes and a hash of the whole set."""
    for lo, hi in slices(texts):
        for found in distinct_sets(*shingles(hash_words(texts[lo:hi], "plain"))):
            with np.errstate(over="ignore"):
                whole = mix(np.array([mix(found + np.uint64(1)).sum(dtype=np.uint64)
                                      + np.uint64(len(found))]))
            yield found, int(whole.view(np.int64)[0])


def _prefixes(texts: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """A row for each shingle in the prefix of each set; a task sends equal sets once.

    With a filter ``wanted``, shingles outside it stay out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            ids, sizes, prefixes, held = [], [], [], 0
            for found, whole in _sets(batch.column(0).to_pylist()):
                size = len(found)
                if size > 1 and whole not in seen:
                    seen.add(whole)
                    prefix = found[:size - least_overlap(size) + shared_prefix(size)]
                    if wanted is not None:
                        prefix = prefix[passes(wanted.value, prefix)]
                    ids.append(whole)
                    sizes.append(size)
                    prefixes.append(prefix)
                    held += len(prefix)
                if held > 500_000:
                    yield _rows(ids, sizes, prefixes)
                    ids, sizes, prefixes, held = [], [], [], 0
            if ids:
                yield _rows(ids, sizes, prefixes)
            if len(seen) > REMEMBERED_SETS:
                seen.clear()

    return texts.mapInArrow(run, "id long, size int, shingle long")


def _rows(ids, sizes, prefixes) -> pa.RecordBatch:
    counts = [len(p) for p in prefixes]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.array(ids, np.int64), counts)),
         pa.array(np.repeat(np.array(sizes, np.int32), counts)),
         pa.array(np.concatenate(prefixes).view(np.int64))], ["id", "size", "shingle"])


def shared_shingles(texts: DataFrame) -> DataFrame:
    """For each set that may have a similar one: its shared prefix shingles, rarest first.

    ``needed`` is how many of them any similar set has too.
    """
    # A very common shingle is counted in every task first, and its rows meet the count in
    # a join that can be split.
    held = written(_prefixes(texts).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("holders"), F.min("id").alias("low"), F.max("id").alias("high"))
        .where("low < high").select("shingle", "holders"), "shingles")
    wanted = texts.sparkSession.sparkContext.broadcast(bitmap_of(held, "shingle"))
    return _rarest_first(_prefixes(texts, wanted), held,
                         f"int(({PERCENT} * size + 99) div 100) div 8 + 2")


def _rarest_first(rows: DataFrame, held: DataFrame, needed: str) -> DataFrame:
    """The shingles in ``held`` of each set in ``rows``, if there are ``needed`` ones."""
    return rows.join(held, "shingle").groupBy("id", "size").agg(
        F.array_sort(F.collect_set(F.struct("holders", "shingle"))).alias("shared")) \
        .withColumn("needed", F.expr(needed)).where(F.size("shared") >= F.col("needed"))


def small_boundary(sets: DataFrame) -> int:
    """The largest size that should enumerate pairs, by the rows either way has to meet."""
    kept = F.slice("shared", F.lit(1), F.size("shared") - F.col("needed") + 1)
    count = F.size("shared") - F.col("needed") + 2
    lists = F.aggregate(kept, F.lit(0).cast("long"), lambda total, s: total + s["holders"])
    costs = sets.where(F.col("size") <= 2 * MOST_SMALL).groupBy("size").agg(
        F.sum(count * (count - 1) / 2).alias("pairs"), F.sum(lists).alias("lists")).collect()
    def work(most: int) -> float:
        return sum((r["pairs"] if r["size"] <= most else 0)
                   + (r["lists"] if 100 * r["size"] > PERCENT * most else 0) for r in costs)
    return min(range(MOST_SMALL + 1), key=work)


def meeting_keys(sets: DataFrame, boundary: int) -> DataFrame:
    """``key`` and ``id``: similar sets have a key in common."""

    def first(extra: int) -> Column:
        return F.transform(F.slice("shared", F.lit(1), F.size("shared") - F.col("needed") + extra),
                           lambda s: s["shingle"])

    pairs = F.flatten(F.transform(first(2), lambda one, i: F.transform(
        F.slice(first(2), i + 2, F.size("shared")), lambda other: F.xxhash64(one, other))))
    small = sets.where(F.col("size") <= boundary).select("id", F.explode(pairs).alias("key"))
    large = sets.where(F.col("size") * 100 > boundary * PERCENT).select(
        "id", F.explode(first(1)).alias("key"))
    return small.unionByName(large)


def key_groups(keys: DataFrame) -> DataFrame:
    """Groups (lead, id) of the sets that share a key.

    The smallest holder of a key leads its group: one group for many like lists.
    """
    leads = keys.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where(
        "lead < last").select("key", "lead")
    return written(keys.join(leads, "key").select("lead", "id").distinct(), "groups")


def connecting_links(ids: list[int], sets: list[np.ndarray], settled: np.ndarray,
                     lead: int | None) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all similar sets of a group, and the part each set is connected to.

    ``settled`` sets are known to be connected. The ``lead`` set, if any, is tried first,
    and what is similar to it counts as settled too. Every other set's overlaps with the
    whole group come from one scan of its shingles' inverted lists.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, token, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[token] > 1
    owner, token = owner[shared], token[shared]
    listed = owner[np.argsort(token, kind="stable")]
    begins = np.concatenate([[0], np.cumsum(np.bincount(token, minlength=len(holders)))])
    own = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=count))])
    settled, group, links = settled.copy(), np.arange(count), []
    if settled.any():
        group[settled] = np.flatnonzero(settled)[0]

    def scan(one: int) -> np.ndarray:
        mine = token[own[one]:own[one + 1]]
        held = begins[mine + 1] - begins[mine]
        at = np.repeat(begins[mine] - np.cumsum(held) + held, held) + np.arange(held.sum())
        overlap = np.bincount(listed[at], minlength=count)
        similar = np.flatnonzero(100 * overlap >= PERCENT * (sizes + sizes[one] - overlap))
        for other in similar.tolist():
            if group[other] != group[one]:
                links.append((ids[one], ids[other]))
                group[group == group[other]] = group[one]
        return similar

    if lead is not None:
        settled[scan(lead)] = True
        settled[lead] = True
    for one in np.flatnonzero(~settled).tolist():
        scan(one)
    return links, group


def _check_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with the same ``lead`` and ``part``.

    Parts of large groups, numbered from 0, also name each set that is not connected to the
    lead there: such a row has no ``b``.
    """
    group, rows = None, {}

    def finish() -> Iterator[pa.RecordBatch]:
        ids = list(rows)
        if len(ids) > 1:
            lead = ids.index(group[0]) if group[0] in rows else None
            links, own = connecting_links(
                ids, [np.frombuffer(s, np.uint64) for _, s in rows.values()],
                np.array([known for known, _ in rows.values()]), lead)
            if lead is not None and group[1] >= 0:
                links += [(ids[i], None) for i in np.flatnonzero(own != own[lead]).tolist()]
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*links, strict=True)]
                    + [pa.array([group[0]] * len(links), pa.int64())], ["a", "b", "lead"])

    for batch in small_batches(batches):
        for lead, part, one, settled, found in zip(*(c.to_pylist() for c in batch.columns),
                                                   strict=True):
            if (lead, part) != group:
                yield from finish()
                group, rows = (lead, part), {}
            rows[one] = settled, found
    yield from finish()


def _check(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Check ``members`` (lead, part, id, settled) group by group, each in one task."""
    rows = members.join(sets, "id").select("lead", "part", "id", "settled", "shingles")
    return written(rows.repartition("lead", "part").sortWithinPartitions("lead", "part").mapInArrow(
        _check_groups, "a long, b long, lead long"), "links")


def _check_with_leads(groups: DataFrame, sets: DataFrame, links: DataFrame | None = None
                      ) -> tuple[DataFrame, DataFrame | None]:
    """Add to ``links`` those found when each part of a group is checked with its lead.

    Also returns the members of large groups (lead, id, settled) if some are unsettled: not
    connected to their lead within their part, and so not yet checked against other parts.
    """
    parts = groups.groupBy("lead").agg(F.ceil(F.count(F.lit(1)) / GROUP_SETS).alias("parts"))
    large = written(parts.where("parts > 1"), "large")
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(-1).cast("long"))
    members = groups.join(large, "lead", "left").withColumn("part", part)
    leads = large.select("lead", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"),
                         F.col("lead").alias("id"))
    found = _check(members.select("lead", "part", "id").unionByName(leads).withColumn(
        "settled", F.lit(False)), sets)
    unsettled = found.where("b IS NULL").select("lead", F.col("a").alias("id"), F.lit(False).alias(
        "settled"))
    found = found.where("b IS NOT NULL").select("a", "b")
    links = found if links is None else links.unionByName(found)
    if unsettled.isEmpty():
        return links, None
    states = members.where("parts IS NOT NULL").join(unsettled, ["lead", "id"], "left").select(
        "lead", "id", F.coalesce("settled", F.lit(True)).alias("settled"))
    return links, written(states, "states")


def _all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each set (id, open, shingles)."""
    for batch in small_batches(batches, 20):
        sets = [np.frombuffer(s, np.int64) for s in batch.column(2).to_pylist()]
        sizes = np.array([len(s) for s in sets], np.int32)
        row = pa.array(np.repeat(np.arange(len(sets)), sizes))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(row), pa.array(np.repeat(sizes, sizes)),
             batch.column(1).take(row), pa.array(np.concatenate(sets))],
            ["id", "size", "open", "shingle"])


def finer_groups(states: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups (lead, id) in which every unsettled set meets all sets similar to it.

    The keys come from whole sets and not from their prefixes. Similar sets share most
    of their shingles, so a passage that a large group has in common, but that is only a
    part of each text, no longer brings its sets together.
    """
    unsettled = states.where("NOT settled").select("lead").distinct()
    pool = states.join(unsettled, "lead", "left_semi").groupBy("id").agg(
        F.max(~F.col("settled")).alias("open"))
    pool = written(pool.join(sets, "id").select("id", "open", "shingles"), "pool")
    rows = pool.mapInArrow(_all_shingles, "id long, size int, open boolean, shingle long")
    held = written(rows.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("holders"), F.max("open").alias("open"))
        .where("holders > 1 AND open").select("shingle", "holders"), "shingles")
    candidates = written(_rarest_first(rows.drop("open"), held,
                                       f"int(({PERCENT} * size + 99) div 100)"), "candidates")
    keys = written(meeting_keys(candidates, small_boundary(candidates)).distinct(), "keys")
    wanted = keys.join(pool.where("open").select("id"), "id", "left_semi").select("key").distinct()
    return key_groups(keys.join(wanted, "key", "left_semi"))


def block_pairs(states: DataFrame) -> DataFrame:
    """Parts (lead, part, id, settled) of two blocks of about ``GROUP_SETS`` sets each.

    Unsettled and settled sets have their own blocks. Every block of unsettled sets
    meets every other block of its group; settled ones need not meet each other.
    """
    def blocks(state: str) -> Column:
        return F.ceil(F.count_if(F.expr(state)) / GROUP_SETS)

    counts = states.groupBy("lead").agg(blocks("NOT settled").alias("unsettled"),
                                        blocks("settled").alias("others")).where("unsettled > 0")
    place = F.xxhash64("id")
    block = F.when(F.col("settled"), F.col("unsettled") + F.pmod(place, F.greatest(
        "others", F.lit(1)))).otherwise(F.pmod(place, F.col("unsettled")))
    # The lead has been checked against all.
    rows = states.where("id != lead").join(counts, "lead").withColumn("block", block).withColumn(
        "other", F.explode(F.expr(
            "sequence(0L, unsettled - 1 + if(settled, 0L, others))")))
    return rows.select("lead", (F.least("block", "other") * (F.col("unsettled") + F.col("others"))
                                + F.greatest("block", "other")).alias("part"), "id", "settled")


def link_sets(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar sets which share a group (lead, id).

    A large group is cut into parts, and each is checked with the lead. Sets which that
    leaves unconnected to the lead are grouped anew by finer keys. What still is in a
    large group, and unconnected, is checked block against block, so that no task holds
    more than two blocks. Only sets that share well over half of their shingles with
    very many others, without being similar to them, get that far.
    """
    links, states = _check_with_leads(groups, sets)
    if states is not None:
        links, states = _check_with_leads(finer_groups(states, sets), sets, links)
    if states is not None:
        links = links.unionByName(_check(block_pairs(states), sets).select("a", "b"))
    return links


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest key reachable by links. Words are runs of anything
    but ASCII white space, with A-Z in lower case. A text with fewer than five words is
    one shingle; a null text or one without words has none and links with nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    candidates = written(shared_shingles(source.select("text")), "candidates")
    keys = written(meeting_keys(candidates, small_boundary(candidates)).distinct(), "keys")
    groups = key_groups(keys)
    wanted = spark.sparkContext.broadcast(bitmap_of(groups, "id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, sent = wanted.value, set()
        for batch in small_batches(batches):
            sizes, ids, sets = [], [], []
            for found, whole in _sets(batch.column(1).to_pylist()):
                send = len(found) > 1 and whole not in sent and bool(passes(
                    bits, np.array([whole]).view(np.uint64))[0])
                if send:
                    sent.add(whole)
                sizes.append(len(found))
                ids.append(whole)
                sets.append(found.tobytes() if send else None)
            if len(sent) > REMEMBERED_SETS:
                sent.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(sets, pa.binary())], ["key", "size", "id", "shingles"])

    key_type = source.schema["key"].dataType.simpleString()
    described = written(source.mapInArrow(
        describe, f"key {key_type}, size long, id long, shingles binary"), "sets")
    sets = described.where("shingles IS NOT NULL").select("id", "shingles").dropDuplicates(["id"])
    found = connected_components(link_sets(groups, sets)).withColumnRenamed("node", "id")
    lowest = described.where("size > 0").groupBy("id").agg(F.min("key").alias("low")).join(
        found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = written(lowest, "classes")
    named = names.join(names.groupBy("component").agg(F.min("low").alias("name")), "component")
    return described.select("key", "size", "id").join(named.select("id", "name"), "id", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("name")).otherwise(F.col("key")).alias("component_id"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar documents that every document belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
