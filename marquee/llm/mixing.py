"""Mix sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled onto a tape that is cut into blocks of equal
word counts, shorter ones for a source that gives few words. A schedule of slots fills
the mix: golden-ratio steps around all slots land in the sources' shares in turn, so any
stretch of the schedule holds each source near its share. A source's k-th slot plays its
k-th block, starting again when the tape ends, and a document is taken as often as its
words lie in blocks that play.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.components import written
from marquee.sources.tables import read_table

BLOCK_WORDS = 4096
# A source gets about this many slots at least, or one for each word it gives, so that
# rounding them to whole slots hardly matters.
LEAST_SLOTS = 128
GOLDEN = (math.sqrt(5) - 1) / 2
TAPE_PARTS = 4096
SLOTS_PER_CHUNK = 65_536
WORD = r"[^\x20\x09-\x0D]+"


def with_total_before(rows: DataFrame, group: Sequence[str], part: str, order: Sequence[str],
                      value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the ``group``.

    Rows go by ``part``, then by ``order``, so that no task has to order a whole group.
    """
    keys = [*group, part]
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_value", value.cast("long"))
    parts = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum")).select(
        *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    return rows.join(parts, keys).withColumn(name, F.col("_earlier") + F.coalesce(
        F.sum("_value").over(within), F.lit(0))).drop("_value", "_earlier")


def with_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``number`` and ``target`` to ``sources`` (source, source_size).

    Numbers follow the code points of the names, null last, and the weights repeat along
    them. Targets go by weight and add up to all sizes. None is above ``most`` times its
    size; what a full source cannot take goes to the others by weight.
    """
    ordered = written(sources.repartitionByRange(F.asc_nulls_last("source")).withColumn(
        "part", F.spark_partition_id()), "sources")
    place = F.struct(F.col("source").isNull().alias("last"), "source").alias("place")
    numbered = with_total_before(ordered.withColumn("place", place), [], "part", ["place"],
                                 F.lit(1), "number").drop("place")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    numbered = written(numbered.withColumn("weight", F.get(cycle, F.expr(
        f"int(number % {len(weights)})"))), "sources")
    total = numbered.agg(F.sum("source_size")).first()[0] or 0
    level, capacity = 0.0, F.col("source_size") * F.lit(float(most))
    while True:
        # The level rises as sources fill up, so a full one stays full.
        full = F.col("weight") * level >= capacity
        held, open_weight = numbered.agg(F.sum(F.when(full, capacity)),
                                         F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (held or 0.0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return numbered.withColumn("target", F.least(F.col("weight") * level, capacity)).drop("weight")


def with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add how many equal ``blocks`` each tape is cut into and how many ``slots`` play them."""
    words = F.least(F.greatest(F.col("target") / LEAST_SLOTS, F.lit(1.0)), F.lit(float(block_words)))
    blocks = F.greatest(F.ceil(F.col("source_size") / words), F.lit(1)).cast("long")
    return sources.withColumn("blocks", blocks).withColumn("slots", F.when(
        F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))
    ).otherwise(0).cast("long"))


def schedule(sources: DataFrame, passes: int) -> DataFrame:
    """The slots of the mix: ``slot``, source ``number`` and the ``block`` it plays.

    Slot n is at point n * step around a circle that the sources share by their ``slots``.
    As the step has no divisor in common with the number of slots, every point has one
    slot, which each source works out for its own points. A slot that would start a pass
    beyond ``passes`` stays out.
    """
    sources = written(with_total_before(sources, [], "part", ["number"], F.col("slots"), "edge"),
                      "edges")
    count = sources.agg(F.sum("slots")).first()[0] or 1
    step = max(1, round(count * GOLDEN))
    while math.gcd(step, count) > 1:
        step += 1
    back = pow(step, -1, count) if count > 1 else 0
    # Large sources are dealt out in chunks before their points become rows.
    chunks = sources.where("slots > 0").select("number", "blocks", "edge", "slots", F.explode(
        F.expr(f"sequence(0L, slots - 1, {SLOTS_PER_CHUNK}L)")).alias("first")).repartition(
        "number", "first")
    points = chunks.select("number", "blocks", F.explode(F.expr(
        f"sequence(edge + first, edge + least(first + {SLOTS_PER_CHUNK}, slots) - 1)")).alias("point"))
    slots = points.select("number", "blocks", F.expr(
        f"CAST(CAST(point AS DECIMAL(19, 0)) * {back}BD % {count}BD AS LONG)").alias("slot")) \
        .withColumn("chunk", F.floor(F.col("slot") / SLOTS_PER_CHUNK))
    ranked = with_total_before(slots, ["number"], "chunk", ["slot"], F.lit(1), "rank")
    return ranked.where(F.col("rank") < F.col("blocks") * passes).select(
        "slot", "number", (F.col("rank") % F.col("blocks")).alias("block"))


def tapes(sized: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``start``: the words before the row on its source's shuffled tape.

    The order is a hash of the id, cut into parts so that no task orders a source.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = sized.withColumn("place", place).withColumn("part", F.pmod("place", F.lit(TAPE_PARTS)))
    return with_total_before(rows, ["number"], "part", ["place", "doc_id", "size"], F.col("size"),
                             "start").drop("place", "part")


def played(tape: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``taken`` and ``slots`` to the rows of ``tape``, by the blocks that they lie in.

    Block b of B covers the words from b * W / B, rounded down, of the W on its tape.
    """
    plays = slots.groupBy("number", "block").agg(
        F.sort_array(F.collect_list("slot")).alias("plays"))
    exact = "CAST({} AS DECIMAL(19, 0))"

    def block_of(word: str) -> str:
        return f"({exact.format(word)} * {exact.format('blocks')} - 1) div source_size"

    def edge(block: str) -> str:
        return f"{exact.format(block)} * {exact.format('source_size')} div blocks"

    parts = tape.withColumn("first", F.expr(block_of("(start + 1)"))).withColumn(
        "block", F.explode(F.expr(f"sequence(first, {block_of('(start + size)')})"))).withColumn(
        "words", F.expr(f"least(start + size, {edge('(block + 1)')}) - greatest(start, {edge('block')})"))
    return parts.join(plays, ["number", "block"], "left").groupBy(*tape.columns).agg(
        F.sum(F.when(F.col("plays").isNull(), 0).otherwise(F.size("plays")) * F.col("words")).alias("taken"),
        F.max(F.when(F.col("block") == F.col("first"), F.col("plays"))).alias("slots"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), passes: int = 3,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of every row of ``docs`` (doc_id, text, source).

    ``weights`` go to the sources in code point order, repeating. Returns doc_id,
    source, ``size`` (words; 0 for a null text), ``source_size``, ``target`` (words the
    source should give), ``taken`` (words the mix takes, repeats counted, at most
    ``passes`` times the size) and ``slots`` (where in the mix its first word is played,
    in order; empty if nowhere). Repeated rows count one by one. An empty table gives no
    rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Several steps read the sizes; the texts are counted once.
    sized = written(docs.select("doc_id", "source", size.alias("size")), "sizes")
    sources = written(with_blocks(with_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size")), weights, passes), block_words), "sources")
    named = sources.select(F.col("source").alias("name"), "source_size", "number", "target", "blocks")
    # Nothing but copies of a row are equal in all columns.
    numbered = sized.withColumn("row", F.monotonically_increasing_id()).join(
        named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    found = played(tapes(numbered.where("size > 0")), schedule(sources, passes)).unionByName(
        numbered.where("size = 0").withColumns({
            "start": F.lit(0).cast("long"), "taken": F.lit(0).cast("long"),
            "slots": F.lit(None).cast("array<long>")}))
    return found.select("doc_id", "source", "size", "source_size", "target", "taken",
                        F.coalesce("slots", F.array().cast("array<long>")).alias("slots"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of every document in a mix of all sources weighted 5, 2, 1, repeating."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "slots")
