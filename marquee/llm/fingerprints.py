"""I-Match fingerprints: hashes of a document's telling terms under random sub-lexicons.

The lexicon holds the terms whose share of all documents lies in a band: frequent ones
tell documents apart too little, rare ones break the match of a near copy. It is
cut at random into ``SUBSETS`` parts, and each part that a document has terms of gives a
hash of those terms in order. A text has a term or two in each part, so a small edit changes few parts. Equal texts agree in every part, near copies in many.
Everything is a Spark expression over the text column.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shares of documents. A text has a few hundred distinct terms, so at most a few
# hundred times 1 / LEAST_SHARE terms can reach the lexicon, however many the texts.
LEAST_SHARE, MOST_SHARE = 0.01, 0.1
SUBSETS = 256
ROWS_PER_RANGE, MOST_RANGES = 10_000, 65_536


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case runs of letters and digits."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def mid_frequency_lexicon(docs: DataFrame, text: str = "text", least: float = LEAST_SHARE,
                          most: float = MOST_SHARE) -> list[int]:
    """Hashes of the terms found in ``least`` to ``most`` of all documents."""
    count = docs.count()
    found = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    return sorted(r["term"] for r in found.where(
        F.col("count").between(least * count, most * count)).select("term").collect())


def with_fingerprint(df: DataFrame, text: str, name: str, lexicon: list[int]) -> DataFrame:
    """Add ``name``: a code for every sub-lexicon with terms in the text.

    A code is the sub-lexicon's number and 16 bits of its terms' hash. A text without
    any term of the lexicon uses all its terms; one without terms has no code. Each
    step is a column of its own, as Spark would repeat it for every element otherwise.
    """
    def subset(term: Column) -> Column:
        return F.shiftrightunsigned(term, 56)

    known = F.filter("_terms", lambda t: t.isin(lexicon)) if lexicon else F.slice("_terms", 1, 0)
    kept = F.array_sort(F.when(F.size("_known") > 0, F.col("_known")).otherwise(F.col("_terms")))
    codes = F.transform(F.array_distinct(F.transform("_kept", subset)), lambda part: (
        part * 65536 + F.pmod(F.xxhash64(F.filter("_kept", lambda t: subset(t) == part)),
                              F.lit(65536))))
    return df.withColumn("_terms", terms(F.coalesce(text, F.lit("")))).withColumn(
        "_known", known).withColumn("_kept", kept).withColumn(name, codes).drop(
        "_terms", "_known", "_kept")


def likeness(one: Column, other: Column) -> Column:
    """Share of the sub-lexicons used by either text in which both have equal terms.

    Two texts without terms are alike.
    """
    def parts(codes: Column) -> Column:
        return F.transform(codes, lambda c: F.shiftright(c, 16))

    used = F.size(F.array_union(parts(one), parts(other)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / used)


def printed(codes: Column) -> Column:
    """A fingerprint as text, six hexadecimal digits for each code."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.lower(F.hex(c)), 6, "0")), "")


def with_next(docs: DataFrame, key: str, text: str, lexicon: list[int]) -> DataFrame:
    """Add ``codes`` and the ``next_text`` and ``next_codes`` of the next row by ``key``.

    Ties go by text, null keys come first, and the first row follows the last. Rows are
    dealt into ranges of keys, whose edges are doubles; the rows at the lower edge of each
    also join the range before it.
    """
    place = F.coalesce(F.col(key).cast("double"), F.lit(-1e308))
    rows = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias(text), place.alias("place"))
    ranges = min(rows.count() // ROWS_PER_RANGE + 1, MOST_RANGES)
    edges = sorted(set(rows.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.001))
                   ) if ranges > 1 else []
    cuts = [float("-inf"), *edges, float("inf")]
    if len(cuts) > 2:
        rows = Bucketizer(splits=cuts, inputCol="place", outputCol="range").transform(rows)
    else:
        rows = rows.withColumn("range", F.lit(0.0))
    firsts = [(r["range"], r["first"]) for r in rows.groupBy("range").agg(
        F.min("place").alias("first")).orderBy("range").collect()]
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    guards = docs.sparkSession.createDataFrame(before, "place double, range double")
    copies = rows.drop("range").join(F.broadcast(guards), "place").select(
        key, text, "place", "range", F.lit(1).alias("guard"))
    dealt = rows.withColumn("guard", F.lit(0)).unionByName(copies).repartition("range")
    order = Window.partitionBy("range").orderBy("guard", F.asc_nulls_first(key), text)
    return with_fingerprint(dealt, text, "codes", lexicon).withColumns({
        "next_text": F.lead(text).over(order), "next_codes": F.lead("codes").over(order),
    }).where("guard = 0").drop("guard", "place", "range")
