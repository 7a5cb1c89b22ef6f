"""Prepare a training corpus: from raw documents to binary token records.

Each stage takes what the one before kept, as documents with the same columns, and its
result is written as a table before the next begins. A stopped run can therefore be
taken up at any stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.components import written
from marquee.llm.languages import UNDETERMINED, fit_languages, identify
from marquee.llm.leaks import find_leaks
from marquee.llm.mixing import mix_sources
from marquee.llm.records import encoded_documents
from marquee.llm.similar import similar_documents
from marquee.sources.tables import read_table


# With a smaller share of familiar words, a text is in none of the known languages.
LEAST_FAMILIAR = 0.1


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go.

    If no document has a label, no language is known and all texts with a letter stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs.select("text", F.struct("*").alias("row")), model)
    return found.where((F.col("lang_pred") != UNDETERMINED)
                       & (F.col("familiar") >= LEAST_FAMILIAR)).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class of similar ones.

    Rows that repeat an id and its text count as one document.
    """
    copies = written(similar_documents(docs).where("doc_id != component_id").select("doc_id"),
                     "copies")
    repeated = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"),
                       "repeated")
    kept = docs.join(copies, "doc_id", "left_anti")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    ).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents in the order of the mix, as often as it takes their beginning."""
    plan = mix_sources(docs).where(F.size("slots") > 0).groupBy(F.col("doc_id").alias("id")).agg(
        F.max("slots").alias("slots"))
    # The row stays in one column, whatever its columns are called.
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("id"))).select(
        "row", F.explode("slots").alias("slot")).orderBy("slot", "row.doc_id").select("row.*")


def token_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token records, in stored order, and describe each from the files."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                             order=[part, F.col("_metadata.row_index")])


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("records", token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the description of the records."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
