"""Set phrases: word sequences that are frequent and more so than chance would have it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.components import written
from marquee.operators.grouping import distinct_by_key
from marquee.operators.text import count_words, tokenize
from marquee.plans.comments import _TOKENS
from marquee.sources.tables import read_table

LONGEST = 5
# A phrase is in at least this many lines, and in one of this many lines that have a word.
FEWEST_LINES = 10
LINES_PER_HOLDER = 10_000


def frequent_phrases(tokens: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """Sequences of 2 to ``longest`` words in ``least`` lines: phrase, lines, count.

    ``tokens`` has line_id, position and word. A phrase can only be frequent if what is left
    without its first or its last word is so too. So phrases grow word by word, and only
    where two frequent ones overlap.
    """
    at = tokens.select("line_id", "position", F.col("word").alias("phrase"))
    # A word that is in enough lines occurs at least as often.
    found = written(at.groupBy("phrase").count().where(F.col("count") >= least), "frequent")
    in_line = Window.partitionBy("line_id").orderBy("position")
    in_phrase = Window.partitionBy("line_id", "phrase").orderBy("position")
    levels = []
    for length in range(2, longest + 1):
        after = F.lead(F.struct("position", "phrase")).over(in_line)
        at = at.join(found.select("phrase"), "phrase", "left_semi").withColumn("after", after).where(
            "after.position = position + 1").select("line_id", "position", F.concat_ws(
                " ", "phrase", F.substring_index("after.phrase", " ", -1)).alias("phrase"))
        # The words of a line are together here, so its first use of a phrase is marked
        # without another shuffle, and every task sends one count per phrase.
        at = at.withColumn("first", F.row_number().over(in_phrase) == 1)
        if length < longest:
            at = written(at, "phrases")
        found = written(at.groupBy("phrase").agg(
            F.count_if("first").alias("lines"), F.count(F.lit(1)).alias("count")).where(
            F.col("lines") >= least), "frequent")
        levels.append(found)
        at = at.drop("first")
    return reduce(DataFrame.unionByName, levels)


def comment_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set phrases of the comments, with how much likelier they are than their words alone.

    Comments that were delivered again count once.
    """
    lines = distinct_by_key(read_table(spark, tables_dir, "comment_lines").select(
        "line_id", "text"), "line_id")
    tokens = written(tokenize(lines, "text", keep=["line_id"], position="position"), "tokens")
    total = tokens.count()
    holders = tokens.where("position = 1").count()
    found = frequent_phrases(tokens, max(FEWEST_LINES, -(-holders // LINES_PER_HOLDER)))
    words = count_words(tokens).select("word", F.ln(F.col("count") / total).alias("share"))
    chance = found.select("phrase", F.explode(F.split("phrase", " ")).alias("word")).join(
        words, "word").groupBy("phrase").agg(F.sum("share").alias("chance"))
    lift = F.exp(F.ln(F.col("count") / total) - F.col("chance"))
    return found.join(chance, "phrase").select("phrase", "lines", "count", lift.alias("lift")).where(
        "lift > 1")


COMMENT_PHRASES_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, {_TOKENS} AS toks FROM comment_lines),
words AS (SELECT word, COUNT(*) AS c FROM (SELECT unnest(toks) AS word FROM lines) GROUP BY word),
total AS (SELECT SUM(c)::DOUBLE AS n, (SELECT COUNT(*) FROM lines WHERE len(toks) > 0) AS holders
          FROM words),
sequences AS (
    SELECT line_id, unnest(list_transform(range(1, len(toks) - size + 2),
        lambda i: array_to_string(toks[i:i + size - 1], ' '))) AS phrase
    FROM lines, range(2, 6) AS sizes(size)),
found AS (
    SELECT phrase, COUNT(DISTINCT line_id) AS lines, COUNT(*) AS count FROM sequences
    GROUP BY phrase HAVING COUNT(DISTINCT line_id) >= 10),
parts AS (SELECT *, unnest(string_split(phrase, ' ')) AS word FROM found)
SELECT phrase, lines, count, count / n / product(c / n) AS lift
FROM parts JOIN words USING (word), total WHERE lines * 10000 >= holders
GROUP BY phrase, lines, count, n HAVING lift > 1
"""
