"""Property tests: the tokenizer and the CSV parser against Python's own behaviour."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators.text import split_words
from marquee.sources.csv_text import parse_csv_bodies

# Every white-space kind Python's str.split() knows, plus ordinary characters.
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       　"
LETTERS = "ab,.!\"'Zé字🎬​"
TEXT = st.text(alphabet=SPACES + LETTERS, max_size=40)

FIELD = st.text(alphabet="ab ,\"\n\r字", max_size=8)
RECORD = st.lists(FIELD, min_size=1, max_size=5)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_tokens_equal_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: list(r.words) for r in df.select("id", split_words("text").alias("words"))
           .collect()}
    assert all(got[i] == t.split() for i, t in enumerate(texts))


def python_fields(body: str):
    rows = list(csv.reader(io.StringIO(body, newline="")))
    return [[v if v != "" else None for v in r] for r in rows[1:]]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(st.lists(RECORD, min_size=0, max_size=6), st.booleans(),
                          st.booleans()), min_size=1, max_size=20))
def test_csv_parser_equals_python_csv(spark, files):
    bodies = []
    for records, crlf, final_newline in files:
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\r\n" if crlf else "\n")
        writer.writerow(["a", "b", "c"])
        for rec in records:
            if rec == [""]:
                rec = ['""']
            writer.writerow(rec)
        text = out.getvalue()
        if not final_newline:
            text = text[:-2] if crlf else text[:-1]
        bodies.append(text)
    df = spark.createDataFrame(list(enumerate(bodies)), "file_id long, body string")
    parsed = parse_csv_bodies(df, columns=["a", "b", "c"]).collect()
    for fid, body in enumerate(bodies):
        mine = sorted((r for r in parsed if r.file_id == fid), key=lambda r: r.record_no)
        expected = python_fields(body)
        assert [r.field_count for r in mine] == [len(e) for e in expected]
        for r, e in zip(mine, expected):
            padded = (e + [None, None, None])[:3]
            assert [r.a, r.b, r.c] == padded


SCORES = st.lists(st.integers(min_value=-1000, max_value=1000).map(lambda c: c / 100),
                  min_size=1, max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(SCORES, min_size=1, max_size=40))
def test_rounded_means_equal_decimal_arithmetic(spark, groups):
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

    from pyspark.sql import functions as F

    from marquee.functions.parsing import decimal_sum, mean_of, rounded_mean

    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, x double")
    agg = df.groupBy("g").agg(decimal_sum("x").alias("s"), F.count("x").alias("n"))
    got = {r.g: (r.up, r.even, r.mean) for r in agg.select(
        "g", rounded_mean("s", "n").alias("up"),
        rounded_mean("s", "n", half_even=True).alias("even"),
        mean_of("s", "n").alias("mean")).collect()}
    for g, values in enumerate(groups):
        exact = sum(Decimal(str(v)) for v in values) / Decimal(len(values))
        cent = Decimal("0.01")
        assert got[g][0] == float(exact.quantize(cent, rounding=ROUND_HALF_UP))
        assert got[g][1] == float(exact.quantize(cent, rounding=ROUND_HALF_EVEN))
        assert got[g][2] == float(exact)
