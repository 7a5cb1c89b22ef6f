"""The in-table CSV parser checked against Python's csv module, and CSV folder round trips."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import duckdb
import pytest

from marquee.plans import crawl_files as q
from marquee.sources.csv_text import parse_csv_bodies, read_csv, write_csv
from tests.conftest import duck_for, tables_dir
from tests.rowcompare import assert_same_rows, rows_of_duck, rows_of_spark

HEADER = "movie_id,title,year,rating_score,rating_count,collect_count,genres,directors,summary"


def python_records(file_id, body):
    text = body[1:] if body.startswith("﻿") else body
    rows = list(csv.reader(io.StringIO(text, newline="")))
    if not rows:
        return []
    header, out = rows[0], []
    for i, rec in enumerate(rows[1:], start=1):
        vals = [v if v != "" else None for v in rec]
        named = [vals[header.index(c)] if header.index(c) < len(vals) else None
                 for c in q.CATALOG_FIELDS]
        out.append((file_id, i, *named, len(rec), len(rec) != len(header)))
    return out


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1", "odd"])
def test_parser_matches_python_csv(spark, table_set):
    folder = tables_dir(table_set)
    con = duckdb.connect()
    files = con.execute(
        f"SELECT file_id, body FROM read_parquet('{folder}/crawl_csv.parquet')").fetchall()
    expected = [r for fid, body in files for r in python_records(fid, body)]
    actual = rows_of_spark(q.parse_catalog_csv(spark, folder))
    assert_same_rows(actual, expected)


def test_parser_edge_cases(spark):
    # Made-up files: BOM, CRLF, quoted commas/quotes/line breaks, empty and short/long records,
    # a stray quote inside an unquoted field, a trailing comma, no final line end.
    bodies = [
        "﻿" + HEADER + "\r\n1,\"say \"\"hi\"\", ok\",1994,8.5,\"1,234\",,A/B,,\"two\r\nlines\"\r\n",
        HEADER + "\n2,x\n3,a,b,c,d,e,f,g,h,i,j\n4,\"\",,,,,,,\n5,ab\"c,1,2,3,4,5,6,7",
        HEADER + "\n6,t,,,,,,,\n7,t,,,,,,,,",
        HEADER + "\n",
        HEADER,
        "",
    ]
    files = spark.createDataFrame(list(enumerate(bodies)), "file_id long, body string")
    actual = rows_of_spark(parse_csv_bodies(files, columns=q.CATALOG_FIELDS))
    expected = [r for i, b in enumerate(bodies) for r in python_records(i, b)]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_schema_and_corrupt_records(spark, table_set):
    folder = tables_dir(table_set)
    schema = rows_of_spark(q.catalog_schema(spark, folder))
    assert_same_rows(schema, rows_of_duck(duck_for(folder), q.CATALOG_SCHEMA_SQL))
    assert [r[1] for r in sorted(schema)] == list(q.CATALOG_FIELDS)
    bad = q.csv_corrupt_records(spark, folder).collect()
    assert all(r.field_count != 9 for r in bad)


def test_ingest_reports_and_tables(spark):
    folder = tables_dir("odd")
    files = spark.read.parquet(f"{folder}/crawl_csv.parquet")
    # Made-up re-delivery: the first file delivered again later under a new id.
    again = files.orderBy("fetched_at").limit(1).selectExpr(
        "file_id + 1000 AS file_id", "file_name", "fetched_at + INTERVAL 1 DAY AS fetched_at",
        "body")
    files = files.unionByName(again)
    root = tempfile.mkdtemp(prefix="ingest-")
    result = q.ingest_files(files, f"{root}/catalog", f"{root}/quarantine")
    report = {r.file_id: r for r in result.report.collect()}
    assert len(report) == files.count()
    parsed = q.parse_files(files).collect()
    for fid, r in report.items():
        mine = [p for p in parsed if p.file_id == fid]
        if fid >= 1000:
            assert r.skipped and r.records == 0 and r.written == 0
            continue
        assert not r.skipped
        assert r.records == len(mine)
        assert r.malformed == sum(p.malformed for p in mine)
        assert r.written == r.records - r.malformed - r.keyless
    written = spark.read.parquet(f"{root}/catalog")
    assert written.count() == sum(r.written for r in report.values())
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.count() == sum(r.malformed for r in report.values())
    # Running again over the same files loads nothing new.
    second = q.ingest_files(files, f"{root}/catalog", f"{root}/quarantine")
    assert all(r.skipped for r in second.report.collect())
    assert spark.read.parquet(f"{root}/catalog").count() == written.count()


def test_ingest_remembers_files_without_usable_records(spark):
    # Made-up deliveries: a good file, one with only a short record, and a later copy of it.
    head = ",".join(q.CATALOG_FIELDS) + "\n"
    rows = [(1, "good", "2025-07-01", head + "1,a,1994,8,1,1,Drama,x,y\n"),
            (2, "bad", "2025-07-02", head + "1,a\n"), (3, "bad", "2025-07-03", head + "1,a\n")]
    files = spark.createDataFrame(rows, "file_id long, file_name string, day string, body string") \
        .selectExpr("file_id", "file_name", "timestamp(day) AS fetched_at", "body")
    root = tempfile.mkdtemp(prefix="ingest-")
    paths = f"{root}/catalog", f"{root}/quarantine"
    for part in ("file_id < 3", "true", "true"):
        result = q.ingest_files(files.where(part), *paths)
    history = {r.file_name: (r.file_id, r.skipped)
               for r in q.ingest_history(spark, result.history_path).collect()}
    assert history == {"good": (1, 0), "bad": (2, 1)}
    assert all(r.skipped for r in result.report.collect())
    assert [r.file_id for r in spark.read.parquet(paths[1]).collect()] == [2]
    # Rows of a run that never reached the history are left out.
    catalog = spark.read.parquet(paths[0])
    catalog.selectExpr(*[c for c in catalog.columns if c != "load_id"], "'stopped' AS load_id") \
        .write.mode("append").parquet(paths[0])
    assert [r.file_id for r in
            q.finished_rows(spark, paths[0], result.history_path).collect()] == [1]


def test_csv_round_trip_keeps_null_and_empty(spark):
    # Made-up rows: NULL versus empty text, quotes, commas, line breaks, spaces, CJK.
    rows = [("1", "a \"b\", c", 1994, 8.5, None, ""), ("2", "", None, None, 3.0, None),
            ("3", "two\nlines ", 2001, 7.25, 1e6, "剧情/Drama "), (None, None, 1, 1.0, 0.0, " ")]
    df = spark.createDataFrame(rows, "movie_id string, title string, year int, "
                                     "rating_score double, rating_count double, genres string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, keep_empty=True).selectExpr(
        "movie_id", "title", "CAST(year AS INT) AS year", "CAST(rating_score AS DOUBLE)",
        "CAST(rating_count AS DOUBLE)", "genres")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_corrupt_records_and_lines_from_files(spark):
    from marquee.sources.csv_text import corrupt_records, read_lines

    folder = tempfile.mkdtemp(prefix="csv-files-")
    # Made-up file: one good record, one short, one long, one with a quoted line break.
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('a,b,c\n1,x,y\n2,x\n3,x,y,z\n4,"two\nlines",z\n')
    bad = corrupt_records(spark, folder, ["a", "b", "c"])
    assert sorted(r[0].split(",")[0] for r in bad.collect()) == ["2", "3"]
    lines = read_lines(spark, os.path.join(folder, "part.csv"))
    assert lines.columns == ["text"] and lines.count() == 6


def test_ingest_history_matches_sql(spark):
    folder = tables_dir("sf0.01")
    expected = duck_for(folder).execute(q.CATALOG_INGEST_HISTORY_SQL).fetchall()
    got = [(r.file_name, r.file_id, r.skipped)
           for r in q.catalog_ingest_history(spark, folder).collect()]
    assert sorted(got) == sorted((name, one, skipped) for name, one, _, skipped in expected)


def test_malformed_records_are_counted(spark, caplog):
    with caplog.at_level("INFO", logger=q.__name__):
        found = q.csv_corrupt_records(spark, tables_dir("sf0.001")).count()
    assert f"{found} malformed records" in caplog.messages
