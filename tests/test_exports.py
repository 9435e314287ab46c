"""Export-line parsing and loading against reference SQL, plus tokenizer cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incomelens.operators import csv_lines
from incomelens.plans import census_exports as ce
from tests.compare import assert_same


def test_file_summary_matches_sql(spark, mid_dir):
    out = ce.csv_file_summary(spark, mid_dir)
    assert_same(out, ce.CSV_FILE_SUMMARY_SQL, mid_dir)
    bad = out.where(F.col("n_lines") != F.col("blank") + F.col("junk") + F.col("header")
                    + F.col("data") + F.col("malformed")).count()
    assert bad == 0


def test_malformed_lines_match_sql(spark, mid_dir, tmp_out):
    assert_same(ce.csv_malformed_lines(spark, mid_dir, out_dir=tmp_out + "/q"), ce.CSV_MALFORMED_LINES_SQL, mid_dir)


def test_loaded_rows_match_sql(spark, mid_dir, tmp_out):
    assert_same(ce.load_census_exports(spark, mid_dir, work_dir=tmp_out + "/w"), ce.LOAD_CENSUS_EXPORTS_SQL, mid_dir)


@pytest.mark.parametrize("line,expected", [
    ("a,b", ["a", "b"]),
    (",a", ["", "a"]),
    ("a,", ["a", ""]),
    ("a,,b", ["a", "", "b"]),
    ('x,"a,b",y', ["x", '"a,b"', "y"]),
    (' "a,b",y', [' "a', 'b"', "y"]),
    ('ab"c,"d"', ['ab"c', '"d"']),
    ('"open,never closed', ['"open,never closed']),
    ("", [""]),
])
def test_field_tokenizer(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(csv_lines.split_fields("line")).first()[0] == expected


def test_line_numbers_survive_file_round_trip(spark, tmp_out):
    from incomelens.sources.exports import read_export_lines, write_export_files
    rows = [("f1.csv", i, f"line {i}") for i in range(1, 2001)] + [("f2.csv", 1, ""), ("f2.csv", 2, "x\r")]
    rows.append(("f1.csv", 7, "line 7"))  # a repeated (file, line) written once
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        want = sorted(set(rows))
        for single in (True, False):
            out = write_export_files(df, f"{tmp_out}/files-{single}", single_file=single)
            got = sorted((r["file_name"], r["line_no"], r["line"]) for r in read_export_lines(spark, out).collect())
            assert got == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_schema_report_skips_junk_and_infers_types(spark, tmp_out):
    # Made-up exports: the longer file starts with a junk line, one line has a surplus field.
    lines = [("survey_1.csv", ["| made for a test | x,y", "﻿age,hours,name", "1, 2.5,a", "22,3,", "3, 4,b,9", ""]),
             ("survey_2.csv", ["age,hours,name", "4,5\r"]), ("holdout_1.csv", ["other", "1"])]
    rows = [(f, i + 1, x) for f, xs in lines for i, x in enumerate(xs)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(tmp_out + "/census_csv_lines.parquet")
    from incomelens.plans import census_exports
    found = sorted(tuple(r) for r in census_exports.census_schema_report(spark, tmp_out).collect())
    assert found == [(1, "age", "int", True), (2, "hours", "double", True), (3, "name", "string", True)]


def test_inner_carriage_returns_keep_line_numbers(spark, tmp_out):
    from incomelens.sources import exports
    # Made-up lines with stray carriage returns.
    rows = [("f.csv", 1, "a"), ("f.csv", 2, "b\rc"), ("f.csv", 3, "d\r\r"), ("f.csv", 4, "e")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    back = exports.read_export_lines(spark, exports.write_export_files(lines, tmp_out + "/files", single_file=False))
    assert sorted(tuple(r) for r in back.select("file_name", "line_no", "line").collect()) == rows
