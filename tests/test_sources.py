"""CSV scan and cleaning on small hand-built files, including odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from incomelens.operators.cleaning import clean_rows, quarantine_rows
from incomelens.sources.csv import load_census_csv, read_csv

DIRTY = "a,b,n,y\n39, x, 13, <=50K\n50, ?, 9, >50K.\n51,, 9, >50K\n52,\t?, 9, >50K\n53, , 9, >50K\n54, ??, 9, >50K\n"


def _write(tmp_out: str, text: str) -> str:
    path = os.path.join(tmp_out, "dirty.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_inferred_types_keep_padding(spark, tmp_out):
    df = read_csv(spark, _write(tmp_out, DIRTY))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("a", "int"), ("b", "string"), ("n", "double"), ("y", "string")]
    assert df.where(F.col("a") == 39).first()["b"] == " x"


def test_cleaning_keeps_tab_blank_and_double_marker(spark, tmp_out):
    df = read_csv(spark, _write(tmp_out, DIRTY))
    kept = sorted(r["a"] for r in clean_rows(df, ["b"]).collect())
    assert kept == [39, 52, 53, 54]
    bad = {r["a"]: r["bad_columns"] for r in quarantine_rows(df, ["b"]).collect()}
    assert bad == {50: ["b"], 51: ["b"]}


def test_declared_int_reads_padded_value_as_null(spark, tmp_out):
    df = read_csv(spark, _write(tmp_out, DIRTY), schema="a int, b string, n int, y string")
    assert df.where(F.col("a") == 39).first()["n"] is None


def test_load_census_csv_drops_marker_rows(spark, tmp_out):
    text = ("age,workclass,occupation,native_country,salary\n"
            "39, State-gov, Adm-clerical, United-States, <=50K\n"
            "50, ?, Exec, United-States, >50K\n"
            "38, Private, ?, Cuba, <=50K\n"
            "53, Private, Handlers, ?, >50K\n"
            "28, Private, Prof, Cuba, <=50K\n")
    rows = load_census_csv(spark, _write(tmp_out, text)).collect()
    assert sorted(r["age"] for r in rows) == [28, 39]
