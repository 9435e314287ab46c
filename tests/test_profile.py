"""Cleaning and profiling jobs against their reference SQL, plus their laws."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from incomelens.plans import census_profile as cp
from tests.compare import assert_same, duck

CASES = [
    (cp.clean_rows, cp.CLEAN_ROWS_SQL),
    (cp.filter_marker, cp.FILTER_MARKER_SQL),
    (cp.row_count, cp.ROW_COUNT_SQL),
    (cp.project_columns, cp.PROJECT_COLUMNS_SQL),
    (cp.preview_rows, cp.PREVIEW_ROWS_SQL),
    (cp.describe_numeric, cp.DESCRIBE_NUMERIC_SQL),
    (cp.class_counts, cp.CLASS_COUNTS_SQL),
    (cp.crosstab_sex_salary, cp.CROSSTAB_SEX_SALARY_SQL),
    (cp.explore_census, cp.EXPLORE_CENSUS_SQL),
    (cp.column_quality_profile, cp.COLUMN_QUALITY_PROFILE_SQL),
    (cp.duplicate_records_report, cp.DUPLICATE_RECORDS_REPORT_SQL),
    (cp.education_mismatch_rows, cp.EDUCATION_MISMATCH_ROWS_SQL),
    (cp.label_rate_by_category, cp.LABEL_RATE_BY_CATEGORY_SQL),
    (cp.label_rate_by_area, cp.LABEL_RATE_BY_AREA_SQL),
    (cp.describe_by_label, cp.DESCRIBE_BY_LABEL_SQL),
    (cp.top_categories, cp.TOP_CATEGORIES_SQL),
    (cp.category_drift_train_test, cp.CATEGORY_DRIFT_TRAIN_TEST_SQL),
    (cp.dedupe_training_rows, cp.DEDUPE_TRAINING_ROWS_SQL),
    (cp.train_test_overlap, cp.TRAIN_TEST_OVERLAP_SQL),
    (cp.label_normalization_report, cp.LABEL_NORMALIZATION_REPORT_SQL),
    (cp.validate_census_schema, cp.VALIDATE_CENSUS_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql, mid_dir)


def test_quarantine_and_clean_partition_the_table(spark, mid_dir, tmp_out):
    q = cp.quarantine_marker_rows(spark, mid_dir, out_dir=tmp_out + "/q")
    assert_same(q, cp.QUARANTINE_MARKER_ROWS_SQL, mid_dir)
    raw = duck(mid_dir).sql("SELECT count(*) FROM census_train").fetchall()[0][0]
    clean = cp.clean_rows(spark, mid_dir).count()
    assert clean + q.where(F.col("source") == "train").count() == raw


def test_cleaning_is_idempotent(spark, mid_dir):
    from incomelens.operators.cleaning import clean_rows
    once = cp.clean_rows(spark, mid_dir)
    assert clean_rows(once).count() == once.count()


def test_spelling_variants_share_a_canonical_form(spark, mid_dir):
    out = cp.spelling_variant_report(spark, mid_dir).collect()
    assert out
    groups = {}
    for r in out:
        groups.setdefault((r["column"], r["canonical"]), set()).add(r["value"])
        assert r["canonical"] == unicodedata.normalize("NFC", r["value"].strip()).casefold()
    assert all(len(v) >= 2 for v in groups.values())


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    out = cp.approx_numeric_quantiles(spark, mid_dir).collect()
    con = duck(mid_dir)
    from incomelens.plans.sql_fragments import CLEAN_WHERE
    for r in out:
        c, q, v = r["column"], r["q"], r["value"]
        below, at_or_below, n = con.sql(
            f"SELECT count(*) FILTER (WHERE {c} < {v}), count(*) FILTER (WHERE {c} <= {v}), count({c}) "
            f"FROM census_train WHERE {CLEAN_WHERE}"
        ).fetchall()[0]
        assert below < (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (c, q, v)


def test_approx_distinct_within_error(spark, mid_dir):
    out = cp.approx_distinct_values(spark, mid_dir).collect()
    con = duck(mid_dir)
    assert out
    for r in out:
        exact = con.sql(f'SELECT count(DISTINCT "{r["column"]}") FROM {r["source"]}').fetchall()[0][0]
        if exact < 100:
            assert r["approx_distinct"] == exact
        else:
            assert abs(r["approx_distinct"] - exact) <= 0.05 * exact


def test_heavy_hitters(spark, mid_dir):
    out = {r["native_country"]: r["approx_n"] for r in cp.approx_heavy_hitter_countries(spark, mid_dir).collect()}
    con = duck(mid_dir)
    rows = con.sql(
        "SELECT native_country, count(*) FROM (SELECT native_country FROM census_train "
        "UNION ALL SELECT native_country FROM census_test) GROUP BY ALL"
    ).fetchall()
    total = sum(n for _, n in rows)
    for v, n in rows:
        if v is None:
            continue
        if n >= 0.01 * total:
            assert abs(out[v] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert v not in out


def test_explore_writes_its_side_reports(spark, mid_dir, tmp_out):
    cp.explore_census(spark, mid_dir, report_dir=f"{tmp_out}/profile").collect()
    parts = {p: spark.read.parquet(f"{tmp_out}/profile/{p}") for p in ("count", "preview", "crosstab", "class_counts")}
    rows = cp.clean_train(spark, mid_dir).count()
    assert parts["count"].first()["n"] == rows
    assert parts["preview"].count() == 50
    assert parts["crosstab"].groupBy().sum("n").first()[0] == rows
    assert parts["class_counts"].groupBy().sum("n").first()[0] == rows
