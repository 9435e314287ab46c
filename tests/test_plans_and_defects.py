"""Physical-plan properties of core jobs, and the effect of refitting vocabularies."""

from __future__ import annotations

import os

import pytest

from incomelens.functions import is_missing, salary_label
from incomelens.plans import census_model as cm
from incomelens.plans import census_profile as cp
from incomelens.plans import score_logs as sl


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cp.clean_rows, cp.label_rate_by_area, cm.assemble_salary_features,
                                 cm.score_holdout_rows, sl.confusion_matrix_by_model])
def test_no_python_evaluation_in_core_jobs(spark, mid_dir, job):
    plan = _plan(job(spark, mid_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [cm.encode_columns, cm.assemble_salary_features, cm.prepare_holdout_set])
def test_cleaning_trims_spaces_the_short_way(spark, mid_dir, job):
    """Trimming a given set of characters compares and copies character by character."""
    assert "Some( )" not in _plan(job(spark, mid_dir))


@pytest.mark.parametrize("job", [cm.assemble_salary_features, cm.prepare_holdout_set])
def test_labels_need_no_regular_expression(spark, mid_dir, job):
    assert "regexp" not in _plan(job(spark, mid_dir))


def test_labels_and_markers_allow_for_spaces_only(spark):
    labels = {">50K": 1.0, "  >50K. ": 1.0, " <=50K": 0.0, "<=50K.": 0.0, ">50K..": None, ">50K .": None, "\t>50K": None,
              ">50K.\n": None, "\u00a0<=50K": None, ".": None, "": None, None: None}
    rows = spark.createDataFrame([(s,) for s in labels], "salary string")
    assert {r[0]: r[1] for r in rows.select("salary", salary_label("salary")).collect()} == labels
    missing = {"?": True, "  ? ": True, None: True, "\t?": False, "?\n": False, "\u00a0?": False, "??": False, "": False}
    rows = spark.createDataFrame([(s,) for s in missing], "workclass string")
    assert {r[0]: r[1] for r in rows.select("workclass", is_missing("workclass")).collect()} == missing


def test_cleaning_reaches_the_scan(spark, mid_dir):
    plan = _plan(cp.label_rate_by_area(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(workclass), IsNotNull(occupation), IsNotNull(native_country)]" in plan
    assert "ReadSchema: struct<area_code:string,workclass:string,occupation:string,native_country:string," \
           "salary:string>" in plan


CENSUS_DDL = (
    "record_id bigint, area_code string, age int, workclass string, fnlwgt bigint, education string, "
    "education_num int, marital_status string, occupation string, relationship string, sex string, "
    "capital_gain int, capital_loss int, hours_per_week int, native_country string, salary string"
)


def _rows(start: int, n: int, workclass_cycle: list[str], seed: int):
    import random
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        wc = workclass_cycle[i % len(workclass_cycle)]
        age = rnd.randint(20, 70)
        hours = rnd.randint(10, 70)
        signal = (wc == "A") * 2.0 + (age - 45) / 10 + rnd.gauss(0, 1)
        two = "x" if i % 3 else "y"
        out.append((start + i, "D-1", age, wc, 1, "E", 9, "M" + two, "O" + two, "R" + two, "S" + two, 0, 0,
                    hours, "C", ">50K" if signal > 1.0 else "<=50K"))
    return out


def test_refitting_on_holdout_reorders_weights(spark, tmp_out):
    # Made-up tables: "A" is the commonest workclass in training but the
    # rarest in the holdout, so a refitted vocabulary moves the weights.
    folder = os.path.join(tmp_out, "tables")
    train = _rows(0, 600, ["A", "A", "A", "B", "B", "C"], 1)
    test = _rows(10_000, 600, ["C", "C", "C", "B", "B", "A"], 2)
    spark.createDataFrame(train, CENSUS_DDL).write.parquet(os.path.join(folder, "census_train.parquet"))
    spark.createDataFrame(test, CENSUS_DDL).write.parquet(os.path.join(folder, "census_test.parquet"))
    out = {r["split"]: r for r in cm.evaluate_refit_on_test(spark, folder).collect()}
    assert out["train"]["n_rows"] == out["test"]["n_rows"] == 600
    assert out["test"]["auc"] < out["train"]["auc"] - 0.05
