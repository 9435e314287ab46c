"""Feature preparation, training, persistence and scoring jobs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from incomelens.operators import features, models
from incomelens.plans import census_model as cm
from tests.compare import assert_same
from tests.solver import solve

CASES = [
    (cm.index_salary_labels, cm.INDEX_SALARY_LABELS_SQL),
    (cm.category_vocabulary, cm.CATEGORY_VOCABULARY_SQL),
    (cm.category_index, cm.CATEGORY_INDEX_SQL),
    (cm.encode_workclass, cm.ENCODE_WORKCLASS_SQL),
    (cm.feature_layout, cm.FEATURE_LAYOUT_SQL),
    (cm.unseen_category_rows, cm.UNSEEN_CATEGORY_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql, mid_dir)


@pytest.fixture(scope="module")
def prepared(spark, mid_dir):
    rows = cm.assemble_salary_features(spark, mid_dir).collect()
    X = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    return X, y


def test_vocabulary_matches_string_indexer(spark, mid_dir):
    from incomelens.plans.census_profile import clean_train
    idx = features.fit_indexer(clean_train(spark, mid_dir), ["workclass", "sex"])
    vocab = cm.category_vocabulary(spark, mid_dir)
    for c, labels in zip(["workclass", "sex"], idx.labelsArray):
        got = [r["value"] for r in vocab.where(F.col("column") == c).orderBy("idx").collect()]
        assert got == list(labels)


def test_encode_columns_blocks(spark, mid_dir):
    vocab = {(r["column"]): 0 for r in cm.category_vocabulary(spark, mid_dir).collect()}
    sizes = cm.category_vocabulary(spark, mid_dir).groupBy("column").count().collect()
    width = {r["column"]: r["count"] - 1 for r in sizes}
    out = cm.encode_columns(spark, mid_dir)
    bad = out.where(
        (F.size("onehot") != F.element_at(F.create_map(*[x for c, w in width.items() for x in (F.lit(c), F.lit(w))]),
                                          F.col("column")))
        | (F.aggregate("onehot", F.lit(0.0), lambda a, x: a + x) > 1.0)
    ).count()
    assert bad == 0 and set(vocab) == set(width)


def test_features_width_and_label(prepared, spark, mid_dir):
    X, y = prepared
    assert X.shape[1] == cm.feature_layout(spark, mid_dir).count()
    assert set(np.unique(y)) == {0.0, 1.0}


def test_converged_weights_match_independent_solver(spark, mid_dir, prepared):
    X, y = prepared
    b, w = solve(X, y, 0.01)
    got = {r["slot"]: r["weight"] for r in cm.fit_converged_model(spark, mid_dir).collect()}
    expected = {-1: b, **{i: float(v) for i, v in enumerate(w)}}
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-4, abs_tol=1e-6), (k, got[k], v)


def test_train_salary_model_weights_and_save(spark, mid_dir, prepared, tmp_out):
    X, y = prepared
    b, w = solve(X, y, 0.01)
    path = tmp_out + "/model"
    got = {r["slot"]: r["weight"] for r in cm.train_salary_model(spark, mid_dir, model_path=path).collect()}
    expected = {-1: b, **{i: float(v) for i, v in enumerate(w)}}
    for k, v in expected.items():
        assert abs(got[k] - v) <= max(0.01 * abs(v), 1e-4), (k, got[k], v)
    with pytest.raises(Exception):
        cm.train_salary_model(spark, mid_dir, model_path=path)
    cm.train_salary_model(spark, mid_dir, model_path=path, overwrite=True)


def test_regularization_path_shrinks(spark, mid_dir, prepared):
    X, y = prepared
    out = cm.regularization_path(spark, mid_dir).collect()
    for r_val in (0.01, 1.0):
        b, w = solve(X, y, r_val)
        got = {r["slot"]: r["weight"] for r in out if r["reg_param"] == r_val}
        assert math.isclose(got[-1], b, rel_tol=1e-4, abs_tol=1e-6)
        for i, v in enumerate(w):
            assert math.isclose(got[i], float(v), rel_tol=1e-4, abs_tol=1e-6)
    norms = {rp: sum(r["weight"] ** 2 for r in out if r["reg_param"] == rp and r["slot"] >= 0)
             for rp in (0.01, 0.1, 1.0)}
    assert norms[0.01] > norms[0.1] > norms[1.0]


def test_score_and_roundtrip(spark, mid_dir, prepared):
    scored = cm.score_holdout_rows(spark, mid_dir)
    bad = scored.where(
        (F.abs(F.col("probability") - 1 / (1 + F.exp(-F.col("margin")))) > 1e-12)
        | (F.col("prediction") != F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    ).count()
    assert bad == 0
    rt = cm.model_roundtrip(spark, mid_dir)
    assert rt.count() == scored.count()
    assert rt.where(F.col("probability_saved") != F.col("probability_loaded")).count() == 0


def test_holdout_metrics_consistent(spark, mid_dir):
    ev = {r["split"]: r for r in cm.evaluate_saved_model(spark, mid_dir).collect()}
    by_sex = cm.holdout_auc_by_sex(spark, mid_dir).collect()
    cm_row = cm.confusion_matrix_holdout(spark, mid_dir).collect()[0]
    assert sum(r["n_rows"] for r in by_sex) == ev["test"]["n_rows"] == cm_row["n_rows"]
    assert cm_row["tp"] + cm_row["fp"] + cm_row["tn"] + cm_row["fn"] == cm_row["n_rows"]
    assert 0.5 < ev["test"]["auc"] <= 1.0 and 0.5 < ev["train"]["auc"] <= 1.0


def test_single_category_column_fails(spark):
    df = spark.createDataFrame([("a",), ("a",)], "k string")
    idx = features.fit_indexer(df, ["k"])
    with pytest.raises(Exception):
        features.fit_encoder(idx.transform(df), ["k"]).transform(idx.transform(df)).collect()


def test_frequency_ties_order_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "k string")
    idx = features.fit_indexer(df, ["k"], handle_invalid="skip")
    assert list(idx.labelsArray[0]) == ["c", "a", "b"]


def test_dropped_category_is_all_zero(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "k string")
    idx = features.fit_indexer(df, ["k"])
    enc = features.fit_encoder(idx.transform(df), ["k"]).transform(idx.transform(df))
    got = {r["k"]: r["v"] for r in enc.select("k", features.as_array("k_onehot").alias("v")).collect()}
    assert got == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}


def test_an_empty_string_is_a_category(spark, mid_dir, tmp_out):
    """A table with "" in workclass is encoded, trains, saves, loads and scores, and reports name the value."""
    from incomelens.plans.census_profile import clean_train, labelled
    rows = clean_train(spark, mid_dir).limit(3000).withColumn("workclass", F.when(F.col("record_id") % 3 == 0, "").otherwise(F.col("workclass"))).checkpoint()
    indexed = features.fit_indexer(rows, ["workclass"]).transform(rows)
    assert features.fit_encoder(indexed, ["workclass"]).transform(indexed).select("workclass_onehot").count() == rows.count()
    model = models.fit_classifier(rows, labelled(rows), models.TrainParams.early_stop())
    models.save_model(model, tmp_out + "/model")
    scored = models.score(models.load_model(tmp_out + "/model"), rows)
    assert scored.count() == rows.count()
    assert "workclass=" in {name for _, name, _ in models.coefficients(model)}


def test_wrong_width_scoring_fails(spark, mid_dir):
    model = cm.train_model(spark, mid_dir)
    from pyspark.ml.linalg import Vectors
    one = spark.createDataFrame([(Vectors.dense([1.0]),)], ["features"])
    with pytest.raises(Exception):
        models.classifier_of(model).transform(one).collect()


def test_compressed_training_reaches_the_same_minimiser(spark, mid_dir, prepared):
    from incomelens.plans.census_profile import clean_train, labelled
    X, y = prepared
    b, w = solve(X, y, 0.1)
    clean = clean_train(spark, mid_dir)
    model = models.fit_classifier(clean, labelled(clean), models.TrainParams.converged(0.1, compress=True))
    got = {s: wt for s, _, wt in models.coefficients(model)}
    assert math.isclose(got[-1], b, rel_tol=1e-4, abs_tol=1e-6)
    for i, v in enumerate(w):
        assert math.isclose(got[i], float(v), rel_tol=1e-4, abs_tol=1e-6), (i, got[i], v)


def test_compressed_rows_keep_row_counts(spark):
    df = spark.createDataFrame(
        [("a", "x", "r", "m", "s", 30, 9, 40, 1.0)] * 3 + [("b", "x", "r", "m", "s", 31, 9, 40, 0.0)],
        "workclass string, occupation string, relationship string, marital_status string, sex string, "
        "age int, education_num int, hours_per_week int, label double")
    rows = {r["workclass"]: r["row_count"] for r in models.compress_rows(df).collect()}
    assert rows == {"a": 3.0, "b": 1.0}
