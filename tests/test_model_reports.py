"""Gains, standardized weights and score drift, checked by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from incomelens.operators import models
from incomelens.plans import arrivals as ar
from incomelens.plans import census_model as cm
from incomelens.plans.census_profile import clean_test, clean_train, labelled


@pytest.fixture(scope="module")
def model_path(spark, mid_dir):
    import tempfile
    path = tempfile.mkdtemp(prefix="incomelens-model-") + "/m"
    models.save_model(cm.train_model(spark, mid_dir), path)
    return path


def test_gains_cover_every_scored_row(spark, mid_dir, model_path):
    gains = sorted(cm.holdout_gains_by_decile(spark, mid_dir, model_path).collect(), key=lambda r: r["decile"])
    scored = models.score(models.load_model(model_path), labelled(clean_test(spark, mid_dir)),
                          keep=("label",)).collect()
    assert sum(r["n_rows"] for r in gains) == len(scored)
    assert sum(r["n_positive"] for r in gains) == sum(int(r["label"]) for r in scored)
    caps = [r["cumulative_capture"] for r in gains]
    assert caps == sorted(caps) and math.isclose(caps[-1], 1.0)
    assert 8 <= len(gains) <= 10
    means = [r["mean_probability"] for r in gains]
    assert means == sorted(means, reverse=True)


def test_standardized_weights_use_training_stddev(spark, mid_dir, model_path):
    out = cm.standardized_weights(spark, mid_dir, model_path).collect()
    X = np.array([r["features"] for r in cm.assemble_salary_features(spark, mid_dir).collect()])
    std = X.std(axis=0, ddof=1)
    for r in out:
        assert r["feature_stddev"] == pytest.approx(std[r["slot"]], rel=1e-9, abs=1e-12)
        assert r["standardized_weight"] == pytest.approx(r["weight"] * std[r["slot"]], rel=1e-9, abs=1e-12)
    sizes = [abs(r["standardized_weight"]) for r in sorted(out, key=lambda r: r["rank"])]
    assert sizes == sorted(sizes, reverse=True)


def test_score_drift_matches_brute_force(spark, mid_dir, model_path):
    out = ar.arrival_score_drift(spark, mid_dir, model_path).collect()
    model = models.load_model(model_path)

    def shares(df):
        p = np.array([r["probability"] for r in models.score(model, df, keep=()).collect()])
        b = np.minimum(np.floor(p * 10), 9).astype(int)
        return np.bincount(b, minlength=10) / len(p)

    t = shares(clean_train(spark, mid_dir))
    a = shares(ar.cleaning.clean_rows(ar.current_versions(ar.arrivals(spark, mid_dir))))
    tt, aa = np.maximum(t, 1e-6), np.maximum(a, 1e-6)
    present = (t > 0) | (a > 0)
    psi = float(((aa - tt) * np.log(aa / tt))[present].sum())
    assert all(r["psi"] == pytest.approx(psi, abs=1e-12) for r in out)
    assert len(out) == int(present.sum())
