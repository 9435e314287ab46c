"""Recalibration, intervals and approximate AUC against plain computations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from incomelens.operators import calibration, evaluation
from incomelens.plans import score_logs as sl
from tests.compare import assert_same


def _isotonic(points):
    """Fitted value of each distinct score, by the largest over lower bounds of the smallest mean over upper bounds."""
    scores = sorted({s for s, _ in points})
    n = np.array([sum(x == s for x, _ in points) for s in scores], float)
    y = np.array([sum(label for x, label in points if x == s) for s in scores], float)
    mean = lambda a, b: y[a : b + 1].sum() / n[a : b + 1].sum()
    k = range(len(scores))
    return scores, [max(min(mean(a, b) for b in k if b >= i) for a in k if a <= i) for i in k]


@pytest.mark.parametrize("ranges", [1, 7])
def test_calibration_matches_a_plain_solution(spark, ranges):
    """One large run, a small one, one whose rates fall throughout, and one without training rows."""
    draw = random.Random(3)
    rows = [("large", s / 40, float(draw.random() < s / 60)) for s in (draw.randrange(40) for _ in range(1500))]
    rows += [("small", 0.4, 1.0), ("small", 0.2, 0.0)]
    rows += [("falls", s / 50, float(s < 25)) for s in range(50)]
    asked = [(run, x / 90) for run in ("large", "small", "falls", "none") for x in range(-5, 100)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pools = calibration.isotonic_pools(spark.createDataFrame(rows, "run string, score double, label double"), ["run"], ranges=ranges)
        found = {(r.run, r.score): r.calibrated for r in calibration.calibrated_scores(spark.createDataFrame(asked, "run string, score double"), pools, ["run"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {}
    for run in ("large", "small", "falls"):
        scores, fitted = _isotonic([(s, y) for name, s, y in rows if name == run])
        want |= {(run, s): np.interp(s, scores, fitted) for name, s in asked if name == run}
    assert found == pytest.approx(want, abs=1e-12)


def test_recalibrated_log(spark, mid_dir):
    rows = sl.recalibrate_logged_scores(spark, mid_dir).toPandas()
    log = sl.usable_scores(spark, mid_dir).toPandas()
    assert rows.score_id.is_unique and set(log[log.split == "test"].score_id) <= set(rows.score_id)
    for run, own in rows.groupby("model_name"):
        train = log[(log.model_name == run) & (log.split == "train")]
        scores, fitted = np.unique(train.score), own.sort_values("score").calibrated
        assert (np.diff(fitted) >= -1e-12).all()
        assert scores.size and fitted.between(0, 1).all()


def test_jobs_match_sql(spark, small_dir, mid_dir):
    assert_same(sl.score_log_auc_ci(spark, small_dir), sl.SCORE_LOG_AUC_CI_SQL, small_dir)
    assert_same(sl.choose_score_threshold(spark, mid_dir), sl.CHOOSE_SCORE_THRESHOLD_SQL, mid_dir)


def test_interval_needs_two_of_each_class(spark):
    rows = [("one", 0.5, 1.0), ("one", 0.1, 0.0), ("one", 0.2, 0.0), ("all", 0.5, 1.0), ("apart", 0.1, 0.0), ("apart", 0.2, 0.0), ("apart", 0.8, 1.0), ("apart", 0.9, 1.0)]
    found = {r.g: (r.auc, r.std_error) for r in evaluation.auc_intervals(spark.createDataFrame(rows, "g string, score double, label double"), ["g"]).collect()}
    assert found == {"one": (1.0, None), "all": (1.0, None), "apart": (1.0, 0.0)}


def test_approximate_auc_wherever_scores_lie(spark):
    """Scores packed near 0, near 1 and around one value, a value that most rows share, and few positives."""
    draw = np.random.default_rng(2)
    rows = []
    for name, at, width in (("zero", 0, 1e-5), ("one", 1, -1e-6), ("middle", 0.3, 1e-9), ("wide", 0, 1)):
        label = draw.random(4000) < 0.2
        rows += [(name, float(at + width * abs(x)), float(y)) for x, y in zip(draw.random(4000) + 0.4 * label, label)]
    rows += [("shared", 0.5, 0.0)] * 3960 + [("shared", 0.5 + i / 1000, 1.0) for i in range(1, 41)]
    table = spark.createDataFrame(rows, "g string, score double, label double").repartition(4)
    exact = {r.g: r.auc for r in evaluation.grouped_auc(table, ["g"]).collect()}
    found = {r.g: r.auc_approx for r in evaluation.approx_grouped_auc(table, ["g"]).collect()}
    assert found == pytest.approx(exact, abs=0.005)
