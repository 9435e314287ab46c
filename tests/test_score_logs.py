"""Score-log jobs against reference SQL, plus AUC laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incomelens.operators import evaluation
from incomelens.plans import score_logs as sl
from tests.compare import assert_same, duck

CASES = [
    (sl.auc_by_model_split, sl.AUC_BY_MODEL_SPLIT_SQL),
    (sl.roc_curve_points, sl.ROC_CURVE_POINTS_SQL),
    (sl.confusion_matrix_by_model, sl.CONFUSION_MATRIX_BY_MODEL_SQL),
    (sl.calibration_by_decile, sl.CALIBRATION_BY_DECILE_SQL),
    (sl.log_loss_by_model, sl.LOG_LOSS_BY_MODEL_SQL),
    (sl.auc_by_sex_from_logs, sl.AUC_BY_SEX_FROM_LOGS_SQL),
    (sl.auc_by_area_from_logs, sl.AUC_BY_AREA_FROM_LOGS_SQL),
    (sl.latest_score_per_record, sl.LATEST_SCORE_PER_RECORD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql, mid_dir)


def test_approx_auc_close_to_exact(spark, mid_dir):
    approx = {(r[0], r[1]): r[3] for r in sl.approx_auc_by_model(spark, mid_dir).collect()}
    exact = {(r[0], r[1]): r[4] for r in sl.auc_by_model_split(spark, mid_dir).collect()}
    assert approx.keys() == exact.keys()
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.005


def _auc(spark, rows):
    df = spark.createDataFrame(rows, "score double, label double")
    return evaluation.grouped_auc(df, []).collect()[0]["auc"]


def test_auc_ties_count_half(spark):
    assert _auc(spark, [(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)]) == pytest.approx(0.875)


def test_auc_one_class(spark):
    assert _auc(spark, [(0.1, 1.0), (0.3, 1.0)]) == 1.0
    assert _auc(spark, [(0.1, 0.0), (0.3, 0.0)]) == 0.0


def test_auc_invariant_to_monotone_transform_and_partitioning(spark, mid_dir):
    s = sl.usable_scores(spark, mid_dir)
    base = {(r[0], r[1]): r[4] for r in evaluation.grouped_auc(s, ["model_name", "split"]).collect()}
    moved = s.withColumn("score", F.exp(F.col("score") * 3) - 7).repartition(3, "record_id")
    other = {(r[0], r[1]): r[4] for r in evaluation.grouped_auc(moved, ["model_name", "split"]).collect()}
    for k in base:
        assert other[k] == pytest.approx(base[k], abs=1e-12)


def test_auc_hot_group_split_over_partitions(spark):
    # One group spans many range partitions: compare against brute-force pair counting.
    import random
    rnd = random.Random(7)
    rows = [("hot", round(rnd.random(), 2), float(rnd.random() < 0.3)) for _ in range(3000)]
    rows += [("cold", round(rnd.random(), 2), float(rnd.random() < 0.5)) for _ in range(40)]
    df = spark.createDataFrame(rows, "g string, score double, label double").repartition(7)
    # Keep every range partition so the hot group really spans several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["g"]: r["auc"] for r in evaluation.grouped_auc(df, ["g"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g in ("hot", "cold"):
        pos = [s for gg, s, y in rows if gg == g and y == 1.0]
        neg = [s for gg, s, y in rows if gg == g and y == 0.0]
        u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[g] == pytest.approx(u / (len(pos) * len(neg)), abs=1e-12)


def test_usable_scores_counts(spark, mid_dir):
    n = duck(mid_dir).sql(f"SELECT count(*) FROM ({sl.USABLE_SCORES_SQL})").fetchall()[0][0]
    assert sl.usable_scores(spark, mid_dir).count() == n
