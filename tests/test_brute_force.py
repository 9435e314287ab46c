"""Jobs without reference SQL, checked against brute-force computations."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
import pytest

from incomelens.functions import FEATURE_CATEGORY_COLUMNS, FEATURE_NUMERIC_COLUMNS
from incomelens.operators import cleaning, models
from incomelens.plans import arrivals as ar
from incomelens.plans import census_model as cm
from incomelens.plans import census_profile as cp
from incomelens.plans.sql_fragments import CLEAN_WHERE, LABEL_EXPR
from incomelens.streaming import arrivals as st
from tests.compare import duck


@pytest.fixture(scope="module")
def model_path(spark, mid_dir):
    import tempfile
    path = tempfile.mkdtemp(prefix="incomelens-model-") + "/m"
    models.save_model(cm.train_model(spark, mid_dir), path)
    return path


def _rank_auc(scores, labels) -> float:
    s = pd.Series(scores).rank(method="average").to_numpy()
    y = np.asarray(labels)
    p, n = y.sum(), len(y) - y.sum()
    if n == 0:
        return 1.0
    if p == 0:
        return 0.0
    return float((s[y == 1].sum() - p * (p + 1) / 2) / (p * n))


def test_windowed_counts_single_batch(spark, mid_dir, tmp_out):
    out = st.windowed_counts_with_watermark(spark, mid_dir, "6 hours", st.StreamOptions(out_dir=tmp_out + "/w"))
    got = {(r["area_code"], r["window_start"]): r["n_messages"] for r in out.collect()}
    rows = duck(mid_dir).sql("""
        WITH m AS (SELECT DISTINCT ON (arrival_id) * FROM census_arrivals),
        w AS (SELECT area_code, time_bucket(INTERVAL 1 HOUR, event_time AT TIME ZONE 'UTC') AS ws, arrival_id FROM m)
        SELECT area_code, ws, count(*) FROM w
        WHERE ws + INTERVAL 1 HOUR <= (SELECT max(event_time AT TIME ZONE 'UTC') FROM m) - INTERVAL 6 HOUR
        GROUP BY ALL
    """).fetchall()
    want = {(a, ws): n for a, ws, n in rows}
    assert got == want


def test_score_new_arrivals_scores_current_clean_versions(spark, mid_dir, model_path, tmp_out):
    got = {r["record_id"]: (r["arrival_id"], r["probability"])
           for r in ar.score_new_arrivals(spark, mid_dir, model_path, tmp_out + "/s").collect()}
    current = duck(mid_dir).sql(f"SELECT * FROM ({ar.CURRENT_ARRIVALS_SQL}) WHERE {CLEAN_WHERE}").df()
    model = models.load_model(model_path)
    vocab = {c: set(v) for c, v in zip(FEATURE_CATEGORY_COLUMNS, models.preparation_of(model).stages[0].labelsArray)}
    ok = np.ones(len(current), dtype=bool)
    for c in FEATURE_CATEGORY_COLUMNS:
        ok &= current[c].isin(vocab[c]).to_numpy()
    assert set(got) == set(current.record_id[ok])
    assert all(got[r][0] == a for r, a in zip(current.record_id[ok], current.arrival_id[ok]))
    assert all(0.0 <= p <= 1.0 for _, p in got.values())


def _features(df: pd.DataFrame, model) -> np.ndarray:
    labels = models.preparation_of(model).stages[0].labelsArray
    blocks = []
    for c, vocab in zip(FEATURE_CATEGORY_COLUMNS, labels):
        pos = {v: i for i, v in enumerate(vocab)}
        m = np.zeros((len(df), len(vocab) - 1))
        for row, v in enumerate(df[c]):
            if pos[v] < len(vocab) - 1:
                m[row, pos[v]] = 1.0
        blocks.append(m)
    blocks.append(df[list(FEATURE_NUMERIC_COLUMNS)].to_numpy(dtype=float))
    return np.hstack(blocks)


@pytest.fixture(scope="module")
def holdout(spark, mid_dir, model_path):
    model = models.load_model(model_path)
    df = duck(mid_dir).sql(
        f"SELECT *, {LABEL_EXPR} AS label FROM census_test WHERE {CLEAN_WHERE} AND ({LABEL_EXPR}) IS NOT NULL").df()
    labels = models.preparation_of(model).stages[0].labelsArray
    ok = np.ones(len(df), dtype=bool)
    for c, vocab in zip(FEATURE_CATEGORY_COLUMNS, labels):
        ok &= df[c].isin(set(vocab)).to_numpy()
    df = df[ok].reset_index(drop=True)
    lr = models.classifier_of(model)
    margin = lr.intercept + _features(df, model) @ np.array(models.unscaled_weights(models.scaler_of(model), lr))
    return df.assign(margin=margin)


def test_prepare_holdout_set_builds_the_same_vectors(spark, mid_dir, holdout):
    got = cm.prepare_holdout_set(spark, mid_dir).collect()
    assert len(got) == len(holdout)
    assert sorted(r["record_id"] for r in got) == sorted(holdout.record_id)


def test_holdout_auc_by_sex_brute_force(spark, mid_dir, model_path, holdout):
    got = {r["sex"]: (r["n_rows"], r["auc"]) for r in cm.holdout_auc_by_sex(spark, mid_dir, model_path).collect()}
    for sex, grp in holdout.groupby("sex"):
        n, auc = got[sex]
        assert n == len(grp)
        assert auc == pytest.approx(_rank_auc(grp.margin, grp.label), abs=1e-9)
    assert set(got) == set(holdout.sex)


def test_confusion_matrix_holdout_brute_force(spark, mid_dir, model_path, holdout):
    r = cm.confusion_matrix_holdout(spark, mid_dir, model_path).collect()[0]
    pred = (1 / (1 + np.exp(-holdout.margin))) > 0.5
    y = holdout.label == 1.0
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (
        int((pred & y).sum()), int((pred & ~y).sum()), int((~pred & ~y).sum()), int((~pred & y).sum()))


def test_scoring_margin_matches_weights(spark, mid_dir, model_path, holdout):
    got = {}
    for r in cm.score_holdout_rows(spark, mid_dir, model_path).collect():
        got.setdefault(r["record_id"], r["margin"])
    for rid, m in zip(holdout.record_id, holdout.margin):
        assert got[rid] == pytest.approx(m, rel=1e-9, abs=1e-9)


def test_spelling_variants_brute_force(spark, mid_dir):
    got = {(r["column"], r["value"]): (r["canonical"], r["n"]) for r in cp.spelling_variant_report(spark, mid_dir).collect()}
    df = duck(mid_dir).sql("SELECT * FROM census_train").df()
    want = {}
    for c in ("workclass", "education", "marital_status", "occupation", "relationship", "sex", "native_country"):
        counts = df[c].dropna().value_counts()
        canon = {v: unicodedata.normalize("NFC", v.strip()).casefold() for v in counts.index}
        spellings = pd.Series(canon).value_counts()
        for v, n in counts.items():
            if spellings[canon[v]] >= 2:
                want[(c, v)] = (canon[v], int(n))
    assert got == want


def test_cleaning_operators_on_hand_built_rows(spark):
    # Made-up rows covering NULL, padded, tab and double markers.
    rows = [(1, " ?", "a", "x"), (2, "?", "a", "x"), (3, "\t?", "a", "x"), (4, "??", "a", "x"),
            (5, None, "a", "x"), (6, " ", "a", "x"), (7, "ok", " ? ", "x"), (8, "ok", "a", None)]
    df = spark.createDataFrame(rows, "id int, workclass string, occupation string, native_country string")
    kept = sorted(r["id"] for r in cleaning.clean_rows(df).collect())
    assert kept == [3, 4, 6]
    bad = {r["id"]: r["bad_columns"] for r in cleaning.quarantine_rows(df).collect()}
    assert bad == {1: ["workclass"], 2: ["workclass"], 5: ["workclass"], 7: ["occupation"], 8: ["native_country"]}
    assert cleaning.clean_rows(cleaning.clean_rows(df)).count() == 3
