"""Property tests: exact AUC against pair counting, latest-version merge laws."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from incomelens.operators import dedup, evaluation

GROUPS = st.sampled_from(["a", "b", "c"])
SCORES = st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5001, 0.9, 1.0])
ROWS = st.lists(st.tuples(GROUPS, SCORES, st.sampled_from([0.0, 1.0])), min_size=1, max_size=60)


def _pairs_auc(rows, g):
    pos = [s for gg, s, y in rows if gg == g and y == 1.0]
    neg = [s for gg, s, y in rows if gg == g and y == 0.0]
    if not neg:
        return 1.0
    if not pos:
        return 0.0
    u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return u / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_grouped_auc_equals_pair_counting(spark, rows):
    df = spark.createDataFrame(rows, "g string, score double, label double").repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["g"]: (r["n_rows"], r["n_positive"], r["auc"])
               for r in evaluation.grouped_auc(df, ["g"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g in {r[0] for r in rows}:
        n, p, auc = got[g]
        assert n == sum(1 for r in rows if r[0] == g)
        assert p == sum(1 for r in rows if r[0] == g and r[2] == 1.0)
        assert abs(auc - _pairs_auc(rows, g)) < 1e-12


BASE = datetime.datetime(2026, 1, 1)
MESSAGES = st.lists(
    st.tuples(st.integers(1, 5), st.integers(0, 3), st.integers(0, 99)),
    min_size=1, max_size=30, unique_by=lambda m: (m[1], m[0] * 1000 + m[2]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(msgs=MESSAGES, cut=st.integers(0, 30))
def test_latest_merge_is_batch_and_order_independent(spark, msgs, cut):
    # Made-up messages: (record, hours after BASE, payload); arrival ids are unique.
    rows = [(i, rec, BASE + datetime.timedelta(hours=h), payload) for i, (rec, h, payload) in enumerate(msgs)]
    schema = "arrival_id long, record_id long, arrived_at timestamp, payload int"
    whole = dedup.latest_per_key(spark.createDataFrame(rows, schema), ["record_id"], ["arrived_at", "arrival_id"])
    first = spark.createDataFrame(rows[cut:], schema)
    second = spark.createDataFrame(rows[:cut], schema)
    merged = dedup.merge_latest(dedup.merge_latest(None, first, ["record_id"], ["arrived_at", "arrival_id"]),
                                second, ["record_id"], ["arrived_at", "arrival_id"])
    again = dedup.merge_latest(merged, second, ["record_id"], ["arrived_at", "arrival_id"])
    expect = sorted(tuple(r) for r in whole.collect())
    assert sorted(tuple(r) for r in merged.collect()) == expect
    assert sorted(tuple(r) for r in again.collect()) == expect
