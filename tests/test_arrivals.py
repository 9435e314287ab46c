"""Arrival jobs, batch and streaming, against reference SQL; batching and restart laws."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from incomelens.operators import cleaning, models
from incomelens.plans import arrivals as ar
from incomelens.plans import census_model
from incomelens.streaming import arrivals as st
from tests.compare import assert_rows_close, assert_same


def test_current_arrivals_matches_sql(spark, mid_dir, tmp_out):
    assert_same(ar.current_arrivals(spark, mid_dir, table_dir=tmp_out + "/t"), ar.CURRENT_ARRIVALS_SQL, mid_dir)


@pytest.mark.parametrize("job,sql", [
    (ar.late_arrivals_report, ar.LATE_ARRIVALS_REPORT_SQL),
    (ar.arrival_correction_history, ar.ARRIVAL_CORRECTION_HISTORY_SQL),
    (ar.arrival_category_drift, ar.ARRIVAL_CATEGORY_DRIFT_SQL),
])
def test_batch_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql, mid_dir)


def test_streaming_validate_matches_sql(spark, mid_dir, tmp_out):
    out = st.streaming_validate_arrivals(spark, mid_dir, st.StreamOptions(out_dir=tmp_out + "/v"))
    assert_same(out, st.STREAMING_VALIDATE_ARRIVALS_SQL, mid_dir)


def test_streaming_counts_match_sql(spark, mid_dir, tmp_out):
    out = st.streaming_arrival_counts(spark, mid_dir, st.StreamOptions(out_dir=tmp_out + "/c"))
    assert_same(out, st.STREAMING_ARRIVAL_COUNTS_SQL, mid_dir)


@pytest.fixture(scope="module")
def model_path(spark, mid_dir):
    import tempfile
    path = tempfile.mkdtemp(prefix="incomelens-model-") + "/m"
    models.save_model(census_model.train_model(spark, mid_dir), path)
    return path


def test_streaming_scores_equal_batch_scores(spark, mid_dir, tmp_out, model_path):
    got = st.streaming_score_arrivals(spark, mid_dir, model_path, st.StreamOptions(out_dir=tmp_out + "/s"))
    msgs = cleaning.clean_rows(ar.distinct_messages(spark, mid_dir))
    want = models.score(models.load_model(model_path), msgs, keep=("arrival_id", "record_id")).select(
        "arrival_id", "record_id", "probability")
    assert_rows_close(got.collect(), want.collect())
    assert got.count() == got.select("arrival_id").distinct().count()
    counts = st.streaming_scored_counts_by_area(spark, mid_dir, model_path, st.StreamOptions(out_dir=tmp_out + "/a"))
    by_area = models.score(models.load_model(model_path), msgs, keep=("area_code",)).groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("probability").alias("mean_probability"),
        F.count(F.when(F.col("probability") > 0.5, 1)).alias("n_predicted_positive"))
    assert_rows_close(counts.collect(), by_area.collect())


def _split_arrivals(mid_dir: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(mid_dir, "census_arrivals.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_current_versions_independent_of_batching_and_restarts(spark, mid_dir, tmp_out):
    src = tmp_out + "/src"
    files = _split_arrivals(mid_dir, tmp_out + "/all", 4)
    os.makedirs(src)
    for p in files[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    opts = st.StreamOptions(out_dir=tmp_out + "/cur", max_files_per_trigger=1)
    st.streaming_current_arrivals(spark, mid_dir, opts, source_dir=src)
    for p in files[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    resumed = st.streaming_current_arrivals(spark, mid_dir, opts, source_dir=src)
    assert_same(resumed, ar.CURRENT_ARRIVALS_SQL, mid_dir)
    again = st.streaming_current_arrivals(spark, mid_dir, opts, source_dir=src)
    assert_rows_close(again.collect(), resumed.collect())


def test_validation_stream_restart_neither_loses_nor_repeats(spark, mid_dir, tmp_out):
    src = tmp_out + "/src2"
    files = _split_arrivals(mid_dir, tmp_out + "/all2", 3)
    os.makedirs(src)
    os.link(files[0], os.path.join(src, "a.parquet"))
    opts = st.StreamOptions(out_dir=tmp_out + "/val", max_files_per_trigger=1)
    st.streaming_validate_arrivals(spark, mid_dir, opts, source_dir=src)
    for i, p in enumerate(files[1:]):
        os.link(p, os.path.join(src, f"b{i}.parquet"))
    out = st.streaming_validate_arrivals(spark, mid_dir, opts, source_dir=src)
    assert_same(out, st.STREAMING_VALIDATE_ARRIVALS_SQL, mid_dir)


def _oldest_last(mid_dir, folder, n):
    """The arrivals by arrival time in ``n`` files, the oldest read last."""
    table = pq.read_table(os.path.join(mid_dir, "census_arrivals.parquet")).sort_by([("arrived_at", "descending")])
    os.makedirs(folder)
    step = -(-table.num_rows // n)
    for i in range(n):
        path = os.path.join(folder, f"{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize("job, sql", [
    (st.streaming_validate_arrivals, st.STREAMING_VALIDATE_ARRIVALS_SQL),
    (st.streaming_arrival_counts, st.STREAMING_ARRIVAL_COUNTS_SQL),
    (st.streaming_current_arrivals, ar.CURRENT_ARRIVALS_SQL),
])
def test_streams_keep_messages_however_late(spark, mid_dir, tmp_out, job, sql):
    _oldest_last(mid_dir, tmp_out + "/late", 4)
    opts = st.StreamOptions(out_dir=tmp_out + "/sink", max_files_per_trigger=1)
    assert_same(job(spark, mid_dir, opts, source_dir=tmp_out + "/late"), sql, mid_dir)


def test_current_arrivals_merges_into_the_table(spark, mid_dir, tmp_out):
    table = pq.read_table(os.path.join(mid_dir, "census_arrivals.parquet"))
    half = table.num_rows // 2
    for name, part in (("one", table.slice(half)), ("two", table.slice(0, half))):
        os.makedirs(os.path.join(tmp_out, name))
        pq.write_table(part, os.path.join(tmp_out, name, "census_arrivals.parquet"))
        merged = ar.current_arrivals(spark, os.path.join(tmp_out, name), table_dir=tmp_out + "/table")
    assert_same(merged, ar.CURRENT_ARRIVALS_SQL, mid_dir)
    again = ar.current_arrivals(spark, os.path.join(tmp_out, "one"), table_dir=tmp_out + "/table")
    assert_same(again, ar.CURRENT_ARRIVALS_SQL, mid_dir)
