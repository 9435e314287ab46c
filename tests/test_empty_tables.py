"""Reports over survey tables without rows."""

from __future__ import annotations

import os

from incomelens.plans import census_profile as cp


def test_empty_tables_have_a_quarantine_and_a_profile(spark, small_dir, tmp_out):
    for name in ("census_train", "census_test"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).where("false").write.parquet(f"{tmp_out}/{name}.parquet")
    assert cp.quarantine_marker_rows(spark, tmp_out, tmp_out + "/clean").count() == 0
    rows = cp.column_quality_profile(spark, tmp_out).collect()
    assert len(rows) == 2 * len(cp.STRING_PROFILE_COLUMNS) and {tuple(r)[2:] for r in rows} == {(0, 0, 0, 0)}
