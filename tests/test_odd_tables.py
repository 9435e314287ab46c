"""Every job that has reference SQL, run on the small tables with NULLs,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from incomelens.plans import arrivals as ar
from incomelens.plans import census_exports as ce
from incomelens.streaming import arrivals as st
from tests.compare import assert_same


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_writing_jobs_on_odd_tables(spark, odd_dir, tmp_out):
    from incomelens.plans import census_profile as cp
    assert_same(cp.quarantine_marker_rows(spark, odd_dir, out_dir=tmp_out + "/q"),
                cp.QUARANTINE_MARKER_ROWS_SQL, odd_dir)
    assert_same(ce.csv_malformed_lines(spark, odd_dir, out_dir=tmp_out + "/m"), ce.CSV_MALFORMED_LINES_SQL, odd_dir)
    assert_same(ce.load_census_exports(spark, odd_dir, work_dir=tmp_out + "/w"), ce.LOAD_CENSUS_EXPORTS_SQL, odd_dir)
    assert_same(ar.current_arrivals(spark, odd_dir, table_dir=tmp_out + "/c"), ar.CURRENT_ARRIVALS_SQL, odd_dir)
    assert_same(st.streaming_validate_arrivals(spark, odd_dir, st.StreamOptions(out_dir=tmp_out + "/v")),
                st.STREAMING_VALIDATE_ARRIVALS_SQL, odd_dir)
    assert_same(st.streaming_arrival_counts(spark, odd_dir, st.StreamOptions(out_dir=tmp_out + "/s")),
                st.STREAMING_ARRIVAL_COUNTS_SQL, odd_dir)
