"""One spelling for every category: the vote against SQL, and its laws."""

from __future__ import annotations

import os

import pytest

from incomelens.operators.spellings import preferred_spellings, rewrite_spellings
from incomelens.plans import census_spellings as cs
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_unified_tables_match_sql_and_stay(spark, data_root, tmp_out, tables):
    source = os.path.join(data_root, tables)
    first = cs.unify_category_spellings(spark, source, tmp_out + "/once")
    assert_same(first, cs.UNIFY_CATEGORY_SPELLINGS_SQL, source)
    again = cs.unify_category_spellings(spark, tmp_out + "/once")
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()
    for name in cs.ROW_IDS:
        before, after = (spark.read.parquet(f"{d}/{name}.parquet") for d in (source, tmp_out + "/once"))
        rest = [c for c in before.columns if c not in cs.CATEGORY_COLUMNS]
        assert after.schema == before.schema
        assert before.select(rest).exceptAll(after.select(rest)).isEmpty()


def test_votes_count_all_tables_and_ties_go_to_the_smallest(spark):
    one = spark.createDataFrame([(" Male", 1), ("MALE", 2), ("MALE", 3), (None, 4), ("", 5), ("é", 6), ("É ", 7)], "sex string, id int")
    two = spark.createDataFrame([(" Male", 1), (" Male", 2), ("  ", 8)], "sex string, id int")
    preferred = preferred_spellings([one, two], ["sex"])
    assert {(r.value, r.preferred) for r in preferred.collect()} == {("MALE", " Male"), ("é", "É "), ("  ", "")}
    assert rewrite_spellings(one, preferred, ["sex"]).orderBy("id").collect() == [(" Male", 1), (" Male", 2), (" Male", 3), (None, 4), ("", 5), ("É ", 6), ("É ", 7)]
