"""Tables that micro-batches are merged into."""

from __future__ import annotations

from pyspark.sql import functions as F

from incomelens.sources import snapshots


def test_merged_runs_are_right_after_every_batch(spark, tmp_out):
    batches = [[(k, i * 10 + k) for k in range(i % 3, 4)] for i in range(7)]
    table = snapshots.MergedRuns(tmp_out + "/runs", spark.createDataFrame([], "k int, v long").schema, lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), width=2)
    assert table.read(spark).count() == 0
    want = {}
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, table.schema)
        table.add(batch, i)
        want |= dict(rows)
        assert dict(table.read(spark).collect()) == want
        assert len(table.paths(spark)) == bin(i + 1).count("1")
    table.add(batch, 6)
    assert dict(table.read(spark).collect()) == want
    # A stop after the batch was written and before it was merged.
    snapshots.write_snapshot(spark.createDataFrame([(0, 99)], table.schema), tmp_out + "/runs/level=0", 7)
    assert dict(table.read(spark).collect()) == want | {0: 99}
