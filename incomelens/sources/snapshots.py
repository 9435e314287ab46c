"""Snapshot tables written once per streaming micro-batch.

A micro-batch ``n`` writes ``<table>/batch=<n>/`` with overwrite, so replaying
the batch after a restart rewrites the same folder with the same rows. The
current table is the newest folder that Spark committed (holds ``_SUCCESS``).
Folder listing goes through the Hadoop FileSystem of the path, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "batch="


def snapshot_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{batch_id:012d}"


def committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed snapshot, or None."""
    batches = committed_batches(spark, table_dir)
    if not batches:
        return None
    return spark.read.parquet(snapshot_path(table_dir, batches[-1]))


def write_snapshot(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(snapshot_path(table_dir, batch_id))


def read_all_batches(spark: SparkSession, table_dir: str, schema: StructType | str,
                     before: int | None = None) -> DataFrame:
    """Union of every committed per-batch folder (of batches before ``before`` when given)."""
    batches = [b for b in committed_batches(spark, table_dir) if before is None or b < before]
    if not batches:
        return spark.createDataFrame([], schema)
    folders = [snapshot_path(table_dir, b) for b in batches]
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*folders).drop("batch")


class MergedRuns:
    """A table that micro-batches are merged into without rewriting it each time.

    Every batch is a run of its own. Each eighth batch merges the last eight runs
    into one of the next level, each eighth of those into one of the level above,
    and so on. A row is hence rewritten once a level, and reading merges at most
    seven runs of each level, however many batches there were. ``merge`` turns the
    rows of several runs into those of one; it must not matter in which order or
    how often it is applied. Batches are numbered from 0 without gaps, as streams
    do; a replayed one writes its runs again.
    """

    def __init__(self, table_dir: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], width: int = 8) -> None:
        self.table_dir, self.schema, self.merge, self.width = table_dir.rstrip("/"), schema, merge, width

    def _level(self, level: int) -> str:
        return f"{self.table_dir}/level={level}"

    def _rows(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return self.merge(spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table."""
        write_snapshot(self.merge(batch), self._level(0), batch_id)
        level, run = 0, batch_id
        while run % self.width == self.width - 1:
            parts = [snapshot_path(self._level(level), i) for i in range(run - self.width + 1, run + 1)]
            level, run = level + 1, run // self.width
            write_snapshot(self._rows(batch.sparkSession, parts), self._level(level), run)

    def paths(self, spark: SparkSession) -> list[str]:
        """The fewest runs that hold all batches; where a merge was interrupted, the runs that it was to merge."""
        found, count, level = [], len(committed_batches(spark, self._level(0))), 0
        while count:
            above = set(committed_batches(spark, self._level(level + 1)))
            merged = {i for i in above if i < count // self.width}
            found += [snapshot_path(self._level(level), i) for i in range(count) if i // self.width not in merged and (level == 0 or i in own)]
            own, count, level = merged, count // self.width, level + 1
        return found

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of the table after the last batch."""
        return self._rows(spark, self.paths(spark))
