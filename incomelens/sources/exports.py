"""Delimited survey exports: writing export files and reading them back as lines.

An export file is plain text: a header line naming the columns, then one
respondent per line. Spark's text reader does not report line numbers, so
``read_export_lines`` recovers them: rows of one file split arrive in file
order, so a row's number is the count of lines in earlier splits (and earlier
parts) of the same export plus its position within its split. The per-split
counts form a small table (one row per split), so no export is ever gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_export_files(lines: DataFrame, out_dir: str, single_file: bool = True) -> str:
    """Write each file_name's lines, in line_no order, under ``<out_dir>/file_name=<name>/``.

    ``lines`` has file_name, line_no, line; a repeated (file_name, line_no)
    is written once. With ``single_file`` each export is one text file (what
    a header-reading CSV scan needs), written by one task. Otherwise lines are
    range-partitioned on (file_name, line_no): a large export is written by
    many tasks as consecutive parts whose names sort in line order, and
    ``read_export_lines`` numbers them back across parts.
    """
    unique = lines.dropDuplicates(["file_name", "line_no"])
    if single_file:
        laid_out = unique.repartition("file_name")
    else:
        n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        laid_out = unique.repartitionByRange(n, "file_name", "line_no")
    (
        laid_out.sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .text(out_dir, lineSep="\n")
    )
    return out_dir


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export files under ``path`` as (file_name, line_no, line), numbering from 1.

    Only a line feed ends a line; carriage returns stay in it.
    """
    raw = spark.read.schema("value string, file_name string").text(path, lineSep="\n").select(
        F.col("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    # Parts of one export sort in line order by name (shorter names first,
    # so part numbers past the zero padding still order numerically).
    w = (
        Window.partitionBy("file_name")
        .orderBy(F.length("_path"), "_path", "_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return raw.join(offsets.drop("file_name"), on=["_path", "_block"], how="inner").select(
        "file_name",
        (F.col("_before") + (F.col("_id") - F.col("_first")) + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )
