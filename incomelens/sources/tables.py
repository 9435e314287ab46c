"""Parquet table access.

Each table lives at ``<tables_dir>/<name>.parquet``. Reads are lazy, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CENSUS_TRAIN = "census_train"
CENSUS_TEST = "census_test"
CENSUS_ARRIVALS = "census_arrivals"
SCORED_RECORDS = "scored_records"
CENSUS_CSV_LINES = "census_csv_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))
