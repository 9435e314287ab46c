"""Repair of category spellings across the survey tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.functions import CATEGORY_COLUMNS
from incomelens.operators.spellings import preferred_spellings, rewrite_spellings
from incomelens.session import scratch_path
from incomelens.sources.tables import CENSUS_ARRIVALS, CENSUS_TEST, CENSUS_TRAIN, read_table, table_path

ROW_IDS = {CENSUS_TRAIN: "record_id", CENSUS_TEST: "record_id", CENSUS_ARRIVALS: "arrival_id"}


def unify_category_spellings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every category one spelling in the training, holdout and arrival tables.

    Variants such as "Male" beside " MALE" split vocabularies and leave rows that
    a classifier can't score. Each table is written to ``out_dir`` under its own
    name, its other columns unchanged, so that every job can read that folder
    instead. Returns the rewritten columns of all rows: source, id, and the
    category columns. Running the job on its own output changes nothing.
    """
    out_dir = out_dir or scratch_path(spark, "one-spelling")
    tables = {name: read_table(spark, tables_dir, name) for name in ROW_IDS}
    votes, path = preferred_spellings(list(tables.values()), CATEGORY_COLUMNS), scratch_path(spark, "preferred-spellings")
    votes.write.parquet(path)
    preferred = spark.read.schema(votes.schema).parquet(path)
    found = []
    for name, rows in tables.items():
        rewrite_spellings(rows, preferred, CATEGORY_COLUMNS).write.parquet(table_path(out_dir, name))
        written = spark.read.schema(rows.schema).parquet(table_path(out_dir, name))
        found.append(written.select(F.lit(name).alias("source"), F.col(ROW_IDS[name]).alias("id"), *CATEGORY_COLUMNS))
    return reduce(DataFrame.unionByName, found)


_LISTED = ", ".join(CATEGORY_COLUMNS)
_ALL_ROWS = " UNION ALL ".join(f"SELECT '{name}' AS source, {key} AS id, {_LISTED} FROM {name}" for name, key in ROW_IDS.items())
_PREFERRED = "".join(f" LEFT JOIN preferred p{i} ON p{i}.\"column\" = '{c}' AND p{i}.value = r.{c}" for i, c in enumerate(CATEGORY_COLUMNS))
UNIFY_CATEGORY_SPELLINGS_SQL = f"""
WITH rows AS ({_ALL_ROWS}),
votes AS (
  SELECT "column", value, lower(nfc_normalize(regexp_replace(value, '^\\s+|\\s+$', '', 'g'))) AS canonical, count(*) AS n
  FROM (UNPIVOT (SELECT {_LISTED} FROM rows) ON {_LISTED} INTO NAME "column" VALUE value) GROUP BY ALL
),
preferred AS (SELECT "column", value, first_value(value) OVER (PARTITION BY "column", canonical ORDER BY n DESC, value) AS best FROM votes)
SELECT r.source, r.id, {", ".join(f"p{i}.best AS {c}" for i, c in enumerate(CATEGORY_COLUMNS))}
FROM rows r{_PREFERRED}
"""
