"""One spelling for every category: a vote over several tables, and a rewrite of their rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incomelens.functions import canonical_text
from incomelens.operators.profiling import value_counts


def preferred_spellings(tables: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Spellings that another one replaces: (column, value, preferred).

    Values agree when they are equal after trimming white space, Unicode NFC and
    case folding. Of agreeing values the one with most rows over all ``tables``
    wins, ties going to the smallest by code point. Only distinct values leave
    the counting, and a value that wins has no row.
    """
    counts = reduce(DataFrame.unionByName, [value_counts(t, columns) for t in tables])
    votes = counts.groupBy("column", "value").agg(F.sum("n").alias("n")).withColumn("canonical", canonical_text("value"))
    best = votes.groupBy("column", "canonical").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("preferred"), F.count("*").alias("spellings"))
    return votes.join(best.where("spellings > 1"), ["column", "canonical"]).where("value <> preferred").select("column", "value", "preferred")


def rewrite_spellings(rows: DataFrame, preferred: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the values of ``columns`` by their preferred spelling; other columns, NULLs and the column order stay.

    ``preferred`` should come from a written table: Spark then knows its size and
    broadcasts it while it is small, so that the rows stay where they are.
    """
    out = rows
    for c in columns:
        own = preferred.where(F.col("column") == c).select(F.col("value").alias("_stored"), F.col("preferred").alias("_preferred"))
        out = out.join(own, out[c] == own["_stored"], "left").withColumn(c, F.coalesce("_preferred", c)).drop("_stored", "_preferred")
    return out.select(*rows.columns)
