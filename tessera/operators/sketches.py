"""Frequent items of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, support: float) -> DataFrame:
    """word, n_approx for items making up at least ``support`` of all rows.

    Items are counted exactly: each task sums its own items first, so a frequent
    item moves as one row per task.  The total is one row.
    """
    counts = df.groupBy(F.col(col).cast("string").alias("word")).agg(F.count(F.lit(1)).alias("n_approx"))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    return (counts.join(F.broadcast(total), F.col("n_approx") >= support * F.col("total"))
                  .select("word", "n_approx"))
