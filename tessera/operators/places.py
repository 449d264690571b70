"""Where chosen items stand in each user's own ranking of the items they have not rated.

A user's ranking is the ranking of all items without those the user rated.  So an item's place is its
place among all items, less the rated ones before it; no user's candidates are ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def rated_before(chosen: DataFrame, rated: DataFrame, order: Column) -> DataFrame:
    """``chosen`` with ``before``: how many of the user's ``rated`` rows come strictly before the row in ``order``.

    Both need ``user_id`` and the columns of ``order``; ``rated`` rows must have those of ``chosen`` or get nulls.
    """
    both = chosen.withColumn("_rated", F.lit(0)).unionByName(rated.withColumn("_rated", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy("user_id").orderBy(order, "_rated").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("before", F.sum("_rated").over(so_far)).where("_rated = 0").drop("_rated")


def _blocks(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows packed into arrays of at most ``BLOCK``, one column for each of ``columns``."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                yield pd.DataFrame({c: [np.stack(frame[c].iloc[at:at + BLOCK].to_numpy()).ravel()] for c in columns})

    types = {"features": "array<double>", "score": "array<double>"}
    return rows.select(*columns).mapInPandas(pack, ", ".join(f"{c} {types.get(c, 'array<long>')}" for c in columns))


def items_above(scored: DataFrame, items: DataFrame) -> DataFrame:
    """row, above: how many of all ``items`` score higher with the row's user than the row's own ``score``.

    ``scored`` has ``row``, ``features`` (the user's) and ``score``, the products added in order as ``recommend.dot`` does;
    ``items`` has ``features``.  Blocks of rows meet blocks of items, so memory is bounded at any number of either.
    """
    ours = _blocks(scored, ["row", "features", "score"])
    pairs = ours.crossJoin(_blocks(items, ["features"]).select(F.col("features").alias("items")))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame.itertuples():
                users = np.reshape(block.features, (len(block.row), -1))
                others = np.reshape(block.items, (-1, users.shape[1]))
                above = np.empty(len(users), np.int64)
                for at in range(0, len(users), 256):
                    totals = np.zeros((len(users[at:at + 256]), len(others)))
                    for mine, theirs in zip(users[at:at + 256].T, others.T):
                        totals += mine[:, None] * theirs
                    above[at:at + 256] = (totals > block.score[at:at + 256, None]).sum(axis=1)
                yield pd.DataFrame({"row": block.row, "above": above})

    return pairs.mapInPandas(count, "row LONG, above LONG").groupBy("row").agg(F.sum("above").alias("above"))
