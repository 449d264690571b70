"""Ordering operators: gapless indexes, top-k overall and per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_global_index(df: DataFrame, order: list[Column], idx_col: str = "idx",
                      num_partitions: int | None = None) -> DataFrame:
    """Add a gapless 0-based index following ``order``, without a single-task window.

    The rows are range-partitioned and sorted on ``order``; each row's id
    from ``monotonically_increasing_id`` then encodes its partition and its
    position inside it.  The sorted table is checkpointed to the shared
    checkpoint folder so the sampled range boundaries (and therefore the
    ids) stay fixed if a task is recomputed.  The per-partition row counts
    (one row per partition, so their size is bounded by the partition
    count) give each partition's starting offset.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _ROW_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"))
    mask = (1 << _ROW_BITS) - 1
    out = tagged.join(F.broadcast(offsets), "_part")
    return (out.withColumn(idx_col, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(mask)))
               .drop("_part", "_mid", "_offset"))


def with_group_index(df: DataFrame, group: list[str], order: list[Column], idx_col: str = "idx") -> DataFrame:
    """Gapless 0-based index within each group, in ``order``; a large group is sorted by many tasks."""
    indexed = with_global_index(df, [F.col(g) for g in group] + order, idx_col)
    starts = indexed.groupBy(*group).agg(F.min(idx_col).alias("_start"))
    return indexed.join(starts, group).withColumn(idx_col, F.col(idx_col) - F.col("_start")).drop("_start")


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition
    keeps its own k best rows, so only k rows per partition move.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their rank.

    The ``row_number() <= k`` filter is planned with a partial
    WindowGroupLimit before the shuffle, so a hot group contributes at most
    k rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))
