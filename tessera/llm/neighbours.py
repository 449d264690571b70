"""Nearest neighbours with vantage-point trees, one per shard.

Vectors go to the nearest of at most ``MAX_PIVOTS`` pivots; a cell with more than ``SHARD_ROWS`` vectors is dealt
over several shards.  Each shard's tree splits its vectors at the median distance from a
vantage point.  A query first searches the shards of its own cell, which
bounds the distance of its k-th neighbour, and then only those cells and branches that
the triangle inequality cannot rule out.  ``factor`` multiplies that inequality's lower
bounds: 1 gives exact results, more prunes harder and may miss neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import run_bounds, whole_runs
from tessera.session import scratch_path, table_path, write_state

MAX_PIVOTS = 4096
SHARD_ROWS = 4096
QUERY_ROWS = 512
LEAF_ROWS = 48


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Every row of a against every row of b, from the differences, so that equal vectors tie exactly."""
    out = np.empty((len(a), len(b)))
    for start in range(0, len(a), 64):
        out[start:start + 64] = np.sqrt(((a[start:start + 64, None] - b[None]) ** 2).sum(axis=2))
    return out


def plant(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order a shard as an implicit tree: vantage point, inner half, outer half, and so on down to leaves.

    The third array has each vantage point's median distance at its own place.
    """
    order, medians = np.argsort(ids, kind="stable"), np.zeros(len(ids))
    open_ranges = [(0, len(ids))]
    while open_ranges:
        start, stop = open_ranges.pop()
        if stop - start <= LEAF_ROWS:
            continue
        away = _distances(vectors[order[start:start + 1]], vectors[order[start + 1:stop]])[0]
        half = len(away) // 2
        split = np.argpartition(away, half)
        medians[start] = away[split[half]]
        order[start + 1:stop] = order[start + 1:stop][split]
        open_ranges += [(start + 1, start + 1 + half), (start + 1 + half, stop)]
    return ids[order], vectors[order], medians


class _Search:
    """The k nearest rows of one tree for a block of queries."""

    def __init__(self, tree: tuple[np.ndarray, np.ndarray, np.ndarray], own: np.ndarray, queries: np.ndarray, reach: np.ndarray, k: int, factor: float):
        self.ids, self.vectors, self.medians = tree
        self.own, self.queries, self.factor = own, queries, factor
        self.reach = reach.copy()
        self.near = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(0, len(self.ids), np.arange(len(queries)))

    def offer(self, at: np.ndarray, start: int, stop: int, away: np.ndarray) -> None:
        ids = np.broadcast_to(self.ids[start:stop], away.shape)
        away = np.where(ids == self.own[at][:, None], np.inf, away)
        near, found = np.hstack([self.near[at], away]), np.hstack([self.found[at], np.where(np.isinf(away), np.iinfo(np.int64).max, ids)])
        order = np.lexsort([found, near], axis=1)[:, :self.near.shape[1]]
        self.near[at] = np.take_along_axis(near, order, 1)
        self.found[at] = np.take_along_axis(found, order, 1)
        self.reach[at] = np.minimum(self.reach[at], self.near[at, -1])

    def visit(self, start: int, stop: int, at: np.ndarray) -> None:
        if not len(at) or start == stop:
            return
        if stop - start <= LEAF_ROWS:
            self.offer(at, start, stop, _distances(self.queries[at], self.vectors[start:stop]))
            return
        away = _distances(self.queries[at], self.vectors[start:start + 1])
        self.offer(at, start, start + 1, away)
        gap, middle = away[:, 0] - self.medians[start], start + 1 + (stop - start - 1) // 2
        inner, outer = (start + 1, middle), (middle, stop)
        self.visit(*inner, at[gap < 0])
        self.visit(*outer, at[gap >= 0])
        open_still = self.factor * np.abs(gap) <= self.reach[at] * (1 + 1e-12)
        self.visit(*outer, at[(gap < 0) & open_still])
        self.visit(*inner, at[(gap >= 0) & open_still])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, factor: float = 1.0) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's ``k`` nearest other vectors.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Rows without an id, and vectors that are null, all
    zero, hold null or non-finite components, or differ in length from most others take no
    part.  Of several rows with one id the least vector counts.  Ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "neighbours")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null")
            .where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    write_state(rows, f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    result = "query_id long, rank int, vec_id long, score double"
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == lengths["length"])

    n_pivots = min(MAX_PIVOTS, -(-lengths["count"] // SHARD_ROWS))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).toPandas()
    pivots = spark.sparkContext.broadcast(np.stack(chosen["vector"].to_numpy()).astype(np.float64))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distances(_matrix(batch.column("vector")), pivots.value)
                cell = np.argmin(away, axis=1)
                yield pa.record_batch({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "cell": pa.array(cell), "away": pa.array(away[np.arange(len(cell)), cell])})

    write_state(rows.mapInArrow(place, "vec_id long, vector array<double>, cell long, away double"), f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    cells = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards")).toPandas()
    radius = np.full(n_pivots, -np.inf)
    radius[cells["cell"]] = cells["radius"]
    shards = F.broadcast(spark.createDataFrame(cells[["cell", "shards"]], "cell long, shards long"))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "shard"):
            keys = table.column("shard").to_numpy()
            bounds = run_bounds(keys)
            for start, stop in zip(bounds[:-1], bounds[1:]):
                part = table.slice(start, stop - start)
                ids, ordered, medians = plant(part.column("vec_id").to_numpy(), _matrix(part.column("vector")))
                yield pa.record_batch({"shard": pa.array([keys[start]]), "cell": pa.array([part.column("cell")[0].as_py()]),
                                       "ids": pa.array([ids.tobytes()]), "points": pa.array([ordered.tobytes()]), "medians": pa.array([medians.tobytes()])})

    shard = F.col("cell") * (1 << 32) + F.pmod(F.xxhash64("vec_id"), F.col("shards"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    trees = (placed.join(shards, "cell").select(shard.alias("shard"), "cell", "vec_id", "vector")
             .repartition(n_parts, "shard").sortWithinPartitions("shard")
             .mapInArrow(build, "shard long, cell long, ids binary, points binary, medians binary"))
    write_state(trees, f"{path}/trees")
    trees = spark.read.parquet(f"{path}/trees")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                tree = ids, np.frombuffer(row["points"], np.float64).reshape(len(ids), -1), np.frombuffer(row["medians"], np.float64)
                asked = row["asked"]
                own = np.array([x["vec_id"] for x in asked])
                s = _Search(tree, own, np.array([x["vector"] for x in asked]), np.array([x["reach"] for x in asked]), k, factor)
                hit = np.isfinite(s.near)
                yield pa.record_batch({"query_id": pa.array(np.repeat(own, hit.sum(axis=1))), "vec_id": pa.array(s.found[hit]), "score": pa.array(s.near[hit])})

    def ask(queries: DataFrame) -> DataFrame:
        """Search each query (vec_id, vector, reach, cell) in all shards of the cell, in blocks."""
        # A part has about QUERY_ROWS queries of a shard, whatever the number of queries.
        part = F.pmod(F.xxhash64("vec_id"), F.lit(n_query_parts))
        blocks = (queries.join(trees.select("cell", "shard"), "cell").groupBy("shard", part.alias("part"))
                  .agg(F.collect_list(F.struct("vec_id", "vector", "reach")).alias("asked")))
        return blocks.join(trees.drop("cell"), "shard").mapInArrow(search, "query_id long, vec_id long, score double")

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    queries = placed.where(is_query)
    n_query_parts = -(-max(1, queries.count()) // QUERY_ROWS)
    write_state(best(ask(queries.select("vec_id", "vector", F.lit(float("inf")).alias("reach"), "cell"))), f"{path}/home")
    home = spark.read.parquet(f"{path}/home")

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other cells that may hold a neighbour nearer than the k-th so far."""
        for batch in batches:
            if batch.num_rows:
                reach, cell = batch.column("reach").to_numpy(), batch.column("cell").to_numpy()
                bound = factor * (_distances(_matrix(batch.column("vector")), pivots.value) - radius)
                may = bound <= reach[:, None] * (1 + 1e-12)
                may[np.arange(len(cell)), cell] = False
                at, to = np.nonzero(may & np.isfinite(radius))
                yield pa.record_batch({"vec_id": batch.column("vec_id").take(pa.array(at)), "vector": batch.column("vector").take(pa.array(at)),
                                       "reach": pa.array(reach[at]), "cell": pa.array(to)})

    kth = home.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reach"))
    routed = (queries.join(kth, "vec_id", "left").select("vec_id", "vector", F.coalesce("reach", F.lit(float("inf"))).alias("reach"), "cell")
              .mapInArrow(route, "vec_id long, vector array<double>, reach double, cell long"))
    return best(home.drop("rank").unionByName(ask(routed))).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 100 == 0)
