"""Lloyd's k-means for many independent models at once.

A *model* is identified by key columns (a point file, or a point file and
a k).  Points carry those keys, a point id ``pid`` and ``vec``
(ARRAY<DOUBLE>).  All models advance together, so one Spark job per pass
serves every file however many there are.

Per pass:

* the centroids of all models of a file travel as one row, joined to the file's
  blocks on the model keys that the points carry (the planner broadcasts that
  table while it is small and otherwise shuffles it, with AQE splitting a hot
  file's partitions);
* the points are packed into blocks once, and a block finds the nearest centroids
  of all its points with array arithmetic; ties go to the lower cluster;
* a block yields one row per (model, cluster) with its size, coordinate sums and
  cost, and one aggregation adds these up.

Between passes only per-model state is kept: it is written under the
shared checkpoint folder after every pass, so a stopped run resumes from
its last finished pass and no lineage grows across passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path, write_state

from tessera.functions.vectors import sq_dist


def seed_order(seed: int | Column, pid: Column) -> Column:
    """Lower-case hex MD5 of '<seed>:<pid>' - a reproducible pseudo-random order."""
    return F.md5(F.concat(F.lit(seed).cast("string"), F.lit(":"), pid.cast("string")))


def sample_seeds(points: DataFrame, keys: list[str], k: Column, seed: int | Column = 1,
                 k_max: int | None = None) -> DataFrame:
    """keys, cluster, pid, centroid: the first k distinct vectors in seed order.

    Points are ordered by (MD5 of '<seed>:<pid>', pid); the first point of
    each distinct vector represents it, and the first k representatives
    become clusters 0..k-1.  Models with fewer than k distinct vectors get
    no seeds.  ``k`` is a column (per-model k); ``k_max`` bounds it so the
    per-model selection is planned as a partial top-k before the shuffle.
    """
    ordered = points.withColumn("_h", seed_order(seed, F.col("pid"))).withColumn("_k", k)
    firsts = (ordered.groupBy(*keys, "vec")
                     .agg(F.min(F.struct("_h", "pid")).alias("_first"), F.first("_k").alias("_k")))
    w = Window.partitionBy(*keys).orderBy(F.col("_first._h"), F.col("_first.pid"))
    if k_max is None:
        k_max = int(points.select(k.alias("_k")).agg(F.max("_k")).first()[0] or 0)
    counts = firsts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nd"))
    top = (firsts.withColumn("_r", F.row_number().over(w))
                 .where(F.col("_r") <= k_max)
                 .where(F.col("_r") <= F.col("_k")))
    top = top.join(counts, keys).where(F.col("_nd") >= F.col("_k"))
    return top.select(*keys, (F.col("_r") - 1).cast("int").alias("cluster"),
                      F.col("_first.pid").alias("pid"), F.col("vec").alias("centroid"))


def _centroid_arrays(centroids: DataFrame, keys: list[str]) -> DataFrame:
    return centroids.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("cluster", "centroid"))).alias("_cs"))


def shared_keys(points: DataFrame, keys: list[str]) -> list[str]:
    """The model keys that the points carry; models that differ in the others share their points."""
    return [key for key in keys if key in points.columns]


def assign(points: DataFrame, centroids: DataFrame, keys: list[str]) -> DataFrame:
    """Add cluster (nearest centroid, ties to the lower cluster) and sq_dist.

    Points that lack some of ``keys`` give one row for each model that shares them.
    """
    cs = _centroid_arrays(centroids, keys)
    best = F.array_min(F.transform(
        "_cs", lambda c: F.struct(sq_dist(F.col("vec"), c["centroid"]).alias("d"),
                                  c["cluster"].alias("cluster"))))
    out = points.join(cs, shared_keys(points, keys)).withColumn("_best", best)
    return (out.withColumn("cluster", F.col("_best.cluster"))
               .withColumn("sq_dist", F.col("_best.d"))
               .drop("_cs", "_best"))


def all_distances(points: DataFrame, centroids: DataFrame, keys: list[str]) -> DataFrame:
    """keys, pid, cluster, sq_dist for every point and every centroid of its model."""
    cs = _centroid_arrays(centroids, keys)
    out = points.join(cs, keys).select(*keys, "pid", "vec", F.explode("_cs").alias("_c"))
    return out.select(*keys, "pid", F.col("_c.cluster").alias("cluster"),
                      sq_dist(F.col("vec"), F.col("_c.centroid")).alias("sq_dist"))


def cluster_sums(assigned: DataFrame, keys: list[str], width: int) -> DataFrame:
    """keys, cluster, size, cost, mean: one row per non-empty cluster.

    Coordinate sums are ``width`` scalar sums (elements past a model's own
    width are null and dropped), so the aggregation buffer is fixed-width
    and combined map-side.
    """
    sums = [F.sum(F.get(F.col("vec"), i)).alias(f"_s{i}") for i in range(width)]
    agg = assigned.groupBy(*keys, "cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("sq_dist").alias("cost"),
        F.max(F.size("vec")).alias("_w"), *sums)
    mean = F.slice(F.array(*[F.col(f"_s{i}") / F.col("size") for i in range(width)]), 1, F.col("_w"))
    return agg.select(*keys, "cluster", "size", "cost", mean.alias("mean"))


BLOCK_POINTS = 1024


def packed(points: DataFrame, shared: list[str]) -> DataFrame:
    """shared, vecs: the points that have the same ``shared`` keys, in blocks of about ``BLOCK_POINTS``."""
    blocks = points.groupBy(*shared).agg(F.ceil(F.count(F.lit(1)) / BLOCK_POINTS).alias("_blocks"))
    return (points.join(blocks, shared).withColumn("_block", F.pmod(F.xxhash64("pid"), "_blocks"))
                  .groupBy(*shared, "_block").agg(F.collect_list("vec").alias("vecs")).drop("_block"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _sq_dists(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of every row of x to every row of y."""
    apart = np.zeros((len(x), len(y)))
    for d in range(x.shape[1]):
        apart += (x[:, d, None] - y[:, d]) ** 2
    return apart


def _block_sums(shared: list[str], others: list[str]):
    """A function for ``mapInArrow``: size, cost and coordinate sums of each cluster of each model, block by block."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                x, models = _matrix(batch["vecs"][i].values), batch["models"][i].values
                arrays = models.field("centroids")
                at_model, clusters, sizes, costs, totals = [], [], [], [], []
                for m in range(len(models)):
                    own = arrays[m].values
                    c = _matrix(own.field("centroid"))
                    apart = _sq_dists(x, c)
                    near = apart.argmin(axis=1)
                    size = np.bincount(near, minlength=len(c))
                    cost = np.bincount(near, apart[np.arange(len(x)), near], len(c))
                    total = np.stack([np.bincount(near, x[:, d], len(c)) for d in range(x.shape[1])], axis=1)
                    used = np.flatnonzero(size)
                    at_model += [m] * len(used)
                    clusters.append(own.field("cluster").take(pa.array(used)))
                    sizes.append(size[used])
                    costs.append(cost[used])
                    totals.extend(total[used])
                yield pa.record_batch(
                    [pa.repeat(batch[key][i], len(at_model)) for key in shared]
                    + [models.field(key).take(pa.array(at_model)) for key in others]
                    + [pa.concat_arrays(clusters), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(costs)), pa.array(totals, pa.list_(pa.float64()))],
                    names=[*shared, *others, "cluster", "size", "cost", "total"])

    return sums


def nearest_sums(blocks: DataFrame, centroids: DataFrame, keys: list[str], width: int) -> DataFrame:
    """What ``cluster_sums`` gives for the points of ``blocks`` (see ``packed``) assigned to their nearest centroids."""
    shared = shared_keys(blocks, keys)
    others = [key for key in keys if key not in shared]
    models = _centroid_arrays(centroids, keys).groupBy(*shared).agg(
        F.collect_list(F.struct(*others, F.col("_cs").alias("centroids"))).alias("models"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in centroids.select(*shared, *others, "cluster").schema
                      ) + ", size long, cost double, total array<double>"
    parts = blocks.join(models, shared).mapInArrow(_block_sums(shared, others), kinds)
    totals = [F.sum(F.get("total", i)).alias(f"_s{i}") for i in range(width)]
    agg = parts.groupBy(*keys, "cluster").agg(F.sum("size").alias("size"), F.sum("cost").alias("cost"), F.max(F.size("total")).alias("_w"), *totals)
    mean = F.slice(F.array(*[F.col(f"_s{i}") / F.col("size") for i in range(width)]).cast("array<double>"), 1, F.col("_w"))
    return agg.select(*keys, "cluster", "size", "cost", mean.alias("mean"))


def update(centroids: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
    """keys, cluster, centroid (old), new_centroid, size, cluster_cost.

    Empty clusters keep their centroid, with size and cost 0.
    """
    j = centroids.join(sums.select(*keys, "cluster", "size", "mean", "cost"), keys + ["cluster"], "left")
    return j.select(*keys, "cluster", "centroid",
                    F.coalesce(F.col("mean"), F.col("centroid")).alias("new_centroid"),
                    F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
                    F.coalesce(F.col("cost"), F.lit(0.0)).alias("cluster_cost"))


def vector_width(points: DataFrame) -> int:
    """The widest vector (a single scalar, used to lay out the coordinate sums)."""
    return int(points.agg(F.max(F.size("vec"))).first()[0] or 0)


def lloyd(points: DataFrame, seeds: DataFrame, keys: list[str], state_dir: str,
          max_iter: int = 20, tol: float = 1e-12) -> DataFrame:
    """keys, cluster, centroid, size, cost, passes after Lloyd's iterations.

    Pass i assigns the points to C_i (C_0 = seeds) and computes C_{i+1}.
    A model stops after pass ``max_iter`` or once C_{i+1} moved at most
    ``tol`` from C_i in summed squared distance; it then reports C_i with
    that pass's sizes and cost.  ``state_dir`` holds one folder per pass;
    if earlier passes are there (a stopped run), the loop resumes after
    the last complete one.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    spark = points.sparkSession
    width = vector_width(points)
    blocks = packed(points, shared_keys(points, keys)).persist()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def done_marker(i: int) -> bool:
        path = hadoop.Path(f"{state_dir}/pass_{i:03d}/_COMPLETE")
        return path.getFileSystem(conf).exists(path)

    def mark_done(i: int) -> None:
        path = hadoop.Path(f"{state_dir}/pass_{i:03d}/_COMPLETE")
        path.getFileSystem(conf).create(path, True).close()

    def state_path(i: int) -> str:
        return f"{state_dir}/pass_{i:03d}/state"

    def next_centroids(i: int) -> DataFrame:
        return (spark.read.parquet(state_path(i)).where(~F.col("_stop"))
                     .select(*keys, "cluster", F.col("new_centroid").alias("centroid")))

    start = 1
    active = seeds.select(*keys, "cluster", "centroid")
    for i in range(max_iter, 0, -1):
        if done_marker(i):
            start = i + 1
            active = next_centroids(i)
            break
    last = start - 1
    for i in range(start, max_iter + 1):
        if i > 1 and active.isEmpty():
            break
        sums = nearest_sums(blocks, active, keys, width)
        upd = update(active, sums, keys)
        # Per-model totals over the model's k centroid rows (a small window).
        model = Window.partitionBy(*keys)
        state = (upd.withColumn("_shift", F.sum(sq_dist(F.col("centroid"), F.col("new_centroid"))).over(model))
                    .withColumn("cost", F.sum("cluster_cost").over(model))
                    .drop("cluster_cost")
                    .withColumn("passes", F.lit(i))
                    .withColumn("_stop", (F.col("_shift") <= tol) | F.lit(i == max_iter)))
        write_state(state, state_path(i))
        mark_done(i)
        last = i
        active = next_centroids(i)
    paths = [state_path(i) for i in range(1, last + 1)]
    finished = (spark.read.parquet(*paths).where("_stop")
                     .select(*keys, "cluster", "centroid", "size", "cost", "passes"))
    blocks.unpersist()
    return finished


def _block_silhouettes(shared: list[str], others: list[str]):
    """A function for ``mapInArrow``: number and summed silhouettes of a block's points for each model."""
    def silhouettes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                x, models = _matrix(batch["vecs"][i].values), batch["models"][i].values
                at, arrays, totals = np.arange(len(x)), models.field("clusters"), []
                for m in range(len(models)):
                    own = arrays[m].values
                    near = _sq_dists(x, _matrix(own.field("centroid"))).argmin(axis=1)
                    size = own.field("size").to_numpy()
                    apart = _sq_dists(x, _matrix(own.field("mean"))) + own.field("spread").to_numpy()
                    n, within = size[near], apart[at, near]
                    apart[at, near] = apart[:, size == 0] = np.inf
                    a, b = within * n / np.maximum(n - 1, 1), apart.min(axis=1)
                    most = np.maximum(a, b)
                    counts = (n > 1) & (most > 0) & np.isfinite(b)
                    totals.append(float(((b - a)[counts] / most[counts]).sum()))
                yield pa.record_batch(
                    [pa.repeat(batch[key][i], len(models)) for key in shared] + [models.field(key) for key in others]
                    + [pa.repeat(len(x), len(models)), pa.array(totals, pa.float64())], names=[*shared, *others, "n", "total"])

    return silhouettes


def mean_silhouette(points: DataFrame, centroids: DataFrame, keys: list[str]) -> DataFrame:
    """keys, silhouette: the mean silhouette of all points of a model, by squared distance.

    The mean squared distance from a point to a cluster is its squared distance to the cluster's
    mean plus the cluster's own mean squared spread, so no pair of points is ever formed.
    A point alone in its cluster counts as 0.
    """
    spark, shared = points.sparkSession, shared_keys(points, keys)
    others = [key for key in keys if key not in shared]
    path = scratch_path(spark, "silhouette")
    write_state(packed(points, shared), path)
    blocks, centroids = spark.read.parquet(path), centroids.select(*keys, "cluster", "centroid")
    sums = nearest_sums(blocks, centroids, keys, vector_width(points))
    spread = F.greatest(F.lit(0.0), F.col("cost") / F.col("size") - sq_dist(F.col("centroid"), F.col("mean")))
    # Empty clusters are only there to keep the places of the others.
    cluster = F.struct("cluster", "centroid", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("mean", "centroid").alias("mean"),
                       F.coalesce(spread, F.lit(0.0)).alias("spread"))
    models = (centroids.join(sums, [*keys, "cluster"], "left").groupBy(*keys).agg(F.array_sort(F.collect_list(cluster)).alias("clusters"))
                       .groupBy(*shared).agg(F.collect_list(F.struct(*others, "clusters")).alias("models")))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in centroids.select(*shared, *others).schema) + ", n long, total double"
    parts = blocks.join(models, shared).mapInArrow(_block_silhouettes(shared, others), kinds)
    return parts.groupBy(*keys).agg((F.sum("total") / F.sum("n")).alias("silhouette"))
