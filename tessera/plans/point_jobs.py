"""Jobs over point files: parsing, profiles, distances, k-means and linkage.

Points are the valid lines of ``point_lines`` (one current row per
(dataset_id, line_no), exactly ``datasets.dims`` finite decimals), with
``line_no`` as the point id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import sq_dist, sq_dist_unrolled
from tessera.operators import kmeans as KM
from tessera.operators.closest import closest_pairs
from tessera.operators.dendrogram import cut_labels, faithfulness, layout
from tessera.operators.indexing import top_k_per_group, with_global_index
from tessera.operators.linkage import average_linkage
from tessera.operators.pairs import grouped_pairs
from tessera.operators.seeding import spread_seeds
from tessera.plans.sql_fragments import POINTS
from tessera.session import scratch_path, write_state
from tessera.sources import points as P
from tessera.sources.tables import read_table, write_parsed

KEY = ["dataset_id"]
K_LIMIT = 10


def datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "datasets")


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = P.current_point_lines(read_table(spark, tables_dir, "point_lines"))
    return P.parse_points(lines, datasets(spark, tables_dir))


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, pid (= line_no), line_no, dims, k_hint, vec of the valid points."""
    return _valid(parsed(spark, tables_dir))


def _valid(lines: DataFrame) -> DataFrame:
    return (lines.where("valid")
            .select("dataset_id", F.col("line_no").alias("pid"), "line_no", "dims", "k_hint", "vec"))


def seeds(pts: DataFrame, k: Column | None = None, seed: int = 1) -> DataFrame:
    k = F.col("k_hint") if k is None else k
    return KM.sample_seeds(pts.where(F.col("k_hint").isNotNull()), KEY, k, seed,
                           k_max=None)


# --- parsing and profiles --------------------------------------------------

def parse_point_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """dataset_id, line_no, valid, vec per distinct line.

    Written once partitioned by ``valid``: ``valid=true`` is the points
    table and ``valid=false`` the quarantine (dataset, line number and the
    raw line).  Bad lines never fail the job.
    """
    out_dir = out_dir or scratch_path(spark, "parsed_points")
    lines = parsed(spark, tables_dir).select("dataset_id", "line_no", "line", "vec", "valid")
    return write_parsed(lines, out_dir).select("dataset_id", "line_no", "valid", "vec")


PARSE_POINT_LINES_SQL = "WITH " + POINTS + """
SELECT dataset_id, line_no, COALESCE(valid, false) AS valid,
       CASE WHEN valid THEN [CAST(x AS DOUBLE) for x in f_] END AS vec
FROM checked_points
UNION ALL
SELECT c.dataset_id, c.line_no, false, NULL FROM cur_points c
WHERE c.dataset_id NOT IN (SELECT dataset_id FROM datasets)"""


def point_file_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: rows, distinct lines, valid, invalid and repeated-vector lines."""
    raw = read_table(spark, tables_dir, "point_lines")
    n_rows = raw.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"))
    p = parsed(spark, tables_dir)
    lines = p.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                        F.count_if("valid").alias("n_valid"),
                                        F.count_if(~F.col("valid")).alias("n_invalid"))
    per_vec = (p.where("valid").groupBy("dataset_id", "vec").agg(F.count(F.lit(1)).alias("c"))
                .groupBy("dataset_id").agg(F.sum(F.col("c") - 1).cast("bigint").alias("n_repeated")))
    return (n_rows.join(lines, KEY).join(per_vec, KEY, "left")
                  .select("dataset_id", "n_rows", "n_lines", "n_valid", "n_invalid",
                          F.coalesce("n_repeated", F.lit(0).cast("bigint")).alias("n_repeated")))


POINT_FILE_VALIDATION_REPORT_SQL = "WITH " + POINTS + """,
nr AS (SELECT dataset_id, count(*)::BIGINT AS n_rows FROM point_lines GROUP BY 1),
nl AS (SELECT c.dataset_id, count(*)::BIGINT AS n_lines,
              count(*) FILTER (WHERE k.valid)::BIGINT AS n_valid,
              count(*) FILTER (WHERE k.valid IS NOT TRUE)::BIGINT AS n_invalid
       FROM cur_points c LEFT JOIN checked_points k USING (dataset_id, line_no) GROUP BY 1),
rp AS (SELECT dataset_id, (count(*) - count(DISTINCT vec))::BIGINT AS n_repeated FROM points GROUP BY 1)
SELECT dataset_id, n_rows, n_lines, n_valid, n_invalid, COALESCE(n_repeated, 0)::BIGINT AS n_repeated
FROM nr JOIN nl USING (dataset_id) LEFT JOIN rp USING (dataset_id)"""


def point_index_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, line_no, idx: gapless 0-based index of valid points per file.

    A global index over (dataset_id, line_no) - range partitioned, so a
    hot file is spread over many tasks - minus the first index of each
    file (one row per file).
    """
    pts = points(spark, tables_dir).select("dataset_id", "line_no")
    g = with_global_index(pts, [F.col("dataset_id"), F.col("line_no")], "_gi")
    first = g.groupBy("dataset_id").agg(F.min("_gi").alias("_g0"))
    return g.join(first, KEY).select("dataset_id", "line_no", (F.col("_gi") - F.col("_g0")).alias("idx"))


POINT_INDEX_BY_LINE_SQL = "WITH " + POINTS + """
SELECT dataset_id, line_no, row_number() OVER (PARTITION BY dataset_id ORDER BY line_no) - 1 AS idx
FROM points"""


def point_dimension_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, dim, n, sum, mean, min, max per coordinate of the valid points."""
    pts = points(spark, tables_dir)
    coords = pts.select("dataset_id", F.posexplode("vec").alias("dim", "x"))
    return coords.groupBy("dataset_id", F.col("dim").cast("int").alias("dim")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sum"), F.avg("x").alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"))


POINT_DIMENSION_STATS_SQL = "WITH " + POINTS + """,
coords AS (SELECT dataset_id, unnest(range(len(vec)))::INTEGER AS dim, unnest(vec) AS x FROM points)
SELECT dataset_id, dim, count(*)::BIGINT AS n, sum(x) AS sum, avg(x) AS mean, min(x) AS min, max(x) AS max
FROM coords GROUP BY 1, 2"""


def write_point_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """dataset_id, line_no, text of each valid point, also written as one text folder per file."""
    pts = points(spark, tables_dir)
    P.write_point_files(pts, out_dir or scratch_path(spark, "point_files"))
    return P.point_text(pts)


# --- pairwise distances ----------------------------------------------------

def _pairs(pts: DataFrame, cond) -> DataFrame:
    return grouped_pairs(pts.withColumnRenamed("line_no", "line"), KEY, ["line", "vec"]).where(cond)


def pairwise_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, line_a < line_b, dist: the condensed distance matrix of each file."""
    pts = points(spark, tables_dir)
    width = KM.vector_width(pts)
    pr = _pairs(pts, F.col("line_a") < F.col("line_b"))
    return pr.select("dataset_id", "line_a", "line_b",
                     F.sqrt(sq_dist_unrolled(F.col("vec_a"), F.col("vec_b"), width)).alias("dist"))


PAIRWISE_DISTANCES_SQL = "WITH " + POINTS + """
SELECT a.dataset_id, a.line_no AS line_a, b.line_no AS line_b,
       sqrt(list_sum([(z[1] - z[2]) * (z[1] - z[2]) for z in list_zip(a.vec, b.vec)])) AS dist
FROM points a JOIN points b ON a.dataset_id = b.dataset_id AND a.line_no < b.line_no"""


def pairwise_sq_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, line_a, line_b, sq_dist for pairs with vec_a < vec_b (coordinate order)."""
    pts = points(spark, tables_dir)
    width = KM.vector_width(pts)
    pr = _pairs(pts, F.col("vec_a") < F.col("vec_b"))
    return pr.select("dataset_id", "line_a", "line_b",
                     sq_dist_unrolled(F.col("vec_a"), F.col("vec_b"), width).alias("sq_dist"))


PAIRWISE_SQ_DISTANCES_SQL = "WITH " + POINTS + """
SELECT a.dataset_id, a.line_no AS line_a, b.line_no AS line_b,
       list_sum([(z[1] - z[2]) * (z[1] - z[2]) for z in list_zip(a.vec, b.vec)]) AS sq_dist
FROM points a JOIN points b ON a.dataset_id = b.dataset_id AND a.vec < b.vec"""


def closest_point_pairs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """dataset_id, rank, line_a, line_b, dist: each file's n closest pairs, exactly.

    Uses the bucketed search of ``tessera.operators.closest``: repeated
    vectors are collapsed, only nearby vectors are paired, and a per-file
    bound proves no closer pair was skipped.
    """
    pts = points(spark, tables_dir).select("dataset_id", "pid", "vec")
    top = closest_pairs(pts, KEY, n)
    return top.select("dataset_id", "rank", F.col("a").alias("line_a"), F.col("b").alias("line_b"), "dist")


CLOSEST_POINT_PAIRS_SQL = "WITH " + POINTS + """,
pr AS (SELECT a.dataset_id, a.line_no AS line_a, b.line_no AS line_b,
              sqrt(list_sum([(z[1] - z[2]) * (z[1] - z[2]) for z in list_zip(a.vec, b.vec)])) AS dist
       FROM points a JOIN points b ON a.dataset_id = b.dataset_id AND a.line_no < b.line_no)
SELECT dataset_id, rank, line_a, line_b, dist FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY dist, line_a, line_b)::INTEGER AS rank
  FROM pr) WHERE rank <= 10"""


# --- k-means building blocks -------------------------------------------------

SEEDS_SQL_PART = """,
firsts AS (
  SELECT dataset_id, k_hint, vec, min(struct_pack(h := md5('1:' || line_no::VARCHAR), l := line_no)) AS f
  FROM points WHERE k_hint IS NOT NULL GROUP BY dataset_id, k_hint, vec),
nd AS (SELECT dataset_id, count(*) AS nd FROM firsts GROUP BY 1),
seeds AS (
  SELECT dataset_id, cluster, line_no, centroid FROM (
    SELECT f.dataset_id, (row_number() OVER (PARTITION BY f.dataset_id ORDER BY f.f.h, f.f.l) - 1)::INTEGER AS cluster,
           f.f.l AS line_no, f.vec AS centroid, f.k_hint
    FROM firsts f JOIN nd USING (dataset_id) WHERE nd.nd >= f.k_hint)
  WHERE cluster < k_hint),
dists AS (
  SELECT p.dataset_id, p.line_no, s.cluster,
         list_sum([(z[1] - z[2]) * (z[1] - z[2]) for z in list_zip(p.vec, s.centroid)]) AS sq_dist
  FROM points p JOIN seeds s USING (dataset_id)),
nearest AS (
  SELECT dataset_id, line_no, cluster, sq_dist FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, line_no ORDER BY sq_dist, cluster) AS rn_
    FROM dists) WHERE rn_ = 1)"""


def sample_initial_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, cluster, line_no, centroid: k_hint distinct seed points per file."""
    s = seeds(points(spark, tables_dir))
    return s.select("dataset_id", "cluster", F.col("pid").alias("line_no"), "centroid")


SAMPLE_INITIAL_CENTROIDS_SQL = "WITH " + POINTS + SEEDS_SQL_PART + """
SELECT dataset_id, cluster, line_no, centroid FROM seeds"""


def point_to_all_centroid_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, line_no, cluster, sq_dist for every valid point and every seed of its file."""
    pts = points(spark, tables_dir)
    out = KM.all_distances(pts, seeds(pts), KEY)
    return out.select("dataset_id", F.col("pid").alias("line_no"), "cluster", "sq_dist")


POINT_TO_ALL_CENTROID_DISTANCES_SQL = "WITH " + POINTS + SEEDS_SQL_PART + """
SELECT dataset_id, line_no, cluster, sq_dist FROM dists"""


def assign_nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, line_no, cluster, sq_dist: nearest seed of every valid point."""
    pts = points(spark, tables_dir)
    out = KM.assign(pts, seeds(pts), KEY)
    return out.select("dataset_id", F.col("pid").alias("line_no"), "cluster", "sq_dist")


ASSIGN_NEAREST_CENTROID_SQL = "WITH " + POINTS + SEEDS_SQL_PART + """
SELECT dataset_id, line_no, cluster, sq_dist FROM nearest"""


def _one_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = points(spark, tables_dir)
    sd = seeds(pts)
    assigned = KM.assign(pts, sd, KEY)
    sums = KM.cluster_sums(assigned, KEY, KM.vector_width(pts))
    return KM.update(sd.select("dataset_id", "cluster", "centroid"), sums, KEY)


UPDATE_SQL_PART = SEEDS_SQL_PART + """,
members AS (
  SELECT n.dataset_id, n.cluster, unnest(range(len(p.vec))) AS d, unnest(p.vec) AS x
  FROM nearest n JOIN points p USING (dataset_id, line_no)),
dimmeans AS (SELECT dataset_id, cluster, d, avg(x) AS m FROM members GROUP BY 1, 2, 3),
means AS (SELECT dataset_id, cluster, list(m ORDER BY d) AS mean FROM dimmeans GROUP BY 1, 2),
sizes AS (SELECT dataset_id, cluster, count(*)::BIGINT AS size FROM nearest GROUP BY 1, 2),
updated AS (
  SELECT s.dataset_id, s.cluster, s.centroid, COALESCE(m.mean, s.centroid) AS new_centroid,
         COALESCE(z.size, 0)::BIGINT AS size
  FROM seeds s LEFT JOIN means m USING (dataset_id, cluster) LEFT JOIN sizes z USING (dataset_id, cluster))"""


def update_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, cluster, centroid, size after one k-means update from the seeds."""
    upd = _one_update(spark, tables_dir)
    return upd.select("dataset_id", "cluster", F.col("new_centroid").alias("centroid"), "size")


UPDATE_CENTROIDS_SQL = "WITH " + POINTS + UPDATE_SQL_PART + """
SELECT dataset_id, cluster, new_centroid AS centroid, size FROM updated"""


def centroid_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, shift: summed squared movement of the centroids in one update."""
    upd = _one_update(spark, tables_dir)
    return upd.groupBy("dataset_id").agg(
        F.sum(sq_dist(F.col("centroid"), F.col("new_centroid"))).alias("shift"))


CENTROID_SHIFT_SQL = "WITH " + POINTS + UPDATE_SQL_PART + """
SELECT dataset_id, sum(list_sum([(z[1] - z[2]) * (z[1] - z[2]) for z in list_zip(centroid, new_centroid)])) AS shift
FROM updated GROUP BY 1"""


def changed_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, cluster whose updated centroid equals none of the file's seeds."""
    upd = _one_update(spark, tables_dir)
    old = upd.select("dataset_id", F.col("centroid").alias("new_centroid"))
    return (upd.join(old, ["dataset_id", "new_centroid"], "left_anti")
               .select("dataset_id", "cluster"))


CHANGED_CENTROIDS_SQL = "WITH " + POINTS + UPDATE_SQL_PART + """
SELECT u.dataset_id, u.cluster FROM updated u
WHERE NOT EXISTS (SELECT 1 FROM seeds s WHERE s.dataset_id = u.dataset_id AND s.centroid = u.new_centroid)"""


def within_cluster_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, n_points, cost: total squared distance of points to their nearest seed."""
    pts = points(spark, tables_dir)
    out = KM.assign(pts, seeds(pts), KEY)
    return out.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_points"),
                                         F.sum("sq_dist").alias("cost"))


WITHIN_CLUSTER_VARIATION_SQL = "WITH " + POINTS + SEEDS_SQL_PART + """
SELECT dataset_id, count(*)::BIGINT AS n_points, sum(sq_dist) AS cost FROM nearest GROUP BY 1"""


# --- full k-means and linkage ----------------------------------------------

def kmeans_point_datasets(spark: SparkSession, tables_dir: str, max_iter: int = 20, seed: int = 1,
                          state_dir: str | None = None, out_dir: str | None = None,
                          parsed_dir: str | None = None, spread: bool = False) -> DataFrame:
    """dataset_id, cluster, centroid, size, cost: k-means with k = k_hint on every file.

    ``spread`` starts from seeds spread over the data instead of plain random points.  Parses against the declared width into ``parsed_dir``, where invalid lines stay
    in quarantine (``valid=false``), seeds with ``seed``, caches the points across
    passes, saves the centroids after each pass under ``state_dir`` (a
    rerun with the same folder resumes) and writes the final centroids
    table to ``out_dir``.
    """
    lines = write_parsed(parsed(spark, tables_dir), parsed_dir or scratch_path(spark, "parsed_points"))
    pts = _valid(lines).where(F.col("k_hint").isNotNull())
    sd = seeds(pts, seed=seed)
    if spread:
        sd = spread_seeds(pts, sd, KEY, scratch_path(spark, "spread_seeds"), seed)
    res = KM.lloyd(pts, sd, KEY, state_dir or scratch_path(spark, "kmeans"), max_iter=max_iter)
    out = res.select("dataset_id", "cluster", "centroid", "size", "cost")
    out_dir = out_dir or scratch_path(spark, "kmeans_centroids")
    out.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def kmeans_spread_seeds(spark: SparkSession, tables_dir: str, runs: int = 10, max_iter: int = 20) -> DataFrame:
    """dataset_id, s, plain_start, spread_start, plain_final, spread_final: what spread seeds gain over plain ones.

    Every file is clustered from both starts under each seed s from 1 to ``runs``.  A start cost is the summed squared
    distance of all points to their nearest start vector, a final cost that of the last pass.
    """
    lines = write_parsed(parsed(spark, tables_dir), scratch_path(spark, "parsed_points"))
    pts = _valid(lines).where(F.col("k_hint").isNotNull())
    path, keys = scratch_path(spark, "compared_seeds"), [*KEY, "s"]
    tries = pts.withColumn("s", F.explode(F.sequence(F.lit(1), F.lit(runs))))
    write_state(KM.sample_seeds(tries, keys, F.col("k_hint"), F.col("s")), f"{path}/plain")
    plain = spark.read.parquet(f"{path}/plain")
    apart = spread_seeds(pts, plain, keys, f"{path}/rounds")
    columns = [*keys, "cluster", "centroid"]
    write_state(plain.select(*columns, F.lit("plain").alias("start")).unionByName(apart.select(*columns, F.lit("spread").alias("start"))), f"{path}/both")
    both, models = spark.read.parquet(f"{path}/both"), [*keys, "start"]
    first = KM.nearest_sums(KM.packed(pts, KEY), both, models, 0).groupBy(*models).agg(F.sum("cost").alias("first"))
    final = KM.lloyd(pts, both, models, f"{path}/passes", max_iter=max_iter).where("cluster = 0").select(*models, F.col("cost").alias("final"))
    of = lambda start, cost: F.max(F.when(F.col("start") == start, F.col(cost)))
    return first.join(final, models).groupBy(*keys).agg(
        of("plain", "first").alias("plain_start"), of("spread", "first").alias("spread_start"),
        of("plain", "final").alias("plain_final"), of("spread", "final").alias("spread_final"))


def _kmeans_by_k(pts: DataFrame, k_min: int, k_max: int, max_iter: int) -> DataFrame:
    """The final clusters of every (file, k); a file's first seeds serve every k."""
    distinct = pts.groupBy("dataset_id").agg(F.least(F.count_distinct("vec"), F.lit(k_max)).alias("_most"))
    most = KM.sample_seeds(pts.join(distinct, "dataset_id"), KEY, F.col("_most"), 1, k_max=k_max)
    sd = (most.join(distinct.where(F.col("_most") >= k_min), "dataset_id")
              .withColumn("k", F.explode(F.sequence(F.lit(k_min).cast("long"), "_most"))).where("cluster < k"))
    return KM.lloyd(pts, sd, ["dataset_id", "k"], scratch_path(pts.sparkSession, "kmeans_by_k"), max_iter=max_iter)


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str, k_max: int = K_LIMIT,
                     max_iter: int = 20) -> DataFrame:
    """dataset_id, k, cost, passes for every k from 1 to ``k_max`` (at most the distinct vectors).

    Every (file, k) is its own model, and all models run in the same
    passes over one cached copy of the points.
    """
    res = _kmeans_by_k(points(spark, tables_dir), 1, k_max, max_iter)
    return res.groupBy("dataset_id", F.col("k").cast("int").alias("k")).agg(
        F.first("cost").alias("cost"), F.first("passes").cast("int").alias("passes"))


def point_silhouette(spark: SparkSession, tables_dir: str, k_max: int = K_LIMIT, max_iter: int = 20) -> DataFrame:
    """dataset_id, k, silhouette: how well the final clusters for each k from 2 separate, to check the choice of k."""
    path = scratch_path(spark, "silhouette_points")
    write_state(points(spark, tables_dir), path)
    pts = spark.read.parquet(path)
    out = KM.mean_silhouette(pts, _kmeans_by_k(pts, 2, k_max, max_iter), ["dataset_id", "k"])
    return out.select("dataset_id", F.col("k").cast("int").alias("k"), "silhouette")


def embedding_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """model, pid, vec: embeddings of the table's most common length (ties: the longer)."""
    emb = read_table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull())
    emb = emb.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)))
    lens = emb.groupBy(F.size("embedding").alias("len")).agg(F.count(F.lit(1)).alias("c"))
    best = lens.agg(F.max(F.struct("c", "len")).alias("b")).select(F.col("b.len").alias("len"))
    emb = emb.join(best, F.size("embedding") == F.col("len"))
    return emb.select(F.lit(0).alias("model"), F.col("vec_id").alias("pid"),
                      F.col("embedding").cast("array<double>").alias("vec"))


def kmeans_embeddings(spark: SparkSession, tables_dir: str, k: int = 10,
                      max_iter: int = 20) -> DataFrame:
    """cluster, centroid, size, cost: k-means with k = 10 over the embedding vectors."""
    pts = embedding_points(spark, tables_dir)
    sd = KM.sample_seeds(pts, ["model"], F.lit(k), 1, k_max=k)
    res = KM.lloyd(pts, sd, ["model"], scratch_path(spark, "kmeans_embeddings"), max_iter=max_iter)
    return res.select("cluster", "centroid", "size", "cost")


def point_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, leaf, vec: valid points numbered 0..n-1 by line_no within each file."""
    idx = point_index_by_line(spark, tables_dir)
    pts = points(spark, tables_dir).select("dataset_id", "line_no", "vec")
    return pts.join(idx, ["dataset_id", "line_no"]).select(
        "dataset_id", F.col("idx").alias("leaf"), "vec")


def average_linkage_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """dataset_id, step, left_id, right_id, height, size: the merge tree of each file.

    The merge table is written partitioned by dataset.
    """
    leaves = point_leaves(spark, tables_dir)
    tree = average_linkage(leaves, KEY, scratch_path(spark, "linkage"))
    out_dir = out_dir or scratch_path(spark, "linkage_tree")
    tree.write.partitionBy("dataset_id").parquet(out_dir)
    back = spark.read.parquet(out_dir)
    return back.select(F.col("dataset_id").cast("bigint"), "step", "left_id", "right_id", "height", "size")


def dendrogram_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, step, left_x, right_x, left_height, right_height, height: each file's tree as brackets to draw."""
    return layout(average_linkage_tree(spark, tables_dir), KEY)


def cluster_cut_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, line_no, by_count, by_height: flat clusters from each file's average-linkage tree.

    ``by_count`` has k_hint clusters; ``by_height`` undoes merges above 0.7 of the tree's height.  A file
    with one point has no merges; the point is cluster 0.
    """
    hints = datasets(spark, tables_dir).select("dataset_id", F.col("k_hint").alias("k"))
    cut = cut_labels(average_linkage_tree(spark, tables_dir).join(hints, "dataset_id"), KEY)
    leaves = point_index_by_line(spark, tables_dir).withColumnRenamed("idx", "leaf").join(hints, "dataset_id")
    alone = F.col("by_height").isNull()
    return leaves.join(cut, ["dataset_id", "leaf"], "left").select(
        "dataset_id", "line_no", F.when(alone & (F.col("k") == 1), 0).otherwise(F.col("by_count")).alias("by_count"),
        F.coalesce("by_height", F.lit(0)).alias("by_height"))


def cophenetic_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_id, n_points, correlation: how well each file's tree keeps the distances between its points."""
    return faithfulness(average_linkage_tree(spark, tables_dir), point_leaves(spark, tables_dir), KEY)


def linkage_on_kmeans_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-linkage tree over each file's non-empty k-means clusters, weighted by size.

    Leaves are the non-empty clusters numbered 0..m-1 in cluster order;
    each stands for ``size`` points at its centroid, so the pair table has
    m(m-1)/2 rows per file however many points the file holds.
    """
    km = kmeans_point_datasets(spark, tables_dir).where(F.col("size") > 0)
    from pyspark.sql import Window
    w = Window.partitionBy("dataset_id").orderBy("cluster")
    leaves = km.select("dataset_id", (F.row_number().over(w) - 1).cast("bigint").alias("leaf"),
                       F.col("centroid").alias("vec"), F.col("size").alias("weight"))
    return average_linkage(leaves, KEY, scratch_path(spark, "linkage_centroids"))
