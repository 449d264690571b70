"""Connected components of an undirected graph given as an edge table.

Labels start as the vertex ids.  Each round takes, for every vertex, the
least label among itself and its neighbours, then jumps once through the
label map (a vertex adopts its label's label), which halves long chains.
Labels never rise, always name a vertex of the same component, and stop
changing exactly when every edge joins equal labels - at which point each
component is labelled by its least vertex id.  Each round's labels are
written to the shared checkpoint folder, so lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import write_state


def connected_components(edges: DataFrame, state_dir: str, src: str = "src", dst: str = "dst",
                         max_rounds: int = 10_000) -> DataFrame:
    """vertex, label (least vertex id of its component) for every vertex on an edge."""
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    both_path = f"{state_dir}/edges"
    write_state(both, both_path)
    both = spark.read.parquet(both_path)
    labels = both.groupBy(F.col("u").alias("vertex")).agg(
        F.least(F.min("v"), F.first("u")).alias("label"))
    path = f"{state_dir}/labels_000"
    write_state(labels, path)
    labels = spark.read.parquet(path)
    for r in range(1, max_rounds + 1):
        nbr = (both.join(labels.withColumnRenamed("vertex", "v").withColumnRenamed("label", "lv"), "v")
                   .groupBy(F.col("u").alias("vertex")).agg(F.min("lv").alias("m")))
        step = labels.join(nbr, "vertex").select("vertex", "label",
                                                F.least("label", "m").alias("m"))
        jump = step.alias("s").join(
            step.select(F.col("vertex").alias("mv"), F.col("m").alias("mm")),
            F.col("s.m") == F.col("mv"), "left")
        new = jump.select("vertex", "label", F.least("m", F.coalesce("mm", "m")).alias("new_label"))
        path = f"{state_dir}/labels_{r:03d}"
        write_state(new, path)
        written = spark.read.parquet(path)
        changed = written.where(F.col("new_label") != F.col("label")).limit(1).count()
        labels = written.select("vertex", F.col("new_label").alias("label"))
        if changed == 0:
            return labels
    raise RuntimeError(f"labels still change after {max_rounds} rounds")
