"""Clusters of texts by the words they use: k-means on word weights, compared by angle.

A text is one row per word, never a vector as wide as the vocabulary.  The centres are a table
with one row per word and k weights, so a pass is one join on the word and one sum per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.indexing import top_k
from tessera.operators.kmeans import seed_order
from tessera.session import write_state


def word_vectors(counts: DataFrame, key: str, texts: DataFrame) -> DataFrame:
    """key, word, n, weight: n * ln(texts / texts with the word), scaled to length 1 for each text.

    ``counts`` has ``key``, ``word`` and ``n``; ``texts`` is one row with the number of ``texts``.
    Words of every text weigh nothing and are left out.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_texts"))
    weighted = (counts.join(spread, "word").crossJoin(texts).where("_texts < texts")
                .select(key, "word", "n", (F.col("n") * F.log(F.col("texts") / F.col("_texts"))).alias("_w")))
    lengths = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_length"))
    return weighted.join(lengths, key).select(key, "word", "n", (F.col("_w") / F.col("_length")).alias("weight"))


def _first_texts(vectors: DataFrame, key: str, k: int, seed: int) -> list:
    """Keys of the first k texts with distinct vectors, in an order drawn from ``seed``."""
    # Vectors are equal when the counts are in proportion, which the ratios to the least count show without rounding.
    least = vectors.groupBy(key).agg(F.min("n").alias("_least"))
    element = F.xxhash64("word", F.col("n") / F.col("_least"))
    prints = vectors.join(least, key).groupBy(key).agg(
        F.count(F.lit(1)).alias("_words"), F.bit_xor(element).alias("_xor"), F.sum(element.cast("decimal(20,0)")).alias("_sum"))
    order = F.struct(seed_order(seed, F.col(key)).alias("drawn"), F.col(key).alias("key"))
    firsts = prints.groupBy("_words", "_xor", "_sum").agg(F.min(order).alias("first"))
    return [r["first"]["key"] for r in top_k(firsts, k, [F.col("first")]).orderBy("rank").collect()]  # at most k rows


def cluster_texts(vectors: DataFrame, key: str, k: int, state_dir: str, seed: int = 1, max_iter: int = 20) -> DataFrame:
    """key, cluster, similarity: each text's nearest of k centres by angle, and the cosine of that angle.

    The centres start at k distinct texts and move to their members' mean direction; an empty cluster keeps its centre.
    Ends after ``max_iter`` passes or when no text changes cluster.  Texts and centres are written under ``state_dir``.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    spark = vectors.sparkSession
    write_state(vectors, f"{state_dir}/vectors")
    vectors = spark.read.parquet(f"{state_dir}/vectors")
    starts = _first_texts(vectors, key, k, seed)
    k = len(starts)
    if not k:
        return vectors.select(key, F.lit(0).alias("cluster"), F.col("weight").alias("similarity"))
    per_cluster = lambda value: F.array(*(value(i) for i in range(k)))
    zero = F.lit(0.0)

    def sums(cluster: Column) -> Column:
        return per_cluster(lambda i: F.sum(F.when(cluster == i, F.col("weight")).otherwise(zero)))

    chosen = F.coalesce(*(F.when(F.col(key) == start, i) for i, start in enumerate(starts)))
    centres = vectors.withColumn("_c", chosen).where("_c IS NOT NULL").groupBy("word").agg(sums(F.col("_c")).alias("centre"))
    before = None
    for turn in range(1, max_iter + 1):
        write_state(centres, f"{state_dir}/centres_{turn}")
        centres = spark.read.parquet(f"{state_dir}/centres_{turn}")
        products = vectors.join(centres, "word", "left").groupBy(key).agg(
            per_cluster(lambda i: F.coalesce(F.sum(F.col("weight") * F.col("centre")[i]), zero)).alias("products"))
        best = F.array_max("products")
        # Rounding can lift a product of unit vectors just above 1.
        write_state(products.select(key, (F.array_position("products", best) - 1).cast("int").alias("cluster"),
                                    F.least(best, F.lit(1.0)).alias("similarity")), f"{state_dir}/texts_{turn}")
        texts = spark.read.parquet(f"{state_dir}/texts_{turn}")
        if turn == max_iter or before is not None and texts.join(before, [key, "cluster"], "left_anti").isEmpty():
            break
        before = texts.select(key, "cluster")
        moved = vectors.join(before, key).groupBy("word").agg(sums(F.col("cluster")).alias("sums"))
        lengths = moved.agg(per_cluster(lambda i: F.sqrt(F.sum(F.col("sums")[i] * F.col("sums")[i]))).alias("lengths"))
        filled = per_cluster(lambda i: F.when(F.col("lengths")[i] > 0, F.coalesce(F.col("sums")[i], zero) / F.col("lengths")[i])
                             .otherwise(F.coalesce(F.col("centre")[i], zero)))
        centres = moved.join(centres, "word", "full").crossJoin(lengths).select("word", filled.alias("centre"))
    return texts
