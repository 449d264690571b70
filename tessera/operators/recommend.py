"""Rating prediction with alternating least squares (Spark ML's ALS).

Training runs inside the JVM; with the session's checkpoint folder set,
ALS checkpoints its factor RDDs every ``checkpoint_interval`` iterations so
20 iterations do not build an unbounded lineage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.indexing import top_k_per_group
from tessera.session import ensure_checkpoint_dir


def als_fit(ratings: DataFrame, rank: int = 10, max_iter: int = 20, reg: float = 0.01,
            seed: int = 1, checkpoint_interval: int = 5) -> ALSModel:
    """Explicit-feedback factorization of user_id, item_id, rating."""
    ensure_checkpoint_dir(ratings.sparkSession)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, implicitPrefs=False,
              userCol="user_id", itemCol="item_id", ratingCol="rating",
              coldStartStrategy="drop", checkpointInterval=checkpoint_interval)
    return als.fit(ratings.select("user_id", "item_id", "rating"))


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` (double); pairs with an unknown user or item are dropped.

    The prediction is the dot product of the user's and item's factors.
    """
    out = model.transform(pairs).withColumn("prediction", F.col("prediction").cast("double"))
    return out


def mean_squared_error(scored: DataFrame) -> DataFrame:
    return scored.agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"))


def factors_table(model: ALSModel) -> DataFrame:
    """kind ('user' or 'item'), id, features ARRAY<FLOAT>."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("int"), "features")
    return users.unionByName(items)


def fold_in(item_factors: DataFrame, ratings: DataFrame, reg: float = 0.01) -> DataFrame:
    """id, features: factors of every user of ``ratings``, fitted to unchanged item factors.

    Solves what one step of the training solves: least squares over the user's ratings, with ``reg`` times their number on the
    diagonal.  ``item_factors`` has ``id`` and ``features``; ratings of other items are ignored.  Sums are taken before the
    shuffle, so a user with many ratings is no burden to one task.
    """
    first = item_factors.first()
    rank = len(first["features"]) if first else 0
    rated = ratings.join(item_factors.select(F.col("id").alias("item_id"), F.col("features").cast("array<double>").alias("v")), "item_id")
    cells = [(i, j) for i in range(rank) for j in range(i + 1)]
    sums = rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.sum(F.col("v")[i] * F.col("v")[j]) for i, j in cells)).alias("products"),
        F.array(*(F.sum(F.col("v")[i] * F.col("rating")) for i in range(rank))).alias("targets"))

    @F.pandas_udf("array<double>")
    def solve(n: pd.Series, products: pd.Series, targets: pd.Series) -> pd.Series:
        matrix = np.zeros((len(n), rank, rank))
        rows, columns = np.array(cells).T
        matrix[:, rows, columns] = matrix[:, columns, rows] = np.stack(products.to_numpy())
        matrix += (reg * n.to_numpy(float))[:, None, None] * np.eye(rank)
        return pd.Series(list(np.linalg.solve(matrix, np.stack(targets.to_numpy())[:, :, None])[:, :, 0]))

    return sums.select(F.col("user_id").alias("id"), solve("n", "products", "targets").alias("features"))


def dot(a: str, b: str) -> Column:
    """The dot product of two feature arrays; null if one is."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


#: The most users and items of a block, and how many scores are held at once while two blocks are compared.
BLOCK_USERS, BLOCK_ITEMS, BLOCK_SCORES = 50_000, 200_000, 1 << 22
#: Items that share a maximum when the lowest score worth a look is sought.
_STRIDE = 64


def _best_in_block(n: int):
    """A function for a block of users with their rated items and a block of items: each user's n best unrated items."""
    def best(key: tuple, left: pa.Table, items: pa.Table) -> pa.Table:
        found = {"user_id": [np.array([], np.int32)], "item_id": [np.array([], np.int32)], "score": [np.array([])]}
        users = left.filter(pc.is_valid(left["features"])).sort_by("user_id")
        if len(users) and len(items):
            items = items.sort_by("item_id")
            ids, item_ids = users["user_id"].to_numpy(), items["item_id"].to_numpy()
            u, v = (np.asarray(pc.list_flatten(t["features"]), np.float32).reshape(len(t), -1) for t in (users, items))
            rated = left.filter(pc.is_null(left["features"])).sort_by("user_id")
            rated = rated.filter(pc.and_(pc.is_in(rated["user_id"], users["user_id"]), pc.is_in(rated["item_id"], items["item_id"])))
            of_user, of_item = np.searchsorted(ids, rated["user_id"].to_numpy()), np.searchsorted(item_ids, rated["item_id"].to_numpy())
            groups = -(-len(v) // _STRIDE)
            # More than the products can be off in single precision.
            slack = 1e-5 * np.linalg.norm(u, axis=1) * np.linalg.norm(v, axis=1).max()
            rows = max(1, BLOCK_SCORES // (groups * _STRIDE))
            for i in range(0, len(u), rows):
                part = u[i:i + rows]
                scores = np.full((len(part), groups * _STRIDE), -np.inf, np.float32)
                scores[:, :len(v)] = part @ v.T
                own = slice(*np.searchsorted(of_user, [i, i + rows]))
                scores[of_user[own] - i, of_item[own]] = -np.inf
                least = np.full(len(part), -np.inf)
                if groups >= n:
                    # n groups have a score as high as the n-th highest maximum, so the n best items do too.
                    least = np.partition(scores.reshape(len(part), _STRIDE, groups).max(axis=1), groups - n, axis=1)[:, groups - n]
                at_u, at_v = np.nonzero((scores >= (least - slack[i:i + rows]).astype(np.float32)[:, None]) & (scores > -np.inf))
                exact = np.zeros(len(at_u))
                for x, y in zip(part.T.astype(float), v.T.astype(float)):
                    exact += x[at_u] * y[at_v]
                order = np.lexsort((at_v, -exact, at_u))
                at_u, at_v, exact = at_u[order], at_v[order], exact[order]
                keep = np.arange(len(at_u)) - np.searchsorted(at_u, at_u) < n
                for name, values in (("user_id", ids[i + at_u[keep]]), ("item_id", item_ids[at_v[keep]]), ("score", exact[keep])):
                    found[name].append(values)
        return pa.table({name: np.concatenate(values) for name, values in found.items()})

    return best


def recommend_unrated(model: ALSModel, rated: DataFrame, n: int = 10) -> DataFrame:
    """user_id, rank, item_id, score: each user's n best items it has not rated; ties go to the lower item_id.

    A block of users meets a block of items together with the ratings between the two, and leaves out rated items before it
    picks the best.  So a prolific user takes no more memory than others.
    """
    spark = rated.sparkSession
    users = model.userFactors.select(F.col("id").alias("user_id"), "features").join(rated.select("user_id").distinct(), "user_id", "left_semi")
    items = model.itemFactors.select(F.col("id").alias("item_id"), "features")
    n_users, n_items = users.count(), items.count()
    of_users = max(min(-(-n_users // 1000), 32), -(-n_users // BLOCK_USERS), 1)
    of_items = max(-(-n_items // BLOCK_ITEMS), 1)
    block = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = (users.select(block("user_id", of_users).alias("_u"), every(of_items).alias("_i"), "user_id", F.lit(None).cast("int").alias("item_id"), "features")
            .unionByName(rated.select(block("user_id", of_users).alias("_u"), block("item_id", of_items).alias("_i"), "user_id", "item_id",
                                      F.lit(None).cast("array<float>").alias("features"))))
    right = items.select(every(of_users).alias("_u"), block("item_id", of_items).alias("_i"), "item_id", "features")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Aliases tell the columns of the two sides apart.
    side = lambda rows: rows.select(*(F.col(c).alias(c) for c in rows.columns)).repartition(tasks, "_u", "_i").groupBy("_u", "_i")
    best = side(left).cogroup(side(right)).applyInArrow(_best_in_block(n), "user_id int, item_id int, score double")
    return top_k_per_group(best, ["user_id"], n, [F.col("score").desc(), F.col("item_id")]).select("user_id", "rank", "item_id", "score")
