"""Rating-factorization jobs: training error, factors, predictions,
recommendations, hold-out error and a rank sweep.

Training data are the current ratings: per (user, item) the valid line
with the latest sent_at, as the merge job keeps them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import recommend as REC
from tessera.operators.indexing import with_global_index
from tessera.operators.places import items_above, rated_before
from tessera.plans.rating_jobs import current, raw_lines
from tessera.session import saved_stage, scratch_path
from tessera.sources import ratings as R
from tessera.sources.tables import write_parsed

HOLDOUT_START = datetime.datetime(2026, 6, 1)


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current(spark, tables_dir).select("user_id", "item_id", "rating", "rated_at")


def als_rating_model_mse(spark: SparkSession, tables_dir: str, factors_dir: str | None = None,
                         parsed_dir: str | None = None) -> DataFrame:
    """n_ratings, n_users, n_items, rating_variance, mse of a rank-10 model on its training pairs.

    The feed is parsed once to ``parsed_dir``, where invalid lines stay in
    quarantine (``valid=false``).  The training set is written once, the model's factors are saved
    to ``factors_dir``, and every training pair is scored once.
    """
    parsed = write_parsed(R.parsed_ratings(raw_lines(spark, tables_dir)), parsed_dir or scratch_path(spark, "parsed_ratings"))
    train_dir = scratch_path(spark, "als_train")
    (R.current_ratings(parsed.where("valid"))
      .select("user_id", "item_id", "rating", "rated_at").write.parquet(train_dir))
    train = spark.read.parquet(train_dir)
    model = REC.als_fit(train)
    REC.factors_table(model).write.parquet(
        factors_dir or scratch_path(spark, "als_factors"))
    scored = REC.predict(model, train)
    err = scored.agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"),
                     F.lit(0).alias("_k"))
    desc = train.agg(F.count(F.lit(1)).alias("n_ratings"),
                     F.count_distinct("user_id").alias("n_users"),
                     F.count_distinct("item_id").alias("n_items"),
                     F.var_pop("rating").alias("rating_variance"), F.lit(0).alias("_k"))
    return desc.join(err, "_k").select("n_ratings", "n_users", "n_items", "rating_variance", "mse")


def als_fit_factors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """kind, id, features: one latent vector per training user and item, saved as a table.

    ``out_dir`` keeps the training set and the factors.  A run that stopped goes on from the last
    of the two that it completed when started again with the same folder; take a new folder for new ratings.
    """
    out_dir = out_dir or scratch_path(spark, "als_factors")
    train = saved_stage(spark, f"{out_dir}/ratings", lambda: training_set(spark, tables_dir))
    return saved_stage(spark, f"{out_dir}/factors", lambda: REC.factors_table(REC.als_fit(train)))


def als_predict_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id, item_id, rating, prediction for every current pair."""
    train = training_set(spark, tables_dir)
    model = REC.als_fit(train)
    return REC.predict(model, train).select("user_id", "item_id", "rating", "prediction")


def als_top_n_recommendations(spark: SparkSession, tables_dir: str, n: int = 10,
                              out_dir: str | None = None) -> DataFrame:
    """user_id, rank, item_id, score: each user's ten best unrated items, written as a table."""
    train = saved_stage(spark, scratch_path(spark, "als_train"), lambda: training_set(spark, tables_dir))
    model = REC.als_fit(train)
    recs = REC.recommend_unrated(model, train, n)
    out_dir = out_dir or scratch_path(spark, "als_recommendations")
    recs.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def _split(spark: SparkSession, tables_dir: str, require_sent_at: bool):
    cur = training_set(spark, tables_dir)
    train = cur.where(F.col("rated_at") < F.lit(HOLDOUT_START))
    rest = cur.where(~(F.col("rated_at") < F.lit(HOLDOUT_START)) | F.col("rated_at").isNull())
    if require_sent_at:
        rest = rest.where(F.col("rated_at").isNotNull())
    known_u = train.select("user_id").distinct()
    known_i = train.select("item_id").distinct()
    test = rest.join(known_u, "user_id", "left_semi").join(known_i, "item_id", "left_semi")
    return train, test


def als_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_train, n_test, rmse of the model and of the mean training rating on later ratings.

    Trains on current ratings sent before June 2026 and scores the later
    ones whose user and item were both seen in training.  A prediction is
    the plain product of factors, as in the rank sweep; where users have few
    ratings it can lie far outside the rating scale, and the error shows it.
    """
    train, test = _split(spark, tables_dir, require_sent_at=True)
    model = REC.als_fit(train)
    mean = train.agg(F.avg("rating").alias("m"), F.count(F.lit(1)).alias("n_train"),
                     F.lit(0).alias("_k"))
    scored = REC.predict(model, test).withColumn("_k", F.lit(0)).join(mean, "_k")
    err = scored.agg(F.count(F.lit(1)).alias("n_test"),
                     F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
                     F.sqrt(F.avg(F.pow(F.col("rating") - F.col("m"), 2))).alias("rmse_mean"),
                     F.lit(0).alias("_k"))
    return mean.join(err, "_k").select("n_train", "n_test", "rmse", "rmse_mean")


def als_rank_sweep(spark: SparkSession, tables_dir: str,
                   ranks: tuple[int, ...] = (2, 5, 10, 20)) -> DataFrame:
    """rank, train_mse, test_rmse for each rank, on the June 2026 split."""
    train, test = _split(spark, tables_dir, require_sent_at=False)
    train_dir = scratch_path(spark, "als_sweep_train")
    train.write.parquet(train_dir)
    train = spark.read.parquet(train_dir)
    rows = []
    for rank in ranks:
        model = REC.als_fit(train, rank=rank)
        tr = REC.predict(model, train).agg(
            F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("train_mse"),
            F.lit(0).alias("_k"))
        te = REC.predict(model, test).agg(
            F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("test_rmse"),
            F.lit(0).alias("_k"))
        rows.append(tr.join(te, "_k").select(F.lit(rank).alias("rank"), "train_mse", "test_rmse"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def als_fold_in_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id, item_id, rating, fitted, folded: predictions for users who came or rated after the training.

    Trains on current ratings sent before June 2026.  ``fitted`` uses the user factors of that training, null for new
    users; ``folded`` fits each user's factors again, to all current ratings of trained items, and leaves the items as they are.
    """
    path = scratch_path(spark, "als_fold_in")
    training_set(spark, tables_dir).write.parquet(f"{path}/ratings")
    ratings = spark.read.parquet(f"{path}/ratings")
    model = REC.als_fit(ratings.where(F.col("rated_at") < F.lit(HOLDOUT_START)))
    REC.factors_table(model).write.parquet(f"{path}/factors")
    factors = spark.read.parquet(f"{path}/factors")
    of = lambda table, key, name: table.select(F.col("id").alias(key), F.col("features").alias(name))
    items, users = factors.where("kind = 'item'"), factors.where("kind = 'user'")
    return (ratings.join(of(items, "item_id", "item"), "item_id").join(of(users, "user_id", "old"), "user_id", "left")
            .join(of(REC.fold_in(items, ratings), "user_id", "new"), "user_id")
            .select("user_id", "item_id", "rating", REC.dot("old", "item").alias("fitted"), REC.dot("new", "item").alias("folded")))


def als_recommendation_hits(spark: SparkSession, tables_dir: str, n: int = 10, liked_from: float = 4.0) -> DataFrame:
    """user_id, n_liked, recommended, n_hits, n_popular_hits, liked_place: did users later like what was recommended?

    Trains on current ratings sent before June 2026.  Liked items are trained items that the user rated ``liked_from`` or
    more since then.  ``n_hits`` of them are among the user's ``n`` recommendations, ``n_popular_hits`` among the ``n`` items
    with the most ratings that the user had not rated.  ``liked_place`` is the mean share of unrated items predicted
    higher than a liked one: 0.5 is chance, lower is better.
    """
    path = scratch_path(spark, "als_hits")
    ratings = saved_stage(spark, f"{path}/ratings", lambda: training_set(spark, tables_dir))
    train = ratings.where(F.col("rated_at") < F.lit(HOLDOUT_START)).select("user_id", "item_id", "rating")
    model = REC.als_fit(train)
    factors = saved_stage(spark, f"{path}/factors", lambda: REC.factors_table(model))
    users = factors.where("kind = 'user'").select(F.col("id").alias("user_id"), F.col("features").cast("array<double>").alias("user"))
    popular = with_global_index(train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")), [F.col("n").desc(), F.col("item_id")], "popular")
    items = (factors.where("kind = 'item'").select(F.col("id").alias("item_id"), F.col("features").cast("array<double>").alias("item"))
             .join(popular.drop("n"), "item_id"))
    later = ratings.where((F.col("rated_at") >= F.lit(HOLDOUT_START)) & (F.col("rating") >= liked_from)).select("user_id", "item_id")
    liked = saved_stage(spark, f"{path}/liked", lambda: later.join(users, "user_id").join(items, "item_id").select(
        F.monotonically_increasing_id().alias("row"), "user_id", "item_id", "popular", F.col("user").alias("features"), REC.dot("user", "item").alias("score")))
    judged = liked.select("user_id").distinct()
    known = train.join(judged, "user_id", "left_semi")
    rated = known.join(users, "user_id").join(items, "item_id").select("user_id", "popular", REC.dot("user", "item").alias("score"))

    recommended = saved_stage(spark, f"{path}/recommended", lambda: REC.recommend_unrated(model, known, n))
    hits = liked.join(recommended.select("user_id", "item_id", F.lit(1).alias("hit")), ["user_id", "item_id"], "left").select("row", "hit")
    better = rated_before(liked.select("user_id", "row", "score"), rated.select("user_id", "score"), F.col("score").desc())
    liked_more = rated_before(liked.select("user_id", "row", "popular"), rated.select("user_id", "popular"), F.col("popular"))
    above = items_above(liked, items.select(F.col("item").alias("features")))
    unrated = known.groupBy("user_id").agg((F.lit(items.count()) - F.count(F.lit(1))).alias("unrated"))
    places = (liked.select("row", "user_id").join(hits, "row").join(above, "row").join(better.select("row", "before"), "row")
              .join(liked_more.select("row", (F.col("popular") - F.col("before")).alias("popular_place")), "row").join(unrated, "user_id"))
    per_user = places.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_liked"), F.count("hit").alias("n_hits"), F.count_if(F.col("popular_place") < n).alias("n_popular_hits"),
        F.avg((F.col("above") - F.col("before")) / F.col("unrated")).alias("liked_place"))
    lists = recommended.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "item_id")))["item_id"].alias("recommended"))
    return per_user.join(lists, "user_id").select("user_id", "n_liked", "recommended", "n_hits", "n_popular_hits", "liked_place")
