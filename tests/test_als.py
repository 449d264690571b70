"""ALS on a tiny built matrix: fit quality, factor dot products and unrated top-N."""

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import recommend as REC
from tessera.plans import als_jobs


def test_parity_matrix(spark):
    # 4 x 4 ratings: 5 where user and item ids share parity, 1 elsewhere.
    rows = [(u, i, 5.0 if u % 2 == i % 2 else 1.0) for u in range(1, 5) for i in range(1, 5)]
    ratings = spark.createDataFrame(rows, "user_id INT, item_id INT, rating DOUBLE")
    model = REC.als_fit(ratings, rank=10, max_iter=20, reg=0.01, seed=1)
    scored = REC.predict(model, ratings)
    mse = REC.mean_squared_error(scored).first().mse
    assert mse < 0.5 * np.var([r[2] for r in rows])
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for r in scored.collect():
        assert abs(r.prediction - float(users[r.user_id] @ items[r.item_id])) < 1e-4
    unseen = spark.createDataFrame([(99, 1)], "user_id INT, item_id INT")
    assert REC.predict(model, unseen).count() == 0


def test_recommendations_skip_rated_items(spark):
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(1, 9) for i in range(1, 13) if (u + i) % 3]
    ratings = spark.createDataFrame(rows, "user_id INT, item_id INT, rating DOUBLE")
    model = REC.als_fit(ratings, rank=3, max_iter=5)
    recs = REC.recommend_unrated(model, ratings, 10).collect()
    rated = {(u, i) for u, i, _ in rows}
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    by_user = {}
    for r in recs:
        assert (r.user_id, r.item_id) not in rated
        by_user.setdefault(r.user_id, []).append(r)
    for u, got in by_user.items():
        cands = sorted(((-(users[u] @ items[i]), i) for i in items if (u, i) not in rated))[:10]
        assert [r.item_id for r in sorted(got, key=lambda r: r.rank)] == [i for _, i in cands]


def test_a_prolific_user_asks_for_no_longer_list(spark, monkeypatch):
    # User 1 has rated all but 15 of 300 items; blocks are small enough that users and items are cut into several.
    monkeypatch.setattr(REC, "BLOCK_ITEMS", 120)
    monkeypatch.setattr(REC, "BLOCK_USERS", 10)
    monkeypatch.setattr(REC, "BLOCK_SCORES", 500)
    monkeypatch.setattr(REC.ALSModel, "recommendForUserSubset", None)
    rows = [(1, i, float(1 + i % 5)) for i in range(1, 286)] + [(u, i, float(1 + (u * i) % 5)) for u in range(2, 30) for i in range(1, 301) if (u + i) % 7 == 0]
    ratings = spark.createDataFrame(rows, "user_id INT, item_id INT, rating DOUBLE")
    model = REC.als_fit(ratings, rank=3, max_iter=3)
    users, items = ({r.id: np.array(r.features) for r in factors.collect()} for factors in (model.userFactors, model.itemFactors))
    rated = {(u, i) for u, i, _ in rows}
    got = {(r.user_id, r["rank"]): r.item_id for r in REC.recommend_unrated(model, ratings, 4).collect()}
    want = {(u, place): i for u in users for place, (_, i) in enumerate(
        sorted((-(users[u] @ items[i]), i) for i in items if (u, i) not in rated)[:4], 1)}
    assert got == want


def test_training_error_and_quarantine(spark, sf001, tmp_path):
    parsed = str(tmp_path / "parsed")
    row = als_jobs.als_rating_model_mse(spark, sf001, parsed_dir=parsed).first()
    assert 0 <= row.mse <= 0.5 * row.rating_variance
    assert spark.read.parquet(f"{parsed}/valid=false").where("line LIKE '%a%'").count() > 0


def test_held_out_error_matches_the_rank_sweep(spark, sf01):
    # Both jobs train the same rank-10 model on the same split and must agree on its error.
    held_out = als_jobs.als_holdout_rmse(spark, sf01).first()
    sweep = {r["rank"]: r for r in als_jobs.als_rank_sweep(spark, sf01, ranks=(2, 10)).collect()}
    assert held_out.n_train > held_out.n_test > 0
    assert abs(sweep[10].test_rmse - held_out.rmse) < 0.05 * held_out.rmse
    assert sweep[10].train_mse < sweep[2].train_mse


def test_folding_in_gives_training_users_their_factors_again(spark, sf001):
    rows = als_jobs.als_fold_in_predictions(spark, sf001).collect()
    ratings = als_jobs.training_set(spark, sf001).collect()
    late = {r.user_id for r in ratings if r.rated_at is None or r.rated_at >= als_jobs.HOLDOUT_START}
    trained = {r.user_id for r in ratings if r.rated_at is not None and r.rated_at < als_jobs.HOLDOUT_START}
    items = {r.item_id for r in ratings if r.rated_at is not None and r.rated_at < als_jobs.HOLDOUT_START}
    assert sorted((r.user_id, r.item_id) for r in rows) == sorted((r.user_id, r.item_id) for r in ratings if r.item_id in items)
    assert {r.user_id for r in rows if r.fitted is None} == {r.user_id for r in rows} - trained
    assert max(abs(r.fitted - r.folded) for r in rows if r.user_id not in late) < 0.01
    assert np.mean([(r.folded - r.rating) ** 2 for r in rows]) <= np.var([r.rating for r in rows]) / 2


def test_folding_in_new_users_is_least_squares(spark):
    items = {i: [float(i % 3), 1.0, i / 4] for i in range(1, 9)}
    rated = [(7, i, i / 2) for i in items] + [(8, 3, 4.0), (8, 999, 1.0), (9, 999, 1.0)]
    factors = spark.createDataFrame(list(items.items()), "id INT, features ARRAY<FLOAT>")
    got = {r.id: r.features for r in REC.fold_in(factors, spark.createDataFrame(rated, "user_id INT, item_id INT, rating DOUBLE"), reg=0.1).collect()}
    assert set(got) == {7, 8}
    for user, features in got.items():
        known = [(items[i], r) for u, i, r in rated if u == user and i in items]
        v, r = np.array([k[0] for k in known]), np.array([k[1] for k in known])
        assert np.allclose(features, np.linalg.solve(v.T @ v + 0.1 * len(r) * np.eye(3), v.T @ r))


def test_a_stopped_fit_goes_on_from_its_last_stage(spark, sf001, tmp_path):
    folder = str(tmp_path / "fit")
    ratings = als_jobs.training_set(spark, sf001)
    ratings.where("user_id % 2 = 0").write.parquet(f"{folder}/ratings/complete")
    ratings.write.parquet(f"{folder}/ratings/cut_off")
    (tmp_path / "fit/ratings/cut_off/_SUCCESS").unlink()
    even = {r.id for r in als_jobs.als_fit_factors(spark, sf001, folder).where("kind = 'user'").collect()}
    assert even == {r.user_id for r in ratings.collect() if r.user_id % 2 == 0}
    # With both stages complete the tables are not read again.
    assert {r.id for r in als_jobs.als_fit_factors(spark, "/nowhere", folder).where("kind = 'user'").collect()} == even


def test_recommendation_hits_equal_full_lists(spark, sf01, monkeypatch):
    fits = []
    fit = REC.als_fit
    monkeypatch.setattr(REC, "als_fit", lambda *a, **k: fits.append(fit(*a, **k)) or fits[-1])
    got = {r.user_id: r for r in als_jobs.als_recommendation_hits(spark, sf01).collect()}
    users = {r.id: np.array(r.features, float) for r in fits[0].userFactors.collect()}
    items = {r.id: np.array(r.features, float) for r in fits[0].itemFactors.collect()}
    rated, liked, ratings = {}, {}, als_jobs.training_set(spark, sf01).where("rated_at IS NOT NULL").collect()
    for r in ratings:
        if r.rated_at < als_jobs.HOLDOUT_START:
            rated.setdefault(r.user_id, set()).add(r.item_id)
    for r in ratings:
        if r.rated_at >= als_jobs.HOLDOUT_START and r.rating >= 4 and r.user_id in users and r.item_id in items:
            liked.setdefault(r.user_id, set()).add(r.item_id)
    counts = {i: sum(i in known for known in rated.values()) for i in items}
    assert got.keys() == liked.keys() and got
    for user, mine in liked.items():
        free = [i for i in items if i not in rated[user]]
        scores = {i: float(users[user] @ items[i]) for i in free}
        best, popular = sorted(free, key=lambda i: -scores[i])[:10], sorted(free, key=lambda i: (-counts[i], i))[:10]
        row = got[user]
        assert np.allclose([scores[i] for i in row.recommended], [scores[i] for i in best], atol=1e-4)
        assert len(set(row.recommended)) == len(best)
        assert (row.n_liked, row.n_hits, row.n_popular_hits) == (len(mine), len(mine & set(row.recommended)), len(mine & set(popular)))
        place = np.mean([sum(scores[j] > scores[i] + 1e-12 for j in free) / len(free) for i in mine])
        assert abs(row.liked_place - place) < 1e-9
