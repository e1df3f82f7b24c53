import numpy as np
import pytest
from pyspark.sql import functions as F

from raterlink.operators import neighborhood, similarity


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(3)
    rows = {(int(u), int(p)): float(r) / 2 for u, p, r in zip(rng.integers(0, 60, 900), rng.integers(0, 40, 900), rng.integers(1, 11, 900))}
    return spark.createDataFrame([(*k, r) for k, r in rows.items()], "user_id long, product_id long, rating double")


def test_pairs_are_counted_without_joining_ratings(train):
    plan = similarity.user_similarity(train, 3)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_nearest_of_several_tiles_are_the_nearest_of_all(train):
    every = similarity.top_neighbors(similarity.user_similarity(train, 3), 7)
    tiled = similarity.nearest_users(train, 3, 7, block_size=25)
    assert sorted(map(tuple, tiled.collect())) == sorted(map(tuple, every.collect()))


def test_best_candidates_are_the_best_of_all(train, monkeypatch):
    monkeypatch.setattr(neighborhood, "RATINGS_IN_SLICE", 200)
    near = similarity.nearest_users(train, 3, 7)
    seen = train.where("product_id < 20")
    every = neighborhood.candidate_scores(train, near).join(seen, ["user_id", "product_id"], "left_anti")
    rounded = lambda recs: sorted(map(tuple, recs.withColumn("score", F.round("score", 9)).collect()))
    assert rounded(neighborhood.best_candidates(train, near, 5, seen=seen)) == rounded(neighborhood.recommend_top_n(every, 5))
