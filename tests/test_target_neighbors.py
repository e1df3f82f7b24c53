"""Neighbour lists of chosen users."""

import numpy as np
import pandas as pd

from raterlink.operators import similarity


def _matrix():
    rng = np.random.default_rng(11)
    return np.where(rng.random((90, 40)) < 0.3, rng.integers(1, 11, (90, 40)) / 2, 0.0)


def test_neighbours_of_chosen_users_are_those_of_all(spark):
    u, i = np.nonzero(_matrix())
    train = spark.createDataFrame(pd.DataFrame({"user_id": u, "product_id": i, "rating": 1.0 + (u * i) % 5}))
    chosen = spark.createDataFrame([(3,), (40,), (999,)], "user_id long")
    every = similarity.top_neighbors(similarity.user_similarity(train, 3), 10).where("user_id in (3, 40)")
    some = similarity.top_neighbors(similarity.user_similarity(train, 3, targets=chosen), 10)
    got = some.join(chosen, "user_id", "left_semi")
    columns = ["user_id", "rank", "neighbor_id", "n_common"]
    assert sorted(got.select(columns).collect()) == sorted(every.select(columns).collect()) != []
