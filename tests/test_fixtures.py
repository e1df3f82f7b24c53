"""Small exact fixtures, with values computed by hand from the formulas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from raterlink.operators import als, neighborhood, similarity

TRAIN = [
    (1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0),
    (2, 10, 4.0), (2, 20, 2.0), (2, 40, 5.0),
    (3, 10, 1.0), (3, 20, 5.0), (3, 30, 2.0), (3, 50, 4.0),
    (4, 50, 3.0),
]
TEST = [(1, 40, 4.0), (1, 50, 3.0), (2, 30, 3.0), (4, 10, 2.0), (9, 10, 4.0)]
SCHEMA = "user_id long, product_id long, rating double"


@pytest.fixture(scope="module")
def small(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    sim = similarity.user_similarity(train, min_common=2, block_size=2)
    nb = similarity.top_neighbors(sim, 200)
    return train, test, sim, nb


def test_similarity_and_overlap(small):
    _, _, sim, _ = small
    got = {(r.user_a, r.user_b): (round(r.similarity, 6), r.n_common) for r in sim.collect()}
    assert got == {(1, 2): (0.997054, 2), (1, 3): (0.722957, 3), (2, 3): (0.613941, 2)}


def test_neighbour_order(small):
    _, _, _, nb = small
    rows = nb.orderBy("user_id", "rank").collect()
    lists = {}
    for r in rows:
        lists.setdefault(r.user_id, []).append(r.neighbor_id)
    assert lists == {1: [2, 3], 2: [1, 3], 3: [1, 2]}


def test_candidate_scores_rated_kept_and_excluded(small):
    train, _, _, nb = small
    got = {r.product_id: round(r.score, 6) for r in neighborhood.candidate_scores(train, nb, 2).collect() if r.user_id == 1}
    assert got == {40: 5.0, 50: 4.0, 20: 3.260963, 10: 2.739037, 30: 2.0}
    unseen = neighborhood.candidate_scores(train, nb, 2, exclude_seen=True).where(F.col("user_id") == 1)
    assert sorted(r.product_id for r in unseen.collect()) == [40, 50]


@pytest.mark.parametrize(
    "k,expected,rmse",
    [
        (1, {(1, 40): 5.333333, (1, 50): 4.0, (2, 30): 3.666667, (4, 10): 3.0, (9, 10): 0.0}, 2.011080),
        (2, {(1, 40): 5.333333, (1, 50): 5.0, (2, 30): 3.285573, (4, 10): 3.0, (9, 10): 0.0}, 2.138192),
    ],
)
def test_predictions_and_rmse(small, k, expected, rmse):
    train, test, _, nb = small
    pred = neighborhood.predict_ratings(test, train, nb, k)
    got = {(r.user_id, r.product_id): round(r.prediction, 6) for r in pred.collect()}
    assert got == expected
    err = neighborhood.rmse(pred.select("user_id", "product_id", "prediction"), test).first()
    assert round(err.rmse, 6) == rmse and err.n == 5


def test_sweep_equals_separate_predictions(small):
    train, test, _, nb = small
    sweep = {r.k: r.rmse for r in neighborhood.neighborhood_sweep(test, train, nb, ks=[1, 2]).collect()}
    assert round(sweep[1], 6) == 2.011080 and round(sweep[2], 6) == 2.138192


def test_rmse_without_shared_keys_is_null(spark):
    pred = spark.createDataFrame([(1, 1, 3.0)], "user_id long, product_id long, prediction double")
    actual = spark.createDataFrame([(2, 2, 3.0)], SCHEMA)
    row = neighborhood.rmse(pred, actual).first()
    assert row.rmse is None and row.n == 0


def _als_inputs(spark):
    cells = spark.createDataFrame([(0, u, p, r) for u, p, r in TRAIN], "g long, u long, i long, r double")
    rows = cells.select("g", "u").distinct()
    cols = cells.select("g", "i").distinct()
    start = {10: [0.1, 0.9], 20: [0.3, 0.7], 30: [0.5, 0.5], 40: [0.7, 0.3], 50: [0.9, 0.1]}
    init = spark.createDataFrame([(0, i, *v) for i, v in start.items()], "g long, i long, f0 double, f1 double")
    return cells, rows, cols, init


def test_als_first_user_step(spark):
    cells, rows, _, init = _als_inputs(spark)
    p = als.user_step(cells, rows, init, 0.001, 2).orderBy("u").collect()
    got = [[round(r.f0, 6), round(r.f1, 6)] for r in p]
    assert got == [[-0.834604, 5.625023], [0.953373, 3.437845], [2.643657, 2.146762], [2.089486, -0.891881]]
