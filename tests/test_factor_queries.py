"""Queries of the factorisation and the nested history against NumPy and plain Python."""

import numpy as np
import pytest

from raterlink.operators import clean
from raterlink.plans import als_queries, report_queries
from raterlink.sources import tables


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def matrix(spark, odd):
    current = clean.current_ratings(tables.ratings(spark, odd)).toPandas()
    return current.pivot(index="user_id", columns="product_id", values="rating").fillna(0.0)


def start(products):
    return np.array([[(7 * p + 13 * f) % 101 / 101 for f in range(15)] for p in products])


def test_gram_matrix(spark, odd, matrix):
    q = start(matrix.columns)
    wanted = q.T @ q + 0.001 * len(q) * np.eye(15)
    found = {(r.i, r.j): r.value for r in als_queries.als_gram(spark, odd).collect()}
    assert len(found) == 225 and all(abs(wanted[at] - value) < 1e-9 for at, value in found.items())


def test_scores_and_best_unseen_products(spark, odd, matrix):
    r, q = matrix.to_numpy(), start(matrix.columns)
    for _ in range(10):
        p = r @ q @ np.linalg.inv(q.T @ q + 0.001 * len(q) * np.eye(15))
        q = r.T @ p @ np.linalg.inv(p.T @ p + 0.001 * len(p) * np.eye(15))
    users, products = ({x: n for n, x in enumerate(axis)} for axis in (matrix.index, matrix.columns))
    for row in als_queries.als_scores(spark, odd).collect():
        if row.user_id in users and row.product_id in products:
            assert abs(row.score - p[users[row.user_id]] @ q[products[row.product_id]]) < 1e-6
        else:
            assert row.score is None
    unseen = np.where(r >= 0.5, -np.inf, p @ q.T)
    found = als_queries.als_recommend_unseen(spark, odd).collect()
    assert len(found) == len(users)
    for row in found:
        mine = unseen[users[row.user_id]]
        assert abs(row.score - mine.max()) < 1e-6 and abs(mine[products[row.product_id]] - mine.max()) < 1e-6


def test_user_history(spark, odd, matrix):
    rows = clean.current_ratings(tables.ratings(spark, odd)).collect()
    wanted = {}
    for row in sorted(rows, key=lambda row: row.product_id):
        wanted.setdefault(row.user_id, []).append((row.product_id, row.rating))
    found = report_queries.user_history(spark, odd).collect()
    assert {row.user_id: [tuple(x) for x in row.history] for row in found} == wanted
    assert all(row.n == len(row.history) for row in found)
