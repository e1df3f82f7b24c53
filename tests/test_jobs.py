import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from raterlink.operators import clean
from raterlink.operators.indexing import dense_index, running_sum
from raterlink.operators.running import prefix_max_before
from raterlink.plans import als_queries
from raterlink.sources import tables


def test_positions_are_exact_on_many_ranges(spark):
    rows = spark.range(0, 1_000_000, 1, 16).select(
        "id", F.pmod(F.xxhash64("id"), F.lit(1000)).alias("a"), F.xxhash64("id", F.lit(1)).alias("b")
    )
    found = dense_index(rows, ["a", "b"], "at").toPandas().sort_values(["a", "b"])
    assert (found["at"].to_numpy() == np.arange(1_000_000)).all()
    summed = running_sum(rows.where("id < 50000"), ["a", "b"], F.col("a"), "before").toPandas().sort_values(["a", "b"])
    assert (summed["before"].to_numpy() == np.cumsum(summed["a"]) - summed["a"]).all()
    high = prefix_max_before(rows, "b", "a", "high").toPandas().sort_values("b")
    assert (high["high"].to_numpy()[1:] == np.maximum.accumulate(high["a"].to_numpy())[:-1]).all()


def _same(a, b):
    a, b = (x.toPandas().astype(str) for x in (a, b))
    order = sorted(a.columns)
    a, b = (x[order].sort_values(order).reset_index(drop=True) for x in (a, b))
    pd.testing.assert_frame_equal(a, b)


RATING_FILE = ["1,10,4.0,5", "2,10,3", "1,20,4d", "1,20,1e0\r", "userId,productId,rating,timestamp", "1,10,2.5"]


def _solve(matrix, iterations, start):
    """Zero-filled alternating least squares on a dense matrix."""
    n, m = matrix.shape
    q, eye = start, np.eye(15)
    for _ in range(iterations):
        p = matrix @ q @ np.linalg.inv(q.T @ q + 0.001 * m * eye)
        q = matrix.T @ p @ np.linalg.inv(p.T @ p + 0.001 * n * eye)
    return p, q


def _start(m):
    return np.array([[(7 * j + 13 * f) % 101 / 101 for f in range(15)] for j in range(1, m + 1)])


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.01"


def _pivot(frame, column="rating"):
    return frame.pivot(index="user_id", columns="product_id", values=column).fillna(0.0)


def test_training_curve_matches_numpy(spark, small):
    current = clean.current_ratings(tables.ratings(spark, small)).toPandas()
    table = _pivot(current)
    start = np.array([[(7 * j + 13 * f) % 101 / 101 for f in range(15)] for j in table.columns])
    curve = {r.iteration: r.rmse for r in als_queries.als_training_curve(spark, small).collect()}
    for iteration in (1, 10):
        p, q = _solve(table.to_numpy(), iteration, start)
        assert abs(curve[iteration] - np.sqrt(np.mean((table.to_numpy() - p @ q.T) ** 2))) < 1e-6
