"""Operators against brute-force versions on small generated inputs."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from raterlink.operators import clean, neighborhood, similarity
from raterlink.operators.indexing import dense_index
from raterlink.operators.running import prefix_max_before


def _ratings(n_users=60, n_products=25, seed=7):
    rnd = random.Random(seed)
    rows = []
    for u in range(n_users):
        k = rnd.choice([2, 5, 12, 20])
        for p in rnd.sample(range(n_products), k):
            rows.append((u, p, rnd.choice([0.0, 0.5, 1.0, 2.5, 3.0, 4.5, 5.0])))
    # one product rated by almost everyone, like a bestseller
    rows += [(u, 1000, 4.0) for u in range(n_users) if u % 7]
    return rows


def _brute_similarity(rows, min_common):
    by_user = {}
    for u, p, r in rows:
        by_user.setdefault(u, {})[p] = r
    out = {}
    users = sorted(by_user)
    for a in users:
        for b in users:
            if a >= b:
                continue
            common = set(by_user[a]) & set(by_user[b])
            if len(common) < min_common:
                continue
            dot = sum(by_user[a][p] * by_user[b][p] for p in common)
            na = sum(by_user[a][p] ** 2 for p in common)
            nb = sum(by_user[b][p] ** 2 for p in common)
            den = np.sqrt(na) * np.sqrt(nb)
            out[(a, b)] = (0.0 if den == 0 else dot / den, len(common))
    return out


def test_prefix_filtered_similarity_equals_all_pairs(spark):
    rows = _ratings()
    df = spark.createDataFrame(rows, "user_id long, product_id long, rating double")
    for t in (1, 3, 6):
        got = {
            (r.user_a, r.user_b): (r.similarity, r.n_common)
            for r in similarity.user_similarity(df, min_common=t, block_size=8).collect()
        }
        want = _brute_similarity(rows, t)
        assert got.keys() == want.keys()
        for key, (s, n) in want.items():
            assert got[key][1] == n and abs(got[key][0] - s) < 1e-12
            assert 0.0 <= got[key][0] <= 1.0 + 1e-12


def test_similarity_plan_has_no_cartesian_product(spark):
    df = spark.createDataFrame(_ratings(), "user_id long, product_id long, rating double")
    plan = similarity.user_similarity(df, 10)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.createDataFrame(_ratings(), "user_id long, product_id long, rating double")
    parts = clean.split_ratings(df)
    assert parts.count() == df.count()
    again = clean.split_ratings(df.repartition(7)).select("user_id", "product_id", F.col("part").alias("p2"))
    joined = parts.join(again, ["user_id", "product_id"])
    assert joined.where(F.col("part") != F.col("p2")).count() == 0
    share = parts.where(F.col("part") == "train").count() / parts.count()
    assert 0.5 < share < 0.9


def test_dedupe_last_loaded_wins_and_nulls_never_win(spark):
    rows = [
        (1, 10, 2.0, 1, None), (1, 10, 4.0, 2, None),  # later seq wins
        (2, 10, 3.0, 5, "2025-01-02 00:00:00"), (2, 10, 1.0, 5, "2025-01-01 00:00:00"),  # same seq: later time
        (3, 10, 3.0, 5, None), (3, 10, 2.0, 5, "2025-01-01 00:00:00"),  # null time is earliest
        (4, 10, 2.0, 5, None), (4, 10, 3.5, 5, None),  # full tie: greater rating
        (5, 10, 2.0, 1, None), (5, 10, None, 9, None),  # a null rating never wins
    ]
    df = spark.createDataFrame(rows, "user_id long, product_id long, rating double, seq long, rated_at string").withColumn(
        "rated_at", F.col("rated_at").cast("timestamp")
    )
    got = {r.user_id: r.rating for r in clean.dedupe_ratings(df).collect()}
    assert got == {1: 4.0, 2: 3.0, 3: 2.0, 4: 3.5, 5: 2.0}


def test_dense_index_follows_order(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(101)], "id long, key long").repartition(5)
    got = {r.id: r.idx for r in dense_index(df, ["key"], "idx").collect()}
    want = {i: rank for rank, i in enumerate(sorted(range(101), key=lambda i: (i * 37) % 101))}
    assert got == want


def test_running_max_before(spark):
    rnd = random.Random(1)
    rows = [(rnd.randrange(40), rnd.randrange(1000)) for _ in range(200)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(6)
    got = {(r.k, r.v, r.prev) for r in prefix_max_before(df, "k", "v", "prev").collect()}
    want = set()
    for k, v in rows:
        before = [w for kk, w in rows if kk < k]
        want.add((k, v, max(before) if before else None))
    assert got == want


def test_a_neighbour_of_everyone_is_dealt_over_tasks(spark):
    near = [(u, v, 1.0) for u in range(4000) for v in {-1, u // 4}]
    neighbors = spark.createDataFrame(near, "user_id long, neighbor_id long, similarity double")
    train = spark.createDataFrame([(v, p, float(p)) for v in range(-1, 1000) for p in range(3)],
                                  "user_id long, product_id long, rating double")
    met = neighborhood.neighbor_ratings(neighbors, train, lists_at_once=100).select("user_id", "product_id", "r_v")
    assert sorted(map(tuple, met.collect())) == sorted((u, p, float(p)) for u, _, _ in near for p in range(3))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = neighborhood.neighbor_ratings(neighbors, train, lists_at_once=100)
        sizes = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == 8 and max(sizes) < 3 * np.median(sizes)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_split_by_weights(spark):
    pairs = spark.range(20_000).select(F.col("id").alias("user_id"), (F.col("id") % 97).alias("product_id"))
    parts = clean.split_by_weights(pairs, (70, 15, 15), seed=4)
    sizes = [n for _, n in sorted(map(tuple, parts.groupBy("part").count().collect()))]
    assert np.allclose(np.array(sizes) / 20_000, [0.7, 0.15, 0.15], atol=0.02)
    other = clean.split_by_weights(pairs.repartition(5), (70, 15, 15), seed=4)
    assert other.exceptAll(parts).count() == 0
    assert clean.split_by_weights(pairs, (70, 15, 15), seed=5).exceptAll(parts).count() > 5000
