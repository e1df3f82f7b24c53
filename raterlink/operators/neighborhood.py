"""Neighbourhood rating prediction, candidate scoring and top-N lists.

prediction(u, p) = mean_u + sum sim*(r_v - mean_v) / sum |sim| over those of
u's first K neighbours who rated p; a neighbour who did not rate p still uses
one of the K places.  No contributor or zero weight gives mean_u; a user with
no training ratings gets 0.0.  Nothing is clamped.

score(u, p) = sum sim*r_v / sum sim over u's neighbours who rated p (raw
ratings, signed weights); a zero weight sum gives no candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raterlink.config import NEIGHBORS, SWEEP_KS, TOP_N, materialize
from raterlink.operators.rating_tiles import (
    blocks_for, dealt, met_ratings, neighbor_work, over_tiles, rating_lists, weighted_means,
)

RATINGS_IN_SLICE = 4_000_000


def user_means(train: DataFrame) -> DataFrame:
    """user_id, mean_rating (all train ratings, off-scale ones included), n."""
    return train.groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n")
    )


def _over_neighbors(
    neighbors: DataFrame, train: DataFrame, k: int, named: DataFrame | None, work: Callable, schema: str
) -> DataFrame:
    """What ``work`` makes of each user's first k neighbours and their ratings, in tiles (see ``rating_tiles``).

    ``named`` (user_id, product_id) are the products that each user's row names.
    """
    near = materialize(neighbors.where(F.col("rank") <= k).select("user_id", "neighbor_id", "rank", "similarity"), "neighbors")
    theirs = train.join(near.select(F.col("neighbor_id").alias("user_id")).distinct(), "user_id", "left_semi")
    theirs = materialize(theirs.select("user_id", "product_id", "rating"), "neighbor_ratings")
    items = F.array_sort(F.collect_list(F.struct("rank", "neighbor_id", "similarity"))).alias("items")
    lists = near.groupBy("user_id").agg(items).select(
        "user_id", F.col("items.neighbor_id").alias("near"), F.col("items.rank").alias("ranks"),
        F.col("items.similarity").alias("weights"),
    )
    if named is None:
        lists = lists.withColumn("named", F.array().cast("array<long>"))
    else:
        names = named.groupBy("user_id").agg(F.collect_set("product_id").alias("named"))
        lists = lists.join(names, "user_id", "left").withColumn("named", F.coalesce("named", F.array().cast("array<long>")))
    lists = materialize(lists, "neighbor_lists")
    blocks, slices = blocks_for(lists, lists.count()), theirs.count() // RATINGS_IN_SLICE + 1
    return over_tiles(
        lists.withColumn("block", dealt("user_id", blocks)),
        rating_lists(theirs.withColumn("slice", dealt("product_id", slices)), "slice"),
        blocks, slices, neighbor_work(work), schema,
    )


def _contributions(test: DataFrame, train: DataFrame, neighbors: DataFrame, max_k: int) -> DataFrame:
    """One row per (test pair, neighbour within max_k who rated the product)."""
    means = user_means(train).select("user_id", "mean_rating")
    centred = train.join(means, "user_id").select(
        "user_id", "product_id", (F.col("rating") - F.col("mean_rating")).alias("rating")
    )
    schema = "user_id long, product_id long, rank int, similarity double, dev double"
    return _over_neighbors(neighbors, centred, max_k, test, met_ratings, schema)


def _prediction(mean_col, num_col, den_col):
    return (
        F.when(F.col(mean_col).isNull(), F.lit(0.0))
        .when(F.col(den_col).isNull() | (F.col(den_col) == 0), F.col(mean_col))
        .otherwise(F.col(mean_col) + F.col(num_col) / F.col(den_col))
    )


def predict_ratings(
    test: DataFrame, train: DataFrame, neighbors: DataFrame, k: int = NEIGHBORS
) -> DataFrame:
    """user_id, product_id, prediction, actual for every test row."""
    contrib = _contributions(test, train, neighbors, k)
    sums = contrib.groupBy("user_id", "product_id").agg(
        F.sum(F.col("similarity") * F.col("dev")).alias("num"),
        F.sum(F.abs(F.col("similarity"))).alias("den"),
    )
    means = user_means(train).select("user_id", F.col("mean_rating").alias("mean_u"))
    return (
        test.join(sums, ["user_id", "product_id"], "left")
        .join(means, "user_id", "left")
        .select(
            "user_id",
            "product_id",
            _prediction("mean_u", "num", "den").alias("prediction"),
            F.col("rating").alias("actual"),
        )
    )


def rmse(predicted: DataFrame, actual: DataFrame) -> DataFrame:
    """Inner join on (user_id, product_id), then rmse, mse and n.

    ``predicted`` has a prediction column, ``actual`` a rating column.  With
    no shared keys rmse and mse are null and n is 0.
    """
    joined = predicted.join(actual, ["user_id", "product_id"])
    err2 = (F.col("prediction") - F.col("rating")) * (F.col("prediction") - F.col("rating"))
    return joined.agg(
        F.sqrt(F.avg(err2)).alias("rmse"), F.avg(err2).alias("mse"), F.count(F.lit(1)).alias("n")
    )


def neighborhood_sweep(
    test: DataFrame, train: DataFrame, neighbors: DataFrame, ks: Sequence[int] = SWEEP_KS
) -> DataFrame:
    """Holdout RMSE for each neighbourhood size in ``ks``, from one join.

    A contributor of rank r counts for every K >= r, so all sizes come from
    conditional sums over the same contribution rows.
    """
    ks = sorted(set(int(k) for k in ks))
    contrib = _contributions(test, train, neighbors, max(ks))
    aggs = []
    for k in ks:
        inside = F.col("rank") <= k
        aggs.append(F.sum(F.when(inside, F.col("similarity") * F.col("dev"))).alias(f"num_{k}"))
        aggs.append(F.sum(F.when(inside, F.abs(F.col("similarity")))).alias(f"den_{k}"))
    sums = contrib.groupBy("user_id", "product_id").agg(*aggs)
    means = user_means(train).select("user_id", F.col("mean_rating").alias("mean_u"))
    rows = test.join(sums, ["user_id", "product_id"], "left").join(means, "user_id", "left")
    errs = []
    for k in ks:
        e = _prediction("mean_u", f"num_{k}", f"den_{k}") - F.col("rating")
        errs.append(F.sum(e * e).alias(f"sse_{k}"))
    totals = rows.agg(F.count(F.lit(1)).alias("n"), *errs)
    per_k = F.array(
        *[F.struct(F.lit(k).alias("k"), F.col(f"sse_{k}").alias("sse")) for k in ks]
    )
    return totals.select("n", F.inline(per_k)).select(
        F.col("k").cast("int").alias("k"),
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
        F.col("n").cast("long").alias("n"),
    )


def neighbor_ratings(neighbors: DataFrame, train: DataFrame, lists_at_once: int = 10_000) -> DataFrame:
    """user_id, similarity, product_id, r_v: what each neighbour of a user rated.

    A neighbour on very many lists would meet all of them in one task.  Its lists
    are therefore dealt into parts of about ``lists_at_once``, and its ratings are
    sent to each part.
    """
    neighbors = materialize(neighbors.select("user_id", "neighbor_id", "similarity"), "neighbors")
    part = F.pmod(F.xxhash64("user_id"), "parts").alias("part")
    lists = neighbors.groupBy("neighbor_id").agg(F.ceil(F.count("*") / lists_at_once).alias("parts"))
    heavy = materialize(lists.where("parts > 1"), "heavy_neighbors")  # written, so that Spark sees how few they are
    near = neighbors.join(heavy, "neighbor_id", "left")
    dealt = near.withColumn("parts", F.coalesce("parts", F.lit(1))).select("user_id", "neighbor_id", "similarity", part)
    rated = train.select(F.col("user_id").alias("neighbor_id"), "product_id", F.col("rating").alias("r_v"))
    copies = rated.join(heavy, "neighbor_id", "left").select(
        "neighbor_id", "product_id", "r_v",
        F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part"),
    )
    return dealt.join(copies, ["neighbor_id", "part"]).select("user_id", "similarity", "product_id", "r_v")


def candidate_scores(
    train: DataFrame, neighbors: DataFrame, k: int = NEIGHBORS, exclude_seen: bool = False,
    seen: DataFrame | None = None, best: int | None = None,
) -> DataFrame:
    """user_id, product_id, score, support for products rated by a neighbour.

    ``exclude_seen`` leaves out what the user rated in ``train``, or the pairs of ``seen``.
    With ``best`` only candidates for each user's first ``best`` places are given, which
    is all that ``recommend_top_n`` needs.
    """
    left_out = (train if seen is None else seen) if exclude_seen or seen is not None else None
    schema = "user_id long, product_id long, score double, support long"
    # twice as many as needed, since Spark may round a score differently
    work = weighted_means(None if best is None else 2 * best)
    return _over_neighbors(neighbors, train, k, left_out, work, schema)


def best_candidates(
    train: DataFrame, neighbors: DataFrame, n: int = TOP_N, exclude_seen: bool = False, seen: DataFrame | None = None
) -> DataFrame:
    """user_id, rank, product_id, score: ``recommend_top_n`` of all candidates, without keeping them."""
    return recommend_top_n(candidate_scores(train, neighbors, exclude_seen=exclude_seen, seen=seen, best=n), n)


def recommend_top_n(scores: DataFrame, n: int = TOP_N) -> DataFrame:
    """user_id, rank, product_id, score: the n best candidates per user.

    Scores are compared rounded to 9 places, since their sums depend on the
    order of addition; ties go to the lower product id.
    """
    order = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), F.col("product_id").asc())
    return (
        scores.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("user_id", "rank", "product_id", "score")
    )


def attach_product_names(recs: DataFrame, names: DataFrame) -> DataFrame:
    """Add the catalog name; products missing from the catalog get null."""
    return recs.join(names.select("product_id", "name"), "product_id", "left")


def named_lists(recs_with_names: DataFrame, users: DataFrame) -> DataFrame:
    """user_id, names: each user's recommended names in rank order.

    Every user of ``users`` gets a row; users without recommendations get an
    empty list.  Lists hold at most the top-N rows of a user.
    """
    lists = recs_with_names.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "name"))).alias("items")
    )
    return users.select("user_id").distinct().join(lists, "user_id", "left").select(
        "user_id",
        F.coalesce(
            F.transform("items", lambda x: x["name"]), F.array().cast("array<string>")
        ).alias("names"),
    )
