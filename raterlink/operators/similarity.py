"""User-user cosine similarity over co-rated products, and neighbour lists.

sim(u, v) = sum r_u*r_v / (sqrt(sum r_u^2) * sqrt(sum r_v^2)) over the
products both users rated, 0.0 when the denominator is 0; the norms cover the
co-rated products only and ratings are not centred.

Users with fewer than ``min_common`` products are in no pair.  The others meet in
tiles of bounded size (``rating_tiles``), where common products are added up in
arrays, so no row is made for a product that two users share.  Neighbour lists
leave a tile with the k best of each user only.

Where few users changed, their pairs are found by prefix filtering: order products
by how many users rated them, rarest first; two users sharing ``t`` products must
share one among the first ``n - t + 1`` products of each user's list (their rarest
shared product is one).  Candidates are then verified exactly on all their shared
products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raterlink.config import MIN_COMMON, NEIGHBORS, materialize
from raterlink.operators.pairs import DEFAULT_BLOCK, pairs_with_targets, pairs_within_groups
from raterlink.operators.rating_tiles import blocks_for, dealt, over_tiles, pair_work, rating_lists

USERS_IN_TILE = 8_192  # on each side, where all pairs are given
USERS_IN_SLICE = 32_768  # where only the nearest ones are


def co_ratings(train: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Both users' ratings for every product two users rated (user_a < user_b).

    The output itself is quadratic in the raters of each product; hot products
    are split over many tasks by ``pairs_within_groups``.
    """
    pairs = pairs_within_groups(
        train.select("product_id", "user_id", "rating"), "product_id", "user_id", ["rating"], block_size
    )
    return pairs.select(
        F.col("user_id_a").alias("user_a"),
        F.col("user_id_b").alias("user_b"),
        "product_id",
        "rating_a",
        "rating_b",
    )


def _pair_sums(co: DataFrame) -> DataFrame:
    """What cosine and overlap need, from rows (user_a, user_b, rating_a, rating_b)."""
    return co.groupBy("user_a", "user_b").agg(
        F.sum(F.col("rating_a") * F.col("rating_b")).alias("dot"),
        F.sum(F.col("rating_a") * F.col("rating_a")).alias("na"),
        F.sum(F.col("rating_b") * F.col("rating_b")).alias("nb"),
        F.count(F.lit(1)).alias("n_common"),
    )


def cosine(sums: DataFrame) -> DataFrame:
    """user_a, user_b, similarity, n_common from the sums of each pair."""
    denom = F.sqrt("na") * F.sqrt("nb")
    sim = F.when(denom == 0, F.lit(0.0)).otherwise(F.col("dot") / denom)
    return sums.select("user_a", "user_b", sim.alias("similarity"), "n_common")


def prefix_entries(train: DataFrame, min_common: int) -> DataFrame:
    """The (product, user) entries in each user's prefix, with the user's count.

    Products are ordered by (raters descending, id descending) from the end of
    each user's list; the last ``min_common - 1`` are dropped.
    """
    freq = train.groupBy("product_id").agg(F.count(F.lit(1)).alias("raters"))
    by_user = Window.partitionBy("user_id")
    from_end = by_user.orderBy(F.col("raters").desc(), F.col("product_id").desc())
    ranked = (
        train.select("user_id", "product_id")
        .join(freq, "product_id")
        .withColumn("n_user", F.count(F.lit(1)).over(by_user))
        .where(F.col("n_user") >= min_common)
        .withColumn("pos_from_end", F.row_number().over(from_end))
    )
    return ranked.where(F.col("pos_from_end") >= min_common).select("product_id", "user_id", "n_user")


def candidate_pairs(
    train: DataFrame, min_common: int, block_size: int = DEFAULT_BLOCK, targets: DataFrame | None = None
) -> DataFrame:
    """Pairs (user_a < user_b) that may share ``min_common`` products; a superset.

    With ``targets`` (distinct user_id), only pairs with at least one of them.
    """
    pre = prefix_entries(train, min_common)
    if targets is None:
        pairs = pairs_within_groups(pre, "product_id", "user_id", ["n_user"], block_size)
    else:
        pairs = pairs_with_targets(pre, targets, "product_id", "user_id", ["n_user"], block_size)
    return pairs.select(
        F.col("user_id_a").alias("user_a"),
        F.col("user_id_b").alias("user_b"),
        F.col("n_user_a").alias("n_a"),
        F.col("n_user_b").alias("n_b"),
    ).dropDuplicates(["user_a", "user_b"])


def verify_pairs(train: DataFrame, cands: DataFrame) -> DataFrame:
    """Exact co-rated sums of candidate pairs.

    Each pair is expanded by the products of its user with the shorter list and
    looked up by (other user, product), so the work is the sum of the shorter
    list lengths, not of all pairs sharing a product.
    """
    a_short = F.col("n_a") <= F.col("n_b")
    probes = cands.select(
        "user_a",
        "user_b",
        F.when(a_short, F.col("user_a")).otherwise(F.col("user_b")).alias("x"),
        F.when(a_short, F.col("user_b")).otherwise(F.col("user_a")).alias("y"),
    )
    rx = train.select(F.col("user_id").alias("x"), "product_id", F.col("rating").alias("r_x"))
    ry = train.select(F.col("user_id").alias("y"), "product_id", F.col("rating").alias("r_y"))
    rows = probes.join(rx, "x").join(ry, ["y", "product_id"])
    x_is_a = F.col("x") == F.col("user_a")
    co = rows.select(
        "user_a",
        "user_b",
        F.when(x_is_a, F.col("r_x")).otherwise(F.col("r_y")).alias("rating_a"),
        F.when(x_is_a, F.col("r_y")).otherwise(F.col("r_x")).alias("rating_b"),
    )
    return _pair_sums(co)


def _met_users(
    train: DataFrame, min_common: int, block_size: int, targets: DataFrame | None, k: int | None = None
) -> DataFrame:
    """user_id, other and their sums, from tiles of users (see ``rating_tiles``)."""
    lists = rating_lists(train).where(F.size("products") >= min_common)
    if targets is None:
        lists = lists.withColumn("chosen", F.lit(True))
    else:
        lists = lists.join(targets.select("user_id", F.lit(True).alias("chosen")).distinct(), "user_id", "left")
        lists = lists.withColumn("chosen", F.coalesce("chosen", F.lit(False)))
    lists = materialize(lists, "rating_lists")
    users, asking = lists.agg(F.count("*"), F.count_if("chosen")).first()
    blocks, slices = blocks_for(lists, asking, block_size), users // block_size + 1
    return over_tiles(
        lists.where("chosen").drop("chosen").withColumn("block", dealt("user_id", blocks)),
        lists.withColumn("slice", dealt("user_id", slices)),
        blocks, slices, pair_work(min_common, k),
        "user_id long, other long, dot double, na double, nb double, n_common long",
    )


def pair_sums(
    train: DataFrame,
    min_common: int = MIN_COMMON,
    block_size: int = USERS_IN_TILE,
    targets: DataFrame | None = None,
) -> DataFrame:
    """user_a < user_b, dot, na, nb, n_common for pairs with n_common >= min_common.

    ``targets`` (user_id) spares the work for pairs without any of these users.
    """
    met = _met_users(train, min_common, block_size, targets)
    in_order = F.col("user_id") < F.col("other")
    return met.select(
        F.least("user_id", "other").alias("user_a"),
        F.greatest("user_id", "other").alias("user_b"),
        "dot",
        F.when(in_order, F.col("na")).otherwise(F.col("nb")).alias("na"),
        F.when(in_order, F.col("nb")).otherwise(F.col("na")).alias("nb"),
        "n_common",
    )


def user_similarity(
    train: DataFrame,
    min_common: int = MIN_COMMON,
    block_size: int = USERS_IN_TILE,
    targets: DataFrame | None = None,
) -> DataFrame:
    """user_a, user_b, similarity, n_common of the pairs that ``pair_sums`` gives."""
    return cosine(pair_sums(train, min_common, block_size, targets))


def symmetric_similarity(sim: DataFrame) -> DataFrame:
    """Each undirected edge in both directions, in one pass over the edges."""
    both = F.array(
        F.struct(
            F.col("user_a").alias("user_id"),
            F.col("user_b").alias("neighbor_id"),
            F.col("similarity"),
            F.col("n_common"),
        ),
        F.struct(
            F.col("user_b").alias("user_id"),
            F.col("user_a").alias("neighbor_id"),
            F.col("similarity"),
            F.col("n_common"),
        ),
    )
    return sim.select(F.inline(both))


def nearest(edges: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """The k most similar neighbours of each user (similarity descending, then lower id).

    The row_number filter plans as a per-user group limit, so each user keeps
    at most k rows before the final sort.
    """
    order = Window.partitionBy("user_id").orderBy(F.col("similarity").desc(), F.col("neighbor_id").asc())
    return (
        edges.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("user_id", "neighbor_id", "rank", "similarity", "n_common")
    )


def top_neighbors(sim: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """Per user the k most similar users, each pair serving both."""
    return nearest(symmetric_similarity(sim), k)


def nearest_users(
    train: DataFrame,
    min_common: int = MIN_COMMON,
    k: int = NEIGHBORS,
    targets: DataFrame | None = None,
    block_size: int = USERS_IN_SLICE,
) -> DataFrame:
    """The lists of ``top_neighbors(user_similarity(train, min_common), k)``, without keeping all pairs.

    With ``targets`` (user_id) only the lists of these users.
    """
    met = _met_users(train, min_common, block_size, targets, k)
    edges = cosine(met.withColumnsRenamed({"user_id": "user_a", "other": "user_b"}))
    return nearest(edges.withColumnsRenamed({"user_a": "user_id", "user_b": "neighbor_id"}), k)
