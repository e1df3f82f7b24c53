"""Cleaning steps: current ratings, the train/test split and the catalog.

All of them are single grouped aggregations with map-side partial
aggregation, keyed on (user, product) or product id, so no key skew reaches a
single task beyond one pair or one catalog id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlink.config import RATED_THRESHOLD
from raterlink.functions.columns import earliest, is_train


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user_id, product_id).

    Rows with a null id or rating never take part.  Among the rest the row with
    the greatest seq wins, then the latest rated_at (null counts as earliest),
    then the greatest rating.  ``max`` over a struct compares field by field,
    so one partial-aggregating ``groupBy`` does it.
    """
    winner = F.max(
        F.struct(
            F.col("seq"),
            F.coalesce(F.col("rated_at"), earliest()).alias("rated_key"),
            F.col("rating"),
            F.col("rated_at"),
        )
    ).alias("w")
    return (
        ratings.where(
            F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("rating").isNotNull()
        )
        .groupBy("user_id", "product_id")
        .agg(winner)
        .select(
            "user_id",
            "product_id",
            F.col("w.rating").alias("rating"),
            F.col("w.seq").alias("seq"),
            F.col("w.rated_at").alias("rated_at"),
        )
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The three columns the recommenders use from the deduplicated ratings."""
    return dedupe_ratings(ratings).select("user_id", "product_id", "rating")


def split_ratings(clean: DataFrame) -> DataFrame:
    """Label each current rating 'train' or 'test' by a hash of its two ids.

    The label depends only on the ids, so it is the same for any partitioning
    or order and a pair keeps its part when other rows change.
    """
    return clean.select(
        "user_id",
        "product_id",
        "rating",
        F.when(is_train(), F.lit("train")).otherwise(F.lit("test")).alias("part"),
    )


def split_by_weights(clean: DataFrame, weights: Sequence[int] = (7, 3), seed: int = 1) -> DataFrame:
    """``clean`` with ``part``: 0, 1, ... in the proportions of ``weights``.

    The part follows from the seed and the two ids alone, like ``split_ratings``.
    """
    digits = F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), "user_id", "product_id")), 1, 8)
    bounds = [f"{2**32 * sum(weights[: n + 1]) // sum(weights):08x}" for n in range(len(weights) - 1)]
    return clean.withColumn("part", sum((F.when(digits >= bound, 1).otherwise(0) for bound in bounds), F.lit(0)))


def train_part(clean: DataFrame) -> DataFrame:
    return clean.where(is_train()).select("user_id", "product_id", "rating")


def test_part(clean: DataFrame) -> DataFrame:
    return clean.where(~is_train()).select("user_id", "product_id", "rating")


def holdout_pairs(test: DataFrame) -> DataFrame:
    """The test pairs without their labels: what a predictor is asked for."""
    return test.select("user_id", "product_id")


def rated_mask(clean: DataFrame, threshold: float = RATED_THRESHOLD) -> DataFrame:
    """Cells that count as rated: rating at least ``threshold``."""
    return clean.where(F.col("rating") >= F.lit(threshold)).select("user_id", "product_id")


def catalog_latest(products: DataFrame) -> DataFrame:
    """One row per product id, from its latest listing.

    Ties on listed_at go to the greater name, then the greater category; a
    null sorts lowest.  Names are kept exactly as stored.
    """
    latest = F.max(F.struct("listed_at", "name", "category")).alias("w")
    return products.groupBy("product_id").agg(latest).select(
        "product_id",
        F.col("w.name").alias("name"),
        F.col("w.category").alias("category"),
        F.col("w.listed_at").alias("listed_at"),
    )


def catalog_names(products: DataFrame) -> DataFrame:
    """product_id and the name of its latest listing."""
    return catalog_latest(products).select("product_id", "name")


def recommend_for_users(recs: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows of the given users (a semi join; users may repeat)."""
    return recs.join(users.select("user_id"), "user_id", "left_semi")
