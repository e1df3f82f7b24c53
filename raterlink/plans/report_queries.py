"""Summary and audit queries over a folder of rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlink.config import MIN_COMMON, NEIGHBORS, TOP_N
from raterlink.operators import clean, neighborhood, reports, similarity, updates
from raterlink.operators.events import late_rows
from raterlink.sources import tables


def _raw(spark, d):
    return tables.ratings(spark, d)


def _clean(spark, d):
    return clean.current_ratings(_raw(spark, d))


def dedupe_ratings(spark: SparkSession, d: str) -> DataFrame:
    return clean.dedupe_ratings(_raw(spark, d))


def dataset_counts(spark: SparkSession, d: str) -> DataFrame:
    return reports.dataset_counts(
        _raw(spark, d).select("user_id"), _clean(spark, d), tables.products(spark, d).select("product_id")
    )


def user_history(spark: SparkSession, d: str) -> DataFrame:
    return reports.user_history(_clean(spark, d))


def split_ratings(spark: SparkSession, d: str) -> DataFrame:
    return clean.split_ratings(_clean(spark, d))


def catalog_latest(spark: SparkSession, d: str) -> DataFrame:
    return clean.catalog_latest(tables.products(spark, d))


def rated_mask(spark: SparkSession, d: str) -> DataFrame:
    return clean.rated_mask(_clean(spark, d))


def pair_load_by_product(spark: SparkSession, d: str) -> DataFrame:
    return reports.pair_load_by_product(clean.train_part(_clean(spark, d)))


def catalog_name_groups(spark: SparkSession, d: str) -> DataFrame:
    return reports.catalog_name_groups(clean.catalog_latest(tables.products(spark, d)))


def product_popularity(spark: SparkSession, d: str) -> DataFrame:
    raw = _raw(spark, d)
    return reports.product_popularity(
        raw.select("product_id"), clean.current_ratings(raw), clean.catalog_names(tables.products(spark, d))
    )


def rating_distribution(spark: SparkSession, d: str) -> DataFrame:
    return reports.rating_distribution(_clean(spark, d))


def user_activity(spark: SparkSession, d: str) -> DataFrame:
    return reports.user_activity(clean.dedupe_ratings(_raw(spark, d)))


def cold_start_users(spark: SparkSession, d: str) -> DataFrame:
    c = _clean(spark, d)
    return reports.cold_start_users(clean.train_part(c), clean.test_part(c))


def neighbor_coverage(spark: SparkSession, d: str) -> DataFrame:
    train = clean.train_part(_clean(spark, d))
    return reports.neighbor_coverage(train, similarity.user_similarity(train, MIN_COMMON))


def recommendation_coverage(spark: SparkSession, d: str) -> DataFrame:
    c = _clean(spark, d)
    train = clean.train_part(c)
    nb = similarity.nearest_users(train, MIN_COMMON, NEIGHBORS)
    recs = neighborhood.best_candidates(train, nb, TOP_N)
    return reports.recommendation_coverage(c, recs)


def updates_audit(spark: SparkSession, d: str) -> DataFrame:
    return updates.updates_audit(tables.rating_updates(spark, d))


def merged_ratings(spark: SparkSession, d: str) -> DataFrame:
    """Current ratings after the change feed: the result of the merge job."""
    winners = updates.winning_updates(tables.rating_updates(spark, d))
    return updates.merge_updates(_clean(spark, d), winners)


def late_ratings(spark: SparkSession, d: str) -> DataFrame:
    """Rows more than a day behind the newest first-time rating of all earlier-loaded rows."""
    return late_rows(tables.read_table(spark, d, "ratings").distinct())


def hourly_product_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rating events per product and UTC hour of rated_at (identical rows once)."""
    from raterlink.operators.events import hourly_counts

    return hourly_counts(tables.read_table(spark, d, "ratings"))


def daily_top_products(spark: SparkSession, d: str) -> DataFrame:
    from raterlink.operators.events import daily_top

    return daily_top(tables.read_table(spark, d, "ratings"))


def current_user_means(spark: SparkSession, d: str) -> DataFrame:
    """n and mean of each user's current ratings (re-ratings replace earlier values)."""
    return _clean(spark, d).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )
