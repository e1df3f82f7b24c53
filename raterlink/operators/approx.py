"""Estimates with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and medians the
Greenwald-Khanna summary behind ``percentile_approx``; both merge partial
sketches, so no group is gathered in one task.  Heavy products use exact
partial-aggregated counts, which cost no more than a sketch here and carry no
error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.005
MEDIAN_ACCURACY = 10000


def dataset_counts(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("users"),
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("long").alias("products"),
        F.approx_count_distinct(F.xxhash64("user_id", "product_id"), DISTINCT_RSD).cast("long").alias("pairs"),
    )


def product_rating_median(clean: DataFrame) -> DataFrame:
    return clean.groupBy("product_id").agg(
        F.percentile_approx("rating", 0.5, MEDIAN_ACCURACY).alias("median_rating"),
        F.count(F.lit(1)).alias("n"),
    )


def heavy_products(clean: DataFrame, share: float = 0.01) -> DataFrame:
    counts = clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = clean.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(0))
    return (
        counts.withColumn("_k", F.lit(0))
        .join(F.broadcast(total), "_k")
        .where(F.col("n") >= F.lit(share) * F.col("_total"))
        .select("product_id", "n")
    )
