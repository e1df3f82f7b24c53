"""Zero-filled ALS queries over the ratings table.

The matrix is the deduplicated ratings: one row per user and one column per
product that has a current rating, unrated cells zero.  Initial product
factors are built from the product id, so every run is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlink.config import ALS_ITERATIONS, ALS_PENALTY, ALS_RANK, ALS_REG
from raterlink.operators import als, clean, neighborhood
from raterlink.operators.longest_first import best_products
from raterlink.sources import tables


def rating_cells(clean_ratings: DataFrame):
    """(cells, row_keys, col_keys) of the single matrix built from current ratings."""
    cells = clean_ratings.select(
        F.lit(0).cast("long").alias("g"),
        F.col("user_id").alias("u"),
        F.col("product_id").alias("i"),
        F.col("rating").alias("r"),
    )
    row_keys = cells.select("g", "u").distinct()
    col_keys = cells.select("g", "i").distinct()
    return cells, row_keys, col_keys


def initial_items(col_keys: DataFrame, rank: int = ALS_RANK) -> DataFrame:
    return col_keys.select("g", "i", *als.init_features(F.col("i"), rank))


def fit_ratings(clean_ratings: DataFrame, iterations: int = ALS_ITERATIONS, rank: int = ALS_RANK, reg: float = ALS_REG):
    cells, row_keys, col_keys = rating_cells(clean_ratings)
    return als.fit(cells, row_keys, col_keys, initial_items(col_keys, rank), rank, reg, iterations)


def _clean(spark, tables_dir):
    return clean.current_ratings(tables.ratings(spark, tables_dir))


def als_init_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, col_keys = rating_cells(_clean(spark, tables_dir))
    return initial_items(col_keys).select(F.col("i").alias("product_id"), als.to_array(ALS_RANK).alias("features"))


def als_gram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regularised Gram matrix of the initial product factors, as (i, j, value)."""
    _, _, col_keys = rating_cells(_clean(spark, tables_dir))
    g = als.gram_stats(initial_items(col_keys), ALS_RANK, ALS_REG)
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("i"),
                F.lit(b).alias("j"),
                (F.col("gram")[a * ALS_RANK + b] + (F.lit(ALS_REG) * F.col("n") if a == b else F.lit(0.0))).alias("value"),
            )
            for a in range(ALS_RANK)
            for b in range(ALS_RANK)
        ]
    )
    return g.select(F.inline(cells)).select(
        F.col("i").cast("int"), F.col("j").cast("int"), "value"
    )


def als_user_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells, row_keys, col_keys = rating_cells(_clean(spark, tables_dir))
    p = als.user_step(cells.where(F.col("r") != 0), row_keys, initial_items(col_keys), ALS_REG, ALS_RANK)
    return p.select(F.col("u").alias("user_id"), als.to_array(ALS_RANK).alias("features"))


def als_product_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = fit_ratings(_clean(spark, tables_dir), iterations=1)
    return model.items.select(F.col("i").alias("product_id"), als.to_array(ALS_RANK).alias("features"))


def als_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = fit_ratings(_clean(spark, tables_dir))
    users = model.users.select(F.lit("user").alias("side"), F.col("u").alias("id"), als.to_array(ALS_RANK).alias("features"))
    items = model.items.select(F.lit("product").alias("side"), F.col("i").alias("id"), als.to_array(ALS_RANK).alias("features"))
    return users.unionByName(items)


def als_reconstruction_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _clean(spark, tables_dir)
    model = fit_ratings(c, iterations=1)
    cells, _, _ = rating_cells(c)
    return als.reconstruction_rmse(model, cells).select(
        "rmse", F.col("n_users").alias("u"), F.col("n_items").alias("i")
    )


def training_curve(model) -> DataFrame:
    from pyspark.sql import Window

    return model.curve.select(
        "iteration", "rmse", F.avg("rmse").over(Window.partitionBy("g")).alias("mean_rmse")
    )


def als_training_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_curve(fit_ratings(_clean(spark, tables_dir)))


def als_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the (user, product) pairs of the change feed under the fitted model."""
    model = fit_ratings(_clean(spark, tables_dir))
    pairs = tables.rating_updates(spark, tables_dir).select(
        F.lit(0).cast("long").alias("g"), F.col("user_id").alias("u"), F.col("product_id").alias("i")
    ).distinct()
    return als.score_pairs(model, pairs).select(
        F.col("u").alias("user_id"), F.col("i").alias("product_id"), "score"
    )


def recommend(model, clean_ratings: DataFrame, penalty=ALS_PENALTY, k: int = 1) -> DataFrame:
    """Per user the best product by score minus ``penalty`` on rated cells (None: excluded)."""
    rated = clean.rated_mask(clean_ratings).select(F.col("user_id").alias("u"), F.col("product_id").alias("i"))
    best = best_products(model.users, model.items, model.rank, k=k, rated=rated, penalty=penalty)
    return best.select(F.col("u").alias("user_id"), F.col("i").alias("product_id"), "score")


def als_recommend_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _clean(spark, tables_dir)
    return recommend(fit_ratings(c), c, penalty=None)


def als_ratings_recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _clean(spark, tables_dir)
    return recommend(fit_ratings(c), c, penalty=ALS_PENALTY)


def report_lines(recs: DataFrame) -> DataFrame:
    """The human-readable line of each recommendation (score to six decimals)."""
    return recs.select(
        F.format_string(
            "The product predicted for user_id %d: for product_id %d: Predicted rating is %.6f",
            "user_id",
            "product_id",
            "score",
        ).alias("line"),
        "user_id",
    )


def recommendation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_lines(als_ratings_recommend(spark, tables_dir)).select("line")


def als_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _clean(spark, tables_dir)
    train, test = clean.train_part(c), clean.test_part(c)
    model = fit_ratings(train)
    pairs = test.select(F.lit(0).cast("long").alias("g"), F.col("user_id").alias("u"), F.col("product_id").alias("i"))
    pred = als.score_pairs(model, pairs).select(
        F.col("u").alias("user_id"), F.col("i").alias("product_id"), F.coalesce("score", F.lit(0.0)).alias("prediction")
    )
    return neighborhood.rmse(pred, test).select("rmse", "n")
