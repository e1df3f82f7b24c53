"""Five unrated products for every user, whether or not anybody resembles them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raterlink.config import TOP_N, materialize
from raterlink.operators import clean, neighborhood
from raterlink.plans.factor_jobs import popular_unrated
from raterlink.plans.neighbor_queries import unseen_top_n
from raterlink.plans.neighbor_sql import CANDIDATES_CTE, CURRENT_RATINGS_CTE, SIMILARITY_CTE
from raterlink.sources import tables
from raterlink.sources.published import publish

RECOMMEND_EVERYONE_SQL = f"""
WITH {CURRENT_RATINGS_CTE}, {SIMILARITY_CTE}, {CANDIDATES_CTE},
everyone AS (SELECT user_id FROM ratings UNION SELECT user_id FROM target_users),
near AS (
  SELECT user_id, product_id,
         row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) AS place
  FROM cand WHERE (user_id, product_id) NOT IN (SELECT (user_id, product_id) FROM c)
),
popular AS (SELECT product_id, count(*) AS raters FROM c GROUP BY product_id),
items AS (
  SELECT user_id, product_id, 0 AS part, place FROM near WHERE place <= 5
  UNION ALL
  SELECT user_id, product_id, 1, row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, product_id)
  FROM everyone CROSS JOIN popular
  WHERE (user_id, product_id) NOT IN (SELECT (user_id, product_id) FROM c)
    AND (user_id, product_id) NOT IN (SELECT (user_id, product_id) FROM near WHERE place <= 5)
),
ranked AS (
  SELECT user_id, product_id, part,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY part, place) AS INTEGER) AS rank
  FROM items
)
SELECT user_id, rank, product_id, name, CASE part WHEN 0 THEN 'neighbors' ELSE 'popular' END AS source
FROM ranked LEFT JOIN catalog USING (product_id) WHERE rank <= 5
"""


def recommend_everyone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id, rank, product_id, name, source: products liked by neighbours first, then popular ones."""
    raw = tables.ratings(spark, tables_dir)
    current = materialize(clean.current_ratings(raw), "current")
    near = materialize(unseen_top_n(current).select("user_id", "rank", "product_id"), "near")
    pairs = ["user_id", "product_id"]
    users = raw.select("user_id").unionByName(tables.target_users(spark, tables_dir).select("user_id"))
    popular = popular_unrated(current, TOP_N, current.select(*pairs).unionByName(near.select(*pairs)), users)
    both = near.withColumn("source", F.lit("neighbors")).unionByName(popular.withColumn("source", F.lit("popular")))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("source", "rank"))
    listed = both.withColumn("rank", rank).where(F.col("rank") <= TOP_N)
    names = clean.catalog_names(tables.products(spark, tables_dir))
    return neighborhood.attach_product_names(listed, names).select("user_id", "rank", "product_id", "name", "source")


def run_recommend_everyone(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    return publish(spark, out_dir, {"recommendations": recommend_everyone(spark, tables_dir)})
