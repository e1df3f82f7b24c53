"""Parquet tables the jobs read, with their declared schemas.

Each table lives at ``<tables_dir>/<name>.parquet``.  Readers select only the
columns a job needs, so Spark prunes the scan to those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("seq", T.LongType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

MATRIX_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("action", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TARGET_USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "catalog_lines": LINES_SCHEMA,
    "matrix_lines": MATRIX_LINES_SCHEMA,
    "rating_updates": UPDATES_SCHEMA,
    "target_users": TARGET_USERS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    """Read one table; ``columns`` limits the scan to those columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating events: user_id, product_id, rating, seq, rated_at."""
    return read_table(
        spark, tables_dir, "ratings", ["user_id", "product_id", "rating", "seq", "rated_at"]
    )


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products", ["product_id", "name", "category", "listed_at"])


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines", ["file_name", "line_no", "line"])


def catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_lines", ["file_name", "line_no", "line"])


def matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matrix_lines", ["file_name", "row_no", "line"])


def rating_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(
        spark,
        tables_dir,
        "rating_updates",
        ["update_id", "user_id", "product_id", "rating", "action", "updated_at"],
    )


def target_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "target_users", ["user_id", "list_name", "added_at"])
