"""Reusable column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from raterlink.config import TRAIN_MD5_BOUND

def earliest() -> Column:
    """Stands in for a missing time when "latest" decides a tie, so null sorts first."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def split_key(user_col: str = "user_id", product_col: str = "product_id") -> Column:
    """First eight hex digits of md5('user_id:product_id'), ids in decimal."""
    text = F.concat_ws(":", F.col(user_col).cast("string"), F.col(product_col).cast("string"))
    return F.substring(F.md5(text), 1, 8)


def is_train(user_col: str = "user_id", product_col: str = "product_id") -> Column:
    """True for the pairs of the train part; depends only on the two ids."""
    return split_key(user_col, product_col) < F.lit(TRAIN_MD5_BOUND)


def trimmed_lower(col: Column) -> Column:
    return F.lower(F.trim(col))
