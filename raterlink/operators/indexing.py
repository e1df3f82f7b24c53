"""Positions and running sums in a global order, without a single-task window.

``row_number() over (order by ...)`` with no partition clause runs in one task.
Here the rows are sorted by range and written once with their place in the
partition; a table with one row per partition carries what lies before it.
Writing first matters: planned twice, the range partitioning would be sampled
twice and the two plans could cut the rows at different places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raterlink.config import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def dense_index(df: DataFrame, order_cols: list, name: str = "idx") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... following ``order_cols`` (ties in any order)."""
    place = F.monotonically_increasing_id()
    numbered = materialize(
        df.orderBy(*order_cols).select(
            "*",
            F.shiftright(place, _ROW_BITS).alias("_range"),
            place.bitwiseAND((1 << _ROW_BITS) - 1).alias("_pos"),
        ),
        "ordered",
    )
    before = _sums_before(numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")))
    return numbered.join(F.broadcast(before), "_range").select(
        *df.columns, (F.col("_before") + F.col("_pos")).alias(name)
    )


def running_sum(df: DataFrame, order_cols: list, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of the whole-number ``value`` over all rows before this one."""
    ordered = materialize(
        df.withColumn("_value", value.cast("long"))
        .orderBy(*order_cols)
        .select("*", F.monotonically_increasing_id().alias("_place")),
        "ordered",
    ).withColumn("_range", F.shiftright("_place", _ROW_BITS))
    before = _sums_before(ordered.groupBy("_range").agg(F.sum("_value").alias("_n")))
    earlier = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ordered.withColumn("_within", F.coalesce(F.sum("_value").over(earlier), F.lit(0)))
        .join(F.broadcast(before), "_range")
        .select(*df.columns, (F.col("_before") + F.col("_within")).alias(name))
    )


def _sums_before(per_part: DataFrame) -> DataFrame:
    """``_part`` and ``_before``: the sum of ``_n`` over smaller parts (one row per part)."""
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
