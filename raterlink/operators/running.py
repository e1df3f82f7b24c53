"""Running maximum in a global order, computed by a distributed sort.

``max(v) over (order by k rows between unbounded preceding and 1 preceding)``
without a partition clause runs in one task.  Here the distinct keys are
range-partitioned; each partition takes its running maximum locally, and a
table with one row per partition carries the maximum of everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raterlink.config import materialize


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among rows with a strictly smaller ``order_col``."""
    per_key = df.groupBy(order_col).agg(F.max(value_col).alias("_kmax"))
    # written once: planned twice, the sort would be sampled twice and cut differently
    parted = materialize(per_key.orderBy(order_col).select("*", F.spark_partition_id().alias("_part")), "ordered")
    local = parted.select(
        order_col,
        "_part",
        "_kmax",
        F.max("_kmax")
        .over(Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_local"),
    )
    part_max = local.groupBy("_part").agg(F.max("_kmax").alias("_pmax"))
    before = part_max.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    )
    keyed = local.join(F.broadcast(before), "_part").select(
        order_col,
        F.when(F.col("_prev").isNull(), F.col("_local"))
        .when(F.col("_local").isNull(), F.col("_prev"))
        .otherwise(F.greatest("_prev", "_local"))
        .alias(out),
    )
    return df.join(keyed, order_col, "left")
