"""Connected components of an undirected graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlink.config import discard, materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every linked id.

    Each iteration hangs every node's larger neighbours, then its smaller ones,
    under the smallest neighbour, until the graph is a set of stars.  Nothing but
    joins and minima is involved, so a node with many links is no special case.
    Null ids and links of an id to itself are ignored.
    """
    edges = materialize(
        links.select(F.greatest(a, b).cast("long").alias("id"), F.least(a, b).cast("long").alias("parent"))
        .where("id != parent")
        .distinct(),
        "links",
    )
    before = None
    while (now := _signature(edges)) != before:
        both = edges.select(
            F.inline(F.array(F.struct(F.col("id").alias("u"), F.col("parent").alias("v")),
                             F.struct(F.col("parent").alias("u"), F.col("id").alias("v"))))
        )
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("id"), F.col("low").alias("parent"))
        lowest = larger.groupBy("id").agg(F.min("parent").alias("low"))
        stars = (
            larger.join(lowest, "id")
            .select(F.explode(F.array("id", "parent")).alias("id"), F.col("low").alias("parent"))
            .where("id != parent")
            .distinct()
        )
        before, old, edges = now, edges, materialize(stars, "links")
        discard(old)
    roots = edges.select(F.col("parent").alias("id"), F.col("parent").alias("component")).distinct()
    return edges.select("id", F.col("parent").alias("component")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "parent"))).first())
