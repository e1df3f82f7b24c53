"""Shards of nearly equal size that keep documents with like metadata together.

A k-d tree over numeric metadata: the documents are split at the weighted median
of the dimension in which they spread widest, then each part again, until there
is one part for each shard.  The medians come from distributed running sums, so
no task and no driver sees all documents.  The tree is over groups of equal
texts, which stay together unless a group is large for a shard; such a group is
dealt out in pieces by document id.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raterlink.operators.indexing import dense_index, running_sum
from raterlink.config import materialize

_GROUP = ["_text", "_crc", "_part"]


def text_position(value: Column) -> Column:
    """A number that orders strings by their first six bytes; null counts as empty."""
    start = F.substring(F.encode(F.coalesce(value.cast("string"), F.lit("")), "UTF-8"), 1, 6)
    return F.conv(F.rpad(F.hex(start), 12, "0"), 16, 10).cast("double")


def _look_up(values: dict[int, int]) -> Column:
    """The value for the row's ``_node``; there is one node for each shard at most."""
    return F.element_at(F.create_map(*(F.lit(x).cast("long") for pair in values.items() for x in pair)), F.col("_node"))


def split_into_shards(points: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``points`` with ``_node``, the number of their shard; each has a ``_weight``."""
    points = points.withColumn("_node", F.lit(0).cast("long"))
    spans = {0: shards}  # first shard of each node, and how many it has
    whole = None
    while max(spans.values()) > 1:
        found = points.groupBy("_node").agg(
            F.sum("_weight"), *(f(d) for d in dimensions for f in (F.min, F.max))
        ).collect()
        if not found:
            break
        extents = {row[0]: [high - low for low, high in zip(row[2::2], row[3::2], strict=True)] for row in found}
        whole = whole or [width or 1.0 for width in extents[0]]
        widest = {node: max(range(len(whole)), key=lambda i: e[i] / whole[i]) for node, e in extents.items()}
        weights = {row[0]: row[1] for row in sorted(found)}
        starts = dict(zip(weights, accumulate(weights.values(), initial=0), strict=False))
        cuts = {node: starts[node] + weights[node] * (spans[node] // 2) // spans[node] for node in weights}
        value = F.get(F.array(*dimensions), _look_up(widest).cast("int"))
        summed = running_sum(
            points.withColumn("_value", value), ["_node", "_value", *_GROUP], F.col("_weight"), "_before"
        )
        left = 2 * F.col("_before") + F.col("_weight") <= 2 * _look_up(cuts)
        step = _look_up({node: spans[node] // 2 for node in weights})
        split = (step > 0) & ~left
        points = summed.withColumn("_node", F.when(split, F.col("_node") + step).otherwise(F.col("_node")))
        points = points.drop("_before", "_value")
        spans = {
            first: size
            for node, n in spans.items()
            for first, size in ((node, n // 2), (node + n // 2, n - n // 2))
            if size
        }
    return points


def shard_documents(docs: DataFrame, shards: int = 40, metadata: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    ``size`` is the text's length in UTF-8 plus 16 bytes; a null text has none of
    its own.  The shards' sizes are nearly equal, ``slot`` counts a shard's
    documents from 0 by doc_id.  Dimensions are the logarithm of the size and the
    ``metadata`` columns in alphabetical order.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    dimensions = {f"_d{i}": text_position(F.col(column)) for i, column in enumerate(metadata)}
    rows = materialize(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("_crc"), F.xxhash64(text).alias("_text"),
            *(value.alias(name) for name, value in dimensions.items()),
        ),
        "document_sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    piece = total // (100 * shards) + 1  # so fewer than 100 groups a shard are larger than that
    large = rows.groupBy("_text", "_crc").agg(F.sum("size").alias("_all")).where(F.col("_all") > piece)
    parts = large.select("_text", "_crc", F.ceil(F.col("_all") / piece).alias("_parts"))
    rows = rows.join(F.broadcast(parts), ["_text", "_crc"], "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64("doc_id"), "_parts"), F.lit(0)).cast("long")
    )
    points = rows.groupBy(*_GROUP).agg(
        F.sum("size").alias("_weight"), F.log2(F.first("size")).alias("_size"), *(F.min(d).alias(d) for d in dimensions)
    )
    placed = split_into_shards(points, ["_size", *dimensions], shards).select(*_GROUP, F.col("_node").alias("shard"))
    rows = materialize(
        rows.join(placed, _GROUP).select("doc_id", "size", F.col("_crc").alias("text_crc32"), F.col("shard").cast("int")),
        "document_shards",
    )
    counts = dict(sorted(tuple(row) for row in rows.groupBy("shard").count().collect()))
    first = F.create_map(*(F.lit(x) for pair in zip(counts, accumulate(counts.values(), initial=0), strict=False) for x in pair)) if counts else F.lit(None)
    numbered = dense_index(rows, ["shard", "doc_id"], "_place")
    slot = F.col("_place") - F.element_at(first, F.col("shard")) if counts else F.col("_place")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot"))
