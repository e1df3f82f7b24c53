"""Clusters of embedding vectors, exact in whole numbers.

Each component x becomes floor(scale * x), so distances and centroids are whole
numbers and the result does not depend on the order of addition.

The nearest centroid is found by equal-average equal-variance search.  With S
the sum of a vector's d components and V its deviation (times d), any two
vectors x and c are at least as far apart as

    d * |x - c|^2 >= (S_x - S_c)^2 + (V_x - V_c)^2

Centroids are sorted by S.  From the place of S_x the search goes outward, takes
the nearer side first, and ends where the first term alone exceeds the best
distance so far; a centroid that both terms reject is passed over.  Only what
remains is measured, in whole numbers.

Vectors with another number of components, or with one that is null, not finite
or so large that a distance would not fit into 64 bits, are left out.  Of equally
near centroids the one with the smaller number wins.  With fewer vectors than
clusters every vector starts one; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlink.config import materialize

SAFE = 1 - 1e-9  # keeps rounding in the bounds from rejecting a centroid that is as near


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(values.astype(np.float64) * scale).astype(np.int64)


def _deviations(vectors: np.ndarray) -> np.ndarray:
    """Root of d times the squared distances of the components from their mean."""
    centred = vectors - vectors.mean(axis=1, keepdims=True)
    return np.sqrt(vectors.shape[1] * np.einsum("ij,ij->i", centred, centred))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector (int64 arrays)."""
    n, dims = vectors.shape
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    sorted_centroids = centroids[order]
    sums = sorted_centroids.sum(axis=1).astype(np.float64)
    deviations = _deviations(sorted_centroids)
    own_sums, own_deviations = vectors.sum(axis=1).astype(np.float64), _deviations(vectors)

    edges = np.concatenate([[-np.inf], sums, [np.inf]])
    above = np.searchsorted(sums, own_sums)
    below = above - 1
    number = np.full(n, len(centroids))
    distance = np.full(n, np.iinfo(np.int64).max)
    rows = np.arange(n)
    while len(rows):
        under = own_sums[rows] - edges[below[rows] + 1]
        over = edges[above[rows] + 1] - own_sums[rows]
        gap = np.minimum(under, over)
        limit = distance[rows].astype(np.float64) * dims
        going = np.isfinite(gap) & (gap * gap * SAFE <= limit)
        rows, gap, limit, down = rows[going], gap[going], limit[going], (under <= over)[going]
        at = np.where(down, below[rows], above[rows])
        below[rows] -= down
        above[rows] += ~down
        apart = np.abs(own_deviations[rows] - deviations[at])
        apart = np.maximum(apart - 1e-9 * (own_deviations[rows] + deviations[at] + np.abs(own_sums[rows])), 0)
        near = (gap * gap + apart * apart) * SAFE <= limit
        tried, at = rows[near], at[near]
        difference = vectors[tried] - sorted_centroids[at]
        found, named = np.einsum("ij,ij->i", difference, difference), order[at]
        better = (found < distance[tried]) | ((found == distance[tried]) & (named < number[tried]))
        distance[tried[better]], number[tried[better]] = found[better], named[better]
    return number, distance


def usable_vectors(vectors: DataFrame, column: str, dims: int, scale: int) -> DataFrame:
    """The rows whose vector has ``dims`` components of which none is null, infinite or too large."""
    largest = math.isqrt((2**63 - 1) // (4 * dims)) // scale
    fits = F.forall(column, lambda x: F.coalesce(F.abs(x) < largest, F.lit(False)))
    return vectors.where((F.size(column) == dims) & fits)


def _matrix(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    return whole_numbers(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims), scale)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid as the floor of its vectors' mean; one without vectors stays.

    Every task adds up its own vectors first, so only clusters x components
    numbers a task are shuffled, and as many in all reach the caller.
    """
    clusters, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, dims), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0), dims, scale)
                number, _ = nearest_centroids(rows, centroids)
                np.add.at(counts, number, 1)
                for cluster in np.unique(number):
                    sums[cluster] += rows[number == cluster].sum(axis=0)
        place = np.indices((clusters, dims)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (*place, sums.reshape(-1), np.repeat(counts, dims))],
            ["cluster", "component", "total", "n"],
        )

    parts = vectors.mapInArrow(add_up, "cluster long, component long, total long, n long")
    exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("total", "n")]
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "component").agg(*exact).collect():
        if row.n:
            moved[row.cluster, row.component] = int(row.total) // int(row.n)
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    dims: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each usable vector.

    The first centroids are the ``clusters`` vectors with the smallest SHA-256 of
    ``seed:id``.  ``distance`` is squared; inertia is its sum over the cluster and
    over all vectors.  Rows that share an id are clustered one by one.
    """
    usable = usable_vectors(vectors.select(id_column, vector_column), vector_column, dims, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    first = usable.orderBy(draw.asc_nulls_last(), vector_column).limit(clusters).select(vector_column).collect()
    centroids = whole_numbers(np.array([row[0] for row in first]).reshape(-1, dims), scale)
    for _ in range(rounds if first else 0):
        centroids = _moved(usable.select(vector_column), centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest_centroids(_matrix(batch.column(1), dims, scale), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(number, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"]
                )

    id_type = vectors.schema[id_column].dataType.simpleString()
    assigned = materialize(usable.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "clusters")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()  # one row for each cluster
    inertia = {row.cluster: row.n for row in sums}
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    totals = vectors.sparkSession.createDataFrame(
        [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
