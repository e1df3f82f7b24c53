"""Zero-filled alternating least squares, as Spark jobs.

The model treats every unrated cell of the U x I rating matrix R as an
observed zero and alternates the ridge updates

    P = R Q (Q'Q + reg * I * Id)^-1        (user step)
    Q = R' P (P'P + reg * U * Id)^-1       (product step)

Zero cells add nothing to R Q or R' P, and all rows of one step share one
rank x rank matrix, so a single step is one join of the rated cells with the
other side's factors, one grouped sum, and a multiply by the shared inverse:
O(ratings * rank + (U + I) * rank^2) work and no dense matrix anywhere.
``fit`` repeats both steps without moving ratings or user factors.

Several independent matrices can be fitted at once: every table carries a
group column ``g``, and counts, Gram matrices and inverses are per group.

Internal column names: g (group), u (row key), i (column key), r (value),
f0..f{rank-1} (factors).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlink.config import (
    ALS_ITERATIONS,
    ALS_RANK,
    ALS_REG,
    INIT_F_MULT,
    INIT_ID_MULT,
    INIT_MOD,
    checkpoint_dir,
    discard,
    materialize,
)
from raterlink.operators.als_passes import MOST_PRODUCTS, fit_by_passes
from raterlink.operators.als_slices import fit_by_slices


def fcols(rank: int, prefix: str = "f") -> list[str]:
    return [f"{prefix}{k}" for k in range(rank)]


def init_features(id_col, rank: int = ALS_RANK) -> list:
    """Deterministic start: element f is ((7 * id + 13 * f) mod 101) / 101."""
    base = F.pmod(id_col, F.lit(INIT_MOD))
    return [
        (F.pmod(base * INIT_ID_MULT + F.lit(INIT_F_MULT * f), F.lit(INIT_MOD)) / F.lit(float(INIT_MOD))).alias(
            f"f{f}"
        )
        for f in range(rank)
    ]


def to_array(rank: int, prefix: str = "f"):
    return F.array(*[F.col(c) for c in fcols(rank, prefix)])


def _gram_partials(rank: int):
    f = fcols(rank)

    def run(batches):
        sums = {}
        for pdf in batches:
            for g, sub in pdf.groupby("g", sort=False):
                x = sub[f].to_numpy(dtype=np.float64)
                n, m = sums.get(g, (0, 0.0))
                sums[g] = (n + len(sub), m + x.T @ x)
        if sums:
            n, m = zip(*sums.values(), strict=True)
            yield pd.DataFrame({"g": list(sums), "n": n, "m": [a.reshape(-1) for a in m]})

    return run


def _gram_combine(rank: int, reg: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf["g"].iloc[0]
        n = int(pdf["n"].sum())
        m = np.sum(np.stack([np.asarray(v, dtype=np.float64) for v in pdf["m"]]), axis=0).reshape(rank, rank)
        inv = np.linalg.inv(m + reg * n * np.eye(rank))
        return pd.DataFrame({"g": [g], "n": [n], "gram": [m.reshape(-1)], "inv": [inv.reshape(-1)]})

    return run


def gram_stats(factors: DataFrame, rank: int, reg: float) -> DataFrame:
    """g, n, gram, inv per group: F'F and (F'F + reg * n * Id)^-1, n = rows of F.

    Each partition contributes one partial F'F per group (a NumPy product over
    its rows); only those rank x rank partials are shuffled and summed.
    """
    g_type = factors.schema["g"].dataType.simpleString()
    partial = factors.select("g", *fcols(rank)).mapInPandas(
        _gram_partials(rank), f"g {g_type}, n long, m array<double>"
    )
    return partial.groupBy("g").applyInPandas(
        _gram_combine(rank, reg), f"g {g_type}, n long, gram array<double>, inv array<double>"
    )


def gram(factors: DataFrame, rank: int) -> DataFrame:
    """g, gram: F'F per group as a flat row-major array (rank x rank)."""
    return gram_stats(factors, rank, 0.0).select("g", "gram")


def _multiply(rank: int, key: str, keep_sums: bool):
    s = fcols(rank, "s")
    f = fcols(rank)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            parts = []
            for _, sub in pdf.groupby("g", sort=False):
                inv = np.asarray(sub["inv"].iloc[0], dtype=np.float64).reshape(rank, rank)
                out = sub[s].to_numpy(dtype=np.float64) @ inv
                part = pd.DataFrame(out, columns=f, index=sub.index)
                part.insert(0, key, sub[key].to_numpy())
                part.insert(0, "g", sub["g"].to_numpy())
                if keep_sums:
                    for c in s:
                        part[c] = sub[c].to_numpy()
                parts.append(part)
            yield pd.concat(parts, ignore_index=True)

    return run


def _solve(sums: DataFrame, stats: DataFrame, key: str, rank: int, keep_sums: bool = False) -> DataFrame:
    """Multiply each row's summed vector by its group's shared inverse (NumPy per batch)."""
    g_type = sums.schema["g"].dataType.simpleString()
    cols = [f"g {g_type}", f"{key} long"] + [f"f{k} double" for k in range(rank)]
    if keep_sums:
        cols += [f"s{k} double" for k in range(rank)]
    joined = sums.join(stats.select("g", "inv"), "g")
    return joined.mapInPandas(_multiply(rank, key, keep_sums), ", ".join(cols))


def _summed(cells: DataFrame, keys: DataFrame, factors: DataFrame, key: str, other: str, rank: int) -> DataFrame:
    """Per key: sum over its cells of r * factor(other); keys without cells get zeros."""
    f = fcols(rank)
    contrib = cells.join(factors.select("g", other, *f), ["g", other])
    sums = contrib.groupBy("g", key).agg(*[F.sum(F.col("r") * F.col(c)).alias(f"s{k}") for k, c in enumerate(f)])
    filled = keys.select("g", key).join(sums, ["g", key], "left")
    return filled.select("g", key, *[F.coalesce(F.col(f"s{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(rank)])


@dataclass
class AlsModel:
    """Fitted factors and the training error curve, all as DataFrames."""

    users: DataFrame  # g, u, f0..
    items: DataFrame  # g, i, f0..
    curve: DataFrame  # g, iteration, rmse
    counts: DataFrame  # g, n_users, n_items
    rank: int


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df, "als")


def user_step(cells, row_keys, items, reg, rank, item_stats=None):
    """P = R Q (Q'Q + reg * I * Id)^-1 per group."""
    stats = item_stats if item_stats is not None else gram_stats(items, rank, reg)
    sums = _summed(cells, row_keys, items, "u", "i", rank)
    return _solve(sums, stats, "u", rank)


def product_step(cells, col_keys, users, reg, rank, keep_sums=False, user_stats=None):
    """Q = R' P (P'P + reg * U * Id)^-1 per group."""
    stats = user_stats if user_stats is not None else gram_stats(users, rank, reg)
    sums = _summed(cells, col_keys, users, "i", "u", rank)
    return _solve(sums, stats, "i", rank, keep_sums)


def fit(
    cells: DataFrame,
    row_keys: DataFrame,
    col_keys: DataFrame,
    init_items: DataFrame,
    rank: int = ALS_RANK,
    reg: float = ALS_REG,
    iterations: int = ALS_ITERATIONS,
    most_products: int = MOST_PRODUCTS,
) -> AlsModel:
    """Alternate ``iterations`` times from the given column factors.

    With at most ``most_products`` columns each iteration is one pass over ratings
    stored by row (``als_passes``); with more, it takes several, each for some of
    the factors' columns (``als_slices``).

    ``cells`` (g, u, i, r) may omit zero cells; ``row_keys`` (g, u) and
    ``col_keys`` (g, i) list every row and column of each matrix, so all-zero
    rows and columns keep their place in the shape.  The all-cell training
    RMSE after each iteration comes from quantities the steps compute anyway:
    ||R - PQ'||^2 = sum r^2 - 2 sum_i q_i.t_i + trace(P'P Q'Q), t_i = (R'P)_i.
    """
    checkpoint_dir(cells.sparkSession)
    nonzero = _checkpoint(cells.where(F.col("r") != 0).select("g", "u", "i", "r"))
    row_keys = _checkpoint(row_keys.select("g", "u"))
    col_keys = _checkpoint(col_keys.select("g", "i"))
    counts = _checkpoint(
        row_keys.groupBy("g").agg(F.count(F.lit(1)).alias("n_users"))
        .join(col_keys.groupBy("g").agg(F.count(F.lit(1)).alias("n_items")), "g")
        .join(nonzero.groupBy("g").agg(F.sum(F.col("r") * F.col("r")).alias("sum_r2")), "g", "left")
        .select("g", "n_users", "n_items", F.coalesce("sum_r2", F.lit(0.0)).alias("sum_r2"))
    )
    squares = {row["g"]: row["sum_r2"] for row in counts.select("g", "sum_r2").collect()}
    by = fit_by_passes if col_keys.count() <= most_products else fit_by_slices
    users, items, curve = by(nonzero, row_keys, init_items, squares, rank, reg, iterations)
    discard(nonzero, row_keys, col_keys)
    return AlsModel(users=users, items=items, curve=curve, counts=counts, rank=rank)


def _trace(rank: int):
    """trace(GP GQ) for symmetric GP, GQ: the sum of their elementwise products."""
    return F.aggregate(F.zip_with("gp", "gq", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def reconstruction_rmse(model: AlsModel, cells: DataFrame) -> DataFrame:
    """g, rmse over all U * I cells (zeros included) of the fitted factors, directly.

    sum over rated cells of (r - p.q)^2 - (p.q)^2, plus trace(P'P Q'Q).
    """
    rank = model.rank
    f = fcols(rank)
    p = model.users.select("g", "u", *[F.col(c).alias(f"p{k}") for k, c in enumerate(f)])
    q = model.items.select("g", "i", *[F.col(c).alias(f"q{k}") for k, c in enumerate(f)])
    dot = sum((F.col(f"p{k}") * F.col(f"q{k}") for k in range(1, rank)), F.col("p0") * F.col("q0"))
    rated = cells.where(F.col("r") != 0).join(p, ["g", "u"]).join(q, ["g", "i"]).select(
        "g", (F.col("r") * F.col("r") - 2 * F.col("r") * dot).alias("part")
    )
    partial = rated.groupBy("g").agg(F.sum("part").alias("part"))
    gp = gram(model.users, rank).withColumnRenamed("gram", "gp")
    gq = gram(model.items, rank).withColumnRenamed("gram", "gq")
    trace = _trace(rank)
    cells_n = F.col("n_users").cast("double") * F.col("n_items").cast("double")
    return (
        model.counts.join(partial, "g", "left").join(gp, "g").join(gq, "g")
        .select("g", F.sqrt(F.greatest(F.lit(0.0), F.coalesce("part", F.lit(0.0)) + trace) / cells_n).alias("rmse"),
                "n_users", "n_items")
    )


def score_pairs(model: AlsModel, pairs: DataFrame) -> DataFrame:
    """g, u, i, score = p_u . q_i for the given pairs; null when a side is unknown."""
    rank = model.rank
    f = fcols(rank)
    p = model.users.select("g", "u", *[F.col(c).alias(f"p{k}") for k, c in enumerate(f)])
    q = model.items.select("g", "i", *[F.col(c).alias(f"q{k}") for k, c in enumerate(f)])
    dot = sum((F.col(f"p{k}") * F.col(f"q{k}") for k in range(1, rank)), F.col("p0") * F.col("q0"))
    return pairs.join(p, ["g", "u"], "left").join(q, ["g", "i"], "left").select(
        *pairs.columns, dot.alias("score")
    )
