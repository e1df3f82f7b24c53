"""Work between all users, in tiles that each fit into one task.

Comparing all users needs each user's ratings next to every other's, and scoring
products needs a user's neighbours next to all that these rated.  As joins, both
send one row for each product that two users share.  Here a user's ratings travel
as one row.  One side is dealt into blocks, the other into slices, and each pair of
a block and a slice is a tile of bounded size.  In a tile the ratings are counted up
in arrays, so that only results leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USERS_IN_BLOCK = 16_384
ROWS_IN_BATCH = 100_000


def rating_lists(train: DataFrame, *keys: str) -> DataFrame:
    """One row for each user (and further key) with ``products``, ascending, and their ``ratings``."""
    items = F.array_sort(F.collect_list(F.struct("product_id", F.col("rating").cast("double").alias("rating"))))
    return train.groupBy("user_id", *keys).agg(items.alias("items")).select(
        "user_id", *keys, F.col("items.product_id").alias("products"), F.col("items.rating").alias("ratings")
    )


def dealt(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")


def blocks_for(users: DataFrame, count: int, most: int = USERS_IN_BLOCK) -> int:
    """Blocks of at most about ``most`` users, and enough of them to keep every core busy."""
    busy = 3 * users.sparkSession.sparkContext.defaultParallelism
    return max(count // min(most, USERS_IN_BLOCK) + 1, min(busy, count // 64 + 1))


def over_tiles(
    left: DataFrame, right: DataFrame, blocks: int, slices: int,
    work: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]], schema: str,
) -> DataFrame:
    """The rows that ``work`` gives for each block of ``left`` and slice of ``right``."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tile = (F.col("block") * slices + F.col("slice")).alias("tile")
    rows = left.withColumn("slice", every(slices)).select(tile, *[c for c in left.columns if c != "block"])
    others = right.withColumn("block", every(blocks)).select(tile, *[c for c in right.columns if c != "slice"])
    others = others.toDF(*others.columns)  # columns of its own, as both sides may come from one table
    n = blocks * slices

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        found = list(work(a, b)) if a.num_rows and b.num_rows else []
        return pa.Table.from_batches(found) if found else empty

    empty = pa.table({name: pa.array([], ARROW[kind]) for name, kind in (c.split() for c in schema.split(", "))})
    return rows.repartition(n, "tile").groupBy("tile").cogroup(others.repartition(n, "tile").groupBy("tile")).applyInArrow(
        run, schema
    )


ARROW = {"long": pa.int64(), "double": pa.float64(), "int": pa.int32()}


def flat(table: pa.Table, column: str) -> np.ndarray:
    """The elements of all lists of a column."""
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def ends(table: pa.Table, column: str) -> np.ndarray:
    """Where each row's list starts in ``flat``, and where the last one ends."""
    lengths = table[column].combine_chunks().value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def spans(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The given stretches of ``values``, one after another."""
    return np.concatenate([values[a:b] for a, b in zip(starts.tolist(), stops.tolist())]) if len(starts) else values[:0]


def in_batches(rows: Iterator[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Small groups of rows put together into larger ones."""
    held, size = [], 0
    for some in rows:
        held.append(some)
        size += len(next(iter(some.values())))
        if size >= ROWS_IN_BATCH:
            yield pa.record_batch({name: np.concatenate([h[name] for h in held]) for name in some})
            held, size = [], 0
    if held:
        yield pa.record_batch({name: np.concatenate([h[name] for h in held]) for name in held[0]})


def pair_work(min_common: int, k: int | None) -> Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]:
    """Sums over the common products of each user of a block and those of a slice.

    With ``k`` only the k most similar ones are given, otherwise each pair once:
    two ``chosen`` users meet in both orders, and the lower id's turn counts.
    """

    def met(queries: pa.Table, others: pa.Table) -> Iterator[dict[str, np.ndarray]]:
        users = others["user_id"].to_numpy()
        others = others.take(pa.array(np.argsort(users)))
        users, chosen = np.sort(users), others["chosen"].to_numpy()
        n = len(users)
        products, bounds = flat(others, "products"), ends(others, "products")
        order = np.argsort(products, kind="stable")
        who = np.repeat(np.arange(n), np.diff(bounds))[order]
        rated = flat(others, "ratings")[order]
        known, first = np.unique(products[order], return_index=True)
        last = np.append(first[1:], len(order))

        asked, own, bounds = flat(queries, "products"), flat(queries, "ratings"), ends(queries, "products")
        place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
        shared = known[place] == asked
        for i, user in enumerate(queries["user_id"].to_pylist()):
            mine = slice(bounds[i], bounds[i + 1])
            at = place[mine][shared[mine]]
            if len(at) < min_common:
                continue
            start, stop = first[at], last[at]
            raters = spans(who, start, stop)
            common = np.bincount(raters, minlength=n)
            enough = common >= min_common
            enough &= (users > user) | ~chosen if k is None else users != user
            enough[np.searchsorted(users, user) : np.searchsorted(users, user, "right")] = False
            near = np.flatnonzero(enough)
            if not len(near):
                continue
            kept = np.flatnonzero(enough[raters])
            a = np.repeat(own[mine][shared[mine]], stop - start)[kept]
            b, raters = spans(rated, start, stop)[kept], raters[kept]
            dot, na, nb = (np.bincount(raters, x, minlength=n)[near] for x in (a * b, a * a, b * b))
            found = {"user_id": np.full(len(near), user), "other": users[near], "dot": dot, "na": na, "nb": nb,
                     "n_common": common[near]}
            if k is not None and len(near) > k:
                length = np.sqrt(na) * np.sqrt(nb)
                likeness = np.divide(dot, length, out=np.zeros(len(near)), where=length != 0)
                likeness[np.isnan(likeness)] = np.inf  # sorted first, as Spark does
                least = np.partition(likeness, -k)[-k]
                best = np.flatnonzero(likeness >= least)
                best = best[np.argsort(-likeness[best], kind="stable")[:k]]  # equal ones stay in order of id
                found = {name: values[best] for name, values in found.items()}
            yield found

    return lambda queries, others: in_batches(met(queries, others))


def neighbor_work(
    work: Callable[..., dict[str, np.ndarray]],
) -> Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]:
    """Calls ``work`` for each user of a block with what the neighbours rated of a slice of products.

    It gets the products of the slice, a mask of those that the user's row names, and for
    every rating its product's place, its neighbour's place in the list, and its value.
    """

    def met(lists: pa.Table, rated: pa.Table) -> Iterator[dict[str, np.ndarray]]:
        rated = rated.take(pa.array(np.argsort(rated["user_id"].to_numpy())))
        users, bounds = rated["user_id"].to_numpy(), ends(rated, "products")
        products, item = np.unique(flat(rated, "products"), return_inverse=True)
        ratings = flat(rated, "ratings")

        near, list_ends = flat(lists, "near"), ends(lists, "near")
        ranks, weights = flat(lists, "ranks"), flat(lists, "weights")
        named, named_ends = flat(lists, "named"), ends(lists, "named")
        place = np.minimum(np.searchsorted(users, near), len(users) - 1)
        found = users[place] == near
        named_at = np.minimum(np.searchsorted(products, named), len(products) - 1)
        named_here = products[named_at] == named
        mask = np.zeros(len(products), bool)
        for i, user in enumerate(lists["user_id"].to_pylist()):
            mine, its = slice(list_ends[i], list_ends[i + 1]), slice(named_ends[i], named_ends[i + 1])
            at = place[mine][found[mine]]
            if not len(at):
                continue
            names = named_at[its][named_here[its]]
            mask[names] = True
            start, stop = bounds[at], bounds[at + 1]
            who = np.repeat(np.flatnonzero(found[mine]), stop - start)
            rows = work(products, mask, spans(item, start, stop), who, spans(ratings, start, stop), weights[mine], ranks[mine])
            mask[names] = False
            size = len(rows["product_id"])
            if size:
                yield {"user_id": np.full(size, user), **rows}

    return lambda lists, rated: in_batches(met(lists, rated))


def met_ratings(products, mask, item, who, rating, weights, ranks) -> dict[str, np.ndarray]:
    """The neighbours' ratings of the named products."""
    kept = np.flatnonzero(mask[item])
    who = who[kept]
    return {"product_id": products[item[kept]], "rank": ranks[who], "similarity": weights[who],
            "dev": rating[kept]}


def weighted_means(best: int | None) -> Callable[..., dict[str, np.ndarray]]:
    """Score and support of each product that is not named; with ``best`` of at least that many best ones."""

    def work(products, mask, item, who, rating, weights, ranks) -> dict[str, np.ndarray]:
        weight, n = weights[who], len(products)
        total = np.bincount(item, weight, n)
        kept = np.flatnonzero((total != 0) & ~mask)
        score = np.bincount(item, weight * rating, n)[kept] / total[kept]
        if best is not None and len(kept) > best:
            rounded = np.round(score, 9)
            rounded[np.isnan(rounded)] = np.inf  # sorted first, as Spark does
            top = np.flatnonzero(rounded >= np.partition(rounded, -best)[-best])
            top = top[np.argsort(-rounded[top], kind="stable")[:best]]  # equal ones stay in order of id
            kept, score = kept[top], score[top]
        return {"product_id": products[kept], "score": score, "support": np.bincount(item, minlength=n)[kept]}

    return work
