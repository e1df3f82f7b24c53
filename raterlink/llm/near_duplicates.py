"""Near-duplicate documents by SimHash and Hamming distance.

A document's fingerprint holds, for each of 64 bits, the majority among the
hashes of its word shingles.  Fingerprints that differ in few bits are found
without comparing all of them:

* The 64 bits are cut into ``radius + 2`` blocks.  Two fingerprints within
  ``radius`` bits agree on at least two whole blocks, so a shard for each pair
  of blocks and each value of them brings every such pair together.  The shards
  overlap; each fingerprint is in ``(radius + 2) * (radius + 1) / 2`` of them.
* Inside a shard, a vantage-point tree splits the fingerprints into rings by
  distance to a chosen one.  By the triangle inequality, rings further apart
  than ``radius`` hold no pair, so those branches are never compared.

Only distinct fingerprints are compared, and a shard returns one link for each
member of a group rather than all pairs, so large groups of copies cost little.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlink.config import materialize
from raterlink.llm.components import connected_components
from raterlink.llm.row_ids import documents_of, with_row_ids

_LEAF = 512
_SHORT_RUN = 16


def simhash(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """Fingerprint of lower-cased (A-Z) word shingles; 0 for a text without words.

    A text of fewer words than a shingle counts as one shingle of them all.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.dtype("<u8"), len(words) - size + 1
    )
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the SimHash bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), shingle_words, seed) for text in batch.column(1)]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def near_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of all fingerprints within ``radius`` bits, in pieces, by a vantage-point tree."""
    everything = np.arange(len(prints))
    stack = [(everything, everything)]
    while stack:
        left, right = stack.pop()
        if len(left) * len(right) > _LEAF * _LEAF:
            vantage = prints[left[0]]
            near, far = np.bitwise_count(prints[left] ^ vantage), np.bitwise_count(prints[right] ^ vantage)
            rings = [
                (left[near == ring], right[(far >= int(ring) - radius) & (far <= int(ring) + radius)])
                for ring in np.unique(near)
            ]
            if sum(len(a) * len(b) for a, b in rings) < 0.8 * len(left) * len(right):
                stack += rings
                continue
        for start in range(0, len(left), rows := max(1, _LEAF * _LEAF // max(1, len(right)))):
            some = left[start : start + rows]
            i, j = np.nonzero(np.bitwise_count(prints[some][:, None] ^ prints[right][None, :]) <= radius)
            yield some[i], right[j]


def _group_links(prints: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint of a shard that has a near one, a link to the first of its group."""
    first = np.arange(len(prints))
    for a, b in near_pairs(prints, radius):
        while (first[a] != first[b]).any():
            low = np.minimum(first[a], first[b])
            np.minimum.at(first, first[a], low)
            np.minimum.at(first, first[b], low)
            while (first[first] != first).any():
                first = first[first]
    linked = first != np.arange(len(prints))
    return ids[linked], ids[first[linked]]


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys; the input is sorted by key."""

    def links(key, prints, ids):
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        short = np.repeat(sizes <= _SHORT_RUN, sizes)
        a, b = [], []
        for step in range(1, int(min(_SHORT_RUN, sizes.max(initial=1)))):
            near = (key[step:] == key[:-step]) & short[step:]
            near &= np.bitwise_count(prints[step:] ^ prints[:-step]) <= radius
            a.append(ids[step:][near])
            b.append(ids[:-step][near])
        for start, size in zip(starts[sizes > _SHORT_RUN], sizes[sizes > _SHORT_RUN], strict=True):
            more = _group_links(prints[start : start + size], ids[start : start + size], radius)
            a.append(more[0])
            b.append(more[1])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key, prints, ids = (column.to_numpy() for column in batch.columns)
        cut = int(np.searchsorted(key, key[-1]))  # the last run may go on in the next batch
        if held and cut:
            held.append((key[:cut], prints[:cut], ids[:cut]))
            yield from links(*map(np.concatenate, zip(*held, strict=True)))
            held = []
        elif cut:
            yield from links(key[:cut], prints[:cut], ids[:cut])
        elif held and held[-1][0][-1] != key[0]:
            yield from links(*map(np.concatenate, zip(*held, strict=True)))
            held = []
        held.append((key[cut:], prints[cut:], ids[cut:]))
    if held:
        yield from links(*map(np.concatenate, zip(*held, strict=True)))


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """``a``, ``b``: ids whose ``fingerprint`` differs in at most ``radius`` bits.

    ``prints`` has distinct fingerprints with an ``id`` each.  The links connect
    the same ids as all such pairs would, without listing every pair of a group.
    """
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [(x | y) - (1 << 64) * ((x | y) >> 63) for x, y in combinations(blocks, 2)]
    shard = F.explode(
        F.array(*(F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(mask)) for n, mask in enumerate(masks)))
    )
    return (
        prints.select(shard.alias("shard"), "fingerprint", "id")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(lambda batches: _shard_links(batches, radius), "a long, b long")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every document.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints
    at most ``radius`` bits apart.  Null, empty and word-free texts share the
    fingerprint 0 and are linked like any other.  Rows with a null doc_id keep
    their fingerprint and join a component, but never name one unless alone.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint_ids")
    groups = connected_components(fingerprint_links(distinct.where("id is not null"), radius), "a", "b")
    classes = distinct.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one whose doc_id names it.

    Where rows repeat, or have a null or the same doc_id, any one row stays.
    """
    rows = with_row_ids(docs)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "doc.text"), shingle_words, radius)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return documents_of(rows.join(kept, "_row", "left_semi"))
