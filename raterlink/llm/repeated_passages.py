"""Removal of long passages that occur more than once in a corpus.

A passage repeats if one of its windows of ``window`` words also starts anywhere
else, in the same document or another.  Counting every window would move the
corpus many times over, so candidates are found first:

* Each window's seed is its run of ``SEED_WORDS`` words with the smallest hash,
  so equal windows have equal seeds and about one run in fifteen is a seed.
* Only windows whose seed occurs twice can repeat.  Their hashes are counted over
  the corpus, and every word that a repeated window covers is removed.
* Documents with the same words are read once and counted as copies.

Windows are compared by 64-bit hashes of all their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlink.config import materialize
from raterlink.llm.row_ids import documents_of, with_row_ids
from raterlink.llm.word_hashes import hash_runs, hash_words, smallest_in_window, split_words

SEED_WORDS = 8


def _seeds(word_hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the seed of every window of a document."""
    runs = hash_runs(word_hashes, min(SEED_WORDS, window))
    places = smallest_in_window(runs, window - min(SEED_WORDS, window) + 1)
    return places, runs[places].view(np.int64)


def _digest(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word count, digest of the words, and seeds (one for each place) of whole texts."""
    for batch in batches:
        counts, digests, seeds = [], [], []
        for text in batch.column(1):
            words = split_words(text.as_py())
            counts.append(len(words))
            digests.append(hashlib.sha256(b" ".join(words)).digest())
            places, hashes = _seeds(hash_words(words), window) if len(words) >= window else ((), np.empty(0, np.int64))
            seeds.append(hashes[np.flatnonzero(np.diff(places, prepend=-1))])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(seeds, pa.list_(pa.int64()))],
            ["row", "doc_id", "n_words", "words_sha256", "seeds"],
        )


def _candidate_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hash and start of the windows whose seed is among the document's repeated ones."""
    for batch in batches:
        for row, text, repeated in zip(*batch.columns, strict=True):
            hashes = hash_words(split_words(text.as_py()))
            starts = np.flatnonzero(np.isin(_seeds(hashes, window)[1], repeated.values.to_numpy()))
            found = hash_runs(hashes, window)[starts].view(np.int64)
            for part in range(0, len(starts), 100_000):
                some = slice(part, part + 100_000)
                rows = pa.repeat(row, len(starts[some]))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(found[some]), pa.array(starts[some].astype(np.int32))], ["row", "hash", "start"]
                )


def keep_words(words: list[bytes], starts: np.ndarray, window: int) -> list[bytes]:
    """The words outside all windows that begin at ``starts``."""
    change = np.zeros(len(words) + 1, np.int32)
    change[starts] += 1
    np.subtract.at(change, np.asarray(starts) + window, 1)
    covered = np.cumsum(change[:-1]) > 0
    return [words[i] for i in np.flatnonzero(~covered)]


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [
            keep_words(split_words(text.as_py()), starts.values.to_numpy(), window)
            for text, starts in zip(batch.column(1), batch.column(2), strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, kept), pa.int64()),
             pa.array([b" ".join(words).decode() for words in kept], pa.string())],
            ["row", "n_kept", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, words_sha256, n_removed, kept_text`` for every document.

    A word goes if one of the ``window`` consecutive words around it also start
    anywhere else, in the same document or another.  ``kept_text`` is null where
    nothing is removed; otherwise it holds the other words joined by one space.
    ``words_sha256`` is the binary digest of all words joined the same way.  A
    null text has no words.  Rows that repeat are copies of each other; a null
    or shared ``doc_id`` makes no difference.
    """
    return _parse(with_row_ids(docs.select("doc_id", "text")), window).drop("row")


def cut_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` without repeated passages; a document of which nothing remains goes."""
    rows = with_row_ids(docs)
    cut = _parse(rows, window).where("n_removed > 0").select(F.col("row").alias("_row"), F.col("kept_text").alias("_kept"))
    joined = rows.join(cut, "_row", "left").where("_kept is null or _kept != ''")
    return documents_of(joined, F.coalesce("_kept", "doc.text"))


def _parse(docs: DataFrame, window: int) -> DataFrame:
    """The result of ``remove_repeated_passages`` with ``row``, the number of each row in ``_row``."""
    docs = docs.select(F.col("_row").alias("row"), F.col("doc.text").cast("string").alias("text"), F.col("doc.doc_id").cast("long").alias("doc_id"))
    digests = materialize(
        docs.mapInArrow(
            lambda batches: _digest(batches, window),
            "row long, doc_id long, n_words long, words_sha256 binary, seeds array<long>",
        ),
        "digests",
    )
    same_words = digests.groupBy("words_sha256").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    copied = same_words.where("copies > 1").select("words_sha256", F.lit(True).alias("copied"))

    seeds = digests.join(same_words.select("row"), "row", "left_semi").select(
        "row", F.explode("seeds").alias("seed")
    )
    repeated = materialize(seeds.groupBy("seed").count().where("count > 1").select("seed"), "repeated_seeds")
    per_doc = seeds.join(repeated, "seed").groupBy("row").agg(F.collect_set("seed").alias("repeated"))
    parsed = materialize(docs.drop("doc_id").join(per_doc, "row"), "parsed")

    windows = materialize(
        parsed.mapInArrow(lambda batches: _candidate_windows(batches, window), "row long, hash long, start int"),
        "windows",
    )
    # a table of its own, so that the join below can split the windows of a common passage
    twice = materialize(windows.groupBy("hash").count().where("count > 1").select("hash"), "repeated_windows")
    starts = windows.join(twice, "hash").groupBy("row").agg(F.collect_list("start").alias("starts"))
    cut = (
        parsed.select("row", "text")
        .join(starts, "row")
        .mapInArrow(lambda batches: _cut(batches, window), "row long, n_kept long, kept_text string")
    )
    whole = F.col("copied").isNotNull() & (F.col("n_words") >= window)
    return (
        digests.drop("seeds")
        .join(copied, "words_sha256", "left")
        .join(cut, "row", "left")
        .select(
            "row",
            "doc_id",
            "n_words",
            "words_sha256",
            F.when(whole, F.col("n_words")).otherwise(F.col("n_words") - F.coalesce("n_kept", "n_words"))
            .alias("n_removed"),
            F.when(whole, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
        )
    )
