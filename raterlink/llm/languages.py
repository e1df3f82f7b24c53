"""Language identification by compression.

A text compresses best with the help of text in its own language.  For each
language a bounded sample of labelled texts becomes a zstandard dictionary; a
text is compressed with each dictionary, and the smallest result names its
language.  Long texts are compressed in pieces, since they would otherwise soon
learn from themselves instead of the dictionary; the sizes of all pieces add up.
Capital letters count as small ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raterlink.llm.row_ids import documents_of, hold_documents

UNKNOWN = "und"
_LEVEL = 6


def learn_languages(
    labelled: DataFrame, texts_per_language: int = 200, bytes_per_language: int = 100_000
) -> dict[str, bytes]:
    """A dictionary of raw text for each non-null ``lang``, from at most this many texts and bytes.

    The texts are the different ones with the smallest hashes, so they do not
    depend on the order of the rows, nor on how often a text is repeated.  A text longer than its share is cut: the
    sample is bounded, predictions are not.  The result is a few hundred
    kilobytes, however many rows are labelled.
    """
    share = bytes_per_language // 20
    texts = (
        labelled.where("lang is not null and text rlike '\\\\p{L}'")
        .select(F.col("lang").cast("string"), F.lower(F.substring("text", 1, share)).alias("text"))
        .withColumn("hash", F.xxhash64("text"))
    )
    order = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    first = texts.select("lang", "hash").distinct().withColumn("place", order).where(F.col("place") <= texts_per_language)
    rows = (
        texts.join(F.broadcast(first), ["lang", "hash"])  # a bounded number of texts for each language
        .groupBy("lang", "place")
        .agg(F.min("text").alias("text"))
        .orderBy("lang", "place")
        .collect()
    )
    samples: dict[str, bytes] = {}
    for row in rows:
        if len(held := samples.get(row["lang"], b"")) < bytes_per_language:
            samples[row["lang"]] = held + row["text"].encode() + b"\n"
    return samples


class LanguageModel:
    """Compressors with one dictionary for each language, for use inside a task."""

    def __init__(self, samples: dict[str, bytes], piece_chars: int = 2000):
        self.piece_chars, self.compressors = piece_chars, {}
        for language, sample in sorted(samples.items()):
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=_LEVEL)
            self.compressors[language] = zstandard.ZstdCompressor(
                dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False
            ).compress

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and by which share the second-best result is larger (0 to 1)."""
        if not text or not any(map(str.isalpha, text)) or not self.compressors:
            return UNKNOWN, 0.0
        text = text.lower()
        pieces = [text[i : i + self.piece_chars].encode() for i in range(0, len(text), self.piece_chars)]
        sizes = sorted(
            (sum(len(compress(piece)) for piece in pieces), language)
            for language, compress in self.compressors.items()
        )
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def keep_identified(docs: DataFrame, samples: dict[str, bytes], least_margin: float = 0.005) -> DataFrame:
    """The rows that ``identify_languages`` accepts, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(samples)
        for batch in batches:
            found = map(model.predict, batch.column(0).field("text").to_pylist())
            yield batch.filter(
                pa.array([language != UNKNOWN and score >= least_margin for language, score in found], pa.bool_())
            )

    held = hold_documents(docs)
    return documents_of(held.mapInArrow(run, held.schema))


def identify_languages(docs: DataFrame, samples: dict[str, bytes], least_margin: float = 0.005) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row, from its whole text alone.

    ``lang_pred`` is a learned language, or ``und`` for a null text and one
    without a letter.  ``score`` is the margin to the second-best language; with
    a margin under ``least_margin`` the document is not accepted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(samples)
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            languages, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(run, "doc_id long, lang_pred string, score double")
        .withColumn("accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_margin))
    )
