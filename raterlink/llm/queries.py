"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlink.llm.byte_pairs import decode_ids, encode_texts
from raterlink.llm.centroids import cluster_vectors
from raterlink.llm.languages import identify_languages, learn_languages
from raterlink.llm.line_quality import judge_documents
from raterlink.llm.link_trust import Rule, judge_urls
from raterlink.llm.metadata_shards import shard_documents
from raterlink.llm.near_duplicates import near_duplicate_groups
from raterlink.llm.packing import pack_documents
from raterlink.llm.repeated_passages import remove_repeated_passages
from raterlink.llm.source_terms import audit_sources

URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens, with a checksum of each piece."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "loss_tokens",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    groups = near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_documents(_table(spark, tables_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return decode_ids(encode_texts(_table(spark, tables_dir, "documents"), ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document and whether it is worth keeping."""
    return judge_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = _table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    )
    found = identify_languages(docs, learn_languages(docs.where("not held_out")))
    return found.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "lang_pred", "score", "accepted"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages of 35 words that occur elsewhere."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed",
        F.coalesce(F.sha2("kept_text", 256), F.lower(F.hex("words_sha256"))).alias("kept_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings of 64 components in 16 clusters, after three rounds of moving the centroids."""
    return cluster_vectors(_table(spark, tables_dir, "embeddings"), clusters=16, rounds=3, dims=64)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language diverge in their terms, and the terms that mark each."""
    return audit_sources(_table(spark, tables_dir, "documents"))
