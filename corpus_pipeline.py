"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir).  ``run`` applies them in
order to the ``documents`` table, writing each result before the next one reads
it.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlink.config import materialize
from raterlink.llm.languages import keep_identified, learn_languages
from raterlink.llm.line_quality import clean_documents
from raterlink.llm.near_duplicates import keep_one_per_group
from raterlink.llm.packing import pack_documents
from raterlink.llm.queries import tokenizer_file
from raterlink.llm.repeated_passages import cut_repeated_passages


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of the text as it is now, where the table has one."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop poor documents, and boilerplate lines from the others."""
    return _measured(clean_documents(docs))


def language_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return keep_identified(docs, learn_languages(docs))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def repeated_passage_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that other documents have as well; a document left empty goes."""
    return _measured(cut_repeated_passages(docs))


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_stage),
    ("language identification", language_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated passages", repeated_passage_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
