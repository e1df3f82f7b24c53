"""The pipeline and the queries over whole tables."""

from collections import defaultdict

import corpus_pipeline
from raterlink.llm import queries


def test_pipeline_packs_what_its_stages_keep(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, small)
        assert kept.columns == columns, name
        assert 0 < kept.count() <= before.count()
        assert kept.join(before, "doc_id", "left_anti").count() == 0
    pieces = corpus_pipeline.run(spark, small).collect()
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in kept.select("doc_id").collect()}
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(length for _, length in parts[:n]) for n in range(len(parts))]
        assert sum(length for _, length in parts) <= 2048


def test_queries_return_a_row_for_each_document_or_page(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    count = lambda table: spark.read.parquet(f"{small}/{table}.parquet").count()
    for query in (queries.near_duplicates, queries.document_shards, queries.encoded_documents, queries.document_quality,
                  queries.document_languages, queries.documents_without_repeats):
        found = query(spark, small)
        assert found.select("doc_id").distinct().count() == found.count() == count("documents"), query.__name__
    assert queries.page_verdicts(spark, small).select("page_id").distinct().count() == count("pages")
    assert queries.embedding_clusters(spark, small).select("vec_id").distinct().count() == count("embeddings")
    assert queries.packed_documents(spark, small).select("doc_id").distinct().count() == count("documents")
    assert {row.part for row in queries.source_divergence(spark, small).select("part").distinct().collect()} == {"pair", "term"}
