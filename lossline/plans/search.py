"""Indexing and search plans for policy documents and guidance passages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lossline.functions.text import join_or_none
from lossline.jobs import indexing
from lossline.operators import vector_search
from lossline.operators.embedding import Embedder, hashed_words
from lossline.operators.term_search import TIE_DECIMALS, TermIndex
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import scratch_path
from lossline.sources.tables import load_table, table_path, table_paths


def _load_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexing.searchable_passages(
        load_table(spark, data_dir, "guidance_passages")
    )


def _load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "analyst_questions").withColumnRenamed(
        "question_id", "query_id"
    )


def _build_term_index(spark: SparkSession, data_dir: str) -> TermIndex:
    return TermIndex.build(
        _load_passages(spark, data_dir), load_table(spark, data_dir, "stop_words")
    )


def _rename_hit_columns(hits: DataFrame) -> DataFrame:
    return hits.withColumnsRenamed({"query_id": "question_id", "doc_id": "passage_id"})


def chunk_policy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the Markdown policy documents into citable chunks, one per section."""
    return indexing.chunk_policies(
        spark, table_path(data_dir, "policy_documents"), scratch_path(spark, "chunks")
    )


def tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each guidance passage."""
    input_paths = table_paths(data_dir, "guidance_passages", "stop_words")
    postings = indexing.index_guidance(
        spark, *input_paths, scratch_path(spark, "term-index")
    )
    return postings.selectExpr(
        "doc_id AS passage_id", "term", "term_count", "doc_count", "weight"
    )


def tfidf_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three passages for each question by TF-IDF similarity."""
    return _rename_hit_columns(
        _build_term_index(spark, data_dir).search(_load_questions(spark, data_dir))
    )


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three passages for each question using exact nearest-neighbour search."""
    return _rename_hit_columns(
        vector_search.exact_search(
            _load_passages(spark, data_dir), _load_questions(spark, data_dir)
        )
    )


def approx_embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate nearest passages for each question, searching only its closest clusters."""
    hits = vector_search.VectorIndex.build(_load_passages(spark, data_dir)).search(
        _load_questions(spark, data_dir)
    )
    return _rename_hit_columns(hits).withColumn(
        "similarity", F.round("similarity", TIE_DECIMALS)
    )


def search_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run vector search for each question, falling back to TF-IDF if it has no valid embedding."""
    results = vector_search.search_with_fallback(
        _load_passages(spark, data_dir),
        _load_questions(spark, data_dir),
        _build_term_index(spark, data_dir),
    )
    return results.select(
        expr("query_id AS question_id"),
        "method",
        expr("size(hits) AS n_hits"),
        join_or_none("hits.doc_id").alias("citations"),
        expr("get(hits, 0).similarity AS best_similarity"),
    )


def _retrieve_policy_evidence(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    library = indexing.open_policy_library(
        spark, *table_paths(data_dir, "policy_documents", "stop_words"), embedder
    )
    results = library.with_citations(
        load_table(spark, data_dir, "analyst_questions"), "text", quote=True
    )
    return results.selectExpr(
        "question_id", "size(cited_ids) AS n_hits", "citations", "evidence"
    )


def policy_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each question's top policy sections by TF-IDF, with citations and full text."""
    return _retrieve_policy_evidence(spark, data_dir)


def embedded_policy_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each question's top policy sections using the built-in embedder, with citations and full text."""
    return _retrieve_policy_evidence(spark, data_dir, hashed_words)


def embed_policy_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each policy chunk and question with the built-in embedder and return the stored vectors."""
    input_paths = table_paths(data_dir, "policy_documents", "analyst_questions")
    return indexing.embed_policies(spark, *input_paths, scratch_path(spark, "vectors"))


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a policy term index and a guidance vector index, then return each question's hits from both."""

    def build_and_search(
        index_name: str, build_index: Callable, tables: list[str], method: str
    ) -> DataFrame:
        index_dir = scratch_path(spark, index_name)
        questions_path = table_path(data_dir, "analyst_questions")
        build_index(spark, *table_paths(data_dir, *tables), index_dir)
        hits = indexing.search_index(
            spark, index_dir, questions_path, scratch_path(spark, "hits"), method=method
        )
        return hits.select(lit(index_name).alias("index_name"), "*")

    term_hits, vector_hits = run_concurrently(
        spark,
        lambda: build_and_search(
            "policy_terms",
            indexing.index_policies,
            ["policy_documents", "stop_words"],
            "terms",
        ),
        lambda: build_and_search(
            "guidance_vectors",
            indexing.index_guidance_vectors,
            ["guidance_passages"],
            "vectors",
        ),
    )
    return term_hits.union(vector_hits)
