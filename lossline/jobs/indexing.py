"""Jobs that build search indexes over policies and guidance, and query them without the source documents.

An index is a published run containing an ``entries`` table (the fields returned with each hit), plus a term index,
a ``vectors`` table, or both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lossline.functions.text import prepend_heading
from lossline.operators.chunking import chunk_documents
from lossline.operators.embedding import (
    Embedder,
    EmbeddingRetriever,
    hashed_words,
    with_embeddings,
)
from lossline.operators.joins import salted_join
from lossline.operators.policies import PolicyLibrary
from lossline.operators.term_search import TermIndex
from lossline.operators.vector_search import exact_search
from lossline.runtime.scratch import stage, write_and_read
from lossline.settings import SEARCH_TOP_K
from lossline.sources import schemas
from lossline.sources.outputs import (
    find,
    find_latest_run,
    publishing,
    require_inputs,
    write_report,
)
from lossline.sources.tables import read_table
from lossline.sources.text_files import read_policy_documents

METHODS = ("terms", "vectors")


def _select_search_text(entries: DataFrame) -> DataFrame:
    return entries.select("doc_id", prepend_heading().alias("text"))


def searchable_passages(passages: DataFrame) -> DataFrame:
    return passages.withColumn("text", prepend_heading()).withColumnRenamed(
        "passage_id", "doc_id"
    )


def _write_policy_entries(
    spark: SparkSession, policies_path: str, run_dir: str
) -> DataFrame:
    chunks = chunk_documents(read_policy_documents(spark, policies_path))
    return write_and_read(
        chunks.withColumnsRenamed({"chunk_no": "doc_id", "chunk_id": "hit_id"}),
        f"{run_dir}/entries",
    )


def _write_guidance_entries(passages: DataFrame, run_dir: str) -> DataFrame:
    source_sql = "source" if "source" in passages.columns else "string(NULL) AS source"
    entries = passages.selectExpr(
        "string(passage_id) AS hit_id",
        "passage_id AS doc_id",
        source_sql,
        "heading",
        "text",
    )
    return write_and_read(entries, f"{run_dir}/entries")


def _write_vectors(entries: DataFrame, embedder: Embedder, run_dir: str) -> DataFrame:
    vectors = write_and_read(
        with_embeddings(_select_search_text(entries), embedder).drop("text"),
        f"{run_dir}/vectors",
    )
    embedder_name = getattr(embedder, "__name__", repr(embedder))
    n_missing = vectors.where("embedding IS NULL").count()
    write_report(
        entries.sparkSession,
        run_dir,
        {"embedder": embedder_name, "entries_without_vector": n_missing},
    )
    return vectors


def _find_latest_index(spark: SparkSession, index_dir: str, *tables: str) -> str:
    """Return the directory of the latest complete index, so reads cannot mix versions during a concurrent rebuild."""
    require_inputs(
        spark,
        **{f"index_{name}": f"{index_dir}/{name}" for name in ("entries", *tables)},
    )
    return find_latest_run(spark, index_dir) or index_dir


def load_policy_library(
    spark: SparkSession, index_dir: str, embedder: Embedder | None = None
) -> PolicyLibrary:
    """Load a saved policy index, using vector search if ``embedder`` is given and term search otherwise.

    ``embedder`` must be the one the index was built with.
    """
    run_dir = _find_latest_index(
        spark, index_dir, "vectors" if embedder else "postings"
    )
    chunks = read_table(spark, f"{run_dir}/entries").withColumnsRenamed(
        {"doc_id": "chunk_no", "hit_id": "chunk_id"}
    )
    term_index = TermIndex.load(spark, run_dir)
    if embedder is None:
        return PolicyLibrary(chunks, term_index)
    return PolicyLibrary(
        chunks,
        EmbeddingRetriever(
            read_table(spark, f"{run_dir}/vectors"), term_index, embedder
        ),
    )


def open_policy_library(
    spark: SparkSession,
    policies_path: str,
    stop_words_path: str,
    embedder: Embedder | None = None,
) -> PolicyLibrary:
    """Load the index at ``policies_path`` if one exists, otherwise build one from the policy documents there.

    A saved index uses its own stop words and ignores ``stop_words_path``.
    """
    if find(spark, f"{policies_path}/entries"):
        return load_policy_library(spark, policies_path, embedder)
    stop_words = read_table(spark, stop_words_path, schemas.STOP_WORDS)
    return PolicyLibrary.build(
        read_policy_documents(spark, policies_path), stop_words, embedder
    )


def chunk_policies(
    spark: SparkSession, policies_path: str, output_dir: str
) -> DataFrame:
    """Split a directory of Markdown policies into citable sections and publish them as the ``chunks`` table."""
    chunks = chunk_documents(read_policy_documents(spark, policies_path))
    with publishing(spark, output_dir) as run_dir:
        return write_and_read(chunks, f"{run_dir}/chunks")


def index_policies(
    spark: SparkSession,
    policies_path: str,
    stop_words_path: str,
    output_dir: str,
    *,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Publish a term index of policy chunks, plus a vector index if an ``embedder`` is given.

    ``output_dir`` can then be passed to the search job or to any job that accepts a policies path.
    """
    stop_words = read_table(spark, stop_words_path, schemas.STOP_WORDS)
    with publishing(spark, output_dir) as run_dir:
        entries = _write_policy_entries(spark, policies_path, run_dir)
        TermIndex.build(_select_search_text(entries), stop_words).save(run_dir)
        if embedder is not None:
            _write_vectors(entries, embedder, run_dir)
    return entries


def index_guidance(
    spark: SparkSession, passages_path: str, stop_words_path: str, output_dir: str
) -> DataFrame:
    """Publish a term index of guidance passages and return its postings."""
    passages = read_table(spark, passages_path, ["passage_id", "heading", "text"])
    stop_words = read_table(spark, stop_words_path, schemas.STOP_WORDS)
    with publishing(spark, output_dir) as run_dir:
        TermIndex.build(
            _select_search_text(_write_guidance_entries(passages, run_dir)), stop_words
        ).save(run_dir)
    return read_table(spark, f"{run_dir}/postings")


def index_guidance_vectors(
    spark: SparkSession, passages_path: str, output_dir: str
) -> DataFrame:
    """Publish a vector index of guidance passages using their precomputed embeddings."""
    passages = read_table(spark, passages_path, schemas.GUIDANCE_PASSAGES)
    with publishing(spark, output_dir) as run_dir:
        passages.selectExpr("passage_id AS doc_id", "embedding").write.parquet(
            f"{run_dir}/vectors"
        )
        return _write_guidance_entries(passages, run_dir)


def embed_policies(
    spark: SparkSession,
    policies_path: str,
    questions_path: str,
    output_dir: str,
    *,
    embedder: Embedder = hashed_words,
) -> DataFrame:
    """Publish a vector index of policy chunks, along with embedded ``questions`` for querying it.

    Returns all embeddings. ``kind`` is 'chunk' or 'question', and ``item_id`` is the corresponding chunk number or
    question id.
    """
    questions = read_table(spark, questions_path, ["question_id", "text"]).select(
        "question_id", "text"
    )
    with publishing(spark, output_dir) as run_dir:
        chunk_vectors = _write_vectors(
            _write_policy_entries(spark, policies_path, run_dir), embedder, run_dir
        )
        question_vectors = write_and_read(
            with_embeddings(questions, embedder), f"{run_dir}/questions"
        )
    vectors = chunk_vectors.selectExpr(
        "'chunk' AS kind", "doc_id AS item_id", "embedding"
    )
    return vectors.union(
        question_vectors.select(lit("question"), "question_id", "embedding")
    )


def search_index(
    spark: SparkSession,
    index_dir: str,
    questions_path: str,
    output_dir: str,
    *,
    method: str = "terms",
    n_hits: int = SEARCH_TOP_K,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Search a saved index and publish the top matches for each question as the ``hits`` table.

    The 'terms' ``method`` uses the questions' ``text`` column. 'vectors' uses their ``embedding`` column, or embeds
    their text if an ``embedder`` is given. Questions with no matches produce no rows.
    """
    if method not in METHODS:
        raise ValueError(
            f"Unknown method {method!r}; choose from {', '.join(METHODS)}."
        )
    index_run_dir = _find_latest_index(
        spark, index_dir, "postings" if method == "terms" else "vectors"
    )
    query_column = "text" if method == "terms" or embedder else "embedding"
    questions = read_table(spark, questions_path, ["question_id", query_column])
    questions = questions.selectExpr("question_id AS query_id", query_column)
    if method == "terms":
        hits = TermIndex.load(spark, index_run_dir).search(questions, n_hits)
    else:
        question_vectors = (
            with_embeddings(questions, embedder) if embedder else questions
        )
        hits = exact_search(
            read_table(spark, f"{index_run_dir}/vectors"), question_vectors, n_hits
        )
    enriched_hits = salted_join(
        stage(hits), read_table(spark, f"{index_run_dir}/entries"), ["doc_id"]
    ).selectExpr(
        "query_id AS question_id",
        "place",
        "hit_id",
        "source",
        "heading",
        "text",
        "similarity",
    )
    with publishing(spark, output_dir) as run_dir:
        return write_and_read(enriched_hits, f"{run_dir}/hits")
