"""Evaluate whether embedding-based retrieval produces better recommendations than term search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from lossline.functions.numeric import is_finite
from lossline.jobs.indexing import index_policies, load_policy_library
from lossline.models.scorers import StoredModelScorer
from lossline.operators.embedding import Embedder, hashed_words
from lossline.operators.features import select_modelling_columns
from lossline.operators.folds import labelled
from lossline.operators.investigation import (
    agreed,
    agreement,
    typology_query,
    with_recommendation,
)
from lossline.operators.joins import lookup_join
from lossline.operators.policies import distinct_questions
from lossline.operators.transactions import split_by_time
from lossline.runtime.bounded import broadcast_if_small, collect_records
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import stage, write_and_read
from lossline.sources import schemas
from lossline.sources.outputs import publishing, require_inputs, write_report
from lossline.sources.tables import read_table

RETRIEVERS = ("term", "vector")
OUTCOME = ("citations", "recommendation", "confidence", "agreed")


def _score_test_rows(transactions: DataFrame, model: StoredModelScorer) -> DataFrame:
    test_df = labelled(
        split_by_time(select_modelling_columns(transactions)).where("split = 'test'")
    ).where(is_finite("amt"))
    scored_df = model.score_alone(test_df)
    return stage(
        scored_df.select(
            "row_seq", "is_fraud", "probability", typology_query().alias("query_text")
        )
    )


def _agreement_by_retriever(reviewed_df: DataFrame) -> dict[str, dict]:
    outcome_structs = [
        struct(
            lit(retriever).alias("retriever"),
            *[col(f"{retriever}_{name}").alias(name) for name in OUTCOME],
        )
        for retriever in RETRIEVERS
    ]
    metrics = agreement(
        reviewed_df.select("is_fraud", inline(array(*outcome_structs))), ["retriever"]
    )
    return {
        row.pop("retriever"): row
        for row in collect_records(metrics.orderBy("retriever"))
    }


def review_retrievers(
    spark: SparkSession,
    transactions_path: str,
    model_path: str,
    stats_path: str,
    policies_path: str,
    stop_words_path: str,
    output_dir: str,
    *,
    embedder: Embedder = hashed_words,
) -> DataFrame:
    """Evaluate recommendations from term search and vector search on the full labelled test split.

    If the embedding model fails, vector search falls back to term search and sets ``fell_back``. Publishes the
    shared policy ``index``, the ``reviewed`` rows, and a report of each retriever's agreement with the labels.
    """
    require_inputs(
        spark,
        transactions=transactions_path,
        stored_model=model_path,
        policies=policies_path,
    )
    transactions = read_table(spark, transactions_path, schemas.TRANSACTIONS)
    with publishing(spark, output_dir) as run_dir:
        test_df, _ = run_concurrently(
            spark,
            lambda: _score_test_rows(
                transactions, StoredModelScorer.load(spark, model_path, stats_path)
            ),
            lambda: index_policies(
                spark,
                policies_path,
                stop_words_path,
                f"{run_dir}/index",
                embedder=embedder,
            ),
        )
        library = load_policy_library(spark, f"{run_dir}/index", embedder)
        questions = stage(distinct_questions(test_df, "query_text"))
        term_hits, vector_results = run_concurrently(
            spark,
            lambda: stage(library.retriever.by_terms.search(questions)),
            lambda: stage(library.retriever.answers(questions)),
        )
        for retriever, hits in zip(
            RETRIEVERS,
            (term_hits, vector_results.selectExpr("query_id", "inline(hits)")),
        ):
            outcomes = with_recommendation(
                library.cite(test_df, "query_text", hits)
            ).withColumn("agreed", agreed())
            test_df = outcomes.selectExpr(
                *test_df.columns, *[f"{name} AS {retriever}_{name}" for name in OUTCOME]
            )
        fallback_flags = broadcast_if_small(
            vector_results.selectExpr("query_id AS query_text", "fell_back")
        )
        joined_df = lookup_join(test_df, fallback_flags, ["query_text"]).select(
            *test_df.columns, "fell_back"
        )
        reviewed_df = write_and_read(joined_df, f"{run_dir}/reviewed")
        n_fallbacks = reviewed_df.where("fell_back").count()
        write_report(
            spark,
            run_dir,
            {
                "n_fell_back": n_fallbacks,
                "retrievers": _agreement_by_retriever(reviewed_df),
            },
        )
    return reviewed_df
