"""Card history, recommendations for alerts, and their agreement with the labels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossline.jobs import investigation as investigation_jobs
from lossline.jobs.indexing import index_policies, open_policy_library
from lossline.jobs.retriever_review import review_retrievers
from lossline.jobs.triage import triage_files
from lossline.models.scorers import AMOUNT_RULE, StoredModelScorer
from lossline.operators import investigation
from lossline.operators.alerts import logged_alerts
from lossline.operators.card_activity import with_card_activity
from lossline.operators.card_history import alerted_card_history
from lossline.operators.drafting import DrafterLoader, quoting_drafter
from lossline.operators.features import select_modelling_columns
from lossline.operators.prior_history import prior_history
from lossline.operators.transactions import deduplicate_transactions, split_by_time
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import scratch_path
from lossline.sources.tables import load_table, table_path, table_paths

_CASE_INPUTS = ("card_transactions", "policy_documents", "stop_words")


def _stored_model_paths(data_dir: str) -> dict[str, str]:
    return {
        "model_path": table_path(data_dir, "model_trees"),
        "stats_path": table_path(data_dir, "card_transactions"),
    }


def _load_transactions_and_alerts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    df = load_table(spark, data_dir, "card_transactions").select(
        "trans_num", "row_seq", "cc_num", "unix_time", "amt"
    )
    return deduplicate_transactions(df), logged_alerts(
        load_table(spark, data_dir, "score_log")
    )


def typology_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a policy search query from each transaction's risk signals."""
    activity = with_card_activity(load_table(spark, data_dir, "card_transactions"))
    return activity.select(
        "row_seq", investigation.typology_query("velocity_24h").alias("query_text")
    )


def alert_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the spending history of each card that raised an alert."""
    return alerted_card_history(*_load_transactions_and_alerts(spark, data_dir))


def prior_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time card history for each alerted transaction, using only earlier transactions."""
    return prior_history(*_load_transactions_and_alerts(spark, data_dir))


def investigation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five riskiest transactions, each with a score, a recommendation and policy citations."""
    inputs = table_paths(data_dir, *_CASE_INPUTS)
    output_dir = scratch_path(spark, "investigations")
    cases = investigation_jobs.investigate_riskiest(
        spark, *inputs, output_dir, **_stored_model_paths(data_dir)
    )
    return cases.drop("drafted_by", "trace")


def _investigate_logged_alerts(
    spark: SparkSession, data_dir: str, drafter: DrafterLoader | None = None
) -> DataFrame:
    inputs = table_paths(data_dir, "score_log", *_CASE_INPUTS)
    return investigation_jobs.investigate_logged_alerts(
        spark, *inputs, scratch_path(spark, "cases"), drafter=drafter
    )


def investigate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged alert with card history, policy citations and a recommendation."""
    return _investigate_logged_alerts(spark, data_dir).drop(
        "probability", "drafted_by", "trace"
    )


def drafted_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a recommendation per logged alert with the built-in offline drafter, falling back to rules on failure."""
    return _investigate_logged_alerts(spark, data_dir, quoting_drafter).drop("trace")


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible review sample of 50 test transactions: 60% fraud, 40% large legitimate purchases."""
    columns = ["row_seq", "trans_num", "unix_time", "amt", "is_fraud"]
    transactions = split_by_time(
        load_table(spark, data_dir, "card_transactions").select(*columns)
    )
    sample = investigation.review_sample(transactions.where("split = 'test'"))
    return sample.select("is_fraud", "pick", "row_seq", "trans_num", "amt")


def disposition_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recommendation for each row in the review sample and whether it agrees with the label."""
    inputs = table_paths(data_dir, *_CASE_INPUTS)
    output_dir = scratch_path(spark, "review")
    reviewed = investigation_jobs.review_dispositions(
        spark, *inputs, output_dir, **_stored_model_paths(data_dir)
    )
    return reviewed.drop("trans_num")


def disposition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between recommendations and holdout labels for the stored model and the amount rule."""
    model, library = run_concurrently(
        spark,
        partial(StoredModelScorer.load, spark, **_stored_model_paths(data_dir)),
        partial(
            open_policy_library,
            spark,
            *table_paths(data_dir, "policy_documents", "stop_words"),
        ),
    )
    holdout = deduplicate_transactions(
        select_modelling_columns(load_table(spark, data_dir, "holdout_transactions"))
    )
    return investigation_jobs.compare_scorers(holdout, [model, AMOUNT_RULE], library)


def triage_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a case for each flagged upload line, with reason codes, card history, citations and a recommendation."""
    index_dir = scratch_path(spark, "policy-index")
    index_policies(
        spark, *table_paths(data_dir, "policy_documents", "stop_words"), index_dir
    )
    inputs = table_paths(
        data_dir,
        "upload_lines",
        "card_transactions",
        "model_trees",
        "card_transactions",
    )
    cases = triage_files(spark, *inputs, index_dir, scratch_path(spark, "triage"))
    line_cols = [
        "file_name",
        "line_no",
        "trans_num",
        "probability AS fraud_probability",
        "velocity_24h",
    ]
    evidence_cols = [
        "array_join(reasons.player, ', ') AS reasons",
        "history_count",
        "history_median",
        "query_text",
    ]
    return cases.selectExpr(
        *line_cols,
        *evidence_cols,
        "citations",
        "recommendation",
        "confidence",
        "rationale",
    )


def retriever_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare citations and recommendations from keyword search and built-in embeddings for each labelled test row."""
    inputs = table_paths(data_dir, "card_transactions", "model_trees", *_CASE_INPUTS)
    reviewed = review_retrievers(spark, *inputs, scratch_path(spark, "retrievers"))
    return reviewed.drop("term_confidence", "vector_confidence")
