"""Backfills of the streaming jobs from stored tables. Each plan returns its job's final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lossline.functions.clock import epoch_seconds
from lossline.runtime.scratch import scratch_path
from lossline.sources.tables import load_table, table_path, table_paths
from lossline.streaming import card_features, monitoring, requests, transactions
from lossline.streaming.sources import replay


def _replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(
        load_table(spark, data_dir, "score_requests"), epoch_seconds("received_at")
    )


def _replay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(load_table(spark, data_dir, "score_log"), col("score_id"))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each scoring request."""
    model_paths = table_paths(data_dir, "model_trees", "card_transactions")
    responses = requests.score_requests(
        spark,
        _replay_requests(spark, data_dir),
        *model_paths,
        scratch_path(spark, "answers"),
    )
    return responses.select(
        "request_id", "status", "probability", "decision", "threshold"
    )


def stream_request_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five reasons for each valid request's score."""
    model_paths = table_paths(data_dir, "model_trees", "card_transactions")
    return requests.explain_requests(
        spark,
        _replay_requests(spark, data_dir),
        *model_paths,
        scratch_path(spark, "reasons"),
    )


def stream_investigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the investigation case for each request that triggered an alert."""
    model_paths = table_paths(data_dir, "model_trees", "card_transactions")
    context_paths = table_paths(
        data_dir, "card_transactions", "policy_documents", "stop_words"
    )
    stream = _replay_requests(spark, data_dir)
    output_dir = scratch_path(spark, "cases")
    return requests.investigate_requests(
        spark, stream, *model_paths, *context_paths, output_dir
    ).select(
        "request_id",
        "probability",
        "history_count",
        "history_median",
        "citations",
        "recommendation",
    )


def stream_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity and home deviation for each valid request, keeping per-card state across micro-batches."""
    return card_features.track_card_features(
        spark, _replay_requests(spark, data_dir), scratch_path(spark, "card-features")
    )


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transaction stream and return the deduplicated table."""
    stream = replay(load_table(spark, data_dir, "card_transactions"), col("row_seq"))
    deduplicated = transactions.ingest_transactions(
        spark, stream, scratch_path(spark, "transactions")
    )
    return deduplicated.select(
        "trans_num", "row_seq", "cc_num", "amt", "unix_time", "is_fraud", "n_copies"
    )


def stream_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alert volume and dollar loss by model and day."""
    return monitoring.track_daily_alerts(
        spark, _replay_scores(spark, data_dir), scratch_path(spark, "daily-alerts")
    )


def stream_threshold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring threshold that minimizes each model's cumulative loss as of each day."""
    return monitoring.refresh_thresholds(
        spark, _replay_scores(spark, data_dir), scratch_path(spark, "thresholds")
    )


def stream_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily score drift (PSI) against its baseline period."""
    baseline_path = table_path(data_dir, "baseline_scores")
    return monitoring.watch_score_drift(
        spark,
        _replay_scores(spark, data_dir),
        baseline_path,
        scratch_path(spark, "score-drift"),
    )
