"""Queries for dollar-loss thresholds, ranking metrics and alert volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from lossline.functions.clock import epoch_day
from lossline.functions.numeric import to_decimal_fraction
from lossline.functions.rules import heuristic_score
from lossline.jobs import evaluation
from lossline.operators import alerts, ranking, thresholds
from lossline.operators.ordering import first_n_per_group
from lossline.operators.scores import prepare_labelled_scores, filter_valid_scores
from lossline.operators.transactions import split_by_time, with_transaction_fields
from lossline.runtime.bounded import broadcast_if_small
from lossline.runtime.scratch import scratch_path, stage
from lossline.settings import (
    COMPARISON_GRID_SIZE,
    FILE_THRESHOLD,
    MONITORING_GRID_SIZE,
    RECORD_THRESHOLD,
    CATEGORICAL_FEATURES,
)
from lossline.sources.tables import load_table, table_path, table_paths

REVIEW_COSTS = (1, 3, 10, 30, 100)
BUDGETS = (0.001, 0.005, 0.02, 0.1)
TOP_SCORES = 20


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_labelled_scores(load_table(spark, data_dir, "score_log"))


def _load_scores_with_segments(
    spark: SparkSession, data_dir: str, segment_cols: list[str]
) -> DataFrame:
    transactions = load_table(spark, data_dir, "card_transactions")
    enriched = with_transaction_fields(
        _load_labelled_scores(spark, data_dir), transactions, segment_cols
    )
    return enriched.select(
        "model", "score", "is_fraud", "fraud_cents", *segment_cols
    ).fillna("unknown", segment_cols)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged model's metrics and dollar loss at its optimal threshold, and flag the best model."""
    scores_path = table_path(data_dir, "score_log")
    return evaluation.evaluate_scores(
        spark, scores_path, scratch_path(spark, "evaluation")
    ).drop("n_frauds")


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model on the test split and the hold-out set."""
    input_paths = table_paths(
        data_dir,
        "card_transactions",
        "holdout_transactions",
        "model_trees",
        "card_transactions",
    )
    return evaluation.evaluate_holdout(
        spark, *input_paths, scratch_path(spark, "holdout")
    )


def holdout_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion outcomes for all uploaded lines and the saved model's metrics on the accepted rows."""
    input_paths = table_paths(
        data_dir, "upload_lines", "model_trees", "card_transactions"
    )
    return evaluation.evaluate_files(
        spark, *input_paths, scratch_path(spark, "holdout")
    )


def rule_threshold_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the optimal threshold and savings of the amount and night-time heuristic.

    Starts from raw transactions and evaluates on the test split.
    """
    columns = [
        "row_seq",
        "trans_num",
        "unix_time",
        "trans_date_trans_time",
        "amt",
        "is_fraud",
    ]
    transactions = split_by_time(
        load_table(spark, data_dir, "card_transactions").select(*columns)
    )
    scored = prepare_labelled_scores(
        transactions.where("split = 'test'").withColumn("score", heuristic_score())
    )
    optimum = thresholds.optimal_thresholds(scored, by=())
    return optimum.select(
        "n_rows",
        "threshold",
        "n_alerts",
        "expected_loss",
        "naive_loss",
        "dollars_saved",
    ).fillna(0)


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's dollar loss at every candidate threshold."""
    scores_path = table_path(data_dir, "score_log")
    return evaluation.write_cost_curves(
        spark, scores_path, scratch_path(spark, "cost-curves")
    ).drop("n_points")


def cost_curve_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's cost curve to a few hundred evenly spaced points for plotting."""
    curve = thresholds.cost_curve(_load_labelled_scores(spark, data_dir))
    return thresholds.downsample_curve(curve).select(
        "model", "point", "threshold", "loss"
    )


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's optimal threshold, its savings, and the loss at the default threshold."""
    optima = thresholds.optimal_thresholds(
        _load_labelled_scores(spark, data_dir), default_threshold=RECORD_THRESHOLD
    )
    return optima.select(
        "model",
        "threshold",
        "n_alerts",
        "expected_loss",
        "naive_loss",
        "dollars_saved",
        "default_loss",
    )


def coarse_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's minimum-loss threshold on the comparison and monitoring grids."""
    scored = _load_labelled_scores(spark, data_dir)
    comparison, monitoring = (
        thresholds.coarse_thresholds(scored, size)
        for size in (COMPARISON_GRID_SIZE, MONITORING_GRID_SIZE)
    )
    return comparison.union(monitoring).select(
        "model", "grid_size", "grid_index", "threshold", "expected_loss"
    )


def review_cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the optimal threshold, the savings and the best model vary with the review cost."""
    optima = thresholds.thresholds_by_review_cost(
        _load_labelled_scores(spark, data_dir), REVIEW_COSTS
    )
    return thresholds.with_best_model(optima, within=["review_cost"]).select(
        "model",
        "review_cost",
        "threshold",
        "n_alerts",
        "expected_loss",
        "dollars_saved",
        "is_best",
    )


def category_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each purchase category's loss at its own optimal threshold with its loss at the model-wide one."""
    optima = thresholds.segment_thresholds(
        stage(_load_scores_with_segments(spark, data_dir, ["category"])), "category"
    )
    return optima.select(
        "model", "category", "n_rows", "threshold", "expected_loss", "loss_at_common"
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision, ROC AUC, KS statistic and Brier score."""
    return ranking.ranking_metrics(_load_labelled_scores(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ranking metrics in a single pass without sorting the scores."""
    estimates = ranking.estimated_ranking_metrics(
        _load_labelled_scores(spark, data_dir)
    )
    return estimates.select("model", "n_rows", "n_frauds", "roc_auc", "ks", "pr_auc")


def precision_recall_at_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall when only a given fraction of transactions can be reviewed."""
    return ranking.budget_metrics(
        _load_labelled_scores(spark, data_dir), BUDGETS
    ).withColumn("budget", to_decimal_fraction("budget"))


def flag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert decision and residual (undetected) loss for every logged score."""
    decisions = alerts.with_decisions(load_table(spark, data_dir, "score_log"))
    return decisions.select(
        "score_id", "model", "trans_num", "decision", "residual_loss"
    )


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's alert volume, flagged amount, confusion matrix and loss at the two standard thresholds."""
    scores = filter_valid_scores(load_table(spark, data_dir, "score_log"))
    summary = alerts.alert_summary(scores, [FILE_THRESHOLD, RECORD_THRESHOLD])
    return summary.withColumn("threshold", to_decimal_fraction("threshold"))


def segment_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's alert rates and outcomes by category, gender and state."""
    return alerts.segment_summary(
        _load_scores_with_segments(spark, data_dir, list(CATEGORICAL_FEATURES)),
        CATEGORICAL_FEATURES,
    )


def top_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's twenty highest scores, enriched with the purchase category."""
    scores = filter_valid_scores(load_table(spark, data_dir, "score_log"))
    top_scores = broadcast_if_small(
        first_n_per_group(
            scores, ["model"], [desc("score"), desc("score_id")], TOP_SCORES
        )
    )
    matched_transactions = load_table(spark, data_dir, "card_transactions").join(
        top_scores, "trans_num", "left_semi"
    )
    columns = [
        "model",
        "place",
        "score_id",
        "trans_num",
        "category",
        "amt",
        "is_fraud",
        "score",
    ]
    enriched = with_transaction_fields(top_scores, matched_transactions, ["category"])
    return enriched.selectExpr(*columns, f"score >= {FILE_THRESHOLD}D AS flagged")


def budget_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's daily review queue from its highest scores, up to the alert budget."""
    scores = filter_valid_scores(load_table(spark, data_dir, "score_log")).withColumn(
        "day_no", epoch_day("unix_time")
    )
    queue = ranking.review_queue(scores, ["model", "day_no"])
    return queue.select(
        "model", "day_no", "place", "k", "score_id", "trans_num", "score"
    )
