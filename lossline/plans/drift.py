"""Queries for feature drift, score drift and model performance degradation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossline.jobs.drift import report_drift
from lossline.jobs.features import read_split_features
from lossline.operators import performance, stability
from lossline.operators.ranking import ranking_metrics
from lossline.operators.scores import prepare_labelled_scores, with_time_windows
from lossline.operators.transactions import with_split
from lossline.runtime.scratch import scratch_path
from lossline.settings import DRIFT_WINDOWS, NUMERIC_FEATURES
from lossline.sources.schemas import MASKED_COMPONENTS
from lossline.sources.tables import load_table, read_table, table_path, table_paths

MASKED_FEATURES = (*MASKED_COMPONENTS, "amount")


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_labelled_scores(load_table(spark, data_dir, "score_log"))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the selected model's feature drift, score drift and rolling performance, with any triggered alerts."""
    input_paths = table_paths(
        data_dir, "score_log", "baseline_scores", "card_transactions"
    )
    return report_drift(spark, *input_paths, scratch_path(spark, "drift")).select(
        "kind",
        "item",
        "model",
        "threshold",
        "metric",
        "n_rows",
        "recall_at_budget",
        "expected_loss",
        "alert",
    )


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift job's alerts and messages: feature drift (worst first), then score drift, then time windows."""
    output_dir = scratch_path(spark, "drift")
    report_drift(
        spark,
        *table_paths(data_dir, "score_log", "baseline_scores", "card_transactions"),
        output_dir,
    )
    return read_table(spark, f"{output_dir}/alerts")


def amount_psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the population stability index (PSI) of hold-out versus baseline amounts by bin."""
    baseline, live = (
        stability.feature_values(load_table(spark, data_dir, name), ["amt"])
        for name in ("card_transactions", "holdout_transactions")
    )
    return stability.bin_details(
        stability.compare_populations(baseline, live, ["feature"]), by=()
    )


def feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's PSI between the train and test splits, ranked highest first."""
    features = read_split_features(spark, table_path(data_dir, "card_transactions"))
    return stability.feature_stability(features, NUMERIC_FEATURES)


def _load_masked_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(load_table(spark, data_dir, "masked_transactions"), ["row_seq"])


def masked_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each anonymised feature's PSI between the first 70% of the rows and the rest."""
    return stability.feature_stability(
        _load_masked_splits(spark, data_dir), MASKED_FEATURES
    ).drop("place")


def approx_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anonymised feature's PSI bins, using approximate quantiles as bin edges."""
    comparison = stability.compare_splits(
        _load_masked_splits(spark, data_dir), MASKED_FEATURES, exact=False
    )
    return stability.bin_details(comparison, ["feature"]).drop("psi")


def score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each model's scores against its baseline period."""
    baseline, score_log = (
        load_table(spark, data_dir, name) for name in ("baseline_scores", "score_log")
    )
    return stability.score_stability(baseline, score_log)


def rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's performance metrics and dollar loss over six time windows of equal row count."""
    return performance.rolling_performance(_load_labelled_scores(spark, data_dir))


def degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time windows in which a model's average precision fell below 80% of its overall value."""
    scored = _load_labelled_scores(spark, data_dir)
    window_metrics = performance.window_precision(
        with_time_windows(scored, DRIFT_WINDOWS)
    )
    return performance.degradation_alerts(window_metrics, ranking_metrics(scored))
