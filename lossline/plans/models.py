"""Training, tuning, scoring and explaining models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossline.functions.numeric import is_finite
from lossline.functions.rules import amount_score, heuristic_score
from lossline.jobs import (
    benchmark,
    deliveries,
    explanation,
    ingest,
    model_run,
    pipelines,
    revalidation,
    scoring,
    serving,
    training,
    tuning,
)
from lossline.models.logistic import balanced_coefficients
from lossline.models.search import SearchSpace
from lossline.models.sigmoid import calibration_gain
from lossline.operators.alerts import alert_summary
from lossline.operators.encoding import with_min_max_scaled
from lossline.operators.scores import prepare_labelled_scores, filter_valid_scores
from lossline.runtime.bounded import from_records
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import scratch_path
from lossline.settings import FILE_THRESHOLD
from lossline.sources.schemas import MASKED_FEATURES
from lossline.sources.tables import load_table, read_table, table_path, table_paths


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three models on the training split and score the test split."""
    scores = training.train_models(
        spark,
        table_path(data_dir, "card_transactions"),
        scratch_path(spark, "training"),
    )
    return scores.select(
        "model", "row_seq", "trans_num", "unix_time", "amt", "is_fraud", "score"
    )


def train_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three models from the uploaded files and return test scores with their source file and line number."""
    output_dir = scratch_path(spark, "training")
    scores = training.train_models(
        spark, table_path(data_dir, "upload_lines"), output_dir
    )
    source_lines = read_table(spark, f"{output_dir}/transactions").select(
        "row_seq", "file_name", "line_no"
    )
    joined = scores.join(source_lines, "row_seq")
    return joined.select(
        "model",
        "trans_num",
        "file_name",
        "line_no",
        "unix_time",
        "amt",
        "is_fraud",
        "score",
    )


def challenger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether drift warrants retraining and whether a challenger model has lower loss than the stored model."""
    inputs = table_paths(
        data_dir,
        "card_transactions",
        "holdout_transactions",
        "model_trees",
        "card_transactions",
    )
    return revalidation.challenge_model(
        spark, *inputs, scratch_path(spark, "challenger")
    )


def incremental_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the holdout table and then the uploaded files into the transaction store, scoring only new rows."""
    history_path = table_path(data_dir, "card_transactions")
    store_dir = scratch_path(spark, "store")
    model_dir = scratch_path(spark, "model")
    run_concurrently(
        spark,
        lambda: ingest.merge_delivery(spark, history_path, store_dir, origin="stored"),
        lambda: deliveries.package_model(
            spark, table_path(data_dir, "model_trees"), history_path, model_dir
        ),
    )
    for delivery_no, path in enumerate(
        table_paths(data_dir, "holdout_transactions", "upload_lines"), 1
    ):
        scores = deliveries.score_delivery(
            spark, path, model_dir, store_dir, origin=str(delivery_no)
        )
    id_cols = ["trans_num", "int(origin) AS delivery", "row_seq AS store_seq"]
    return scores.selectExpr(
        *id_cols, "velocity_24h", "home_deviation_km", "fraud_probability", "flagged"
    )


def _train_and_score_holdout(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    inputs = table_paths(data_dir, "card_transactions", "holdout_transactions")
    return training.train_model(
        spark, model_name, *inputs, scratch_path(spark, model_name)
    )


def calibrated_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-balanced, calibrated logistic regression baseline and score the holdout set."""
    return _train_and_score_holdout(spark, data_dir, "baseline").select(
        "row_seq", "is_fraud", "score"
    )


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train class-weighted boosted trees and score the holdout set."""
    return _train_and_score_holdout(spark, data_dir, "boosted").select(
        "row_seq", "is_fraud", "score"
    )


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an isolation forest and return raw and min-max scaled anomaly scores for the holdout set."""
    return _train_and_score_holdout(spark, data_dir, "isolation_forest").select(
        "row_seq", "is_fraud", "raw_score", "score"
    )


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    n_configs: int = 8,
    space: SearchSpace = SearchSpace(trees=(20, 60)),
) -> DataFrame:
    """Run a random search over boosting hyperparameters and return the five best configurations.

    The defaults are sized to finish in minutes on one machine, and the output columns record the settings used.
    The tuning job itself defaults to 50 configurations of 100 to 799 trees.
    """
    transactions_path = table_path(data_dir, "card_transactions")
    output_dir = scratch_path(spark, "tuning")
    return tuning.tune_boosted_model(
        spark, transactions_path, output_dir, n_configs=n_configs, space=space
    )


def quick_hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`hyperparameter_search` with only six configurations of 10 to 30 trees, as recorded in the output."""
    return hyperparameter_search(
        spark, data_dir, n_configs=6, space=SearchSpace(trees=(10, 30))
    )


def packaged_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score training rows out of fold, refitting the full pipeline per fold, and test rows with the saved pipeline."""
    scores = pipelines.fit_pipeline(
        spark,
        table_path(data_dir, "card_transactions"),
        scratch_path(spark, "pipeline"),
    )
    return scores.select(
        "row_seq", "fold", "is_fraud", "amt_z_by_cat", "velocity_24h", "score"
    )


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model's holdout decisions and their cost when scoring with and without card history."""
    inputs = table_paths(
        data_dir, "holdout_transactions", "model_trees", "card_transactions"
    )
    return serving.report_serving_skew(
        spark, *inputs, scratch_path(spark, "serving-skew")
    )


def masked_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the boosted model's predictive performance and savings on the anonymised table."""
    masked_path = table_path(data_dir, "masked_transactions")
    return benchmark.benchmark_masked(
        spark, masked_path, scratch_path(spark, "benchmark")
    )


def full_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages from training to investigation and return each model's results."""
    inputs = table_paths(
        data_dir, "card_transactions", "policy_documents", "stop_words"
    )
    return model_run.run_stages(spark, *inputs, scratch_path(spark, "model-run"))


def balanced_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced, regularised logistic regression on complete anonymised rows and return its coefficients."""
    masked = load_table(spark, data_dir, "masked_transactions").withColumnRenamed(
        "class_label", "is_fraud"
    )
    coefficients = balanced_coefficients(
        masked.where(is_finite(*MASKED_FEATURES)), MASKED_FEATURES
    )
    records = [
        {"term": term, "coefficient": coefficient}
        for term, coefficient in coefficients.items()
    ]
    return from_records(spark, records, "term string, coefficient double")


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibrator to each model's logged scores and report the Brier score before and after."""
    gains = calibration_gain(
        prepare_labelled_scores(load_table(spark, data_dir, "score_log"))
    )
    return gains.select(
        "model", "n_rows", "slope", "intercept", "brier_before", "brier_after"
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every holdout row with the stored model."""
    inputs = table_paths(
        data_dir, "holdout_transactions", "model_trees", "card_transactions"
    )
    scores = scoring.score_table(spark, *inputs, scratch_path(spark, "scores"))
    return scores.select(
        "row_seq", "trans_num", "margin", "fraud_probability", "flagged"
    )


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid line of the uploaded files with the stored model."""
    uploads, model, stats = table_paths(
        data_dir, "upload_lines", "model_trees", "card_transactions"
    )
    scores = scoring.score_files(
        spark,
        uploads,
        scratch_path(spark, "uploads"),
        model_path=model,
        stats_path=stats,
    )
    return scores.select(
        "file_name",
        "line_no",
        "trans_num",
        "amt",
        "is_fraud",
        "fraud_probability",
        "flagged",
    )


def uploaded_file_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the rows and dollars the stored model flags per uploaded file, with TP/FP/FN counts for labelled rows."""
    scores = score_uploaded_files(spark, data_dir).withColumnRenamed(
        "fraud_probability", "score"
    )
    return alert_summary(scores, [FILE_THRESHOLD], ["file_name"]).select(
        "file_name", "n_rows", "n_flagged", "dollars_flagged", "tp", "fp", "fn"
    )


def fallback_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with the two fallback rules used in place of a model."""
    return load_table(spark, data_dir, "card_transactions").select(
        "row_seq",
        heuristic_score().alias("heuristic_score"),
        amount_score().alias("amount_score"),
    )


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each model's valid scores to [0, 1]."""
    scores = filter_valid_scores(load_table(spark, data_dir, "score_log"))
    return with_min_max_scaled(scores, "score", "scaled_score", ["model"]).select(
        "score_id", "model", "scaled_score"
    )


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five feature contributions for each holdout alert raised by the stored model."""
    inputs = table_paths(
        data_dir, "holdout_transactions", "model_trees", "card_transactions"
    )
    return explanation.explain_alerts(spark, *inputs, scratch_path(spark, "reasons"))


def explanation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored model's features by mean absolute contribution on the holdout set."""
    inputs = table_paths(
        data_dir, "holdout_transactions", "model_trees", "card_transactions"
    )
    return explanation.explain_model(spark, *inputs, scratch_path(spark, "explanation"))
