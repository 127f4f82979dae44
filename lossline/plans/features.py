"""Feature engineering and preprocessing for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossline.jobs import features as feature_jobs
from lossline.operators.card_activity import (
    ACTIVITY_INPUTS,
    with_card_activity,
    with_incremental_card_activity,
)
from lossline.operators.encoding import (
    fit_scales,
    fit_one_hot_slots,
    standardise,
    with_one_hot_slots,
)
from lossline.operators.features import AmountStats, with_row_features
from lossline.operators.folds import (
    ClassCounts,
    labelled,
    with_ordered_folds,
    with_shuffled_folds,
)
from lossline.operators.transactions import (
    deduplicate_transactions,
    split_by_time,
    filter_new_transactions,
)
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import scratch_path, stage
from lossline.settings import FEATURES, NUMERIC_FEATURES, CATEGORICAL_FEATURES
from lossline.sources.tables import load_table, table_path

FOLDS = 3


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's distance from home, calendar fields, cardholder age and log-scaled features."""
    features = with_row_features(load_table(spark, data_dir, "card_transactions"))
    return features.select(
        "row_seq",
        "distance_km",
        "hour",
        "day_of_week",
        "is_night",
        "age",
        "log_amt",
        "city_pop_log",
    )


def category_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of amounts, per category and overall."""
    transactions_path = table_path(data_dir, "card_transactions")
    return feature_jobs.fit_category_stats(
        spark, transactions_path, scratch_path(spark, "category-stats")
    )


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-category z-scores for holdout amounts, using statistics fitted on ``card_transactions``."""
    stats = AmountStats.fit(load_table(spark, data_dir, "card_transactions"))
    zscores = stats.with_zscore(load_table(spark, data_dir, "holdout_transactions"))
    return zscores.select("row_seq", "amt_z_by_cat", "used_overall")


def card_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, count the transactions on the same card in the preceding 24 hours."""
    activity = with_card_activity(load_table(spark, data_dir, "card_transactions"))
    return activity.select("row_seq", "cc_num", "velocity_24h")


def home_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's distance from the centroid of the card's earlier transactions."""
    activity = with_card_activity(load_table(spark, data_dir, "card_transactions"))
    return activity.select("row_seq", "n_earlier", "home_deviation_km")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 13 model features for the training and test splits."""
    transactions_path = table_path(data_dir, "card_transactions")
    features = feature_jobs.build_features(
        spark, transactions_path, scratch_path(spark, "features")
    )
    return features.selectExpr("row_seq", "split", *FEATURES, "amt", "is_fraud")


def card_features_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card features incrementally for new holdout transactions, using the stored history."""
    stored, incoming = (
        load_table(spark, data_dir, name).selectExpr(
            "trans_num", "row_seq", *ACTIVITY_INPUTS
        )
        for name in ("card_transactions", "holdout_transactions")
    )
    new_rows, history = run_concurrently(
        spark,
        lambda: stage(filter_new_transactions(incoming, stored).drop("trans_num")),
        lambda: stage(deduplicate_transactions(stored).drop("trans_num")),
    )
    return with_incremental_card_activity(new_rows, history).select(
        "row_seq", "velocity_24h", "home_deviation_km"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features of both splits using the training means and standard deviations."""
    features = feature_jobs.read_split_features(
        spark, table_path(data_dir, "card_transactions")
    )
    return standardise(
        features, fit_scales(features.where("split = 'train'"), NUMERIC_FEATURES)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each holdout row's category, gender and state to one-hot indices fitted on ``card_transactions``."""
    slots = fit_one_hot_slots(
        load_table(spark, data_dir, "card_transactions"), CATEGORICAL_FEATURES
    )
    encoded = with_one_hot_slots(
        load_table(spark, data_dir, "holdout_transactions"), slots, CATEGORICAL_FEATURES
    )
    return encoded.select(
        "row_seq", *[f"{name}_slot" for name in CATEGORICAL_FEATURES], "n_slots"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign class weights, a time-ordered fold and a shuffled fold to each labelled training row."""
    columns = ["row_seq", "trans_num", "unix_time", "is_fraud"]
    transactions = load_table(spark, data_dir, "card_transactions").select(*columns)
    training = labelled(split_by_time(transactions).where("split = 'train'"))
    class_counts = ClassCounts.of(training)
    folds = with_shuffled_folds(
        with_ordered_folds(training, FOLDS, name="ordered_fold"),
        FOLDS,
        name="shuffled_fold",
    )
    return folds.select(
        "row_seq",
        "is_fraud",
        class_counts.balanced_weight().alias("balanced_weight"),
        class_counts.boosting_weight().alias("boosting_weight"),
        "ordered_fold",
        "shuffled_fold",
    )


def fraud_pattern_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-transaction signals of card testing, impossible travel, account takeover and high-value purchases."""
    transactions_path = table_path(data_dir, "card_transactions")
    return feature_jobs.measure_fraud_patterns(
        spark, transactions_path, scratch_path(spark, "patterns")
    )
