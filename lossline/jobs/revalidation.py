"""Champion/challenger evaluation. Recommends whether to replace the saved model; promotion is a manual decision."""

from __future__ import annotations

from dataclasses import asdict
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lossline.jobs.evaluation import (
    HOLDOUT,
    TEST_SPLIT,
    score_datasets,
    validation_datasets,
)
from lossline.jobs.features import write_features
from lossline.jobs.ingest import read_transactions
from lossline.models.boosting import (
    BoostingSettings,
    beside_boosting,
    fit_boosted_trees,
)
from lossline.models.inputs import ModelInputs
from lossline.models.scorers import StoredModelScorer
from lossline.operators.folds import labelled
from lossline.operators.ranking import compute_report_metrics
from lossline.operators.scores import prepare_labelled_scores
from lossline.operators.stability import feature_stability
from lossline.operators.thresholds import loss_at
from lossline.runtime.bounded import from_records, collect_records
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import stage, write_and_read
from lossline.settings import NUMERIC_FEATURES, PSI_CRITICAL, REVIEW_COST
from lossline.sources import schemas
from lossline.sources.outputs import (
    publishing,
    require_inputs,
    write_json,
    write_report,
)
from lossline.sources.tables import read_table

MODEL_METRICS_SCHEMA_TEMPLATE = "{0}_threshold double, {0}_pr_auc double, {0}_roc_auc double, {0}_loss decimal(18, 2)"
SUMMARY_SCHEMA = (
    "max_psi double, retrain_due boolean, n_rows bigint, n_frauds bigint, naive_loss decimal(18, 2), "
    f"{MODEL_METRICS_SCHEMA_TEMPLATE.format('champion')}, {MODEL_METRICS_SCHEMA_TEMPLATE.format('challenger')}, recommended string"
)
EMPTY_METRICS = {
    "n_rows": 0,
    "n_frauds": 0,
    "naive_loss": Decimal(0),
    "pr_auc": None,
    "roc_auc": None,
}


def _evaluate_model(
    model: StoredModelScorer,
    datasets: DataFrame,
    seen_keys: DataFrame,
    review_cost: float,
    scores_path: str,
) -> dict:
    """Write a model's scores, select its ``threshold`` on the test split, and evaluate the holdout at that threshold.

    Holdout rows that match ``seen_keys`` contribute to card history but are excluded from the metrics.
    """
    scores = write_and_read(score_datasets(model, datasets), scores_path)
    holdout_scores = stage(
        prepare_labelled_scores(scores.where(col("dataset") == HOLDOUT)).join(
            seen_keys, "trans_num", "left_anti"
        )
    )
    eval_df = prepare_labelled_scores(
        scores.where(col("dataset") == TEST_SPLIT)
    ).unionByName(holdout_scores)
    metrics = {
        row["dataset"]: row
        for row in collect_records(
            compute_report_metrics(eval_df, ["dataset"], review_cost)
        )
    }
    threshold = metrics.get(TEST_SPLIT, {}).get("optimal_threshold")
    loss = (
        holdout_scores.select(loss_at(threshold, review_cost)).first()[0]
        if len(metrics) == 2
        else None
    )
    holdout_metrics = metrics.get(HOLDOUT, EMPTY_METRICS)
    return {name: holdout_metrics[name] for name in EMPTY_METRICS} | {
        "threshold": threshold,
        "loss": loss,
    }


def challenge_model(
    spark: SparkSession,
    transactions_path: str,
    holdout_path: str,
    model_path: str,
    stats_path: str,
    output_dir: str,
    *,
    review_cost: float = REVIEW_COST,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Check whether drift warrants retraining, fit a challenger, and compare its holdout loss with the champion's.

    Each model uses the threshold that minimised its cost on the test split. Publishes the challenger as ``boosted``
    with its ``category_stats`` and ``threshold.json``, plus ``champion_scores``, ``challenger_scores`` and a report.
    """
    require_inputs(
        spark,
        transactions=transactions_path,
        hold_out_data=holdout_path,
        stored_model=model_path,
    )
    transactions = read_table(spark, transactions_path, schemas.TRANSACTIONS)
    champion_model = StoredModelScorer.load(spark, model_path, stats_path)
    seen_keys = transactions.select("trans_num").distinct()
    with publishing(spark, output_dir) as run_dir:
        features, datasets = run_concurrently(
            spark,
            lambda: write_features(transactions, run_dir),
            lambda: validation_datasets(
                transactions, read_transactions(spark, holdout_path, run_dir)
            ),
        )
        train_df = labelled(features.where("split = 'train'"))

        def fit_challenger() -> StoredModelScorer:
            fit_boosted_trees(train_df, ModelInputs.fit(train_df), boosting).save(
                spark, f"{run_dir}/boosted"
            )
            return StoredModelScorer.load(
                spark, f"{run_dir}/boosted", f"{run_dir}/category_stats"
            )

        challenger_metrics, feature_psi, champion_metrics = beside_boosting(
            train_df,
            lambda: _evaluate_model(
                fit_challenger(),
                datasets,
                seen_keys,
                review_cost,
                f"{run_dir}/challenger_scores",
            ),
            lambda: collect_records(
                feature_stability(features, NUMERIC_FEATURES).orderBy("place")
            ),
            lambda: _evaluate_model(
                champion_model,
                datasets,
                seen_keys,
                review_cost,
                f"{run_dir}/champion_scores",
            ),
        )
        is_challenger_better = (
            champion_metrics["loss"] is not None
            and challenger_metrics["loss"] < champion_metrics["loss"]
        )
        recommendation = {
            "max_psi": feature_psi[0]["psi"],
            "retrain_due": (feature_psi[0]["psi"] or 0) >= PSI_CRITICAL,
            "recommended": "challenger" if is_challenger_better else "champion",
        }
        metrics_by_model = {
            "champion": champion_metrics,
            "challenger": challenger_metrics,
        }
        settings = {"review_cost": review_cost, "boosting": asdict(boosting)}
        write_json(
            spark,
            f"{run_dir}/threshold.json",
            {"threshold": challenger_metrics["threshold"]},
        )
        write_report(
            spark,
            run_dir,
            settings | recommendation | metrics_by_model | {"feature_psi": feature_psi},
        )
    prefixed_metrics = {
        f"{name}_{key}": value
        for name, metrics in metrics_by_model.items()
        for key, value in metrics.items()
    }
    return from_records(
        spark, [recommendation | champion_metrics | prefixed_metrics], SUMMARY_SCHEMA
    )
