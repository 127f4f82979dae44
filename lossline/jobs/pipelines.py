"""Jobs that fit an end-to-end Spark ML pipeline and score raw transactions with a saved pipeline."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr

from lossline.ml.pipeline import build_fraud_pipeline
from lossline.ml.stages import PenalisedLogistic
from lossline.models.boosting import BoostingSettings
from lossline.operators.features import PASSTHROUGH_COLUMNS, select_modelling_columns
from lossline.operators.folds import labelled, with_ordered_folds
from lossline.operators.ranking import ranking_metrics
from lossline.operators.scores import filter_valid_scores
from lossline.operators.transactions import split_by_time
from lossline.runtime.bounded import collect_records
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import (
    COMPACT_CODEC,
    scratch_scope,
    stage,
    use_shared_checkpoints,
    write_and_read,
)
from lossline.settings import FEATURES, FILE_THRESHOLD
from lossline.sources import schemas
from lossline.sources.outputs import publishing, resolve_path, write_report
from lossline.sources.tables import read_table


def fit_pipeline(
    spark: SparkSession,
    transactions_path: str,
    output_dir: str,
    *,
    classifier: str = "logistic",
    n_folds: int = 3,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Cross-validate, fit and save a pipeline of features, encoding and a 'logistic' or 'boosted' classifier.

    Labelled training rows are split into time-ordered folds, and each fold is scored by a pipeline fitted only on
    the other folds. The final pipeline is fitted on all folds, saved, and reloaded to score the test split.
    Publishes the ``pipeline``, the ``scores`` with their ``fold`` (null for test rows), and a metrics report.
    """
    classifier_factories = {
        "logistic": PenalisedLogistic,
        "boosted": boosting.classifier,
    }
    if classifier not in classifier_factories:
        raise ValueError(
            f"Unknown classifier {classifier!r}; choose from {', '.join(classifier_factories)}."
        )
    transactions = select_modelling_columns(
        read_table(spark, transactions_path, schemas.TRANSACTIONS)
    )
    use_shared_checkpoints(spark)

    def fit_model(df: DataFrame) -> PipelineModel:
        return build_fraud_pipeline(classifier_factories[classifier]()).fit(
            df.drop("trans_num")
        )

    def score_fold(fold: int) -> DataFrame:
        return fit_model(train_df.where(f"fold != {fold}")).transform(
            train_df.where(f"fold = {fold}")
        )

    def score_test() -> DataFrame:
        fit_model(train_df).save(f"{run_dir}/pipeline")
        test_df = split_df.where("split = 'test'").withColumn("fold", expr("int(NULL)"))
        return PipelineModel.load(f"{run_dir}/pipeline").transform(test_df)

    with scratch_scope(spark), publishing(spark, output_dir) as run_dir:
        split_df = split_by_time(transactions)
        train_df = stage(
            with_ordered_folds(labelled(split_df.where("split = 'train'")), n_folds),
            COMPACT_CODEC,
        )
        scored_dfs = run_concurrently(
            spark, score_test, *[partial(score_fold, fold) for fold in range(n_folds)]
        )
        combined_df = reduce(
            DataFrame.union,
            [
                df.select(*PASSTHROUGH_COLUMNS, "fold", *FEATURES, "score")
                for df in scored_dfs
            ],
        )
        scores = write_and_read(combined_df, f"{run_dir}/scores")
        metrics = collect_records(
            ranking_metrics(labelled(filter_valid_scores(scores)), ["fold"]).orderBy(
                asc_nulls_last("fold")
            )
        )
        write_report(spark, run_dir, {"classifier": classifier, "metrics": metrics})
    return scores


def score_with_pipeline(
    spark: SparkSession,
    transactions_path: str,
    pipeline_path: str,
    output_dir: str,
    *,
    threshold: float = FILE_THRESHOLD,
) -> DataFrame:
    """Score labelled or unlabelled raw transactions with a saved pipeline and publish the ``scores``."""
    columns = schemas.UNLABELLED_TRANSACTIONS
    pipeline = PipelineModel.load(resolve_path(spark, pipeline_path))
    scored_df = pipeline.transform(
        read_table(spark, transactions_path, columns).select(*columns)
    )
    scores = scored_df.select(
        "row_seq", "trans_num", "score", (col("score") >= threshold).alias("flagged")
    )
    with publishing(spark, output_dir) as run_dir:
        return write_and_read(scores, f"{run_dir}/scores")
