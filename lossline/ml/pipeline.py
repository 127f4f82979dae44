"""End-to-end Spark ML pipeline for the fraud model, and an evaluator for use with Spark's tuning tools."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from lossline.ml import stages
from lossline.operators.folds import labelled
from lossline.operators.ranking import ranking_metrics
from lossline.operators.scores import prepare_labelled_scores, filter_valid_scores
from lossline.operators.thresholds import optimal_thresholds
from lossline.runtime.bounded import collect_records
from lossline.runtime.scratch import COMPACT_CODEC, scratch_scope, stage
from lossline.settings import REVIEW_COST


class StagedPipeline(Pipeline):
    """Pipeline that materializes its first stage's output during fitting, so later stages do not recompute it."""

    def _fit(self, df: DataFrame) -> PipelineModel:
        steps = self.getStages()
        first_model = Pipeline(stages=steps[:1]).fit(df)
        with scratch_scope(df.sparkSession):
            downstream_model = Pipeline(stages=steps[1:]).fit(
                stage(first_model.transform(df), COMPACT_CODEC)
            )
        return PipelineModel([*first_model.stages, *downstream_model.stages])


def build_fraud_pipeline(classifier: Estimator | None = None) -> Pipeline:
    """Build a pipeline of features, encoding, class weights and a classifier that adds ``score`` to raw transactions.

    ``classifier`` defaults to :class:`PenalisedLogistic`. An alternative, such as ``BoostingSettings().classifier()``,
    must read ``features``, ``label`` and ``weight`` and add a ``probability`` vector column.
    """
    preprocessing = [
        stages.TransactionFeatures(),
        stages.FeatureEncoder(),
        stages.ClassWeights(),
    ]
    return StagedPipeline(
        stages=[
            *preprocessing,
            classifier or stages.PenalisedLogistic(),
            stages.FraudScore(),
        ]
    )


class FraudEvaluator(stages.PersistableParams, Evaluator):
    """Computes exact metrics for ``score`` against ``is_fraud`` on rows that have both.

    Higher is better, and an undefined metric evaluates to 0. ``pr_auc`` is step-wise average precision, unlike MLlib's
    interpolated ``areaUnderPR``. ``dollars_saved`` is the saving at the cost-optimal threshold versus never alerting.
    """

    metricName = Param(
        Params._dummy(),
        "metricName",
        "pr_auc, roc_auc, ks or dollars_saved",
        TypeConverters.toString,
    )
    reviewCost = Param(
        Params._dummy(),
        "reviewCost",
        "the dollars that one alert costs",
        TypeConverters.toFloat,
    )
    DEFAULTS = {"metricName": "pr_auc", "reviewCost": REVIEW_COST}

    def _evaluate(self, scored_df: DataFrame) -> float:
        metric = self.getOrDefault("metricName")
        with scratch_scope(scored_df.sparkSession):
            score_log = stage(
                scored_df.selectExpr("'pipeline' AS model", "is_fraud", "amt", "score")
            )
            if metric == "dollars_saved":
                metrics = optimal_thresholds(
                    prepare_labelled_scores(score_log),
                    review_cost=self.getOrDefault("reviewCost"),
                )
            else:
                metrics = ranking_metrics(labelled(filter_valid_scores(score_log)))
            return float(
                sum(row[metric] or 0 for row in collect_records(metrics.select(metric)))
            )
