"""Benchmark the boosted model on another issuer's anonymised transactions."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from lossline.functions.numeric import is_finite
from lossline.models.boosting import BoostingSettings, fit_boosted_trees
from lossline.models.inputs import ModelInputs
from lossline.operators.encoding import fit_scales, standardise
from lossline.operators.folds import labelled
from lossline.operators.ranking import compute_report_metrics
from lossline.operators.scores import prepare_labelled_scores
from lossline.operators.transactions import with_split
from lossline.runtime.bounded import materialize_summary, collect_single_record
from lossline.runtime.scratch import write_and_read
from lossline.settings import ALERT_BUDGET, REVIEW_COST
from lossline.sources.masked import read_masked
from lossline.sources.outputs import publishing, write_report
from lossline.sources.schemas import MASKED_FEATURES


def benchmark_masked(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    review_cost: float = REVIEW_COST,
    budget: float = ALERT_BUDGET,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train the boosted model on the first 70% of an anonymised table or CSV file and evaluate it on the rest.

    Publishes the ``boosted`` model, its ``test_scores`` and a report.
    """
    masked_df = read_masked(spark, input_path).selectExpr(
        "*", "class_label AS is_fraud", "amount AS amt"
    )
    valid_df = labelled(masked_df).where(is_finite("amt"))
    split_df = with_split(valid_df, ["row_seq"])
    scales = fit_scales(split_df.where("split = 'train'"), ["time_s", "amount"])
    split_df = standardise(split_df, scales)
    model = fit_boosted_trees(
        split_df.where("split = 'train'"), ModelInputs(MASKED_FEATURES, {}), boosting
    )
    test_scores = (
        split_df.where("split = 'test'")
        .withColumn("score", model.score())
        .selectExpr(
            "'boosted' AS model", "row_seq AS score_id", "is_fraud", "amt", "score"
        )
    )
    with publishing(spark, output_dir) as run_dir:
        model.save(spark, f"{run_dir}/boosted")
        labelled_scores = prepare_labelled_scores(
            write_and_read(test_scores, f"{run_dir}/test_scores")
        )
        metrics = materialize_summary(
            compute_report_metrics(
                labelled_scores, review_cost=review_cost, budget=budget
            )
        )
        threshold = collect_single_record(metrics, "test rows")["optimal_threshold"]
        n_true_positives = labelled_scores.where(
            f"is_fraud = 1 AND score >= {threshold!r}D"
        ).count()
        result = metrics.selectExpr(
            f"{valid_df.count()}L AS n_rows",
            "n_rows AS n_test",
            "n_frauds AS test_frauds",
            "* EXCEPT (model, n_rows, n_frauds)",
            f"{n_true_positives}L AS frauds_caught",
        )
        settings = {
            "review_cost": review_cost,
            "alert_budget": budget,
            "boosting": asdict(boosting),
            "scales": scales,
        }
        write_report(
            spark,
            run_dir,
            {
                "settings": settings,
                "metrics": collect_single_record(result, "test rows"),
            },
        )
    return result
