"""Job that measures batch/online serving skew caused by scoring without card history."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from lossline.functions.numeric import cents_to_dollars, is_finite, round_to_cents
from lossline.models.scorers import Scorer, StoredModelScorer
from lossline.operators.alerts import decision
from lossline.operators.features import select_modelling_columns
from lossline.operators.scores import with_fraud_cents
from lossline.operators.transactions import deduplicate_transactions
from lossline.runtime.bounded import materialize_summary, from_records, collect_records
from lossline.runtime.scratch import scratch_scope, stage
from lossline.settings import RECORD_THRESHOLD, REVIEW_COST
from lossline.sources import schemas
from lossline.sources.outputs import publishing, write_report
from lossline.sources.tables import read_table

SCORING_MODES = ("batch", "online")
DECISION_COLUMNS = [f"{mode}_decision" for mode in SCORING_MODES]


def score_batch_and_online(
    transactions: DataFrame, scorer: Scorer, threshold: float = RECORD_THRESHOLD
) -> DataFrame:
    """Add probability and decision columns computed with card history (``batch_``) and without it (``online_``)."""
    batch_scored = scorer.score(transactions).selectExpr(
        *transactions.columns, "probability AS batch_probability"
    )
    scored = scorer.score_alone(batch_scored).selectExpr(
        *batch_scored.columns, "probability AS online_probability"
    )
    return scored.withColumns(
        {
            f"{mode}_decision": decision(f"{mode}_probability", threshold)
            for mode in SCORING_MODES
        }
    )


def summarize_decision_changes(
    scored: DataFrame, review_cost: float = REVIEW_COST
) -> DataFrame:
    """Aggregate row count, fraud count, probability shift and dollar loss per mode for all four decision pairs.

    Losses include only rows with a label and a finite amount.
    """

    def sum_loss_cents(mode: str) -> Column:
        cost = expr(
            f"IF({mode}_decision = 'alert', {round_to_cents(review_cost)}, fraud_cents)"
        )
        return F.sum(when(expr("is_fraud IN (0, 1)") & is_finite("amt"), cost)).alias(
            f"{mode}_loss"
        )

    shift = col("online_probability") - col("batch_probability")
    totals = (
        with_fraud_cents(scored)
        .groupBy(DECISION_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(is_fraud = 1) AS n_frauds"),
            avg(shift).alias("mean_shift"),
            F.max(F.abs(shift)).alias("max_shift"),
            *map(sum_loss_cents, SCORING_MODES),
        )
    )
    pair_records = [
        dict(zip(DECISION_COLUMNS, pair))
        for pair in product(("accept", "alert"), repeat=2)
    ]
    decision_pairs = from_records(
        scored.sparkSession, pair_records, totals.select(DECISION_COLUMNS).schema
    )
    summary = decision_pairs.join(totals, DECISION_COLUMNS, "left").fillna(
        0, ["n_rows", "n_frauds"]
    )
    return summary.withColumns(
        {
            f"{mode}_loss": cents_to_dollars(f"coalesce({mode}_loss, 0)")
            for mode in SCORING_MODES
        }
    )


def report_serving_skew(
    spark: SparkSession,
    transactions_path: str,
    model_path: str,
    stats_path: str,
    output_dir: str,
    *,
    threshold: float = RECORD_THRESHOLD,
    review_cost: float = REVIEW_COST,
) -> DataFrame:
    """Report the number and cost of decisions that change when requests are scored without card history.

    Publishes the ``changed`` transactions with both probabilities, and a report covering the four decision pairs.
    """
    model = StoredModelScorer.load(spark, model_path, stats_path)
    transactions = select_modelling_columns(
        read_table(spark, transactions_path, schemas.TRANSACTIONS)
    )
    with scratch_scope(spark), publishing(spark, output_dir) as publish_dir:
        predictions = score_batch_and_online(
            stage(deduplicate_transactions(transactions)), model, threshold
        )
        base_columns = ["row_seq", "trans_num", "cc_num", "amt", "is_fraud"]
        scored = stage(
            predictions.select(
                *base_columns,
                *[f"{mode}_probability" for mode in SCORING_MODES],
                *DECISION_COLUMNS,
            )
        )
        scored.where("batch_decision != online_decision").write.parquet(
            f"{publish_dir}/changed"
        )
        summary = materialize_summary(
            summarize_decision_changes(scored, review_cost).orderBy(DECISION_COLUMNS)
        )
        write_report(
            spark,
            publish_dir,
            {
                "threshold": threshold,
                "review_cost": review_cost,
                "pairs": collect_records(summary),
            },
        )
    return summary
