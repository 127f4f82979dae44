"""Update the daily monitoring tables from a stream of scores.

Each job is a streaming aggregation whose state is a few counters per model and day, regardless of score volume.
There is no watermark, so a late-arriving score always counts towards its event day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lossline.functions.clock import epoch_day
from lossline.operators.alerts import alert_summary
from lossline.operators.joins import null_safe_join
from lossline.operators.scores import prepare_labelled_scores, filter_valid_scores
from lossline.operators.stability import QuantileBins, score_values, with_psi
from lossline.operators.thresholds import grid_histogram, thresholds_to_date
from lossline.runtime.bounded import broadcast_if_small
from lossline.runtime.scratch import stage
from lossline.settings import (
    BY_MODEL,
    MONITORING_GRID_SIZE,
    RECORD_THRESHOLD,
    REVIEW_COST,
)
from lossline.sources import schemas
from lossline.sources.tables import read_table
from lossline.streaming.output import StreamOutput
from lossline.streaming.sources import TriggerConfig, open_stream

DAILY_GROUP_KEYS = (*BY_MODEL, "day_no")


def _open_score_stream(
    spark: SparkSession, source: str | DataFrame, pace: TriggerConfig
) -> DataFrame:
    return open_stream(spark, source, schemas.SCORE_LOG, pace).withColumn(
        "day_no", epoch_day("unix_time")
    )


def _publish_running_totals(
    table_name: str,
    totals: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Apply ``transform`` to the running totals and publish the result after each micro-batch."""
    output = StreamOutput(totals.sparkSession, output_dir)
    output.run(
        pace, output.batch_sink(totals, {table_name: transform}).outputMode("complete")
    )
    return output.newest(table_name)


def track_daily_alerts(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    *,
    threshold: float = RECORD_THRESHOLD,
    review_cost: float = REVIEW_COST,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each model's daily alert volume and dollar loss in the ``daily_alerts`` table."""
    totals = alert_summary(
        filter_valid_scores(_open_score_stream(spark, source, pace)),
        [threshold],
        DAILY_GROUP_KEYS,
        review_cost,
    )
    columns = [
        *DAILY_GROUP_KEYS,
        "n_rows",
        "n_flagged AS n_alerts",
        "tp AS frauds_caught",
        "dollars_flagged",
        "expected_loss",
    ]
    return _publish_running_totals(
        "daily_alerts",
        totals,
        lambda batch_df: batch_df.selectExpr(*columns),
        output_dir,
        pace,
    )


def refresh_thresholds(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    *,
    review_cost: float = REVIEW_COST,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each model's minimum-cost monitoring threshold as of each day in the ``thresholds`` table."""

    def compute_optimal_thresholds(histogram: DataFrame) -> DataFrame:
        return thresholds_to_date(
            stage(histogram), MONITORING_GRID_SIZE, review_cost=review_cost
        ).drop("grid_index")

    totals = grid_histogram(
        prepare_labelled_scores(_open_score_stream(spark, source, pace)),
        MONITORING_GRID_SIZE,
        DAILY_GROUP_KEYS,
    )
    return _publish_running_totals(
        "thresholds", totals, compute_optimal_thresholds, output_dir, pace
    )


def watch_score_drift(
    spark: SparkSession,
    source: str | DataFrame,
    baseline_path: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each model's daily population stability index (PSI) against its baseline in the ``score_drift`` table."""
    baseline = score_values(read_table(spark, baseline_path, schemas.BASELINE_SCORES))
    bins = QuantileBins.fit(baseline, BY_MODEL)
    baseline_counts = broadcast_if_small(bins.count(baseline, "base"))

    def compute_drift(live_counts: DataFrame) -> DataFrame:
        return with_psi(
            null_safe_join(live_counts, baseline_counts, BY_MODEL, "left")
        ).select(*DAILY_GROUP_KEYS, "n_live", "psi", "severity")

    totals = bins.count(
        score_values(_open_score_stream(spark, source, pace)), "live", within=["day_no"]
    )
    return _publish_running_totals(
        "score_drift", totals, compute_drift, output_dir, pace
    )
