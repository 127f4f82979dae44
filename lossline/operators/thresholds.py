"""Select alert thresholds that minimise dollar loss.

The loss at a threshold is the review cost of every row scoring at or above it, including true positives, plus the
amount of the frauds scoring below it. Ties always go to the lowest threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct

from lossline.functions.numeric import (
    cents_to_dollars,
    grid_cell,
    grid_point,
    grid_points,
    round_to_cents,
)
from lossline.operators.joins import null_safe_join
from lossline.operators.ordering import running_totals
from lossline.operators.scores import score_sweep
from lossline.runtime.bounded import broadcast_if_small
from lossline.runtime.scratch import stage
from lossline.settings import BY_MODEL, REVIEW_COST, SWEEP_GRID_SIZE

CHART_POINTS = 200


def loss_at(
    threshold: str | float, review_cost: float = REVIEW_COST, row_count: str = "1L"
) -> Column:
    """Return an aggregate expression for the dollar loss at ``threshold``, a constant or a column name.

    ``row_count`` is a SQL expression for the number of scored rows that each input row represents.
    """
    return cents_to_dollars(
        f"sum(IF(score >= double({threshold}), {row_count} * {round_to_cents(review_cost)}, fraud_cents))"
    )


def candidate_sweep(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Build a score sweep over the observed scores and the grid points, with a running count of ``points``.

    Grid points that match no observed score have ``n`` set to 0.
    """
    sum_cols = ["n", "frauds", "fraud_cents"]
    observed = scored.selectExpr(
        *by, "score", "1 AS n", "is_fraud AS frauds", "fraud_cents"
    )
    grid = (
        scored.select(*by)
        .distinct()
        .withColumn("score", explode(grid_points(SWEEP_GRID_SIZE)))
    )
    candidates = (
        observed.union(grid.selectExpr("*", "0", "0", "0L"))
        .groupBy(*by, "score")
        .agg(
            *[expr(f"sum({name}) AS {name}") for name in sum_cols], expr("1 AS points")
        )
    )
    return running_totals(stage(candidates), by, ["score"], [*sum_cols, "points"])


def cost_curve_from_sweep(
    sweep: DataFrame, by: Sequence[str], review_cost: float
) -> DataFrame:
    return sweep.select(
        *by,
        expr("points_before AS point"),
        expr("score AS threshold"),
        expr("n_total - n_before AS n_alerts"),
        cents_to_dollars("fraud_cents_before").alias("missed_amt"),
        cents_to_dollars(
            f"(n_total - n_before) * {round_to_cents(review_cost)} + fraud_cents_before"
        ).alias("loss"),
        expr("points_total AS n_points"),
    )


def cost_curve(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, review_cost: float = REVIEW_COST
) -> DataFrame:
    """Compute the loss at every distinct score and grid point.

    ``point`` is the index within a group's curve, and ``n_points`` is the length of that curve.
    """
    return cost_curve_from_sweep(candidate_sweep(scored, by), by, review_cost)


def downsample_curve(curve: DataFrame, target_points: int = CHART_POINTS) -> DataFrame:
    """Downsample each cost curve to fewer than ``2 * target_points`` evenly spaced points, starting with the first."""
    return curve.where(f"point % greatest(1, n_points div {target_points}) = 0")


def optimal_thresholds_from_sweep(
    sweep: DataFrame, by: Sequence[str], review_cents: int | str, *extra_aggs: Column
) -> DataFrame:
    """Find each group's optimal threshold among its scores and the grid points, and compute any ``extra_aggs``.

    The loss only changes at an observed score, so the optimal thresholds form an interval from one score (exclusive)
    to the next (inclusive). Each bound is a ``min`` aggregate, and the result is the lowest candidate in the interval.
    """
    alerts_at = "(n_total - n_before)"
    alerts_above = "(n_total - n_before - n)"
    loss_cents_at = f"{alerts_at} * {review_cents} + fraud_cents_before"
    loss_cents_above = (
        f"{alerts_above} * {review_cents} + fraud_cents_before + fraud_cents"
    )
    bounds = sweep.groupBy(*by).agg(
        expr("sum(n) AS n_rows"),
        expr("sum(frauds) AS n_frauds"),
        expr("sum(fraud_cents) AS _naive"),
        expr(
            f"min(struct({loss_cents_at} AS loss, score, {alerts_at} AS n_alerts)) AS _closes"
        ),
        expr(
            f"min(IF(score < 1, struct({loss_cents_above} AS loss, score), NULL)) AS _opens"
        ),
        *extra_aggs,
    )
    return (
        bounds.withColumn("_next", grid_cell("_opens.score", SWEEP_GRID_SIZE) + 1)
        .withColumn("_next", grid_point("_next", SWEEP_GRID_SIZE))
        .withColumns(
            {
                "threshold": expr("""
                    CASE WHEN _opens.loss < _closes.loss THEN _next
                         WHEN _closes.n_alerts = n_rows THEN 0D
                         ELSE least(_next, _closes.score) END"""),
                "n_alerts": expr("IF(_opens.loss < _closes.loss, 0, _closes.n_alerts)"),
                "expected_loss": cents_to_dollars("least(_opens.loss, _closes.loss)"),
                "naive_loss": cents_to_dollars("_naive"),
                "dollars_saved": cents_to_dollars(
                    "_naive - least(_opens.loss, _closes.loss)"
                ),
            }
        )
        .drop("_naive", "_closes", "_opens", "_next")
    )


def optimal_thresholds(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    review_cost: float = REVIEW_COST,
    default_threshold: float | None = None,
) -> DataFrame:
    """Return each group's optimal ``threshold``, its ``expected_loss``, and ``dollars_saved`` versus never alerting.

    If ``default_threshold`` is given, the loss at that threshold is added as ``default_loss``.
    """
    extra_aggs = (
        []
        if default_threshold is None
        else [loss_at(default_threshold, review_cost, "n").alias("default_loss")]
    )
    return optimal_thresholds_from_sweep(
        score_sweep(scored, by), by, round_to_cents(review_cost), *extra_aggs
    )


def thresholds_by_review_cost(
    scored: DataFrame, costs: Sequence[float], by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute :func:`optimal_thresholds` for each ``review_cost`` in ``costs``, using a single sort."""
    cost_structs = [
        struct(
            lit(cost).alias("review_cost"), lit(round_to_cents(cost)).alias("_cents")
        )
        for cost in costs
    ]
    sweep_by_cost = score_sweep(scored, by).select("*", inline(array(*cost_structs)))
    return optimal_thresholds_from_sweep(sweep_by_cost, [*by, "review_cost"], "_cents")


def segment_thresholds(
    scored: DataFrame,
    segment_col: str,
    by: Sequence[str] = BY_MODEL,
    review_cost: float = REVIEW_COST,
) -> DataFrame:
    """Return each segment's optimal threshold and ``loss_at_common``, its loss at the group-wide optimum."""
    group_thresholds = broadcast_if_small(
        optimal_thresholds(scored, by, review_cost).selectExpr(
            *by, "threshold AS _common"
        )
    )
    sweep = null_safe_join(
        score_sweep(scored, [*by, segment_col]), group_thresholds, by
    )
    loss_at_common = loss_at("_common", review_cost, "n").alias("loss_at_common")
    return optimal_thresholds_from_sweep(
        sweep, [*by, segment_col], round_to_cents(review_cost), loss_at_common
    )


def with_best_model(results: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``is_best`` to per-model results, flagging the lowest ``expected_loss``. Ties go to the smallest name."""
    best_model = expr("min_by(model, struct(expected_loss, model))")
    if within:
        return results.withColumn(
            "is_best", col("model") == best_model.over(Window.partitionBy(*within))
        )
    model_results = broadcast_if_small(results)
    return model_results.withColumn(
        "is_best", col("model") == lit(model_results.select(best_model).first()[0])
    )


def grid_histogram(
    scored: DataFrame, grid_size: int, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Aggregate the row count ``n`` and ``fraud_cents`` per threshold grid ``cell``. Supports streaming input."""
    return scored.groupBy(*by, grid_cell("score", grid_size).alias("cell")).agg(
        expr("count(*) AS n"), expr("sum(fraud_cents) AS fraud_cents")
    )


def optimal_thresholds_from_grid(
    histogram: DataFrame,
    grid_size: int,
    by: Sequence[str] = BY_MODEL,
    review_cost: float = REVIEW_COST,
) -> DataFrame:
    """Find each group's minimum-loss grid point from its :func:`grid_histogram`.

    The candidates are the first grid point, at which every row alerts, and the point just above each cell.
    """
    review_cents = round_to_cents(review_cost)
    cumulative_window = Window.partitionBy(*by).orderBy("cell")
    loss_deltas = histogram.withColumn(
        "change", expr(f"sum(fraud_cents - n * {review_cents})").over(cumulative_window)
    )
    optima = loss_deltas.groupBy(*by).agg(
        expr("sum(n) AS n_rows"),
        expr(
            f"""least(struct(0L AS change, 0 AS grid_index),
                         min(IF(cell < {grid_size - 1}, struct(change, cell + 1 AS grid_index), NULL))) AS best"""
        ),
    )
    return optima.select(
        *by,
        "n_rows",
        "best.grid_index",
        grid_point("best.grid_index", grid_size).alias("threshold"),
        cents_to_dollars(f"n_rows * {review_cents} + best.change").alias(
            "expected_loss"
        ),
    )


def coarse_thresholds(
    scored: DataFrame,
    grid_size: int,
    by: Sequence[str] = BY_MODEL,
    review_cost: float = REVIEW_COST,
) -> DataFrame:
    """Find the minimum-loss threshold among ``grid_size`` evenly spaced candidates.

    This takes a single pass and does not sort the scores, but the loss may be slightly above the exact optimum.
    """
    optima = optimal_thresholds_from_grid(
        grid_histogram(scored, grid_size, by), grid_size, by, review_cost
    )
    return optima.withColumn("grid_size", lit(grid_size))


def thresholds_to_date(
    daily_histogram: DataFrame,
    grid_size: int,
    by: Sequence[str] = BY_MODEL,
    review_cost: float = REVIEW_COST,
) -> DataFrame:
    """Find the minimum-loss grid point per ``day_no``, using the grid histograms up to and including that day."""
    daily_keys = [*by, "day_no"]
    dense_grid = (
        daily_histogram.select(*daily_keys)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {grid_size - 1})) AS cell")
    )
    cumulative_window = Window.partitionBy(*by, "cell").orderBy("day_no")
    cumulative = null_safe_join(
        dense_grid, daily_histogram, [*daily_keys, "cell"], "left"
    ).withColumns(
        {
            name: expr(f"sum(coalesce({name}, 0))").over(cumulative_window)
            for name in ("n", "fraud_cents")
        }
    )
    return optimal_thresholds_from_grid(cumulative, grid_size, daily_keys, review_cost)
