"""Metrics for how well scores rank fraudulent transactions above legitimate ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from lossline.functions.numeric import round_to_cents
from lossline.operators.joins import null_safe_join
from lossline.operators.ordering import top_k_per_group, with_rank
from lossline.operators.scores import score_sweep
from lossline.operators.thresholds import optimal_thresholds_from_sweep, loss_at
from lossline.runtime.bounded import broadcast_if_small, materialize_by_size
from lossline.runtime.scratch import stage
from lossline.settings import ALERT_BUDGET, BY_MODEL, REVIEW_COST

ESTIMATE_BINS = 4096
ESTIMATE_TOLERANCE = 0.004


def _ranking_aggregates() -> list[Column]:
    """Build score sweep aggregates for step-wise average precision, ROC AUC and the Kolmogorov-Smirnov statistic."""
    n_negatives = "(n_total - frauds_total)"
    precision = "(frauds_total - frauds_before) / (n_total - n_before)"
    negatives_below = "n_before - frauds_before + (n - frauds) / 2"
    positive_cdf = "try_divide(frauds_before + frauds, frauds_total)"
    negative_cdf = f"try_divide(n_before - frauds_before + n - frauds, {n_negatives})"
    return [
        expr(f"try_divide(sum(frauds * ({precision})), sum(frauds)) AS pr_auc"),
        expr(
            f"try_divide(sum(frauds * try_divide({negatives_below}, {n_negatives})), sum(frauds)) AS roc_auc"
        ),
        expr(f"coalesce(max(abs({positive_cdf} - {negative_cdf})), 0D) AS ks"),
    ]


def _brier_aggregate() -> Column:
    squared_error = "frauds * pow(1 - score, 2) + (n - frauds) * pow(score, 2)"
    return expr(f"IF(sum(frauds) > 0, sum({squared_error}) / sum(n), NULL) AS brier")


def _class_sizes() -> list[Column]:
    return [expr("sum(n) AS n_rows"), expr("sum(frauds) AS n_frauds")]


def ranking_metrics(scored_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute exact ``pr_auc``, ``roc_auc``, ``ks`` and ``brier`` per group.

    ``pr_auc`` and ``brier`` are null for groups with no frauds. If either class is missing, ``roc_auc`` is null and
    ``ks`` is 0.
    """
    sweep_df = score_sweep(scored_df, by, sums=())
    return sweep_df.groupBy(*by).agg(
        *_class_sizes(), *_ranking_aggregates(), _brier_aggregate()
    )


def _binning_error_bound() -> Column:
    """Build an aggregate that bounds the error in PR AUC, ROC AUC and KS over any ordering of rows within bins."""
    unordered_frauds = "IF(lowest < highest, frauds, 0)"
    frauds_above = "(frauds_total - frauds_before - frauds)"
    rows_above = "(n_total - n_before - n)"
    best_precision = f"try_divide({frauds_above} + frauds, {rows_above} + frauds)"
    worst_precision = f"({frauds_above} + 1) / ({rows_above} + n - frauds + 1)"
    negative_fraction = "(n - frauds) / greatest(n_total - frauds_total, 1)"
    return expr(
        f"""greatest(
        try_divide(sum({unordered_frauds} * ({best_precision} - {worst_precision})), sum(frauds)),
        try_divide(sum({unordered_frauds} * ({negative_fraction}) / 2), sum(frauds)),
        max(least({unordered_frauds} / greatest(frauds_total, 1), {negative_fraction})))"""
    )


def estimated_ranking_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = BY_MODEL,
    tolerance: float = ESTIMATE_TOLERANCE,
) -> DataFrame:
    """Estimate ``pr_auc``, ``roc_auc`` and ``ks`` to within ``tolerance`` from a single-pass score histogram.

    Bins are narrower near 0 and 1, where scores are concentrated. The bin counts also give an error bound; groups
    whose bound exceeds the tolerance fall back to the exact computation.
    """
    bins_df = scored_df.groupBy(
        *by, expr(f"int(asin(sqrt(score)) * 2 / pi() * {ESTIMATE_BINS}) AS bin_no")
    ).agg(
        expr("count(*) AS n"),
        expr("sum(is_fraud) AS frauds"),
        expr("min(score) AS lowest"),
        expr("max(score) AS highest"),
    )
    group_window = Window.partitionBy(*by)
    sweep_df = bins_df.withColumns(
        {
            f"{m}_before": F.sum(m).over(group_window.orderBy("bin_no")) - col(m)
            for m in ("n", "frauds")
        }
        | {f"{m}_total": F.sum(m).over(group_window) for m in ("n", "frauds")}
    )
    within_tolerance = (_binning_error_bound() <= tolerance).alias("is_close")
    estimates_df = broadcast_if_small(
        sweep_df.groupBy(*by).agg(
            *_class_sizes(), *_ranking_aggregates(), within_tolerance
        )
    )
    accepted_df = estimates_df.where("is_close").drop("is_close")
    fallback_groups_df = estimates_df.where("NOT is_close").select(*by)
    if fallback_groups_df.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        ranking_metrics(null_safe_join(scored_df, fallback_groups_df, by), by).drop(
            "brier"
        )
    )


def _review_capacity(group_size: str, budget: str | float) -> str:
    return f"greatest(floor({group_size} * double({budget})), 1)"


def review_queue(
    scored_df: DataFrame, by: Sequence[str] = BY_MODEL, budget: float = ALERT_BUDGET
) -> DataFrame:
    """Return the top ``k`` rows by score in each group, breaking ties by higher ``score_id``.

    ``k`` is the number of reviews the budget allows, with a minimum of one.
    """
    queue_df = top_k_per_group(
        scored_df,
        by,
        ["score", "score_id"],
        lambda group_size: _review_capacity(group_size, budget),
    )
    return queue_df.withColumn("k", expr(_review_capacity("group_size", budget)))


def _frauds_found_by_budget(
    scored_df: DataFrame, budgets: Sequence[float], by: Sequence[str]
) -> DataFrame:
    queue_df = review_queue(
        scored_df.select(*by, "score", "score_id", "is_fraud"), by, max(budgets)
    )
    return (
        queue_df.withColumn("budget", explode(lit(list(budgets))))
        .where(f"place <= {_review_capacity('group_size', 'budget')}")
        .groupBy(*by, "budget")
        .agg(
            expr("count(*) AS k"),
            expr("sum(is_fraud) AS frauds_found"),
            expr("min(score) AS lowest_score"),
            expr("sum(is_fraud) / count(*) AS precision_at_k"),
        )
    )


def _with_recall(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumn(
        "recall_at_budget", expr("frauds_found / greatest(n_frauds, 1)")
    )


def budget_metrics(
    scored_df: DataFrame, budgets: Sequence[float], by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute :func:`review_queue` precision and recall per ``budget``, deriving smaller queues from the largest."""
    fraud_counts_df = scored_df.groupBy(*by).agg(expr("sum(is_fraud) AS n_frauds"))
    return _with_recall(
        null_safe_join(
            _frauds_found_by_budget(scored_df, budgets, by), fraud_counts_df, by
        )
    ).drop("n_frauds")


def _budget_cutoff(budget: float) -> Column:
    """Build a sweep aggregate for the review queue's cutoff score and the number of rows queued at that score."""
    k = _review_capacity("n_total", budget)
    rows_above = "(n_total - n_before - n)"
    cutoff_sql = f"""struct(score, {k} AS k, {k} - {rows_above} AS taken, frauds_total - frauds_before - frauds AS frauds_above,
                      n, frauds)"""
    return expr(
        f"max(IF({rows_above} < {k} AND {k} <= {rows_above} + n, {cutoff_sql}, NULL)) AS edge"
    )


def _with_frauds_found(
    metrics_df: DataFrame, scored_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``frauds_found``, reading individual rows only for groups whose cutoff splits a tie with mixed labels."""
    split_ties_df = metrics_df.where(
        "edge.taken < edge.n AND edge.frauds BETWEEN 1 AND edge.n - 1"
    )
    frauds_at_cutoff = "least(edge.frauds, edge.taken)"
    if not split_ties_df.isEmpty():
        cutoffs_df = broadcast_if_small(
            split_ties_df.select(*by, "edge.score", "edge.taken")
        )
        tied_df = stage(
            null_safe_join(
                scored_df.select(*by, "score", "score_id", "is_fraud"),
                cutoffs_df,
                [*by, "score"],
            )
        )
        queued_df = with_rank(tied_df, by, ["score_id"]).where(
            "rank >= group_size - taken"
        )
        metrics_df = null_safe_join(
            metrics_df,
            queued_df.groupBy(*by).agg(expr("sum(is_fraud) AS tied_frauds")),
            by,
            "left",
        )
        frauds_at_cutoff = f"coalesce(tied_frauds, {frauds_at_cutoff})"
    return metrics_df.selectExpr(
        "*", f"edge.frauds_above + {frauds_at_cutoff} AS frauds_found"
    )


def compute_report_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = BY_MODEL,
    review_cost: float = REVIEW_COST,
    budget: float = ALERT_BUDGET,
    sweep_df: DataFrame | None = None,
    fixed_threshold: float | None = None,
) -> DataFrame:
    """Compute ranking metrics, precision and recall at the budget, and the cost-optimal threshold per group.

    All metrics share a single sort of the distinct scores. Pass ``sweep_df`` to reuse a precomputed sweep. If
    ``fixed_threshold`` is set, ``fixed_loss`` holds the loss from alerting at that threshold.
    """
    sweep_df = (
        score_sweep(scored_df, by) if sweep_df is None else sweep_df.where("n > 0")
    )
    fixed_loss_cols = (
        {}
        if fixed_threshold is None
        else {"fixed_loss": loss_at(fixed_threshold, review_cost, "n")}
    )
    extra_aggs = [*_ranking_aggregates(), _brier_aggregate(), _budget_cutoff(budget)]
    extra_aggs += [loss.alias(name) for name, loss in fixed_loss_cols.items()]
    metrics_df = materialize_by_size(
        optimal_thresholds_from_sweep(
            sweep_df, by, round_to_cents(review_cost), *extra_aggs
        )
    )
    return _with_recall(_with_frauds_found(metrics_df, scored_df, by)).selectExpr(
        *by,
        "n_rows",
        "n_frauds",
        "pr_auc",
        "roc_auc",
        "ks",
        "brier",
        "frauds_found / edge.k AS precision_at_k",
        "recall_at_budget",
        "threshold AS optimal_threshold",
        "expected_loss",
        "naive_loss",
        "dollars_saved",
        *fixed_loss_cols,
    )
