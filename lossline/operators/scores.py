"""Filter a score log to the rows that are valid for evaluation, and compute running totals by score.

A score log has the columns ``score_id``, ``model``, ``unix_time``, ``is_fraud``, ``amt`` and ``score``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from lossline.functions.numeric import to_cents, is_finite
from lossline.operators.ordering import (
    SELECTION_GRANULARITY,
    key_at_rank,
    keys_near_quantiles,
    running_totals,
    with_quantile_bucket,
)
from lossline.operators.slices import KeySample
from lossline.settings import BY_MODEL

LOG_ORDER = ("unix_time", "score_id")
# Window number reserved for the full time range.
ALL_TIME = 0


def filter_valid_scores(log_df: DataFrame) -> DataFrame:
    """Drop rows where scoring failed, i.e. the score is null, NaN or outside [0, 1]."""
    return log_df.where("score >= 0 AND score <= 1")


def with_fraud_cents(log_df: DataFrame) -> DataFrame:
    """Add ``fraud_cents``, the loss incurred if the transaction is not blocked."""
    return log_df.withColumn(
        "fraud_cents", when(expr("is_fraud = 1"), to_cents("amt")).otherwise(0)
    )


def prepare_labelled_scores(log_df: DataFrame) -> DataFrame:
    """Keep valid scores with a label and a finite amount, and add ``fraud_cents``. Metrics expect this input."""
    return with_fraud_cents(
        filter_valid_scores(log_df).where("is_fraud IN (0, 1)").where(is_finite("amt"))
    )


def score_sweep(
    scored_df: DataFrame,
    by: Sequence[str] = BY_MODEL,
    sums: Sequence[str] = ("fraud_cents",),
    sample: KeySample | None = None,
) -> DataFrame:
    """Return one row per distinct score with the counts ``n`` and ``frauds``, any ``sums``, and their running totals.

    Every threshold and ranking metric is an aggregate of this table, so they all share a single sort.
    """
    measures_df = scored_df.selectExpr(
        *by, "score", "1 AS n", "is_fraud AS frauds", *sums
    )
    return running_totals(
        measures_df,
        by,
        ["score"],
        ["n", "frauds", *sums],
        merge_ties=True,
        sample=sample,
    )


def sample_log_keys(scored_df: DataFrame, by: Sequence[str] = BY_MODEL) -> KeySample:
    """Draw a single key sample for range partitioning a score log by either time or score."""
    return KeySample.draw(scored_df, [*by, *LOG_ORDER, "score"], SELECTION_GRANULARITY)


def _window_starts(n_windows: int) -> dict[float, str]:
    return {
        i / n_windows: f"floor({i} * (group_size / {n_windows}D))"
        for i in range(1, n_windows)
    }


def window_edges(
    scored_df: DataFrame,
    n_windows: int,
    by: Sequence[str] = BY_MODEL,
    sample: KeySample | None = None,
) -> DataFrame:
    """Return :func:`keys_near_quantiles` for the start and end of every time window in each group."""
    return keys_near_quantiles(
        scored_df, by, LOG_ORDER, [0.0, *_window_starts(n_windows), 1.0], sample
    )


def with_time_windows(
    scored_df: DataFrame,
    n_windows: int,
    by: Sequence[str] = BY_MODEL,
    edges_df: DataFrame | None = None,
) -> DataFrame:
    """Add a one-based ``window_no`` that splits each group chronologically into windows of nearly equal row count.

    Pass ``edges_df`` to reuse precomputed :func:`window_edges`.
    """
    bucketed_df = with_quantile_bucket(
        scored_df, by, LOG_ORDER, _window_starts(n_windows), "window_no", edges_df
    )
    return bucketed_df.withColumn("window_no", expr("window_no + 1"))


def window_spans(
    edges_df: DataFrame, n_windows: int, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Derive ``first_time`` and ``last_time`` from :func:`window_edges` for ``ALL_TIME`` and each non-empty window."""
    rank_ranges = dict(
        enumerate(pairwise(["0", *_window_starts(n_windows).values(), "group_size"]), 1)
    )
    span_exprs = [
        f"""struct({window_no} AS window_no, {start} < {end} AS has_rows,
                   {key_at_rank(start)}.unix_time AS first_time, {key_at_rank(f"{end} - 1")}.unix_time AS last_time)"""
        for window_no, (start, end) in (
            {ALL_TIME: ("0", "group_size")} | rank_ranges
        ).items()
    ]
    return (
        edges_df.selectExpr(*by, f"inline(array({', '.join(span_exprs)}))")
        .where("has_rows")
        .drop("has_rows")
    )


def assign_sample_windows(
    sample: KeySample, n_windows: int, by: Sequence[str], include_all_time: bool
) -> KeySample:
    """Add an estimated ``window_no`` to each key from :func:`sample_log_keys`.

    If ``include_all_time`` is set, each key is also duplicated into the ``ALL_TIME`` window.
    """
    if not sample:
        return sample
    times_pdf = sample.keys.select([*by, "unix_time"]).to_pandas()
    percentile_ranks = (times_pdf.groupby(list(by), dropna=False) if by else times_pdf)[
        "unix_time"
    ].rank(method="first", pct=True)
    n_copies = 2 if include_all_time else 1
    window_numbers = np.full(n_copies * len(sample), ALL_TIME)
    window_numbers[::n_copies] = np.ceil(percentile_ranks * n_windows)
    keys = sample.keys.take(np.repeat(np.arange(len(sample)), n_copies))
    return KeySample(
        keys.append_column("window_no", pa.array(window_numbers)),
        n_copies * sample.n_rows,
    )
