"""Reduce large groups to the keys near a few target ranks in one scan, as in Floyd-Rivest selection (1975).

A sample brackets each target rank between two keys. Rows inside a bracket retain their keys, while rows between
brackets are aggregated into counts. Exact ranks are then looked up in the reduced table.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from lossline.operators.slices import (
    MAX_SLICES,
    SLICE_COLUMN,
    KeySample,
    Slices,
    spark_order,
    get_max_unsliced_rows,
)
from lossline.runtime.scratch import stage
from lossline.settings import SEED

# Bracket half-width, in standard errors of the sample. About one bracket in 16,000 misses its target rank.
MARGIN = 4
MAX_RETAINED_FRACTION = 0.25


class _SortedSample:
    """Sorted sample keys, converted to Python values only when a search accesses them."""

    def __init__(self, sample: KeySample, columns: Sequence[str]) -> None:
        self.table = sample.keys.select(columns).sort_by(
            [(c, "ascending") for c in columns], null_placement="at_start"
        )

    def key(self, index: int) -> tuple:
        return tuple(column[index].as_py() for column in self.table.columns)

    def span(self, prefix: tuple) -> range:
        """Return the index range of the keys that start with ``prefix``."""

        def get_prefix(index: int) -> list[tuple]:
            return spark_order(self.key(index)[: len(prefix)])

        indices = range(len(self.table))
        target = spark_order(prefix)
        return range(
            bisect_left(indices, target, key=get_prefix),
            bisect_right(indices, target, key=get_prefix),
        )


def _quantile_bracket(group: range, quantile: float) -> range:
    centre = quantile * len(group)
    margin = MARGIN * (math.sqrt(len(group) * quantile * (1 - quantile)) + 1)
    return group[
        max(math.floor(centre - margin) - 1, 0) : math.ceil(centre + margin) + 1
    ]


def _bracket_bounds(
    keys: _SortedSample, slices: Slices, quantiles: Sequence[float]
) -> dict[tuple, bool]:
    """Map each bound to whether it starts a bracketed range. Empty if the brackets would retain too many keys."""
    groups = {bound[: len(slices.by)] for bound in slices.bounds}
    if len(groups) * (2 * len(quantiles) + 1) > MAX_SLICES:
        return {}
    bounds, n_retained = {}, len(keys.table)
    for group in groups:
        if not (indices := keys.span(group)):
            continue
        brackets = [_quantile_bracket(indices, quantile) for quantile in quantiles]
        n_retained += sum(map(len, brackets)) - len(indices)
        with_ties = [
            range(keys.span(keys.key(b[0])).start, keys.span(keys.key(b[-1])).stop)
            for b in brackets
        ]
        for index in {
            indices.start,
            *(end for b in with_ties for end in (b.start, b.stop) if end in indices),
        }:
            bound = (
                (*group, *[None] * len(slices.order))
                if index == indices.start
                else keys.key(index)
            )
            bounds[bound] = any(index in bracket for bracket in with_ties)
    return bounds if n_retained <= MAX_RETAINED_FRACTION * len(keys.table) else {}


def _bracketed_key_indices(
    keys: _SortedSample, slices: Slices, quantiles: Sequence[float], threshold: float
) -> list[int]:
    """Return the indices of sampled keys inside brackets, for groups with more than ``threshold`` such keys."""
    spans = map(keys.span, {bound[: len(slices.by)] for bound in slices.bounds})
    bracketed = (
        {index for quantile in quantiles for index in _quantile_bracket(span, quantile)}
        for span in spans
    )
    return sorted(
        index for indices in bracketed if len(indices) > threshold for index in indices
    )


def narrow_to_brackets(
    df: DataFrame, slices: Slices, sample: KeySample, quantiles: Sequence[float]
) -> tuple[DataFrame, Slices] | None:
    """Return the distinct candidate keys for each group's ``quantiles``, with their row counts in ``_n``.

    Rows between brackets are aggregated under their lower bound and flagged ``_merged``, which preserves ranks. If a
    target rank falls in a merged row, the caller must fall back to ``df``. Also returns slices for the result, fitted
    from the same sample. Returns ``None`` if narrowing is not worth the cost.
    """
    if not slices.bounds:
        return None
    sorted_sample = _SortedSample(sample, slices.key_type.names)
    if not (bounds := _bracket_bounds(sorted_sample, slices, quantiles)):
        return None
    coarse = slices.with_bounds(list(bounds))
    gap_ids = [
        slice_id
        for slice_id, bound in zip(coarse.numbers(), coarse.bounds)
        if not bounds[bound]
    ]
    flagged = coarse.assign(df).withColumn(
        "_merged", coalesce(col(SLICE_COLUMN).isin(gap_ids), lit(False))
    )
    retained_cols = [
        when(~col("_merged"), col(name)).alias(f"_kept_{name}") for name in slices.order
    ]
    counts = flagged.groupBy(*slices.by, SLICE_COLUMN, "_merged", *retained_cols).agg(
        expr("count(*) AS _n")
    )
    lower_bound = coarse.lower_bound()
    keys = [
        when(col("_merged"), lower_bound[c]).otherwise(col(f"_kept_{c}")).alias(c)
        for c in slices.order
    ]
    reduced = stage(counts.select(*slices.by, *keys, "_n", "_merged"))

    rows_per_key = sample.n_rows / len(sample)
    indices = np.array(
        _bracketed_key_indices(
            sorted_sample,
            slices,
            quantiles,
            get_max_unsliced_rows(df.sparkSession) / rows_per_key,
        ),
        np.int64,
    )
    subsample = sorted_sample.table.take(
        np.random.default_rng(SEED).permutation(indices)
    )
    return reduced, Slices.fit(
        reduced,
        slices.by,
        slices.order,
        sample=KeySample(subsample, math.ceil(len(subsample) * rows_per_key)),
    )
