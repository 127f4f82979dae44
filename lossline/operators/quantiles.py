"""Exact and approximate quantiles per group, sharing one schema: ``by``, ``n_rows`` and a ``quantiles`` array."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from lossline.functions.numeric import is_finite
from lossline.operators.ordering import key_at_rank, keys_near_quantiles

SKETCH_ACCURACY = 10_000


def exact_quantiles(
    rows: DataFrame, column: str, by: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of the finite values in ``column``.

    Spark's ``percentile`` holds all of a group's distinct values in one task. This looks up only the two values
    adjacent to each position, and uses exact fractions so that rounding error never shifts an integer position.
    """
    fractions = [Fraction(level).limit_denominator(1_000_000) for level in levels]
    denominator = math.lcm(*[level.denominator for level in fractions])
    positions = ", ".join(
        f"(group_size - 1) * {level * denominator}" for level in fractions
    )
    low, high = (
        f"{key_at_rank(f'(position + {offset}) div {denominator}')}.{column}"
        for offset in (0, denominator - 1)
    )
    weight = f"(position % {denominator} / {denominator}D)"
    interpolated = (
        f"IF({low} = {high}, double({low}), {low} * (1 - {weight}) + {high} * {weight})"
    )
    return keys_near_quantiles(
        rows.where(is_finite(column)), by, [column], levels
    ).selectExpr(
        *by,
        "group_size AS n_rows",
        f"transform(array({positions}), position -> {interpolated}) AS quantiles",
    )


def approximate_quantiles(
    rows: DataFrame, column: str, by: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Estimate quantiles of the finite values in one pass using a mergeable sketch, with at most 0.01% rank error."""
    return (
        rows.where(is_finite(column))
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            percentile_approx(
                col(column).cast("double"), list(levels), SKETCH_ACCURACY
            ).alias("quantiles"),
        )
    )
