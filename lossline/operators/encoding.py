"""Numeric scaling and categorical encoding, with parameters fitted on one DataFrame and applied to another."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, posexplode

from lossline.functions.numeric import finite_or_null
from lossline.operators.joins import null_safe_join
from lossline.operators.ordering import with_rank
from lossline.runtime.bounded import broadcast_if_small


class Scale(NamedTuple):
    """A column's mean and population standard deviation (1 if constant); both ``None`` if it had no values."""

    mean: float | None
    deviation: float | None


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute the mean and standard deviation of each column's finite values in a single pass."""
    values = df.select(*[finite_or_null(name).alias(name) for name in columns])
    stats = values.selectExpr(
        *[
            f"IF(min({c}) = max({c}), array(min({c}), 1D), array(avg({c}), stddev_pop({c}))) AS {c}"
            for c in columns
        ]
    ).first()
    return {name: Scale(*stats[name]) for name in columns}


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the finite count, missing count, minimum, maximum and mean of each numeric column."""
    summary = """struct('{0}' AS column_name, count({0}) AS n_values, count(*) - count({0}) AS n_missing,
                        min({0}) AS min_value, max({0}) AS max_value, avg({0}) AS mean_value)"""
    values = df.select(*[finite_or_null(name).alias(name) for name in columns])
    return values.selectExpr(
        f"inline(array({', '.join(map(summary.format, columns))}))"
    )


def standardise(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace each column in ``scales`` with its z-score, preserving nulls."""

    def build_zscore_sql(name: str, scale: Scale) -> str:
        if scale.mean is None:
            return "double(NULL)"
        return f"try_divide({name} - double('{scale.mean!r}'), double('{scale.deviation!r}'))"

    return df.withColumns(
        {name: expr(build_zscore_sql(name, scale)) for name, scale in scales.items()}
    )


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each non-null ``level`` of the categorical columns; ``block`` is the column index."""
    levels = df.select(posexplode(array(*columns)).alias("block", "level")).where(
        "level IS NOT NULL"
    )
    return levels.groupBy("block", "level").agg(count("*").alias("n_rows"))


def fit_one_hot_slots(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each level a one-hot index (``slot``), ordered by column and then by code point."""
    levels = broadcast_if_small(level_counts(df, columns))
    return with_rank(levels, [], ["block", "level"]).selectExpr(
        "block", "level", "int(rank) AS slot"
    )


def with_one_hot_slots(
    df: DataFrame, slots: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a sparse one-hot encoding: ``<column>_slot`` (null for null or unseen levels) and the total ``n_slots``."""
    lookup = broadcast_if_small(slots)
    for block, name in enumerate(columns):
        column_slots = lookup.where(f"block = {block}").selectExpr(
            f"level AS {name}", f"slot AS {name}_slot"
        )
        df = df.join(column_slots, name, "left")
    return df.withColumn("n_slots", lit(lookup.count()))


def with_min_max_scaled(
    df: DataFrame, column: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``column`` min-max scaled to [0, 1] within each group. Constant groups map to 0."""
    bounds = df.groupBy(*by).agg(
        F.min(column).alias("_low"), F.max(column).alias("_high")
    )
    if by:
        with_bounds = null_safe_join(df, broadcast_if_small(bounds), by)
    else:
        low, high = bounds.first()
        with_bounds = df.withColumns(
            {"_low": lit(low).cast("double"), "_high": lit(high).cast("double")}
        )
    rescaled = expr(f"({column} - _low) / IF(_high = _low, 1D, _high - _low)")
    return with_bounds.withColumn(output_col, rescaled).drop("_low", "_high")
