"""Numeric helpers for finiteness checks, exact currency arithmetic and threshold grids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    condition = " AND ".join(
        f"abs(double({column})) < double('inf')" for column in columns
    )
    return expr(f"coalesce({condition}, false)")


def finite_or_null(column: str) -> Column:
    return expr(f"IF(abs(double({column})) < double('inf'), double({column}), NULL)")


def to_cents(amount: str) -> Column:
    """Convert a dollar amount to integer cents, or 0 if it is null or non-finite.

    Integer sums are exact, so floating-point error cannot affect ties.
    """
    return expr(
        f"IF(abs({amount}) < double('inf'), bigint(CAST({amount} AS DECIMAL(18, 2)) * 100), 0L)"
    )


def cents_to_dollars(total_cents: str) -> Column:
    """Convert a SQL expression in integer cents to a decimal dollar amount."""
    return expr(f"CAST(({total_cents}) * 0.01BD AS DECIMAL(18, 2))")


def round_to_cents(amount: float) -> int:
    return round(amount * 100)


def to_decimal_fraction(column: str) -> Column:
    """Cast a value between 0 and 1 to an exact decimal so it can be used as a key."""
    return expr(f"CAST({column} AS DECIMAL(4, 3))")


def _grid_point_sql(index: str, size: int) -> str:
    return f"IF({index} = {size - 1}, 1D, ({index}) * {1.0 / (size - 1)!r}D)"


def grid_point(index: str, size: int) -> Column:
    """Return the value at ``index`` in a grid of ``size`` evenly spaced points from 0 to 1.

    Each point is a multiple of the step size, and the last is exactly 1.
    """
    return expr(_grid_point_sql(index, size))


def grid_points(size: int) -> Column:
    return expr(
        f"transform(sequence(0, {size - 1}), i -> {_grid_point_sql('i', size)})"
    )


def grid_cell(score: str, size: int) -> Column:
    """Return the index of the largest grid point at or below a score in [0, 1].

    Grid points have floating-point error (3 * 0.1 > 0.3), so the score is compared with the nearest point.
    """
    nearest_index = f"int(rint({score} * {size - 1}))"
    return expr(
        f"{nearest_index} - int({_grid_point_sql(nearest_index, size)} > {score})"
    )
