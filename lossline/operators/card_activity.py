"""Point-in-time features computed only from a card's earlier transactions.

A fleet card can account for a third of all rows, so skewed cards are sliced by *time of day*. A row and the instant
24 hours before it then fall in the same slice: a window within the slice resolves both lookback boundaries, and
each day of any other slice is entirely inside or outside the lookback. Those days are aggregated into a small table
and joined back. The transactions themselves are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit

from lossline.functions.clock import SECONDS_PER_DAY
from lossline.functions.geo import great_circle_km
from lossline.functions.numeric import is_finite
from lossline.operators.joins import null_safe_join
from lossline.operators.slices import SLICE_COLUMN, Slices
from lossline.runtime.bounded import broadcast_if_small
from lossline.runtime.scratch import stage

ACTIVITY_INPUTS = ("cc_num", "unix_time", "lat", "long", "merch_lat", "merch_long")

_LOCATION_SUMS = ("_places", "_lat", "_long")
_SUMS = ("_recent", *_LOCATION_SUMS)


def _with_contributions(
    transactions: DataFrame, extra_totals: DataFrame | None
) -> DataFrame:
    """Add each row's window keys and its contributions to the card's running sums.

    Rows with no card or timestamp are grouped under a null card key, whose results are discarded. Location totals
    are appended as separate rows with a null ``_placed``.
    """
    df = transactions.withColumn(
        "_placed", is_finite("merch_lat", "merch_long")
    ).selectExpr(
        "*",
        "1 AS _recent",
        "int(_placed) AS _places",
        "IF(_placed, merch_lat, 0D) AS _lat",
        "IF(_placed, merch_long, 0D) AS _long",
    )
    if extra_totals is not None:
        sums = [
            "0 AS _recent",
            "n_places AS _places",
            "lat_sum AS _lat",
            "long_sum AS _long",
        ]
        df = df.unionByName(
            extra_totals.selectExpr("cc_num", "unix_time", *sums),
            allowMissingColumns=True,
        )
    return df.selectExpr(
        "*",
        "IF(unix_time IS NULL, NULL, cc_num) AS _card",
        "coalesce(unix_time, 0) AS _time",
        f"pmod(coalesce(unix_time, 0), {SECONDS_PER_DAY}) AS _second",
    ).withColumn("_midnight", expr("_time - _second"))


def _time_of_day_slices(
    df: DataFrame, card_keys: Sequence[str], ties: Sequence[str]
) -> Slices:
    """Fit slices that each cover either whole seconds of the day or part of a single second."""
    slices = Slices.fit(df, card_keys, ["_second", *ties])
    n_keys = len(card_keys)
    null_ties = [None] * len(ties)
    extra_bounds = [
        (*bound[:n_keys], bound[n_keys] + step, *null_ties)
        for bound in slices.bounds
        for step in (0, 1)
    ]
    return slices.with_bounds([*slices.bounds, *extra_bounds])


def _lookback_sums(
    partition_cols: Sequence[str], ties: Sequence[str]
) -> dict[str, Column]:
    """Build window sums over preceding rows: the last 24 hours for ``_recent``, and all history for locations.

    A sliding frame would be recomputed for every row, so the 24-hour sum is the difference of two expanding frames.
    """
    window = Window.partitionBy(*partition_cols)
    preceding = window.orderBy("_time", *ties).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expired = window.orderBy("_time").rangeBetween(
        Window.unboundedPreceding, -SECONDS_PER_DAY - 1
    )
    sums = {name: coalesce(F.sum(name).over(preceding), lit(0)) for name in _SUMS}
    return sums | {
        "_recent": sums["_recent"] - coalesce(F.sum("_recent").over(expired), lit(0))
    }


def _cross_slice_sums(sliced: DataFrame, card_keys: Sequence[str]) -> DataFrame:
    """Compute, per slice and day, the lookback contributions from the card's other slices.

    The window is partitioned by card and day, so no task sorts all of a card's slices across all days. History is
    carried forward as rows with a null slice: the previous day's counts and the location totals of all earlier days.
    """
    day_keys = [*card_keys, "_midnight"]
    sums = [F.sum(name).alias(name) for name in _SUMS]
    in_slice = isnotnull(SLICE_COLUMN)
    partials = stage(
        sliced.where(in_slice)
        .groupBy(*day_keys, SLICE_COLUMN)
        .agg(F.min("_time").alias("_time"), *sums)
    )
    previous_day = partials.selectExpr(
        *card_keys,
        f"try_add(_midnight, {SECONDS_PER_DAY}) AS _midnight",
        "_time",
        "_recent",
    )
    daily_totals = (
        partials.groupBy(*day_keys).agg(*sums).withColumn("_time", col("_midnight"))
    )
    prior_totals = daily_totals.withColumns(_lookback_sums(card_keys, [])).drop(
        "_recent"
    )
    carryover = previous_day.unionByName(prior_totals, allowMissingColumns=True)

    card_sums = {
        f"{name}_all": total
        for name, total in _lookback_sums(day_keys, [SLICE_COLUMN]).items()
    }
    summed = (
        partials.unionByName(carryover, allowMissingColumns=True)
        .withColumns(card_sums)
        .where(in_slice)
    )
    slice_sums = _lookback_sums([*card_keys, SLICE_COLUMN], [])
    return summed.select(
        *day_keys,
        SLICE_COLUMN,
        *[
            (col(f"{name}_all") - slice_sums[name]).alias(f"{name}_more")
            for name in _SUMS
        ],
    )


def _add_sums(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    sums = {name: expr(f"{name} + coalesce({name}_more, 0)") for name in columns}
    return joined.withColumns(sums).drop(*[f"{name}_more" for name in columns])


def with_card_activity(
    transactions: DataFrame,
    by: Sequence[str] = (),
    ties: Sequence[str] = ("row_seq",),
    extra_totals: DataFrame | None = None,
) -> DataFrame:
    """Add three features from the card's earlier transactions, ordered by ``unix_time`` and then ``ties``.

    * ``velocity_24h`` counts those at most 24 hours old.
    * ``n_earlier`` counts all those with a known merchant location.
    * ``home_deviation_km`` is the distance to this purchase from their mean location, or from home if there is none.

    History resets for each ``by`` group. Rows with no card or timestamp get nulls and do not affect other rows.
    ``extra_totals`` holds :func:`location_totals` for purchases not included in ``transactions``. Each total
    contributes to the mean location of rows after its timestamp, but not to velocity.
    """
    card_keys = [*by, "_card"]
    df = _with_contributions(transactions, extra_totals)
    slices = _time_of_day_slices(df, card_keys, ties)
    sliced = slices.assign(df)
    summed = slices.distribute(sliced).withColumns(
        _lookback_sums([*card_keys, SLICE_COLUMN], ties)
    )
    if slices.bounds:
        cross_slice = broadcast_if_small(_cross_slice_sums(sliced, card_keys))
        summed = _add_sums(
            null_safe_join(
                summed, cross_slice, [*card_keys, SLICE_COLUMN, "_midnight"], "left"
            ),
            _SUMS,
        )

    with_centroid = summed.where("_placed IS NOT NULL").selectExpr(
        "*",
        "CASE WHEN _card IS NULL THEN NULL WHEN _places > 0 THEN _lat / _places ELSE lat END AS _centre_lat",
        "IF(_places > 0, _long / _places, long) AS _centre_long",
    )
    return with_centroid.select(
        *transactions.columns,
        expr("IF(_card IS NULL, NULL, _recent) AS velocity_24h"),
        expr("IF(_card IS NULL OR NOT _placed, NULL, _places) AS n_earlier"),
        great_circle_km("_centre_lat", "_centre_long", "merch_lat", "merch_long").alias(
            "home_deviation_km"
        ),
    )


def with_incremental_card_activity(
    new_rows: DataFrame, history: DataFrame, extra_totals: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`with_card_activity` to new rows using stored history, which sorts first on timestamp ties."""
    existing = history.selectExpr(
        "row_seq", "cc_num", "unix_time", "merch_lat", "merch_long", "false AS _is_new"
    )
    combined = new_rows.withColumn("_is_new", lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    return (
        with_card_activity(combined, [], ["_is_new", "row_seq"], extra_totals)
        .where("_is_new")
        .drop("_is_new")
    )


def location_totals(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate known locations per card and group: ``n_places``, earliest ``unix_time``, ``lat_sum``, ``long_sum``."""
    totals = [
        "count(*) AS n_places",
        "sum(merch_lat) AS lat_sum",
        "sum(merch_long) AS long_sum",
    ]
    geolocated = transactions.where(is_finite("merch_lat", "merch_long"))
    return geolocated.groupBy("cc_num", *by).agg(
        F.min("unix_time").alias("unix_time"), *map(expr, totals)
    )
