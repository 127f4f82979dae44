"""Signals for four fraud typologies, each measured against the card's earlier transactions.

* Card testing: ``max_amt_24h`` is small while the card is being probed.
* Impossible travel: ``travel_km`` and ``travel_kmh`` since the last known location.
* Account takeover: ``new_merchant`` and ``new_category``.
* A single high-value purchase: ``card_category_z`` relative to the card's history, ``tail_share`` to all cards.

Each signal uses a running sum or maximum, so a fleet card is split into slices like any large ordered group.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, isnull, lit, struct, when

from lossline.functions.clock import SECONDS_PER_DAY, epoch_day
from lossline.functions.geo import great_circle_km
from lossline.functions.numeric import finite_or_null, is_finite
from lossline.operators.joins import salted_join
from lossline.operators.ordering import running_totals, with_preceding_aggregates
from lossline.operators.transactions import TIME_ORDER
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import stage

SIGNAL_INPUTS = (
    "row_seq",
    "cc_num",
    "unix_time",
    "amt",
    "merchant",
    "category",
    "merch_lat",
    "merch_long",
)
SIGNALS = (
    "max_amt_24h",
    "travel_km",
    "travel_kmh",
    "new_merchant",
    "new_category",
    "card_category_z",
    "tail_share",
)
SECONDS_PER_HOUR = 3600


def _travel_and_daily_max(timed: DataFrame) -> DataFrame:
    """Compute travel signals and the day's prior maximum amount, using running maxima of time-prefixed structs."""
    location = when(
        is_finite("merch_lat", "merch_long"),
        struct(*TIME_ORDER, "merch_lat", "merch_long"),
    )
    df = timed.withColumns({"place": location, "peak": struct("day", "amt")})
    with_history = with_preceding_aggregates(
        df, ["cc_num"], TIME_ORDER, maxima=["place", "peak"]
    )
    distance = great_circle_km(
        "place_earlier.merch_lat", "place_earlier.merch_long", "merch_lat", "merch_long"
    )
    seconds = expr(
        "double(greatest(CAST(unix_time AS DECIMAL(20)) - place_earlier.unix_time, 1))"
    )
    return with_history.select(
        "row_seq",
        expr("IF(peak_earlier.day = day, peak_earlier.amt, NULL) AS _max_today"),
        distance.alias("travel_km"),
        (distance / (seconds / SECONDS_PER_HOUR)).alias("travel_kmh"),
    )


def _previous_day_max(timed: DataFrame) -> DataFrame:
    """Compute the previous day's maximum amount from this time of day onward, using a reverse running maximum."""
    reverse_time = f"-pmod(unix_time, {SECONDS_PER_DAY}) AS countdown"
    stack_expr = "stack(2, day + 1, false, amt, day, true, NULL) AS (day, asks, amt)"
    df = timed.selectExpr("row_seq", "cc_num", reverse_time, stack_expr)
    with_history = with_preceding_aggregates(
        df, ["cc_num", "day"], ["countdown", "asks", "row_seq"], maxima=["amt"]
    )
    return with_history.where("asks").selectExpr(
        "row_seq", "amt_earlier AS _max_yesterday"
    )


def _merchant_novelty(timed: DataFrame) -> DataFrame:
    df = timed.where("merchant IS NOT NULL").withColumn("visits", lit(1))
    with_history = with_preceding_aggregates(
        df, ["cc_num", "merchant"], TIME_ORDER, sums=["visits"]
    )
    return with_history.selectExpr("row_seq", "visits_earlier IS NULL AS new_merchant")


def _card_category_signals(timed: DataFrame) -> DataFrame:
    """Compute category novelty and z-scores. Shifting by the group's first amount keeps sums of squares precise."""
    keys = ["cc_num", "category"]
    first_amount = expr(
        "IF(amt IS NULL, NULL, struct(~unix_time AS time, ~row_seq AS seq, amt)) AS first"
    )
    df = timed.where("category IS NOT NULL").select(
        *keys, *TIME_ORDER, "amt", first_amount
    )
    with_baseline = with_preceding_aggregates(df, keys, TIME_ORDER, maxima=["first"])
    shifted = stage(
        with_baseline.selectExpr(
            *keys, *TIME_ORDER, "amt - coalesce(first_earlier.amt, amt) AS x"
        )
    )
    terms = shifted.selectExpr(
        "*", "1 AS visits", "int(x IS NOT NULL) AS n", "x * x AS square"
    )
    with_history = with_preceding_aggregates(
        terms, keys, TIME_ORDER, sums=["visits", "n", "x", "square"]
    )
    mean = "try_divide(x_earlier, n_earlier)"
    mean_square = "try_divide(square_earlier, n_earlier)"
    z = finite_or_null(f"try_divide(x - {mean}, sqrt({mean_square} - pow({mean}, 2)))")
    return with_history.select(
        "row_seq",
        isnull("visits_earlier").alias("new_category"),
        z.alias("card_category_z"),
    )


def _tail_share(rows: DataFrame) -> DataFrame:
    amounts = rows.select("row_seq", "category", "amt").dropna()
    counts = running_totals(
        amounts.withColumn("n", lit(1)), ["category"], ["amt"], ["n"], merge_ties=True
    )
    shares = counts.selectExpr(
        "category", "amt", "(n_total - n_before) / n_total AS tail_share"
    )
    return salted_join(amounts, shares, ["category", "amt"]).select(
        "row_seq", "tail_share"
    )


def with_pattern_signals(transactions: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns. History is the card's earlier rows, ordered by ``unix_time`` and then ``row_seq``.

    * ``max_amt_24h`` is the maximum amount in the preceding 24 hours, inclusive.
    * ``travel_km`` is the distance from the last known location; ``travel_kmh`` assumes at least one second elapsed.
    * ``new_merchant`` and ``new_category`` flag values not seen in the history, including when it is empty.
    * ``card_category_z`` is the amount's z-score against the history in this category; it needs two distinct amounts.
    * ``tail_share`` is the fraction of all the category's amounts, including later ones, that are at least as large.

    A signal is null if a required input is missing or non-finite. Rows with no card or timestamp are excluded from
    history and get only ``tail_share``. The input is scanned several times.
    """
    rows = transactions.select(*SIGNAL_INPUTS).withColumn("amt", finite_or_null("amt"))
    timed = rows.dropna(subset=["cc_num", "unix_time"]).withColumn(
        "day", epoch_day("unix_time")
    )
    history_funcs = (
        _travel_and_daily_max,
        _previous_day_max,
        _merchant_novelty,
        _card_category_signals,
    )
    tasks = [
        partial(_tail_share, rows),
        *(partial(func, timed) for func in history_funcs),
    ]
    signal_dfs = run_concurrently(transactions.sparkSession, *tasks)
    joined = reduce(
        lambda acc, df: acc.join(df, "row_seq", "left"), signal_dfs, transactions
    )
    with_signals = joined.withColumn(
        "max_amt_24h", greatest("_max_today", "_max_yesterday")
    )
    return with_signals.select(*transactions.columns, *SIGNALS)
