"""Point-in-time transaction count and median amount per card, as of just before each alert.

Unlike a sum, a running median cannot be propagated between slices as a single value. High-volume cards are instead
partitioned into time *periods* and amount *bands*. A period of b rows can shift the median by at most b/2 ranks from
the median of the prior amounts, so it only needs prior rows from the few bands within that range. The remaining
prior rows above and below cancel out in pairs, and any surplus on one side is replaced by extreme sentinel values.
Each period is then computed exactly and independently from a small multiple of b rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    lead,
    lit,
    pmod,
    xxhash64,
)

from lossline.functions.numeric import finite_or_null
from lossline.operators.alerts import with_alerted
from lossline.operators.joins import lookup_join
from lossline.operators.ordering import running_totals
from lossline.operators.slices import SLICE_COLUMN, Slices, slice_count
from lossline.operators.transactions import TIME_ORDER
from lossline.runtime.bounded import broadcast_if_small
from lossline.runtime.scratch import stage

_PERIOD_KEYS = ["cc_num", "period"]
_BAND_KEYS = ["cc_num", "band"]
_WHOLE_CARD = -1  # Sentinel period for unsliced cards
_RESULT_SCHEMA = "trans_num string, cc_num bigint, period bigint, prior_count bigint, prior_median double"


def _prior_band_sizes(banded_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """For each period and band, count the band's rows across all prior periods as ``n``."""
    band_window = Window.partitionBy(*_BAND_KEYS).orderBy("period")
    return (
        banded_df.groupBy(*_BAND_KEYS, "period")
        .count()
        .join(periods_df.groupBy("cc_num").agg(F.max("period").alias("last")), "cc_num")
        .withColumn("n", F.sum("count").over(band_window))
        .withColumn("until", coalesce(lead("period").over(band_window), "last"))
        .where("period < until")
        .selectExpr(*_BAND_KEYS, "n", "explode(sequence(period + 1, until)) AS period")
    )


def _with_band_side(band_sizes_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Add ``side``: -1 if the band is entirely below the period's possible medians, 1 if entirely above, else 0."""
    period_window = Window.partitionBy(*_PERIOD_KEYS)
    side_sql = """CASE WHEN through < (n_earlier - size) / 2 - 1 THEN -1
                   WHEN through - n > (n_earlier + size) / 2 THEN 1
                   ELSE 0 END AS side"""
    return (
        band_sizes_df.withColumns(
            {
                "through": F.sum("n").over(period_window.orderBy("band")),
                "n_earlier": F.sum("n").over(period_window),
            }
        )
        .join(periods_df, _PERIOD_KEYS)
        .selectExpr(*_PERIOD_KEYS, "band", "n", side_sql)
    )


def _prior_median_proxies(
    high_volume_df: DataFrame, periods_df: DataFrame
) -> DataFrame:
    """Return a reduced set of amounts per period that yields the same running median as the card's full history."""
    non_null_df = high_volume_df.where("amt IS NOT NULL")
    sliced_df = Slices.fit(non_null_df, ["cc_num"], ["amt", "row_seq"]).assign(
        non_null_df
    )
    banded_df = sliced_df.selectExpr(
        *_PERIOD_KEYS, "amt", f"coalesce({SLICE_COLUMN}, 0) AS band"
    )
    band_sides_df = stage(
        _with_band_side(_prior_band_sizes(banded_df, periods_df), periods_df)
    )

    # Nearly every period needs the middle band, so repartition its rows before the explode to avoid skew.
    target_periods_df = (
        band_sides_df.where("side = 0")
        .groupBy(*_BAND_KEYS)
        .agg(collect_list("period").alias("takers"))
    )
    candidates_df = (
        banded_df.join(broadcast_if_small(target_periods_df), _BAND_KEYS)
        .where("period < array_max(takers)")
        .repartition(
            high_volume_df.sparkSession.sparkContext.defaultParallelism, *_PERIOD_KEYS
        )
        .selectExpr(
            "cc_num",
            "explode(filter(takers, taker -> taker > period)) AS period",
            "amt",
        )
    )
    surplus_df = band_sides_df.groupBy(*_PERIOD_KEYS).agg(
        expr("int(sum(side * n)) AS surplus")
    )
    sentinels_df = surplus_df.selectExpr(
        *_PERIOD_KEYS,
        "explode(array_repeat(sign(surplus) * 1E308D, abs(surplus))) AS amt",
    )
    return candidates_df.unionByName(sentinels_df)


def _running_count_and_median(rows: pd.DataFrame) -> pd.DataFrame:
    """Compute each alerted row's prior count and median within its period. Proxy rows only affect the median."""
    rows = rows.sort_values([*_PERIOD_KEYS, "is_own", *TIME_ORDER], ignore_index=True)
    period_groups = rows.groupby(_PERIOD_KEYS)
    running_median = pd.Series(period_groups["amt"].expanding().median().to_numpy())
    rows["prior_median"] = running_median.shift().where(period_groups.cumcount() > 0)
    rows["prior_count"] = period_groups["is_own"].cumsum() - 1
    return rows.loc[
        rows["is_alerted"], ["trans_num", *_PERIOD_KEYS, "prior_count", "prior_median"]
    ]


def _compute_period_stats(rows: DataFrame, n_batches: int) -> DataFrame:
    """Compute per-period statistics, batching many periods into each pandas call because most cards have few rows."""
    filled_df = rows.fillna(
        {"is_alerted": False, "is_own": False, "unix_time": 0, "row_seq": 0}
    )
    return filled_df.groupBy(
        pmod(xxhash64(*_PERIOD_KEYS), lit(n_batches))
    ).applyInPandas(_running_count_and_median, _RESULT_SCHEMA)


def _compute_card_history(rows: DataFrame) -> DataFrame:
    slices = Slices.fit(rows, ["cc_num"], TIME_ORDER)
    n_batches = slice_count(rows.sparkSession, rows.count())
    period_sql = f"coalesce({SLICE_COLUMN} div 2, {_WHOLE_CARD}) AS period"
    transactions_df = slices.assign(rows).selectExpr(
        *rows.columns, period_sql, "true AS is_own"
    )
    if not slices.bounds:
        return _compute_period_stats(transactions_df, n_batches)
    high_volume_df = stage(
        transactions_df.where(f"period <> {_WHOLE_CARD}").select(
            *_PERIOD_KEYS, "row_seq", "amt"
        )
    )
    period_sizes_df = broadcast_if_small(
        high_volume_df.groupBy(*_PERIOD_KEYS).agg(expr("count(*) AS size"))
    )
    periods_df = broadcast_if_small(
        running_totals(period_sizes_df, ["cc_num"], ["period"], ["size"])
    )
    stats_df = _compute_period_stats(
        transactions_df.unionByName(
            _prior_median_proxies(high_volume_df, periods_df), allowMissingColumns=True
        ),
        n_batches,
    )
    total_prior_count = expr("prior_count + coalesce(size_before, 0)")
    return stats_df.join(periods_df, _PERIOD_KEYS, "left").withColumn(
        "prior_count", total_prior_count
    )


def prior_history(transactions_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Return the card's ``prior_count`` and ``prior_median`` for each transaction matching an alert on ``trans_num``.

    Both cover strictly earlier transactions on the same card. A transaction with a null card number or timestamp has
    no history and is excluded from the history of other transactions.
    """
    amounts_df = transactions_df.select(
        "trans_num", "cc_num", *TIME_ORDER, finite_or_null("amt").alias("amt")
    )
    flagged_df = stage(with_alerted(amounts_df, alerts_df))
    has_card_and_time = "cc_num IS NOT NULL AND unix_time IS NOT NULL"
    alerted_cards_df = broadcast_if_small(
        flagged_df.where("is_alerted").select("cc_num").distinct()
    )
    history_df = _compute_card_history(
        stage(
            lookup_join(
                flagged_df.where(has_card_and_time),
                alerted_cards_df,
                ["cc_num"],
                "left_semi",
            )
        )
    )
    no_history_df = flagged_df.where(
        f"is_alerted AND NOT ({has_card_and_time})"
    ).withColumn("prior_count", lit(0))
    result_df = history_df.unionByName(no_history_df, allowMissingColumns=True)
    return result_df.select("trans_num", "cc_num", "prior_count", "prior_median")
