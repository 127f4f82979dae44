"""Build the thirteen model features without data leakage from future or held-out rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    hour,
    isnull,
    lit,
    log1p,
    try_divide,
    weekday,
)

from lossline.functions.clock import age_in_years, is_night
from lossline.functions.geo import great_circle_km
from lossline.functions.numeric import finite_or_null
from lossline.operators.card_activity import (
    ACTIVITY_INPUTS,
    with_card_activity,
    with_incremental_card_activity,
)
from lossline.operators.joins import lookup_join
from lossline.operators.transactions import split_by_time
from lossline.runtime.bounded import broadcast_if_small
from lossline.settings import FEATURES, CATEGORICAL_FEATURES, TRAIN_FRACTION

# The transaction columns that the features are computed from.
FEATURE_INPUTS = (
    *ACTIVITY_INPUTS,
    *CATEGORICAL_FEATURES,
    "trans_date_trans_time",
    "amt",
    "city_pop",
    "dob",
)
# Columns passed through with the features to identify, order and evaluate each row.
PASSTHROUGH_COLUMNS = ("row_seq", "trans_num", "unix_time", "amt", "is_fraud")


def select_modelling_columns(transactions: DataFrame) -> DataFrame:
    """Select only the keys, label and feature inputs, so that names and addresses are never shuffled."""
    return transactions.selectExpr("row_seq", "trans_num", "is_fraud", *FEATURE_INPUTS)


def with_row_features(transactions: DataFrame) -> DataFrame:
    """Add the row-level features. Calendar fields use the local timestamp, never ``unix_time``."""
    return transactions.withColumns(
        {
            "distance_km": great_circle_km("lat", "long", "merch_lat", "merch_long"),
            "hour": hour("trans_date_trans_time"),
            "day_of_week": weekday("trans_date_trans_time"),
            "is_night": is_night("trans_date_trans_time"),
            "age": age_in_years("dob", "trans_date_trans_time"),
            "log_amt": log1p(finite_or_null("amt")),
            "city_pop_log": log1p("city_pop"),
        }
    )


def category_amount_stats(transactions: DataFrame) -> DataFrame:
    """Compute the mean and population stddev (1 if constant) of finite amounts, per category and overall."""
    return (
        transactions.withColumn("amt", finite_or_null("amt"))
        .rollup("category")
        .agg(
            expr("grouping(category) = 1 AS is_overall"),
            expr("count(amt) AS n_rows"),
            expr("IF(min(amt) = max(amt), min(amt), avg(amt)) AS mean_amt"),
            expr("IF(min(amt) = max(amt), 1D, stddev_pop(amt)) AS std_amt"),
        )
        .where("is_overall OR (category IS NOT NULL AND n_rows > 0)")
        .selectExpr(
            "IF(is_overall, 'overall', 'category') AS scope",
            "IF(is_overall, 'all', category) AS category",
            "n_rows",
            "mean_amt",
            "std_amt",
        )
    )


@dataclass(frozen=True)
class AmountStats:
    """Fitted :func:`category_amount_stats`, the only training state that feature engineering depends on."""

    table: DataFrame
    overall_mean: float | None
    overall_std: float | None

    @classmethod
    def fit(cls, transactions: DataFrame) -> AmountStats:
        return cls.from_table(category_amount_stats(transactions))

    @classmethod
    def from_table(cls, stats: DataFrame) -> AmountStats:
        table = broadcast_if_small(stats)
        overall = table.where("scope = 'overall'").select("mean_amt", "std_amt").first()
        return cls(table, *(overall or (None, None)))

    def with_zscore(self, transactions: DataFrame) -> DataFrame:
        """Add ``amt_z_by_cat``. Null or unseen categories use the overall statistics, flagged by ``used_overall``."""
        lookup = self.table.where("scope = 'category'").selectExpr(
            "category", "mean_amt AS _mean", "std_amt AS _std"
        )
        mean = coalesce("_mean", lit(self.overall_mean))
        std = coalesce("_std", lit(self.overall_std))
        scores = {
            "amt_z_by_cat": try_divide(finite_or_null("amt") - mean, std),
            "used_overall": isnull("_mean"),
        }
        return (
            lookup_join(transactions, lookup, ["category"], "left")
            .withColumns(scores)
            .drop("_mean", "_std")
        )


def with_features(
    transactions: DataFrame, stats: AmountStats, by: Sequence[str] = ()
) -> DataFrame:
    """Add all model features, deriving card history from ``transactions`` separately for each ``by`` group."""
    with_history = with_card_activity(transactions, by).drop("n_earlier")
    return stats.with_zscore(with_row_features(with_history)).drop("used_overall")


def with_incremental_features(
    new_rows: DataFrame, history: DataFrame, extra_totals: DataFrame, stats: AmountStats
) -> DataFrame:
    """Add all model features to new rows. Card history combines stored rows, location totals and the new rows."""
    with_history = with_incremental_card_activity(new_rows, history, extra_totals).drop(
        "n_earlier"
    )
    return stats.with_zscore(with_row_features(with_history)).drop("used_overall")


def with_stateless_features(transactions: DataFrame, stats: AmountStats) -> DataFrame:
    """Add all model features as if each row were its card's first. Requires no shuffle and supports streaming."""
    has_card = "cc_num IS NOT NULL AND unix_time IS NOT NULL"
    history_defaults = {
        "velocity_24h": expr(f"IF({has_card}, 0L, NULL)"),
        "home_deviation_km": expr(f"IF({has_card}, distance_km, NULL)"),
    }
    return (
        stats.with_zscore(with_row_features(transactions))
        .drop("used_overall")
        .withColumns(history_defaults)
    )


def build_split_features(
    transactions: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> tuple[DataFrame, AmountStats]:
    """Return features for both time-based splits, along with amount statistics fitted on training rows only."""
    df = split_by_time(select_modelling_columns(transactions), train_fraction)
    stats = AmountStats.fit(df.where("split = 'train'"))
    return (
        with_features(df, stats, by=["split"]).selectExpr(
            "split", *PASSTHROUGH_COLUMNS, *FEATURES
        ),
        stats,
    )
