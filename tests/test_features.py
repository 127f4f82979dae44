from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import count
from lossline.operators.card_activity import (
    with_card_activity,
    with_incremental_card_activity,
)
from lossline.operators.encoding import (
    fit_scales,
    fit_one_hot_slots,
    standardise,
    with_one_hot_slots,
    with_min_max_scaled,
)
from lossline.operators.features import (
    AmountStats,
    build_split_features,
    with_row_features,
)
from lossline.operators.folds import with_shuffled_folds
from lossline.operators.transactions import (
    delivery_profile,
    deduplicate_transactions,
    split_by_time,
)
from lossline.plans import features as feature_plans
from tests.helpers import (
    SECONDS_PER_DAY,
    INF,
    NAN,
    PURCHASE,
    as_dicts,
    column,
    great_circle_km,
    physical_plan,
    transactions,
)


def test_deduplication_keeps_first_record_even_with_nulls(spark):
    transactions_df = transactions(
        spark,
        [
            {"trans_num": "a", "row_seq": 9, "amt": 1.0},
            {"trans_num": "a", "row_seq": 5, "amt": None},
            {"trans_num": "a ", "row_seq": 7},
            {"trans_num": None, "row_seq": 1},
        ],
    )
    deduplicated_df = deduplicate_transactions(
        transactions_df, count("*").alias("n_copies")
    ).select("trans_num", "row_seq", "amt", "n_copies")
    assert sorted(deduplicated_df.collect()) == [("a", 5, None, 2), ("a ", 7, 20.0, 1)]
    assert delivery_profile(transactions_df).select(
        "n_raw", "n_rows", "n_cards", "fraud_rate"
    ).first() == (4, 2, 1, 0.0)


def test_time_split_uses_double_arithmetic_and_splits_tied_timestamps(
    spark, either_size
):
    splits = column(
        split_by_time(transactions(spark, [{}] * 90 + [{"unix_time": None}])),
        "split",
        "row_seq",
    )
    assert splits == ["train"] * 62 + ["test"] * 28


def test_row_features_for_known_coordinates_and_timestamps(spark):
    overrides = [
        {
            "lat": 40.7128,
            "long": -74.006,
            "merch_lat": 34.0522,
            "merch_long": -118.2437,
        },
        {
            "lat": 90.0,
            "merch_lat": -90.0,
            "trans_date_trans_time": datetime(2024, 1, 1, 21, 59),
            "amt": -1.0,
        },
        {
            "merch_long": 0.0,
            "trans_date_trans_time": datetime(2024, 1, 2, 22),
            "dob": date(2025, 1, 2),
            "amt": INF,
        },
        {"lat": NAN, "trans_date_trans_time": None, "amt": NAN, "city_pop": -1},
    ]
    actual = (
        with_row_features(transactions(spark, overrides))
        .orderBy("row_seq")
        .toArrow()
        .to_pydict()
    )
    assert actual["distance_km"] == [
        pytest.approx(3935.746, abs=1e-3),
        pytest.approx(math.pi * 6371),
        0.0,
        None,
    ]
    assert actual["hour"] == [2, 21, 22, None]
    assert actual["day_of_week"] == [6, 0, 1, None]
    assert actual["is_night"] == [1, 0, 1, None]
    assert actual["age"] == [34.2, 34.0, -1.0, None]
    assert actual["log_amt"] == [pytest.approx(math.log(21)), None, None, None]
    assert actual["city_pop_log"][3] is None


def test_zscores_use_fitted_statistics_only(spark):
    stats = AmountStats.fit(
        transactions(
            spark, [{"amt": 0.1}] * 3 + [{"category": None, "amt": 4.1}, {"amt": NAN}]
        )
    )
    scored_df = stats.with_zscore(
        transactions(
            spark, [{"amt": 0.1}, {"amt": 990.1}, {"category": "MARKET", "amt": 1.1}]
        )
    )
    assert column(scored_df, "amt_z_by_cat", "row_seq") == [
        0.0,
        990.0,
        pytest.approx(0.0),
    ]
    assert column(scored_df, "used_overall", "row_seq") == [False, False, True]


def test_velocity_uses_inclusive_24h_window_and_only_preceding_ties(spark, either_size):
    transactions_df = transactions(
        spark,
        [
            {"unix_time": time}
            for time in (0, 0, 100, SECONDS_PER_DAY, SECONDS_PER_DAY + 1)
        ],
    )
    assert column(with_card_activity(transactions_df), "velocity_24h", "row_seq") == [
        0,
        1,
        2,
        3,
        2,
    ]


def make_hot_card_purchases():
    """Generate a hot card with same-second bursts on consecutive days, plus other cards and incomplete rows."""
    rng = random.Random(2)
    return [
        {
            "row_seq": 7919 * n % 601,
            "cc_num": rng.choice([1, 1, 1, 1, 2, rng.randrange(3, 30), None]),
            "unix_time": (
                rng.choice(
                    [
                        rng.randrange(-2, 3) * SECONDS_PER_DAY,
                        rng.randrange(-SECONDS_PER_DAY, 3 * SECONDS_PER_DAY),
                    ]
                )
                if n % 20
                else None
            ),
            "merch_lat": rng.choice([None, NAN, *[rng.uniform(-60, 60)] * 18]),
            "merch_long": rng.uniform(-170, 170),
        }
        for n in range(600)
    ]


def expected_activity(row, rows):
    def has_valid_location(purchase):
        return purchase["merch_lat"] is not None and math.isfinite(
            purchase["merch_lat"]
        )

    if row["cc_num"] is None or row["unix_time"] is None:
        return None, None
    card_rows = [
        other
        for other in rows
        if other["cc_num"] == row["cc_num"] and other["unix_time"] is not None
    ]
    prior_rows = [
        o
        for o in card_rows
        if (o["unix_time"], o["row_seq"]) < (row["unix_time"], row["row_seq"])
    ]
    coordinates = [
        (other["merch_lat"], other["merch_long"])
        for other in prior_rows
        if has_valid_location(other)
    ]
    centroid = (
        np.mean(coordinates, axis=0)
        if coordinates
        else (PURCHASE["lat"], PURCHASE["long"])
    )
    deviation = (
        pytest.approx(great_circle_km(*centroid, row["merch_lat"], row["merch_long"]))
        if has_valid_location(row)
        else None
    )
    return (
        sum(
            other["unix_time"] >= row["unix_time"] - SECONDS_PER_DAY
            for other in prior_rows
        ),
        deviation,
    )


def test_card_activity_matches_brute_force(spark, either_size):
    rows = make_hot_card_purchases()
    actual = as_dicts(with_card_activity(transactions(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["velocity_24h"], row["home_deviation_km"]) == expected_activity(
            row, rows
        )


def test_card_activity_shuffles_once_and_prunes_columns(spark, data_dir):
    plan = physical_plan(feature_plans.card_velocity_24h(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<row_seq:bigint,cc_num:bigint,unix_time:bigint>" in plan


def test_incremental_card_activity_uses_only_prior_history(spark, either_size):
    history_df = transactions(
        spark, [{"row_seq": 50, "unix_time": 10, "merch_long": 3.0}, {"unix_time": 11}]
    )
    (row,) = as_dicts(
        with_incremental_card_activity(
            transactions(spark, [{"unix_time": 10}]), history_df
        )
    )
    assert (row["velocity_24h"], row["home_deviation_km"]) == (
        1,
        pytest.approx(great_circle_km(0, 3, 0, 1)),
    )


def test_no_leakage_from_test_rows_into_training_features(spark):
    rows = [
        {"unix_time": n * 5000, "amt": 10.0 + n, "merch_lat": n / 10} for n in range(20)
    ]
    modified_rows = rows[:14] + [
        row | {"amt": 9e4, "merch_lat": 80.0, "is_fraud": 1} for row in rows[14:]
    ]
    before, after = (
        as_dicts(build_split_features(transactions(spark, input_rows))[0], "row_seq")
        for input_rows in (rows, modified_rows)
    )
    assert before[:14] == after[:14]
    assert (before[13]["velocity_24h"], before[14]["velocity_24h"]) == (13, 0)


def test_scaling_handles_constant_and_all_null_columns(spark):
    training_df = transactions(
        spark,
        [
            {"amt": 1.0, "lat": None},
            {"amt": 3.0, "lat": None},
            {"amt": None, "lat": None},
        ],
    )
    scaled_df = standardise(
        transactions(spark, [{"amt": 5.0, "long": 2.0}]),
        fit_scales(training_df, ["amt", "lat", "long"]),
    )
    assert scaled_df.select("amt", "lat", "long").first() == (3.0, None, 2.0)
    assert column(with_min_max_scaled(training_df, "long", "unit"), "unit") == [0.0] * 3


def test_unseen_categories_have_no_one_hot_slot(spark, either_size):
    training_df = transactions(
        spark, [{"category": "b"}, {"category": "B"}, {"category": None}]
    )
    slots = fit_one_hot_slots(training_df, ["category", "state"])
    encoded_df = with_one_hot_slots(
        transactions(spark, [{"category": "b", "state": "new"}]),
        slots,
        ["category", "state"],
    )
    assert encoded_df.select("category_slot", "state_slot", "n_slots").first() == (
        1,
        None,
        3,
    )


def test_folds_are_stratified_and_weights_balance_classes(spark, data_dir):
    rows = as_dicts(feature_plans.stratified_folds(spark, data_dir))
    class_counts = Counter(row["is_fraud"] for row in rows)
    for label, size in class_counts.items():
        class_rows = [row for row in rows if row["is_fraud"] == label]
        expected_fold_sizes = Counter(3 * position // size for position in range(size))
        assert Counter(row["ordered_fold"] for row in class_rows) == expected_fold_sizes
        assert (
            Counter(row["shuffled_fold"] for row in class_rows) == expected_fold_sizes
        )
        assert sum(row["balanced_weight"] for row in class_rows) == pytest.approx(
            len(rows) / 2
        )
        assert sum(row["boosting_weight"] for row in class_rows) == pytest.approx(
            class_counts[0]
        )
    assert np.mean(
        [row["ordered_fold"] == row["shuffled_fold"] for row in rows]
    ) == pytest.approx(1 / 3, abs=0.03)


def test_shuffled_folds_ignore_row_order(spark):
    transactions_df = transactions(spark, [{"is_fraud": n % 2} for n in range(40)])
    original_folds, repartitioned_folds = (
        column(with_shuffled_folds(df, 3), "fold", "row_seq")
        for df in (transactions_df, transactions_df.repartition(3))
    )
    assert original_folds == repartitioned_folds
