from __future__ import annotations

import random

import duckdb
import pytest
from lossline.jobs.serving import report_serving_skew
from lossline.operators.fraud_patterns import SIGNALS, with_pattern_signals
from lossline.plans.features_sql import FRAUD_PATTERN_SIGNALS
from lossline.sources import schemas
from lossline.sources.outputs import MissingInputError
from lossline.sources.tables import read_table
from tests.helpers import (
    SECONDS_PER_DAY,
    NAN,
    as_dicts,
    column,
    great_circle_km,
    stored,
    table,
    transactions,
)


def test_each_fraud_pattern_produces_expected_signals(spark):
    baseline_txns = [{"unix_time": n, "amt": 1e9 + n % 2} for n in range(4)]
    card_testing_txn = {
        "unix_time": 2 * SECONDS_PER_DAY,
        "amt": 1.0,
        "category": "games",
        "merchant": "Web Shop",
    }
    impossible_travel_txn = {
        "unix_time": 2 * SECONDS_PER_DAY,
        "amt": 1e9 + 3,
        "merch_long": 90.0,
    }
    first, *_, card_testing_row, last = as_dicts(
        with_pattern_signals(
            transactions(
                spark, [*baseline_txns, card_testing_txn, impossible_travel_txn]
            )
        ),
        "row_seq",
    )
    assert [first[signal] for signal in SIGNALS] == [
        None,
        None,
        None,
        True,
        True,
        None,
        1,
    ]
    assert (
        card_testing_row["new_merchant"],
        card_testing_row["new_category"],
        card_testing_row["card_category_z"],
    ) == (True, True, None)
    assert (last["max_amt_24h"], last["card_category_z"], last["tail_share"]) == (
        1,
        5,
        0.2,
    )
    assert last["travel_kmh"] == pytest.approx(3600 * great_circle_km(0, 1, 0, 90))


def test_reports_serving_skew_for_history_dependent_burst(spark, tmp_path):
    root = {"feature": "velocity_24h", "split_at": 2.0, "yes_pos": 1, "no_pos": 2}
    trees = [
        {
            "tree_id": 0,
            "nodes": [
                node | {"cover": 1.0} for node in (root, {"leaf": -9.0}, {"leaf": 9.0})
            ],
        }
    ]
    model_path = stored(table(spark, schemas.MODEL_TREES, trees), tmp_path / "model")
    burst = [
        {},
        {"is_fraud": 1},
        {"is_fraud": 1, "amt": 70.25},
        {"is_fraud": 1, "amt": NAN},
        {"is_fraud": None},
    ]
    transactions_path = stored(transactions(spark, burst), tmp_path / "cards")
    output_dir = f"{tmp_path}/out"
    assert report_serving_skew(
        spark, transactions_path, model_path, transactions_path, output_dir
    ).drop("mean_shift", "max_shift").collect() == [
        ("accept", "accept", 2, 1, 20, 20),
        ("accept", "alert", 0, 0, 0, 0),
        ("alert", "accept", 3, 2, 3, 70.25),
        ("alert", "alert", 0, 0, 0, 0),
    ]
    assert column(read_table(spark, f"{output_dir}/changed"), "row_seq", "row_seq") == [
        2,
        3,
        4,
    ]
    with pytest.raises(MissingInputError, match="stored model"):
        report_serving_skew(
            spark,
            transactions_path,
            f"{tmp_path}/absent",
            transactions_path,
            output_dir,
        )
