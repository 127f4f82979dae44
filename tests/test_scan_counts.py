"""Test that the large-data code paths for order statistics, backtests and reports give exact results in few scans."""

from __future__ import annotations

import json
import math
from contextlib import contextmanager

import numpy as np
import pytest
from lossline.operators.ordering import (
    SELECTION_GRANULARITY,
    key_at_rank,
    keys_near_quantiles,
)
from lossline.operators.quantiles import exact_quantiles
from lossline.operators.slices import MAX_UNSLICED_ROWS_CONF, KeySample
from lossline.runtime.scratch import stage
from lossline.settings import NUMERIC_FEATURES
from tests.helpers import as_dicts, session_settings, stored

N_ROWS = 90_000
N_FEATURE_ROWS = 120_000
N_BASELINE_ROWS = 24_000
GRID = np.linspace(0, 1, 101)


@contextmanager
def rows_read(spark, folder):
    """Yield a list that is populated on exit with each task's input row count from the Spark event log."""
    scala_sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    row_counts = []
    event_log_conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        event_log_conf,
    )
    scala_sc.listenerBus().waitUntilEmpty()
    listener.start()
    scala_sc.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        scala_sc.listenerBus().waitUntilEmpty()
        scala_sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    row_counts.extend(
        e["Task Metrics"]["Input Metrics"]["Records Read"]
        for e in events
        if "Task Metrics" in e
    )


@pytest.fixture(scope="module")
def log(spark):
    """Return a score log with two high-volume models (one with many tied scores) and one with too few rows to slice."""
    df = spark.range(N_ROWS).selectExpr(
        "id AS score_id",
        "string(id) AS trans_num",
        "CASE WHEN id % 1000 = 0 THEN 'small' WHEN id % 2 = 0 THEN 'tied' ELSE 'fine' END AS model",
        "pmod(xxhash64(id, 1), 5000) AS unix_time",
        "pmod(xxhash64(id, 2), 1000000) / 1e6 AS chance",
        "IF(model = 'tied', round(chance, 1), chance) AS score",
        "int(pmod(xxhash64(id, 3), 10000) < 1000 * chance * chance) AS is_fraud",
        "double(pmod(xxhash64(id, 4), 300) - 10) AS amt",
    )
    return stage(df)


@pytest.fixture
def cut(spark):
    with session_settings(spark, {MAX_UNSLICED_ROWS_CONF: "20000"}):
        yield


def run_brute_force_backtest(rows, n_windows, review_cost):
    """Yield backtest results, choosing each window's threshold by exhaustive search of prior scores and grid points."""
    for model in sorted({row["model"] for row in rows}):
        model_rows = sorted(
            (row for row in rows if row["model"] == model),
            key=lambda r: (r["unix_time"], r["score_id"]),
        )
        scored_amounts = np.array(
            [(row["score"], row["amt"] * row["is_fraud"]) for row in model_rows]
        )
        bounds = [
            *(math.floor(i * (len(model_rows) / n_windows)) for i in range(n_windows)),
            len(model_rows),
        ]
        for window_no, (start, end) in enumerate(zip(bounds, bounds[1:]), 1):
            if start and end - start > 1:
                candidates = np.union1d(scored_amounts[:start, 0], GRID)
                best_threshold = candidates[
                    np.argmin(
                        compute_threshold_costs(
                            scored_amounts[:start], candidates, review_cost
                        )
                    )
                ]
                yield model, window_no, end - start, best_threshold, compute_threshold_costs(
                    scored_amounts[start:end], best_threshold, review_cost
                ), scored_amounts[
                    start:end, 1
                ].sum()


def compute_threshold_costs(scored_amounts, thresholds, review_cost):
    scores, fraud_amounts = scored_amounts[np.argsort(scored_amounts[:, 0])].T
    n_below = np.searchsorted(scores, thresholds)
    return (
        review_cost * (len(scores) - n_below)
        + np.append(0, np.cumsum(fraud_amounts))[n_below]
    )


def test_large_group_quantiles_are_exact_in_about_two_scans(spark, log, cut, tmp_path):
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    log_pdf = log.toPandas()
    with rows_read(spark, tmp_path) as row_counts:
        actual = {
            row["model"]: row["quantiles"]
            for row in as_dicts(exact_quantiles(log, "score", ["model"], probabilities))
        }
    assert actual == {
        model: pytest.approx(list(scores.quantile(probabilities)), abs=1e-12)
        for model, scores in log_pdf.groupby("model").score
    }
    assert 2 * N_ROWS <= sum(row_counts) < 2.2 * N_ROWS


@pytest.mark.parametrize("drawn_from", ["true", "score_id < 30000"])
def test_key_at_rank_is_unaffected_by_sample_bias(log, cut, drawn_from):
    sample = KeySample.draw(log.where(drawn_from), ["score_id"], SELECTION_GRANULARITY)
    candidate_keys_df = keys_near_quantiles(log, [], ["score_id"], [0.7], sample)
    assert tuple(
        candidate_keys_df.selectExpr(
            "group_size", f"{key_at_rank('63000')}.score_id"
        ).first()
    ) == (N_ROWS, 63_000)


@pytest.fixture(scope="module")
def report_inputs(spark, log, tmp_path_factory):
    """Write the high-volume models' score log, a baseline and a feature table, and return their paths.

    The features alternate between high and low cardinality.
    """
    folder = tmp_path_factory.mktemp("inputs")
    cardinalities = (1_000_000, 24)
    feature_exprs = [
        f"double(pmod(xxhash64(id, {n}), {cardinalities[n % 2]})) AS {name}"
        for n, name in enumerate(NUMERIC_FEATURES)
    ]
    split_expr = f"IF(id < 0.7 * {N_FEATURE_ROWS}, 'train', 'test') AS split"
    features_df = (
        spark.range(N_FEATURE_ROWS)
        .selectExpr("id AS row_seq", split_expr, *feature_exprs)
        .repartition(2)
    )
    baseline_df = log.where(f"score_id < {N_BASELINE_ROWS}").selectExpr(
        "model", "DATE'2024-01-01' AS scored_on", "score"
    )
    high_volume_df = log.where("model <> 'small'")
    return (
        stored(high_volume_df, folder / "log"),
        stored(baseline_df, folder / "baseline"),
        stored(features_df, folder / "features"),
    )
