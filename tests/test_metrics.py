from __future__ import annotations

import numpy as np
import pytest

from lossline.operators import ranking, thresholds
from lossline.operators.scores import prepare_labelled_scores, with_time_windows
from lossline.plans import evaluation as evaluation_plans
from tests.helpers import (
    NAN,
    as_dicts,
    reference_average_precision,
    column,
    reference_roc_auc,
    score_log,
)


def make_model_scenarios():
    """Return labels, scores and whole-dollar amounts for a range of model behaviours, keyed by scenario name."""
    rng = np.random.default_rng(3)
    labels = (rng.random(200) < 0.15).astype(int)
    amounts = rng.integers(1, 90, 200)
    scenarios = {
        "separable": (labels, 0.01 + 0.98 * labels, amounts),
        "inverted": (labels, 0.9 - 0.8 * labels, amounts),
        "constant": (labels, np.full(200, 0.35), amounts),
        "all fraud": (np.ones(200, int), rng.random(200), amounts),
        "no fraud": (np.zeros(200, int), rng.random(200) * 0.7, amounts),
        "certain": (np.zeros(200, int), np.ones(200), amounts),
        "refunds": (labels, rng.random(200).round(1), amounts - 45),
        "tied losses": (
            np.ones(200, int),
            rng.random(200).round(2),
            rng.integers(2, 5, 200),
        ),
    }
    noisy_scores = (rng.random(200) + labels / 3).clip(0, 1)
    return scenarios | {
        f"noisy to {decimals}": (labels, noisy_scores.round(decimals), amounts)
        for decimals in (2, 3, 9)
    }


MODEL_SCENARIOS = make_model_scenarios()


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        {
            "model": name,
            "is_fraud": int(label),
            "score": float(score),
            "amt": float(amount),
        }
        for name, columns in MODEL_SCENARIOS.items()
        for label, score, amount in zip(*columns)
    ]
    invalid_rows = [
        {"score": NAN},
        {"score": -1.0},
        {"score": None},
        {"is_fraud": None},
        {"amt": NAN, "is_fraud": 1},
    ]
    return prepare_labelled_scores(
        score_log(
            spark,
            rows + [{"model": "constant", "score": 0.2} | row for row in invalid_rows],
        )
    )


def get_min_cost_threshold(model_name, candidates):
    labels, scores, amounts = MODEL_SCENARIOS[model_name]
    return min(
        (int(3 * (scores >= t).sum() + (amounts * labels)[scores < t].sum()), t)
        for t in candidates
    )


def test_optimal_thresholds_match_brute_force(scored, either_size):
    actual = as_dicts(thresholds.optimal_thresholds(scored, default_threshold=0.5))
    assert len(actual) == len(MODEL_SCENARIOS)
    for row in actual:
        scores = MODEL_SCENARIOS[row["model"]][1]
        assert (row["expected_loss"], row["threshold"]) == get_min_cost_threshold(
            row["model"], [*scores, *np.linspace(0, 1, 101)]
        )
        assert row["n_alerts"] == (scores >= row["threshold"]).sum()
        assert row["expected_loss"] <= row["default_loss"]


def test_cost_curve_minimum_matches_brute_force(scored, either_size):
    curve = as_dicts(thresholds.cost_curve(scored), "point")
    for name, (_, scores, _) in MODEL_SCENARIOS.items():
        points, candidates = [row for row in curve if row["model"] == name], np.union1d(
            scores, np.linspace(0, 1, 101)
        )
        assert [row["threshold"] for row in points] == list(candidates)
        assert min(
            (row["loss"], row["threshold"]) for row in points
        ) == get_min_cost_threshold(name, candidates)


@pytest.mark.parametrize("size", [11, 50, 200])
def test_coarse_thresholds_match_grid_search(scored, size):
    for row in as_dicts(thresholds.coarse_thresholds(scored, size)):
        assert (row["expected_loss"], row["threshold"]) == get_min_cost_threshold(
            row["model"], np.linspace(0, 1, size)
        )


def test_ranking_metrics_match_reference(scored, either_size):
    actual = {
        row["model"]: row
        for row in as_dicts(ranking.compute_report_metrics(scored, budget=0.1))
    }
    assert (
        actual["no fraud"]["pr_auc"],
        actual["no fraud"]["brier"],
        actual["no fraud"]["ks"],
    ) == (None, None, 0.0)
    assert (actual["all fraud"]["pr_auc"], actual["all fraud"]["roc_auc"]) == (
        1.0,
        None,
    )
    for name, (labels, scores, _) in MODEL_SCENARIOS.items():
        top_k_labels = labels[np.argsort(scores, kind="stable")[-20:]]
        assert actual[name]["precision_at_k"] == top_k_labels.mean()
        assert actual[name]["recall_at_budget"] == top_k_labels.sum() / max(
            labels.sum(), 1
        )
        if 0 < labels.sum() < len(labels):
            ks_stat = max(
                abs(
                    (scores[labels == 1] <= s).mean()
                    - (scores[labels == 0] <= s).mean()
                )
                for s in scores
            )
            expected = (
                reference_average_precision(labels, scores),
                reference_roc_auc(labels, scores),
                ks_stat,
                ((scores - labels) ** 2).mean(),
            )
            assert [
                actual[name][metric] for metric in ("pr_auc", "roc_auc", "ks", "brier")
            ] == pytest.approx(expected)


def assert_estimates_are_close(estimated_df, exact_df):
    for estimate, expected in zip(
        as_dicts(estimated_df, "model"),
        as_dicts(exact_df.drop("brier"), "model"),
        strict=True,
    ):
        assert estimate == pytest.approx(expected, abs=ranking.ESTIMATE_TOLERANCE)


def test_estimated_metrics_are_within_tolerance_on_large_log(spark, large_data_dir):
    estimated_df = evaluation_plans.approx_ranking_metrics(spark, large_data_dir)
    assert_estimates_are_close(
        estimated_df, evaluation_plans.ranking_metrics(spark, large_data_dir)
    )


def test_estimated_metrics_are_within_tolerance_when_scores_share_one_bin(
    spark, scored
):
    single_bin_df = score_log(
        spark, [{"score": 0.4 + n * 1e-9, "is_fraud": int(n > 80)} for n in range(100)]
    )
    combined_df = scored.union(prepare_labelled_scores(single_bin_df))
    assert_estimates_are_close(
        ranking.estimated_ranking_metrics(combined_df),
        ranking.ranking_metrics(combined_df),
    )


def test_best_model_breaks_loss_ties_alphabetically(spark):
    scores_df = prepare_labelled_scores(
        score_log(spark, [{"model": name, "score": 0.1} for name in ("b", "a", "c")])
    )
    result_df = thresholds.with_best_model(thresholds.optimal_thresholds(scores_df))
    assert column(result_df, "is_best", "model") == [True, False, False]


def test_time_windows_have_expected_sizes(spark, either_size):
    scores_df = prepare_labelled_scores(
        score_log(spark, [{"score": 0.1, "unix_time": 5}] * 20)
    )
    windows = column(with_time_windows(scores_df, 6), "window_no", "score_id")
    assert windows == sorted(windows) and [
        windows.count(window_no) for window_no in range(1, 7)
    ] == [3, 3, 4, 3, 3, 4]
