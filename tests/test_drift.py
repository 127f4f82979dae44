from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from lossline.plans import drift as drift_plans
from lossline.runtime.bounded import from_records
from lossline.sources.tables import table_path
from tests.helpers import as_dicts


def values(spark, numbers):
    return from_records(
        spark,
        [{"feature": "x", "value": float(n)} for n in numbers],
        "feature string, value double",
    )


def test_drift_alerts_are_ordered_feature_then_score_then_performance(spark, data_dir):
    alerts = as_dicts(drift_plans.drift_alerts(spark, data_dir), "place")
    alert_types = [
        "psi_critical",
        "psi_warning",
        "score_psi_critical",
        "score_psi_warning",
        "performance_degradation",
    ]
    type_ranks = [alert_types.index(alert["alert"]) for alert in alerts]
    assert type_ranks == sorted(type_ranks) and {0, 4} <= set(type_ranks)
    assert [alert["place"] for alert in alerts] == list(range(1, len(alerts) + 1))
    assert all(
        alert["item"] in alert["message"]
        and f"{alert['metric']:.3f}" in alert["message"]
        for alert in alerts
    )


def test_bin_edges_approximate_deciles_and_bin_counts_are_exact(spark, large_data_dir):
    masked_pdf = pd.read_parquet(
        table_path(large_data_dir, "masked_transactions")
    ).sort_values("row_seq")
    split_index = int(len(masked_pdf) * 0.7)
    psi_pdf = (
        drift_plans.approx_feature_psi(spark, large_data_dir)
        .toPandas()
        .sort_values("bin_no")
    )
    assert len(psi_pdf) == 290
    for feature, bins in psi_pdf.groupby("feature"):
        baseline, live = (
            np.sort(sample[np.isfinite(sample)])
            for sample in np.split(masked_pdf[feature].to_numpy(), [split_index])
        )
        edges = bins["upper_edge"].to_numpy()[:9]
        assert (np.quantile(baseline, np.arange(1, 10) / 10 - 0.001) <= edges).all()
        assert (edges <= np.quantile(baseline, np.arange(1, 10) / 10 + 0.001)).all()
        for sample, counts in ((baseline, bins["n_base"]), (live, bins["n_live"])):
            assert list(counts) == list(
                np.bincount(np.searchsorted(edges, sample, "right"), minlength=10)
            )
