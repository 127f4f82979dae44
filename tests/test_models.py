from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from lossline.models.compiled import with_margin
from lossline.models.inputs import ModelInputs
from lossline.models.scorers import PipelineScorer, StoredModelScorer
from lossline.operators.features import AmountStats, with_features
from lossline.plans import models as model_plans
from lossline.runtime.bounded import from_records
from lossline.sources import schemas
from lossline.sources.tables import load_table, table_path, table_paths
from tests.helpers import INF, NAN, column, physical_plan, table, transactions

SCHEMA = "row_seq bigint, x double, y double, kind string, is_fraud int"


def generate_labeled_rows(n_rows, seed):
    """Generate imbalanced labelled rows, including null, non-finite and rare feature values.

    Fraud probability increases with ``x`` and when ``kind`` is "web"; ``y`` is noise.
    """
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n_rows)
    y = rng.normal(size=n_rows)
    kind = rng.choice(["web", "till", "pump"], n_rows)
    is_fraud = rng.random(n_rows) < 1 / (1 + np.exp(6 - 3 * x - 2 * (kind == "web")))
    rows = [
        {
            "row_seq": 11 * n,
            "x": x[n],
            "y": y[n],
            "kind": str(kind[n]),
            "is_fraud": int(is_fraud[n]),
        }
        for n in range(n_rows)
    ]
    for row, edge_case in zip(
        rows,
        [{"x": None}, {"y": NAN}, {"y": INF}, {"kind": None}, {"kind": f"rare{seed}"}],
    ):
        row.update(edge_case)
    return rows


@pytest.fixture(scope="module")
def training(spark):
    return from_records(
        spark,
        [*generate_labeled_rows(4000, 1), {"row_seq": -1, "x": 0.0, "is_fraud": None}],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def later(spark):
    return from_records(spark, generate_labeled_rows(2000, 2), SCHEMA)


@pytest.fixture(scope="module")
def inputs(training):
    return ModelInputs.fit(training, ["x", "y"], ["kind"])


def collect_scores(model, df):
    return np.array(column(df.withColumn("score", model.score()), "score", "row_seq"))


def assert_save_load_preserves_scores(spark, model, df, path):
    model.save(spark, str(path))
    assert list(collect_scores(type(model).load(spark, str(path)), df)) == list(
        collect_scores(model, df)
    )


def test_balanced_logistic_fit_has_zero_loss_gradient(spark, data_dir):
    coef_by_term = dict(model_plans.balanced_logistic_fit(spark, data_dir).collect())
    pdf = pd.read_parquet(table_path(data_dir, "masked_transactions"))
    pdf = pdf[np.isfinite(pdf).all(axis=1)]
    labels = pdf["class_label"].to_numpy(int)
    features = pdf[list(schemas.MASKED_FEATURES)]
    design_matrix = np.c_[
        (features - features.mean()) / features.std(ddof=0), np.ones(len(pdf))
    ]
    coefficients = np.array(
        [coef_by_term[term] for term in (*schemas.MASKED_FEATURES, "intercept")]
    )
    weighted_residuals = (
        len(pdf)
        / (2 * np.bincount(labels)[labels])
        * (1 / (1 + np.exp(-design_matrix @ coefficients)) - labels)
    )
    assert weighted_residuals @ design_matrix + np.append(
        coefficients[:-1], 0
    ) == pytest.approx(np.zeros(31), abs=1e-8)


def test_pipeline_scorer_scores_with_spark_ml_pipeline(spark):
    df = transactions(spark, [{"amt": 900.0, "is_fraud": 1}] * 3 + [{"amt": 9.0}] * 7)
    stats = AmountStats.fit(df)
    assembler = VectorAssembler(inputCols=["amt_z_by_cat"], outputCol="features")
    stages = [assembler, DecisionTreeClassifier(labelCol="is_fraud")]
    scorer = PipelineScorer(
        Pipeline(stages=stages).fit(with_features(df, stats)), stats
    )
    assert (
        column(scorer.score_alone(df), "probability", "row_seq")
        == [1.0] * 3 + [0.0] * 7
    )


def compute_coalition_value(nodes, row, coalition, node_index=0):
    """Return a stored tree's expected output given only the row's values for the features in ``coalition``."""
    node = nodes[node_index]
    if "leaf" in node:
        return node["leaf"]
    value = row[node["feature"]]
    level = node.get("level")
    if (
        node["feature"] if level is None else f"{node['feature']}={level}"
    ) in coalition:
        matches_split = (
            value == level
            if level is not None
            else value is not None and -INF < value < node["split_at"]
        )
        return compute_coalition_value(
            nodes, row, coalition, node["yes_pos" if matches_split else "no_pos"]
        )
    children = node["yes_pos"], node["no_pos"]
    return (
        sum(
            nodes[child]["cover"]
            * compute_coalition_value(nodes, row, coalition, child)
            for child in children
        )
        / node["cover"]
    )


def test_explain_alerts_returns_top_five_reasons_per_alert(spark, data_dir):
    flagged_df = model_plans.batch_score(spark, data_dir).where("flagged")
    reasons_pdf = (
        model_plans.explain_alerts(spark, data_dir).toPandas().sort_values("place")
    )
    assert set(reasons_pdf["row_seq"]) == set(column(flagged_df, "row_seq"))
    assert (
        (reasons_pdf["contribution"] > 0) == (reasons_pdf["direction"] == "fraud")
    ).all()
    for _, alert_pdf in reasons_pdf.groupby("row_seq"):
        assert (
            list(alert_pdf["place"]) == [1, 2, 3, 4, 5]
            and alert_pdf["contribution"].abs().is_monotonic_decreasing
        )


def test_base_value_and_mean_contributions_sum_to_mean_margin(spark, data_dir):
    report_pdf = (
        model_plans.explanation_report(spark, data_dir).toPandas().sort_values("place")
    )
    margins = column(model_plans.batch_score(spark, data_dir), "margin")
    assert report_pdf["importance"].is_monotonic_decreasing and set(
        report_pdf["n_rows"]
    ) == {len(margins)}
    assert report_pdf["base_value"].iloc[0] + report_pdf[
        "mean_contribution"
    ].sum() == pytest.approx(np.mean(margins))


def test_stored_model_jvm_scoring_matches_numpy(spark, data_dir, monkeypatch):
    model = StoredModelScorer.load(
        spark, *table_paths(data_dir, "model_trees", "card_transactions")
    )
    scored_df = model.score(load_table(spark, data_dir, "holdout_transactions"))
    plan = physical_plan(scored_df)
    filtered_plan = physical_plan(scored_df.where("probability >= 0.3"))
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and filtered_plan.count("_input") == plan.count("_input")
    )
    compiled_margins = column(scored_df, "margin", "row_seq")
    monkeypatch.setattr("lossline.models.compiled.ALWAYS_COMPILED_NODES", 0)
    numpy_scored_df = with_margin(scored_df.drop("margin", "probability"), model.trees)
    assert "Python" in physical_plan(numpy_scored_df)
    assert compiled_margins == pytest.approx(
        column(numpy_scored_df, "margin", "row_seq"), abs=1e-12
    )
