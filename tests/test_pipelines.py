from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder

from lossline.jobs.pipelines import score_with_pipeline
from lossline.ml.pipeline import FraudEvaluator, build_fraud_pipeline
from lossline.ml.stages import PenalisedLogistic
from lossline.plans import models
from lossline.plans import shared_sql as sql
from lossline.settings import NUMERIC_FEATURES, CATEGORICAL_FEATURES
from lossline.sources.schemas import MissingColumnsError
from tests.helpers import column, score_log, total_shuffle_bytes, transactions


@pytest.fixture(scope="module")
def purchases(spark):
    rng = np.random.default_rng(5)
    amounts = rng.lognormal(3, 1, 400)
    categories = rng.choice(["market", "travel", None], 400)
    labels = [
        None if n % 10 == 0 else int(amt * rng.lognormal(0, 0.3) > 60)
        for n, amt in enumerate(amounts)
    ]
    indexed_rows = enumerate(zip(amounts, categories, labels))
    return transactions(
        spark,
        [
            {"cc_num": n % 50, "amt": a, "category": c, "is_fraud": y}
            for n, (a, c, y) in indexed_rows
        ],
    )


def compute_reference_scores(train_pdf, test_pdf):
    """Fit a class-balanced, L2-regularised logistic regression with Newton's method and score ``test_pdf``."""
    numeric_pdf = train_pdf[list(NUMERIC_FEATURES)].astype(float)

    def build_design_matrix(pdf):
        scaled = (
            (pdf[numeric_pdf.columns].astype(float) - numeric_pdf.mean())
            / numeric_pdf.std(ddof=0).replace(0, 1)
        ).fillna(0)
        one_hot = [
            pdf[name] == level
            for name in CATEGORICAL_FEATURES
            for level in train_pdf[name].dropna().unique()
        ]
        return np.column_stack([np.ones(len(pdf)), scaled, *one_hot]).astype(float)

    x = build_design_matrix(train_pdf)
    y = train_pdf.is_fraud.to_numpy(int)
    weights = len(y) / (2 * np.bincount(y))[y]
    penalty = np.arange(x.shape[1]) > 0
    coefficients = np.zeros(x.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x @ coefficients))
        hessian = (x.T * weights * probabilities * (1 - probabilities)) @ x + np.diag(
            penalty
        )
        coefficients -= np.linalg.solve(
            hessian, x.T @ (weights * (probabilities - y)) + penalty * coefficients
        )
    return 1 / (1 + np.exp(-build_design_matrix(test_pdf) @ coefficients))


def test_out_of_fold_and_test_scores_match_reference(spark, data_dir, duck):
    row_index_sql = (
        "row_number() OVER (PARTITION BY is_fraud ORDER BY unix_time, row_seq) - 1"
    )
    train_sql = f"""(SELECT *, 3 * ({row_index_sql}) // count(*) OVER (PARTITION BY is_fraud) AS fold FROM {sql.TRAIN_TEST_SPLIT}
                    WHERE split = 'train' AND is_fraud IN (0, 1))"""
    cv_splits = [
        (
            f"(FROM {train_sql} WHERE fold <> {n})",
            f"(FROM {train_sql} WHERE fold = {n})",
        )
        for n in range(3)
    ]
    scored_pdfs = []
    for split_queries in [
        *cv_splits,
        (
            train_sql,
            f"(SELECT *, NULL::BIGINT AS fold FROM {sql.TRAIN_TEST_SPLIT} WHERE split = 'test')",
        ),
    ]:
        feature_queries = (
            sql.with_amount_zscores(
                sql.with_row_features(sql.with_card_activity(query)), split_queries[0]
            )
            for query in split_queries
        )
        train_pdf, test_pdf = (
            duck.sql(f"FROM {query}").df() for query in feature_queries
        )
        scored_pdfs.append(
            test_pdf.assign(score=compute_reference_scores(train_pdf, test_pdf))
        )
    actual_pdf = (
        models.packaged_model_run(spark, data_dir).toPandas().sort_values("row_seq")
    )
    expected_pdf = pd.concat(
        [pdf[actual_pdf.columns].astype(float) for pdf in scored_pdfs]
    ).sort_values("row_seq")
    for name in actual_pdf.columns:
        np.testing.assert_allclose(
            actual_pdf[name],
            expected_pdf[name],
            atol=1e-3 if name == "score" else 1e-9,
            err_msg=name,
        )


def test_cross_validator_tunes_saves_and_loads_pipeline(spark, purchases, tmp_path):
    classifier = PenalisedLogistic()
    param_grid = ParamGridBuilder().addGrid(classifier.strength, [1e6, 1.0]).build()
    cv_kwargs = {
        "estimator": build_fraud_pipeline(classifier),
        "estimatorParamMaps": param_grid,
        "evaluator": FraudEvaluator(),
    }
    CrossValidator(**cv_kwargs, numFolds=2, parallelism=2, seed=1).fit(purchases).save(
        f"{tmp_path}/tuned"
    )
    cv_model = CrossValidatorModel.load(f"{tmp_path}/tuned")
    assert (
        cv_model.avgMetrics[0] != cv_model.avgMetrics[1]
        and min(cv_model.avgMetrics) > 0.6
    )
    assert (
        FraudEvaluator(metricName="roc_auc").evaluate(cv_model.transform(purchases))
        > 0.9
    )


def test_missing_columns_raise_and_single_class_fit_gives_null_scores(purchases):
    with pytest.raises(MissingColumnsError, match="merch_lat, amt, dob"):
        build_fraud_pipeline().fit(purchases.drop("amt", "dob", "merch_lat"))
    model = build_fraud_pipeline().fit(purchases.where("is_fraud = 0"))
    assert set(column(model.transform(purchases), "score")) == {None}
    with pytest.raises(MissingColumnsError, match="cc_num, state"):
        model.transform(purchases.drop("state", "cc_num"))


def test_evaluator_computes_average_precision_and_dollars_saved(spark):
    labelled_scores = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (None, 0.9), (1, None)]
    scored_df = score_log(
        spark, [{"is_fraud": label, "score": score} for label, score in labelled_scores]
    )
    assert FraudEvaluator().evaluate(scored_df) == pytest.approx((1 + 2 / 3) / 2)
    assert (
        FraudEvaluator(metricName="dollars_saved", reviewCost=10).evaluate(scored_df)
        == 200 - 30
    )
    assert FraudEvaluator().evaluate(scored_df.where("is_fraud = 0")) == 0


def test_fit_shuffles_rows_only_for_card_history(spark):
    df = transactions(
        spark,
        [
            {"cc_num": n % 97, "amt": n / 7, "is_fraud": int(n % 9 == 0)}
            for n in range(5000)
        ],
    )
    bytes_before_fit = total_shuffle_bytes(spark)
    model = build_fraud_pipeline().fit(df)
    bytes_after_fit = total_shuffle_bytes(spark)
    model.transform(df).write.format("noop").mode("append").save()
    assert (
        0
        < bytes_after_fit - bytes_before_fit
        < 1.25 * (total_shuffle_bytes(spark) - bytes_after_fit)
    )
