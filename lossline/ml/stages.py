"""Spark ML estimators and models that turn raw transactions into a fraud score.

Fitted state is stored in params, so the models work with Spark's built-in persistence and tuning tools.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from lossline.functions.numeric import finite_or_null
from lossline.models.inputs import MAX_MODEL_TERMS, ModelInputs, solver_task_count
from lossline.models.logistic import L2_STRENGTH, MAX_ITERATIONS
from lossline.operators.encoding import Scale, fit_scales, standardise
from lossline.operators.features import (
    FEATURE_INPUTS,
    AmountStats,
    category_amount_stats,
    with_features,
    with_stateless_features,
)
from lossline.operators.folds import ClassCounts
from lossline.runtime.bounded import from_records, collect_records
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import COMPACT_CODEC, scratch_scope, stage
from lossline.settings import NUMERIC_FEATURES, CATEGORICAL_FEATURES
from lossline.sources.schemas import require_columns

TOLERANCE = 1e-9

_STATS_SCHEMA = "scope string, category string, mean_amt double, std_amt double"


def _param(name: str, doc: str, type_converter: Any = TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class PersistableParams(DefaultParamsReadable, DefaultParamsWritable):
    """Mixin that sets params from keyword arguments, falls back to ``DEFAULTS``, and supports save and load."""

    DEFAULTS: dict[str, Any] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**params)


class TransactionFeatures(PersistableParams, Estimator):
    """Fits the per-category amount statistics needed to compute the 13 model features."""

    def _fit(self, transactions: DataFrame) -> TransactionFeaturesModel:
        validated_df = require_columns(
            transactions, ["row_seq", *FEATURE_INPUTS], "The table to fit on"
        )
        return TransactionFeaturesModel(
            stats=collect_records(category_amount_stats(validated_df), MAX_MODEL_TERMS)
        )


class TransactionFeaturesModel(PersistableParams, Model):
    """Adds the 13 model features. Card history comes from the input DataFrame; streaming rows have no history."""

    stats = _param(
        "stats", "mean and deviation of the amounts, per category and overall"
    )

    def _transform(self, transactions: DataFrame) -> DataFrame:
        stats = AmountStats.from_table(
            from_records(
                transactions.sparkSession, self.getOrDefault("stats"), _STATS_SCHEMA
            )
        )
        if transactions.isStreaming:
            return with_stateless_features(
                require_columns(transactions, FEATURE_INPUTS, "The stream"), stats
            )
        return with_features(
            require_columns(
                transactions, ["row_seq", *FEATURE_INPUTS], "The table to score"
            ),
            stats,
        )


class FeatureEncoder(PersistableParams, Estimator):
    """Fits the mean and population standard deviation of numeric columns, and the levels of categorical columns."""

    numericCols = _param(
        "numericCols", "the columns to standardise", TypeConverters.toListString
    )
    textCols = _param(
        "textCols", "the columns to encode as indicators", TypeConverters.toListString
    )
    DEFAULTS = {"numericCols": NUMERIC_FEATURES, "textCols": CATEGORICAL_FEATURES}

    def _fit(self, df: DataFrame) -> FeatureEncoderModel:
        numeric_cols = self.getOrDefault("numericCols")
        categorical_cols = self.getOrDefault("textCols")
        tasks = (
            lambda: fit_scales(df, numeric_cols),
            lambda: ModelInputs.fit(df, numeric_cols, categorical_cols).levels,
        )
        scales, levels = run_concurrently(df.sparkSession, *tasks)
        return FeatureEncoderModel(scales=scales, levels=levels)


class FeatureEncoderModel(PersistableParams, Model):
    """Adds the ``features`` vector: standardised numeric columns followed by one-hot encoded categorical columns.

    Missing numeric values are imputed with 0, and unseen levels are encoded as all zeros.
    """

    scales = _param("scales", "each numeric column's mean and deviation")
    levels = _param("levels", "each text column's levels")

    def _transform(self, df: DataFrame) -> DataFrame:
        fitted_scales = self.getOrDefault("scales")
        scales = {
            f"_scaled_{name}": Scale(*scale) for name, scale in fitted_scales.items()
        }
        cleaned_df = df.withColumns(
            dict(zip(scales, map(finite_or_null, fitted_scales)))
        )
        scaled_df = standardise(cleaned_df, scales).fillna(0.0, list(scales))
        return (
            ModelInputs(list(scales), self.getOrDefault("levels"))
            .with_vector(scaled_df)
            .drop(*scales)
        )


class ClassWeights(PersistableParams, Estimator):
    """Counts the rows in each ``is_fraud`` class."""

    def _fit(self, df: DataFrame) -> ClassWeightsModel:
        return ClassWeightsModel(
            counts=ClassCounts.of(
                require_columns(df, ["is_fraud"], "The table to fit on")
            )
        )


class ClassWeightsModel(PersistableParams, Model):
    """Adds ``label`` and a class-balancing ``weight``, which is 0 for unlabelled rows.

    A DataFrame without ``is_fraud`` is returned unchanged, so scoring does not require labels.
    """

    counts = _param("counts", "the numbers of legitimate rows and of frauds")

    def _transform(self, df: DataFrame) -> DataFrame:
        if "is_fraud" not in df.columns:
            return df
        class_counts = ClassCounts(*self.getOrDefault("counts"))
        is_known_label = col("is_fraud").isin(
            [label for label, count in enumerate(class_counts) if count]
        )
        weight = when(is_known_label, class_counts.balanced_weight()).otherwise(0.0)
        return df.withColumns(
            {"label": expr("double(is_fraud <=> 1)"), "weight": weight}
        )


class PenalisedLogistic(PersistableParams, Estimator):
    """Minimises the weighted *sum* of log losses plus ``strength`` times half the coefficients' squared L2 norm.

    MLlib regularises against the mean loss, so ``regParam`` would have to vary with fold size. If either class is
    missing, fitting returns a pass-through transformer that adds no ``probability`` column.
    """

    strength = _param(
        "strength", "the weight of the L2 penalty", TypeConverters.toFloat
    )
    DEFAULTS = {"strength": L2_STRENGTH}

    def _fit(self, df: DataFrame) -> Transformer:
        with scratch_scope(df.sparkSession):
            train_df = stage(
                df.where("weight > 0").select("row_seq", "features", "label", "weight"),
                COMPACT_CODEC,
            )
            total_weight, has_both_classes = train_df.selectExpr(
                "sum(weight)", "min(label) < max(label)"
            ).first()
            if not has_both_classes:
                return SQLTransformer(statement="SELECT * FROM __THIS__")
            reg_params = {
                "regParam": self.getOrDefault("strength") / total_weight,
                "standardization": False,
            }
            estimator = LogisticRegression(
                weightCol="weight", tol=TOLERANCE, maxIter=MAX_ITERATIONS, **reg_params
            )
            # Avoid a shuffle here: MLlib plans its input four times and would rerun it each time.
            return estimator.fit(
                train_df.coalesce(solver_task_count(train_df)).sortWithinPartitions(
                    "row_seq"
                )
            )


class FraudScore(PersistableParams, Transformer):
    """Adds ``score``, the predicted fraud probability (null if unavailable), and drops intermediate columns."""

    def _transform(self, df: DataFrame) -> DataFrame:
        score = (
            vector_to_array(col("probability"))[1]
            if "probability" in df.columns
            else expr("double(NULL)")
        )
        intermediate_cols = [
            "features",
            "label",
            "weight",
            "rawPrediction",
            "probability",
            "prediction",
        ]
        return df.withColumn("score", score).drop(*intermediate_cols)
