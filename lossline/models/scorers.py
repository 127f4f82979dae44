"""Scorers that compute fraud probabilities from raw transactions using a tree model, Spark ML pipeline or rule."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lossline.functions.rules import amount_score, heuristic_score
from lossline.models.compiled import with_margin
from lossline.models.trees import TreeEnsemble, probability
from lossline.operators.features import (
    AmountStats,
    with_features,
    with_stateless_features,
)
from lossline.runtime.parallel import run_concurrently
from lossline.sources.outputs import find, require_inputs
from lossline.sources.schemas import require_columns
from lossline.sources.tables import read_table

logger = logging.getLogger(__name__)


class Scorer(Protocol):
    """Adds a ``probability`` column to transactions. Jobs record ``name`` alongside the scored output."""

    name: str

    def score(self, transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Score using card history derived from the input, computed separately for each ``by`` group."""

    def score_alone(self, transactions: DataFrame) -> DataFrame:
        """Score each row statelessly, as if it were its card's first transaction. Supports streaming input."""


@dataclass(frozen=True)
class RuleScorer:
    """Scores each transaction with a column expression over its own fields."""

    name: str
    rule: Callable[[], Column]

    def score(self, transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return self.score_alone(transactions)

    def score_alone(self, transactions: DataFrame) -> DataFrame:
        return transactions.withColumn("probability", self.rule())


HEURISTIC_RULE = RuleScorer("heuristic", heuristic_score)
AMOUNT_RULE = RuleScorer("amount", amount_score)


def load_amount_stats(spark: SparkSession, path: str) -> AmountStats:
    """Load stored category statistics, or fit them on all rows if ``path`` contains transactions."""
    df = read_table(spark, path, ["category"])
    if "scope" in df.columns:
        return AmountStats.from_table(df)
    return AmountStats.fit(require_columns(df, ["amt"], path))


class FeatureScorer(ABC):
    """Base class for scorers that compute model features first. The feature columns are kept in the output."""

    stats: AmountStats

    def score(self, transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return self.score_features(with_features(transactions, self.stats, by))

    def score_alone(self, transactions: DataFrame) -> DataFrame:
        return self.score_features(with_stateless_features(transactions, self.stats))

    @abstractmethod
    def score_features(self, features: DataFrame) -> DataFrame:
        """Add ``probability`` to a DataFrame that already has the feature columns."""


@dataclass(frozen=True)
class StoredModelScorer(FeatureScorer):
    """Scores with boosted trees and the category statistics their features require. Also adds ``margin``."""

    trees: TreeEnsemble
    stats: AmountStats
    name: str = "model"

    @classmethod
    def load(
        cls, spark: SparkSession, model_path: str, stats_path: str
    ) -> StoredModelScorer:
        require_inputs(spark, stored_model=model_path, category_statistics=stats_path)
        loaders = lambda: TreeEnsemble.load(
            spark, model_path
        ), lambda: load_amount_stats(spark, stats_path)
        return cls(*run_concurrently(spark, *loaders))

    def score_features(self, features: DataFrame) -> DataFrame:
        return with_margin(features, self.trees).withColumn(
            "probability", probability("margin")
        )


@dataclass(frozen=True)
class PipelineScorer(FeatureScorer):
    """Scores with any fitted Spark ML classifier or pipeline that reads the 13 feature columns."""

    pipeline: Transformer
    stats: AmountStats
    name: str = "pipeline"

    def score_features(self, features: DataFrame) -> DataFrame:
        fraud_probability = vector_to_array(col("probability"))[1].alias("probability")
        return self.pipeline.transform(features).select(
            *features.columns, fraud_probability
        )


def load_scorer(
    spark: SparkSession,
    model_path: str | None,
    stats_path: str | None,
    fallback: Scorer,
) -> Scorer:
    """Load the stored model, or return ``fallback`` if there is none. Raise if a model exists but fails to load."""
    if model_path is None or find(spark, model_path) is None:
        logger.warning(
            "No stored model at %s; scoring by the '%s' rule.",
            model_path,
            fallback.name,
        )
        return fallback
    if stats_path is None:
        raise ValueError("A stored model needs the path of its category statistics.")
    return StoredModelScorer.load(spark, model_path, stats_path)
