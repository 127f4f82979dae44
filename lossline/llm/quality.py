"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses the text content and the other uses the page metadata (:mod:`lossline.llm.quality_views`).
In each round, each scores all unlabelled documents, and its most confident predictions become pseudo-labels for the
other. Both are then calibrated on a holdout set and combined by a weighted average of their log odds, with more
weight on the view that has the lower holdout error.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lossline.llm.corpus import sample_labels, deduplicate_by_id, exclude_documents
from lossline.llm.lexicon import Lexicon, fit_lexicon
from lossline.llm.linear import ModelSpec, fit_logistic, margin
from lossline.llm.quality_views import N_FEATURES, with_feature_views
from lossline.models.trees import probability
from lossline.runtime import files
from lossline.runtime.bounded import broadcast_if_small, from_records, collect_records
from lossline.runtime.parallel import ensure_parallelism
from lossline.runtime.scratch import stage

VIEWS = ("content", "metadata")
THRESHOLD = 0.5
MODEL_SPECS = {
    "content": ModelSpec(N_FEATURES["content"], ridge=0.005),
    "metadata": ModelSpec(N_FEATURES["metadata"], ridge=1.0),
}
CALIBRATION_SPECS = dict.fromkeys(VIEWS, ModelSpec(2, ridge=0.0))
PSEUDO_LABEL_WEIGHT = 0.25
CONFIDENCE_BINS = 256
CALIBRATION_FOLDS = 4
ANCHOR_MARGINS, ANCHOR_WEIGHT = (-2.0, 2.0), 10.0
PRIOR_ERROR = 0.25

Weights = dict[str, list[float]]


def _build_training_examples(
    featurized: DataFrame, labels: DataFrame, weight: float
) -> DataFrame:
    """Build an example for each non-teacher view from a bounded table of ``doc_id``, ``teacher`` and ``label``."""
    id_columns = ["doc_id", "teacher", "label"]
    per_view = featurized.join(labels, "doc_id").unpivot(
        id_columns, list(VIEWS), "model", "features"
    )
    grouped = per_view.where("model != teacher").groupBy(
        "doc_id", "model", expr("double(label) AS label")
    )
    return stage(
        grouped.agg(F.max("features").alias("features"), lit(weight).alias("weight"))
    )


def _calibrate_weights(
    weights: Weights, holdout: DataFrame
) -> tuple[Weights, dict[str, float]]:
    """Return the weights with Platt scaling applied, and each view's sum of squared errors on the holdout set.

    Two perfectly calibrated synthetic points per view regularize the scaling when the holdout set is small.
    """

    def compute_margins(weights: Weights) -> Column:
        return coalesce(
            *[
                when(col("model") == view, margin(col("features"), weights[view]))
                for view in VIEWS
            ]
        )

    points = holdout.select(
        "model", compute_margins(weights).alias("margin"), "label", "weight"
    )
    anchors = [
        {
            "model": view,
            "margin": logit,
            "label": 1 / (1 + math.exp(-logit)),
            "weight": ANCHOR_WEIGHT,
        }
        for view, logit in product(VIEWS, ANCHOR_MARGINS)
    ]
    points = points.union(from_records(holdout.sparkSession, anchors, points.schema))
    features = expr("struct(array(0, 1) AS indices, array(1D, margin) AS values)")
    calibrated = {
        view: [
            intercept + slope * weights[view][0],
            *(slope * weight for weight in weights[view][1:]),
        ]
        for view, (intercept, slope) in fit_logistic(
            points.withColumn("features", features), CALIBRATION_SPECS
        ).items()
    }
    errors = holdout.groupBy("model").agg(
        F.sum((probability(compute_margins(calibrated)) - col("label")) ** 2)
    )
    return calibrated, dict.fromkeys(VIEWS, 0.0) | dict(errors.collect())


def _find_confidence_cutoff(histogram: list[dict], quota: int) -> float:
    """Return the cutoff on confidence level plus a uniform tie-breaker that selects about ``quota`` predictions."""
    for entry in sorted(histogram, key=itemgetter("level"), reverse=True):
        if entry["count"] >= quota:
            return entry["level"] + 1 - quota / entry["count"]
        quota -= entry["count"]
    return 0.0


def _select_pseudo_labels(
    unlabelled: DataFrame,
    weights: Weights,
    quotas: Sequence[int],
    min_confidence: float,
) -> DataFrame:
    """Select each view's most confident (``doc_id``, ``teacher``, ``label``) rows, about ``quotas[label]`` per label.

    Cutoffs come from a global confidence histogram, which avoids collecting the candidates in a single task.
    """
    margins = unlabelled.select(
        "doc_id", *[margin(col(view), weights[view]).alias(view) for view in VIEWS]
    )
    predictions = stage(margins).unpivot("doc_id", list(VIEWS), "teacher", "margin")
    predictions = predictions.where(
        probability(F.abs("margin")) >= min_confidence
    ).selectExpr(
        "doc_id",
        "teacher",
        "int(margin > 0) AS label",
        f"floor({CONFIDENCE_BINS} * ln(1 + abs(margin))) AS level",
    )
    histogram = collect_records(
        predictions.groupBy("teacher", "label", "level").count()
    )
    confidence_score = expr("level + pmod(xxhash64(doc_id, teacher), 1e12) / 1e12")
    is_selected = lit(False)
    for view, (label, quota) in product(VIEWS, enumerate(quotas)):
        cutoff = _find_confidence_cutoff(
            [
                entry
                for entry in histogram
                if (entry["teacher"], entry["label"]) == (view, label)
            ],
            quota,
        )
        is_selected |= (
            (col("teacher") == view)
            & (col("label") == label)
            & (confidence_score >= cutoff)
        )
    return broadcast_if_small(predictions.where(is_selected).drop("level").distinct())


@dataclass(frozen=True)
class QualityModel:
    """Fitted model: each view's calibrated ``weights`` and ensemble ``share``, plus a lexicon of predictive words."""

    weights: Weights
    share: dict[str, float]
    metadata_columns: Sequence[str]
    lexicon: Lexicon
    n_pseudo_labels: int = 0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        metadata_columns: Sequence[str] = ("source", "lang"),
        max_examples: int = 20_000,
        exchanges: int = 2,
        growth: float = 0.5,
        confidence: float = 0.95,
    ) -> QualityModel:
        """Fit on up to ``max_examples`` documents with ``labels.quality`` of 0 or 1, treating the rest as unlabelled.

        A quarter of the labels is held out for calibration. In each of the ``exchanges`` co-training rounds, each
        view pseudo-labels about ``growth`` times as many documents as the labelled training set, with the same class
        ratio. Only predictions with a probability of at least ``confidence`` qualify, and ties are broken by a hash
        of the id. Documents with no words or a null id are ignored, and duplicate rows count once. If either class
        is missing from the training set, both views fall back to the smoothed class prior.
        """
        sample = sample_labels(docs, labels, "quality", max_examples)
        is_holdout = (
            pmod(xxhash64("doc_id", lit("calibration")), lit(CALIBRATION_FOLDS)) == 0
        )
        lexicon = fit_lexicon(
            deduplicate_by_id(
                docs.select("doc_id", "text").join(sample.where(~is_holdout), "doc_id")
            )
        )
        views = with_feature_views(ensure_parallelism(docs), metadata_columns, lexicon)
        featurized = stage(views.select("row.doc_id", "has_words", *VIEWS)).where(
            "has_words AND doc_id IS NOT NULL"
        )
        labelled = _build_training_examples(
            featurized, sample.withColumn("teacher", lit("labels")), 1.0
        )
        examples = labelled.where(~is_holdout)
        count_exprs = ["count_if(label = 0)", "count_if(label = 1)"]
        n_negative, n_positive = (
            examples.where("model = 'content'").selectExpr(*count_exprs).first()
        )
        if not n_negative or not n_positive:
            prior = {
                view: [math.log((n_positive + 1) / (n_negative + 1))]
                + [0.0] * (N_FEATURES[view] - 1)
                for view in VIEWS
            }
            return cls(prior, dict.fromkeys(VIEWS, 0.5), metadata_columns, lexicon)

        unlabelled = exclude_documents(featurized, sample)
        quotas = [math.ceil(growth * count) for count in (n_negative, n_positive)]
        for _ in range(exchanges):
            pseudo_labels = _select_pseudo_labels(
                unlabelled, fit_logistic(examples, MODEL_SPECS), quotas, confidence
            )
            examples = examples.union(
                _build_training_examples(featurized, pseudo_labels, PSEUDO_LABEL_WEIGHT)
            )
            unlabelled = exclude_documents(unlabelled, pseudo_labels)

        weights, errors = _calibrate_weights(
            fit_logistic(examples, MODEL_SPECS), labelled.where(is_holdout)
        )
        inverse_errors = {view: 1 / (PRIOR_ERROR + errors[view]) for view in VIEWS}
        ensemble_weights = {
            view: inverse_errors[view] / sum(inverse_errors.values()) for view in VIEWS
        }
        return cls(
            weights,
            ensemble_weights,
            metadata_columns,
            lexicon,
            examples.count() - len(VIEWS) * (n_negative + n_positive),
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        log_odds = [margin(col(view), self.weights[view]).alias(view) for view in VIEWS]
        margins = with_feature_views(docs, self.metadata_columns, self.lexicon).select(
            "row", "has_words", *log_odds
        )
        columns = {f"{view}_score": col(view) for view in VIEWS}
        columns["score"] = sum(self.share[view] * col(view) for view in VIEWS)
        scores = [
            when(margins.has_words, probability(logit)).otherwise(0.0).alias(name)
            for name, logit in columns.items()
        ]
        # Use a generator to block predicate pushdown, which would recompute the scores in downstream filters.
        return margins.select("row", inline(array(struct(*scores))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``content_score``, ``metadata_score`` and the combined ``score`` for every row.

        Scores range from 0 to 1, and higher is better. Null or blank text scores 0, and null metadata is treated as
        unknown. Duplicate rows get the same scores, texts are never truncated, other columns are ignored, and empty
        input returns no rows.
        """
        return self._scored(ensure_parallelism(docs)).select(
            "row.doc_id", "content_score", "metadata_score", "score"
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return self._scored(docs).where(col("score") >= threshold).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        files.create_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        params = json.loads(files.read_text(spark, path))
        return cls(**params | {"lexicon": Lexicon(*params["lexicon"])})
