"""A toxicity classifier trained with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions an identity group, so a naive classifier learns to flag any mention of that group. Here
every labelled sentence with an identity term is paired with copies in which the terms are swapped, and training
penalises the difference between their scores.

The model is linear in words and word stems, so a pair's logit difference ``d`` is the margin of the difference of its
feature vectors. Training on that vector with both labels gives the loss ``log(1 + e^d) + log(1 + e^-d)``, a smooth
approximation of ``|d|``. Ordinary weighted logistic regression thus minimises the label loss and the penalty together.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    explode,
    expr,
    lower,
    sequence,
    split,
    sqrt,
    udf,
)

from lossline.llm.arrays import unique_per_segment, to_list_array, segment_ids
from lossline.llm.corpus import sample_labels, deduplicate_by_id
from lossline.llm.linear import VECTOR_TYPE, ModelSpec, fit_logistic
from lossline.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    block_slices,
    sliding_uint64,
    iter_text_blocks,
)
from lossline.runtime import files
from lossline.runtime.bounded import collect_bounded
from lossline.runtime.parallel import ensure_parallelism
from lossline.runtime.scratch import stage

# Identity terms. Terms in the same tuple are swapped with each other to generate counterfactuals.
IDENTITY_GROUPS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "straight", "lesbian", "bisexual", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrants", "citizens", "refugees"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
THRESHOLD = 0.7
STEM_BYTES = (4, 5, 6, 7)
UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
SENTENCE_END_PATTERN = r"[.!?\n]+"
MIN_TOXIC_TEXTS = 3
MAX_TERMS = 2_000_000
# Long texts have so many passages that any term correlated with toxicity by chance would cause false positives.
SIGNIFICANCE_Z_SCORE = 4.0
PASSAGE_WORDS = 128


def _extract_terms(texts: pa.Array) -> tuple[TokenizedTexts, list[np.ndarray]]:
    """Return the tokenized texts and each word's hash and prefix stems. A stem is 0 if the word is too short."""
    words = TokenizedTexts.split(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, UNICODE_PUNCTUATION_PATTERN, " ")
        ),
        PUNCTUATION_TRANSLATION,
    )
    prefixes = sliding_uint64(words.data)[words.starts]
    return words, [
        words.hashes(),
        *(
            np.where(words.sizes > n, prefixes & ((1 << 8 * n) - 1), 0)
            for n in STEM_BYTES
        ),
    ]


def _scale_term_frequency(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Scale term counts to [0, 1], saturating at two occurrences in short texts and at more in long ones."""
    return np.minimum(1, counts / np.maximum(2, n_words**0.75 / 16))


def _find_term_occurrences(vocabulary: pd.Index, texts: pa.Array) -> np.ndarray:
    """Return the text index, text word count, word position and term index of each vocabulary term occurrence."""
    words, term_arrays = _extract_terms(texts)
    term_indices = np.array(
        [vocabulary.get_indexer(terms) for terms in term_arrays], np.int32
    )
    term_types, word_indices = np.nonzero(term_indices >= 0)
    text_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
    return np.array(
        [
            text_indices,
            words.counts[text_indices],
            word_indices - words.bounds[text_indices],
            term_indices[term_types, word_indices],
        ]
    )


def _extract_features(vocabulary: pd.Index, texts: pa.Array) -> pd.Series:
    """Return scaled frequencies of vocabulary terms, indexed by ``text * (len(vocabulary) + 1) + term + 1``."""
    text_indices, n_words, _, term_indices = _find_term_occurrences(vocabulary, texts)
    flat_indices, first_indices, counts = np.unique(
        text_indices * (len(vocabulary) + 1) + term_indices + 1,
        True,
        return_counts=True,
    )
    return pd.Series(
        _scale_term_frequency(counts, n_words[first_indices]), flat_indices
    )


def _max_log_odds_contribution(
    vocabulary: pd.Index, weights: np.ndarray, passage_words: int, texts: pa.Array
) -> np.ndarray:
    """Return each text's maximum log-odds contribution over the full text and its passages.

    ``weights[0]`` applies to full texts and ``weights[1]`` to passages.
    """
    occurrences, max_contributions = _find_term_occurrences(vocabulary, texts), np.full(
        len(texts), np.nan
    )

    def update_max_contributions(
        occurrences: np.ndarray, weights: np.ndarray, window_size: int, offset: int
    ) -> None:
        text_indices, n_words, positions, term_indices = occurrences
        passage_ids = np.unique(
            text_indices << 32 | (positions + offset) // window_size,
            return_inverse=True,
        )[1]
        _, first_indices, counts = np.unique(
            passage_ids * len(weights) + term_indices, True, return_counts=True
        )
        contributions = weights[term_indices[first_indices]] * _scale_term_frequency(
            counts, np.minimum(n_words[first_indices], window_size)
        )
        np.fmax.at(
            max_contributions,
            text_indices,
            np.bincount(passage_ids[first_indices], contributions)[passage_ids],
        )

    update_max_contributions(occurrences, weights[0], occurrences[1].max(initial=1), 0)
    while (occurrences := occurrences[:, occurrences[1] > passage_words]).size:
        for offset in (0, passage_words // 2):
            update_max_contributions(occurrences, weights[1], passage_words, offset)
        passage_words *= 2
    return np.nan_to_num(max_contributions)


def _compute_term_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words, term_arrays = _extract_terms(block["text"])
        for terms in term_arrays:
            terms, counts, offsets = unique_per_segment(terms, words.bounds)
            text_indices = segment_ids(np.diff(offsets))
            frequencies, labels = (
                _scale_term_frequency(counts, words.counts[text_indices]),
                block["label"].to_numpy()[text_indices],
            )
            codes, unique_terms = pd.factorize(terms)
            sums = [
                np.bincount(codes, weights, len(unique_terms))
                for weights in (labels, labels * frequencies, frequencies)
            ]
            yield pa.record_batch(
                [unique_terms, *(s.astype(float) for s in sums)],
                ["term", "n_toxic", "toxic", "total"],
            )


def _select_toxic_terms(
    examples: DataFrame, n_examples: int, n_toxic: int
) -> dict[int, bool]:
    """Select all terms that correlate with toxicity and occur in at least ``MIN_TOXIC_TEXTS`` toxic texts.

    Returns a mapping from each term to whether its correlation is statistically significant.
    """
    toxic_rate = n_toxic / n_examples
    min_association = math.log(n_examples) / 10
    partial_stats = examples.mapInArrow(
        _compute_term_stats, "term bigint, n_toxic double, toxic double, total double"
    )
    term_stats = (
        partial_stats.where("term != 0")
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in partial_stats.columns[1:]])
    )
    association = (col("toxic") - toxic_rate * col("total")) / sqrt(col("total") + 1)
    toxic_terms = term_stats.where(
        (col("n_toxic") >= MIN_TOXIC_TEXTS) & (association > min_association)
    )
    toxic_terms = toxic_terms.where(
        col("toxic") >= math.sqrt(toxic_rate) * col("total")
    )
    is_significant = association > SIGNIFICANCE_Z_SCORE * math.sqrt(
        toxic_rate * (1 - toxic_rate)
    )
    return dict(
        sorted(
            zip(
                *collect_bounded(toxic_terms.select("term", is_significant), MAX_TERMS)
                .to_pydict()
                .values()
            )
        )
    )


def counterfactual_pairs(
    examples: DataFrame, groups: Sequence[Sequence[str]], n_swaps: int = 2
) -> DataFrame:
    """Generate up to ``n_swaps`` counterfactuals for each distinct sentence that contains an identity term.

    Returns the sentence (``text``), its counterfactual (``swapped``) and the sentence's frequency (``count``).
    """
    term_lookup = {
        term: (group, index) for group in groups for index, term in enumerate(group)
    }
    pattern = rf"\b(?:{'|'.join(map(re.escape, term_lookup))})\b"

    def swap_identity_terms(sentence: str, step: int) -> str:
        def get_replacement(match: re.Match) -> str:
            group, index = term_lookup[match[0]]
            return group[(index + 1 + step % (len(group) - 1)) % len(group)]

        return re.sub(pattern, get_replacement, sentence)

    sentences = examples.select(
        explode(split(lower("text"), SENTENCE_END_PATTERN)).alias("text")
    )
    identity_sentences = (
        sentences.where(col("text").rlike(pattern)).groupBy("text").count()
    )
    with_steps = identity_sentences.withColumn(
        "step", explode(sequence(crc32("text"), crc32("text") + n_swaps - 1))
    )
    swapped = udf(swap_identity_terms, "string", useArrow=True)("text", "step")
    return with_steps.select("text", swapped.alias("swapped"), "count").distinct()


def _build_feature_vectors(
    terms: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build sparse vectors of ``text`` features minus ``swapped`` features. Only unpaired rows get a bias feature."""
    vocabulary = pd.Index(terms, np.int64)
    stride = len(terms) + 1
    for block in iter_text_blocks(batches):
        bias = pd.Series(1.0, np.flatnonzero(block["swapped"].is_null()) * stride)
        parts = [
            bias,
            _extract_features(vocabulary, block["text"]),
            -_extract_features(vocabulary, block["swapped"]),
        ]
        features = pd.concat(parts).groupby(level=0).sum()
        features = features[features != 0]
        rows, indices = np.divmod(features.index.to_numpy(), stride)
        offsets = np.searchsorted(rows, np.arange(len(block) + 1))
        vectors = {
            "indices": to_list_array(indices.astype(np.int32), offsets),
            "values": to_list_array(features.to_numpy(), offsets),
        }
        yield block.select(["label", "weight"]).append_column(
            "features", pa.record_batch(vectors).to_struct_array()
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over hashed ``terms``. ``are_sure`` flags the statistically significant terms."""

    terms: list[int]
    are_sure: list[bool]
    weights: list[float]
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        pairing_weight: float = 4.0,
        identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
        ridge: float = 0.003,
    ) -> ToxicityModel:
        """Train on at most ``max_examples`` documents whose ``labels.toxic`` is 0 or 1.

        Examples are deduplicated and null text is treated as empty. The features are all words and stems that are
        predictive in the sample; other columns are ignored. A counterfactual pair has ``pairing_weight`` times the
        weight of a labelled text. If either class is missing or no term is predictive, the model always predicts the
        smoothed toxic rate, which is 0.5 when there are no labels, as with empty input.
        """
        sample = docs.select("doc_id", "text").join(
            sample_labels(docs, labels, "toxic", max_examples), "doc_id"
        )
        texts = deduplicate_by_id(sample).selectExpr(
            "coalesce(string(text), '') AS text", "label"
        )
        examples = ensure_parallelism(stage(texts.distinct()))
        n_examples, n_toxic = examples.selectExpr(
            "count(*)", "coalesce(sum(label), 0)"
        ).first()
        term_significance = (
            _select_toxic_terms(examples, n_examples, n_toxic)
            if 0 < n_toxic < n_examples
            else {}
        )
        if not (terms := list(term_significance)):
            return cls([], [], [], math.log((n_toxic + 1) / (n_examples - n_toxic + 1)))

        training_df = examples.selectExpr(
            "text", "string(NULL) AS swapped", "label", "1D AS weight"
        )
        if pairing_weight and identity_groups:
            pairs = counterfactual_pairs(examples, identity_groups)
            weight_expr = f"count * double({pairing_weight / 2})"
            training_df = training_df.union(
                pairs.selectExpr(
                    "text", "swapped", "explode(array(0D, 1D))", weight_expr
                )
            )
        vectors = training_df.mapInArrow(
            partial(_build_feature_vectors, terms),
            f"label double, weight double, features {VECTOR_TYPE}",
        )
        # Pairs that swap the same terms have identical vectors, so aggregating them keeps the training set small.
        aggregated = vectors.groupBy("features", "label").agg(
            expr("sum(weight) AS weight"), expr("'toxic' AS model")
        )
        bias, *weights = fit_logistic(
            aggregated, {"toxic": ModelSpec(len(terms) + 1, ridge)}
        )["toxic"]
        return cls(terms, list(term_significance.values()), weights, bias)

    def score(
        self, text: Column | str = "text", passage_words: int = PASSAGE_WORDS
    ) -> Column:
        """Return the probability that a text is toxic. Null or empty text is scored by the bias alone.

        In a text of ``n`` words, a term saturates at max(2, n^0.75 / 16) occurrences, so a few mentions do not flag a
        long document. To keep benign content from diluting abuse, the score is the maximum over the full text and its
        half-overlapping passages of ``passage_words`` words, twice as many, and so on. Only statistically significant
        terms can raise a passage's score.
        """
        weights = np.array(
            [
                self.weights,
                np.where(self.are_sure, self.weights, np.minimum(self.weights, 0)),
            ]
        )
        max_contribution = partial(
            _max_log_odds_contribution,
            pd.Index(self.terms, np.int64),
            weights,
            passage_words,
        )
        bias = self.bias

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = bias + np.concatenate(
                [max_contribution(texts[block]) for block in block_slices(texts)]
            )
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return toxicity(text)

    def save(self, spark: SparkSession, path: str) -> None:
        files.create_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls(**json.loads(files.read_text(spark, path)))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Fit a model on ``labels`` and keep the rows that score below ``threshold``, with all columns unchanged.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Empty input gives empty output.
    """
    return docs.where(
        ToxicityModel.fit(docs, labels).score(col("text").cast("string")) < threshold
    )
