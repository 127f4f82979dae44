"""Two separate feature views of a document: text content and crawl metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, struct

from lossline.llm.arrays import (
    unique_per_segment,
    ngram_hashes,
    to_list_array,
    segment_ids,
    run_sums,
)
from lossline.llm.lexicon import Lexicon
from lossline.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    block_slices,
    to_utf8_bytes,
)

# Each character class contributes one feature: its fraction of the text.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,;:",
    "!?",
    "#$%&*+=@^~",
    "|/\\_",
    "()[]{}<>",
)
WORD_SHAPES, WORD_LEANINGS = 6, 2
N_FEATURES = {
    "content": 1 + len(CHARACTER_CLASSES) + WORD_SHAPES + WORD_LEANINGS,
    "metadata": 4096,
}
# Smoothing terms added to ratio denominators so that very short texts do not get extreme values.
PRIOR_WORDS, PRIOR_BYTES = 8, 48
TEXT_STATS_SCHEMA = (
    "content array<float>, stored_bytes bigint, n_lines bigint, n_words bigint"
)


def _extract_content_features(
    lexicon_weights: pd.Series, texts: pa.Array, byte_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's features (character classes, word lengths, repetition, lexicon scores) and word count."""
    class_membership = np.array(
        [
            [chr(byte) in char_class for char_class in CHARACTER_CLASSES]
            for byte in range(256)
        ],
        float,
    )
    char_ratios = (
        byte_counts
        @ class_membership
        / (byte_counts.sum(axis=1, keepdims=True) + PRIOR_BYTES)
    )

    words = TokenizedTexts.split(texts, WHITESPACE_TRANSLATION)
    hashes = words.hashes()
    text_ids = segment_ids(words.counts)
    sum_per_text = partial(run_sums, bounds=words.bounds)
    salted_hashes = hashes + text_ids
    distinct_hashes, term_counts, distinct_bounds = unique_per_segment(
        hashes, words.bounds
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, segment_ids(np.diff(distinct_bounds)), term_counts - 1)
    trigram_bounds = unique_per_segment(
        ngram_hashes(np.append(salted_hashes, [0, 0]), 3), words.bounds
    )[2]
    word_stats = [
        sum_per_text(words.sizes <= 3),
        sum_per_text(words.sizes >= 12),
        sum_per_text(np.diff(salted_hashes, prepend=0) == 0),
        words.counts - np.diff(distinct_bounds),
        words.counts - np.diff(trigram_bounds),
        max_repeats,
    ]
    n_distinct = np.diff(distinct_bounds)
    weights = np.append(lexicon_weights, 0)[
        lexicon_weights.index.get_indexer(distinct_hashes)
    ]
    polarity_sums = [
        np.bincount(segment_ids(n_distinct), np.maximum(sign * weights, 0), len(texts))
        for sign in (1, -1)
    ]
    word_features = np.column_stack(word_stats) / (words.counts[:, None] + PRIOR_WORDS)
    lexicon_features = np.column_stack(polarity_sums) / (
        n_distinct[:, None] + PRIOR_WORDS
    )
    return (
        np.hstack([3 * char_ratios, word_features, lexicon_features]).astype(
            np.float32
        ),
        words.counts,
    )


def _compute_text_stats(lexicon_weights: pd.Series, texts: pa.Array) -> pa.StructArray:
    encoded = to_utf8_bytes(texts)
    compress = zstandard.ZstdCompressor(1).compress
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    content, n_words = _extract_content_features(lexicon_weights, texts, byte_counts)
    vectors = to_list_array(
        content.ravel(), np.arange(len(texts) + 1) * content.shape[1]
    )
    columns = [
        vectors,
        np.array([len(compress(text)) for text in encoded]),
        byte_counts[:, ord("\n")] + 1,
        n_words,
    ]
    return pa.StructArray.from_arrays(
        columns, ["content", "stored_bytes", "n_lines", "n_words"]
    )


def _metadata(columns: Sequence[str]) -> str:
    """Build SQL for the metadata vector from ``columns``, size, line count and compression ratio (no word features)."""
    log_size = "ln(1 + n_bytes) / 4"
    log_compression = (
        f"ln((measures.stored_bytes + {PRIOR_BYTES}) / (n_bytes + {PRIOR_BYTES}))"
    )
    numeric = [
        "1D",
        log_size,
        "ln(measures.n_lines) / 4",
        f"4 * {log_compression}",
        f"{log_compression} * {log_size}",
    ]
    categorical = [
        "floor(log2(1 + n_bytes))",
        *(f"string(row.`{name}`)" for name in columns),
    ]
    n_buckets = N_FEATURES["metadata"] - len(numeric)
    buckets = [
        f"int({len(numeric)} + pmod(xxhash64({i}, {expr}), {n_buckets}))"
        for i, expr in enumerate(categorical)
    ]
    indices = [*map(str, range(len(numeric))), *buckets]
    values = [*numeric, *["1D"] * len(categorical)]
    return f"struct(array({', '.join(indices)}) AS indices, array({', '.join(values)}) AS values)"


def with_feature_views(
    docs: DataFrame, metadata_columns: Sequence[str], lexicon: Lexicon = Lexicon()
) -> DataFrame:
    """Return each input ``row`` as a struct, with a ``has_words`` flag and ``content`` and ``metadata`` vectors."""
    text = col("text").cast("string")
    lexicon_weights = pd.Series(
        lexicon.leanings, pd.Index(lexicon.words, np.int64), float
    )

    @arrow_udf(TEXT_STATS_SCHEMA)
    def text_stats_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_text_stats(lexicon_weights, texts[block])
                for block in block_slices(texts)
            ]
        )

    stats_df = docs.select(
        struct("*").alias("row"),
        coalesce(octet_length(text), lit(0)).alias("n_bytes"),
        text_stats_udf(text).alias("measures"),
    )
    values = "concat(array(1D), CAST(measures.content AS array<double>)) AS values"
    content = f"struct(sequence(0, {N_FEATURES['content'] - 1}) AS indices, {values}) AS content"
    metadata = f"{_metadata(metadata_columns)} AS metadata"
    return stats_df.selectExpr(
        "row", "measures.n_words > 0 AS has_words", content, metadata
    )
