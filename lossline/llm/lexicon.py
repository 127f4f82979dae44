"""Per-word naive Bayes log-likelihood ratios for distinguishing bad texts from good ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log, log1p

from lossline.llm.arrays import unique_per_segment
from lossline.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts, iter_text_blocks
from lossline.runtime.bounded import collect_bounded
from lossline.runtime.scratch import stage

# Minimum document frequency and G-test statistic (p < 0.001) for a word to be included.
MIN_TEXTS, MIN_G = 3, 11.0
MAX_WORDS = 2_000_000


class Lexicon(NamedTuple):
    """Hashed ``words`` and the log-likelihood ratio of each occurring in a bad text versus a good one."""

    words: list[int] = []
    leanings: list[float] = []


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = TokenizedTexts.split(block["text"], WHITESPACE_TRANSLATION)
        hashes, _, bounds = unique_per_segment(words.hashes(), words.bounds)
        (codes, unique_hashes), labels = pd.factorize(hashes), np.repeat(
            block["label"].to_numpy(), np.diff(bounds)
        )
        counts = [
            np.bincount(codes[labels == label], minlength=len(unique_hashes))
            for label in (0, 1)
        ]
        yield pa.record_batch([unique_hashes, *counts], ["word", "bad", "good"])


def fit_lexicon(examples: DataFrame) -> Lexicon:
    """Build a lexicon of the words significantly associated with either class.

    ``examples`` must be a bounded sample with ``text`` and ``label`` (0 for bad, 1 for good) columns.
    """
    partial_counts_df = examples.select("text", "label").mapInArrow(
        _count_document_frequencies, "word bigint, bad bigint, good bigint"
    )
    counts_df = stage(
        partial_counts_df.groupBy("word").agg(
            F.sum("bad").alias("bad"), F.sum("good").alias("good")
        )
    )
    totals = (
        counts_df.selectExpr("sum(bad) AS bad", "sum(good) AS good").first().asDict()
    )
    if not all(totals.values()):
        return Lexicon()
    shares = {label: total / sum(totals.values()) for label, total in totals.items()}
    doc_freq = expr("bad + good")
    g_stat = 2 * sum(
        col(label) * log(greatest(label, lit(1)) / (share * doc_freq))
        for label, share in shares.items()
    )
    log_ratio = log1p(col("bad") / shares["bad"]) - log1p(col("good") / shares["good"])
    significant_words = collect_bounded(
        counts_df.where((doc_freq >= MIN_TEXTS) & (g_stat >= MIN_G)).select(
            "word", log_ratio
        ),
        MAX_WORDS,
    ).sort_by("word")
    return Lexicon(*(column.to_pylist() for column in significant_words.columns))
