"""Measure what each document filter removes under every possible filter order.

All filters are evaluated once per document, producing a bitmask of failures. The metrics for any order are derived
from the document count per mask, and those counts are additive across tasks, parts and corpora.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    inline,
    lit,
    split,
    xxhash64,
)
from pyspark.sql.types import StructType

from lossline.llm.counting_bloom import MAX_PROBED_WORDS, CountingBloomFilter
from lossline.operators.slices import literal_keys
from lossline.runtime.scratch import stage

# Maps each filter's letter to a SQL predicate over ``text`` and ``words`` that is true when a document fails it.
FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 2L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
DUPLICATE_FILTER = "E"
MAX_FILTERS = 7

_STEP_SCHEMA = "filter_order string, step int, own int, earlier int"


def find_exact_duplicates(
    texts: DataFrame, hashes: DataFrame, max_words: int = MAX_PROBED_WORDS
) -> DataFrame:
    """Return the rows of ``hashes`` whose text duplicates that of a smaller ``doc_id``.

    Both inputs have ``doc_id`` and ``text_hash``. Only texts that the counting Bloom filter flags as possible
    duplicates are shuffled, each once per task. Full texts are compared, so hash collisions cause no false matches.
    """
    bloom_filter = CountingBloomFilter.count(hashes, "text_hash", max_words)
    by_text = bloom_filter.possible_repeats(texts, "text_hash").groupBy(
        "text_hash", "text"
    )
    originals = by_text.agg(F.min("doc_id").alias("doc_id"))
    candidates = bloom_filter.possible_repeats(hashes.dropna(), "text_hash").distinct()
    return candidates.join(originals.drop("text"), ["doc_id", "text_hash"], "anti")


def compute_failure_masks(
    docs: DataFrame, filters: Mapping[str, str] = FILTERS, part: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and failure ``mask``: one bit per filter, then one for duplicates."""
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        expr("coalesce(string(text), '') AS text"),
    ).withColumn("text_hash", xxhash64("text"))
    bit_exprs = [
        f"IF({predicate}, {1 << bit}, 0)"
        for bit, predicate in enumerate(filters.values())
    ]
    tokenized = texts.withColumn(
        "words", array_remove(split("text", r"[\x20\x09-\x0D]"), "")
    )
    masks = stage(
        tokenized.selectExpr(
            "doc_id", "text_hash", "part", f"{' + '.join([*bit_exprs, '0'])} AS mask"
        )
    )
    duplicates = find_exact_duplicates(
        texts, masks.select("doc_id", "text_hash")
    ).withColumn("copy", lit(1 << len(filters)))
    joined = masks.join(duplicates, ["doc_id", "text_hash"], "left")
    return joined.selectExpr("doc_id", "part", "mask + coalesce(copy, 0) AS mask")


def count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents per ``part`` and ``mask``: ``n`` in total, ``n_good`` labelled good and ``n_toxic`` toxic."""
    doc_labels = labels.groupBy("doc_id").agg(
        expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic")
    )
    agg_exprs = [
        "count(*) AS n",
        "count_if(good) AS n_good",
        "count_if(toxic) AS n_toxic",
    ]
    return (
        masks.join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(*map(expr, agg_exprs))
    )


def compute_effects_by_order(counts: DataFrame, letters: str) -> DataFrame:
    """Compute the :func:`audit_filters` metrics from :func:`count_by_mask` output.

    ``letters`` names the mask bits, least significant first.
    """
    steps = [
        (
            "".join(letters[bit] for bit in order),
            i + 1,
            1 << filter_bit,
            sum(1 << bit for bit in order[:i]),
        )
        for order in permutations(range(len(letters)))
        for i, filter_bit in enumerate(order)
    ]
    fails_current = "mask & own != 0"
    passes_earlier = "mask & earlier = 0"
    # Among the filters that a document fails, each runs first in an equal fraction of all orders.
    shapley_credit = f"n * ({math.factorial(len(letters))} div bit_count(mask))"
    metrics = {
        "kept": (f"{passes_earlier} AND NOT {fails_current}", "n"),
        "removed": (f"{passes_earlier} AND {fails_current}", "n"),
        "redundant": (f"NOT {passes_earlier} AND {fails_current}", "n"),
        "unique_fails": ("mask = own", "n"),
        "good_lost": (f"{passes_earlier} AND {fails_current}", "n_good"),
        "toxic_lost": (f"{passes_earlier} AND {fails_current}", "n_toxic"),
        "shapley": (fails_current, shapley_credit),
    }
    exploded = counts.repartition("part").select(
        "*", inline(literal_keys(steps, StructType.fromDDL(_STEP_SCHEMA)))
    )
    agg_exprs = [
        expr(f"sum(IF({condition}, {value}, 0)) AS {name}")
        for name, (condition, value) in metrics.items()
    ]
    return exploded.groupBy("part", "filter_order", "step").agg(*agg_exprs)


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    duplicate_letter: str = DUPLICATE_FILTER,
    part: str = "source",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with these document counts:

    * ``kept``: remaining after the step;
    * ``removed``: dropped by the step, of which ``good_lost`` are labelled good and ``toxic_lost`` toxic;
    * ``redundant``: failing the step's filter but removed earlier;
    * ``unique_fails``: failing only the step's filter;
    * ``shapley``: removed by the filter, summed over all orders (its Shapley value times the number of orders).

    In addition to ``filters``, the filter named ``duplicate_letter`` rejects a document whose text also appears under
    a smaller ``doc_id`` in any part, even if that document is itself removed. Null texts and parts are treated as
    empty strings, and texts are never truncated. A predicate that evaluates to null counts as a pass. Every row is
    counted, so a repeated row counts twice but is not a duplicate of itself; a row with a null id is neither a
    duplicate nor labelled. A document has a label if any of its label rows does. Other columns are ignored, and
    empty input returns no rows.
    """
    letters = "".join([*filters, duplicate_letter])
    if not len(set(letters)) == len(letters) == len(filters) + 1 <= MAX_FILTERS:
        raise ValueError(
            f"Name at most {MAX_FILTERS} filters, each by a letter of its own."
        )
    return compute_effects_by_order(
        count_by_mask(compute_failure_masks(docs, filters, part), labels), letters
    )
