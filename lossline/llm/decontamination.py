"""Find and remove benchmark text in a training corpus, using suffix arrays over the training text.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array for each shard, and
binary-searches it for every suffix of every benchmark item. This finds all longest verbatim matches with their
positions in both the document and the item. No text is shuffled. A benchmark too large to send to every task at once
is processed in blocks, with one pass over the corpus per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, pmod, xxhash64

from lossline.llm.arrays import sizes_to_offsets, to_list_array, segment_ids
from lossline.llm.corpus import (
    select_unique_documents,
    deduplicate_by_id,
    exclude_documents,
)
from lossline.llm.suffix_array import NOT_FOUND, SuffixArray
from lossline.llm.words import (
    PUNCTUATION_TRANSLATION,
    ROW_OVERHEAD,
    TokenizedTexts,
    iter_text_blocks,
)
from lossline.runtime.bounded import collect_bounded
from lossline.runtime.scratch import stage

SHARD_BYTES = 3 << 20
BENCHMARK_BLOCK_BYTES = 4 << 20
MATCH_FIELDS = ["start", "length", "item_id", "item_start"]
MATCHES_SCHEMA = f"doc_id bigint, n_words bigint, matches array<struct<{', '.join(f'{n} bigint' for n in MATCH_FIELDS)}>>"

# The number of words covered by at least one match. Matches must be sorted by start position.
COVERED_WORDS_SQL = """aggregate(matches, (0L AS covered, 0L AS reached), (seen, m) -> (
    seen.covered + greatest(0, m.start + m.length - greatest(m.start, seen.reached)) AS covered,
    greatest(seen.reached, m.start + m.length) AS reached)).covered"""


def _search_shards(
    items: dict[str, list], window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids = np.array(items["item_id"], np.int64)
    item_words = TokenizedTexts.split(
        pa.array(items["text"], pa.string()), PUNCTUATION_TRANSLATION
    )
    item_hashes = item_words.hashes()
    pos_to_item = segment_ids(item_words.counts + 1)
    item_starts = sizes_to_offsets(item_words.counts + 1)
    min_lengths = np.minimum(item_words.counts, window)[pos_to_item]
    for shard in iter_text_blocks(batches, SHARD_BYTES):
        words = TokenizedTexts.split(shard["text"], PUNCTUATION_TRANSLATION)
        word_ids, vocabulary = pd.factorize(words.hashes())
        # End each document with a unique sentinel so that matches cannot cross document boundaries.
        suffix_array = SuffixArray.build(
            np.insert(
                word_ids, words.bounds[1:], len(vocabulary) + np.arange(len(shard))
            )
        )
        query = np.insert(
            pd.Index(vocabulary).get_indexer(item_hashes),
            item_words.bounds[1:],
            NOT_FOUND,
        )
        matches = suffix_array.longest_matches(query, min_lengths)

        query_pos, shard_pos, lengths = matches[:, np.argsort(matches[1])]
        doc_starts = sizes_to_offsets(words.counts + 1)
        item = pos_to_item[query_pos]
        bounds = np.searchsorted(shard_pos, doc_starts)
        fields = [
            shard_pos - doc_starts[segment_ids(np.diff(bounds))],
            lengths,
            item_ids[item],
            query_pos - item_starts[item],
        ]
        doc_matches = to_list_array(
            pa.StructArray.from_arrays(fields, MATCH_FIELDS), bounds
        )
        yield pa.record_batch(
            {"doc_id": shard["doc_id"], "n_words": words.counts, "matches": doc_matches}
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[dict[str, list]]:
    typed = benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
    items = stage(typed.dropna().distinct())
    n_bytes = items.agg(F.sum(octet_length("text") + ROW_OVERHEAD)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    for block in range(n_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        yield collect_bounded(block_items, block_bytes).to_pydict()


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_coverage: float = 0.05,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``matches``, ``n_hit``, the distinct ``item_ids`` and ``contaminated`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match is a longest
    common run of at least ``window`` words, or an entire item if the item is shorter. It has a ``start`` and
    ``length`` in the document's words, an ``item_id`` and an ``item_start``. ``n_hit`` counts the words covered by
    any match. A document is contaminated if ``n_hit`` is positive and ``n_hit / n_words`` is at least
    ``min_coverage``. Texts and items are never truncated.

    Null texts have no words and match nothing. Documents and items with a null id are dropped. Documents are
    deduplicated by id, keeping the greatest text; items that share an id are all searched. Other columns are
    ignored. An empty benchmark leaves every document clean, and an empty corpus returns no rows.
    """
    texts = select_unique_documents(docs)
    min_ratio = Fraction(min_coverage).limit_denominator(10_000)
    searches = (
        partial(_search_shards, items, window)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    results = reduce(
        DataFrame.union,
        [stage(texts.mapInArrow(search, MATCHES_SCHEMA)) for search in searches],
    )
    merged = results.groupBy("doc_id", "n_words").agg(
        expr("sort_array(flatten(collect_list(matches))) AS matches")
    )
    item_ids_expr = "sort_array(array_distinct(matches.item_id)) AS item_ids"
    report = merged.selectExpr("*", f"{COVERED_WORDS_SQL} AS n_hit", item_ids_expr)
    is_contaminated = f"n_hit > 0 AND n_hit * {min_ratio.denominator} >= n_words * {min_ratio.numerator}"
    return report.withColumn("contaminated", expr(is_contaminated))


def find_leaked_items(report: DataFrame) -> DataFrame:
    """Return each matched item's longest match and its position, given a :func:`detect_contamination` report.

    Ties are broken by the smallest ``doc_id``.
    """
    matches = report.selectExpr("doc_id", "inline(matches)")
    longest_match = expr(
        "min(struct(-length AS rank, length, doc_id, start, item_start)) AS best"
    )
    return (
        matches.groupBy("item_id")
        .agg(longest_match)
        .select("item_id", "best.*")
        .drop("rank")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_coverage: float = 0.05
) -> DataFrame:
    """Return the documents not flagged by :func:`detect_contamination`, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        detect_contamination(docs, benchmark, window, min_coverage).where(
            "contaminated"
        ),
    )
