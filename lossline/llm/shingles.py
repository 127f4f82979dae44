"""Compute each document's word shingles and keep those shared with other documents.

Only shared shingles can be in an intersection, and most documents share too few to be similar to any other. After
one shuffle to count shingle frequencies, a similarity join can therefore drop the text and prune most documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lossline.llm import parcels
from lossline.llm.arrays import (
    sizes_to_offsets,
    unique_per_segment,
    ngram_hashes,
    to_list_array,
    mix,
    concat_ranges,
    run_sums,
)
from lossline.llm.parcels import PARCELS_SCHEMA, Chunks, pack, assign_shards
from lossline.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts, iter_text_blocks
from lossline.runtime.bounded import collect_bounded
from lossline.runtime.scratch import stage

MAX_HOT_SHINGLES = 1_000_000
MIN_HOT_DOCUMENTS = 1024
MIN_REPEATS_IN_BLOCK = 4
SIZES, SHARED = range(2)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and offsets. A non-empty text under ``width`` words is one shingle."""
    words = TokenizedTexts.split(texts, WHITESPACE_TRANSLATION)
    counts = words.counts
    padded_bounds = sizes_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_bounds[-1], np.int64)
    padded[concat_ranges(padded_bounds[:-1], counts)] = words.hashes()
    sizes = np.maximum(counts - width + 1, counts > 0)
    all_shingles = ngram_hashes(padded, width)[concat_ranges(padded_bounds[:-1], sizes)]
    shingles, _, bounds = unique_per_segment(all_shingles, sizes_to_offsets(sizes))
    return shingles, bounds


def summarize_shingle_sets(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return each document's shingle set ``size`` and 128-bit digest, and per-block counts of repeated shingles."""

    def summarize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, bounds = shingle_sets(block["text"], width)
            digest = {
                "high": run_sums(shingles, bounds),
                "low": run_sums(mix(shingles), bounds),
            }
            sets = pa.record_batch(
                {"doc_id": block["doc_id"], "size": np.diff(bounds)} | digest
            )
            distinct_shingles, counts = np.unique(shingles, return_counts=True)
            repeats = pa.record_batch(
                {"shingle": distinct_shingles, "n": counts}
            ).filter(counts >= MIN_REPEATS_IN_BLOCK)
            nested = [
                to_list_array(part.to_struct_array(), np.array([0, len(part)]))
                for part in (sets, repeats)
            ]
            yield pa.record_batch(nested, ["sets", "repeats"])

    schema = """sets array<struct<doc_id bigint, size bigint, high bigint, low bigint>>,
        repeats array<struct<shingle bigint, n bigint>>"""
    blocks = stage(texts.mapInArrow(summarize_blocks, schema))
    return blocks.selectExpr("inline(sets)"), blocks.selectExpr("inline(repeats)")


def _find_hot_shingles(repeats: DataFrame, n_shingles: int) -> pd.Series:
    """Find shingles too frequent for one shard. The threshold scales with ``n_shingles`` to bound the result size."""
    min_count = max(MIN_HOT_DOCUMENTS, n_shingles / MAX_HOT_SHINGLES)
    hot = collect_bounded(
        repeats.groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= min_count),
        MAX_HOT_SHINGLES,
    )
    return pd.Series(hot["n"].to_numpy(), hot["shingle"].to_numpy())


def _emit_shingles(
    width: int, hot: pd.Series, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for block in iter_text_blocks(batches):
        shingles, bounds = shingle_sets(block["text"], width)
        order = np.argsort(shingles)
        shingles = shingles[order]
        doc_ids = np.repeat(block["doc_id"].to_numpy(), np.diff(bounds))[order]
        salts = np.where(hot.index.get_indexer(shingles) < 0, 0, doc_ids)
        yield pack(assign_shards(shingles + salts, n_shards), [shingles, doc_ids])


def _emit_shared_shingles(
    hot: pd.Series, n_shards: int, chunks: Chunks
) -> Iterator[pa.RecordBatch]:
    """Emit shared shingles and their frequencies, sharded by document. Hot shingles carry a negated estimate."""
    shingles, doc_ids = parcels.gather(chunks)
    codes, distinct_shingles = pd.factorize(shingles)
    hot_idx = hot.index.get_indexer(distinct_shingles)
    frequencies = np.where(
        hot_idx < 0, np.bincount(codes), -np.append(hot.to_numpy(), 0)[hot_idx]
    )[codes]
    shared_idx = np.flatnonzero(frequencies != 1)
    shared_idx = shared_idx[np.argsort(doc_ids[shared_idx])]
    yield pack(
        assign_shards(doc_ids[shared_idx], n_shards),
        [doc_ids[shared_idx], shingles[shared_idx], frequencies[shared_idx]],
        SHARED,
    )


def _emit_set_sizes(
    n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = [column.to_numpy() for column in batch]
        yield pack(assign_shards(fields[0], n_shards), fields, SIZES)


def _assemble_shared_sets(
    threshold: Fraction, chunks: Chunks
) -> Iterator[pa.RecordBatch]:
    (doc_ids, sizes, copies), remaining_chunks = parcels.split_kind(chunks, SIZES, 3)
    doc_index = pd.Index(doc_ids)
    record_chunks = [np.empty((3, 0), np.int64)]
    for _, (shingle_doc_ids, shingles, frequencies) in (
        remaining_chunks if len(doc_ids) else ()
    ):
        rows = doc_index.get_indexer(shingle_doc_ids)
        in_other_sets = (rows >= 0) & (frequencies != copies[rows])
        record_chunks.append(
            np.stack([rows, np.abs(frequencies), shingles])[:, in_other_sets]
        )
    records = np.concatenate(record_chunks, axis=1)
    n_shared = np.bincount(records[0], minlength=len(doc_ids))
    is_candidate = n_shared * threshold.denominator >= sizes * threshold.numerator
    records = records[:, is_candidate[records[0]]]
    _, frequencies, shingles = records[:, np.lexsort(records[::-1])]
    bounds = sizes_to_offsets(n_shared[is_candidate])
    columns = [
        doc_ids[is_candidate],
        sizes[is_candidate],
        to_list_array(shingles, bounds),
        to_list_array(frequencies, bounds),
    ]
    yield pa.record_batch(columns, ["doc_id", "size", "shared", "frequencies"])


def map_overlapping_sets(
    texts: DataFrame,
    distinct_sets: DataFrame,
    repeats: DataFrame,
    width: int,
    threshold: Fraction,
    transform_batch: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``transform_batch`` to the ``distinct_sets`` whose fraction of shared shingles is at least ``threshold``.

    ``distinct_sets`` has the ``doc_id``, ``size`` and number of ``copies`` of one document per non-empty set. A batch
    has ``doc_id``, ``size``, ``shared`` and ``frequencies``; both lists follow one global order, rarest shingle first.
    """
    spark = texts.sparkSession
    n_shingles = distinct_sets.selectExpr("coalesce(sum(size * copies), 0)").first()[0]
    hot = _find_hot_shingles(repeats, n_shingles)
    shingle_shards = parcels.shard_count(spark, n_shingles)
    doc_shards = parcels.shard_count(spark, n_shingles // 4)
    shingles = texts.mapInArrow(
        partial(_emit_shingles, width, hot, shingle_shards), PARCELS_SCHEMA
    )
    shared_shingles = parcels.map_shards(
        shingles,
        shingle_shards,
        partial(_emit_shared_shingles, hot, doc_shards),
        PARCELS_SCHEMA,
    )
    sizes = distinct_sets.select("doc_id", "size", "copies").mapInArrow(
        partial(_emit_set_sizes, doc_shards), PARCELS_SCHEMA
    )
    doc_records = shared_shingles.union(sizes)
    return parcels.map_shards(
        doc_records,
        doc_shards,
        lambda chunks: map(transform_batch, _assemble_shared_sets(threshold, chunks)),
        schema,
    )
