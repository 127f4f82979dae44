"""Encode texts as symbols using a distributed vocabulary. Only its most frequent words are sent to every task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from lossline.llm import parcels
from lossline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    segment_ids,
    run_bounds,
)
from lossline.llm.contexts import END, FIRST_WORD, RARE, word_keys
from lossline.llm.parcels import PARCELS_SCHEMA, Chunks, pack, assign_shards
from lossline.llm.words import iter_text_blocks, to_utf8_bytes
from lossline.runtime.parallel import ensure_parallelism
from lossline.runtime.scratch import stage

BLOCK_BYTES, SYMBOL_BLOCK_BYTES = 6 << 20, 3 << 20
# Symbols and counts are small integers with few repeated runs, so they need a codec with entropy coding.
CODEC = "zstd"
VOCABULARY_SCHEMA = "key bigint, n bigint, symbol bigint"
ENCODED_SCHEMA = "doc_id bigint, text binary, seen binary"
HELD, SENT = range(2)


def decode_binary_column(column: pa.Array) -> np.ndarray:
    """Decode a binary column of an ``ENCODED_SCHEMA`` table into a flat integer array."""
    return np.frombuffer(b"".join(to_utf8_bytes(column)), np.uint32).astype(np.int64)


class EncodedTexts(NamedTuple):
    """Texts as ``END``-terminated sequences of ``symbols``. ``seen`` holds the training count of each rare word."""

    ids: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray
    seen: np.ndarray

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> EncodedTexts:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() // np.uint32().itemsize
        )
        return cls(
            batch["doc_id"].to_numpy(),
            decode_binary_column(batch["text"]),
            offsets,
            decode_binary_column(batch["seen"]),
        )

    def to_batch(self) -> pa.RecordBatch:
        text = to_binary_array(self.symbols.astype(np.uint32), self.bounds)
        rare_counts = to_binary_array(
            self.seen.astype(np.uint32),
            sizes_to_offsets(self.symbols == RARE)[self.bounds],
        )
        return pa.record_batch({"doc_id": self.ids, "text": text, "seen": rare_counts})


def assign_symbols(word_counts: DataFrame, min_count: int) -> DataFrame:
    """Assign consecutive symbols to words by descending frequency. Words below ``min_count`` map to ``RARE``."""
    sorted_words = word_counts.where(col("n") >= min_count).orderBy(desc("n"), "key")
    indexed_words = stage(
        sorted_words.withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_words.groupBy("part").agg(F.min("place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_symbol = FIRST_WORD
    for partition_id, min_row_id, n_rows in partition_stats:
        offsets[partition_id], next_symbol = (
            next_symbol - min_row_id,
            next_symbol + n_rows,
        )
    word_symbols = indexed_words.select(
        "key", "n", (col("place") + lit(offsets)[col("part")]).alias("symbol")
    )
    return word_symbols.union(
        word_counts.where(col("n") < min_count).withColumn("symbol", lit(RARE))
    )


def encode(
    texts: DataFrame, n_bytes: int, vocabulary: DataFrame, frequent_words: pd.Index
) -> DataFrame:
    """Encode texts into a staged ``ENCODED_SCHEMA`` table. ``frequent_words`` lists the top words in symbol order."""
    spark = texts.sparkSession
    n_text_shards = parcels.shard_count(spark, n_bytes // 10)
    n_word_shards = parcels.shard_count(spark, max(vocabulary.count(), n_bytes // 64))

    def tokenize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            words, offsets = word_keys(block["text"])
            yield block["doc_id"].to_numpy(), words, frequent_words.get_indexer(
                words
            ) + FIRST_WORD, offsets

    def encode_frequent_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, _, symbols, offsets in tokenize_batches(batches):
            shards, doc_ids = (
                np.repeat(values, np.diff(offsets) + 1)
                for values in (assign_shards(doc_ids, n_text_shards), doc_ids)
            )
            yield pack(shards, [doc_ids, np.insert(symbols, offsets[1:], END)], HELD)

    def build_lookup_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, words, symbols, offsets in tokenize_batches(batches):
            unresolved = np.flatnonzero(symbols == RARE)
            text_indices = segment_ids(np.diff(offsets))[unresolved]
            yield pack(
                assign_shards(words[unresolved], n_word_shards),
                [
                    doc_ids[text_indices],
                    unresolved - offsets[text_indices],
                    words[unresolved],
                ],
                SENT,
            )

    def shard_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, 64)):
            fields = [
                column.to_numpy() for column in pa.Table.from_batches(batch_group)
            ]
            yield pack(assign_shards(fields[0], n_word_shards), fields, HELD)

    def resolve_lookup_requests(chunks: Chunks) -> Iterator[pa.RecordBatch]:
        (keys, counts, symbols), requests = parcels.split_kind(chunks, HELD, 3)
        word_index = pd.Index(keys)
        counts = np.append(counts, 0)
        symbols = np.append(symbols, RARE)
        counts[symbols != RARE] = 0
        for _, (doc_ids, positions, words) in requests:
            indices = word_index.get_indexer(words)
            yield pack(
                assign_shards(doc_ids, n_text_shards),
                [doc_ids, positions, symbols[indices], counts[indices]],
                SENT,
            )

    def merge_lookup_results(chunks: Chunks) -> Iterator[pa.RecordBatch]:
        # Each text is packed into a single parcel, so its symbols stay contiguous and ordered after the shuffle.
        (doc_ids, symbols), results = parcels.split_kind(chunks, HELD, 2)
        offsets = run_bounds(doc_ids)
        rare_counts = np.zeros_like(symbols)
        doc_index = pd.Index(doc_ids[offsets[:-1]])
        for _, (result_doc_ids, positions, resolved_symbols, counts) in results:
            indices = offsets[doc_index.get_indexer(result_doc_ids)] + positions
            symbols[indices], rare_counts[indices] = resolved_symbols, counts
        yield EncodedTexts(
            doc_index.to_numpy(), symbols, offsets, rare_counts[symbols == RARE]
        ).to_batch()

    lookup_input = vocabulary.mapInArrow(shard_vocabulary, PARCELS_SCHEMA).union(
        texts.mapInArrow(build_lookup_requests, PARCELS_SCHEMA)
    )
    lookup_results = parcels.map_shards(
        lookup_input, n_word_shards, resolve_lookup_requests, PARCELS_SCHEMA
    )
    merge_input = texts.mapInArrow(encode_frequent_words, PARCELS_SCHEMA).union(
        lookup_results
    )
    return ensure_parallelism(
        stage(
            parcels.map_shards(
                merge_input, n_text_shards, merge_lookup_results, ENCODED_SCHEMA
            ),
            CODEC,
        )
    )
