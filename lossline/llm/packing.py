"""Bin-pack document chunks into training sequences, using exact fits first and best fit for the rest.

Spark counts the chunks of each length. The packing plan (:mod:`lossline.llm.packing_plan`) needs only this histogram,
so it is global but small. Spark then ranks the chunks within each length, and the rank determines the placement.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr, row_number, shiftright

from lossline.llm.packing_plan import Pattern, plan_patterns
from lossline.llm.tokens import tokenize_and_chunk
from lossline.runtime.bounded import from_records, collect_records
from lossline.runtime.parallel import get_shuffle_partitions
from lossline.runtime.scratch import stage

SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, copies bigint, first_offset bigint"


def _iter_slots(patterns: Iterable[Pattern]) -> Iterator[dict[str, int]]:
    """Yield the range of chunk ranks and the starting sequence and offset for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, copies in Counter(lengths).items():
            rank_range = {
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + copies * n_sequences,
            }
            yield rank_range | {
                "length": length,
                "first_sequence": sequence_id,
                "copies": copies,
                "first_offset": offset,
            }
            next_rank[length] += copies * n_sequences
            offset += copies * length
        sequence_id += n_sequences


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks that have a unique (``doc_id``, ``piece``) key and a ``length``.

    Sequences are numbered from 0 and filled contiguously. Chunks of equal length are assigned in a deterministic
    order derived from their keys. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and empty input returns no rows.
    """
    spark = chunks.sparkSession
    # Rank each length in buckets (``lane``) to avoid skew. Buckets are hash ranges, so they preserve the hash order.
    bucket_bits = get_shuffle_partitions(spark).bit_length()
    keyed = chunks.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS row", "bigint(length) AS length", "xxhash64(doc_id, piece) AS lot"
    )
    keyed = stage(keyed.withColumn("lane", shiftright("lot", 64 - bucket_bits)))
    bucket_counts = keyed.groupBy("length", "lane").count()

    counts = np.zeros(capacity + 1, np.int64)
    for entry in collect_records(keyed.groupBy("length").count(), capacity):
        if not 0 < (entry["length"] or 0) <= capacity:
            raise ValueError(
                f"A piece of {entry['length']} tokens has no place in sequences of {capacity}."
            )
        counts[entry["length"]] = entry["count"]
    slots = broadcast(
        from_records(spark, list(_iter_slots(plan_patterns(counts))), SLOTS_SCHEMA)
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("lot", "row.doc_id", "row.piece")
    )
    ranked = keyed.join(
        bucket_counts.select("length", "lane", bucket_offset.alias("earlier")),
        ["length", "lane"],
    )
    ranked = ranked.withColumn("rank", col("earlier") + rank_in_bucket - 1)
    assigned = ranked.join(slots, "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Pack the output of :func:`~lossline.llm.tokens.tokenize_and_chunk`, replacing ``ids`` with ``ids_crc32``."""
    chunks = tokenize_and_chunk(docs, tokenizer_path, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def build_packed_sequences(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, token ``ids``, and its chunks' ``doc_ids`` and ``lengths``."""
    packed = pack_chunks(tokenize_and_chunk(docs, tokenizer_path, capacity), capacity)
    sorted_chunks = expr(
        "sort_array(collect_list((offset, doc_id, length, ids))) AS own"
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_chunks)
    concat_ids_expr = (
        "aggregate(own.ids, binary(''), (ids, more) -> concat(ids, more)) AS ids"
    )
    return grouped.selectExpr(
        "sequence_id", concat_ids_expr, "own.doc_id AS doc_ids", "own.length AS lengths"
    )
