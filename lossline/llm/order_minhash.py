"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), an LSH scheme for edit distance.

Each k-mer is tagged with its occurrence number, so repeated k-mers stay distinct. Each hash function selects the few
k-mers with the smallest hashes, which are sorted by position and hashed into one slot of the fingerprint. Two texts
match in a slot only if they select the same k-mers *and* contain them in the same order, so reordering passages
lowers the similarity just as editing them does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    length,
    lit,
    sequence,
    size,
    substring,
)

from lossline.llm.arrays import ODD_MULTIPLIER, mix, ranks_in_runs
from lossline.llm.words import sliding_uint64, to_utf8_bytes
from lossline.settings import SEED

HEX_DIGITS_PER_SLOT = 8
CELLS_PER_BLOCK = 1 << 16
MAX_RANK = np.iinfo(np.uint32).max
# Sentinel byte that never occurs in UTF-8. Appended to every text so that even an empty one has a k-mer.
END_MARK = b"\xff"


def _compute_signature(
    text: bytes, k: int, n_picked: int, multipliers: np.ndarray
) -> np.ndarray:
    kmers = mix(sliding_uint64(text + END_MARK * n_picked) << 8 * (8 - k))
    # Sort by (hash, position) to group the occurrences of each k-mer in text order.
    entries = np.sort(kmers & -(2**31) | np.arange(len(kmers)))
    positions = entries & (2**31 - 1)
    kmer_ids = entries >> 31
    occurrence_hashes = mix(kmer_ids + (ranks_in_runs(kmer_ids) << 33)).astype(
        np.uint32
    ) | np.uint32(1)

    selected = np.empty((len(multipliers), n_picked), np.int64)
    block_size = max(1, CELLS_PER_BLOCK // len(occurrence_hashes))
    for start in range(0, len(multipliers), block_size):
        ranks = multipliers[start : start + block_size, None] * occurrence_hashes
        rows = np.arange(len(ranks))
        for i in range(n_picked):
            selected[start : start + block_size, i] = min_indices = ranks.argmin(axis=1)
            ranks[rows, min_indices] = MAX_RANK

    slots = np.zeros(len(multipliers), np.int64)
    for next_kmers in kmers[np.sort(positions[selected])].T:
        slots = slots * ODD_MULTIPLIER + next_kmers
    return mix(slots).astype(">u4")


def fingerprint(
    text: Column | str,
    k: int = 8,
    n_picked: int = 2,
    n_slots: int = 64,
    seed: int = SEED,
) -> Column:
    """Compute the fingerprint of a whole text, as eight hex digits for each of ``n_slots`` hash functions.

    A k-mer is ``k`` consecutive UTF-8 bytes (at most eight), and each slot hashes ``n_picked`` k-mers. Null text is
    treated as empty. Rows are processed independently, so equal texts have equal fingerprints.
    """
    if not 1 <= k <= 8:
        raise ValueError("A k-mer has one to eight bytes.")
    multipliers = mix(mix(np.arange(1, n_slots + 1)) + seed).astype(
        np.uint32
    ) | np.uint32(1)

    @arrow_udf("string")
    def order_minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_signature(encoded, k, n_picked, multipliers).tobytes().hex()
                for encoded in to_utf8_bytes(texts)
            ],
            pa.string(),
        )

    return order_minhash(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots in two fingerprint columns, from 0 to 1, or null if either is null."""
    left, right, slot_width = (
        left.cast("binary"),
        right.cast("binary"),
        lit(HEX_DIGITS_PER_SLOT),
    )
    starts = sequence(lit(1), length(left), slot_width)

    def count_matches(acc: Column, start: Column) -> Column:
        return acc + (
            substring(left, start, slot_width) == substring(right, start, slot_width)
        ).cast("int")

    return aggregate(starts, lit(0), count_matches) / size(starts)
