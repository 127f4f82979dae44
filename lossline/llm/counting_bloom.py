"""A counting Bloom filter that identifies texts that are definitely unique, so they need not be shuffled.

The filter is blocked: a text's hash selects one word of 64 counters, and four counters within it. Counters saturate
at two, so a word is stored as two bitmasks, ``once`` and ``twice``. A text with any counter below two is unique. Each
task builds a sparse sketch of its own rows, and the sketches are merged by word across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
)

from lossline.llm.arrays import run_bounds
from lossline.llm.grouping import Batches
from lossline.runtime.scratch import stage

COUNTERS_PER_TEXT = 4
# Maximum number of words to broadcast (32 MB). Enough to distinguish about ten million duplicated texts from the rest.
MAX_PROBED_WORDS = 1 << 21

_SKETCH_SCHEMA = "word bigint, once bigint, twice bigint"
_INDEX_BITS = 6


def _word(hash_col: str, n_words: int) -> Column:
    return shiftrightunsigned(hash_col, _INDEX_BITS * COUNTERS_PER_TEXT) % n_words


def _counter_mask(hash_col: str) -> Column:
    indexes = (
        f"int(shiftright({hash_col}, {_INDEX_BITS * n}) & 63)"
        for n in range(COUNTERS_PER_TEXT)
    )
    return expr(" | ".join(f"shiftleft(1L, {index})" for index in indexes))


def merged(sketches: pa.RecordBatch) -> pa.RecordBatch:
    """Sum the counters for each word, saturating at two. The result is sorted by word."""
    sorted_batch = sketches.sort_by("word")
    words = sorted_batch["word"].to_numpy()
    counters = sum(
        np.unpackbits(sorted_batch[mask].to_numpy().view(np.uint8))
        for mask in ("once", "twice")
    )
    run_starts = run_bounds(words)[:-1]
    totals = np.add.reduceat(counters.reshape(-1, 64), run_starts, dtype=np.int32)
    masks = {
        name: np.packbits(totals >= minimum).view(np.int64)
        for minimum, name in enumerate(("once", "twice"), 1)
    }
    return pa.record_batch({"word": words[run_starts], **masks}, sketches.schema)


def _sketch_batches(batches: Batches) -> Batches:
    return map(merged, batches)


def _merge_sorted(batches: Batches) -> Batches:
    """Merge batches sorted by word, carrying over each batch's last word because it may continue in the next."""
    carryover = []
    for batch in batches:
        words = merged(pa.concat_batches([*carryover, batch]))
        carryover = [words[-1:]]
        yield words[:-1]
    yield from carryover


@dataclass(frozen=True)
class CountingBloomFilter:
    """Bitmasks of the saturated counters (those that reached two), folded into at most ``n_words`` rows."""

    words: DataFrame
    n_words: int

    @classmethod
    def count(
        cls, df: DataFrame, hash_col: str, max_words: int = MAX_PROBED_WORDS
    ) -> CountingBloomFilter:
        """Build a filter from a column of 64-bit hashes, counting with at least one word per row at any input size.

        Only the merged result is folded to ``max_words``. Folding can add false positives, but never false negatives.
        """
        n_words = 1 << df.count().bit_length()
        entries = df.select(
            _word(hash_col, n_words), _counter_mask(hash_col), lit(0).cast("long")
        )
        sketches = entries.toDF("word", "once", "twice").mapInArrow(
            _sketch_batches, _SKETCH_SCHEMA
        )
        combined = (
            sketches.repartition("word")
            .sortWithinPartitions("word")
            .mapInArrow(_merge_sorted, _SKETCH_SCHEMA)
        )
        n_folded = min(n_words, 1 << (max_words.bit_length() - 1))
        folded = combined.where("twice != 0").groupBy(
            (col("word") % n_folded).alias("_word")
        )
        return cls(stage(folded.agg(bit_or("twice").alias("_twice"))), n_folded)

    def possible_repeats(self, df: DataFrame, hash_col: str) -> DataFrame:
        """Return the rows that may be duplicates, using a broadcast semi join to avoid a shuffle."""
        saturated = _counter_mask(hash_col).bitwiseAND(bitwise_not("_twice")) == 0
        return df.join(
            broadcast(self.words),
            [col("_word") == _word(hash_col, self.n_words), saturated],
            "semi",
        )
