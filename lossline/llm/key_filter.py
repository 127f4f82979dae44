"""Size-bounded Bloom filter that lets tasks skip lookups for keys missing from a sharded table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from lossline.llm.arrays import mix
from lossline.llm.grouping import Batches, map_groups
from lossline.runtime.bounded import collect_records

KEYS_PER_WORD, BITS_PER_KEY = 4, 3
MAX_WORDS, PIECE_WORDS = 1 << 21, 1 << 12

_FILTER_CHUNKS_SCHEMA = "start bigint, words binary"


def _places(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bitmask. A key's bits share one word, so a lookup needs one memory access."""
    hashes = mix(keys)
    masks = np.zeros(len(keys), np.int64)
    for _ in range(BITS_PER_KEY):
        masks |= 1 << (hashes & 63)
        hashes >>= 6
    return hashes & (n_words - 1), masks


def _build_partial_filter(n_words: int, batches: Batches) -> Batches:
    """Build a Bloom filter for one partition's keys and yield its non-zero chunks."""
    words = np.zeros(n_words, np.int64)
    for batch in batches:
        np.bitwise_or.at(words, *_places(batch[0].unique().to_numpy(), n_words))
    for start in range(0, n_words, PIECE_WORDS):
        if (chunk := words[start : start + PIECE_WORDS]).any():
            yield pa.record_batch({"start": [start], "words": [chunk.tobytes()]})


def _merge_filter_chunk(start: tuple[int], batches: Batches) -> Batches:
    chunks = (
        np.frombuffer(chunk.as_py(), np.int64)
        for batch in batches
        for chunk in batch["words"]
    )
    yield pa.record_batch(
        {"start": list(start), "words": [reduce(np.bitwise_or, chunks).tobytes()]}
    )


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter with no false negatives. Once its size reaches ``max_words``, the false positive rate rises."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, max_words: int = MAX_WORDS) -> KeyFilter:
        """Build a filter from a single column of non-null integers, which may contain duplicates.

        ``max_words`` must be a power of two.
        """
        (n_keys,) = keys.select(approx_count_distinct(keys[0])).first()
        n_words = min(1 << (n_keys // KEYS_PER_WORD).bit_length(), max_words)
        chunks_df = keys.mapInArrow(
            partial(_build_partial_filter, n_words), _FILTER_CHUNKS_SCHEMA
        )
        words = np.zeros(n_words, np.int64)
        for chunk in collect_records(
            map_groups(
                chunks_df, ["start"], _merge_filter_chunk, _FILTER_CHUNKS_SCHEMA
            ),
            max(n_words // PIECE_WORDS, 1),
        ):
            words[chunk["start"] : chunk["start"] + PIECE_WORDS] = np.frombuffer(
                chunk["words"], np.int64
            )
        return cls(words)

    def admits(self, keys: np.ndarray) -> np.ndarray:
        word_indices, masks = _places(keys, len(self.words))
        return self.words[word_indices] & masks == masks
