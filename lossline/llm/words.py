"""Split a partition's texts into blocks, then tokenize and hash each block with vectorized operations.

Words are compared by 64-bit hash. The collision probability for any given pair of distinct words is 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lossline.llm.arrays import sizes_to_offsets, mix, run_bounds

BLOCK_BYTES = 4 << 20
ROW_OVERHEAD = 64
LONG_WORD_BYTES = 32
SPACE = 0x20


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and then maps separators to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TRANSLATION = _build_translation_table([SPACE, *range(0x09, 0x0E)])
PUNCTUATION_TRANSLATION = _build_translation_table(
    byte for byte in range(0x80) if not chr(byte).isalnum()
)


def block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``max_bytes``. Texts are never split, so a block may exceed the limit."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD)
    return [
        slice(start, end)
        for start, end in pairwise(run_bounds(ends // max_bytes).tolist())
    ]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column, so task memory does not grow with the input."""
    for batch in batches:
        yield from (batch[block] for block in block_slices(batch["text"], max_bytes))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(len(data), "<i8", data + bytes(8), strides=1)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The words of text ``i`` have indices ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        encoded = to_utf8_bytes(texts)
        data = b" ".join([b"", *encoded, b""]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        text_starts = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data,
            text_starts,
            starts,
            edges[1::2] - edges[::2],
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash every word in 8-byte chunks, vectorized across words."""
        chunks = sliding_uint64(self.data)
        masks = np.array([*((1 << 8 * size) - 1 for size in range(8)), -1])
        hashes = mix(
            mix(chunks[self.starts] & masks[np.minimum(self.sizes, 8)]) + self.sizes
        )
        remaining = np.arange(len(hashes))
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = remaining[self.sizes[remaining] > offset]
            chunk = (
                chunks[self.starts[remaining] + offset]
                & masks[np.minimum(self.sizes[remaining] - offset, 8)]
            )
            hashes[remaining] = mix(hashes[remaining] ^ chunk)
        for word_idx in remaining[self.sizes[remaining] > LONG_WORD_BYTES]:
            start = self.starts[word_idx]
            hashes[word_idx] = (
                xxhash.xxh3_64_intdigest(
                    self.data[start : start + self.sizes[word_idx]]
                )
                - 2**63
            )
        return hashes
