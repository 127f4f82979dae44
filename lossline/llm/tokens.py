"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lossline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    segment_ids,
    concat_ranges,
)
from lossline.llm.corpus import select_unique_documents
from lossline.llm.words import SPACE, block_slices, iter_text_blocks, to_utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BATCH_SIZE = 1 << 16
# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space followed by plain Latin text, which regex engines treat identically across Unicode versions.
PLAIN_WORD_PATTERN = r"^ [\n!-;?-zÀ-ÿ]{0,63}[!-;?-zÀ-ÿ]$"
TOKEN_CHUNKS_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary"
)

Encoder = Callable[[pa.Array], pa.ListArray]


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts.to_pylist()
    )
    return pa.array(encoded, pa.list_(pa.uint32()))


def _get_mergeable_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE tokenizer with ids in merge order, else return ``None``."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        == ("BPE", "ByteLevel", True)
        and not any(spec.get(step) for step in ("normalizer", "truncation", "padding"))
        and not (pre_tokenizer.get("add_prefix_space") or model.get("dropout"))
        and all(
            "<" in t["content"]
            and " " not in t["content"]
            and not (t["lstrip"] or t["rstrip"])
            for t in added_tokens
        )
    )
    if not is_supported:
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    # The vocabulary stores printable bytes as is and maps the rest to code points starting at U+0100.
    escaped_bytes = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(escaped_bytes)}
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merge_ids)
    }


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with the word offsets of each text.

    Splits before each space that follows a printable ASCII character or a two-byte letter, since no token spans
    such a boundary.
    """
    encoded = to_utf8_bytes(texts)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = sizes_to_offsets([len(text) for text in encoded])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > SPACE) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary[:-1] &= data == SPACE
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _encode_plain_words(
    encoding: tiktoken.Encoding, token_sizes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode plain words as one concatenated string, then split the ids back into words by byte offset."""
    ids = encoding.encode_to_numpy(
        pc.binary_join(to_list_array(words, np.array([0, len(words)])), "")[0].as_py()
    )
    return to_list_array(
        ids,
        np.searchsorted(
            sizes_to_offsets(token_sizes[ids]),
            sizes_to_offsets(pc.binary_length(words).to_numpy()),
        ),
    )


def load_encoder(definition: str) -> Encoder:
    """Build an encoder whose ids exactly match a ``tokenizers`` definition, without adding special tokens.

    A byte-level tokenizer never merges across words, so each distinct word in a block is encoded only once. Plain
    words use tiktoken with the same vocabulary, which is several times faster. Other tokenizers fall back to
    encoding one text at a time.
    """
    fallback_encoder = partial(_encode_full_texts, Tokenizer.from_str(definition))
    ranks = _get_mergeable_ranks(json.loads(definition))
    if ranks is None:
        return fallback_encoder
    encoding = tiktoken.Encoding(
        "words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_sizes = np.array([len(token) for token in sorted(ranks, key=ranks.get)])

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        words, offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        unique_words = words.dictionary.cast(pa.string())
        is_plain = pc.match_substring_regex(unique_words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = unique_words.filter(is_plain)
        encoded_blocks = [
            _encode_plain_words(encoding, token_sizes, plain_words[block])
            for block in block_slices(plain_words, ENCODE_BATCH_SIZE)
        ]
        reorder_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        ids = (
            pa.concat_arrays(
                [*encoded_blocks, fallback_encoder(unique_words.filter(~is_plain))]
            )
            .take(reorder_indices)
            .take(words.indices)
        )
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    return encode_by_word


def _tokenize_and_chunk_batches(
    definition: str, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    encode = None
    for block in iter_text_blocks(batches):
        encode = encode or load_encoder(definition)
        encoded = encode(block["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        ).astype("<u4", copy=False)
        doc_lengths = np.diff(encoded.offsets.to_numpy()).astype(np.int64) + 1
        n_chunks = -(-doc_lengths // capacity)
        doc_indices = segment_ids(n_chunks)
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_ends = (
            doc_lengths[doc_indices]
            - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
        )
        chunk_lengths = np.minimum(chunk_ends, capacity)
        columns = [
            block["doc_id"].take(doc_indices),
            chunk_indices.astype(np.int32),
            chunk_ends - chunk_lengths,
            chunk_lengths,
        ]
        columns.append(to_binary_array(ids, sizes_to_offsets(chunk_lengths)))
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).
    Only documents longer than ``capacity`` are split: the first chunk holds the remainder and the rest are full.
    A null or empty text yields one chunk containing only ``end_id``.

    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the maximum text.
    Other columns are ignored. The tokenizer file is read on the driver, from ``$TOKENIZER_DIR`` by default, and
    sent to the tasks.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    return select_unique_documents(docs).mapInArrow(
        partial(_tokenize_and_chunk_batches, definition, capacity, end_id),
        TOKEN_CHUNKS_SCHEMA,
    )
