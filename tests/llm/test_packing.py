from __future__ import annotations

import json
import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lossline.llm import queries
from lossline.llm.packing import pack_chunks, build_packed_sequences, packing_manifest
from lossline.llm.packing_plan import best_fit, plan_patterns
from lossline.llm.tokens import default_tokenizer_path, load_encoder
from tests.helpers import as_dicts
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_docs_with_duplicates,
)

FRAGMENTS = [
    *" \n\t  \x85'.!1×éß中😀",
    " ",
    " ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "\r\n",
]


@pytest.fixture(scope="module")
def definition():
    return Path(default_tokenizer_path()).read_text()


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return load_encoder(definition)


def validate_and_count_sequences(manifest_df, texts, encode, capacity):
    """Validate chunks against the tokenizer and check for gaps; return the sequence count and its lower bound."""
    expected, sequence_lengths = [], Counter()
    for doc_id, text in texts:
        token_ids = np.array([*encode(text), 0], "<u4")
        starts = [
            0,
            *range((len(token_ids) - 1) % capacity + 1, len(token_ids), capacity),
        ]
        chunks = enumerate(zip(starts, np.split(token_ids, starts[1:])))
        expected += [
            (doc_id, n, start, len(chunk), zlib.crc32(chunk))
            for n, (start, chunk) in chunks
        ]
    rows = as_dicts(manifest_df, "sequence_id", "offset")
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    for row in rows:
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths), math.ceil(sequence_lengths.total() / capacity)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none(),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None, derandomize=True, max_examples=400)
def test_encoding_by_distinct_words_matches_reference_tokenizer(
    encoder, plain_ids, texts
):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        plain_ids(text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(definition, plain_ids):
    lowercase_definition = json.dumps(
        json.loads(definition) | {"normalizer": {"type": "Lowercase"}}
    )
    assert load_encoder(lowercase_definition)(
        pa.array(["Some WORDS here"])
    ).to_pylist() == [plain_ids("some words here")]


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None, database=None, derandomize=True)
def test_plan_assigns_each_chunk_exactly_once(lengths):
    patterns = list(plan_patterns(np.bincount(np.array(lengths, int), minlength=31)))
    assert sorted(
        length for pattern, count in patterns for length in pattern * count
    ) == sorted(lengths)
    assert all(sum(pattern) <= 30 and count > 0 for pattern, count in patterns)


def test_exact_complements_beat_best_fit_on_its_worst_case():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert sum(count for _, count in plan_patterns(counts)) == 9 * 10**9
    assert sum(count for _, count in best_fit(counts, 100)) == 11 * 10**9


def test_edge_case_documents_are_chunked_and_packed(spark, plain_ids):
    texts = (
        [" a" * n for n in (62, 63, 64, 127, 128)]
        + ["the same"] * 300
        + EDGE_CASE_TEXTS
    )
    manifest_df = packing_manifest(make_docs_with_duplicates(spark, texts), capacity=64)
    n_sequences, lower_bound = validate_and_count_sequences(
        manifest_df, enumerate(texts), plain_ids, 64
    )
    assert n_sequences <= lower_bound + 3


def test_packed_sequences_contain_chunk_token_ids(spark, plain_ids):
    texts = [random_text(n, n) for n in range(20)]
    rows = build_packed_sequences(documents(spark, texts), capacity=128).collect()
    assert sorted(doc_id for row in rows for doc_id in row.doc_ids) == list(range(20))
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == [
            i for n in row.doc_ids for i in [*plain_ids(texts[n]), 0]
        ]


def test_chunk_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="9 tokens"):
        pack_chunks(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_corpus_packs_within_one_percent_of_lower_bound(
    spark, data_dir, corpus_db, plain_ids
):
    texts = corpus_db.sql("SELECT doc_id, text FROM documents").fetchall()
    n_sequences, lower_bound = validate_and_count_sequences(
        queries.packed_pieces(spark, data_dir), texts, plain_ids, 2048
    )
    assert n_sequences <= 1.01 * lower_bound
