from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossline.llm import queries, queries_sql
from lossline.llm.decontamination import detect_contamination, find_leaked_items
from lossline.llm.suffix_array import NOT_FOUND, SuffixArray
from tests.helpers import assert_same_result
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_table,
    documents,
    random_text,
    make_docs_with_duplicates,
)

QUESTION = " ".join(f"q{n}" for n in range(30))
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, "Two, words!"),
    (9, "straße ÉTÉ"),
    (3, None),
    (4, "?!"),
    (5, "again " * 20),
    (None, "one"),
]


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_contamination(text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, words(item))
        for item_id, item in items
        if item_id is not None and words(item)
    ):
        width = min(len(item), 13)
        ngrams = {tuple(item[n : n + width]) for n in range(len(item) - width + 1)}
        for start in (
            n
            for n in range(len(doc_words))
            if tuple(doc_words[n : n + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=40),
    st.lists(st.integers(NOT_FOUND, 2), max_size=15),
)
@settings(deadline=None, database=None, derandomize=True)
def test_suffix_array_finds_exactly_the_maximal_matches(text, query):
    text, query = [*text, 3], [*query, NOT_FOUND]
    index = SuffixArray.build(np.array(text))
    assert index.order.tolist() == sorted(range(len(text)), key=lambda n: text[n:])
    starts = [
        (i, j)
        for i in range(len(query))
        for j in range(len(text))
        if query[i - 1] != text[j - 1]
    ]
    matches = [
        [i, j, [a == b for a, b in zip(query[i:], text[j:])].index(False)]
        for i, j in starts
    ]
    actual = index.longest_matches(np.array(query), np.full(len(query), 2))
    assert sorted(actual.T.tolist()) == [match for match in matches if match[2] >= 2]


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_contamination_matches_sliding_window_reference(spark, block_bytes):
    rng = random.Random(3)
    question_words = QUESTION.split()
    items = (
        BENCHMARK_ITEMS
        + BENCHMARK_ITEMS[:1]
        + [(20 + n, " ".join(rng.choices("ab", k=25))) for n in range(3)]
    )
    texts = [" ".join(rng.choices("ab", k=900)) for _ in range(10)] + [
        " ".join(question_words[:12]),
        " ".join(question_words[12:]),
    ]
    texts += [
        f"{random_text(1, n)} {'-'.join(question_words[5:18]).upper()}"
        for n in (247, 248)
    ]
    texts += ["two", "words two_words", *EDGE_CASE_TEXTS]
    result_df = detect_contamination(
        make_docs_with_duplicates(spark, texts),
        make_corpus_table(spark, "benchmark", items),
        block_bytes=block_bytes,
    )
    rows = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert sorted(rows) == [
        (n, *expected_contamination(text, items)) for n, text in enumerate(texts)
    ]


def test_longest_match_reports_document_and_item_offsets(spark):
    question_words = QUESTION.split()
    docs = documents(
        spark,
        [
            " ".join(question_words[:14]),
            " ".join(["intro", "text", *question_words[4:24], "outro"]),
        ],
    )
    (leak,) = collect_by_id(
        find_leaked_items(
            detect_contamination(
                docs, make_corpus_table(spark, "benchmark", BENCHMARK_ITEMS)
            )
        ),
        "item_id",
    ).values()
    assert leak == {
        "item_id": 10,
        "length": 20,
        "doc_id": 1,
        "start": 2,
        "item_start": 4,
    }


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = detect_contamination(
        documents(spark, ["a b"]), make_corpus_table(spark, "benchmark", [])
    )
    assert result_df.collect() == [(0, 2, [], 0, [], False)]


def test_contamination_query_matches_reference_sql(spark, data_dir, corpus_db):
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_same_result(
        result_df, corpus_db.sql(queries_sql.BENCHMARK_CONTAMINATION_SQL)
    )
