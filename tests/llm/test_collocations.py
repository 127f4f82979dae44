from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossline.llm import automata, queries, queries_sql
from lossline.llm.automata import END, WeightedPaths, Transducer, union
from lossline.llm.collocations import split_score_sql, mine_collocations
from lossline.llm.phrase_counts import PhraseCounts
from tests.helpers import as_dicts, assert_same_result
from tests.llm.helpers import EDGE_CASE_TEXTS, make_corpus_table, documents, random_text

WORDS = ["", "a", "a\x00", "ab", "b", "é", "￿", "😀"]
SEQUENCES = st.lists(st.sampled_from(WORDS), min_size=1, max_size=3).map(tuple)
WEIGHTED_SEQUENCES = st.dictionaries(
    SEQUENCES, st.sampled_from([1, 1, 2, 2**40]), max_size=40
)


def as_paths(sequence_weights):
    labels = [
        [*map(WORDS.index, words), *[END] * (3 - len(words))]
        for words in sequence_weights
    ]
    weights = np.array(list(sequence_weights.values()), np.int64)
    return WeightedPaths(
        pa.array(WORDS), np.array(labels, np.int32).reshape(-1, 3).T, weights
    ).summed()


def listed(paths):
    return list(zip(map(tuple, paths.as_lists().to_pylist()), paths.weights.tolist()))


def count_phrases(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, *words[start:stop]] += 1
    return counts


def brute_force_collocations(rows, max_words, min_count, per_language):
    counts = count_phrases(rows, max_words)
    candidates = {
        path: freq
        for path, freq in counts.items()
        if len(path) > 2 and freq >= min_count
    }
    by_lang, nested = {}, set()
    for (lang, *words), freq in candidates.items():
        subphrases = {
            (lang, *words[start:stop])
            for stop in range(len(words) + 1)
            for start in range(stop)
        }
        nested |= {
            subphrase
            for subphrase in subphrases - {(lang, *words)}
            if 2 * freq >= counts[subphrase]
        }
    for lang, *words in candidates.keys() - nested:
        freq = counts[lang, *words]
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 10**6 * freq * freq // (split[0] * split[1])
        )
        score = 10**6 * freq * freq // (left * right)
        by_lang.setdefault(lang, []).append(
            (" ".join(words), freq, left, right, counts[(lang,)], score)
        )
    ranked = {
        lang: sorted(phrases, key=lambda row: (-row[-1], -row[1], row[0].encode()))
        for lang, phrases in by_lang.items()
    }
    return sorted(
        (lang, rank, *row)
        for lang, phrases in ranked.items()
        for rank, row in enumerate(phrases[:per_language], 1)
    )


@pytest.fixture(scope="module")
def odd_corpus():
    text_with_ties = (
        "New\tYork City; new york.\x0bÉ x\x01 y! É x y? ￿ z: 😀 z,\ra\xa0b c\n" * 4
    )
    texts = [
        *EDGE_CASE_TEXTS,
        text_with_ties,
        *(
            f"{random_text(n, 60, 1)}, the {random_text(n, 30, 2).replace(' ', ' the ')}"
            for n in range(40)
        ),
    ]
    rows = [
        (n % 30 or None, text, ["en", "en", None, "und", "", "pt br"][n % 6])
        for n, text in enumerate(texts)
    ]
    return rows + rows[-3:]


@settings(deadline=None)
@given(WEIGHTED_SEQUENCES, WEIGHTED_SEQUENCES, st.lists(SEQUENCES))
def test_union_of_serialized_transducers_sums_weights_and_supports_lookups(
    first, second, lookup_keys
):
    serialized = [
        Transducer.from_sorted(as_paths(sequence_weights)).to_bytes()
        for sequence_weights in (first, second)
    ]
    merged = union(Transducer.from_bytes(data).paths(3) for data in serialized)
    expected = Counter(first) + Counter(second)
    assert listed(merged) == sorted(expected.items())
    sequences = [*lookup_keys, *expected, (), ("unknown",), ("a",) * 4]
    weights = Transducer.from_sorted(merged).compose(
        pa.array(sequences, pa.list_(pa.string()))
    )
    assert list(weights) == [expected[words] for words in sequences]
    assert [merged.position(words) for words in sequences] == [
        sum(p < words for p in expected) for words in sequences
    ]


@settings(deadline=None)
@given(WEIGHTED_SEQUENCES)
def test_equivalent_states_at_same_depth_are_merged(sequence_weights):
    prefixes = {
        (),
        *(words[:depth] for words in sequence_weights for depth in (1, 2, 3)),
    }
    state_signatures = {
        (
            len(p),
            frozenset(
                (w[len(p) :], n)
                for w, n in sequence_weights.items()
                if w[: len(p)] == p
            ),
        )
        for p in prefixes
    }
    assert len(Transducer.from_sorted(as_paths(sequence_weights)).finals) == len(
        state_signatures
    )


def test_hash_collisions_do_not_merge_distinct_states(monkeypatch):
    monkeypatch.setattr(automata, "mix", np.zeros_like)
    sequence_weights = {("a", "a"): 1, ("ab", "b"): 1, ("b", "a"): 2, ("b", "b"): 1}
    assert (
        dict(listed(Transducer.from_sorted(as_paths(sequence_weights)).paths(3)))
        == sequence_weights
    )


def test_sequences_sort_correctly_when_keys_exceed_64_bits():
    labels = np.random.default_rng(1).integers(0, 3000, (8, 5000), np.int32)
    labels[:6, ::2] = labels[:6, 1::2]
    paths = WeightedPaths(
        pa.array([f"{n:04d}" for n in range(3000)]), labels, np.ones(5000, np.int64)
    ).summed()
    assert paths.labels.T.tolist() == sorted(labels.T.tolist())


@pytest.mark.parametrize(
    ("max_words", "min_count", "per_language"), [(3, 3, 2000), (4, 2, 25)]
)
def test_collocations_match_brute_force_on_edge_cases(
    spark, odd_corpus, request, max_words, min_count, per_language
):
    if max_words == 4:
        request.getfixturevalue("as_if_huge")
    collocations_df = mine_collocations(
        make_corpus_table(spark, "documents", odd_corpus),
        max_words,
        min_count,
        50,
        per_language,
    )
    expected = brute_force_collocations(odd_corpus, max_words, min_count, per_language)
    assert (
        sorted(tuple(row.values()) for row in as_dicts(collocations_df)) == expected
        and len(expected) >= 100
    )


def test_multi_stage_counts_are_exact_and_frequent_word_spans_ranges(spark, odd_corpus):
    rows = odd_corpus[8:]
    counts = PhraseCounts.build(
        make_corpus_table(spark, "documents", rows).repartition(5),
        3,
        1,
        shard_bytes=900,
        fan_out=4,
    )
    assert (
        len(counts.bounds) > 16
        and sum(bound[1] == "the" for bound in counts.bounds) > 1
    )
    assert {
        tuple(row["path"]): row["weight"] for row in as_dicts(counts.paths())
    } == count_phrases(rows, 3)


def test_collocations_query_matches_reference_sql(spark, data_dir, corpus_db):
    result_df = queries.phrase_collocations(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
    assert_same_result(result_df, corpus_db.sql(queries_sql.PHRASE_COLLOCATIONS_SQL))


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    cases = [
        (10**15, 10**15, 10**15 + 1),
        (10**15 - 1, 10**15 - 1, 10**15 - 1),
        (3 * 10**14 + 1, 10**18, 7 * 10**14),
    ]
    scores_df = spark.createDataFrame(cases, "a bigint, l bigint, r bigint").selectExpr(
        split_score_sql("a", "l", "r")
    )
    assert [row[0] for row in scores_df.collect()] == [
        10**6 * freq * freq // (left * right) for freq, left, right in cases
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " . "], ["too rare"]])
def test_returns_no_rows_without_frequent_phrases(spark, texts):
    assert mine_collocations(documents(spark, texts)).count() == 0
