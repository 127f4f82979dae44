from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from lossline.llm import parcels, queries
from lossline.llm.contexts import lookup
from lossline.llm.key_filter import KeyFilter
from lossline.llm.suffix_tree import SuffixTree
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    tokenize_on_whitespace,
    collect_by_id,
    documents,
    random_text,
    make_docs_with_duplicates,
)

TRAINING_TEXTS = [
    f"{random_text(n, 30, 2)} THE quick brown fox {random_text(-n, 5, 4)} one brown dog"
    for n in range(60)
] + EDGE_CASE_TEXTS
UNSEEN_TEXTS = [
    "the quick brown fox",
    "the quick brown dog",
    "never seen before",
    random_text(99, 200),
]
END, RARE = " end", " rare"


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree language model."""

    def __init__(self, texts, depth=3, min_count=8, min_divergence=8.0):
        self.words = Counter(
            word for text in texts for word in [*tokenize_on_whitespace(text), END]
        )
        self.total = self.words.total() + 0.5 * (len(self.words) + 1)
        self.root = {
            w: self.alone(w)
            for w, n in self.words.items()
            if n >= min_count or w == END
        }
        self.root[RARE] = 1 - sum(self.root.values())
        next_symbol_counts = defaultdict(Counter)
        for symbols in map(self.symbols, texts):
            for pos, symbol in enumerate(symbols):
                for size in range(1, min(depth, pos) + 1):
                    next_symbol_counts[symbols[pos - size : pos]][symbol] += 1
        self.following = {
            c: counts
            for c, counts in next_symbol_counts.items()
            if counts.total() >= min_count or len(c) == 1
        }
        self.sizes = {
            context: counts.total() for context, counts in self.following.items()
        }
        retained_contexts = [
            c
            for c, size in self.sizes.items()
            if size * self.divergence(c) >= min_divergence
        ]
        self.states = {
            context[n:] for context in retained_contexts for n in range(len(context))
        } | {()}

    def alone(self, word):
        return (self.words[word] + 0.5) / self.total

    def symbols(self, text):
        return tuple(
            word if word in self.root else RARE
            for word in [*tokenize_on_whitespace(text), END]
        )

    def probability(self, context, symbol):
        if not context:
            return self.root[symbol]
        counts = self.following[context]
        return (
            max(counts[symbol] - 1, 0)
            + len(counts) * self.probability(context[1:], symbol)
        ) / self.sizes[context]

    def divergence(self, context):
        pairs = (
            (self.probability(context, s), self.probability(context[1:], s))
            for s in self.root
        )
        return sum(prob * math.log(prob / parent_prob) for prob, parent_prob in pairs)

    def row(self, doc_id, text):
        tokens = [*tokenize_on_whitespace(text), END]
        symbols = self.symbols(text)
        score = 0
        for pos, (token, symbol) in enumerate(zip(tokens, symbols)):
            state = next(
                c
                for size in (3, 2, 1, 0)
                if (c := symbols[max(pos - size, 0) : pos]) in self.states
            )
            score += math.log10(
                self.probability(state, symbol) * self.alone(token) / self.root[symbol]
            )
        counts = {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in self.words for token in tokens),
        }
        base_score = sum(math.log10(self.alone(token)) for token in tokens)
        return pytest.approx(
            counts | {"base_score": base_score, "score": score}, rel=1e-7, abs=1e-6
        )


@pytest.fixture(scope="module")
def model(spark):
    return SuffixTree.fit(
        make_docs_with_duplicates(spark, TRAINING_TEXTS),
        min_count=8,
        min_divergence=8.0,
    )


def test_scores_match_reference_implementation(spark, model):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    assert (
        model.contexts.retained.sum()
        == len(reference.states)
        < len(reference.following)
    )
    assert collect_by_id(model.score(make_docs_with_duplicates(spark, texts))) == {
        n: reference.row(n, text) for n, text in enumerate(texts)
    }


@pytest.mark.parametrize("min_share", [0.001, 0.01, 1.0])
def test_scores_are_independent_of_min_share(spark, tmp_path, min_share):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    SuffixTree.fit(documents(spark, TRAINING_TEXTS), min_share=min_share).save(
        f"{tmp_path}/tree"
    )
    actual = collect_by_id(
        SuffixTree.load(spark, f"{tmp_path}/tree").score(documents(spark, texts))
    )
    assert actual == {n: reference.row(n, text) for n, text in enumerate(texts)}


def test_fit_and_score_fits_on_training_rows_only(spark):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    _, scores_df = SuffixTree.fit_and_score(
        make_docs_with_duplicates(spark, texts),
        col("doc_id") < len(TRAINING_TEXTS),
        min_share=0.01,
    )
    assert collect_by_id(scores_df) == {
        n: reference.row(n, text) for n, text in enumerate(texts)
    }


def test_scores_are_independent_of_wave_count(spark):
    docs_df = make_docs_with_duplicates(spark, TRAINING_TEXTS + UNSEEN_TEXTS)
    is_training = col("doc_id") < len(TRAINING_TEXTS)
    one_wave_scores, three_wave_scores = (
        collect_by_id(
            SuffixTree.fit_and_score(docs_df, is_training, min_share=0.01, waves=n)[1]
        )
        for n in (1, 3)
    )
    assert one_wave_scores == three_wave_scores


def test_large_key_filter_merges_keys_from_all_partitions(spark):
    merged_filter = KeyFilter.of(spark.range(0, 100_000, numPartitions=3))
    assert (
        merged_filter.admits(np.arange(100_000)).all()
        and merged_filter.admits(np.arange(100_000, 200_000)).mean() < 0.02
    )


def test_key_filter_has_no_false_negatives_even_when_saturated(spark):
    keys = np.arange(-5000, 5000)
    absent_keys = np.arange(5000, 50_000)
    default_filter = KeyFilter.of(spark.range(-5000, 5000))
    saturated_filter = KeyFilter.of(spark.range(-5000, 5000), max_words=4)
    assert (
        default_filter.admits(keys).all()
        and default_filter.admits(absent_keys).mean() < 0.02
    )
    assert saturated_filter.admits(keys).all() and len(saturated_filter.words) == 4
    assert not KeyFilter.of(spark.range(0)).admits(keys).any()


def test_probabilities_sum_to_one_for_every_state(model):
    contexts = model.contexts
    count_lookup = lookup(*(column.to_numpy() for column in model.counts.toArrow()))
    for state in np.flatnonzero(contexts.retained):
        keys = state * contexts.n_symbols + np.arange(contexts.n_symbols)
        assert contexts.probabilities(keys, count_lookup).sum() == pytest.approx(1)


def test_reloaded_model_uses_multi_word_contexts(spark, model, tmp_path):
    model.save(f"{tmp_path}/tree")
    same_words_df = documents(
        spark, ["quick brown fox one brown dog", "quick brown dog one brown fox"]
    )
    scores = collect_by_id(
        SuffixTree.load(spark, f"{tmp_path}/tree").score(same_words_df)
    )
    assert (
        scores[0]["base_score"] == scores[1]["base_score"]
        and scores[0]["score"] > scores[1]["score"] + 1
    )


def test_empty_tables(spark):
    untrained = SuffixTree.fit(documents(spark, []))
    assert untrained.score(documents(spark, [])).count() == 0
    assert tuple(untrained.score(documents(spark, ["a b"])).first()) == (0, 3, 0, 0, 0)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = queries.language_model_scores(spark, data_dir).where("held_out")
    score, base_score = held_out_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert base_score < score < 0


@pytest.mark.parametrize("n_shards", [1, 3, 5000])
def test_packed_records_round_trip_for_any_shard_count(n_shards):
    fields = np.random.default_rng(0).integers(-(2**63), 2**63, (3, 1000))
    chunks = parcels._iter_chunks(
        [parcels.pack(parcels.assign_shards(fields[0], n_shards), fields)]
    )
    assert sorted(
        record for *_, chunk_fields in chunks for record in zip(*chunk_fields)
    ) == sorted(zip(*fields))


@pytest.mark.parametrize("copies", [8, 40])
def test_duplicate_texts_produce_one_row_per_branch(spark, copies):
    words = [f"word{n}" for n in range(50)]
    tree = SuffixTree.fit(
        documents(spark, [" ".join(words)] * copies), min_share=1.0, waves=1
    )
    assert tree.branches.count() == len(words) <= tree.n_tokens / 8


def test_model_saved_with_flattened_branches_matches_reference(spark, tmp_path):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    tree = SuffixTree.fit(documents(spark, TRAINING_TEXTS), min_share=0.01, waves=1)
    flattened_df = tree.branches.selectExpr(
        "home", "inline(arrays_zip(keys, costs)) AS (key, cost)"
    )
    replace(tree, branches=flattened_df).save(f"{tmp_path}/tree")
    actual = collect_by_id(
        SuffixTree.load(spark, f"{tmp_path}/tree").score(
            documents(spark, UNSEEN_TEXTS), waves=1
        )
    )
    assert actual == {n: reference.row(n, text) for n, text in enumerate(UNSEEN_TEXTS)}
