from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lossline.llm import jaccard, prefixes, queries, queries_sql
from lossline.llm.components import connected_components
from tests.helpers import assert_same_result
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    tokenize_on_whitespace,
    collect_by_id,
    documents,
    random_text,
    make_docs_with_duplicates,
)


def shingles(text, width=5):
    words = tokenize_on_whitespace(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if x and len(x & y) >= threshold * len(x | y)
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words[rng.randrange(4) :])


def make_borderline_duplicates():
    """Generate a chain of incrementally edited texts and many variants of a base text that is not included."""
    rng = random.Random(1)
    chain = [random_text(1, 90)]
    for _ in range(25):
        chain.append(
            apply_random_edits(chain[-1], rng, rng.randint(1, 2)) + " more words"
        )
    variants = [
        apply_random_edits(random_text(2, 100), rng, rng.randint(1, 3))
        for _ in range(150)
    ]
    with_boilerplate = [
        f"{random_text(3, 40)} {random_text(n, n % 12)}" for n in range(100, 140)
    ]
    boundary_texts = [
        "a b c d e f g",
        "A B c d e f g h",
        "a b c d e f g h i j",
        "b a",
        "B\ta",
        "a b",
    ]
    return (
        chain
        + variants
        + with_boilerplate
        + boundary_texts
        + EDGE_CASE_TEXTS * 2
        + [EDGE_CASE_TEXTS[-1] + " end"]
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr("lossline.llm.shingles.MIN_HOT_DOCUMENTS", 20)
        monkeypatch.setattr(jaccard, "SETS_PER_TILE_SIDE", 48)
    texts = make_borderline_duplicates()
    sets = [shingles(text) for text in texts]
    roots = reference_connected_components(
        range(len(texts)), similar_pairs(sets, Fraction(3, 4))
    )
    groups_df = jaccard.near_duplicate_groups(
        make_docs_with_duplicates(spark, texts),
        class_bounds=(2, 10) if crowded else (32, 1024),
    )
    assert sorted(groups_df.collect()) == [
        (n, len(shingle_set), roots[n]) for n, shingle_set in enumerate(sets)
    ]


def test_similarity_join_returns_all_similar_pairs_of_distinct_texts(spark):
    texts = make_borderline_duplicates()
    sets = [shingles(text) for text in texts]
    distinct = [
        shingle_set if sets.index(shingle_set) == n else set()
        for n, shingle_set in enumerate(sets)
    ]
    _, edges_df = jaccard.similarity_join(documents(spark, texts), every_pair=True)
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in similar_pairs(distinct, 0.75)
    ]
    assert sorted(edges_df.collect()) == expected


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 3), Fraction(1)])
@pytest.mark.parametrize("class_bounds", [(2, 2), (20, 45), (999, 999)])
def test_similar_sets_share_a_signature_within_size_bounds(threshold, class_bounds):
    rng = random.Random(2)
    bases = [[rng.getrandbits(63) for _ in range(size)] for size in (2, 5, 18, 35, 70)]
    sets = [
        {t for t in base if rng.random() < keep_prob} or {1}
        for base in bases
        for keep_prob in np.linspace(0.5, 1, 60)
    ]
    counts = Counter(token for token_set in sets for token in token_set)
    shared_tokens = [
        sorted((counts[token], token) for token in token_set if counts[token] > 1)
        for token_set in sets
    ]
    frequencies, tokens = np.array(sum(shared_tokens, [])).T
    sizes = [
        np.array([len(entries) for entries in table]) for table in (shared_tokens, sets)
    ]
    size_bounds = defaultdict(dict)
    for row, signature, size in prefixes.signatures(
        tokens, frequencies, *sizes, threshold, class_bounds
    ).T.tolist():
        size_bounds[row][signature] = size
    for a, b in similar_pairs(sets, threshold):
        assert any(
            size >= len(sets[b]) and size_bounds[b].get(s, 0) >= len(sets[a])
            for s, size in size_bounds[a].items()
        )


def test_large_near_duplicate_group_needs_one_edge_per_text(spark):
    texts = [f"{random_text(4, 100)} copy{n % 600}" for n in range(1200)]
    membership_df, edges_df = jaccard.similarity_join(documents(spark, texts))
    assert [row["representative"] for row in collect_by_id(membership_df).values()] == [
        n % 600 for n in range(1200)
    ]
    assert tuple(
        edges_df.selectExpr("count(*)", "count(DISTINCT a)", "min(similarity)").first()
    ) == (599, 1, 96 / 98)


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_on_chain_and_star_graphs(spark, links_per_task):
    edges = (
        [(n, n + 1) for n in range(-50, 100)]
        + [(2**62, n) for n in range(200, 300)]
        + [(500, 501), (501, 500)]
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    ).collect()
    assert sorted(actual) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_near_duplicates_query_matches_reference_sql(spark, data_dir, corpus_db):
    assert_same_result(
        queries.near_duplicates(spark, data_dir),
        corpus_db.sql(queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
    )
