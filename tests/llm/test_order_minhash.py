from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from lossline.llm.order_minhash import fingerprint, fingerprint_similarity
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, documents, random_text


def estimate_similarities(spark, pairs, **options):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, one string, other string"
    )
    fingerprints_df = pairs_df.withColumns(
        {side: fingerprint(side, **options) for side in ("one", "other")}
    )
    return [
        value
        for _, value in sorted(
            fingerprints_df.select(
                "n", fingerprint_similarity(col("one"), col("other"))
            ).collect()
        )
    ]


def collision_rate(left, right, k, n_picked, trials=3000):
    """Estimate the Order MinHash collision rate using true random permutations of occurrence-numbered k-mers."""

    def enumerate_kmers(text):
        data = text.encode() + b"\xff" * n_picked
        counts = Counter()
        return [
            (kmer := data[n : n + k], counts.update([kmer]) or counts[kmer])
            for n in range(len(data))
        ]

    kmer_lists = [enumerate_kmers(left), enumerate_kmers(right)]
    rng = random.Random(0)
    collisions = 0
    for _ in range(trials):
        rank = {entry: rng.random() for kmers in kmer_lists for entry in kmers}
        signatures = [
            [
                kmer
                for kmer, _ in sorted(
                    sorted(kmers, key=rank.get)[:n_picked], key=kmers.index
                )
            ]
            for kmers in kmer_lists
        ]
        collisions += signatures[0] == signatures[1]
    return collisions / trials


def test_similarity_approximates_reference_collision_rate(spark):
    first = random_text(1, 8)
    second = "Quite another half, with 0123 in it"
    pairs = [(first + second, second + first), (first + second, first + "!" + second)]
    pairs += [("ab" * 30, "ab" * 15), (first, second)]
    expected = [collision_rate(*pair, k=3, n_picked=2) for pair in pairs]
    assert estimate_similarities(spark, pairs, k=3, n_slots=2048) == pytest.approx(
        expected, abs=0.05
    )


def test_similarity_decreases_with_edits_and_reordering(spark):
    parts = [random_text(n, 200, 5) for n in range(16)]
    versions = [
        parts[:8],
        parts[:7] + parts[8:9],
        parts[:4] + parts[8:12],
        parts[8:],
        parts[:8][::-1],
    ]
    *edit_scores, reordered_score = estimate_similarities(
        spark,
        [(" ".join(parts[:8]), " ".join(version)) for version in versions],
        n_slots=256,
    )
    assert (
        edit_scores == sorted(set(edit_scores), reverse=True)
        and edit_scores[0] == 1
        and edit_scores[-1] < 0.05
    )
    assert reordered_score < 0.3


def test_edge_case_fingerprints_match_only_for_duplicates(spark):
    texts = EDGE_CASE_TEXTS * 2
    fingerprints = [
        row["print"]
        for row in collect_by_id(
            documents(spark, texts).withColumn("print", fingerprint("text"))
        ).values()
    ]
    assert (
        fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
        and fingerprints[0] == fingerprints[1]
    )
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1 and {
        len(value) for value in fingerprints
    } == {512}
    assert documents(spark, []).select(fingerprint("text")).collect() == []
