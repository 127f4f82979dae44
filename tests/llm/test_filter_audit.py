from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import xxhash64

from lossline.llm import queries, queries_sql
from lossline.llm.counting_bloom import CountingBloomFilter
from lossline.llm.filter_audit import audit_filters, find_exact_duplicates
from tests.helpers import as_dicts, assert_same_result, column, session_settings
from tests.llm.helpers import EDGE_CASE_TEXTS, make_corpus_table, documents, random_text


def get_failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_texts = [
        other_text or ""
        for n, other_text, *_ in rows
        if None not in (n, doc_id) and n < doc_id
    ]
    conditions = [
        len(words) < 200,
        2 * len(set(words)) < len(words),
        50 * len(re.findall("[A-Z]", text)) > len(text),
    ]
    return {
        filter_id
        for filter_id, fails in zip(
            "ABCDE", [*conditions, set(text) & set("#$%&*|"), text in earlier_texts]
        )
        if fails
    }


def brute_force_audit(rows, labels):
    """Compute the expected audit by applying the filters sequentially in every order."""
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} for index in (1, 2)
    )
    filter_results = [
        (source or "", n, get_failed_filters(n, text or "", rows))
        for n, text, _, source in rows
    ]
    metrics, shapley_totals = {}, Counter()
    for group in {source for source, *_ in filter_results}:
        for order in map("".join, permutations("ABCDE")):
            remaining = group_rows = [
                (n, failed) for source, n, failed in filter_results if source == group
            ]
            for step, filter_id in enumerate(order, 1):
                removed = [n for n, failed in remaining if filter_id in failed]
                remaining = [
                    (n, failed) for n, failed in remaining if filter_id not in failed
                ]
                n_redundant = sum(
                    filter_id in failed for _, failed in group_rows
                ) - len(removed)
                n_exclusive = sum(failed == {filter_id} for _, failed in group_rows)
                removed_by_label = [
                    sum(n in labeled_ids for n in removed)
                    for labeled_ids in (good_ids - {None}, toxic_ids - {None})
                ]
                metrics[group, order, step] = [
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_exclusive,
                    *removed_by_label,
                ]
                shapley_totals[group, filter_id] += len(removed)
    return sorted(
        (*key, *values, shapley_totals[key[0], key[1][key[2] - 1]])
        for key, values in metrics.items()
    )


def test_audit_matches_brute_force_on_edge_cases(spark):
    clean = random_text(1, 300, 5)
    half_unique = " ".join(f"w{n % 100}" for n in range(200))
    boundary_texts = [
        clean,
        half_unique,
        half_unique + " w0",
        half_unique[3:],
        "A" + "é" * 49,
        "A" + "😀" * 48,
        clean + " |",
        clean.upper(),
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts] * 2 + [
        clean + " ",
        clean.replace(" ", "\x0b"),
        clean.replace(" ", "\xa0"),
    ]
    rows = [
        (50 - n, text, "en", ["web", "books", None, ""][n % 7 % 4])
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[-1],
        rows[9],
        (None, clean, None, "web"),
        (50, "another text under a used id", None, "web"),
    ]
    labels = [(n, n % 2, n % 3 % 2) for n in range(20, 60)] + [
        (42, 1, None),
        (43, 1, 1),
        (None, 1, 1),
        (17, None, 2),
    ]
    audit_df = audit_filters(
        make_corpus_table(spark, "documents", rows),
        make_corpus_table(spark, "labels", labels),
    )
    assert sorted(
        tuple(row.values()) for row in as_dicts(audit_df)
    ) == brute_force_audit(rows, labels)


def test_audit_query_matches_reference_sql(spark, data_dir, corpus_db):
    assert_same_result(
        queries.filter_interactions(spark, data_dir),
        corpus_db.sql(queries_sql.FILTER_INTERACTIONS_SQL),
    )


def test_merged_bloom_filters_have_few_false_positives_and_no_false_negatives(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN id % 15000 ELSE id END AS value"
    df = (
        spark.range(0, 30_000, 1, 5)
        .selectExpr("id", value_expr)
        .withColumn("text_hash", xxhash64("value"))
    )
    duplicates = {value for value, n in Counter(column(df, "value")).items() if n > 1}
    for max_words, max_false_positives in [(1 << 20, 20), (256, 200), (1, 20_000)]:
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
        ):
            sketch = CountingBloomFilter.count(df, "text_hash", max_words)
        candidates = set(column(sketch.possible_repeats(df, "text_hash"), "value"))
        assert (
            duplicates <= candidates
            and len(candidates - duplicates) <= max_false_positives
            and sketch.words.count() <= max_words
        )


def test_hash_collisions_do_not_mark_distinct_texts_as_duplicates(spark):
    texts_df = documents(spark, ["a", "b", "a", "c", "b"]).selectExpr(
        "doc_id", "text", "7L AS text_hash"
    )
    assert column(
        find_exact_duplicates(texts_df, texts_df.drop("text")), "doc_id", "doc_id"
    ) == [2, 4]


def test_audit_supports_custom_filters_grouping_and_empty_tables(spark):
    docs = documents(spark, ["one", "one", "two words"])
    empty_labels_df = make_corpus_table(spark, "labels", [])
    audit_df = audit_filters(
        docs, empty_labels_df, {"S": "size(words) < 2"}, "C", part="lang"
    )
    result_df = audit_df.where("filter_order = 'CS'").select(
        "step", "kept", "removed", "redundant", "shapley"
    )
    assert sorted(result_df.collect()) == [(1, 2, 1, 0, 1), (2, 1, 1, 1, 3)]
    assert audit_filters(docs.limit(0), empty_labels_df).count() == 0
    with pytest.raises(ValueError):
        audit_filters(docs, empty_labels_df, {"E": "true"})
