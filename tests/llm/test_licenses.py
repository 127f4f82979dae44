from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lossline.llm import queries
from lossline.llm.arrays import mix
from lossline.llm.license_templates import GNU_HEADER, MIT_GRANT, TEMPLATES
from lossline.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    UNKNOWN_VARIANT,
    banded_alignment,
    scan_licenses,
    winnow,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    make_docs_with_duplicates,
)

WORDS = st.lists(st.integers(0, 3), max_size=12)
NOTICE_LINES = {
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "All rights reserved": "All-Rights-Reserved",
}


def notices(spark, texts):
    return [
        row["notices"]
        for row in collect_by_id(scan_licenses(documents(spark, texts))).values()
    ]


@given(WORDS, WORDS)
@settings(deadline=None, database=None, derandomize=True)
def test_wide_band_score_matches_full_alignment(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        match_score = MATCH if template[i] == text[j] else MISMATCH
        scores[i + 1, j + 1] = max(
            0,
            scores[i, j] + match_score,
            scores[i, j + 1] + GAP,
            scores[i + 1, j] + GAP,
        )
    assert banded_alignment(template, text, 0, 12).score == scores.max()


@given(WORDS, WORDS, st.lists(st.integers(0, 99), min_size=3, max_size=3))
@settings(deadline=None, database=None, derandomize=True)
def test_texts_with_common_trigram_share_a_fingerprint(prefix, suffix, trigram):
    trigram_hashes, text_hashes = (
        winnow(mix(np.array(tokens)), np.array([0, len(tokens)]))[1]
        for tokens in (trigram, prefix + trigram + suffix)
    )
    assert set(trigram_hashes) & set(text_hashes)


def test_distinguishes_each_template_from_similar_licenses(spark):
    actual = notices(
        spark,
        [
            f"{random_text(n, 9)} 😀\n{template.text}\n{random_text(-n, 9)}"
            for n, template in enumerate(TEMPLATES)
        ],
    )
    assert [
        [(n["license"], n["coverage"]) for n in doc_notices] for doc_notices in actual
    ] == [[(t.license, 1)] for t in TEMPLATES]


def test_reports_span_and_coverage_of_reworded_notice_in_long_text(spark):
    reworded = MIT_GRANT.replace("free of charge, ", "").replace(
        "any person", "each and every one"
    )
    reworded = reworded.replace("\n", "\n# ")
    text = f"{random_text(1, 20_000)} {reworded.upper()} é All rights reserved. All rights reserved."
    (actual,) = notices(spark, [text])
    assert [notice["license"] for notice in actual] == [
        "MIT",
        "All-Rights-Reserved",
        "All-Rights-Reserved",
    ]
    assert (
        actual[0]["notice"] == reworded.upper()[:-1]
        and 0.9 < actual[0]["coverage"] < 0.96
    )
    assert all(
        text[notice["start"] : notice["end"]] == notice["notice"] for notice in actual
    )


def test_long_insertion_or_deletion_does_not_split_notice(spark):
    words = MIT_GRANT.split()
    head = words[: len(words) // 2]
    tail = words[len(words) // 2 :]
    edited = [" ".join([*head, *["clause"] * size, *tail]) for size in (20, 60)] + [
        " ".join(head[:-10] + tail[10:])
    ]
    *standalone, adjacent = notices(spark, [*edited, f"{MIT_GRANT} {edited[1]}"])
    assert [
        [(n["license"], n["notice"]) for n in doc_notices] for doc_notices in standalone
    ] == [[("MIT", text[:-1])] for text in edited]
    assert [notice["notice"] for notice in adjacent] == [MIT_GRANT[:-1], edited[1][:-1]]


def test_restricted_or_unknown_variant_is_not_classified_as_more_permissive(spark):
    format_cc_notice = "This work is licensed under a Creative Commons Attribution-{} 3.0 Unported License.".format
    lgpl_notice = GNU_HEADER.format(
        "GNU Lesser General Public License", "version 2.1"
    ).replace("program", "library")
    cases = {
        format_cc_notice("NoDerivs"): "CC-BY-ND-3.0",
        format_cc_notice("NonCommercial-NoDerivs"): "CC-BY-NC-ND-3.0",
        lgpl_notice: "LGPL-2.1",
        "SPDX-License-Identifier: CC-BY-4.0": "CC-BY-4.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License": UNKNOWN_VARIANT,
        # These licenses are made up for the test.
        format_cc_notice("NoRobots"): UNKNOWN_VARIANT,
        "Licensed under CC BY-XX 4.0": UNKNOWN_VARIANT,
        "Released under the Restricted MIT License": UNKNOWN_VARIANT,
        GNU_HEADER.format(
            "GNU Narrower General Public License", "version 3"
        ): UNKNOWN_VARIANT,
    }
    assert [
        [n["license"] for n in doc_notices]
        for doc_notices in notices(spark, list(cases))
    ] == [[name] for name in cases.values()]


def test_scan_matches_brute_force_alignment(spark):
    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    def find_best_match(text):
        candidates = []
        for index, template in enumerate(TEMPLATES):
            template_words, key_phrases = tokenize(template.text), list(
                map(tokenize, template.key_phrases)
            )
            if all(set(phrase) <= set(text) for phrase in key_phrases):
                score, matched = banded_alignment(
                    template_words, text, 0, len(template_words) + len(text)
                )
                if len(matched) >= 0.7 * len(template_words) and all(
                    set(phrase) <= {text[n] for n in matched} for phrase in key_phrases
                ):
                    span = " ".join(["", *text[matched[0] : matched[-1] + 1], ""])
                    is_variant = any(
                        " ".join(["", *phrase, ""]) not in span
                        for phrase in key_phrases
                    )
                    candidates.append(
                        (-score, is_variant, -len(matched) / len(template_words), index)
                    )
        return [
            (UNKNOWN_VARIANT if is_unknown else TEMPLATES[n].license, -neg_coverage)
            for _, is_unknown, neg_coverage, n in sorted(candidates)[:1]
        ]

    rng = random.Random(2)
    texts = [tokenize(t.text) for t in TEMPLATES if len(tokenize(t.text)) >= 9]
    for text in texts:
        position = rng.randrange(len(text))
        text[position : position + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
    actual = notices(spark, map(" ".join, texts))
    assert [
        [(n["license"], n["coverage"]) for n in doc_notices] for doc_notices in actual
    ] == list(map(find_best_match, texts))


def test_near_misses_and_edge_cases_have_no_notices(spark):
    texts = [
        "Released under the Zork License",
        "all rights",
        "reserved",
        MIT_GRANT[:150],
        *EDGE_CASE_TEXTS,
    ]
    assert [
        row.notices
        for row in scan_licenses(make_docs_with_duplicates(spark, texts)).collect()
    ] == [[]] * (len(texts) + 3)
    assert notices(spark, []) == []


def test_detects_every_notice_line_in_corpus(spark, data_dir, corpus_db):
    texts = corpus_db.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = +Counter(
        {
            (n, name): text.count(line)
            for n, text in texts
            for line, name in NOTICE_LINES.items()
        }
    )
    rows = queries.license_notices(spark, data_dir).collect()
    actual = Counter((row.doc_id, row.license) for row in rows if row.n_notices)
    assert len({row.doc_id for row in rows}) == len(texts)
    assert (
        expected
        and not expected - actual
        and (actual - expected).total() <= 0.1 * expected.total()
    )
