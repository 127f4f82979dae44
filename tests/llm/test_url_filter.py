"""All URLs in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from lossline.llm import queries
from lossline.llm.corpus import load
from lossline.llm.url_filter import classify_urls, generate_weak_labels
from lossline.llm.url_rules import mine_rules
from tests.helpers import column
from tests.llm.helpers import collect_by_id, make_corpus_table

LONG_PATH = "/es/" + "/".join(f"part{n}" for n in range(3000))
CASES = [
    (
        "https://WWW.Example.ORG/es/5?x=1#top",
        "www.example.org",
        "/es/5",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("://com/de/\nx", "com", "/de/\nx", "com/de/", "block"),
    (
        f"http://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("ftp://Ä.Net?to=http://a.b/c", "Ä.net", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = make_corpus_table(
        spark, "pages", [(n, case[0]) for n, case in enumerate(CASES)] * 6
    )
    actual = (
        classify_urls(pages_df, queries.URL_POLICY)
        .select("page_id", "host", "path", "rule", "verdict")
        .collect()
    )
    assert Counter(map(tuple, actual)) == {
        (n, *case[1:]): 6 for n, case in enumerate(CASES)
    }


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample("abcdefghijklmn", rng.randint(0, 13))) for _ in range(300)
    ]
    rows = [
        (
            basket,
            (
                "block"
                if {"a", "g", "n"} <= {*basket} or {"b", "c"} <= {*basket}
                else "allow"
            ),
        )
        for basket in baskets
    ]
    rows += rows[:1] * 40
    counts = Counter(
        (itemset, verdict)
        for basket, verdict in rows
        for size in (1, 2, 3)
        for itemset in combinations(basket, size)
    )
    confidence = {
        (itemset, v): n / (counts[itemset, "allow"] + counts[itemset, "block"])
        for (itemset, v), n in counts.items()
        if n >= 34
    }
    strong_rules = {rule: value for rule, value in confidence.items() if value >= 0.8}
    expected = {
        (tokens, verdict, counts[tokens, verdict], value)
        for (tokens, verdict), value in strong_rules.items()
        if all(
            strong_rules.get((subset, verdict), 0) < value
            for n in range(1, len(tokens))
            for subset in combinations(tokens, n)
        )
    }
    labelled_df = spark.createDataFrame(
        [*rows, (None, "block"), (["a"], None)], "tokens array<string>, verdict string"
    )
    actual = {
        (tuple(r.tokens), r.verdict, r.support, r.confidence)
        for r in mine_rules(labelled_df, 0.1, 0.8).collect()
    }
    assert actual == expected and any(rule[0] == ("a", "g", "n") for rule in expected)


def test_mined_rule_blocks_unseen_hosts_only_when_all_tokens_match(spark):
    verdict_by_subdomain = {
        "free-bets": "block",
        "free-books": "allow",
        "history-of-bets": "allow",
    }
    labelled_urls = [
        (f"https://{name}.site{n}.test/", verdict)
        for name, verdict in verdict_by_subdomain.items()
        for n in range(10)
    ]
    hosts = [
        "bets.free.example",
        "free.example",
        "bets.example",
        "free-bets.trusted.test",
    ]
    urls = [f"http://{host}/" for host in hosts]
    pages_df = make_corpus_table(spark, "pages", enumerate(urls))
    labelled_df = spark.createDataFrame(labelled_urls, ["url", "verdict"])
    actual = collect_by_id(
        classify_urls(pages_df, {"trusted.test/": "allow"}, labelled_df), "page_id"
    )
    assert [row["verdict"] for row in actual.values()] == [
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert actual[0]["mined_rule"] == "host:bets & host:free"


def test_weak_labels_block_cooccurring_tokens_but_not_language_codes(spark):
    url_prefixes = [
        "lucky-casino.test/en",
        "example.org/es",
        "library.test/es",
        "alphabets.test/en",
    ]
    urls = [
        "http://lucky.test/",
        None,
        *(f"http://{prefix}/{n}" for n in range(20, 40) for prefix in url_prefixes),
    ]
    hidden_keyword_html = (
        "<script>casino()</script><!-- casino --><a href='casino'>Alphabets</a>"
    )
    texts = [
        (
            "<p>Our <b>Casino</b>"
            if "lucky-" in (url or "")
            else url and hidden_keyword_html
        )
        for url in urls
    ]
    pages_df = make_corpus_table(spark, "pages", zip(range(len(urls)), urls, texts))
    actual = collect_by_id(
        classify_urls(
            pages_df,
            queries.URL_POLICY,
            generate_weak_labels(pages_df, queries.URL_POLICY),
        ),
        "page_id",
    )
    blocked = {row["host"] for row in actual.values() if row["verdict"] == "block"}
    assert (
        blocked == {"lucky.test", "lucky-casino.test", "example.org"}
        and actual[0]["mined_rule"] == "host:lucky"
    )


def test_small_spam_host_is_detected_despite_host_skew(spark, either_size):
    spam_urls = [f"http://cheap-pills.test/offer{n}" for n in range(6)]
    urls = [
        "http://free-bets.test/",
        *spam_urls,
        *(f"http://library.test/book{n}" for n in range(5993)),
    ]
    texts = ["free bets", *["cheap pills"] * 6, *["a book"] * 5993]
    labelled_df = generate_weak_labels(
        make_corpus_table(spark, "pages", zip(range(6000), urls, texts)), {}
    )
    unlabelled = [
        (-1, "http://cheap-pills.test/unlabelled"),
        (-2, "http://pills.test/"),
    ]
    actual = collect_by_id(
        classify_urls(
            make_corpus_table(spark, "pages", [*enumerate(urls), *unlabelled]),
            {},
            labelled_df,
        ),
        "page_id",
    )
    blocked = {
        n: row["mined_rule"] for n, row in actual.items() if row["verdict"] == "block"
    }
    assert len(actual) == 6002 and blocked == dict.fromkeys(
        [-1, *range(1, 7)], "host:cheap"
    ) | {-2: "host:pills"}


def test_verdicts_match_brute_force_for_rules_up_to_four_tokens(spark):
    rng = random.Random(7)
    baskets = [
        {*tokens, *["twin"] * ("a" in tokens)}
        for tokens in (rng.sample("abcdefg", 5) for _ in range(200))
    ]
    rows = [
        (sorted(basket), "block" if basket >= {*"abcd"} else "allow")
        for basket in baskets
    ]
    counts = Counter(
        (itemset, verdict)
        for basket, verdict in rows
        for n in range(1, 5)
        for itemset in combinations(basket, n)
    )
    confidence = {
        (itemset, v): n / (counts[itemset, "allow"] + counts[itemset, "block"])
        for (itemset, v), n in counts.items()
        if n >= 5
    }
    rules = sorted(
        (-value, -counts[itemset, v], len(itemset), itemset, v)
        for (itemset, v), value in confidence.items()
        if value >= 0.9
    )
    rules.sort(key=lambda rule: rule[-1] == "allow")

    test_baskets = [
        basket for n in (2, 4, 6) for basket in combinations([*"abcdefg", "twin"], n)
    ]
    pages_df = make_corpus_table(
        spark, "pages", enumerate(f":///{'/'.join(basket)}" for basket in test_baskets)
    )
    labelled_df = spark.createDataFrame(
        [(f":///{'/'.join(basket)}", verdict) for basket, verdict in rows],
        ["url", "verdict"],
    )
    actual = collect_by_id(
        classify_urls(pages_df, {}, labelled_df, max_tokens=4), "page_id"
    ).values()
    for basket, row in zip(test_baskets, actual, strict=True):
        matching_rules = (
            (v, " & ".join(f"path:{token}" for token in itemset))
            for *_, itemset, v in rules
            if set(itemset) <= set(basket)
        )
        assert (row["verdict"], row["mined_rule"]) == next(
            matching_rules, ("allow", None)
        )
    assert "path:b & path:c & path:d & path:twin" in {
        row["mined_rule"] for row in actual
    }


def test_rule_length_ties_are_broken_alphabetically(spark):
    pages_df = make_corpus_table(spark, "pages", [(0, "http://a.test/xy")])
    rules = {"test/xy": "allow", "a.test/": "block"}
    assert classify_urls(pages_df, rules).select("rule", "verdict").collect() == [
        ("a.test/", "block")
    ]


def test_mined_rules_generalise_to_held_out_pages(spark, large_data_dir):
    pages_df = load(spark, large_data_dir, "pages")
    held_out_df = pages_df.where("page_id % 3 = 0")
    labelled_df = generate_weak_labels(pages_df.where("page_id % 3 != 0"), {})
    blocked_df = (
        classify_urls(held_out_df.drop("html"), {}, labelled_df)
        .where("verdict = 'block'")
        .join(pages_df, "page_id")
    )
    expected_df = generate_weak_labels(held_out_df, {}).where("verdict = 'block'")
    assert column(blocked_df, "url", "url") == column(expected_df, "url", "url") != []


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(make_corpus_table(spark, "pages", []), {}).collect() == []


def test_every_corpus_page_is_classified(spark, data_dir, corpus_db):
    actual = collect_by_id(queries.url_verdicts(spark, data_dir), "page_id").values()
    assert [(len(actual),)] == corpus_db.sql("SELECT count(*) FROM pages").fetchall()
    assert all(
        row["verdict"] == queries.URL_POLICY[row["rule"]]
        for row in actual
        if row["rule"]
    )
    assert {row["verdict"] for row in actual if row["mined_rule"]} == {"allow", "block"}
