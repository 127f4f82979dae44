"""Allow or block pages by URL, using explicit rules first and falling back to rules mined from labelled URLs."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    isnull,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    translate,
    when,
)

from lossline.llm.url_rules import MAX_RULE_TOKENS, match_rules, mine_rules
from lossline.operators.joins import lookup_join
from lossline.runtime.bounded import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
URL_COMPONENTS = ("host", "path", "query")
MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<!--.*?(?:-->|\z)|<[^>]*+"
# Words that are typical of gambling, pharmacy, adult and piracy pages.
BLOCKED_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "roulette"),
    *("cialis", "pills", "steroids", "viagra"),
    *("escort", "porn", "porno", "xxx"),
    *("keygen", "warez"),
)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _struct_array_literal(rows: list[dict], fields: str) -> Column:
    return from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>")


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract ``host`` (ASCII-lowercased), ``path`` and ``query`` after the first ``://``; all are empty without it."""
    host, path, query = (
        coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    return {"host": _lower_ascii(host), "path": path, "query": query}


def tokenize_url(host: Column, path: Column, query: Column) -> Column:
    """Return a URL's distinct tokens, each prefixed with its component, such as ``host:casino`` or ``tld:com``."""

    def extract_prefixed_tokens(name: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    tld = substring_index(host, ".", -1)
    parts = {
        "tld": tld,
        "host": left(host, length(host) - length(tld)),
        "path": path,
        "query": query,
    }
    return array_distinct(
        concat(*[extract_prefixed_tokens(name, part) for name, part in parts.items()])
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule whose host is ``host`` or a parent domain and whose path is a prefix of ``path``."""
    entries = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        host, slash, path = rule.partition("/")
        entries.append(
            {
                "rule": rule,
                "domain": f".{host.lower()}",
                "prefix": slash + path,
                "verdict": rules[rule],
            }
        )

    def matches_url(entry: Column) -> Column:
        return concat(lit("."), "host").endswith(entry.domain) & col("path").startswith(
            entry.prefix
        )

    return get(
        F.filter(
            _struct_array_literal(
                entries, "rule string, domain string, prefix string, verdict string"
            ),
            matches_url,
        ),
        0,
    )


def _with_matching_rule(
    pages: DataFrame, rules: Mapping[str, str], *columns: str
) -> DataFrame:
    parts = [
        part.alias(name)
        for name, part in parse_url_parts(col("url").cast("string")).items()
    ]
    return pages.select(*columns, *parts).withColumn(
        "listed", _longest_matching_rule(rules)
    )


def generate_weak_labels(
    pages: DataFrame,
    rules: Mapping[str, str],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Generate a weak training label (``url``, ``verdict``) for every row of an unlabelled crawl.

    A page is labelled block if the visible text of its ``html`` contains any of ``blocked_words``; words in the URL
    do not count. Other pages take their verdict from ``rules``, defaulting to allow if none matches, as with a null
    URL or page. These labels are noisy, so mining keeps only URL patterns on which nearly all matching pages agree.
    """
    html = col("html").cast("string")
    word_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    has_blocked_word = regexp_replace(html, MARKUP_PATTERN, " ").rlike(
        rf"(?i)(?<!\p{{L}})(?:{word_pattern})(?!\p{{L}})"
    )
    verdict = coalesce(when(has_blocked_word, BLOCK), "listed.verdict", lit(ALLOW))
    return _with_matching_rule(pages, rules, "url", "html").select(
        "url", verdict.alias("verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    labelled: DataFrame | None = None,
    *,
    default: str = ALLOW,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    max_tokens: int = MAX_RULE_TOKENS,
) -> DataFrame:
    """Assign each page a verdict based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and its ``confidence`` for every row.

    ``rules`` maps patterns such as ``example.org/es/`` to a verdict. A rule matches its host and all subdomains by
    path prefix. The longest match wins, with ties broken alphabetically. Unmatched URLs fall back to the top-ranked
    matching mined rule, then to ``default``; a URL's own label is never applied directly. Mined rules for ``default``
    rank last, because most benign tokens produce one by chance. Rules are then ranked by highest confidence, highest
    support, fewest tokens and alphabetical order. Mined rules have up to ``max_tokens`` tokens. Those for ``default``
    require ``min_support`` as a fraction of all labels; the others require five labels.

    Rules are mined from ``labelled`` (``url``, ``verdict``), which may come from :func:`generate_weak_labels`, or else
    from the pages that match ``rules``. A null URL, or one without ``://``, has an empty host and path and gets the
    default. URLs are never truncated, duplicate rows get the same verdict, other columns are ignored, and empty input
    gives empty output.
    """
    tokens = tokenize_url(col("host"), col("path"), col("query")).alias("tokens")
    pages_with_rule = _with_matching_rule(pages, rules, "page_id")
    examples = (
        pages_with_rule.select("*", "listed.verdict")
        if labelled is None
        else _with_matching_rule(labelled, {}, "verdict")
    )
    baskets = examples.select(tokens, "verdict")
    mined_rules = mine_rules(
        baskets, min_support, min_confidence, default=default, max_tokens=max_tokens
    )

    unmatched_urls = (
        pages_with_rule.where(isnull("listed"))
        .select(*URL_COMPONENTS)
        .distinct()
        .select("*", tokens)
    )
    sort_keys = "is_default, -confidence, -support, size(matched), matched"
    best_rule = expr(
        f"min(struct({sort_keys}, array_join(matched, ' & ') AS rule, verdict, confidence)) AS mined"
    )
    matches = match_rules(unmatched_urls, mined_rules).withColumn(
        "is_default", col("verdict") == default
    )
    best_matches = matches.groupBy(*URL_COMPONENTS).agg(best_rule)
    mined_verdicts = best_matches.selectExpr(
        *URL_COMPONENTS,
        "mined.verdict AS learnt",
        "mined.rule AS mined_rule",
        "mined.confidence",
    )
    joined = lookup_join(
        pages_with_rule, broadcast_if_small(mined_verdicts), URL_COMPONENTS, "left"
    )
    verdict = coalesce("listed.verdict", "learnt", lit(default)).alias("verdict")
    return joined.select(
        "page_id", "host", "path", "listed.rule", verdict, "mined_rule", "confidence"
    )
