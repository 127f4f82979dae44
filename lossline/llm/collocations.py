"""Collocation mining that ranks phrases by their minimum association score over all splits.

A phrase with count ``a`` is split in two at each word boundary. If the parts have counts ``l`` and ``r``, the split
scores ``a / l * a / r``, the symmetric conditional probability (Silva and Lopes, 1999). The phrase's score is the
minimum over its splits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, log2

from lossline.llm.phrase_counts import PhraseCounts
from lossline.operators.joins import lookup_join
from lossline.operators.ordering import with_rank
from lossline.runtime.bounded import broadcast_if_small
from lossline.runtime.scratch import stage

MAX_WORDS = 3
MIN_COUNT = 10
NESTED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
SCORE_SCALE = 1_000_000
BANDS_PER_DOUBLING = 8


def split_score_sql(phrase_count: str, left_count: str, right_count: str) -> str:
    """Return SQL for a split's score in millionths, rounded down. Exact for counts below 10^16; fails beyond that."""
    cast_decimal = "CAST({} AS DECIMAL(38, 0))".format
    return f"({cast_decimal(phrase_count)} * {phrase_count} * {SCORE_SCALE}) div ({cast_decimal(left_count)} * {right_count})"


def _parts(candidates: DataFrame, max_words: int) -> DataFrame:
    """Explode each candidate into one row per shorter subphrase ``[start, stop)``, with its lookup ``path``."""
    spans = ", ".join(
        f"struct({start} AS start, {stop} AS stop)"
        for start, stop in combinations(range(max_words + 1), 2)
    )
    subphrases = candidates.selectExpr("*", f"inline(array({spans}))").where(
        "stop <= n_words AND stop - start < n_words"
    )
    return subphrases.withColumn(
        "path",
        expr("concat(array(lang), slice(split(phrase, ' '), start + 1, stop - start))"),
    )


def score_phrases(
    counts: PhraseCounts, nested_percent: int = NESTED_PERCENT
) -> DataFrame:
    """Score multi-word phrases, returning ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase is excluded if a longer phrase containing it accounts for at least ``nested_percent`` of its occurrences.
    """
    phrase_sql = "array_join(slice(path, 2, size(path)), ' ')"
    columns = [
        "path[0] AS lang",
        f"{phrase_sql} AS phrase",
        "size(path) - 1 AS n_words",
        "weight AS a",
    ]
    frequent = stage(counts.paths().selectExpr(*columns))
    subphrases = counts.look_up(_parts(frequent.where("n_words > 1"), counts.max_words))

    # Key each subphrase count by its candidate. For a nested subphrase, also emit a marker row keyed by the subphrase.
    is_nested = f"stop - start > 1 AND 100 * a >= {nested_percent} * weight"
    exploded = subphrases.selectExpr(
        "*", f"explode(IF({is_nested}, array(false, true), array(false))) AS is_nested"
    )
    keyed = exploded.withColumn("phrase", expr(f"IF(is_nested, {phrase_sql}, phrase)"))
    split_points = range(1, counts.max_words)
    side_conditions = {f"l{k}": f"start = 0 AND stop = {k}" for k in split_points}
    side_conditions |= {
        f"r{k}": f"start = {k} AND stop = n_words" for k in split_points
    }
    aggregated = keyed.groupBy("lang", "phrase").agg(
        expr("any(is_nested) AS is_nested"),
        expr("max(a) AS a"),
        *[
            expr(f"max(IF({condition}, weight, NULL)) AS {name}")
            for name, condition in side_conditions.items()
        ],
    )
    split_template = "IF(l{0} IS NULL, NULL, struct({1} AS score, {0} AS joint, l{0} AS l, r{0} AS r))"
    min_split_sql = f"array_min(array({', '.join(split_template.format(k, split_score_sql('a', f'l{k}', f'r{k}')) for k in split_points)})) AS cut"
    word_totals = broadcast_if_small(
        frequent.where("n_words = 0").selectExpr("lang", "a AS n")
    )
    scored = stage(
        aggregated.where("NOT is_nested").selectExpr(
            "lang", "phrase", "a", min_split_sql
        )
    )
    return lookup_join(scored, word_totals, ["lang"]).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def _filter_top_candidates(scored: DataFrame, top_k: int) -> DataFrame:
    """Filter to the score bands containing each language's ``top_k`` phrases, to avoid sorting all candidates."""
    banded = scored.withColumn(
        "band", floor(BANDS_PER_DOUBLING * log2(col("score") + 1))
    )
    band_counts = banded.groupBy("lang", "band").count()
    n_higher = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    ) - col("count")
    top_bands = (
        band_counts.withColumn("higher", n_higher)
        .where(f"higher < {top_k}")
        .select("lang", "band")
    )
    return stage(
        lookup_join(
            banded, broadcast_if_small(top_bands), ["lang", "band"], "semi"
        ).drop("band")
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    nested_percent: int = NESTED_PERCENT,
    per_language: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """Return each language's top phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    A-Z is lower-cased, text is tokenised on spaces and tabs, and phrases never span ``.,;:!?`` or a line break.
    Overlapping occurrences are all counted. The output has ``lang``, one-based ``rank``, ``phrase``, its count ``a``,
    the left and right counts ``l`` and ``r`` of its lowest-scoring split, the language's word count ``n``, and
    ``score`` in millionths. Tied splits resolve to the earliest; phrases are ranked by score, then count, then byte
    order. Nested phrases are excluded as in :func:`score_phrases`.

    Null text is treated as empty and a null language as 'und'. Texts are never truncated and rows are not
    deduplicated. Other columns, including ids, are ignored. Empty input returns an empty DataFrame.
    """
    if max_words < 2:
        raise ValueError("A phrase has at least two words.")
    scored = score_phrases(
        PhraseCounts.build(docs, max_words, min_count), nested_percent
    )
    candidates = _filter_top_candidates(scored, per_language).selectExpr(
        "*", "-score AS weakness", "-a AS rarity"
    )
    top_phrases = with_rank(
        candidates, ["lang"], ["weakness", "rarity", "phrase"]
    ).where(f"rank < {per_language}")
    return top_phrases.selectExpr("lang", "rank + 1 AS rank", *scored.columns[1:])
