"""Association rules from URL tokens to verdicts, mined by Spark's FP-growth (after Liu, Hsu and Ma, 1998).

FP-growth generates short candidate itemsets that are frequent within one verdict. Their support and confidence are
then computed over all labelled URLs. Tokens, candidates and rules are all DataFrames. A rule's rarest token is its
join key, so the cost of matching a URL depends on its own tokens and not on the number of rules.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    least,
    lit,
    when,
)

from lossline.operators.joins import lookup_join
from lossline.runtime.bounded import broadcast_if_small
from lossline.runtime.scratch import stage

MAX_RULE_TOKENS = 3
CHUNK_TOKENS = 3
VERDICT_PREFIX = "verdict="


def _join_on_token_subset(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's, keeping the rule's ``tokens``."""
    exploded = df.withColumnRenamed("tokens", "present").withColumn(
        "rarest", explode("present")
    )
    joined = lookup_join(
        exploded, broadcast_if_small(rules.drop("choices")), ["rarest"]
    )
    return joined.where("forall(tokens, token -> array_contains(present, token))").drop(
        "present"
    )


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct row to every rule it matches, listing the matching tokens in ``matched``.

    A row matches if it contains a token from each group in the rule's ``choices``.
    """
    rules = stage(rules)
    keys = df.drop("tokens").columns
    token_groups = rules.select(explode("choices").alias("alike")).distinct()
    canonical_lookup = broadcast_if_small(
        token_groups.selectExpr("alike[0] AS token", "explode(alike) AS written")
    )
    canonical_tokens = lookup_join(
        df.select(*keys, explode("tokens").alias("written")),
        canonical_lookup,
        ["written"],
    )
    tokens_by_row = canonical_tokens.groupBy(*keys).agg(
        F.expr("array_sort(collect_set(struct(token, written))) AS own")
    )
    joined = _join_on_token_subset(
        tokens_by_row.withColumn("tokens", col("own.token")), rules
    )
    matched_expr = "array_sort(transform(tokens, token -> own[array_position(own.token, token) - 1].written))"
    return joined.withColumn("matched", F.expr(matched_expr)).drop("own")


def _frequent_tokens(baskets: DataFrame, support_threshold: Column) -> DataFrame:
    """Return the (``token``, ``verdict``) pairs that occur in at least ``support_threshold`` URLs.

    ``uses`` is the token's count across all verdicts. Tokens that occur in exactly the same URLs are collapsed into
    one canonical token, with the full group listed in ``alike``.
    """
    exploded = baskets.selectExpr("basket", "explode(tokens) AS token", "verdict", "n")
    pair_counts = exploded.groupBy("token", "verdict").agg(
        F.sum("n").alias("n"), bit_xor("basket").alias("baskets")
    )
    verdicts = array_sort(
        collect_list(when(col("n") >= support_threshold, col("verdict")))
    ).alias("verdicts")
    token_stats = pair_counts.groupBy("token").agg(
        F.sum("n").alias("uses"), bit_xor("baskets").alias("baskets"), verdicts
    )
    grouped = token_stats.where("size(verdicts) > 0").groupBy(
        "uses", "baskets", "verdicts"
    )
    token_groups = grouped.agg(array_sort(collect_list("token")).alias("alike"))
    return stage(
        token_groups.selectExpr(
            "alike[0] AS token", "explode(verdicts) AS verdict", "uses", "alike"
        )
    )


def _mine_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return a superset of the itemsets of up to ``max_tokens`` tokens shared by ``min_count`` URLs of one verdict.

    FP-growth enumerates all subsets of a frequent basket, so a long basket is split into chunks and replaced by every
    union of ``max_tokens`` chunks. This bounds transaction length while keeping each itemset in some transaction.
    """
    # Cap each basket at min_count copies, which is enough to make it frequent.
    chunk_combos = baskets.withColumns(
        {"n": least("n", lit(min_count)), "chunk0": lit(-1)}
    )
    for i in range(1, max_tokens + 1):
        first = f"chunk{i - 1} + 1"
        last = f"int(ceil(size(tokens) / {CHUNK_TOKENS})) - {max_tokens - i + 1}"
        chunk_combos = chunk_combos.withColumn(
            f"chunk{i}",
            F.expr(f"explode(sequence({first}, greatest({first}, {last})))"),
        )
    chunk_exprs = [
        f"slice(tokens, chunk{n + 1} * {CHUNK_TOKENS} + 1, {CHUNK_TOKENS})"
        for n in range(max_tokens)
    ]
    items = chunk_combos.selectExpr(
        f"concat(array('{VERDICT_PREFIX}' || verdict), {', '.join(chunk_exprs)}) AS items",
        "n",
    )
    replication_batches = items.selectExpr(
        "items", "n", "explode(sequence(0, n - 1, 1000)) AS done"
    ).repartition("items", "done")
    transactions = stage(
        replication_batches.selectExpr(
            "items", "explode(sequence(1, least(1000, n - done)))"
        ).select("items")
    )

    n_transactions = transactions.count()
    if not n_transactions:
        return transactions.toDF("tokens")
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_transactions)
        .fit(transactions)
        .freqItemsets
    )
    tokens = array_sort(
        F.filter("items", lambda item: ~item.startswith(VERDICT_PREFIX))
    )
    antecedents = itemsets.where(
        F.size(tokens).between(1, max_tokens) & (F.size(tokens) < F.size("items"))
    )
    return antecedents.select(tokens.alias("tokens"))


def _prune_redundant_rules(rules: DataFrame, max_tokens: int) -> DataFrame:
    """Drop rules for which a proper subset of the tokens predicts the same verdict with equal or higher confidence."""
    subset_indices = (
        indices
        for size in range(max_tokens)
        for indices in combinations(range(max_tokens), size + 1)
    )
    subsets = array(
        *[
            array_compact(array(*[get("tokens", i) for i in indices]))
            for indices in subset_indices
        ]
    )
    rule_subsets = rules.withColumn("part", explode(subsets)).where(
        "size(part) BETWEEN 1 AND size(tokens) - 1"
    )
    confidence_lookup = broadcast_if_small(
        rules.selectExpr("tokens AS part", "verdict", "confidence AS reached")
    )
    redundant_rules = lookup_join(
        rule_subsets, confidence_lookup, ["part", "verdict"]
    ).where("reached >= confidence")
    return rules.join(redundant_rules.select("tokens"), "tokens", "left_anti")


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_count: int = 5,
    default: str | None = None,
    max_tokens: int = MAX_RULE_TOKENS,
) -> DataFrame:
    """Mine association rules from rows of distinct ``tokens`` and a ``verdict``.

    Rows with nulls are ignored and duplicate rows are counted. ``support`` is the number of rows with all of a rule's
    ``tokens`` and its ``verdict``, ``confidence`` is their fraction of all rows with those tokens, and ``rarest`` is
    the rule's least frequent token. A rule has up to ``max_tokens`` tokens and must meet ``min_support`` (a fraction
    of all rows), ``min_count`` and ``min_confidence``. It is pruned if a proper subset of its tokens predicts the same
    verdict with equal or higher confidence. Tokens that occur in exactly the same rows produce equivalent rules, so
    only one is returned, with ``choices`` listing the interchangeable tokens for each of its tokens.

    If ``default`` is set, ``min_support`` applies only to that verdict, so a large majority class cannot suppress
    rules for rarer verdicts.
    """
    grouped = labelled.dropna().groupBy(array_sort("tokens").alias("tokens"), "verdict")
    baskets = stage(
        grouped.agg(count("*").alias("n")).withColumn(
            "basket", F.expr("xxhash64(tokens, verdict)")
        )
    )
    min_support_count = max(
        min_count, math.ceil(min_support * (baskets.agg(F.sum("n")).first()[0] or 0))
    )
    is_non_default = lit(False) if default is None else col("verdict") != default
    support_threshold = when(is_non_default, min_count).otherwise(min_support_count)

    frequent_tokens = _frequent_tokens(baskets, support_threshold)
    exploded = baskets.selectExpr("basket", "explode(tokens) AS token", "verdict", "n")
    tokens_by_basket = lookup_join(
        exploded, broadcast_if_small(frequent_tokens), ["token", "verdict"]
    ).groupBy("basket", "verdict", "n")
    pruned_baskets = tokens_by_basket.agg(
        array_sort(collect_set("token")).alias("tokens")
    ).groupBy("tokens", "verdict")
    pruned_baskets = stage(pruned_baskets.agg(F.sum("n").alias("n")))
    itemsets = _mine_candidate_itemsets(
        pruned_baskets.where(support_threshold == min_count), min_count, max_tokens
    )
    if min_support_count > min_count:
        itemsets = itemsets.union(
            _mine_candidate_itemsets(
                pruned_baskets.where(support_threshold == min_support_count),
                min_support_count,
                max_tokens,
            )
        )
    itemset_tokens = stage(itemsets.withColumn("token", explode("tokens")))
    itemset_tokens = lookup_join(
        itemset_tokens,
        broadcast_if_small(frequent_tokens.drop("verdict").distinct()),
        ["token"],
    )
    agg_exprs = {
        "choices": "array_sort(collect_set(alike))",
        "rarest": "min(struct(uses, token)).token",
    }
    candidates = stage(
        itemset_tokens.groupBy("tokens").agg(
            *[F.expr(expr).alias(name) for name, expr in agg_exprs.items()]
        )
    )

    support_counts = (
        _join_on_token_subset(baskets, candidates)
        .groupBy("tokens", "verdict")
        .agg(F.sum("n").alias("n"))
    )
    top_verdicts = support_counts.groupBy("tokens").agg(
        F.expr("max(struct(n, verdict)) AS best"), F.expr("sum(n) AS n")
    )
    rule_metrics = top_verdicts.selectExpr(
        "tokens", "best.verdict", "best.n AS support", "best.n / n AS confidence"
    )
    strong_rules = rule_metrics.where(
        (col("support") >= support_threshold) & (col("confidence") >= min_confidence)
    )
    return _prune_redundant_rules(stage(strong_rules), max_tokens).join(
        candidates, "tokens"
    )
