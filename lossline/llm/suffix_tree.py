"""Language-model scores from a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Words that occur at least ``min_count`` times become symbols, and symbol n-grams that meet the same threshold are
candidate contexts. A candidate becomes a state if its smoothed next-symbol distribution diverges enough from its
parent's. Scoring predicts each token from the longest state that precedes it.

``min_share`` only controls which part of the model is broadcast. At most ``1 / min_share`` n-grams per depth reach
that fraction of the tokens, and these are broadcast (:mod:`lossline.llm.contexts`). The vocabulary, the next-symbol
counts and all other contexts (:mod:`lossline.llm.branches`) grow with the corpus and remain distributed tables.
Lookups that a task cannot resolve locally are shuffled to the table shard that holds the key.

These lookup records are larger than the text, so they are shuffled in ``waves`` passes, and each pass's shuffle files
are freed before the next. More passes use less scratch disk but rescan the encoded texts. Results are unaffected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields, replace
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, expr, lit, struct

from lossline.llm import parcels
from lossline.llm.arrays import run_sums
from lossline.llm.branches import (
    BRANCHES_SCHEMA,
    STORED,
    compute_extra_costs,
    build_branches,
    extract_context_windows,
)
from lossline.llm.contexts import (
    DISCOUNT,
    END,
    PSEUDO_COUNT,
    RARE,
    COST_UNIT,
    Contexts,
    divergence_terms,
    to_cost_units,
    lookup,
    word_keys,
)
from lossline.llm.corpus import select_unique_documents
from lossline.llm.key_filter import KeyFilter
from lossline.llm.parcels import PARCELS_SCHEMA, Chunks, pack, assign_shards
from lossline.llm.vocabulary import (
    BLOCK_BYTES,
    CODEC,
    SYMBOL_BLOCK_BYTES,
    VOCABULARY_SCHEMA,
    EncodedTexts,
    encode,
    assign_symbols,
    decode_binary_column,
)
from lossline.llm.words import iter_text_blocks
from lossline.runtime import files
from lossline.runtime.bounded import collect_bounded, from_records
from lossline.runtime.scratch import releasing_shuffles, stage

MAX_DEPTH = 3
MIN_SHARE = 1e-6
MIN_COUNT = 8
MIN_DIVERGENCE = 8.0
N_PASSES = 4
TEXT_BYTES_SQL = "coalesce(sum(octet_length(text)), 0)"
COUNTS_SCHEMA = "key bigint, n bigint"
TOTALS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base bigint, cost bigint"
)
TABLE_SCHEMAS = {
    "vocabulary": VOCABULARY_SCHEMA,
    "counts": COUNTS_SCHEMA,
    "branches": BRANCHES_SCHEMA,
}
STORED_BRANCHES, WANTED, WINDOWS, SUBTOTALS = range(STORED + 1, STORED + 5)


def _collect_sorted_columns(df: DataFrame, max_rows: int) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in collect_bounded(df, max_rows).sort_by(df.columns[0])
    ]


def _count_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    n_shards: int,
    threshold: int,
    block_bytes: int,
) -> DataFrame:
    """Count keys across all texts and keep those that occur more than ``threshold`` times."""

    def count_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            keys, counts = np.unique(extract_keys(block["text"]), return_counts=True)
            yield pack(assign_shards(keys, n_shards), [keys, counts])

    def merge_counts(chunks: Chunks) -> Iterator[pa.RecordBatch]:
        keys, counts = parcels.streaming_sum_by_key(chunks)
        yield pa.record_batch(
            {"key": keys[counts > threshold], "n": counts[counts > threshold]}
        )

    subtotals = texts.select("text").mapInArrow(count_blocks, PARCELS_SCHEMA)
    return stage(
        parcels.map_shards(subtotals, n_shards, merge_counts, COUNTS_SCHEMA), CODEC
    )


def _transitions_at(contexts: Contexts, depth: int, texts: pa.Array) -> np.ndarray:
    symbols = decode_binary_column(texts)
    positions, nodes = next(islice(contexts.walk(symbols), depth - 1, None))
    return nodes * contexts.n_symbols + symbols[positions]


def _emit_counts(
    counts: DataFrame, shared: Broadcast[Contexts], n_shards: int
) -> DataFrame:
    def shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, 64)):
            keys, n = (
                column.to_numpy() for column in pa.Table.from_batches(batch_group)
            )
            yield pack(
                assign_shards(shared.value.homes(keys), n_shards), [keys, n], STORED
            )

    return counts.mapInArrow(shard_counts, PARCELS_SCHEMA)


def _emit_branches(branches: DataFrame, n_shards: int) -> DataFrame:
    def shard_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_keys, keys, costs in (batch.columns for batch in batches):
            shards = np.repeat(
                assign_shards(shard_keys.to_numpy(), n_shards),
                keys.value_lengths().to_numpy(),
            )
            yield pack(
                shards,
                [keys.flatten().to_numpy(), costs.flatten().to_numpy()],
                STORED_BRANCHES,
            )

    return branches.mapInArrow(shard_branches, PARCELS_SCHEMA)


def _smooth_contexts(contexts: Contexts, transitions: DataFrame) -> Contexts:
    by_node = transitions.groupBy(expr(f"key div {contexts.n_symbols}").alias("node"))
    nodes, discounted_counts = _collect_sorted_columns(
        by_node.agg(F.sum(col("n") - DISCOUNT)), len(contexts.keys)
    )
    backoff = np.ones(len(contexts.keys))
    backoff[nodes] -= discounted_counts / contexts.counts[nodes]
    return replace(contexts, backoff=backoff)


def _compute_kl_divergences(
    shared: Broadcast[Contexts], transitions: DataFrame
) -> np.ndarray:
    """Compute the Kullback-Leibler divergence of each node's smoothed distribution from its parent's, in nats.

    A symbol without a stored count has ``backoff`` times its probability under the parent. The sum first assumes
    this for every symbol, then adds a correction for each stored transition.
    """

    def compute_corrections(chunks: Chunks) -> Iterator[pa.RecordBatch]:
        contexts, (keys, counts) = shared.value, parcels.gather(chunks)
        count_lookup = lookup(keys, counts)
        nodes = keys // contexts.n_symbols
        node_probs, parent_probs = (
            contexts.probabilities(lookup_keys, count_lookup)
            for lookup_keys in (keys, contexts.shortened(keys))
        )
        sums = parcels.sum_by_key(
            [nodes, divergence_terms(node_probs, parent_probs, contexts.backoff[nodes])]
        )
        yield pa.record_batch(list(sums), ["key", "n"])

    contexts = shared.value
    n_shards = parcels.shard_count(transitions.sparkSession, transitions.count())
    corrections = parcels.map_shards(
        _emit_counts(transitions, shared, n_shards),
        n_shards,
        compute_corrections,
        COUNTS_SCHEMA,
    )
    nodes, sums = _collect_sorted_columns(
        corrections.groupBy("key").sum("n"), len(contexts.keys)
    )
    divergences = contexts.backoff * np.log(contexts.backoff)
    divergences[nodes] += sums * COST_UNIT
    return divergences


def _score_frequent(
    contexts: Contexts, smoothed_total: float, n_shards: int, texts: EncodedTexts
) -> Iterator[pa.RecordBatch]:
    """Emit per-text subtotals (tokens, known tokens, base cost, model cost), then lookups for unresolved transitions."""
    doc_ids, symbols, bounds, rare_counts = texts
    keys = contexts.transitions(symbols)
    is_rare = symbols == RARE
    codes, distinct_keys = pd.factorize(keys)
    is_local = (distinct_keys < contexts.n_symbols) | (
        contexts.keys.get_indexer(distinct_keys) >= 0
    )
    costs = np.zeros_like(distinct_keys)
    costs[is_local] = to_cost_units(
        contexts.probabilities(distinct_keys[is_local], np.zeros_like)
    )
    base_costs, costs = (
        to_cost_units(contexts.alone(distinct_keys % contexts.n_symbols))[codes],
        costs[codes],
    )
    rare_probs = (rare_counts + PSEUDO_COUNT) / smoothed_total
    base_costs[is_rare] = to_cost_units(rare_probs)
    costs[is_rare] += to_cost_units(rare_probs / contexts.root[RARE])
    is_known = np.full(len(symbols), contexts.counts[END + 1] > 0)
    is_known[is_rare] = rare_counts > 0
    sums = [run_sums(terms, bounds) for terms in (is_known, base_costs, costs)]
    yield pack(
        assign_shards(doc_ids, n_shards), [doc_ids, np.diff(bounds), *sums], SUBTOTALS
    )

    token_doc_ids = np.repeat(doc_ids, np.diff(bounds))
    positions = np.flatnonzero(~is_local[codes])
    positions = positions[np.argsort(keys[positions])]
    yield pack(
        assign_shards(contexts.homes(keys[positions]), n_shards),
        [keys[positions], token_doc_ids[positions]],
        WANTED,
    )


def _emit_branch_lookups(
    contexts: Contexts,
    branch_filter: KeyFilter,
    depth: int,
    n_shards: int,
    texts: EncodedTexts,
) -> pa.RecordBatch:
    """Return lookups for context windows that may match a branch with states. Other windows cannot affect the cost."""
    positions, records = extract_context_windows(
        contexts,
        texts.symbols,
        np.arange(len(texts.symbols)),
        depth,
        branch_filter.admits,
    )
    token_doc_ids = np.repeat(texts.ids, np.diff(texts.bounds))
    return pack(
        assign_shards(records[0], n_shards),
        [*records, token_doc_ids[positions]],
        WINDOWS,
    )


def _score_lookups(
    shared: Broadcast[Contexts], n_shards: int, chunks: Chunks
) -> Iterator[pa.RecordBatch]:
    """Resolve lookups against one shard of the counts and branches tables, and emit per-document subtotals."""
    counts, remaining_chunks = parcels.split_kind(chunks, STORED, 2)
    branch_costs, remaining_chunks = parcels.split_kind(
        remaining_chunks, STORED_BRANCHES, 2
    )
    count_lookup = lookup(*counts)
    cost_lookup = lookup(*branch_costs)
    for kind, records in remaining_chunks:
        if kind != SUBTOTALS:
            *lookup_keys, doc_ids = records
            if kind == WANTED:
                costs = to_cost_units(
                    shared.value.probabilities(lookup_keys[0], count_lookup)
                )
            else:
                costs = compute_extra_costs(lookup_keys, cost_lookup)
            doc_ids, costs = parcels.sum_by_key(
                [doc_ids[costs != 0], costs[costs != 0]]
            )
            records = [doc_ids, *np.zeros((3, len(doc_ids)), np.int64), costs]
        yield pack(assign_shards(records[0], n_shards), records)


def _sum_subtotals(chunks: Chunks) -> Iterator[pa.RecordBatch]:
    totals = parcels.streaming_sum_by_key(chunks)
    yield pa.record_batch(
        list(totals), ["doc_id", "n_tokens", "n_known", "base", "cost"]
    )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. ``vocabulary`` holds every word, ``counts`` the infrequent transitions from broadcast nodes
    (those occurring at least twice), and ``branches`` the states that are not broadcast nodes.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Null text is treated as empty,
    so it has only the end token. Rows with a null ``doc_id`` are dropped, and duplicate IDs are deduplicated by keeping
    the maximum text. Other columns are ignored. A model fitted on empty input gives every token probability 1.
    """

    contexts: Contexts
    vocabulary: DataFrame
    counts: DataFrame
    branches: DataFrame
    max_depth: int
    n_tokens: int
    n_types: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_depth: int = MAX_DEPTH,
        min_share: float = MIN_SHARE,
        min_count: int = MIN_COUNT,
        min_divergence: float = MIN_DIVERGENCE,
        waves: int = N_PASSES,
    ) -> SuffixTree:
        """Fit a model on all of ``docs``.

        A context of up to ``max_depth`` words is a candidate if it occurs at least ``min_count`` times. It is retained
        if its count times its divergence reaches ``min_divergence`` nats, or if it is a suffix of a retained context.
        Contexts with at least ``min_share`` of all tokens are broadcast, saving lookups without changing probabilities.
        """
        return cls._fit(
            select_unique_documents(docs),
            lit(True),
            max_depth,
            min_share,
            min_count,
            min_divergence,
            waves,
        )[0]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        is_training: Column,
        max_depth: int = MAX_DEPTH,
        min_share: float = MIN_SHARE,
        min_count: int = MIN_COUNT,
        min_divergence: float = MIN_DIVERGENCE,
        waves: int = N_PASSES,
    ) -> tuple[SuffixTree, DataFrame]:
        """Fit on the rows matching ``is_training``, a predicate on ``doc_id``, and score all of ``docs``.

        Equivalent to :meth:`fit` followed by :meth:`score`, but encodes the texts only once.
        """
        texts = select_unique_documents(docs)
        model, encoded = cls._fit(
            texts, is_training, max_depth, min_share, min_count, min_divergence, waves
        )
        return model, model._score(encoded, waves)

    @classmethod
    def _fit(
        cls,
        texts: DataFrame,
        is_training: Column,
        max_depth: int,
        min_share: float,
        min_count: int,
        min_divergence: float,
        waves: int,
    ) -> tuple[SuffixTree, DataFrame]:
        """Return a model fitted on the rows matching ``is_training``, and all texts encoded with its vocabulary."""
        spark = texts.sparkSession
        min_count = max(min_count, DISCOUNT + 1)
        max_frequent = math.ceil(1 / min_share)
        with releasing_shuffles(spark):
            n_texts, n_bytes = texts.select(
                count_if(is_training), expr(TEXT_BYTES_SQL)
            ).first()
            n_shards = parcels.shard_count(spark, n_bytes // 32)
            words = _count_keys(
                texts.where(is_training),
                lambda block: word_keys(block)[0],
                n_shards,
                0,
                BLOCK_BYTES,
            )
            n_words, n_distinct = words.selectExpr(
                "coalesce(sum(n), 0)", "count(*)"
            ).first()
            n_tokens = n_words + n_texts
            n_types = n_distinct + (n_texts > 0)

            is_frequent = col("n") >= max(min_count, min_share * n_tokens)
            vocabulary = assign_symbols(words, min_count)
            _, frequent_words = _collect_sorted_columns(
                vocabulary.where(is_frequent).select("symbol", "key"), max_frequent
            )
            # Distinct counts sum to at most n_tokens, so there are at most sqrt(2 * n_tokens) of them.
            count_histogram = words.where(col("n") >= min_count).groupBy("n").count()
            counts, sizes = _collect_sorted_columns(
                count_histogram, math.isqrt(2 * n_tokens)
            )
            contexts = Contexts.of_words(
                frequent_words, counts[::-1], sizes[::-1], n_texts, n_tokens, n_types
            )
            encoded = encode(texts, n_bytes, vocabulary, contexts.words)

            training = encoded.where(is_training).select("text")
            levels, n_shards = [words.limit(0)], parcels.shard_count(
                spark, n_tokens // 2
            )
            for depth in range(1, max_depth + 1):
                extract_keys = partial(_transitions_at, contexts, depth)
                levels.append(
                    _count_keys(
                        training, extract_keys, n_shards, DISCOUNT, SYMBOL_BLOCK_BYTES
                    )
                )
                contexts = contexts.extended(
                    *_collect_sorted_columns(
                        levels[-1].where(is_frequent), max_frequent
                    )
                )

            transitions = reduce(DataFrame.union, levels)
            contexts = _smooth_contexts(contexts, transitions)
            contexts_bc = spark.sparkContext.broadcast(contexts)
            gains = contexts.counts * _compute_kl_divergences(contexts_bc, transitions)
            retained_nodes = np.flatnonzero(
                (gains >= min_divergence) & (contexts.backoff < 1)
            )

            counts, branches = transitions.where(~is_frequent), from_records(
                spark, [], BRANCHES_SCHEMA
            )
            if min_share * n_tokens > min_count:
                count_records = _emit_counts(counts, contexts_bc, n_shards)
                branches = build_branches(
                    contexts_bc,
                    training,
                    count_records,
                    n_shards,
                    max_depth,
                    min_count,
                    min_divergence,
                    waves,
                )
                branch_parents = branches.selectExpr(
                    f"home div {contexts.n_symbols} AS node"
                ).distinct()
                retained_nodes = np.union1d(
                    retained_nodes,
                    *_collect_sorted_columns(branch_parents, len(contexts.keys)),
                )
        return (
            cls(
                contexts.retaining(retained_nodes),
                vocabulary,
                counts,
                branches,
                max_depth,
                n_tokens,
                n_types,
            ),
            encoded,
        )

    def score(self, docs: DataFrame, waves: int = N_PASSES) -> DataFrame:
        """Return each document's ``n_tokens``, ``n_known`` (seen in training) and two log10 probabilities of its text.

        ``score`` uses the tree. ``base_score`` is a unigram baseline: each token has (count + 0.5) / (N + 0.5 (V + 1)).
        """
        texts = select_unique_documents(docs)
        (n_bytes,) = texts.selectExpr(TEXT_BYTES_SQL).first()
        with releasing_shuffles(docs.sparkSession):
            return self._score(
                encode(texts, n_bytes, self.vocabulary, self.contexts.words), waves
            )

    def _score(self, encoded: DataFrame, waves: int) -> DataFrame:
        spark = encoded.sparkSession
        texts_per_pass = encoded.count() // waves
        smoothed_total = self.n_tokens + PSEUDO_COUNT * (self.n_types + 1)
        (n_branch_costs,) = self.branches.selectExpr(
            "coalesce(sum(size(costs)), 0)"
        ).first()
        n_shards = parcels.shard_count(
            spark, max(self.counts.count(), n_branch_costs, 64 * texts_per_pass)
        )
        text_shards = parcels.shard_count(spark, 64 * texts_per_pass)
        depth = self.max_depth if n_branch_costs else 0
        contexts_bc, branch_filter_bc = map(
            spark.sparkContext.broadcast,
            (self.contexts, KeyFilter.of(self.branches.select("home"))),
        )
        model_records = stage(
            _emit_counts(self.counts, contexts_bc, n_shards).union(
                _emit_branches(self.branches, n_shards)
            )
        )

        def emit_subtotals_and_lookups(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts in map(
                EncodedTexts.from_batch, iter_text_blocks(batches, SYMBOL_BLOCK_BYTES)
            ):
                yield from _score_frequent(
                    contexts_bc.value, smoothed_total, n_shards, texts
                )
                if depth:
                    yield _emit_branch_lookups(
                        contexts_bc.value,
                        branch_filter_bc.value,
                        depth,
                        n_shards,
                        texts,
                    )

        def score_pass(pass_idx: int) -> DataFrame:
            records = model_records.union(
                encoded.where(
                    f"pmod(xxhash64(doc_id), {waves}) = {pass_idx}"
                ).mapInArrow(emit_subtotals_and_lookups, PARCELS_SCHEMA)
            )
            subtotals = parcels.map_shards(
                records,
                n_shards,
                partial(_score_lookups, contexts_bc, text_shards),
                PARCELS_SCHEMA,
            )
            return stage(
                parcels.map_shards(
                    subtotals, text_shards, _sum_subtotals, TOTALS_SCHEMA
                )
            )

        with releasing_shuffles(spark):
            totals = reduce(DataFrame.union, map(score_pass, range(waves)))
        scores = {
            "base_score": -col("base") * COST_UNIT,
            "score": -col("cost") * COST_UNIT,
        }
        return totals.withColumns(scores).drop("base", "cost")

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark = self.counts.sparkSession
        for name in TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        nodes = {
            field.name: getattr(self.contexts, field.name).tolist()
            for field in fields(Contexts)
        }
        files.create_text(
            spark,
            f"{path}/tree.json",
            json.dumps([nodes, self.max_depth, self.n_tokens, self.n_types]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SuffixTree:
        nodes, *sizes = json.loads(files.read_text(spark, f"{path}/tree.json"))
        indexes = {
            name: pd.Index(nodes.pop(name), np.int64) for name in ("words", "keys")
        }
        contexts = Contexts(
            **indexes, **{name: np.array(values) for name, values in nodes.items()}
        )
        tables = [
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in TABLE_SCHEMAS.items()
        ]
        # Backward compatibility: older models store branches with one row per cost.
        if "cost" in (raw_branches := spark.read.parquet(f"{path}/branches")).columns:
            entries = raw_branches.groupBy("home").agg(
                collect_list(struct("key", "cost")).alias("entries")
            )
            tables[-1] = stage(
                entries.selectExpr(
                    "home", "entries.key AS keys", "entries.cost AS costs"
                ),
                CODEC,
            )
        return cls(contexts, *tables, *sizes)
