"""Text search using cosine similarity between TF-IDF vectors."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_distinct, desc, explode, expr, sqrt

from lossline.functions.text import terms
from lossline.operators.joins import lookup_join
from lossline.operators.ordering import first_n_per_group
from lossline.operators.term_pruning import contenders
from lossline.runtime.bounded import broadcast_if_small
from lossline.runtime.parallel import run_concurrently
from lossline.settings import SEARCH_TOP_K
from lossline.sources.outputs import require_inputs
from lossline.sources.tables import read_table

# Similarities that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 9

MAX_UNPRUNED_PRODUCTS_CONF = "spark.lossline.maxUnprunedProducts"
MAX_UNPRUNED_PRODUCTS = 5_000_000


class Retriever(Protocol):
    def search(self, queries_df: DataFrame, top_k: int = SEARCH_TOP_K) -> DataFrame:
        """Return hits (``query_id``, ``place``, ``doc_id``, ``similarity``) for each (``query_id``, ``text``) row."""


def top_k_hits(similarities_df: DataFrame, top_k: int) -> DataFrame:
    """Return each query's ``top_k`` documents with positive similarity, breaking ties by higher ``doc_id``."""
    order = [expr(f"rint(similarity * 1e{TIE_DECIMALS})").desc(), desc("doc_id")]
    hits_df = first_n_per_group(
        similarities_df.where("similarity > 0"), ["query_id"], order, top_k
    )
    return hits_df.select("query_id", "place", "doc_id", "similarity")


def _term_counts(texts_df: DataFrame, id_col: str) -> DataFrame:
    """Count terms per text, repartitioning by ID before tokenising so counting and normalising share one shuffle."""
    tokens_df = (
        texts_df.select(id_col, "text")
        .repartition(id_col)
        .select(id_col, explode(terms("text")).alias("term"))
    )
    return tokens_df.groupBy(id_col, "term").agg(expr("count(*) AS term_count"))


def _normalised_tfidf_weights(
    texts_df: DataFrame, vocabulary_df: DataFrame, stop_words_df: DataFrame, id_col: str
) -> DataFrame:
    """Compute L2-normalised TF-IDF weights, dropping stop words (the hottest keys) before the vocabulary join."""
    counts_df = lookup_join(
        _term_counts(texts_df, id_col), stop_words_df, ["term"], "left_anti"
    )
    l2_norm = sqrt(
        expr("sum(pow(term_count * idf, 2))").over(Window.partitionBy(id_col))
    )
    weights_df = lookup_join(counts_df, vocabulary_df, ["term"]).withColumn(
        "weight", expr("term_count * idf") / l2_norm
    )
    return weights_df.drop("idf")


@dataclass(frozen=True)
class TermIndex:
    """Inverted index with L2-normalised term weights in ``postings`` and smoothed ``idf`` values in ``vocabulary``."""

    postings: DataFrame
    vocabulary: DataFrame
    stop_words: DataFrame

    @classmethod
    def build(cls, documents_df: DataFrame, stop_words_df: DataFrame) -> TermIndex:
        """Build an index from (``doc_id``, ``text``) rows. Empty and duplicate documents count towards the IDF."""
        stop_terms_df = broadcast_if_small(stop_words_df.selectExpr("word AS term"))
        doc_terms_df = documents_df.select(
            explode(array_distinct(terms("text"))).alias("term")
        )
        vocabulary_df = broadcast_if_small(
            doc_terms_df.groupBy("term")
            .agg(expr("count(*) AS doc_count"))
            .join(stop_terms_df, "term", "left_anti")
            .selectExpr(
                "*", f"ln({1 + documents_df.count()} / (1 + doc_count)) + 1 AS idf"
            )
        )
        return cls(
            _normalised_tfidf_weights(
                documents_df, vocabulary_df, stop_terms_df, "doc_id"
            ),
            vocabulary_df,
            stop_terms_df,
        )

    def save(self, index_dir: str) -> None:
        write_tasks = [
            partial(df.write.parquet, f"{index_dir}/{name}")
            for name, df in vars(self).items()
        ]
        run_concurrently(self.postings.sparkSession, *write_tasks)

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> TermIndex:
        table_paths = {field.name: f"{index_dir}/{field.name}" for field in fields(cls)}
        require_inputs(spark, **table_paths)
        postings_df, *lookup_dfs = (
            read_table(spark, path) for path in table_paths.values()
        )
        return cls(postings_df, *map(broadcast_if_small, lookup_dfs))

    def search(self, queries_df: DataFrame, top_k: int = SEARCH_TOP_K) -> DataFrame:
        """Return the top hits for each (``query_id``, ``text``) row, scoring only documents that share a query term.

        Documents that cannot reach the top k are also pruned, unless there are too few candidates to justify the cost.
        """
        weights_df = _normalised_tfidf_weights(
            queries_df, self.vocabulary, self.stop_words, "query_id"
        )
        query_terms_df = broadcast_if_small(
            weights_df.selectExpr(
                "query_id", "term", "weight AS query_weight", "doc_count"
            )
        )
        n_products = query_terms_df.selectExpr("coalesce(sum(doc_count), 0)").first()[0]
        if n_products > int(
            queries_df.sparkSession.conf.get(
                MAX_UNPRUNED_PRODUCTS_CONF, str(MAX_UNPRUNED_PRODUCTS)
            )
        ):
            return top_k_hits(contenders(self.postings, query_terms_df, top_k), top_k)
        grouped_matches = lookup_join(
            self.postings, query_terms_df.drop("doc_count"), ["term"]
        ).groupBy("doc_id", "query_id")
        return top_k_hits(
            grouped_matches.agg(expr("sum(weight * query_weight) AS similarity")), top_k
        )
