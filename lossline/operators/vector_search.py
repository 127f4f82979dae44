"""Cosine similarity search over embeddings, either exact or approximate using an inverted file (IVF) index.

Documents are (``doc_id``, ``embedding``) rows and queries are (``query_id``, ``embedding``) rows. Each task computes
similarities by matrix multiplication and emits only the top-k documents per query rather than all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode, expr, lit, when

from lossline.operators.sampling import draw_rows
from lossline.operators.term_search import TIE_DECIMALS, Retriever, top_k_hits
from lossline.runtime.bounded import (
    broadcast_if_small,
    collect_bounded,
    collect_if_small,
)
from lossline.runtime.scratch import stage
from lossline.settings import SEARCH_TOP_K, SEED
from lossline.sources.tables import read_table

DIMENSIONS = 512
QUERIES_PER_BLOCK = 1024
DOCUMENTS_PER_SHARD = 8192

MAX_CELLS = 4096
TRAINING_ROWS_PER_CELL = 32
CELLS_PER_TRAINING_TASK = 32
CLUSTERING_ITERATIONS = 4
MIN_PROBES = 8

_PAIRS_SCHEMA = "query_id bigint, doc_id bigint, similarity double"


def is_valid_embedding(dimensions: int = DIMENSIONS) -> Column:
    """Check that ``embedding`` has exactly ``dimensions`` values, all finite and not all zero.

    Note that Spark sorts NaN above infinity.
    """
    max_abs = "greatest(abs(array_min(embedding)), abs(array_max(embedding)))"
    is_complete = f"size(embedding) = {dimensions} AND NOT array_contains(embedding, float('nan'))"
    return expr(
        f"coalesce({is_complete} AND {max_abs} BETWEEN 4.9E-324D AND 1E150D, false)"
    )


def _embeddings_to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(embeddings), -1)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _top_k_pairs(
    queries: pa.Table, documents: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return the top ``k`` documents for each query, using the same ordering as :func:`top_k_hits`."""
    if not queries.num_rows or not documents.num_rows:
        return pa.table(
            {
                "query_id": np.zeros(0, int),
                "doc_id": np.zeros(0, int),
                "similarity": np.zeros(0),
            }
        )
    documents = documents.sort_by([("doc_id", "descending")])
    similarity = _cosine_similarities(
        _embeddings_to_matrix(queries["embedding"]),
        _embeddings_to_matrix(documents["embedding"]),
    )
    remaining = similarity.round(TIE_DECIMALS)
    query_indices = np.arange(queries.num_rows)
    results = []
    for _ in range(min(k, documents.num_rows)):
        best_indices = remaining.argmax(axis=1)
        remaining[query_indices, best_indices] = -np.inf
        columns = [
            queries["query_id"],
            documents["doc_id"].take(best_indices),
            similarity[query_indices, best_indices],
        ]
        results.append(pa.table(columns, ["query_id", "doc_id", "similarity"]))
    return pa.concat_tables(results)


def _search_cells(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compare each query with the documents in its ``cell``. Large cells are split on both sides to limit skew."""

    def count_chunks(df: DataFrame, chunk_size: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            expr(f"ceil(count(*) / {chunk_size}) AS {output_col}")
        )

    chunk_counts = broadcast_if_small(
        count_chunks(documents, DOCUMENTS_PER_SHARD, "shards").join(
            count_chunks(queries, QUERIES_PER_BLOCK, "blocks"), "cell"
        )
    )
    shards = documents.join(chunk_counts, "cell").selectExpr(
        "*",
        "pmod(xxhash64(doc_id), shards) AS shard",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    blocks = queries.join(chunk_counts, "cell").selectExpr(
        "*",
        "explode(sequence(0, shards - 1)) AS shard",
        "pmod(xxhash64(query_id), blocks) AS block",
    )
    query_groups, doc_groups = (
        df.drop("shards", "blocks").groupBy("cell", "shard", "block")
        for df in (blocks, shards)
    )
    pairs = query_groups.cogroup(doc_groups).applyInArrow(
        lambda block, shard: _top_k_pairs(block, shard, k), _PAIRS_SCHEMA
    )
    return top_k_hits(pairs, k)


def _select_valid_embeddings(df: DataFrame, key: str, dimensions: int) -> DataFrame:
    return df.select(key, "embedding").where(is_valid_embedding(dimensions))


def exact_search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = SEARCH_TOP_K,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the top ``k`` hits per query by brute-force search, skipping rows with invalid embeddings.

    Queries that fit in one block are broadcast to avoid shuffling the documents. Larger query sets are cogrouped
    with document shards.
    """
    documents = _select_valid_embeddings(documents, "doc_id", dimensions)
    queries = _select_valid_embeddings(queries, "query_id", dimensions)
    query_block = collect_if_small(queries, QUERIES_PER_BLOCK)
    if query_block is None:
        single_cell = explode(array(lit(0)))
        return _search_cells(
            documents.withColumn("cell", single_cell),
            queries.withColumn("cell", single_cell),
            k,
        )
    broadcast_queries = documents.sparkSession.sparkContext.broadcast(query_block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_pairs(broadcast_queries.value, batch, k).to_batches()

    return top_k_hits(documents.mapInArrow(search_partition, _PAIRS_SCHEMA), k)


def _fit_centroids(documents: DataFrame, dimensions: int, seed: int) -> np.ndarray:
    """Fit about sqrt(document count) k-means centroids on the distinct embeddings of a reproducible sample."""
    n_rows = documents.count()
    target_cells = min(math.isqrt(n_rows), MAX_CELLS)
    sampled_docs = draw_rows(
        documents, target_cells * TRAINING_ROWS_PER_CELL, n_rows, "doc_id", seed
    )
    sample = stage(sampled_docs.select("embedding").distinct())
    n_cells = min(target_cells, sample.count())
    if n_cells < 2:
        return np.ones((1, dimensions))
    repartitioned = sample.repartition(
        math.ceil(n_cells / CELLS_PER_TRAINING_TASK), "embedding"
    )
    features = repartitioned.sortWithinPartitions("embedding").select(
        array_to_vector("embedding").alias("features")
    )
    kmeans = KMeans(
        k=n_cells,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=CLUSTERING_ITERATIONS,
        seed=seed,
    )
    return np.array(kmeans.fit(features).clusterCenters())


def _with_nearest_cells(df: DataFrame, centroids: np.ndarray, k: int) -> DataFrame:
    k = min(k, len(centroids))

    def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
        blocks = np.array_split(
            _embeddings_to_matrix(embeddings),
            math.ceil(len(embeddings) / QUERIES_PER_BLOCK),
        )
        cells = np.vstack(
            [
                np.argpartition(-_cosine_similarities(block, centroids), k - 1)[
                    :, :k
                ].copy()
                for block in blocks
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1, dtype=np.int32) * k, cells.ravel()
        )

    return df.withColumn(
        "cell", explode(arrow_udf(find_nearest_cells, "array<bigint>")("embedding"))
    )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index for approximate nearest neighbour search.

    Each document is assigned to the ``cell`` of its nearest centroid, and a query probes only its nearest cells.
    ``centres`` holds the centroids, and ``filed`` holds the documents with their cell assignments.
    """

    centres: np.ndarray
    filed: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, dimensions: int = DIMENSIONS, seed: int = SEED
    ) -> VectorIndex:
        """Fit centroids on a sample, then index every document that has a valid embedding."""
        valid_docs = _select_valid_embeddings(documents, "doc_id", dimensions)
        centroids = _fit_centroids(valid_docs, dimensions, seed)
        return cls(centroids, stage(_with_nearest_cells(valid_docs, centroids, 1)))

    def save(self, folder: str) -> None:
        centroids = pa.table(
            {"cell": np.arange(len(self.centres)), "embedding": list(self.centres)}
        )
        self.filed.sparkSession.createDataFrame(centroids).write.parquet(
            f"{folder}/centres"
        )
        self.filed.write.parquet(f"{folder}/filed")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        centroids = collect_bounded(
            read_table(spark, f"{folder}/centres"), MAX_CELLS
        ).sort_by("cell")
        return cls(
            _embeddings_to_matrix(centroids["embedding"]),
            read_table(spark, f"{folder}/filed"),
        )

    def search(
        self, queries: DataFrame, k: int = SEARCH_TOP_K, probes: int | None = None
    ) -> DataFrame:
        """Return the top ``k`` hits from each query's ``probes`` nearest cells, with exact cosine similarities."""
        probes = probes or max(MIN_PROBES, 2 * math.isqrt(len(self.centres)))
        query_cells = _with_nearest_cells(
            _select_valid_embeddings(queries, "query_id", self.centres.shape[1]),
            self.centres,
            probes,
        )
        return _search_cells(self.filed, query_cells, k)


def search_with_fallback(
    documents: DataFrame,
    queries: DataFrame,
    term_retriever: Retriever,
    k: int = SEARCH_TOP_K,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Search by embedding, falling back to term search for queries without a valid one.

    Returns one row per query with the ``method`` used and its ranked ``hits``.
    """
    routed = queries.withColumn(
        "method", when(is_valid_embedding(dimensions), "embedding").otherwise("tfidf")
    )
    hits = exact_search(documents, queries, k, dimensions).unionByName(
        term_retriever.search(routed.where("method = 'tfidf'"), k)
    )
    hits_by_query = hits.groupBy("query_id").agg(
        expr("sort_array(collect_list(struct(place, doc_id, similarity))) AS hits")
    )
    return routed.join(hits_by_query, "query_id", "left").selectExpr(
        "query_id", "method", "coalesce(hits, array()) AS hits"
    )
