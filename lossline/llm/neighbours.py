"""Approximate nearest neighbours using stable projections and a kd-tree (SRS; Sun, Wang, Qin, Zhang and Lin, 2014).

Vectors are projected onto ``m`` Gaussian directions. The squared distance between two projections is then the true
squared distance times a chi-square variable with ``m`` degrees of freedom. A query scans candidates in order of
projected distance and computes exact distances on the full vectors. It terminates early once the projected distance is
large enough that any vector closer than the current k-th neighbour would, at the chosen confidence, already have been
seen. Each true neighbour is therefore found with at least that probability; only the cost depends on the data.

The top levels of the kd-tree partition the projected space into cells, each searched by a task using a local subtree.
A query searches its own cell first, then only the cells that the early-termination test cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from lossline.llm.corpus import deduplicate_by_id
from lossline.llm.grouping import Batches, probe_groups
from lossline.llm.kd_tree import KdTree, Regions, squared_lengths
from lossline.operators.joins import salted_join
from lossline.operators.ordering import first_n_per_group
from lossline.runtime.bounded import collect_bounded
from lossline.runtime.scratch import stage
from lossline.settings import SEED

NEIGHBOURS = 10
MIN_CELL_ROWS, MAX_CELL_VALUES = 256, 8_000_000
SAMPLES_PER_CELL, MAX_SAMPLE = 64, 500_000
MAX_ROUTED_VALUES = 4_000_000
# Relative to a projection's norm. Well above floating-point error, so duplicate vectors are never pruned.
ROUNDING_TOLERANCE = 1e-9

_BLOCK_KEYS = ("cell", "part", "length")
_CANDIDATES_SCHEMA = "probe_id bigint, vec_id bigint, score double"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection. ``dof`` must be even, so the upper tail is a finite Poisson sum."""
    low, high = 0.0, 2.0 * dof + 200
    for _ in range(60):
        mid = (low + high) / 2
        tail = sum(
            math.exp(n * math.log(mid / 2) - mid / 2 - math.lgamma(n + 1))
            for n in range(dof // 2)
        )
        low, high = (mid, high) if 1 - tail < probability else (low, mid)
    return high


@dataclass(frozen=True)
class Projection:
    """A Gaussian random projection. ``confidence`` is the target probability of finding each true neighbour."""

    dimensions: int = 12
    confidence: float = 0.98
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.dimensions < 2 or self.dimensions % 2 or not 0 < self.confidence < 1:
            raise ValueError(
                "The dimensions must be even and positive, and the confidence between 0 and 1."
            )

    @cached_property
    def stretch(self) -> float:
        return chi_square_quantile(self.confidence, self.dimensions)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.dimensions)
        )

    def reach(self, points: np.ndarray, radii: np.ndarray | float) -> np.ndarray:
        """Return the early-termination threshold for each point.

        This is the squared projected distance beyond which no vector within the search radius is expected.
        """
        return self.stretch * np.square(
            radii + ROUNDING_TOLERANCE * np.sqrt(squared_lengths(points))
        )


class CellIndex:
    """An in-memory index of one task's vectors, with a kd-tree over their projections."""

    def __init__(
        self, projection: Projection, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        order = np.argsort(ids)
        self.projection = projection
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.tree = KdTree(projection.of(self.vectors))
        self.n_verified = 0

    def search(
        self, vector: np.ndarray, point: np.ndarray, count: int, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of up to ``count`` nearest vectors found within ``radius``, nearest first."""
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        for rows, projected_sq_distances in self.tree.nearest_first(point):
            candidates = rows[
                projected_sq_distances <= self.projection.reach(point, radius)
            ]
            self.n_verified += len(candidates)
            exact_distances = np.sqrt(
                squared_lengths(
                    np.subtract(self.vectors[candidates], vector, dtype=np.float64)
                )
            )
            if (in_range := exact_distances <= radius).any():
                ids = np.append(ids, self.ids[candidates[in_range]])
                distances = np.append(distances, exact_distances[in_range])
                top_k = np.lexsort((ids, distances))[:count]
                ids, distances = ids[top_k], distances[top_k]
                radius = distances[-1] if len(top_k) == count else radius
            if len(candidates) < len(rows):
                break
        return ids, distances


def select_valid_vectors(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a finite, non-zero vector, deduplicated by id."""
    vectors_df = df.select(
        col(key).cast("bigint").alias("vec_id"), col(column).alias("vector")
    )
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    return deduplicate_by_id(vectors_df.where(is_valid), "vec_id", "vector")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _project_batches(
    projection: Projection, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector dimension and yield the sub-batches with their projections."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            yield rows, projection.of(_to_matrix(rows["vector"]))


def _sample_points(projection: Projection, batches: Batches) -> Batches:
    for _, points in _project_batches(projection, batches):
        yield pa.record_batch({"point": pa.array(list(points))})


def _assign_cells(
    projection: Projection, regions: Regions, batches: Batches
) -> Batches:
    for rows, points in _project_batches(projection, batches):
        yield rows.append_column("cell", pa.array(regions.leaf_of(points)))


def _route_to_nearby_cells(
    projection: Projection, regions: Regions, batches: Batches
) -> Batches:
    for rows, points in _project_batches(projection, batches):
        squared_radii = projection.reach(points, rows["radius"].to_numpy())
        primary_cells = regions.leaf_of(points)
        step = max(
            1,
            MAX_ROUTED_VALUES
            // (regions.n_leaves * (len(rows["vector"][0]) + projection.dimensions)),
        )
        for start in range(0, len(points), step):
            probe_rows, cells = regions.leaves_within(
                points[start : start + step], squared_radii[start : start + step]
            )
            is_secondary = cells != primary_cells[start + probe_rows]
            yield rows.take(start + probe_rows[is_secondary]).append_column(
                "cell", pa.array(cells[is_secondary])
            )


def _search_block(
    projection: Projection, count: int, held: pa.RecordBatch, visits: Batches
) -> Batches:
    index = CellIndex(projection, held["vec_id"].to_numpy(), _to_matrix(held["vector"]))
    for rows, points in _project_batches(projection, visits):
        queries = zip(_to_matrix(rows["vector"]), points, rows["radius"].to_numpy())
        ids, scores = zip(
            *(
                index.search(vector, point, count, radius)
                for vector, point, radius in queries
            )
        )
        probe_ids = np.repeat(rows["probe_id"].to_numpy(), list(map(len, ids)))
        yield pa.record_batch(
            {
                "probe_id": probe_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )


def _with_cells(df: DataFrame, route: Callable[[Batches], Batches]) -> DataFrame:
    return df.mapInArrow(route, df.schema.toNullable().add("cell", "long"))


def _select_nearest(candidates_df: DataFrame, count: int) -> DataFrame:
    return first_n_per_group(
        candidates_df, ["probe_id"], [col("score"), col("vec_id")], count
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """All valid vectors with their assigned ``cell``. Cells too large for one task are searched in ``n_parts``."""

    rows: DataFrame
    projection: Projection
    regions: Regions
    n_parts: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        key: str = "vec_id",
        column: str = "embedding",
        projection: Projection = Projection(),
        max_sample: int = MAX_SAMPLE,
    ) -> NeighbourIndex:
        """Index all rows, fitting cell boundaries on a sample of up to roughly ``max_sample`` projections.

        Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or non-finite
        value. For duplicate ids, the row with the greatest vector is kept. Other columns are ignored.
        """
        vectors_df = select_valid_vectors(embeddings, key, column)
        n_rows, n_values = vectors_df.selectExpr(
            "count(*)", "coalesce(sum(size(vector)), 0)"
        ).first()
        n_blocks = math.ceil(
            (n_values + 4 * n_rows * projection.dimensions) / MAX_CELL_VALUES
        )
        target_parallelism = min(
            4 * vectors_df.sparkSession.sparkContext.defaultParallelism,
            n_rows // MIN_CELL_ROWS,
        )
        n_cells = max(
            min(max(n_blocks, target_parallelism), max_sample // SAMPLES_PER_CELL), 1
        )

        sampled_df = vectors_df.where(
            pmod(xxhash64("vec_id"), lit(max(n_rows, 1))) < SAMPLES_PER_CELL * n_cells
        )
        projected_df = sampled_df.mapInArrow(
            partial(_sample_points, projection), "point array<double>"
        )
        sample = collect_bounded(projected_df, 4 * SAMPLES_PER_CELL * n_cells)
        points = (
            pc.list_flatten(sample["point"])
            .to_numpy()
            .reshape(-1, projection.dimensions)
        )
        regions, _ = Regions.fit(np.unique(points, axis=0), n_cells)
        indexed_df = _with_cells(
            vectors_df, partial(_assign_cells, projection, regions)
        )
        return cls(
            indexed_df,
            projection,
            regions,
            max(math.ceil(n_blocks / regions.n_leaves), 1),
        )

    def search(
        self,
        queries: DataFrame,
        count: int = NEIGHBOURS,
        key: str = "vec_id",
        column: str = "embedding",
    ) -> DataFrame:
        """Return the ``count`` approximate nearest neighbours of each query.

        Output columns are ``query_id``, one-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double
        precision. Ties are broken by ascending id. Results exclude the query's own id and vectors of a different
        dimension; if there are fewer than ``count`` candidates, all are returned. Queries are filtered and deduplicated
        as in :meth:`build`. The result is empty if either input is empty.

        Duplicate vectors add no search cost: identical queries are searched once, and among identical indexed vectors
        only those with the smallest ids are considered, since they always rank first.
        """
        queries_df = stage(select_valid_vectors(queries, key, column))
        k = count + 1
        indexed_df = stage(
            first_n_per_group(self.rows, ["vector"], [col("vec_id")], k).drop("place")
        )
        probes_df = stage(
            queries_df.groupBy("vector").agg(F.min("vec_id").alias("probe_id"))
        )

        primary_matches_df = stage(
            self._visit(
                indexed_df,
                probes_df.withColumn("radius", lit(math.inf)),
                _assign_cells,
                k,
            )
        )
        radii_df = primary_matches_df.where(f"place = {k}").selectExpr(
            "probe_id", "score AS radius"
        )
        bounded_probes_df = probes_df.join(radii_df, "probe_id", "left").fillna(
            {"radius": math.inf}
        )
        nearest_df = _select_nearest(
            primary_matches_df.union(
                self._visit(indexed_df, bounded_probes_df, _route_to_nearby_cells, k)
            ),
            k,
        )

        neighbour_lists_df = nearest_df.groupBy("probe_id").agg(
            expr("sort_array(collect_list(struct(score, vec_id))) AS nearest")
        )
        joined_df = salted_join(
            queries_df, probes_df.join(neighbour_lists_df, "probe_id"), ["vector"]
        )
        neighbours_expr = f"posexplode(slice(filter(nearest, other -> other.vec_id != vec_id), 1, {count}))"
        ranked_df = joined_df.selectExpr("vec_id AS query_id", neighbours_expr)
        return ranked_df.selectExpr(
            "query_id", "pos + 1 AS rank", "col.vec_id", "col.score"
        )

    def _visit(
        self, indexed_df: DataFrame, probes_df: DataFrame, route: Callable, count: int
    ) -> DataFrame:
        """Return each probe's nearest rows within its ``radius``, searching the cells assigned by ``route``."""
        routed_df = _with_cells(
            probes_df, partial(route, self.projection, self.regions)
        )
        length_expr = "size(vector) AS length"
        probe_side_df = routed_df.selectExpr(
            "*", length_expr, f"explode(sequence(0L, {self.n_parts - 1})) AS part"
        )
        build_side_df = indexed_df.selectExpr(
            "*", length_expr, f"pmod(xxhash64(vec_id), {self.n_parts}) AS part"
        )
        candidates_df = probe_groups(
            build_side_df,
            probe_side_df,
            _BLOCK_KEYS,
            partial(_search_block, self.projection, count),
            _CANDIDATES_SCHEMA,
        )
        return _select_nearest(candidates_df, count)
