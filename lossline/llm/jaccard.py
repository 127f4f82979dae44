"""Exact near-duplicate grouping: a Jaccard self-join on word shingles, using token-combination prefix filtering.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Shingle frequencies are counted (:mod:`lossline.llm.shingles`), and each set is indexed by the individual rare
   shingles and the combinations of frequent shingles in its prefix (:mod:`lossline.llm.prefixes`).
3. Each set is verified against the most central set that it shares a signature with. This connects a near-duplicate
   group of any size with one comparison per member.
4. All remaining candidate pairs that could connect two different groups are verified, in tiles of bounded size.

No edge that would change a group is missed. Pairs within a group are enumerated only on request, by step 4 alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, md5, to_json, unhex

from lossline.llm import prefixes
from lossline.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    mix,
    concat_ranges,
    run_sums,
)
from lossline.llm.components import connected_components
from lossline.llm.corpus import (
    select_unique_documents,
    deduplicate_by_id,
    exclude_documents,
)
from lossline.llm.shingles import summarize_shingle_sets, map_overlapping_sets
from lossline.operators.joins import salted_join
from lossline.runtime.parallel import get_shuffle_partitions
from lossline.runtime.scratch import stage

MIN_TILE_SIDE = 64
SETS_PER_TILE_SIDE = 512
SHINGLES_PER_TILE_SIDE = 500_000
INDEXED_SETS_SCHEMA = """doc_id bigint, size bigint, shared array<bigint>, centrality bigint,
    signatures array<struct<signature bigint, reach bigint>>"""


def _index_sets(
    threshold: Fraction, class_bounds: Sequence[int], sets: pa.RecordBatch
) -> pa.RecordBatch:
    """Add each set's signatures and centrality: its mean log shingle frequency, with an id hash as tie-breaker."""
    ids = sets["doc_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    bounds = sets["shared"].offsets.to_numpy().astype(np.int64)
    shingles, frequencies = (
        sets[name].flatten().to_numpy() for name in ("shared", "frequencies")
    )
    rows, *entries = prefixes.signatures(
        shingles, frequencies, np.diff(bounds), sizes, threshold, class_bounds
    )
    entries = pa.StructArray.from_arrays(entries, ["signature", "reach"])
    mean_log_frequency = (
        run_sums((np.log2(frequencies) * 2**16).astype(np.int64), bounds) // sizes
    )
    centrality = mean_log_frequency << 40 | mix(ids) & (2**40 - 1)
    columns = [
        ids,
        sizes,
        sets["shared"],
        centrality,
        to_list_array(entries, np.searchsorted(rows, np.arange(len(ids) + 1))),
    ]
    return pa.record_batch(
        columns, ["doc_id", "size", "shared", "centrality", "signatures"]
    )


def _find_tile_edges(
    threshold: Fraction, every_pair: bool, members: Iterable[tuple]
) -> Iterator[dict]:
    """Yield edges from a tile's probes to similar non-probe sets: all if ``every_pair``, else one per new group."""
    _, ids, groups, is_probe, sizes, shared = zip(*members)
    ids, groups, is_probe, sizes = map(np.array, (ids, groups, is_probe, sizes))
    lengths = np.array([len(shingles) for shingles in shared])
    bounds, (codes, vocabulary) = sizes_to_offsets(lengths), pd.factorize(
        np.concatenate(shared)
    )
    for probe in np.flatnonzero(is_probe):
        targets = np.flatnonzero(~is_probe & (groups != groups[probe]))
        in_probe = np.zeros(len(vocabulary), bool)
        in_probe[codes[bounds[probe] : bounds[probe + 1]]] = True
        overlaps = run_sums(
            in_probe[codes[concat_ranges(bounds[targets], lengths[targets])]],
            sizes_to_offsets(lengths[targets]),
        )
        unions = sizes[probe] + sizes[targets] - overlaps
        matches = np.flatnonzero(
            overlaps * threshold.denominator >= unions * threshold.numerator
        )
        matched_groups, first_idx = np.unique(
            groups[targets[matches]], return_index=True
        )
        for i in matches if every_pair else matches[first_idx]:
            yield {
                "a": ids[probe],
                "b": ids[targets[i]],
                "similarity": overlaps[i] / unions[i],
            }
        if not every_pair:
            groups[np.isin(groups, matched_groups)] = groups[probe]


def _verify_candidates(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction, every_pair: bool = False
) -> DataFrame:
    """Return the verified edges in ``tiles``, given as rows of (``tile``, ``doc_id``, ``group``, ``is_probe``)."""

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shared = (shingles.values.to_numpy() for shingles in batch["shared"])
            yield from zip(*batch.drop_columns("shared").to_pydict().values(), shared)

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_tile = groupby(iter_members(batches), itemgetter(0))
        edges = (
            edge
            for _, tile in by_tile
            for edge in _find_tile_edges(threshold, every_pair, tile)
        )
        while chunk := list(islice(edges, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk)

    with_shingles = salted_join(
        stage(tiles), sets.select("doc_id", "size", "shared"), ["doc_id"]
    )
    partitioned = with_shingles.repartition(
        get_shuffle_partitions(sets.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    members = partitioned.select(
        "tile", "doc_id", "group", "is_probe", "size", "shared"
    )
    return stage(
        members.mapInArrow(verify_partition, "a bigint, b bigint, similarity double")
    )


def _build_central_tiles(sets: DataFrame) -> DataFrame:
    """Build tiles that pair each set with the most central set sharing any of its signatures, which is the probe."""
    postings = sets.selectExpr(
        "doc_id", "centrality", "explode(signatures.signature) AS signature"
    )
    leaders = postings.groupBy("signature").agg(
        max_by("doc_id", "centrality").alias("leader"),
        F.max("centrality").alias("lead"),
        count("*").alias("n"),
    )
    followers = salted_join(
        postings, leaders.where("n > 1").drop("n"), ["signature"]
    ).where("lead > centrality")
    best_leaders = followers.groupBy("doc_id").agg(
        max_by("leader", "lead").alias("leader")
    )
    pairs = best_leaders.selectExpr(
        "doc_id AS tile", "explode(array(leader, doc_id)) AS doc_id"
    )
    return pairs.selectExpr(
        "tile", "doc_id", "doc_id AS group", "doc_id != tile AS is_probe"
    )


def _find_cross_group_postings(sets: DataFrame, central_edges: DataFrame) -> DataFrame:
    """Return the postings of signatures shared by multiple groups, pruned by a size filter on ``size`` and ``reach``.

    A posting is flagged as an ``outsider`` unless it belongs to the signature's largest group.
    """
    assigned = sets.join(
        central_edges.selectExpr("b AS doc_id", "a AS leader"), "doc_id", "left"
    )
    postings = stage(
        assigned.selectExpr(
            "doc_id", "coalesce(leader, doc_id) AS group", "size", "inline(signatures)"
        )
    )
    group_stats = postings.groupBy("signature", "group").agg(
        count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    signature_stats = group_stats.groupBy("signature").agg(
        count("*").alias("n_groups"),
        max_by("group", "n").alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    cross_group = stage(
        signature_stats.where("n_groups > 1 AND least_size <= most_reach")
    )
    candidates = salted_join(postings, cross_group, ["signature"]).where(
        "least_size <= reach AND size <= most_reach"
    )
    return stage(
        candidates.selectExpr(*postings.columns, "group != largest AS outsider")
    )


def _build_remaining_tiles(postings: DataFrame) -> DataFrame:
    """Tile each signature's ``outsider`` postings against all its sets, keeping only sets with a candidate match.

    A high-frequency signature gets about one tile per partition, or more if those would be too large for a task.
    Identical tiles, such as those produced by signatures from the same passage, are deduplicated.
    """
    width = get_shuffle_partitions(postings.sparkSession)
    balanced_side = f"greatest({MIN_TILE_SIDE}, ceil(sqrt(count_if(outsider) / {width} * count(*))))"
    side = f"greatest(1, least({balanced_side}, {SETS_PER_TILE_SIDE}, {SHINGLES_PER_TILE_SIDE} div max(size)))"
    grids = postings.groupBy("signature").agg(
        expr(f"ceil(count_if(outsider) / {side}) AS n_rows"),
        expr(f"ceil(count(*) / {side}) AS n_columns"),
    )
    with_grid = salted_join(postings, grids.where("n_rows > 0"), ["signature"])

    def bucket_and_replicate(
        df: DataFrame, axis: str, other_axis: str, alias: str
    ) -> DataFrame:
        bucket = expr(f"pmod(xxhash64(doc_id), n_{axis}s) AS {axis}")
        bucketed = df.groupBy("signature", f"n_{other_axis}s", bucket).agg(
            expr(
                f"sort_array(collect_list(struct(doc_id, group, size, reach))) AS {alias}"
            )
        )
        return bucketed.selectExpr(
            "signature",
            axis,
            f"explode(sequence(0, n_{other_axis}s - 1)) AS {other_axis}",
            alias,
        )

    probes = bucket_and_replicate(
        with_grid.where("outsider"), "row", "column", "probes"
    )
    targets = bucket_and_replicate(with_grid, "column", "row", "others")
    join_keys = ["signature", "row", "column"]
    is_candidate = "x.group != y.group AND x.size <= y.reach AND y.size <= x.reach"
    tiles = (
        probes.repartition(width, *join_keys)
        .join(targets.repartition(width, *join_keys), join_keys)
        .selectExpr(f"""concat(
            transform(filter(probes, x -> exists(others, y -> {is_candidate})), x -> (x.doc_id, x.group, true AS is_probe)),
            transform(filter(others, y -> exists(probes, x -> {is_candidate})), y -> (y.doc_id, y.group, false AS is_probe))
        ) AS members""")
    )
    unique_tiles = tiles.distinct().withColumn("tile", unhex(md5(to_json("members"))))
    return unique_tiles.selectExpr(
        "tile", "inline(members) AS (doc_id, group, is_probe)"
    )


def similarity_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    class_bounds: Sequence[int] = prefixes.CLASS_BOUNDS,
    every_pair: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return membership (``doc_id``, ``n_shingles``, ``representative``) and edges (``a``, ``b``, ``similarity``).

    A representative is the smallest id among documents with identical shingle sets. The edges are verified pairs of
    representatives, and give the same connected components as all similar pairs would. With ``every_pair``, all such
    pairs are returned, which is quadratic in the size of a near-duplicate group. ``class_bounds`` affects only
    performance, never the groups.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = select_unique_documents(docs)
    min_ratio = Fraction(threshold).limit_denominator(10_000)
    summaries, repeats = summarize_shingle_sets(texts, width)
    digest_cols = ["size", "high", "low"]
    by_digest = summaries.where("size > 0").groupBy(*digest_cols)
    distinct_sets = stage(
        by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    index_fn = partial(_index_sets, min_ratio, class_bounds)
    sets = stage(
        map_overlapping_sets(
            texts,
            distinct_sets,
            repeats,
            width,
            min_ratio,
            index_fn,
            INDEXED_SETS_SCHEMA,
        )
    )

    if every_pair:
        empty_edges = sets.selectExpr("doc_id AS a", "doc_id AS b").limit(0)
        pairs = _verify_candidates(
            _build_remaining_tiles(_find_cross_group_postings(sets, empty_edges)),
            sets,
            min_ratio,
            every_pair,
        )
        edges = pairs.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
        ).distinct()
    else:
        central_edges = _verify_candidates(_build_central_tiles(sets), sets, min_ratio)
        edges = central_edges.union(
            _verify_candidates(
                _build_remaining_tiles(_find_cross_group_postings(sets, central_edges)),
                sets,
                min_ratio,
            )
        )

    duplicated_sets = distinct_sets.where("copies > 1").selectExpr(
        *digest_cols, "doc_id AS original"
    )
    membership = salted_join(
        summaries, duplicated_sets, digest_cols, "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(original, doc_id) AS representative"
    )
    return stage(membership), edges


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    class_bounds: Sequence[int] = prefixes.CLASS_BOUNDS,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id reachable through similar pairs.

    Words are split on ASCII whitespace, with A-Z lower-cased. Two documents are similar if the Jaccard similarity
    of their sets of ``width``-word shingles is at least ``threshold``. A shorter text is a single shingle. A null or
    blank text has no shingles and forms its own group. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by id, keeping the greatest text. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    membership, edges = similarity_join(docs, width, threshold, class_bounds)
    roots = connected_components(edges).withColumnRenamed("node", "representative")
    with_roots = salted_join(membership, roots, ["representative"], "left")
    return with_roots.selectExpr(
        "doc_id", "n_shingles", "coalesce(root, representative) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, with all its columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        near_duplicate_groups(docs, width, threshold).where("doc_id != component_id"),
    )
