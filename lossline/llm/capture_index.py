"""A globally sorted index of the captures in WARC archives, built with an external merge sort.

The task that reads an archive sorts its captures by URL key and timestamp and stores them as one sorted run. The runs
are sampled to partition the key space into ranges of bounded size; a heavily captured URL can span several ranges.
Each run is split at the range boundaries, and each range's segments are shuffled to one task for a loser-tree merge.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import from_arrow_schema

from lossline.llm.arrays import sizes_to_offsets, to_list_array, run_bounds
from lossline.llm.warc import CAPTURE_SCHEMA, read_archive_files, parse_archive_batches
from lossline.operators.joins import salted_join
from lossline.runtime.bounded import collect_bounded
from lossline.runtime.scratch import stage
from lossline.settings import SEED

ENTRY_SCHEMA = CAPTURE_SCHEMA.insert(0, pa.field("url_key", pa.string()))
RUN_SCHEMA = pa.schema({"entries": pa.list_(pa.struct(ENTRY_SCHEMA))})
ORDER = ["url_key", "timestamp", "page_id", "archive", "offset"]
CAPTURES_PER_RANGE = 100_000
SAMPLES_PER_RANGE = 16
URL = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(:\d+)?(?=[/?#]|$)([^?#]*)\??([^#]*)"
)
DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def url_key(url: str) -> str:
    """Return a SURT-style sort key, such as ``org,example)/a?x=1``, which groups URLs by domain.

    Ignores case, scheme, ``www.``, default ports, fragments and query parameter order.
    """
    match = URL.match(url.lower())
    if not match:
        return url.lower()
    scheme, host, port, path, query = match.groups("")
    domain = ",".join(reversed(host.removeprefix("www.").split("."))) + port * (
        port != DEFAULT_PORTS.get(scheme)
    )
    return f"{domain}){path or '/'}" + (
        query and "?" + "&".join(sorted(query.split("&")))
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with one comparison per tournament tree level, breaking ties in favour of the earlier run.

    Each internal node stores the losing run, so replacing the winner only updates its path to the root.
    """
    iterators = [iter(run) for run in runs]
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]
    losers: list[int | None] = [None] * len(runs)

    def sorts_before(left: int, right: int) -> bool:
        return heads[left] is not sentinel and (
            heads[right] is sentinel or (heads[left], left) < (heads[right], right)
        )

    def sift_up(run: int) -> None:
        node = (run + len(runs)) // 2
        while node and losers[node] is not None:
            if sorts_before(losers[node], run):
                run, losers[node] = losers[node], run
            node //= 2
        losers[node] = run

    for run in range(len(runs)):
        sift_up(run)
    while runs and heads[winner := losers[0]] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        sift_up(winner)


def _sort_keys(entries: pa.RecordBatch | pa.Table) -> list[tuple]:
    columns = [
        entries[name].fill_null(0) if name == "page_id" else entries[name]
        for name in ORDER
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _build_sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for records in parse_archive_batches(batches):
        keyed = [
            record | {"url_key": url_key(record["url"]), "payload": None}
            for record in records
        ]
        entries = pa.RecordBatch.from_pylist(keyed, ENTRY_SCHEMA)
        order = pa.array(
            sorted(range(len(entries)), key=_sort_keys(entries).__getitem__), pa.int64()
        )
        yield pa.record_batch(
            [
                to_list_array(
                    entries.take(order).to_struct_array(), np.array([0, len(entries)])
                )
            ],
            RUN_SCHEMA,
        )


def _range_bounds(runs: DataFrame, captures_per_range: int) -> list[tuple]:
    n_captures = runs.selectExpr("coalesce(sum(size(entries.offset)), 0)").first()[0]
    n_ranges = max(
        runs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_captures / captures_per_range),
    )
    sample_size = SAMPLES_PER_RANGE * n_ranges
    keys = (
        runs.selectExpr("inline(entries)")
        .select(*ORDER)
        .sample(min(1.0, sample_size / max(n_captures, 1)), SEED)
    )
    sample = sorted(_sort_keys(collect_bounded(keys, 4 * sample_size)))
    step = max(1, len(sample) // n_ranges)
    return sample[step::step]


def _partition_runs(
    bounds: list[tuple], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for run in (run.values for batch in batches for run in batch["entries"]):
        keys = _sort_keys(pa.RecordBatch.from_struct_array(run))
        range_ids = np.array([bisect_right(bounds, key) for key in keys], np.int64)
        offsets = run_bounds(range_ids)
        yield pa.record_batch(
            {"entries": to_list_array(run, offsets), "range": range_ids[offsets[:-1]]}
        )


def _merge_range(segments: pa.Table) -> pa.Table:
    runs = segments["entries"].combine_chunks()
    entries = pa.Table.from_struct_array(runs.flatten())
    indexed_keys = list(zip(_sort_keys(entries), range(len(entries))))
    offsets = sizes_to_offsets(runs.value_lengths().to_numpy())
    merged = entries.take(
        [
            row
            for _, row in loser_tree_merge(
                [indexed_keys[start:end] for start, end in zip(offsets, offsets[1:])]
            )
        ]
    )
    merged = merged.append_column("range", pa.repeat(segments["range"][0], len(merged)))
    return merged.append_column("place", pa.array(np.arange(len(merged))))


def build_capture_index(
    spark: SparkSession, path: str, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index a directory of archives, returning one row per response or revisit record with its storage location.

    ``position`` is the zero-based global row number by ``url_key`` and ``timestamp``, with ties broken by ``page_id``
    and then location. ``capture_no`` is the zero-based row number within the URL key. Returns an empty DataFrame if
    the directory has no records.
    """
    runs = stage(
        read_archive_files(spark, path).mapInArrow(
            _build_sorted_runs, from_arrow_schema(RUN_SCHEMA)
        )
    )
    bounds = _range_bounds(runs, captures_per_range)
    segments = runs.mapInArrow(
        partial(_partition_runs, bounds),
        from_arrow_schema(RUN_SCHEMA).add("range", "long"),
    )
    merged_schema = (
        from_arrow_schema(ENTRY_SCHEMA).add("range", "long").add("place", "long")
    )
    merged = stage(
        segments.repartition(len(bounds) + 1, "range")
        .groupBy("range")
        .applyInArrow(_merge_range, merged_schema)
    )

    sizes = collect_bounded(merged.groupBy("range").count(), len(bounds) + 1).sort_by(
        "range"
    )
    range_offsets = pa.table(
        {
            "range": sizes["range"],
            "start": sizes_to_offsets(sizes["count"].to_numpy())[:-1],
        }
    )
    indexed = merged.join(
        broadcast(spark.createDataFrame(range_offsets, "range bigint, start bigint")),
        "range",
    )
    indexed = indexed.selectExpr(*ENTRY_SCHEMA.names, "start + place AS position")
    first_positions = indexed.groupBy("url_key").agg(F.min("position").alias("first"))
    return salted_join(indexed, first_positions, ["url_key"]).selectExpr(
        *indexed.columns, "position - first AS capture_no"
    )
