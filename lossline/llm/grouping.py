"""Process shuffled groups as streams of Arrow batches, so that no group has to fit in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from lossline.llm.arrays import run_bounds

Batches = Iterable[pa.RecordBatch]
Schema = StructType | str


def runs(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple[int, ...], Batches]]:
    """Group consecutive rows by the integer columns ``keys``, yielding each group's key values and batches."""

    def iter_slices() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(
                np.unique(np.concatenate(list(map(run_bounds, columns)))).tolist()
            ):
                yield tuple(int(column[start]) for column in columns), batch[start:end]

    return (
        (key, map(itemgetter(1), run))
        for key, run in groupby(iter_slices(), itemgetter(0))
    )


def _apply_to_groups(keys: Sequence[str], work: Callable, batches: Batches) -> Batches:
    for key, group in runs(batches, keys):
        yield from work(key, group)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    work: Callable[[tuple, Batches], Batches],
    schema: Schema,
    *sort_cols: str,
) -> DataFrame:
    """Group by the integer ``keys`` and call ``work`` with each group's key and its rows, sorted by ``sort_cols``."""
    partitioned = df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols)
    return partitioned.mapInArrow(partial(_apply_to_groups, keys, work), schema)


def _probe_group(work: Callable, key: tuple, batches: Batches) -> Batches:
    build_batch = None
    for (is_probe,), run in runs(batches, ["is_probe"]):
        unnested = (
            pa.RecordBatch.from_struct_array(batch["probe" if is_probe else "held"])
            for batch in run
        )
        if not is_probe:
            build_batch = pa.concat_batches(unnested)
        elif build_batch is not None:
            yield from work(build_batch, unnested)


def probe_groups(
    build_df: DataFrame,
    probe_df: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch, Batches], Batches],
    schema: Schema,
) -> DataFrame:
    """For each key in both inputs, call ``work`` with all its build-side rows and a stream of its probe-side rows."""
    build_side = build_df.select(
        *keys,
        lit(0).alias("is_probe"),
        struct(*build_df.drop(*keys).columns).alias("held"),
    )
    probe_side = probe_df.select(
        *keys,
        lit(1).alias("is_probe"),
        struct(*probe_df.drop(*keys).columns).alias("probe"),
    )
    combined = build_side.unionByName(probe_side, allowMissingColumns=True)
    return map_groups(combined, keys, partial(_probe_group, work), schema, "is_probe")
