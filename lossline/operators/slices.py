"""Range partition large ordered groups into slices that can be sorted in parallel.

A window partitioned only by model or card processes each group in a single task. To avoid this skew, range bounds
are derived from a sample of the sort keys, and windows are partitioned by group *and* slice. Only large groups are
sliced, so the state propagated between slices scales with the number of bounds rather than with the data.

The bounds are embedded as literals. They only affect load balancing, never results.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from lossline.runtime.bounded import (
    collect_bounded,
    collect_if_small,
    estimate_input_bytes,
)
from lossline.settings import SEED

SLICE_COLUMN = "_slice"

MAX_UNSLICED_ROWS_CONF = "spark.lossline.maxUncutRows"
MAX_UNSLICED_ROWS = 1_000_000
# Inputs of at most this many bytes times the unsliced row limit are assumed to be small, skipping the count.
BYTES_PER_KEY = 8
ROWS_PER_SLICE = 1_000_000
MAX_SLICES = 1 << 16
SLICES_PER_CORE = 4
SAMPLES_PER_SLICE = 16
MAX_SAMPLE = 4 * SAMPLES_PER_SLICE * MAX_SLICES
# Rows are wider than their keys and often filtered, so oversample when the fraction is estimated from input bytes.
OVERSAMPLING_FACTOR = 64
# A sample of this size estimates the row count to within about 10%.
MIN_RELIABLE_SAMPLE_SIZE = 100


def slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of slices needed to use every core and keep each slice small."""
    return min(
        max(
            SLICES_PER_CORE * spark.sparkContext.defaultParallelism,
            n_rows // ROWS_PER_SLICE,
        ),
        MAX_SLICES,
    )


def spark_order(key: tuple) -> list[tuple]:
    """Return a sort key that matches Spark's ordering: nulls first, NaN last."""
    return [
        (0, 0) if value is None else (1, value) if value == value else (2, 0)
        for value in key
    ]


def _sample_size(spark: SparkSession, n_rows: int, fineness: int) -> int:
    return SAMPLES_PER_SLICE * min(fineness * slice_count(spark, n_rows), MAX_SLICES)


def get_max_unsliced_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that a single task should sort."""
    return int(spark.conf.get(MAX_UNSLICED_ROWS_CONF, str(MAX_UNSLICED_ROWS)))


@dataclass(frozen=True)
class KeySample:
    """A uniform sample of a table's sort keys, in random order, with the table's estimated row count.

    The sample is empty if one task can sort the whole table. Jobs that sort a table in several ways share one sample.
    """

    keys: pa.Table
    n_rows: int

    @classmethod
    def draw(
        cls, df: DataFrame, columns: Sequence[str], fineness: int = 1
    ) -> KeySample:
        """Sample the key columns, usually in one scan, estimating the sampling fraction from the input size in bytes.

        Rows are only counted or resampled if that estimate turns out to be far off.
        """
        spark = df.sparkSession
        keys_df = df.selectExpr(*columns)
        max_rows = get_max_unsliced_rows(spark)
        estimated_rows = math.ceil(estimate_input_bytes(keys_df) / BYTES_PER_KEY)
        if estimated_rows <= max_rows:
            return cls(pa.table({}), estimated_rows)
        fraction = min(
            1.0,
            min(
                OVERSAMPLING_FACTOR * _sample_size(spark, estimated_rows, fineness),
                MAX_SAMPLE / 2,
            )
            / estimated_rows,
        )
        sampled_keys = collect_if_small(keys_df.sample(fraction, SEED), MAX_SAMPLE)
        is_reliable = sampled_keys is not None and (
            fraction == 1 or len(sampled_keys) >= MIN_RELIABLE_SAMPLE_SIZE
        )
        n_rows = round(len(sampled_keys) / fraction) if is_reliable else keys_df.count()
        if n_rows <= max_rows:
            return cls(pa.table({}), n_rows)
        target_size = min(_sample_size(spark, n_rows, fineness), n_rows)
        if sampled_keys is None or len(sampled_keys) < target_size:
            sampled_keys = collect_bounded(
                keys_df.sample(target_size / n_rows, SEED), MAX_SAMPLE
            )
        return cls(
            sampled_keys.take(
                np.random.default_rng(SEED).permutation(len(sampled_keys))
            ),
            n_rows,
        )

    def __len__(self) -> int:
        return len(self.keys)

    def where(self, column: str, value: object) -> KeySample:
        """Filter the sample to rows where ``column`` equals ``value``, scaling the estimated row count to match."""
        if not self:
            return self
        filtered_keys = self.keys.filter(pc.field(column) == value)
        return KeySample(
            filtered_keys, round(self.n_rows * len(filtered_keys) / len(self))
        )


def literal_keys(keys: Sequence[tuple | None], key_type: StructType) -> Column:
    """Build a literal array of structs from a single JSON string, which the optimizer parses once."""
    keys_json = json.dumps(
        {"keys": [key and dict(zip(key_type.names, key)) for key in keys]}, default=str
    )
    return from_json(lit(keys_json), StructType().add("keys", ArrayType(key_type)))[
        "keys"
    ]


@dataclass(frozen=True)
class Slices:
    """Sorted range bounds over the grouping columns ``by`` followed by the ordering columns ``order``."""

    by: Sequence[str]
    order: Sequence[str]
    key_type: StructType
    bounds: Sequence[tuple] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        fineness: int = 1,
        sample: KeySample | None = None,
    ) -> Slices:
        """Choose range bounds from a sample, only for groups that are too large to sort in a single task.

        ``fineness`` multiplies the number of slices, for callers that later prune most of them. If a ``sample`` of
        these columns is provided, ``df`` is not scanned.
        """
        spark, columns = df.sparkSession, [*by, *order]
        unsliced = cls(by, order, df.selectExpr(*columns).schema.toNullable())
        sample = KeySample.draw(df, columns, fineness) if sample is None else sample
        if not sample:
            return unsliced
        target_size = _sample_size(spark, sample.n_rows, fineness)
        keys = sorted(
            zip(
                *sample.keys.select(unsliced.key_type.names)[:target_size]
                .to_pydict()
                .values()
            ),
            key=spark_order,
        )
        step = math.ceil(SAMPLES_PER_SLICE * len(keys) / target_size)
        group_counts = Counter(key[: len(by)] for key in keys)
        split_threshold = get_max_unsliced_rows(spark) * len(keys) / sample.n_rows
        return unsliced.with_bounds(
            [
                key
                for key in keys[step::step]
                if group_counts[key[: len(by)]] > split_threshold
            ]
        )

    def with_bounds(self, bounds: Sequence[tuple]) -> Slices:
        return replace(self, bounds=sorted(set(bounds), key=spark_order))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``_slice`` column: a slice ID that is unique across groups, or null for unsliced groups.

        Rows with equal keys share a slice. With grouping columns, ``_slice div 2`` is the number of bounds at or
        below the row's key.
        """
        if self.by and not self.bounds:
            return df.withColumn(SLICE_COLUMN, expr("int(NULL)"))
        slice_id = position = col("_position")
        if self.by:
            group_key = struct(*self.by)
            bound_groups = literal_keys(
                [None, *self.bounds, None], self.key_type[: len(self.by)]
            )
            slice_id = when(group_key == bound_groups[position], 2 * position)
            slice_id = slice_id.when(
                group_key == bound_groups[position + 1], 2 * position + 1
            )
        # The explode blocks predicate pushdown, which would double the predicate's size at each binary search step.
        return (
            self._with_position(df)
            .withColumn(SLICE_COLUMN, explode(array(slice_id)))
            .drop("_position")
        )

    def numbers(self) -> list[int]:
        """Return the ID of the slice that starts at each bound."""
        return [
            position * (2 if self.by else 1)
            for position in range(1, len(self.bounds) + 1)
        ]

    def lower_bound(self) -> Column:
        """Return the lower bound of each row's slice. Only valid for the slices listed by :meth:`numbers`."""
        return literal_keys([None, *self.bounds], self.key_type)[
            expr(f"int({SLICE_COLUMN} div {2 if self.by else 1})")
        ]

    def distribute(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by group and slice for the downstream window.

        Without an explicit repartition, Spark would reuse an existing partitioning by group alone, leaving all of a
        group's slices in one task.
        """
        return (
            sliced_df.repartition(*self.by)
            if self.by and not self.bounds
            else sliced_df.repartition(*self.by, SLICE_COLUMN)
        )

    def _with_position(self, df: DataFrame) -> DataFrame:
        """Count the bounds at or below each row's key by binary search, using one projection per step."""
        depth = len(self.bounds).bit_length()
        padded_bounds = [*self.bounds, *[None] * (2**depth - 1 - len(self.bounds))]
        key, position = col("_key"), col("_position")
        result_df = df.withColumns(
            {
                "_key": struct(*self.key_type.names).cast(self.key_type),
                "_position": lit(0),
            }
        )
        for level in range(depth, 0, -1):
            pivots = literal_keys(
                padded_bounds[2 ** (level - 1) - 1 :: 2**level], self.key_type
            )
            result_df = result_df.withColumn(
                "_position",
                2 * position + when(key >= pivots[position], 1).otherwise(0),
            )
        return result_df.drop("_key")
