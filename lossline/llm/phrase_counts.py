"""Exact counts of all short phrases (n-grams) in a corpus, stored as one count transducer per prefix range.

A phrase is encoded as a path: its language followed by its words. A language-only path holds that language's total
word count. Each text shard sorts its paths and builds one transducer per range. A range's transducers are shuffled
to one task and merged by a union that sums the counts. Rare paths are filtered out only after this merge.

Range boundaries are sampled paths and may split a language or a frequent word's phrases, which avoids hot partitions.
With many ranges, the shuffle runs in several stages of bounded fan-out so that transducers never shrink to a few arcs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, monotonically_increasing_id
from pyspark.sql.types import StructType

from lossline.llm.arrays import to_binary_array, sizes_to_offsets
from lossline.llm.automata import END, WeightedPaths, Transducer, union
from lossline.llm.grouping import Batches, map_groups, probe_groups
from lossline.llm.words import SPACE, iter_text_blocks, to_utf8_bytes
from lossline.operators.joins import lookup_join
from lossline.operators.slices import MAX_SLICES, SLICE_COLUMN, Slices
from lossline.runtime.bounded import broadcast_if_small, collect_bounded
from lossline.runtime.parallel import get_shuffle_partitions, ensure_parallelism
from lossline.runtime.scratch import stage
from lossline.settings import SEED

SHARD_BYTES = 4 << 20
MAX_RANGES = 1 << 20
FAN_OUT = 512
SAMPLED_TEXTS_PER_RANGE = 32
SAMPLES_PER_RANGE = 64
BYTES_PER_WORD = 6
LOOKUPS_PER_TASK, LOOKUP_SAMPLE = 500_000, 1 / 16

# Phrases never span these delimiters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_DELIMITER_BYTE = ord("\n")
_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(
        bytes.maketrans(
            PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
        )
    )
)
_PARTIAL_TRANSDUCERS_SCHEMA = "range bigint, lane bigint, transducer binary"


def word_windows(block: pa.RecordBatch, max_words: int) -> WeightedPaths:
    """Build one path per word: the ``lang``, the word, and the following words up to a delimiter or ``max_words``."""
    texts = to_utf8_bytes(block["text"])
    data = np.frombuffer(
        b"\n".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = (data != SPACE) & (data != _DELIMITER_BYTE)
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    words = to_binary_array(data[in_word], sizes_to_offsets(ends - starts)).view(
        pa.string()
    )
    segments = np.searchsorted(np.flatnonzero(data == _DELIMITER_BYTE), starts)
    labels = np.full((1 + max_words, len(words)), END, np.int32)
    labels[0] = (
        len(words)
        + np.searchsorted(sizes_to_offsets([len(text) + 1 for text in texts]), starts)
        - 1
    )
    for offset in range(min(max_words, len(words))):
        rows = np.flatnonzero(segments[offset:] == segments[: len(segments) - offset])
        labels[1 + offset, rows] = rows + offset
    return WeightedPaths(
        pa.concat_arrays([words, block["lang"].cast(pa.string())]),
        labels,
        np.ones(len(words), np.int64),
    )


def _sample_windows(max_words: int, share: float, batches: Batches) -> Batches:
    rng = np.random.default_rng([SEED, TaskContext.get().partitionId()])
    for block in iter_text_blocks(batches):
        windows = word_windows(block, max_words)
        yield pa.record_batch(
            {"path": windows[rng.random(len(windows)) < share].as_lists()}
        )


def _range_bounds(
    texts: DataFrame, max_words: int, shard_bytes: int
) -> list[list[str]]:
    """Return sorted boundary paths that split occurrences roughly evenly. They affect partitioning, never counts."""
    n_texts, n_bytes = texts.selectExpr(
        "count(*) + 1", "coalesce(sum(octet_length(text)), 0) + 1"
    ).first()
    min_ranges = 4 * texts.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(max(n_bytes // shard_bytes, min_ranges), MAX_RANGES)
    text_fraction = min(1.0, SAMPLED_TEXTS_PER_RANGE * n_ranges / n_texts)
    sample_paths = partial(
        _sample_windows,
        max_words,
        SAMPLES_PER_RANGE * n_ranges * BYTES_PER_WORD / (text_fraction * n_bytes),
    )
    sample = (
        texts.sample(text_fraction, SEED)
        .mapInArrow(sample_paths, "path array<string>")
        .distinct()
        .orderBy("path")
    )
    boundaries = sample.withColumn("n", monotonically_increasing_id()).where(
        f"n % {SAMPLES_PER_RANGE} = 0"
    )
    return sorted(
        collect_bounded(boundaries, BYTES_PER_WORD * MAX_RANGES)["path"].to_pylist()
    )


@dataclass(frozen=True)
class _RangeRouter:
    """Stages of the range-partitioned count. A path is in range ``r`` if ``r`` of the ``bounds`` are at or below it."""

    bounds: Sequence[Sequence[str]]
    max_words: int
    shard_bytes: int

    def spans(self, fan_out: int) -> list[int]:
        """Return the number of ranges a transducer covers in each shuffle stage. The last value is always 1."""
        n_ranges = len(self.bounds) + 1
        n_steps = max(math.ceil(math.log(n_ranges, fan_out)), 1)
        factor = math.floor(n_ranges ** (1 / n_steps)) + 1
        return [factor**step for step in reversed(range(n_steps))]

    def _pieces(self, paths: WeightedPaths, span_starts: range, salt: int) -> Batches:
        """Build one transducer per span of ranges, with one salt value (``lane``) per range to balance group sizes.

        The salt depends only on the input partition, so a retried task routes every count to the same group.
        """
        split_points = [
            0,
            *(
                paths.position(self.bounds[first_range - 1])
                for first_range in span_starts[1:]
            ),
            len(paths),
        ]
        records = [
            {
                "range": first_range,
                "lane": salt % span_starts.step,
                "transducer": Transducer.from_sorted(paths[start:end]).to_bytes(),
            }
            for first_range, (start, end) in zip(span_starts, pairwise(split_points))
            if start < end
        ]
        return [pa.RecordBatch.from_pylist(records)] if records else []

    def _bundles(self, batches: Batches) -> Iterator[list[WeightedPaths]]:
        """Deserialize a group's transducers and yield their paths in roughly shard-sized batches."""
        buffer, n_paths = [], 0
        for serialized in (
            serialized for batch in batches for serialized in batch["transducer"]
        ):
            if n_paths * BYTES_PER_WORD > self.shard_bytes:
                yield buffer
                buffer, n_paths = [], 0
            buffer.append(
                Transducer.from_bytes(serialized.as_py()).paths(1 + self.max_words)
            )
            n_paths += len(buffer[-1])
        yield buffer

    def count_shards(self, span: int, batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, self.shard_bytes):
            path_counts = word_windows(block, self.max_words).summed().with_prefixes()
            yield from self._pieces(
                path_counts,
                range(0, len(self.bounds) + 1, span),
                TaskContext.get().partitionId(),
            )

    def pass_on(
        self, span: int, next_span: int, key: tuple[int, int], batches: Batches
    ) -> Batches:
        first_range, salt = key
        span_starts = range(
            first_range, min(first_range + span, len(self.bounds) + 1), next_span
        )
        for partial_counts in self._bundles(batches):
            yield from self._pieces(union(partial_counts), span_starts, salt)

    def finish(self, min_count: int, key: tuple[int, int], batches: Batches) -> Batches:
        count_batches = self._bundles(batches)
        merged = union(next(count_batches))
        for partial_counts in count_batches:
            merged = union([merged, *partial_counts])
        return self._pieces(
            merged[merged.weights >= min_count], range(key[0], key[0] + 1), 0
        )


def _list_paths(depth: int, batches: Batches) -> Batches:
    for batch in batches:
        for serialized in batch["transducer"]:
            paths = Transducer.from_bytes(serialized.as_py()).paths(depth)
            yield pa.record_batch({"path": paths.as_lists(), "weight": paths.weights})


def _compose(held: pa.RecordBatch, probes: Batches) -> Batches:
    transducers = [
        Transducer.from_bytes(serialized)
        for serialized in held["transducer"].to_pylist()
    ]
    for batch in probes:
        weights = sum(transducer.compose(batch["path"]) for transducer in transducers)
        yield batch.append_column("weight", pa.array(weights)).filter(weights > 0)


@dataclass(frozen=True)
class PhraseCounts:
    """Phrase counts stored as one ``transducer`` per ``range`` that has a frequent path, plus the range ``bounds``."""

    transducers: DataFrame
    bounds: Sequence[Sequence[str]]
    max_words: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        max_words: int,
        min_count: int,
        shard_bytes: int = SHARD_BYTES,
        fan_out: int = FAN_OUT,
    ) -> PhraseCounts:
        """Count phrases of up to ``max_words`` words in ``text`` per ``lang``, dropping counts below ``min_count``.

        Memory per task is roughly 50 times the larger of ``shard_bytes`` and the task's longest text.
        """
        texts = docs.selectExpr(
            "coalesce(string(lang), 'und') AS lang", "string(text) AS text"
        )
        router = _RangeRouter(
            _range_bounds(texts, max_words, shard_bytes), max_words, shard_bytes
        )
        spans = router.spans(fan_out)
        group_keys = ["range", "lane"]
        partial_counts = ensure_parallelism(texts).mapInArrow(
            partial(router.count_shards, spans[0]), _PARTIAL_TRANSDUCERS_SCHEMA
        )
        for span, next_span in pairwise(spans):
            partial_counts = map_groups(
                partial_counts,
                group_keys,
                partial(router.pass_on, span, next_span),
                _PARTIAL_TRANSDUCERS_SCHEMA,
            )
        merged = map_groups(
            partial_counts,
            group_keys,
            partial(router.finish, min_count),
            _PARTIAL_TRANSDUCERS_SCHEMA,
        )
        return cls(stage(merged.drop("lane")), router.bounds, max_words)

    def paths(self) -> DataFrame:
        """Return every stored ``path`` with its count as ``weight``."""
        list_paths = partial(_list_paths, 1 + self.max_words)
        return ensure_parallelism(self.transducers).mapInArrow(
            list_paths, "path array<string>, weight bigint"
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a stored ``path``, with its count as ``weight``. The input is scanned twice.

        Each row is routed to the transducer for its range. To handle skew, hot ranges (such as a frequent word's)
        are replicated, and rows are distributed across the replicas by a hash of their content.
        """
        stride = len(self.bounds) // MAX_SLICES + 1
        bounds = [(bound,) for bound in self.bounds[stride - 1 :: stride]]
        slices = Slices([], ["path"], StructType.fromDDL("path array<string>"), bounds)
        sample = slices.assign(df.select("path").sample(LOOKUP_SAMPLE, SEED))
        slice_counts = broadcast_if_small(sample.groupBy(SLICE_COLUMN).count())
        samples_per_partition = (
            slice_counts.selectExpr("sum(count)").first()[0] or 0
        ) / get_shuffle_partitions(df.sparkSession)
        samples_per_replica = min(
            samples_per_partition + 1, LOOKUPS_PER_TASK * LOOKUP_SAMPLE
        )
        replica_counts = slice_counts.select(
            SLICE_COLUMN, ceil(col("count") / samples_per_replica).alias("_copies")
        )

        def with_replica_id(table: DataFrame, replica_expr: str) -> DataFrame:
            joined = lookup_join(table, replica_counts, [SLICE_COLUMN], "left").fillna(
                {"_copies": 1}
            )
            return joined.selectExpr(*table.columns, f"{replica_expr} AS _copy")

        sliced = self.transducers.selectExpr(
            f"int(range div {stride}) AS {SLICE_COLUMN}", "transducer"
        )
        build_side = with_replica_id(sliced, "explode(sequence(0, _copies - 1))")
        probe_side = with_replica_id(
            slices.assign(df), f"pmod(xxhash64({', '.join(df.columns)}), _copies)"
        )
        return probe_groups(
            build_side,
            probe_side,
            [SLICE_COLUMN, "_copy"],
            _compose,
            df.schema.toNullable().add("weight", "long"),
        )
