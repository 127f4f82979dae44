"""Shuffle large numbers of small integer records by batching many records into each Spark row.

With one row per word, the row overhead would exceed the size of the source text. Instead, each task serializes all
its records for a shard into a single row, called a parcel. Spark shuffles and sorts the parcels, and one task
deserializes each shard. Records are independent of parcel boundaries, so a retried task may batch its input
differently.

The number of records per task does not grow with the corpus, so adding shards would eventually shrink parcels to one
record each. Above ``MAX_FAN_OUT`` shards, parcels are therefore routed to a range of shards, and intermediate
shuffle stages (relays) repartition them further.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from lossline.llm.arrays import to_binary_array, sizes_to_offsets, mix, run_bounds
from lossline.llm.grouping import Batches, map_groups

PARCELS_SCHEMA = "relays bigint, shard bigint, kind bigint, size bigint, compressed boolean, payload binary"
RECORDS_PER_SHARD = 500_000
MIN_COMPRESSED_RECORDS = 64
# Up to this many shards, parcels stay large enough to compress, so an extra shuffle would cost more than it saves.
MAX_FAN_OUT, RELAY_FAN_OUT = 8192, 512

Chunks = Iterator[tuple[int, np.ndarray]]


def shard_count(spark: SparkSession, n_records: int) -> int:
    """Return a shard count high enough that each shard fits in task memory and every core gets several."""
    return max(
        4 * spark.sparkContext.defaultParallelism,
        math.ceil(n_records / RECORDS_PER_SHARD),
    )


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (mix(keys).view(np.uint64) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )


def _encode_byte_planes(fields: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
    """Delta-encode each parcel's first field and split all fields into byte planes to improve compression.

    All-zero planes are omitted. The header holds the field count and a bitmap of the planes stored for each field.
    """
    first_values = fields[0, bounds[:-1]]
    fields[0, 1:] = np.diff(fields[0])
    fields[0, bounds[:-1]] = first_values
    is_used = np.bitwise_or.reduce(fields, axis=1).view(np.uint8).reshape(-1, 8) > 0
    header, (field_idx, byte_idx) = bytes(
        [len(fields), *np.packbits(is_used)]
    ), np.nonzero(is_used)
    planes = fields.view(np.uint8).reshape(*fields.shape, 8)[field_idx, :, byte_idx]
    return (
        header + planes[:, start:end].copy().tobytes()
        for start, end in pairwise(bounds.tolist())
    )


def _decode_byte_planes(payload: bytes, out: np.ndarray) -> None:
    """Decode one parcel into ``out``, a zero-initialized array indexed by (field, record, byte)."""
    n_fields, n_records, _ = out.shape
    content = np.frombuffer(payload, np.uint8, offset=1)
    field_idx, byte_idx = np.nonzero(np.unpackbits(content[:n_fields]).reshape(-1, 8))
    out[field_idx, :, byte_idx] = content[n_fields:].reshape(-1, n_records)


def _relay_count(n_shards: int) -> int:
    return next(
        relays for relays in count() if n_shards <= MAX_FAN_OUT * RELAY_FAN_OUT**relays
    )


def pack(
    shards: np.ndarray, fields: Sequence[np.ndarray], kind: int = 0
) -> pa.RecordBatch:
    """Serialize records into one parcel per non-empty shard or shard range. A sorted first field compresses best."""
    return _pack(shards, fields, kind, _relay_count(int(shards.max(initial=0)) + 1))


def _pack(
    shards: np.ndarray, fields: Sequence[np.ndarray], kind: int, relays: int
) -> pa.RecordBatch:
    if relays:
        shards, shard_offsets = np.divmod(shards, RELAY_FAN_OUT**relays)
        fields = [*fields, shard_offsets]
    order = np.argsort(shards, kind="stable")
    sorted_fields = np.empty((len(fields), len(order)), np.int64)
    for field, target in zip(fields, sorted_fields):
        field.astype(np.int64, casting="same_kind", copy=False).take(
            order, out=target, mode="clip"
        )
    bounds = run_bounds(shards[order])
    sizes = np.diff(bounds)
    should_compress = len(order) >= MIN_COMPRESSED_RECORDS * len(sizes)
    if should_compress:
        compress = zstandard.ZstdCompressor(1).compress
        payloads = pa.array(
            list(map(compress, _encode_byte_planes(sorted_fields, bounds))), pa.binary()
        )
    else:
        payloads = to_binary_array(sorted_fields.T, bounds)
    metadata = {
        "shard": shards[order[bounds[:-1]]].astype(np.int64),
        "kind": np.full(len(sizes), kind),
        "size": sizes,
    }
    content = {"compressed": np.full(len(sizes), should_compress), "payload": payloads}
    return pa.record_batch({"relays": np.full(len(sizes), relays)} | metadata | content)


def _unpack(parcels: pa.RecordBatch) -> np.ndarray:
    uncompressed = parcels.filter(pc.invert(parcels["compressed"]))
    compressed = parcels.filter(parcels["compressed"])
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = list(map(decompress, compressed["payload"].to_pylist()))
    bounds = sizes_to_offsets(compressed["size"].to_numpy()).tolist()
    raw_values = np.frombuffer(b"".join(uncompressed["payload"].to_pylist()), np.int64)
    n_raw_records = uncompressed["size"].to_numpy().sum()
    fields = np.zeros(
        (
            payloads[0][0] if payloads else len(raw_values) // n_raw_records,
            bounds[-1] + n_raw_records,
        ),
        np.int64,
    )
    byte_view = fields.view(np.uint8).reshape(*fields.shape, 8)
    for payload, (start, end) in zip(payloads, pairwise(bounds)):
        _decode_byte_planes(payload, byte_view[:, start:end])
        np.cumsum(fields[0, start:end], out=fields[0, start:end])
    fields[:, bounds[-1] :] = raw_values.reshape(n_raw_records, len(fields)).T
    return fields


def _iter_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        shard, kind, size = (
            batch[name].to_numpy() for name in ("shard", "kind", "size")
        )
        split_points = [
            run_bounds(shard),
            run_bounds(kind),
            run_bounds(np.cumsum(size) // RECORDS_PER_SHARD),
        ]
        for start, end in pairwise(np.unique(np.concatenate(split_points)).tolist()):
            yield shard[start], kind[start], _unpack(batch[start:end])


def _apply_to_shards(
    work: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in groupby(_iter_chunks(batches), key=itemgetter(0)):
        yield from work((kind, fields) for _, kind, fields in chunks)


def _relay(relays: int, key: tuple[int, ...], batches: Batches) -> Batches:
    if key[0] < relays:
        yield from (batch.drop_columns("lane") for batch in batches)
        return
    for range_id, kind, (*fields, shard_offsets) in _iter_chunks(batches):
        yield _pack(
            range_id * RELAY_FAN_OUT**relays + shard_offsets, fields, kind, relays - 1
        )


def map_shards(
    parcels: DataFrame, n_shards: int, work: Callable[[Chunks], Batches], schema: str
) -> DataFrame:
    """Call ``work`` once per shard with an iterator of ``(kind, fields)`` chunks in ascending order of kind.

    Records packed together for the same shard stay contiguous and keep their order.
    """
    for relays in range(_relay_count(n_shards), 0, -1):
        # Use one salt value (``lane``) per shard in the range, so each relay group is about the size of a shard.
        salted = parcels.withColumn(
            "lane", spark_partition_id() % RELAY_FAN_OUT**relays
        )
        parcels = map_groups(
            salted,
            ["relays", "shard", "lane"],
            partial(_relay, relays),
            PARCELS_SCHEMA,
            "kind",
        )
    partitioned = parcels.repartition("shard").sortWithinPartitions("shard", "kind")
    return partitioned.mapInArrow(partial(_apply_to_shards, work), schema)


def gather(chunks: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    """Concatenate chunks of the same kind into a single array of fields."""
    return np.concatenate([fields for _, fields in chunks], axis=1)


def split_kind(chunks: Chunks, kind: int, n_fields: int) -> tuple[np.ndarray, Chunks]:
    """Return the leading records of the given ``kind`` (possibly none) and an iterator over the remaining chunks."""
    leading = [(kind, np.empty((n_fields, 0), np.int64))]
    for chunk in chunks:
        if chunk[0] != kind:
            return gather(leading), (
                remaining for stream in ([chunk], chunks) for remaining in stream
            )
        leading.append(chunk)
    return gather(leading), iter(())


def sum_by_key(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Group records by their first field and sum the other fields. The result is sorted by key."""
    order = np.argsort(fields[0])
    group_starts = run_bounds(fields[0][order])[:-1]
    return np.stack(
        [
            fields[0][order[group_starts]],
            *(np.add.reduceat(field[order], group_starts) for field in fields[1:]),
        ]
    )


def streaming_sum_by_key(chunks: Chunks) -> np.ndarray:
    """Apply :func:`sum_by_key` incrementally, using memory roughly proportional to the number of distinct keys."""
    buffer, n_pending = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_pending += chunk[1].shape[1]
        if n_pending > RECORDS_PER_SHARD:
            buffer = [(chunk[0], sum_by_key(gather(buffer)))]
            n_pending = 0
    return sum_by_key(gather(buffer))
