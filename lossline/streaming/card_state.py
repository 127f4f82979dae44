"""Two stateful operators for online card features, split to avoid task skew from hot keys such as fleet cards.

The first stores only per-second totals for each card, so state does not grow with the purchases per second. For each
second it emits a *history* row that aggregates the card's earlier purchases. The second stores the purchases,
distributed across the cluster by card and second, and combines each small group with its history to compute features.

Both operators emit immediately, and re-emit with a higher ``revision`` if an earlier purchase arrives. Output never
waits for the watermark, which only determines when state is final and can be evicted.

A Python call costs as much as processing a thousand rows, so each state row holds a hash bucket (``lane``) of many
cards, or of many seconds within one hour, that are processed together. Results do not depend on bucket assignment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lossline.functions.clock import SECONDS_PER_DAY

# Event time bounds: Spark treats the epoch as behind every watermark, and pandas overflows soon after the upper bound.
FIRST_SECOND, LAST_SECOND = 1, 9_000_000_000

# These determine the state keys, so changing them breaks compatibility with existing checkpoints.
CARD_LANES, LANES_PER_HOUR, HOUR = 4096, 64, 3600

_CARD_SECOND_DTYPE = np.dtype([("cc_num", "i8"), ("unix_time", "i8")])
_SUMS_DTYPE = np.dtype([("n", "i8"), ("lat_sum", "f8"), ("long_sum", "f8")])
_TOTALS_DTYPE = np.dtype(_CARD_SECOND_DTYPE.descr + _SUMS_DTYPE.descr)
_HISTORY_DTYPE = np.dtype(
    [*_TOTALS_DTYPE.descr, ("revision", "i8"), ("velocity_24h", "i8")]
)
_COORDINATE_FIELDS = [
    (name, "f8") for name in ("lat", "long", "merch_lat", "merch_long")
]
_PURCHASE_DTYPE = np.dtype(
    [*_CARD_SECOND_DTYPE.descr, ("request_id", "i8"), *_COORDINATE_FIELDS]
)
_HISTORY_SCHEMA = (
    "cc_num bigint, unix_time bigint, received bigint, revision bigint, velocity_24h bigint, n bigint, "
    "lat_sum double, long_sum double"
)
_CENTROID_SCHEMA = (
    "request_id bigint, cc_num bigint, revision bigint, velocity_24h bigint, merch_lat double, centre_lat double, "
    "merch_long double, centre_long double"
)


def with_arrival_watermark(df: DataFrame, max_disorder: int) -> DataFrame:
    """Derive the event time ``arrival`` from ``received`` (epoch seconds), with a ``max_disorder`` watermark delay."""
    arrival = expr(
        f"timestamp_seconds(least(greatest(received, {FIRST_SECOND}), {LAST_SECOND}))"
    )
    return df.withColumn("arrival", arrival).withWatermark(
        "arrival", f"{max_disorder} seconds"
    )


def _with_hash_bucket(df: DataFrame, n_buckets: int, *keys: str) -> DataFrame:
    return df.withColumn("lane", pmod(xxhash64(*keys), lit(n_buckets)).cast("int"))


def _to_structured_array(
    records: pd.DataFrame | np.ndarray, dtype: np.dtype
) -> np.ndarray:
    result = np.empty(len(records), dtype)
    for name in dtype.names:
        result[name] = np.asarray(records[name])
    return result


def _concat_and_sort(arrays: list[np.ndarray], *tiebreakers: str) -> np.ndarray:
    """Concatenate ``arrays`` and stable-sort the records by card, second and ``tiebreakers``."""
    records = np.concatenate(arrays)
    return records[
        np.lexsort(
            [
                records[name]
                for name in reversed([*_CARD_SECOND_DTYPE.names, *tiebreakers])
            ]
        )
    ]


def _find_group_starts(records: np.ndarray, *keys: str) -> np.ndarray:
    is_first = np.ones(len(records), bool)
    is_first[1:] = np.any(
        [records[name][1:] != records[name][:-1] for name in keys], axis=0
    )
    return np.flatnonzero(is_first)


def _before(values: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Compute exclusive prefix sums per group. Groups are summed separately so rounding errors do not carry over."""
    sums = np.zeros_like(values)
    bounds = np.append(group_starts, len(values))
    for group in np.flatnonzero(np.diff(bounds) > 1).tolist():
        start, end = bounds[group], bounds[group + 1]
        np.add.accumulate(values[start : end - 1], out=sums[start + 1 : end])
    return sums


def _aggregate_per_second(*totals: np.ndarray) -> np.ndarray:
    sorted_totals = _concat_and_sort(list(totals))
    group_starts = _find_group_starts(sorted_totals, *_CARD_SECOND_DTYPE.names)
    merged = sorted_totals[group_starts]
    for name in _SUMS_DTYPE.names:
        merged[name] = np.add.reduceat(sorted_totals[name], group_starts)
    return merged


def _set_state_timeout(state: GroupState, expires_at: int) -> None:
    state.setTimeoutTimestamp(
        max(1000 * min(int(expires_at), LAST_SECOND), state.getCurrentWatermarkMs())
        + 1000
    )


def _preaggregate_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    aggregations = [
        ("arrival", "max"),
        ("received", "max"),
        ("n", "sum"),
        ("lat_sum", "sum"),
        ("long_sum", "sum"),
    ]
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by(["cc_num", "unix_time"], use_threads=False)
            .aggregate(aggregations)
        )
        yield from grouped.rename_columns(batch.schema.names).to_batches()


def _compute_history_updates(
    totals: np.ndarray, new_totals: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute history rows from per-second ``totals``, starting at each card's earliest second in ``new_totals``."""
    earliest = new_totals[
        np.searchsorted(new_totals["cc_num"], totals["cc_num"]).clip(
            max=len(new_totals) - 1
        )
    ]
    is_updated_card = earliest["cc_num"] == totals["cc_num"]
    totals, changed = (
        totals[is_updated_card],
        (totals["unix_time"] >= earliest["unix_time"])[is_updated_card],
    )
    keys = _to_structured_array(totals, _CARD_SECOND_DTYPE)
    card_starts = _find_group_starts(totals, "cc_num")
    sums = {name: _before(totals[name], card_starts) for name in _SUMS_DTYPE.names}
    window_starts = keys[changed]
    window_starts["unix_time"] -= SECONDS_PER_DAY
    history = {name: keys[name][changed] for name in _CARD_SECOND_DTYPE.names} | {
        name: values[changed] for name, values in sums.items()
    }
    return history | {
        "velocity_24h": history["n"] - sums["n"][np.searchsorted(keys, window_starts)]
    }


def _update_card_state(
    max_delay: int, lane: tuple[int], frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    serialized, revision = state.get if state.exists else (b"", 0)
    totals = np.frombuffer(serialized, _TOTALS_DTYPE).copy()
    max_lookback = max_delay + SECONDS_PER_DAY
    if not state.hasTimedOut:
        new_totals, received = totals[:0], []
        for frame in frames:
            new_totals = _aggregate_per_second(
                new_totals, _to_structured_array(frame, _TOTALS_DTYPE)
            )
            received.append(frame["received"].to_numpy().max())
        totals = _aggregate_per_second(totals, new_totals)
        revision = revision + 1
        yield pd.DataFrame(
            _compute_history_updates(totals, new_totals)
            | {"received": max(received), "revision": revision}
        )
        _set_state_timeout(state, int(totals["unix_time"].max()) + max_lookback)
    if watermark := state.getCurrentWatermarkMs() // 1000:
        # Totals older than any lookback window only affect the centroid, so compact them into one record per card.
        totals["unix_time"] = np.maximum(
            totals["unix_time"], watermark - max_lookback - 1
        )
    state.update((_aggregate_per_second(totals).tobytes(), revision))


def track_card_history(purchases: DataFrame, max_delay: int) -> DataFrame:
    """Emit the prior 24-hour count and cumulative totals for each card and second whose history is new or changed.

    Purchases are pre-aggregated per card and second before the shuffle. Each must have been received within
    ``max_delay`` seconds of its purchase time.
    """
    agg_inputs = purchases.selectExpr(
        "cc_num",
        "unix_time",
        "arrival",
        "received",
        "1L AS n",
        "merch_lat AS lat_sum",
        "merch_long AS long_sum",
    )
    totals = agg_inputs.mapInArrow(
        _preaggregate_batches, agg_inputs.schema.toNullable()
    )
    grouped = _with_hash_bucket(totals, CARD_LANES, "cc_num").groupBy("lane")
    state_schema = "seconds binary, revision bigint"
    timeout = GroupStateTimeout.EventTimeTimeout
    return grouped.applyInPandasWithState(
        partial(_update_card_state, max_delay),
        _HISTORY_SCHEMA,
        state_schema,
        "append",
        timeout,
    )


def _update_centroid_state(
    max_delay: int,
    key: tuple[int, int],
    frames: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    purchase_chunks = (
        [np.frombuffer(state.get[0], _PURCHASE_DTYPE)] if state.exists else []
    )
    history_chunks = []
    for frame in frames:
        is_history = frame["revision"].to_numpy() > 0
        purchase_chunks.append(
            _to_structured_array(frame, _PURCHASE_DTYPE)[~is_history]
        )
        history_chunks.append(_to_structured_array(frame, _HISTORY_DTYPE)[is_history])
    purchases = _concat_and_sort(purchase_chunks, "request_id")
    updates = _concat_and_sort(history_chunks, "revision")
    state.update((purchases.tobytes(),))
    _set_state_timeout(state, int(purchases["unix_time"].max(initial=0)) + max_delay)

    keys = _to_structured_array(purchases, _CARD_SECOND_DTYPE)
    latest_updates = updates[
        np.searchsorted(
            _to_structured_array(updates, _CARD_SECOND_DTYPE), keys, "right"
        )
        - 1
    ]
    is_revised = _to_structured_array(latest_updates, _CARD_SECOND_DTYPE) == keys
    purchases = purchases[is_revised]
    history = latest_updates[is_revised]
    group_starts = _find_group_starts(purchases, *_CARD_SECOND_DTYPE.names)
    rank = _before(np.ones(len(purchases), np.int64), group_starts)
    n_earlier = history["n"] + rank
    result = {
        "request_id": purchases["request_id"],
        "cc_num": purchases["cc_num"],
        "revision": history["revision"],
    }
    result["velocity_24h"] = history["velocity_24h"] + rank
    for axis in ("lat", "long"):
        coords = result[f"merch_{axis}"] = purchases[f"merch_{axis}"]
        mean = (history[f"{axis}_sum"] + _before(coords, group_starts)) / np.maximum(
            n_earlier, 1
        )
        result[f"centre_{axis}"] = np.where(n_earlier > 0, mean, purchases[axis])
    yield pd.DataFrame(result)


def join_purchases_to_history(entries: DataFrame, max_delay: int) -> DataFrame:
    """Emit each purchase's ``velocity_24h`` and the centroid of its card's earlier locations on each history update.

    ``entries`` contains purchases (``revision`` 0) and, in the same batch, their :func:`track_card_history` output.
    Ties within a second are ordered by ``request_id``. A card's first purchase uses the home location as its centroid.
    """
    bucketed = _with_hash_bucket(
        entries, LANES_PER_HOUR, *_CARD_SECOND_DTYPE.names
    ).withColumn("hour", expr(f"unix_time div {HOUR}"))
    grouped = bucketed.groupBy("hour", "lane")
    timeout = GroupStateTimeout.EventTimeTimeout
    update_state = partial(_update_centroid_state, max_delay)
    return grouped.applyInPandasWithState(
        update_state, _CENTROID_SCHEMA, "purchases binary", "append", timeout
    )
