"""Parallelism utilities: concurrent jobs, repartitioning and tree aggregation of per-task arrays."""

from __future__ import annotations

import contextvars
import gc
import math
import os
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

FAN_IN = 32
MAX_COLLECTED_VALUES = 32_000_000
# Functions are pickled by value and get fresh globals on the worker, so GC freeze state must live in its environment.
GC_FROZEN_MODULES_ENV_VAR = "LOSSLINE_SETTLED_MODULES"


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent job steps concurrently and return their results in order.

    ``at_once`` limits concurrency; by default all steps run in parallel. After a failure or interrupt, running
    steps finish and pending steps are cancelled.
    """
    with ThreadPoolExecutor(at_once or len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
        return [future.result() for future in futures]


def freeze_worker_gc() -> None:
    """Exclude loaded modules from cyclic garbage collection to reduce overhead for very short tasks.

    A reused Python worker runs GC after every task, and scanning the imported libraries takes longer than a short
    task itself. The freeze only repeats after new imports, so garbage from later tasks is collected as usual.
    """
    fingerprint = f"{os.getpid()}:{len(sys.modules)}"
    if os.environ.get(GC_FROZEN_MODULES_ENV_VAR) != fingerprint:
        os.environ[GC_FROZEN_MODULES_ENV_VAR] = fingerprint
        gc.collect()
        gc.freeze()
        # After freeing one large buffer, glibc reuses smaller ones instead of requesting new pages from the OS.
        np.empty(16 << 20, np.uint8)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan to use all cores before expensive per-row work, unless it already has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _sum_partition(
    term: Callable[[pa.RecordBatch], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    total = None
    for batch in batches:
        total = term(batch) if total is None else total + term(batch)
    if total is not None:
        yield pa.record_batch({"subtotal": [total.astype(np.float64).tobytes()]})


def _sum_subtotals(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.frombuffer(subtotal.as_buffer()) for subtotal in batch["subtotal"])


def sum_over_batches(
    df: DataFrame, term: Callable[[pa.RecordBatch], np.ndarray], array_size: int = 1
) -> np.ndarray:
    """Apply ``term`` to each Arrow batch of a non-empty scan and return the flattened element-wise sum.

    Each task sums its own batches, and the subtotals are tree-aggregated about ``FAN_IN`` at a time, which bounds
    the number of arrays any process receives regardless of task count. Pass ``array_size`` for large arrays so
    they are aggregated further on the executors before being collected to the driver.
    """
    subtotals = df.mapInArrow(partial(_sum_partition, term), "subtotal binary")
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > min(FAN_IN, max(1, MAX_COLLECTED_VALUES // array_size)):
        n_partitions = math.ceil(n_partitions / FAN_IN)
        subtotals = subtotals.repartition(n_partitions).mapInArrow(
            partial(_sum_partition, _sum_subtotals), "subtotal binary"
        )
    return _sum_subtotals(subtotals.toArrow())
