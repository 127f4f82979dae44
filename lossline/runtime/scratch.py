"""Intermediate tables in the cluster's shared checkpoint directory.

A table that is read by several passes is materialized once as Parquet. This truncates its lineage, survives
executor loss, and lets each pass read only the columns it needs.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lossline.runtime import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# For intermediate tables as large as the input: uses about half the space of Spark's default codec.
COMPACT_CODEC = "zstd"

_process_scratch_dirs: dict[str, str] = {}
_process_scratch_dirs_lock = threading.Lock()
_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lossline-"))
    return sc.getCheckpointDir()


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so that iterative MLlib algorithms can truncate their lineage."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def _get_process_scratch_dir(spark: SparkSession) -> str:
    """Get or create this process's subdirectory of the checkpoint directory. It is deleted when Spark stops."""
    with _process_scratch_dirs_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _process_scratch_dirs:
            scratch_dir = f"{checkpoint_dir.rstrip('/')}/lossline-{uuid.uuid4().hex}"
            fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _process_scratch_dirs[checkpoint_dir] = scratch_dir
        return _process_scratch_dirs[checkpoint_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is deleted when the application or enclosing scope ends."""
    path = f"{_get_process_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    tracked_paths = _scoped_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


def write_and_read(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. ``codec`` defaults to the session's compression codec."""
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Materialize ``df`` to a scratch table and return a scan of it."""
    return write_and_read(df, scratch_path(df.sparkSession, "stage"), codec)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it finishes instead of waiting for garbage collection.

    Intended for a sequence of staged steps that do not reuse each other's shuffle output. The setting is session-wide.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so that they do not accumulate in long loops."""
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
