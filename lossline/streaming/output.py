"""Sinks and query execution for streaming jobs.

Results that a streaming plan can produce go to Spark's Parquet sink, which is already exactly-once. Results that need
a batch plan are published as plain Parquet, one run per micro-batch. These writes are idempotent: a batch retried
after a failure is skipped if it was committed, and is otherwise still invisible to readers and gets rewritten.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lossline.runtime import files
from lossline.runtime.scratch import scratch_scope
from lossline.sources.outputs import (
    COMPLETION_MARKER,
    MissingInputError,
    find_latest_run,
    publishing,
)
from lossline.streaming.sources import TriggerConfig

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Unless the session overrides these, keep state off-heap in RocksDB and checkpoint only each batch's changelog.
STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
# Advance watermarks only when data arrives, so a downstream query's watermark never overtakes the upstream one.
_REQUIRED_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

_query_start_lock = threading.Lock()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with config overrides, then restore the session config, which the query copies at startup."""
    with _query_start_lock, ExitStack() as stack:
        state_settings = {
            key: spark.conf.get(key, value) for key, value in STATE_DEFAULTS.items()
        }
        for key, value in (state_settings | _REQUIRED_SETTINGS).items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        return writer.start()


@dataclass(frozen=True)
class StreamOutput:
    """The output tables and checkpoints of one streaming job."""

    spark: SparkSession
    path: str

    def _writer(self, name: str, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.option(
            "checkpointLocation", f"{self.path}/checkpoints/{name}"
        )

    def sink(
        self, name: str, stream: DataFrame, by: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Return a writer that appends a stream to the Parquet table ``name``, partitioned by the ``by`` columns."""
        return (
            self._writer(name, stream)
            .format("parquet")
            .partitionBy(*by)
            .option("path", f"{self.path}/{name}")
        )

    def follow(self, name: str, schema: StructType) -> DataFrame:
        """Read the output of a :meth:`sink` as a stream, without splitting its micro-batches."""
        return self.spark.readStream.schema(schema).parquet(
            files.ensure_folder(self.spark, f"{self.path}/{name}")
        )

    def table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read all rows committed by a :meth:`sink`."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def batch_sink(
        self,
        stream: DataFrame,
        transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer that publishes one table per named transform for every micro-batch."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            batch_dir = f"{self.path}/batch-{batch_id:010d}"
            if find_latest_run(spark, batch_dir):
                batch_df.write.format("noop").mode(
                    "append"
                ).save()  # Stateful operators must still process the rows
                return
            with scratch_scope(spark), publishing(spark, batch_dir) as run_dir:
                for name, transform in transforms.items():
                    transform(batch_df).write.parquet(f"{run_dir}/{name}")

        return self._writer("batches", stream).foreachBatch(publish_batch)

    def _published(self, name: str) -> list[str]:
        marker_paths = files.glob_paths(
            self.spark, self.path, f"batch-*/*/{COMPLETION_MARKER}"
        )
        if not marker_paths:
            raise MissingInputError(f"No batch has been written to {self.path} yet.")
        return [
            marker_path.removesuffix(COMPLETION_MARKER) + name
            for marker_path in marker_paths
        ]

    def appended(self, name: str) -> DataFrame:
        """Read the table ``name`` across all committed batches of a :meth:`batch_sink`."""
        return self.spark.read.parquet(*self._published(name))

    def newest(self, name: str) -> DataFrame:
        """Read the table ``name`` from the latest committed batch of a :meth:`batch_sink`."""
        return self.spark.read.parquet(self._published(name)[-1])

    def run(self, pace: TriggerConfig, *writers: DataStreamWriter) -> None:
        """Run queries from their checkpoints; each may read the output of those before it.

        With a trigger interval they run concurrently until one terminates. Otherwise each processes the available data in turn.
        """
        trigger = (
            {"processingTime": pace.interval}
            if pace.interval
            else {"availableNow": True}
        )
        with ExitStack() as stack:
            queries = []
            for writer in writers:
                queries.append(_start(self.spark, writer.trigger(**trigger)))
                stack.callback(queries[-1].stop)
                if not pace.interval:
                    queries[-1].awaitTermination()
            while not any(query.awaitTermination(timeout=1) for query in queries):
                continue
