"""Open a streaming source, or replay a stored table as a stream."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit

from lossline.runtime.scratch import scratch_path
from lossline.sources.schemas import to_ddl, require_columns

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval``, such as '30 seconds', a query processes the available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


def open_stream(
    spark: SparkSession,
    source: str | DataFrame,
    schema: Mapping[str, str],
    pace: TriggerConfig,
) -> DataFrame:
    """Return a stream with the given schema from a Parquet landing directory or any streaming DataFrame."""
    if isinstance(source, DataFrame):
        return require_columns(source, schema, "The stream").selectExpr(*schema)
    read_options = (
        {"maxFilesPerTrigger": pace.files_per_batch} if pace.files_per_batch else {}
    )
    return (
        spark.readStream.schema(to_ddl(schema)).options(**read_options).parquet(source)
    )


def replay(
    df: DataFrame, order_by: Column, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream all rows of a stored table in about ``n_batches`` micro-batches, ordered by the numeric column ``order_by``.

    Use this to backfill a streaming job from historical data.
    """
    spark = df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    order_key = order_by.cast("double")
    min_key, max_key = df.select(F.min(order_key), F.max(order_key)).first()
    batch_no = floor(
        (order_key - (min_key or 0)) * n_batches / ((max_key or 0) - (min_key or 0) + 1)
    )
    for batch in range(n_batches):
        df.where(least(batch_no, lit(n_batches - 1)) == batch).write.mode(
            "append"
        ).parquet(replay_dir)
    n_files = len(spark.read.schema(df.schema).parquet(replay_dir).inputFiles())
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", math.ceil(n_files / n_batches)
    )
    return reader.parquet(replay_dir)
