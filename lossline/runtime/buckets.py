"""Read and write bucketed Parquet tables by path.

Spark keeps bucketing metadata only in its catalog, so each operation registers a temporary, uniquely named
external table. Dropping the table leaves the data files in place, and no persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"lossline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _location_clause(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write a new table bucketed and sorted by ``key``, with one file per bucket."""
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path)


@contextmanager
def read_bucketed(
    spark: SparkSession, paths: Sequence[str], schema: str, key: str, n_buckets: int
) -> Iterator[DataFrame]:
    """Read identically bucketed tables as a single DataFrame.

    Within the ``with`` block, it can be joined and grouped on ``key`` without a shuffle.
    """
    layout = f"PARTITIONED BY (part) CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS"
    partition_specs = " ".join(
        f"PARTITION (part = {i}) {_location_clause(path)}"
        for i, path in enumerate(paths)
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}, part int) USING parquet {layout} {_location_clause(paths[0])}"
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}")
        yield spark.table(table_name).drop("part")
