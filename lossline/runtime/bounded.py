"""Size limits for data collected to the driver: broadcast tables, model parameters and report rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossline.runtime import files
from lossline.runtime.scratch import scratch_path, stage, write_and_read

BROADCAST_ROWS_SETTING = "spark.lossline.maxBroadcastRows"
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_SUMMARY_ROWS = 100_000


class TooLargeError(ValueError):
    """Raised when a table that must fit in a single process exceeds its size limit."""


class NoDataError(ValueError):
    """Raised when a job has no input rows from which to compute a required value."""


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows``, or return ``None`` if it exceeds ``max_rows``. Fetches at most ``max_rows + 1`` rows."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(rows: DataFrame, max_rows: int = MAX_SUMMARY_ROWS) -> pa.Table:
    """Collect ``rows``, raising :class:`TooLargeError` instead of truncating if it exceeds ``max_rows``."""
    table = collect_if_small(rows, max_rows)
    if table is None:
        raise TooLargeError(
            f"Expected at most {max_rows:,} rows of ({', '.join(rows.columns)})."
        )
    return table


def collect_records(
    rows: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> list[dict[str, Any]]:
    """Collect a summary table as a list of dictionaries."""
    return collect_bounded(rows, max_rows).to_pylist()


def collect_single_record(summary: DataFrame, input_description: str) -> dict[str, Any]:
    """Collect a single-row summary. If it is empty, the error names the missing input using ``input_description``."""
    records = collect_records(summary, 1)
    if not records:
        raise NoDataError(f"There are no {input_description} to work from.")
    return records[0]


def from_records(
    spark: SparkSession, records: Sequence[dict[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries, ignoring keys not in ``schema``. Inverse of :func:`collect_records`."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a summary table so a job can both report and return it without recomputing it."""
    return summary.sparkSession.createDataFrame(
        collect_bounded(summary), summary.schema
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate total input size from the logical plan's leaf nodes. Sources of unknown size count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def _collect_or_spill(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it was small enough to collect to the driver.

    If the inputs are large, the result is written to scratch storage once and its size is checked before collecting.
    """
    spark, spilled_df = rows.sparkSession, None
    max_rows = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS)))
    if estimate_input_bytes(rows) > MAX_BROADCAST_BYTES:
        path = scratch_path(spark, "lookup")
        rows = spilled_df = write_and_read(rows, path)
        if files.stored_bytes(spark, path) > MAX_BROADCAST_BYTES:
            return spilled_df, False
    table = collect_if_small(rows, max_rows)
    if table is None or table.nbytes > MAX_BROADCAST_BYTES:
        return stage(rows) if spilled_df is None else spilled_df, False
    return spark.createDataFrame(table, rows.schema), True


def materialize_by_size(rows: DataFrame) -> DataFrame:
    """Materialize a typically small DataFrame for reuse, spilling to storage if it is too large to collect."""
    return _collect_or_spill(rows)[0]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its measured size is within the limits.

    A larger table stays in storage; join it with ``lookup_join``, which splits skewed keys on the other side.
    """
    lookup_df, is_small = _collect_or_spill(rows)
    return broadcast(lookup_df) if is_small else lookup_df
