"""Keep a deduplicated transaction table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lossline.operators.transactions import deduplicate_transactions
from lossline.sources import schemas
from lossline.streaming.output import StreamOutput
from lossline.streaming.sources import TriggerConfig, open_stream


def _merge_duplicates(df: DataFrame) -> DataFrame:
    return deduplicate_transactions(df, expr("sum(n_copies) AS n_copies"))


def read_current_transactions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by :func:`ingest_transactions`, as of its latest committed batch."""
    return _merge_duplicates(StreamOutput(spark, output_dir).appended("transactions"))


def ingest_transactions(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert a stream into ``transactions``, keeping each key's lowest ``row_seq`` row and its ``n_copies`` count.

    Each batch appends one row per key, and :func:`read_current_transactions` merges them on read. The stream is thus
    stateless, and duplicates are detected however late they arrive. Rows with a null key go to ``quarantine``.
    """
    transforms = {
        "transactions": lambda batch_df: _merge_duplicates(
            batch_df.selectExpr("*", "1L AS n_copies")
        ),
        "quarantine": lambda batch_df: batch_df.where("trans_num IS NULL"),
    }
    output = StreamOutput(spark, output_dir)
    output.run(
        pace,
        output.batch_sink(
            open_stream(spark, source, schemas.TRANSACTIONS, pace), transforms
        ),
    )
    return read_current_transactions(spark, output_dir)
