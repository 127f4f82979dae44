"""Read Parquet tables, either by path with column validation or by name from a directory of standard tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lossline.sources import schemas
from lossline.sources.outputs import list_table_parts

STANDARD_TABLES = {
    "card_transactions": schemas.TRANSACTIONS,
    "holdout_transactions": schemas.TRANSACTIONS,
    "masked_transactions": schemas.MASKED_TRANSACTIONS,
    "upload_lines": schemas.UPLOAD_LINES,
    "score_requests": schemas.SCORE_REQUESTS,
    "score_log": schemas.SCORE_LOG,
    "baseline_scores": schemas.BASELINE_SCORES,
    "model_trees": schemas.MODEL_TREES,
    "policy_documents": schemas.POLICY_DOCUMENTS,
    "guidance_passages": schemas.GUIDANCE_PASSAGES,
    "analyst_questions": schemas.QUESTIONS,
    "stop_words": schemas.STOP_WORDS,
}


def read_table(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet table, a table from a job's latest run or a whole store, validating the ``required`` columns."""
    parts = list_table_parts(spark, path)
    return schemas.require_columns(
        spark.read.parquet(*parts, mergeSchema=len(parts) > 1), required, path
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> list[str]:
    return [table_path(data_dir, name) for name in names]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.to_ddl(STANDARD_TABLES[name])).parquet(
        table_path(data_dir, name)
    )
