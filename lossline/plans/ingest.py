"""Validation, deduplication, splitting and profiling of incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lossline.jobs import ingest
from lossline.operators.transactions import (
    delivery_profile,
    deduplicate_transactions,
    rank_by_time,
)
from lossline.runtime.scratch import scratch_path
from lossline.sources import schemas
from lossline.sources.headed_csv import check_headers
from lossline.sources.tables import load_table, table_path


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded CSV files into a validated, typed and deduplicated transaction table."""
    df = ingest.ingest_files(
        spark, table_path(data_dir, "upload_lines"), scratch_path(spark, "ingest")
    )
    return df.selectExpr(
        "trans_num",
        "file_name",
        "line_no",
        *[c for c in schemas.LABELLED if c != "trans_num"],
    )


def validate_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file's header against the labelled and unlabelled schemas and report missing columns."""
    expected_schemas = {"labelled": schemas.LABELLED, "unlabelled": schemas.UNLABELLED}
    return check_headers(load_table(spark, data_dir, "upload_lines"), expected_schemas)


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scoring request into typed fields, or report why it is invalid."""
    parsed = ingest.ingest_requests(
        spark, table_path(data_dir, "score_requests"), scratch_path(spark, "requests")
    )
    return parsed.selectExpr("request_id", "status", *schemas.REQUEST_BODY)


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the first record of each and counting its occurrences."""
    columns = [
        "trans_num",
        "row_seq",
        "cc_num",
        "category",
        "amt",
        "unix_time",
        "is_fraud",
    ]
    transactions = load_table(spark, data_dir, "card_transactions").selectExpr(*columns)
    return deduplicate_transactions(transactions, expr("count(*) AS n_copies"))


def merge_transaction_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping holdout delivery into the transaction store and return the merged table."""
    store_dir = scratch_path(spark, "transactions")
    ingest.merge_delivery(
        spark, table_path(data_dir, "card_transactions"), store_dir, origin="stored"
    )
    merged = ingest.merge_delivery(
        spark,
        table_path(data_dir, "holdout_transactions"),
        store_dir,
        origin="delivery",
    )
    return merged.select(
        "trans_num", "origin", "row_seq", "cc_num", "amt", "unix_time", "is_fraud"
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions by time and assign each to the training or test split."""
    transactions = load_table(spark, data_dir, "card_transactions").select(
        "row_seq", "trans_num", "unix_time"
    )
    return rank_by_time(transactions).select(
        "row_seq", "trans_num", "unix_time", "time_rank", "split"
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts, fraud rate and time range of the stored and holdout datasets."""
    stored_profile, holdout_profile = (
        delivery_profile(load_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS dataset", "*"
        )
        for name in ("card_transactions", "holdout_transactions")
    )
    return stored_profile.union(holdout_profile)
