"""Input table schemas and required-column validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Required columns for a file of labelled transactions. Missing columns are reported in this order.
LABELLED = {
    "trans_date_trans_time": "timestamp_ntz",
    "cc_num": "bigint",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "gender": "string",
    "city": "string",
    "state": "string",
    "zip": "string",
    "lat": "double",
    "long": "double",
    "city_pop": "bigint",
    "job": "string",
    "dob": "date",
    "trans_num": "string",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
    "is_fraud": "int",
}
UNLABELLED = {name: dtype for name, dtype in LABELLED.items() if name != "is_fraud"}
REQUEST_BODY = {
    name: dtype
    for name, dtype in UNLABELLED.items()
    if name not in ("merchant", "city", "zip", "job", "trans_num")
}

# ``row_seq`` is the arrival sequence number: unique and never null.
TRANSACTIONS = {"row_seq": "bigint", **LABELLED}
UNLABELLED_TRANSACTIONS = {"row_seq": "bigint", **UNLABELLED}

UPLOAD_LINES = {"file_name": "string", "line_no": "bigint", "line": "string"}
SCORE_REQUESTS = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "threshold": "double",
    "body": "string",
}
SCORE_LOG = {
    "score_id": "bigint",
    "model": "string",
    "trans_num": "string",
    "unix_time": "bigint",
    "is_fraud": "int",
    "amt": "double",
    "score": "double",
}
BASELINE_SCORES = {"model": "string", "score": "double"}

MASKED_COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
MASKED_FEATURES = ("time_s", *MASKED_COMPONENTS, "amount")
MASKED_TRANSACTIONS = {
    "row_seq": "bigint",
    **dict.fromkeys(MASKED_FEATURES, "double"),
    "class_label": "int",
}

POLICY_DOCUMENTS = {"file_name": "string", "body": "string"}
GUIDANCE_PASSAGES = {
    "passage_id": "bigint",
    "heading": "string",
    "text": "string",
    "embedding": "array<float>",
}
QUESTIONS = {"question_id": "bigint", "text": "string", "embedding": "array<float>"}
STOP_WORDS = {"word": "string"}

MODEL_TREES = {
    "tree_id": "bigint",
    "nodes": "array<struct<feature: string, split_at: double, level: string, yes_pos: int, no_pos: int, "
    "leaf: double, cover: double>>",
}


class MissingColumnsError(ValueError):
    """An input is missing required columns. The message lists all of them."""


def to_ddl(schema: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [name for name in required if name not in present]


def require_columns(
    df: DataFrame, required: Iterable[str], description: str
) -> DataFrame:
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(
            f"{description} lacks required columns: {', '.join(missing)}"
        )
    return df
