"""Test data builders and assertion helpers. All cards, people and purchases here are synthetic."""

from __future__ import annotations

import json
import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import duckdb
import numpy as np
import pytest

from lossline.runtime import files
from lossline.runtime.bounded import from_records
from lossline.sources import schemas
from lossline.sources.outputs import COMPLETION_MARKER
from lossline.sources.tables import STANDARD_TABLES, table_path

NAN, INF = float("nan"), float("inf")
SECONDS_PER_DAY = 86_400

PURCHASE = {
    "trans_date_trans_time": datetime(2024, 3, 10, 2, 30),
    "cc_num": 9_900_000_000_000_001,
    "merchant": "Corner Shop",
    "category": "market",
    "amt": 20.0,
    "gender": "F",
    "city": "Testville",
    "state": "QQ",
    "zip": "00123",
    "lat": 0.0,
    "long": 0.0,
    "city_pop": 1000,
    "job": "Tester",
    "dob": date(1990, 1, 1),
    "unix_time": 1_700_000_000,
    "merch_lat": 0.0,
    "merch_long": 1.0,
    "is_fraud": 0,
}


def table(spark, schema, rows):
    return from_records(spark, rows, schemas.to_ddl(schema))


def transactions(spark, row_overrides):
    """Build a DataFrame with one transaction per entry of ``row_overrides``, using ``PURCHASE`` for defaults."""
    rows = [
        PURCHASE | {"row_seq": n, "trans_num": f"t{n}"} | overrides
        for n, overrides in enumerate(row_overrides)
    ]
    return table(spark, schemas.TRANSACTIONS, rows)


def make_score_log_rows(row_overrides):
    defaults = {"model": "m", "is_fraud": 0, "amt": 100.0}
    return [
        defaults | {"score_id": n, "unix_time": n, "trans_num": f"t{n}"} | overrides
        for n, overrides in enumerate(row_overrides)
    ]


def score_log(spark, row_overrides):
    return table(spark, schemas.SCORE_LOG, make_score_log_rows(row_overrides))


def make_request_body(**overrides):
    return json.dumps(
        {name: PURCHASE[name] for name in schemas.REQUEST_BODY} | overrides, default=str
    )


def make_request(request_id, delay=0, threshold=None, **overrides):
    received_at = datetime(1970, 1, 1) + timedelta(
        seconds=overrides.get("unix_time", PURCHASE["unix_time"]) + delay
    )
    return {
        "request_id": request_id,
        "received_at": received_at,
        "threshold": threshold,
        "body": make_request_body(**overrides),
    }


def stored(df, path):
    df.write.parquet(str(path))
    return str(path)


def as_dicts(df, *order_by):
    rows = df.toArrow().to_pylist()
    return sorted(
        rows, key=lambda row: [(row[name] is not None, row[name]) for name in order_by]
    )


def column(df, name, *order_by):
    return [row[name] for row in as_dicts(df, *order_by)]


def great_circle_km(from_lat, from_long, to_lat, to_long):
    """Compute the great-circle distance from the chord length, independently of the haversine formula."""
    lats = np.radians([from_lat, to_lat])
    longs = np.radians([from_long, to_long])
    points = np.array(
        [np.cos(lats) * np.cos(longs), np.cos(lats) * np.sin(longs), np.sin(lats)]
    )
    return 2 * 6371 * math.asin(np.linalg.norm(points[:, 0] - points[:, 1]) / 2)


def reference_roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def reference_average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in STANDARD_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def assert_same_result(df, relation):
    """Assert equal column names and rows, ignoring row order and allowing rounding error in doubles."""
    assert df.columns == relation.columns
    sort_indices = [
        index for index, (_, dtype) in enumerate(df.dtypes) if dtype != "double"
    ]
    actual, expected = (
        sorted(rows, key=lambda row: [str(row[index]) for index in sort_indices])
        for rows in ([tuple(row.values()) for row in as_dicts(df)], relation.fetchall())
    )
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            (
                pytest.approx(v, rel=1e-9, abs=1e-9, nan_ok=True)
                if isinstance(v, float)
                else v
            )
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def crash_on_completion(monkeypatch, after_marking):
    """Fail a batch once its tables are written, either just before or just after its completion marker is created."""
    original_create_text = files.create_text

    def failing_create_text(spark, path, text):
        if after_marking or not path.endswith(COMPLETION_MARKER):
            original_create_text(spark, path, text)
        if path.endswith(COMPLETION_MARKER):
            raise OSError("made-up outage")

    monkeypatch.setattr(files, "create_text", failing_create_text)


def total_shuffle_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
