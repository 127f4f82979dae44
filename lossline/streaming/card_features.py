"""Maintain card history over a request stream so that online features match the batch features.

A query supports only one stateful Python operator, so the two in :mod:`lossline.streaming.card_state` run as separate
queries. The first writes the ``ledger`` table and the second streams from it. ``status`` identifies the row type:

* 'rejected': an invalid request with its rejection reason;
* 'received': a valid request, which counts as late until features supersede it;
* 'on_time': a purchase that is added to the history;
* 'past': a card's history aggregates prior to a given second.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by

from lossline.functions.clock import SECONDS_PER_DAY, epoch_seconds
from lossline.functions.geo import great_circle_km
from lossline.operators.card_activity import ACTIVITY_INPUTS
from lossline.sources import schemas
from lossline.sources.requests import parse_requests
from lossline.streaming.card_state import (
    join_purchases_to_history,
    track_card_history,
    with_arrival_watermark,
)
from lossline.streaming.output import StreamOutput
from lossline.streaming.sources import TriggerConfig, open_stream

MAX_DELAY_SECONDS = 3600
MAX_DISORDER_SECONDS = 14 * SECONDS_PER_DAY

FEATURES_SCHEMA = "request_id bigint, cc_num bigint, revision bigint, velocity_24h bigint, home_deviation_km double"

_union_by_name = partial(
    reduce, lambda left, right: left.unionByName(right, allowMissingColumns=True)
)


def _build_ledger(requests: DataFrame, max_delay: int, max_disorder: int) -> DataFrame:
    # The generator blocks predicate pushdown, which would re-parse the body for every field.
    parsed = parse_requests(requests).selectExpr("inline(array(struct(*)))")
    status_expr = "IF(status = 'ok', 'received', 'rejected') AS status"
    arrivals = parsed.selectExpr(
        "request_id", "received_at", "reason", "body", "cc_num", status_expr
    )

    received = epoch_seconds("received_at")
    within_delay = parsed.where("status = 'ok'").where(
        received - max_delay <= col("unix_time")
    )
    purchases = within_delay.select(
        "request_id", *ACTIVITY_INPUTS, received.cast("bigint").alias("received")
    )
    on_time = with_arrival_watermark(purchases, max_disorder).dropDuplicates(
        ["request_id", "arrival"]
    )
    history = track_card_history(on_time, max_delay).selectExpr("*", "'past' AS status")
    entries = _union_by_name(
        [
            arrivals,
            on_time.selectExpr(*purchases.columns, "'on_time' AS status"),
            history,
        ]
    )
    return entries.selectExpr("* EXCEPT (status)", "status")


def _compute_features(
    ledger: DataFrame, max_delay: int, max_disorder: int
) -> DataFrame:
    # Fill nulls so that pandas does not convert 64-bit integer columns to doubles.
    entries = (
        ledger.where("status IN ('on_time', 'past')")
        .drop("received_at", "reason", "body", "status")
        .fillna(0)
    )
    with_centroids = join_purchases_to_history(
        with_arrival_watermark(entries, max_disorder), max_delay
    )
    deviation = great_circle_km(
        "centre_lat", "centre_long", "merch_lat", "merch_long"
    ).alias("home_deviation_km")
    placeholders = ledger.where("status = 'received'").selectExpr(
        "request_id", "cc_num", "0L AS revision"
    )
    return _union_by_name(
        [
            with_centroids.select(*placeholders.columns, "velocity_24h", deviation),
            placeholders,
        ]
    )


def read_current_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest revision of each request from the table maintained by :func:`track_card_features`."""
    revisions = (
        StreamOutput(spark, output_dir)
        .table("features", FEATURES_SCHEMA)
        .groupBy("request_id", "cc_num")
    )
    latest_features = [
        max_by(name, "revision").alias(name)
        for name in ("velocity_24h", "home_deviation_km")
    ]
    return revisions.agg(expr("max(revision) = 0 AS is_late"), *latest_features)


def track_card_features(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    *,
    max_delay: int = MAX_DELAY_SECONDS,
    max_disorder: int = MAX_DISORDER_SECONDS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the velocity and home deviation of every valid request in the ``features`` table.

    A request received more than ``max_delay`` seconds after its purchase is late: it gets no features and is excluded
    from the history. Requests may arrive out of ``received_at`` order by up to ``max_disorder`` seconds, which sets
    the watermark delay and state retention. A new request that is behind the watermark is also late.
    """
    output = StreamOutput(spark, output_dir)
    ledger = _build_ledger(
        open_stream(spark, source, schemas.SCORE_REQUESTS, pace),
        max_delay,
        max_disorder,
    )
    features = _compute_features(
        output.follow("ledger", ledger.schema), max_delay, max_disorder
    )
    output.run(
        pace,
        output.sink("ledger", ledger, by=["status"]),
        output.sink("features", features),
    )
    return read_current_features(spark, output_dir)
