from __future__ import annotations

import random
import statistics
import threading
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, input_file_name

from lossline.operators.card_activity import with_card_activity
from lossline.plans import streams, streams_sql
from lossline.sources import schemas
from lossline.sources.outputs import MissingInputError
from lossline.sources.requests import parse_requests
from lossline.sources.tables import table_paths
from lossline.streaming import output
from lossline.streaming.card_features import read_current_features, track_card_features
from lossline.streaming.monitoring import (
    refresh_thresholds,
    track_daily_alerts,
    watch_score_drift,
)
from lossline.streaming.output import StreamOutput
from lossline.streaming.requests import (
    explain_requests,
    investigate_requests,
    read_quarantined_requests,
    score_requests,
)
from lossline.streaming.sources import TriggerConfig, replay
from lossline.streaming.transactions import ingest_transactions
from tests.helpers import (
    SECONDS_PER_DAY,
    as_dicts,
    column,
    crash_on_completion,
    make_request,
    score_log,
    stored,
    table,
    transactions,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def queries(monkeypatch):
    """Record every streaming query started during the test."""
    started_queries = []
    original_start = output._start
    monkeypatch.setattr(
        output,
        "_start",
        lambda *args: started_queries.append(original_start(*args))
        or started_queries[-1],
    )
    return started_queries


def append_input_file(df, inbox):
    df.coalesce(1).write.mode("append").parquet(inbox)


def send_requests(requests, inbox):
    Path(inbox).mkdir(exist_ok=True)
    schema = pa.schema(
        {
            "request_id": "int64",
            "received_at": "timestamp[us]",
            "threshold": "double",
            "body": "string",
        }
    )
    pq.write_table(
        pa.Table.from_pylist(requests, schema), f"{inbox}/{time.monotonic_ns()}.parquet"
    )
    time.sleep(0.01)  # The file source processes files in modification-time order


def undo_last_commit(output_dir, query_name, after_sink):
    """Simulate a crash in a query's last micro-batch by deleting its checkpoint commit.

    Data files are left in place. The sink commit is also deleted unless `after_sink` is true.
    """
    for log_dir in [
        f"checkpoints/{query_name}/commits",
        *([] if after_sink else [f"{query_name}/_spark_metadata"]),
    ]:
        last_commit = max(
            Path(output_dir, log_dir).glob("[0-9]*"), key=lambda entry: int(entry.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_lower_row_seq_in_later_batch_replaces_stored_row(spark, inbox, output_dir):
    for batch_index, row_seq in enumerate([50, 60, 40, 70, 10, 80, 90]):
        overrides = [
            {"trans_num": "a", "row_seq": row_seq},
            {"trans_num": f"new{batch_index}"},
            {"trans_num": None},
        ]
        append_input_file(transactions(spark, overrides), inbox)
        if batch_index == 2:
            ingest_transactions(spark, inbox, output_dir, pace=ONE_FILE_PER_BATCH)
    current_df = ingest_transactions(
        spark, inbox, output_dir, pace=ONE_FILE_PER_BATCH
    ).select("trans_num", "row_seq", "n_copies")
    assert sorted(current_df.collect()) == [
        ("a", 10, 7),
        *[(f"new{batch_index}", 1, 1) for batch_index in range(7)],
    ]
    assert StreamOutput(spark, output_dir).appended("quarantine").count() == 7


@pytest.mark.parametrize("after_marking", [False, True])
def test_daily_totals_count_rows_exactly_once_after_crash(
    spark, inbox, output_dir, monkeypatch, after_marking
):
    append_input_file(
        score_log(
            spark, [{"score": 0.9, "unix_time": SECONDS_PER_DAY}, {"score": None}]
        ),
        inbox,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_on_completion(patch, after_marking)
        track_daily_alerts(spark, inbox, output_dir)
    append_input_file(
        score_log(
            spark,
            [
                {"score": 0.5, "unix_time": SECONDS_PER_DAY},
                {"score": 0.1, "is_fraud": 1, "unix_time": -1},
            ],
        ),
        inbox,
    )
    totals_df = track_daily_alerts(spark, inbox, output_dir).select(
        "day_no", "n_rows", "n_alerts", "expected_loss"
    )
    assert sorted(totals_df.collect()) == [(-1, 1, 0, 100), (1, 2, 2, 6)]


def test_scoring_deduplicates_requests_across_restarts(
    spark, data_dir, inbox, output_dir
):
    model_paths = table_paths(data_dir, "model_trees", "card_transactions")
    low_threshold = make_request(1, threshold=0.0)
    malformed = make_request(2, amt="plenty")
    high_threshold = make_request(3, 9 * SECONDS_PER_DAY, threshold=1.0)
    for batch in (
        [low_threshold, low_threshold, malformed],
        [high_threshold, malformed, low_threshold],
    ):
        append_input_file(table(spark, schemas.SCORE_REQUESTS, batch), inbox)
        responses_df = score_requests(spark, inbox, *model_paths, output_dir)
    assert sorted(
        responses_df.select("request_id", "status", "decision", "threshold").collect()
    ) == [
        (1, "scored", "alert", 0.0),
        (2, "rejected", None, 0.5),
        (3, "scored", "accept", 1.0),
    ]
    assert column(
        read_quarantined_requests(spark, f"{output_dir}/answers"), "reason"
    ) == ["mistyped: amt"]


@pytest.mark.parametrize("after_sink", [False, True])
@pytest.mark.parametrize(
    ("job", "name", "each"),
    [(score_requests, "answers", 1), (explain_requests, "reasons", 5)],
)
def test_scoring_and_explanation_jobs_recover_from_crash(
    spark, data_dir, inbox, output_dir, job, name, each, after_sink
):
    model_paths = table_paths(data_dir, "model_trees", "card_transactions")
    send_requests([make_request(1), make_request(2, amt="plenty")], inbox)
    job(spark, inbox, *model_paths, output_dir)
    undo_last_commit(output_dir, name, after_sink)
    send_requests([make_request(1), make_request(3)], inbox)
    scored_df = job(spark, inbox, *model_paths, output_dir).where(
        "probability IS NOT NULL"
    )
    assert sorted(column(scored_df, "request_id")) == sorted([1, 3] * each)
    assert column(
        read_quarantined_requests(spark, f"{output_dir}/answers"), "request_id"
    ) == [2]


def test_investigation_job_recovers_from_crash(
    spark, data_dir, inbox, output_dir, monkeypatch
):
    input_paths = table_paths(
        data_dir,
        "model_trees",
        *["card_transactions"] * 2,
        "policy_documents",
        "stop_words",
    )
    send_requests(
        [make_request(1, threshold=0.0), make_request(2, amt="plenty")], inbox
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_on_completion(patch, after_marking=False)
        investigate_requests(spark, inbox, *input_paths, output_dir)
    send_requests(
        [make_request(request_id, threshold=0.0) for request_id in (1, 3)], inbox
    )
    assert sorted(
        column(
            investigate_requests(spark, inbox, *input_paths, output_dir), "request_id"
        )
    ) == [1, 3]


@pytest.mark.parametrize("after_marking", [False, True])
def test_ingestion_counts_duplicates_exactly_once_after_crash(
    spark, inbox, output_dir, monkeypatch, after_marking
):
    append_input_file(
        transactions(spark, [{"trans_num": "a"}, {"trans_num": "a"}]), inbox
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_on_completion(patch, after_marking)
        ingest_transactions(spark, inbox, output_dir)
    append_input_file(transactions(spark, [{"trans_num": "a", "row_seq": 5}]), inbox)
    assert ingest_transactions(spark, inbox, output_dir).select(
        "row_seq", "n_copies"
    ).collect() == [(0, 3)]


@pytest.mark.parametrize("job", [refresh_thresholds, watch_score_drift])
def test_restarted_monitor_matches_uninterrupted_run(
    spark, inbox, output_dir, tmp_path, job
):
    score_rows = [
        {
            "score": n * 7 % 20 / 20,
            "is_fraud": n % 3 // 2,
            "unix_time": n % 2 * SECONDS_PER_DAY,
        }
        for n in range(40)
    ]
    scores_df = score_log(spark, score_rows)
    baseline_args = [
        stored(scores_df.where("score_id < 15"), tmp_path / "baseline")
    ] * (job is watch_score_drift)
    for predicate in ("score_id < 25", "score_id >= 25"):
        append_input_file(scores_df.where(predicate), inbox)
        resumed_rows = as_dicts(job(spark, inbox, *baseline_args, output_dir), "day_no")
    assert len(resumed_rows) == 2 and resumed_rows == as_dicts(
        job(spark, inbox, *baseline_args, f"{output_dir}-unbroken"), "day_no"
    )


def test_feature_contributions_sum_to_prediction_margin(spark, data_dir, duck):
    responses_pdf = duck.sql(
        f"FROM ({streams_sql.STREAM_SCORE_REQUESTS}) WHERE status = 'scored' ORDER BY request_id"
    ).df()
    reasons_by_request = (
        streams.stream_request_reasons(spark, data_dir).toPandas().groupby("request_id")
    )
    first_rows = reasons_by_request.first()
    assert list(first_rows.index) == list(responses_pdf.request_id)
    assert set(reasons_by_request.place.agg(frozenset)) == {frozenset(range(1, 6))}
    assert list(first_rows.decision) == list(responses_pdf.decision)
    assert list(first_rows.probability) == pytest.approx(
        list(responses_pdf.probability)
    )
    reconstructed_margins = (
        first_rows.base_value
        + reasons_by_request.contribution.sum()
        + first_rows.other_contribution
    )
    assert list(reconstructed_margins) == pytest.approx(list(first_rows.margin))


def test_batch_cost_stays_bounded_with_random_request_ids(
    spark, data_dir, inbox, output_dir, queries
):
    request_ids = random.Random(1).sample(range(2**62), 50 * 200)
    for batch_index in range(50):
        send_requests(
            [
                make_request(request_id)
                for request_id in [*request_ids[batch_index::50], request_ids[0]]
            ],
            inbox,
        )
    model_paths = table_paths(data_dir, "model_trees", "card_transactions")
    assert sorted(
        column(
            score_requests(
                spark, inbox, *model_paths, output_dir, pace=ONE_FILE_PER_BATCH
            ),
            "request_id",
        )
    ) == sorted(request_ids)

    recent_progress = queries[0].recentProgress
    assert [progress.numInputRows for progress in recent_progress] == [201] * 50
    assert (
        max(
            progress.stateOperators[0].customMetrics["rocksdbGetCount"]
            for progress in recent_progress
        )
        < 3 * 201
    )
    durations_ms = [progress.durationMs["addBatch"] for progress in recent_progress]
    assert statistics.median(durations_ms[-15:]) < 2 * statistics.median(
        durations_ms[:15]
    )
    assert all(spark.conf.get(key, None) is None for key in output.STATE_DEFAULTS)


def test_scoring_does_not_start_without_a_model(spark, tmp_path, inbox, output_dir):
    with pytest.raises(MissingInputError, match="stored model"):
        score_requests(
            spark, inbox, str(tmp_path / "absent"), str(tmp_path), output_dir
        )


def test_online_card_features_match_batch_for_out_of_order_events(
    spark, inbox, output_dir
):
    rng = random.Random(4)
    event_times = sorted(rng.randrange(40) * SECONDS_PER_DAY // 4 for _ in range(90))
    on_time_requests = [
        make_request(
            n,
            delay=3600,
            cc_num=rng.choice([1, 1, 2, n]),
            unix_time=event_time,
            merch_lat=n / 3,
        )
        for n, event_time in enumerate(event_times)
    ]
    late_request = make_request(999, 3601, cc_num=1, unix_time=SECONDS_PER_DAY)
    for batch_index, batch in enumerate(
        [
            on_time_requests[:40:2] + [late_request],
            on_time_requests[60:],
            [late_request],
            on_time_requests[:60],
        ]
    ):
        append_input_file(table(spark, schemas.SCORE_REQUESTS, batch), inbox)
        if batch_index % 2:
            online_features = as_dicts(
                track_card_features(spark, inbox, output_dir, pace=ONE_FILE_PER_BATCH),
                "request_id",
            )
            parsed_df = parse_requests(
                spark.read.parquet(inbox).distinct().where("request_id < 999")
            )
            batch_features = as_dicts(
                with_card_activity(parsed_df, ties=["request_id"]), "request_id"
            )
            assert list(online_features.pop().values()) == [999, 1, True, None, None]
            for feature in ("velocity_24h", "home_deviation_km"):
                assert [row[feature] for row in online_features] == pytest.approx(
                    [row[feature] for row in batch_features]
                )


def features_by_id(features_df):
    return {row.pop("request_id"): row for row in as_dicts(features_df)}


def test_card_state_eviction_preserves_location_history(
    spark, inbox, output_dir, queries
):
    daily_requests = [
        make_request(n, unix_time=(n + 1) * SECONDS_PER_DAY, merch_lat=n)
        for n in range(7)
    ]
    idle_card_requests = [
        make_request(10 + n, cc_num=2, unix_time=day * SECONDS_PER_DAY, merch_lat=day)
        for n, day in enumerate([1, 1, 7])
    ]
    late_request = make_request(20, unix_time=SECONDS_PER_DAY + 5)
    malformed = make_request(21, amt=None)
    first_batch = [daily_requests[0], *idle_card_requests[:2], malformed]
    last_batch = [idle_card_requests[2], late_request, daily_requests[0], malformed]
    for batch in [
        first_batch,
        *([request] for request in daily_requests[1:]),
        last_batch,
    ]:
        send_requests(batch, inbox)
    online_features = features_by_id(
        track_card_features(
            spark,
            inbox,
            output_dir,
            max_disorder=SECONDS_PER_DAY,
            pace=ONE_FILE_PER_BATCH,
        )
    )
    assert (
        online_features[20]["is_late"],
        online_features.pop(20)["velocity_24h"],
    ) == (True, None)
    parsed_df = parse_requests(
        table(spark, schemas.SCORE_REQUESTS, daily_requests + idle_card_requests)
    )
    batch_features = features_by_id(with_card_activity(parsed_df, ties=["request_id"]))
    for feature in ("velocity_24h", "home_deviation_km"):
        assert {
            request_id: row[feature] for request_id, row in online_features.items()
        } == pytest.approx(
            {
                request_id: batch_features[request_id][feature]
                for request_id in batch_features
            }
        )
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal <= 3
    assert column(
        read_quarantined_requests(spark, f"{output_dir}/ledger"), "reason"
    ) == ["missing: amt"]

    send_requests([make_request(30, unix_time=8 * SECONDS_PER_DAY)], inbox)
    assert (
        features_by_id(
            track_card_features(spark, inbox, output_dir, max_disorder=SECONDS_PER_DAY)
        )[30]["velocity_24h"]
        == 1
    )
    state_operator = queries[-1].lastProgress.stateOperators[0]
    assert state_operator.numRowsRemoved == 6 and state_operator.numRowsTotal == 4


@pytest.mark.parametrize("crashed", ["ledger", "features"])
def test_skewed_card_is_split_across_tasks_and_recovers_from_crash(
    spark, inbox, output_dir, crashed
):
    skewed_requests = [
        make_request(2**60 + n, unix_time=SECONDS_PER_DAY + n // 25)
        for n in range(1000)
    ]
    send_requests(skewed_requests[::2], inbox)
    track_card_features(spark, inbox, output_dir)
    undo_last_commit(output_dir, crashed, after_sink=crashed == "ledger")
    send_requests(skewed_requests, inbox)
    assert column(
        track_card_features(spark, inbox, output_dir), "velocity_24h", "request_id"
    ) == list(range(1000))
    assert (
        spark.read.parquet(f"{output_dir}/ledger").where("status = 'past'").count()
        == 2 * 40
    )
    rows_per_task_df = (
        spark.read.parquet(f"{output_dir}/features")
        .where("revision = 2")
        .groupBy(input_file_name())
        .count()
    )
    assert max(column(rows_per_task_df, "count")) < 750


def test_cards_sharing_a_state_row_keep_separate_histories(
    spark, inbox, output_dir, queries, monkeypatch
):
    monkeypatch.setattr("lossline.streaming.card_state.CARD_LANES", 2)
    monkeypatch.setattr("lossline.streaming.card_state.LANES_PER_HOUR", 2)
    rng = random.Random(5)
    event_times = [
        day * SECONDS_PER_DAY + second for day in (1, 2) for second in range(4)
    ]
    requests = [
        make_request(
            n,
            cc_num=2**62 + rng.randrange(40),
            unix_time=rng.choice(event_times),
            merch_lat=n / 7,
        )
        for n in range(400)
    ]
    for batch in (requests[200:], requests[3:200], requests[:3]):
        send_requests(batch, inbox)
    online_features = as_dicts(
        track_card_features(spark, inbox, output_dir, pace=ONE_FILE_PER_BATCH),
        "request_id",
    )
    parsed_df = parse_requests(table(spark, schemas.SCORE_REQUESTS, requests))
    batch_features = as_dicts(
        with_card_activity(parsed_df, ties=["request_id"]), "request_id"
    )
    for feature in ("velocity_24h", "home_deviation_km"):
        assert [row[feature] for row in online_features] == pytest.approx(
            [row[feature] for row in batch_features]
        )
    state_operators = [
        operator
        for query in queries
        for operator in query.lastProgress.stateOperators
        if "Pandas" in operator.operatorName
    ]
    assert [operator.numRowsTotal for operator in state_operators] == [2, 4]


def test_interval_trigger_runs_queries_concurrently_until_one_stops(
    spark, inbox, output_dir, queries
):
    send_requests([make_request(1), make_request(2)], inbox)
    job_kwargs = {"pace": TriggerConfig(interval="200 milliseconds")}
    job_thread = threading.Thread(
        target=track_card_features, args=(spark, inbox, output_dir), kwargs=job_kwargs
    )
    job_thread.start()
    while len(queries) < 2 and job_thread.is_alive():
        time.sleep(0.1)
    for query in queries * 2:
        query.processAllAvailable()
    queries[1].stop()
    job_thread.join()
    assert column(
        read_current_features(spark, output_dir), "velocity_24h", "request_id"
    ) == [0, 1]
    assert not spark.streams.active


def test_replay_emits_all_rows_in_arrival_order(spark, output_dir):
    batches = []
    stream_output = StreamOutput(spark, output_dir)
    stream_df = replay(spark.range(30).repartition(1), col("id"))
    stream_output.run(
        TriggerConfig(),
        stream_output.batch_sink(
            stream_df,
            {
                "ids": lambda batch_df: batches.append(column(batch_df, "id", "id"))
                or batch_df
            },
        ),
    )
    assert batches == [list(range(start, start + 10)) for start in (0, 10, 20)]
