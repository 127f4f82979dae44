"""Score, explain and investigate a stream of JSON scoring requests.

One query writes every request and its response to the ``answers`` table. A downstream query streams from that table
to produce explanations or cases. Requests are deduplicated by request id in Spark's state store, with no watermark,
so each is answered exactly once even if it is redelivered very late.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from lossline.functions.numeric import finite_or_null
from lossline.jobs.indexing import open_policy_library
from lossline.models.scorers import StoredModelScorer
from lossline.models.shapley import REASONS, strongest_reasons
from lossline.operators.alerts import decision
from lossline.operators.card_history import card_history
from lossline.operators.investigation import CASE_COLUMNS, investigate
from lossline.operators.transactions import deduplicate_transactions
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import stage
from lossline.settings import RECORD_THRESHOLD
from lossline.sources import schemas
from lossline.sources.requests import parse_requests
from lossline.sources.tables import read_table
from lossline.streaming.output import StreamOutput
from lossline.streaming.sources import TriggerConfig, open_stream

QUARANTINE_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, reason string, body string"
)


def read_quarantined_requests(spark: SparkSession, table_path: str) -> DataFrame:
    """Read deduplicated rejected requests, with reasons, from a job's ``answers`` or the card features' ``ledger``."""
    requests = spark.read.schema(f"{QUARANTINE_SCHEMA}, status string").parquet(
        table_path
    )
    return (
        requests.where("status = 'rejected'")
        .drop("status")
        .dropDuplicates(["request_id"])
    )


def _build_answers_query(
    output: StreamOutput,
    source: str | DataFrame,
    model: StoredModelScorer,
    pace: TriggerConfig,
) -> tuple[DataStreamWriter, DataFrame]:
    """Return the writer for the ``answers`` table and a stream that reads its output."""
    requests = open_stream(
        output.spark, source, schemas.SCORE_REQUESTS, pace
    ).dropDuplicates(["request_id"])
    scored = model.score_alone(parse_requests(requests)).select(
        *requests.drop("threshold").columns,
        "reason",
        *schemas.REQUEST_BODY,
        expr("IF(status = 'ok', probability, NULL) AS probability"),
        coalesce(finite_or_null("threshold"), lit(RECORD_THRESHOLD)).alias("threshold"),
    )
    status = expr("IF(reason IS NULL, 'scored', 'rejected')")
    answers = scored.withColumns(
        {"decision": decision("probability", "threshold"), "status": status}
    )
    return output.sink("answers", answers, by=["status"]), output.follow(
        "answers", answers.schema
    )


def score_requests(
    spark: SparkSession,
    source: str | DataFrame,
    model_path: str,
    stats_path: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write one row per request to the ``answers`` table: a probability and a decision, or a rejection.

    Requests without a finite ``threshold`` use the default. Rejected requests are written to a separate partition
    with their body and rejection reason.
    """
    output = StreamOutput(spark, output_dir)
    answers_writer, answers = _build_answers_query(
        output, source, StoredModelScorer.load(spark, model_path, stats_path), pace
    )
    output.run(pace, answers_writer)
    return output.table("answers", answers.schema)


def explain_requests(
    spark: SparkSession,
    source: str | DataFrame,
    model_path: str,
    stats_path: str,
    output_dir: str,
    *,
    n_reasons: int = REASONS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score requests and write the top Shapley contributions of each valid one, alert or not, once to ``reasons``.

    ``base_value``, a request's listed contributions and its ``other_contribution`` sum to its ``margin``.
    """
    output = StreamOutput(spark, output_dir)
    model = StoredModelScorer.load(spark, model_path, stats_path)
    answers_writer, answers = _build_answers_query(output, source, model, pace)
    explanations = strongest_reasons(
        model.score_alone(answers.where("status = 'scored'")), model.trees, n_reasons
    )
    reason_columns = [
        "place",
        "player",
        "contribution",
        "direction",
        "other_contribution",
        "base_value",
    ]
    reasons = explanations.select(
        "request_id", *reason_columns, "margin", "probability", "decision"
    )
    output.run(pace, answers_writer, output.sink("reasons", reasons))
    return output.table("reasons", reasons.schema)


def investigate_requests(
    spark: SparkSession,
    source: str | DataFrame,
    model_path: str,
    stats_path: str,
    transactions_path: str,
    policies_path: str,
    stop_words_path: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score requests and write a case for each alert, with policy citations and a trace, to the ``cases`` table.

    Card history is aggregated from the stored transactions when the job starts.
    """
    columns = ["trans_num", "row_seq", "cc_num", "amt"]
    transactions = read_table(spark, transactions_path, columns).select(*columns)
    model, history, policy_library = run_concurrently(
        spark,
        partial(StoredModelScorer.load, spark, model_path, stats_path),
        lambda: card_history(stage(deduplicate_transactions(transactions))),
        partial(open_policy_library, spark, policies_path, stop_words_path),
    )

    def build_cases(alerts: DataFrame) -> DataFrame:
        return investigate(stage(alerts), policy_library, history).select(
            "request_id", *CASE_COLUMNS
        )

    output = StreamOutput(spark, output_dir)
    answers_writer, answers = _build_answers_query(output, source, model, pace)
    alerts = answers.where("decision = 'alert'").select(
        "request_id", "cc_num", "category", "amt", "probability"
    )
    output.run(pace, answers_writer, output.batch_sink(alerts, {"cases": build_cases}))
    return output.appended("cases")
