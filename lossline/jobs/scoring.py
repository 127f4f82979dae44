"""Jobs that score tables and uploaded files with a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lossline.models.scorers import (
    HEURISTIC_RULE,
    Scorer,
    StoredModelScorer,
    load_scorer,
)
from lossline.operators.alerts import alert_summary
from lossline.operators.features import FEATURE_INPUTS
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import write_and_read
from lossline.settings import FILE_THRESHOLD
from lossline.sources import schemas
from lossline.sources.headed_csv import ParsedFiles, write_csv
from lossline.sources.outputs import publishing, write_report
from lossline.sources.tables import read_table
from lossline.sources.text_files import read_csv_lines


def prediction_columns(threshold: float) -> list[str]:
    return [
        "probability AS fraud_probability",
        f"probability >= {threshold!r}D AS flagged",
    ]


def parse_uploads(spark: SparkSession, input_path: str) -> ParsedFiles:
    return ParsedFiles.parse(
        read_csv_lines(spark, input_path), schemas.UNLABELLED, {"is_fraud": "int"}
    )


def score_uploads(parsed: ParsedFiles, scorer: Scorer) -> DataFrame:
    """Score the accepted lines, computing card history separately for each file."""
    return scorer.score(
        parsed.accepted_lines().withColumn("row_seq", col("line_no")), by=["file_name"]
    )


def score_table(
    spark: SparkSession,
    transactions_path: str,
    model_path: str,
    stats_path: str,
    output_dir: str,
    *,
    threshold: float = FILE_THRESHOLD,
) -> DataFrame:
    """Score every row of a labelled or unlabelled transaction table and publish the ``scores`` table."""
    transactions = read_table(spark, transactions_path, schemas.UNLABELLED_TRANSACTIONS)
    model = StoredModelScorer.load(spark, model_path, stats_path)
    scored = model.score(
        transactions.selectExpr("row_seq", "trans_num", *FEATURE_INPUTS)
    )
    with publishing(spark, output_dir) as publish_dir:
        scores = scored.selectExpr(
            "row_seq",
            "trans_num",
            "unix_time",
            "amt",
            "margin",
            *prediction_columns(threshold),
        )
        return write_and_read(scores, f"{publish_dir}/scores")


def score_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    model_path: str | None = None,
    stats_path: str | None = None,
    threshold: float = FILE_THRESHOLD,
) -> DataFrame:
    """Validate labelled or unlabelled CSV uploads and score each file's accepted lines independently.

    Falls back to the amount-and-night heuristic if no stored model is given; the ``scorer`` column records which was
    used. Publishes ``scores``, ``export`` (the scores as CSV, with every named input column), ``summary`` (alerts per
    file), ``refused_files`` and ``rejected_lines``.
    """
    parsed, scorer = run_concurrently(
        spark,
        lambda: parse_uploads(spark, input_path),
        lambda: load_scorer(spark, model_path, stats_path, HEURISTIC_RULE),
    )
    lines = parsed.accepted_lines()
    scored = score_uploads(parsed, scorer)
    predictions = scored.selectExpr(
        *lines.columns, *prediction_columns(threshold)
    ).withColumn("scorer", lit(scorer.name))
    with publishing(spark, output_dir) as publish_dir:
        scores = write_and_read(predictions, f"{publish_dir}/scores")
        summary = alert_summary(
            scores.withColumnRenamed("fraud_probability", "score"),
            [threshold],
            ["file_name"],
        )
        run_concurrently(
            spark,
            lambda: write_csv(
                parsed.with_other_columns(scores), f"{publish_dir}/export"
            ),
            lambda: summary.write.parquet(f"{publish_dir}/summary"),
            lambda: parsed.write_faults(publish_dir),
        )
        write_report(
            spark, publish_dir, {"scorer": scorer.name, "threshold": threshold}
        )
    return scores
