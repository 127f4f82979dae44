"""Job that turns uploaded files into cases for analyst review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lossline.jobs.indexing import load_policy_library
from lossline.jobs.scoring import parse_uploads, score_uploads
from lossline.models.scorers import StoredModelScorer
from lossline.models.shapley import with_reasons
from lossline.operators.card_history import card_history
from lossline.operators.drafting import DrafterLoader
from lossline.operators.embedding import Embedder
from lossline.operators.investigation import CASE_COLUMNS, investigate, typology_query
from lossline.operators.transactions import deduplicate_transactions
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.scratch import stage, write_and_read
from lossline.settings import FILE_THRESHOLD
from lossline.sources.outputs import publishing, require_inputs
from lossline.sources.tables import read_table

LINE_DETAIL_COLUMNS = (
    "file_name",
    "line_no",
    "trans_num",
    "velocity_24h",
    "reasons",
    "other_contribution",
    "base_value",
)
HISTORY_COLUMNS = ("trans_num", "row_seq", "cc_num", "amt")


def triage_files(
    spark: SparkSession,
    input_path: str,
    transactions_path: str,
    model_path: str,
    stats_path: str,
    index_dir: str,
    output_dir: str,
    *,
    threshold: float = FILE_THRESHOLD,
    embedder: Embedder | None = None,
    drafter: DrafterLoader | None = None,
) -> DataFrame:
    """Score uploaded CSV files and open a case for every flagged line, with reasons, history and policy citations.

    Velocity is computed per file, and a high velocity changes the query used to search the stored policy index. Card
    history comes from the stored transactions. Publishes ``cases``, ``refused_files`` and ``rejected_lines``.
    """
    require_inputs(
        spark,
        uploaded_files=input_path,
        transactions=transactions_path,
        stored_model=model_path,
    )
    parsed, model, policy_library = run_concurrently(
        spark,
        lambda: parse_uploads(spark, input_path),
        lambda: StoredModelScorer.load(spark, model_path, stats_path),
        lambda: load_policy_library(spark, index_dir, embedder),
    )
    flagged = with_reasons(
        score_uploads(parsed, model).where(col("probability") >= threshold), model.trees
    )
    alerts, transactions = run_concurrently(
        spark,
        lambda: stage(
            flagged.select(
                *LINE_DETAIL_COLUMNS, "cc_num", "category", "amt", "probability"
            )
        ),
        lambda: stage(
            deduplicate_transactions(
                read_table(spark, transactions_path, HISTORY_COLUMNS).select(
                    *HISTORY_COLUMNS
                )
            )
        ),
    )
    investigated = investigate(
        alerts, policy_library, card_history(transactions, alerts), drafter
    )
    cases = investigated.select(
        *LINE_DETAIL_COLUMNS,
        typology_query("velocity_24h").alias("query_text"),
        *CASE_COLUMNS,
    )
    with publishing(spark, output_dir) as publish_dir:
        parsed.write_faults(publish_dir)
        return write_and_read(cases, f"{publish_dir}/cases")
