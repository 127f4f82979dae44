"""Recurring production job that ingests a delivery into the transaction store and scores the new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lossline.jobs.ingest import read_transactions
from lossline.jobs.scoring import prediction_columns
from lossline.models.scorers import StoredModelScorer
from lossline.operators.features import (
    select_modelling_columns,
    with_incremental_features,
)
from lossline.operators.transactions import renumber_rows
from lossline.runtime.scratch import scratch_scope, stage, write_and_read
from lossline.settings import FILE_THRESHOLD
from lossline.sources.outputs import ADDED_SCORES, publishing, require_inputs
from lossline.sources.store import TransactionStore
from lossline.sources.tables import read_table


def package_model(
    spark: SparkSession, model_path: str, transactions_path: str, output_dir: str
) -> DataFrame:
    """Publish a tree model as ``boosted`` with precomputed ``category_stats``, matching the training output layout."""
    model = StoredModelScorer.load(spark, model_path, transactions_path)
    with publishing(spark, output_dir) as run_dir:
        model.trees.save(spark, f"{run_dir}/boosted")
        return write_and_read(
            model.stats.table.coalesce(1), f"{run_dir}/category_stats"
        )


def score_delivery(
    spark: SparkSession,
    delivery_path: str,
    model_dir: str,
    store_dir: str,
    *,
    origin: str = "delivery",
    threshold: float = FILE_THRESHOLD,
) -> DataFrame:
    """Append a delivery (a table or CSV files) to the store and score its new rows using the full card history.

    ``model_dir`` is the output of a training or model packaging job. New rows continue the store's ``row_seq``
    and are tagged with ``origin``. Rows and scores are committed atomically, so retries and reruns are
    idempotent. Returns the store's ``added_scores`` table, which holds all scores to date.
    """
    require_inputs(spark, delivery=delivery_path)
    model = StoredModelScorer.load(
        spark, f"{model_dir}/boosted", f"{model_dir}/category_stats"
    )
    store = TransactionStore.open(spark, store_dir)
    with scratch_scope(spark), publishing(spark, store_dir) as run_dir:
        delivery = read_transactions(spark, delivery_path, run_dir).withColumn(
            "origin", lit(origin)
        )
        delivery.where("trans_num IS NULL").write.parquet(f"{run_dir}/quarantine")
        new_df = select_modelling_columns(
            store.add(
                renumber_rows(stage(store.unseen(delivery)), store.next_row_seq),
                run_dir,
            )
        )
        scored_df = model.score_features(
            with_incremental_features(new_df, *store.history_of(new_df), model.stats)
        )
        base_columns = ["trans_num", "row_seq", "velocity_24h", "home_deviation_km"]
        scores = scored_df.selectExpr(
            *base_columns, *prediction_columns(threshold)
        ).withColumn("origin", lit(origin))
        scores.write.parquet(f"{run_dir}/{ADDED_SCORES}")
    return read_table(spark, f"{store_dir}/{ADDED_SCORES}")
