"""Tests for multi-step jobs: deliveries, triage, revalidation and reports built on other queries."""

from __future__ import annotations

import numpy as np
import pytest

from lossline.jobs.deliveries import package_model, score_delivery
from lossline.jobs.retriever_review import review_retrievers
from lossline.jobs.revalidation import challenge_model
from lossline.plans import ingest_sql, investigation, models
from lossline.plans import shared_sql as sql
from lossline.sources import schemas
from lossline.sources.outputs import read_report
from lossline.sources.tables import read_table, table_paths
from tests.helpers import (
    assert_same_result,
    column,
    crash_on_completion,
    stored,
    transactions,
)

RULE = """CASE WHEN probability >= 0.8::DOUBLE AND n_hits > 0 THEN 'escalate'
               WHEN probability >= 0.4::DOUBLE THEN 'request_info' ELSE 'clear' END"""


def test_each_delivery_is_scored_against_point_in_time_history(spark, data_dir, duck):
    uploads_sql = f"""SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS row_seq
                  FROM ({ingest_sql.INGEST_TRANSACTION_FILES})"""
    sources = [
        sql.TRANSACTIONS,
        sql.deduplicate_transactions("holdout_transactions"),
        f"({uploads_sql})",
    ]
    deliveries_sql = " UNION ALL BY NAME ".join(
        f"SELECT *, {n} AS delivery FROM {source}" for n, source in enumerate(sources)
    )
    scored_sql = " UNION ALL ".join(
        f"""SELECT trans_num, delivery, velocity_24h, home_deviation_km, probability AS fraud_probability,
                   probability >= 0.3::DOUBLE AS flagged, row_seq
            FROM {sql.score_with_history(f"(FROM store WHERE delivery <= {n})", ties="delivery, row_seq")}
            WHERE delivery = {n}"""
        for n in (1, 2)
    )
    expected = duck.sql(f"""
        WITH store AS MATERIALIZED (FROM ({deliveries_sql}) QUALIFY delivery = min(delivery) OVER (PARTITION BY trans_num))
        SELECT * EXCLUDE (row_seq) FROM ({scored_sql}) ORDER BY delivery, row_seq""")
    actual_df = models.incremental_delivery_run(spark, data_dir)
    assert_same_result(actual_df.drop("store_seq"), expected)
    ordered_trans_nums = column(
        actual_df.dropDuplicates(["store_seq"]), "trans_num", "store_seq"
    )
    assert ordered_trans_nums == [row[0] for row in expected.fetchall()]


def test_score_delivery_is_idempotent_after_crash_or_rerun(
    spark, data_dir, tmp_path, monkeypatch
):
    model_path = f"{tmp_path}/model"
    store_path = f"{tmp_path}/store"
    package_model(
        spark, *table_paths(data_dir, "model_trees", "card_transactions"), model_path
    )
    delivery_path = stored(
        transactions(spark, [{}, {}, {"trans_num": "t0"}, {"trans_num": None}]),
        tmp_path / "delivery",
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_on_completion(patch, after_marking=False)
        score_delivery(spark, delivery_path, model_path, store_path)
    for _ in range(2):
        scores_df = score_delivery(spark, delivery_path, model_path, store_path).select(
            "trans_num", "row_seq", "velocity_24h"
        )
        assert sorted(scores_df.collect()) == [("t0", 0, 0), ("t1", 1, 1)]
    assert (
        read_table(spark, store_path).count(),
        read_table(spark, f"{store_path}/quarantine").count(),
    ) == (2, 1)


def test_triage_creates_case_with_velocity_for_each_flagged_line(spark, data_dir, duck):
    scored_sql = sql.score_with_history(
        sql.accepted_lines(schemas.UNLABELLED), "file_name, cc_num", "line_no"
    )
    citations_sql = sql.with_citations(
        f"(FROM {scored_sql} WHERE probability >= 0.3::DOUBLE)",
        sql.typology_query("velocity_24h"),
    )
    expected = duck.sql(f"""
        SELECT file_name, line_no, trans_num, probability AS fraud_probability, velocity_24h,
               coalesce(n_transactions, 0) AS history_count, history_median, question AS query_text, citations,
               {RULE} AS recommendation
        FROM {citations_sql} LEFT JOIN {sql.CARD_HISTORY} USING (cc_num)""")
    cases_df = investigation.triage_uploaded_files(spark, data_dir)
    assert_same_result(cases_df.drop("reasons", "confidence", "rationale"), expected)
    assert {
        len(set(reasons.split(", "))) for reasons in column(cases_df, "reasons")
    } == {5}


def test_both_retrievers_cover_full_labelled_test_split(spark, data_dir, duck):
    scored_sql = sql.score_without_history(
        f"(FROM {sql.TRAIN_TEST_SPLIT} WHERE split = 'test' AND is_fraud IN (0, 1) AND isfinite(amt))"
    )
    expected = duck.sql(f"""
        SELECT row_seq, is_fraud, probability, question AS query_text, citations AS term_citations,
               {RULE} AS term_recommendation, (term_recommendation = 'escalate') = (is_fraud = 1) AS term_agreed,
               false AS fell_back
        FROM {sql.with_citations(scored_sql, sql.typology_query())}""")
    review_df = investigation.retriever_review_report(spark, data_dir)
    assert_same_result(
        review_df.drop("vector_citations", "vector_recommendation", "vector_agreed"),
        expected,
    )
    assert review_df.where("vector_citations = 'none'").isEmpty()
    assert not review_df.where("vector_citations != term_citations").isEmpty()


def test_embedder_load_failure_falls_back_to_term_search_and_is_reported(
    spark, data_dir, tmp_path
):
    transactions_table = "card_transactions"
    input_paths = table_paths(
        data_dir,
        transactions_table,
        "model_trees",
        transactions_table,
        "policy_documents",
        "stop_words",
    )
    review_pdf = review_retrievers(
        spark, *input_paths, str(tmp_path), embedder=lambda: 1 / 0
    ).toPandas()
    report = read_report(spark, str(tmp_path))
    assert review_pdf.fell_back.sum() == report["n_fell_back"] == len(review_pdf)
    assert review_pdf.vector_citations.equals(review_pdf.term_citations)
    assert report["retrievers"]["vector"]["agreement_rate"] == pytest.approx(
        review_pdf.term_agreed.mean()
    )
