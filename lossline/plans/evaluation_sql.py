"""DuckDB SQL equivalents of the plans in :mod:`lossline.plans.evaluation`."""

from lossline.plans import shared_sql as sql
from lossline.plans.ingest_sql import INGEST_TRANSACTION_FILES, VALIDATE_UPLOAD_HEADERS
from lossline.plans.models_sql import FALLBACK_SCORES
from lossline.sources.schemas import LABELLED

_METRICS = """pr_auc, roc_auc, ks, brier, precision_at_k, recall_at_budget, threshold AS optimal_threshold,
              expected_loss, naive_loss, dollars_saved"""


def _metrics_sql(scored: str, by: str) -> str:
    return f"""{sql.ranking_metrics(scored, by)} JOIN {sql.metrics_at_budget(scored, by)} USING ({by})
               JOIN {sql.optimal_threshold(scored, by)} USING ({by}, n_rows)"""


EVALUATION_REPORT = f"""
SELECT model, n_rows, {_METRICS}, row_number() OVER (ORDER BY expected_loss, model) = 1 AS is_best
FROM {_metrics_sql(sql.USABLE_SCORES, "model")}"""

_BOTH_DATASETS = f"""(
    SELECT *, 'temporal_split' AS dataset FROM {sql.TRAIN_TEST_SPLIT} WHERE split = 'test'
    UNION ALL BY NAME SELECT *, 'external_holdout' AS dataset FROM {sql.deduplicate_transactions("holdout_transactions")})"""
_DATASET_SCORES = f"""(SELECT dataset, row_seq AS score_id, is_fraud, amt, probability AS score
                       FROM {sql.score_with_history(_BOTH_DATASETS, "dataset, cc_num")})"""
HOLDOUT_REPORT = f"""
WITH log AS MATERIALIZED {sql.filter_usable_scores(_DATASET_SCORES)},
measured AS (SELECT dataset, n_rows, n_frauds, n_frauds / n_rows AS fraud_rate, {_METRICS}
             FROM {_metrics_sql("log", "dataset")}),
frozen AS (SELECT log.dataset, {sql.loss_at("optimal_threshold")} AS loss_at_frozen_threshold
           FROM log, measured WHERE measured.dataset = 'temporal_split' GROUP BY ALL)
SELECT * FROM measured JOIN frozen USING (dataset)"""

_INGESTED_LINES = f"""(SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS row_seq
                   FROM ({INGEST_TRANSACTION_FILES}))"""
_LINE_SCORES = f"""(SELECT 'files' AS dataset, row_seq AS score_id, is_fraud, amt, probability AS score
                    FROM {sql.score_with_history("kept")})"""
HOLDOUT_FROM_FILES = f"""
WITH kept AS MATERIALIZED {_INGESTED_LINES}, log AS MATERIALIZED {sql.filter_usable_scores(_LINE_SCORES)},
accepted AS (SELECT count(*) AS n FROM {sql.accepted_lines(LABELLED)} WHERE trans_num || is_fraud IS NOT NULL),
files AS (SELECT sum(n_lines * is_valid::INTEGER)::BIGINT AS n_read, sum(n_lines)::BIGINT - n_read AS n_refused
          FROM ({VALIDATE_UPLOAD_HEADERS}) WHERE schema_name = 'labelled')
SELECT (SELECT count(*) FROM kept) AS n_kept, accepted.n - (SELECT count(*) FROM kept) AS n_repeated,
       n_read - accepted.n AS n_rejected, n_refused, n_rows, n_frauds, n_frauds / n_rows AS fraud_rate, {_METRICS}
FROM accepted, files, {_metrics_sql("log", "dataset")}"""

_RULE_SCORES = f"""(SELECT 'rule' AS model, is_fraud, amt, heuristic_score AS score
                    FROM {sql.TRAIN_TEST_SPLIT} JOIN ({FALLBACK_SCORES}) USING (row_seq) WHERE split = 'test')"""
RULE_THRESHOLD_SAVINGS = f"SELECT * EXCLUDE (model) FROM {sql.optimal_threshold(sql.filter_usable_scores(_RULE_SCORES), 'model')}"

COST_CURVE = f"SELECT * EXCLUDE (naive_loss, n_rows) FROM {sql.cost_curve(sql.USABLE_SCORES, 'model')}"

COST_CURVE_THINNED = f"""
SELECT model, point, threshold, loss FROM ({COST_CURVE})
QUALIFY point % greatest(1, count(*) OVER (PARTITION BY model) // 200) = 0"""

OPTIMAL_THRESHOLD = f"""
SELECT * EXCLUDE (n_rows) FROM {sql.optimal_threshold(sql.USABLE_SCORES, "model")}
JOIN (SELECT model, {sql.loss_at("0.5")} AS default_loss FROM {sql.USABLE_SCORES} GROUP BY model) USING (model)"""

COARSE_THRESHOLD = f"""
WITH grid AS (
    SELECT *, CASE WHEN grid_index = grid_size - 1 THEN 1 ELSE grid_index * (1 / (grid_size - 1)) END AS threshold
    FROM (SELECT grid_size, unnest(range(grid_size))::INTEGER AS grid_index FROM (VALUES (50), (200)) g(grid_size)))
SELECT model, grid_size, grid_index, threshold, {sql.loss_at("threshold")} AS expected_loss
FROM {sql.USABLE_SCORES}, grid GROUP BY model, grid_size, grid_index, threshold
QUALIFY row_number() OVER (PARTITION BY model, grid_size ORDER BY expected_loss, grid_index) = 1"""

_OPTIMA_BY_COST = " UNION ALL ".join(
    f"SELECT *, {cost} AS review_cost FROM {sql.optimal_threshold(sql.USABLE_SCORES, 'model', cost)}"
    for cost in (1, 3, 10, 30, 100)
)
REVIEW_COST_SENSITIVITY = f"""
SELECT model, review_cost, threshold, n_alerts, expected_loss, dollars_saved,
       row_number() OVER (PARTITION BY review_cost ORDER BY expected_loss, model) = 1 AS is_best
FROM ({_OPTIMA_BY_COST})"""

_SEGMENTED = f"""(
    SELECT s.*, coalesce(category, 'unknown') AS category, coalesce(gender, 'unknown') AS gender,
           coalesce(state, 'unknown') AS state
    FROM {sql.USABLE_SCORES} s LEFT JOIN {sql.TRANSACTIONS} USING (trans_num))"""

CATEGORY_THRESHOLDS = f"""
SELECT model, category, n_rows, threshold, expected_loss, loss_at_common
FROM {sql.optimal_threshold(_SEGMENTED, "model, category")}
JOIN (SELECT model, category, {sql.loss_at("threshold")} AS loss_at_common
      FROM {_SEGMENTED} JOIN {sql.optimal_threshold(sql.USABLE_SCORES, "model")} USING (model) GROUP BY ALL) USING (model, category)"""

RANKING_METRICS = f"SELECT * FROM {sql.ranking_metrics(sql.USABLE_SCORES, 'model')}"

_WITH_BUDGETS = f"(SELECT *, unnest([0.001, 0.005, 0.02, 0.1])::DECIMAL(4, 3) AS budget FROM {sql.USABLE_SCORES})"
PRECISION_RECALL_AT_BUDGET = (
    f"SELECT * FROM {sql.metrics_at_budget(_WITH_BUDGETS, 'model, budget', 'budget')}"
)

FLAG_ALERTS = """
SELECT score_id, model, trans_num,
       CASE WHEN isnan(score) THEN NULL WHEN score BETWEEN 0.5 AND 1 THEN 'alert'
            WHEN score BETWEEN 0 AND 0.5 THEN 'accept' END AS decision,
       (CASE WHEN decision IS NOT NULL AND is_fraud IN (0, 1) AND isfinite(amt)
             THEN CASE WHEN decision = 'accept' AND is_fraud = 1 THEN amt ELSE 0 END END)::DECIMAL(18, 2)
           AS residual_loss
FROM score_log"""

ALERT_SUMMARY = f"""
SELECT model, threshold, count(*) AS n_rows, count(*) FILTER (flagged) AS n_flagged,
       coalesce(sum(dollars) FILTER (flagged), 0)::DECIMAL(18, 2) AS dollars_flagged,
       count(*) FILTER (flagged AND is_fraud = 1) AS tp, count(*) FILTER (flagged AND is_fraud = 0) AS fp,
       count(*) FILTER (NOT flagged AND is_fraud = 1) AS fn,
       tp / greatest(tp + fp, 1) AS alert_precision, tp / greatest(tp + fn, 1) AS alert_recall,
       (3 * n_flagged + coalesce(sum(dollars) FILTER (NOT flagged AND is_fraud = 1), 0))::DECIMAL(18, 2)
           AS expected_loss
FROM (SELECT *, score >= threshold::DOUBLE AS flagged
      FROM {sql.VALID_SCORES}, (SELECT unnest([0.3, 0.5])::DECIMAL(4, 3) AS threshold))
GROUP BY model, threshold"""

SEGMENT_ALERT_SUMMARY = f"""
SELECT model, dimension, segment, count(*) AS n_rows, count(*) FILTER (alerts) AS n_alerts,
       count(*) FILTER (is_fraud = 1) AS n_frauds, n_alerts / n_rows AS alert_rate,
       count(*) FILTER (alerts AND is_fraud = 0) / greatest(n_rows - n_frauds, 1) AS false_alarm_rate,
       count(*) FILTER (alerts AND is_fraud = 1) / greatest(n_frauds, 1) AS alert_recall
FROM (SELECT *, score >= 0.3::DOUBLE AS alerts, unnest(['category', 'gender', 'state']) AS dimension,
             unnest([category, gender, state]) AS segment FROM {_SEGMENTED})
GROUP BY model, dimension, segment"""

TOP_SCORED = f"""
SELECT model, place::INTEGER AS place, score_id, trans_num, category, s.amt, s.is_fraud, score,
       score >= 0.3::DOUBLE AS flagged
FROM {sql.rank_by_score(sql.VALID_SCORES, "model")} s LEFT JOIN {sql.TRANSACTIONS} USING (trans_num) WHERE place <= 20"""

BUDGET_REVIEW_QUEUE = f"""
SELECT model, day_no, place, k, score_id, trans_num, score
FROM {sql.rank_by_score(sql.VALID_SCORES, "model, day_no")} WHERE place <= k"""
