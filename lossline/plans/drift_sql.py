"""DuckDB SQL reference queries for :mod:`lossline.plans.drift`."""

from collections.abc import Sequence

from lossline.plans import shared_sql as sql
from lossline.plans.evaluation_sql import COARSE_THRESHOLD, RANKING_METRICS
from lossline.settings import NUMERIC_FEATURES
from lossline.sources.schemas import MASKED_COMPONENTS


def _finite_amounts_sql(table: str) -> str:
    return f"(SELECT 'amt' AS feature, amt AS value FROM {table} WHERE isfinite(amt))"


AMOUNT_PSI_BINS = f"""
SELECT bin_no, upper_edge, n_base, n_live, contribution, sum(contribution) OVER () AS psi
FROM {sql.psi_bins(_finite_amounts_sql("card_transactions"), _finite_amounts_sql("holdout_transactions"), "feature")}"""


def _feature_psi_sql(table: str, features: Sequence[str]) -> str:
    value_exprs = ", ".join(f"{name}::DOUBLE" for name in features)
    baseline, live = (
        f"(SELECT * FROM pairs WHERE split = '{split}' AND isfinite(value))"
        for split in ("train", "test")
    )
    return f"""
WITH pairs AS MATERIALIZED (
    SELECT split, unnest({list(features)}) AS feature, unnest([{value_exprs}]) AS value FROM {table}),
sizes AS (
    SELECT feature, count(*) FILTER (split = 'train' AND isfinite(value)) AS n_base,
           count(*) FILTER (split = 'test' AND isfinite(value)) AS n_live FROM pairs GROUP BY feature)
SELECT *, (row_number() OVER (ORDER BY psi DESC NULLS LAST, list_position({list(features)}, feature)))::INTEGER AS place
FROM sizes LEFT JOIN {sql.psi(baseline, live, "feature")} USING (feature)"""


FEATURE_PSI = _feature_psi_sql(sql.SPLIT_FEATURES, NUMERIC_FEATURES)

_MASKED_SPLITS = """(
    SELECT *, CASE WHEN row_number() OVER (ORDER BY row_seq) <= floor(count(*) OVER () * 0.7::DOUBLE)
                   THEN 'train' ELSE 'test' END AS split FROM masked_transactions)"""
MASKED_FEATURE_PSI = f"""
SELECT * EXCLUDE (place) FROM ({_feature_psi_sql(_MASKED_SPLITS, (*MASKED_COMPONENTS, "amount"))})"""

SCORE_PSI = f"""
SELECT model, (SELECT count(*) FROM {sql.BASELINE_VALUES} b WHERE b.model = logged.model) AS n_base,
       n_live, psi, severity
FROM (SELECT model, count(*) AS n_live FROM {sql.LOGGED_VALUES} GROUP BY model) logged
LEFT JOIN {sql.psi(sql.BASELINE_VALUES, sql.LOGGED_VALUES, "model")} USING (model)"""

ROLLING_PERFORMANCE = f"""
WITH windowed AS {sql.assign_time_windows(6)}
SELECT model, window_no, n_rows, first_time, last_time, CASE WHEN n_frauds < n_rows THEN pr_auc END AS pr_auc,
       expected_loss, recall_at_budget
FROM (SELECT model, window_no, min(unix_time) AS first_time, max(unix_time) AS last_time,
             {sql.loss_at("0.5")} AS expected_loss FROM windowed GROUP BY ALL)
JOIN {sql.ranking_metrics("windowed", "model, window_no")} USING (model, window_no)
JOIN {sql.metrics_at_budget("windowed", "model, window_no")} USING (model, window_no)
WHERE n_rows >= 2"""

DEGRADATION_ALERTS = f"""
SELECT model, window_no, 'performance_degradation' AS alert_type, w.pr_auc, overall.pr_auc AS baseline_pr_auc,
       printf('Average precision fell to %.3f in window %d, against %.3f overall.', w.pr_auc, window_no, overall.pr_auc)
           AS message
FROM ({ROLLING_PERFORMANCE}) w JOIN ({RANKING_METRICS}) overall USING (model)
WHERE w.pr_auc < 0.8::DOUBLE * overall.pr_auc"""

DRIFT_REPORT = f"""
WITH coarse AS ({COARSE_THRESHOLD}),
chosen AS (
    SELECT model, threshold, pr_auc AS overall FROM coarse JOIN ({RANKING_METRICS}) USING (model)
    WHERE grid_size = 200
      AND model = (SELECT model FROM coarse WHERE grid_size = 50 ORDER BY expected_loss, model LIMIT 1)),
losses AS (
    SELECT model, window_no, overall, {sql.loss_at("threshold")} AS loss
    FROM {sql.assign_time_windows(6)} JOIN chosen USING (model) GROUP BY ALL),
findings AS (
    SELECT 'feature' AS kind, feature AS item, psi AS metric, 'psi_' || nullif(severity, 'stable') AS alert
    FROM ({FEATURE_PSI})
    UNION ALL
    SELECT 'score', 'score', psi, 'score_psi_' || nullif(severity, 'stable')
    FROM ({SCORE_PSI}) JOIN chosen USING (model)
    UNION ALL SELECT 'baseline', 'pr_auc', overall, NULL FROM chosen
    UNION ALL BY NAME
    SELECT 'window' AS kind, window_no::VARCHAR AS item, pr_auc AS metric, n_rows, recall_at_budget, loss,
           CASE WHEN pr_auc < 0.8::DOUBLE * overall THEN 'performance_degradation' END AS alert
    FROM ({ROLLING_PERFORMANCE}) JOIN losses USING (model, window_no))
SELECT kind, item, model, threshold, metric, n_rows, recall_at_budget, loss AS expected_loss, alert
FROM findings, chosen"""
