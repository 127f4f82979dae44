"""DuckDB batch queries that reproduce the final results of :mod:`lossline.plans.streams` from the full input."""

from lossline.plans import shared_sql as sql

STREAM_SCORE_REQUESTS = f"""
SELECT request_id, CASE WHEN r.status = 'ok' THEN 'scored' ELSE 'rejected' END AS status, probability,
       CASE WHEN probability >= r.threshold THEN 'alert' WHEN probability < r.threshold THEN 'accept' END AS decision,
       r.threshold
FROM {sql.REQUESTS} r LEFT JOIN {sql.score_without_history(sql.VALID_REQUESTS)} USING (request_id)"""

_ALERTS = f"(SELECT * FROM {sql.score_without_history(sql.VALID_REQUESTS)} WHERE probability >= threshold)"
STREAM_INVESTIGATIONS = f"""
SELECT request_id, probability, history_count, history_median, citations, recommendation
FROM {sql.with_recommendations(_ALERTS)}"""

STREAM_CARD_FEATURES = f"""
WITH timed AS (SELECT *, epoch_us(received_at) > (unix_time::HUGEINT + 3600) * 1000000 AS is_late
               FROM {sql.VALID_REQUESTS})
SELECT request_id, cc_num, is_late, velocity_24h, home_deviation_km
FROM {sql.with_card_activity("(SELECT * FROM timed WHERE NOT is_late)")}
UNION ALL SELECT request_id, cc_num, is_late, NULL, NULL FROM timed WHERE is_late"""

STREAM_INGEST_TRANSACTIONS = f"""
SELECT trans_num, row_seq, cc_num, amt, unix_time, is_fraud, n_copies FROM {sql.TRANSACTIONS}"""

STREAM_DAILY_ALERTS = f"""
SELECT model, day_no, count(*) AS n_rows, count(*) FILTER (score >= 0.5) AS n_alerts,
       count(*) FILTER (score >= 0.5 AND is_fraud = 1) AS frauds_caught,
       coalesce(sum(dollars) FILTER (score >= 0.5), 0)::DECIMAL(18, 2) AS dollars_flagged,
       (3 * n_alerts + coalesce(sum(dollars) FILTER (score < 0.5 AND is_fraud = 1), 0))::DECIMAL(18, 2) AS expected_loss
FROM {sql.VALID_SCORES} GROUP BY model, day_no"""

STREAM_THRESHOLD_REFRESH = f"""
WITH daily AS (
    SELECT model, floor(unix_time / 86400)::BIGINT AS day_no, threshold, count(*) AS n,
           {sql.loss_at("threshold")} AS loss
    FROM {sql.USABLE_SCORES}, (SELECT CASE WHEN i = 199 THEN 1 ELSE i * (1 / 199) END AS threshold FROM range(200) grid(i))
    GROUP BY ALL)
SELECT * FROM (
    SELECT model, day_no, (sum(n) OVER to_date)::BIGINT AS n_rows, threshold,
           (sum(loss) OVER to_date)::DECIMAL(18, 2) AS expected_loss
    FROM daily WINDOW to_date AS (PARTITION BY model, threshold ORDER BY day_no))
QUALIFY row_number() OVER (PARTITION BY model, day_no ORDER BY expected_loss, threshold) = 1"""

STREAM_SCORE_DRIFT = f"""
SELECT * FROM (SELECT model, day_no, count(*) AS n_live FROM {sql.LOGGED_VALUES} GROUP BY ALL)
LEFT JOIN {sql.psi(sql.BASELINE_VALUES, sql.LOGGED_VALUES, "model", "model, day_no")} USING (model, day_no)"""
