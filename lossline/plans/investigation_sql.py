"""DuckDB SQL equivalents of the plans in :mod:`lossline.plans.investigation` that use no random sampling."""

from lossline.plans import shared_sql as sql

_IS_ALERTED = "trans_num IN (SELECT trans_num FROM score_log WHERE isfinite(score) AND score BETWEEN 0.3::DOUBLE AND 1)"
_HISTORY_SUMMARY = """coalesce(history_count || ' recent txns; median amt $' || round_even(history_median, 0)::BIGINT,
                       'no prior history available')"""
_RATIONALE = f"""
    printf('Fraud probability %.3f (%.0f%%). Card history: %s. ', round_even(probability * 1000, 0) / 1000,
           round_even(probability * 100, 0), {_HISTORY_SUMMARY})
    || CASE recommendation
       WHEN 'escalate' THEN 'Escalate under the policy section "' || top_heading || '".'
       WHEN 'request_info' THEN 'That is not enough to act on; confirm the purchase with the cardholder.'
       ELSE 'The risk is too low to hold the purchase.' END"""
_CASE_COLUMNS = f"history_count, history_median, citations, recommendation, confidence, {_RATIONALE} AS rationale"

TYPOLOGY_QUERIES = f"""
SELECT row_seq, {sql.typology_query("velocity_24h")} AS query_text FROM {sql.with_card_activity("card_transactions")}"""

ALERT_CARD_HISTORY = f"""
SELECT cc_num, n_alerted, n_transactions AS history_count, history_median, {_HISTORY_SUMMARY} AS summary
FROM (SELECT cc_num, count(*) AS n_alerted FROM {sql.TRANSACTIONS} WHERE {_IS_ALERTED} GROUP BY cc_num)
JOIN {sql.CARD_HISTORY} USING (cc_num)"""

PRIOR_CARD_HISTORY = f"""
SELECT alert.trans_num, alert.cc_num, count(earlier.row_seq) AS prior_count,
       median(earlier.amt) FILTER (isfinite(earlier.amt)) AS prior_median
FROM (SELECT * FROM {sql.TRANSACTIONS} WHERE {_IS_ALERTED}) alert
LEFT JOIN {sql.TRANSACTIONS} earlier ON earlier.cc_num = alert.cc_num
     AND (earlier.unix_time < alert.unix_time
          OR earlier.unix_time = alert.unix_time AND earlier.row_seq < alert.row_seq)
GROUP BY ALL"""

_TOP_RISK_TRANSACTIONS = f"""(
    SELECT t.*, risk_proxy FROM {sql.TRANSACTIONS} t
    JOIN (SELECT row_seq, log_amt + distance_km / 100 AS risk_proxy FROM {sql.with_row_features("card_transactions")})
         USING (row_seq)
    WHERE risk_proxy IS NOT NULL ORDER BY risk_proxy DESC, row_seq DESC LIMIT 5)"""
INVESTIGATION_REPORT = f"""
SELECT trans_num, risk_proxy, probability, {_CASE_COLUMNS} FROM {sql.with_recommendations(sql.score_without_history(_TOP_RISK_TRANSACTIONS))}"""

_LOGGED_ALERTS = f"""(
    SELECT score_id, trans_num, s.amt, score AS probability, cc_num, category
    FROM {sql.VALID_SCORES} s LEFT JOIN {sql.TRANSACTIONS} USING (trans_num) WHERE score >= 0.3::DOUBLE)"""
INVESTIGATE_ALERTS = f"""
SELECT score_id, coalesce(trans_num, 'unknown') AS transaction_id, {_CASE_COLUMNS} FROM {sql.with_recommendations(_LOGGED_ALERTS)}"""

_LABELLED_HOLDOUT = f"""(
    SELECT * FROM {sql.deduplicate_transactions("holdout_transactions")} WHERE is_fraud IN (0, 1) AND isfinite(amt))"""
_BOTH_SCORERS = f"""(
    SELECT cc_num, category, amt, is_fraud, unnest(['model', 'amount']) AS scorer,
           unnest([probability, least(0.99, amt / 1000)]) AS probability FROM {sql.score_without_history(_LABELLED_HOLDOUT)})"""
DISPOSITION_AGREEMENT = f"""
SELECT scorer, count(*) FILTER (recommendation = 'escalate') AS n_escalate,
       count(*) FILTER (recommendation = 'request_info') AS n_request_info,
       count(*) FILTER (recommendation = 'clear') AS n_clear,
       count(*) FILTER (recommendation = 'escalate' AND is_fraud = 1) AS tp, n_escalate - tp AS fp,
       count(*) FILTER (is_fraud = 1) - tp AS fn, count(*) - tp - fp - fn AS tn,
       (tp + tn) / count(*) AS agreement_rate, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_escalate,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_escalate,
       coalesce(2 * precision_escalate * recall_escalate / nullif(precision_escalate + recall_escalate, 0), 0)
           AS f1_escalate,
       avg(confidence) AS mean_confidence
FROM {sql.with_recommendations(_BOTH_SCORERS)} GROUP BY scorer"""
