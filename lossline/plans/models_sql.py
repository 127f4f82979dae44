"""DuckDB SQL equivalents of the plans in :mod:`lossline.plans.models` that require no training."""

from lossline.plans import shared_sql as sql
from lossline.sources.schemas import UNLABELLED

BATCH_SCORE = f"""
SELECT row_seq, trans_num, margin, probability AS fraud_probability, probability >= 0.3::DOUBLE AS flagged
FROM {sql.score_with_history("holdout_transactions")}"""

SCORE_UPLOADED_FILES = f"""
SELECT file_name, line_no, trans_num, amt, is_fraud, probability AS fraud_probability,
       probability >= 0.3::DOUBLE AS flagged
FROM {sql.score_with_history(sql.accepted_lines(UNLABELLED), "file_name, cc_num", "line_no")}"""

UPLOADED_FILE_ALERTS = f"""
SELECT file_name, count(*) AS n_rows, count(*) FILTER (flagged) AS n_flagged,
       coalesce(sum(amt::DECIMAL(18, 2)) FILTER (flagged), 0)::DECIMAL(18, 2) AS dollars_flagged,
       count(*) FILTER (flagged AND is_fraud = 1) AS tp, count(*) FILTER (flagged AND is_fraud = 0) AS fp,
       count(*) FILTER (NOT flagged AND is_fraud = 1) AS fn
FROM ({SCORE_UPLOADED_FILES}) GROUP BY file_name"""

FALLBACK_SCORES = """
SELECT row_seq, least(greatest(a / 2000 + 0.15::DOUBLE * night, 0.01), 0.99) AS heuristic_score,
       least(a / 1000, 0.99) AS amount_score
FROM (SELECT row_seq, CASE WHEN isfinite(amt) THEN amt ELSE 0 END AS a,
             (coalesce(hour(trans_date_trans_time), 12) NOT BETWEEN 6 AND 21)::INTEGER AS night
      FROM card_transactions)"""

MINMAX_SCORES = f"""
SELECT score_id, model,
       (score - min(score) OVER own) / coalesce(nullif(max(score) OVER own - min(score) OVER own, 0), 1) AS scaled_score
FROM {sql.VALID_SCORES} WINDOW own AS (PARTITION BY model)"""

_HOLDOUT = sql.deduplicate_transactions("holdout_transactions")
_DECISION = "CASE WHEN probability >= 0.5 THEN 'alert' ELSE 'accept' END"
_LOSS = """coalesce(sum(CASE WHEN {0}_decision = 'alert' THEN 3 ELSE is_fraud * try_cast(amt AS DECIMAL(18, 2)) END)
                    FILTER (is_fraud IN (0, 1) AND isfinite(amt)), 0)::DECIMAL(18, 2) AS {0}_loss"""
SERVING_SKEW_REPORT = f"""
SELECT batch_decision, online_decision, count(row_seq) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_frauds,
       avg(online - batch) AS mean_shift, max(abs(online - batch)) AS max_shift,
       {_LOSS.format("batch")}, {_LOSS.format("online")}
FROM (SELECT row_seq, is_fraud, amt, probability AS batch, {_DECISION} AS batch_decision
      FROM {sql.score_with_history(_HOLDOUT)})
JOIN (SELECT row_seq, probability AS online, {_DECISION} AS online_decision FROM {sql.score_without_history(_HOLDOUT)})
     USING (row_seq)
RIGHT JOIN (FROM unnest(['accept', 'alert']) b(batch_decision), unnest(['accept', 'alert']) o(online_decision))
     USING (batch_decision, online_decision)
GROUP BY ALL"""
