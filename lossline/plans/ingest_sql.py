"""DuckDB SQL equivalents of the plans in :mod:`lossline.plans.ingest`."""

from lossline.plans import shared_sql as sql
from lossline.sources.schemas import LABELLED, REQUEST_BODY, UNLABELLED

INGEST_TRANSACTION_FILES = f"""
SELECT trans_num, * EXCLUDE (trans_num) FROM {sql.accepted_lines(LABELLED)}
WHERE trans_num IS NOT NULL AND is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY file_name, line_no) = 1"""

VALIDATE_UPLOAD_HEADERS = f"""
SELECT file_name, schema_name,
       coalesce(array_to_string([name FOR name IN required IF NOT list_contains(header, name)], ','), '')
           AS missing_columns,
       missing_columns = '' AS is_valid, n_lines
FROM (SELECT file_name, header, count(*) - 1 AS n_lines FROM {sql.UPLOADS} GROUP BY ALL),
     (VALUES ('labelled', {list(LABELLED)}), ('unlabelled', {list(UNLABELLED)})) layouts(schema_name, required)"""

_FIELDS_IF_VALID = ", ".join(
    f"CASE WHEN status = 'ok' THEN {name} END AS {name}" for name in REQUEST_BODY
)
PARSE_SCORE_REQUESTS = (
    f"SELECT request_id, status, {_FIELDS_IF_VALID} FROM {sql.REQUESTS}"
)

DEDUPE_TRANSACTIONS = f"""
SELECT trans_num, row_seq, cc_num, category, amt, unix_time, is_fraud, n_copies FROM {sql.TRANSACTIONS}"""

MERGE_TRANSACTION_DELIVERY = """
SELECT trans_num, origin, row_seq, cc_num, amt, unix_time, is_fraud
FROM (SELECT *, 'stored' AS origin FROM card_transactions UNION ALL SELECT *, 'delivery' FROM holdout_transactions)
WHERE trans_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY origin = 'delivery', row_seq) = 1"""

TEMPORAL_SPLIT = f"SELECT row_seq, trans_num, unix_time, time_rank, split FROM {sql.TRAIN_TEST_SPLIT}"

DATASET_PROFILE = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS dataset, (SELECT count(*) FROM {table}) AS n_raw, count(*) AS n_rows,
       count(DISTINCT cc_num) AS n_cards, count(*) FILTER (is_fraud IN (0, 1)) AS n_labelled,
       count(*) FILTER (is_fraud = 1) AS n_frauds, n_frauds / nullif(n_labelled, 0) AS fraud_rate,
       min(trans_date_trans_time) AS first_time, max(trans_date_trans_time) AS last_time
FROM {sql.deduplicate_transactions(table)}"""
    for table in ("card_transactions", "holdout_transactions")
)
