"""Shared DuckDB SQL fragments. Table-valued fragments are parenthesized for use as subqueries."""

from __future__ import annotations

from lossline.settings import NUMERIC_FEATURES, CATEGORICAL_FEATURES
from lossline.sources.schemas import LABELLED, REQUEST_BODY


def deduplicate_transactions(table: str) -> str:
    return f"""(SELECT *, count(*) OVER (PARTITION BY trans_num) AS n_copies FROM {table}
                WHERE trans_num IS NOT NULL QUALIFY row_seq = min(row_seq) OVER (PARTITION BY trans_num))"""


TRANSACTIONS = deduplicate_transactions("card_transactions")
TRAIN_TEST_SPLIT = f"""(
    SELECT *, row_number() OVER (ORDER BY unix_time, row_seq) - 1 AS time_rank,
           CASE WHEN time_rank < floor(count(*) OVER () * 0.7::DOUBLE) THEN 'train' ELSE 'test' END AS split
    FROM {TRANSACTIONS} WHERE unix_time IS NOT NULL)"""


def try_cast(expr: str, type_name: str) -> str:
    """Build SQL that casts the string ``expr`` to the given Spark type, yielding null if it cannot be parsed."""
    return {
        "string": expr,
        "int": f"CASE WHEN {expr} IN ('0', '1') THEN {expr}::INTEGER END",
        "bigint": rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+(\.0*)?') THEN try_cast({expr} AS BIGINT) END",
        "double": f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END",
        "date": f"try_strptime({expr}, '%Y-%m-%d')::DATE",
        "timestamp_ntz": f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')",
    }[type_name]


def _extract_request_field(name: str, type_name: str) -> str:
    value = try_cast(f"(doc ->> '{name}')", type_name)
    return (
        f"CASE WHEN json_type(doc, '{name}') = 'VARCHAR' THEN {value} END"
        if type_name == "string"
        else value
    )


_REQUEST_FIELDS = ", ".join(
    f"{_extract_request_field(name, dtype)} AS {name}"
    for name, dtype in REQUEST_BODY.items()
)
_ANY_MISSING = " OR ".join(
    f"coalesce(json_type(doc, '{name}'), 'NULL') = 'NULL'" for name in REQUEST_BODY
)
_ANY_MISTYPED = " OR ".join(f"{name} IS NULL" for name in REQUEST_BODY)
REQUESTS = f"""(
    SELECT request_id, request_id AS row_seq, received_at, {_REQUEST_FIELDS},
           CASE WHEN isfinite(threshold) THEN threshold ELSE 0.5 END AS threshold,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN {_ANY_MISSING} THEN 'missing' WHEN {_ANY_MISTYPED} THEN 'mistyped' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM score_requests))"""
VALID_REQUESTS = f"(SELECT * FROM {REQUESTS} WHERE status = 'ok')"

UPLOADS = """(
    SELECT *, line_no = min(line_no) OVER file AS is_header, arg_min(fields, line_no) OVER file AS header
    FROM (SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                     FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
          FROM upload_lines)
    WINDOW file AS (PARTITION BY file_name))"""


def accepted_lines(required_schema: dict[str, str]) -> str:
    """Build SQL for typed CSV rows whose file has all required columns and whose required values parse or are empty."""
    raw_fields = {
        name: f"nullif(fields[list_position(header, '{name}')], '')"
        for name in [*required_schema, "is_fraud"]
    }
    typed_columns = ", ".join(
        f"{try_cast(expr, LABELLED[name])} AS {name}"
        for name, expr in raw_fields.items()
    )
    is_valid = " AND ".join(
        f"({raw_fields[name]} IS NULL OR {name} IS NOT NULL)"
        for name in required_schema
    )
    return f"""(SELECT file_name, line_no, {typed_columns} FROM {UPLOADS}
        WHERE NOT is_header AND list_has_all(header, {list(required_schema)}) AND len(fields) = len(header) AND {is_valid})"""


def distance_to_merchant(lat: str, long: str) -> str:
    """Build SQL for the haversine distance in kilometres from the given coordinates to the merchant."""
    return f"""CASE WHEN isfinite({lat} + {long} + merch_lat + merch_long) THEN 2 * 6371 * asin(sqrt(least(1,
        sin(radians(merch_lat - {lat}) / 2) ** 2
        + cos(radians({lat})) * cos(radians(merch_lat)) * sin(radians(merch_long - {long}) / 2) ** 2))) END"""


def with_row_features(table: str) -> str:
    return f"""(
    SELECT *, {distance_to_merchant("lat", "long")} AS distance_km,
           hour(trans_date_trans_time)::INTEGER AS hour, (isodow(trans_date_trans_time) - 1)::INTEGER AS day_of_week,
           (hour < 6 OR hour >= 22)::INTEGER AS is_night,
           round((trans_date_trans_time::DATE - dob) / 365.25::DOUBLE, 1) AS age,
           CASE WHEN isfinite(amt) AND amt > -1 THEN ln(1 + amt) END AS log_amt,
           CASE WHEN city_pop > -1 THEN ln(1 + city_pop) END AS city_pop_log
    FROM {table})"""


def with_card_activity(
    table: str, card_key: str = "cc_num", ties: str = "row_seq"
) -> str:
    return f"""(
    SELECT *, CASE WHEN placed THEN {distance_to_merchant("centre_lat", "centre_long")} END AS home_deviation_km FROM (
        SELECT *,
               CASE WHEN keyed THEN count(*) OVER last_day - count(*) OVER same_second_from_here END AS velocity_24h,
               CASE WHEN placed THEN count(*) FILTER (placed) OVER earlier END AS n_earlier,
               coalesce(avg(merch_lat) FILTER (placed) OVER earlier, lat) AS centre_lat,
               coalesce(avg(merch_long) FILTER (placed) OVER earlier, long) AS centre_long
        FROM (SELECT *, cc_num IS NOT NULL AND unix_time IS NOT NULL AS keyed,
                     keyed AND isfinite(merch_lat) AND isfinite(merch_long) AS placed FROM {table})
        WINDOW last_day AS (PARTITION BY {card_key} ORDER BY unix_time RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW),
               same_second_from_here AS (PARTITION BY {card_key}, unix_time ORDER BY {ties}
                                         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
               earlier AS (PARTITION BY {card_key}, keyed ORDER BY unix_time, {ties}
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))"""


def amount_stats(table: str) -> str:
    aggregates = """count(*) AS n_rows, avg(amt) AS mean_amt,
                 CASE WHEN min(amt) = max(amt) THEN 1 ELSE stddev_pop(amt) END AS std_amt"""
    return f"""(
    SELECT 'category' AS scope, category, {aggregates} FROM {table}
    WHERE isfinite(amt) AND category IS NOT NULL GROUP BY category
    UNION ALL SELECT 'overall', 'all', {aggregates} FROM {table} WHERE isfinite(amt))"""


def with_amount_zscores(table: str, training_table: str = "card_transactions") -> str:
    return f"""(
    WITH stats AS {amount_stats(training_table)}
    SELECT t.*, own.scope IS NULL AS used_overall,
           CASE WHEN isfinite(amt) THEN (amt - coalesce(own.mean_amt, overall.mean_amt))
                                        / coalesce(own.std_amt, overall.std_amt) END AS amt_z_by_cat
    FROM {table} t LEFT JOIN stats own ON own.scope = 'category' AND own.category = t.category
                   LEFT JOIN stats overall ON overall.scope = 'overall')"""


_TRAINING_ROWS = f"(SELECT * FROM {TRAIN_TEST_SPLIT} WHERE split = 'train')"
SPLIT_FEATURES = with_amount_zscores(
    with_row_features(with_card_activity(TRAIN_TEST_SPLIT, "split, cc_num")),
    _TRAINING_ROWS,
)


def _score_with_trees(features: str, order_by: str) -> str:
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN f.{name}::DOUBLE" for name in NUMERIC_FEATURES
    )
    categorical_cases = " ".join(
        f"WHEN '{name}' THEN f.{name}" for name in CATEGORICAL_FEATURES
    )
    return f"""(
    WITH RECURSIVE features AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY {order_by}) AS row_id FROM {features}),
    node AS (SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS pos, unnest(nodes, recursive := true)
             FROM model_trees),
    walk AS (
        SELECT row_id, tree_id, 0 AS pos FROM features, model_trees
        UNION ALL
        SELECT row_id, tree_id,
               CASE WHEN CASE feature {numeric_cases} END < split_at OR CASE feature {categorical_cases} END = level
                    THEN yes_pos ELSE no_pos END
        FROM walk JOIN node USING (tree_id, pos) JOIN features f USING (row_id) WHERE feature IS NOT NULL)
    SELECT *, 1 / (1 + exp(-margin)) AS probability
    FROM features JOIN (SELECT row_id, sum(leaf) AS margin FROM walk JOIN node USING (tree_id, pos)
                        WHERE feature IS NULL GROUP BY row_id) USING (row_id))"""


def score_with_history(
    table: str, card_key: str = "cc_num", ties: str = "row_seq"
) -> str:
    return _score_with_trees(
        with_amount_zscores(
            with_row_features(with_card_activity(table, card_key, ties))
        ),
        f"{card_key}, {ties}",
    )


def score_without_history(table: str) -> str:
    features = f"""(
    SELECT *, CASE WHEN cc_num IS NOT NULL AND unix_time IS NOT NULL THEN 0 END AS velocity_24h,
           distance_km + velocity_24h AS home_deviation_km FROM {with_row_features(table)})"""
    return _score_with_trees(with_amount_zscores(features), "row_seq")


def filter_usable_scores(score_log: str) -> str:
    """Build SQL that keeps rows with a valid score, label and amount.

    The ``isfinite(score)`` check is needed because Parquet statistics ignore NaN, which can cause DuckDB to
    optimize away the range predicate.
    """
    return f"""(SELECT *, is_fraud * amt::DECIMAL(18, 2) AS fraud_amt FROM {score_log}
                WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND is_fraud IN (0, 1) AND isfinite(amt))"""


USABLE_SCORES = filter_usable_scores("score_log")
VALID_SCORES = """(SELECT *, CASE WHEN isfinite(amt) THEN amt::DECIMAL(18, 2) ELSE 0 END AS dollars,
                   floor(unix_time / 86400)::BIGINT AS day_no
            FROM score_log WHERE isfinite(score) AND score BETWEEN 0 AND 1)"""


def loss_at(threshold: str) -> str:
    return (
        f"sum(CASE WHEN score >= {threshold} THEN 3 ELSE fraud_amt END)::DECIMAL(18, 2)"
    )


def cost_curve(scores: str, group_by: str, review_cost: int = 3) -> str:
    return f"""(
    WITH scored AS (FROM {scores}),
    candidates AS (
        SELECT {group_by}, score AS threshold, 1 AS n, fraud_amt FROM scored
        UNION ALL SELECT DISTINCT {group_by}, i * 0.01::DOUBLE, 0, 0 FROM scored, range(101) grid(i))
    SELECT {group_by}, row_number() OVER rising - 1 AS point, threshold,
           (sum(sum(n)) OVER (PARTITION BY {group_by} ORDER BY threshold DESC))::BIGINT AS n_alerts,
           (sum(sum(fraud_amt)) OVER rising - sum(fraud_amt))::DECIMAL(18, 2) AS missed_amt,
           ({review_cost} * n_alerts + missed_amt)::DECIMAL(18, 2) AS loss,
           (sum(sum(fraud_amt)) OVER (PARTITION BY {group_by}))::DECIMAL(18, 2) AS naive_loss,
           (sum(sum(n)) OVER (PARTITION BY {group_by}))::BIGINT AS n_rows
    FROM candidates GROUP BY {group_by}, threshold WINDOW rising AS (PARTITION BY {group_by} ORDER BY threshold))"""


def optimal_threshold(scores: str, group_by: str, review_cost: int = 3) -> str:
    return f"""(
    SELECT {group_by}, n_rows, threshold, n_alerts, loss AS expected_loss, naive_loss,
           (naive_loss - loss)::DECIMAL(18, 2) AS dollars_saved
    FROM {cost_curve(scores, group_by, review_cost)}
    QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY loss, threshold) = 1)"""


def ranking_metrics(scores: str, group_by: str) -> str:
    return f"""(
    SELECT {group_by}, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_frauds,
           avg(precision_here) FILTER (is_fraud = 1) AS pr_auc,
           (sum(mid_rank * is_fraud) - n_frauds * (n_frauds + 1) / 2) / nullif(n_frauds * (n_rows - n_frauds), 0)
               AS roc_auc,
           coalesce(max(abs(gap)), 0) AS ks,
           CASE WHEN n_frauds > 0 THEN avg((score - is_fraud) ** 2) END AS brier
    FROM (SELECT *, avg(is_fraud) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS precision_here,
                 (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                 sum(is_fraud) OVER rising / nullif(sum(is_fraud) OVER (PARTITION BY {group_by}), 0)
                 - sum(1 - is_fraud) OVER rising / nullif(sum(1 - is_fraud) OVER (PARTITION BY {group_by}), 0) AS gap
          FROM {scores} WINDOW rising AS (PARTITION BY {group_by} ORDER BY score))
    GROUP BY {group_by})"""


def rank_by_score(scores: str, group_by: str, budget: str = "0.005") -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {group_by} ORDER BY score DESC, score_id DESC) AS place,
           greatest(floor(count(*) OVER (PARTITION BY {group_by}) * {budget}::DOUBLE), 1)::BIGINT AS k FROM {scores})"""


def metrics_at_budget(scores: str, group_by: str, budget: str = "0.005") -> str:
    return f"""(
    SELECT {group_by}, k, count(*) FILTER (place <= k AND is_fraud = 1) AS frauds_found,
           min(score) FILTER (place <= k) AS lowest_score, frauds_found / k AS precision_at_k,
           frauds_found / greatest(sum(is_fraud), 1) AS recall_at_budget
    FROM {rank_by_score(scores, group_by, budget)} GROUP BY {group_by}, k)"""


def assign_time_windows(n_windows: int) -> str:
    return f"""(
    SELECT *, 1 + len([w FOR w IN range(1, {n_windows}) IF floor(w * (n / {n_windows})) <= position])::INTEGER AS window_no
    FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY unix_time, score_id) - 1 AS position,
                 count(*) OVER (PARTITION BY model) AS n FROM {USABLE_SCORES}))"""


def quantile(sorted_values: str, probability: str) -> str:
    """Build SQL for the linearly interpolated quantile of a sorted list at an exact decimal probability."""
    position = f"({probability} * (len({sorted_values}) - 1))"
    low = f"{sorted_values}[floor({position})::BIGINT + 1]"
    high = f"{sorted_values}[ceil({position})::BIGINT + 1]"
    return f"({low} + ({high} - {low}) * ({position} - floor({position}))::DOUBLE)"


def psi_bins(
    baseline: str, live: str, group_by: str, live_group_by: str | None = None
) -> str:
    """Build SQL for the ten PSI bins of each group that has a ``value`` in both ``baseline`` and ``live``."""
    live_group_by = live_group_by or group_by
    edges = ", ".join(quantile("ordered", f"0.{decile}") for decile in range(1, 10))
    count_in_bin = (
        "count(*) FILTER (len([e FOR e IN edges IF e <= value + 1e-12]) = bin_no)"
    )
    return f"""(
    WITH bins AS (SELECT {group_by}, [{edges}] AS edges, unnest(range(10))::INTEGER AS bin_no
                  FROM (SELECT {group_by}, list(value ORDER BY value) AS ordered FROM {baseline} GROUP BY {group_by})),
    base AS (SELECT {group_by}, bin_no, edges[bin_no + 1] AS upper_edge, {count_in_bin} AS n_base,
                    greatest(n_base / count(*), 1e-6) AS base_share
             FROM {baseline} JOIN bins USING ({group_by}) GROUP BY {group_by}, bin_no, upper_edge),
    live AS (SELECT {live_group_by}, bin_no, {count_in_bin} AS n_live, greatest(n_live / count(*), 1e-6) AS live_share
             FROM {live} JOIN bins USING ({group_by}) GROUP BY {live_group_by}, bin_no)
    SELECT *, (live_share - base_share) * ln(live_share / base_share) AS contribution
    FROM base JOIN live USING ({group_by}, bin_no))"""


def psi(
    baseline: str, live: str, group_by: str, live_group_by: str | None = None
) -> str:
    return f"""(
    SELECT {live_group_by or group_by}, sum(contribution) AS psi,
           CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.1 THEN 'warning' ELSE 'stable' END AS severity
    FROM {psi_bins(baseline, live, group_by, live_group_by)} GROUP BY {live_group_by or group_by})"""


BASELINE_VALUES = "(SELECT model, score AS value FROM baseline_scores WHERE isfinite(score) AND score BETWEEN 0 AND 1)"
LOGGED_VALUES = f"(SELECT model, day_no, score AS value FROM {VALID_SCORES})"


def _strip_whitespace(expr: str) -> str:
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


_SECTION_TEXT = _strip_whitespace(
    "string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT opens)"
)
_SECTION_HEADING = _strip_whitespace("any_value(line[4:]) FILTER (opens)")
CHUNKS = rf"""(
    WITH lines AS (
        SELECT source, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line, line LIKE '## %' AS opens
        FROM (SELECT file_name AS source, regexp_split_to_array(body, '\r\n|\r|\n') AS parts
              FROM policy_documents WHERE file_name LIKE '%.md')),
    sections AS (
        SELECT source, section, coalesce({_SECTION_HEADING}, source[:-4]) AS heading, {_SECTION_TEXT} AS text
        FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY source ORDER BY line_no) AS section FROM lines)
        GROUP BY source, section)
    SELECT row_number() OVER (ORDER BY source, section) - 1 AS chunk_no, source || '#' || chunk_no AS chunk_id,
           source, heading, text
    FROM sections WHERE text <> '')"""


def _term_counts(table: str, id_col: str) -> str:
    return rf"""(
    SELECT {id_col}, term, count(*) AS term_count
    FROM (SELECT {id_col}, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{{2,}}')) AS term FROM {table})
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL)"""


def postings(documents: str) -> str:
    return f"""(
    SELECT *, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY term) AS doc_count,
                 ln((1 + (SELECT count(*) FROM {documents})) / (1 + doc_count)) + 1 AS idf
          FROM {_term_counts(documents, "doc_id")}))"""


def top_three_hits(similarities: str) -> str:
    return f"""(
    SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, doc_id DESC))::INTEGER
              AS place
    FROM {similarities} WHERE similarity > 0 QUALIFY place <= 3)"""


def search_by_tfidf(documents: str, queries: str) -> str:
    return top_three_hits(f"""(
    WITH postings AS {postings(documents)},
    wanted AS (
        SELECT query_id, term,
               term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY query_id)) AS query_weight
        FROM {_term_counts(queries, "query_id")} JOIN (SELECT DISTINCT term, idf FROM postings) USING (term))
    SELECT query_id, doc_id, sum(weight * query_weight) AS similarity FROM postings JOIN wanted USING (term)
    GROUP BY ALL)""")


def with_citations(table: str, query_expr: str) -> str:
    """Build SQL that adds ``n_hits``, ``citations`` and ``evidence`` by searching the policies for ``query_expr``."""
    documents = (
        "(SELECT chunk_no AS doc_id, heading || '. ' || text AS text FROM chunks)"
    )
    queries = "(SELECT DISTINCT question AS query_id, question AS text FROM asking)"
    return f"""(
    WITH chunks AS {CHUNKS}, asking AS (SELECT *, {query_expr} AS question FROM {table}),
    answers AS (
        SELECT query_id AS question, count(*) AS n, string_agg(chunk_id, ', ' ORDER BY place) AS ids,
               string_agg('[' || chunk_id || '] ' || heading || ': ' || text, chr(10) || chr(10) ORDER BY place)
                   AS quotes, arg_min(heading, place) AS top_heading
        FROM {search_by_tfidf(documents, queries)} JOIN chunks ON doc_id = chunk_no GROUP BY query_id)
    SELECT asking.*, coalesce(n, 0)::INTEGER AS n_hits, coalesce(ids, 'none') AS citations,
           coalesce(quotes, '') AS evidence, top_heading
    FROM asking LEFT JOIN answers USING (question))"""


def typology_query(velocity: str = "0") -> str:
    return f"""concat_ws(' ', nullif(category, ''),
        CASE WHEN isfinite(amt) AND amt > 300 THEN 'high value single purchase' END,
        CASE WHEN {velocity} > 3 THEN 'velocity' END, 'geographic distance new merchant')"""


CARD_HISTORY = f"""(SELECT cc_num, count(*) AS n_transactions, median(amt) FILTER (isfinite(amt)) AS history_median
                    FROM {TRANSACTIONS} GROUP BY cc_num)"""


def with_recommendations(alerts: str) -> str:
    return f"""(
    SELECT *, coalesce(n_transactions, 0) AS history_count,
           CASE WHEN probability >= 0.8::DOUBLE AND n_hits > 0 THEN 'escalate'
                WHEN probability >= 0.4::DOUBLE THEN 'request_info' ELSE 'clear' END AS recommendation,
           (CASE recommendation WHEN 'escalate' THEN 0.8 WHEN 'request_info' THEN 0.55 ELSE 0.7 END)::DOUBLE
               AS confidence
    FROM {with_citations(alerts, typology_query())} LEFT JOIN {CARD_HISTORY} USING (cc_num))"""
