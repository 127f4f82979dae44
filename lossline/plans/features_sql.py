"""DuckDB SQL equivalents of the plans in :mod:`lossline.plans.features`."""

from lossline.plans import shared_sql as sql
from lossline.settings import FEATURES, NUMERIC_FEATURES

ROW_FEATURES = f"""
SELECT row_seq, distance_km, hour, day_of_week, is_night, age, log_amt, city_pop_log
FROM {sql.with_row_features("card_transactions")}"""

CATEGORY_AMOUNT_STATS = f"SELECT * FROM {sql.amount_stats('card_transactions')}"

AMOUNT_ZSCORE = f"SELECT row_seq, amt_z_by_cat, used_overall FROM {sql.with_amount_zscores('holdout_transactions')}"

CARD_VELOCITY_24H = f"SELECT row_seq, cc_num, velocity_24h FROM {sql.with_card_activity('card_transactions')}"

HOME_DEVIATION = f"SELECT row_seq, n_earlier, home_deviation_km FROM {sql.with_card_activity('card_transactions')}"

FEATURE_TABLE = f"SELECT row_seq, split, {', '.join(FEATURES)}, amt, is_fraud FROM {sql.SPLIT_FEATURES}"

_HISTORY_AND_NEW_ROWS = f"""(
    SELECT *, false AS is_new FROM {sql.TRANSACTIONS}
    UNION ALL
    SELECT *, true FROM {sql.deduplicate_transactions("holdout_transactions")}
    WHERE trans_num NOT IN (SELECT trans_num FROM {sql.TRANSACTIONS}))"""
CARD_FEATURES_WITH_HISTORY = f"""
SELECT row_seq, velocity_24h, home_deviation_km
FROM {sql.with_card_activity(_HISTORY_AND_NEW_ROWS, ties="is_new, row_seq")} WHERE is_new"""

_MOMENTS = ", ".join(
    f"avg({name}) AS mean_{name}, CASE WHEN min({name}) = max({name}) THEN 1 ELSE stddev_pop({name}) END AS std_{name}"
    for name in NUMERIC_FEATURES
)
_SCALED = ", ".join(
    f"({name} - mean_{name}) / std_{name} AS {name}" for name in NUMERIC_FEATURES
)
STANDARD_SCALE = f"""
WITH features AS {sql.SPLIT_FEATURES}
SELECT row_seq, split, {_SCALED} FROM features, (SELECT {_MOMENTS} FROM features WHERE split = 'train')"""

ONE_HOT_ENCODE = """
WITH slots AS (
    SELECT *, (row_number() OVER (ORDER BY block, level) - 1)::INTEGER AS slot
    FROM (SELECT DISTINCT unnest([0, 1, 2]) AS block, unnest([category, gender, state]) AS level FROM card_transactions)
    WHERE level IS NOT NULL)
SELECT row_seq,
       (SELECT slot FROM slots WHERE block = 0 AND level = category) AS category_slot,
       (SELECT slot FROM slots WHERE block = 1 AND level = gender) AS gender_slot,
       (SELECT slot FROM slots WHERE block = 2 AND level = state) AS state_slot,
       (SELECT count(*)::INTEGER FROM slots) AS n_slots
FROM holdout_transactions"""

FRAUD_PATTERN_SIGNALS = f"""
WITH kept AS MATERIALIZED (SELECT * REPLACE (CASE WHEN isfinite(amt) THEN amt END AS amt) FROM {sql.TRANSACTIONS}),
history AS (
    SELECT t.row_seq, max(e.amt) FILTER (e.unix_time >= t.unix_time - 86400) AS max_amt_24h,
           max(struct_pack(time := e.unix_time, seq := e.row_seq, y := e.merch_lat, x := e.merch_long))
               FILTER (isfinite(e.merch_lat) AND isfinite(e.merch_long)) AS place,
           count(*) FILTER (e.merchant = t.merchant) AS merchant_visits,
           count(*) FILTER (e.category = t.category) AS category_visits,
           avg(t.amt - e.amt) FILTER (e.category = t.category) AS excess,
           stddev_pop(e.amt) FILTER (e.category = t.category) AS spread
    FROM kept t LEFT JOIN kept e ON e.cc_num = t.cc_num AND (e.unix_time, e.row_seq) < (t.unix_time, t.row_seq)
    WHERE t.cc_num IS NOT NULL AND t.unix_time IS NOT NULL GROUP BY t.row_seq)
SELECT trans_num, row_seq, max_amt_24h, {sql.distance_to_merchant("place.y", "place.x")} AS travel_km,
       travel_km * 3600 / greatest(unix_time - place.time, 1) AS travel_kmh,
       CASE WHEN merchant IS NOT NULL THEN merchant_visits = 0 END AS new_merchant,
       CASE WHEN category IS NOT NULL THEN category_visits = 0 END AS new_category,
       excess / nullif(spread, 0) AS card_category_z,
       CASE WHEN category IS NOT NULL AND amt IS NOT NULL THEN
           count(amt) OVER (PARTITION BY category ORDER BY amt DESC) / count(amt) OVER (PARTITION BY category)
       END AS tail_share
FROM kept LEFT JOIN history USING (row_seq)"""
