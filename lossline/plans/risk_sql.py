"""DuckDB SQL equivalents of the plans in :mod:`lossline.plans.risk` that use no random sampling."""

from lossline.plans import shared_sql as sql

AMOUNT_TAIL_RISK = f"""
WITH populations AS (
    SELECT population, list(amt ORDER BY amt) AS ordered
    FROM card_transactions, (VALUES ('all'), ('fraud')) p(population)
    WHERE isfinite(amt) AND (population = 'all' OR is_fraud = 1) GROUP BY population),
limits AS (
    SELECT *, {sql.quantile("ordered", "alpha")} AS value_at_risk
    FROM populations, (SELECT unnest([0.95, 0.99])::DECIMAL(4, 3) AS alpha))
SELECT population, alpha, len(ordered) AS n_rows, value_at_risk, len(tail) AS n_tail,
       list_avg(tail) AS expected_shortfall
FROM (SELECT *, [x FOR x IN ordered IF x >= value_at_risk] AS tail FROM limits)"""

DAILY_LOSS_TAIL = f"""
WITH days AS (
    SELECT model, coalesce(sum(fraud_amt) FILTER (score < 0.5), 0)::DECIMAL(18, 2) AS loss
    FROM {sql.USABLE_SCORES} GROUP BY model, floor(unix_time / 86400)),
models AS (SELECT model, max(loss) AS worst_loss, list(loss::DOUBLE ORDER BY loss) AS ordered FROM days GROUP BY model)
SELECT model, len(ordered) AS n_days, list_avg(ordered) AS mean_loss, worst_loss, value_at_risk,
       list_avg([x FOR x IN ordered IF x >= value_at_risk]) AS expected_shortfall
FROM (SELECT *, {sql.quantile("ordered", "0.95")} AS value_at_risk FROM models)"""

_PRIOR_WINDOW_ROWS = """(SELECT model, target::INTEGER AS window_no, score, fraud_amt
                    FROM windowed, range(2, 6) later(target) WHERE windowed.window_no < target)"""
WALK_FORWARD_BACKTEST = f"""
WITH windowed AS {sql.assign_time_windows(5)}
SELECT model, window_no, count(*) AS n_rows, threshold, {sql.loss_at("threshold")} AS deployed_loss,
       sum(fraud_amt)::DECIMAL(18, 2) AS naive_loss, (sum(fraud_amt) - deployed_loss)::DECIMAL(18, 2) AS pnl
FROM windowed JOIN {sql.optimal_threshold(_PRIOR_WINDOW_ROWS, "model, window_no")} USING (model, window_no)
GROUP BY model, window_no, threshold HAVING count(*) >= 2"""

BACKTEST_SUMMARY = f"""
SELECT model, count(*) AS n_windows, avg(pnl) AS mean_pnl, stddev_pop(pnl) AS pnl_volatility,
       min(pnl) AS worst_window, avg((pnl > 0)::INTEGER) AS consistency
FROM ({WALK_FORWARD_BACKTEST}) GROUP BY model"""

RELIABILITY_CURVE = f"""
SELECT model, bin_no::INTEGER AS bin_no, count(*) FILTER (inside) AS n_rows,
       coalesce(avg(score) FILTER (inside), (bin_no + 0.5) / 10) AS mean_score,
       coalesce(avg(is_fraud) FILTER (inside), 0) AS fraud_share
FROM (SELECT *, score >= bin_no * 0.1::DOUBLE AND (score < (bin_no + 1) * 0.1::DOUBLE OR bin_no = 9) AS inside
      FROM {sql.USABLE_SCORES}, range(10) bins(bin_no))
GROUP BY model, bin_no"""

BRIER_DECOMPOSITION = f"""
SELECT model, base_rate, brier, sum(n_rows * (mean_score - fraud_share) ** 2) / sum(n_rows) AS reliability,
       sum(n_rows * (fraud_share - base_rate) ** 2) / sum(n_rows) AS resolution,
       base_rate * (1 - base_rate) AS uncertainty
FROM ({RELIABILITY_CURVE})
JOIN (SELECT model, avg(is_fraud) AS base_rate, avg((score - is_fraud) ** 2) AS brier FROM {sql.USABLE_SCORES} GROUP BY model)
     USING (model)
GROUP BY model, base_rate, brier"""
