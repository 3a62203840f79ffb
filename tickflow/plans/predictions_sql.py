"""DuckDB reference SQL for the prediction queries."""

from tickflow.plans.inputs_sql import IS_USABLE, IS_WATCHED, bucket, utc_day_sql

POINTS = f"""points AS (
    SELECT symbol, trade_timestamp, avg(y_test) AS actual, avg(y_pred) AS predicted
    FROM stored_predictions WHERE {IS_USABLE} GROUP BY ALL)"""

LAST_ATTEMPTS = f"""attempts AS (
    SELECT * FROM stored_predictions WHERE {IS_USABLE}
    QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY symbol, run_id, trade_timestamp))"""

MEAN_PREDICTIONS = """
SELECT symbol, trade_timestamp, avg(y_test) FILTER (isfinite(y_test)) AS y_test,
       avg(y_pred) FILTER (isfinite(y_pred)) AS y_pred
FROM stored_predictions GROUP BY ALL
"""

PREDICTION_CHART_SERIES = f"""
SELECT *, abs(y_test - y_pred) AS error FROM ({MEAN_PREDICTIONS})
WHERE {IS_WATCHED} AND trade_timestamp > TIMESTAMPTZ '2010-01-01 00:00:00+00'
  AND trade_timestamp < TIMESTAMPTZ '2025-05-30 00:00:00+00'
ORDER BY symbol, trade_timestamp
"""

CHART_DOWNSAMPLE = f"""
WITH {POINTS}
SELECT symbol, {bucket("trade_timestamp", 60)} AS minute_start, count(*) AS point_count,
       arg_min(actual, trade_timestamp) AS actual_first, arg_max(actual, trade_timestamp) AS actual_last,
       min(actual) AS actual_min, max(actual) AS actual_max,
       arg_min(predicted, trade_timestamp) AS predicted_first, arg_max(predicted, trade_timestamp) AS predicted_last,
       min(predicted) AS predicted_min, max(predicted) AS predicted_max
FROM points GROUP BY ALL
"""

ROLLING_PREDICTION_ERROR = f"""
WITH {POINTS}
SELECT symbol, trade_timestamp, count(*) OVER span AS point_count,
       sqrt(avg((predicted - actual) ** 2) OVER span) AS rmse, avg(predicted - actual) OVER span AS bias
FROM points WINDOW span AS (PARTITION BY symbol ORDER BY epoch_us(trade_timestamp) RANGE 599999999 PRECEDING)
"""

RUN_ERROR_METRICS = f"""
SELECT symbol, run_id, count(e) AS pair_count, count(*) - count(e) AS skipped_count, sqrt(avg(e * e)) AS rmse,
       avg(abs(e)) AS mae, avg(abs(e) / greatest(abs(y_test), 2.0 ** (-52))) AS mape
FROM (SELECT *, CASE WHEN {IS_USABLE} THEN y_test - y_pred END AS e FROM stored_predictions) GROUP BY ALL
"""

RUN_DISAGREEMENT = f"""
WITH {LAST_ATTEMPTS}
SELECT symbol, trade_timestamp, count(*) AS run_count, max(y_test) - min(y_test) AS y_test_range,
       max(y_pred) - min(y_pred) AS y_pred_range, bool_or(y_pred > 0) AND bool_or(y_pred < 0) AS sign_conflict
FROM attempts GROUP BY ALL HAVING count(*) > 1
"""

WORST_PREDICTIONS = f"""
WITH seconds AS (
    SELECT *, abs(y_test - y_pred) AS error FROM stored_predictions WHERE {IS_USABLE}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_timestamp ORDER BY error DESC, prediction_id) = 1)
SELECT symbol,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY error DESC, trade_timestamp) AS INTEGER) AS error_rank,
       trade_timestamp, prediction_id, run_id, y_test, y_pred, error
FROM seconds QUALIFY error_rank <= 10
"""

DIRECTION_HIT_RATE = f"""
WITH {LAST_ATTEMPTS},
steps AS (
    SELECT *, lag(y_test) OVER (PARTITION BY symbol, run_id ORDER BY trade_timestamp) AS earlier FROM attempts
    QUALIFY earlier IS NOT NULL)
SELECT symbol, count(*) AS step_count, count(*) FILTER (y_test <> earlier) AS move_count,
       count(*) FILTER (sign(y_test - earlier) * sign(y_pred - earlier) = 1) AS hit_count,
       hit_count / nullif(move_count, 0) AS hit_rate
FROM steps GROUP BY symbol
"""

PREDICTION_DELAY = f"""
WITH bars AS (
    SELECT symbol, trade_timestamp, min(epoch_us(inserted_at) - epoch_us(trade_timestamp)) / 1e6 AS delay
    FROM stored_predictions WHERE {IS_USABLE} GROUP BY ALL)
SELECT symbol, {utc_day_sql("trade_timestamp")} AS trade_date, count(*) AS bar_count, avg(delay) AS mean_delay_seconds,
       max(delay) AS max_delay_seconds, count(*) FILTER (delay > 1200) AS overdue_count
FROM bars GROUP BY ALL
"""

RESIDUALS_AROUND_CUTOFF = f"""
SELECT symbol, list(y_test - y_pred) FILTER (is_early) AS early, list(y_test - y_pred) FILTER (NOT is_early) AS late
FROM (SELECT *, trade_timestamp < TIMESTAMPTZ '2025-05-30 00:00:00+00' AS is_early FROM stored_predictions)
WHERE {IS_USABLE} GROUP BY ALL HAVING bool_or(is_early)
"""
