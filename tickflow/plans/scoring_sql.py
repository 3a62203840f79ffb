"""DuckDB reference SQL for the scoring queries, with the LSTM implemented as a recursive CTE."""

from tickflow.plans.bars_sql import BARS
from tickflow.plans.daily_sql import IN_TRAINING_PERIOD
from tickflow.plans.inputs_sql import (
    QUOTE_BARS_CTE,
    WATCHED_PRICED_CTE,
    samples,
    scaled,
    scored,
    second_bars_cte,
)

SCORED_TRADES = f"{BARS}, {samples()}, {scored()}"
SCORED_WATCHED_TRADES = (
    f"{WATCHED_PRICED_CTE}, {second_bars_cte()}, {samples()}, {scored()}"
)
QUOTE_SAMPLES = f"{QUOTE_BARS_CTE}, {samples(order='quote_date')}"

LSTM_SCORE = f"WITH RECURSIVE {SCORED_TRADES} SELECT symbol, trade_timestamp, bar_idx, y_test, y_pred FROM scored"

EXPORT_PREDICTIONS_CSV = f"""
WITH RECURSIVE {SCORED_WATCHED_TRADES} SELECT symbol, bar_idx, trade_timestamp, y_test, y_pred FROM scored
"""

PREDICTIONS_IN_PRICES = f"""
WITH RECURSIVE {SCORED_WATCHED_TRADES}
SELECT symbol, trade_timestamp, close, y_pred * close_scale + close_mean AS estimated_close,
       abs(close - estimated_close) AS price_error
FROM scored
"""

MODEL_AGAINST_BASELINES = f"""
WITH RECURSIVE {SCORED_TRADES}
SELECT symbol, count(*) AS window_count, sqrt(avg((y_test - y_pred) ** 2)) AS model_rmse,
       sqrt(avg((y_test - previous_close) ** 2)) AS previous_rmse,
       sqrt(avg((y_test - (z_low + z_high) / 2) ** 2)) AS midpoint_rmse,
       model_rmse < previous_rmse AND model_rmse < midpoint_rmse AS model_wins
FROM scored GROUP BY symbol
"""

COMPARE_MODEL_VERSIONS = f"""
WITH RECURSIVE {QUOTE_SAMPLES}, {scored(versions="SELECT DISTINCT model_version FROM model_weights")}
SELECT symbol, model_version, count(*) AS sample_count, sqrt(avg((y_test - y_pred) ** 2)) AS rmse,
       avg(abs(y_test - y_pred)) AS mae,
       row_number() OVER (PARTITION BY symbol ORDER BY rmse, model_version DESC) = 1 AS is_best
FROM scored GROUP BY symbol, model_version
"""

INPUT_ABLATION = f"""
WITH RECURSIVE {QUOTE_SAMPLES},
variants AS (SELECT unnest(['full', 'no_low', 'no_high', 'no_open', 'no_history', 'swapped']) AS variant_name),
altered AS (
    SELECT variant_name, y_test, list_transform(features, lambda bar, step: CASE
        WHEN variant_name = 'no_low' THEN [0, bar[2], bar[3]]
        WHEN variant_name = 'no_high' THEN [bar[1], 0, bar[3]]
        WHEN variant_name = 'no_open' THEN [bar[1], bar[2], 0]
        WHEN variant_name = 'no_history' AND step < 10 THEN [0, 0, 0]
        WHEN variant_name = 'swapped' THEN [bar[3], bar[2], bar[1]]
        ELSE bar END) AS features
    FROM samples, variants),
{scored("altered")}
SELECT variant_name, count(y_test) AS sample_count, sqrt(avg((y_test - y_pred) ** 2)) AS rmse
FROM variants LEFT JOIN scored USING (variant_name) GROUP BY ALL
"""

LINEAR_CLOSE_BASELINE = f"""
WITH {BARS}, {scaled()},
labelled AS (
    SELECT symbol, z_low AS l, z_high AS h, z_open AS o, z_close AS y, {IN_TRAINING_PERIOD} AS trains
    FROM scaled WHERE bar_idx >= 9),
normal_equations AS (
    SELECT symbol, fsum(l * l) + 1 AS ll, fsum(l * h) AS lh, fsum(l * o) AS lo, fsum(h * h) + 1 AS hh,
           fsum(h * o) AS ho, fsum(o * o) + 1 AS oo, fsum(l * y) AS ly, fsum(h * y) AS hy, fsum(o * y) AS oy
    FROM labelled WHERE trains GROUP BY symbol),
without_low AS (
    SELECT symbol, ll, lh, lo, ly, hh - lh * lh / ll AS hh, ho - lh * lo / ll AS ho, oo - lo * lo / ll AS oo,
           hy - lh * ly / ll AS hy, oy - lo * ly / ll AS oy
    FROM normal_equations),
weights AS (
    SELECT symbol, (oy - ho * hy / hh) / (oo - ho * ho / hh) AS w_open, (hy - ho * w_open) / hh AS w_high,
           (ly - lh * w_high - lo * w_open) / ll AS w_low
    FROM without_low)
SELECT symbol, count(*) FILTER (trains) AS train_count, count(*) FILTER (NOT trains) AS test_count,
       w_low, w_high, w_open,
       sqrt(avg((y - w_low * l - w_high * h - w_open * o) ** 2) FILTER (NOT trains)) AS test_rmse
FROM labelled JOIN weights USING (symbol) GROUP BY ALL
"""

SMOOTHING_BASELINE = f"""
WITH {BARS},
series AS (
    SELECT symbol, count(*) - 1 AS error_count, list([close, 0] ORDER BY trade_timestamp) AS closes
    FROM bars GROUP BY symbol HAVING count(*) > 1),
smoothed AS (
    SELECT *, list_reduce(closes, lambda state, bar:
        [state[1] + rate_percent / 100 * (bar[1] - state[1]), state[2] + (bar[1] - state[1]) ** 2]) AS state
    FROM series, (VALUES (10), (50), (90)) AS rates(rate_percent))
SELECT symbol, rate_percent, error_count, sqrt(state[2] / error_count) AS rmse, state[1] AS next_close FROM smoothed
"""
