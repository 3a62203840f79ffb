"""DuckDB reference SQL for the bar queries."""

from tickflow.plans.inputs_sql import (
    PRICED_CTE,
    bucket,
    ohlc_aggs_sql,
    samples,
    scaled,
    second_bars_cte,
    utc_day_sql,
)

BARS = f"{PRICED_CTE}, {second_bars_cte()}"

OHLC_BARS = f"WITH {BARS} SELECT * FROM bars ORDER BY symbol, trade_timestamp"

BAR_ROLLUPS = f"""
WITH {PRICED_CTE},
weighted AS (SELECT *, CASE WHEN isfinite(volume) AND volume > 0 THEN volume END AS weight FROM priced)
SELECT symbol, width_seconds, {bucket("trade_timestamp", "width_seconds")} AS bar_start, {ohlc_aggs_sql()},
       count(*) AS trade_count, coalesce(sum(weight), 0) AS volume, sum(weight * price) / sum(weight) AS vwap
FROM weighted, (VALUES (60), (3600), (86400)) AS widths(width_seconds) GROUP BY ALL
"""

TRADES_TO_DAILY_CSV = f"""
WITH {PRICED_CTE}
SELECT symbol, date_text, open, high, low, close FROM (
    SELECT symbol, strftime({utc_day_sql("trade_timestamp")}, '%d.%m.%Y') AS date_text, {ohlc_aggs_sql()}
    FROM priced GROUP BY ALL)
"""

SCALER_STATS = f"""
WITH {BARS}
SELECT symbol, feature, count(*) AS bar_count, favg(value) AS mean,
       CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
FROM bars UNPIVOT (value FOR feature IN (low, high, open, close)) GROUP BY ALL
"""

SCALER_DRIFT = f"""
WITH {BARS},
days AS (
    SELECT symbol, {utc_day_sql("trade_timestamp")} AS trade_date, count(*) AS bar_count, favg(close) AS mean,
           CASE WHEN min(close) = max(close) THEN 1 ELSE stddev_pop(close) END AS scale
    FROM bars GROUP BY ALL)
SELECT *, lag(trade_date) OVER by_day AS previous_date,
       (mean - lag(mean) OVER by_day) / lag(scale) OVER by_day AS mean_shift,
       scale / lag(scale) OVER by_day AS scale_ratio
FROM days WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
"""

ZSCORE_BARS = f"""
WITH {BARS}, {scaled()}
SELECT symbol, trade_timestamp, z_low AS low, z_high AS high, z_open AS open, z_close AS close FROM scaled
"""

WINDOW_COLUMNS = ", ".join(
    f"features[{step + 1}][{feature_idx}] AS {feature}_{step}"
    for step in range(10)
    for feature_idx, feature in enumerate(("low", "high", "open"), 1)
)

SEQUENCE_WINDOWS = f"""
WITH {BARS}, {samples()}
SELECT symbol, bar_idx, trade_timestamp, window_start AS first_timestamp, {WINDOW_COLUMNS}, y_test FROM samples
"""

FORECAST_WINDOWS = f"""
WITH {BARS}, {scaled()}
SELECT here.symbol, here.bar_idx, horizon, here.trade_timestamp, here.z_close AS last_close,
       later.trade_timestamp AS target_timestamp, later.z_close AS y_test
FROM scaled here, (VALUES (1), (5)) AS horizons(horizon), scaled later
WHERE later.symbol = here.symbol AND later.bar_idx = here.bar_idx + horizon AND here.bar_idx >= 9
"""

PRICE_SPIKES = f"""
WITH {BARS}
SELECT symbol, trade_timestamp, low, high, quantile_disc(close, 0.5) OVER around AS median_close,
       greatest(abs(high - median_close), abs(low - median_close)) AS distance
FROM bars WINDOW around AS (PARTITION BY symbol ORDER BY trade_timestamp ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING)
QUALIFY count(*) OVER around = 9 AND distance > 0.02::DOUBLE * abs(median_close)
"""

MOVE_FROM_PREVIOUS_CLOSE = f"""
WITH {PRICED_CTE},
minutes AS (SELECT symbol, {bucket("trade_timestamp", 60)} AS minute_start, {ohlc_aggs_sql()} FROM priced GROUP BY ALL),
closes AS (SELECT * FROM daily_quotes WHERE isfinite(close_price) AND close_price > 0)
SELECT minutes.symbol, minute_start, close AS last_price, quote_date, close_price AS previous_close,
       close / close_price - 1 AS relative_move
FROM minutes ASOF LEFT JOIN closes ON minutes.symbol = closes.symbol AND {utc_day_sql("minute_start")} > quote_date
"""
