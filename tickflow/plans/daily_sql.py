"""DuckDB reference SQL for the daily queries."""

from tickflow.plans.inputs_sql import (
    FILE_BARS_CTE,
    PRICED_CTE,
    QUOTE_BARS_CTE,
    samples,
    scaled,
    utc_day_sql,
)

IN_TRAINING_PERIOD = "bar_idx < 9 + ceil(0.8 * (bar_count - 9))"
SCALED_FILES = f"{FILE_BARS_CTE}, {scaled('file_name', 'bar_date, line_no')}"

HISTORICAL_CLOSE = """
SELECT symbol, quote_date, close_price FROM daily_quotes
WHERE quote_date >= DATE '2010-01-01' AND quote_date < DATE '2025-05-30' ORDER BY symbol, quote_date
"""

RECONCILE_DAILY_QUOTES = f"""
WITH {PRICED_CTE},
dated AS (SELECT *, {utc_day_sql("trade_timestamp")} AS market_date FROM priced),
quoted AS (
    SELECT *, quote_date AS market_date FROM daily_quotes
    WHERE quote_date BETWEEN (SELECT min(market_date) FROM dated) AND (SELECT max(market_date) FROM dated))
SELECT symbol, market_date,
       if(count(price) = 0, 'quote_only', if(quote_date IS NULL, 'trades_only', 'both')) AS status,
       count(price) AS trade_count, last(price ORDER BY trade_timestamp, uuid, price) AS last_price,
       if(isfinite(close_price), close_price, NULL) AS quote_close, last_price - quote_close AS close_gap,
       if(isfinite(low_price) AND isfinite(high_price), count(*) FILTER (
           price < low_price AND price < high_price OR price > low_price AND price > high_price), NULL) AS outside_count
FROM (SELECT * FROM dated FULL JOIN quoted USING (symbol, market_date))
GROUP BY symbol, market_date, quote_date, low_price, high_price, close_price
"""

CHRONOLOGICAL_SPLIT = f"""
WITH {QUOTE_BARS_CTE}, {samples(order="quote_date")}
SELECT symbol, quote_date, window_start AS first_date, bar_idx, if({IN_TRAINING_PERIOD}, 'train', 'test') AS split
FROM samples
"""

TRAIN_ONLY_SCALING = f"""
WITH {QUOTE_BARS_CTE}, {scaled(order="quote_date", fitted=IN_TRAINING_PERIOD)}
SELECT symbol, quote_date, {IN_TRAINING_PERIOD} AS fitted,
       z_low AS low, z_high AS high, z_open AS open, z_close AS close
FROM scaled WHERE bar_count >= 10
"""

SCAN_OHLC_CSV = f"WITH {SCALED_FILES} SELECT file_name, bar_idx, symbol, bar_date, open, high, low, close FROM numbered"

EXPORT_SCALED_CSV = f"""
WITH {SCALED_FILES}
SELECT file_name, bar_date, z_open AS open, z_high AS high, z_low AS low, z_close AS close FROM scaled
"""

UNION_TRAINING_BATCHES = f"""
WITH {FILE_BARS_CTE}
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY arrived_at, file_name, bar_date, line_no) - 1 AS series_idx,
       dense_rank() OVER (PARTITION BY symbol ORDER BY arrived_at, file_name) - 1 AS batch_no,
       file_name, bar_date, open, high, low, close
FROM bars
"""
