"""DuckDB reference SQL for the training queries' samples. Model predictions have no fixed expected values."""

from tickflow.plans.daily_sql import IN_TRAINING_PERIOD
from tickflow.plans.inputs_sql import (
    FILE_BARS_CTE,
    QUOTE_BARS_CTE,
    WATCHED_PRICED_CTE,
    samples,
    second_bars_cte,
)
from tickflow.plans.scoring_sql import QUOTE_SAMPLES

ARRIVAL_ORDER = "arrived_at, file_name, bar_date, line_no"

HELD_OUT_TRADE_SAMPLES = f"""
WITH {WATCHED_PRICED_CTE}, {second_bars_cte()}, {samples()}
SELECT symbol, trade_timestamp, y_test FROM samples WHERE NOT {IN_TRAINING_PERIOD}
"""

HELD_OUT_FILE_SAMPLES = f"""
WITH {FILE_BARS_CTE}, {samples("file_name", "bar_date, line_no")}
SELECT file_name, bar_idx, y_test, features FROM samples WHERE NOT {IN_TRAINING_PERIOD}
"""

FINE_TUNING_SAMPLES = f"""
WITH {FILE_BARS_CTE}, {samples("symbol", ARRIVAL_ORDER)}
SELECT symbol, bar_idx AS series_idx, y_test, features FROM samples
"""

SAMPLE_COUNTS_PER_SYMBOL = f"""
WITH {QUOTE_SAMPLES}
SELECT symbol, count(*) FILTER ({IN_TRAINING_PERIOD}) AS train_count, count(*) - train_count AS test_count
FROM samples GROUP BY symbol
"""

HELD_OUT_FORECAST_SAMPLES = f"""
WITH {QUOTE_BARS_CTE}, {samples(order="quote_date", fitted="bar_idx < 10 + ceil(0.8 * (bar_count - 10))")}
SELECT symbol, lead(quote_date) OVER by_day AS target_date, lead(z_close) OVER by_day AS y_test,
       z_close AS y_naive, features
FROM samples WINDOW by_day AS (PARTITION BY symbol ORDER BY bar_idx)
QUALIFY target_date IS NOT NULL AND bar_idx >= 9 + ceil(0.8 * (bar_count - 10))
"""

BACKTEST_SAMPLES = " UNION ALL ".join(
    f"""(
    WITH {QUOTE_BARS_CTE}, {samples(order="quote_date", fitted=f"quote_date < DATE '{cutoff}'")}
    SELECT DATE '{cutoff}' AS cutoff_date, symbol, quote_date, y_test FROM samples
    QUALIFY min(quote_date) OVER (PARTITION BY symbol) < cutoff_date AND quote_date - cutoff_date BETWEEN 0 AND 6)"""
    for cutoff in ("2025-05-19", "2025-05-26", "2025-06-02")
)

WINDOW_SEARCH_LABELS = f"""
WITH {QUOTE_SAMPLES}
SELECT count(*) FILTER (trains) AS train_count, count(*) FILTER (NOT trains) AS test_count,
       sqrt(avg(y_test ** 2) FILTER (NOT trains)) AS zero_rmse
FROM (SELECT *, bar_idx < 19 + ceil(0.8 * (bar_count - 19)) AS trains FROM samples WHERE bar_idx >= 19)
"""
