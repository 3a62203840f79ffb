"""DuckDB reference SQL for the trade queries, including exact baselines for the sketch estimates."""

from tickflow.plans.inputs_sql import (
    IS_PRICED,
    IS_WATCHED,
    PRICED_CTE,
    bucket,
    second_bars_cte,
    utc_day_sql,
)

DEDUP_TRADES = """
SELECT uuid, ingest_timestamp, first(price) AS price, first(symbol) AS symbol,
       first(trade_timestamp) AS trade_timestamp, first(volume) AS volume, count(*) AS copy_count
FROM trades GROUP BY uuid, ingest_timestamp
"""

WRITE_TRADE_LOG = """
SELECT uuid, date_trunc('millisecond', ingest_timestamp) AS ingest_timestamp, price, symbol,
       date_trunc('millisecond', trade_timestamp) AS trade_timestamp, volume
FROM trades
"""

WRITE_SNAPSHOT = f"SELECT DISTINCT * FROM ({WRITE_TRADE_LOG})"

FILTER_WATCHLIST = f"""
SELECT uuid, ingest_timestamp, price, symbol, trade_timestamp, volume FROM trades WHERE {IS_WATCHED}
"""

NUMBERED_TRADES = """numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp, uuid, ingest_timestamp) AS place
    FROM (SELECT DISTINCT * FROM trades WHERE trade_timestamp IS NOT NULL))"""

PREVIEW_ROWS = f"""
WITH {NUMBERED_TRADES}
SELECT symbol, CAST(place AS INTEGER) AS row_no, trade_timestamp, uuid, price, volume FROM numbered WHERE place <= 5
"""

CHUNK_ROWS = f"""
WITH {NUMBERED_TRADES}
SELECT symbol, (place - 1) // 100 AS chunk_no, count(*) AS row_count,
       arg_min(trade_timestamp, place) AS first_timestamp, arg_min(uuid, place) AS first_uuid,
       arg_max(trade_timestamp, place) AS last_timestamp, arg_max(uuid, place) AS last_uuid
FROM numbered GROUP BY ALL
"""

TRADE_QUALITY_REPORT = f"""
WITH distinct_trades AS (
    SELECT *, epoch_us(ingest_timestamp) - epoch_us(trade_timestamp) AS delay FROM ({DEDUP_TRADES}))
SELECT symbol, {utc_day_sql("ingest_timestamp")} AS ingest_date, CAST(sum(copy_count) AS BIGINT) AS row_count,
       count(*) AS trade_count,
       count(*) FILTER (trade_timestamp IS NULL) AS no_time,
       count(*) FILTER (price IS NULL OR NOT isfinite(price)) AS no_price,
       count(*) FILTER (isfinite(price) AND price <= 0) AS nonpositive_price,
       count(*) FILTER (volume IS NULL OR NOT isfinite(volume) OR volume <= 0) AS bad_volume,
       count(*) FILTER (delay > 600000000) AS late_count,
       count(*) FILTER (delay < 0) AS ahead_count,
       count(*) FILTER ({IS_PRICED}) AS usable_count
FROM distinct_trades GROUP BY ALL
"""

REPLAYED_TRADE_SUSPECTS = f"""
WITH {PRICED_CTE},
marked AS (
    SELECT *, min(ingest_timestamp) OVER (PARTITION BY symbol, trade_timestamp, price, volume) AS first_batch
    FROM priced WHERE isfinite(volume))
SELECT symbol, trade_timestamp, price, volume, count(*) AS trade_count, count(DISTINCT uuid) AS uuid_count,
       min(ingest_timestamp) AS first_ingest, max(ingest_timestamp) AS last_ingest,
       count(*) FILTER (ingest_timestamp > first_batch) AS suspect_count
FROM marked GROUP BY ALL HAVING count(DISTINCT ingest_timestamp) > 1
"""

LATE_TRADE_AUDIT = f"""
WITH {PRICED_CTE},
frontiers AS (
    SELECT *, max(trade_timestamp) FILTER (trade_timestamp <= ingest_timestamp)
        OVER (ORDER BY epoch_us(ingest_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM priced),
judged AS (
    SELECT *, epoch_us(frontier) - epoch_us(trade_timestamp) > delay_seconds * 1000000::BIGINT AS is_late
    FROM frontiers, (VALUES (3), (60), (600), (3600)) AS delays(delay_seconds))
SELECT symbol, delay_seconds, count(*) AS trade_count, count(*) FILTER (is_late) AS late_count,
       count(DISTINCT {bucket("trade_timestamp", 1)}) FILTER (is_late) AS late_bar_count
FROM judged GROUP BY ALL
"""

TRADING_STRETCHES = f"""
WITH {PRICED_CTE}, {second_bars_cte()},
gaps AS (
    SELECT *, CAST(epoch(trade_timestamp) - lag(epoch(trade_timestamp))
        OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS BIGINT) AS gap
    FROM bars),
labelled AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS stretch FROM gaps)
SELECT symbol, min(trade_timestamp) AS first_second, max(trade_timestamp) AS last_second, count(*) AS bar_count,
       greatest(count(*) - 9, 0) AS window_count, first(gap ORDER BY trade_timestamp) AS gap_seconds
FROM labelled GROUP BY symbol, stretch
"""

APPROX_BUSIEST_SYMBOLS = f"""
SELECT ingest_date, symbol, CAST(sum(count(*)) OVER (PARTITION BY ingest_date) AS BIGINT) AS day_rows,
       count(*) AS row_estimate
FROM (SELECT *, {utc_day_sql("ingest_timestamp")} AS ingest_date FROM trades)
GROUP BY ingest_date, symbol QUALIFY row_estimate * 50 >= day_rows
"""

DAILY_PRICES = f"""
WITH {PRICED_CTE}
SELECT symbol, {utc_day_sql("trade_timestamp")} AS trade_date, list(price) AS prices FROM priced GROUP BY ALL
"""

HOURLY_LAGS = f"""
SELECT {bucket("ingest_timestamp", 3600)} AS hour_start,
       list(floor((epoch_us(ingest_timestamp) - epoch_us(trade_timestamp)) / 1000)) AS lags
FROM trades WHERE trade_timestamp IS NOT NULL GROUP BY ALL
"""

EXACT_DISTINCT_COUNTS = f"""
SELECT symbol, period, count(*) AS row_total, count(DISTINCT (uuid, ingest_timestamp)) AS trade_total,
       count(DISTINCT {bucket("trade_timestamp", 1)}) FILTER ({IS_PRICED}) AS bar_total
FROM (SELECT *, unnest([CAST({utc_day_sql("ingest_timestamp")} AS VARCHAR), 'all']) AS period FROM trades)
GROUP BY ALL
"""
