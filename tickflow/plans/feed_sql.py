"""DuckDB reference SQL for the feed queries, except those on binary records, which it cannot decode."""

from tickflow.plans.inputs_sql import (
    IS_PRICED,
    IS_WATCHED,
    ohlc_aggs_sql,
    samples,
    scored,
    second_bars_cte,
)

JUDGED_FRAMES = """documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM feed_frames),
envelopes AS (
    SELECT *, CASE WHEN json_type(body, '$.type') = 'VARCHAR' THEN body ->> '$.type' END AS message_type,
           CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END AS items
    FROM documents),
judged AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'unreadable'
        WHEN message_type IS NULL OR items IS NULL THEN 'bad_envelope'
        WHEN len(items) > len(list_filter(items, lambda item:
            json_type(item, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(item, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(item, '$.s') = 'VARCHAR'
            AND json_type(item, '$.t') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(item ->> '$.t' AS BIGINT) IS NOT NULL
            AND coalesce(json_type(item, '$.c'), 'NULL') IN ('NULL', 'ARRAY')
            AND list_has_all(['NULL', 'VARCHAR'], json_type(item, '$.c[*]')))) THEN 'bad_trade'
        ELSE 'accepted' END AS verdict
    FROM envelopes)"""

FRAME_TRADES = f"""{JUDGED_FRAMES},
frame_items AS (
    SELECT frame_id, connection_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS trade_pos,
           unnest(items) AS item
    FROM judged WHERE verdict = 'accepted'),
frame_trades AS (
    SELECT frame_id, trade_pos, connection_id, item ->> '$.s' AS symbol,
           CAST(item ->> '$.p' AS DOUBLE) AS price, CAST(item ->> '$.v' AS DOUBLE) AS volume,
           CASE WHEN CAST(item ->> '$.t' AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                THEN make_timestamptz(CAST(item ->> '$.t' AS BIGINT) * 1000) END AS trade_timestamp
    FROM frame_items)"""

VALID_ENVELOPES = f"""
WITH {JUDGED_FRAMES}
SELECT frame_id, verdict, message_type, CAST(len(items) AS INTEGER) AS trade_count FROM judged
"""

FLATTEN_TRADES = (
    f"WITH {FRAME_TRADES} SELECT * EXCLUDE (connection_id) FROM frame_trades"
)

FILTER_SUBSCRIBED_TRADES = f"""
WITH {FRAME_TRADES}
SELECT frame_trades.* FROM frame_trades JOIN subscriptions USING (connection_id)
WHERE symbol <> '' AND list_contains(string_split(tickers, ','), symbol)
"""

SUBSCRIPTION_AUDIT = f"""
WITH {FRAME_TRADES},
mentions AS (
    SELECT connection_id, symbol, false AS listed FROM frame_trades
    UNION ALL
    SELECT connection_id, unnest(list_filter(string_split(tickers, ','), lambda piece: piece <> '')), true
    FROM subscriptions)
SELECT connection_id, symbol, count(*) FILTER (NOT listed) AS trade_count,
       CASE WHEN NOT bool_or(listed) THEN 'unsubscribed' WHEN trade_count = 0 THEN 'silent' ELSE 'traded' END AS status
FROM mentions GROUP BY connection_id, symbol
"""

TOPIC_OFFSET_AUDIT = """
WITH offsets AS (
    SELECT topic, partition_no, record_offset, count(*) AS deliveries,
           record_offset - lag(record_offset) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) - 1 AS gap
    FROM topic_records GROUP BY topic, partition_no, record_offset)
SELECT topic, partition_no, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) AS record_count, CAST(sum(deliveries) - count(*) AS BIGINT) AS redelivered_count,
       count(*) FILTER (gap > 0) AS gap_count, last_offset - first_offset + 1 - record_count AS missing_count,
       coalesce(max(gap), 0) AS largest_gap
FROM offsets GROUP BY topic, partition_no
"""

FEED_TO_CHART = f"""
WITH RECURSIVE {FRAME_TRADES},
priced AS (SELECT * FROM frame_trades WHERE {IS_PRICED} AND {IS_WATCHED}),
{second_bars_cte(prices=ohlc_aggs_sql("trade_timestamp, frame_id, trade_pos"))}, {samples()}, {scored()}
SELECT symbol, trade_timestamp, y_test, y_pred, abs(y_test - y_pred) AS error FROM scored
WHERE trade_timestamp > TIMESTAMPTZ '2010-01-01 00:00:00+00' AND trade_timestamp < TIMESTAMPTZ '2025-06-07 00:00:00+00'
"""
