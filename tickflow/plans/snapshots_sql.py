"""DuckDB reference SQL for the trade log and snapshot queries."""

from tickflow.plans.inputs_sql import (
    IS_PRICED,
    SCORED_SNAPSHOTS_CTE,
    SNAPSHOT_FIELDS_CTE,
    SNAPSHOT_TRADES_CTE,
    bucket,
    parse_timestamp_sql,
)

LOG_LINES = r"""log_lines AS (
    SELECT file_path, modified_at, unnest(if(pieces[-1] = '', pieces[:-2], pieces)) AS line_text
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS pieces FROM log_files)
    WHERE ends_with(file_path, '.json'))"""


def _text(field: str) -> str:
    return f"(CASE WHEN json_type(body, '$.{field}') = 'VARCHAR' THEN body ->> '$.{field}' END)"


def _json_number_sql(field: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR {_text(field)} IN ('NaN', 'Infinity', '-Infinity') THEN CAST(body ->> '$.{field}' AS DOUBLE) END"""


LOGGED_TRADES = f"""{LOG_LINES},
logged AS (
    SELECT file_path, {_text("uuid")} AS uuid, {parse_timestamp_sql(_text("ingest_timestamp"))} AS ingest_timestamp,
           {_json_number_sql("price")} AS price, {_text("symbol")} AS symbol,
           {parse_timestamp_sql(_text("trade_timestamp"))} AS trade_timestamp, {_json_number_sql("volume")} AS volume,
           modified_at AS first_seen_at
    FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS body FROM log_lines)
    WHERE uuid IS NOT NULL AND ingest_timestamp IS NOT NULL)"""

SCAN_TRADE_LOG = f"WITH {LOGGED_TRADES} SELECT * EXCLUDE (first_seen_at) FROM logged"

SNAPSHOT_ERROR_METRICS = f"""
WITH RECURSIVE {SCORED_SNAPSHOTS_CTE}
SELECT chunk_id, symbol, count(*) AS window_count, sqrt(avg((actual - y_pred) ** 2)) AS rmse,
       avg(abs(actual - y_pred) / greatest(abs(actual), 2.0 ** (-52))) AS mape
FROM (SELECT *, if(abs(y_test) < 1e-9, 0, y_test) AS actual FROM scored) GROUP BY ALL
"""

SNAPSHOT_CHANGES = f"""
WITH {SNAPSHOT_FIELDS_CTE},
held AS (
    SELECT DISTINCT collector_id, chunk_id, field[1] AS ingested, field[5] AS uuid FROM snapshot_fields
    WHERE ingested IS NOT NULL AND uuid IS NOT NULL),
snapshots AS (
    SELECT *, lag(chunk_id) OVER (PARTITION BY collector_id ORDER BY chunk_id) AS previous_chunk_id
    FROM (SELECT DISTINCT collector_id, chunk_id FROM snapshot_lines)),
compared AS (
    SELECT s.*, bool_or(held.chunk_id = s.chunk_id) AS is_here, bool_or(held.chunk_id <> s.chunk_id) AS was_there
    FROM snapshots s
    LEFT JOIN held ON held.collector_id = s.collector_id AND held.chunk_id IN (s.chunk_id, s.previous_chunk_id)
    GROUP BY s.collector_id, s.chunk_id, s.previous_chunk_id, ingested, uuid)
SELECT collector_id, chunk_id, previous_chunk_id, count(*) FILTER (is_here) AS trade_count,
       count(*) FILTER (is_here AND was_there) AS kept_count,
       count(*) FILTER (is_here AND NOT was_there) AS added_count,
       count(*) FILTER (was_there AND NOT is_here) AS lost_count
FROM compared GROUP BY ALL
"""

WATCHLIST_COVERAGE = f"""
WITH {SNAPSHOT_TRADES_CTE}
SELECT chunk_id, symbol, count(price) AS line_count, count(DISTINCT {bucket("trade_timestamp", 1)}) AS bar_count,
       greatest(bar_count - 9, 0) AS window_count,
       CASE WHEN bar_count = 0 THEN 'absent' WHEN bar_count < 10 THEN 'short' ELSE 'scored' END AS status
FROM (SELECT DISTINCT chunk_id FROM snapshot_lines) CROSS JOIN watchlist
LEFT JOIN (SELECT * FROM snapshot_trades WHERE {IS_PRICED}) USING (chunk_id, symbol)
GROUP BY chunk_id, symbol
"""
