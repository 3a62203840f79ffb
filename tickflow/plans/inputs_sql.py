"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They deliberately use a single window over each full series, so that they verify the block-partitioned operators
independently instead of duplicating their logic.
"""


def utc_day_sql(timestamp_expr: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


def bucket(timestamp_expr: str, seconds: int | str) -> str:
    return (
        f"to_timestamp(floor(epoch_us({timestamp_expr}) / 1e6 / {seconds}) * {seconds})"
    )


def number(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


IS_PRICED = "trade_timestamp IS NOT NULL AND isfinite(price)"
IS_WATCHED = "symbol IN (SELECT symbol FROM watchlist)"
IS_USABLE = "isfinite(y_test) AND isfinite(y_pred)"

PRICED_CTE = f"priced AS (SELECT DISTINCT * FROM trades WHERE {IS_PRICED})"
WATCHED_PRICED_CTE = (
    f"priced AS (SELECT DISTINCT * FROM trades WHERE {IS_PRICED} AND {IS_WATCHED})"
)


def ohlc_aggs_sql(order: str = "trade_timestamp, uuid NULLS FIRST, price") -> str:
    return f"""min(price) AS low, max(price) AS high,
        first(price ORDER BY {order}) AS open, last(price ORDER BY {order}) AS close"""


def second_bars_cte(keys: str = "symbol", prices: str = ohlc_aggs_sql()) -> str:
    """Build the ``bars`` CTE, which aggregates ``priced`` into one-second bars."""
    return f"""bars AS (
        SELECT {keys}, {bucket("trade_timestamp", 1)} AS trade_timestamp, {prices}, count(*) AS trade_count
        FROM priced GROUP BY {keys}, {bucket("trade_timestamp", 1)})"""


QUOTE_BARS_CTE = """bars AS (
    SELECT symbol, quote_date, low_price AS low, high_price AS high, open_price AS open, close_price AS close
    FROM daily_quotes
    WHERE isfinite(low_price) AND isfinite(high_price) AND isfinite(open_price) AND isfinite(close_price))"""

FILE_BARS_CTE = rf"""file_lines AS (
    SELECT file_name, symbol, arrived_at, generate_subscripts(lines, 1) AS line_no,
           string_split(unnest(lines), ',') AS field
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM daily_files)
    WHERE ends_with(file_name, '.csv')
      AND string_split(lines[1], ',')[1:5] = ['Date', 'Open', 'High', 'Low', 'Close']),
typed_lines AS (
    SELECT file_name, symbol, arrived_at, line_no,
           CASE WHEN regexp_full_match(field[1], '\d\d\.\d\d\.\d{{4}}')
                THEN CAST(try_strptime(field[1], '%d.%m.%Y') AS DATE) END AS bar_date,
           {number("field[2]")} AS open, {number("field[3]")} AS high,
           {number("field[4]")} AS low, {number("field[5]")} AS close
    FROM file_lines),
bars AS (
    SELECT * FROM typed_lines
    WHERE bar_date IS NOT NULL AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close))"""

SNAPSHOT_FIELDS_CTE = """snapshot_fields AS (
    SELECT collector_id, chunk_id, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda raw: nullif(CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')) AS field
    FROM snapshot_lines WHERE len(field) = 6)"""

SNAPSHOT_TRADES_CTE = f"""{SNAPSHOT_FIELDS_CTE},
snapshot_trades AS (
    SELECT chunk_id, {parse_timestamp_sql("field[1]")} AS ingest_timestamp, {number("field[2]")} AS price, field[3] AS symbol,
           {parse_timestamp_sql("field[4]")} AS trade_timestamp, field[5] AS uuid, {number("field[6]")} AS volume
    FROM snapshot_fields)"""


def scaled(
    keys: str = "symbol",
    order: str = "trade_timestamp",
    fitted: str = "true",
    source: str = "bars",
) -> str:
    """Build the ``scaled`` CTE: indexed bars with z-scores (``z_low`` etc.), fitted on rows matching ``fitted``."""
    fit_window = f"FILTER ({fitted}) OVER (PARTITION BY {keys})"
    scaling_exprs = ", ".join(
        f"""CASE WHEN min({name}) {fit_window} < max({name}) {fit_window} THEN favg({name}) {fit_window}
                 ELSE min({name}) {fit_window} END AS {name}_mean,
            CASE WHEN min({name}) {fit_window} < max({name}) {fit_window} THEN stddev_pop({name}) {fit_window} ELSE 1 END AS {name}_scale,
            ({name} - {name}_mean) / {name}_scale AS z_{name}"""
        for name in ("low", "high", "open", "close")
    )
    return f"""numbered AS (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) - 1 AS bar_idx,
               count(*) OVER (PARTITION BY {keys}) AS bar_count
        FROM {source}),
    scaled AS (SELECT *, {scaling_exprs} FROM numbered)"""


def samples(
    keys: str = "symbol", order: str = "trade_timestamp", fitted: str = "true"
) -> str:
    """Build the ``samples`` CTE: the rows of ``scaled`` that end a full ten-bar sliding window."""
    return f"""{scaled(keys, order, fitted)},
    samples AS MATERIALIZED (
        SELECT *, z_close AS y_test, lag(z_close) OVER recent AS previous_close,
               first(({order.split(",")[0]})) OVER recent AS window_start,
               list([z_low, z_high, z_open]) OVER recent AS features
        FROM scaled WINDOW recent AS (PARTITION BY {keys} ORDER BY bar_idx ROWS 9 PRECEDING)
        QUALIFY bar_idx >= 9)"""


def scored(
    source: str = "samples",
    versions: str = "SELECT max(model_version) FROM model_weights",
) -> str:
    """Build the ``scored`` CTE: ``source`` rows with ``y_pred`` per model version. Requires ``WITH RECURSIVE``.

    Even recursion steps advance the first LSTM layer by one bar, and odd steps advance the second.
    """
    return f"""units AS MATERIALIZED (
        SELECT k.model_version, layer, unit, list_transform([0, 50, 100, 150], lambda gate:
            list_slice(k.weights || r.weights || b.weights, gate + unit, -1, 200)) AS gates
        FROM range(1, 3) AS layers(layer), range(1, 51) AS numbers(unit),
             model_weights k, model_weights r, model_weights b
        WHERE k.tensor_name = 'lstm' || layer || '_kernel' AND r.tensor_name = 'lstm' || layer || '_recurrent'
          AND b.tensor_name = 'lstm' || layer || '_bias'
          AND r.model_version = k.model_version AND b.model_version = k.model_version),
    gates AS MATERIALIZED (
        SELECT model_version, layer, unit, gates[1] AS i, gates[2] AS f, gates[3] AS g, gates[4] AS o FROM units),
    asked AS MATERIALIZED (
        SELECT *, row_number() OVER () AS sample_id FROM {source}, ({versions}) AS versions(model_version)),
    states(sample_id, tick, hidden, cell, other_hidden, other_cell) AS (
        SELECT sample_id, 0, zeros, zeros, zeros, zeros FROM asked, (SELECT repeat([0.0::DOUBLE], 50) AS zeros)
        UNION ALL
        SELECT sample_id, tick + 1, other_hidden, other_cell, new_hidden, new_cell
        FROM states JOIN (
            SELECT sample_id, list(h ORDER BY unit) AS new_hidden, list(c ORDER BY unit) AS new_cell
            FROM (
                SELECT sample_id, unit,
                       cell[unit] / (1 + exp(least(-list_dot_product(f, x), 700)))
                       + greatest(list_dot_product(g, x), 0) / (1 + exp(least(-list_dot_product(i, x), 700))) AS c,
                       greatest(c, 0) / (1 + exp(least(-list_dot_product(o, x), 700))) AS h
                FROM (
                    SELECT sample_id, model_version, tick % 2 + 1 AS layer, cell,
                           if(tick % 2 = 0, features[tick // 2 + 1], other_hidden) || hidden || [1.0::DOUBLE] AS x
                    FROM states JOIN asked USING (sample_id) WHERE tick < 20)
                JOIN gates USING (model_version, layer))
            GROUP BY sample_id) USING (sample_id)),
    scored AS (
        SELECT asked.*, list_dot_product(other_hidden, k.weights) + b.weights[1] AS y_pred
        FROM asked JOIN states USING (sample_id)
        JOIN model_weights k ON k.model_version = asked.model_version AND k.tensor_name = 'dense_kernel'
        JOIN model_weights b ON b.model_version = asked.model_version AND b.tensor_name = 'dense_bias'
        WHERE tick = 20)"""


SCORED_SNAPSHOTS_CTE = f"""{SNAPSHOT_TRADES_CTE},
priced AS (SELECT * FROM snapshot_trades WHERE {IS_PRICED} AND {IS_WATCHED}),
{second_bars_cte("chunk_id, symbol")}, {samples("chunk_id, symbol")}, {scored()}"""
