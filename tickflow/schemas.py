"""Explicit schemas as DDL strings. Readers never use schema inference."""

from collections.abc import Mapping


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


PRICE_COLUMNS = ("low", "high", "open", "close")
FEATURES = ("low", "high", "open")
WINDOW_LENGTH = 10

# Feed message schema. Trade fields: c (condition codes), p (price), s (symbol), t (epoch milliseconds), v (volume).
ENVELOPE_SCHEMA = "struct<data: array<struct<c: array<string>, p: double, s: string, t: bigint, v: double>>, type: string>"

TRADE_FIELDS = {
    "uuid": "string",
    "ingest_timestamp": "timestamp",
    "price": "double",
    "symbol": "string",
    "trade_timestamp": "timestamp",
    "volume": "double",
}
TRADE_SCHEMA = to_ddl(TRADE_FIELDS)
TRADE_KEYS = ("uuid", "ingest_timestamp")

RECORD_POSITION_KEYS = ("topic", "partition_no", "record_offset")
TOPIC_RECORD_SCHEMA = (
    "record_offset bigint, topic string, partition_no bigint, record_key binary, record_value binary, "
    "record_timestamp timestamp, timestamp_type int"
)
LOGGED_TRADE_SCHEMA = (
    f"{TRADE_SCHEMA}, partition_no bigint, record_offset bigint, trade_pos int"
)

# Snapshot CSV fields, in file order.
SNAPSHOT_FIELDS = {
    name: TRADE_FIELDS[name]
    for name in (
        "ingest_timestamp",
        "price",
        "symbol",
        "trade_timestamp",
        "uuid",
        "volume",
    )
}

# Header-to-column mapping and date format for daily bar CSV files.
DAILY_FIELDS = {
    "Date": "bar_date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
}
DAILY_DATE_FORMAT = "dd.MM.yyyy"

FEED_FRAME_SCHEMA = (
    "frame_id bigint, connection_id bigint, received_at timestamp, payload string"
)
DAILY_FILE_SCHEMA = (
    "file_name string, symbol string, arrived_at timestamp, file_text string"
)
DAILY_QUOTE_SCHEMA = (
    "symbol string, quote_date date, open_price double, high_price double, low_price double, "
    "close_price double, adj_close double, volume bigint"
)
STORED_PREDICTION_SCHEMA = (
    "prediction_id bigint, symbol string, run_id bigint, trade_timestamp timestamp, y_test double, "
    "y_pred double, inserted_at timestamp"
)
RUN_KEYS = ("symbol", "run_id")
MODEL_WEIGHTS_SCHEMA = (
    "model_version bigint, tensor_name string, shape array<int>, weights array<double>"
)

TABLE_SCHEMAS = {
    "trades": TRADE_SCHEMA,
    "subscriptions": "connection_id bigint, opened_at timestamp, tickers string",
    "feed_frames": FEED_FRAME_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "log_files": "file_path string, modified_at timestamp, file_text string",
    "snapshot_lines": "line_id bigint, collector_id bigint, chunk_id bigint, line_text string",
    "daily_files": DAILY_FILE_SCHEMA,
    "daily_quotes": DAILY_QUOTE_SCHEMA,
    "stored_predictions": STORED_PREDICTION_SCHEMA,
    "watchlist": "symbol string",
    "model_weights": MODEL_WEIGHTS_SCHEMA,
}
