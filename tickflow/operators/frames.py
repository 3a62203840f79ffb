"""Validation and parsing of feed frames: JSON payloads expected to contain an envelope of trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    forall,
    from_json,
    isnull,
    lit,
    posexplode,
    regexp_count,
    split,
    when,
)

from tickflow.functions.text import (
    is_json_number,
    json_type_name,
    get_json_field,
    json_string,
    evaluate_once,
    with_json_object,
)
from tickflow.functions.times import epoch_to_timestamp
from tickflow.schemas import ENVELOPE_SCHEMA

ACCEPTED = "accepted"

# Fast path for the feed's canonical serialisation of a valid frame: fixed key order, no whitespace, no escapes.
# Nearly every frame matches, and the regex validates it several times faster than JSON parsing.
_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,17}+)(?:\.\d{1,18}+)?+"
_CONDITIONS_PATTERN = rf"(?:null|\[(?:{_STRING_PATTERN}(?:,{_STRING_PATTERN})*+)?+\])"
_TRADE_PATTERN = rf'\{{"c":{_CONDITIONS_PATTERN},"p":{_NUMBER_PATTERN},"s":{_STRING_PATTERN},"t":[1-9]\d{{0,17}}+,"v":{_NUMBER_PATTERN}\}}'
COMPACT_FRAME_PATTERN = (
    rf'\A\{{"data":\[{_TRADE_PATTERN}(?:,{_TRADE_PATTERN})*+\],"type":"trade"\}}\z'
)


def _is_trade(item: Column) -> Column:
    return (
        is_json_number(get_json_field(item, "p"))
        & is_json_number(get_json_field(item, "v"))
        & (json_type_name(get_json_field(item, "s")) == "STRING")
        & (json_type_name(get_json_field(item, "t")) == "BIGINT")
        & json_type_name(get_json_field(item, "c")).isin(
            "VOID", "ARRAY<VOID>", "ARRAY<STRING>"
        )
    )


def validate_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's ``verdict``, plus its ``message_type`` and ``trade_count`` where they can be parsed.

    The verdict is 'unreadable' if the payload is not a single JSON object, 'bad_envelope' if it lacks a string
    ``type`` or an array ``data``, and 'bad_trade' if any item in ``data`` violates the trade schema. Types are
    checked strictly, with no coercion between strings and numbers.
    """
    payload = col("payload")
    is_compact = col("is_compact")
    body = col("body")
    items = get_json_field(body, "data", "array<variant>")
    message_type = when(is_compact, "trade").otherwise(
        json_string(get_json_field(body, "type"))
    )
    trade_count = when(is_compact, regexp_count(payload, lit(r'\{"c":'))).otherwise(
        array_size(items)
    )
    verdict = (
        when(is_compact, ACCEPTED)
        .when(body.isNull(), "unreadable")
        .when(message_type.isNull() | items.isNull(), "bad_envelope")
        .when(forall(items, _is_trade), ACCEPTED)
        .otherwise("bad_trade")
    )
    flagged_frames = frames.withColumn(
        "is_compact", evaluate_once(payload.rlike(COMPACT_FRAME_PATTERN))
    )
    return (
        with_json_object(flagged_frames, "body", when(~is_compact, payload))
        .withColumn("verdict", evaluate_once(verdict))
        .withColumns({"message_type": message_type, "trade_count": trade_count})
        .drop("is_compact", "body")
    )


def parse_accepted_envelopes(validated_frames: DataFrame) -> DataFrame:
    """Return the accepted frames with the payload parsed into a typed ``envelope``."""
    accepted = validated_frames.where(col("verdict") == ACCEPTED).withColumn(
        "envelope", evaluate_once(from_json("payload", ENVELOPE_SCHEMA))
    )
    return accepted.drop("payload", "verdict", "message_type", "trade_count")


def rejected_frames(validated_frames: DataFrame) -> DataFrame:
    return validated_frames.where(col("verdict") != ACCEPTED)


def drop_accepted_payloads(validated_frames: DataFrame) -> DataFrame:
    """Set the payload of accepted frames to null, so that all verdicts are cheap to store."""
    return validated_frames.withColumn(
        "payload", when(col("verdict") != ACCEPTED, col("payload"))
    )


def explode_trades(envelopes: DataFrame) -> DataFrame:
    """Explode each ``envelope`` into one row per trade, with a zero-based ``trade_pos``. Drops conditions and type."""
    other_columns = [name for name in envelopes.columns if name != "envelope"]
    return envelopes.select(
        *other_columns, posexplode("envelope.data").alias("trade_pos", "trade")
    ).select(
        *other_columns,
        "trade_pos",
        col("trade.s").alias("symbol"),
        col("trade.p").alias("price"),
        col("trade.v").alias("volume"),
        epoch_to_timestamp(col("trade.t")).alias("trade_timestamp"),
    )


def frame_trades(frames: DataFrame) -> DataFrame:
    """Extract the trades from accepted frames, keeping each frame's other columns."""
    return explode_trades(parse_accepted_envelopes(validate_frames(frames)))


def parse_subscribed_symbols(subscriptions: DataFrame) -> DataFrame:
    """Split each connection's comma-separated ``tickers`` into distinct non-empty symbols, without trimming."""
    symbols = subscriptions.select(
        "connection_id", explode(split("tickers", ",")).alias("symbol")
    )
    return symbols.where(col("symbol") != "").distinct()


def subscribed_trades(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Keep trades whose symbol exactly matches one of their connection's subscriptions."""
    return trades.join(
        parse_subscribed_symbols(subscriptions),
        ["connection_id", "symbol"],
        "left_semi",
    )


def audit_tickers(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count trades per connection and symbol, with a ``status`` of 'traded', 'silent' or 'unsubscribed'."""
    trade_counts = trades.groupBy("connection_id", "symbol").agg(
        count("*").alias("trade_count")
    )
    subscribed_symbols = parse_subscribed_symbols(subscriptions).withColumn(
        "listed", lit(True)
    )
    status = (
        when(isnull("listed"), "unsubscribed")
        .when(isnull("trade_count"), "silent")
        .otherwise("traded")
    )
    return trade_counts.join(
        subscribed_symbols, ["connection_id", "symbol"], "full"
    ).select(
        "connection_id",
        "symbol",
        coalesce("trade_count", lit(0)).alias("trade_count"),
        status.alias("status"),
    )
