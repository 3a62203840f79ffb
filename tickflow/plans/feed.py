"""Queries on feed frames and topic records."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.backfill import backfill_chart
from tickflow.operators import frames, records
from tickflow.plans.inputs import load_current_model, watchlist
from tickflow.session import materialise, new_scratch_path
from tickflow.sinks.batches import quarantine
from tickflow.sources.tables import read_table
from tickflow.sources.topics import MARKET_TOPIC

BACKFILL_END = "2025-06-07"

_TRADE_FIELDS = ("symbol", "price", "volume", "trade_timestamp")


def valid_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's validation result, showing which are dropped and why. Rejected frames are quarantined."""
    validated_df = frames.validate_frames(read_table(spark, data_dir, "feed_frames"))
    results_df = materialise(frames.drop_accepted_payloads(validated_df))
    quarantine(
        frames.rejected_frames(results_df), new_scratch_path(spark, "rejected-frames")
    )
    return results_df.select("frame_id", "verdict", "message_type", "trade_count")


def flatten_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten feed frames into one typed row per trade, for backfills that bypass the topic."""
    trades_df = frames.frame_trades(read_table(spark, data_dir, "feed_frames"))
    return trades_df.select("frame_id", "trade_pos", *_TRADE_FIELDS)


def filter_subscribed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose symbol is in the subscription list of the connection that received them."""
    trades_df = frames.frame_trades(read_table(spark, data_dir, "feed_frames"))
    subscribed_df = frames.subscribed_trades(
        trades_df, read_table(spark, data_dir, "subscriptions")
    )
    return subscribed_df.select(
        "frame_id", "trade_pos", "connection_id", *_TRADE_FIELDS
    )


def subscription_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag subscribed tickers with no trades (e.g. from extra whitespace or wrong case) and unsubscribed trades."""
    trades_df = frames.frame_trades(read_table(spark, data_dir, "feed_frames"))
    return frames.audit_tickers(trades_df, read_table(spark, data_dir, "subscriptions"))


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each accepted frame to its wire format and return it as hex, without publishing it."""
    accepted_df = frames.parse_accepted_envelopes(
        frames.validate_frames(read_table(spark, data_dir, "feed_frames"))
    )
    encoded_df = records.encode_envelopes(accepted_df.select("frame_id", "envelope"))
    return encoded_df.selectExpr("frame_id", "lower(hex(record_value)) AS value_hex")


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all fields of each topic record, flagging empty and corrupt records."""
    return records.flatten_records(read_table(spark, data_dir, "topic_records"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset gaps and redeliveries that ingestion tolerates, per topic partition."""
    return records.audit_offsets(read_table(spark, data_dir, "topic_records"))


def trade_condition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the market topic's trade count and volume by condition code, a field that ingestion drops."""
    records_df = read_table(spark, data_dir, "topic_records")
    return records.summarize_conditions(
        records_df.where(records_df.topic == MARKET_TOPIC)
    )


def feed_to_chart(
    spark: SparkSession, data_dir: str, end: str = BACKFILL_END
) -> DataFrame:
    """Run the pipeline end to end on raw frames and return the chart series for watchlist symbols."""
    return backfill_chart(
        read_table(spark, data_dir, "feed_frames"),
        watchlist(spark, data_dir),
        load_current_model(spark, data_dir),
        new_scratch_path(spark, "backfill"),
        end=end,
    )
