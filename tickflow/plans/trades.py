"""Queries on the typed trade log."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import audits, sketches
from tickflow.operators.trades import (
    chunk_trades,
    get_earliest_trades,
    deduplicate_trades,
)
from tickflow.plans.inputs import load_watched_trades
from tickflow.schemas import TRADE_FIELDS
from tickflow.session import new_scratch_path
from tickflow.sinks import snapshots, text_files
from tickflow.sources.snapshots import read_snapshot
from tickflow.sources.tables import read_table
from tickflow.sources.trade_log import read_trade_log


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades and count how many times each appears in the log."""
    return deduplicate_trades(read_table(spark, data_dir, "trades"))


def filter_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to watchlist symbols, the only ones the predictor uses."""
    return load_watched_trades(spark, data_dir)


def write_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed trades as a JSON log for downstream jobs and read it back."""
    output_dir = new_scratch_path(spark, "trade-log")
    text_files.write_trade_log(
        read_table(spark, data_dir, "trades"), output_dir, "all", trades_per_file=0
    )
    return read_trade_log(spark, output_dir).select(*TRADE_FIELDS)


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated trades as a CSV snapshot for the predictor and read it back."""
    output_dir = new_scratch_path(spark, "snapshot")
    snapshots.write_snapshot(
        deduplicate_trades(read_table(spark, data_dir, "trades")), output_dir
    )
    return read_snapshot(spark, output_dir)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five trades for each symbol."""
    return get_earliest_trades(read_table(spark, data_dir, "trades"))


def chunk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's trades into consecutive chunks of 100."""
    return chunk_trades(read_table(spark, data_dir, "trades"))


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, late and future-dated trades per symbol and ingest date."""
    return audits.quality_report(read_table(spark, data_dir, "trades"))


def replayed_trade_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical trades ingested at different times, which key-based deduplication misses."""
    return audits.find_suspected_replays(read_table(spark, data_dir, "trades"))


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late data a stream would drop at several watermark delays, to help choose one."""
    return audits.audit_lateness(read_table(spark, data_dir, "trades"))


def trading_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades, starting a new session after a gap of more than one minute."""
    return audits.stretches(read_table(spark, data_dir, "trades"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily price quantiles per symbol, which are robust to outlier ticks."""
    return sketches.estimate_price_quantiles(read_table(spark, data_dir, "trades"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between trade time and ingest time for each hour."""
    return sketches.estimate_ingest_lag(read_table(spark, data_dir, "trades"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade and bar counts per symbol without deduplicating the log."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, "trades"))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent symbols in each day's feed as watchlist candidates."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "trades"))
