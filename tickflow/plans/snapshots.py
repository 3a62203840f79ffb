"""Queries on trade log files and CSV snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.predictor import score_snapshots
from tickflow.operators import snapshot_audits
from tickflow.operators.predictions import compute_score_metrics
from tickflow.plans.inputs import load_current_model, watchlist
from tickflow.schemas import TRADE_FIELDS
from tickflow.sources.snapshots import parse_watched_ticks
from tickflow.sources.tables import read_table
from tickflow.sources.trade_log import log_file_lines, logged_trades, parse_log_lines


def snapshot_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's RMSE and MAPE per snapshot and watchlist symbol."""
    ticks_df = parse_watched_ticks(
        read_table(spark, data_dir, "snapshot_lines"), watchlist(spark, data_dir)
    )
    scored_df = score_snapshots(ticks_df, load_current_model(spark, data_dir))
    return compute_score_metrics(
        scored_df.withColumnRenamed("run_id", "chunk_id"), ["chunk_id", "symbol"]
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each snapshot against its collector's previous one, counting retained, added and lost trades."""
    return snapshot_audits.diff_snapshots(read_table(spark, data_dir, "snapshot_lines"))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watchlist symbols have enough bars to be scored in each snapshot."""
    lines_df = read_table(spark, data_dir, "snapshot_lines")
    return snapshot_audits.compute_symbol_coverage(
        lines_df, read_table(spark, data_dir, "watchlist")
    )


def scan_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all log files into typed trades with their source file path, without deduplicating."""
    parsed_df = parse_log_lines(
        log_file_lines(read_table(spark, data_dir, "log_files"))
    )
    return logged_trades(parsed_df).select("file_path", *TRADE_FIELDS)
