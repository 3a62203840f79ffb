"""Queries on daily quotes and daily bar files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickflow.jobs.experiments import scale_without_leak
from tickflow.operators.chart import CHART_START
from tickflow.operators.daily import (
    SYMBOL_DAYS,
    closing_prices,
    join_batches,
    reconcile_with_quotes,
)
from tickflow.operators.samples import split_samples
from tickflow.operators.scaling import standardise
from tickflow.operators.trades import Symbols
from tickflow.plans.inputs import REPORT_DATE, load_quote_bars
from tickflow.schemas import DAILY_FIELDS, PRICE_COLUMNS
from tickflow.session import materialise, new_scratch_path
from tickflow.sinks.batches import quarantine
from tickflow.sinks.text_files import read_daily_export, write_scaled_export
from tickflow.sources.daily_files import (
    FILE_SERIES,
    file_bars,
    parse_daily_files,
    rejected_daily_lines,
)
from tickflow.sources.tables import read_table


def _read_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_daily_files(read_table(spark, data_dir, "daily_files"))


def historical_close(
    spark: SparkSession,
    data_dir: str,
    symbols: Symbols = None,
    start: str = CHART_START,
    end: str = REPORT_DATE,
) -> DataFrame:
    """Return daily closing prices for the history chart, from ``start`` (inclusive) to ``end`` (exclusive)."""
    return closing_prices(
        read_table(spark, data_dir, "daily_quotes"), start, end, symbols
    )


def reconcile_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trades with the provider's quotes, reporting missing days, close mismatches and out-of-range prices."""
    return reconcile_with_quotes(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "daily_quotes"),
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's ten-day samples chronologically into training and test sets."""
    samples_df = split_samples(load_quote_bars(spark, data_dir), SYMBOL_DAYS)
    return samples_df.select(
        "symbol",
        "quote_date",
        col("window_start").alias("first_date"),
        "bar_idx",
        "split",
    )


def train_only_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise daily bars with a saved scaler fitted on the training period only."""
    scaled_df = scale_without_leak(
        load_quote_bars(spark, data_dir), new_scratch_path(spark, "scaler")
    )
    return scaled_df.select(
        "symbol", "quote_date", col("trains").alias("fitted"), *PRICE_COLUMNS
    )


def scan_ohlc_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file into typed, indexed bars. Malformed lines and files with an invalid header are quarantined."""
    parsed_df = materialise(_read_parsed_files(spark, data_dir))
    quarantine(
        rejected_daily_lines(parsed_df), new_scratch_path(spark, "rejected-daily-lines")
    )
    return file_bars(parsed_df).select(
        "file_name", "bar_idx", "symbol", *DAILY_FIELDS.values()
    )


def export_scaled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each file's standardised bars as CSV under the source file name and read them back."""
    export_dir = new_scratch_path(spark, "scaled-export")
    write_scaled_export(
        standardise(file_bars(_read_parsed_files(spark, data_dir)), FILE_SERIES),
        export_dir,
    )
    return read_daily_export(spark, export_dir, "file_name")


def union_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each symbol's files into one training series, in arrival order."""
    return join_batches(file_bars(_read_parsed_files(spark, data_dir)))
