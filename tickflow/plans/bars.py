"""Queries on OHLC bars aggregated from trades, and on the model samples derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from tickflow.operators import audits, samples, scaling
from tickflow.operators.bars import (
    SECOND_BAR_SERIES,
    build_bars_with_counts,
    build_daily_bars,
    roll_up_bars,
)
from tickflow.operators.daily import moves_from_close
from tickflow.plans.inputs import load_second_bars
from tickflow.schemas import DAILY_DATE_FORMAT, FEATURES, PRICE_COLUMNS, WINDOW_LENGTH
from tickflow.session import new_scratch_path
from tickflow.sinks.text_files import read_daily_export, write_daily_export
from tickflow.sources.tables import read_table


def ohlc_bars(spark: SparkSession, data_dir: str, width_seconds: int = 1) -> DataFrame:
    """Return OHLC bars with trade counts, ordered by symbol and time."""
    return build_bars_with_counts(
        read_table(spark, data_dir, "trades"), width_seconds
    ).orderBy("symbol", "trade_timestamp")


def bar_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute, hour and day bars with volume and volume-weighted average price (VWAP)."""
    return roll_up_bars(read_table(spark, data_dir, "trades"))


def trades_to_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily bars in the CSV format used by training and the file scorer, then read them back."""
    export_dir = new_scratch_path(spark, "daily-export")
    write_daily_export(
        build_daily_bars(read_table(spark, data_dir, "trades")), export_dir
    )
    date_text = date_format("bar_date", DAILY_DATE_FORMAT).alias("date_text")
    return read_daily_export(spark, export_dir).select(
        "symbol", date_text, "open", "high", "low", "close"
    )


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and scale per symbol and price column, fitted on one-second bars."""
    return scaling.unpivot_scaler(scaling.fit_scaler(load_second_bars(spark, data_dir)))


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day scaler drift per symbol, which indicates whether stored statistics can be reused."""
    return audits.compute_scaler_drift(load_second_bars(spark, data_dir))


def zscore_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-second bars with each price column standardised per symbol."""
    scaled_bars = scaling.standardise(
        load_second_bars(spark, data_dir), SECOND_BAR_SERIES
    )
    return scaled_bars.select("symbol", "trade_timestamp", *PRICE_COLUMNS)


def sequence_windows(
    spark: SparkSession,
    data_dir: str,
    length: int = WINDOW_LENGTH,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return model samples with each window flattened into feature columns."""
    lagged = {"first_timestamp": ("trade_timestamp", length - 1)}
    windows = samples.build_scaled_samples(
        load_second_bars(spark, data_dir), SECOND_BAR_SERIES, length, features, lagged
    )
    flat_features = samples.feature_columns(length, features)
    return windows.select(
        "symbol",
        "bar_idx",
        "trade_timestamp",
        "first_timestamp",
        *flat_features,
        "y_test"
    )


def forecast_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels one and five bars after each window, for training a forecasting model."""
    return samples.compute_future_closes(
        load_second_bars(spark, data_dir), SECOND_BAR_SERIES
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose price is an outlier among neighbouring bars and would distort the scaler and the model."""
    return audits.detect_spikes(load_second_bars(spark, data_dir))


def move_from_previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each minute's last price with the symbol's most recent prior daily close."""
    return moves_from_close(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "daily_quotes"),
    )
