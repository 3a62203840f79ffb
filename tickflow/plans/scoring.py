"""Queries that run inference with saved models and compute baselines for comparison."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.model import evaluation
from tickflow.model.scoring import score_trades
from tickflow.operators import baselines
from tickflow.operators.bars import SECOND_BAR_SERIES, build_price_bars
from tickflow.operators.daily import SYMBOL_DAYS
from tickflow.plans.inputs import (
    load_current_model,
    load_quote_bars,
    get_model_store,
    load_second_bars,
    load_watched_trades,
)
from tickflow.session import new_scratch_path
from tickflow.sinks.text_files import read_prediction_export, write_prediction_export
from tickflow.sources.tables import read_table


def lstm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every window of each symbol in the trade log with the current model."""
    return score_trades(
        read_table(spark, data_dir, "trades"), load_current_model(spark, data_dir)
    )


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history of watchlist symbols, export the predictions as CSV per symbol and read them back."""
    export_dir = new_scratch_path(spark, "prediction-export")
    write_prediction_export(
        score_trades(
            load_watched_trades(spark, data_dir), load_current_model(spark, data_dir)
        ),
        export_dir,
    )
    return read_prediction_export(spark, export_dir)


def predictions_in_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions and errors for watchlist symbols in price units rather than standardised values."""
    bars_df = build_price_bars(load_watched_trades(spark, data_dir))
    return evaluation.predict_prices(
        bars_df, SECOND_BAR_SERIES, load_current_model(spark, data_dir)
    )


def model_against_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model with the previous-close and bar-midpoint baselines, per symbol."""
    return evaluation.compare_with_baselines(
        load_second_bars(spark, data_dir),
        SECOND_BAR_SERIES,
        load_current_model(spark, data_dir),
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model version on each symbol's daily history and flag the best one."""
    versions = get_model_store(spark, data_dir).versions()
    return evaluation.compare_versions(
        load_quote_bars(spark, data_dir), SYMBOL_DAYS, versions
    )


def input_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the current model's sensitivity to each input feature, earlier bars and feature order."""
    return evaluation.run_ablation(
        load_quote_bars(spark, data_dir),
        SYMBOL_DAYS,
        load_current_model(spark, data_dir),
    )


def linear_close_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of the closing price for each symbol, as a baseline for the LSTM."""
    return baselines.fit_linear_baseline(
        load_second_bars(spark, data_dir), SECOND_BAR_SERIES
    )


def smoothing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next close using exponential smoothing with three smoothing factors."""
    return baselines.exponential_smoothing(
        load_second_bars(spark, data_dir), SECOND_BAR_SERIES
    )
