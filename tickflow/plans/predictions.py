"""Queries on stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import chart, predictions, sketches
from tickflow.operators.trades import Symbols, filter_symbols
from tickflow.plans.inputs import REPORT_DATE, watchlist
from tickflow.sources.tables import read_table


def _read_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_predictions")


def _load_usable_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart.average_predictions(
        _read_stored_predictions(spark, data_dir).where(predictions.is_usable())
    )


def prediction_chart_series(
    spark: SparkSession,
    data_dir: str,
    symbols: Symbols = None,
    start: str = chart.CHART_START,
    end: str = REPORT_DATE,
) -> DataFrame:
    """Return the chart series for ``symbols`` (default: the watchlist) strictly between ``start`` and ``end``."""
    selected_symbols = watchlist(spark, data_dir) if symbols is None else symbols
    return chart.build_chart_series(
        chart.average_predictions(
            filter_symbols(_read_stored_predictions(spark, data_dir), selected_symbols)
        ),
        start,
        end,
    )


def mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average predictions across runs per symbol and second, with no watchlist or time range filter."""
    return chart.average_predictions(_read_stored_predictions(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample both chart series to first, last, min and max values per minute, for plotting long ranges."""
    return chart.downsample(_load_usable_points(spark, data_dir)).withColumnRenamed(
        "interval_start", "minute_start"
    )


def rolling_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and bias over a trailing ten-minute window for each chart point."""
    return chart.compute_rolling_error(_load_usable_points(spark, data_dir))


def run_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and MAPE per symbol and run."""
    return predictions.compute_run_metrics(_read_stored_predictions(spark, data_dir))


def run_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spread across runs for each symbol and second, which the chart's averaging hides."""
    return predictions.compute_run_disagreement(
        _read_stored_predictions(spark, data_dir)
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten timestamps with the largest absolute prediction error for each symbol."""
    return predictions.find_largest_errors(_read_stored_predictions(spark, data_dir))


def direction_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directional accuracy of predictions per symbol."""
    return predictions.compute_directional_accuracy(
        _read_stored_predictions(spark, data_dir)
    )


def prediction_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each bar to its first prediction, as a measure of chart staleness."""
    return predictions.compute_prediction_latency(
        _read_stored_predictions(spark, data_dir)
    )


def approx_error_bands(
    spark: SparkSession, data_dir: str, cutoff: str = REPORT_DATE
) -> DataFrame:
    """Estimate a 90% error band per symbol from data before ``cutoff`` and validate it on the remaining data."""
    return sketches.estimate_error_bands(
        _read_stored_predictions(spark, data_dir), cutoff
    )
