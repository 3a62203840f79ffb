"""Dashboard queries against the prediction store."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.times import TimestampLike
from tickflow.jobs.folding import read_chart_points
from tickflow.operators.chart import CHART_START, build_chart_series
from tickflow.operators.trades import Symbols
from tickflow.sinks.prediction_store import PredictionStore


def utc_today() -> date:
    return datetime.now(UTC).date()


def prediction_chart(
    spark: SparkSession,
    store: PredictionStore,
    symbols: Symbols,
    start: TimestampLike = CHART_START,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Return actual and predicted values per second, averaged over retained and rolled-up runs. Reads only ``symbols``.

    Both bounds are exclusive. ``end`` defaults to the start of the current UTC day; pass a later value for live data.
    """
    return build_chart_series(
        read_chart_points(spark, store, symbols), start, end or utc_today()
    )
