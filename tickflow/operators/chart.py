"""Aggregation of stored predictions into chart series.

Every run rescores its history, so there are many rows per symbol and second. A *point* is their average.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    unix_micros,
    when,
)

from tickflow.functions.metrics import absolute_error
from tickflow.functions.numbers import is_finite
from tickflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    TimestampLike,
    floor_time,
    timestamp_literal,
)

POINT_KEYS = ("symbol", "trade_timestamp")
VALUE_COLUMNS = ("y_test", "y_pred")
CHART_START = "2010-01-01"


def filter_time_range(
    df: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Keep rows whose ``trade_timestamp`` is between ``start`` and ``end``, both exclusive."""
    timestamp = col("trade_timestamp")
    return df.where(
        (timestamp > timestamp_literal(start)) & (timestamp < timestamp_literal(end))
    )


def average_predictions(predictions: DataFrame) -> DataFrame:
    """Average ``y_test`` and ``y_pred`` per symbol and second, ignoring each column's non-finite values."""
    means = (
        avg(when(is_finite(name), col(name))).alias(name) for name in VALUE_COLUMNS
    )
    return predictions.groupBy(*POINT_KEYS).agg(*means)


def build_chart_series(
    points: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return the points in a time range, sorted by symbol and time, with the absolute ``error`` between the means."""
    return (
        filter_time_range(points, start, end)
        .select(*POINT_KEYS, *VALUE_COLUMNS, absolute_error().alias("error"))
        .orderBy(*POINT_KEYS)
    )


def downsample(points: DataFrame, width_seconds: int = MINUTE) -> DataFrame:
    """Reduce both series to their first, last, min and max per interval, which preserves their plotted shape."""
    aggs = []
    for prefix, name in zip(("actual", "predicted"), VALUE_COLUMNS):
        aggs += [
            min_by(name, "trade_timestamp").alias(f"{prefix}_first"),
            max_by(name, "trade_timestamp").alias(f"{prefix}_last"),
            F.min(name).alias(f"{prefix}_min"),
            F.max(name).alias(f"{prefix}_max"),
        ]
    intervals = points.groupBy(
        "symbol", floor_time("trade_timestamp", width_seconds).alias("interval_start")
    )
    return intervals.agg(count("*").alias("point_count"), *aggs)


def compute_rolling_error(
    points: DataFrame, span_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Compute RMSE and bias over the trailing ``span_seconds`` window at each point, excluding the window start.

    Time is bucketed into periods of the window length. Each window is then a prefix of the point's own period plus
    a suffix of the previous one: two running sums. This takes linear time, limits each window partition to two
    periods, and avoids subtraction, so one extreme prediction cannot degrade the precision of later windows.
    """
    span_micros = span_seconds * MICROS_PER_SECOND
    micros = unix_micros("trade_timestamp")
    phase = pmod(micros, lit(span_micros))
    bucketed = points.select(
        *POINT_KEYS,
        (col("y_pred") - col("y_test")).alias("error"),
        phase.alias("phase"),
        posexplode(array(micros - phase, micros - phase + span_micros)).alias(
            "carried", "period"
        ),
    )
    period_window = Window.partitionBy("symbol", "period")
    prefix_window = period_window.orderBy("phase").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = period_window.orderBy(desc("phase"), "carried").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def rolling_sum(expr: str) -> Column:
        prefix_sum = F.expr(f"sum(if(carried = 0, {expr}, 0))").over(prefix_window)
        return prefix_sum + F.expr(f"sum(if(carried = 1, {expr}, 0))").over(
            suffix_window
        )

    sums = bucketed.withColumns(
        {
            "point_count": rolling_sum("1"),
            "errors": rolling_sum("error"),
            "squares": rolling_sum("error * error"),
        }
    )
    return sums.where("carried = 0").selectExpr(
        *POINT_KEYS,
        "point_count",
        "sqrt(squares / point_count) AS rmse",
        "errors / point_count AS bias",
    )
