"""Reports on stored predictions: error metrics, largest errors, latency and consistency across runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from tickflow.functions import metrics
from tickflow.functions.numbers import is_finite
from tickflow.functions.times import MICROS_PER_SECOND, MINUTE, micros_between, utc_date
from tickflow.operators.chart import POINT_KEYS, VALUE_COLUMNS
from tickflow.operators.series import Series
from tickflow.schemas import RUN_KEYS

RUN_POINT_KEYS = (*RUN_KEYS, "trade_timestamp")

# A standardised value this close to 0 equals the series mean, up to floating-point error.
ZERO_TOLERANCE = 1e-9


def is_usable() -> Column:
    """Return a non-null predicate that is true when both the actual and predicted values are finite."""
    return coalesce(is_finite(*VALUE_COLUMNS), lit(False))


def keep_latest_attempts(predictions: DataFrame) -> DataFrame:
    """Deduplicate retried runs, keeping the highest ``prediction_id`` per symbol, run and second."""
    latest_values = (
        max_by(name, "prediction_id").alias(name) for name in VALUE_COLUMNS
    )
    return predictions.groupBy(*RUN_POINT_KEYS).agg(
        F.max("prediction_id").alias("prediction_id"), *latest_values
    )


def newest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the last inserted row per symbol and second, breaking ties by highest ``prediction_id``."""
    latest = F.max(
        struct("inserted_at", "prediction_id", "run_id", *VALUE_COLUMNS)
    ).alias("newest")
    return (
        predictions.groupBy("trade_timestamp", "symbol")
        .agg(latest)
        .select(*POINT_KEYS, "newest.*")
    )


def compute_score_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``window_count``, RMSE and MAPE per series, treating labels within ``ZERO_TOLERANCE`` of 0 as 0."""
    label = when(F.abs("y_test") < ZERO_TOLERANCE, 0.0).otherwise(col("y_test"))
    return (
        scored_df.withColumn("y_test", label)
        .groupBy(*keys)
        .agg(
            count("*").alias("window_count"),
            metrics.rmse().alias("rmse"),
            metrics.mape().alias("mape"),
        )
    )


def compute_run_metrics(predictions: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and MAPE per symbol and run, skipping and counting rows with null or non-finite values."""
    masked = predictions.withColumn("y_pred", when(is_usable(), col("y_pred")))
    return masked.groupBy(*RUN_KEYS).agg(
        count("y_pred").alias("pair_count"),
        count_if(isnull("y_pred")).alias("skipped_count"),
        metrics.rmse().alias("rmse"),
        metrics.mae().alias("mae"),
        metrics.mape().alias("mape"),
    )


def compute_run_disagreement(predictions: DataFrame) -> DataFrame:
    """Compute value ranges and flag opposite-sign predictions for each symbol and second scored by multiple runs."""
    ranges = (
        (F.max(name) - F.min(name)).alias(f"{name}_range") for name in VALUE_COLUMNS
    )
    sign_conflict = ((F.max("y_pred") > 0) & (F.min("y_pred") < 0)).alias(
        "sign_conflict"
    )
    return (
        keep_latest_attempts(predictions.where(is_usable()))
        .groupBy(*POINT_KEYS)
        .agg(count("*").alias("run_count"), *ranges, sign_conflict)
        .where(col("run_count") > 1)
    )


def find_largest_errors(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each symbol's ``top_n`` largest absolute errors, at most one per second, ranked by ``error_rank``."""
    sort_key = struct(
        (-metrics.absolute_error()).alias("rank_key"),
        "prediction_id",
        "run_id",
        *VALUE_COLUMNS,
    )
    max_error_per_second = (
        predictions.where(is_usable())
        .groupBy("trade_timestamp", "symbol")
        .agg(F.min(sort_key).alias("worst"))
        .select(*POINT_KEYS, "worst.*")
    )
    # Spark applies the rank limit within each partition before the shuffle, which limits skew from hot symbols.
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy("rank_key", "trade_timestamp")
    )
    return (
        max_error_per_second.withColumns(
            {"error_rank": rank, "error": metrics.absolute_error()}
        )
        .where(col("error_rank") <= top_n)
        .select(
            "symbol",
            "error_rank",
            "trade_timestamp",
            "prediction_id",
            "run_id",
            *VALUE_COLUMNS,
            "error",
        )
    )


def compute_directional_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute how often the prediction gets the direction of the move from the previous actual value right.

    Consecutive rows are compared within a run, because each run has its own scaling.
    """
    series = Series.of_seconds(*RUN_KEYS)
    latest_attempts = keep_latest_attempts(predictions.where(is_usable()))
    with_previous = series.annotate(
        latest_attempts, series.previous("before", "y_test"), carried=["y_pred"]
    )
    is_hit = expr("least(y_test, y_pred) > before OR greatest(y_test, y_pred) < before")
    return (
        with_previous.where(col("before").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("step_count"),
            count_if(col("y_test") != col("before")).alias("move_count"),
            count_if(is_hit).alias("hit_count"),
        )
        .withColumn("hit_rate", try_divide("hit_count", "move_count"))
    )


def compute_prediction_latency(
    predictions: DataFrame, limit_seconds: int = 20 * MINUTE
) -> DataFrame:
    """Summarise latency from each bar to its first usable prediction, with overdue counts, per symbol and trade date.

    The default ``limit_seconds`` is the sum of the collector's and the predictor's sleep intervals.
    """
    bars = (
        predictions.where(is_usable())
        .groupBy(*POINT_KEYS)
        .agg(F.min("inserted_at").alias("first_inserted"))
    )
    delay = micros_between("trade_timestamp", "first_inserted") / MICROS_PER_SECOND
    return bars.groupBy("symbol", utc_date("trade_timestamp").alias("trade_date")).agg(
        count("*").alias("bar_count"),
        avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        count_if(delay > limit_seconds).alias("overdue_count"),
    )
