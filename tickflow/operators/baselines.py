"""Lightweight baselines to compare the network against: ridge regression and exponential smoothing."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from tickflow.operators.samples import is_training
from tickflow.operators.scaling import standardise
from tickflow.operators.series import BLOCK_COLUMN, Series
from tickflow.schemas import FEATURES, WINDOW_LENGTH


def _fit_ridge(train_products: pa.Array, test_products: pa.Array) -> pa.Array:
    """Return each series' weights followed by its squared test error, given Gram matrices of (features, label)."""
    n_features = len(FEATURES)
    shape = (-1, n_features + 1, n_features + 1)
    train, test = (
        gram.flatten().to_numpy().reshape(shape)
        for gram in (train_products, test_products)
    )
    weights = np.linalg.solve(
        train[:, :n_features, :n_features] + np.eye(n_features),
        train[:, :n_features, n_features:],
    )[:, :, 0]
    residual_coefs = np.pad(weights, [(0, 0), (0, 1)], constant_values=-1)
    squared_error = np.einsum(
        "ni,nij,nj->n", residual_coefs, test, residual_coefs
    ).clip(min=0)
    return pa.array(
        np.column_stack([weights, squared_error]).tolist(), pa.list_(pa.float64())
    )


def fit_linear_baseline(bars: DataFrame, series: Series) -> DataFrame:
    """Fit a per-series ridge regression (penalty 1, no intercept) of the standardised close on the other prices.

    It is trained and tested on the bars that provide the network's labels. Spark aggregates each series into Gram
    matrices, which are sufficient to compute both the weights and the test error.
    """
    columns = (*FEATURES, "close")

    def gram_matrix(condition: str) -> Column:
        pairs = (sorted((left, right)) for left in columns for right in columns)
        return expr(
            f"array({', '.join(f'sum(if({condition}, {a} * {b}, 0))' for a, b in pairs)})"
        )

    label_bars = standardise(bars, series).where(col("bar_idx") >= WINDOW_LENGTH - 1)
    stats = (
        label_bars.withColumn("trains", is_training())
        .groupBy(*series.keys)
        .agg(
            count_if("trains").alias("train_count"),
            count_if(~col("trains")).alias("test_count"),
            gram_matrix("trains").alias("train"),
            gram_matrix("NOT trains").alias("test"),
        )
    )
    fit = col("fit")
    return stats.withColumn(
        "fit", arrow_udf(_fit_ridge, "array<double>")("train", "test")
    ).select(
        *series.keys,
        "train_count",
        "test_count",
        *(fit[index].alias(f"w_{name}") for index, name in enumerate(FEATURES)),
        sqrt(try_divide(fit[len(FEATURES)], col("test_count"))).alias("test_rmse"),
    )


# Smooths one block, using its first close as the initial level. If the true initial level is higher by d,
# each error is lower by d * fade (the cumulative decay factor), so the sum of squared errors is
# squares - 2 * d * mixed + d * d * fades, and the final level is higher by d * fade.
_SMOOTH_BLOCK_SQL = """
    aggregate(
        closes,
        named_struct('start', closes[0], 'level', closes[0], 'fade', 1d, 'squares', 0d, 'mixed', 0d, 'fades', 0d),
        (s, close) -> named_struct(
            'start', s.start,
            'level', s.level + rate * (close - s.level),
            'fade', s.fade * (1 - rate),
            'squares', s.squares + (close - s.level) * (close - s.level),
            'mixed', s.mixed + (close - s.level) * s.fade,
            'fades', s.fades + s.fade * s.fade))
"""

_CHAIN_BLOCKS_SQL = """
    aggregate(
        blocks,
        named_struct('level', blocks[0].start, 'squares', 0d),
        (s, b) -> named_struct(
            'level', b.level + (s.level - b.start) * b.fade,
            'squares', s.squares + b.squares + (s.level - b.start) * ((s.level - b.start) * b.fades - 2 * b.mixed)))
"""


def exponential_smoothing(
    bars: DataFrame, series: Series, rates_percent: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Return the one-step-ahead forecast RMSE and the final smoothed level for each series and smoothing rate.

    The recurrence is linear, so blocks are smoothed independently and their summaries are then combined in order.
    The result is exact, not a truncated approximation.
    """
    blocks = (
        series.blocked(bars)
        .groupBy(*series.keys, BLOCK_COLUMN)
        .agg(
            sort_array(collect_list(struct(*series.order, "close")))["close"].alias(
                "closes"
            )
        )
        .withColumn("rate_percent", explode(lit(list(rates_percent))))
        .withColumn("rate", col("rate_percent") / 100)
        .withColumn("summary", expr(_SMOOTH_BLOCK_SQL))
    )
    summaries = blocks.groupBy(*series.keys, "rate_percent").agg(
        (F.sum(size("closes")) - 1).alias("error_count"),
        sort_array(collect_list(struct(BLOCK_COLUMN, "summary")))["summary"].alias(
            "blocks"
        ),
    )
    return (
        summaries.where(col("error_count") > 0)
        .withColumn("end", expr(_CHAIN_BLOCKS_SQL))
        .selectExpr(
            *series.keys,
            "rate_percent",
            "error_count",
            "sqrt(end.squares / error_count) AS rmse",
            "end.level AS next_close",
        )
    )
