"""Batch inference on samples.

The weights have a fixed size of about 250 kB and are serialised in the task closure. Samples are passed to the
network as Arrow batches, in the evenly sized tiles produced by windowing.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from tickflow.model.network import Model, predict
from tickflow.operators.bars import build_price_bars
from tickflow.operators.samples import build_scaled_samples
from tickflow.operators.series import Series


def to_window_tensor(features: pa.Array) -> np.ndarray:
    """Return a zero-copy view of an Arrow column of windows, shaped (window, step, feature)."""
    steps = features.flatten()
    return (
        steps.flatten()
        .to_numpy()
        .reshape(len(features), len(steps) // len(features), -1)
    )


def predict_column(model: Model, features: Column | str = "features") -> Column:
    """Return the model's predictions for a column of standardised windows."""
    weights = model.weights

    def predict_batch(windows: pa.Array) -> pa.Array:
        return pa.array(predict(weights, to_window_tensor(windows)))

    return arrow_udf(predict_batch, DoubleType())(features)


def score_samples(samples: DataFrame, model: Model) -> DataFrame:
    """Replace each sample's ``features`` with ``y_pred``. Other columns pass through, so no join is needed."""
    return samples.withColumn("y_pred", predict_column(model)).drop("features")


def score_bars(bars: DataFrame, series: Series, model: Model) -> DataFrame:
    """Standardise, window and score raw bars. A series shorter than the model's window produces no rows."""
    return score_samples(
        build_scaled_samples(bars, series, model.window_length, model.features), model
    )


def score_trades(
    trades: DataFrame, model: Model, keys: tuple[str, ...] = ("symbol",)
) -> DataFrame:
    """Return the actual and predicted standardised close of every one-second bar that has a full window."""
    scored = score_bars(build_price_bars(trades, keys), Series.of_seconds(*keys), model)
    return scored.select(*keys, "trade_timestamp", "bar_idx", "y_test", "y_pred")
