"""Build model samples from sliding windows over indexed bars and split them into train and test sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tickflow.operators.scaling import standardise
from tickflow.operators.series import Series, with_bounded_window_columns
from tickflow.schemas import FEATURES, WINDOW_LENGTH

TRAIN_PERCENT = 80


def build_sliding_windows(
    bars: DataFrame,
    keys: Sequence[str] = ("symbol",),
    length: int = WINDOW_LENGTH,
    features: Sequence[str] = FEATURES,
    horizon: int = 0,
    lagged: Mapping[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Build one sample for each bar that has a full window. Bars must be indexed by ``bar_idx``.

    ``y_test`` is the bar's close. ``features`` holds ``length`` bars, oldest first and ignoring time gaps, ending
    ``horizon`` bars earlier. With the default of 0 the window includes the label bar, so the model estimates the
    current close rather than forecasting it. ``lagged`` adds lag columns, given as ``{name: (column, offset)}``.
    """
    if length < 1 or horizon < 0:
        raise ValueError(
            "a window holds at least one bar and cannot end after its label"
        )
    lookback = length - 1 + horizon
    lagged = lagged or {}

    def build_columns(window_spec: WindowSpec) -> dict[str, Column]:
        feature_window = collect_list(array(*features)).over(
            window_spec.rowsBetween(-lookback, -horizon)
        )
        lag_columns = {
            name: lag(column, offset).over(window_spec)
            for name, (column, offset) in lagged.items()
        }
        return {"features": feature_window, "y_test": col("close"), **lag_columns}

    max_lookback = max([lookback, *(offset for _, offset in lagged.values())])
    return with_bounded_window_columns(
        bars, keys, build_columns, before=max_lookback
    ).where(col("bar_idx") >= lookback)


def build_scaled_samples(
    bars: DataFrame,
    series: Series,
    length: int = WINDOW_LENGTH,
    features: Sequence[str] = FEATURES,
    lagged: Mapping[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Standardise each series of raw bars by its own statistics, then build sliding-window samples."""
    return build_sliding_windows(
        standardise(bars, series), series.keys, length, features, lagged=lagged
    )


def feature_columns(
    length: int = WINDOW_LENGTH, features: Sequence[str] = FEATURES
) -> list[Column]:
    """Flatten a sample's window into columns ``low_0``, ``high_0`` and so on, starting from the oldest bar."""
    return [
        expr(f"features[{step}][{feature_idx}] AS {name}_{step}")
        for step in range(length)
        for feature_idx, name in enumerate(features)
    ]


def window_count(length: int = WINDOW_LENGTH) -> Column:
    """Return the number of full windows in ``bar_count`` consecutive bars."""
    return greatest(col("bar_count") - (length - 1), lit(0)).alias("window_count")


def is_training(
    first_label_idx: int = WINDOW_LENGTH - 1, train_percent: int = TRAIN_PERCENT
) -> Column:
    """Return a predicate that is true for indexed bars before their series' test period.

    Each bar from ``first_label_idx`` onwards labels a sample. The earliest ``train_percent`` percent of those
    samples, rounded up, form the training set.
    """
    return (col("bar_idx") - first_label_idx) * 100 < (
        col("series_length") - first_label_idx
    ) * train_percent


def split_samples(
    bars: DataFrame,
    series: Series,
    length: int = WINDOW_LENGTH,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Return each sample's last bar with its ``window_start`` and a chronological ``split``, 'train' or 'test'."""
    indexed_bars = series.annotate(bars, series.position(), carried=series.order)
    samples = with_bounded_window_columns(
        indexed_bars,
        series.keys,
        lambda window_spec: {
            "window_start": lag(series.order[0], length - 1).over(window_spec)
        },
        before=length - 1,
    )
    split = when(is_training(length - 1, train_percent), "train").otherwise("test")
    return samples.where(col("bar_idx") >= length - 1).withColumn("split", split)


def compute_future_closes(
    bars: DataFrame,
    series: Series,
    horizons: Sequence[int] = (1, 5),
    length: int = WINDOW_LENGTH,
) -> DataFrame:
    """For each window and horizon, return the standardised close ``horizon`` bars after the window ends."""

    def build_targets(window_spec: WindowSpec) -> dict[str, Column]:
        targets = [
            struct(
                lit(horizon).alias("horizon"),
                lead("trade_timestamp", horizon)
                .over(window_spec)
                .alias("target_timestamp"),
                lead("close", horizon).over(window_spec).alias("y_test"),
            )
            for horizon in horizons
        ]
        return {"targets": array(*targets)}

    window_ends = standardise(bars, series, ["close"]).where(
        col("bar_idx") >= length - 1
    )
    return (
        with_bounded_window_columns(
            window_ends, series.keys, build_targets, after=max(horizons)
        )
        .select("*", col("close").alias("last_close"), inline("targets"))
        .where(col("target_timestamp").isNotNull())
        .select(
            *series.keys,
            "bar_idx",
            "horizon",
            "trade_timestamp",
            "last_close",
            "target_timestamp",
            "y_test",
        )
    )
