"""Model evaluation: baseline comparison, version comparison and feature ablation."""

from collections.abc import Iterable
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    map_from_arrays,
    row_number,
    struct,
)

from tickflow.functions import metrics
from tickflow.model.network import Model, predict
from tickflow.model.scoring import (
    predict_column,
    score_bars,
    score_samples,
    to_window_tensor,
)
from tickflow.operators.samples import build_scaled_samples
from tickflow.operators.scaling import unscale
from tickflow.operators.series import Series
from tickflow.session import materialise

ABLATION_VARIANTS = ("full", "no_low", "no_high", "no_open", "no_history", "swapped")

# Maximum number of model versions scored per pass over the samples, which limits the weights held in memory at once.
VERSIONS_PER_PASS = 16


def predict_prices(bars: DataFrame, series: Series, model: Model) -> DataFrame:
    """Return each bar's actual and predicted close, with the prediction converted back from standardised units."""
    scored_df = score_bars(bars.withColumn("price", col("close")), series, model)
    prices_df = scored_df.select(
        *series.keys,
        *series.order,
        col("price").alias("close"),
        unscale("y_pred").alias("estimated_close"),
    )
    return prices_df.withColumn(
        "price_error", metrics.absolute_error("close", "estimated_close")
    )


def compare_with_baselines(bars: DataFrame, series: Series, model: Model) -> DataFrame:
    """Return the per-series RMSE of the model and of two baselines: the previous close and the bar's midpoint."""
    samples_df = build_scaled_samples(
        bars, series, model.window_length, model.features, {"previous": ("close", 1)}
    )
    return (
        score_samples(
            samples_df.withColumn("midpoint", (col("low") + col("high")) / 2), model
        )
        .groupBy(*series.keys)
        .agg(
            count("*").alias("window_count"),
            metrics.rmse().alias("model_rmse"),
            metrics.rmse(estimate="previous").alias("previous_rmse"),
            metrics.rmse(estimate="midpoint").alias("midpoint_rmse"),
        )
        .withColumn(
            "model_wins", col("model_rmse") < least("previous_rmse", "midpoint_rmse")
        )
    )


def _compute_version_errors(
    bars: DataFrame, series: Series, models: list[Model]
) -> DataFrame:
    samples_df = build_scaled_samples(
        bars, series, models[0].window_length, models[0].features
    )
    predictions = [
        struct(
            lit(model.version).cast("bigint").alias("model_version"),
            predict_column(model).alias("y_pred"),
        )
        for model in models
    ]
    return (
        samples_df.select(*series.keys, "y_test", inline(array(*predictions)))
        .groupBy(*series.keys, "model_version")
        .agg(
            count("*").alias("sample_count"),
            metrics.rmse().alias("rmse"),
            metrics.mae().alias("mae"),
        )
    )


def compare_versions(
    bars: DataFrame, series: Series, models: Iterable[Model]
) -> DataFrame:
    """Return error metrics per series and version. ``is_best`` marks the lowest RMSE, with ties going to the newest."""
    error_dfs = []
    for _, compatible_models in groupby(
        models, lambda model: (model.window_length, model.features)
    ):
        while model_batch := list(islice(compatible_models, VERSIONS_PER_PASS)):
            error_dfs.append(
                materialise(_compute_version_errors(bars, series, model_batch))
            )
    if not error_dfs:
        raise LookupError("there is no model to compare")
    rank_window = Window.partitionBy(*series.keys).orderBy(
        "rmse", desc("model_version")
    )
    return reduce(DataFrame.unionByName, error_dfs).withColumn(
        "is_best", row_number().over(rank_window) == 1
    )


def _apply_ablation(
    variant: str, windows: np.ndarray, features: tuple[str, ...]
) -> np.ndarray:
    if variant == "swapped":
        source_features = [
            {"low": "open", "open": "low"}.get(feature, feature) for feature in features
        ]
        return windows[:, :, [features.index(source) for source in source_features]]
    ablated = windows.copy()
    if variant == "no_history":
        ablated[:, :-1] = 0
    elif variant != "full":
        ablated[:, :, features.index(variant.removeprefix("no_"))] = 0
    return ablated


def run_ablation(bars: DataFrame, series: Series, model: Model) -> DataFrame:
    """Return the overall RMSE per variant: unchanged, one feature or the earlier bars zeroed, or two features swapped."""
    weights, features = model.weights, model.features

    def predict_variants(column: pa.Array) -> pa.Array:
        windows = to_window_tensor(column)
        predictions = np.column_stack(
            [
                predict(weights, _apply_ablation(variant, windows, features))
                for variant in ABLATION_VARIANTS
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, predictions.size + 1, len(ABLATION_VARIANTS)),
            predictions.ravel(),
        )

    prediction_map = map_from_arrays(
        lit(list(ABLATION_VARIANTS)),
        arrow_udf(predict_variants, "array<double>")("features"),
    )
    scored_df = build_scaled_samples(
        bars, series, model.window_length, features
    ).select("y_test", explode(prediction_map).alias("variant_name", "y_pred"))
    # Add a null placeholder row per variant, so every variant appears in the report even when there are no samples.
    variants_df = bars.sparkSession.range(1).select(
        explode(lit(list(ABLATION_VARIANTS))).alias("variant_name")
    )
    return (
        scored_df.unionByName(variants_df, allowMissingColumns=True)
        .groupBy("variant_name")
        .agg(count("y_test").alias("sample_count"), metrics.rmse().alias("rmse"))
    )
