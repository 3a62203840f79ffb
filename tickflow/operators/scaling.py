"""Z-score standardisation of prices per series, using the population standard deviation.

A *scaler* is a table with the series keys, ``bar_count``, and ``<price>_mean`` and ``<price>_scale`` for each
price column. A constant column uses its value as the mean and 1 as the scale, so it standardises to exactly 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tickflow.operators.series import (
    FULL_FRAME,
    SeriesAggregation,
    Series,
    alias_expressions,
)
from tickflow.schemas import PRICE_COLUMNS


def _scaler_stat_exprs(
    name: str, least: str, most: str, mean: str, variance: str
) -> dict[str, str]:
    # Detect constant columns by comparing min and max, since floating-point error can leave a tiny variance.
    return {
        f"{name}_mean": f"if({least} < {most}, {mean}, {least})",
        f"{name}_scale": f"if({least} < {most} AND {variance} > 0, sqrt({variance}), 1d)",
    }


def _scale_columns(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    return bars.withColumns(
        {name: expr(f"({name} - {name}_mean) / {name}_scale") for name in columns}
    )


def fit_scaler(
    bars: DataFrame,
    keys: Sequence[str] = ("symbol",),
    columns: Sequence[str] = PRICE_COLUMNS,
) -> DataFrame:
    """Fit a scaler for each series, weighting all bars equally."""
    stat_exprs = {"bar_count": "count(*)"}
    for name in columns:
        stat_exprs |= _scaler_stat_exprs(
            name, f"min({name})", f"max({name})", f"avg({name})", f"var_pop({name})"
        )
    return bars.groupBy(*keys).agg(*map(expr, alias_expressions(stat_exprs)))


def apply_scaler(
    bars: DataFrame,
    scaler: DataFrame,
    keys: Sequence[str] = ("symbol",),
    columns: Sequence[str] = PRICE_COLUMNS,
) -> DataFrame:
    """Standardise ``bars`` with a previously fitted scaler. Series missing from the scaler are dropped."""
    return _scale_columns(bars.join(scaler.drop("bar_count"), list(keys)), columns)


def unpivot_scaler(scaler: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Unpivot a scaler to one row per series and price, with ``feature``, ``bar_count``, ``mean`` and ``scale``."""
    stack_args = ", ".join(
        f"'{name}', bar_count, {name}_mean, {name}_scale" for name in PRICE_COLUMNS
    )
    return scaler.selectExpr(
        *keys,
        f"stack({len(PRICE_COLUMNS)}, {stack_args}) AS (feature, bar_count, mean, scale)",
    )


def _pooled_statistics(series: Series, columns: Sequence[str]) -> SeriesAggregation:
    """Combine block statistics into series statistics, summing within-block and between-block variance."""
    series_window = series.over_blocks(FULL_FRAME)
    per_block, mean_exprs, stat_exprs = {"_bars": "count(*)"}, {}, {}

    def weighted_average(value: str) -> str:
        return f"sum(_bars * ({value})) {series_window} / sum(_bars) {series_window}"

    for name in columns:
        per_block |= {
            f"_{name}_{function}": f"{function}({name})"
            for function in ("min", "max", "avg", "var_pop")
        }
        mean_exprs[f"_{name}_centre"] = weighted_average(f"_{name}_avg")
        stat_exprs |= _scaler_stat_exprs(
            name,
            least=f"min(_{name}_min) {series_window}",
            most=f"max(_{name}_max) {series_window}",
            mean=f"_{name}_centre",
            variance=weighted_average(
                f"_{name}_var_pop + pow(_{name}_avg - _{name}_centre, 2)"
            ),
        )
    return SeriesAggregation(
        per_block, [mean_exprs, stat_exprs], {name: name for name in stat_exprs}
    )


def standardise(
    bars: DataFrame, series: Series, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Standardise each series by its own statistics and index its bars.

    Adds ``bar_idx``, ``series_length`` and the scaler columns. Scaling and indexing share one pass over the bars.
    """
    return _scale_columns(
        series.annotate(bars, series.position(), _pooled_statistics(series, columns)),
        columns,
    )


def unscale(value_column: str, price_column: str = "close") -> Column:
    """Convert a standardised value back to a price. Requires the scaler columns on each row."""
    return col(value_column) * col(f"{price_column}_scale") + col(
        f"{price_column}_mean"
    )
