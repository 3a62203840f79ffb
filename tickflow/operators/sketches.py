"""Approximate aggregations using mergeable sketches, which keep per-group state small regardless of row count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_seconds,
    when,
    xxhash64,
)

from tickflow.functions.times import (
    HOUR,
    TimestampLike,
    floor_time,
    timestamp_literal,
    micros_between,
    utc_date,
)
from tickflow.operators.predictions import is_usable
from tickflow.operators.trades import is_priced, deduplicate_trades
from tickflow.session import materialise

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2^13 registers give distinct counts a standard error of 1.2%.
HLL_PRECISION = 13


def quantile_aggs(column: Column | str, quantiles: Mapping[str, float]) -> list[Column]:
    """Build aggregates for several quantiles from one sketch. Each estimate is an actual value from the group."""
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[idx].alias(name) for idx, name in enumerate(quantiles)]


def estimate_price_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate price quartiles and 1st and 99th percentiles per symbol and UTC day, over deduplicated trades."""
    quantiles = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return (
        deduplicate_trades(
            trades.where(is_priced()), "symbol", "trade_timestamp", "price"
        )
        .groupBy("symbol", utc_date("trade_timestamp").alias("trade_date"))
        .agg(count("*").alias("trade_count"), *quantile_aggs("price", quantiles))
    )


def estimate_ingest_lag(trades: DataFrame) -> DataFrame:
    """Summarise trade-to-ingest lag per ingest hour, in milliseconds rounded down. Duplicates are included."""
    lag_micros = micros_between("trade_timestamp", "ingest_timestamp")
    return (
        trades.where(col("trade_timestamp").isNotNull())
        .select(
            floor_time("ingest_timestamp", HOUR).alias("hour_start"),
            lag_micros.alias("micros"),
        )
        .withColumn("lag", expr("(micros - pmod(micros, 1000)) div 1000"))
        .groupBy("hour_start")
        .agg(
            count("*").alias("row_count"),
            F.min("lag").alias("min_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
            *quantile_aggs(
                "lag", {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}
            ),
        )
    )


def estimate_distinct_counts(trades: DataFrame) -> DataFrame:
    """Estimate distinct trades and one-second bars per symbol, for each ingest day and overall (period 'all').

    The overall estimates are unions of the daily HyperLogLog sketches, so the trades are scanned only once.
    """
    daily_sketches = trades.groupBy(
        "symbol", utc_date("ingest_timestamp").alias("day")
    ).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64("uuid", "ingest_timestamp"), HLL_PRECISION).alias(
            "trades"
        ),
        hll_sketch_agg(
            when(is_priced(), unix_seconds("trade_timestamp")), HLL_PRECISION
        ).alias("bars"),
    )
    return (
        daily_sketches.withColumn(
            "period", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("symbol", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("trades")).alias("trade_estimate"),
            hll_sketch_estimate(hll_union_agg("bars")).alias("bar_estimate"),
        )
    )


def find_heavy_hitters(trades: DataFrame, min_percent: float = 2) -> DataFrame:
    """Return the symbols that account for at least ``min_percent`` percent of an ingest day's rows.

    One counter per symbol and day is smaller than a frequency sketch would be, so ``row_estimate`` is exact.
    """
    symbol_counts = trades.groupBy(
        utc_date("ingest_timestamp").alias("ingest_date"), "symbol"
    ).agg(count("*").alias("row_estimate"))
    daily_totals = symbol_counts.groupBy("ingest_date").agg(
        F.sum("row_estimate").alias("day_rows")
    )
    heavy_hitters = symbol_counts.join(daily_totals, "ingest_date").where(
        col("row_estimate") * 100 >= col("day_rows") * min_percent
    )
    return heavy_hitters.select("ingest_date", "symbol", "day_rows", "row_estimate")


def estimate_error_bands(
    predictions: DataFrame, cutoff: TimestampLike, tail_probability: float = 0.05
) -> DataFrame:
    """Calibrate a residual quantile band per symbol on rows before ``cutoff`` and measure its coverage of the rest."""
    residuals = predictions.where(is_usable()).withColumn(
        "residual", col("y_test") - col("y_pred")
    )
    is_calibration = col("trade_timestamp") < timestamp_literal(cutoff)
    # Sketch results depend on merge order. Materialise the bands so that coverage is measured on the ones returned.
    bands = materialise(
        residuals.where(is_calibration)
        .groupBy("symbol")
        .agg(
            count("*").alias("calibration_count"),
            *quantile_aggs(
                "residual",
                {"band_low": tail_probability, "band_high": 1 - tail_probability},
            ),
        )
    )
    is_covered = col("residual").between(col("band_low"), col("band_high"))
    coverage = (
        residuals.where(~is_calibration)
        .join(bands, "symbol")
        .groupBy("symbol")
        .agg(
            count("*").alias("check_count"), count_if(is_covered).alias("covered_count")
        )
    )
    return (
        bands.join(coverage, "symbol", "left")
        .fillna(0, ["check_count", "covered_count"])
        .select(
            "symbol",
            "calibration_count",
            "check_count",
            "band_low",
            "band_high",
            "covered_count",
        )
    )
