"""Tests that approximate aggregations stay within their stated error bounds of the exact results."""

import numpy as np

from tests.comparing import run_sql
from tickflow.operators import sketches
from tickflow.plans import predictions, predictions_sql, trades, trades_sql


def assert_quantile(estimate, values, quantile, rank_tolerance):
    values = np.array(values)
    assert estimate in values
    assert (
        np.mean(values < estimate) <= quantile + rank_tolerance
        and np.mean(values <= estimate) >= quantile - rank_tolerance
    )


def join_with_exact(estimates_df, data_dir, exact_sql, join_keys):
    statement = f"SELECT * FROM estimates FULL JOIN ({exact_sql}) USING ({join_keys})"
    return run_sql(statement, data_dir, estimates=estimates_df.toArrow()).to_pylist()


def test_price_quantiles(spark, tables):
    exact_sql = trades_sql.DAILY_PRICES
    for row in join_with_exact(
        trades.approx_price_quantiles(spark, tables),
        tables,
        exact_sql,
        "symbol, trade_date",
    ):
        assert row["trade_count"] == len(row["prices"])
        for percentile in (1, 25, 50, 75, 99):
            assert_quantile(
                row[f"p{percentile:02d}"], row["prices"], percentile / 100, 0.005
            )


def test_ingest_lag(spark, tables):
    exact_sql = trades_sql.HOURLY_LAGS
    for row in join_with_exact(
        trades.approx_ingest_lag(spark, tables), tables, exact_sql, "hour_start"
    ):
        lags = row["lags"]
        assert (row["row_count"], row["min_lag_ms"], row["max_lag_ms"]) == (
            len(lags),
            min(lags),
            max(lags),
        )
        for percentile in (50, 95, 99):
            assert_quantile(row[f"p{percentile}_lag_ms"], lags, percentile / 100, 0.002)


def test_distinct_counts(spark, tables):
    exact_sql = trades_sql.EXACT_DISTINCT_COUNTS
    for row in join_with_exact(
        trades.approx_distinct_counts(spark, tables),
        tables,
        exact_sql,
        "symbol, period",
    ):
        assert row["row_count"] == row["row_total"]
        for kind in ("trade", "bar"):
            assert abs(row[f"{kind}_estimate"] - row[f"{kind}_total"]) <= max(
                2, 0.05 * row[f"{kind}_total"]
            )


def test_error_bands(spark, tables):
    exact_sql = predictions_sql.RESIDUALS_AROUND_CUTOFF
    for row in join_with_exact(
        predictions.approx_error_bands(spark, tables), tables, exact_sql, "symbol"
    ):
        holdout_residuals = row["late"] or []
        assert (row["calibration_count"], row["check_count"]) == (
            len(row["early"]),
            len(holdout_residuals),
        )
        assert_quantile(row["band_low"], row["early"], 0.05, 0.005)
        assert_quantile(row["band_high"], row["early"], 0.95, 0.005)
        assert row["covered_count"] == sum(
            row["band_low"] <= residual <= row["band_high"]
            for residual in holdout_residuals
        )


def test_error_bounds_hold_for_group_much_larger_than_sketch_size(spark):
    num_rows = 300_000
    trades_df = spark.range(num_rows).selectExpr(
        "string(id) AS uuid",
        "timestamp_seconds(0) AS ingest_timestamp",
        "double(id * 7919 % 300000) AS price",
        "'HOT' AS symbol",
        "timestamp_millis(id * 100) AS trade_timestamp",
    )
    quantiles = sketches.estimate_price_quantiles(trades_df).first()
    for percentile in (1, 25, 50, 75, 99):
        assert_quantile(
            quantiles[f"p{percentile:02d}"],
            range(num_rows),
            percentile / 100,
            1 / sketches.QUANTILE_ACCURACY,
        )
    counts = sketches.estimate_distinct_counts(trades_df).first()
    assert (
        abs(counts.trade_estimate / num_rows - 1) < 0.05
        and abs(counts.bar_estimate / (num_rows / 10) - 1) < 0.05
    )
