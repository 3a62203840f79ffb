"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tickflow.operators.bars import SECOND_BAR_SERIES
from tickflow.operators.samples import build_scaled_samples
from tickflow.operators.series import BLOCK_COLUMN, SORTED_BLOCK_ROWS, Series
from tickflow.plans import bars, daily, feed, predictions, scoring, snapshots, trades
from tickflow.sinks.prediction_store import FileStore


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        bars.sequence_windows,
        scoring.lstm_score,
        snapshots.snapshot_error_metrics,
        trades.chunk_rows,
    ],
    ids=lambda query: query.__name__,
)
def test_ordered_windows_are_partitioned_by_block_or_tile(spark, small_tables, query):
    plan = get_final_plan(query(spark, small_tables))
    window_specs = re.findall(
        r"(?:row_number\(\)|collect_list\(.*?\)) windowspecdefinition\((.*?)specified",
        plan,
    )
    assert window_specs and all(
        "_block" in spec or "_tile" in spec for spec in window_specs
    )


@pytest.mark.parametrize(
    "query",
    [
        bars.zscore_bars,
        bars.forecast_windows,
        bars.bar_rollups,
        scoring.lstm_score,
        predictions.direction_hit_rate,
        daily.chronological_split,
        feed.topic_offset_audit,
    ],
    ids=lambda query: query.__name__,
)
def test_input_is_scanned_once(spark, small_tables, query):
    assert get_final_plan(query(spark, small_tables)).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        bars.move_from_previous_close,
        daily.reconcile_daily_quotes,
        trades.late_trade_audit,
        feed.filter_subscribed_trades,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_uses_equi_joins_and_no_python_udfs(spark, small_tables, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_final_plan(query(spark, small_tables))
    )


def test_snapshot_watchlist_cross_product_joins_on_bucket_key(spark, small_tables):
    plan = get_final_plan(snapshots.watchlist_coverage(spark, small_tables))
    assert re.search(r"Join \[bucket", plan) and not re.search(
        "Cartesian|NestedLoop|Python", plan
    )


def test_watchlist_filter_is_applied_before_parsing(spark, small_tables):
    above_filter, _, below_filter = get_final_plan(
        snapshots.snapshot_error_metrics(spark, small_tables)
    ).partition(" INSET ")
    assert (
        "RLIKE" in above_filter
        and "from_csv" in below_filter
        and "RLIKE" not in below_filter
    )
    assert "volume" not in above_filter and "ingest_timestamp" not in above_filter


def test_inference_runs_once_per_window(spark, small_tables):
    assert (
        get_final_plan(scoring.predictions_in_prices(spark, small_tables)).count(
            "network_output("
        )
        == 1
    )


def test_date_filter_is_pushed_down_and_columns_are_pruned(spark, small_tables):
    plan = get_final_plan(daily.historical_close(spark, small_tables))
    assert "GreaterThanOrEqual(quote_date" in plan and "open_price" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(predictions.worst_predictions(spark, small_tables)),
    )


def max_partition_share(df, partition_col) -> float:
    sizes = [row[1] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_single_long_series_is_distributed_across_tasks(spark):
    price_exprs = (f"sin(id) AS {name}" for name in ("low", "high", "open", "close"))
    bars_df = spark.range(100_000).selectExpr(
        "'HOT' AS symbol", "timestamp_seconds(id) AS trade_timestamp", *price_exprs
    )
    samples_df = build_scaled_samples(bars_df, SECOND_BAR_SERIES).withColumn(
        "task", spark_partition_id()
    )
    assert max_partition_share(samples_df, "task") < 0.4


def test_rows_with_same_timestamp_are_split_into_blocks(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "'HOT' AS symbol", "0 AS time", "md5(string(id)) AS uuid"
    )
    series = Series(("symbol",), ("time", "uuid"))
    assert (
        max_partition_share(series.blocked(skewed_df), BLOCK_COLUMN)
        <= SORTED_BLOCK_ROWS / 200_000
    )
    indexed_table = (
        series.annotate(skewed_df, series.position()).toArrow().sort_by("uuid")
    )
    assert indexed_table["bar_idx"].to_pylist() == list(range(200_000))


def test_large_run_is_written_by_multiple_tasks(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    run_df = session.range(0, 100_000, 1, 4).selectExpr(
        "'HOT' AS symbol",
        "id div 100000 AS run_id",
        "timestamp_seconds(0) AS trade_timestamp",
        "sin(id) AS y_test",
    )
    FileStore(folder).write(run_df.withColumn("y_pred", col("y_test")))
    assert len(FileStore(folder).read(session).inputFiles()) == 4
