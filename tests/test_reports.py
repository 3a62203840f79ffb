"""Edge-case tests for audits, error reports and baselines."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.building import (
    INF,
    at,
    predictions,
    collect_sorted_rows,
    make_snapshot_line,
    trade,
    trades,
    synthetic_price,
)
from tickflow.operators import audits, baselines, chart, snapshot_audits
from tickflow.operators import predictions as reports
from tickflow.operators.bars import SECOND_BAR_SERIES, build_price_bars
from tickflow.session import create_local_dataframe

LINES_SCHEMA = "collector_id bigint, chunk_id bigint, line_text string"


def test_run_metrics_skip_invalid_rows_and_handle_zero_label(spark):
    pairs_by_run = {
        1: [(1, 0.5), (-2, -1), (0.5, 0.5), (1, INF)],
        2: [(0, 1)],
        3: [(None, 1)],
    }
    predictions_df = predictions(
        spark,
        [
            ("A", run_id, 0, *pair)
            for run_id in pairs_by_run
            for pair in pairs_by_run[run_id]
        ],
    )
    assert collect_sorted_rows(reports.compute_run_metrics(predictions_df)) == [
        ("A", 1, 3, 1, approx(0.645497), 0.5, approx(1 / 3)),
        ("A", 2, 1, 0, 1, 1, 2**52),
        ("A", 3, 0, 1, None, None, None),
    ]


def test_rolling_error_retains_precision_after_extreme_outlier(spark):
    seconds = sorted(
        {0, 599, 600, 601, 1200, *random.Random(2).sample(range(-1500, 3000), 150)}
    )
    errors = {second: 1e12 if second == 0 else math.sin(second) for second in seconds}
    points_df = chart.average_predictions(
        predictions(
            spark, [("A", 1, second, 0, error) for second, error in errors.items()]
        )
    )
    expected = []
    for second in seconds:
        window_errors = np.array(
            [
                error
                for error_second, error in errors.items()
                if second - 600 < error_second <= second
            ]
        )
        expected.append(
            (
                "A",
                at(second),
                len(window_errors),
                approx(np.sqrt(np.mean(window_errors**2))),
                approx(window_errors.mean()),
            )
        )
    assert collect_sorted_rows(chart.compute_rolling_error(points_df)) == expected


def test_directional_accuracy_compares_within_run_regardless_of_time_gaps(spark):
    run_rows = [(0, 1, 1), (9000, 2, 0), (9000, 2, 5), (9001, 2, 9), (99999, 0, 2)]
    predictions_df = predictions(
        spark,
        [*(("A", 1, *row) for row in run_rows), ("A", 2, 5, 7, 7), ("B", 1, 0, 1, 1)],
    )
    assert collect_sorted_rows(
        reports.compute_directional_accuracy(predictions_df)
    ) == [("A", 3, 2, 1, 0.5)]


def test_error_ranking_breaks_ties_by_timestamp_then_id(spark):
    predictions_df = predictions(
        spark,
        [("A", 1, 5, 0, 2), ("A", 1, 3, 0, -2), ("A", 2, 3, 2, 0), ("A", 1, 1, 0, 1)],
    )
    assert collect_sorted_rows(
        reports.find_largest_errors(predictions_df, 2), "error_rank", "prediction_id"
    ) == [(1, 1), (2, 0)]


def test_sessionization_spans_hour_boundaries_and_splits_only_above_gap_threshold(
    spark,
):
    seconds = [0, 61, 200, *range(3000, 11000, 60), 11100, 11101, 20000]
    sessions_df = audits.stretches(
        trades(spark, [trade(n, second + 0.5, 1) for n, second in enumerate(seconds)])
    )
    assert [row[1:] for row in collect_sorted_rows(sessions_df)] == [
        (at(0), at(0), 1, 0, None),
        (at(61), at(61), 1, 0, 61),
        (at(200), at(200), 1, 0, 139),
        (at(3000), at(10980), 134, 125, 2800),
        (at(11100), at(11101), 2, 0, 120),
        (at(20000), at(20000), 1, 0, 8899),
    ]


def test_watermark_ignores_current_batch_and_future_dated_trades(spark):
    rows = [
        trade("sets the frontier", 100, 1, "B", ingested=100),
        trade("dated ahead", 9999, 1, "B", ingested=100),
        trade("same batch", 0, 1, ingested=100),
        trade("just in time", 97, 1, ingested=8000),
        trade("late", 96.5, 1, ingested=8000),
        trade("late too", 96.25, 1, ingested=8000),
    ]
    audit_df = audits.audit_lateness(trades(spark, rows * 2), (3, 60)).where(
        "symbol = 'A'"
    )
    assert collect_sorted_rows(audit_df) == [("A", 3, 4, 2, 1), ("A", 60, 4, 0, 0)]


def test_identical_trades_are_flagged_as_replays_only_across_batches(spark):
    arrivals = [("u", 1), ("v", 1), ("v", 1), ("u", 5), ("w", 9)]
    rows = [
        trade(uuid, 0, 1, ingested=ingest_time) for uuid, ingest_time in arrivals
    ] + [trade("x", 0, 2), trade("y", 0, 2)]
    assert collect_sorted_rows(audits.find_suspected_replays(trades(spark, rows))) == [
        ("A", at(0), 1, 1, 4, 3, at(1), at(9), 2)
    ]


def test_spike_detection_requires_neighbours_on_both_sides(spark):
    prices = [500, 100, 100, 100, 102, 0, 100, 100, 100, 100, 500]
    bars_df = build_price_bars(
        trades(spark, [trade(n, n * 4000, price) for n, price in enumerate(prices)])
    )
    assert collect_sorted_rows(audits.detect_spikes(bars_df)) == [
        ("A", at(20000), 0, 0, 100, 100)
    ]


def test_snapshot_diff_counts_reappearing_trade_as_added(spark):
    uuids_by_snapshot = {
        (1, 1): "aab",
        (1, 4): "bc",
        (1, 7): "ac",
        (1, 8): "",
        (1, 9): "a",
        (2, 5): "a",
    }
    lines = [
        (*key, make_snapshot_line(0, 1, uuid=uuid))
        for key, uuids in uuids_by_snapshot.items()
        for uuid in [*uuids, ""]
    ]
    assert collect_sorted_rows(
        snapshot_audits.diff_snapshots(
            create_local_dataframe(spark, lines, LINES_SCHEMA)
        )
    ) == [
        (1, 1, None, 2, 0, 2, 0),
        (1, 4, 1, 2, 1, 1, 1),
        (1, 7, 4, 2, 1, 1, 1),
        (1, 8, 7, 0, 0, 0, 2),
        (1, 9, 8, 1, 0, 1, 0),
        (2, 5, None, 1, 0, 1, 0),
    ]


def test_coverage_includes_symbols_and_snapshots_without_trades(spark):
    lines = [(1, 1, make_snapshot_line(n / 2, 1)) for n in range(20)] + [
        (1, 1, make_snapshot_line(0, 1, "B")),
        (1, 2, ""),
    ]
    watchlist_df = create_local_dataframe(spark, [("A",), ("B",)], "symbol string")
    assert collect_sorted_rows(
        snapshot_audits.compute_symbol_coverage(
            create_local_dataframe(spark, lines, LINES_SCHEMA), watchlist_df
        )
    ) == [
        (1, "A", 20, 10, 1, "scored"),
        (1, "B", 1, 1, 0, "short"),
        (2, "A", 0, 0, 0, "absent"),
        (2, "B", 0, 0, 0, "absent"),
    ]


@pytest.mark.parametrize("step_seconds", [1, 500, 5000])
def test_blockwise_smoothing_matches_sequential_computation(spark, step_seconds):
    closes = [synthetic_price(n) for n in range(200)]
    rows = [trade(n, n * step_seconds, close) for n, close in enumerate(closes)] + [
        trade("x", 0, 1, "SINGLE")
    ]
    expected = []
    for alpha_percent in (1, 90):
        level, sum_squared_errors = closes[0], 0
        for close in closes[1:]:
            sum_squared_errors += (close - level) ** 2
            level += alpha_percent / 100 * (close - level)
        expected.append(
            (
                "A",
                alpha_percent,
                199,
                approx(math.sqrt(sum_squared_errors / 199), rel=1e-12),
                approx(level, rel=1e-12),
            )
        )
    bars_df = build_price_bars(trades(spark, rows))
    assert (
        collect_sorted_rows(
            baselines.exponential_smoothing(bars_df, SECOND_BAR_SERIES, (1, 90))
        )
        == expected
    )


def test_linear_baseline_matches_ridge_regression(spark):
    prices = np.random.default_rng(3).normal(100, 5, (59, 4))
    rows = [("A", at(n * 900), *bar) for n, bar in enumerate(prices)] + [
        ("FLAT", at(n), 1, 1, 1, 1) for n in range(10)
    ]
    schema = "symbol string, trade_timestamp timestamp, low double, high double, open double, close double"
    scaled = np.array(
        [brute_force.compute_zscores(column.tolist()) for column in prices.T]
    ).T
    train, test = scaled[9:49], scaled[49:]
    weights = np.linalg.lstsq(
        np.vstack([train[:, :3], np.eye(3)]), np.append(train[:, 3], [0, 0, 0])
    )[0]
    rmse = np.sqrt(np.mean((test[:, :3] @ weights - test[:, 3]) ** 2))
    assert collect_sorted_rows(
        baselines.fit_linear_baseline(
            create_local_dataframe(spark, rows, schema), SECOND_BAR_SERIES
        )
    ) == [
        ("A", 40, 10, *map(approx, weights), approx(rmse)),
        ("FLAT", 1, 0, 0, 0, 0, None),
    ]
