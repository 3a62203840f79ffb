"""Tests for the predefined queries, using small tables and hand-calculated expected results."""

from datetime import date, timedelta
from math import sqrt

import pytest
from pytest import approx

from tests.building import (
    NAN,
    at,
    frames,
    payload,
    predictions,
    collect_sorted_rows,
    make_linear_model,
    make_snapshot_line,
    trade,
)
from tickflow.model.store import ModelStore
from tickflow.plans import bars, daily, feed, scoring, snapshots, trades
from tickflow.plans import predictions as reports
from tickflow.schemas import TABLE_SCHEMAS
from tickflow.session import create_local_dataframe
from tickflow.sources.tables import table_path

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 6, day) for day in (2, 3, 4))

# After standardisation these alternate between -1 and 1. The three ten-bar windows have labels 1, -1 and 1.
ALTERNATING_PRICES = [9.0, 11.0] * 6


@pytest.fixture
def answer(spark, folder):
    """Return a function that saves the given models and tables, runs a query on them and returns its sorted rows."""

    def run_query(query, *models, **tables):
        for model in models:
            ModelStore(spark, table_path(folder, "model_weights")).save(model)
        for name, rows in tables.items():
            df = (
                create_local_dataframe(spark, rows, TABLE_SCHEMAS[name])
                if isinstance(rows, list)
                else rows
            )
            df.coalesce(1).write.parquet(table_path(folder, name))
        rows = collect_sorted_rows(query(spark, folder))
        return [
            tuple(approx(value) if isinstance(value, float) else value for value in row)
            for row in rows
        ]

    return run_query


def quote(day: int, close: float, symbol: str = "A", **prices: float) -> tuple:
    open_high_low = (prices.get(name, close) for name in ("opening", "high", "low"))
    return (symbol, MONDAY + timedelta(day), *open_high_low, close, close, 1)


def test_chart_downsample(spark, answer):
    rows = [
        ("A", 1, 0, 1, 5),
        ("A", 2, 0, 3, 7),
        ("A", 1, 20, -4, 9),
        ("A", 1, 59, 0, 1),
        ("A", 1, 60, 8, 8),
    ]
    predictions_df = predictions(spark, [*rows, ("A", 1, 30, 99, NAN)])
    assert answer(reports.chart_downsample, stored_predictions=predictions_df) == [
        ("A", at(0), 3, 2, 0, -4, 2, 6, 1, 1, 9),
        ("A", at(60), 1, *[8] * 8),
    ]


def test_run_disagreement(spark, answer):
    retried_rows = [("A", 1, 0, 9, 9), ("A", 1, 0, 1, -1)]
    predictions_df = predictions(
        spark,
        [*retried_rows, ("A", 2, 0, 1.5, 2), ("A", 3, 0, 7, NAN), ("A", 1, 1, 0, 0)],
    )
    assert answer(reports.run_disagreement, stored_predictions=predictions_df) == [
        ("A", at(0), 2, 0.5, 3, True)
    ]


def test_prediction_delay(spark, answer):
    # Row n is inserted at second n, so the two bars get their first valid prediction after 1,201 and 103 seconds.
    rows = [
        ("A", 1, -1200, 0, NAN),
        ("A", 2, -1200, 0, 0),
        ("A", 3, -1200, 0, 0),
        ("A", 3, -100, 0, 0),
    ]
    delays = answer(
        reports.prediction_delay, stored_predictions=predictions(spark, rows)
    )
    assert delays == [("A", MONDAY - timedelta(1), 2, 652, 1201, 1)]


def test_scaler_drift(answer):
    trade_rows = [
        trade(1, 0, 8),
        trade(2, 1, 12),
        trade(3, 2 * 86400, 10),
        trade(4, 2 * 86400 + 1, 22),
    ]
    assert answer(bars.scaler_drift, trades=trade_rows) == [
        ("A", MONDAY, 2, 10, 2, None, None, None),
        ("A", WEDNESDAY, 2, 16, 6, MONDAY, 3, 3),
    ]


def test_trade_quality_report(answer):
    invalid_rows = [trade(2, None, 1), trade(3, 0, NAN), trade(4, 0, 0, volume=-1)]
    ingest_lag_rows = [
        trade(5, 0, 1, ingested=600),
        trade(6, 0, 1, ingested=601),
        trade(7, 9, 1, ingested=8),
    ]
    report = answer(
        trades.trade_quality_report,
        trades=[trade(1, 0, 1)] * 2 + invalid_rows + ingest_lag_rows,
    )
    assert report == [("A", MONDAY, 8, 7, 1, 1, 1, 1, 1, 1, 5)]


def test_approx_busiest_symbols(answer):
    trade_rows = [trade(n, n, 1, symbol) for n, symbol in enumerate("A" * 97 + "BBC")]
    assert answer(trades.approx_busiest_symbols, trades=trade_rows) == [
        (MONDAY, "A", 100, 97),
        (MONDAY, "B", 100, 2),
    ]


def test_subscription_audit(spark, answer):
    frames_df = frames(spark, [payload({"s": "A"}, {"s": "A"}, {"s": "B"}), "noise"])
    audit = answer(
        feed.subscription_audit,
        feed_frames=frames_df,
        subscriptions=[(1, at(0), "A,A, B,")],
    )
    assert audit == [
        (1, " B", 0, "silent"),
        (1, "A", 2, "traded"),
        (1, "B", 1, "unsubscribed"),
    ]


def test_input_ablation(answer):
    # Low and high equal the standardised close and open is its negation, so the model predicts (4 + 2 - 1) * close.
    quotes = [
        quote(day, close, opening=20 - close)
        for day, close in enumerate(ALTERNATING_PRICES)
    ]
    expected_errors = {
        "full": 4,
        "no_high": 2,
        "no_history": 4,
        "no_low": 0,
        "no_open": 5,
        "swapped": 2,
    }
    ablation = answer(
        scoring.input_ablation,
        make_linear_model(low=4, high=2, opening=1),
        daily_quotes=quotes,
    )
    assert ablation == [(name, 3, error) for name, error in expected_errors.items()]


def test_compare_model_versions(answer):
    quotes = list(map(quote, range(12), ALTERNATING_PRICES))
    versions = (make_linear_model(1), make_linear_model(0), make_linear_model(low=2))
    assert answer(scoring.compare_model_versions, *versions, daily_quotes=quotes) == [
        ("A", 1, 3, sqrt(4 / 3), 2 / 3, False),
        ("A", 2, 3, 1, 1, False),
        ("A", 3, 3, 1, 1, True),
    ]


def test_model_against_baselines(answer):
    # Each second also has trades at 8 and 12 before its close, so every bar's standardised midpoint is 0.
    trade_rows = [
        trade(f"{n}-{k}", n, price)
        for n, close in enumerate(ALTERNATING_PRICES)
        for k, price in enumerate((8, 12, close))
    ]
    errors = answer(
        scoring.model_against_baselines, make_linear_model(0.5), trades=trade_rows
    )
    assert errors == [("A", 3, sqrt(2.75 / 3), 2, 1, True)]


def test_predictions_in_prices(answer):
    trade_rows = [
        trade(f"{symbol}{n}", n, 3 * close, symbol)
        for n, close in enumerate(ALTERNATING_PRICES)
        for symbol in "AB"
    ]
    price_predictions = answer(
        scoring.predictions_in_prices,
        make_linear_model(0.5),
        trades=trade_rows,
        watchlist=[("A",)],
    )
    assert price_predictions == [
        ("A", at(9), 33, 31.5, 1.5),
        ("A", at(10), 27, 31.5, 4.5),
        ("A", at(11), 33, 31.5, 1.5),
    ]


def test_snapshot_error_metrics(answer):
    lines = [
        (0, 1, 7, make_snapshot_line(n, close, symbol))
        for n, close in enumerate(ALTERNATING_PRICES)
        for symbol in "AB"
    ]
    errors = answer(
        snapshots.snapshot_error_metrics,
        make_linear_model(0.5),
        snapshot_lines=lines,
        watchlist=[("A",)],
    )
    assert errors == [(7, "A", 3, sqrt(2.75 / 3), 2.5 / 3)]


def test_train_only_scaling(answer):
    # Five of the six samples form the training set. It ends on day 14, so the scaler is fitted without the last close.
    closes = [7.0, 13.0] * 7 + [40.0]
    scaled = answer(
        daily.train_only_scaling, daily_quotes=list(map(quote, range(15), closes))
    )
    assert [row[2:] for row in scaled] == [(True, *[-1] * 4), (True, *[1] * 4)] * 7 + [
        (False, *[10] * 4)
    ]


def test_reconcile_daily_quotes(answer):
    trade_rows = [
        trade(1, 0, 8),
        trade(1, 0, 8),
        trade(2, 1, 9),
        trade(3, 2, 10.5),
        trade(4, 3, NAN),
        trade(5, 2 * 86400, 7),
    ]
    quotes = [quote(0, 10.0, low=11.0, high=9.0), quote(1, NAN), quote(3, 1.0)]
    assert answer(
        daily.reconcile_daily_quotes, trades=trade_rows, daily_quotes=quotes
    ) == [
        ("A", MONDAY, "both", 3, 10.5, 10, 0.5, 1),
        ("A", TUESDAY, "quote_only", 0, None, None, None, None),
        ("A", WEDNESDAY, "trades_only", 1, 7, None, None, None),
    ]
