"""End-to-end tests for the batch jobs, using real input and output files."""

from datetime import date
from pathlib import Path

import pytest
from pytest import approx

from tests import brute_force
from tests.building import (
    NAN,
    START,
    at,
    frames,
    payload,
    predictions,
    collect_sorted_rows,
    make_snapshot_line,
    trade,
    trades,
    synthetic_price,
    write_files,
)
from tickflow import filesystem
from tickflow.jobs import dashboard, folding, loads, predictor
from tickflow.jobs.backfill import backfill_chart
from tickflow.sinks.prediction_store import FileStore
from tickflow.sources.snapshots import list_finished_snapshots


def test_predictor_scores_each_finished_snapshot_once(spark, folder, model, models):
    prices = [synthetic_price(n) for n in range(14)]
    lines = [make_snapshot_line(n, price) for n, price in enumerate(prices)]
    unscored_lines = [make_snapshot_line(n, 1.0, "UNWATCHED") for n in range(12)] + [
        make_snapshot_line(0, 1.0, "SHORT"),
        "cut,line",
    ]
    store = FileStore(f"{folder}/store")

    def run_predictor(state_dir="state"):
        job = predictor.Predictor(
            spark,
            f"{folder}/in",
            ["A", "SHORT"],
            models,
            store,
            f"{folder}/{state_dir}",
        )
        return job.score_new_snapshots()

    for new_files in (
        {"a.csv": "\n".join(lines[:11] + unscored_lines)},
        {"b.csv": "\n".join(lines[4:12])},
        {"FINISHED": "1"},
    ):
        assert run_predictor() == []
        write_files(f"{folder}/in/any [name]", new_files)
    assert run_predictor() == [1]
    write_files(
        f"{folder}/in/chunk_id=2",
        {"a.csv": "\r\n".join(reversed(lines)), "_SUCCESS": ""},
    )
    write_files(f"{folder}/in/chunk_id=3", {"a.csv": "\n".join(lines)})
    assert (run_predictor(), run_predictor(), run_predictor("lost state")) == (
        [2],
        [],
        [1, 2],
    )

    expected_runs = (
        brute_force.expected_single_trade_bar_scores(
            model, brute_force.compute_zscores(prices[:end])
        )
        for end in (12, 14)
    )
    expected = [score for run in expected_runs for score in run]
    stored_rows = collect_sorted_rows(
        store.read(spark), "run_id", "bar_idx", "y_test", "y_pred"
    )
    assert [row[2:] for row in stored_rows] == [approx(score) for score in expected]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/state/quarantine"), "chunk_id", "line_text"
    ) == [(1, "cut,line")]


def test_file_still_being_written_is_not_listed_as_finished(spark, folder, monkeypatch):
    write_files(folder, {"trades.csv": make_snapshot_line(0, 1.0)})
    monkeypatch.setattr(
        "time.sleep",
        lambda _: write_files(folder, {"trades.csv": make_snapshot_line(0, 1.0) * 2}),
    )
    assert list_finished_snapshots(spark, folder) == []


def test_interrupted_rollup_leaves_chart_unchanged(spark, folder, monkeypatch):
    rows = [
        ("A", 1, 0, 1, NAN),
        ("A", 2, 0, 2, 4),
        ("X:A/B", 1, 1, None, 1),
        ("A", 3, 0, 6, 8),
        ("A", 3, 1, 5, 5),
    ]
    store = FileStore(f"{folder}/store")
    store.write(predictions(spark, rows))
    expected = [
        ("A", at(0), 2, 1, 3, 6),
        ("A", at(1), 0, 1, 5, 5),
        ("X:A/B", at(1), 1, 0, None, 1),
    ]
    original_rename = filesystem.rename

    def fail_after_moving_run(session, source, target):
        original_rename(session, source, target)
        if "run_id=" in source:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "rename", fail_after_moving_run)
        folding.roll_up_old_runs(spark, store, at(4), f"{folder}/old")
    assert collect_sorted_rows(folding.read_chart_points(spark, store)) == expected
    folding.roll_up_old_runs(spark, store, at(4), f"{folder}/old")
    assert collect_sorted_rows(folding.read_chart_points(spark, store)) == expected
    assert collect_sorted_rows(store.read(spark), "symbol", "run_id") == [("A", 3)] * 2
    assert collect_sorted_rows(
        dashboard.prediction_chart(spark, store, "A", end=at(1))
    ) == [("A", at(0), 3, 6, 3)]


def test_chart_uses_exclusive_bounds_and_computes_error_from_means(spark, folder):
    rows = [
        ("A", 1, 0, 1, 1),
        ("A", 1, 1, 1, 0),
        ("A", 2, 1, 1, 2),
        ("A", 3, 1, NAN, None),
        ("A", 1, 2, 3, NAN),
    ]
    store = FileStore(folder)
    store.write(predictions(spark, [*rows, ("A", 1, 86400, 1, 1), ("B", 1, 1, 9, 9)]))
    chart_df = dashboard.prediction_chart(
        spark, store, "A", date(2025, 6, 2), "2025-06-03"
    )
    assert collect_sorted_rows(chart_df) == [
        ("A", at(1), 1, 1, 0),
        ("A", at(2), 3, None, None),
    ]


def test_backfill_preserves_feed_order_and_is_idempotent(spark, folder, model):
    timestamps_ms = [int(START.timestamp() + n) * 1000 for n in range(12)]
    # Twenty trades share each timestamp, and the last one sent must become the close.
    payloads = [
        payload(*[{"t": t, "p": 500}] * 19, {"t": t, "p": synthetic_price(n)})
        for n, t in enumerate(timestamps_ms)
    ]
    for _ in range(2):
        chart_df = backfill_chart(
            frames(spark, [*payloads, "noise"]), ["A"], model, folder, end="2025-06-03"
        )
        actual = [
            row[1] for row in collect_sorted_rows(chart_df, "trade_timestamp", "y_test")
        ]
        assert actual == approx(
            brute_force.compute_zscores([synthetic_price(n) for n in range(12)])[9:]
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/quarantine"), "payload"
    ) == [("noise",)]


def test_late_trade_updates_stored_bar_exactly_once(spark, folder):
    late_trade = trade("a", 0.1, 12, ingested=90000)
    trades_df = trades(
        spark, [trade("b", 0.5, 10), trade("b", 0.5, 10), trade("c", 1, 7), late_trade]
    )
    ingest_dates = loads.get_ingest_dates(trades_df)
    for ingest_date in ingest_dates + ingest_dates:
        loads.load_bars(trades_df, ingest_date, folder)
    assert collect_sorted_rows(loads.read_bars(spark, folder)) == [
        ("A", at(0), 10, 12, 12, 10, 2, 2, date(2025, 6, 3)),
        ("A", at(1), 7, 7, 7, 7, 1, 1, date(2025, 6, 2)),
    ]


def test_stale_or_invalid_prediction_does_not_overwrite_latest(spark, folder):
    predictions_df = predictions(
        spark,
        [("A", 1, 0, 1, 1), ("A", 1, 1, 1, 1), ("A", 2, 0, 2, 2), ("A", 3, 0, 3, NAN)],
    )
    for run_id in (2, 3, 1):
        loads.load_latest_predictions(
            predictions_df.where(f"run_id = {run_id}"), f"run-{run_id}", folder
        )
    latest_df = loads.latest_prediction_table(folder).read(spark)
    assert collect_sorted_rows(latest_df, "trade_timestamp", "run_id") == [
        (at(0), 2),
        (at(1), 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/quarantine"), "run_id"
    ) == [(3,)]


def test_deduplication_rewrites_only_retried_runs(spark, folder):
    store = FileStore(folder)
    store.write(
        predictions(
            spark,
            [
                ("A", 1, 0, 1, 1),
                ("A", 1, 0, None, 2),
                ("A", 1, 1, 3, 3),
                ("A", 2, 0, 4, 4),
            ],
        )
    )
    unaffected_files = set(Path(folder, "symbol_key=A/run_id=2").iterdir())
    for _ in range(2):
        loads.deduplicate_retried_runs(spark, store)
        assert collect_sorted_rows(store.read(spark), "prediction_id", "y_test") == [
            (1, None),
            (2, 3),
            (3, 4),
        ]
    assert set(Path(folder, "symbol_key=A/run_id=2").iterdir()) == unaffected_files
