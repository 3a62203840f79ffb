"""CLI integration tests that use the output of one command as the input to the next."""

import math
import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.building import (
    NAN,
    at,
    make_daily_csv,
    frames,
    make_log_line,
    predictions,
    collect_sorted_rows,
    make_linear_model,
    make_snapshot_line,
    trades,
    write_files,
)
from tickflow.cli import build_parser
from tickflow.jobs.loads import read_bars
from tickflow.operators import predictions as reports
from tickflow.sinks.prediction_store import FileStore
from tickflow.sources.tables import read_table
from tickflow.streaming.daily_files import read_versioned_predictions
from tickflow.streaming.snapshots import read_chart
from tickflow.streaming.trades import get_latest_price_table


@pytest.fixture
def tickflow(spark, folder):
    """Return a CLI runner that uses the test Spark session. An @ prefix marks a path in the test directory."""

    def run(command_line: str) -> None:
        options = vars(
            build_parser().parse_args(
                [arg.replace("@", f"{folder}/") for arg in command_line.split()]
            )
        )
        options.pop("command")(spark, **options)

    return run


def test_monitor_and_history_commands_write_output(
    spark, folder, tickflow, small_tables
):
    for name in ("feed_frames", "stored_predictions"):
        read_table(spark, small_tables, name).write.parquet(f"{folder}/{name}")
    tickflow(
        "watch-feed --frames @feed_frames --output @sessions --checkpoint @state1 --drain"
    )
    tickflow(
        "watch-errors --predictions @stored_predictions --output @alerts --checkpoint @state2 --drain"
    )
    tickflow(
        f"history --quotes {small_tables}/daily_quotes.parquet --start 2025-06-02 --output @closes"
    )
    assert all(
        spark.read.parquet(f"{folder}/{name}").count()
        for name in ("sessions", "alerts", "closes")
    )


def test_reports_read_predictions_generated_from_csv_snapshots(
    spark, folder, tickflow, models, capsys
):
    # Prices alternate between 9 and 11, so the three scored bars have standardised closes of 1, -1, 1.
    csv_text = "\n".join(make_snapshot_line(n, 9.0 + 2 * (n % 2)) for n in range(12))
    for minute, constant in enumerate((0.5, -2.0)):
        models.save(make_linear_model(constant))
        write_files(f"{folder}/in", {"trades.csv": csv_text})
        os.utime(f"{folder}/in/trades.csv", (at(60 * minute).timestamp(),) * 2)
        tickflow(
            "predict --snapshots @in --model @model --store @store --state @state --archive @done --cycles 1"
        )
    assert (
        not os.listdir(f"{folder}/in")
        and [path.read_text() for path in Path(folder).glob("done/*")] == [csv_text] * 2
    )
    errors = collect_sorted_rows(
        spark.read.parquet(f"{folder}/state/errors"),
        "model_version",
        "window_count",
        "rmse",
        "mape",
    )
    expected = [(2, 3, math.sqrt(2.75 / 3), 2.5 / 3), (3, 3, math.sqrt(19 / 3), 7 / 3)]
    assert errors == list(map(pytest.approx, expected))
    assert "0.957427" in capsys.readouterr().out

    stored_df = FileStore(f"{folder}/store").read(spark)
    first_insert, last_insert = (
        time
        for (time,) in collect_sorted_rows(stored_df.select("inserted_at").distinct())
    )
    assert collect_sorted_rows(reports.compute_directional_accuracy(stored_df)) == [
        ("A", 4, 4, 3, 0.75)
    ]
    assert collect_sorted_rows(reports.compute_run_disagreement(stored_df)) == [
        ("A", at(n), 2, 0, 2.5, True) for n in (9, 10, 11)
    ]
    assert (
        collect_sorted_rows(
            reports.newest_predictions(stored_df), "inserted_at", "y_pred"
        )
        == [(last_insert, -2)] * 3
    )
    latency = (first_insert - at(9)).total_seconds()
    assert collect_sorted_rows(reports.compute_prediction_latency(stored_df))[0][
        2:
    ] == pytest.approx((3, latency - 1, latency, 3), abs=1e-3)

    # Write a later row to advance the watermark and close the monitor's windows.
    watermark_df = predictions(spark, [("B", 1, 0, 0, 0)]).withColumn(
        "inserted_at", lit(last_insert + timedelta(hours=1))
    )
    FileStore(f"{folder}/store").write(watermark_df)
    tickflow(
        "watch-errors --predictions @store --output @alerts --checkpoint @monitor --drain"
    )
    windows_df = (
        spark.read.parquet(f"{folder}/alerts")
        .where("pair_count = 6")
        .select("symbol", "rmse", "alert")
    )
    assert collect_sorted_rows(windows_df.distinct()) == [
        ("A", pytest.approx(math.sqrt(21.75 / 6)), True)
    ]
    tickflow("fold --store @store --before 9999-01-01 --archive @folded")
    tickflow("chart --store @store --symbols A --output @chart")
    assert (
        collect_sorted_rows(spark.read.parquet(f"{folder}/chart"), "y_pred")
        == [(-0.75,)] * 3
    )


def test_scorer_trains_initial_model_when_store_is_empty(spark, folder, tickflow):
    write_files(f"{folder}/in", {"A.csv": make_daily_csv(11)})
    tickflow(
        "keep-tuning --input @in --training @in --model @new --state @days --output @out --checkpoint @at --drain"
    )
    assert collect_sorted_rows(
        read_versioned_predictions(spark, f"{folder}/out"), "model_version", "bar_idx"
    ) == [(1, 9), (1, 10)]


def test_file_older_than_max_file_age_raises_until_mtime_is_updated(
    spark, folder, tickflow
):
    command = "latest-prices --log @log --output @out --checkpoint @state --drain"

    def write_log_file(name, mtime_day):
        line = make_log_line(
            name, symbol=name, price=1, trade_timestamp="2025-06-02T00:00:00.000Z"
        )
        write_files(f"{folder}/log/a b+c", {f"{name}.json": line})
        os.utime(
            f"{folder}/log/a b+c/{name}.json", (at(mtime_day * 86400).timestamp(),) * 2
        )

    write_log_file("early", 0)
    write_log_file("recent", 9)
    tickflow(command)
    write_log_file("restored", 1)
    with pytest.raises(RuntimeError, match="restored.json"):
        tickflow(command)
    write_log_file("restored", 9)
    tickflow(command)
    assert get_latest_price_table(f"{folder}/out").read(spark).count() == 3


@pytest.mark.parametrize(
    ("command", "dropped"),
    [
        ("watch-errors", 1),
        ("watch-errors --disorder 180", 0),
        ("watch-feed --disorder 1", 1),
    ],
)
def test_monitor_reports_dropped_late_updates(
    spark, folder, tickflow, command, dropped
):
    # The last row is 110 seconds late, so its session and the first of its three windows have already closed.
    for second in (700, 590):
        batch_df = predictions(spark, [("A", 1, 0, 0, NAN)]).withColumn(
            "inserted_at", lit(at(second))
        )
        batch_df.withColumn("received_at", col("inserted_at")).coalesce(1).write.mode(
            "append"
        ).parquet(f"{folder}/in")
        source_flag = "--frames" if "feed" in command else "--predictions"
        tickflow(
            f"{command} {source_flag} @in --output @out --checkpoint @state --drain"
        )
    late_reports = [
        spark.read.parquet(str(path)).first()
        for path in Path(folder).glob("out/_late/batch=*")
    ]
    assert sum(row.dropped_updates for row in late_reports) == dropped


def test_query_command_runs_named_query(spark, folder, tickflow, small_tables):
    tickflow(
        f"query --name feed.topic_offset_audit --data {small_tables} --output @audit"
    )
    assert spark.read.parquet(f"{folder}/audit").count() > 0


@pytest.mark.parametrize(
    "line",
    ["compact --log @log", "ingest --log @log --quarantine @bad --checkpoint @state"],
)
def test_exits_on_missing_required_option(tickflow, line):
    with pytest.raises(SystemExit):
        tickflow(line)
