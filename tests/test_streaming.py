"""Tests for the streaming jobs, including restarts from a checkpoint."""

import os
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from tests import brute_force
from tests.building import (
    NAN,
    at,
    frames,
    payload,
    collect_sorted_rows,
    make_snapshot_line,
    trade,
    synthetic_price,
    write_files,
)
from tickflow.jobs.predictor import ProcessedSnapshots
from tickflow.schemas import FEED_FRAME_SCHEMA, STORED_PREDICTION_SCHEMA, TRADE_SCHEMA
from tickflow.session import CLUSTER_TUNING_SETTINGS, create_local_dataframe
from tickflow.sinks.merged_table import MergedTable
from tickflow.sinks.prediction_store import FileStore
from tickflow.sources.files import WatchOptions, read_files
from tickflow.sources.topics import TableTopic
from tickflow.streaming import copies, monitors, producer, snapshots, trades
from tickflow.streaming.live_scores import LiveScorer
from tickflow.streaming.running import Run, await_termination

DUPLICATE_TRADES_AVRO = bytes.fromhex(
    "04" + "02000000000000f83f0241d00f0000000000000040" * 2 + "000a7472616465"
)


class StreamInputFolder:
    """A streaming file source that tests feed by appending Parquet files."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.path = f"{folder}/inbox"
        self.schema = schema
        os.makedirs(self.path)
        self.stream = read_files(spark, self.path, schema, watch=WatchOptions())

    def add(self, rows):
        df = (
            create_local_dataframe(self.spark, rows, self.schema)
            if isinstance(rows, list)
            else rows
        )
        df.coalesce(1).write.mode("append").parquet(self.path)


@pytest.fixture
def run(folder):
    return Run(f"{folder}/checkpoint", drain=True)


def fail_once_after(monkeypatch, target, method_name):
    """Patch a method of ``target`` so that its next call runs to completion and then raises ``InterruptedError``."""
    original = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        original(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(target, method_name, call_then_fail)


def test_producer_publishes_each_accepted_frame_exactly_once(
    spark, folder, run, monkeypatch
):
    source = StreamInputFolder(spark, folder, FEED_FRAME_SCHEMA)
    topic = TableTopic(f"{folder}/topic")
    source.add(frames(spark, [payload({}, {}), "noise"]))
    fail_once_after(monkeypatch, TableTopic, "publish")
    with pytest.raises(StreamingQueryException):
        await_termination(
            producer.start_producer(source.stream, topic, f"{folder}/bad", run)
        )
    source.add(frames(spark, [payload({}, {})], first_id=2))
    await_termination(
        producer.start_producer(source.stream, topic, f"{folder}/bad", run)
    )
    published = collect_sorted_rows(
        topic.read(spark), "record_offset", "record_key", "record_value"
    )
    assert published == [
        (0, None, DUPLICATE_TRADES_AVRO),
        (2, None, DUPLICATE_TRADES_AVRO),
    ]
    rejected_df = spark.read.parquet(f"{folder}/bad")
    assert collect_sorted_rows(rejected_df, "frame_id", "verdict", "payload") == [
        (1, "unreadable", "noise")
    ]


def test_hot_key_duplicates_are_reduced_before_shuffle(spark):
    skewed_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "if(id % 1000 = 0, id, -1) AS key"
    )
    deduped_df = copies.deduplicate_within_arrow_batches(skewed_df, ["key"])
    assert (
        collect_sorted_rows(deduped_df.distinct())
        == collect_sorted_rows(skewed_df.distinct())
        and deduped_df.count() < 40
    )


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_TUNING_SETTINGS], ids=["in memory", "in RocksDB"]
)
def test_dedup_state_survives_restart_and_then_expires(spark, folder, run, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    source = StreamInputFolder(session, folder, TRADE_SCHEMA)
    first = trade("u", 0, 1)
    undated = trade("v", None, NAN)
    stale = trade("w", -1e8, 1, ingested=500)
    for rows in (
        [first, first, undated],
        [first, trade("u", 0, 1, ingested=4), stale],
        [trade("x", 9000, 1)],
    ):
        source.add(rows)
        await_termination(
            query := trades.start_dedup(source.stream, f"{folder}/out", run)
        )
    assert (
        "".join(
            uuid
            for (uuid,) in collect_sorted_rows(
                spark.read.parquet(f"{folder}/out"), "uuid"
            )
        )
        == "uuvwx"
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert bool(list(Path(run.checkpoint).rglob("*.changelog"))) == bool(settings)


def test_stream_fails_when_listed_file_is_missing(spark, folder, run):
    source = StreamInputFolder(spark, folder, TRADE_SCHEMA)
    source.add([trade("a", 0, 1)])

    def move_file_then_read(batch_df, _):
        next(Path(source.path).glob("*.parquet")).rename(f"{folder}/elsewhere")
        batch_df.count()

    with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
        await_termination(run.deliver(source.stream, move_file_then_read))


def test_future_dated_trade_does_not_close_bar_of_on_time_trade(spark, folder, run):
    source = StreamInputFolder(spark, folder, TRADE_SCHEMA)
    opening = trade("a", 0.1, 10, ingested=600)
    furthest_ahead = trade("b", 1200.999, 5, ingested=600.999)
    latest_allowed = trade("c", 0.999, 12, ingested=600.999)
    too_late = trade("d", 0.5, 99, ingested=601)
    for rows in (
        [opening, furthest_ahead],
        [opening, latest_allowed, too_late, trade("e", 9000, 1)],
    ):
        source.add(rows)
        await_termination(
            *trades.start_bars(source.stream, f"{folder}/bars", f"{folder}/aside", run)
        )
    bars = collect_sorted_rows(spark.read.parquet(f"{folder}/bars"))
    assert bars == [("A", at(0), 10, 12, 10, 12, 2), ("A", at(1200), 5, 5, 5, 5, 1)]
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/aside"), "uuid") == [
        ("d",)
    ]


def test_latest_price_ignores_late_and_future_trades(spark, folder, run):
    source = StreamInputFolder(spark, folder, TRADE_SCHEMA)
    late = trade("late", 1, 2, ingested=20)
    future = trade("future", 99, 3, ingested=20)
    for rows in (
        [trade("a", 5, 1), trade("b", 5, 1, "B")],
        [late, future, trade("c", 6, 4, "B")],
    ):
        source.add(rows)
        await_termination(
            trades.start_latest_prices(source.stream, f"{folder}/out", run)
        )
    assert collect_sorted_rows(
        trades.get_latest_price_table(f"{folder}/out").read(spark), "symbol", "price"
    ) == [("A", 1), ("B", 4)]


def test_batch_retry_replays_same_rows_and_is_idempotent(spark, folder, run):
    source = StreamInputFolder(spark, folder, TRADE_SCHEMA)
    write_totals = trades.make_totals_writer(f"{folder}/out")
    seen_batches = []

    def write_and_fail_once(batch_df, batch):
        write_totals(batch_df, batch)
        seen_batches.append((batch.number, batch_df.count()))
        if len(seen_batches) == 1:
            raise InterruptedError

    source.add([trade("a", 0, 1), trade("b", 1, None)])
    with pytest.raises(StreamingQueryException):
        await_termination(run.deliver(source.stream, write_and_fail_once))
    source.add([trade("c", 2, 1)])
    await_termination(run.deliver(source.stream, write_and_fail_once))
    assert seen_batches == [(0, 2), (0, 2), (1, 1)]
    assert collect_sorted_rows(trades.read_totals(spark, f"{folder}/out")) == [
        ("A", 3, 2, at(1), at(3))
    ]


def test_new_checkpoint_does_not_overwrite_previous_stream_batches(spark, folder, run):
    source = StreamInputFolder(spark, folder, TRADE_SCHEMA)
    source.add([trade("a", 0, 1)])
    for name in ("old", "new"):
        await_termination(
            run.branch(name).deliver(
                source.stream, trades.make_totals_writer(f"{folder}/out")
            )
        )
    assert len(list(Path(folder, "out").glob("batch=*"))) == 2


def test_session_window_survives_restart_and_gap_of_exactly_one_minute(
    spark, folder, run
):
    source = StreamInputFolder(spark, folder, FEED_FRAME_SCHEMA)
    for payloads_by_second in ({0: "Ö", 60: None}, {120: "x", 180.001: "yy", 9000: ""}):
        source.add(
            [(0, 1, at(second), text) for second, text in payloads_by_second.items()]
        )
        await_termination(
            run.append_to(monitors.sessionize_feed(source.stream), f"{folder}/out")
        )
    sessions = collect_sorted_rows(spark.read.parquet(f"{folder}/out"))
    assert sessions == [(1, at(0), at(120), 3, 3), (1, at(180.001), at(180.001), 1, 2)]


def test_nan_prediction_triggers_alert_in_all_three_sliding_windows(spark, folder, run):
    source = StreamInputFolder(spark, folder, STORED_PREDICTION_SCHEMA)
    for predictions_by_second in ({0: 1.0}, {600: NAN, 9000: 0.0}):
        source.add(
            [
                (0, "A", 1, at(0), 0.0, y_pred, at(second))
                for second, y_pred in predictions_by_second.items()
            ]
        )
        await_termination(
            run.append_to(monitors.compute_error_alerts(source.stream), f"{folder}/out")
        )
    assert [
        row[1:] for row in collect_sorted_rows(spark.read.parquet(f"{folder}/out"))
    ] == [
        (at(-1200), 1, 0, 1, False),
        (at(-600), 1, 1, 1, True),
        (at(0), 1, 1, 1, True),
        (at(600), 0, 1, None, True),
    ]


@pytest.mark.parametrize(
    "stop_after",
    [(MergedTable, "upsert"), (ProcessedSnapshots, "add")],
    ids=["chart", "count"],
)
def test_rescoring_merges_each_complete_run_into_chart_exactly_once(
    spark, folder, run, model, models, monkeypatch, stop_after
):
    prices = [synthetic_price(n) for n in range(11)]
    lines = [make_snapshot_line(n, price) + "\n" for n, price in enumerate(prices)]

    def run_rescoring():
        store = FileStore(f"{folder}/runs")
        await_termination(
            snapshots.start_rescoring(
                f"{folder}/in", ["A"], models, store, f"{folder}/chart", run
            )
        )

    write_files(f"{folder}/in/one", {"a.csv": "".join(lines[:6]) + "cut,on purpose"})
    run_rescoring()
    write_files(f"{folder}/in/one", {"b.csv": "".join(lines[6:10]), "FINISHED": "1"})
    fail_once_after(monkeypatch, *stop_after)
    with pytest.raises(StreamingQueryException):
        run_rescoring()
    write_files(
        f"{folder}/in/one again", {"a.csv": "".join(lines[:10]), "FINISHED": "1"}
    )
    write_files(f"{folder}/in/two", {"a.csv": "".join(lines), "FINISHED": "2"})
    run_rescoring()
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/chart/quarantine"), "line_text"
    ) == [("cut,on purpose",)]
    first_scores, second_scores = (
        brute_force.expected_single_trade_bar_scores(
            model, brute_force.compute_zscores(prices[:end])
        )
        for end in (10, 11)
    )
    chart_df = snapshots.read_chart(spark, f"{folder}/chart")
    assert collect_sorted_rows(
        chart_df, "trade_timestamp", "run_count", "y_test", "y_pred"
    ) == [
        (at(9), 2, *map(approx, np.mean([first_scores[0], second_scores[0]], axis=0))),
        (at(10), 1, *map(approx, second_scores[1])),
    ]


def test_live_scoring_windows_span_history_micro_batches_and_retry(
    spark, folder, run, model, models, monkeypatch
):
    prices = np.array([synthetic_price(n) for n in range(25)])
    ticks = [trade(n, n, price) for n, price in enumerate(prices)]
    source = StreamInputFolder(spark, folder, TRADE_SCHEMA)
    scorer = LiveScorer(spark, models, f"{folder}/scorer")
    scorer.learn_history(create_local_dataframe(spark, ticks[:6], TRADE_SCHEMA))
    source.add(ticks[6:20])
    await_termination(scorer.start(source.stream, run))
    source.add(ticks[19:] + [trade(n, 100 + n, 1, "NO HISTORY") for n in range(12)])
    fail_once_after(monkeypatch, LiveScorer, "_remember")
    with pytest.raises(StreamingQueryException):
        await_termination(scorer.start(source.stream, run))
    await_termination(scorer.start(source.stream, run))
    expected = brute_force.expected_single_trade_bar_scores(
        model, (prices - prices[:6].mean()) / prices[:6].std()
    )
    assert collect_sorted_rows(scorer.predictions()) == [
        ("A", at(n), *map(approx, score)) for n, score in enumerate(expected, 9)
    ]
    assert spark.read.parquet(f"{run.checkpoint}/bars/recent-0").count() == 9
