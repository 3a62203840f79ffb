"""Tests that a store partitioned by run is written, read and rolled up without expensive per-run operations."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.building import at, predictions, collect_sorted_rows
from tickflow import filesystem
from tickflow.jobs import folding, loads
from tickflow.sinks.prediction_store import FileStore


def make_prediction_runs(spark, num_runs):
    return predictions(
        spark, [("A", run_id, 0, 1.0, 2.0) for run_id in range(num_runs)]
    )


@pytest.fixture
def reads(monkeypatch):
    calls, original_read = [], FileStore.read
    monkeypatch.setattr(
        FileStore, "read", lambda *args: calls.append(args) or original_read(*args)
    )
    return calls


def test_rollup_reads_store_once_and_moves_runs_without_resolving_each_path(
    spark, folder, reads, monkeypatch
):
    store = FileStore(f"{folder}/store")
    resolved_paths = []
    original_resolve = filesystem._resolve
    store.write(make_prediction_runs(spark, 40))
    monkeypatch.setattr(
        filesystem,
        "_resolve",
        lambda session, path: resolved_paths.append(path)
        or original_resolve(session, path),
    )
    folding.roll_up_old_runs(spark, store, at(30), f"{folder}/old")
    assert len(reads) == 1 and not any("run_id=" in path for path in resolved_paths)
    assert len(list(Path(folder, "old").glob("*/run-*"))) == 30
    assert collect_sorted_rows(folding.read_chart_points(spark, store)) == [
        ("A", at(0), 30, 10, 1, 2)
    ]


def test_single_write_adds_new_runs_and_overwrites_existing_runs(spark, folder):
    store = FileStore(f"{folder}/a store")
    store.write(make_prediction_runs(spark, 2))
    daily_rows = [
        ("A", run_id, day * 86400, 5.0, 5.0)
        for run_id in (1, 2, None)
        for day in range(8)
    ]
    store.write(predictions(spark, daily_rows))
    counts_df = store.read(spark).fillna(-1).groupBy("run_id", "y_test").count()
    assert collect_sorted_rows(counts_df) == [
        (-1, 5, 8),
        (0, 1, 1),
        (1, 5, 8),
        (2, 5, 8),
    ]


def test_failed_write_leaves_no_partial_output(spark, folder):
    failing_df = (
        make_prediction_runs(spark, 4)
        .repartition(2)
        .withColumn("y_test", col("symbol").cast("double"))
    )
    with pytest.raises(PySparkException):
        FileStore(folder).write(failing_df)
    assert not list(Path(folder).iterdir())


def test_deduplication_scans_store_once(spark, folder, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    predictions_df = predictions(
        spark, [("A", 1, 0, 1, 1), ("A", 1, 0, 2, 2), ("A", 2, 0, 3, 3)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            FileStore,
            "read",
            lambda *_: predictions_df.mapInArrow(count_rows, predictions_df.schema),
        )
        loads.deduplicate_retried_runs(spark, FileStore(folder))
    assert rows_scanned.value == 3 and collect_sorted_rows(
        FileStore(folder).read(spark), "run_id", "y_test"
    ) == [(1, 2)]
