"""Tests that sinks round-trip data unchanged and that writes are idempotent."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.building import (
    EDGE_CASE_SYMBOLS,
    INF,
    at,
    predictions,
    collect_sorted_rows,
    trade,
    trades,
    write_files,
)
from tickflow import filesystem
from tickflow.session import create_local_dataframe
from tickflow.sinks.merged_table import MergedTable
from tickflow.sinks.prediction_store import ConnectorStore, FileStore, open_store
from tickflow.sinks.snapshots import write_snapshot
from tickflow.sources.snapshots import read_snapshot

BARS_SCHEMA = (
    "symbol string, bar_date date, open double, high double, low double, close double"
)


def read_output_lines(folder: str) -> list[str]:
    (path,) = Path(folder).glob("*.csv")
    return path.read_text(encoding="utf-8").splitlines()


def test_snapshot_round_trips_any_symbol_and_replaces_previous_snapshot(spark, folder):
    symbols = [*EDGE_CASE_SYMBOLS, None, 'a,"b"\\', "two\nlines", "cr\r\nlf", "\ufdd0n"]
    trades_df = trades(
        spark,
        [
            trade(n, n + 0.001, -INF, symbol, volume=None)
            for n, symbol in enumerate(symbols)
        ],
    )
    write_snapshot(trades(spark, [trade("old", 0.5, 1.5)]), folder, file_count=1)
    assert read_output_lines(f"{folder}/slot-a") == [
        "2025-06-02T00:00:01.500Z,1.5,A,2025-06-02T00:00:00.500Z,old,1.0"
    ]
    write_snapshot(trades_df, folder, file_count=3)
    assert collect_sorted_rows(read_snapshot(spark, folder)) == collect_sorted_rows(
        trades_df
    )


def test_failed_write_preserves_previous_snapshot(spark, folder):
    failing_df = (
        trades(spark, [trade("lost", 0, 1.0)])
        .repartition(2)
        .withColumn("price", col("uuid").cast("double"))
    )
    for uuid in ("first", "second", "third"):
        write_snapshot(trades(spark, [trade(uuid, 0, 1.0)]), folder)
        with pytest.raises(PySparkException):
            write_snapshot(failing_df, folder)
        assert collect_sorted_rows(read_snapshot(spark, folder), "uuid") == [(uuid,)]


def test_single_file_snapshot_is_splittable(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    write_snapshot(
        trades(session, [trade(n, n, 1.0, "two\nlines") for n in range(500)]),
        folder,
        file_count=1,
    )
    snapshot_df = read_snapshot(session, folder)
    assert snapshot_df.rdd.getNumPartitions() > 3 and collect_sorted_rows(
        snapshot_df.groupBy("symbol").count()
    ) == [("two\nlines", 500)]


@pytest.mark.parametrize(
    "name", ["notes.txt", "part-0.parquet", "chunk_id=1/part-0.csv"]
)
def test_write_snapshot_refuses_to_overwrite_unrelated_files(spark, folder, name):
    write_files(folder, {name: "keep"})
    with pytest.raises(FileExistsError):
        write_snapshot(trades(spark, []), folder)
    assert Path(folder, name).exists()


STORE_FACTORIES = {
    "parquet": open_store,
    "json": lambda folder: open_store(folder, "json"),
    "append-only connector": lambda folder: ConnectorStore("parquet", {"path": folder}),
}


@pytest.mark.parametrize("make_store", STORE_FACTORIES.values(), ids=STORE_FACTORIES)
def test_rewriting_a_run_replaces_only_that_run(spark, folder, make_store):
    store = make_store(folder)
    initial_rows = [
        (symbol, run_id, second, 1.0, INF)
        for symbol in EDGE_CASE_SYMBOLS
        for run_id in (1, 2)
        for second in (0, 1)
    ]
    store.write(predictions(spark, initial_rows))
    for _ in range(2):
        store.write(predictions(spark, [("A", 2, 5, None, 0.5)]))
    expected = [row for row in initial_rows if row[:2] != ("A", 2)] + [
        ("A", 2, 5, None, 0.5)
    ]
    columns = ("symbol", "run_id", "trade_timestamp", "y_test", "y_pred")
    assert collect_sorted_rows(store.read(spark), *columns) == collect_sorted_rows(
        predictions(spark, expected), *columns
    )
    assert collect_sorted_rows(
        store.read(spark, ["", "007"]).select("symbol").distinct()
    ) == [("",), ("007",)]


def test_reading_one_symbol_prunes_other_partitions(spark, folder, monkeypatch):
    store = FileStore(folder)
    watchlist_df = create_local_dataframe(
        spark, [("X:A/B",), ("absent",)], "symbol string"
    )
    store.write(predictions(spark, [("X:A/B", 1, 0, 1.0, 1.0), ("B", 1, 0, 1.0, 1.0)]))
    with monkeypatch.context() as patch:
        patch.setattr("tickflow.operators.trades.MAX_LISTED_SYMBOLS", 1)
        assert collect_sorted_rows(store.read(spark, watchlist_df), "symbol") == [
            ("X:A/B",)
        ]
    for path in Path(folder, "symbol_key=B").rglob("*.parquet"):
        path.write_text("damaged on purpose for the test")
    assert collect_sorted_rows(store.read(spark, watchlist_df), "symbol") == [
        ("X:A/B",)
    ]


COUNTS_SCHEMA = "key bigint, total bigint"


@pytest.fixture
def counts(spark, folder):
    """Return a table that merges by summing, so a load applied twice is detectable."""
    total = F.sum("total").alias("total")
    return MergedTable(
        folder,
        COUNTS_SCHEMA,
        ("key",),
        lambda: col("key") % 2,
        lambda df: df.groupBy("key").agg(total),
    )


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, counts):
    assert counts.read(spark).count() == 0
    counts.upsert(
        create_local_dataframe(spark, [(1, 1), (2, 1)], COUNTS_SCHEMA), "first"
    )
    unaffected_files = set(Path(counts.folder, "rows/part=0").iterdir())
    for load_id, rows in [
        ("second", [(1, 5), (3, 1)]),
        ("second", [(1, 5), (3, 1)]),
        ("empty", []),
        ("first", [(2, 1)]),
    ]:
        counts.upsert(create_local_dataframe(spark, rows, COUNTS_SCHEMA), load_id)
    assert collect_sorted_rows(counts.read(spark)) == [(1, 6), (2, 1), (3, 1)]
    assert set(Path(counts.folder, "rows/part=0").iterdir()) == unaffected_files


@pytest.mark.parametrize("lost_marker", ["staged", "applied"])
@pytest.mark.parametrize("next_loads", [("second", "third"), ("third", "second")])
def test_interrupted_load_is_applied_exactly_once(
    spark, counts, monkeypatch, lost_marker, next_loads
):
    amounts = {"first": 1, "second": 10, "third": 100}
    original_create_file = filesystem.create_file

    def fail_before_marker(session, path):
        if f"/{lost_marker}/" in path:
            raise InterruptedError
        original_create_file(session, path)

    def apply_load(load_id):
        counts.upsert(
            create_local_dataframe(spark, [(1, amounts[load_id])], COUNTS_SCHEMA),
            load_id,
        )

    apply_load("first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_file", fail_before_marker)
        apply_load("second")
    for load_id in next_loads:
        apply_load(load_id)
    assert collect_sorted_rows(counts.read(spark)) == [(1, 111)]


def test_upsert_rejects_path_traversal_in_load_id(spark, counts):
    with pytest.raises(ValueError):
        counts.upsert(create_local_dataframe(spark, [], COUNTS_SCHEMA), "../elsewhere")
