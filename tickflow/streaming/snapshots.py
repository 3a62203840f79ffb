"""Streaming versions of the periodic jobs: updating the snapshot, and scoring new snapshots into the chart table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.metrics import absolute_error
from tickflow.functions.times import HOUR
from tickflow.jobs.loads import trade_day
from tickflow.jobs.predictor import ProcessedSnapshots, scan_snapshots, score_snapshots
from tickflow.model.store import ModelStore
from tickflow.operators.chart import POINT_KEYS, VALUE_COLUMNS
from tickflow.operators.trades import (
    TRADE_VALUE_COLUMNS,
    Symbols,
    filter_symbols,
    deduplicate_by_preference,
)
from tickflow.schemas import TRADE_SCHEMA, TRADE_KEYS
from tickflow.session import cached, materialise
from tickflow.sinks.batches import quarantine
from tickflow.sinks.merged_table import MergedTable
from tickflow.sinks.prediction_store import PredictionStore
from tickflow.sinks.snapshots import SLOTS
from tickflow.sources.files import WatchOptions
from tickflow.sources.snapshots import Snapshot, read_markers
from tickflow.sources.trade_log import (
    logged_trades,
    parse_log_lines,
    rejected_log_lines,
)
from tickflow.streaming.running import BatchInfo, Run

_CHART_POINT_SCHEMA = "symbol string, trade_timestamp timestamp, run_count bigint, y_test double, y_pred double"


def get_snapshot_table(folder: str) -> MergedTable:
    """Return the table of first-seen distinct trades, partitioned by ingest hour, which duplicates always share."""
    return MergedTable(
        folder,
        f"{TRADE_SCHEMA}, first_seen_at timestamp",
        TRADE_KEYS,
        lambda: floor(unix_seconds("ingest_timestamp") / HOUR),
        lambda trades: deduplicate_by_preference(
            trades, ("first_seen_at", *TRADE_VALUE_COLUMNS)
        ),
    )


def start_incremental_snapshot(
    lines: DataFrame, folder: str, quarantine_folder: str, run: Run
) -> StreamingQuery:
    """Upsert the trades from a stream of log lines into the snapshot table.

    Trades are deduplicated against the table itself, so a duplicate is detected no matter how late it arrives.
    """

    def upsert_batch(batch_df: DataFrame, batch: BatchInfo) -> None:
        with cached(parse_log_lines(batch_df)) as parsed:
            quarantine(rejected_log_lines(parsed), quarantine_folder, batch.name)
            trades = (
                logged_trades(parsed)
                .drop("file_path")
                .withColumnRenamed("modified_at", "first_seen_at")
            )
            get_snapshot_table(folder).upsert(trades, batch.name)

    return run.deliver(lines, upsert_batch)


def _merge_points(points: DataFrame) -> DataFrame:
    weighted_means = (
        expr(f"sum(run_count * {name}) / sum(run_count) AS {name}")
        for name in VALUE_COLUMNS
    )
    return points.groupBy(*POINT_KEYS).agg(
        F.sum("run_count").alias("run_count"), *weighted_means
    )


def get_chart_table(folder: str) -> MergedTable:
    """Return the table of means across all runs for each symbol and second, partitioned by trade day."""
    return MergedTable(
        folder, _CHART_POINT_SCHEMA, POINT_KEYS, trade_day, _merge_points
    )


def read_chart(spark: SparkSession, folder: str) -> DataFrame:
    return get_chart_table(folder).read(spark).withColumn("error", absolute_error())


def start_rescoring(
    snapshot_folder: str,
    symbols: Symbols,
    model_store: ModelStore,
    prediction_store: PredictionStore,
    chart_folder: str,
    run: Run,
) -> StreamingQuery:
    """Score each snapshot with the latest model, store its prediction run, and merge it into the chart's means.

    The stream reads the ``FINISHED`` markers, so a snapshot is read in full regardless of how its files arrive.
    Processed chunk IDs are recorded in ``chart_folder``, so a redelivered snapshot is skipped. They are written last:
    a batch that is retried before then overwrites its own runs and is applied to the chart only once.
    """
    spark = model_store.spark
    processed = ProcessedSnapshots(spark, f"{chart_folder}/counted")

    def score_batch(markers: DataFrame, batch: BatchInfo) -> None:
        if not (
            pending := processed.pending(Snapshot(*row) for row in markers.collect())
        ):
            return
        if any(snapshot.name in SLOTS for snapshot in pending):
            raise ValueError(
                f"the snapshot in {snapshot_folder} is replaced in place, which a stream would not notice"
            )
        trades = scan_snapshots(
            spark, snapshot_folder, f"{chart_folder}/quarantine", pending
        )
        predictions = materialise(
            score_snapshots(filter_symbols(trades, symbols), model_store.load())
        )
        prediction_store.write(predictions)
        points = predictions.select(
            *POINT_KEYS, lit(1).cast("bigint").alias("run_count"), *VALUE_COLUMNS
        )
        get_chart_table(chart_folder).upsert(points, batch.name)
        processed.add(pending)

    return run.deliver(
        read_markers(spark, snapshot_folder, WatchOptions()), score_batch
    )
