"""Backfill job that runs the end-to-end pipeline on previously captured frames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickflow.functions.times import TimestampLike
from tickflow.jobs.dashboard import prediction_chart
from tickflow.jobs.producer import publish_frames
from tickflow.model.network import Model
from tickflow.model.scoring import score_trades
from tickflow.operators.chart import CHART_START
from tickflow.operators.records import decode_records, extract_trades
from tickflow.operators.trades import Symbols, filter_symbols
from tickflow.sinks.batches import FULL_BATCH_NAME
from tickflow.sinks.prediction_store import FileStore
from tickflow.sinks.snapshots import write_snapshot
from tickflow.sinks.text_files import write_trade_log
from tickflow.sources.snapshots import read_snapshot
from tickflow.sources.topics import TableTopic
from tickflow.sources.trade_log import read_trade_log

RUN_ID = 0


def backfill_chart(
    frames: DataFrame,
    symbols: Symbols,
    model: Model,
    folder: str,
    start: TimestampLike = CHART_START,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Run feed frames through the topic, trade log, snapshot, scoring and store stages, and return the chart series.

    Each stage overwrites its output in a subfolder of ``folder``, so an interrupted backfill is safe to rerun.
    A trade's ingest timestamp is set to its frame's receive time, which is stable across reruns.
    """
    spark = frames.sparkSession
    topic = TableTopic(f"{folder}/topic")
    store = FileStore(f"{folder}/predictions")
    log_folder = f"{folder}/log"
    snapshot_folder = f"{folder}/snapshot"

    publish_frames(frames, topic, f"{folder}/quarantine", FULL_BATCH_NAME)
    records = topic.read(spark).withColumn("ingest_timestamp", col("record_timestamp"))
    write_trade_log(
        extract_trades(decode_records(records)),
        log_folder,
        FULL_BATCH_NAME,
        trades_per_file=0,
    )
    write_snapshot(read_trade_log(spark, log_folder), snapshot_folder)
    predictions = score_trades(
        filter_symbols(read_snapshot(spark, snapshot_folder), symbols), model
    )
    store.write(predictions.withColumn("run_id", lit(RUN_ID)))
    return prediction_chart(spark, store, symbols, start, end)
