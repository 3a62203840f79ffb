"""Streaming ingest of topic records into the JSON trade log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tickflow import filesystem
from tickflow.operators.records import decode_records, extract_trades
from tickflow.session import cached
from tickflow.sinks.batches import quarantine
from tickflow.sinks.text_files import TRADES_PER_LOG_FILE, write_trade_log
from tickflow.sources.topics import Topic
from tickflow.sources.trade_log import hour_folder
from tickflow.streaming.copies import first_deliveries
from tickflow.streaming.producer import start_producer
from tickflow.streaming.running import BatchInfo, Run, await_termination


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    log_folder: str,
    quarantine_folder: str,
    run: Run,
    trades_per_file: int = TRADES_PER_LOG_FILE,
    from_newest: bool = False,
) -> StreamingQuery:
    """Append the topic's trades to the log, and quarantine the offsets of records that cannot be decoded."""

    def ingest_batch(records: DataFrame, batch: BatchInfo) -> None:
        with cached(decode_records(records)) as decoded:
            is_corrupt = col("envelope").isNull()
            # All records in a micro-batch share the same ingest timestamp.
            ingest_seconds, corrupt_count = decoded.agg(
                F.max(unix_seconds("ingest_timestamp")), count_if(is_corrupt)
            ).first()
            if ingest_seconds is not None:
                partition_folder = hour_folder(
                    log_folder, datetime.fromtimestamp(ingest_seconds, UTC)
                )
                write_trade_log(
                    extract_trades(decoded),
                    partition_folder,
                    batch.name,
                    trades_per_file,
                )
            if corrupt_count:
                quarantine(
                    decoded.where(is_corrupt).drop("envelope"),
                    quarantine_folder,
                    batch.name,
                )

    filesystem.make_folder(spark, log_folder)
    return run.deliver(
        topic.subscribe(spark, run.checkpoint, first_deliveries, from_newest),
        ingest_batch,
    )


def start_live_feed(
    frames: DataFrame, topic: Topic, log_folder: str, quarantine_folder: str, run: Run
) -> list[StreamingQuery]:
    """Start the producer and ingest queries on one topic, and return them in that order.

    On its first start, ingest subscribes at the topic's latest offset and skips the backlog. The producer starts only
    after ingest has subscribed.
    """
    if run.drain:
        raise ValueError("a live feed runs until it is stopped; use drain_feed instead")
    spark = frames.sparkSession
    ingest_query = start_ingest(
        spark,
        topic,
        log_folder,
        f"{quarantine_folder}/records",
        run.branch("ingest"),
        from_newest=True,
    )
    while ingest_query.lastProgress is None and not ingest_query.awaitTermination(0.1):
        pass
    return [
        start_producer(
            frames, topic, f"{quarantine_folder}/frames", run.branch("producer")
        ),
        ingest_query,
    ]


def drain_feed(
    frames: DataFrame,
    topic: Topic,
    log_folder: str,
    quarantine_folder: str,
    checkpoint: str,
) -> None:
    """Publish all available frames, ingest all available topic records into the log, and stop."""
    run = Run(checkpoint, drain=True)
    await_termination(
        start_producer(
            frames, topic, f"{quarantine_folder}/frames", run.branch("producer")
        )
    )
    await_termination(
        start_ingest(
            frames.sparkSession,
            topic,
            log_folder,
            f"{quarantine_folder}/records",
            run.branch("ingest"),
        )
    )
