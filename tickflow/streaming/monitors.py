"""Streaming monitors for late data, model error and feed connections."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    session_window,
    when,
    window,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickflow.functions.metrics import root_mean_square
from tickflow.operators.predictions import is_usable
from tickflow.session import create_local_dataframe
from tickflow.sinks.batches import write_batch

logger = logging.getLogger(__name__)

WATERMARK_DELAY_SECONDS = 60


@dataclass(frozen=True)
class LateRowMonitor:
    """Logs a warning and writes a row to ``folder`` for each micro-batch that dropped late data.

    ``dropped_updates`` counts the rejected updates to closed windows or sessions. A row that is late for several
    windows counts once per window, and rows that Spark had already pre-aggregated count as one.
    """

    spark: SparkSession
    folder: str

    def __call__(self, progress: StreamingQueryProgress) -> None:
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            watermark = progress.eventTime["watermark"]
            logger.warning(
                "batch %d dropped %d updates from before %s",
                progress.batchId,
                dropped_count,
                watermark,
            )
            schema = "batch_no bigint, watermark string, dropped_updates bigint"
            report_df = create_local_dataframe(
                self.spark, [(progress.batchId, watermark, dropped_count)], schema
            )
            write_batch(report_df, self.folder, f"{progress.id}-{progress.batchId}")


def compute_error_alerts(
    predictions: DataFrame,
    window_duration: str = "30 minutes",
    slide_duration: str = "10 minutes",
    rmse_threshold: float = 1.0,
    disorder_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Compute the RMSE per symbol and sliding window of ``inserted_at``, with an alert flag.

    The flag is set if the RMSE exceeds ``rmse_threshold`` or any prediction is invalid. On a stream, a window is
    emitted once the watermark, delayed by ``disorder_seconds``, passes its end.
    """
    error = when(is_usable(), col("y_test") - col("y_pred"))
    window_metrics = (
        predictions.withWatermark("inserted_at", f"{disorder_seconds} seconds")
        .groupBy("symbol", window("inserted_at", window_duration, slide_duration))
        .agg(
            count_if(is_usable()).alias("pair_count"),
            count_if(~is_usable()).alias("broken_count"),
            root_mean_square(error).alias("rmse"),
        )
    )
    should_alert = (col("broken_count") > 0) | (col("rmse") > rmse_threshold)
    return window_metrics.select(
        "symbol",
        col("window.start").alias("window_start"),
        "pair_count",
        "broken_count",
        "rmse",
        should_alert.alias("alert"),
    )


def sessionize_feed(
    frames: DataFrame,
    max_gap: str = "60 seconds",
    disorder_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Group each connection's frames into session windows that end after more than ``max_gap`` of inactivity.

    Any frame counts as activity. On a stream, a session is emitted once the watermark, delayed by
    ``disorder_seconds``, passes its end.
    """
    return (
        frames.select(
            "connection_id",
            "received_at",
            coalesce(octet_length("payload"), lit(0)).alias("bytes"),
        )
        .withWatermark("received_at", f"{disorder_seconds} seconds")
        .groupBy("connection_id", session_window("received_at", max_gap))
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            count("*").alias("frame_count"),
            F.sum("bytes").alias("payload_bytes"),
        )
        .drop("session_window")
    )
