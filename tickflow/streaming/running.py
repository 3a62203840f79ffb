"""Helpers for running streaming queries: triggers, checkpoints and micro-batch naming."""

import json
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickflow import filesystem
from tickflow.functions.times import HOUR


class BatchInfo(NamedTuple):
    """Identifies a micro-batch. A retried batch has the same number, name and rows."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        """A name unique across checkpoints, so a query with a new checkpoint cannot overwrite earlier batches."""
        return f"{self.stream_id}-{self.number:010d}"


BatchAction = Callable[[DataFrame, BatchInfo], None]


@dataclass(frozen=True)
class Run:
    """A query's ``checkpoint`` location and trigger: a fixed interval, or ``availableNow`` if ``drain`` is set."""

    checkpoint: str
    every_seconds: int = 3
    drain: bool = False

    def branch(self, name: str) -> "Run":
        """Return a copy with the same trigger and its own checkpoint subfolder, for jobs that run several queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger_options = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": f"{self.every_seconds} seconds"}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
            .start()
        )

    def append_to(self, stream: DataFrame, folder: str) -> StreamingQuery:
        """Append every row of ``stream`` to a Parquet table exactly once."""
        return self.start(stream.writeStream.format("parquet").option("path", folder))

    def deliver(self, stream: DataFrame, action: BatchAction) -> StreamingQuery:
        """Run ``action`` on every micro-batch. Retries are idempotent if it writes its output under the batch name."""

        @cache
        def get_stream_id() -> str:
            return json.loads(
                filesystem.read_file(stream.sparkSession, f"{self.checkpoint}/metadata")
            )["id"]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            action(batch_df, BatchInfo(get_stream_id(), batch_id))

        return self.start(stream.writeStream.foreachBatch(process_batch))


def process_all_available(*queries: StreamingQuery) -> None:
    """Block until each running query, in order, has processed all available input."""
    for query in queries:
        # Call twice: the first call can return after a source poll that began before the latest data arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def await_termination(
    *queries: StreamingQuery,
    on_progress: Callable[[StreamingQueryProgress], None] | None = None,
    audit: Callable[[], None] = lambda: None,
) -> None:
    """Block until all ``queries`` have terminated. If one fails, stop the others and raise its error.

    ``on_progress`` is called once with the progress of each completed batch. ``audit`` runs hourly and on completion.
    """
    last_reported_batch = dict.fromkeys(queries, -1)
    last_audit_time = time.monotonic()

    def report_progress() -> None:
        for query in queries if on_progress else ():
            for progress in query.recentProgress:
                # Skip progress events from an idle query, which carry the ID of the batch that has yet to run.
                if (
                    progress.batchId > last_reported_batch[query]
                    and "addBatch" in progress.durationMs
                ):
                    on_progress(progress)
                    last_reported_batch[query] = progress.batchId

    try:
        while not all([query.awaitTermination(1) for query in queries]):
            report_progress()
            if time.monotonic() - last_audit_time > HOUR:
                audit()
                last_audit_time = time.monotonic()
        audit()
    finally:
        for query in queries:
            query.stop()
        report_progress()
