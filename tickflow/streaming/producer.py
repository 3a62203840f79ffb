"""Streaming producer that publishes landed feed frames to the topic as binary records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickflow.jobs.producer import publish_frames
from tickflow.sources.topics import Topic
from tickflow.streaming.running import Run


def start_producer(
    frames: DataFrame, topic: Topic, quarantine_folder: str, run: Run
) -> StreamingQuery:
    """Start a query that publishes a stream of frames to ``topic``."""
    return run.deliver(
        frames,
        lambda batch_df, batch: publish_frames(
            batch_df, topic, quarantine_folder, batch.name
        ),
    )
