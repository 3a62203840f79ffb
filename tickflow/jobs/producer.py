"""Publish a batch of feed frames to the topic as binary records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from tickflow.operators.frames import (
    parse_accepted_envelopes,
    validate_frames,
    rejected_frames,
)
from tickflow.operators.records import envelopes_to_records
from tickflow.session import materialise
from tickflow.sinks.batches import quarantine
from tickflow.sources.topics import Topic


def _with_topic_offsets(frames: DataFrame, batch_name: str) -> DataFrame:
    """Assign a topic partition. Frames without IDs get IDs in read order and a partition derived from the batch name."""
    if "frame_id" in frames.columns:
        return frames.withColumn("partition_no", lit(0).cast("bigint"))
    partition = shiftrightunsigned(xxhash64(lit(batch_name)), 1)
    return frames.withColumns(
        {"partition_no": partition, "frame_id": monotonically_increasing_id()}
    )


def publish_frames(
    frames: DataFrame, topic: Topic, quarantine_folder: str, batch_name: str
) -> None:
    """Publish one record per accepted frame, and quarantine rejected frames with their validation result and payload."""
    validated_df = materialise(_with_topic_offsets(validate_frames(frames), batch_name))
    # Publish last, because a broker is the only sink that a retry cannot overwrite.
    quarantine(
        rejected_frames(validated_df).drop("partition_no"),
        quarantine_folder,
        batch_name,
    )
    topic.publish(
        envelopes_to_records(parse_accepted_envelopes(validated_df), topic.name),
        batch_name,
    )
