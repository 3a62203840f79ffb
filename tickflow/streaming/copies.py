"""Removing repeated rows from a stream with bounded state."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from tickflow.schemas import RECORD_POSITION_KEYS, TRADE_KEYS

# How long a stream remembers what it has seen, in ingest time.
DEDUP_WATERMARK_DELAY = "10 minutes"


def deduplicate_within_arrow_batches(
    stream: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the copies that share an Arrow batch with an earlier row of the same ``keys``.

    Streaming deduplication has no partial step, so a storm of copies would otherwise all be shuffled to one task.
    """

    def first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.table(batch).append_column("_place", [np.arange(len(batch))])
            firsts = places.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield (
                batch
                if len(firsts) == len(batch)
                else batch.take(firsts["_place_min"].combine_chunks())
            )

    return stream.mapInArrow(first_of_each, stream.schema)


def first_deliveries(
    records: DataFrame, memory: str = DEDUP_WATERMARK_DELAY
) -> DataFrame:
    """A stream of records stamped with the time of their batch, without redeliveries.

    The state holds one entry per record rather than per trade. Its watermark follows the stamp, so no record is
    ever late.
    """
    thinned = deduplicate_within_arrow_batches(
        records.select(*RECORD_POSITION_KEYS, "record_value"), RECORD_POSITION_KEYS
    )
    stamped = thinned.withColumn("ingest_timestamp", current_timestamp())
    return stamped.withWatermark(
        "ingest_timestamp", memory
    ).dropDuplicatesWithinWatermark(list(RECORD_POSITION_KEYS))


def distinct_trades(
    trades: DataFrame,
    clock: str = "ingest_timestamp",
    memory: str = DEDUP_WATERMARK_DELAY,
) -> DataFrame:
    """Each trade once. The stream is in order of the time column ``clock``, to within ``memory``."""
    watermarked = deduplicate_within_arrow_batches(trades, TRADE_KEYS).withWatermark(
        clock, memory
    )
    # Copies agree in every column, and the state only forgets keys that contain the clock.
    return watermarked.dropDuplicates(list(dict.fromkeys((*TRADE_KEYS, clock))))
