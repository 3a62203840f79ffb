"""Write snapshots to a watched directory. Assumes a single writer; readers only see complete snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickflow import filesystem
from tickflow.functions.text import escape_newlines
from tickflow.functions.times import TIMESTAMP_OPTIONS
from tickflow.schemas import SNAPSHOT_FIELDS
from tickflow.sinks.batches import create_overwrite_writer
from tickflow.sources.snapshots import (
    CSV_DIALECT,
    FINISHED,
    TEXT_FIELDS,
    list_finished_snapshots,
)

# Snapshot refreshes alternate between these two subdirectories (double buffering).
SLOTS = ("slot-a", "slot-b")

# The last snapshot number is stored in the name of an empty marker file, so it is not reused after archiving.
_COUNTER_PREFIX = "_last_number="


def _allocate_snapshot_number(
    spark: SparkSession, folder: str, requested_number: int | None
) -> int:
    names = filesystem.list_child_names(spark, folder)
    last_number = max(
        (
            int(name.removeprefix(_COUNTER_PREFIX))
            for name in names
            if name.startswith(_COUNTER_PREFIX)
        ),
        default=None,
    )
    number = (last_number or 0) + 1 if requested_number is None else requested_number
    if last_number is None:
        filesystem.create_file(spark, f"{folder}/{_COUNTER_PREFIX}{number}")
    elif number > last_number:
        filesystem.rename(
            spark,
            f"{folder}/{_COUNTER_PREFIX}{last_number}",
            f"{folder}/{_COUNTER_PREFIX}{number}",
        )
    return number


def _write_slot(
    trades_df: DataFrame, path: str, chunk_id: int, file_count: int | None
) -> None:
    # Escape newlines to keep one trade per line, so large files stay splittable across tasks.
    escaped_df = trades_df.select(*SNAPSHOT_FIELDS).withColumns(
        {name: escape_newlines(col(name)) for name in TEXT_FIELDS}
    )
    writer = create_overwrite_writer(
        escaped_df.repartition(file_count) if file_count else escaped_df, path, "csv"
    )
    writer.options(lineSep="\n", **CSV_DIALECT, **TIMESTAMP_OPTIONS).csv(path)
    filesystem.create_file(
        trades_df.sparkSession, f"{path}/{FINISHED}", f"{chunk_id}\n".encode()
    )


def add_snapshot(
    trades_df: DataFrame,
    folder: str,
    file_count: int | None = None,
    chunk_id: int | None = None,
) -> int:
    """Add a snapshot alongside the existing ones and return its number, which defaults to the next in sequence.

    If ``file_count`` is omitted, each task writes one file and no shuffle is needed.
    """
    chunk_id = _allocate_snapshot_number(trades_df.sparkSession, folder, chunk_id)
    _write_slot(trades_df, f"{folder}/snapshot-{chunk_id}", chunk_id, file_count)
    return chunk_id


def write_snapshot(
    trades_df: DataFrame, folder: str, file_count: int | None = None
) -> int:
    """Publish a new current snapshot in ``folder`` and return its number.

    Only the inactive slot is overwritten, so a failed write leaves the current snapshot intact and its readers have
    until the next refresh to finish.
    """
    spark = trades_df.sparkSession
    for name in filesystem.list_child_names(spark, folder):
        if name not in SLOTS and not name.startswith(("_", ".")):
            raise FileExistsError(
                f"{folder} holds {name}, which is not part of an earlier output"
            )
    active_slots = [
        snapshot.name for snapshot in list_finished_snapshots(spark, folder)[-1:]
    ]
    chunk_id = _allocate_snapshot_number(spark, folder, None)
    _write_slot(
        trades_df,
        f"{folder}/{next(slot for slot in SLOTS if slot not in active_slots)}",
        chunk_id,
        file_count,
    )
    return chunk_id
