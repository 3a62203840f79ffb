"""Writers for large numbers of small files on a file system mounted by all executors.

Without its native library, Hadoop spawns a process for every local file, checksum and directory it creates, which
takes far longer than writing a hundred rows. Here Spark partitions and sorts the rows as usual, but each task writes
its files directly to a hidden staging directory. The files are moved into place once all tasks have succeeded.
This module never overwrites data: overwrites and all other file systems are handled by Spark's writers.
"""

import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

Batches = Iterator[pa.RecordBatch]
Writer = Callable[[Batches, Path], None]

_FOLDER_COLUMN = "_folder"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _move_if_absent(source: Path, target: Path, depth: int) -> bool:
    """Move entries at ``depth`` under ``source`` to ``target``, skipping existing ones. Return whether all moved."""
    all_moved = True
    for entry in list(source.iterdir()):
        destination = target / entry.name
        if destination.exists():
            all_moved &= depth > 1 and _move_if_absent(entry, destination, depth - 1)
        else:
            entry.rename(destination)
    return all_moved


@contextmanager
def _stage_files(
    rows: DataFrame, root: Path, write: Writer, depth: int
) -> Iterator[Path]:
    """Run ``write`` in each task and yield a hidden staging directory under ``root`` with the files at ``depth``.

    Output from failed task attempts is excluded.
    """
    staging_dir = root / f"_draft-{uuid.uuid4().hex}"

    def run_task(batches: Batches) -> Batches:
        attempt_dir = staging_dir / uuid.uuid4().hex
        attempt_dir.mkdir()
        write(batches, attempt_dir)
        yield pa.record_batch({"attempt": [attempt_dir.name]})

    finished_dir = staging_dir / "finished"
    finished_dir.mkdir(parents=True)
    try:
        for (attempt_id,) in rows.mapInArrow(run_task, "attempt string").collect():
            _move_if_absent(staging_dir / attempt_id, finished_dir, depth)
        yield finished_dir
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)


def write_parquet(batches: Batches, stem: Path) -> None:
    first_batch = next(batches)
    with pq.ParquetWriter(
        f"{stem}.parquet", first_batch.schema, store_schema=False
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)


def _split_by_folder(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[_FOLDER_COLUMN])
        rows = batch.drop_columns([_FOLDER_COLUMN])
        run_ends = runs.run_ends.to_pylist()
        for partition_dir, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield partition_dir, rows[start:end]


def write_partitions(
    rows: DataFrame,
    partition_columns: Sequence[str],
    root: Path,
    write_file: Writer,
    overwrite: Callable[[str], None],
) -> None:
    """Write ``rows`` using the same directory layout as ``partitionBy``.

    Rows must be sorted by ``partition_columns`` within each task, and partition values must not require escaping.
    Each new partition is committed atomically. If some partitions already exist in ``root``, ``overwrite`` is called
    with a directory containing the new data for only those partitions.
    """

    def write_attempt(batches: Batches, attempt_dir: Path) -> None:
        for partition_dir, slices in groupby(
            _split_by_folder(batches), lambda pair: pair[0]
        ):
            (attempt_dir / partition_dir).mkdir(parents=True)
            write_file(
                (batch for _, batch in slices),
                attempt_dir / partition_dir / f"part-{attempt_dir.name}",
            )

    path_segments = (
        concat(
            lit(f"{name}="), coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
        )
        for name in partition_columns
    )
    with_path_df = rows.withColumn(_FOLDER_COLUMN, concat_ws("/", *path_segments)).drop(
        *partition_columns
    )
    with _stage_files(
        with_path_df, root, write_attempt, len(partition_columns) + 1
    ) as staging_dir:
        if not _move_if_absent(staging_dir, root, len(partition_columns)):
            overwrite(f"file:{staging_dir}")
    rows.sparkSession.catalog.refreshByPath(f"file:{root}")


def _iter_lines(batches: Batches) -> Iterator[str]:
    return (
        f"{line}\n"
        for batch in batches
        for line in batch[0].to_numpy(zero_copy_only=False)
    )


def _write_lines(lines: Iterator[str], path: str) -> None:
    with open(path, "x", encoding="utf-8", newline="") as file:
        file.writelines(lines)


def write_line_files(
    lines_df: DataFrame, folder: Path, suffix: str, lines_per_file: int
) -> None:
    """Write a single text column to a new ``folder``, committed atomically with a ``_SUCCESS`` marker."""

    def write_attempt(batches: Batches, attempt_dir: Path) -> None:
        lines = _iter_lines(batches)
        for file_index, first_line in enumerate(lines):
            path = f"{attempt_dir}/part-{attempt_dir.name}-{file_index:06d}{suffix}"
            _write_lines(chain([first_line], islice(lines, lines_per_file - 1)), path)

    with _stage_files(lines_df, folder.parent, write_attempt, depth=1) as staging_dir:
        (staging_dir / "_SUCCESS").touch()
        staging_dir.rename(folder)


def write_csv(header: str, batches: Batches, stem: Path) -> None:
    _write_lines(chain([f"{header}\n"], _iter_lines(batches)), f"{stem}.csv")
