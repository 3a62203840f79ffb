"""Readers for snapshots, which are headerless CSV copies of a trade log.

A watched folder holds two kinds of snapshot. Only finished snapshots are read:

- A subfolder with any number of files. It is finished once it contains the ``FINISHED`` marker file, which is written
  last and holds the snapshot's chunk ID. If the subfolder is named ``chunk_id=<number>`` or ``*.csv``, batch jobs also
  accept an empty marker or Spark's ``_SUCCESS``.
- A single file named ``*.csv``. It is finished once its size and modification time have stopped changing.

A snapshot without an explicit chunk ID is assigned one derived from its modification time and name.
"""

import re
import time
import zlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    from_csv,
    inline,
    struct,
    substring_index,
    trim,
    when,
)

from tickflow import filesystem
from tickflow.functions.numbers import parse_number
from tickflow.functions.text import evaluate_once, with_line_breaks
from tickflow.functions.times import TIMESTAMP_OPTIONS, parse_instant
from tickflow.operators.trades import Symbols, filter_symbols
from tickflow.schemas import SNAPSHOT_FIELDS, TRADE_FIELDS, to_ddl
from tickflow.session import create_local_dataframe
from tickflow.sources.files import (
    WatchOptions,
    child_path,
    line_text,
    read_files,
    relative_path,
)

FINISHED = "FINISHED"
SETTLE_SECONDS = 2

# Quotes inside a quoted field are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TEXT_FIELDS = [
    name for name, data_type in SNAPSHOT_FIELDS.items() if data_type == "string"
]

_PARSERS = {
    "timestamp": parse_instant,
    "double": parse_number,
    "string": with_line_breaks,
}
_CHUNK_FOLDER_PATTERN = re.compile(r"chunk_id=(-?\d+)")


class Snapshot(NamedTuple):
    """The chunk ID of a finished snapshot and its file or subfolder name in the watched folder."""

    chunk_id: int
    name: str


def _entry_name(spark: SparkSession, folder: str) -> Column:
    return substring_index(relative_path(spark, folder), "/", 1).alias("name")


def read_markers(
    spark: SparkSession, folder: str, watch: WatchOptions | None = None
) -> DataFrame:
    """Return the ``chunk_id`` and ``name`` of each snapshot that has a ``FINISHED`` marker."""
    markers = read_files(
        spark, folder, "value string", "text", watch, pathGlobFilter=FINISHED
    )
    return markers.select(
        col("value").cast("bigint").alias("chunk_id"), _entry_name(spark, folder)
    )


def _resolve_unmarked_snapshot(
    spark: SparkSession, folder: str, name: str
) -> Snapshot | None:
    path = f"{folder}/{name}"
    chunk_match = _CHUNK_FOLDER_PATTERN.fullmatch(name)
    if name.startswith(("_", ".")) or not (chunk_match or name.endswith(".csv")):
        return None
    if filesystem.is_folder(spark, path):
        if not (
            markers := {FINISHED, "_SUCCESS"}.intersection(
                filesystem.list_child_names(spark, path)
            )
        ):
            return None
        mtime_ms = filesystem.get_modified_millis(spark, f"{path}/{max(markers)}")
    else:
        mtime_ms = filesystem.get_modified_millis(spark, path)
        size = filesystem.get_file_size(spark, path)
        time.sleep(
            min(max(mtime_ms / 1000 + SETTLE_SECONDS - time.time(), 0), SETTLE_SECONDS)
        )
        if (mtime_ms, size) != (
            filesystem.get_modified_millis(spark, path),
            filesystem.get_file_size(spark, path),
        ):
            return None
    return Snapshot(
        (
            int(chunk_match[1])
            if chunk_match
            else mtime_ms * 10**6 + zlib.crc32(name.encode()) % 10**6
        ),
        name,
    )


def list_finished_snapshots(spark: SparkSession, folder: str) -> list[Snapshot]:
    """List the finished snapshots in ``folder``, sorted by chunk ID."""
    names = filesystem.list_child_names(spark, folder)
    marked = (
        {row.name: Snapshot(*row) for row in read_markers(spark, folder).collect()}
        if names
        else {}
    )
    return sorted(
        filter(
            None,
            (
                marked.get(name) or _resolve_unmarked_snapshot(spark, folder, name)
                for name in names
            ),
        )
    )


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the trades of the latest finished snapshot that the collector wrote to ``folder``, losslessly."""
    if not (snapshots := list_finished_snapshots(spark, folder)):
        raise FileNotFoundError(f"{folder} holds no finished snapshot")
    # A null sentinel that never occurs in the data lets the reader tell an empty field from a quoted empty string.
    options = {
        "lineSep": "\n",
        "nullValue": "\0null",
        "mode": "FAILFAST",
        "pathGlobFilter": "*.csv",
    }
    reader = spark.read.schema(to_ddl(SNAPSHOT_FIELDS)).options(
        **options, **CSV_DIALECT, **TIMESTAMP_OPTIONS
    )
    trades = reader.csv(child_path(folder, snapshots[-1].name)).select(*TRADE_FIELDS)
    return trades.withColumns(
        {name: with_line_breaks(col(name)) for name in TEXT_FIELDS}
    )


def read_snapshot_lines(
    spark: SparkSession, folder: str, snapshots: Sequence[Snapshot] | None = None
) -> DataFrame:
    """Return ``chunk_id`` and ``line_text`` for each line of ``snapshots`` (default: all finished snapshots)."""
    snapshots = (
        list_finished_snapshots(spark, folder) if snapshots is None else snapshots
    )
    if not snapshots:
        return create_local_dataframe(spark, [], "chunk_id bigint, line_text string")
    paths = [child_path(folder, snapshot.name) for snapshot in snapshots]
    # Safe to broadcast: it has one row per file, and the driver already holds the file listing to plan the scan.
    files = (
        spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        .where(col("_metadata.file_name") != FINISHED)
        .select("_metadata.file_path", _entry_name(spark, folder))
        .join(
            create_local_dataframe(spark, snapshots, "chunk_id bigint, name string"),
            "name",
        )
    )
    lines = read_files(spark, paths, "value string", "text", lineSep="\n").select(
        "_metadata.file_path", line_text()
    )
    return lines.join(broadcast(files), "file_path").select("chunk_id", "line_text")


def split_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` struct with each line's six fields as strings, or null if the field count is wrong."""
    schema = to_ddl(dict.fromkeys((*SNAPSHOT_FIELDS, "malformed"), "string"))
    fields = from_csv(
        "line_text", schema, {"columnNameOfCorruptRecord": "malformed", **CSV_DIALECT}
    )
    is_complete = col("fields.malformed").isNull() & (col("line_text") != "")
    return lines.withColumn("fields", evaluate_once(fields)).withColumn(
        "fields", when(is_complete, col("fields"))
    )


def _parse_fields(*names: str) -> Column:
    """Parse the named ``fields`` into typed columns, using a generator so filter pushdown cannot repeat the parsing."""
    columns = (
        _PARSERS[SNAPSHOT_FIELDS[name]](col(f"fields.{name}")).alias(name)
        for name in names
    )
    return inline(array(struct(*columns)))


def parse_watched_ticks(lines: DataFrame, symbols: Symbols) -> DataFrame:
    """Parse the fields needed to build bars for ``symbols``. Other lines and fields are not parsed."""
    text_columns = {
        name: with_line_breaks(col(f"fields.{name}")) for name in TEXT_FIELDS
    }
    filtered = filter_symbols(
        split_snapshot_lines(lines).withColumns(text_columns), symbols
    )
    return filtered.select(
        "chunk_id", *TEXT_FIELDS, _parse_fields("price", "trade_timestamp")
    )


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Add the typed trade columns to every line, plus a ``problem`` column that describes any parse error.

    An empty or unparseable field becomes null without affecting the other fields. ``line_text`` is retained only
    where ``problem`` is set.
    """
    parse_failed = expr(
        " OR ".join(
            f"({name} IS NULL AND fields.{name} IS NOT NULL)"
            for name in SNAPSHOT_FIELDS
        )
    )
    problem = when(
        col("fields").isNull(),
        when(trim("line_text") == "", "blank").otherwise("field_count"),
    ).when(parse_failed, "unreadable_field")
    return (
        split_snapshot_lines(lines)
        .select("*", _parse_fields(*SNAPSHOT_FIELDS))
        .withColumns({"has_trade": col("fields").isNotNull(), "problem": problem})
        .withColumn("line_text", when(col("problem").isNotNull(), col("line_text")))
        .drop("fields")
    )


def snapshot_trades(parsed: DataFrame) -> DataFrame:
    """Return one trade, with its ``chunk_id``, for every parsed line that has six fields."""
    return parsed.where("has_trade").select("chunk_id", *SNAPSHOT_FIELDS)


def get_rejected_snapshot_lines(parsed: DataFrame) -> DataFrame:
    """Return the non-blank lines that failed to parse, in whole or in part."""
    return parsed.where(col("problem") != "blank").select(
        "chunk_id", "problem", "line_text"
    )
