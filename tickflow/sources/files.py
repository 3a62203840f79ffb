"""Read a directory tree as a batch, or as a stream that processes each new file once."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    unix_millis,
    url_decode,
)

from tickflow import filesystem
from tickflow.functions.times import DAY

_SCHEME_AND_HOST_PATTERN = r"\A[^/]*(?://[^/]*)?"


@dataclass(frozen=True)
class WatchOptions:
    """Options for reading a directory as a streaming file source.

    ``max_bytes`` limits the micro-batch size and defers remaining files to later batches. If it is None, files that
    arrive together are processed in the same batch. If ``archive`` is set, Spark asynchronously moves processed files
    to that directory.

    The stream tracks every processed file. If ``memory_days`` is set, files more than that many days older than the
    newest file are no longer tracked or ingested. This suits files whose modification time is their arrival time;
    use :meth:`require_none_missed` to detect skipped files. The stream fails if a file is deleted between being
    listed and being read.
    """

    max_bytes: int | None = 64 * 2**30
    archive: str | None = None
    memory_days: int | None = None

    def options(self) -> dict[str, str]:
        options = {
            "maxFileAge": f"{self.memory_days or 36500}d",
            "ignoreMissingFiles": "false",
        }
        if self.max_bytes:
            options["maxBytesPerTrigger"] = str(self.max_bytes)
        if self.archive:
            options |= {"cleanSource": "archive", "sourceArchiveDir": self.archive}
        return options

    def require_none_missed(
        self, spark: SparkSession, folder: str, checkpoint: str, pattern: str = "*"
    ) -> None:
        """Raise if ``folder`` has an unprocessed file that is too old for the streams under ``checkpoint`` to read."""
        checkpoint_dirs = [
            checkpoint,
            *(
                f"{checkpoint}/{name}"
                for name in filesystem.list_child_names(spark, checkpoint)
            ),
        ]
        source_logs = [
            path
            for checkpoint_dir in checkpoint_dirs
            if filesystem.exists(spark, path := f"{checkpoint_dir}/sources/0")
        ]
        if not (self.memory_days and source_logs):
            return
        processed_df = spark.read.schema("path string, timestamp bigint").json(
            source_logs
        )
        cutoff_ms = (
            processed_df.agg(F.max("timestamp")).first()[0] or 0
        ) - self.memory_days * DAY * 1000
        files_df = spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )
        expired_df = files_df.where(unix_millis("modificationTime") < cutoff_ms)
        missed_df = expired_df.select(
            regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
        ).subtract(
            processed_df.select(regexp_replace("path", _SCHEME_AND_HOST_PATTERN, ""))
        )
        if first_missed := missed_df.first():
            raise RuntimeError(
                f"{first_missed[0]} landed with too old a date to be taken; renew its modification time"
            )


# Our own jobs add files every few seconds, each with the modification time of the batch that wrote it.
WATCH_OWN_OUTPUT = WatchOptions(memory_days=2)


def child_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, escaping glob characters in ``name`` so readers match it literally."""
    return f"{folder}/" + re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", name)


def read_files(
    spark: SparkSession,
    folder: str | list[str],
    schema: str,
    format: str = "parquet",
    watch: WatchOptions | None = None,
    **options,
) -> DataFrame:
    """Recursively read the files under ``folder``, ignoring names that start with ``_`` or ``.``."""
    reader = spark.readStream.options(**watch.options()) if watch else spark.read
    return (
        reader.format(format)
        .schema(schema)
        .options(recursiveFileLookup=True, **options)
        .load(folder)
    )


def line_text() -> Column:
    """Strip the trailing CR from a CRLF line read with ``lineSep`` set to LF. Any other CR is preserved."""
    return expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    ).alias("line_text")


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the URL-decoded path of each row's source file, relative to ``folder``."""
    encoded_path = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    base_path = regexp_replace(
        lit(filesystem.qualify_path(spark, folder).rstrip("/")),
        _SCHEME_AND_HOST_PATTERN,
        "",
    )
    return substr(
        url_decode(regexp_replace(encoded_path, _SCHEME_AND_HOST_PATTERN, "")),
        length(base_path) + 2,
    )
