"""Marker file and directory listing helpers for any Hadoop-compatible file system: HDFS, object store or local disk."""

import re
import uuid
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _parse_local_path(path: str) -> Path | None:
    match = re.fullmatch(r"file:(?://)?(/(?!/).*)", path)
    return match and Path(match[1])


def exists(spark: SparkSession, path: str) -> bool:
    if local_path := _parse_local_path(path):
        return local_path.exists()
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme and authority."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_local_path(spark: SparkSession, path: str) -> Path | None:
    """Return ``path`` as a local file system path, or None if it is only accessible through Hadoop."""
    return _parse_local_path(qualify_path(spark, path))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    if (local_path := resolve_local_path(spark, folder)) and local_path.is_dir():
        # List locally to avoid three JVM calls per entry. Skip checksum files to match Hadoop's listing.
        return sorted(
            entry.name
            for entry in local_path.iterdir()
            if not re.fullmatch(r"\..*\.crc", entry.name)
        )
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_modified_millis(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``. Directories with qualified paths on one disk skip the much slower JVM calls."""
    if (
        (local_source := _parse_local_path(source))
        and (local_target := _parse_local_path(target))
        and local_source.is_dir()
    ):
        # If the OS rename fails (for example, across disks), fall back to Hadoop, which copies instead.
        with suppress(OSError):
            local_source.rename(local_target)
            return
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file by writing to a temporary path and renaming it once the write is complete."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def require_non_overlapping(spark: SparkSession, *folders: str) -> None:
    """Raise ``ValueError`` if any two directories are equal or nested, since overwriting one would damage the other."""
    prefixes = sorted(
        qualify_path(spark, folder).rstrip("/") + "/" for folder in folders
    )
    for outer, inner in zip(prefixes, prefixes[1:]):
        if inner.startswith(outer):
            raise ValueError(f"{inner} must not lie in {outer}")
