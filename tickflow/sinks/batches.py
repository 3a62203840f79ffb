"""Idempotent writes, either as a full overwrite or one named batch at a time."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickflow import filesystem

# Batch name for a full refresh, where every run overwrites the entire table.
FULL_BATCH_NAME = "all"

_MARKER_AND_STAGING_PATTERN = (
    r"\.?(?:_SUCCESS|FINISHED|_draft-).*|_temporary|\.spark-staging-.*"
)


def require_safe_to_overwrite(
    spark: SparkSession, folder: str, *suffixes: str, key: str | None = None
) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything other than output from a previous write.

    Previous output consists of part files with one of the ``suffixes``, or of partition directories for ``key``.
    """
    output_pattern = (
        rf"{key}=.*" if key else rf"\.?part-.*\.(?:{'|'.join(suffixes)})(?:\.\w+)?"
    )
    for name in filesystem.list_child_names(spark, folder):
        if not re.fullmatch(f"{output_pattern}|{_MARKER_AND_STAGING_PATTERN}", name):
            raise FileExistsError(
                f"{folder} holds {name}, which is not part of an earlier output"
            )


def create_overwrite_writer(
    df: DataFrame, folder: str, *suffixes: str, key: str | None = None
) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``folder`` contains only previous output."""
    require_safe_to_overwrite(df.sparkSession, folder, *suffixes, key=key)
    return df.write.mode("overwrite")


def has_batch(spark: SparkSession, folder: str, batch_name: str) -> bool:
    return filesystem.exists(spark, f"{folder}/batch={batch_name}/_SUCCESS")


def write_batch(
    df: DataFrame, folder: str, batch_name: str, format: str = "parquet", **options
) -> None:
    """Write a batch to its own subdirectory of the table in ``folder``.

    Retries skip committed batches, so files are never deleted while being read. Only the ``FULL_BATCH_NAME`` batch
    is overwritten once committed.
    """
    if batch_name == FULL_BATCH_NAME or not has_batch(
        df.sparkSession, folder, batch_name
    ):
        path = f"{folder}/batch={batch_name}"
        create_overwrite_writer(df, path, format).format(format).options(
            **options
        ).save(path)


def quarantine(
    rejected_df: DataFrame, folder: str, batch_name: str = FULL_BATCH_NAME
) -> None:
    """Write rejected records for inspection. They are usually sparse, so rebalance them to avoid small files."""
    write_batch(rejected_df.hint("rebalance"), folder, batch_name)
