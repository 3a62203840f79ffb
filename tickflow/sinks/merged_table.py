"""Upserts into a partitioned Parquet table, applied exactly once per load."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tickflow import filesystem
from tickflow.session import cached, create_local_dataframe
from tickflow.sources.files import read_files

PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class MergedTable:
    """A table stored under ``folder/rows`` that accepts one load at a time from a single writer.

    ``merge`` reduces existing and incoming rows, both matching ``schema``, to one row per ``key``. ``partition``
    returns the date or integer partition expression, which must depend only on the key and have low cardinality
    within a load.

    A load rewrites only the affected partitions. Their new contents are fully staged before any partition is
    overwritten, so an interrupted load is safe to retry: it either restarts or resumes from the staged rows.
    Marker files track which loads have been staged and applied.
    """

    folder: str
    schema: str
    key: tuple[str, ...]
    partition: Callable[[], Column]
    merge: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, [f"{self.folder}/rows"])

    def is_applied(self, spark: SparkSession, load_id: str) -> bool:
        return filesystem.exists(spark, self._marker(load_id, "applied"))

    def upsert(self, changes_df: DataFrame, load_id: str) -> None:
        """Merge ``changes_df`` into the table, unless ``load_id`` has already been applied."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
            raise ValueError(
                f"a load is named with letters, digits, '_', '.' and '-', not {load_id!r}"
            )
        spark = changes_df.sparkSession
        self._apply_staged(spark)
        if not self.is_applied(spark, load_id):
            self._stage(changes_df, load_id)
            self._apply_staged(spark)

    def _marker(self, load_id: str, state: str) -> str:
        return f"{self.folder}/{state}/_load_{load_id}"

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if filesystem.exists(spark, path)]
        return (
            read_files(spark, existing_paths, self.schema)
            if existing_paths
            else create_local_dataframe(spark, [], self.schema)
        )

    def _stage(self, changes_df: DataFrame, load_id: str) -> None:
        spark = changes_df.sparkSession
        with cached(changes_df):
            affected_partitions = (
                changes_df.select(self.partition().cast("string")).distinct().collect()
            )
            existing_df = self._read(
                spark,
                [
                    f"{self.folder}/rows/{PARTITION_COLUMN}={part}"
                    for (part,) in affected_partitions
                ],
            )
            merged_df = self.merge(existing_df.unionByName(changes_df)).to(
                existing_df.schema
            )
            merged_df.write.mode("overwrite").parquet(f"{self.folder}/staged")
        filesystem.create_file(spark, self._marker(load_id, "staged"))

    def _apply_staged(self, spark: SparkSession) -> None:
        for name in filesystem.list_child_names(spark, f"{self.folder}/staged"):
            load_id = name.removeprefix("_load_")
            if load_id != name and not self.is_applied(spark, load_id):
                staged_df = self._read(spark, [f"{self.folder}/staged"]).withColumn(
                    PARTITION_COLUMN, self.partition()
                )
                # Range partitioning splits a large partition across tasks while keeping a small one in a single file.
                repartitioned_df = staged_df.repartitionByRange(
                    PARTITION_COLUMN, *self.key
                )
                writer = repartitioned_df.write.partitionBy(PARTITION_COLUMN).mode(
                    "overwrite"
                )
                writer.option("partitionOverwriteMode", "dynamic").parquet(
                    f"{self.folder}/rows"
                )
                filesystem.create_file(spark, self._marker(load_id, "applied"))
