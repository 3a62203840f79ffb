"""Checkpointing of pipeline stage outputs, so that an interrupted run can resume."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickflow import filesystem

logger = logging.getLogger(__name__)


class StageStore:
    """A shared checkpoint directory with one subdirectory per stage. It is tied to one ``source`` and rejects others.

    Each stage attempt writes to a new directory, so nothing is overwritten, and only committed attempts are read.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, source: str):
        self._spark, self._folder = spark, checkpoint_dir
        marker_path = f"{checkpoint_dir}/_source"
        if not filesystem.exists(spark, marker_path):
            filesystem.create_file(spark, marker_path, source.encode())
        elif (
            stored_source := filesystem.read_file(spark, marker_path).decode()
        ) != source:
            raise ValueError(
                f"{checkpoint_dir} holds the stages of {stored_source}, not of {source}"
            )

    def result(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage's output from Parquet, calling ``compute`` first only if no attempt has succeeded yet."""
        spark = self._spark
        stage_dir = f"{self._folder}/{stage}"
        attempts = len(filesystem.list_child_names(spark, stage_dir))
        if filesystem.exists(spark, f"{stage_dir}/attempt-{attempts}/_SUCCESS"):
            logger.info("stage %s is already finished", stage)
        else:
            attempts += 1
            compute().write.parquet(f"{stage_dir}/attempt-{attempts}")
        return spark.read.parquet(f"{stage_dir}/attempt-{attempts}")
