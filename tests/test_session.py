"""Tests for the storage location of intermediate results and for concurrent actions."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tickflow.session import new_scratch_path, get_shared_folder, run_concurrently


def make_mock_cluster_session(conf: dict):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_shared_folder():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(session, "bars")
    second_path = new_scratch_path(session, "bars")
    assert first_path != second_path and first_path.startswith("hdfs:///shared/bars-")


def test_cluster_session_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_cluster_session({}))


BARE_SESSION_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from tickflow.plans.feed import decode_envelopes
from tickflow.session import materialise
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert materialise(decode_envelopes(spark, sys.argv[2])).count() > 0
"""


def test_default_local_session_works_without_shared_folder_or_installed_package(
    folder, small_tables, monkeypatch
):
    monkeypatch.setenv("SPARK_CONF_DIR", folder)
    monkeypatch.delenv("PYTHONPATH", raising=False)
    command = [
        sys.executable,
        "-c",
        BARE_SESSION_SCRIPT,
        str(Path(__file__).parents[1]),
        small_tables,
    ]
    subprocess.run(command, cwd=folder, check=True, timeout=300)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
