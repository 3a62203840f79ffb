"""Tests for the physical plan properties that determine whether an operator scales to a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, when

from tests.test_physical_plans import get_final_plan
from tickflow.llm import decontamination, queries
from tickflow.llm.sampling import draw_sample
from tickflow.session import materialise


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.language_model_scores]
)
def test_documents_are_scanned_once_and_exchange_is_reused(spark, small_tables, query):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_final_plan(query(session, small_tables))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_scoring_adds_no_shuffle_beyond_block_and_bucket_partitioning(
    spark, small_tables
):
    assert "hashpartitioning" not in get_final_plan(
        queries.language_model_scores(spark, small_tables)
    )


def test_bpe_encoding_does_not_shuffle(spark, small_tables):
    assert "Exchange" not in get_final_plan(queries.bpe_round_trip(spark, small_tables))


def test_decontamination_runs_in_jvm_and_uses_only_equi_joins(
    spark, small_tables, monkeypatch
):
    step_dfs = []
    monkeypatch.setattr(
        decontamination,
        "materialise",
        lambda df: step_dfs.append(df) or materialise(df),
    )
    step_dfs.append(queries.benchmark_leaks(spark, small_tables))
    assert not any(
        re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", get_final_plan(df))
        for df in step_dfs
    )


def test_sample_is_full_size_distinct_and_independent_of_partitioning(spark):
    df = spark.range(30_000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("value")
    )
    first, second = (
        draw_sample(df.repartition(num_partitions), 500, 0, "value").collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(set(first)) == 500
