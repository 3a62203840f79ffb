import pytest
from pyspark.sql.functions import xxhash64

from tests.test_physical_plans import get_final_plan
from tickflow.llm import joins


def make_hashed_ids(spark, count, step=1):
    return spark.range(0, count, step).select("id", xxhash64("id").alias("hash"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = joins.with_bloom_filter_flag(
        make_hashed_ids(spark, 3_000_000), make_hashed_ids(spark, 3_000_000, 3), "hash"
    )
    true_positives, false_positives = (
        flagged_df.where("may_match")
        .selectExpr("count_if(id % 3 = 0)", "count_if(id % 3 > 0)")
        .first()
    )
    assert true_positives == 1_000_000 and false_positives < 100


@pytest.mark.parametrize(
    "join, matching", [(joins.join_few, True), (joins.without_few, False)]
)
def test_large_lookup_join_is_exact_and_filters_before_shuffle(
    spark, monkeypatch, join, matching
):
    # A Bloom filter this small has a false positive rate of about one third.
    for name, value in {
        "MAX_BROADCAST_ROWS": 0,
        "FILTER_CELL_BITS": 2,
        "FILTER_WORDS": 1,
    }.items():
        monkeypatch.setattr(joins, name, value)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = make_hashed_ids(session, 1_000)
    lookup_df = make_hashed_ids(session, 1_000, 10).select("hash")
    result_df = join(df, lookup_df, ["hash"]) if matching else join(df, lookup_df)
    assert sorted(row.id for row in result_df.collect()) == [
        n for n in range(1_000) if (n % 10 == 0) == matching
    ]
    plan = get_final_plan(result_df)
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
    )
