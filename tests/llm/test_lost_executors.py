"""Check that results are unchanged when part of every shuffle is lost and recomputed, as after an executor failure."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tickflow.llm import queries


@pytest.fixture(scope="module")
def tables_in_several_files(small_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name in ("documents.parquet", "embeddings.parquet"):
        table = pq.read_table(f"{small_tables}/{name}")
        (folder / name).mkdir()
        for part in range(3):
            pq.write_table(table[part::3], folder / name / f"part-{part}.parquet")
    return str(folder)


class ShuffleLossSimulator:
    """Runs a plan's shuffle stages, then unregisters the output of the first map task of each."""

    def __init__(self, spark):
        spark_env = spark._jsc.sc().env()
        self._tracker = spark_env.mapOutputTracker()
        self._executor = spark_env.blockManager().blockManagerId()
        self.count = 0

    def _shuffles(self):
        return set(
            map(int, self._tracker.shuffleStatuses().keys().mkString(" ").split())
        )

    def __call__(self, df):
        existing_shuffle_ids = self._shuffles()
        df._jdf.queryExecution().executedPlan().execute()
        for shuffle_id in self._shuffles() - existing_shuffle_ids:
            if self._tracker.getNumAvailableOutputs(shuffle_id):
                self._tracker.unregisterMapOutput(shuffle_id, 0, self._executor)
                self.count += 1
        return df


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.language_model_scores,
        queries.repeated_passages,
        queries.nearest_neighbours,
    ],
)
def test_lost_shuffle_output_does_not_change_results(
    spark, tables_in_several_files, monkeypatch, query
):
    baseline_df = query(spark, tables_in_several_files)
    expected = baseline_df.toArrow()
    checkpoint = type(baseline_df).checkpoint
    simulate_loss = ShuffleLossSimulator(spark)
    monkeypatch.setattr(
        type(baseline_df), "checkpoint", lambda df: checkpoint(simulate_loss(df))
    )
    assert_same_rows(
        simulate_loss(query(spark, tables_in_several_files)).toArrow(), expected
    )
    assert simulate_loss.count > 2
