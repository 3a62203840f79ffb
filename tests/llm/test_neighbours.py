import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, size, sort_array

from tickflow.llm import neighbours, queries
from tickflow.llm.centroids import CentroidGraph, fit_balanced_centroids, l2_normalise
from tickflow.llm.neighbours import IndexSettings, VectorIndex
from tickflow.llm.tables import read_corpus_table
from tickflow.session import create_local_dataframe


def make_vectors(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def compute_recall(rows, matrix, query_ids, k=5):
    """Check the scores and ranks in ``rows`` and return recall@k against the exact nearest neighbours."""
    cosines = l2_normalise(matrix[query_ids]) @ l2_normalise(matrix).T
    cosines[np.arange(len(query_ids)), query_ids] = -2
    hits = 0
    for query_id, scores in zip(query_ids, cosines):
        results = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in results] == list(range(1, k + 1))
        assert [row.score for row in results] == pytest.approx(
            [scores[row.vec_id] for row in results], abs=1e-14
        )
        hits += len({row.vec_id for row in results} & set(np.argsort(-scores)[:k]))
    return hits / (k * len(query_ids))


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    rng = np.random.default_rng(0)
    # Skew the sample: three quarters of the vectors fall in one dense region.
    sample = l2_normalise(
        rng.normal(size=(8000, 12)) + 3 * (rng.random((8000, 1)) < 0.75)
    )
    graph = CentroidGraph.of(fit_balanced_centroids(sample, 200, rng), degree=16)
    nearest = (sample @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest).max() < 2.5 * len(sample) / 200
    assert (graph.search(sample, ratio=1, most=1).values == nearest).mean() > 0.99


def test_clustered_vectors_reach_target_recall_with_few_probes(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 24))[rng.integers(60, size=6000)] + 0.4 * rng.normal(
        size=(6000, 24)
    )
    vectors_df = make_vectors(spark, list(enumerate(matrix.tolist())))
    index = VectorIndex.build(vectors_df, IndexSettings(list_size=30))
    queries_df = vectors_df.where(col("vec_id") % 20 == 0)
    ratio, _ = index.calibrate(queries_df, 5, sample_queries=100)
    assert (
        compute_recall(
            index.search(queries_df, 5, ratio).collect(), matrix, np.arange(0, 6000, 20)
        )
        >= 0.9
    )
    assert index.graph.search(matrix[::20], ratio, least=6).lengths.mean() < 0.1 * len(
        index.graph.centroids
    )
    count, min_lists, max_lists = index.postings.agg(
        F.count("*"), F.min(size("lists")), F.max(size("lists"))
    ).first()
    assert (count, min_lists, max_lists) == (6000, 1, 4)


@pytest.mark.parametrize("block_rows", [8, 100])
def test_hot_vector_duplicates_span_blocks_and_ties_break_by_smallest_id(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 3)
    matrix = np.random.default_rng(2).normal(size=(900, 8))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors(spark, list(enumerate(matrix.tolist())))
    results_df = VectorIndex.build(vectors_df).search(
        vectors_df.where(col("vec_id") % 90 == 0), 5, ratio=1.1
    )
    for query_id, ids in (
        results_df.groupBy("query_id").agg(sort_array(collect_list("vec_id"))).collect()
    ):
        assert ids == ([3, 6, 9, 12, 15] if query_id == 0 else [0, 3, 6, 9, 12])


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1e300]),
        (1, [0.0, 1e300]),
        (2, [-1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = make_vectors(
        spark, rows + list(enumerate(invalid_vectors, 3))
    ).withColumns({"lists": lit(1), "score": lit(1)})
    index = VectorIndex.build(vectors_df)
    results = index.search(
        vectors_df, 5, index.calibrate(vectors_df, 5).ratio
    ).collect()
    assert sorted(results) == [
        (0, 1, 1, 0),
        (0, 2, 2, -1),
        (1, 1, 0, 0),
        (1, 2, 2, 0),
        (2, 1, 1, 0),
        (2, 2, 0, -1),
    ]


def test_empty_input_returns_no_neighbours(spark):
    index = VectorIndex.build(vectors_df := make_vectors(spark, []))
    assert (
        index.search(vectors_df, 5, index.calibrate(vectors_df, 5).ratio).count() == 0
    )


def test_query_reaches_target_recall(spark, tables):
    rows = read_corpus_table(spark, tables, "embeddings").sort("vec_id").collect()
    matrix = np.array([row.embedding for row in rows])
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, tables).collect(),
            matrix,
            np.arange(0, len(matrix), 50),
        )
        >= 0.9
    )
