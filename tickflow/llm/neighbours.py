"""Approximate nearest neighbour search by cosine similarity, using balanced inverted lists (after Chen et al., 2021).

Centroids are fitted on a bounded sample so that their lists are roughly equal in length. Each vector is assigned to its
nearest centroid, and vectors near a boundary are replicated to several. A query traverses the centroid graph and probes
the lists whose centroids are within a given ratio of the nearest centroid's distance. The ratio is calibrated by
raising it until a sample of the queries reaches the target recall against brute-force search.

Neighbouring lists form a *list group* (the ``shelf`` column). A vector or query is shuffled to a group only once,
however many of its lists the group contains. Each group's queries and vectors are split into blocks of bounded size, so
a skewed list, such as one with a heavily duplicated vector, is spread across tasks and still scanned in full.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    xxhash64,
)

from tickflow.llm.arrays import Ragged, positions_in_runs, run_starts, run_slices
from tickflow.llm.batches import (
    Batches,
    annotate,
    arrow_schema,
    map_batches,
    split_batches,
)
from tickflow.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    paired_dot_products,
    l2_normalise,
)
from tickflow.llm.sampling import draw_sample
from tickflow.session import materialise, create_local_dataframe, get_parallelism

PAIRS_SCHEMA = "query_id long, vec_id long, score double"
BLOCK_ROWS = 1 << 14
QUERIES_AT_ONCE = 128
# Upper bound on the floating-point error of a matrix product.
ROUNDING = 1e-12
# Candidate distance ratios for calibration. The last one probes every list.
RATIOS = [1 + 0.01 * 1.2**step for step in range(30)] + [10.0, 100.0, 10_000.0]


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a vector index.

    Centroids are fitted on at most ``sample_vectors`` vectors, those with the smallest hashes. There is one list per
    ``list_size`` vectors, capped at one per 8 sampled vectors; increase the sample size for a very large table.
    A vector is assigned to up to ``replicas`` centroids within ``boundary_ratio`` times the distance to the nearest.
    """

    list_size: int = 128
    sample_vectors: int = 32_768
    replicas: int = 4
    boundary_ratio: float = 1.1
    graph_degree: int = 16
    seed: int = 0


class Calibration(NamedTuple):
    """A distance ratio and the recall it achieves on the sampled queries."""

    ratio: float
    recall: float


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _to_scaled_matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert to float64, scaling each row by a power of two so squares cannot overflow. Cosines are unchanged."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    matrix = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _sample_vectors(df: DataFrame, size: int, seed: int) -> pa.Table:
    return draw_sample(df, size, seed, "vec_id", "embedding").toArrow()


def _top_k_pairs(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the ``k`` highest-scoring pairs per query, deduplicated by vector id."""
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[run_starts(query_ids[order], vec_ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[positions_in_runs(query_ids[order]) < k]
    return [query_ids[order], vec_ids[order], scores[order]]


def _compare_blocks(
    queries: pa.RecordBatch | pa.Table, postings: pa.RecordBatch | pa.Table, k: int
) -> list[np.ndarray]:
    """Return the top-k pairs of two blocks, selecting candidates with one matrix product and rescoring them exactly."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = postings["vec_id"].to_numpy()
    left = _to_scaled_matrix(queries["embedding"])
    right = _to_scaled_matrix(postings["embedding"])
    approx_scores = l2_normalise(left) @ l2_normalise(right).T
    approx_scores[query_ids[:, None] == vec_ids] = -np.inf
    num_candidates = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
    threshold = np.partition(approx_scores, -num_candidates, axis=1)[
        :, -num_candidates, None
    ]
    rows, columns = np.nonzero(approx_scores > np.maximum(threshold - ROUNDING, -2))
    norm_products = (
        np.linalg.norm(left, axis=1)[rows] * np.linalg.norm(right, axis=1)[columns]
    )
    return _top_k_pairs(
        query_ids[rows],
        vec_ids[columns],
        paired_dot_products(left, rows, right, columns) / norm_products,
        k,
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    max_scores = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _with_inverted_lists(
    df: DataFrame, graph: CentroidGraph, **search_kwargs
) -> DataFrame:
    graph_bc = df.sparkSession.sparkContext.broadcast(graph)

    def assign_lists(embeddings: pa.ListArray):
        return [
            graph_bc.value.search(
                _to_scaled_matrix(embeddings), **search_kwargs
            ).to_lists()
        ]

    return materialise(annotate(df, "embedding", assign_lists, "lists array<int>"))


def _explode_by_list_group(df: DataFrame, lists_per_group: int) -> DataFrame:
    """Explode each row into one row per list group (``shelf``), keeping only the ``lists`` in that group."""
    group_ids = array_distinct(
        transform("lists", lambda list_id: floor(list_id / lists_per_group))
    )
    lists_in_group = F.filter(
        "lists", lambda list_id: floor(list_id / lists_per_group) == col("shelf")
    )
    return df.withColumn("shelf", explode(group_ids)).withColumn(
        "lists", lists_in_group
    )


def _cogroup_blocks(queries: DataFrame, postings: DataFrame) -> PandasCogroupedOps:
    """Hash-partition both sides of each list group into blocks, and cogroup every query block with every posting block."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("shelf").agg(
            ceil(F.count("*") / BLOCK_ROWS).alias(output_col)
        )

    # Small enough to broadcast: one row per list group, and the sample size bounds the number of lists.
    block_counts = materialise(
        count_blocks(queries, "query_block").join(
            count_blocks(postings, "member_block"), "shelf"
        )
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replica_col: str
    ) -> GroupedData:
        block_id = pmod(xxhash64("vec_id", "embedding", spark_partition_id()), salt_col)
        salted = df.join(broadcast(block_counts), "shelf").withColumn(
            salt_col, block_id
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return replicated.groupBy("shelf", "query_block", "member_block")

    return salt_and_replicate(queries, "query_block", "member_block").cogroup(
        salt_and_replicate(postings, "member_block", "query_block")
    )


def _limit_duplicate_vectors(postings: pa.Table, count: int) -> pa.Table:
    """Keep the ``count`` smallest ids of each set of identical vectors. Larger ids would always lose the tie-break."""
    vector_codes = (
        Ragged.of_lists(postings["embedding"].combine_chunks())
        .to_binary()
        .dictionary_encode()
        .indices.to_numpy()
    )
    ids = postings["vec_id"].to_numpy()
    order = np.lexsort((ids, vector_codes))
    order = order[run_starts(vector_codes[order], ids[order])]
    return postings.take(order[positions_in_runs(vector_codes[order]) < count])


def _rows_by_list(rows: pa.Table) -> dict[int, np.ndarray]:
    lists = Ragged.of_lists(rows["lists"].combine_chunks())
    order = lists.values.argsort()
    list_ids = lists.values[order]
    row_indices = lists.owners[order]
    return {list_ids[run.start]: row_indices[run] for run in run_slices(list_ids)}


def _search_shared_lists(
    queries: pa.Table, postings: pa.Table, k: int
) -> Iterator[list[np.ndarray]]:
    """Yield the top-k pairs within each inverted list that appears in both blocks."""
    postings = _limit_duplicate_vectors(postings, k + 1)
    query_rows = _rows_by_list(queries)
    posting_rows = _rows_by_list(postings)
    for list_id in query_rows.keys() & posting_rows.keys():
        for batch_indices in np.split(
            query_rows[list_id],
            range(QUERIES_AT_ONCE, len(query_rows[list_id]), QUERIES_AT_ONCE),
        ):
            yield _compare_blocks(
                queries.take(batch_indices), postings.take(posting_rows[list_id]), k
            )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index. ``postings`` holds each indexed ``vec_id`` and ``embedding`` with its assigned ``lists``.

    Rows are excluded from indexing and querying if their id is null, or if their vector is null, all zeros, contains a
    null or non-finite value, or differs from the most common indexed dimension. An id identifies one item: a query
    never matches its own id, and the highest score is used when an id has multiple rows.
    """

    graph: CentroidGraph
    postings: DataFrame
    seed: int

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        valid_df = _filter_valid_vectors(vectors)
        dim_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dim, num_vectors = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        valid_df = valid_df.where(F.size("embedding") == dim)
        sample = (
            _to_scaled_matrix(
                _sample_vectors(valid_df, settings.sample_vectors, settings.seed)[
                    "embedding"
                ]
            )
            if num_vectors
            else np.eye(1)
        )
        num_lists = max(
            min(math.ceil(num_vectors / settings.list_size), len(sample) // 8), 1
        )
        centroids = fit_balanced_centroids(
            l2_normalise(sample).astype(np.float32),
            num_lists,
            np.random.default_rng(settings.seed),
        )
        graph = CentroidGraph.of(centroids, settings.graph_degree)
        postings = _with_inverted_lists(
            valid_df, graph, ratio=settings.boundary_ratio, most=settings.replicas
        )
        return cls(graph, postings, settings.seed)

    def _usable_queries(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).where(
            F.size("embedding") == self.graph.centroids.shape[1]
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.96,
        sample_queries: int = 256,
    ) -> Calibration:
        """Find the smallest ratio that reaches ``target_recall`` against brute force on ``sample_queries`` queries."""
        sample = _sample_vectors(
            self._usable_queries(queries), sample_queries, self.seed
        )
        if not len(sample):
            return Calibration(RATIOS[0], 1.0)

        def brute_force_search(batches: Batches):
            return (
                _compare_blocks(sample, batch, k)
                for batch in split_batches(batches, "embedding")
            )

        ground_truth = (
            _rank_top_k(map_batches(self.postings, brute_force_search, PAIRS_SCHEMA), k)
            .select("query_id", "vec_id")
            .collect()
        )
        ground_truth_df = broadcast(
            create_local_dataframe(
                queries.sparkSession, ground_truth, "query_id long, vec_id long"
            )
        )
        neighbour_lists = (
            self.postings.join(ground_truth_df, "vec_id")
            .select("query_id", "vec_id", explode("lists"))
            .distinct()
        )
        neighbour_lists, query_ids, vectors = (
            neighbour_lists.collect(),
            sample["vec_id"].to_numpy(),
            _to_scaled_matrix(sample["embedding"]),
        )
        for ratio in RATIOS:
            lists = self.graph.search(vectors, ratio, least=k + 1)
            probed = set(zip(query_ids[lists.owners].tolist(), lists.values.tolist()))
            hits = {
                (query_id, vec_id)
                for query_id, vec_id, list_id in neighbour_lists
                if (query_id, list_id) in probed
            }
            if len(hits) >= target_recall * len(ground_truth):
                break
        return Calibration(
            ratio, len(hits) / len(ground_truth) if ground_truth else 1.0
        )

    def search(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact cosine similarity. Ties go
        to the smaller id. Each query probes at least ``k + 1`` lists, so it gets a full result even if lists are short.
        """
        output_schema = arrow_schema(PAIRS_SCHEMA)
        num_lists = len(self.graph.centroids)

        def search_block_pair(
            query_block: pa.Table, posting_block: pa.Table
        ) -> pa.Table:
            if candidates := list(_search_shared_lists(query_block, posting_block, k)):
                return pa.table(
                    _top_k_pairs(*map(np.concatenate, zip(*candidates)), k),
                    schema=output_schema,
                )
            return output_schema.empty_table()

        # Size list groups so that a typical one fills half a block, and every task gets one if there are enough lists.
        (num_postings,) = self.postings.agg(F.sum(F.size("lists"))).first()
        lists_per_group = math.ceil(
            num_lists
            / max(
                2 * (num_postings or 0) / BLOCK_ROWS,
                get_parallelism(queries.sparkSession),
            )
        )
        routed_queries = _with_inverted_lists(
            self._usable_queries(queries), self.graph, ratio=ratio, least=k + 1
        )
        blocks = _cogroup_blocks(
            _explode_by_list_group(routed_queries, lists_per_group),
            _explode_by_list_group(self.postings, lists_per_group),
        )
        return _rank_top_k(blocks.applyInArrow(search_block_pair, PAIRS_SCHEMA), k)
