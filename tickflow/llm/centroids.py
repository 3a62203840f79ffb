"""The in-memory part of the vector index: balanced centroids on the unit sphere, and a graph to search them."""

from typing import NamedTuple

import numpy as np

from tickflow.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    positions_in_runs,
    run_starts,
)

SPLIT_ITERATIONS = 8
# Minimum number of nearest visited centroids that the beam search keeps as candidates.
BEAM_WIDTH = 20
# Limits the size of the intermediate arrays for one batch, in elements.
MAX_CELLS_PER_BATCH = 1 << 21


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Zero vectors are left unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the dot product of each row pair. Unlike a matrix product, identical pairs always round identically."""
    starts = range(
        0, len(left_rows) + 1, step := max(MAX_CELLS_PER_BATCH // 8 // left.shape[1], 1)
    )
    return np.concatenate(
        [
            (left[left_rows[i : i + step]] * right[right_rows[i : i + step]]).sum(1)
            for i in starts
        ]
    )


def fit_balanced_centroids(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Recursively bisect the unit vectors in ``sample`` with 2-means, splitting so that clusters are equal in size."""
    if num_clusters == 1:
        return [l2_normalise(sample.mean(axis=0))]
    split_index = len(sample) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=sample.shape[1]).astype(sample.dtype)
    for _ in range(SPLIT_ITERATIONS):
        low, high = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return fit_balanced_centroids(low, num_clusters // 2, rng) + fit_balanced_centroids(
        high, num_clusters - num_clusters // 2, rng
    )


class CentroidGraph(NamedTuple):
    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: list[np.ndarray], degree: int) -> "CentroidGraph":
        """Link each distinct centroid to its nearest neighbours and to those 1, 2, 4, ... positions later in the list.

        The list is ordered by the cluster hierarchy, so these skip links span every level and keep the graph connected.
        """
        centroids = np.array(centroids, np.float32)
        centroids = centroids[
            np.sort(np.unique(centroids, axis=0, return_index=True)[1])
        ]
        num_centroids, knn_links = len(centroids), []
        k = min(degree + 1, num_centroids)
        for batch in np.array_split(
            centroids, num_centroids * num_centroids // MAX_CELLS_PER_BATCH + 1
        ):
            knn_links.append(
                np.argpartition(batch @ centroids.T, -k, axis=1)[:, -k:].copy()
            )
        skip_links = (
            np.arange(num_centroids)[:, None]
            + (1 << np.arange(num_centroids.bit_length()))
        ) % num_centroids
        return cls(
            centroids, np.hstack([np.vstack(knn_links), skip_links]).astype(np.int32)
        )

    def search(
        self, vectors: np.ndarray, ratio: float, least: int = 1, most: int | None = None
    ) -> Ragged:
        """Return, per vector, the centroids found within ``ratio`` times the nearest one's distance, nearest first.

        The nearest ``least`` centroids are always included, and results are capped at the nearest ``most``.
        """
        vectors = l2_normalise(vectors).astype(np.float32)
        batch_size = max(
            MAX_CELLS_PER_BATCH // len(self.centroids) // self.links.shape[1] * 2, 16
        )
        results = []
        for batch in np.split(vectors, range(batch_size, len(vectors), batch_size)):
            rows, nodes, within_ratio = self._walk(batch, ratio, max(BEAM_WIDTH, least))
            ranks = positions_in_runs(rows)
            selected = (within_ratio | (ranks < least)) & (
                ranks < (most or len(self.centroids))
            )
            results.append(
                Ragged(
                    nodes[selected].astype(np.int32),
                    lengths_to_offsets(np.bincount(rows[selected])),
                )
            )
        return Ragged.concatenate(results)

    def _walk(
        self, vectors: np.ndarray, ratio: float, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a beam search, expanding every centroid in the beam or within ``ratio`` until no new ones qualify."""
        num_centroids = len(self.centroids)
        visited = np.zeros(len(vectors) * num_centroids, bool)
        rows = np.empty(0, int)
        nodes = np.empty(0, int)
        distances = np.empty(0, np.float32)
        frontier = np.arange(len(vectors)) * num_centroids
        while len(frontier):
            visited[frontier] = True
            new_rows, new_nodes = np.divmod(frontier, num_centroids)
            cosines = paired_dot_products(vectors, new_rows, self.centroids, new_nodes)
            num_existing = len(rows)
            rows = np.append(rows, new_rows)
            nodes = np.append(nodes, new_nodes)
            distances = np.append(distances, np.sqrt(np.maximum(2 - 2 * cosines, 1e-6)))
            # Distances are at most 2, so this sorts by row and then by distance.
            order = np.argsort(4.0 * rows + distances, kind="stable")
            rows = rows[order]
            nodes = nodes[order]
            distances = distances[order]
            within_ratio = distances <= ratio * distances[run_starts(rows)][rows]
            keep = within_ratio | (positions_in_runs(rows) < beam_width)
            to_expand = keep & (order >= num_existing)
            frontier = (
                rows[to_expand, None] * num_centroids + self.links[nodes[to_expand]]
            ).ravel()
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[run_starts(frontier)]
            rows = rows[keep]
            nodes = nodes[keep]
            distances = distances[keep]
            within_ratio = within_ratio[keep]
        return rows, nodes, within_ratio
