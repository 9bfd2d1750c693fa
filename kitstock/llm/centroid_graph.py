"""In-memory part of the vector index: balanced centroids and a neighbour graph for nearest-centroid search.

See Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search" (2021). All
distances are squared Euclidean. Both points and centroids are L2-normalized: an unnormalized mean lies further
from most queries the tighter its cluster is, so tight clusters would be pruned first.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

DEGREE, ENTRY_POINTS = 24, 16

_KMEANS_ITERATIONS = 8
_POINTS_AT_A_TIME, _PAIRS_AT_A_TIME = 512, 8192


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph of centroids. Each also links to the next by index, which keeps the graph connected."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_centroids: int) -> CentroidGraph:
        """Fit centroids with roughly equal cluster sizes. ``n_centroids`` must not exceed the number of points."""
        centroids = _refine_centroids(
            points,
            l2_normalize(
                np.array(
                    _init_centroids_by_bisection(
                        points, n_centroids, np.random.default_rng(n_centroids)
                    )
                )
            ),
        )
        nearest = [
            _pairwise_squared_distances(block, centroids).argsort(axis=1)[
                :, : DEGREE + 1
            ]
            for block in _split_into_blocks(centroids)
        ]
        return cls(
            centroids,
            np.column_stack(
                [np.concatenate(nearest), np.roll(np.arange(n_centroids), -1)]
            ),
        )

    def select(
        self, points: np.ndarray, min_lists: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, posting list) pairs to probe.

        Each point gets its ``min_lists`` nearest lists, plus any within ``ratio`` times the minimum distance.
        """
        return _concat_block_pairs(
            self._search(block, min_lists, ratio)[:2]
            for block in _split_into_blocks(points)
        )

    def assign(
        self, points: np.ndarray, replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, posting list) assignments: the nearest list, plus replicas for boundary points.

        A replica's list must be within ``ratio`` times the minimum distance. It is skipped if it is so close to
        an already selected list that a query probing one would also probe the other.
        """
        return _concat_block_pairs(
            self._assign(block, replicas, ratio) for block in _split_into_blocks(points)
        )

    def _assign(
        self, points: np.ndarray, replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        n_candidates = min(2 * replicas + 2, len(self.centroids))
        _, list_ids, distances = (
            result.reshape(-1, n_candidates)
            for result in self._search(points, n_candidates, ratio=0)
        )
        selected = distances <= ratio * distances[:, :1]
        candidates = self.centroids[list_ids]
        for rank in range(1, n_candidates):
            centroid_distances = np.square(
                candidates[:, :rank] - candidates[:, rank, None]
            ).sum(axis=2)
            redundant = (
                selected[:, :rank]
                & (centroid_distances < distances[:, rank, None] - distances[:, :1])
            ).any(axis=1)
            selected[:, rank] &= ~redundant & (
                selected[:, :rank].sum(axis=1) < replicas
            )
        return np.nonzero(selected)[0], list_ids[selected]

    def _search(
        self, points: np.ndarray, min_lists: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a vectorized best-first search, expanding every centroid that enters a point's candidate set."""
        n_centroids = len(self.centroids)
        visited = np.zeros(len(points) * n_centroids, bool)
        frontier = (
            np.arange(len(points))[:, None] * n_centroids
            + np.arange(0, n_centroids, -(-n_centroids // ENTRY_POINTS))
        ).ravel()
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        while len(frontier):
            visited[frontier] = True
            n_existing = len(candidates)
            candidates = np.append(candidates, frontier)
            distances = np.append(distances, self._distances(points, frontier))
            order = np.lexsort((distances, candidates // n_centroids))
            candidates = candidates[order]
            distances = distances[order]
            best_idx = np.searchsorted(
                candidates // n_centroids, np.arange(len(points))
            )[candidates // n_centroids]
            keep_mask = (np.arange(len(candidates)) - best_idx < min_lists) | (
                distances < ratio * (distances[best_idx] + 1e-12)
            )
            point_ids, list_ids = np.divmod(
                candidates[keep_mask & (order >= n_existing)], n_centroids
            )
            candidates = candidates[keep_mask]
            distances = distances[keep_mask]
            frontier = (
                point_ids[:, None] * n_centroids + self.neighbours[list_ids]
            ).ravel()
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[np.diff(frontier, prepend=-1) > 0]
        return *np.divmod(candidates, n_centroids), distances

    def _distances(self, points: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        batches = (
            np.divmod(block, len(self.centroids))
            for block in _split_into_blocks(pairs, _PAIRS_AT_A_TIME)
        )
        diffs = (
            points[point_ids] - self.centroids[list_ids]
            for point_ids, list_ids in batches
        )
        return np.concatenate([np.einsum("ij,ij->i", diff, diff) for diff in diffs])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _init_centroids_by_bisection(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the means of ``n_centroids`` equal-sized clusters, using bisecting k-means with fixed split sizes."""
    if n_centroids == 1:
        return [points.mean(axis=0)]
    n_left = n_centroids // 2
    direction = rng.normal(size=points.shape[1])
    for _ in range(4):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")],
            [len(points) * n_left // n_centroids],
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _init_centroids_by_bisection(
        left, n_left, rng
    ) + _init_centroids_by_bisection(right, n_centroids - n_left, rng)


def _refine_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Run k-means iterations with a size penalty that keeps the clusters balanced."""
    size_penalty = np.zeros(len(centroids))
    for _ in range(_KMEANS_ITERATIONS):
        costs = (
            _pairwise_squared_distances(block, centroids) * (1 + size_penalty)
            for block in _split_into_blocks(points)
        )
        nearest = np.concatenate([cost.argmin(axis=1) for cost in costs])
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(nearest, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids = np.where(sizes[:, None] > 0, l2_normalize(sums), centroids)
        size_penalty = 0.02 * sizes / sizes.mean()
    return centroids


def _pairwise_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + np.square(centroids).sum(axis=1)
    )


def _split_into_blocks(
    rows: np.ndarray, block_size: int = _POINTS_AT_A_TIME
) -> list[np.ndarray]:
    return [
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    ]


def _concat_block_pairs(
    pairs_by_block: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    global_pairs = [
        (point_ids + i * _POINTS_AT_A_TIME, list_ids)
        for i, (point_ids, list_ids) in enumerate(pairs_by_block)
    ]
    point_ids, list_ids = zip(*global_pairs)
    return np.concatenate(point_ids), np.concatenate(list_ids)
