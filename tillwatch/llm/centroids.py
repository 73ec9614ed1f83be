"""In-memory part of the nearest-neighbour index: balanced centroids on the unit sphere and their search graph."""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.batches import iter_slices
from tillwatch.llm.vectors import (
    MAX_MATRIX_ENTRIES,
    top_k_per_group,
    paired_dot_products,
    normalize_rows,
)

_SPLIT_ITERATIONS = 4
_REFINING_ITERATIONS = 6

# Each centroid has edges to its nearest neighbours, plus a few random edges that keep search paths short.
_NEAR_LINKS, _FAR_LINKS = 20, 3
_NUM_ENTRY_POINTS = 8


def chord_distance(dot_products: np.ndarray) -> np.ndarray:
    """Convert dot products of unit vectors to Euclidean distances, clamped above zero so that ratios are defined."""
    return np.sqrt(np.maximum(2 - 2 * dot_products, 1e-6))


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each point's `k` nearest centroids (or all, if there are fewer), nearest first."""
    k = min(k, len(centroids))
    nearest = np.empty((len(points), k), np.int32)
    for chunk in iter_slices(len(points), MAX_MATRIX_ENTRIES // len(centroids)):
        neg_similarities = -points[chunk] @ centroids.T
        top_k = (
            neg_similarities.argmin(axis=1)[:, None]
            if k == 1
            else neg_similarities.argpartition(k - 1)[:, :k]
        )
        nearest[chunk] = np.take_along_axis(
            top_k, np.take_along_axis(neg_similarities, top_k, axis=1).argsort(), axis=1
        )
    return nearest


def _split_evenly(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the means of `num_clusters` equal-sized clusters, using bisecting k-means with quantile splits."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = np.subtract(*points[rng.choice(len(points), 2, replace=False)])
    for _ in range(_SPLIT_ITERATIONS):
        low, high = np.split(
            points[(points @ direction).argpartition(split_index)], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _split_evenly(low, num_clusters // 2, rng) + _split_evenly(
        high, num_clusters - num_clusters // 2, rng
    )


def fit_balanced_centroids(
    points: np.ndarray, num_centroids: int, seed: int
) -> np.ndarray:
    """Fit `num_centroids` centroids that partition the unit vectors `points` into clusters of similar size."""
    centroids = normalize_rows(
        np.array(_split_evenly(points, num_centroids, np.random.default_rng(seed)))
    )
    for _ in range(_REFINING_ITERATIONS):
        sums = centroids * 1e-3
        np.add.at(sums, find_nearest_centroids(points, centroids, 1)[:, 0], points)
        centroids = normalize_rows(sums)
    return centroids


def assign_posting_lists(
    points: np.ndarray, centroids: np.ndarray, replicas: int, slack: float
) -> np.ma.MaskedArray:
    """Return the posting lists assigned to each point, nearest first, with unused entries masked.

    A point near a boundary is replicated to up to `replicas` centroids that are at most 1 + `slack` times as far
    as the nearest. A centroid that is closer to an already selected centroid than to the point is skipped, as
    the same queries would reach both.
    """
    list_ids = find_nearest_centroids(points, centroids, replicas)
    rows = np.arange(len(points))
    distances = np.stack(
        [
            chord_distance(paired_dot_products(points, centroids, rows, column))
            for column in list_ids.T
        ],
        axis=1,
    )
    selected = distances <= (1 + slack) * distances[:, :1]
    for rank in range(1, list_ids.shape[1]):
        for prev_rank in range(rank):
            separation = chord_distance(
                paired_dot_products(
                    centroids, centroids, list_ids[:, prev_rank], list_ids[:, rank]
                )
            )
            selected[:, rank] &= ~selected[:, prev_rank] | (
                separation > distances[:, rank]
            )
    return np.ma.masked_array(list_ids, ~selected)


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph over centroids. A cycle through all centroids guarantees that each one is reachable."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, seed: int) -> "CentroidGraph":
        num_centroids = len(centroids)
        near_links = find_nearest_centroids(centroids, centroids, _NEAR_LINKS + 1)
        far_links = np.random.default_rng(seed).integers(
            num_centroids, size=(num_centroids, _FAR_LINKS)
        )
        return cls(
            centroids,
            np.column_stack(
                [near_links, far_links, np.roll(np.arange(num_centroids), 1)]
            ).astype(np.int32),
        )

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam_width` nearest centroids that beam search finds for each point, and their distances.

        The search is vectorized across points: each iteration expands the centroids newly added to a beam.
        """
        num_centroids = len(self.centroids)
        entry_points = np.unique(
            np.linspace(0, num_centroids - 1, _NUM_ENTRY_POINTS).astype(int)
        )
        frontier = (
            np.arange(len(points))[:, None] * num_centroids + entry_points
        ).ravel()
        visited = np.zeros(len(points) * num_centroids, bool)
        beam = frontier[:0]
        scores = np.empty(0, points.dtype)
        while len(frontier):
            visited[frontier] = True
            prev_beam_size = len(beam)
            beam = np.concatenate([beam, frontier])
            scores = np.concatenate(
                [
                    scores,
                    paired_dot_products(
                        points, self.centroids, *np.divmod(frontier, num_centroids)
                    ),
                ]
            )
            top_k = top_k_per_group(beam // num_centroids, scores, beam, beam_width)
            point_ids, new_centroid_ids = np.divmod(
                beam[top_k[top_k >= prev_beam_size]], num_centroids
            )
            beam, scores = beam[top_k], scores[top_k]
            frontier = (
                point_ids[:, None] * num_centroids + self.links[new_centroid_ids]
            ).ravel()
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[np.diff(frontier, prepend=-1) != 0]
        return (beam % num_centroids).reshape(len(points), -1), chord_distance(
            scores
        ).reshape(len(points), -1)
