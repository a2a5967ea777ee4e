"""The in-memory part of the nearest-neighbour index: balanced k-means centroids and their search graph."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import chain

import numpy as np

GRAPH_DEGREE = 24
SPLIT_STEPS = 6
# Maximum number of elements in a distance matrix.
BLOCK_CELLS = 2**22


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two sets of vectors with one matrix multiplication."""
    squared_norm_sums = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(
        axis=1
    )
    return np.maximum(squared_norm_sums - 2 * left @ right.T, 0)


def blocks(vectors: np.ndarray, num_columns: int) -> list[np.ndarray]:
    """Split ``vectors`` into blocks whose distance matrices, ``num_columns`` wide, fit in memory."""
    return np.array_split(
        vectors,
        min(len(vectors) * num_columns // BLOCK_CELLS + 1, max(len(vectors), 1)),
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph with one centroid per posting list. ``neighbours`` holds the adjacency lists."""

    centroids: np.ndarray
    neighbours: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int, seed: int) -> CentroidGraph:
        """Fit equal-sized clusters and link each centroid to its nearest neighbours and its successor in a ring."""
        centroids = np.array(
            _balanced_kmeans(sample, num_lists, np.random.default_rng(seed))
        )
        ranked_blocks = (
            squared_distances(block, centroids).argsort()
            for block in blocks(centroids, num_lists)
        )
        adjacency = [{(node + 1) % num_lists} for node in range(num_lists)]
        for node, neighbours in enumerate(chain.from_iterable(ranked_blocks)):
            for neighbour in neighbours[: GRAPH_DEGREE + 1].tolist():
                adjacency[node].add(neighbour)
                adjacency[neighbour].add(node)
        return cls(
            centroids,
            [np.array(sorted(neighbours), np.int32) for neighbours in adjacency],
        )

    def assign(
        self, vectors: np.ndarray, replicas: int, slack: float
    ) -> list[list[int]]:
        """Assign each vector to up to ``replicas`` posting lists within ``1 + slack`` times the nearest centroid distance.

        A candidate list is pruned if an already selected centroid lies between the vector and the candidate's
        centroid, since a query from that direction would probe the selected list anyway.
        """
        assignments = []
        for block in blocks(vectors, len(self.centroids) + replicas * vectors.shape[1]):
            distances = squared_distances(block, self.centroids)
            top_ids = distances.argpartition(range(min(replicas, len(self.centroids))))[
                :, :replicas
            ]
            top_distances = np.take_along_axis(distances, top_ids, axis=1)
            top_centroids, is_selected = (
                self.centroids[top_ids],
                top_distances <= (1 + slack) ** 2 * top_distances[:, :1],
            )
            for rank in range(1, top_ids.shape[1]):
                centroid_distances = np.square(
                    top_centroids[:, :rank] - top_centroids[:, rank, None]
                ).sum(axis=2)
                is_occluded = (
                    top_distances[:, :rank] + centroid_distances
                    <= top_distances[:, rank, None]
                )
                is_selected[:, rank] &= ~(is_occluded & is_selected[:, :rank]).any(
                    axis=1
                )
            assignments += [
                list_ids[mask].tolist() for list_ids, mask in zip(top_ids, is_selected)
            ]
        return assignments

    def select(self, query: np.ndarray, num_probes: int, max_ratio: float) -> list[int]:
        """Find up to ``num_probes`` posting lists by best-first search, within ``max_ratio`` times the nearest distance."""
        beam_width = num_probes + GRAPH_DEGREE
        visited = np.zeros(len(self.centroids), bool)
        frontier, beam, nodes = [], [], np.array([0])
        while True:
            nodes = nodes[~visited[nodes]]
            visited[nodes] = True
            for distance, node in zip(
                np.square(self.centroids[nodes] - query).sum(axis=1).tolist(),
                nodes.tolist(),
            ):
                if len(beam) < beam_width or distance < -beam[0][0]:
                    heapq.heappush(frontier, (distance, node))
                    (heapq.heappush if len(beam) < beam_width else heapq.heapreplace)(
                        beam, (-distance, node)
                    )
            if not frontier or frontier[0][0] > -beam[0][0]:
                break
            nodes = self.neighbours[heapq.heappop(frontier)[1]]
        nearest = sorted((-neg_distance, node) for neg_distance, node in beam)[
            :num_probes
        ]
        return [
            node
            for distance, node in nearest
            if distance / max_ratio**2 <= nearest[0][0]
        ]


def _balanced_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Compute centroids by bisecting k-means, sizing each side of a split in proportion to its cluster count."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(SPLIT_STEPS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_kmeans(left, num_clusters // 2, rng) + _balanced_kmeans(
        right, num_clusters - num_clusters // 2, rng
    )
