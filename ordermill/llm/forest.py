"""A forest of random-projection trees (Dasgupta and Freund 2008), searched with a shared priority queue."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees of equal depth. Node 1 is the root, and node ``i`` has children ``2i`` and ``2i + 1``.

    A point goes to the right child if its projection onto the node's normal exceeds the node's threshold.
    Leaf ids are assigned consecutively across the forest, tree by tree.
    """

    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, depth: int, seed: int = 0
    ) -> ProjectionForest:
        """Build the forest, splitting each node at the median along the direction between two of its random points."""
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 2**depth, sample.shape[1]), np.float32)
        thresholds = np.zeros((trees, 2**depth))
        for tree in range(trees):
            rows_by_node = {1: np.arange(len(sample))}
            for node in range(1, 2**depth):
                rows = rows_by_node.pop(node)
                direction = (
                    np.subtract(*sample[rng.choice(rows, 2, replace=False)])
                    if len(rows) > 1
                    else 0.0
                )
                direction = direction + 1e-9 * rng.normal(size=sample.shape[1])
                normals[tree, node] = direction / np.linalg.norm(direction)
                projections = sample[rows] @ normals[tree, node]
                thresholds[tree, node] = np.median(projections) if len(rows) else 0
                is_right = projections > thresholds[tree, node]
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[~is_right],
                    rows[is_right],
                )
        return cls(normals, thresholds)

    @property
    def trees(self) -> int:
        """The number of trees."""
        return len(self.thresholds)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point in each tree."""
        leaves_per_tree = self.thresholds.shape[1]
        leaves = np.empty((len(points), self.trees), np.int32)
        for tree, (normals, thresholds) in enumerate(
            zip(self.normals, self.thresholds, strict=True)
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.vecdot(points, normals[nodes]) > thresholds[nodes]
                )
            leaves[:, tree] = (tree - 1) * leaves_per_tree + nodes
        return leaves

    def nearest_leaves(self, point: np.ndarray) -> Iterator[int]:
        """Yield every leaf id in the forest in best-first order for ``point``.

        All trees share one priority queue of unexplored branches. A branch's priority is the sum of squared
        distances to the hyperplanes that the point must cross to reach it.
        """
        leaves_per_tree = self.thresholds.shape[1]
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    point @ self.normals[tree, node] - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node
