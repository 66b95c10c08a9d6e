"""Union-find for reducing a task's edges to a forest with at most one edge per node."""

import numpy as np


class UnionFind:
    """Vectorised union-find over the node ids in `range(size)`.

    `roots` holds the smallest id in each node's connected component. Emitting only node-to-root
    edges preserves connectivity while avoiding the n^2 / 2 edges among n near-duplicates.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of `left[i]` and `right[i]` for every index `i`."""
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
