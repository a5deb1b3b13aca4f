"""A hierarchical index of 64-bit codes in Gray order, for Hamming distance search within a single task.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (EDBT 2015).
"""

from collections.abc import Iterator

import numpy as np

# Node pairs expanded per batch. Bounds the search's memory usage regardless of how many codes match.
_PAIR_BATCH_SIZE = 2**14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each unsigned code's rank in the reflected Gray sequence, where adjacent codes differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A binary tree over distinct codes in Gray order.

    Each node stores a ``mask`` of the bits common to all its codes, and the values of those bits as ``pattern``.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        mask = ~np.zeros_like(self.codes)
        pattern = self.codes
        self._levels = [(mask, pattern)]
        while len(mask) > 1:
            left = np.arange(0, len(mask), 2)
            right = np.minimum(left + 1, len(mask) - 1)
            mask = mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
            pattern = pattern[left] & mask
            self._levels.append((mask, pattern))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all index pairs ``a < b`` whose ``codes`` are within Hamming distance ``max_distance``.

        Masks only gain bits towards the leaves, so the distance between two nodes is a lower bound for
        their descendants. A node pair is pruned once its distance exceeds ``max_distance``.
        """
        root = np.zeros(min(1, len(self.codes)), np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            level, a, b = stack.pop()
            mask, pattern = self._levels[level]
            is_close = (
                np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b])
                <= max_distance
            )
            a, b = a[is_close], b[is_close]
            if level == 0:
                yield a[a < b], b[a < b]
                continue
            for start in range(0, len(a), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((level - 1, *self._child_pairs(level, a[batch], b[batch])))

    def representatives(self, max_distance: int) -> np.ndarray:
        """Map each code to the first code in its connected component, linking codes within ``max_distance`` bits."""
        parent = np.arange(len(self.codes))
        for a, b in self.close_pairs(max_distance):
            while (needs_merge := parent[a] != parent[b]).any():
                a = parent[a[needs_merge]]
                b = parent[b[needs_merge]]
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while not np.array_equal(parent, grandparent := parent[parent]):
                    parent = grandparent
        return self.codes[parent]

    def _child_pairs(
        self, level: int, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        children_a = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1])
        children_b = np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
        is_valid = (children_a <= children_b) & (
            children_b < len(self._levels[level - 1][0])
        )
        return children_a[is_valid], children_b[is_valid]
