"""Best-fit-decreasing bin packing over a histogram of sizes.

Best fit assigns equal-sized items to the same bin until no more fit. Items can therefore be placed
in batches, so the cost depends on the number of distinct sizes and bins rather than the item count.
"""

import random
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

# Bin key: (remaining capacity, bin ID).
_Bin = tuple[int, int]


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int, max_bins: int | None = None
) -> Iterator[tuple[int, int]]:
    """Yield ``(num_items, bin_id)`` assignments for a ``{size: count}`` histogram, largest size first.

    Each item is assigned to the fullest bin it fits in, breaking ties by lowest ID, or else to a new
    bin. An item larger than ``capacity`` gets its own bin. Once ``max_bins`` are open, an item that
    does not fit is assigned to the emptiest bin, exceeding its capacity.
    """
    bins, num_bins = _OpenBins(), 0
    for size in sorted(size_counts, reverse=True):
        remaining_items = size_counts[size]
        while remaining_items:
            if target_bin := bins.tightest(size):
                bins.remove(target_bin)
            elif num_bins == max_bins:
                bins.remove(target_bin := bins.emptiest())
            else:
                target_bin = (capacity, num_bins)
                num_bins = num_bins + 1
            remaining_capacity, bin_id = target_bin
            num_items = min(remaining_items, max(1, remaining_capacity // size))
            bins.add((remaining_capacity - num_items * size, bin_id))
            remaining_items -= num_items
            yield num_items, bin_id


def compute_balanced_capacity(size_counts: Mapping[int, int], num_bins: int) -> int:
    """Compute the capacity that fills ``num_bins`` evenly, excluding oversized items that need their own bin."""
    total_size = sum(size * count for size, count in size_counts.items())
    for size in sorted(size_counts, reverse=True):
        if size * num_bins <= total_size:
            break
        total_size = total_size - size * size_counts[size]
        num_bins = num_bins - size_counts[size]
    return -(-total_size // num_bins)


@dataclass(slots=True)
class _Node:
    key: _Bin
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class _OpenBins:
    """Bins ordered by remaining capacity in a treap, a binary search tree balanced by random priorities."""

    def __init__(self):
        self._root: _Node | None = None
        self._random = random.Random(0)

    def add(self, key: _Bin) -> None:
        left, right = _split_treap(self._root, key)
        self._root = _merge_treaps(
            _merge_treaps(left, _Node(key, self._random.random())), right
        )

    def remove(self, key: _Bin) -> None:
        left, rest = _split_treap(self._root, key)
        _, right = _split_treap(rest, (key[0], key[1] + 1))
        self._root = _merge_treaps(left, right)

    def tightest(self, size: int) -> _Bin | None:
        node, best_fit = self._root, None
        while node:
            if node.key[0] >= size:
                node, best_fit = node.left, node.key
            else:
                node = node.right
        return best_fit

    def emptiest(self) -> _Bin:
        node = self._root
        while node.right:
            node = node.right
        return node.key


def _split_treap(node: _Node | None, key: _Bin) -> tuple[_Node | None, _Node | None]:
    """Split a treap into keys less than ``key`` and keys greater than or equal to it."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split_treap(node.right, key)
        return node, right
    left, node.left = _split_treap(node.left, key)
    return left, node


def _merge_treaps(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right
