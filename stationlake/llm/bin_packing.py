"""Best-fit-decreasing bin packing over a histogram of item sizes.

The bin chosen for an item remains the best fit for items of the same size while they still fit.
Runs of equal-sized items can therefore be assigned in bulk without changing the result.
"""

import random
from dataclasses import dataclass
from typing import NamedTuple


class Run(NamedTuple):
    """An assignment to `bin` of the items of a given `size` with indices in [`first`, `stop`)."""

    size: int
    first: int
    stop: int
    bin: int


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Assign each item, largest first, to the fullest bin it fits in, opening a new bin if needed.

    Ties go to the lowest bin index. An item larger than `capacity` gets its own bin.
    """
    open_bins, n_bins, runs = _Treap(), 0, []
    for size, count in sorted(counts.items(), reverse=True):
        n_packed = 0
        while n_packed < count:
            free_space, bin_index = open_bins.pop_from((size, 0)) or (capacity, n_bins)
            n_bins = max(n_bins, bin_index + 1)
            run_length = min(count - n_packed, max(free_space // size, 1))
            runs.append(Run(size, n_packed, n_packed + run_length, bin_index))
            n_packed += run_length
            if free_space > run_length * size:
                open_bins.add((free_space - run_length * size, bin_index))
    return runs


def find_min_capacity(counts: dict[int, int], n_bins: int) -> int:
    """Find a capacity that packs the items into `n_bins`, where one less would need more bins.

    Items larger than the average bin load get their own bins and don't increase the capacity.
    """
    size_left = sum(size * count for size, count in counts.items())
    bins_left = n_bins
    for size, count in sorted(counts.items(), reverse=True):
        if size * bins_left <= size_left or count >= bins_left:
            break
        size_left = size_left - size * count
        bins_left = bins_left - count

    def is_feasible(capacity: int) -> bool:
        return all(run.bin < n_bins for run in best_fit_decreasing(counts, capacity))

    low = max(-(-size_left // bins_left), 1) - 1
    step = 1
    while not is_feasible(low + step):
        low, step = low + step, 2 * step
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid, high)
    return high


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class _Treap:
    """A binary search tree balanced by random priorities (Seidel and Aragon, 1996)."""

    def __init__(self):
        self._root: _Node | None = None
        self._random = random.Random(0)

    def add(self, key: tuple[int, int]) -> None:
        left, right = _split(self._root, key)
        self._root = _merge(_merge(left, _Node(key, self._random.random())), right)

    def pop_from(self, min_key: tuple[int, int]) -> tuple[int, int] | None:
        """Remove and return the smallest key >= `min_key`, or None if there is no such key."""
        left, right = _split(self._root, min_key)
        parent, node = None, right
        while node and node.left:
            parent, node = node, node.left
        if parent:
            parent.left = node.right
        elif node:
            right = node.right
        self._root = _merge(left, right)
        return node and node.key


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right
