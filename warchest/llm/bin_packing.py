"""Best-fit-decreasing bin packing over a histogram of item sizes (Johnson, 1973).

The best-fit bin for an item remains the best fit for the next item of that size until it runs out of space. Items of
equal size are therefore placed in runs, and the cost scales with the number of sizes and bins rather than items.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Run(NamedTuple):
    """An assignment to ``shard`` of the items of one ``size`` with indices in ``[first, end)``."""

    size: int
    first: int
    end: int
    shard: int


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Iterator[Run]:
    """Pack ``counts[size]`` items of each size, largest first, each into the bin it leaves the least free space in.

    Ties go to the oldest bin. An item larger than ``capacity`` gets its own bin.
    """
    open_bins, num_bins = None, 0
    for size, count in sorted(counts.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            best_bin, open_bins = _pop_ceiling(open_bins, _Bin(size, 0))
            if best_bin is None:
                best_bin = _Bin(max(capacity, size), num_bins)
                num_bins = num_bins + 1
            run_length = min(count - num_placed, best_bin.room // size)
            yield Run(size, num_placed, num_placed + run_length, best_bin.number)
            num_placed += run_length
            open_bins = _insert(
                open_bins, _Bin(best_bin.room - run_length * size, best_bin.number)
            )


def find_min_capacity(counts: Mapping[int, int], num_bins: int) -> int:
    """Find a capacity that fits the items into ``num_bins`` bins, where one less fails or is below the lower bound.

    Uses the MULTIFIT search (Coffman, Garey and Johnson, 1978). It starts from the average load per bin, excluding
    items that need their own bin. This lower bound is usually within one small item of the result.
    """
    load = sum(size * count for size, count in counts.items())
    shared_bins = num_bins
    for size, count in sorted(counts.items(), reverse=True):
        if size * shared_bins <= load:
            break
        load = load - size * count
        shared_bins = shared_bins - count

    def is_feasible(capacity: int) -> bool:
        return all(
            run.shard < num_bins for run in best_fit_decreasing(counts, capacity)
        )

    low = high = max(1, -(-load // shared_bins))
    while not is_feasible(high):
        low, high = high + 1, high + 4 * (high - low + 1)
    return low + bisect_left(range(low, high), True, key=is_feasible)


class _Bin(NamedTuple):
    room: int
    number: int


class _AVLTree(NamedTuple):
    """An AVL tree of bins, ordered by remaining capacity. ``None`` is the empty tree."""

    left: _AVLTree | None
    bin: _Bin
    right: _AVLTree | None
    height: int


def _insert(tree: _AVLTree | None, new_bin: _Bin) -> _AVLTree:
    if tree is None:
        return _make_node(None, new_bin, None)
    if new_bin < tree.bin:
        return _rebalance(_insert(tree.left, new_bin), tree.bin, tree.right)
    return _rebalance(tree.left, tree.bin, _insert(tree.right, new_bin))


def _pop_ceiling(
    tree: _AVLTree | None, lower_bound: _Bin
) -> tuple[_Bin | None, _AVLTree | None]:
    """Return the smallest bin at or above ``lower_bound`` (or ``None``) and the tree with that bin removed."""
    if tree is None:
        return None, None
    if tree.bin < lower_bound:
        found, right = _pop_ceiling(tree.right, lower_bound)
        return found, _rebalance(tree.left, tree.bin, right) if found else tree
    found, left = _pop_ceiling(tree.left, lower_bound)
    if found:
        return found, _rebalance(left, tree.bin, tree.right)
    successor, right = _pop_ceiling(tree.right, lower_bound)
    return tree.bin, _rebalance(left, successor, right) if successor else left


def _rebalance(
    left: _AVLTree | None, root_bin: _Bin, right: _AVLTree | None
) -> _AVLTree:
    if _height(left) > _height(right) + 1:
        left = _rotate_left(left) if _height(left.right) > _height(left.left) else left
        return _rotate_right(_make_node(left, root_bin, right))
    if _height(right) > _height(left) + 1:
        right = (
            _rotate_right(right)
            if _height(right.left) > _height(right.right)
            else right
        )
        return _rotate_left(_make_node(left, root_bin, right))
    return _make_node(left, root_bin, right)


def _rotate_left(tree: _AVLTree) -> _AVLTree:
    return _make_node(
        _make_node(tree.left, tree.bin, tree.right.left),
        tree.right.bin,
        tree.right.right,
    )


def _rotate_right(tree: _AVLTree) -> _AVLTree:
    return _make_node(
        tree.left.left, tree.left.bin, _make_node(tree.left.right, tree.bin, tree.right)
    )


def _make_node(
    left: _AVLTree | None, root_bin: _Bin, right: _AVLTree | None
) -> _AVLTree:
    return _AVLTree(left, root_bin, right, 1 + max(_height(left), _height(right)))


def _height(tree: _AVLTree | None) -> int:
    return tree.height if tree else 0
