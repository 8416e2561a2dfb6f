"""Bin packing over a histogram of item sizes, so the cost scales with bin capacity rather than item count."""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Bins(NamedTuple):
    """A group of ``number`` identical bins, each with free capacity ``room`` and ``items`` as (size, count) pairs."""

    room: int
    items: tuple[tuple[int, int], ...]
    number: int

    def adding(self, size: int, per_bin: int, n_bins: int) -> "Bins":
        return Bins(self.room - size * per_bin, (*self.items, (size, per_bin)), n_bins)


def plan_bins(counts: np.ndarray) -> tuple[list[Bins], list[Bins]]:
    """Return the bins fixed by dominance reduction and a best-fit decreasing packing of the remaining items.

    ``counts[size]`` is the number of items of each size from 0 to the bin capacity; ``counts[0]`` must be 0.
    """
    remaining = counts.copy()
    return fix_dominant_bins(remaining), best_fit_decreasing(remaining)


def fix_dominant_bins(counts: np.ndarray) -> list[Bins]:
    """Return bins that belong to an optimal packing, removing their items from ``counts`` (Martello and Toth, 1990).

    Removing items only removes alternatives, so a dominant set stays dominant until one of its sizes runs
    out, and all its copies are fixed at once. This may make other sets dominant, so repeat until convergence.
    """
    capacity = len(counts) - 1
    fixed_bins = []
    previous_count = None
    while previous_count != len(fixed_bins):
        previous_count = len(fixed_bins)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (
                dominant_set := Counter(find_dominant_set(counts, size))
            ):
                n_bins = min(
                    int(counts[item_size]) // per_bin
                    for item_size, per_bin in dominant_set.items()
                )
                for item_size, per_bin in dominant_set.items():
                    counts[item_size] -= per_bin * n_bins
                fixed_bins.append(
                    Bins(
                        capacity - sum(dominant_set.elements()),
                        tuple(dominant_set.items()),
                        n_bins,
                    )
                )
    return fixed_bins


def find_dominant_set(counts: np.ndarray, size: int) -> tuple[int, ...]:
    """Return up to three sizes that dominate every other bin with an item of ``size``, or ``()`` if none are found.

    Set A dominates set B if B's items can be packed into A's items, so swapping B for A never needs more bins.
    """
    free_capacity = len(counts) - 1 - size
    other_counts = counts[: free_capacity + 1] - (np.arange(free_capacity + 1) == size)
    sizes = np.flatnonzero(other_counts)
    if not len(sizes):
        return (size,)
    largest = int(sizes[-1])
    smallest = np.repeat(sizes[:3], np.minimum(other_counts[sizes[:3]], 3))
    max_extra_items = np.count_nonzero(np.cumsum(smallest) <= free_capacity)
    if largest == free_capacity or max_extra_items == 1:
        return size, largest
    if max_extra_items > 2:
        return ()
    # For each candidate size, find the largest second item that still fits and is no larger than it.
    limits = np.minimum(free_capacity - sizes, sizes - (other_counts[sizes] == 1))
    second_sizes = np.concatenate(([0], sizes))[
        np.searchsorted(sizes, limits, side="right")
    ]
    second_size = int(second_sizes[-1])
    if np.all((sizes + second_sizes <= largest) | (second_sizes <= second_size)):
        return (size, largest, second_size) if second_size else (size, largest)
    return ()


def best_fit_decreasing(counts: np.ndarray) -> list[Bins]:
    """Place each item, largest first, in the fullest bin that fits it, processing identical bins as a group."""
    capacity, bins = len(counts) - 1, []
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            index = bisect_left(bins, size, key=lambda group: group.room)
            fits_existing = index < len(bins)
            group = bins.pop(index) if fits_existing else Bins(capacity, (), remaining)
            # The best-fit bin remains the best fit until no more items of this size fit in it.
            per_bin = min(group.room // size, remaining)
            n_bins = min(group.number, remaining // per_bin)
            insort(bins, group.adding(size, per_bin, n_bins))
            if fits_existing and n_bins < group.number:
                insort(bins, group._replace(number=group.number - n_bins))
            remaining -= per_bin * n_bins
    return bins
