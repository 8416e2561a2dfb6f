"""Bounded-depth suffix arrays and the longest-previous-factor (LPF) arrays derived from them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the sort order and the LCP array: each sorted suffix's longest common prefix length with its predecessor.
    """
    windows = sliding_window_view(data, depth)
    key_length = min(depth, 8)
    sort_keys = np.zeros((len(starts), 8), np.uint8)
    sort_keys[:, :key_length] = windows[starts, :key_length]
    order = np.argsort(sort_keys.view(">u8").ravel().astype(np.uint64))
    lcp = _common_prefix_lengths(windows[starts[order]])

    # After the integer sort on the leading bytes, only tied groups that differ in later bytes need a full sort.
    tie_groups = np.cumsum(lcp < key_length)
    unresolved = np.flatnonzero(
        np.isin(
            tie_groups, tie_groups[(lcp >= key_length) & (lcp < depth)], kind="table"
        )
    )
    prefixes = windows[starts[order[unresolved]]]
    tie_order = pc.sort_indices(
        pa.Array.from_buffers(
            pa.binary(depth), len(prefixes), [None, pa.py_buffer(prefixes)]
        )
    ).to_numpy()
    order[unresolved] = order[unresolved][tie_order]
    lcp[unresolved] = np.where(
        lcp[unresolved] < key_length,
        lcp[unresolved],
        _common_prefix_lengths(prefixes[tie_order]),
    )
    return order, lcp


def _common_prefix_lengths(prefixes: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(prefixes), prefixes.shape[1] + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return, for each suffix in sorted order, its longest common prefix length with any suffix that starts earlier.

    The best match is the nearest suffix with a smaller position on either side in the sort order
    (Crochemore and Ilie, 2008). Matches shorter than ``min_length`` are pruned and reported as 0.
    """
    left_lcp = _match_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _match_with_previous_smaller(
        positions[::-1], np.append(lcp[1:], 0)[::-1], min_length
    )
    return np.maximum(left_lcp, right_lcp[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position, using pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active):
        active = active[positions[pointers[active]] > positions[active]]
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
