"""Compact windows and interval joins on NumPy arrays.

In the Cartesian tree of a hash sequence, each node is the minimum of the range its subtree spans.
Every subsequence within that range that contains the node therefore has it as its min-hash, so one
``(left, centre, right)`` triple represents them all. A text of ``n`` tokens has only about
``2n / t`` such windows of width at least ``t`` (Peng, Wang and Deng, "Near-Duplicate Sequence
Search at Scale for Large Language Model Memorization Evaluation", 2023).
"""

import numpy as np

from barovane.llm import arrays


def cartesian_tree_windows(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``left``, ``centre`` and exclusive ``right`` of nodes spanning at least ``min_width``.

    Results are sorted by centre. There is one tree per segment given by ``starts`` and ``stops``.
    All trees are built together top-down, one level at a time, pruning subtrees that are too
    narrow. Among tied minima the leftmost is the ancestor. Each level splits at all tied minima, so
    repeated values do not add iterations.
    """
    if len(hashes) < min_width:
        return tuple(np.zeros((3, 0), np.int64))
    # Only the minimum of some window of ``min_width`` hashes can qualify, so skip all others.
    window_mins = arrays.sliding_extreme(np.minimum, hashes, min_width)
    window_mins = np.pad(
        window_mins, min_width - 1, constant_values=hashes.min(initial=0)
    )
    candidates = np.flatnonzero(
        arrays.sliding_extreme(np.maximum, window_mins, min_width) == hashes
    )
    nodes_by_level = [np.zeros((3, 0), np.int64)]
    while (is_wide_enough := stops - starts >= min_width).any():
        starts = starts[is_wide_enough]
        stops = stops[is_wide_enough]
        first_idx = candidates.searchsorted(starts)
        sizes = candidates.searchsorted(stops) - first_idx
        positions = candidates[arrays.ranges(first_idx, sizes)]
        offsets = arrays.sizes_to_offsets(sizes)
        level_hashes = hashes[positions]
        min_idx = np.flatnonzero(
            level_hashes
            == np.repeat(np.minimum.reduceat(level_hashes, offsets[:-1]), sizes)
        )
        centres = positions[min_idx]
        segment_ids = offsets.searchsorted(min_idx, "right") - 1
        is_first = np.diff(segment_ids, prepend=-1) > 0
        lefts = np.where(is_first, starts[segment_ids], np.roll(centres, 1) + 1)
        nodes_by_level.append(np.stack([lefts, centres, stops[segment_ids]]))
        starts = np.concatenate([lefts, centres[np.roll(is_first, -1)] + 1])
        stops = np.concatenate([centres, stops])
    nodes = np.concatenate(nodes_by_level, axis=1)
    nodes = nodes[:, nodes[2] - nodes[0] >= min_width]
    return tuple(nodes[:, np.argsort(nodes[1])])


def interval_join(
    group_keys: list[np.ndarray],
    starts: np.ndarray,
    stops: np.ndarray,
    weights: np.ndarray,
    least: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal ranges where a group's overlapping intervals have total weight >= ``least``.

    Intervals are grouped by all arrays in ``group_keys``. For each range, returns the index of one
    of its intervals, its start and its stop. A single sweep-line pass handles all groups.
    """
    interval_ids = np.tile(np.arange(len(starts)), 2)
    positions = np.concatenate([starts, stops])
    deltas = np.concatenate([weights, -weights])
    order = np.lexsort([-deltas, positions, *(key[interval_ids] for key in group_keys)])
    start_idx, stop_idx = order[
        arrays.find_true_runs(np.cumsum(deltas[order]) >= least)
    ].T
    non_empty = positions[stop_idx] > positions[start_idx]
    return (
        interval_ids[start_idx[non_empty]],
        positions[start_idx[non_empty]],
        positions[stop_idx[non_empty]],
    )


def sliding_jaccard(
    left: np.ndarray, right: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each aligned window of two equal-length arrays."""
    positions = np.arange(len(left))
    size_sums = sliding_distinct_counts(
        left, positions, window_size
    ) + sliding_distinct_counts(right, positions, window_size)
    union_sizes = sliding_distinct_counts(
        np.column_stack([left, right]).ravel(), positions.repeat(2), window_size
    )
    return (size_sums - union_sizes) / union_sizes


def sliding_distinct_counts(
    values: np.ndarray, positions: np.ndarray, window_size: int
) -> np.ndarray:
    """Count the distinct values in each sliding window.

    An occurrence is counted only in windows that contain it but not the value's previous occurrence.
    """
    length = positions[-1] + 1
    order = np.argsort(values, kind="stable")
    values = values[order]
    positions = positions[order]
    first_windows = np.maximum(positions - window_size + 1, 0)
    repeat_idx = np.flatnonzero(values[1:] == values[:-1])
    first_windows[repeat_idx + 1] = np.maximum(
        first_windows[repeat_idx + 1], positions[repeat_idx] + 1
    )
    deltas = np.bincount(first_windows, minlength=length + 1) - np.bincount(
        positions + 1
    )
    return np.cumsum(deltas[: length - window_size + 1])
