"""Prefix filtering for sliding-window passages, implemented in NumPy.

Order all shingles by ascending frequency. If two sets share ``k`` shingles, the first shared one is
followed by at least ``k - 1`` others in both sets. Similar passages therefore always share one of
their few rarest shingles, their *prefix*, and a frequent line alone yields no candidate pairs
(Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).

A passage that extends slightly beyond a very common one is similar to all of its occurrences.
However, spans begin and end on shared shingles, so only a document that also shares one of the
passage's *boundary* shingles can cover it. When those are rarer than the prefix, they are used as
the probe keys instead.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barovane.llm import arrays
from barovane.llm.compact_windows import sliding_distinct_counts

_MAX_MATRIX_CELLS = 2**19


class Passages:
    """Sliding windows of ``width`` consecutive ``shingles``, with corpus frequencies in ``sizes``.

    A passage is *plain* if it contains no duplicate shingles.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, width: int):
        self.shingles = shingles
        self.sizes = sizes
        self.width = width
        self.order = np.lexsort([shingles, sizes])
        self.ranks = sliding_window_view(np.argsort(self.order), width)
        self.distinct = sliding_distinct_counts(
            shingles, np.arange(len(shingles)), width
        )
        self.is_plain = self.distinct == width

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Count the distinct flagged shingles in each passage."""
        unflagged_cumsum = arrays.sizes_to_offsets(~flags)
        masked_shingles = np.where(flags, self.shingles, 0)
        has_unflagged = unflagged_cumsum[self.width :] > unflagged_cumsum[: -self.width]
        return (
            sliding_distinct_counts(masked_shingles, np.arange(len(flags)), self.width)
            - has_unflagged
        )

    def least_shared(self, similarity: float, other_is_plain: bool) -> np.ndarray:
        """Return the minimum shingle overlap each passage needs to reach a Jaccard similarity."""
        union = (
            (self.distinct + self.width) / (1 + similarity)
            if other_is_plain
            else self.distinct
        )
        return np.maximum(np.ceil(similarity * union - 1e-9), 1)

    def trimmed(self, is_selected: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """Trim each run of selected passages to its outermost flagged shingles and return the starts."""
        starts, stops = arrays.find_true_runs(is_selected).T
        flagged_positions = np.flatnonzero(flags)
        first_flagged = flagged_positions[flagged_positions.searchsorted(starts)]
        last_flagged = flagged_positions[
            flagged_positions.searchsorted(stops + self.width - 1) - 1
        ]
        return arrays.ranges(
            first_flagged, np.maximum(last_flagged - first_flagged - self.width + 2, 0)
        )

    def prefixes(
        self, starts: np.ndarray, min_overlap: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of prefix shingle positions, run-length encoded as (position, first, stop)."""
        for batch in self.parts(starts):
            positions = self.order[np.sort(self.ranks[batch], axis=1)]
            values = self.shingles[positions]
            is_first_occurrence = np.diff(values, prepend=~values[:, :1]) != 0
            prefix_length = self.distinct[batch] - min_overlap[batch] + 1
            rows, columns = np.nonzero(
                is_first_occurrence
                & (is_first_occurrence.cumsum(axis=1) <= prefix_length[:, None])
            )
            yield _run_length_encode(batch[rows], positions[rows, columns])

    def parts(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Split passage starts into batches to bound the size of each shingle matrix."""
        batch_size = max(_MAX_MATRIX_CELLS // self.width, 1)
        return (starts[i : i + batch_size] for i in range(0, len(starts), batch_size))


class SpanBoundaries:
    """Candidate span boundaries around a passage, restricted to shingles set in ``flags``.

    The nearest shared shingle at or beyond a passage's boundary is itself the same boundary of a
    similar passage, which limits how far away it can be. Flags are only known within each
    ``owner``. A boundary's type, ``2 * side + plain`` (0 to 3), encodes its side and whether the
    matching document's passage at that position is plain.
    """

    def __init__(
        self,
        passages: Passages,
        flags: np.ndarray,
        owner: np.ndarray,
        similarity: float,
    ):
        self._passages = passages
        self._flagged = flags
        self._owner = owner
        self._flags_before = arrays.sizes_to_offsets(flags)
        self._least = np.stack(
            [passages.least_shared(similarity, plain) for plain in (0, 1)]
        )

    def sought(
        self, starts: np.ndarray, freq_threshold: int
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return the passages to probe by prefix, and boundary probe keys by type for the rest.

        A passage is probed by its rarer boundary if its prefix has a shingle whose frequency
        exceeds ``freq_threshold`` and is at least twice that of any shingle at that boundary.
        """
        passages = self._passages
        prefix_starts = [starts[:0]]
        boundary_keys = []
        for batch in passages.parts(starts):
            min_overlap = self._least[
                passages.is_plain[batch].astype(int), batch
            ].astype(int)
            rank = np.minimum(
                passages.distinct[batch] - min_overlap, min_overlap - 1
            ).clip(0)
            sorted_freqs = np.sort(
                sliding_window_view(passages.sizes, passages.width)[batch], axis=1
            )
            prefix_freq = sorted_freqs[np.arange(len(batch)), rank]
            frequent_starts, prefix_freq = (
                batch[prefix_freq > freq_threshold],
                prefix_freq[prefix_freq > freq_threshold],
            )
            boundary_freqs = np.stack(
                [self._largest(frequent_starts, side) for side in (0, 1)]
            )
            is_rare = 2 * boundary_freqs.min(axis=0) <= prefix_freq
            prefix_starts.append(
                np.setdiff1d(batch, frequent_starts[is_rare], assume_unique=True)
            )
            for side, plain in product((0, 1), repeat=2):
                selected = frequent_starts[
                    is_rare & (boundary_freqs.argmin(axis=0) == side)
                ]
                positions, is_candidate, is_known = self._around(selected, side, plain)
                rows, columns = np.nonzero(is_candidate & is_known)
                boundary_keys.append(
                    (
                        2 * side + plain,
                        _run_length_encode(selected[rows], positions[rows, columns]),
                    )
                )
        return np.concatenate(prefix_starts), boundary_keys

    def held(self, starts: np.ndarray, plain: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each boundary type with the passage boundaries that are rare enough to be probed."""
        freqs = self._passages.sizes
        width = self._passages.width
        local_max_freq = arrays.sliding_extreme(
            np.maximum, np.pad(freqs, 2 * width), 4 * width + 1
        )
        for side in (0, 1):
            positions = starts + side * (width - 1)
            is_rare = (
                2 * freqs[positions] <= local_max_freq[positions]
                if plain
                else slice(None)
            )
            yield 2 * side + plain, _run_length_encode(
                starts[is_rare], positions[is_rare]
            )

    def _largest(self, starts: np.ndarray, side: int) -> np.ndarray:
        """Return each passage's maximum frequency at one boundary, for matches with equal ``is_plain``."""
        plain = self._passages.is_plain[starts, None].astype(int)
        positions, is_candidate, is_known = self._around(starts, side, plain)
        freqs = np.where(is_known, self._passages.sizes[positions], np.inf)
        return freqs.max(axis=1, where=is_candidate, initial=0)

    def _around(self, starts: np.ndarray, side: int, plain: np.ndarray | int) -> tuple:
        """Return positions outwards from a boundary, with two masks.

        The masks mark which positions could be the nearest shared shingle and which have a known flag.
        """
        max_offset = self._passages.width - 1
        starts = starts[:, None]
        shifted_starts = starts + (2 * side - 1) * np.arange(max_offset + 1)
        clipped_starts = shifted_starts.clip(0, self._least.shape[1] - 1)
        positions = clipped_starts + side * max_offset
        is_known = (clipped_starts == shifted_starts) & (
            self._owner[positions] == self._owner[starts]
        )
        first, stop = (
            (shifted_starts, starts + max_offset)
            if side
            else (starts + 1, shifted_starts + max_offset + 1)
        )
        max_overlap = 1 + self._flags_before[stop] - self._flags_before[first]
        is_candidate = (
            max_overlap
            >= self._least[plain, np.where(is_known, clipped_starts, starts)]
        )
        return (
            positions,
            is_candidate & (self._flagged[positions] | ~is_known),
            is_known,
        )


def _run_length_encode(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Encode (passage, position) pairs as (position, first passage, exclusive stop) runs."""
    pairs = np.stack([starts, positions])
    start, position = pairs[:, np.lexsort(pairs)]
    is_run_start = (np.diff(position, prepend=-1) != 0) | (
        np.diff(start, prepend=0) != 1
    )
    return np.stack(
        [
            position[is_run_start],
            start[is_run_start],
            start[np.roll(is_run_start, -1)] + 1,
        ]
    )
