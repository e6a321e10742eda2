"""NumPy utilities for ragged arrays and batches of tokenized text.

A ragged array is a flat array plus ``offsets``: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``(start, stop)`` row for each maximal run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's value."""
    # Fast path: values are usually unique, and an unstable sort checks that much faster.
    sorted_values = np.sort(values)
    if (sorted_values[1:] != sorted_values[:-1]).all():
        return np.arange(len(values))
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window with ``ufunc``, either ``np.minimum`` or ``np.maximum``."""
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = ufunc(values[:-step], values[step:])
        current_size = current_size + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram in an integer sequence."""
    num_ngrams = max(len(values) - n + 1, 0)
    values = values.astype(np.uint64, copy=False)
    hashes = np.full(num_ngrams, n, np.uint64)
    for offset in range(n):
        hashes *= GOLDEN_RATIO_64
        hashes += values[offset : offset + num_ngrams]
    return mix64(hashes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(strings))


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to a ragged array of code points."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(pc.utf8_length(strings).to_numpy())


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Map code points to ``uint8`` class IDs, calling ``classify`` once per distinct character."""
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[distinct_code_points] = [
        classify(chr(cp)) for cp in distinct_code_points
    ]
    return class_lookup[code_points]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as a ragged array of ``ids`` into ``vocabulary``.

    Dictionary encoding lets context-independent features be computed once per distinct word and
    then gathered by ID.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, token_lists: pa.Array) -> "Words":
        """Build a batch from pre-tokenized texts, dropping empty tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        offsets = sizes_to_offsets(token_lists.value_lengths().to_numpy())
        empty_idx = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(ids, empty_idx),
            offsets - empty_idx.searchsorted(offsets),
        )

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its vocabulary entry's segment, returning one segment per text."""
        sizes = np.diff(offsets)[self.ids]
        return (
            values[ranges(offsets[self.ids], sizes)],
            sizes_to_offsets(sizes)[self.offsets],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, indexed by vocabulary ID, over the words of each text."""
        return segment_sums(vocab_values.take(self.ids, axis=0), self.offsets)
