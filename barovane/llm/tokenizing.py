"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barovane.llm import arrays
from barovane.llm.arrays import Words

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_ENCODE_BATCH_SIZE = 4096


def get_vocabulary_path(name: str) -> str:
    """The path of a file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Turns each text into its ids, without special tokens, followed by ``end_id``.

    The file is read where the encoder is made and travels with it, so executors need no copy.

    Set ``by_word`` for a tokenizer that drops white space and never merges across it. It then sees
    most distinct words once per worker, which gives the same ids many times faster.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.by_word = by_word
        self._tokenizer: Tokenizer | None = None
        # As Arrow arrays, the cached words take a fraction of a dictionary's memory.
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids as a ragged array with one run per text."""
        if self.by_word:
            words = Words.of(texts)
            ids, offsets = words.expand(
                *_to_ragged_array(self._cached(words.vocabulary))
            )
        else:
            ids, offsets = _to_ragged_array(self._tokenize(texts.to_pylist()))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _cached(self, vocabulary: pa.Array) -> list[bytes]:
        places = pc.index_in(self._known_words, vocabulary)
        known = self._known_ids.filter(places.is_valid())
        found = np.full(len(vocabulary), None, object)
        found[places.drop_null().to_numpy()] = known.to_numpy(zero_copy_only=False)
        missing = np.flatnonzero(np.equal(found, None))
        words = vocabulary.take(missing)
        ids = pa.array(self._tokenize(words.to_pylist()), pa.binary())
        found[missing] = ids.to_numpy(zero_copy_only=False)
        self._remember(words.cast(pa.string()), ids)
        return found.tolist()

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # Frequent words turn up early, so a full cache is best left as it is.
        if room := CACHED_WORDS - len(self._known_words):
            is_short = pc.less_equal(pc.utf8_length(words), _MAX_CACHED_WORD_LENGTH)
            self._known_words = pa.concat_arrays(
                [self._known_words, words.filter(is_short)[:room]]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, ids.filter(is_short)[:room]]
            )

    def _tokenize(self, strings: list[str]) -> list[bytes]:
        if self._tokenizer is None:
            # A task owns one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self.definition)
        found = []
        for first in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = strings[first : first + _ENCODE_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            found += [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]
        return found


def _to_ragged_array(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = (
        np.fromiter(map(len, packed), np.int64, len(packed)) // TOKEN_ID_DTYPE.itemsize
    )
    return np.frombuffer(b"".join(packed), TOKEN_ID_DTYPE), arrays.sizes_to_offsets(
        sizes
    )
