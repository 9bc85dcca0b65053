"""A cache that tokenizes each distinct word once, since a few words make up most of a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxmill.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_lists,
    to_list_array,
    release_unused_memory,
    flatten_utf8,
)

# Flags for a pair of adjacent bytes, marking where text can be split without changing its tokens.
CUT_BETWEEN, CUT_BEFORE = 1, 2

_MAX_BYTES = 48 << 20
# Splitting text into words takes about twenty times its size in working memory.
_SLICE_BYTES = 4 << 20


class WordCache:
    """A cache of token ids by word, cleared when it exceeds a fixed size."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        texts: pa.Array,
        may_cut: np.ndarray,
        encode_words: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Encode each text as token ids. Null text yields an empty list.

        Args:
            may_cut: Split flags for every byte pair, which define the word boundaries.
            encode_words: Returns the token ids of words missing from the cache.
        """
        encoded = [pa.array([], self._ids.type)]
        for chunk in bounded_slices(texts, _SLICE_BYTES):
            encoded.append(self._encode_slice(texts[chunk], may_cut, encode_words))
            release_unused_memory()
        return pa.concat_arrays(encoded)

    def _encode_slice(
        self,
        texts: pa.Array,
        may_cut: np.ndarray,
        encode_words: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        data, offsets = flatten_utf8(texts)
        flags = np.zeros(len(data) + 2, np.uint8)
        flags[1:-2] = may_cut.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        flags[offsets] = CUT_BETWEEN
        word_offsets = np.flatnonzero(
            (flags[:-1] & CUT_BETWEEN) | (flags[1:] & CUT_BEFORE) > 0
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._look_up(words.dictionary, encode_words).take(words.indices)
        )
        return to_list_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _look_up(
        self, words: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_BYTES:
            self._forget()
        # Hashing the batch's words and probing with the cached ones keeps the hash table small.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, encode_words(misses.cast(pa.large_string()))]
            )
            self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)
