"""Vectorised 64-bit hashing of words and word shingles for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rxmill.llm.arrays import mix64, flatten_utf8

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words in vectorised 8-byte steps; the few very long words are hashed individually."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset)
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
        hashes[remaining] = mix64(
            hashes[remaining] + (uint64_view[starts[remaining] + offset] & mask)
        )
    for word_index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return hashes + lengths.view(np.uint64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, ASCII-lowercased and split on ASCII whitespace.

    Attributes:
        hashes: Each word's hash.
        starts: Each word's starting byte offset in the concatenated texts.
        ends: Each word's ending byte offset (exclusive).
        bounds: The index of each text's first word, followed by the total word count.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Null text yields no words."""
        data, offsets = flatten_utf8(pc.ascii_lower(texts))
        in_word = np.concatenate(
            ([False], (data != 0x20) & (data - np.uint8(0x09) > 4), [False])
        )
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            _hash_words(data, starts, ends),
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    def run_hashes(
        self, run_starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a position-independent rolling hash for each run of consecutive words."""
        count = len(self.hashes)
        prefix_sums = np.zeros(count + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_HASH_BASE, count), out=prefix_sums[1:])
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), count)[run_starts]
        return mix64(
            (
                prefix_sums[np.minimum(run_starts + lengths, count)]
                - prefix_sums[run_starts]
            )
            * inverse_powers
        )
