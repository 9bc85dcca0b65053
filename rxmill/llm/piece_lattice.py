"""Segment batches of words into vocabulary pieces with a vectorized Viterbi search in NumPy.

Words of equal length form a matrix and are processed together, one character per step. Every
substring ending at that step is looked up in the sorted hashes of all pieces, and a maximum over
these candidates gives each word's best score and its backpointer.

This is sufficient for a unigram model. A BPE model has no additive scores, but a segmentation is
the BPE result if and only if every pair of adjacent pieces, tokenized in isolation, yields the
same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The same search
therefore handles BPE by disallowing all other transitions, which leaves a single path.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rxmill.llm.arrays import mix64

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNKNOWN_PENALTY = 10.0

# Longer words are split into overlapping chunks, which are batched like separate words.
_CHUNK, _CHUNK_STRIDE = 128, 96


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PieceLattice:
    """A model's vocabulary, indexed for Viterbi search.

    Args:
        pieces: Mapping from each matchable piece to its id.
        scores: Scores indexed by piece id.
        unknown_id: The id assigned to out-of-vocabulary characters.
        is_bpe: Whether scores are BPE merge priorities rather than additive path scores.
    """

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: np.ndarray,
        unknown_id: int,
        is_bpe: bool,
    ) -> None:
        self._unknown_id = unknown_id
        self._by_merges = is_bpe
        self._longest = max(map(len, pieces))
        self._powers = _HASH_BASE ** np.arange(self._longest + 1, dtype=np.uint64)

        # Append a sentinel score for id -1, which means "no such piece".
        ids = np.array(list(pieces.values()))
        self._scores = np.append(scores, -np.inf)
        self._scores[unknown_id] = scores[ids].min() - _UNKNOWN_PENALTY
        self._lengths = np.ones(len(scores), np.int64)
        self._lengths[ids] = list(map(len, pieces))
        self._hashes = np.ones(len(scores), np.uint64)
        for length in set(map(len, pieces)):
            batch = [piece for piece in pieces if len(piece) == length]
            prefixes = self._prefix_hashes(
                to_code_points("".join(batch)).reshape(-1, length)
            )
            self._hashes[[pieces[piece] for piece in batch]] = prefixes[:, -1]
        self._sorted_ids = ids[np.argsort(self._hashes[ids])]
        self._sorted_keys = self._hashes[self._sorted_ids]
        if is_bpe:
            self._record_merges(pieces)

    def _record_merges(self, pieces: Mapping[str, int]) -> None:
        """Replay each piece's BPE merges, recording its first and last symbols as they change.

        For each side, ``_edges`` lists these symbols in order, and ``_holds`` stores the lowest
        score of any merge applied while each was at the edge. A merge with an adjacent piece needs
        a higher priority to consume that symbol.
        """
        shape = (2, len(self._scores), self._longest)
        self._edges = np.full(shape, self._unknown_id, np.int32)
        self._holds = np.full(shape, -np.inf, np.float32)
        self._is_formed = np.arange(len(self._scores)) == self._unknown_id
        piece_scores = {
            piece: float(self._scores[piece_id]) for piece, piece_id in pieces.items()
        }
        for piece, piece_id in pieces.items():
            symbols, edge_idx, min_scores = list(piece), [0, 0], [np.inf, np.inf]
            while True:
                for side in (0, -1):
                    symbol_id = pieces.get(symbols[side], self._unknown_id)
                    self._edges[side, piece_id, edge_idx[side]] = symbol_id
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(merge_scores, default=-np.inf)
                if best_score == -np.inf:
                    break
                pos = merge_scores.index(best_score)
                for side, edge_pos in ((0, 0), (-1, len(merge_scores) - 1)):
                    min_scores[side] = min(min_scores[side], best_score)
                    if pos == edge_pos:
                        self._holds[side, piece_id, edge_idx[side]] = min_scores[side]
                        edge_idx[side], min_scores[side] = edge_idx[side] + 1, np.inf
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._is_formed[piece_id] = len(symbols) == 1

    @staticmethod
    def _prefix_hashes(words: np.ndarray) -> np.ndarray:
        char_hashes = mix64(words.astype(np.uint64) + np.uint64(1))
        prefixes = np.zeros((len(words), words.shape[1] + 1), np.uint64)
        for i in range(words.shape[1]):
            prefixes[:, i + 1] = prefixes[:, i] * _HASH_BASE + char_hashes[:, i]
        return prefixes

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._sorted_keys[:-1], hashes)
        return np.where(
            self._sorted_keys[indices] == hashes, self._sorted_ids[indices], -1
        )

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent piece pairs whose boundary no BPE merge crosses."""
        pairs, inverse = np.unique(
            left_ids * len(self._scores) + right_ids, return_inverse=True
        )
        left, right = (
            ids * self._longest for ids in np.divmod(pairs, len(self._scores))
        )
        (heads, tails), (head_thresholds, tail_thresholds) = (
            table.reshape(2, -1) for table in (self._edges, self._holds)
        )
        is_compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            tail, head = tails[left], heads[right]
            merged_hash = (
                self._hashes[tail] * self._powers[self._lengths[head]]
                + self._hashes[head]
            )
            merge_score = self._scores[self._probe(merged_hash)]
            left_threshold = tail_thresholds[left]
            right_threshold = head_thresholds[right]
            # Ties are broken in favour of the leftmost merge.
            crosses_boundary = (merge_score > left_threshold) & (
                merge_score >= right_threshold
            )
            is_compatible[pending[crosses_boundary]] = False
            left_first = left_threshold >= right_threshold
            active = ~crosses_boundary & (
                np.maximum(left_threshold, right_threshold) > -np.inf
            )
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
            pending = pending[active]
        return is_compatible[inverse]

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each position of a code point matrix, or -1."""
        if self._by_merges and words.shape[1] > _CHUNK:
            return np.array([self._search_in_chunks(word) for word in words])
        return self._search(words)

    def _search_in_chunks(self, word: np.ndarray) -> np.ndarray:
        """Segment a long word in overlapping chunks and splice their paths at shared pieces.

        Every adjacent pair then comes from a valid path, so the result is the BPE segmentation.
        If periodic text leaves a chunk misaligned, it is recomputed from an earlier piece.
        """

        @lru_cache
        def search_chunk(chunk: bytes) -> np.ndarray:
            return self._search(np.frombuffer(chunk, word.dtype)[None])[0]

        chunk_paths = iter(
            self._search(sliding_window_view(word, _CHUNK)[::_CHUNK_STRIDE])
        )
        path = np.full(len(word), -1)
        for start in range(0, len(word) - _CHUNK + _CHUNK_STRIDE, _CHUNK_STRIDE):
            end = start + _CHUNK
            chunk_path = (
                next(chunk_paths)
                if end <= len(word)
                else search_chunk(word[start:].tobytes())
            )
            while (
                start
                and not (
                    shared := (chunk_path >= 0) & (chunk_path == path[start:end])
                ).any()
            ):
                start = next(
                    i for i in reversed(range(start)) if i == 0 or path[i - 1] >= 0
                )
                chunk_path = search_chunk(word[start:end].tobytes())
            splice_offset = shared.argmax() if start else 0
            path[start + splice_offset : end] = chunk_path[splice_offset:]
        return path

    def _search(self, words: np.ndarray) -> np.ndarray:
        num_words, length = words.shape
        prefixes = self._prefix_hashes(words)
        rows = np.arange(num_words)
        best_scores = np.zeros((num_words, length + 1))
        backpointers = np.full((num_words, length + 1), -1)
        for end in range(1, length + 1):
            starts = np.arange(max(end - self._longest, 0), end)
            ids = self._probe(
                prefixes[:, [end]] - prefixes[:, starts] * self._powers[end - starts]
            )
            ids[ids[:, -1] < 0, -1] = self._unknown_id
            if self._by_merges:
                prev_ids = backpointers[:, starts]
                allowed = self._is_formed[ids]
                has_prev = allowed & (prev_ids >= 0)
                allowed[has_prev] = self._stay_apart(prev_ids[has_prev], ids[has_prev])
                ids[~allowed] = -1
            totals = best_scores[:, starts] + self._scores[ids]
            best_idx = totals.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                totals[rows, best_idx],
                ids[rows, best_idx],
            )

        path = np.full((num_words, length), -1)
        ends = np.full(num_words, length)
        while len(rows):
            path[rows, ends - 1] = piece_ids = backpointers[rows, ends]
            ends = ends - self._lengths[piece_ids]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return path
