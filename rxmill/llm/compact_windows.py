"""Compact windows: represent all passages of a text that share a min-hash as a single interval.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). In the Cartesian tree of a text's shingle hashes, every passage
that contains a node and lies within its subtree has that node as its min-hash. Only about two nodes
per passage length have a subtree wide enough for a passage, so few intervals cover all passages.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from rxmill.llm.arrays import (
    interval_coverage,
    differs_from_previous,
    mix64,
    lengths_to_offsets,
    permutation_multipliers,
    find_true_runs,
)
from rxmill.llm.words import Words


class Windows(NamedTuple):
    """Non-overlapping intervals of passage start positions, from ``first`` to ``last`` inclusive.

    All passages in an interval have the same ``signature``. ``anchor`` is the position of their
    min-hash shingle and is used to align two occurrences.
    """

    signature: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def find_wide_subtrees(
    values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the Cartesian tree nodes whose subtree spans at least ``width`` values.

    Returns each subtree's leftmost, root and rightmost positions, clipped to ``width - 1`` on
    either side of the root. A subtree ends before the nearest smaller value on each side, which
    is found by binary lifting over a sparse table of range minima. On ties, the leftmost value is
    the ancestor. Zeros separate independent trees.
    """
    num_levels = max(width - 1, 1).bit_length()
    padding = np.zeros(1 << num_levels, values.dtype)
    minima = [np.concatenate((padding, values, padding))]
    for level in range(num_levels - 1):
        minima.append(np.minimum(minima[-1][: -(1 << level)], minima[-1][1 << level :]))

    # A wide subtree extends at least half the width on one side, which prunes most positions.
    is_candidate = values > 0
    if width > 1:
        level = (width // 2).bit_length() - 1
        left_min = minima[level][len(padding) - (1 << level) :][: len(values)]
        right_min = minima[level][len(padding) + 1 :][: len(values)]
        is_candidate &= (left_min > values) | (right_min >= values)

    node_values = values[is_candidate]
    nodes = np.flatnonzero(is_candidate) + len(padding)
    left, right = nodes.copy(), nodes.copy()
    for level in reversed(range(num_levels)):
        left -= (minima[level][left - (1 << level)] > node_values) << level
        right += (minima[level][right + 1] >= node_values) << level
    left = np.maximum(left, nodes - width + 1)
    right = np.minimum(right, nodes + width - 1)
    is_wide = right - left + 1 >= width
    return (
        left[is_wide] - len(padding),
        nodes[is_wide] - len(padding),
        right[is_wide] - len(padding),
    )


def _interval_join(one: Windows, other: Windows) -> Windows:
    """Intersect the windows of two hash functions and combine their signatures."""
    starts = np.sort(np.concatenate((one.first, other.first)), kind="stable")
    starts = starts[differs_from_previous(starts)]
    i, j = (
        np.searchsorted(windows.first, starts, side="right") - 1
        for windows in (one, other)
    )
    signatures = mix64(one.signature[i]) + other.signature[j]
    return Windows(
        signatures, starts, np.minimum(one.last[i], other.last[j]), one.anchor[i]
    )


def _merge_adjacent_windows(windows: Windows) -> Windows:
    """Merge adjacent windows with the same signature. Repetitive text produces one per word."""
    is_run_start = differs_from_previous(windows.signature)
    is_run_start[1:] |= windows.first[1:] != windows.last[:-1] + 1
    signature, first, last, anchor = windows
    return Windows(
        signature[is_run_start],
        first[is_run_start],
        last[np.roll(is_run_start, -1)],
        anchor[is_run_start],
    )


def _pieces(query: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return each matching shingle run's start and end in ``query`` and start in ``other``.

    If ``other`` has several occurrences, use the one closest to the previous run's diagonal.
    """
    order = np.argsort(other, kind="stable")
    lows, highs = (
        np.searchsorted(other[order], query, side) for side in ("left", "right")
    )
    matches = np.flatnonzero((highs > lows) & (query > 0))
    unique_matches = matches[highs[matches] - lows[matches] == 1]
    shift = (
        order[lows[unique_matches[0]]] - unique_matches[0] if len(unique_matches) else 0
    )
    runs, cursor = [], 0
    while cursor < len(matches):
        start = matches[cursor]
        positions = order[lows[start] : highs[start]]
        other_start = positions[np.abs(positions - start - shift).argmin()]
        max_length = min(len(query) - start, len(other) - other_start)
        query_span = query[start : start + max_length]
        other_span = other[other_start : other_start + max_length]
        length = ((query_span != other_span) | (query_span == 0)).argmax() or max_length
        runs.append((start, start + length, other_start))
        shift = other_start - start
        cursor = cursor + length
    return np.array(runs, np.int64).reshape(-1, 3).T


def _first_containing_interval(
    codes: np.ndarray, lows: np.ndarray, highs: np.ndarray, num_codes: int
) -> np.ndarray:
    """For each code below ``num_codes``, find the first nested interval that contains it."""
    positions = np.arange(lows[-1], highs[-1])
    interval_indices = np.maximum(
        np.searchsorted(-lows, -positions), np.searchsorted(highs, positions, "right")
    )
    first_intervals = np.full(num_codes, len(lows))
    np.minimum.at(first_intervals, codes[positions], interval_indices)
    return first_intervals


@dataclass(frozen=True)
class PassageRule:
    """Match thresholds and LSH parameters for detecting duplicate passages.

    Attributes:
        min_words: Minimum passage length in words.
        shingle_words: Words per shingle.
        min_percent: Minimum Jaccard similarity, in percent, between the shingles of two spans of
            at least ``min_words`` words.
        agreeing_hashes: Number of min-hashes per band, all of which two passages must share.
        bands: Number of independent LSH bands. Identical passages match in every band.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    agreeing_hashes: int = 2
    bands: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("a passage must hold at least one shingle")

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        """The number of shingles two minimum-length passages must share to be similar."""
        return -(-2 * self.width * self.min_percent // (100 + self.min_percent))

    def shingles(self, words: Words) -> np.ndarray:
        """Return an odd hash for the shingle starting at each word, or 0 if it overruns its text."""
        positions = np.arange(len(words.hashes))
        in_bounds = positions + self.shingle_words <= np.repeat(
            words.bounds[1:], np.diff(words.bounds)
        )
        return (
            words.run_hashes(positions, self.shingle_words) | np.uint64(1)
        ) * in_bounds

    def windows(self, shingles: np.ndarray) -> Windows:
        """Compute the compact windows of all bands. Each band covers every passage start once."""
        hashes32 = shingles.astype(np.uint32)

        def build_windows(multiplier: np.uint32) -> Windows:
            left, node, right = find_wide_subtrees(hashes32 * multiplier, self.width)
            return Windows(
                shingles[node] + multiplier, left, right - self.width + 1, node
            )

        multipliers = permutation_multipliers(
            self.bands * self.agreeing_hashes
        ).reshape(self.bands, -1)
        bands = [
            _merge_adjacent_windows(reduce(_interval_join, map(build_windows, band)))
            for band in multipliers
        ]
        return Windows(*map(np.concatenate, zip(*bands, strict=True)))

    def compare(
        self, query: np.ndarray, other: np.ndarray
    ) -> tuple[list[range], np.ndarray]:
        """Compare two aligned shingle sequences of equal length.

        Returns the word ranges of similar passages in ``query`` and the start positions of exact
        matches. Each passage starts and ends with a shared shingle, so unmatched words at its
        boundaries are excluded.
        """
        is_equal = (query == other) & (query > 0)
        is_shared = is_equal.copy()
        # Inserting or deleting a word shifts the remaining words and breaks at least one shingle.
        for shift in range(1, self.width - self.least_shared + 1):
            is_shared[shift:] |= query[shift:] == other[:-shift]
            is_shared[:-shift] |= query[:-shift] == other[shift:]
        is_shared &= query > 0
        return self._similar(is_shared), np.flatnonzero(
            self._per_passage(is_equal) == self.width
        )

    def united(self, query: np.ndarray, other: np.ndarray) -> list[range]:
        """Find word ranges in ``query`` whose runs, in any order, form a passage of ``other``.

        A run is a contiguous sequence of shingles present in both inputs. Consecutive runs are
        merged if the gap between them is shorter than a passage and the spans they cover in the
        two inputs have similar shingle sets. The minimum length is applied only after merging.
        """
        if self.min_percent == 100:
            # 100% requires a verbatim match, which equal shingle sets do not guarantee.
            return []
        vocabulary, codes = np.unique(
            np.concatenate((query, other)), return_inverse=True
        )
        query_codes = codes[: len(query)]
        other_codes = codes[len(query) :]
        is_shared = (np.bincount(other_codes, minlength=len(vocabulary)) > 0)[
            query_codes
        ] & (query > 0)
        max_ends = self._furthest(query, is_shared)
        if not max_ends.any():
            return []
        starts, ends, other_starts = _pieces(query, other)
        chain_ids = lengths_to_offsets(
            starts[1:] - ends[:-1] - self.shingle_words + 1 >= self.min_words
        )
        run_limits = np.minimum(
            np.searchsorted(chain_ids, chain_ids, side="right"),
            np.searchsorted(ends, max_ends[starts], side="right"),
        )
        passages, covered_end = [], 0
        for first_run in np.flatnonzero(run_limits > np.arange(len(starts))):
            start = starts[first_run]
            run_slice = slice(first_run, run_limits[first_run])
            run_ends = ends[run_slice]
            if run_ends[-1] <= covered_end:
                continue
            # Both spans grow monotonically with each run, so one pass computes all set sizes.
            lows = np.minimum.accumulate(other_starts[run_slice])
            highs = np.maximum.accumulate(
                other_starts[run_slice] + run_ends - starts[run_slice]
            )
            first_intervals = (
                _first_containing_interval(
                    query_codes,
                    np.full(len(run_ends), start),
                    run_ends,
                    len(vocabulary),
                ),
                _first_containing_interval(other_codes, lows, highs, len(vocabulary)),
            )
            intersection_sizes, union_sizes = (
                np.bincount(combine(*first_intervals), minlength=len(run_ends))[
                    : len(run_ends)
                ].cumsum()
                for combine in (np.maximum, np.minimum)
            )
            end = run_ends[
                100 * intersection_sizes >= self.min_percent * union_sizes
            ].max(initial=0)
            if end > covered_end and end - start >= self.width:
                covered_end = end
                passages.append(range(start, end + self.shingle_words - 1))
        return passages

    def repeats(self, query: np.ndarray, other: np.ndarray, shift: int) -> list[range]:
        """Find word ranges in ``query`` duplicated in ``other`` about ``shift`` positions later."""
        start = max(-shift, 0)
        end = min(len(query), len(other) - shift)
        similar_spans, _ = self.compare(
            query[start:end], other[start + shift : end + shift]
        )
        aligned_spans = [
            range(start + span.start, start + span.stop) for span in similar_spans
        ]
        return aligned_spans + self.united(query, other)

    def within_reach(self, query: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
        """Flag all words that could duplicate a source sharing at most the ``is_shared`` shingles."""
        max_ends = self._furthest(query, is_shared)
        starts = np.flatnonzero(max_ends)
        is_candidate = (
            interval_coverage(
                starts, max_ends[starts] + self.shingle_words - 1, len(query)
            )
            > 0
        )
        for span in self._similar(is_shared):
            is_candidate[span.start : span.stop] = True
        return is_candidate

    def _furthest(self, query: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
        """Return the maximum end of a merged passage from each shingle, or 0 if none can start there.

        A passage must start and end with shared shingles and contain few distinct unshared ones.
        """
        max_ends = np.zeros(len(query), np.int64)
        starts = np.flatnonzero(is_shared)
        if 100 * len(starts) >= self.min_percent * self.width:
            is_first_seen = np.zeros(len(query), bool)
            is_first_seen[np.unique(query, return_index=True)[1]] = True
            slack = lengths_to_offsets(
                np.where(
                    is_shared, 100 - self.min_percent, is_first_seen * -self.min_percent
                )
            )
            suffix_max = np.maximum.accumulate(slack[starts + 1][::-1])
            ends = starts[::-1][np.searchsorted(suffix_max, slack[starts])] + 1
            max_ends[starts] = ends * (ends - starts >= self.width)
        return max_ends

    def _similar(self, is_shared: np.ndarray) -> list[range]:
        similar_starts = np.flatnonzero(
            self._per_passage(is_shared) >= self.least_shared
        )
        if not len(similar_starts):
            return []
        passages = []
        is_covered = (
            interval_coverage(
                similar_starts, similar_starts + self.width, len(is_shared)
            )
            > 0
        )
        for start, end in zip(*find_true_runs(is_covered), strict=True):
            shared_positions = start + np.flatnonzero(is_shared[start:end])
            passages.append(
                range(shared_positions[0], shared_positions[-1] + self.shingle_words)
            )
        return [passage for passage in passages if len(passage) >= self.min_words]

    def _per_passage(self, mask: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate(([0], np.cumsum(mask)))
        return prefix_sums[self.width :] - prefix_sums[: -self.width]
