"""Vectorized upper bounds on the spans that can match between pairs of excerpts.

Verifying a pair is hundreds of times slower than bounding it, and in a large cluster of
near-duplicates almost every pair falls just below the threshold. The bounds have no false
negatives, so pruning with them does not change the result.
"""

from typing import NamedTuple

import numpy as np

from rxmill.llm.arrays import differs_from_previous, lengths_to_offsets, concat_ranges
from rxmill.llm.compact_windows import PassageRule

_POSITION_BITS = 31
# Larger than any span's score, so that no span extends into the next row.
_ROW_PENALTY = 1 << 40


class Spans(NamedTuple):
    """Half-open intervals ``[starts, ends)``, each with its row index in ``rows``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def where(self, mask: np.ndarray) -> "Spans":
        """Return the spans selected by ``mask``."""
        return Spans(self.rows[mask], self.starts[mask], self.ends[mask])

    def plus(self, other: "Spans") -> "Spans":
        """Concatenate these spans with ``other``."""
        return Spans(*map(np.concatenate, zip(self, other, strict=True)))

    def moved(self, row_offsets: np.ndarray) -> "Spans":
        """Shift each span by its row's offset."""
        offsets = row_offsets[self.rows]
        return Spans(self.rows, self.starts + offsets, self.ends + offsets)

    def up_to(self, limits: np.ndarray) -> "Spans":
        """Clip the end of each span to its row's limit."""
        return self._replace(ends=np.minimum(self.ends, limits[self.rows]))


def _find_row_runs(
    mask: np.ndarray, bounds: np.ndarray, is_contiguous: np.ndarray | None = None
) -> Spans:
    """Find the runs of true values in each row, splitting where ``is_contiguous`` is false."""
    extends_run = np.zeros(len(mask) + 1, bool)
    extends_run[1:-1] = mask[1:] & mask[:-1]
    if is_contiguous is not None:
        extends_run[1:-1] &= is_contiguous
    extends_run[bounds] = False
    starts = np.flatnonzero(mask > extends_run[:-1])
    lasts = np.flatnonzero(mask > extends_run[1:])
    rows = np.arange(len(bounds) - 1).repeat(np.diff(starts.searchsorted(bounds)))
    return Spans(rows, starts, lasts + 1)


def _aligned_match_bounds(
    is_shared: np.ndarray, bounds: np.ndarray, rule: PassageRule
) -> Spans:
    """Return the word spans `PassageRule.compare` finds per row if all shared shingles align."""
    # The prefix sums may overflow, but their differences over one passage remain exact.
    prefix_sums = np.zeros(len(is_shared) + 1, np.min_scalar_type(rule.width))
    np.cumsum(is_shared.view(np.uint8), dtype=prefix_sums.dtype, out=prefix_sums[1:])
    similar = np.zeros(len(is_shared) + 1, bool)
    similar[: -rule.width] = (
        prefix_sums[rule.width :] - prefix_sums[: -rule.width] >= rule.least_shared
    )
    tail_lengths = np.minimum(np.diff(bounds), rule.width - 1)

    rows, starts, ends = spans = _find_row_runs(similar[:-1], bounds).up_to(
        bounds[1:] - tail_lengths
    )
    rows, starts, ends = spans._replace(ends=ends + rule.width - 1).where(starts < ends)
    is_new_span = differs_from_previous(rows)
    is_new_span[1:] |= starts[1:] > ends[:-1]
    rows = rows[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    trim_offsets = np.arange(rule.width - max(rule.least_shared, 1) + 1)
    starts += is_shared[starts[:, None] + trim_offsets].argmax(1)
    ends -= is_shared[ends[:, None] - 1 - trim_offsets].argmax(1)
    return Spans(rows, starts, ends + rule.shingle_words - 1).where(
        ends - starts >= rule.width
    )


def _last_qualifying_run(
    rows: np.ndarray, start_scores: np.ndarray, end_scores: np.ndarray
) -> np.ndarray:
    """For each run, find the last run in its row whose end score is at least its start score."""
    penalties = rows * _ROW_PENALTY
    suffix_min = np.minimum.accumulate((penalties - end_scores)[::-1])[::-1]
    return suffix_min.searchsorted(penalties - start_scores, "right") - 1


class ShingleIndex:
    """Positional inverted index over the excerpts of several tiles.

    Each distinct (tile, shingle) pair is one term. Each excerpt is either a query or a candidate
    source. A query's shingle is ``known`` if it occurs in an earlier source of the same tile. All
    spans use word offsets into the concatenated excerpts.

    Args:
        shingles: The excerpts concatenated tile by tile, with each tile's sources first, ordered
            by document id.
        bounds: The start offset of each excerpt, followed by the end offset of the last one.
        tiles: The tile id of each excerpt.
        ids: The document id of each excerpt.
        is_source: Whether each excerpt is a source rather than a query.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        bounds: np.ndarray,
        tiles: np.ndarray,
        ids: np.ndarray,
        is_source: np.ndarray,
        rule: PassageRule,
    ) -> None:
        self.shingles = shingles
        self.bounds = bounds
        self.rule = rule
        keys = np.sort(
            shingles.astype(np.int64) << _POSITION_BITS | np.arange(len(shingles))
        )
        order = keys & (1 << _POSITION_BITS) - 1
        values = keys >> _POSITION_BITS
        rows = np.repeat(np.arange(len(ids)), np.diff(bounds))[order]

        def restore_order(column: np.ndarray) -> np.ndarray:
            restored = np.empty_like(column)
            restored[order] = column
            return restored

        # Equal shingles stay in row order, so each term's postings start with its earliest source.
        is_new_term = differs_from_previous(values) | differs_from_previous(tiles[rows])
        self._starts = np.flatnonzero(is_new_term)
        terms = np.cumsum(is_new_term, dtype=np.int32) - 1
        earliest = rows[self._starts][terms]
        in_source = is_source[rows]
        is_shared = (
            ~in_source
            & is_source[earliest]
            & (ids[earliest] < ids[rows])
            & (values > 0)
        )
        self.terms = restore_order(terms)
        self.known = restore_order(is_shared)
        self._holdings = np.add.reduceat(in_source, self._starts, dtype=np.int32)

        is_first = is_new_term | differs_from_previous(rows)
        is_last = np.roll(is_first, -1)
        self._firsts, self._lasts = (
            lengths_to_offsets(restore_order(mask)) for mask in (is_first, is_last)
        )
        positions = (order - bounds[rows] + 1).astype(np.int32)
        self._owners = rows
        self._places = np.where(is_first & is_last, positions, -positions)

    def part(self, row: int) -> slice:
        """Return an excerpt's slice of the concatenated shingles."""
        return slice(self.bounds[row], self.bounds[row + 1])

    def places(self, terms: np.ndarray, sources: range) -> np.ndarray:
        """Return the 1-based position of each term in each of its tile's sources.

        An entry is 0 if the source lacks the term, and negative if it contains it more than once.
        """
        postings = concat_ranges(self._starts[terms], self._holdings[terms])
        rows = np.arange(len(terms)).repeat(self._holdings[terms])
        table = np.zeros((len(terms), len(sources)), np.int32)
        table[rows, self._owners[postings] - sources.start] = self._places[postings]
        return table

    def reach_of_seekers(self) -> Spans:
        """Bound each query's matching word spans, assuming one source has all its known shingles."""
        jaccard_spans = self._united_reach(_find_row_runs(self.known, self.bounds))
        aligned_spans = _aligned_match_bounds(self.known, self.bounds, self.rule)
        return jaccard_spans.plus(aligned_spans).up_to(self.bounds[1:])

    def reach_of_pairs(
        self,
        queries: np.ndarray,
        sources: np.ndarray,
        shifts: np.ndarray,
        positions: np.ndarray,
    ) -> Spans:
        """Bound the word spans `PassageRule.repeats` could find for each pair, given its shift.

        Args:
            positions: The source position (see `places`) of every query shingle, concatenated
                pair by pair.
        """
        query_starts = self.bounds[queries]
        query_ends = self.bounds[queries + 1]
        is_shared = positions != 0
        bounds = lengths_to_offsets(query_ends - query_starts)
        runs = _find_row_runs(is_shared, bounds, positions[1:] - positions[:-1] == 1)
        source_starts = positions[runs.starts] - 1

        drifts = np.abs(source_starts - runs.starts + (bounds[:-1] - shifts)[runs.rows])
        misaligned = runs.where(
            (source_starts >= 0) & (drifts > self.rule.width - self.rule.least_shared)
        )
        is_shared[
            concat_ranges(misaligned.starts, misaligned.ends - misaligned.starts)
        ] = False
        aligned_spans = _aligned_match_bounds(is_shared, bounds, self.rule).moved(
            query_starts - bounds[:-1]
        )

        is_unambiguous = (
            np.bincount(runs.rows[source_starts < 0], minlength=len(sources)) == 0
        )
        source_starts = np.where(
            is_unambiguous[runs.rows],
            self.bounds[sources][runs.rows] + source_starts,
            -1,
        )
        jaccard_spans = self._united_reach(
            runs.moved(query_starts - bounds[:-1]), source_starts
        )
        return jaccard_spans.plus(aligned_spans).up_to(query_ends)

    def _united_reach(
        self, runs: Spans, source_starts: np.ndarray | None = None
    ) -> Spans:
        """Bound how far a `PassageRule.united` match can extend from each run of shared shingles.

        A span's intersection contains at most the shared shingles that first occur before its end
        and last occur after its start. Its union contains these, plus the unshared shingles that
        first occur inside it. If ``source_starts`` locates the runs in the source, the union also
        includes the source's span; -1 marks an ambiguous position.
        """
        (rows, starts, ends), percent = runs, self.rule.min_percent
        first_counts = (self._firsts[ends] - self._firsts[starts]).cumsum()
        last_counts = lengths_to_offsets(self._lasts[ends] - self._lasts[starts])[:-1]
        unshared = self._firsts[ends] - first_counts

        def find_last_runs(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            start_scores = 100 * last_counts - percent * (unshared + low)
            return _last_qualifying_run(
                rows, start_scores, 100 * first_counts - percent * (unshared + high)
            )

        last_runs = find_last_runs(last_counts, first_counts)
        if source_starts is not None:
            lows = self._firsts[source_starts]
            np.minimum(
                last_runs,
                find_last_runs(lows, lows + ends - starts),
                out=last_runs,
                where=source_starts >= 0,
            )
        word_spans = Spans(rows, starts, ends[last_runs] + self.rule.shingle_words - 1)
        is_forward = last_runs >= np.arange(len(rows))
        return word_spans.where(
            is_forward & (word_spans.ends - starts >= self.rule.min_words)
        )
