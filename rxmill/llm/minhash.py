"""Compute shingle sets, MinHash signatures and exact Jaccard similarity for a batch of texts."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rxmill.llm.arrays import (
    differs_from_previous,
    mix64,
    lengths_to_offsets,
    permutation_multipliers,
    concat_ranges,
)
from rxmill.llm.words import Words

# Number of one-byte levels in a tree path below its region (LSH bucket).
TAIL_LEVELS = 4
_SHINGLES_PER_PRODUCT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text produces a single shingle.
        min_percent: Minimum Jaccard similarity between two shingle sets, in percent.
        region_depth: Number of leading min-hashes documents must share in a tree to be candidates.
        max_miss_rate: Maximum probability that every tree misses a pair exactly at the similarity
            threshold. Determines the number of trees.
    """

    shingle_words: int = 5
    min_percent: int = 80
    region_depth: int = 5
    max_miss_rate: float = 1e-6

    @property
    def trees(self) -> int:
        """The number of independent trees in the LSH forest."""
        tree_miss_rate = 1 - (self.min_percent / 100) ** self.region_depth
        return (
            math.ceil(math.log(self.max_miss_rate, tree_miss_rate))
            if tree_miss_rate
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(texts)
        lengths = np.minimum(np.diff(words.bounds), self.shingle_words)
        counts = np.diff(words.bounds) - lengths + (lengths > 0)
        hashes = words.run_hashes(
            concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
        )
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        )
        return [shingles[differs_from_previous(shingles)] for shingles in sorted_hashes]

    def paths(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute each set's path in each tree as a region hash and packed tail bytes."""
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
        ]
        hashes32 = (np.concatenate(padded_sets) >> 32).astype(np.uint32)
        offsets = lengths_to_offsets([len(shingles) for shingles in padded_sets])[:-1]
        depth = self.region_depth + TAIL_LEVELS
        permuted = np.empty_like(hashes32)
        min_hashes = [
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), offsets
            )
            for multiplier in permutation_multipliers(depth * self.trees)
        ]
        levels = np.array(min_hashes, np.uint64).reshape(depth, self.trees, len(sets))
        regions = mix64(np.arange(1, self.trees + 1, dtype=np.uint64))[:, None]
        for level in levels[: self.region_depth]:
            regions = mix64(regions + level)
        tails = np.zeros_like(regions)
        for level in levels[self.region_depth :]:
            tails = tails << 8 | level & 0xFF
        return regions.T.astype(np.int64), tails.T.astype(np.int32)

    def links(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the adjacency matrix of sets that meet the threshold. Empty sets never match."""
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlap = -(
            -self.min_percent * (sizes[:, None] + sizes) // (100 + self.min_percent)
        )
        return _intersection_sizes(sets) >= np.maximum(min_overlap, 1)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes between different sets using incidence matrix products.

    Shingles that occur in only one set are skipped. The rest are ordered by the first set that
    contains them, so each product involves only a few sets unless many sets actually overlap.
    """
    if len(sets) == 2:
        return np.full((2, 2), len(np.intersect1d(*sets, assume_unique=True)))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    offsets = np.flatnonzero(differs_from_previous(shingles[order]))
    counts = np.diff(offsets, append=len(shingles))
    shared = np.flatnonzero(counts > 1)
    shared = shared[np.argsort(set_ids[offsets[shared]], kind="stable")]
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, len(shared), _SHINGLES_PER_PRODUCT):
        chunk = shared[start : start + _SHINGLES_PER_PRODUCT]
        chunk_set_ids = set_ids[concat_ranges(offsets[chunk], counts[chunk])]
        unique_set_ids, row_indices = np.unique(chunk_set_ids, return_inverse=True)
        incidence = np.zeros((len(unique_set_ids), len(chunk)), np.float32)
        incidence[row_indices, np.repeat(np.arange(len(chunk)), counts[chunk])] = 1
        overlaps[np.ix_(unique_set_ids, unique_set_ids)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    return overlaps


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each node of a symmetric adjacency matrix to its connected component's lowest index."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
