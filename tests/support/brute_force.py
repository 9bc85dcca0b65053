"""Brute-force reference implementations, intended for small inputs."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from statistics import fmean, mean, stdev, variance


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return (node, smallest node in its component, component size) for each node."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def pagerank(
    nodes: Sequence[int],
    weights: Mapping[tuple[int, int], int],
    iterations: int,
    damping: float,
) -> dict[int, float]:
    """Compute weighted PageRank, redistributing the scores of dangling nodes uniformly."""
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = defaultdict(float)
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes)
            + damping * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return scores


def within_one_edit(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance, measured in code points, is at most one."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right, strict=True)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def clip(
    values: Iterable, max_passes: int = 10
) -> tuple[int, int, int, float, float | None]:
    """Clip at three sigma in exact arithmetic; return (passes, n_removed, n_kept, mean, stddev)."""
    remaining = [Fraction(value) for value in values]
    initial_count, passes = len(remaining), 0
    while passes < max_passes and len(remaining) > 1:
        sample_mean, squared_threshold = mean(remaining), 9 * variance(remaining)
        inliers = [
            value
            for value in remaining
            if (value - sample_mean) ** 2 <= squared_threshold
        ]
        if len(inliers) == len(remaining):
            break
        remaining, passes = inliers, passes + 1
    stddev = float(stdev(remaining)) if len(remaining) > 1 else None
    return (
        passes,
        initial_count - len(remaining),
        len(remaining),
        float(mean(remaining)),
        stddev,
    )


def area_under_roc(labelled_scores: Iterable[tuple[int, float]]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    scores = defaultdict(list)
    for label, score in sorted(labelled_scores):
        scores[label].append(score)
    negatives = scores[0]
    doubled_ranks = (
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in scores[1]
    )
    return fmean(doubled_ranks) / (2 * len(negatives))
