"""Extract the main text of web pages by scoring nodes with boosted trees and pruning the DOM.

Pages are processed within their input partitions in size-bounded batches, so there is no shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.llm.arrays import bounded_slices
from rxmill.llm.pages.boosting import BoostedTrees
from rxmill.llm.pages.dom import DomForest
from rxmill.llm.pages.features import TreeAggregator, build_node_features
from rxmill.llm.pages.layouts import composed_page

_BATCH_BYTES = 1 << 19


def _fit_node_classifier(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    """Train a classifier for whether a node's subtree contains any line of its page's main text."""
    forest = DomForest(html for html, _ in examples)
    tree = TreeAggregator(forest)
    main_blocks = {
        (root, line)
        for root, (_, text) in zip(forest.roots, examples, strict=True)
        for line in filter(None, text.split("\n"))
    }
    is_main = [
        block in main_blocks
        for block in zip(tree.root.tolist(), forest.texts, strict=True)
    ]
    return BoostedTrees.fit(
        build_node_features(forest, tree), tree.below(np.array(is_main)) > 0
    )


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 2_000) -> BoostedTrees:
    """Train an extractor on ``html`` labelled with its main ``text``, one block per line.

    Drops duplicates and rows with nulls, then collects at most ``max_pages`` pages, sampled by
    hash, to the driver for training. Raises ``ValueError`` if no rows remain.
    """
    sample = (
        labelled_pages.select("html", "text")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("html"))
    )
    examples = sample.take(max_pages)
    if not examples:
        raise ValueError("there is no labelled page to train on")
    return _fit_node_classifier(examples)


@cache
def default_extractor(pages: int = 2_500) -> BoostedTrees:
    """Return a model trained on ``pages`` synthetic pages, for use without labelled data."""
    return _fit_node_classifier([composed_page(seed) for seed in range(pages)])


def select_content_nodes(parents: Sequence[int], log_odds: np.ndarray) -> list[bool]:
    """Return a mask of the most likely node set that includes every selected node's parent.

    Scores are computed bottom-up as a node's log-odds plus its children's positive scores.
    High-confidence paragraphs thus retain a low-scoring wrapper, while an isolated false positive
    in a sidebar is pruned.
    """
    scores = log_odds.tolist()
    for node in reversed(range(len(scores))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    selected = [True] * len(scores)
    for node, parent in enumerate(parents):
        selected[node] = selected[parent] and scores[node] > 0
    return selected


def predict_main_texts(pages: Sequence[str | None], model: BoostedTrees) -> list[str]:
    """Return the predicted main text of each page. Requires at least one page."""
    forest = DomForest(pages)
    selected = select_content_nodes(
        forest.parents,
        model.log_odds(build_node_features(forest, TreeAggregator(forest))),
    )
    return [
        "\n".join(filter(None, compress(forest.texts[start:end], selected[start:end])))
        for start, end in pairwise([*forest.roots, len(selected)])
    ]


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Set ``text`` to the main content of each full ``html`` page, with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; ``<br>`` also ends a block. Scripts, styles, form controls and hidden elements
    are always excluded. A null or empty page yields an empty string. Rows are processed
    independently, so null ids and duplicates need no special handling. Other columns are preserved.
    """
    extractor = model or default_extractor()

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(batch, _BATCH_BYTES):
                yield pa.array(
                    predict_main_texts(batch[row_slice].to_pylist(), extractor),
                    pa.string(),
                )

    return pages.withColumn("text", extract("html"))
