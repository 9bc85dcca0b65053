"""Language-independent DOM node features for the content classifier."""

import re
from collections.abc import Callable, Hashable, Sequence

import numpy as np

from rxmill.llm.pages.dom import TEXT, DomForest

_TAG_GROUPS = {
    "text": TEXT,
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quote": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav aside footer form menu dialog search address fieldset",
}
_GROUP_BY_TAG = {
    tag: group for group, tags in _TAG_GROUPS.items() for tag in tags.split()
}

# Keyword patterns for class, id and role attributes, grouped by the section type they indicate.
_CUES = {
    "content": r"article|content|post|entry|story|text|body|main|prose|blog|news|headline",
    "layout": r"wrap\w*|container|layout|page|site|row|col|grid|inner|outer|has|with|no",
    "header": r"header|head|hdr",
    "furniture": r"""\w*nav|nav(?:bar|igation|i)|\w*menu\w*|bread\w*|crumbs?|masthead|topbar|toolbar
        |foot(?:er)?|ftr|contentinfo|copyright|legal|colophon|side(?:bar)?|aside|rail|widgets?
        |complementary|related|recommend\w*|popular|trending|teasers?|share|sharing|social|tags
        |pagination|pager|cookies?|consent|gdpr|notices?|banner|popup|modal|overlay|alert|disclaimer
        |ads?|advert\w*|adsense|adslot|sponsor\w*|promo\w*|newsletter|subscri\w*|signup|login|search
        |form|byline|meta|skip|links""",
    "comments": r"""comments?|commentlist|repl(?:y|ies)|respon(?:d|ses)|discussion|disqus|thread
        |feedback""",
}
_CUE_PATTERNS = [re.compile(pattern, re.VERBOSE) for pattern in _CUES.values()]
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Blog platforms add a post's topics as CSS classes, which carry no layout information.
_TOPIC = re.compile(r"(?<!\S)(?:tag|category|topic)-\S+")


def _match_cues(name: str) -> list[bool]:
    words = [word.lower() for word in _NAME_WORD.findall(_TOPIC.sub("", name))]
    return [any(map(pattern.fullmatch, words)) for pattern in _CUE_PATTERNS]


def _build_flag_features(
    values: Sequence[Hashable], names, flag_fn: Callable
) -> dict[str, np.ndarray]:
    """Build one indicator array per feature name, calling ``flag_fn`` once per distinct value."""
    code_by_value: dict[Hashable, int] = {}
    codes = [code_by_value.setdefault(value, len(code_by_value)) for value in values]
    return dict(
        zip(
            names,
            np.array(list(map(flag_fn, code_by_value)), float)[codes].T,
            strict=True,
        )
    )


class TreeAggregator:
    """Vectorised sums over the subtrees, ancestors and siblings of all nodes in a forest."""

    def __init__(self, forest: DomForest) -> None:
        self.parent = np.array(forest.parents)
        self.node = np.arange(len(self.parent))
        self.root = np.repeat(
            forest.roots, np.diff(forest.roots, append=len(self.node))
        )
        subtree_ends = (self.node + 1).tolist()
        for node in reversed(range(len(subtree_ends))):
            if subtree_ends[node] > subtree_ends[forest.parents[node]]:
                subtree_ends[forest.parents[node]] = subtree_ends[node]
        self._end = np.array(subtree_ends)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate(([0], np.cumsum(values)))
        return prefix_sums[self._end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self._end, values, len(values) + 1)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page, in document order."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(
            self.parent, values * (self.parent != self.node), len(values)
        )


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def build_node_features(forest: DomForest, tree: TreeAggregator) -> np.ndarray:
    """Build a feature matrix of shape (n_features, n_nodes)."""
    groups = list(_TAG_GROUPS)
    tag = _build_flag_features(
        forest.tags, groups, lambda name: [_GROUP_BY_TAG.get(name) == g for g in groups]
    )
    cue = _build_flag_features(forest.names, _CUES, _match_cues)
    own_chars = np.fromiter(map(len, forest.texts), float, len(forest.texts))
    own_link_chars = np.array(forest.link_chars, float)
    ones = np.ones(len(own_chars))
    chars = tree.below(own_chars)
    text_nodes = tree.below(tag["text"])
    titles = tree.below(tag["title"])

    # A page wrapper can resemble boilerplate: it may have a class like "has-sidebar" or be a form.
    is_wrapper = (titles + tree.below(tag["main"]) > 0) & (
        chars > 0.5 * chars[tree.root]
    )
    boilerplate = np.maximum(tag["furniture"], cue["furniture"]) * ~is_wrapper
    comments = cue["comments"] * ~is_wrapper
    header = np.maximum(tag["header"], cue["header"]) * ~is_wrapper
    content = np.maximum.reduce([tag["article"], tag["main"], cue["content"]])
    boilerplate_depth = tree.above(boilerplate + comments)
    own_prose = (own_chars - own_link_chars) * (boilerplate_depth == 0)
    prose = tree.below(own_prose)

    # Treat any text-only block as a paragraph. The node with the most prose in its direct child
    # paragraphs is likely the article.
    is_paragraph = tree.below(ones) - 1 == tree.of_children(tag["text"])
    child_prose = tree.of_children(prose * is_paragraph) * (text_nodes > 1)
    max_child_prose = np.maximum.reduceat(child_prose, forest.roots)[
        np.searchsorted(forest.roots, tree.root)
    ]
    is_top_candidate = (
        (child_prose == max_child_prose) & (max_child_prose > 0)
    ).astype(float)

    # Find the containers that the markup explicitly identifies as main content.
    is_marked_content = (
        content * (boilerplate_depth == 0) * (titles + tree.below(is_top_candidate) > 0)
    )
    is_outside_content = (tree.below(is_marked_content)[tree.root] > 0) & (
        tree.above(is_marked_content) == 0
    )

    has_title_child = np.minimum(tree.of_children(tag["title"]), 1)
    link_density = _ratio(tree.below(own_link_chars), chars)
    controls = tree.below(np.bincount(forest.controls, minlength=len(ones)))

    subtree = [
        chars,
        link_density,
        _ratio(chars, text_nodes),
        _ratio(chars, tree.below(ones)),
        _ratio(prose, prose[tree.root]),
        _ratio(child_prose, max_child_prose),
        tree.below(is_top_candidate),
        tree.below(content),
        titles,
        controls,
        tree.of_children(ones),
        tree.of_children(tag["paragraph"]),
        _ratio(tree.of_children(is_paragraph), tree.of_children(ones)),
        has_title_child,
    ]
    ancestry = [
        boilerplate_depth,
        tree.above(is_marked_content),
        is_outside_content & (tree.below(is_marked_content) == 0),
        *map(
            tree.above,
            (ones, header, content, is_top_candidate, has_title_child, tag["title"]),
        ),
        *map(tree.above, (tag["article"], tag["main"], tag["list"], tag["quote"])),
        tree.above(
            ((link_density > 0.5) & (titles == 0) & (text_nodes > 1)).astype(float)
        ),
        tree.above(
            ((controls > 0) & (titles + tree.below(is_top_candidate) == 0)).astype(
                float
            )
        ),
    ]
    position = [
        _ratio(tree.before(own_prose), prose[tree.root]),
        *map(tree.before, (tag["title"], is_top_candidate, comments)),
        *(
            tree.below(flags)[tree.root]
            for flags in (tag["article"], tag["title"], content)
        ),
        _ratio(chars, chars[tree.parent]),
        _ratio(chars * tree.of_children(ones)[tree.parent], chars[tree.parent]),
    ]
    inherited = [
        values[idx]
        for idx in (tree.parent, tree.parent[tree.parent])
        for values in subtree
    ]
    features = [
        *tag.values(),
        *cue.values(),
        *subtree,
        *ancestry,
        *position,
        *inherited,
    ]
    return np.array(features, np.float32)
