"""Parse the block structure of HTML pages into flat lists in document order.

A node is either a block element or the text between two block boundaries. Inline markup only
contributes its text. Malformed markup is repaired roughly as in a browser, in a single pass and
without recursion, so pages of any size or nesting depth are supported.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

TEXT, ROOT = "#text", "#root"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# A start tag implicitly closes an open element from the first tuple, unless a scope boundary from
# the second tuple lies in between.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-joined naming attribute values and whether it is hidden."""
    parsed = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in parsed or bool(
        _HIDDEN_STYLE.search(parsed.get("style", ""))
    )
    return (
        " ".join(parsed[name] for name in _NAMING_ATTRIBUTES if name in parsed),
        is_hidden,
    )


class DomForest:
    """The DOM nodes of multiple pages. Parents precede children, and a root is its own parent.

    Attributes:
        roots: Index of each page's root node.
        parents: Index of each node's parent.
        tags: Each node's tag, `TEXT` or `ROOT`.
        names: Each element's naming attribute values, such as class, id and role.
        texts: Each text node's decoded text, with whitespace collapsed.
        link_chars: Number of characters inside links in each text node.
        controls: Index of each form control's parent.
    """

    def __init__(self, pages: Iterable[str | None]) -> None:
        self.roots = []
        self.controls = []
        self._nodes = []
        for html in pages:
            self.roots.append(len(self._nodes))
            _PageParser(self._nodes, self.controls).read(html or "")
        self.parents, self.tags, self.names, self.texts, self.link_chars = zip(
            *self._nodes, strict=True
        )


class _PageParser:
    def __init__(self, nodes: list[tuple], controls: list[int]) -> None:
        self._nodes, self._controls = nodes, controls
        self._open = [len(nodes)]
        self._depths_of: dict[str, list[int]] = {}
        self._run = []
        self._link_chars = 0
        self._link_depth = 0
        # State for skipping a hidden subtree: its root tag and its open element counts by tag.
        self._hider, self._unseen = None, Counter()
        nodes.append((len(nodes), ROOT, "", "", 0))

    def read(self, html: str) -> None:
        parts = iter(_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}")))
        self._text(next(parts))
        for _, slash, tag, attributes, text in zip(*[parts] * 5, strict=True):
            if tag:
                self._tag(tag.lower(), bool(slash), attributes)
            if text and not self._hider:
                self._text(text)
        self._flush()

    def _tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if self._hider and self._is_unseen(tag, is_end):
            return
        if is_end:
            self._end(tag)
        else:
            self._start(tag, attributes)

    def _is_unseen(self, tag: str, is_end: bool) -> bool:
        """Update the hidden subtree state and return whether the tag belongs to that subtree."""
        if is_end:
            exits_hidden = not self._unseen[tag] and bool(self._depths_of.get(tag))
            self._unseen[tag] = max(self._unseen[tag] - 1, 0)
        else:
            _, scope_tags = _IMPLIED_END_TAGS.get(tag, (None, (tag,)))
            is_sibling = tag == self._hider and not any(
                self._unseen[t] for t in scope_tags
            )
            exits_hidden = is_sibling or (self._hider == "p" and tag in _BLOCK_TAGS)
            self._unseen[tag] += 1
        if exits_hidden or not self._unseen[self._hider]:
            self._hider = None
        return not exits_hidden

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        self._run.append(text)
        if self._link_depth:
            self._link_chars += len(text)

    def _flush(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                link_chars = min(self._link_chars, len(text))
                self._nodes.append((self._open[-1], TEXT, "", text, link_chars))
            self._run, self._link_chars = [], 0

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            depths[-1] if (depths := self._depths_of.get(tag)) else 0 for tag in tags
        )

    def _close(self, depth: int) -> None:
        """Close the open element at ``depth`` and its descendants. Depth 0 closes nothing."""
        while 0 < depth < len(self._open):
            self._depths_of[self._nodes[self._open.pop()][1]].pop()
        if self._link_depth > len(self._open):
            self._link_depth = 0

    def _start(self, tag: str, attributes: str) -> None:
        should_parse = attributes and (
            tag in _BLOCK_TAGS or "hidden" in attributes or "none" in attributes
        )
        name, is_hidden = _parse_attributes(attributes) if should_parse else ("", False)
        if tag in _FORM_CONTROL_TAGS:
            self._controls.append(self._open[-1])
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._flush()
        elif (is_hidden and tag not in ("html", "body")) or tag in _NON_TEXT_TAGS:
            if not attributes.endswith("/"):
                self._hider, self._unseen = tag, Counter([tag])
        elif tag == "a":
            self._link_depth = len(self._open)
        elif tag in _BLOCK_TAGS:
            self._flush()
            if self._depths_of.get("p"):
                self._close(self._depths_of["p"][-1])
            if tag in _IMPLIED_END_TAGS:
                close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
                self._close(close_depth if close_depth > scope_depth else 0)
            self._depths_of.setdefault(tag, []).append(len(self._open))
            self._nodes.append((self._open[-1], tag, name, "", 0))
            self._open.append(len(self._nodes) - 1)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif tag in _BLOCK_TAGS:
            self._flush()
            self._close(
                self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
            )
