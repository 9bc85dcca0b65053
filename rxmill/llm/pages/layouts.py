"""Composed pages whose main text is known, to train on where no labelled pages exist.

The layouts imitate three habits of the web: semantic elements, plain elements with telling class
names, and elements whose names say nothing. The text is filler, as the features ignore its words.
"""

import random
from collections.abc import Callable

# Maps each section type to its semantic tag and common class names.
_PAGE_SECTIONS = {
    "menu": (
        "nav",
        "menu navbar main-nav topmenu breadcrumbs navigation site-nav pagination",
    ),
    "masthead": ("header", "header site-header masthead topbar page-head"),
    "footer": ("footer", "footer site-footer legal copyright post-footer foot"),
    "sidebar": (
        "aside",
        "sidebar side widget-area related-posts rail popular-articles",
    ),
    "notice": (
        "div",
        "cookie-banner notice consent alert modal-content disclaimer gdpr",
    ),
    "advert": (
        "div",
        "ad ads advert ad-slot sponsored-content promo banner advertisement",
    ),
    "share": ("div", "share social-links tags post-meta byline"),
    "form": ("form", "newsletter search-form signup subscribe-box login"),
    "comments": (
        "section",
        "comments comment-list discussion replies responses post-comments",
    ),
    "comment": ("article", "comment comment-body reply comment-text item entry"),
    "teaser": ("article", "teaser card item related-story"),
    "article": (
        "article",
        "post article story entry content article-content main-content news",
    ),
    "body": ("section", "entry-content article-body text post-body prose section"),
    "main": ("main", "main content page-content primary col-main"),
    "wrapper": (
        "div",
        "wrapper container page row layout-with-sidebar site inner has-comments",
    ),
}
_INSET_TEMPLATES = (
    "<blockquote>{}</blockquote>",
    "<blockquote><p>{}</p></blockquote>",
    "<figure><img><figcaption>{}</figcaption></figure>",
    "<pre>{}</pre>",
)


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._chance = random.Random(seed)
        self._semantic = self._chance.choice((0, 0.5, 1))
        self._named = self._chance.choice((0, 0.7, 1, 1))
        self.main_blocks: list[str] = []

    def _maybe(self, probability: float, generate: Callable[[], str]) -> str:
        return generate() if self._chance.random() < probability else ""

    def _several(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _filler(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._chance.random())
        return self._chance.randbytes(3 * n_words).hex(" ", 3)

    def _part(self, kind: str, inner_html: str, is_named: bool = False) -> str:
        semantic_tag, classes = _PAGE_SECTIONS[kind]
        tag = semantic_tag if self._chance.random() < self._semantic else "div"
        is_named |= self._chance.random() < self._named * (0.5 if tag != "div" else 1)
        class_name = (
            self._chance.choice(classes.split())
            if is_named
            else f"x{self._chance.randrange(99)}"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _block(self, min_words: int, max_words: int, tags: str = "p div span") -> str:
        tag = self._chance.choice(tags.split())
        return f"<{tag}>{self._filler(min_words, max_words)}</{tag}>"

    def _links(self, max_words: int = 3) -> str:
        templates = ("<ul>{}</ul>", "<li><a>{}</a>"), ("{}", "<a>{}</a> | ")
        container, item = self._chance.choice(templates)
        return container.format(
            self._several(2, 10, lambda: item.format(self._filler(1, max_words)))
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _interruption(self, in_article: bool = False) -> str:
        """Generate a boilerplate block to insert between other sections.

        Inside an article, a div needs a descriptive class name to distinguish it from the content.
        """
        kind = self._chance.choice(
            ("advert", "advert", "notice", "share", "form", "sidebar")
        )
        suffix = self._chance.choice(
            ("<a>more of this</a>", "<button>ok</button>", "", "")
        )
        inner_html = (
            self._block(3, 90)
            + self._maybe(0.25, lambda: self._block(20, 120) * 2)
            + suffix
        )
        overrides = {
            "share": self._links(),
            "form": self._block(2, 20) + "<input><input>",
        }
        html = self._part(kind, overrides.get(kind, inner_html))
        if in_article and html.startswith('<div class="x'):
            return self._part(kind, overrides.get(kind, inner_html), is_named=True)
        return html

    def _teasers(self) -> str:
        def build_teaser() -> str:
            heading = f"<h3><a>{self._filler(2, 10)}</a></h3>"
            return self._part("teaser", heading + self._block(8, 40, "p div"))

        return f"<div>{self._several(1, 5, build_teaser)}</div>"

    def _sidebar(self) -> str:
        def build_widget() -> str:
            heading = self._maybe(0.7, lambda: self._block(1, 4, "h2 h3 h4"))
            teaser = self._several(1, 2, lambda: self._block(8, 120, "p div"))
            links = self._links(10)
            return heading + self._chance.choice((links, links + teaser, teaser))

        return self._part("sidebar", self._several(1, 3, build_widget))

    def _footer(self) -> str:
        return self._part("footer", self._maybe(0.5, self._links) + self._block(3, 120))

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._maybe(0.8, lambda: self._block(1, 4, "a b div h4"))
            return self._part(
                "comment", author + self._several(1, 2, lambda: self._block(4, 200))
            )

        heading = self._maybe(0.7, lambda: self._block(1, 3, "h2 h3"))
        return self._part("comments", heading + self._several(1, 7, build_comment))

    def _main(self, min_words: int, max_words: int) -> str:
        """Generate article text, sometimes with a link, and record it in ``main_blocks``."""
        self.main_blocks.append(self._filler(min_words, max_words))
        words = self.main_blocks[-1].split()
        n_link_words = self._chance.choice((0, 0, 0, 0, 0, 0, 1, 2, 5, 12))
        return (
            f"<a>{' '.join(words[:n_link_words])}</a> {' '.join(words[n_link_words:])}"
        )

    def _passage(self, paragraph_template: str) -> str:
        def build_row() -> str:
            return "<tr>" + self._several(2, 3, lambda: f"<td>{self._main(1, 6)}")

        def build_table() -> str:
            header = self._maybe(0.5, lambda: f"<thead>{build_row()}</thead><tbody>")
            return f"<table>{header}{self._several(1, 3, build_row)}</table>"

        def build_subsection() -> str:
            tag = self._chance.choice(("section", "div"))
            heading = self._main(1, 8)
            return f"<{tag}><h3>{heading}</h3>{paragraph_template.format(self._main(4, 200))}</{tag}>"

        builder_weights = {
            lambda: paragraph_template.format(self._main(8, 300)): 24,
            lambda: paragraph_template.format(self._main(1, 12)): 5,
            lambda: f"<h2>{self._main(1, 10)}</h2>": 3,
            lambda: f"<ul>{self._several(2, 5, lambda: '<li>' + self._main(1, 30))}</ul>": 2,
            lambda: self._chance.choice(_INSET_TEMPLATES).format(self._main(2, 120)): 3,
            build_table: 1,
            build_subsection: 2,
            lambda: self._interruption(in_article=True): 3,
        }
        return self._chance.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def _article(self) -> str:
        title_templates = ("<h1>{}</h1>",) * 6 + (
            "<h2>{}</h2>",
            "<header><h1>{}</h1></header>",
        )
        title = self._maybe(
            0.85, lambda: self._chance.choice(title_templates).format(self._main(1, 16))
        )
        paragraph_template = self._chance.choice(
            ("<p>{}</p>",) * 4 + ("<div>{}</div>", "{}<br><br>")
        )

        def build_section() -> str:
            max_passages = self._chance.choice((0, 2, 5, 10, 25))
            html = self._several(
                0, max_passages, lambda: self._passage(paragraph_template)
            )
            html += paragraph_template.format(self._main(2, 300))
            html += self._several(0, 1, lambda: self._passage(paragraph_template))
            return self._maybe(0.35, lambda: self._part("body", html)) or html

        body = (
            build_section()
            + self._maybe(0.2, build_section)
            + self._maybe(0.2 * self._named, self._footer)
        )
        body += self._maybe(0.15 * self._named, self._comments)
        if self._chance.random() < 0.15:
            return title + self._part("article", body)
        return (
            self._maybe(0.9, lambda: self._part("article", title + body))
            or title + body
        )

    def page(self) -> str:
        """Generate the HTML for a complete page."""
        content = self._maybe(0.3, self._interruption) + self._article()
        content += self._maybe(0.3, self._interruption) + self._maybe(
            0.45, self._comments
        )
        content += self._maybe(0.15, self._teasers)
        columns = [self._maybe(0.5, lambda: self._part("main", content)) or content]
        columns.insert(self._chance.randint(0, 1), self._maybe(0.5, self._sidebar))
        table_layout = self._maybe(
            0.08, lambda: "<table><tr><td>{}<td>{}</table>".format(*columns)
        )
        content = table_layout or "".join(columns)
        content = self._maybe(0.4, lambda: self._part("wrapper", content)) or content

        brand = self._block(1, 6, "a b div h1 h2 p") + self._maybe(
            0.4, lambda: self._block(3, 30)
        )
        header = self._maybe(
            0.6, lambda: self._part("masthead", brand + self._maybe(0.6, self._menu))
        )
        header += self._maybe(0.6, self._menu) + self._maybe(0.4, self._interruption)
        html = header + content + self._maybe(0.85, self._footer)
        html += self._maybe(0.2, self._interruption)
        for _ in range(self._chance.choice((0, 0, 0, 1, 2, 5))):
            html = self._part("wrapper", html)
        return self._maybe(0.03, lambda: f"<form>{html}</form>") or html


def composed_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and main text. The output is deterministic for a seed."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_blocks)
