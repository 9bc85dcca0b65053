"""Tests for main-text extraction on held-out pages. All pages defined here are synthetic."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from rxmill.llm import queries
from rxmill.llm.pages.boosting import BoostedTrees
from rxmill.llm.pages.dom import DomForest
from rxmill.llm.pages.extraction import (
    select_content_nodes,
    default_extractor,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from rxmill.llm.pages.layouts import composed_page
from tests.llm import support
from tests.support.compare import assert_same_rows

TITLE = "Tide tables for beginners"
FIRST_PARAGRAPH = (
    "The sea rises and falls twice a day, and a table tells you when. " * 4 + "Read on."
)
SECOND_PARAGRAPH = (
    "Spring tides follow the new and the full moon by a day or two. " * 3
    + "Neaps do not."
)
COMMENT_TEXT = (
    "I have sailed for forty years and never needed any of this, to be honest. " * 9
)
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "Boats", "Shop")
)
ARTICLE_HTML = (
    f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"{TITLE}\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
LAYOUTS = {
    "semantic": f"""<header><h1>Harbour News</h1><nav><ul>{NAV_LINKS}</ul></nav></header>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h2>Comments</h2>
        <article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><footer><p>Printed at sea.</p></footer>""",
    "class names": f"""<div id="cookieConsent"><p>{COMMENT_TEXT}</p></div><ul class="menu">{NAV_LINKS}</ul>
        <div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div>
        <div class="sidebar"><h3>About</h3><p>{COMMENT_TEXT}</p></div></div><div id="foot">Bye</div>""",
    "interrupted": f"""<article><h1>{TITLE}</h1><div class="share"><a>Mail</a> <a>Print</a></div>
        <p>{FIRST_PARAGRAPH}<div class="ad">Buy rope today</div><p>Yes.<aside>{COMMENT_TEXT}</aside><p>{SECOND_PARAGRAPH}
        <form><label>Your address</label><input><button>Join</button></form>
        <div class="comments"><p>{COMMENT_TEXT}</p></div></article>""",
    "nameless": f"""<div class="a1"><ul>{NAV_LINKS}</ul></div><div class="b2"><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3><ul>{NAV_LINKS}</ul></div></div><div>Printed at sea. <a>Terms</a></div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{ARTICLE_HTML}<tr><td><a>Top</a></table>",
    "one big form": f"<form><nav><ul>{NAV_LINKS}</ul></nav><div id=content>{ARTICLE_HTML}</div></form>",
    "bare": ARTICLE_HTML,
}
HTML_FRAGMENTS = sorted(
    {*re.findall("<[^>]*>", "".join(LAYOUTS.values())), "<p hidden>", *'<>"=&! a'}
)


def block_f1(predicted, expected):
    predicted, expected = (
        {(page, line) for page, text in enumerate(texts) for line in text.splitlines()}
        for texts in (predicted, expected)
    )
    return 2 * len(predicted & expected) / (len(predicted) + len(expected))


@pytest.mark.parametrize(
    ("html", "runs"),
    [
        ("<p>a<b>b</b> \n c&amp;d &#233;&lt;p&gt;<p>e<br>f", ["ab c&d é<p>", "e", "f"]),
        ('<script>"</p>"</script><!-- <p>x --><P title="a>b">1 < 2', ["1 < 2"]),
        ("<div hidden><div>x</div>y</div>z<span style='display: none'>w</span>", ["z"]),
        ("<ul><li hidden>x<li>y</ul><div><button>ok</div>z<style>p{}", ["y", "z"]),
        (
            "<title>t</title><svg><text>x</text></svg><svg/>a<noscript>b</noscript>",
            ["a"],
        ),
        ("&#" + "9" * 5_000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(6),
)
def test_parsed_text_matches_browser_rendering(html, runs):
    assert list(filter(None, DomForest([html]).texts)) == runs


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout):
    assert predict_main_texts([LAYOUTS[layout]], default_extractor()) == [ARTICLE_TEXT]


def test_accuracy_on_held_out_layouts():
    pages, expected = zip(*map(composed_page, range(50_000, 50_400)), strict=True)
    assert block_f1(predict_main_texts(pages, default_extractor()), expected) > 0.97


def test_fits_extractor_on_labelled_pages(spark):
    rows = [*map(composed_page, range(300)), (None, None)]
    train_df = spark.createDataFrame(rows, "html string, text string")
    pages, expected = zip(*map(composed_page, range(60_000, 60_200)), strict=True)
    assert (
        block_f1(
            predict_main_texts(pages, fit_extractor(train_df, max_pages=200)), expected
        )
        > 0.94
    )
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(train_df.limit(0))


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).random((5, 4_000), np.float32)
    labels = (features[0] > 0.5) ^ (features[3] > 0.3)
    model = BoostedTrees.fit(features[:, :3_000], labels[:3_000])
    assert ((model.log_odds(features[:, 3_000:]) > 0) == labels[3_000:]).mean() > 0.95


def test_never_selects_node_without_its_parent():
    parents = [0, 0, 1, 1, 0, 4]
    log_odds = np.array([1.0, -1.0, 3.0, -2.0, -5.0, 1.0])
    assert select_content_nodes(parents, log_odds) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


@settings(deadline=None)
@given(strategies.lists(strategies.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert len(predict_main_texts(["".join(fragments), None], default_extractor())) == 2


def test_report_contains_article_text_for_each_page(spark, large_dir):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    rows = support.read_input_records(large_dir, "pages")
    pages = [(row["page_id"], row["url"], extract_article(row["html"])) for row in rows]
    assert_same_rows(
        queries.page_texts(spark, large_dir), [(*row, len(row[2])) for row in pages]
    )


def test_handles_edge_case_pages_and_column_conflicts(spark):
    long_html = f"<article><h1>{TITLE}</h1>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    expected_texts = {
        None: "",
        "": "",
        f"<nav><ul>{NAV_LINKS}</ul></nav><footer>Bye</footer>": "",
        long_html: "\n".join([TITLE, *[FIRST_PARAGRAPH] * 20_000]),
        "<div>" * 20_000 + f"<article>{ARTICLE_HTML}": ARTICLE_TEXT,
    }
    rows = [(None, html) for html in expected_texts] * 2
    pages_df = spark.createDataFrame(rows, "page_id long, html string")
    result_df = extract_main_text(pages_df.withColumn("text", F.lit(7))).select("text")
    assert_same_rows(result_df, [(text,) for text in [*expected_texts.values()] * 2])
    assert extract_main_text(pages_df.limit(0)).isEmpty()
