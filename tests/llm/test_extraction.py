"""Tests for extracting the main text from HTML. All pages in this file are synthetic."""

import html
import re

import numpy as np
import pytest

from tests.llm.plain import assert_gradients_match_finite_differences
from tickflow.llm import block_labeller, queries
from tickflow.llm.block_labeller import Blocks
from tickflow.llm.extraction import ExtractionSettings, TextExtractor
from tickflow.llm.html_blocks import parse_blocks
from tickflow.llm.html_examples import SyntheticPageGenerator
from tickflow.llm.tables import read_corpus_table
from tickflow.session import create_local_dataframe

ARTICLE_PARAGRAPHS = [
    "The river rose through the night, and by morning the lower meadows had turned into a lake with fences in it.",
    "Nobody was hurt.",
    "Farmers had moved their herds uphill on Tuesday, after the weather office warned of rain on frozen ground.",
    "The council will meet on Monday to decide whether the old dyke should be raised or given up for good.",
]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
READER_COMMENT = "I have lived by that river for thirty years and I have never seen the water stand so high in the meadows."
LAYOUTS = {
    "elements": f"""<header><h1>Valley Post</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article><h1>Flood</h1>{ARTICLE_HTML}
        </article><section id=comments><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><form><label>Your name</label></form><footer>All rights reserved.</footer>""",
    "class names": f"""<div class=cookieBar>This site stores cookies on your device.</div><div id=menu>{NAV_LINKS_HTML}</div>
        <div class="post-body"><h1>Flood</h1><p>{ARTICLE_PARAGRAPHS[0]}<p>{ARTICLE_PARAGRAPHS[1]}<div class=ad-slot>Boots at half price!</div>
        <p>{ARTICLE_PARAGRAPHS[2]}<p>{ARTICLE_PARAGRAPHS[3]}</div><div class=comment-list>{f"<div><p>{READER_COMMENT}</div>" * 9}</div>
        <div class=site_footer>Printed in the valley.</div>""",
    "no hints": f"""<div>{NAV_LINKS_HTML}</div><div><div><h1>Flood</h1>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div>© Valley Post <a href=/terms>Terms</a></div>""",
    "misleading wrappers": f"""<form id=page><div class="has-sidebar comments-open"><div id=nav>{NAV_LINKS_HTML}</div>
        <div class=entry><h1>Flood</h1>{ARTICLE_HTML}</div><div class=sidebar><p>{READER_COMMENT}</p></div></div></form>""",
    "bare": f"<h1>Flood</h1>{ARTICLE_HTML}",
}


@pytest.fixture(scope="module")
def extractor(spark, small_tables):
    return TextExtractor.fit(read_corpus_table(spark, small_tables, "pages"))


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a<b>b</b>\n c<br>d<P>e &amp;lt; f&nbsp;&#x67;", ["ab c d", "e &lt; f g"]),
        (
            "<title>t</title><script>if (a<b) x='</p>'</SCRIPT ><style>p{}</style>one<!-- <p>no -->two",
            ["onetwo"],
        ),
        (
            "<div title='a>b'>1 < 2</div><p hidden>no<p>yes<span style='display: none'>no</span>",
            ["1 < 2", "yes"],
        ),
        (
            "<p>a<svg><path/><text>no</text></svg>b</p></div></p>c<script>never closed",
            ["ab", "c"],
        ),
        (
            "<div>before<p>inside</p>after</div><a href='cut off",
            ["before", "inside", "after"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_parses_malformed_html_into_blocks(source, blocks):
    assert parse_blocks(source).texts == blocks


def test_gradients_match_finite_differences():
    generator = SyntheticPageGenerator(READER_COMMENT.split(), seed=1)
    pages, labels = zip(*(generator.example() for _ in range(3)))
    blocks, labels = Blocks.of(list(pages)), np.concatenate(labels)

    def compute_loss(weights):
        return np.logaddexp(
            0, np.where(labels, -1, 1) * block_labeller.logits(weights, blocks)
        ).mean()

    template_weights = block_labeller.init_weights(np.random.default_rng(0))
    assert_gradients_match_finite_differences(
        template_weights,
        compute_loss,
        lambda weights: block_labeller.gradients(weights, blocks, labels),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalises_to_unseen_layouts(extractor, layout):
    assert extractor.main_texts([f"<html><body>{LAYOUTS[layout]}"]) == [
        " ".join(["Flood", *ARTICLE_PARAGRAPHS])
    ]


def test_returns_text_for_every_edge_case_page(spark, extractor):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML * 2000}</article>"
    rows = [
        (1, None, "x"),
        (1, "", "x"),
        (None, "<p> </p>", "x"),
        (2, long_page, "x"),
        (2, long_page, None),
    ]
    result_df = extractor.extract(
        create_local_dataframe(spark, rows, "page_id long, html string, text string")
    )
    assert result_df.columns == ["page_id", "html", "text"]
    assert [row.text for row in result_df.collect()] == [""] * 3 + [
        " ".join(ARTICLE_PARAGRAPHS * 2000)
    ] * 2


def test_empty_input_returns_no_rows(spark):
    pages_df = create_local_dataframe(spark, [], "html string")
    assert (
        TextExtractor.fit(pages_df, ExtractionSettings(composed_pages=5, steps=2))
        .extract(pages_df)
        .count()
        == 0
    )


def test_query_extracts_every_article(spark, tables):
    expected = {}
    for page in read_corpus_table(spark, tables, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row.page_id: row[1:] for row in queries.main_texts(spark, tables).collect()
    } == expected
