"""Tests for main text extraction from HTML. All pages defined here are synthetic."""

import html
import re

import pytest

from tests.llm.samples import generate_text, table, with_conflicting_columns
from trendscore.llm.main_text import extract_main_text, extract_main_blocks
from trendscore.llm.reports import page_texts, read_table

ONE, TWO, THREE, NOISE = (
    generate_text(seed, n_words) for seed, n_words in enumerate((40, 30, 25, 200))
)
MENU_HTML = "<ul>" + "<li><a href='/x'>Some section</a>" * 6 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
    "density alone": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><b>More</b>{MENU_HTML}</div></div>"
    "<div>We use cookies. <a href='/ok'>Accept</a></div><div>All rights reserved.</div>",
    "named parts": f"<div class='page has-sidebar'><div id='topNav'>{MENU_HTML}</div><div class='post'>{ARTICLE_HTML}</div>"
    f"<div id='comments'><article><p>{NOISE}</p><p>{NOISE}</p></article></div><p class='cookie-bar'>{NOISE}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "one big form": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "furniture inside": f"<article><header><h1>Title</h1><span>By someone</span></header><p>{ONE}"
    f"<div class='ad'>Buy</div><p>{TWO}<script>x = '</p>'</script><form>Mail <input></form>{MENU_HTML}"
    f"<p hidden>no<p>{THREE}<footer>Tags</footer></article>",
    "long quotation": f"<div>{MENU_HTML}</div><div><h1>Title</h1><blockquote><p>{ONE}<p>{TWO}</blockquote><p>{THREE}</div>",
    "split in two": f"<div>{MENU_HTML}</div><div><h1>Title</h1><div class='text'><p>{ONE}<p>{TWO}</div>{MENU_HTML}"
    f"<div class='text'><p>{THREE}</div></div>",
    "sibling articles": f"<div>{MENU_HTML}</div><article><h1>Title</h1><p>{ONE}<p>{TWO}</article>{MENU_HTML}"
    f"<article><p>{THREE}</article><article><h2><a href='/next'>Another story</a></h2></article>",
    "wrapped articles": f"<div>{MENU_HTML}</div><div><article><h1>Title</h1><p>{ONE}</article></div>"
    f"<div><article><p>{TWO}<p>{THREE}</article></div>",
    "headline article": f"<div>{MENU_HTML}</div><article><h1>Title</h1></article><div><p>{ONE}<p>{TWO}<p>{THREE}</div>",
    "headline and lead": f"<div>{MENU_HTML}</div><article><h1>Title</h1><p>{ONE}</article><div><p>{TWO}<p>{THREE}</div>",
    "remark beside article": f"<div>{MENU_HTML}</div><main><article>{ARTICLE_HTML}</article><p>All rights reserved.</main>",
    "bare": ARTICLE_HTML,
    "longer text outside": f"<div>{MENU_HTML}</div><article>{ARTICLE_HTML}</article><div><p>{NOISE}<p>{NOISE}</div>",
    "named headline": f"<div>{MENU_HTML}</div><div><div class='post-header'><h1>Title</h1>Today</div><p>{ONE}<p>{TWO}"
    f"<p>{THREE}</div>",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_each_layout(name):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[name]}"
    assert extract_main_blocks(page) == ["Title", ONE, TWO, THREE]


def test_handles_inline_markup_entities_and_whitespace():
    page = "<p><b>un<i>broken</i>\n &amp;amp; &#233;&eacute; <a href='/'>linked</a><br>line"
    page += "<!-- no --><p>a &lt; b</div><![x]>"
    assert extract_main_blocks(page) == ["unbroken &amp; éé linked line", "a < b"]


def test_handles_edge_case_pages(spark):
    long_text = generate_text(5, 100_000)
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        "plain": "plain",
        "<div>" * 5000 + long_text: long_text,
    }
    pages = with_conflicting_columns(
        table(
            spark, [(None, page) for page in expected] * 2, "page_id long, html string"
        ),
        "text",
    )
    assert [row.text for row in extract_main_text(pages).collect()] == list(
        expected.values()
    ) * 2
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, small):
    rows = (
        page_texts(spark, small)
        .join(read_table(spark, small, "pages"), "page_id")
        .collect()
    )
    assert len(rows) == 250
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
