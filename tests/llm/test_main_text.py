"""Tests for article extraction, using synthetic HTML pages."""

import html
import re

import pytest

from spinlake.llm import queries
from spinlake.llm.main_text import extract_main_text, extract_page_text
from spinlake.llm.recipe import read_table
from spinlake.workspace import create_small_df
from tests.llm.corpus import to_multiset, generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
ASIDE = generate_text(3, 20)
COMMENT = generate_text(4, 300)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(30))
    + "</ul>"
)
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"{FIRST} Short. {SECOND}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{MENU}</div><div><p>{ASIDE}</p></div><div>{BODY}</div><div><p>{ASIDE}</p></div><div>Rights kept</div>",
        f"<table><tr><td>{MENU}</td><td>{BODY}</td></tr></table><center>Rights kept</center>",
        f"<div>{MENU}{BODY}{MENU}</div>",
        f"<div><div><p>{FIRST}</p></div><div><p>Short.</p></div><div><p>{SECOND}</p></div></div><div>Rights kept</div>",
        f"<div>{FIRST}<br>Short.<br><br>{SECOND}</div>",
    ],
    ids=[
        "boxes",
        "table",
        "menus beside the text",
        "wrapped paragraphs",
        "line breaks",
    ],
)
def test_extracts_article_using_only_text_distribution(page):
    assert extract_page_text(page) == ARTICLE


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{COMMENT}</nav>",
        f"<aside><article>{COMMENT}</article></aside>",
        f'<section id="comments"><article><p>{COMMENT}</article></section>',
        f"<div class='cookieNotice x'><div>{COMMENT}</div></div>",
        f"<div role=complementary>{COMMENT}</div>",
        f"<form><label>{COMMENT}</label><textarea></p>{COMMENT}</textarea></form>",
        f'<div style="display: none">{COMMENT}</div>',
        f'<script>var text = "</p>{COMMENT}";</script><style>p > a {{}}</style><!-- <p>{COMMENT} -->',
    ],
    ids=["menu", "sidebar", "comments", "notice", "role", "form", "hidden", "code"],
)
def test_removes_long_tagged_boilerplate_without_truncating_article(furniture):
    page = f"{furniture}<div><p>{FIRST}</p>{furniture}<p>End.</p></div>{furniture}"
    assert extract_page_text(page) == f"{FIRST} End."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>Fish &amp; chips&#33; &lt;b&gt; &amp;lt; caf&eacute;</p>",
            "Fish & chips! <b> &lt; café",
        ),
        (
            '<P>un<B>br</B>oken\n\t <a title="a > b" href=x>link</a> and 1 < 2',
            "unbroken link and 1 < 2",
        ),
        (
            f"<div>{ASIDE}</div><article><header><h1>Title</h1></header><p>Tiny.</article>",
            "Title Tiny.",
        ),
        (
            f"<div>{ASIDE}</div><div><h1>Title</h1><div><p>Tiny.</p></div></div>",
            "Title Tiny.",
        ),
        (
            f'<form><div class="sidebar-layout"><h1>Title</h1>{BODY}</div></form>',
            f"Title {ARTICLE}",
        ),
        (f"<p>{FIRST}<p><a href=x>Source</a><p>{SECOND}", f"{FIRST} Source {SECOND}"),
        (f"<title>Site</title><nav>{MENU}</nav><footer>{ASIDE}</footer>", ""),
        (MENU, ""),
        ("</div></p>Text<script>never closed", "Text"),
        ("<div>" * 20_000 + "Deep" + '<a href="' * 20_000, "Deep"),
    ],
    ids="references inline marked headed wrappers link furniture menu broken deep".split(),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(5, 200_000)
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, BODY, "old"),
        (2, BODY, "old"),
        (3, f"<p>{long_text}", "old"),
    ]
    pages_df = create_small_df(spark, rows, "page_id long, html string, text string")
    assert to_multiset(extract_main_text(pages_df)) == to_multiset(
        [(1, ""), (None, ""), (2, ARTICLE), (2, ARTICLE), (3, long_text)]
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_full_article_from_each_page(spark, typical):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page.page_id, page.url, text, len(text)

    pages = read_table(spark, typical, "pages").collect()
    assert to_multiset(queries.html_extraction(spark, typical)) == to_multiset(
        map(build_expected_row, pages)
    )
    untagged_results = [
        extract_page_text(page.html.replace("article>", "div>")) for page in pages
    ]
    assert untagged_results == [build_expected_row(page)[2] for page in pages]
