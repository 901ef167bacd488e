"""Tests for main content extraction from web pages. All pages and hosts are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import sort_rows, generate_text, table, with_conflicting_columns
from tests.support import read_rows
from watchtally.llm.articles import extract_articles, select_content_paths
from watchtally.llm.markup import Page
from watchtally.llm.queries import article_texts

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = generate_text("furniture", 200)
HTML_FRAGMENTS = [
    *"<>/='\"& x\n",
    "<div",
    "<p>",
    "</div>",
    "<nav>",
    "<a ",
    "</a>",
    "<!--",
]

NEWS_PAGE = f"""<!DOCTYPE html><HTML><head><title>Site</title><style>p>a{{}}</style>
<script>document.write("<p>{LONG_TEXT}</p>")</script></head><body class="comments-open">
<form><header><h1>Site</h1><nav><a href="/">Home</a></nav></header>
<div class="cookie-notice"><p>{LONG_TEXT}</div>
<div class="layout has-sidebar"><main><article class="post post-17 tag-social">
  <header><h1>Fish &amp; chips</h1><div class="share-bar">Share</div></header>
  <p title="a > b">One <b>bo</b>ld&nbsp;and
     <a href='x'>linked</a> line.<!-- <p>hidden</p> --><p>1 < 2 &#8212; &lt;p&gt;<br>Next
  <div class="ad-slot"><p>{LONG_TEXT}</p></div><p hidden>Unseen</p>
  <ul><li>First<li>Second</ul><form><input name=q>Search</form>
  <section id="comments"><article><p>{LONG_TEXT}</p></article></section>
</article></main><aside><p>{LONG_TEXT}</p></aside></div><footer><p>{LONG_TEXT}</p></footer></form>"""


def extract_main_text(source: str) -> str:
    page = Page(source)
    return "" if page.best() is None else page.text(page.best())


@pytest.mark.parametrize(
    "source, text",
    [
        (
            NEWS_PAGE,
            "Fish & chips\nOne bold and linked line.\n1 < 2 — <p>\nNext\nFirst\nSecond",
        ),
        (f"just  text &#{'9' * 5_000};", "just text \ufffd"),
        ("<article><p>cut off in a <a href='", "cut off in a"),
        ("</div></p><div><p>stray</span> ends<script>never closed", "stray ends"),
        (
            f"<nav><a>Home</a></nav><div class=comments><div><p>{LONG_TEXT}</div></div>",
            "",
        ),
        (
            f"<div><a>{LONG_TEXT}</a></div><table><tr><td><p>A cell.<td><a>Link</a></table>",
            "A cell.",
        ),
        (
            f"<div><div><p>{LONG_TEXT}</div><div><p>{generate_text('unmarked', 60)}</div></div>",
            LONG_TEXT,
        ),
        (
            f"<div><section><p>{LONG_TEXT}</section><section><p>{LONG_TEXT[:40]}.",
            f"{LONG_TEXT}\n{LONG_TEXT[:40]}.",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "news",
        "plain",
        "cut-off",
        "broken",
        "no-article",
        "table",
        "unmarked",
        "parts",
        "deep",
    ],
)
def test_extracts_main_text_from_single_page(source, text):
    assert extract_main_text(source) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_path_round_trips_and_text_is_trimmed_for_any_markup(fragments):
    page = Page("".join(fragments))
    if (best_node := page.best()) is not None:
        assert page.best(page.path(best_node)) == best_node
        lines = page.text(best_node).split("\n")
        assert all(line and line == " ".join(line.split()) for line in lines)


def test_host_content_path_takes_precedence_for_short_articles(spark):
    def make_page(page_id: int, n_words: int) -> str:
        article_html = (
            f"<div class='x-{page_id} c'><p>{generate_text(page_id, n_words)}</p></div>"
        )
        return f"<body>{article_html}<div class=k><p>{generate_text('small print', 25)}</p></div>"

    rows = [
        (n, f"https://WWW.news.example:8080/{n}", make_page(n, 300)) for n in range(3)
    ]
    rows += [(3, "http://news.example?short", make_page(3, 4))] * 20
    rows += [(4, "http://news.example/other", "<main>Another template.</main>")]
    rows += [(5, "http://alone.example/", make_page(5, 2))]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    assert sort_rows(select_content_paths(pages_df)) == [
        ("news.example", ["body div.c.x-"])
    ]
    texts = dict(extract_articles(pages_df).select("page_id", "text").collect())
    assert (texts[0], texts[3], texts[4]) == (
        generate_text(0, 300),
        generate_text(3, 4),
        "Another template.",
    )
    assert texts[5] == generate_text("small print", 25)


def test_article_split_by_ad_is_concatenated_in_page_order(spark):
    def make_paragraphs(page_id: int) -> list[str]:
        return [generate_text((page_id, n_words), n_words) for n_words in (20, 300, 30)]

    def make_page(page_id: int) -> str:
        first, second, third = (
            f"<div class=text><p>{paragraph}</p></div>"
            for paragraph in make_paragraphs(page_id)
        )
        ad_html = f"<div class=advert><p>{LONG_TEXT}</p></div>"
        hidden_html = (
            f"<div class=text hidden><p>{LONG_TEXT}</p></div><div class=text></div>"
        )
        return f"<body>{first}{ad_html}{second}{hidden_html}{third}<div class=k><p>Small print</p></div>"

    rows = [(n, f"https://news.example/{n}", make_page(n)) for n in range(3)] + [
        (3, None, make_page(3))
    ]
    result_df = extract_articles(table(spark, rows, PAGES_SCHEMA)).drop("url")
    assert sort_rows(result_df) == [
        (n, "\n".join(make_paragraphs(n)), "body div.text") for n in range(4)
    ]


def test_unmarked_siblings_are_excluded_from_article():
    page = Page(
        f"<div><div><p>{LONG_TEXT}</div><div><p>{generate_text('unmarked', 60)}</div></div>"
    )
    assert page.parts(page.best()) == [page.best()]


def test_extracted_text_matches_article_element_on_sample_pages(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "pages"):
        article_html = re.search("<article>(.*?)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert sort_rows(article_texts(spark, sample_dir)) == sort_rows(expected)


def test_returns_one_result_per_edge_case_row(spark):
    rows = [(1, None, None), (None, "no url", ""), *[(2, None, "<p>x" * 50_000)] * 2]
    result_df = extract_articles(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    )
    expected = [(1, None, "", None), (None, "no url", "", None)]
    expected += [(2, None, "\n".join("x" * 50_000), "")] * 2
    assert sort_rows(result_df) == sort_rows(expected)
    assert extract_articles(table(spark, [], PAGES_SCHEMA)).isEmpty()
