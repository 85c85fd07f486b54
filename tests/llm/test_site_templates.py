"""Tests for main text extraction from HTML pages. All sites and pages are synthetic."""

from __future__ import annotations

import pytest

from cairnway.llm.page_layout import Page
from cairnway.llm.site_templates import extract_main_text
from cairnway.session import create_local_df
from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>No</title><style>p > a {}</style></head>
<body class="has-sidebar"><form><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="layout with-sidebar"><div id="cookieNotice">Accept</div><main><ARTICLE data-x="a>b">
<header><h1>Head<b>line</b></h1></header><script>if (a < b) write("</p>")</script>
<p>One &amp;amp;&nbsp;two<!-- <p>no</p> --><br>three<p>1 < 2&#x21;<div class="ad-slot">Buy</div>
<ul><li>a<li>b</ul><p hidden>No</p><footer>Tags</footer></article>
<section id="comments"><article><p>A much longer comment than the article is.</article></section>
</main><aside>More</aside></div><footer>&copy;</footer></form>"""

NON_SEMANTIC_HTML = """<div class=c1>Today: sunny</div><div class=c2><div><h1>Title</h1>by Ann</div>
<div class=c3 id=a><p>First part.<h2>Then</h2><ul><li>a</ul></div><div class=c3 id=b>Second.</div>
</div><div class=c4><div class=c5><p>Nice post!</div><div class=c5><p>I disagree.</div></div>"""


def _create_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string, html string")


def _build_non_semantic_page(
    *paragraphs: str, notice: str = "Closed on Sundays"
) -> str:
    """Build a page whose boilerplate can only be detected by repetition across pages."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div><b>Acme</b> news</div><p>{notice}</p><div>{article}</div><div>Write to us</div>"


def _generate_article_text(seed: int) -> str:
    return " ".join(prose(seed, 30).split())


@pytest.mark.parametrize(
    "markup, text",
    [
        (SEMANTIC_HTML, "Headline One &amp; two three 1 < 2! a b"),
        (NON_SEMANTIC_HTML, "Title by Ann First part. Then a Second."),
        (
            "<div class=sidebar-left><div class=post-header><h1>A</h1></div>b</div>",
            "A b",
        ),
        ("<article><h2>Teaser</h2></article><article><h1>A</h1>b</article>", "A b"),
        ("", ""),
        ("<nav>Only a menu</nav><footer>and a footer", ""),
        (
            "plain\n\ttext &notanentity &#" + "9" * 5_000 + ";",
            "plain text ¬anentity \ufffd",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></b></p>d<a href='", "a b c d"),
        (
            "<p><a>Home</a> | <a>Weather</a> | <a>Sport</a><p>See <a>this</a>.",
            "See this.",
        ),
        ("<article>kept</article><script>never closed <p>gone", "kept"),
        ("<div>" * 30_000 + "deep" + "</i>" * 30_000, "deep"),
    ],
    ids=range(11),
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Page(markup).main_text() == text


@pytest.mark.usefixtures("either_size")
def test_removes_repeated_subtrees_per_host(spark):
    urls = ["https://a.example/", "HTTP://user@A.example:80/?q=", "a.example#"]
    rows = [
        (
            n,
            urls[n % 3],
            _build_non_semantic_page(_generate_article_text(n), notice=f"Sale {n % 2}"),
        )
        for n in range(8)
    ]
    rows += [
        (8, "https://b.example/", _build_non_semantic_page("Alone")),
        (9, None, _build_non_semantic_page("Nowhere")),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(_create_pages_df(spark, rows), "host text recurring")
    )
    assert_same_rows(
        result_df.drop("url"),
        [
            *(
                (n, _generate_article_text(n), len("AcmenewsSale 0Write to us"))
                for n in range(8)
            ),
            (8, "Acme news Closed on Sundays Alone Write to us", 0),
            (9, "Acme news Closed on Sundays Nowhere Write to us", 0),
        ],
    )


def test_removes_site_wide_boilerplate_but_keeps_duplicates_and_quotations(spark):
    articles = [[_generate_article_text(0)]] * 40 + [
        [_generate_article_text(n), "A famous saying."][: 1 + n % 2] for n in range(12)
    ]
    rows = [
        (
            page_id,
            "http://a.example/",
            _build_non_semantic_page(*article, "Subscribe today!"),
        )
        for page_id, article in enumerate(articles)
    ]
    result_df = extract_main_text(_create_pages_df(spark, rows))
    assert_same_rows(
        result_df.select("page_id", "text"), enumerate(map(" ".join, articles))
    )
    assert ") Exchange" not in physical_plan(result_df)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_repeated_blocks_but_keeps_paragraphs_of_near_duplicates(spark, tag):
    articles = [
        [
            _generate_article_text(n // 4),
            _generate_article_text(50 + n // 4),
            _generate_article_text(100 + n),
        ]
        for n in range(12)
    ]
    bodies = (
        f"<div class=b>Offer {page_id % 3}</div>".join(
            f"<div class=p>{p}</div>" for p in article
        )
        for page_id, article in enumerate(articles)
    )
    rows = [
        (page_id, "a.example", f"<{tag}>{body}</{tag}>")
        for page_id, body in enumerate(bodies)
    ]
    result_df = extract_main_text(_create_pages_df(spark, rows)).select(
        "page_id", "text"
    )
    assert_same_rows(result_df, enumerate(map(" ".join, articles)))


def test_replaces_invalid_utf8_bytes(spark):
    pages_df = spark.sql(
        "SELECT 1 AS page_id, 'a.example' AS url, string(X'61FF62') AS html"
    )
    assert extract_main_text(pages_df).first().text == "a\ufffdb"


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = " ".join(prose(1, 200_000).split())
    rows = [
        (None, None, None),
        (1, "", ""),
        *[(2, "not a url", "<p>twice")] * 2,
        (3, "/", long_text),
    ]
    expected = [
        (*row[:2], text)
        for row, text in zip(rows, ["", "", "twice", "twice", long_text])
    ]
    assert_same_rows(
        extract_main_text(_create_pages_df(spark, rows)).drop("template_chars"),
        expected,
    )
    assert extract_main_text(_create_pages_df(spark, [])).isEmpty()
