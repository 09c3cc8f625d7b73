"""Tests for main text extraction from synthetic HTML pages."""

import html
import re
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up_corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows
from wellatlas.llm import queries
from wellatlas.llm.extraction import extract_main_text
from wellatlas.llm.page_outline import parse_outline

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_PARAGRAPH = "Many words of the story. " * 8 + "End."


def extract_main_blocks(markup):
    blocks, containers = parse_outline(markup)
    best = max(containers, key=lambda container: container.score)
    return blocks[best.first : best.first + best.count]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("plain &amp; simple &lt;p&gt; &#233;&nbsp;&amp", ["plain & simple <p> é &"]),
        ("<p> a \n<b>b</b>c<br>d<p>1 < 2</P>tail", ["a bc d", "1 < 2", "tail"]),
        (
            '<p title="a>b">x<script>y="</p>"</script><!-- <p>z --><style>p{}</style>!',
            ["x!"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            list("abcde"),
        ),
        (
            "<nav><a href=/>Home</a></nav><header><h1>Site</h1></header><footer>Legal</footer>",
            [],
        ),
        (
            '<p class="ad">Buy<p>a <span class="ad">buy</span> b<button>Go</button><p hidden>c',
            ["a b"],
        ),
        ("<p>a<div><a>x</a> | <a>y</a> | <a>z</a></div><p><a>b</a>", ["a", "b"]),
        (
            '<h2 id="social-life">a</h2><p class="lead shadow">b<script>unclosed',
            ["a", "b"],
        ),
        (
            "<article><header><h1>T</h1></header><p>a</p><aside>x</aside><form>y<input></form>"
            '<div class="cookieNotice">z</div><p>b</p><section id="comments"><article>'
            f"{LONG_PARAGRAPH}</article></section></article>",
            ["T", "a", "b"],
        ),
        (
            f"<div>Aside</div><div><h1>T</h1><div><div><p>{LONG_PARAGRAPH}</div></div></div>",
            ["T", LONG_PARAGRAPH],
        ),
        ('<form><div class="sidebar-layout"><main><p>a</p></main></div></form>', ["a"]),
        (
            '<article class="comments-open"><h1>T</h1><p>Short.</article>',
            ["T", "Short."],
        ),
        (
            f'<div><header class="entry-header"><h1>T</h1></header><p>{LONG_PARAGRAPH}</div>',
            ["T", LONG_PARAGRAPH],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_main_blocks_from_single_page(markup, blocks):
    assert extract_main_blocks(markup) == blocks


@pytest.mark.usefixtures("either_path")
def test_host_level_vote_overrides_page_level_score(table):
    rng, rows, expected = Random(1), [], []

    def add_page(url, css_class, article_words, boilerplate_words, expect_article=True):
        article, boilerplate = (
            generate_text(rng, n, per_line=999)
            for n in (article_words, boilerplate_words)
        )
        page_id = len(rows)
        markup = f'<div class="{css_class} n-{page_id}"><p>{article}</div><div class="zz"><p>{boilerplate}</div>'
        rows.append((page_id, url, markup))
        expected.append((page_id, article if expect_article else boilerplate))

    for i in range(30):
        add_page(f"https://a.example/{i}", "xx" if i % 2 else "yy", 60, 10)
    add_page("HTTP://user@A.example:80/short?x=1", "xx", 5, 200)
    add_page("//a.example/other-template", "yy", 5, 200)
    add_page("https://a.example/empty", "xx", 0, 200)
    add_page("https://a.example/unknown-template", "ww", 60, 10)
    add_page("https://b.example/alone", "xx", 5, 200, expect_article=False)
    assert_rows(
        extract_main_text(table(PAGES_SCHEMA, *rows)).select("page_id", "text"),
        expected,
    )


def test_handles_edge_case_rows_and_empty_input(table):
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "no url", "<p>a"),
        (2, "no url", "<p>a"),
    ]
    rows.append((3, "http://a.example", "<p>word</p>" * 50_000))
    expected_texts = ["", "", "a", "a", "\n\n".join(["word"] * 50_000)]
    result = extract_main_text(
        with_conflicting_columns(table(PAGES_SCHEMA, *rows))
    ).drop("path")
    assert_rows(result, [(*row[:2], text) for row, text in zip(rows, expected_texts)])
    assert extract_main_text(table(PAGES_SCHEMA)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, larger_dir):
    expected = []
    for page in pq.read_table(f"{larger_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, larger_dir), expected)
