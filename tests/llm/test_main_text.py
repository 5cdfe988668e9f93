"""Tests for main text extraction. All pages are made-up test data, except the sample dataset's."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from innledger.llm import queries
from innledger.llm.html_page import Page
from innledger.llm.main_text import extract_main_text, select_content_paths
from tests.llm.corpus import sort_rows, table, with_conflicting_columns
from tests.support import collect_sorted_rows

ONE = "The first paragraph says rather a lot."
TWO = "The second one adds some more to it."
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "About")
)
COMMENT_HTML = f"<p>{'So true! ' * 40}</p>"

LAYOUTS = [
    f"<nav>Menu</nav><article><h1>Title</h1>{BODY}<div class='ad-slot'>Buy</div></article>Rest",
    f"<article><header><h1>Title</h1>By me</header><div>{BODY}</div><footer>X</footer></article>",
    f"<article><h1>Title</h1><section><p>{ONE}</section><section><p>{TWO}</section></article>",
    f"<main><h1>Title</h1>{BODY}<div id=comments><article>{COMMENT_HTML}</article></div></main>",
    f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1><div>{BODY}</div></div><div>Imprint</div>",
    f"<form><div class='page-sidebar'><div><h1>Title</h1>{BODY}</div><aside>X</aside></div></form>",
    f"<form><div class=cookieBar>OK?</div><div class=post><h2>Title</h2>{BODY}</div></form>",
    f"<table><tr><td><ul>{LINKS}</ul><td><h2>Title</h2>{ONE}<br>{TWO}<tr><td>Imprint</table>",
    f"<ul>{LINKS}</ul><h1>Title</h1>{BODY}<form>Mail<input></form><p hidden>X<footer>Y",
    f"<div class=w><div class=t><h2>Title</h2>{ONE}</div><div class=t>{TWO}</div></div>",
    f"<div class=t><h1>Title</h1>{ONE}</div><div class=x>Buy</div><div class=t>{TWO}</div>",
    f"<div><h1>Title</h1><div>{BODY}</div><div><h3>2 Comments</h3>{COMMENT_HTML}</div></div>",
    f"<title>Title - S</title><div><h1>S</h1><div><h2>Title</h2>{BODY}</div><div>{TWO}</div></div>",
    f"<title>T</title><script>'</p><p>'</script><!-- <p>x --><H1 a='>'>Title</h1><p>{ONE}<p>{TWO}",
]


def pages(spark, rows):
    return table(spark, "url string, html string", rows)


@pytest.mark.parametrize("html", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(html):
    assert Page(html).main_text() == f"Title\n{ONE}\n{TWO}"


def test_normalizes_inline_markup_entities_and_whitespace():
    html = """<article><p> Fish &amp;amp; ch<b>i</b>ps&nbsp;\n&#8364;1 < 2 <span class=ad>Buy</span>
        <p><a href=/x>Only a link</a><ul><li>a<li><span class=comment>b</span></ul></article>"""
    assert Page(html).main_text() == "Fish &amp; chips €1 < 2\nOnly a link\na\nb"


@given(st.lists(st.sampled_from(re.findall(r"<[^>]*>|[<>'&]|Title", "".join(LAYOUTS)))))
@settings(deadline=None)
def test_parses_malformed_html(fragments):
    page = Page("".join(fragments))
    container = page.best_container()
    assert all(line == line.strip() != "" for line in page.main_text().splitlines())
    assert container is None or page.main_text([container.path()])


@pytest.mark.parametrize("unit", ["<div>", "<b>", "<p></b>", "<div><h1></h1>"])
def test_parses_deeply_nested_html(unit):
    assert Page(unit * 30_000 + "end &#" + "9" * 5000 + ";").main_text() == "end \ufffd"


def test_host_content_path_overrides_page_and_edge_case_rows_are_preserved(
    spark, as_if_large
):
    def build_html(item_id, article):
        return f"<div class='a item-{item_id}'><p>{article}</div><div class=b><p>{TWO}</div>"

    cases = [
        (f"http://Site.test/{n}", build_html(n, ONE * 3), ONE * 3)
        for n in range(100, 110)
    ]
    cases += [
        ("http://site.test/short", build_html(777, "Brief."), "Brief."),
        ("http://other.test/short", build_html(777, "Brief."), TWO),
        (
            "http://site.test/big",
            f"<main>{BODY * 20_000}</main>",
            "\n".join([ONE, TWO] * 20_000),
        ),
        ("http://site.test/none", build_html(778, ""), ""),
        ("http://site.test/null", None, ""),
        ("no host", "", ""),
        *[(None, "plain text", "plain text")] * 2,
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [case[:2] for case in cases]), "text", "paths"
    )
    assert collect_sorted_rows(select_content_paths(pages_df)) == [
        ("site.test", ["body div.a.item-0"])
    ]
    expected = sort_rows([(url, text, "mine") for url, _, text in cases])
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "url", "text", "host")
        == expected
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_sample_main_text_matches_article_elements(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected
    )
