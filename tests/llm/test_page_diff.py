import html
import re

import pytest

from tests.llm.support import (
    preserves_conflicting_columns,
    table,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows
from tillhouse.llm.page_diff import extract_main_text
from tillhouse.llm.page_lines import FURNITURE, text_lines
from tillhouse.llm.queries import page_main_text


def make_plain_page(section: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from main content."""
    return "".join(
        f"<div>{line}</div>"
        for line in ("Home", f"About {section}", *paragraphs, f"More {section}", "(c)")
    )


def extract_texts_by_url(spark, pages: dict[str, str]) -> dict[str, str]:
    pages_df = table(
        spark, "pages", [(page_id, *page) for page_id, page in enumerate(pages.items())]
    )
    return dict(extract_main_text(pages_df).select("url", "text").collect())


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&nbsp;\n d<br>e<p>&#x41;&#000000000066; 1 < 2",
            ["a &amp; bc d e", "AB 1 < 2"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><p title='>'>a",
            ["a"],
        ),
        (
            "<nav>x</nav><header><h1>x</h1></header>x<article><header><h1>a</h1></header><p>b</article>x",
            ["a", "b"],
        ),
        (
            "<main><p>a<span class='inlineAd'>x</span> b<form>x</form><footer>x</footer><p hidden>x<p>c",
            ["a b", "c"],
        ),
        (
            "<article class='tag-cookies'><p>a</article><div id=comments><article><p>x</article></div>",
            ["a"],
        ),
        (
            "<form><div class=sidebar-layout><h1>a</h1><p>most of it</p><div class=sidebar>x</div>",
            ["a", "most of it"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/n>News</a></div><p>see <a href=/>this</a> too",
            ["see this too"],
        ),
        ("<ul><li class=ad>x<li>a</ul></nav><p>b<script>cut off", ["a", "b"]),
        ("<p>a&#" + "9" * 5000 + ";<![if x]><a href='", ["a\ufffd"]),
        ("<div>" * 50_000 + "a" + "<a " * 50_000, ["a"]),
    ],
    ids=range(10),
)
def test_text_lines_separates_content_from_boilerplate_using_markup(page, expected):
    assert [
        line.text for line in text_lines(page) if line.kind != FURNITURE
    ] == expected


def test_removes_lines_shared_with_nearest_page(spark):
    sections = {
        "/blog/1": "blog",
        "/blog/2": "blog",
        "/shop/1": "shop",
        "/shop/2": "shop",
    }
    sections |= {f"/wiki/{n}": "wiki" for n in range(200)}
    pages = {
        f"http://a.test{path}": make_plain_page(name, text(path, 20))
        for path, name in sections.items()
    }
    pages["http://b.test/blog/1"] = make_plain_page("blog", "alone on its host")
    actual = extract_texts_by_url(spark, pages)
    assert (
        actual.pop("http://b.test/blog/1")
        == "Home\n\nAbout blog\n\nalone on its host\n\nMore blog\n\n(c)"
    )
    assert actual == {f"http://a.test{path}": text(path, 20) for path in sections}


def test_preserves_duplicate_pages_quotes_and_out_of_order_lines(spark):
    story, other_story = text(1, 100), text(2, 100)
    article_template = "<article><h1>{0}</h1><p>quoted by both<p>{0} again<div>Sign up today</div></article>"
    actual = extract_texts_by_url(
        spark,
        {
            "http://a.test/story": make_plain_page("news", story, "Home"),
            "http://a.test/story?print": make_plain_page("news", story, "Home"),
            "http://a.test/story/amp": make_plain_page("news", story, "today"),
            "http://a.test/other": make_plain_page("news", other_story),
            "http://a.test/weather": make_plain_page("news", other_story[::-1]),
            "http://b.test/1": article_template.format(story),
            "http://b.test/2": article_template.format(other_story),
        },
    )
    assert (
        actual["http://a.test/story"]
        == actual["http://a.test/story?print"]
        == f"{story}\n\nHome"
    )
    assert actual["http://a.test/story/amp"] == f"{story}\n\ntoday"
    assert actual["http://b.test/1"] == f"{story}\n\nquoted by both\n\n{story} again"


def test_removes_prose_shared_by_three_consecutive_non_duplicate_pages(spark):
    boilerplate = text("template", 12)
    quote = text("quote", 12)
    story = text("story", 200)
    articles = {
        f"http://a.test/{n}": [
            text(n, 30),
            boilerplate,
            *[quote] * (n != 2),
            f"end {n}",
        ]
        for n in range(5)
    }
    expected = {
        url: [line for line in lines if line != boilerplate]
        for url, lines in articles.items()
    }
    duplicates = {
        f"http://b.test/{n}": [story, boilerplate, f"edition {n}"] for n in range(3)
    }
    duplicates["http://b.test/other"] = [text("other", 30), boilerplate]
    pages = {
        url: f"<article><p>{'<p>'.join(lines)}</article>"
        for url, lines in (articles | duplicates).items()
    }
    assert extract_texts_by_url(spark, pages) == {
        url: "\n\n".join(lines) for url, lines in (expected | duplicates).items()
    }


def test_preserves_shared_prose_unless_most_pages_in_directory_contain_it(spark):
    shared = text("shared", 12)
    shop = {f"http://a.test/shop/{n}/": [text(f"shop {n}", 30)] for n in range(3)}
    news = {
        f"http://a.test/news/{n}": [text(n, 30), *[shared] * (n in (4, 5, 6))]
        for n in range(12)
    }
    articles = news | {url: [*lines, shared] for url, lines in shop.items()}
    pages = {
        url: f"<main><p>{'<p>'.join(lines)}</main>" for url, lines in articles.items()
    }
    assert extract_texts_by_url(spark, pages) == {
        url: "\n\n".join(lines) for url, lines in (news | shop).items()
    }


def test_preserves_sentence_common_across_hosts_even_if_on_every_page_in_directory(
    spark,
):
    urls = [
        f"http://{host}.test/{n}"
        for host, size in {"a": 3, "b": 2, "c": 2}.items()
        for n in range(size)
    ]
    pages = {
        url: f"<main><p>{text(url, 30)}<p>a common sentence</main>" for url in urls
    }
    assert extract_texts_by_url(spark, pages) == {
        url: f"{text(url, 30)}\n\na common sentence" for url in urls
    }


def test_handles_edge_case_rows(spark):
    lines = [f"line {n}" for n in range(30_000)]
    rows = [
        (1, "http://a.test/", None),
        (1, "http://a.test/", None),
        (2, "http://a.test/", ""),
        (None, None, "<p>a"),
    ]
    rows += [
        (3, "nowhere", "<p>a<p>b"),
        (4, "http://a.test/long", make_plain_page("x", *lines)),
    ]
    rows += [(5, "http://a.test/short", make_plain_page("x", "its own line"))]
    actual = extract_main_text(
        with_conflicting_columns(table(spark, "pages", rows), "text")
    ).collect()
    expected = [
        (1, ""),
        (1, ""),
        (2, ""),
        (None, "a"),
        (3, "a\n\nb"),
        (4, "\n\n".join(lines)),
        (5, "its own line"),
    ]
    assert_same_rows([(row.page_id, row.text) for row in actual], expected)
    assert preserves_conflicting_columns(actual)
    assert extract_main_text(table(spark, "pages", [])).count() == 0


def test_extracts_article_text_from_sample_data(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for page in read_rows(data_dir, "pages"):
        article = re.sub(
            "<b>|<br>", "", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?p>|</?h1>", article)
        )
        content = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], content, len(content)))
    rows = page_main_text(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert any(row.n_shared_lines for row in rows)
