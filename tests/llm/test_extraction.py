"""Tests for main-text extraction from synthetic HTML pages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketflow.llm.extraction import extract_main_text, extract_host, winning_paths
from marketflow.llm.html_pages import Page
from tests.builders import rows, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_pages_df,
    prose,
    with_conflicting_columns,
)

ARTICLE_TEXT = prose(1, 30)
BOILERPLATE_HTML = (
    "<header><h1>Site</h1></header><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
    "<aside><p>More stories</p></aside><div id=adSlot>Buy</div><form><label>Mail</label><button>Go</button></form>"
    "<script>var t = '</p>';</script><style>p {}</style><!-- <p>note</p> --><p hidden>Unseen</p>"
    f"<section class='comments'><article><p>{prose(2, 200)}</p></article></section><footer>Imprint</footer>"
    "<ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul>"
)


@pytest.mark.parametrize(
    "template",
    [
        "<html><head><title>T</title></head><body>{furniture}<article>{main}</article></body></html>",
        "<article>{main}{furniture}</article>",
        "<body class='sidebar-left'><div class='has-sidebar'><div class=x>{main}</div>{furniture}</div>",
        "<form><main>{main}</main></form>{furniture}",
        "{main}{furniture}",
    ],
)
def test_removes_boilerplate(template):
    html = template.format(
        furniture=BOILERPLATE_HTML, main=f"<h1>Title</h1><p>{ARTICLE_TEXT}</p>"
    )
    assert Page(html).main_text() == f"Title\n{ARTICLE_TEXT}"


@pytest.mark.parametrize(
    "template",
    [
        "<div class=a><h1>Title</h1><div class=text><p>{story}</p></div></div><div class=b>Other</div>",
        "<article class='share-on'><div class='entry-header'><h1>Title</h1>Byline</div><div>{story}</div></article>",
        "<table><tr><td><a href=a>A</a><td><h1>Title</h1><p>{story}<td>Other</table>",
    ],
)
def test_main_text_includes_headline(template):
    assert (
        Page(template.format(story=ARTICLE_TEXT) + BOILERPLATE_HTML).main_text()
        == f"Title\n{ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<p> a\n\t<b>b</b>c &amp;&nbsp;&#233;&#x41; &lt;i&gt; </p>", "a bc & éA <i>"),
        ("<p><b>one<br><p>two<P>three</i></div>", "one\ntwo\nthree"),
        ("loose<p>1 < 2</p>tail", "loose\n1 < 2\ntail"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        (
            "<p title='a>b'><a href='x'>only a link</a></p><p>same</p><p>same</p>",
            "only a link\nsame\nsame",
        ),
        (
            "<header><h1>Title</h1><p>Byline</p></header><section><p>a</p></section><div>b</div>",
            "Title\na\nb",
        ),
        (
            "<p>a <span class='ad'>buy <span>now</span></span>b<svg><text>c</text></svg><svg/> d</p>",
            "a b d",
        ),
        ("<form><button>never closed</form><p>text</p>", "text"),
        ("<p>cut off <a href='x", "cut off"),
    ],
)
def test_blocks_are_decoded_and_joined_in_page_order(inside, text):
    assert Page(f"<nav>menu</nav><article>{inside}").main_text() == text


@given(
    st.lists(
        st.sampled_from(
            [
                "<div>",
                "</div>",
                "<p>",
                "</p>",
                "<li>",
                "<nav>",
                "<svg>",
                "<",
                "'",
                "<a ",
                "x",
            ]
        )
    )
)
def test_parses_malformed_html(fragments):
    page = Page("".join(fragments))
    assert page.main_text([page.best_path() or "body"]) == page.main_text()


def test_long_deeply_nested_pages_are_not_truncated():
    assert Page("<article>" + "<div>x" * 20_000).main_text() == "\n".join("x" * 20_000)


def post(post_id, article_words, reply_words):
    """Build a page whose class names do not indicate which container holds the article."""
    article = prose(post_id, article_words)
    reply = prose(-post_id, reply_words)
    return f"<div class='n-{post_id}'><div class=k><p>{article}</p></div><div class=z><p>{reply}</p></div></div>"


def test_per_host_path_voting_corrects_outlier_page(spark):
    typical_pages = [
        (n, f"https://Blog.example/{n}", post(n, 80, 5)) for n in range(1, 7)
    ]
    outlier_html = post(7, 5, 300)
    other_pages = [
        (7, "http://blog.example:80/7", outlier_html),
        (8, "http://alone.example/", outlier_html),
    ]
    other_pages += [
        (9, "https://blog.example/9", post(9, 0, 50)),
        (10, "https://blog.example/about", "<main>About</main>"),
    ]
    pages_df = make_pages_df(spark, typical_pages + other_pages + other_pages[:1] * 20)
    assert rows(winning_paths(pages_df)) == [
        ("blog.example", ["body div.n-# div.k", "body div.n-# div.z"])
    ]
    texts = dict(rows(extract_main_text(pages_df), "page_id", "text"))
    assert [texts[n] for n in (1, 7, 8, 9, 10)] == [
        prose(1, 80),
        prose(7, 5),
        prose(-7, 300),
        "",
        "About",
    ]


def test_extraction_handles_null_empty_and_duplicate_pages(spark):
    edge_cases = [
        (1, "http://a/", None),
        (2, "http://a/", ""),
        (3, None, "<p>x"),
        (None, "no url", "y"),
        (4, "", "<nav>z"),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            make_pages_df(spark, [*edge_cases, edge_cases[2]]), "text"
        )
    )
    assert rows(extracted_df, "page_id", "text") == [
        (None, "y"),
        (1, ""),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (4, ""),
    ]
    assert_conflicting_columns_preserved(extracted_df)
    assert rows(extract_main_text(make_pages_df(spark, []))) == []


def test_extract_host_ignores_case_user_and_port(spark):
    host_by_url = {
        "HTTPS://me@A.example:8/x?y": "a.example",
        "//[::1]:8": "[::1]",
        "http://b#c": "b",
        "/path": None,
    }
    assert (
        dict(
            rows(
                table(spark, "url string", [(url,) for url in host_by_url]),
                "url",
                extract_host("url"),
            )
        )
        == host_by_url
    )


@pytest.mark.parametrize(
    ("outer", "part"),
    [
        ("<div class=page>{}</div>", "<div class=text><p>{}</p></div>"),
        (
            "<div class=page>{}</div>",
            "<div class=row><div class=text><p>{}</p></div></div>",
        ),
        ("<div class=story>{}</div>", "<div><p>{}</p></div>"),
    ],
)
def test_merges_article_split_across_containers_at_best_path(outer, part):
    best_path = Page(outer.format(part.format(ARTICLE_TEXT))).best_path()
    paragraphs = [prose(3, 20), prose(4, 90), prose(5, 5)]
    separator = "<div class=ad>Buy</div><div class=z>Other</div>"
    split_page = Page(
        outer.format(separator.join(map(part.format, paragraphs))) + BOILERPLATE_HTML
    )
    assert split_page.main_text([best_path]) == "\n".join(paragraphs)


def test_excludes_unnamed_layout_cells_adjacent_to_article():
    page = Page(
        f"<table><tr><td><a href=a>A</a><td><h1>Title</h1><p>{ARTICLE_TEXT}<td>Other</table>"
    )
    assert page.main_text([page.best_path()]) == f"Title\n{ARTICLE_TEXT}"
