"""Tests for selecting elements in malformed HTML. The pages are synthetic and deliberately corrupted."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomsift.functions.markup import HtmlPage, Selector
from roomsift.functions.page_fields import PAGE_PARSERS, SiteSelectors, read_page
from tests.page_tree import parse_tree

HTML_FRAGMENTS = [
    "<div>",
    "<DIV class='a  b'>",
    '<div class="b" title="1 > 0">',
    "<div class=a>",
    '<div class="&#97;">',
    '<div class="a"/>',
    "<div class=a/>",
    '<div class="ab" class="a">',
    "<div\nCLASS = a title>",
    "</div>",
    "</DIV >",
    "<p>",
    "</p>",
    "<span title=it's>",
    "</span>",
    "</b>",
    "<br>",
    "<BR/>",
    "<img src=x>",
    '<div class=a title="?x=1&t=2&amp;y&lt;&#3647;">',
    '<!-- <div class="a"> -->',
    "<!DOCTYPE html>",
    """<script>"<div class='a'></div>"</script>""",
    "<STYLE>p > b {}</style >",
    "text",
    " ",
    "\n",
    "ก😀",
    "1 < 2",
    "&amp;",
    "&lt;p&gt;",
    "&nbsp;",
    "&#x41;",
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_elements_match_reference_parser(html):
    page, paragraph = HtmlPage(html), Selector("p")
    actual = [
        (
            page.text(div),
            page.shown_text(div),
            page.attribute(div, "title"),
            len(page.all(paragraph, div)),
        )
        for div in page.all(Selector("div", "a"))
    ]
    assert actual == [
        (div.text(), div.shown_text(), div.attributes.get("title"), len(div.all("p")))
        for div in parse_tree(html).all("div", "a")
    ]


@pytest.mark.parametrize(
    "ending",
    ["<di", '<div class="a', "<div class=a", "<!-- <p>x", "<script>x</p>", "</di"],
)
def test_ignores_truncated_markup(ending):
    page = HtmlPage("<p>kept" + ending)
    assert page.text(page.first(Selector("p"))) == "kept"
    assert page.all(Selector("div")) == []


@pytest.mark.parametrize(
    "piece", ["<div>", "</div>", "<a x='", "<!--", "<script>", "<a ", "&", "<"]
)
def test_parses_pathological_pages_in_linear_time(piece):
    for kind in PAGE_PARSERS:
        assert kind in read_page(kind, "<b>" * 20_000 + piece * 50_000, SiteSelectors())


def test_preserves_query_parameters_that_look_like_entities():
    page = HtmlPage('<a href="?x=1&copy=2&region=3&copy;">')
    assert page.attribute(page.first(Selector("a")), "href") == "?x=1&copy=2&region=3©"


def test_overlong_entities_do_not_drop_articles():
    entities = (f"&#{'1' * 5_000};", f"&#{'0' * 5_000}65;", "&#66;")
    html = "".join(
        map(
            '<div role=article id="{0}"><div data-ad-preview=message>{0}</div>'.format,
            entities,
        )
    )
    assert [
        article["preview"]
        for article in read_page("feed", html, SiteSelectors())["feed"]
    ] == ["�", "A", "B"]


def test_selectors_can_be_overridden():
    selectors = SiteSelectors(profile=Selector("section", attribute=("id", "about")))
    assert read_page("profile", "<section id=about>Hi</section>", selectors) == {
        "profile": "Hi"
    }
