"""Selectors and parsers for the five types of stored page. Runs on executors.

The parsers only extract raw values. Defaults, fallbacks and filters are applied downstream in Spark.
"""

from collections.abc import Callable
from typing import Any, NamedTuple

from roomsift.functions.markup import HtmlPage, Selector


class SiteSelectors(NamedTuple):
    """HTML selectors for the two sites. Override individual selectors when a site's markup changes."""

    article: Selector = Selector("div", attribute=("role", "article"))
    name_box: Selector = Selector(
        "div", attribute=("data-ad-rendering-role", "profile_name")
    )
    author_link: Selector = Selector(
        "a", attribute=("role", "link"), href_part="/groups/"
    )
    post_link: Selector = Selector("a", attribute=("role", "link"), href_part="/posts/")
    message: Selector = Selector("div", attribute=("data-ad-comet-preview", "message"))
    preview: Selector = Selector("div", attribute=("data-ad-preview", "message"))
    story: Selector = Selector(
        "div", attribute=("data-ad-rendering-role", "story_message")
    )
    dialog: Selector = Selector("div", attribute=("role", "dialog"))
    image: Selector = Selector("img")
    card: Selector = Selector(
        "div", "col-md-3 col-sm-4 col-xs-6 padding_topic margin_top_topic"
    )
    card_link: Selector = Selector("a", "image-ratio-4-3")
    pager: Selector = Selector("ul", "pagination")
    pager_link: Selector = Selector("a", "loading_page")
    listing: Selector = Selector("div", "detail-content col-sm-12 main-detail-content")
    title: Selector = Selector("h1", "font_sarabun show-title")
    owner: Selector = Selector("label")
    description: Selector = Selector("p", "wordwrap")
    condo_name: Selector = Selector("span", "text_project_detail_green")
    price_box: Selector = Selector("div", "t-24 price-detail mt-0 price_topic")
    price: Selector = Selector("b")
    property_row: Selector = Selector("div", "row detail-row")
    property_box: Selector = Selector("div", "detail-col-property-list")
    property_text: Selector = Selector("span", "detail-property-list-text")
    rating_box: Selector = Selector("div", "box-star-detail")
    profile: Selector = Selector("div", "text-body-info-profile")


class PageParser(NamedTuple):
    """The parse function for one page type and the Spark data type of its result."""

    read: Callable[[HtmlPage, SiteSelectors], Any]
    data_type: str


def _extract_post_texts(page: HtmlPage, layout: SiteSelectors, post: int) -> dict:
    return {
        "message": page.shown_text(page.first(layout.message, post)),
        "preview": page.shown_text(page.first(layout.preview, post)),
        "story": page.shown_text(page.first(layout.story, post)),
    }


def _article(page: HtmlPage, layout: SiteSelectors, article: int) -> dict:
    poster, original_poster = [*page.all(layout.name_box, article), None, None][:2]
    link = page.first(layout.post_link, article)
    return {
        "author": page.shown_text(page.first(layout.author_link, poster)),
        "shared_author": page.shown_text(original_poster),
        "date_label": page.attribute(link, "aria-label"),
        "post_link": page.attribute(link, "href"),
        "post_id": page.attribute(article, "aria-describedby"),
        **_extract_post_texts(page, layout, article),
    }


def _parse_feed(page: HtmlPage, layout: SiteSelectors) -> list[dict]:
    return [_article(page, layout, article) for article in page.all(layout.article)]


def _parse_permalink(page: HtmlPage, layout: SiteSelectors) -> dict | None:
    dialog = page.first(layout.dialog)
    if dialog is None:
        return None
    image_urls = [
        page.attribute(image, "src") for image in page.all(layout.image, dialog)
    ]
    return {"sources": image_urls, **_extract_post_texts(page, layout, dialog)}


def _search(page: HtmlPage, layout: SiteSelectors) -> dict:
    card_links = [page.first(layout.card_link, card) for card in page.all(layout.card)]
    last_link = max(page.all(layout.pager_link, page.first(layout.pager)), default=None)
    return {
        "links": [page.attribute(link, "href") for link in card_links],
        "next_text": page.text(last_link),
        "next_url": page.attribute(last_link, "href"),
    }


def _parse_detail(page: HtmlPage, layout: SiteSelectors) -> dict | None:
    listing = page.first(layout.listing)
    if listing is None:
        return None
    row = page.first(layout.property_row, listing)
    cells = [
        page.first(layout.property_text, box)
        for box in page.all(layout.property_box, row)
    ]
    return {
        "title": page.text(page.first(layout.title, listing)),
        "owner": page.text(page.first(layout.owner, listing)),
        "content": page.text(page.first(layout.description, listing)),
        "condo_name": page.text(page.first(layout.condo_name, listing)),
        "price_text": page.text(
            page.first(layout.price, page.first(layout.price_box, listing))
        ),
        "properties": None if row is None else [page.text(cell) for cell in cells],
        "onclick": page.attribute(page.first(layout.rating_box), "onclick"),
    }


def _parse_profile(page: HtmlPage, layout: SiteSelectors) -> str | None:
    return page.text(page.first(layout.profile))


_POST_TEXT_FIELDS = "message string, preview string, story string"

PAGE_PARSERS = {
    "feed": PageParser(
        _parse_feed,
        "array<struct<author string, shared_author string, date_label string, "
        f"post_link string, post_id string, {_POST_TEXT_FIELDS}>>",
    ),
    "permalink": PageParser(
        _parse_permalink, f"struct<sources array<string>, {_POST_TEXT_FIELDS}>"
    ),
    "search": PageParser(
        _search, "struct<links array<string>, next_text string, next_url string>"
    ),
    "detail": PageParser(
        _parse_detail,
        "struct<title string, owner string, content string, condo_name string, "
        "price_text string, properties array<string>, onclick string>",
    ),
    "profile": PageParser(_parse_profile, "string"),
}


def read_page(kind: str, html: str | None, layout: SiteSelectors) -> dict:
    """Parse a page into raw values keyed by ``kind``. Return ``{}`` for an empty page or unknown kind."""
    if not html or kind not in PAGE_PARSERS:
        return {}
    return {kind: PAGE_PARSERS[kind].read(HtmlPage(html), layout)}
