"""Unoptimized reference page parsers that build a DOM tree with the standard library's HTML parser."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from roomsift.functions.markup import VOID_TAGS

KINDS = ("feed", "permalink", "search", "detail", "profile")


@dataclass
class Node:
    """An HTML element. A node with no tag is a null object representing a missing element."""

    tag: str | None = None
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def descendants(self) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def all(
        self, tag: str, classes: str = "", href: str = "", **attributes: str
    ) -> list["Node"]:
        return [
            node
            for node in self.descendants()
            if node.tag == tag
            and href in node.attributes.get("href", "")
            and all(
                name in node.attributes.get("class", "").split()
                for name in classes.split()
            )
            and all(
                node.attributes.get(name.replace("_", "-")) == attributes[name]
                for name in attributes
            )
        ]

    def first(self, *selector: str, **attributes: str) -> "Node":
        return [*self.all(*selector, **attributes), Node()][0]

    def text(self, line_separator: str = "") -> str | None:
        if self.tag is None:
            return None
        return "".join(
            (
                child
                if isinstance(child, str)
                else child.text(line_separator) + line_separator * child.ends_line()
            )
            for child in self.children
        )

    def shown_text(self) -> str | None:
        return self.tag and self.text("\n").rstrip("\n")

    def ends_line(self) -> bool:
        return self.tag in ("br", "div", "p")


class TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Node("page")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in reversed(attrs)})
        self.path[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse_tree(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def extract_post_text(post: Node) -> str:
    return (
        post.first("div", data_ad_comet_preview="message").shown_text()
        or post.first("div", data_ad_preview="message").shown_text()
        or post.first("div", data_ad_rendering_role="story_message").shown_text()
        or ""
    )


def extract_articles(html: str | None) -> list[dict]:
    records = []
    for article in parse_tree(html).all("div", role="article"):
        name_nodes = [
            *article.all("div", data_ad_rendering_role="profile_name"),
            Node(),
            Node(),
        ]
        author = name_nodes[0].first("a", href="/groups/", role="link").shown_text()
        link = article.first("a", href="/posts/", role="link")
        records.append(
            {
                "date_label": link.attributes.get("aria-label"),
                "author": "Unknown" if author is None else author,
                "shared_author": name_nodes[1].shown_text(),
                "content": extract_post_text(article),
                "post_link": link.attributes.get("href"),
                "post_id": article.attributes.get("aria-describedby"),
            }
        )
    return records


def permalink(html: str | None) -> dict:
    dialog = parse_tree(html).first("div", role="dialog")
    if dialog.tag is None:
        return {"content": None, "images": None, "error": "no_dialog"}
    image_urls = [image.attributes.get("src", "") for image in dialog.all("img")]
    photo_urls = [
        url for url in image_urls if re.match("(?!.*(emoji|profile))http", url)
    ]
    return {"content": extract_post_text(dialog), "images": photo_urls, "error": None}


def search(html: str | None) -> dict:
    page = parse_tree(html)
    cards = page.all("div", "col-md-3 col-sm-4 col-xs-6 padding_topic margin_top_topic")
    last_link = [Node(), *page.first("ul", "pagination").all("a", "loading_page")][-1]
    return {
        "links": [
            card.first("a", "image-ratio-4-3").attributes.get("href") for card in cards
        ],
        "next_text": last_link.text(),
        "next_url": last_link.attributes.get("href"),
    }


def detail(html: str | None) -> dict:
    page = parse_tree(html)
    listing = page.first("div", "detail-content col-sm-12 main-detail-content")
    row = listing.first("div", "row detail-row")
    property_nodes = row.all("div", "detail-col-property-list")
    return {
        "has_detail": listing.tag is not None,
        "title": listing.first("h1", "font_sarabun show-title").text(),
        "owner": listing.first("label").text(),
        "content": listing.first("p", "wordwrap").text(),
        "condo_name": listing.first("span", "text_project_detail_green").text(),
        "price_text": listing.first("div", "t-24 price-detail mt-0 price_topic")
        .first("b")
        .text(),
        "properties": row.tag
        and [
            node.first("span", "detail-property-list-text").text()
            for node in property_nodes
        ],
        "onclick": listing.tag
        and page.first("div", "box-star-detail").attributes.get("onclick"),
    }


def profile(html: str | None) -> dict:
    return {
        "profile_text": parse_tree(html).first("div", "text-body-info-profile").text()
    }
