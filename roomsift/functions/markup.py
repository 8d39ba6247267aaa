"""Lenient HTML parser for selecting elements from a stored page. Runs on executors.

Stored pages are truncated and badly nested, so Spark's XML functions reject them. A single regex
tokenizes the page and no DOM tree is built: an element is identified by the index of its start
tag, and its descendants are the indices between its start and end.
"""

import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from html.entities import html5
from typing import NamedTuple

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
LINE_ENDING_TAGS = frozenset({"div", "p"})

_SPACE = r"\t\n\r\f "
_TAG_BODY = rf"""(?:[^>=]++|=[{_SPACE}]*+(?:"[^"]*+"?|'[^']*+'?|[^{_SPACE}>]*+))*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style)(?=[{_SPACE}/>]){_TAG_BODY}.*?(?:</\1(?=[{_SPACE}/>])[^>]*+>?|\Z)
      | (/?[a-z][^{_SPACE}/>]*+)({_TAG_BODY})>
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | /?[a-z].*
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    rf"""([^{_SPACE}/=]++)(?:[{_SPACE}]*+=[{_SPACE}]*+(?:"([^"]*)"|'([^']*)'|([^{_SPACE}]*)))?"""
)
_ENTITY = re.compile(r"&#?\w+[;=]?", re.ASCII)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def unescape(text: str) -> str:
    """Decode HTML entities, truncating decimal ones to eight significant digits.

    Eight digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
    """
    return (
        html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text
    )


class Selector(NamedTuple):
    """Matches elements by tag and, optionally, required ``classes``, attribute value and ``href`` substring."""

    tag: str
    classes: str = ""
    attribute: tuple[str, str] | None = None
    href_part: str = ""

    @property
    def clue(self) -> str:
        """Prefilter substring that a matching start tag must contain, unless it is entity-encoded."""
        return self.attribute[1] if self.attribute else self.classes.rpartition(" ")[2]

    def accepts(self, attributes: dict[str, str]) -> bool:
        """Check whether an element's attributes match. The caller is responsible for checking the tag."""
        return (
            (
                not self.attribute
                or attributes.get(self.attribute[0]) == self.attribute[1]
            )
            and self.href_part in attributes.get("href", "")
            and set(self.classes.split()) <= set(attributes.get("class", "").split())
        )


class HtmlPage:
    """A parsed HTML page. ``None`` represents a missing element, and searching it returns no matches.

    Comments, scripts and styles are skipped. An unclosed element ends with its parent or at the
    end of the page, and unmatched end tags are ignored.
    """

    ROOT = -1

    def __init__(self, html: str) -> None:
        tokens = _MARKUP.split(html)
        tags = tokens[2::4]
        self._bodies = tokens[3::4]
        self._texts = tokens[4::4]
        self._starts: dict[str, list[int]] = defaultdict(list)
        self._ends: dict[int, int] = {}
        self._line_feeds = [""] * len(tags)
        self._matches: dict[Selector, list[int]] = {}
        self._pair_tags(tags)

    def _pair_tags(self, tags: list[str | None]) -> None:
        open_tags: list[tuple[str, int]] = []
        depth: dict[str, int] = defaultdict(int)
        for index, raw_tag in enumerate(tags):
            if raw_tag is None:
                continue
            tag = raw_tag.lower()
            if tag[0] == "/":
                tag = tag[1:]
            else:
                self._starts[tag].append(index)
                open_tags.append((tag, index))
                depth[tag] += 1
                if tag not in VOID_TAGS and not _is_self_closing(self._bodies[index]):
                    continue
            while depth[tag]:
                inner_tag, start = open_tags.pop()
                depth[inner_tag] -= 1
                self._ends[start] = index
                if inner_tag in LINE_ENDING_TAGS or inner_tag == "br":
                    self._line_feeds[index] += "\n"
                if inner_tag == tag:
                    break

    def all(self, selector: Selector, parent: int | None = ROOT) -> list[int]:
        """Return the matching descendants of ``parent`` in document order."""
        if parent is None:
            return []
        if selector not in self._matches:
            required_text = selector.clue
            bodies = self._bodies
            self._matches[selector] = [
                start
                for start in self._starts[selector.tag]
                if (required_text in bodies[start] or "&" in bodies[start])
                and selector.accepts(_parse_attributes(bodies[start]))
            ]
        matches = self._matches[selector]
        return matches[
            bisect_right(matches, parent) : bisect_left(matches, self._end(parent))
        ]

    def first(self, selector: Selector, parent: int | None = ROOT) -> int | None:
        """Return the first matching descendant of ``parent``, or ``None``."""
        return next(iter(self.all(selector, parent)), None)

    def attribute(self, element: int | None, name: str) -> str | None:
        """Return the decoded value of an attribute."""
        return (
            None
            if element is None
            else _parse_attributes(self._bodies[element]).get(name)
        )

    def text(self, element: int | None) -> str | None:
        """Return all text inside an element, decoded and untrimmed."""
        if element is None:
            return None
        return "".join(map(unescape, self._texts[element : self._end(element)]))

    def shown_text(self, element: int | None) -> str | None:
        """Return the rendered text, with a newline for each ``<br>`` and after each nested block element."""
        if element is None:
            return None
        indices = range(element, self._end(element))
        fragments = [
            self._line_feeds[index] + unescape(self._texts[index]) for index in indices
        ]
        return "".join(fragments).rstrip("\n")

    def _end(self, element: int) -> int:
        return self._ends.get(element, len(self._texts))


def _is_self_closing(tag_body: str) -> bool:
    """Check whether a start tag ends in a slash that is not part of an unquoted attribute value."""
    return tag_body.endswith("/") and _ATTRIBUTE.sub(" ", tag_body).endswith("/")


def _parse_attributes(tag_body: str) -> dict[str, str]:
    """Parse a start tag's attributes, keeping the first value for duplicate names."""
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE.findall(tag_body)
    ):
        value = double_quoted or single_quoted or unquoted
        attributes[name.lower()] = (
            _ENTITY.sub(_decode_entity, value) if "&" in value else value
        )
    return attributes


def _decode_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute value, preserving query parameters such as ``&copy=1``."""
    text = entity[0]
    return unescape(text) if text[1] == "#" or text[1:] in html5 else text
