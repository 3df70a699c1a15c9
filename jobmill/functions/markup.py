"""Extract links and result cards from HTML, which requires structural parsing that built-in functions lack.

Both extractors run as Arrow UDFs over batches of pages. This module is pickled by value, so executors do not
need the library installed.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from jobmill.functions.text import WHITE_SPACE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches the rest of a tag after its name. A `>` inside a quoted value does not end the tag.
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_TOKEN = re.compile(
    rf"""
      <!--(?:-?>|.*?(?:--!?>|\Z))                               # a comment
    | <(script|style|title|textarea)(?=[\s/>])({_TAG_REST})     # an element that holds no markup,
      (?<!/)>(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)                 # with all that it holds
    | <(/?)([a-z][^\s/>]*+)({_TAG_REST})>                       # a start or end tag
    | </?[a-z].*                                                # a tag that is cut off
    | <(?:[!?]|/(?=.))[^>]*+>?                                  # a declaration
    | (.[^<]*+)                                                 # text
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CHARACTER_REFERENCE = re.compile(
    r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z0-9]+[;=]?))"
)
_CLASS_NAME = re.compile(r"\S+", re.ASCII)
# Matches a root-relative path that URL resolution would leave unchanged.
_PLAIN_PATH = re.compile(r"(?:/[\w%~-][\w%~.-]*+)++/?(?:\?[\w%~.=&+-]++)?", re.ASCII)
_SPACE_RUN = re.compile(f"[{WHITE_SPACE}]+")
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FOREIGN_ROOTS = ("svg", "math")
_CARD_FIELDS = ("title", "company", "place", "url")


def tokens(html: str) -> Iterator[tuple[bool, str, str, str]]:
    """Tokenize HTML, yielding ``(is_closing, name, attribute_text, "")`` for tags and ``(False, "", "", text)`` for text.

    Comments, scripts and styles are skipped. Void elements, and self-closing elements inside ``svg`` or
    ``math``, are immediately followed by a synthetic end tag.
    """
    foreign_depth = 0
    for (
        raw_tag,
        raw_attr_text,
        raw_text,
        is_closing,
        tag,
        attr_text,
        text,
    ) in _TOKEN.findall(html):
        if text:
            yield False, "", "", text
        elif tag := tag.lower():
            if tag in _FOREIGN_ROOTS and not attr_text.endswith("/"):
                foreign_depth = max(foreign_depth + (-1 if is_closing else 1), 0)
            yield bool(is_closing), tag, attr_text, ""
            if (
                tag in _VOID_ELEMENTS
                or (foreign_depth or tag in _FOREIGN_ROOTS)
                and attr_text.endswith("/")
            ):
                yield True, tag, "", ""
        elif (tag := raw_tag.lower()) in ("title", "textarea"):
            yield False, tag, raw_attr_text, ""
            yield False, "", "", raw_text
            yield True, tag, "", ""


def decode_references(text: str) -> str:
    """Decode the HTML character references in ``text``."""
    try:
        return unescape(text)
    except ValueError:
        # A numeric reference with thousands of digits exceeds Python's integer conversion limit.
        return text


def _decode_attribute_reference(code: re.Match) -> str:
    """Decode a reference in an attribute. Named references must match exactly, so ``&copy=1`` stays a parameter."""
    return (
        decode_references(code[0]) if code[1] is None or code[1] in html5 else code[0]
    )


def parse_attributes(text: str) -> dict[str, str]:
    """Parse the attributes of a start tag, keeping the first value for duplicate names."""
    attributes: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(text):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(
            name.lower(),
            (
                _CHARACTER_REFERENCE.sub(_decode_attribute_reference, value)
                if "&" in value
                else value
            ),
        )
    return attributes


def link_targets(page: Column, relation: str) -> Column:
    """Return the non-empty ``href`` of every ``<link>`` element with the given ``rel``, in document order."""

    def extract_hrefs(html: str | None) -> list[str]:
        links = (
            parse_attributes(attr_text)
            for is_closing, tag, attr_text, _ in tokens(html or "")
            if tag == "link" and not is_closing
        )
        return [
            link["href"]
            for link in links
            if link.get("rel") == relation and link.get("href")
        ]

    @arrow_udf("array<string>")
    def find_links(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract_hrefs, pages.to_pylist()), pa.list_(pa.string()))

    return find_links(make_valid_utf8(page))


@dataclass(frozen=True)
class Selector:
    """Match criteria for an element. Unset fields are ignored; ``attribute`` without ``value`` checks for presence."""

    tag: str | None = None
    css_class: str | None = None
    attribute: str | None = None
    value: str | None = None

    def matches(self, tag: str, classes: list[str], attributes: dict[str, str]) -> bool:
        """Return whether an element matches all criteria."""
        return (
            self.tag in (None, tag)
            and (self.css_class is None or self.css_class in classes)
            and (self.attribute is None or self.attribute in attributes)
            and (self.value is None or attributes.get(self.attribute) == self.value)
        )


@dataclass(frozen=True)
class CardLayout:
    """Selectors for a site's result cards and their fields. Each tuple lists alternative selectors."""

    base_url: str
    card: tuple[Selector, ...]
    title: tuple[Selector, ...]
    company: tuple[Selector, ...]
    place: tuple[Selector, ...]
    url: tuple[Selector, ...]


@dataclass(slots=True)
class _Element:
    """A card or field element, with its number of enclosing cards and its index range in the page's text nodes."""

    href: str
    cards_around: int
    text_start: int
    text_end: int | None = None
    text: str | None = None

    def supply(self, field: str, open_cards: list[dict[str, "_Element"]]) -> None:
        """Assign this element to ``field`` on open cards that lack it. If a card has it, so do all enclosing cards."""
        for card in reversed(open_cards):
            if field in card:
                break
            card[field] = self


class _CardParser:
    """Parses result cards from HTML. An instance can be reused across pages."""

    def __init__(self, layout: CardLayout):
        self._layout = layout
        self._by_class: dict[str | None, list[tuple[str, Selector]]] = {}
        for role in ("card", *_CARD_FIELDS):
            for selector in getattr(layout, role):
                self._by_class.setdefault(selector.css_class, []).append(
                    (role, selector)
                )
        self._origin = self._resolved("/").removesuffix("/")
        # Cache role lookups, since generated pages repeat the same few start tags.
        self._roles = lru_cache(maxsize=4096)(self._find_roles)

    def _find_roles(
        self, tag: str, attr_text: str
    ) -> tuple[bool, set[str], str] | None:
        """Return ``(is_card, matched_fields, href)`` for a start tag, or ``None`` if no selector matches."""
        attributes = parse_attributes(attr_text)
        classes = _CLASS_NAME.findall(attributes.get("class", ""))
        roles = {
            role
            for class_name in {None, *classes}
            for role, selector in self._by_class.get(class_name, ())
            if selector.matches(tag, classes, attributes)
        }
        return (
            ("card" in roles, roles - {"card"}, attributes.get("href", ""))
            if roles
            else None
        )

    def _collect(self, html: str) -> tuple[list[dict[str, _Element]], list[str]]:
        """Return each card's first matching descendant per field, and all text nodes on the page."""
        cards, open_cards, text_nodes = [], [], []
        stack, open_tag_counts = [], {}
        for is_closing, tag, attr_text, text in tokens(html):
            if text:
                text_nodes.append(text)
            elif is_closing:
                # An end tag implicitly closes any unclosed descendants; unmatched end tags are ignored.
                while open_tag_counts.get(tag):
                    closed_tag, element = stack.pop()
                    open_tag_counts[closed_tag] -= 1
                    if element:
                        element.text_end = len(text_nodes)
                        del open_cards[element.cards_around :]
                    if closed_tag == tag:
                        break
            elif tag:
                element = None
                if roles := self._roles(tag, attr_text):
                    is_card, fields, href = roles
                    element = _Element(href, len(open_cards), len(text_nodes))
                    for field in fields:
                        element.supply(field, open_cards)
                    if is_card:
                        cards.append({})
                        open_cards.append(cards[-1])
                stack.append((tag, element))
                open_tag_counts[tag] = open_tag_counts.get(tag, 0) + 1
        return cards, text_nodes

    def _resolved(self, href: str) -> str:
        try:
            return urljoin(self._layout.base_url, href.strip(" \t\n\f\r"))
        except ValueError:
            return href

    def _absolute(self, href: str) -> str:
        path = href.removeprefix(self._origin)
        return (
            self._origin + path if _PLAIN_PATH.fullmatch(path) else self._resolved(href)
        )

    def read(self, html: str | None) -> Iterator[tuple[str | None, ...]]:
        """Yield ``(title, company, place, url)`` for each card that has a title and a link."""
        cards, text_nodes = self._collect(html or "")

        def get_text(element: _Element | None) -> str | None:
            if element and element.text is None:
                fragments = text_nodes[element.text_start : element.text_end]
                element.text = _SPACE_RUN.sub(
                    " ", "".join(map(decode_references, fragments))
                ).strip(" ")
            return element and element.text or None

        for card in cards:
            if (
                "url" in card
                and card["url"].href
                and (title := get_text(card.get("title")))
            ):
                yield title, get_text(card.get("company")), get_text(
                    card.get("place")
                ), self._absolute(card["url"].href)


def result_cards(page: Column, layout: CardLayout) -> Column:
    """Extract the cards that have a title and a link as (title, company, place, url) structs, in start-tag order."""
    card_type = pa.struct([(field, pa.string()) for field in _CARD_FIELDS])

    @arrow_udf(
        "array<struct<title: string, company: string, place: string, url: string>>"
    )
    def find_cards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = _CardParser(layout)
        for pages in batches:
            yield pa.array(
                [list(parser.read(html)) for html in pages.to_pylist()],
                pa.list_(card_type),
            )

    return find_cards(make_valid_utf8(page))
