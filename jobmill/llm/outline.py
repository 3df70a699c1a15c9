"""Parse a web page into text blocks and the hashed DOM subtrees that contain them."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import xxhash

from jobmill.functions.markup import decode_references, parse_attributes, tokens

ARTICLE = "article"
MAIN = "main"
HIDDEN = "hidden"
# Confidence levels that an element is boilerplate, based on its markup.
SUSPECT, LIKELY, CERTAIN = 1, 2, 3

# HTML tags by category: containers, headings, block-level elements, hidden elements and boilerplate.
CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup html main "
    "menu nav ol section table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "blockquote caption dd dt figcaption hr legend li p pre summary".split()
    )
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that indicate user comments, ads, other boilerplate, or just layout.
_COMMENT_WORDS = frozenset("comment comments replies".split())
_ADVERT_WORDS = frozenset("ad ads advert advertisement".split())
_BOILERPLATE_WORDS = (
    _COMMENT_WORDS
    | _ADVERT_WORDS
    | frozenset(
        "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer masthead "
        "menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social sponsor "
        "sponsored subscribe widget".split()
    )
)
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons container inline item left links list panel posts right section signup site "
    "slot top unit wrap wrapper".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _get_role(tag: str, attributes: dict[str, str]) -> str | None:
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return HIDDEN
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    return MAIN if "main" in (tag, attributes.get("role")) else None


def _boilerplate_confidence(
    tag: str, attributes: dict[str, str], in_content: bool
) -> int:
    """Return the confidence that a block is boilerplate: ``top-ad`` is unambiguous, while ``market-share`` is not.

    Headings and sections are often named after their topic, and a header inside the content is part of that content.
    """
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_content:
        return CERTAIN
    if tag == "form":
        return LIKELY
    if not attributes or tag in HEADING_TAGS or tag in ("html", "body"):
        return 0
    identifiers = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    word_sets = [
        set(map(str.lower, _NAME_WORD.findall(identifier)))
        for identifier in identifiers
    ]

    def matches_only(keywords: frozenset[str]) -> bool:
        return any(
            words & keywords and words - _LAYOUT_WORDS <= keywords
            for words in word_sets
        )

    if matches_only(_COMMENT_WORDS):
        return CERTAIN
    is_site_header = not in_content and any(
        words - {"site", "top"} == {"header"} for words in word_sets
    )
    if is_site_header or matches_only(
        _ADVERT_WORDS if tag == "section" else _BOILERPLATE_WORDS
    ):
        return LIKELY
    return (
        SUSPECT
        if tag not in ("article", "main")
        and any(words & _BOILERPLATE_WORDS for words in word_sets)
        else 0
    )


@dataclass(slots=True, eq=False)
class Subtree:
    """A block-level element, with the range of text blocks it contains and a hash of its tags and text."""

    tag: str
    start: int
    parent: "Subtree | None" = None
    role: str | None = None
    frame: int = 0
    end: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


def with_ancestors(subtrees: Iterable[Subtree]) -> set[Subtree]:
    """Return the given subtrees and all their ancestors."""
    result = set()
    for subtree in subtrees:
        while subtree and subtree not in result:
            result.add(subtree)
            subtree = subtree.parent
    return result


class Outline:
    """A parsed page: text ``blocks``, ``linked`` flags for blocks that are mostly links, and ``subtrees`` in post-order."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.linked: list[bool] = []
        self.subtrees: list[Subtree] = []
        self._innermost = Subtree("", 0)
        self._path: list[tuple[str, str | None]] = []
        self._open_tags = Counter()
        self._open_roles = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._article_has_body = False
        for is_end_tag, tag, attribute_text, text in tokens(
            html.removeprefix("\ufeff")
        ):
            if is_end_tag:
                self._close(tag)
            elif tag:
                self._start(
                    tag,
                    (
                        parse_attributes(attribute_text)
                        if attribute_text and tag != "a"
                        else {}
                    ),
                )
            elif not self._open_roles[HIDDEN]:
                self._texts.append(decode_references(text))
                if self._open_tags["a"]:
                    self._link_chars += len(self._texts[-1].strip())
        while self._path:
            self._pop()
        self._end_block()

    def with_descendants(self, subtrees: Iterable[Subtree]) -> set[Subtree]:
        """Return the given subtrees and all their descendants."""
        result = set(subtrees)
        for subtree in reversed(self.subtrees):
            if subtree.parent in result:
                result.add(subtree)
        return result

    def _end_block(self) -> None:
        if self._texts:
            if block := " ".join("".join(self._texts).split()):
                self.blocks.append(block)
                self.linked.append(2 * self._link_chars > len(block))
                self._innermost.content.append(block)
                if (
                    self._innermost.tag not in HEADING_TAGS
                    and not self._open_tags["header"]
                ):
                    self._article_has_body = True
            self._texts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        role = _get_role(tag, attributes)
        if tag == "br":
            self._texts.append(" ")
        elif tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self._innermost.tag == "p" or self._innermost.tag in tags_to_close:
                self._close(self._innermost.tag)
            self._end_block()
            confidence = _boilerplate_confidence(
                tag,
                attributes,
                bool(self._open_roles[ARTICLE] or self._open_roles[MAIN]),
            )
            if tag == "article" and not self._open_tags[tag]:
                self._article_has_body = False
            elif tag == "article" and self._article_has_body:
                # By HTML convention, a nested article is a comment on the outer article.
                confidence = CERTAIN
            self._innermost = Subtree(
                tag, len(self.blocks), self._innermost, role, confidence
            )
        self._path.append((tag, role))
        self._open_tags[tag] += 1
        self._open_roles[role] += 1

    def _close(self, tag: str) -> None:
        """Close an element and any unclosed elements inside it. Unmatched end tags are ignored."""
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._pop()

    def _pop(self) -> None:
        tag, role = self._path.pop()
        self._open_tags[tag] -= 1
        self._open_roles[role] -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
            subtree, self._innermost = self._innermost, self._innermost.parent
            if subtree.content:
                subtree.end = len(self.blocks)
                subtree.digest = xxhash.xxh3_64_intdigest(
                    "\n".join([tag, *subtree.content]).encode()
                )
                self._innermost.content.append(f"\t{subtree.digest:x}")
                self.subtrees.append(subtree)
