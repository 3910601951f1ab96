"""Parse a web page into text blocks, each with a word count, link density and zone."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Inline elements do not split a text block, void elements have no end tag, and invisible elements' text is skipped.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
# Elements whose end tag may be omitted before a sibling with the same tag.
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li p td th".split())
# Tags and class, id or role keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright footer gdpr header login masthead menu meta modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
MAIN_KEYWORDS = frozenset("content main".split())
HEADING_TAGS = {f"h{level}": level for level in range(1, 7)}
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+")
# Eight digits already exceed the Unicode range, and thousands exceed Python's integer conversion limit.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """A block's page region as inferred from the markup, from least to most likely to be main content."""

    FRAME = -2
    BESIDE_ARTICLE = -1
    UNMARKED = 0
    ARTICLE = 1


class ContentHint(IntEnum):
    """How strongly the markup suggests that an element contains the article."""

    NONE = 0
    MAIN_AREA = 1
    NAME = 2
    ELEMENT = 3


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    words: int
    link_density: float
    heading: bool
    zone: int


class _Element(NamedTuple):
    """An open element and the state inherited by the text inside it."""

    tag: str = ""
    unseen: bool = False
    linked: bool = False
    heading: int = 0
    # Id of the innermost enclosing boilerplate element, or 0 outside boilerplate.
    frame: int = 0
    claim: ContentHint = ContentHint.NONE
    # Whether this element is inside an article that is itself outside boilerplate.
    in_article: bool = False


class _RawBlock(NamedTuple):
    text: str
    words: int
    link_density: float
    holder: _Element


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible, non-empty blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Some HTMLParser versions raise on marked sections, which browsers treat as comments. Flush with a
    # newline instead of calling close(), which would emit a truncated trailing tag as text.
    parser.feed(
        OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html).replace("<![", "<! [") + "\n"
    )
    parser.end_block()
    non_boilerplate_ids = (0, _find_page_wrapper(parser.blocks))
    body_elements = [
        block.holder
        for block in parser.blocks
        if block.holder.frame in non_boilerplate_ids and not block.holder.heading
    ]
    strongest_hint = max(
        (element.claim for element in body_elements), default=ContentHint.NONE
    )

    def get_zone(element: _Element) -> Zone:
        if element.frame not in non_boilerplate_ids:
            return Zone.FRAME
        if element.claim and (element.claim >= strongest_hint or element.heading == 1):
            return Zone.ARTICLE
        return Zone.BESIDE_ARTICLE if strongest_hint else Zone.UNMARKED

    return [
        Block(*fields, element.heading > 0, int(get_zone(element)))
        for *fields, element in parser.blocks
    ]


def _find_page_wrapper(blocks: list[_RawBlock]) -> int:
    """Return the id of a boilerplate element that actually wraps the article (e.g. a page-wide form), or 0.

    The wrapper must have the most non-link words and contain a headline or an article, and the page must
    have no non-link words outside boilerplate.
    """
    non_link_word_counts = Counter()
    for block in blocks:
        non_link_word_counts[block.holder.frame] += block.words * (
            1 - block.link_density
        )
    candidate_id = max(non_link_word_counts, key=non_link_word_counts.get, default=0)
    elements = [block.holder for block in blocks if block.holder.frame == candidate_id]
    has_article = any(
        element.heading == 1 or element.claim == ContentHint.ELEMENT
        for element in elements
    )
    return (
        candidate_id
        if has_article
        and not non_link_word_counts[0]
        and not all(element.heading for element in elements)
        else 0
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_RawBlock] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._numbers = count(1)
        self._pieces: list[str] = []
        self._linked_words, self._holder = 0, _Element()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            if tag not in INVISIBLE_TAGS and not self._open[-1].unseen:
                self.end_block()
            if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
                self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            self._open.append(
                _create_element(self._open[-1], tag, dict(attrs), next(self._numbers))
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and not self._open[-1].unseen:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            self._linked_words += len(data.split()) if element.linked else 0
            self._holder = self._holder if data.isspace() else element

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            link_density = min(self._linked_words / len(words), 1.0)
            self.blocks.append(
                _RawBlock(" ".join(words), len(words), link_density, self._holder)
            )
        self._pieces, self._linked_words = [], 0


def _create_element(
    parent: _Element, tag: str, attributes: dict[str, str | None], element_id: int
) -> _Element:
    tokens: set[str] = set()
    if attributes and tag not in INLINE_TAGS and tag not in ("html", "body", "main"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        tokens = {
            token.lower()
            for token in NAME_TOKEN_PATTERN.findall(
                MODIFIER_CLASS_PATTERN.sub("", attribute_text)
            )
        }
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    boilerplate_id = (
        element_id
        if tag in BOILERPLATE_TAGS or not tokens.isdisjoint(BOILERPLATE_KEYWORDS)
        else parent.frame
    )
    # An article's headline counts as content even when nested in a header.
    if tag == "main" or tag == "h1" and parent.in_article:
        boilerplate_id = 0
    content_hint = max(parent.claim, _get_content_hint(tag, tokens))
    return _Element(
        tag,
        unseen=parent.unseen or is_hidden or tag in INVISIBLE_TAGS,
        linked=parent.linked or tag == "a" and "href" in attributes,
        heading=parent.heading if tag in INLINE_TAGS else HEADING_TAGS.get(tag, 0),
        frame=boilerplate_id,
        claim=content_hint,
        in_article=parent.in_article
        or content_hint >= ContentHint.NAME
        and not boilerplate_id,
    )


def _get_content_hint(tag: str, tokens: set[str]) -> ContentHint:
    if tag == "article":
        return ContentHint.ELEMENT
    if not tokens.isdisjoint(ARTICLE_KEYWORDS):
        return ContentHint.NAME
    return (
        ContentHint.MAIN_AREA
        if tag == "main" or not tokens.isdisjoint(MAIN_KEYWORDS)
        else ContentHint.NONE
    )
