"""Parse an HTML page into leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Inside a paragraph, any other tag (custom elements, formulas, etc.) is treated as inline.
_BREAKING_TAGS = frozenset(
    "address article aside blockquote button center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as page text.
NON_RENDERED_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
_NESTING_TAGS = frozenset(("svg", "template"))
# Maps an open tag to the start tags that implicitly close it. Any block-level tag closes ``p``.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "head": {"body"},
}

# Keywords in tags, roles, class names and ids that commonly identify each page region.
REGION_WORDS = {
    "main": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toc",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "side": "aside complementary popular rail recommended related share side sidebar social widget",
    "notice": "alert alertdialog consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads advert advertisement advertising promo sponsor sponsored",
    "form": "button form label login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply respond responses thread",
    "byline": "author byline dateline meta",
}
_REGION_BY_WORD = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Ambiguous keywords that can also name an article section, as in "discussion" or "related-work".
TOPIC_WORDS = frozenset(
    "consent discussion legal popular recommended related responses search side social".split()
)
# A keyword matches as a whole word, or in a compound with another keyword or a layout term. So
# "commentlist" matches the comments region, while "commentary" and "research" match nothing.
_PAGE_PARTS = (
    "area bar block box container list page section site top wrap wrapper".split()
)
_PART = "|".join(sorted([*_REGION_BY_WORD, *_PAGE_PARTS], key=len, reverse=True))
_COMPOUND = re.compile(rf"({_PART})({_PART})?")
# Modifier names such as "has-sidebar" do not describe the element's own region.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
# An inline element in one of these regions becomes its own block, separate from surrounding text.
_INLINE_REGIONS = frozenset(("advert", "hidden", "notice"))


def _extract_region_words(attributes: dict[str, str]) -> set[str]:
    """Return the region keywords found in an element's class, id and role."""
    names = _MODIFIER.sub(
        "", " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    )
    matches = (
        _COMPOUND.fullmatch(token.lower())
        for token in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)
    )
    return {
        word
        for match in matches
        if match
        for word in match.groups()
        if word in _REGION_BY_WORD
    }


def _classify_regions(words: set[str], attributes: dict[str, str]) -> frozenset[str]:
    is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
        attributes.get("style", "")
    )
    return frozenset(
        [*map(_REGION_BY_WORD.get, words), *(["hidden"] if is_hidden else [])]
    )


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element or inline region, spanning the block indices ``[first, end)``."""

    tag: str
    parent: "Element | None"
    regions: frozenset[str]
    first: int
    classes: str = ""
    end: int = 0
    # True if ``TOPIC_WORDS`` matches are the only evidence that this is not main content.
    names_topic: bool = False

    def __len__(self) -> int:
        return self.end - self.first

    def __contains__(self, block_index: int | None) -> bool:
        return block_index is not None and self.first <= block_index < self.end


@dataclass(slots=True)
class Block:
    text: str
    linked_chars: int
    element: Element
    # Training label: labelled pages mark their main text with the ``data-content`` attribute.
    marked: bool

    @property
    def plain_chars(self) -> int:
        return max(len(self.text) - self.linked_chars, 0)


@dataclass(slots=True)
class _InlineRegion:
    """Parser state for an open inline region.

    ``interrupted`` saves the enclosing block's text buffer and link character count.
    ``namesakes`` counts the open nested elements with the same tag.
    """

    element: Element
    interrupted: tuple[list[str], int]
    namesakes: int = 0


class Page(HTMLParser):
    """Non-recursive HTML parser that accepts any text and tolerates unclosed or unmatched tags."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", None, frozenset(), 0)]
        self._open = [(self.elements[0], False)]
        self._open_tags = Counter()
        self._unshown: list[str] = []
        self._inset: _InlineRegion | None = None
        self._parts = []
        self._linked_chars = 0
        self._link_depth = 0
        # The standard parser takes quadratic time on unterminated tags, so strip them first.
        markup, bracket, tail = html.rpartition(">")
        self.feed(
            markup + bracket + re.split(r"<[A-Za-z/!?]", tail, maxsplit=1)[0] + " "
        )
        while self._open:
            self._close()

    def parse_html_declaration(self, start: int) -> int:
        """Skip ``<!...>`` as browsers do; the inherited method raises on unknown sections."""
        return self.rawdata.find(">", start) + 1 or -1

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(text, self._linked_chars, *self._open[-1]))
            self._parts, self._linked_chars = [], 0

    def _close(self) -> str:
        self._end_block()
        element, _ = self._open.pop()
        element.end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        if self._inset and element is self._inset.element:
            self._parts, self._linked_chars, self._inset = (
                *self._inset.interrupted,
                None,
            )
        return element.tag

    def _enter(self, element: Element, is_marked: bool) -> None:
        self.elements.append(element)
        self._open.append((element, is_marked))
        self._open_tags[element.tag] += 1

    def _start_inline(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes else 0
        elif tag == "br":
            self._parts.append(" ")
        if self._inset:
            self._inset.namesakes += tag == self._inset.element.tag
        elif tag not in VOID_TAGS and attributes.keys() & {
            "class",
            "hidden",
            "id",
            "role",
            "style",
        }:
            regions = (
                _classify_regions(
                    _extract_region_words(attributes) - TOPIC_WORDS, attributes
                )
                & _INLINE_REGIONS
            )
            if regions:
                element = Element(tag, self._open[-1][0], regions, len(self.blocks))
                self._inset = _InlineRegion(element, (self._parts, self._linked_chars))
                self._parts, self._linked_chars = [], 0
                self._enter(element, "data-content" in attributes)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unshown or tag in NON_RENDERED_TAGS:
            if not self._unshown or (tag == self._unshown[0] and tag in _NESTING_TAGS):
                self._unshown.append(tag)
            return
        attributes = {name: value or "" for name, value in attrs}
        current = self._open[-1][0]
        enclosing = (
            current.parent
            if self._inset and current is self._inset.element
            else current
        )
        if tag in INLINE_TAGS or (enclosing.tag == "p" and tag not in _BREAKING_TAGS):
            self._start_inline(tag, attributes)
            return
        if enclosing is not current and (
            enclosing.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(enclosing.tag, ())
        ):
            self._close()
        self._end_block()
        if tag in VOID_TAGS:
            return
        while (
            open_tag := self._open[-1][0].tag
        ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
            self._close()
        parent, is_marked = self._open[-1]
        if tag in ("html", "body"):
            self._enter(Element(tag, parent, frozenset(), len(self.blocks)), is_marked)
            return
        words = (_extract_region_words(attributes) if attributes else set()) | (
            {tag} & _REGION_BY_WORD.keys()
        )
        element = Element(
            tag, parent, _classify_regions(words, attributes), len(self.blocks)
        )
        element.classes = attributes.get("class", "")
        if words & TOPIC_WORDS:
            element.names_topic = _classify_regions(
                words - TOPIC_WORDS, attributes
            ) <= {"main"}
        self._enter(element, is_marked or "data-content" in attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown:
            if tag == self._unshown[-1]:
                self._unshown.pop()
            return
        if tag == "a":
            self._link_depth = 0
        if self._inset and self._inset.namesakes and tag == self._inset.element.tag:
            self._inset.namesakes -= 1
        elif self._open_tags[tag] or tag == "p":
            self._end_block()
            while self._open_tags[tag] and self._close() != tag:
                pass
            if self._link_depth > len(self._open):
                self._link_depth = 0

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._parts.append(data)
            self._linked_chars += len(data) if self._link_depth else 0
