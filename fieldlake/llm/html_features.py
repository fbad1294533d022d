"""Extract features for a page's leaf blocks from their ancestors, text and position."""

from collections import Counter
from itertools import accumulate, pairwise

from fieldlake.llm.html_blocks import Block, Element, Page

# Tags that structure text. All other elements are layout containers ("box" in feature names).
_TEXT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th "
    "thead tr ul".split()
)
_CONTENT_TAGS = _TEXT_TAGS | {"article", "main", "section"}
_BOILERPLATE_TAGS = frozenset("aside footer form header nav".split())
_HEADLINE_REGIONS = frozenset(("form", "header", "main"))
_NON_MAIN_REGION_FEATURE = "region=any-but-main"
_SENTENCE_ENDS = '.!?…"”»。'


class _PageOutline:
    """Locates a page's headline, enclosing article (``story``) and main container (``fullest``).

    The main container is the one that directly holds the most non-link text outside boilerplate.
    """

    def __init__(self, page: Page):
        blocks = self.blocks = page.blocks
        self._plain_before = list(
            accumulate((block.plain_chars for block in blocks), initial=0)
        )
        self._chars_before = list(
            accumulate((len(block.text) for block in blocks), initial=0)
        )
        self.headline = self._leading_title(page)

        self.ancestry: dict[Element | None, frozenset[str]] = {None: frozenset()}
        self.box_of: dict[Element, Element] = {}
        for element in page.elements:
            is_container = element.tag not in _TEXT_TAGS or (
                element.tag == "td" and len(element) > 1
            )
            self.box_of[element] = (
                element if is_container else self.box_of[element.parent]
            )
        self._held_directly = Counter()
        for block in blocks:
            self._held_directly[self.box_of[block.element]] += block.plain_chars
        for element in page.elements:
            self.ancestry[element] = self.ancestry[element.parent] | self._own_features(
                element
            )

        content_chars = Counter()
        for block in blocks:
            if _NON_MAIN_REGION_FEATURE not in self.ancestry[block.element]:
                content_chars[self.box_of[block.element]] += block.plain_chars
        self.fullest = max(
            content_chars, key=content_chars.get, default=page.elements[0]
        )
        self.headline = self._own_title(self.headline)
        article = (
            self.fullest
            if self.headline is None
            else blocks[self.headline].element.parent
        )
        min_chars = content_chars.total() / 5
        while (
            article.tag not in ("", "article")
            and self._plain(article.first, article.end) < min_chars
        ):
            article = article.parent
        self.story = article

    def _leading_title(self, page: Page) -> int | None:
        """Find the ``h1`` followed by the most text, preferably outside comments and sidebars."""
        boilerplate_regions = {None: frozenset()}
        for element in page.elements:
            regions = (
                boilerplate_regions[element.parent]
                | element.regions - _HEADLINE_REGIONS
            )
            boilerplate_regions[element] = (
                regions & {"comments"} if "main" in element.regions else regions
            )
        blocks = self.blocks
        candidates = [
            i
            for i, block in enumerate(blocks)
            if block.element.tag == "h1" and self._may_head(i)
        ]
        scores = {
            start: (
                not boilerplate_regions[blocks[start].element],
                self._plain(start, end),
            )
            for start, end in pairwise([*candidates, len(blocks)])
        }
        return max(scores, key=scores.get, default=None)

    def _may_head(self, index: int) -> bool:
        """Check whether a heading is a headline candidate.

        A linked heading is usually the site name, unless it is in the main region or above prose.
        """
        block = self.blocks[index]
        parent = self.blocks[index].element.parent
        is_in_main = any(
            el is not None and "main" in el.regions for el in (parent, parent.parent)
        )
        next_siblings = (
            b for b in self.blocks[index + 1 : index + 3] if b.element.parent is parent
        )
        return (
            bool(block.plain_chars)
            or is_in_main
            or any(b.plain_chars > 100 for b in next_siblings)
        )

    def _own_title(self, title_index: int | None) -> int | None:
        """Return the block index of the headline.

        If ``title_index`` is missing or is just the site name, fall back to the ``h2`` or ``h3``
        at the top of the main container.
        """
        start = self.fullest.first
        candidates = range(max(start - 1, 0), min(start + 1, len(self.blocks)))
        heading_index = next(
            (i for i in candidates if self.blocks[i].element.tag in ("h2", "h3")), None
        )
        if heading_index is None or title_index is None:
            return heading_index if title_index is None else title_index
        ancestor_features = self.ancestry[self.blocks[title_index].element]
        if title_index > heading_index or "in=article" in ancestor_features:
            return title_index
        in_site_header = (
            "region=header" in ancestor_features
            and "region=main" not in ancestor_features
        )
        is_above_menu = any(
            b.linked_chars > b.plain_chars
            for b in self.blocks[title_index:heading_index]
        )
        return heading_index if in_site_header or is_above_menu else title_index

    def _plain(self, start: int, end: int) -> int:
        return self._plain_before[end] - self._plain_before[start]

    def fifths(self, element: Element) -> int:
        """Return the element's share of the page's non-link text as a bucket from 0 to 4."""
        return (
            5 * self._plain(element.first, element.end) // (self._plain_before[-1] + 1)
        )

    def _is_chapter(self, element: Element) -> bool:
        """Check whether an element is a prose section of the article.

        It must be a ``section`` or start with a heading, and hold most of its text directly
        rather than in nested containers.
        """
        if not len(element):
            return False
        has_heading = self.blocks[element.first].element.tag in ("h2", "h3", "h4")
        in_article = "in=article" in self.ancestry[element.parent] or (
            self.headline is not None
            and self.blocks[self.headline].element.parent is element.parent
        )
        total_chars = (
            self._chars_before[element.end] - self._chars_before[element.first]
        )
        is_prose = self._held_directly[element] > 0.8 * total_chars
        return (has_heading or element.tag == "section") and in_article and is_prose

    def _own_features(self, element: Element) -> set[str]:
        # A form or "sidebar layout" that wraps the whole article is not a boilerplate signal.
        wraps_article = self.headline in element and self.fifths(element) >= 3
        regions = element.regions & {"main"} if wraps_article else element.regions
        features = set()
        if element.names_topic and self._is_chapter(element):
            regions, features = regions & {"main"}, {"named-chapter"}
        features |= {f"region={region}" for region in regions}
        if regions - {"main"}:
            features.add(_NON_MAIN_REGION_FEATURE)
        if element.tag in _CONTENT_TAGS or (
            element.tag in _BOILERPLATE_TAGS and not wraps_article
        ):
            features.add(f"in={element.tag}")
        return features

    def kinship(self, container: Element) -> str:
        """Classify a container's DOM relationship to the main container.

        Siblings with the same tag and classes get their own category, because the parts of an
        article tend to share markup.
        """
        main_container = self.fullest
        if container is main_container:
            return "same"
        if container.parent is main_container:
            return "child"
        if container.parent is not main_container.parent:
            return "parent" if main_container.parent is container else "far"
        has_same_markup = (container.tag, container.classes) == (
            main_container.tag,
            main_container.classes,
        )
        return f"twin,{bool(container.classes)}" if has_same_markup else "sibling"


def _extract_features(index: int, block: Block, outline: _PageOutline) -> list[str]:
    element = block.element
    text = block.text
    headline = outline.headline
    container = outline.box_of[element]
    in_article = index in outline.story
    block_type = (
        "title"
        if index == headline
        else "text" if element.tag in _TEXT_TAGS else "bare"
    )
    link_density_bucket = min(3 * block.linked_chars // len(text), 2)
    first_block = outline.blocks[container.first]
    return [
        *outline.ancestry[element],
        f"tag={element.tag}",
        f"length={min(len(text).bit_length(), 10)}",
        f"links={link_density_bucket},{block_type}",
        f"sentence={text[-1] in _SENTENCE_ENDS},{block_type}",
        f"separators={'|' in text or '·' in text},copyright={'©' in text}",
        f"box-share={outline.fifths(container)}",
        f"box-blocks={min(len(container), 4)},{block_type}",
        f"box-opening={first_block.element.tag},{first_block.plain_chars > 0}",
        f"story-is-article={outline.story.tag == 'article'},{in_article}",
        f"place={in_article},{container is outline.story},{outline.kinship(container)}",
        f"story={in_article},{block_type},{link_density_bucket}",
        f"headline={None if headline is None else (index > headline) - (index < headline)}",
    ]


def block_features(page: Page) -> list[list[str]]:
    """Return the names of the active features for each block."""
    outline = _PageOutline(page)
    return [
        _extract_features(index, block, outline)
        for index, block in enumerate(page.blocks)
    ]
