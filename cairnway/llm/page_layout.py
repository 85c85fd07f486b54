"""Heuristics that separate main content from boilerplate using only a single page's markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import takewhile

from xxhash import xxh3_64_intdigest

from cairnway.llm.html_tree import Element, parse_html, extract_text

# Tags, ARIA roles, and words in class or id names that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object search select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright footer header masthead menu modal nav navbar
    navigation newsletter notice notices pager pagination popup promo related replies share
    sharing sidebar social sponsor sponsored subscribe toolbar topbar""".split()
)
# Tags that appear alongside an article but never wrap it, and tags used as layout containers.
_FRAME_TAGS = frozenset("aside footer header nav".split())
_CONTAINER_TAGS = frozenset(
    ["", *"center div form main section table tbody td tr".split()]
)
# Words after which the rest of a name describes the page, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ARTICLE_HEADER = re.compile("(article|entry|post|story)[-_]*header", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MIN_MENU_LINKS = 3
_MIN_MENU_LINK_DENSITY = 0.8


class Page:
    """A parsed HTML page whose ``elements`` are classified as boilerplate or article content."""

    def __init__(self, markup: str):
        root, *descendants = parse_html(markup)
        self.elements = [root, *(element for element in descendants if element.n_chars)]
        self._furniture = self.within(self._marked_furniture())
        articles = self._outermost("article")
        with_headline = self._around(
            {e for e in self.elements if e.tag == "h1"} - self._furniture
        )
        self._articles = [
            article for article in articles if article in with_headline
        ] or articles
        if not articles:
            self._furniture |= self.within(set(filter(_is_menu, self.elements)))

    def blocks(self) -> Iterator[Element]:
        """Yield block elements as template candidates. Inline ones, like ``<b>``, are excluded."""
        return (element for element in self.elements[1:] if element.is_block)

    def prose(self) -> set[Element]:
        """Return the article's body text elements and their ancestors, without embedded widgets."""
        regions = self._articles or [self._densest(self.elements, self._furniture)]
        styles = {
            e: _tag_and_class(e)
            for e in self.elements
            if e.tag == "div" and e.attributes
        }
        regions = {
            *regions,
            *(e for e in styles if styles[e] == styles.get(regions[0])),
        }
        # If divs of one class hold most of the article's text, they are paragraphs, not widgets.
        n_chars = Counter()
        for element in self.within(regions) & styles.keys():
            n_chars[styles[element]] += element.n_chars
        min_chars = sum(region.n_chars for region in regions) / 2
        widgets = {
            element for element, style in styles.items() if n_chars[style] < min_chars
        }
        return self._around(
            self.within(regions) - self.within(widgets - self._around(regions))
        )

    def main_text(self, deleted: Collection[Element] = frozenset()) -> str:
        """Return the article text, excluding boilerplate and the ``deleted`` elements."""
        excluded = self._furniture.union(deleted)
        return extract_text(
            self._articles or [self._unmarked_article(excluded)], excluded
        )

    def identity(self) -> int:
        """Return a content hash of the page's text, excluding elements marked as boilerplate."""
        return (
            xxh3_64_intdigest(
                extract_text(self._articles or self.elements[:1], self._furniture)
            )
            >> 1
        )

    def within(self, roots: set[Element]) -> set[Element]:
        """Return ``roots`` and all their descendants."""
        result = set(roots)
        for element in self.elements:
            if element.parent in result:
                result.add(element)
        return result

    def _around(self, elements: set[Element]) -> set[Element]:
        """Return ``elements`` and all their ancestors."""
        result = set(elements)
        for element in self.elements[:0:-1]:
            if element in result:
                result.add(element.parent)
        return result

    def _marked_furniture(self) -> set[Element]:
        """Return elements marked as boilerplate, except headline wrappers like a page-wide form."""
        labels = {element: _classify_element(element) for element in self.elements}
        boilerplate, articles, mains = (
            [element for element in self.elements if labels[element] == label]
            for label in ("furniture", "article", "main")
        )
        min_chars = self.elements[0].n_chars / 2
        in_landmark = self.within({*articles, *mains})
        in_frame = self.within(
            {e for e in boilerplate if e.tag in _FRAME_TAGS or e.n_chars < min_chars}
        )
        headlines = [
            element
            for element in self.elements
            if element.tag == "h1"
            and (element in in_landmark or element not in in_frame)
        ]
        headlines.sort(
            key=lambda element: (element not in in_landmark, element in in_frame)
        )
        return set(boilerplate) - self._around({*mains[:1], *headlines[:1]})

    def _outermost(self, label: str) -> list[Element]:
        matches = [
            e
            for e in self.elements
            if e not in self._furniture and _classify_element(e) == label
        ]
        in_match = self.within(set(matches))
        return [element for element in matches if element.parent not in in_match]

    def _unmarked_article(self, excluded: set[Element]) -> Element:
        """Infer the article's root element for a page without article markup.

        This is the lowest common ancestor of the headline, the densest text container, and blocks
        with the same tag and class as that container.
        """
        scope = self.within({*self._outermost("main")} or {self.elements[0]})
        blocks = [
            e for e in self.elements if e.is_block and e in scope and e not in excluded
        ]
        style = _tag_and_class(self._densest(blocks, excluded))
        headings = sorted(
            (e for e in blocks if e.tag in ("h1", "h2", "h3")), key=lambda e: e.tag
        )
        parts = [
            element for element in blocks if _tag_and_class(element) == style
        ] + headings[:1]
        n_parts = Counter(parts)
        for element in reversed(self.elements):
            if parts and n_parts[element] == len(parts):
                return element
            n_parts[element.parent] += n_parts[element]
        return self.elements[0]

    def _densest(self, elements: list[Element], excluded: set[Element]) -> Element:
        """Return the container with the most text, not counting its child containers."""

        def direct_text_length(element: Element) -> int:
            return sum(
                len(child.strip()) if isinstance(child, str) else child.n_chars
                for child in element.children
                if isinstance(child, str)
                or not (child.tag in _CONTAINER_TAGS or child in excluded)
            )

        containers = (
            e for e in elements if e.tag in _CONTAINER_TAGS and e not in excluded
        )
        return max(containers, key=direct_text_length, default=self.elements[0])


def _is_menu(element: Element) -> bool:
    """Return whether a block is a navigation menu, based on its link count and link density."""
    items = [child for child in element.children if isinstance(child, Element)]
    items += [child for item in items if item.tag == "li" for child in item.children]
    link_lengths = [
        item.n_chars for item in items if isinstance(item, Element) and item.tag == "a"
    ]
    is_link_dense = (
        len(link_lengths) >= _MIN_MENU_LINKS
        and sum(link_lengths) >= _MIN_MENU_LINK_DENSITY * element.n_chars
    )
    return element.is_block and is_link_dense


def _tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, _parse_attributes(element.attributes).get("class")


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def _classify_element(element: Element) -> str | None:
    if len(element.attributes) > 200:
        return _classify_tag.__wrapped__(element.tag, element.attributes)
    return _classify_tag(element.tag, element.attributes)


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> str | None:
    """Classify a start tag as ``furniture`` (boilerplate), ``article``, ``main`` or ``None``."""
    attrs = _parse_attributes(attributes)
    role = attrs.get("role", "").lower()
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
        or any(map(_is_boilerplate_name, names.split()))
    ):
        return "furniture"
    return next((label for label in ("article", "main") if label in (tag, role)), None)


def _is_boilerplate_name(name: str) -> bool:
    words = map(str.lower, _NAME_WORD.findall(_ARTICLE_HEADER.sub("", name)))
    return not _BOILERPLATE_WORDS.isdisjoint(
        takewhile(lambda w: w not in _MODIFIER_WORDS, words)
    )
