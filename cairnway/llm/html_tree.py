"""A lenient HTML parser that builds an element tree and hashes each subtree."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# Element categories from the HTML standard.
_SKIPPED_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_IMPLIED_TAGS = frozenset("html head body".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
# The open blocks that each start tag implicitly closes. Any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<unseen>{"|".join(_SKIPPED_TAGS)})(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=unseen)[^>]*>|\Z))
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with unparsed ``attributes``. Its ``children`` are text and element nodes."""

    tag: str
    attributes: str
    parent: Element | None
    is_block: bool
    children: list[Element | str] = field(default_factory=list)
    n_chars: int = 0
    digest: int = 0


def parse_html(markup: str) -> list[Element]:
    """Parse HTML into a list of elements in document order, starting with an unnamed root.

    Malformed input never raises. Scripts, styles and comments are skipped. Each ``digest`` hashes
    the tags and text of a subtree. It ignores attributes and leading or trailing whitespace, which
    vary between pages that share a template.
    """
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(markup):
        builder.add_text(markup[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if tag and (tag := tag.lower()) not in _IMPLIED_TAGS:
            if slash:
                builder.close(tag)
            else:
                builder.open(tag, attributes)
    builder.add_text(markup[position:])
    for element in reversed(builder.elements):
        _summarise(element)
    return builder.elements


def extract_text(roots: Iterable[Element], excluded: Collection[Element]) -> str:
    """Return the text under ``roots``, skipping the ``excluded`` subtrees.

    Blocks are separated by a single space, and runs of whitespace are collapsed.
    """
    parts = []
    for root in roots:
        stack: list[Element | str] = [" ", root]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
                continue
            if node.is_block:
                parts.append(" ")
                stack.append(" ")
            if node not in excluded:
                stack += reversed(node.children)
    return " ".join("".join(parts).split())


def _summarise(element: Element) -> None:
    parts = [element.tag]
    for child in element.children:
        if isinstance(child, str):
            if text := child.strip():
                element.n_chars += len(text)
                parts.append(text)
        elif child.n_chars:
            element.n_chars += child.n_chars
            parts.append(f"<{child.digest}>")
    element.digest = xxh3_64_intdigest("\0".join(parts)) >> 1


class _TreeBuilder:
    """Builds the tree, indexing open elements by tag to avoid scanning the stack for each tag."""

    def __init__(self) -> None:
        self.elements = [Element("", "", None, True)]
        self._current = self.elements[0]
        self._blocks = [self._current]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if text:
            self._current.children.append(text)

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while (
            is_block
            and tag != "br"
            and self._blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",))
        ):
            self.close(self._blocks[-1].tag)
        if tag in _VOID_TAGS or (
            attributes.endswith(('"/', "'/", " /")) or attributes == "/"
        ):
            self.add_text(" " * is_block)
            return
        element = Element(tag, attributes, self._current, is_block)
        self._current.children.append(element)
        self.elements.append(element)
        self._current = element
        self._depths[tag].append(len(self._blocks))
        if is_block:
            self._blocks.append(element)

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its descendants. An inline tag cannot close a block."""
        depths = self._depths[tag]
        is_block = tag in _BLOCK_TAGS
        if not depths:
            self.add_text(" " * is_block)
        elif is_block or depths[-1] == len(self._blocks):
            while self._pop().tag != tag:
                pass

    def _pop(self) -> Element:
        element, self._current = self._current, self._current.parent
        self._depths[element.tag].pop()
        if element.is_block:
            self._blocks.pop()
        return element
