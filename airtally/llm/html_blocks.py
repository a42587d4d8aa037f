"""Parse HTML, including malformed markup, into a sequence of text blocks and an element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _tag_set(tags: str) -> frozenset[str]:
    return frozenset(tags.split())


# HTML elements grouped by how they affect text flow.
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _tag_set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
_BLOCK_TAGS = _tag_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul"
)
# Maps each start tag to the elements with optional end tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _tag_set("li"),
    "dt": _tag_set("dt dd"),
    "dd": _tag_set("dt dd"),
    "td": _tag_set("td th"),
    "th": _tag_set("td th"),
    "tr": _tag_set("td th tr"),
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# CSS classes that describe an element's context or topic rather than its role.
_INCIDENTAL_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none")


def _extract_element_names(attributes: dict[str, str | None]) -> str:
    raw_names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    return " ".join(_NAME_PART.findall(_INCIDENTAL_CLASS.sub("", raw_names))).lower()


@dataclass(eq=False)
class Element:
    """A DOM node containing the blocks from `first` (inclusive) to `last` (exclusive).

    `box` is the nearest block-level ancestor, or None if the element is itself block-level.
    `names` holds the tokens from its class, id and role attributes.
    """

    tag: str
    names: str
    parent: "Element | None"
    box: "Element | None"
    depth: int
    unread: bool
    first: int
    last: int = 0

    @property
    def span(self) -> range:
        """The indices of the blocks in this element."""
        return range(self.first, self.last)

    @property
    def label(self) -> str:
        """The tag and name tokens, separated by spaces."""
        return f"{self.tag} {self.names}"


@dataclass
class Block:
    """A run of text between block-level tags.

    `element` is the innermost element enclosing all of the text, and `hops` is the tree distance
    from the previous block.
    """

    text: str
    link_share: float
    element: Element
    box: Element
    hops: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", "", None, None, 0, False, 0)]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._around: list[Element] = []
        self._linked = self._shallowest = 0

    def _box(self) -> Element:
        return self._open[-1].box or self._open[-1]

    def _end_block(self) -> None:
        if self._around:
            text = " ".join("".join(self._parts).split())
            container = self._box()
            previous_depth = self.blocks[-1].box.depth if self.blocks else 0
            tree_distance = previous_depth + container.depth - 2 * self._shallowest
            link_density = min(self._linked / len(text), 1.0)
            self.blocks.append(
                Block(text, link_density, self._around[0], container, tree_distance)
            )
            self._shallowest = container.depth
        self._parts, self._around, self._linked = [], [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            if self._open[-1].box is None:
                self._end_block()
                self._shallowest = min(self._shallowest, self._open[-1].depth - 1)
            closed = self._open.pop()
            closed.last = len(self.blocks)
            self._open_tags[closed.tag] -= 1
            if self._around and self._around[-1] is closed:
                self._around[-1] = closed.parent
            if closed.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and (
            self._box().tag == "p" or self._box().tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            if self._open[-1].unread and not self._box().unread:
                break
            self._close(self._box().tag)
        parent = self._open[-1]
        container = self._box()
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        element = Element(
            tag,
            (
                _extract_element_names(attributes)
                if attributes and tag not in ("html", "body")
                else ""
            ),
            parent,
            None if is_block else container,
            container.depth + is_block,
            parent.unread or is_hidden or tag in _SKIPPED_TAGS,
            len(self.blocks),
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._open[-1].unread:
            return
        self._parts.append(data)
        if visible_length := len(data.strip()):
            # Track the element enclosing all text so far, and the innermost open one containing it.
            self._around = [self._around[-1] if self._around else self._open[-1]] * 2
            self._linked += visible_length if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close("")


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible blocks in document order, and its elements in pre-order.

    Character references are decoded and whitespace is collapsed. A `<br>` ends a block.
    """
    parser = _BlockParser()
    # Truncate numeric references to stay under Python's int digit limit. No code point is this long.
    parser.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html.removeprefix("﻿")))
    parser.close()
    return parser.blocks, parser.elements
