"""Parse HTML into a sequence of leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "canvas iframe noscript object script select style svg template textarea title".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_ROOT_TAGS = ("html", "head", "body")

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Character references beyond the Unicode range, which may exceed Python's int parsing limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A block's text, the markers of its enclosing elements, and its link density.

    A marker is a tag name such as ``nav``, or a class, id or role token such as ``.sidebar``.
    """

    text: str
    path: frozenset[str]
    link_share: float = 0.0


def leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    """Non-recursive parser that tolerates unclosed tags, unmatched tags and deep nesting."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.open: Counter[str] = Counter()
        self.parts: list[tuple[str, frozenset[str]]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if self._splits_text(tag):
            self.end_block()
            self._close("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self.stack[-1][0], ()):
                self._close(self.stack[-1][0])
        if tag not in _VOID_TAGS and tag not in _ROOT_TAGS:
            self.stack.append(
                (tag, self.stack[-1][1].union(_extract_markers(tag, attrs)))
            )
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if self._splits_text(tag):
            self.end_block()

    def handle_data(self, data: str) -> None:
        path = self.stack[-1][1]
        if _NON_CONTENT_TAGS.isdisjoint(path):
            self.parts.append((data, path))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base implementation may raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text as a block, with the markers common to its non-blank parts."""
        if not self.parts:
            return
        if text := " ".join("".join(data for data, _ in self.parts).split()):
            non_blank = [(len(data), path) for data, path in self.parts if data.strip()]
            link_density = sum(size for size, path in non_blank if "a" in path) / sum(
                size for size, _ in non_blank
            )
            self.blocks.append(
                Block(
                    text,
                    frozenset.intersection(*(path for _, path in non_blank)),
                    link_density,
                )
            )
        self.parts = []

    def _splits_text(self, tag: str) -> bool:
        return (
            tag not in _INLINE_TAGS
            and tag not in _NON_CONTENT_TAGS
            and _NON_CONTENT_TAGS.isdisjoint(self.stack[-1][1])
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all elements nested inside it."""
        closed_tag = None
        while self.open[tag] and closed_tag != tag:
            closed_tag, _ = self.stack.pop()
            self.open[closed_tag] -= 1


def _extract_markers(tag: str, attributes: list[tuple[str, str | None]]) -> list[str]:
    markers = [tag]
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop") and value:
            markers += [
                f".{token.lower()}" for token in _NAME_PART_PATTERN.findall(value)
            ]
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in (value or "").replace(" ", "")
        ):
            markers.append(".hidden")
    return markers
