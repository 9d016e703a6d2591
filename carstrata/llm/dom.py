"""Parse HTML into a DOM tree with browser-like error tolerance, in linear time and without recursion."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Element categories from the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PHRASING_TAGS = INLINE_TAGS | {
    "audio",
    "br",
    "button",
    "input",
    "math",
    "object",
    "select",
    "svg",
    "video",
}
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLIED_END_TAGS = {
    "a": (["a"], ["table"]),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Matches comments, elements with no visible text, tags and declarations. If unterminated, each runs to end of input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|iframe|noscript)(?=[\s/>])(?![^<>]*/>).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*+)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. Elements are numbered in document order, so a node's descendants form a contiguous range after it."""

    number: int
    tag: str
    attributes: dict[str, str]
    parent: Element | None


class Page:
    """A parsed page: its ``elements`` (body first) and text fragments (``pieces``), each paired with its element.

    A fragment with no element is a separator space inserted at a block boundary or line break.
    """

    def __init__(self, markup: str):
        self.elements = [Element(0, "body", {}, None)]
        self.pieces: list[tuple[Element | None, str]] = []
        self._open = self.elements.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)
        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            if match["tag"] and (tag := match["tag"].lower()) not in _DOCUMENT_TAGS:
                if tag not in INLINE_TAGS:
                    self.pieces.append((None, " "))
                if match["slash"]:
                    self._close(
                        self._depth_of(HEADING_TAGS if tag in HEADING_TAGS else [tag])
                    )
                else:
                    self._start(tag, match["attributes"])
        self._add_text(markup[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate entities to eight digits (already outside Unicode), since int() rejects thousands of digits.
            text = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        if text:
            self.pieces.append((self._open[-1], text))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag not in _PHRASING_TAGS and self._depths["p"]:
            self._close(
                self._depth_of(["p"]),
                unless_within=self._depth_of(["button", "math", "select", "svg"]),
            )
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            self._close(
                self._depth_of(tags_to_close), unless_within=self._depth_of(scope_tags)
            )
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        self.elements.append(
            Element(len(self.elements), tag, attributes, self._open[-1])
        )
        if tag not in _VOID_TAGS and not (
            raw_attributes == "/" or raw_attributes.endswith((" /", '"/', "'/"))
        ):
            self._depths[tag].append(len(self._open))
            self._open.append(self.elements[-1])

    def _depth_of(self, tags: list[str] | frozenset[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _close(self, depth: int, unless_within: int = 0) -> None:
        while len(self._open) > depth > unless_within:
            self._depths[self._open.pop().tag].pop()
