"""Parse HTML into a tree of block elements and their text blocks, with browser-style recovery from malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements: page layout containers, and flow elements that structure the text within them.
_CONTAINERS = frozenset(
    "body main article div center td form header footer nav aside menu dialog".split()
)
_FLOW = HEADINGS | frozenset(
    "p section blockquote pre address ul ol li dl dt dd table caption tr th figure figcaption details summary".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End-tag patterns for raw text elements, whose content is neither parsed nor extracted.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "noscript", "iframe")
}
_NON_CONTENT_TAGS = frozenset(
    "template svg canvas object audio video select button label".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block element also closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys((*HEADINGS, "p"), HEADINGS),
}
# Matches a tag, comment or declaration. End of input terminates any of them, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++|/\Z)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Deeper elements are flattened to this depth. No text is lost.
_MAX_DEPTH = 128


@dataclass(eq=False)
class Element:
    tag: str
    names: str = ""  # Space-separated class, id and role values.
    parent: "Element | None" = None
    depth: int = 0
    children: list["Element"] = field(default_factory=list)

    @cached_property
    def label(self) -> str:
        """The tag plus the first name without a digit, which is likely to be stable across pages."""
        stable_names = (
            name for name in self.names.split() if not any(map(str.isdigit, name))
        )
        return f"{self.tag}.{next(stable_names, '')}".rstrip(".")

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINERS

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    element: Element
    text: str
    n_link_chars: int


class Page(NamedTuple):
    elements: list[Element]  # In document order, starting with the body.
    blocks: list[Block]


def parse(html: str | None) -> Page:
    """Parse a full page, splitting text at block elements and line breaks and collapsing whitespace."""
    parser, html, pos = _PageParser(), html or "", 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            parser.add_text(html[pos : markup.start()])
        (closing_slash, tag, raw_attrs), pos = markup.groups(""), markup.end()
        if closing_slash:
            parser.close(tag.lower())
        elif tag := tag.lower():
            attributes = _parse_attributes(raw_attrs) if raw_attrs else {}
            parser.open(tag, attributes)
            if "/" in attributes:
                parser.close(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.page


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Map attribute names to values. The trailing slash of a self-closing tag is treated as a name."""
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in _ATTRIBUTE.findall(raw_attrs)
    }


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    unseen: bool
    in_link: bool


class _PageParser:
    def __init__(self):
        self.page = Page([Element("body")], [])
        self._open = [_OpenElement("body", self.page.elements[0], False, False)]
        self._n_open = Counter()
        self._texts, self._n_link_chars = [], 0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr") and not self._open[-1].unseen:
            self.end_block()
        if tag in _VOID or tag in ("html", "head", "body"):
            return
        is_block = tag in _FLOW or tag in _CONTAINERS
        if is_block:
            while (
                open_tag := self._open[-1].element.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.close(open_tag)
        _, element, is_hidden, in_link = self._open[-1]
        if is_block:
            self.end_block()
            parent = element if element.depth < _MAX_DEPTH else element.parent
            names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
            element = Element(tag, names, parent, parent.depth + 1)
            parent.children.append(element)
            self.page.elements.append(element)
        is_hidden = (
            is_hidden
            or tag in _NON_CONTENT_TAGS
            or (bool(attributes) and _is_hidden(attributes))
        )
        is_link = tag == "a" and "href" in attributes
        if is_block or is_hidden or (is_link and not in_link):
            self._open.append(_OpenElement(tag, element, is_hidden, in_link or is_link))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        while self._n_open[tag]:
            if self._open[-1].element is not self._open[-2].element:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def add_text(self, raw_text: str) -> None:
        if not self._open[-1].unseen:
            self._texts.append(text := unescape(raw_text))
            self._n_link_chars += len(text.strip()) if self._open[-1].in_link else 0

    def end_block(self) -> None:
        if not self._texts:
            return
        text = "".join(self._texts).strip()
        if text:
            # Space is the only printable whitespace character.
            text = (
                text
                if text.isprintable() and "  " not in text
                else " ".join(text.split())
            )
            self.page.blocks.append(
                Block(self._open[-1].element, text, self._n_link_chars)
            )
        self._texts, self._n_link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = (
        "style" in attributes and _HIDING_STYLE.search(attributes["style"]) is not None
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or hidden_by_style
    )
