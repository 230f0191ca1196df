"""Single-pass, error-tolerant HTML parser that produces one line of text per block element."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# Container tags group blocks; block tags start or end a line of text.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    "address blockquote br caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
# Void elements have no content; document-level tags are represented by the root element.
_VOID_AND_DOCUMENT_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr body head html".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as has-sidebar or tag-cookies describe an element's content, not its role.
_MODIFIER_CLASS = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|category|tag)[-_]", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Long decimal character references, which could exceed Python's int conversion digit limit.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{20})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A parsed HTML element.

    Attributes:
        names: lowercase words from the class, id, role and itemprop attributes.
        first: start index of the element's text runs (inclusive).
        last: end index of the element's text runs (exclusive).
        blocks: number of blocks that start directly inside the element.
        ended: whether the element was closed by its own end tag.
    """

    tag: str
    classes: str
    names: frozenset[str]
    parent: Element | None
    first: int
    last: int = 0
    blocks: int = 0
    ended: bool = False


class TextRun(NamedTuple):
    """Decoded text between two tags, with its innermost element and line number."""

    text: str
    element: Element
    line: int


def strip_markup(page: str) -> tuple[list[Element], list[TextRun]]:
    """Parse an HTML page into its elements (root first) and text runs.

    Comments, scripts, styles, textareas and the title are dropped. Tags may be unclosed, misnested
    or nested to any depth.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.close_from(0)
    return parser.elements, parser.runs


class _PageParser:
    def __init__(self) -> None:
        self.elements = [Element("body", "", frozenset(), None, 0)]
        self.runs: list[TextRun] = []
        self._open = self.elements[:]
        self._tag_depths: defaultdict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._line = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self.runs.append(TextRun(text, self._open[-1], self._line))

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._line += 1
            tags_to_close = () if tag == "br" else ("p", *_CLOSED_BY.get(tag, ()))
            while self._open[self._block_depths[-1]].tag in tags_to_close:
                self.close_from(self._block_depths[-1])
            self._open[self._block_depths[-1]].blocks += 1
        elif tag == "a":
            self.end(tag)
        elif attributes.endswith("/"):
            return
        if tag not in _VOID_AND_DOCUMENT_TAGS:
            self._tag_depths[tag].append(len(self._open))
            if is_block:
                self._block_depths.append(len(self._open))
            element = Element(
                tag, *_parse_attributes(attributes), self._open[-1], len(self.runs)
            )
            self.elements.append(element)
            self._open.append(element)

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element. An inline end tag never closes a block."""
        is_block = tag in _BLOCK_TAGS
        self._line += is_block
        depths = self._tag_depths.get(tag)
        if depths and (is_block or depths[-1] > self._block_depths[-1]):
            self._open[depths[-1]].ended = True
            self.close_from(depths[-1])

    def close_from(self, depth: int) -> None:
        for element in self._open[depth:]:
            element.last = len(self.runs)
            if element.parent:
                self._tag_depths[element.tag].pop()
        del self._open[depth:]
        while self._block_depths and self._block_depths[-1] >= depth:
            self._block_depths.pop()


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str]]:
    """Return the class attribute and the lowercase words in class, id, role and itemprop.

    The word ``hidden`` is added if an attribute or inline style hides the element.
    """
    classes, words = "", []
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "class":
            classes = value
        if key in ("class", "id", "role", "itemprop"):
            semantic_names = (
                name for name in value.split() if not _MODIFIER_CLASS.search(name)
            )
            words += _NAME_WORD.findall(" ".join(semantic_names))
        elif key == "hidden" or (key == "style" and _HIDDEN_STYLE.search(value)):
            words.append("hidden")
    return classes, frozenset(word.lower() for word in words)
