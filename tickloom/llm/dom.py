"""A lenient HTML parser that converts a page into a tree of block elements and text blocks."""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# More deeply nested elements are flattened into their ancestor at this depth. No text is lost.
MAX_DEPTH = 100

# HTML tags, grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
_TEXT_TAGS = frozenset(
    "address blockquote dd dl dt figcaption figure li ol p pre summary ul".split()
)
PROSE_TAGS = HEADING_TAGS | _TABLE_TAGS | _TEXT_TAGS
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("article center details div fieldset main section".split())
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or ARIA role that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply search share sharing side sidebar social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STATE_NAME = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
# Letters between digits, as in the generated name "x3ad7", do not count as a word.
_WORD = re.compile(r"(?<![a-z\d])([a-z]+)\d*(?![a-z\d])")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")


class Block(NamedTuple):
    """The text between two block boundaries, with its count of non-link characters."""

    text: str
    unlinked: int


class Element:
    """A block element. ``names`` holds the words in its class, id and role attributes."""

    __slots__ = ("tag", "names", "children", "furniture")

    def __init__(self, tag: str, names: tuple[str, ...] = ()):
        self.tag, self.names = tag, names
        self.children: list[Element | Block] = []
        self.furniture = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
            names
        )

    def inner(self) -> list["Element"]:
        return [child for child in self.children if type(child) is Element]

    def elements(self) -> Iterator["Element"]:
        """Yield this element and its descendants in document order."""
        yield self
        for child in self.inner():
            yield from child.elements()

    def blocks(self) -> Iterator[Block]:
        for child in self.children:
            if type(child) is Element:
                yield from child.blocks()
            else:
                yield child

    def unlinked_chars(self) -> int:
        return sum(block.unlinked for block in self.blocks())

    def holds(self, *tags: str) -> bool:
        return any(element.tag in tags for element in self.elements())

    def is_paragraph(self) -> bool:
        """Return whether this is text content, such as a list or data table, rather than a container."""
        if self.tag in _TABLE_TAGS:
            return not self.holds("h1", "p", "div", "article")
        return self.tag in PROSE_TAGS or not self.inner()


def parse_html(html: str) -> Element:
    """Parse a page into a tree of visible blocks, decoding entities and collapsing whitespace."""
    stack = [Element("")]
    text_buffer = []
    link_chars = 0
    in_link = False
    skipped_tag, skip_depth = "", 0
    parts = iter(_MARKUP.split(html))
    text_buffer.append(next(parts))
    for _, closing, tag, attributes, text in zip(*[parts] * 5):
        tag = (tag or "").lower()
        if skipped_tag:
            skip_depth += (tag == skipped_tag) * (-1 if closing else 1)
            if skip_depth and not (closing and tag in ("article", "main", "form")):
                continue
            skipped_tag = ""
            tag = tag if skip_depth else "br" * (tag in _BLOCK_TAGS)
        names, is_hidden = (
            _parse_attributes(attributes) if attributes and not closing else ((), False)
        )
        is_block = tag in _BLOCK_TAGS
        if (
            tag in _IGNORED_TAGS
            or is_hidden
            or not (is_block or _BOILERPLATE_WORDS.isdisjoint(names))
        ):
            if not (
                closing
                or tag in _VOID_TAGS
                or tag in ("html", "body")
                or attributes.endswith("/")
            ):
                skipped_tag, skip_depth = tag, 1
                continue
        elif is_block or tag in ("br", "hr"):
            if text_buffer:
                _add_block(stack[-1], text_buffer, link_chars)
                text_buffer, link_chars = [], 0
            if closing:
                in_link = False
                _close_element(stack, tag)
            elif is_block:
                _open_element(stack, Element(tag, names))
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if text:
            text_buffer.append(text)
            link_chars += in_link * len(text)
    _add_block(stack[-1], text_buffer, link_chars)
    return stack[0]


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    attributes = _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    values = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    raw_names = " ".join(
        [values[name] for name in ("class", "id", "role") if name in values]
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        tuple(_WORD.findall(_STATE_NAME.sub("", raw_names))) if raw_names else ()
    ), is_hidden


def _add_block(element: Element, fragments: list[str], link_chars: int) -> None:
    if text := " ".join("".join(map(unescape, fragments)).split()):
        element.children.append(Block(text, max(len(text) - link_chars, 0)))


def _open_element(stack: list[Element], element: Element) -> None:
    """Open an element, first popping any elements that it implicitly closes."""
    implied_end_tags = _IMPLIED_END_TAGS.get(element.tag, ())
    while (
        stack[-1].tag == "p"
        or stack[-1].tag in HEADING_TAGS
        or stack[-1].tag in implied_end_tags
    ):
        stack.pop()
    if len(stack) < MAX_DEPTH:
        stack[-1].children.append(element)
        stack.append(element)


def _close_element(stack: list[Element], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return
