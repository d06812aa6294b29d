"""Parse an HTML page into blocks of visible text, each linked to its enclosing element."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADING_TAGS | set("blockquote dd dl dt li ol p pre ul".split())

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_LIST_ITEM_TAGS = set("dd dt li td th tr".split())
_BLOCK_TAGS = PROSE | _LIST_ITEM_TAGS
_BLOCK_TAGS |= set(
    "address article aside body caption center details dialog div fieldset figcaption figure footer".split()
)
_BLOCK_TAGS |= set(
    "form header hgroup hr html legend main menu nav search section summary table tbody tfoot thead".split()
)

_SENTENCE_ENDS = tuple(".!?。")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Matches a comment, tag or declaration. Unclosed markup consumes the rest of the input, which avoids backtracking.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"(?i)</{tag}\b[^>]*+>?|\Z")
    for tag in ("script", "style", "textarea", "title")
}
# Unescaping would fail on a numeric character reference with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the blocks from ``start`` to ``stop`` (exclusive), indexed in document order.

    ``block_tag`` is the tag of the nearest block-level element, including this one. ``box`` is the nearest container
    of blocks, and ``path`` is a hash of the tags and classes of all enclosing containers.
    """

    tag: str = ""
    attributes: dict[str, str] = field(default_factory=dict)
    parent: "Element | None" = field(default=None, repr=False)
    start: int = 0
    stop: int = 0
    block_tag: str = ""
    box: "Element | None" = field(default=None, repr=False)
    last_child: "Element | None" = field(default=None, repr=False)
    path: int = 0
    is_link: bool = False
    is_unseen: bool = False
    is_code: bool = False


class Block(NamedTuple):
    """Whitespace-normalized text between two block boundaries, and the innermost element that contains all of it."""

    text: str
    link_density: float
    element: Element

    @property
    def tag(self) -> str:
        """The tag of the nearest enclosing block-level element."""
        return self.element.block_tag

    @property
    def is_sentence(self) -> bool:
        """Whether this is a paragraph that ends with sentence punctuation and is not entirely link text."""
        return (
            self.tag == "p"
            and self.link_density < 1
            and self.text.endswith(_SENTENCE_ENDS)
        )

    @property
    def is_closing(self) -> bool:
        """Whether this is the last of several blocks in its container, with no element after it, even an empty one."""
        container = self.element.box
        last_child = self.element.box.last_child
        return (
            bool(last_child)
            and last_child.tag == self.tag
            and container.start < last_child.start
            and self.element.stop == container.stop
        )


class Page(NamedTuple):
    """A parsed page: its visible text blocks and all elements, including the root, both in document order."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse a page in a single pass. Malformed markup is handled on a best-effort basis."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif attributes.endswith("/") and (
            tag in _NON_TEXT_TAGS or tag in _END_OF_RAW_TEXT
        ):
            continue
        elif tag in _END_OF_RAW_TEXT:
            pos = _END_OF_RAW_TEXT[tag].search(html, pos).end()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[pos:])
    return parser.finish()


class _PageParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self) -> None:
        root = Element()
        root.box = root
        self._page = Page([], [root])
        self._open = [root]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False
        # The innermost element enclosing the block's text so far, and the minimum stack depth since that text began.
        self._holder: Element | None = None
        self._n_lasting = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        # HTML implicitly closes a paragraph, item or link when the next one starts.
        if tag in _BLOCK_TAGS and self._open[-1].block_tag == "p":
            self.close("p")
        if tag == "a" or tag in _LIST_ITEM_TAGS and self._open[-1].block_tag == tag:
            self.close(tag)
        self._open.append(
            _create_child_element(
                self._open[-1], tag, attributes, len(self._page.blocks)
            )
        )
        self._page.elements.append(self._open[-1])
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None if self._n_open[tag] else tag
        while closed_tag != tag:
            element = self._open.pop()
            closed_tag, element.stop = element.tag, len(self._page.blocks)
            self._n_open[closed_tag] -= 1
        self._n_lasting = min(self._n_lasting, len(self._open))

    def finish(self) -> Page:
        self.end_block()
        for element in self._open:
            element.stop = len(self._page.blocks)
        return self._page

    def add_text(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unseen or not data:
            return
        if "&" in data:
            data = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", data))
        self._pieces.append(data)
        if not data.isspace():
            self._n_lasting = self._n_lasting if self._holder else len(self._open)
            self._holder, self._after_break = self._open[self._n_lasting - 1], False
            self._link_chars += len(" ".join(data.split())) if element.is_link else 0

    def end_block(self) -> None:
        if element := self._holder:
            text = " ".join("".join(self._pieces).split())
            self._page.blocks.extend(
                [Block(text, self._link_chars / len(text), element)] if text else []
            )
            # Inline elements wrapping the whole text were closed before the block ended, so extend their ranges.
            while element is not self._open[self._n_lasting - 1]:
                element.stop, element = len(self._page.blocks), element.parent
        self._pieces, self._link_chars, self._holder = [], 0, None


def _create_child_element(
    parent: Element, tag: str, raw_attributes: str, n_blocks: int
) -> Element:
    attributes = {}
    if raw_attributes and tag not in ("html", "body"):
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
    is_hidden = (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
    is_heading_anchor = parent.block_tag in HEADING_TAGS and attributes.get(
        "href", ""
    ).startswith("#")
    element = Element(
        tag,
        attributes,
        parent,
        start=n_blocks,
        block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
        box=parent.box,
        path=parent.path,
        is_link=parent.is_link
        or tag == "a"
        and "href" in attributes
        and not is_heading_anchor,
        is_unseen=parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS,
        is_code=parent.is_code or tag in ("code", "pre"),
    )
    parent.last_child = element
    if tag in _BLOCK_TAGS and tag not in PROSE:
        element.box, element.path = element, zlib.crc32(
            f"{tag} {attributes.get('class')}".encode(), parent.path
        )
    return element
