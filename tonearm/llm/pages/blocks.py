"""Parse HTML into leaf blocks: the runs of text between block-level element boundaries."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARKS = frozenset("article aside dialog footer form header main nav".split())
CONTROLS = frozenset("button option select textarea".split())
BLOCK_LEVEL = (HEADINGS | LANDMARKS | CONTROLS).union(
    "address blockquote body caption center dd details div dl dt fieldset figcaption figure hgroup hr html legend "
    "li menu ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noembed noframes noscript object script style svg template title video".split()
)

# Maps a start tag to the open elements it implicitly closes. Block-level tags also close an open paragraph.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop", "aria-label"})

_STEM_LENGTH = 6
_MAX_MARKS = 128


class Element:
    """An HTML element and the context it inherits from its ancestors.

    `marks` holds the tags and name stems of the element and its ancestors, `names` the stems of the innermost
    element that has any, and `landmarks` the two innermost landmark tags. `box` is the innermost block-level element.
    """

    __slots__ = (
        "box",
        "depth",
        "in_link",
        "landmarks",
        "marks",
        "names",
        "parent",
        "tag",
        "unseen",
    )

    def __init__(
        self,
        tag: str,
        parent: "Element | None" = None,
        names: frozenset[str] = frozenset(),
    ):
        self.tag, self.parent = tag, parent
        if parent is None:
            self.box = self
            self.depth = 0
            self.in_link = False
            self.unseen = False
            self.landmarks = ()
            self.marks = frozenset()
            self.names = names
            return
        is_block_level = tag in BLOCK_LEVEL
        self.box, self.depth = (
            (self, parent.depth + 1) if is_block_level else (parent.box, parent.depth)
        )
        self.in_link = parent.in_link or tag == "a"
        self.unseen = parent.unseen or tag in NON_TEXT_TAGS
        self.landmarks = (
            (*parent.landmarks[-1:], tag) if tag in LANDMARKS else parent.landmarks
        )
        self.names = names or parent.names
        self.marks = parent.marks
        if is_block_level and f"<{tag}>" not in self.marks:
            self.marks |= {f"<{tag}>"}
        if names and len(self.marks) < _MAX_MARKS:
            self.marks |= names

    @property
    def container(self) -> "Element":
        """The nearest block-level ancestor, or the element itself if it is the root."""
        return self.parent.box if self.parent else self


class Block(NamedTuple):
    """A leaf block. `shared_depth` is the depth of its lowest common block-level ancestor with the previous block."""

    text: str
    link_chars: int
    box: Element
    marks: frozenset[str]
    names: frozenset[str]
    shared_depth: int


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed.

    Malformed HTML is parsed on a best-effort basis. Scripts, styles, comments and embedded media are ignored.
    """
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
    parser.feed((html or "").removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


def extract_name_stems(value: str) -> frozenset[str]:
    """Return the word prefixes in an attribute value, so that `comments` and `commentList` share a stem."""
    words = re.findall(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}", value)
    return frozenset(word.lower().removesuffix("s")[:_STEM_LENGTH] for word in words)


def _iter_naming_values(attributes: list[tuple[str, str | None]]) -> Iterator[str]:
    for name, value in attributes:
        if name in NAMING_ATTRIBUTES and value:
            yield value
        elif name == "hidden" or (
            name == "style" and re.search(r"display\s*:\s*none", value or "")
        ):
            yield "hidden"


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._current = Element("body")
        self._open = Counter()
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._link_chars = self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_LEVEL and not self._current.unseen:
            self.end_block()
            tags_to_close = IMPLICIT_CLOSE_RULES.get(tag, ())
            while (block_tag := self._current.box.tag) in tags_to_close or (
                block_tag == "p" and tag not in CONTROLS
            ):
                self._close(block_tag)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in VOID_TAGS:
            attr_text = " ".join(_iter_naming_values(attrs)) if attrs else ""
            self._current = Element(
                tag,
                self._current,
                extract_name_stems(attr_text) if attr_text else frozenset(),
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag] and (
            tag in BLOCK_LEVEL or tag in NON_TEXT_TAGS or self._is_open_in_box(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._current.unseen:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._link_chars += len(data) * self._current.in_link
            # A block takes its context from an inline element only if that element contains all of its text.
            self._holder = (
                self._current
                if self._holder in (None, self._current)
                else self._current.box
            )

    def end_block(self) -> None:
        if (element := self._holder) and (
            text := " ".join("".join(self._pieces).split())
        ):
            block = Block(
                text,
                self._link_chars,
                element.box,
                element.marks,
                element.names,
                self._shared_depth,
            )
            self.blocks.append(block)
            self._shared_depth = element.depth
        self._pieces, self._holder, self._link_chars = [], None, 0

    def _is_open_in_box(self, tag: str) -> bool:
        """Return whether the inline element `tag` can be closed without ending a block."""
        element = self._current
        while element.tag != tag and element is not element.box:
            element = element.parent
        return element.tag == tag

    def _close(self, tag: str) -> None:
        while True:
            element = self._current
            if element is element.box and not element.unseen:
                self.end_block()
            self._current = element.parent
            self._open[element.tag] -= 1
            self._shared_depth = min(self._shared_depth, self._current.depth)
            if element.tag == tag:
                return
