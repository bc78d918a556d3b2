"""Parse an HTML page into a tree of block elements, with visible text blocks as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# Standard HTML elements, grouped by how they affect the text of a page.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps each start tag to the open elements it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

Names = tuple[tuple[str, ...], ...]


@dataclass
class Node:
    """An element or text block. ``names`` holds the tokenized class, id, role and itemprop values.

    A text block inherits the names of the outermost named inline element that fully contains it.
    """

    tag: str
    parent: int
    names: Names = ()
    text: str = ""
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the root. Accepts any string."""
    builder = _TreeBuilder()
    # Browsers read marked sections as comments; the standard parser rejects unknown ones.
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
    builder.finish()
    return builder.nodes


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_level: int
    unseen: bool
    in_link: bool
    inline_names: Names = ()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("", -1)]
        self._open = [_OpenElement("", 0, 0, False, False)]
        self._levels_of: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self._part_names: set[Names] = set()

    def finish(self) -> None:
        """Flush the remaining text, discarding any truncated tag or comment at the end."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            for implied_tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                if self._open[level := self._open[-1].block_level].tag == implied_tag:
                    self._close_from(level)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if levels := self._levels_of.get(tag):
            contains_blocks = levels[-1] <= self._open[-1].block_level
            if not contains_blocks:
                self._close_from(levels[-1])
            elif tag in _BLOCK_TAGS or self._open[levels[-1]].unseen or tag == "a":
                self._end_block()
                self._close_from(levels[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if stripped_length := len(data.strip()):
                self._link_chars += self._open[-1].in_link and stripped_length
                self._part_names.add(self._open[-1].inline_names)

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        _, node, block_level, skip_text, in_link, inline_names = self._open[-1]
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        skip_text = (
            skip_text
            or tag in _IGNORED_TAGS
            or is_hidden
            and tag not in ("html", "body")
        )
        raw_names = (
            " ".join(attrs.get(name, "") for name in _NAME_ATTRIBUTES).split()
            if attrs
            else ()
        )
        tokenized_names = (
            tuple(map(str.lower, _NAME_PART.findall(name))) for name in raw_names
        )
        names = tuple(filter(None, tokenized_names))
        inline_names = () if tag in _BLOCK_TAGS else inline_names or names
        if tag in _BLOCK_TAGS:
            self.nodes.append(Node(tag, node, names))
            node = len(self.nodes) - 1
            block_level = len(self._open)
        self._levels_of[tag].append(len(self._open))
        in_link = in_link or "href" in attrs
        self._open.append(
            _OpenElement(tag, node, block_level, skip_text, in_link, inline_names)
        )

    def _close_from(self, level: int) -> None:
        while len(self._open) > level:
            self._levels_of[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            names = self._part_names.pop() if len(self._part_names) == 1 else ()
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(TEXT_TAG, self._open[-1].node, names, text, link_chars)
            )
        self._parts, self._link_chars, self._part_names = [], 0, set()
