"""Parse a web page into a flattened element tree and its text blocks, tolerating malformed HTML."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag categories: void (no content), skipped (never rendered as prose), and block-level (start a new text block).
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """article aside blockquote body br center details dialog div dl fieldset figure footer form header hgroup hr html
    legend main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
# Start tags that implicitly close an open element in the first set, unless one in the second set was opened after it.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"table"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Element:
    """An HTML element. `names` holds its id, classes and role. A parent always has a lower index than its children."""

    tag: str
    parent: int
    names: str = ""
    is_unread: bool = False
    in_link: bool = False
    block: int = 0


@dataclass
class TextBlock:
    """A contiguous run of text in the block element `owner`, stored as (element index, text) `pieces`."""

    owner: int
    pieces: list[tuple[int, str]]


class Page(HTMLParser):
    """A parsed HTML page, with `elements` and text `blocks` in document order. Element 0 is the root."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("html", 0)]
        self.blocks = []
        self._open = [0]
        self._open_by_tag = {}
        self._at_break = True
        self.feed(html.replace("<![", "<! ["))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            close_idx, scope_idx = (
                max(map(self._innermost, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close(close_idx if close_idx > scope_idx else 0)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        element_idx = len(self.elements)
        parent = self.elements[self._open[-1]]
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        names = " ".join(filter(None, map(attributes.get, ("id", "class", "role"))))
        is_skipped = parent.is_unread or tag in _SKIPPED_TAGS or bool(is_hidden)
        in_link = parent.in_link or "href" in attributes
        block_idx = element_idx if tag in _BLOCK_TAGS else parent.block
        self.elements.append(
            Element(tag, self._open[-1], names, is_skipped, in_link, block_idx)
        )
        self._open.append(element_idx)
        self._open_by_tag.setdefault(tag, []).append(element_idx)

    def handle_endtag(self, tag: str) -> None:
        self._at_break |= tag in _BLOCK_TAGS
        self._close(
            max(map(self._innermost, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._innermost(tag)
        )

    def handle_data(self, data: str) -> None:
        parent = self.elements[self._open[-1]]
        if parent.is_unread or (self._at_break and data.isspace()):
            return
        if self._at_break or self.blocks[-1].owner != parent.block:
            self.blocks.append(TextBlock(parent.block, []))
        self.blocks[-1].pieces.append((self._open[-1], data))
        self._at_break = False

    def _innermost(self, tag: str) -> int:
        return (self._open_by_tag.get(tag) or [0])[-1]

    def _close(self, element_idx: int) -> None:
        while element_idx and self._open[-1] >= element_idx:
            self._open_by_tag[self.elements[self._open.pop()].tag].pop()
