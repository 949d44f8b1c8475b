"""Parse web pages into trees of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Maps each node kind to its HTML tags and ARIA roles.
KINDS = {
    "page": ("", ""),
    "text": ("", ""),
    "main": ("main", "main"),
    "article": ("article", "article"),
    "menu": ("nav menu", "navigation menu menubar"),
    "header": ("header", "banner"),
    "footer": ("footer address", "contentinfo"),
    "aside": ("aside dialog", "complementary dialog alert alertdialog"),
    "form": ("form fieldset", "form search"),
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6 summary caption legend", ""),
    "paragraph": ("p", ""),
    "list": ("ul ol dl", ""),
    "item": ("li dt dd", ""),
    "table": ("table thead tbody tfoot tr", ""),
    "cell": ("td th", ""),
    "inset": ("blockquote pre figure figcaption", ""),
    "box": ("div section center details hgroup hr", ""),
}

# Keywords in id and class attributes that commonly indicate an element's purpose.
HINTS = {
    "content": "article content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip",
    "frame": "colophon copyright foot footer head header masthead topbar",
    "sidebar": "aside popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice popup",
    "advert": "ad ads adsbygoogle advert advertisement banner promo sponsor sponsored",
    "form": "login newsletter search signup subscribe",
    "comment": "comment comments discussion replies reply respond responses thread",
    "meta": "author byline meta share sharing social tags",
}

KIND = {name: index for index, name in enumerate(KINDS)}

_KIND_BY_TAG = {
    tag: KIND[name] for name, (tags, _) in KINDS.items() for tag in tags.split()
}
_KIND_BY_ROLE = {
    role: KIND[name] for name, (_, roles) in KINDS.items() for role in roles.split()
}
_HINT_BITS = {
    word: 1 << n for n, words in enumerate(HINTS.values()) for word in words.split()
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = set("button input select textarea".split())
_MEDIA_TAGS = set("audio canvas iframe object svg video".split())
_IGNORED_TAGS = (
    _CONTROL_TAGS | _MEDIA_TAGS | set("noscript script style template title".split())
)

# Start tags that implicitly close the listed elements when one is the innermost open block.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Node(NamedTuple):
    """A block element or text block. Nodes are in document order, with parents before children."""

    parent: int
    depth: int
    kind: int
    hints: int = 0
    chars: int = 0
    link_chars: int = 0


class Tree(NamedTuple):
    """A parsed page: its nodes, leaf text by node index, and the nodes containing form controls."""

    nodes: list[Node]
    texts: dict[int, str]
    controls: list[int]


def parse_page(html: str) -> Tree:
    """Parse any input, including malformed HTML, into a tree.

    Unclosed elements end with their parent, and unmatched end tags close nothing.
    """
    builder = _TreeBuilder()
    # Treat marked sections as comments, as browsers do. HTMLParser would fail on most of them.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    builder.end_text()
    return builder.tree


class _OpenElement(NamedTuple):
    tag: str
    block_at: int
    node: int
    unread: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    """Builds a ``Tree``. Inline elements create no nodes and only mark text as linked or ignored."""

    def __init__(self):
        super().__init__()
        self.tree = Tree([Node(0, 0, KIND["page"])], {}, [])
        self._stack = [_OpenElement("", 0, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        kind = _KIND_BY_TAG.get(tag, KIND["box"] if "-" in tag else None)
        if kind is not None:
            self._end_implied(tag)
        elif tag == "a" and self._open_tags["a"]:
            self.handle_endtag("a")
        elif tag in _CONTROL_TAGS:
            self.tree.controls.append(self._stack[-1].node)
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        _, block_index, node, is_ignored, in_link = self._stack[-1]
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _INVISIBLE_STYLE.search(attributes["style"])
        )
        is_ignored = is_ignored or tag in _IGNORED_TAGS or bool(is_hidden)
        if kind is not None:
            nodes = self.tree.nodes
            kind = _KIND_BY_ROLE.get(attributes.get("role"), kind)
            nodes.append(
                Node(
                    node,
                    nodes[node].depth + 1,
                    kind,
                    _hint_bitmask(attributes) if attributes else 0,
                )
            )
            block_index = len(self._stack)
            node = len(nodes) - 1
        self._stack.append(
            _OpenElement(
                tag, block_index, node, is_ignored, in_link or "href" in attributes
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _KIND_BY_TAG and not self._stack[-1].unread:
            self.end_text()
        if not self._open_tags[tag]:
            return
        index = len(self._stack) - 1
        closes_blocks = (
            tag in _KIND_BY_TAG or tag in _IGNORED_TAGS or tag == "a" or "-" in tag
        )
        lower_bound = 0 if closes_blocks else self._stack[-1].block_at
        while index > lower_bound and self._stack[index].tag != tag:
            index -= 1
        if index > lower_bound:
            self._close_from(index)

    def handle_data(self, data: str) -> None:
        innermost = self._stack[-1]
        if not innermost.unread:
            self._pieces.append(data)
            self._link_chars += len(data) * innermost.linked

    def end_text(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            nodes = self.tree.nodes
            parent = self._stack[-1].node
            self.tree.texts[len(nodes)] = text
            char_counts = len(text), min(self._link_chars, len(text))
            nodes.append(
                Node(parent, nodes[parent].depth + 1, KIND["text"], 0, *char_counts)
            )
        self._pieces, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        """Flush pending text and implicitly close an open paragraph or sibling before a new block."""
        innermost = self._stack[-1]
        if innermost.unread and not self._stack[innermost.block_at].unread:
            return
        self.end_text()
        tags_to_close = ("p", *_IMPLICITLY_CLOSED_BY.get(tag, ()))
        while (block := self._stack[self._stack[-1].block_at]).tag in tags_to_close:
            self._close_from(block.block_at)

    def _close_from(self, index: int) -> None:
        while len(self._stack) > index:
            if (
                self._stack[-1].block_at == len(self._stack) - 1
                and not self._stack[-1].unread
            ):
                self.end_text()
            self._open_tags[self._stack.pop().tag] -= 1


def _hint_bitmask(attributes: dict[str, str]) -> int:
    names = " ".join(attributes.get(name, "") for name in ("id", "class", "itemprop"))
    return sum({_HINT_BITS.get(word.lower(), 0) for word in _NAME_WORD.findall(names)})
