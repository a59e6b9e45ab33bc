"""Parse HTML pages into trees of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Maps each element role to its tags and to the class, id or role keywords that suggest it.
ROLES = {
    "content": (
        "article main",
        "article main content post entry story body text prose",
    ),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tags",
    ),
    "header": ("header", "header masthead topbar banner logo"),
    "footer": ("footer", "footer foot contentinfo copyright colophon legal"),
    "sidebar": (
        "aside",
        "aside sidebar side complementary widget related share sharing social",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert modal popup dialog disclaimer",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    ),
    "form": ("form fieldset", "form search subscribe newsletter signup login"),
    "comments": ("", "comment comments reply replies respond responses discussion"),
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
    "paragraph": ("p pre blockquote figcaption", ""),
    "list": ("ul ol dl li dt dd", ""),
    "table": ("table thead tbody tfoot tr td th caption", ""),
}
ROLE_BITS = {role: 1 << position for position, role in enumerate(ROLES)}
# Roles of the boilerplate around an article.
BOILERPLATE_MASK = sum(
    ROLE_BITS[role]
    for role in "menu header footer sidebar notice advert form comments".split()
)
# On training pages, this attribute labels an element's text as main text (1) or not (0).
LABEL_ATTRIBUTE = "data-main-text"

_TAG_ROLES = {
    tag: ROLE_BITS[role] for role, (tags, _) in ROLES.items() for tag in tags.split()
}
_WORD_ROLES = {
    word: ROLE_BITS[role]
    for role, (_, keywords) in ROLES.items()
    for word in keywords.split()
}
_ROLE_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop"})
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tag groups from the HTML standard: inline elements, void elements, elements whose content is not
# rendered as text, and the open elements that each start tag implicitly closes.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta "
    "nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_TAGS_CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())


@dataclass(slots=True)
class Node:
    """An element or a `text` block. Its subtree spans from its own index to `end` (exclusive)."""

    parent: int
    end: int
    tag_roles: int = 0
    named_roles: int = 0
    label: bool | None = None
    text: str = ""
    link_chars: int = 0


def parse(pages: list[str]) -> list[Node]:
    """Parse pages into a flat node list in document order. Each page has one root with parent -1."""
    nodes = []
    for page in pages:
        _TreeBuilder(nodes).read(page)
    return nodes


class _TreeBuilder(HTMLParser):
    """Lenient parser that, like a browser, closes unclosed tags and ignores unmatched end tags."""

    def __init__(self, nodes: list[Node]):
        super().__init__()
        self._nodes = nodes
        self._pieces = []
        self._link_chars = 0
        # Stack of open elements as (tag, index of the node that owns the content, is visible).
        self._open = [("", len(nodes), True)]
        self._open_tags = Counter()
        self._link_depth = 0
        nodes.append(Node(-1, 0))

    def read(self, page: str) -> None:
        self.feed(page.removeprefix("\N{BYTE ORDER MARK}"))
        self.close()
        while self._open:
            self._close_element()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named_roles, label, hidden = _read_attributes(attrs)
        if tag == "br":
            self.handle_data(" ")
        elif tag in _IGNORED_TAGS or (
            hidden and tag in _INLINE_TAGS and tag not in _VOID_TAGS
        ):
            self._push(tag, self._open[-1][1], False)
        elif tag == "a":
            self._link_depth = len(self._open)
        elif tag not in _INLINE_TAGS:
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, _TAGS_CLOSED_BY_BLOCK
            ):
                self._close_element()
            _, parent, visible = self._open[-1]
            if visible:
                self._end_block()
            if tag in _VOID_TAGS:
                return
            if hidden and tag not in ("html", "body") or not visible:
                self._push(tag, parent, False)
            else:
                label = self._nodes[parent].label if label is None else label
                self._push(tag, len(self._nodes), True)
                self._nodes.append(
                    Node(parent, 0, _TAG_ROLES.get(tag, 0), named_roles, label)
                )

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags.get(tag):
            while self._close_element() != tag:
                pass
        elif tag == "p" and self._open[-1][2]:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._pieces.append(data)
            if self._link_depth:
                self._link_chars += len(data.strip())

    def _push(self, tag: str, node_idx: int, visible: bool) -> None:
        self._open.append((tag, node_idx, visible))
        self._open_tags[tag] += 1

    def _close_element(self) -> str:
        tag, node_idx, visible = self._open[-1]
        if visible:
            self._end_block()
            self._nodes[node_idx].end = len(self._nodes)
        self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._open[-1][1]
            link_chars = min(self._link_chars, len(text))
            label = self._nodes[parent].label
            self._nodes.append(
                Node(parent, len(self._nodes) + 1, 0, 0, label, text, link_chars)
            )
        self._pieces, self._link_chars = [], 0


def _read_attributes(
    attrs: list[tuple[str, str | None]],
) -> tuple[int, bool | None, bool]:
    roles, label, hidden = 0, None, False
    for name, value in attrs:
        if name in _ROLE_ATTRIBUTES:
            for word in _WORD_PATTERN.findall(value or ""):
                roles |= _WORD_ROLES.get(word.lower(), 0)
        elif name == LABEL_ATTRIBUTE:
            label = value == "1"
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            hidden = True
    return roles, label, hidden
