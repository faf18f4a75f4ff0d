"""Parse HTML into a tree of block elements with visible text blocks as leaves. Tolerates any malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"

# HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | {
    TEXT,
    *"p ul ol li dl dt dd blockquote pre figure figcaption address caption hgroup".split(),
}
_BLOCK_TAGS = PROSE_TAGS | set(
    "article aside center details dialog div fieldset footer form header main menu nav section summary "
    "table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}\b|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply search share sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)

_MAX_DEPTH = 100
# Matches a comment, declaration or tag (capturing its slash, name and attributes). End of input terminates any of them.
_MARKUP = re.compile(
    r"""(?s)<!(?=--).*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate to eight digits, already beyond the Unicode range, since Python rejects integers with thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Node:
    """A block element or text block. ``furniture`` is true if the markup identifies it as boilerplate."""

    tag: str
    label: str
    parent: "Node | None" = None
    furniture: bool = False
    text: str = ""
    linked_chars: int = 0
    children: list["Node"] = field(default_factory=list)

    def leaves(self) -> Iterator["Node"]:
        """Yield the text blocks in this subtree in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            if node.text:
                yield node
            stack += reversed(node.children)

    def ancestors(self) -> Iterator["Node"]:
        node = self
        while node := node.parent:
            yield node

    def lies_in(self, tag: str) -> bool:
        return any(node.tag == tag for node in self.ancestors())


def parse_page(html: str) -> Node:
    """Parse an HTML page into a tree, omitting elements without visible text."""
    builder = _TreeBuilder()
    pos = int(html.startswith("\ufeff"))
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        (closing, tag, attributes), pos = markup.groups(""), markup.end()
        tag = tag.lower()
        if closing:
            builder.end_tag(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            )
        elif tag and not (tag in _IGNORED_TAGS and attributes.endswith("/")):
            builder.start_tag(tag, attributes)
    builder.add_text(html[pos:])
    builder.end_block()
    _propagate_boilerplate(builder.root)
    return builder.root


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body", "body")
        self._open: list[tuple[str, Node]] = [("body", self.root)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._link_depth: int | None = None
        # The element whose content is being skipped, and the tags that are open within it.
        self._skipping: str | None = None
        self._skipped_tags: Counter[str] = Counter()

    def start_tag(self, tag: str, attributes: str) -> None:
        if self._skipping:
            self._skipped_tags[tag] += 1
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._start(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(attributes)
                },
            )

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        classes, elem_id, role = (
            attributes.get(key, "") for key in ("class", "id", "role")
        )
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        # Ignore heading and section ids, which are often slugs generated from their text.
        hints = (
            f"{classes} {role}"
            if tag in HEADINGS or elem_id.count("-") > 1
            else f"{classes} {elem_id} {role}"
        )
        markers = _BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _WORD.findall(hints))
        ) | _BOILERPLATE_TAGS & {tag}
        if tag in HEADINGS or self._open_tags["article"] or self._open_tags["main"]:
            markers -= {"header"}

        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
            parent = self._open[-1][1]
            label = " ".join([tag, *_DIGITS.sub("", classes or elem_id).split()[:1]])
            node = (
                Node(tag, label, parent, hidden or bool(markers))
                if len(self._open) < _MAX_DEPTH
                else parent
            )
            self._open.append((tag, node))
            self._open_tags[tag] += 1
        elif tag in _IGNORED_TAGS or hidden or markers and not self._open_tags["pre"]:
            self._skipping, self._skipped_tags = tag, Counter([tag])
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)

    def end_tag(self, tag: str) -> None:
        if self._skipping:
            if self._skipped_tags[tag]:
                self._skipped_tags[tag] -= 1
                self._skipping = (
                    self._skipping if self._skipped_tags[self._skipping] else None
                )
                return
            if not self._open_tags[tag]:
                return
            self._skipping = None
        if tag == "a":
            self._link_depth = None
        elif tag in _BLOCK_TAGS or tag == "br":
            self.end_block()
            if self._open_tags[tag]:
                while self._close() != tag:
                    pass

    def add_text(self, text: str) -> None:
        if text and not self._skipping:
            text = unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
            self._parts.append(text)
            if self._link_depth is not None:
                self._linked_chars += len(text.strip())

    def end_block(self) -> None:
        """Flush buffered text to a leaf node. Elements are attached to the tree when they first receive text."""
        if text := " ".join("".join(self._parts).split()):
            node = Node(
                TEXT,
                TEXT,
                self._open[-1][1],
                text=text,
                linked_chars=min(self._linked_chars, len(text)),
            )
            while node.parent:
                node.parent.children.append(node)
                if len(node.parent.children) > 1:
                    break
                node = node.parent
        self._parts, self._linked_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        self.end_block()
        if self._open[-1][0] == "p" or self._open[-1][0] in HEADINGS:
            self._close()
        tags_to_close, boundary_tags = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        for open_tag, _ in reversed(self._open[-_MAX_DEPTH:]) if tags_to_close else ():
            if open_tag in tags_to_close:
                self.end_tag(open_tag)
            if open_tag in tags_to_close or open_tag in boundary_tags:
                break

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if self._link_depth is not None and len(self._open) < self._link_depth:
            self._link_depth = None
        return tag


def _propagate_boilerplate(root: Node) -> None:
    """Propagate the boilerplate flag to descendants, except from page wrappers such as a form or "with-sidebar".

    A page wrapper contains either a ``main`` element, or an ``h1`` and most of the page's non-link text.
    """
    boilerplate_nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.furniture and _is_page_wrapper(node, root):
            node.furniture = False
        (boilerplate_nodes if node.furniture else stack).extend(node.children)
    while boilerplate_nodes:
        node = boilerplate_nodes.pop()
        node.furniture = True
        boilerplate_nodes += node.children


def _is_page_wrapper(node: Node, root: Node) -> bool:
    tags, stack = set(), [node]
    while stack:
        current = stack.pop()
        tags.add(current.tag)
        stack += current.children
    if "main" in tags:
        return True
    if (
        "h1" not in tags
        or node.tag in _BOILERPLATE_TAGS - {"form"}
        and "article" not in tags
    ):
        return False
    node_chars, page_chars = (
        sum(len(leaf.text) - leaf.linked_chars for leaf in tree.leaves())
        for tree in (node, root)
    )
    return 2 * node_chars > page_chars
