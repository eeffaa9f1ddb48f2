"""A lenient HTML parser that builds a tree of element and text nodes."""

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var".split()
)
UNRENDERED_TAGS = set(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg template textarea title"
    " video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "option": {"option"},
}
_WRAPPER_TAGS = {"html", "head", "body"}


@dataclass(slots=True)
class Node:
    """An element, or a text node if ``tag`` is empty. Its subtree runs from its own index to ``end`` (exclusive)."""

    tag: str
    parent: int
    end: int
    attributes: dict[str, str | None] = field(default_factory=dict)
    text: str = ""


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Unmatched end tags are ignored and missing ones inferred."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1, 1)]
        self._open = [0]
        self._open_blocks = ["body"]
        self._open_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _WRAPPER_TAGS or tag in VOID_TAGS and tag not in ("br", "hr"):
            return
        if tag == "br":
            self.handle_data(" ")
            return
        if tag == "a":
            self.handle_endtag("a")
        elif tag not in INLINE_TAGS and tag not in UNRENDERED_TAGS:
            tags_to_close = {"p", *HEADING_TAGS, *_IMPLIED_END_TAGS.get(tag, ())}
            while self._open_blocks[-1] in tags_to_close:
                self.handle_endtag(self._open_blocks[-1])
        self.nodes.append(Node(tag, self._open[-1], len(self.nodes) + 1, dict(attrs)))
        if tag not in VOID_TAGS:
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
            if tag not in INLINE_TAGS:
                self._open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        self.nodes.append(Node("", self._open[-1], len(self.nodes) + 1, text=data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> str:
        node = self.nodes[self._open.pop()]
        node.end = len(self.nodes)
        self._open_tags[node.tag] -= 1
        if node.tag not in INLINE_TAGS:
            self._open_blocks.pop()
        return node.tag
