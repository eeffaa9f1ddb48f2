"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links. Each node is scored with this density, and the node with the
highest sum of child densities is the core of the article. The lowest density on its path to the body is the
threshold for any additional content. Elements that the markup identifies as boilerplate are removed first,
since a long comment or cookie notice is as dense as any paragraph. For the same reason, the search is restricted to
article and main elements when they contain both the headline and body text.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from trendscore.llm.dom import HEADING_TAGS, INLINE_TAGS, UNRENDERED_TAGS, Node, parse
from trendscore.llm.frames import append_batch_columns

# Tags, ARIA roles and common words in class names and ids that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside button dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsense adv advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright discussion disqus foot footer gdpr header masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo recommended related replies reply respond share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Words that make a class name a modifier of the article or its layout, as in has-sidebar or tag-cookies.
_MODIFIER_WORDS = set(
    "category closed enabled free has no open tag with without".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_ARTICLE_TAGS = {"article", "main"}
# Heading ids are derived from the heading text, and "header" in a table does not mean the page header.
_NAME_CHECK_EXEMPT_TAGS = HEADING_TAGS | {"th", "thead"}
_PARAGRAPH_TAGS = {"", "p", "pre", *HEADING_TAGS}
# These tags only structure body text, so the article root is the element that contains them.
_TEXT_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "blockquote dd details dl figure li ol table tbody thead tr ul".split()
)

# An unrelated block is included if its density sum reaches this fraction of the maximum.
_COMPETING_DENSITY_RATIO = 0.5
# A block whose links exceed this fraction of its characters is a menu, regardless of its position.
_MENU_LINK_RATIO = 0.8


def extract_main_text(
    pages: DataFrame, *, html_col: str = "html", separator: str = " "
) -> DataFrame:
    """Append a ``text`` column with the article's blocks in document order, joined by ``separator``.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only
    pages produce an empty string. Malformed HTML is parsed on a best-effort basis, with no limit on length or
    nesting depth. Ties in density sum go to the first block. Does not shuffle.
    """
    return append_batch_columns(
        pages,
        [html_col],
        lambda htmls: [
            [
                separator.join(extract_main_blocks(html or ""))
                for html in htmls.to_pylist()
            ]
        ],
        "text string",
    )


def extract_main_blocks(html: str) -> list[str]:
    """Return the text of the paragraphs, headings and other blocks in a page's article."""
    blocks = _build_blocks(parse(html))
    _compute_densities(blocks)
    for root in _find_content_roots(blocks):
        root.chosen = True
    for block in blocks[1:]:
        block.chosen = (block.chosen or block.parent.chosen) and not block.is_menu
    return [block.text for block in blocks if block.chosen and block.text]


@dataclass(slots=True, eq=False)
class _Block:
    """A block element, or a run of text and inline elements if ``tag`` is empty, with counts over its subtree."""

    tag: str
    parent: "_Block | None"
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list["_Block"] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    chosen: bool = False

    @property
    def is_menu(self) -> bool:
        return (
            self.tag not in _PARAGRAPH_TAGS
            and self.links > 1
            and self.link_chars > _MENU_LINK_RATIO * self.chars
        )

    def path_to_body(self) -> list["_Block"]:
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


def _build_blocks(nodes: list[Node]) -> list[_Block]:
    """Build the non-boilerplate blocks in document order, merging inline elements into runs and counting links."""
    blocks = [_Block("body", None)]
    block_by_node = {0: blocks[0]}
    in_link = {0: False}

    def add_block(block: _Block) -> _Block:
        block.parent.children.append(block)
        blocks.append(block)
        return block

    for index in _skip_boilerplate(nodes):
        node = nodes[index]
        parent = block_by_node[index] = block_by_node[node.parent]
        opens_link = node.tag == "a" and "href" in node.attributes
        in_link[index] = opens_link or in_link[node.parent]
        if node.tag and node.tag not in INLINE_TAGS:
            block_by_node[index] = add_block(_Block(node.tag, parent, node.attributes))
            continue
        run = (
            parent.children[-1]
            if parent.children and not parent.children[-1].tag
            else add_block(_Block("", parent))
        )
        run.pieces.append(node.text)
        run.links += opens_link
        run.link_chars += len(" ".join(node.text.split())) if in_link[index] else 0
    return blocks


def _skip_boilerplate(nodes: list[Node]) -> Iterator[int]:
    """Yield node indices below the body. Boilerplate elements are kept as separators, but their content is skipped."""
    # Prefix sums give the counts for any subtree.
    chars, titles, mains = [0], [0], [0]
    for node in nodes:
        chars.append(
            chars[-1]
            + (
                len(node.text.strip())
                if nodes[node.parent].tag not in UNRENDERED_TAGS
                else 0
            )
        )
        titles.append(titles[-1] + (node.tag == "h1"))
        mains.append(mains[-1] + (node.tag == "main"))

    index, article_end = 1, 0
    while index < len(nodes):
        node = nodes[index]
        yield index
        markers = _boilerplate_markers(node) if node.tag else None
        if (
            node.tag in _ARTICLE_TAGS
            or markers
            and any(words & _ARTICLE_WORDS for words in _class_and_id_words(node))
        ):
            article_end = max(article_end, node.end)
        if markers:
            has_title = titles[node.end] > titles[index]
            has_most_text = 2 * (chars[node.end] - chars[index]) > chars[-1]
            wraps_page = (
                mains[node.end] > mains[index]
                or has_title
                and has_most_text
                and "header" not in markers
            )
            if markers == {"header"} and index < article_end and node.tag != "article":
                yield from _headings_within(nodes, index)
                index = node.end
                continue
            if "hidden" in markers or not (
                wraps_page or has_title and node.tag == "article"
            ):
                index = node.end
                continue
        index += 1


def _headings_within(nodes: list[Node], header_index: int) -> Iterator[int]:
    """Yield the indices of elements and heading text in an article header, dropping text such as bylines and dates."""
    heading_end = 0
    for index in range(header_index + 1, nodes[header_index].end):
        if nodes[index].tag in HEADING_TAGS:
            heading_end = nodes[index].end
        if (
            nodes[index].tag
            or index < heading_end
            and nodes[nodes[index].parent].tag not in UNRENDERED_TAGS
        ):
            yield index


def _boilerplate_markers(node: Node) -> set[str]:
    attrs = node.attributes
    style = (attrs.get("style") or "").replace(" ", "").lower()
    if (
        node.tag in UNRENDERED_TAGS
        or "hidden" in attrs
        or "display:none" in style
        or "visibility:hidden" in style
    ):
        return {"hidden"}
    markers = {node.tag} & _BOILERPLATE_TAGS | {attrs.get("role")} & _BOILERPLATE_ROLES
    is_code_comment = node.tag in INLINE_TAGS and attrs.get("class") == "comment"
    if node.tag in _NAME_CHECK_EXEMPT_TAGS or is_code_comment:
        return markers
    return markers.union(
        *(
            words & _BOILERPLATE_WORDS
            for words in _class_and_id_words(node)
            if not words & _MODIFIER_WORDS
        )
    )


def _class_and_id_words(node: Node) -> Iterator[set[str]]:
    """Yield the set of lowercase words in each of an element's class names and in its id."""
    for (
        name
    ) in f"{node.attributes.get('class') or ''} {node.attributes.get('id') or ''}".split():
        yield {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}


def _compute_densities(blocks: list[_Block]) -> None:
    for block in reversed(blocks[1:]):
        if not block.tag:
            block.text = " ".join("".join(block.pieces).split())
            block.chars, block.tags = len(block.text), block.links
        block.parent.chars += block.chars
        block.parent.link_chars += block.link_chars
        block.parent.links += block.links
        block.parent.tags += block.tags + bool(block.tag and block.chars)
    for block in blocks:
        block.density = _composite_density(block, blocks[0])
        if block.parent:
            block.parent.density_sum += block.density


def _composite_density(block: _Block, body: _Block) -> float:
    """Return characters per tag, weighted by a log factor that is large without links and 0 if all text is linked."""
    if not block.chars:
        return 0.0
    chars = block.chars
    linked = block.link_chars
    tags = max(block.tags, 1)
    # Assume at least one link character per page; otherwise the log base would be 1.
    base = math.log(
        chars / max(chars - linked, 1) * linked
        + max(body.link_chars, 1) / body.chars * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(max(chars / max(linked, 1) * tags / max(block.links, 1), 1), base)
    )


def _find_content_roots(blocks: list[_Block]) -> list[_Block]:
    """Return the roots of the subtrees that make up the article."""
    candidates = _find_candidate_blocks(blocks)
    best = max(
        (block for block in candidates if block.tag not in _PARAGRAPH_TAGS),
        key=lambda block: block.density_sum,
    )
    path = best.path_to_body()
    threshold = min(block.density for block in path)
    core = _find_enclosing_article(best) or next(
        block for block in path if block.tag not in _TEXT_BLOCK_TAGS
    )
    candidate_set = set(candidates)
    roots, core_path = [core], core.path_to_body()
    for current in core_path[:-1]:
        for sibling in current.parent.children:
            if sibling is current:
                continue
            is_similar = sibling.tag == current.tag and sibling.attributes.get(
                "class"
            ) == current.attributes.get("class")
            is_continuation = is_similar and (
                current.tag in ("article", "section") or "class" in current.attributes
            )
            # Text blocks next to the core are part of the article, unless their only common ancestor is the body or
            # the core is an article element, which explicitly delimits its content.
            is_text = sibling.tag in (
                _TEXT_BLOCK_TAGS
                if current.parent.parent and core.tag != "article"
                else HEADING_TAGS
            )
            is_content = (
                is_text
                and current.chars == core.chars
                or is_continuation
                and sibling.density >= _COMPETING_DENSITY_RATIO * threshold
            )
            if is_content and sibling in candidate_set:
                roots.append(sibling)
            else:
                roots += _find_competing_blocks(
                    sibling,
                    threshold,
                    _COMPETING_DENSITY_RATIO * best.density_sum,
                    candidate_set,
                )
    # An article element that holds just the introduction is too short to compete with the body on density.
    intro = next(
        filter(
            None,
            (_find_enclosing_article(block) for block in blocks if block.tag == "h1"),
        ),
        None,
    )
    return [*roots, intro] if intro else roots


def _find_enclosing_article(block: _Block) -> _Block | None:
    return next(
        (ancestor for ancestor in block.path_to_body() if ancestor.tag == "article"),
        None,
    )


def _find_candidate_blocks(blocks: list[_Block]) -> list[_Block]:
    """Return the blocks in article and main elements if they include an h1 and multiple text runs, else all blocks."""
    article_blocks = set()
    for block in blocks:
        if block.tag in _ARTICLE_TAGS or block.parent in article_blocks:
            article_blocks.add(block)
    n_text_runs = sum(
        bool(block.text) and block.parent.tag not in HEADING_TAGS
        for block in article_blocks
    )
    has_full_article = n_text_runs > 1 and any(
        block.tag == "h1" for block in article_blocks
    )
    return (
        [block for block in blocks if block in article_blocks]
        if has_full_article
        else blocks
    )


def _find_competing_blocks(
    root: _Block, threshold: float, min_density_sum: float, candidates: set[_Block]
) -> Iterator[_Block]:
    """Yield articles and multi-block groups that reach ``min_density_sum``, pruning subtrees below ``threshold``."""
    stack = [root]
    while stack:
        block = stack.pop()
        if block.density >= threshold:
            is_group = (
                block.tag == "article"
                or sum(child.chars > 0 for child in block.children) > 1
            )
            if (
                block.density_sum >= min_density_sum
                and is_group
                and block in candidates
            ):
                yield block
            else:
                stack += block.children
