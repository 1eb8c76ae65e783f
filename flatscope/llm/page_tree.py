"""Parse a web page into text blocks and a compact tree of the block-level elements that contain them.

Inline markup is flattened, and siblings with the same structure, such as paragraphs, list items or table
rows, are merged into one node. Pages with the same layout thus have nearly the same tree regardless of length.
"""

import json
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from flatscope.functions.markup import LenientParser

TEXT_NODE_TAG = "#text"

# HTML tags grouped by role.
TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre ul".split()
) | {TEXT_NODE_TAG}
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section summary "
    "table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Words in class names, ids and ARIA roles that indicate boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Class names that describe a state, a topic or the article's own header are not boilerplate hints.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?:has|with|no|tag|category)[-_]|(?:article|content|entry|post|story)[-_]+header"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Start tag -> (open tags that it implicitly closes, scope tags that stop the search for them).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Deeper elements still separate blocks but get no node, which bounds the recursion depth of tree traversals.
_MAX_DEPTH = 100


@dataclass
class Block:
    """Text between block-level tags. ``prose`` counts non-link characters and ``furniture`` flags boilerplate."""

    text: str
    prose: int
    furniture: bool = False


@dataclass
class Node:
    """An element, or ``repeats`` merged siblings. ``blocks`` holds the indices of the blocks it directly contains."""

    tag: str
    name: str = ""
    children: list["Node"] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    repeats: int = 1
    shape: int = 0

    def all_blocks(self) -> list[int]:
        return self.blocks + [
            block for child in self.children for block in child.all_blocks()
        ]

    def adopt(self, child: "Node") -> None:
        """Add a closed child. Text elements merge with any same-shape sibling, containers only with the previous one."""
        child.shape = hash(
            (
                child.tag,
                child.name,
                *(grandchild.shape for grandchild in child.children),
            )
        )
        for sibling in self.children[-_MAX_DEPTH if child.tag in TEXT_TAGS else -1 :]:
            if sibling.shape == child.shape:
                sibling.repeats += 1
                sibling._absorb(child)
                return
        self.children.append(child)

    def _absorb(self, other: "Node") -> None:
        self.blocks += other.blocks
        for child, other_child in zip(self.children, other.children, strict=True):
            child._absorb(other_child)


class Page(NamedTuple):
    """A parsed page, with its blocks in document order."""

    root: Node
    blocks: list[Block]
    title: str

    def to_json(self) -> str:
        def serialize_node(node: Node) -> list:
            return [
                node.tag,
                node.name,
                [serialize_node(child) for child in node.children],
                node.blocks,
                node.repeats,
            ]

        blocks = [(block.text, block.prose, block.furniture) for block in self.blocks]
        return json.dumps(
            [serialize_node(self.root), blocks, self.title],
            ensure_ascii=False,
            separators=(",", ":"),
        )

    @classmethod
    def from_json(cls, text: str) -> "Page":
        def deserialize_node(
            tag: str, name: str, children: list, blocks: list[int], repeats: int
        ) -> Node:
            return Node(
                tag,
                name,
                [deserialize_node(*child) for child in children],
                blocks,
                repeats,
            )

        root, blocks, title = json.loads(text)
        return cls(deserialize_node(*root), [Block(*block) for block in blocks], title)


def parse_page(html: str | None) -> Page:
    """Parse any text as HTML. As in a browser, an unterminated tag or comment consumes the rest of the input."""
    parser = _PageParser()
    parser.feed(f"{html or ''}\n")
    return parser.finish()


class _OpenElement(NamedTuple):
    """An element that is not closed yet, and the parser state at its start tag."""

    tag: str
    node: Node | None
    unseen: bool
    hinted: bool
    first_block: int
    headlines: int
    mains: int


class _PageParser(LenientParser):
    def __init__(self):
        super().__init__()
        self._nodes = [Node("body")]
        self._open = []
        self._depths = Counter()
        self._blocks = []
        self._parts = []
        self._title = []
        self._linked = self._unseen = self._headlines = self._mains = 0
        self._after_break = self._prose_after_headline = False
        self._hinted = []

    def finish(self) -> Page:
        """Close all elements and flag boilerplate blocks. Hints that would also flag the article are ignored."""
        self._close_down_to(0)
        self._end_block()
        prose_lengths = [block.prose for block in self._blocks]
        total_prose = sum(prose_lengths)
        for span, tag, has_main, has_headline in self._hinted:
            prose_ratio = sum(prose_lengths[span]) / max(total_prose, 1)
            if not (
                has_main
                or has_headline
                and prose_ratio > 0.5
                or tag == "form"
                and prose_ratio > 0.95
            ):
                for block in self._blocks[span]:
                    block.furniture = True
        return Page(
            self._nodes[0], self._blocks, " ".join("".join(self._title).split())
        )

    def handle_starttag(self, tag, attrs):
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        has_hint = self._is_hinted(tag, attributes)
        is_ignored = tag in _IGNORED_TAGS or _is_hidden(attributes)
        node = None
        if tag in TEXT_TAGS or tag in _CONTAINER_TAGS:
            self._close_implied(tag)
            self._end_block()
            if len(self._nodes) < _MAX_DEPTH:
                node = Node(
                    tag,
                    re.sub(
                        r"\d+",
                        "",
                        attributes.get("class") or attributes.get("id") or "",
                    ),
                )
                self._nodes.append(node)
        elif has_hint and tag in ("a", "ins", "span"):
            has_hint, is_ignored = False, True
        self._open.append(
            _OpenElement(
                tag,
                node,
                is_ignored,
                has_hint,
                len(self._blocks),
                self._headlines,
                self._mains,
            )
        )
        self._depths[tag] += 1
        self._unseen += is_ignored
        self._headlines += tag == "h1"
        self._mains += tag == "main"

    def handle_endtag(self, tag):
        if self._depths[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._close_down_to(depth)

    def handle_data(self, data):
        if self._depths["title"]:
            self._title.append(data)
        elif not self._unseen:
            self._parts.append(data)
            self._linked += len(data) if self._depths["a"] else 0
            self._after_break = self._after_break and data.isspace()

    def _is_hinted(self, tag: str, attributes: dict) -> bool:
        if tag in ("main", "h1") or self._depths["pre"] or self._depths["code"]:
            return False
        hints = {tag} & _BOILERPLATE_TAGS
        for key in attributes.keys() & {"class", "id", "role"}:
            for name in (attributes[key] or "").split():
                if not _IGNORED_NAME_PATTERN.match(name):
                    hints |= _BOILERPLATE_WORDS.intersection(
                        word.lower() for word in _NAME_WORD_PATTERN.findall(name)
                    )
        if self._depths["article"] or self._depths["main"]:
            hints -= {"header"}
        return bool(hints) or tag == "article" and self._follows_article()

    def _follows_article(self) -> bool:
        """Return whether an open ``article`` already has a headline and a paragraph. Nested articles are then comments."""
        outer_article = next(
            (
                element
                for element in self._open[:_MAX_DEPTH]
                if element.tag == "article"
            ),
            None,
        )
        return (
            outer_article is not None
            and self._headlines > outer_article.headlines
            and self._prose_after_headline
        )

    def _close_implied(self, tag: str) -> None:
        self.handle_endtag("p")
        tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        if any(self._depths[name] for name in tags_to_close):
            for depth in reversed(range(len(self._open))):
                if self._open[depth].tag in tags_to_close:
                    self._close_down_to(depth)
                if depth == len(self._open) or self._open[depth].tag in scope_tags:
                    return

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            if element.tag in TEXT_TAGS or element.tag in _CONTAINER_TAGS:
                self._end_block()
            if element.node is not None:
                self._nodes.pop()
                self._nodes[-1].adopt(element.node)
            if element.hinted:
                content_flags = (
                    self._mains > element.mains,
                    self._headlines > element.headlines,
                )
                self._hinted.append(
                    (
                        slice(element.first_block, len(self._blocks)),
                        element.tag,
                        *content_flags,
                    )
                )
            self._depths[element.tag] -= 1
            self._unseen -= element.unseen

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            parent = self._nodes[-1]
            block_index = len(self._blocks)
            self._blocks.append(Block(text, max(len(text) - self._linked, 0)))
            if parent.tag in ("h1", "p"):
                self._prose_after_headline = (
                    parent.tag == "p" and not self._depths["header"]
                )
            if parent.tag in TEXT_TAGS:
                parent.blocks.append(block_index)
            else:
                parent.adopt(Node(TEXT_NODE_TAG, blocks=[block_index]))
        self._parts, self._linked, self._after_break = [], 0, False


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
