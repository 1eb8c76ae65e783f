"""Wrapper induction: separate a site's shared template from the content that varies between its pages.

Pages are merged into one tree of slots by simple tree matching. Text found on most pages, and slots
whose text mostly repeats, are classified as template. The article is the slot with the most
page-specific prose, from the headline up to any heading that starts the comments section. Menus and
adverts also vary between pages, so markup hints are used as well.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

import xxhash

from flatscope.llm.page_tree import TEXT_TAGS, Node, Page

_BODY = "body"
_HEADLINE = "headline"
_TEMPLATE = "template"
_ROTATING = "rotating"
_ENDING = "ending"

# Headings that mark the end of an article, such as those of comments or related posts.
_END_HEADING_PATTERN = re.compile(
    r"(?i)(?:\d+ )?(?:(?:reader|user) )?(?:comments?|repl(?:y|ies)|responses)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)"
)
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())

# Minimum fraction and minimum number of distinct pages a text must appear on to count as constant.
_CONSTANT_TEXT_RATIO = 0.8
_MIN_SUPPORT = 3

# Long sibling lists are aligned in chunks of this size, which keeps the cost linear in their length.
_STRETCH = 100

# Score multiplier for prose inside an ``article`` element or next to the headline.
_POSITION_BONUS = 4


@dataclass
class Slot:
    """A position in the site layout. During induction, ``texts`` collects each page's text at this position."""

    tag: str
    name: str
    role: str = ""
    children: list["Slot"] = field(default_factory=list)
    texts: list["_Text"] = field(default_factory=list)

    def descendants(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.descendants()


class _Text(NamedTuple):
    """A text block of a sample page. ``records`` is the size of its group of similar records, such as comments."""

    page: int
    digest: int
    size: int
    prose: int
    records: int
    opens_aftermath: bool


class Match(NamedTuple):
    """A slot, its aligned node, the total alignment score (``worth``), and the matches of their children."""

    slot: Slot
    node: Node
    worth: int
    children: tuple["Match", ...]


class Wrapper(NamedTuple):
    """A site's layout with the roles of its slots, and the digests of its constant texts."""

    root: Slot
    constants: frozenset[int]


def match_trees(slot: Slot, node: Node) -> Match:
    """Find the best alignment that preserves hierarchy and order (simple tree matching). Equal names score higher."""
    score = 4 if slot.name == node.name else 1
    children = ()
    for start in range(0, min(len(slot.children), len(node.children)), _STRETCH):
        gain, matches = _align_nodes(
            slot.children[start : start + _STRETCH],
            node.children[start : start + _STRETCH],
        )
        score, children = score + gain, children + matches
    return Match(slot, node, score, children)


def induce_wrapper(
    pages: Iterable[Page], known_constants: frozenset[int] = frozenset()
) -> Wrapper:
    """Induce a wrapper from a site's deduplicated sample pages. With a single page, all text counts as varying."""
    root, samples = Slot("body", ""), []
    for page in pages:
        sizes = {
            _digest(block.text): block.prose
            for block in page.blocks
            if not block.furniture
        }
        if not any(_is_duplicate(page.title, sizes, *sample) for sample in samples):
            _merge(match_trees(root, page.root), page, len(samples), 1)
            samples.append((page.title, sizes))
    page_counts = Counter(digest for _, sizes in samples for digest in sizes)
    min_pages = max(_MIN_SUPPORT, _CONSTANT_TEXT_RATIO * len(samples))
    constants = known_constants | {
        digest for digest, count in page_counts.items() if count >= min_pages
    }
    repeated = constants | {
        digest for digest, count in page_counts.items() if count > 1
    }
    _mark_template(root, repeated)
    _mark_article(root, repeated)
    _mark_end_headings(root)
    return Wrapper(root, constants | _rotating_texts(root) & repeated)


def extract_main_text(page: Page, wrapper: Wrapper | None) -> str:
    """Return the article's blocks, one per line. If the wrapper does not match, induce one from the page alone."""
    constants = wrapper.constants if wrapper else frozenset()
    return "\n".join(
        wrapper
        and _extract_article_blocks(page, wrapper)
        or _extract_article_blocks(page, induce_wrapper([page], constants))
    )


def _align_nodes(slots: list[Slot], nodes: list[Node]) -> tuple[int, tuple[Match, ...]]:
    current_row = [(0, ())] * (len(nodes) + 1)
    for slot in slots:
        previous_row, current_row = current_row, [(0, ())]
        for index, node in enumerate(nodes):
            best = (
                current_row[-1]
                if current_row[-1][0] > previous_row[index + 1][0]
                else previous_row[index + 1]
            )
            if slot.tag == node.tag:
                match = match_trees(slot, node)
                if previous_row[index][0] + match.worth > best[0]:
                    best = (
                        previous_row[index][0] + match.worth,
                        (*previous_row[index][1], match),
                    )
            current_row.append(best)
    return current_row[-1]


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode())


def _is_duplicate(
    title: str, sizes: dict[int, int], other_title: str, other_sizes: dict[int, int]
) -> bool:
    shared_size = sum(size for digest, size in sizes.items() if digest in other_sizes)
    return shared_size >= (0.5 if title and title == other_title else 0.95) * sum(
        sizes.values()
    )


def _merge(match: Match, page: Page, page_index: int, n_records: int) -> None:
    """Add the node's texts to its slot, and insert new slots for its unmatched children in document order."""
    slot, node = match.slot, match.node
    if len(node.children) > 1:
        n_records *= node.repeats
    for block in (page.blocks[index] for index in node.blocks):
        if not block.furniture:
            is_end = node.tag in _SUBHEADINGS and bool(
                _END_HEADING_PATTERN.fullmatch(block.text)
            )
            slot.texts.append(
                _Text(
                    page_index,
                    _digest(block.text),
                    len(block.text),
                    block.prose,
                    n_records,
                    is_end,
                )
            )
    matches_by_node = {
        id(child_match.node): child_match for child_match in match.children
    }
    position = 0
    for child in node.children:
        child_match = matches_by_node.get(id(child))
        if child_match is None:
            child_match = Match(Slot(child.tag, child.name), child, 0, ())
            slot.children.insert(position, child_match.slot)
        while slot.children[position] is not child_match.slot:
            position += 1
        position += 1
        _merge(child_match, page, page_index, n_records)


def _mark_template(slot: Slot, repeated: frozenset[int]) -> None:
    """Mark named slots with mostly repeated text, and link-heavy containers and lists, as template.

    An unnamed container with mostly repeated text, such as rotating adverts, may hold content on
    another page, so only its repeated texts are treated as template.
    """
    for child in slot.children:
        texts = [
            text for descendant in child.descendants() for text in descendant.texts
        ]
        total_size = sum(text.size for text in texts)
        prose_size = sum(text.prose for text in texts)
        pages_with_unique_text = {
            text.page for text in texts if text.digest not in repeated
        }
        n_pages = len({text.page for text in texts})
        is_repetitive = (
            len(pages_with_unique_text) < (1 - _CONSTANT_TEXT_RATIO) * n_pages
        )
        link_heavy = (
            child.tag in ("div", "ul", "ol", "section")
            and prose_size < (1 - _CONSTANT_TEXT_RATIO) * total_size
        )
        if is_repetitive and child.name or link_heavy:
            child.role = _TEMPLATE
        elif is_repetitive and child.tag == "div" and n_pages >= _MIN_SUPPORT:
            child.role = _ROTATING
        _mark_template(child, repeated)


def _mark_article(root: Slot, repeated: frozenset[int]) -> None:
    def measure_prose(slot: Slot) -> float:
        own_prose = sum(
            text.prose / text.records
            for text in slot.texts
            if text.digest not in repeated
        )
        return own_prose + sum(
            measure_prose(child) for child in slot.children if child.tag in TEXT_TAGS
        )

    def iter_paths(path: list[Slot]) -> Iterator[list[Slot]]:
        yield path
        for child in path[-1].children:
            yield from iter_paths([*path, child])

    def score_path(path: list[Slot]) -> float:
        near_headline = any(
            child.role == _HEADLINE for slot in path[-2:] for child in slot.children
        )
        has_bonus = near_headline or any(slot.tag == "article" for slot in path)
        return (
            0
            if path[-1].tag in TEXT_TAGS
            else measure_prose(path[-1]) * (_POSITION_BONUS if has_bonus else 1)
        )

    for slot in root.descendants():
        if slot.tag == "h1" and any(text.digest not in repeated for text in slot.texts):
            slot.role = _HEADLINE
    best_path = max(iter_paths([root]), key=score_path)
    if score_path(best_path):
        for slot in best_path:
            slot.role = ""
        body = next(
            (slot for slot in reversed(best_path) if slot.tag == "article"),
            best_path[-1],
        )
        body.role = _BODY
        if body.tag not in ("article", "body") and all(
            slot.role != _HEADLINE for slot in root.descendants()
        ):
            _mark_fallback_headline(best_path[-2], body, repeated)


def _mark_fallback_headline(parent: Slot, body: Slot, repeated: frozenset[int]) -> None:
    """Mark a varying ``h2`` just before the body as the headline when ``h1`` is missing or holds the site name."""
    for slot in list(takewhile(lambda child: child is not body, parent.children))[-2:]:
        if slot.tag == "h2" and any(text.digest not in repeated for text in slot.texts):
            slot.role = _HEADLINE


def _mark_end_headings(root: Slot) -> None:
    """Mark slots with an end heading on several pages. On just one page, "Comments" may be an article section."""
    for slot in root.descendants():
        if (
            len({text.page for text in slot.texts if text.opens_aftermath})
            >= _MIN_SUPPORT
        ):
            slot.role = _ENDING


def _rotating_texts(root: Slot) -> frozenset[int]:
    containers = (slot for slot in root.descendants() if slot.role == _ROTATING)
    return frozenset(
        text.digest
        for container in containers
        for slot in container.descendants()
        for text in slot.texts
    )


def _extract_article_blocks(page: Page, wrapper: Wrapper) -> list[str]:
    indices = {_BODY: [], _HEADLINE: [], _TEMPLATE: [], _ENDING: []}

    def collect_block_indices(match: Match, siblings: list[Node]) -> None:
        slot, node = match.slot, match.node
        if slot.role == _BODY:
            # An article may continue in sibling sections, or in sibling containers with the same name.
            candidates = siblings if node.name or node.tag == "section" else [node]
            parts = [
                candidate
                for candidate in candidates
                if (candidate.tag, candidate.name) == (node.tag, node.name)
            ]
            if (
                node.tag == "article"
                or node.name == slot.name
                or {*node.name.split()} & {*slot.name.split()}
            ):
                indices[_BODY] += [
                    index for part in parts for index in part.all_blocks()
                ]
        elif (
            slot.role in (_HEADLINE, _ENDING)
            or slot.role == _TEMPLATE
            and slot.name == node.name
        ):
            indices[slot.role] += node.all_blocks()
        for child_match in match.children:
            collect_block_indices(child_match, node.children)

    collect_block_indices(match_trees(wrapper.root, page.root), [page.root])
    if not indices[_BODY]:
        return []
    first, last, template_indices = (
        min(indices[_BODY]),
        max(indices[_BODY]),
        set(indices[_TEMPLATE]),
    )
    if not any(first <= index <= last for index in indices[_HEADLINE]):
        first = max(
            (index for index in indices[_HEADLINE] if index < first), default=first
        )
    end_indices = (
        index
        for index in indices[_ENDING]
        if _END_HEADING_PATTERN.fullmatch(page.blocks[index].text)
    )
    last = min(
        (index - 1 for index in end_indices if first + 1 < index <= last), default=last
    )
    blocks = (
        page.blocks[index]
        for index in range(first, last + 1)
        if index not in template_indices
    )
    return [
        block.text
        for block in blocks
        if not block.furniture and _digest(block.text) not in wrapper.constants
    ]
