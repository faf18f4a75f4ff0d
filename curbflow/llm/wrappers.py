"""Wrapper induction: infer a site's shared template and extract the main content of its pages.

Each page's DOM tree is aligned with a growing wrapper tree using simple tree matching (Yang, 1991). Unmatched nodes
are inserted, as in partial tree alignment (Zhai and Liu, 2005). Text that is constant within a wrapper slot is treated
as template. Among the slots with variable text, the region with the most prose is selected as the article, which
distinguishes it from teasers and comments. Boilerplate markup is also taken into account, because ads vary just as
articles do, and a host with a single page provides nothing to compare against.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby, islice

import numpy as np

from curbflow.llm.dom import HEADINGS, PROSE_TAGS, Node

# Alignments of up to this many children fit in a single block, so no DP rows are recomputed.
_MIN_BLOCK_ROWS = 64
_MAJORITY_THRESHOLD = 0.8
# Score multiplier for prose inside an <article> element.
_ARTICLE_WEIGHT = 4
_GENERIC_CONTAINER_TAGS = ("div", "td", "tr", "table")


@dataclass(eq=False)
class Shape:
    """The structure of a subtree. Adjacent siblings of the same shape, such as paragraphs, collapse into one child."""

    label: str
    children: tuple["Shape", ...]


@dataclass(eq=False)
class Slot:
    """A wrapper tree node, with statistics on the page content aligned to it."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    pages_by_text: Counter[str] = field(default_factory=Counter)
    chars: int = 0
    linked_chars: int = 0
    is_constant: bool = False
    prose: list[float] = field(default_factory=list)


# Maps the index of each matched shape child to its slot's index and the matching of their children.
Matching = dict[int, tuple[int, "Matching"]]


def match_trees(slot: Slot | Shape, shape: Shape) -> tuple[int, Matching]:
    """Return the size and node mapping of the largest tree matching that preserves labels, parents and order."""
    if slot.label != shape.label:
        return 0, {}
    if not (slot.children and shape.children):
        return 1, {}
    if len(slot.children) == len(shape.children) == 1:
        score, submatching = match_trees(slot.children[0], shape.children[0])
        return score + 1, {0: (0, submatching)} if score else {}

    # Deduplicate child shapes so that each is matched only once against each slot child with the same label.
    shape_ids = {
        child: shape_id for shape_id, child in enumerate(dict.fromkeys(shape.children))
    }
    shapes_by_label = defaultdict(list)
    for child in shape_ids:
        shapes_by_label[child.label].append(child)
    scores, best_matches = [], []
    for child in slot.children:
        matches = {
            shape_ids[candidate]: match_trees(child, candidate)
            for candidate in shapes_by_label[child.label]
        }
        scores.append({shape_id: score for shape_id, (score, _) in matches.items()})
        # Caching every matching would take quadratic memory. Keep only the best and recompute others on demand.
        shape_id = max(scores[-1], key=scores[-1].get, default=None)
        best_matches.append((shape_id, matches.get(shape_id)))

    total, matching = 1, {}
    for row, column in _align(
        scores, np.array([shape_ids[child] for child in shape.children])
    ):
        (shape_id, best_match), child = best_matches[row], shape.children[column]
        score, submatching = (
            best_match
            if shape_id == shape_ids[child]
            else match_trees(slot.children[row], child)
        )
        total, matching[column] = total + score, (row, submatching)
    return total, matching


def _align(
    scores: list[dict[int, int]], shape_ids: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield, in reverse, the order-preserving (row, column) pairs maximizing total ``scores[row][shape_ids[column]]``.

    Only the first row of each block of the DP table is stored. The rest are recomputed during traceback.
    """

    def compute_next_row(
        prev_row: np.ndarray, score_by_shape: dict[int, int]
    ) -> np.ndarray:
        gains = np.zeros(len(shape_ids), np.int32)
        sums = prev_row.copy()
        for shape_id, score in score_by_shape.items():
            gains[shape_id] = score
        np.maximum(prev_row[1:], prev_row[:-1] + gains.take(shape_ids), out=sums[1:])
        return np.maximum.accumulate(sums)

    column = len(shape_ids)
    block_size = max(math.isqrt(len(scores)), _MIN_BLOCK_ROWS)
    rows = accumulate(scores, compute_next_row, initial=np.zeros(column + 1, np.int32))
    for start, first_row in reversed(
        list(zip(range(0, len(scores), block_size), islice(rows, 0, None, block_size)))
    ):
        dp = list(
            accumulate(
                scores[start : start + block_size], compute_next_row, initial=first_row
            )
        )
        row = len(dp) - 1
        while row and column:
            if dp[row][column] == dp[row - 1][column]:
                row -= 1
            elif dp[row][column] == dp[row][column - 1]:
                column -= 1
            else:
                row, column = row - 1, column - 1
                yield start + row, column


class SiteTemplate:
    """A wrapper induced from pages of a single host."""

    def __init__(self, pages: Sequence[Node]):
        self.root = Slot("body")
        self._slots: dict[Node, Slot] = {}
        self._shapes: dict[Node, Shape] = {}
        self._known_shapes: dict[tuple, Shape] = {}
        pages_by_shape = defaultdict(list)
        for page in pages:
            pages_by_shape[self._shape(page)].append(page)
        for shape, shape_pages in pages_by_shape.items():
            self._absorb(self.root, shape_pages, match_trees(self.root, shape)[1])

        # Deduplicate pages by content so that a repeated article is not misclassified as template.
        deduped = {
            tuple(leaf.text for leaf in page.leaves() if not leaf.furniture): page
            for page in pages
        }.values()
        self._quorum = min(max(len(deduped), 2), 3)
        self._count_texts(deduped)
        self._regions = {page: self._weigh_regions(page) for page in pages}
        for page in deduped:
            for slot, scores in self._regions[page].items():
                slot.prose.append(sum(scores.values()) / len(scores))

    def is_template(self, leaf: Node) -> bool:
        """Return whether the text recurs in a mostly constant slot, or appears in its slot on nearly every page.

        In a variable slot inside an ``<article>`` element, the text must also appear on more than three pages.
        """
        slot = self._slots[leaf]
        page_count = slot.pages_by_text[leaf.text]
        if page_count < self._quorum or slot.is_constant:
            return page_count >= self._quorum
        return page_count >= _MAJORITY_THRESHOLD * slot.pages and (
            page_count > 3 or not leaf.lies_in("article")
        )

    def main_text(self, page: Node) -> str:
        """Return the text blocks of the page's article, joined with newlines."""
        region = {
            leaf
            for node in self._article(page)
            for leaf in node.leaves()
            if not leaf.furniture
        }
        leaves = list(page.leaves())
        content_indexes = [
            i
            for i, leaf in enumerate(leaves)
            if leaf in region and self._is_content(leaf)
        ]
        if not content_indexes:
            return ""
        # Keep subheadings and table headers, which are content even when they repeat across articles.
        inner_indexes = (
            i
            for i in range(content_indexes[0], content_indexes[-1])
            if leaves[i] in region
        )
        content_indexes += [
            i for i in inner_indexes if leaves[i].parent.tag in HEADINGS | {"th"}
        ]
        if not any(leaves[i].parent.tag == "h1" for i in content_indexes):
            content_indexes += [
                i
                for i in range(content_indexes[0])
                if self._is_headline(leaves[i], region)
            ][-1:]
        return "\n".join(leaves[i].text for i in sorted(set(content_indexes)))

    def _shape(self, node: Node) -> Shape:
        key = node.label, tuple(
            shape for shape, _ in groupby(map(self._shape, node.children))
        )
        if key not in self._known_shapes:
            self._known_shapes[key] = Shape(*key)
        self._shapes[node] = self._known_shapes[key]
        return self._shapes[node]

    def _absorb(self, slot: Slot, nodes: list[Node], matching: Matching) -> None:
        """Merge same-shape nodes into ``slot``. Each unmatched child gets a new slot after its preceding sibling's."""
        child_groups = [[] for _ in self._shapes[nodes[0]].children]
        for node in nodes:
            self._slots[node] = slot
            for group, (_, members) in zip(
                child_groups, groupby(node.children, self._shapes.get)
            ):
                group += members
        old_children, slot.children, cursor = slot.children, [], 0
        for i, group in enumerate(child_groups):
            slot_index, submatching = matching.get(i, (None, {}))
            if slot_index is None:
                slot.children.append(Slot(group[0].label))
            else:
                slot.children += old_children[cursor : slot_index + 1]
                cursor = slot_index + 1
            self._absorb(slot.children[-1], group, submatching)
        slot.children += old_children[cursor:]

    def _count_texts(self, pages: Sequence[Node]) -> None:
        populated_slots = set()
        for page in pages:
            texts_by_slot = defaultdict(set)
            for leaf in page.leaves():
                slot = self._slots[leaf]
                texts_by_slot[slot].add(leaf.text)
                slot.chars += len(leaf.text)
                slot.linked_chars += leaf.linked_chars
            for slot, texts in texts_by_slot.items():
                slot.pages += 1
                slot.pages_by_text.update(texts)
            populated_slots.update(texts_by_slot)
        for slot in populated_slots:
            recurring_count = sum(
                count for count in slot.pages_by_text.values() if count >= self._quorum
            )
            slot.is_constant = (
                recurring_count >= _MAJORITY_THRESHOLD * slot.pages_by_text.total()
            )

    def _is_content(self, leaf: Node) -> bool:
        slot = self._slots[leaf]
        is_menu = (
            slot.linked_chars >= _MAJORITY_THRESHOLD * slot.chars
            and leaf.linked_chars > 0
        )
        return not (leaf.furniture or is_menu or self.is_template(leaf))

    def _is_headline(self, leaf: Node, region: set[Node]) -> bool:
        """Return whether ``leaf`` is an ``<h1>`` that is marked up as part of the article or may vary across pages."""
        if leaf.parent.tag != "h1":
            return False
        if leaf in region and leaf.lies_in("article"):
            return True
        return not self.is_template(leaf) and (
            not leaf.furniture or len(self._slots[leaf].pages_by_text) > 1
        )

    def _weigh_regions(self, page: Node) -> dict[Slot, Counter[Node]]:
        """Score container nodes by the length of their non-template, non-link text, grouped by slot.

        Text counts fully toward its nearest container, half toward the next one up, and with ``_ARTICLE_WEIGHT``
        toward any enclosing ``<article>``. If any content is inside ``<main>``, only that content is scored.
        """
        regions = defaultdict(Counter)
        content = list(filter(self._is_content, page.leaves()))
        for leaf in [leaf for leaf in content if leaf.lies_in("main")] or content:
            containers = [
                node for node in leaf.ancestors() if node.tag not in PROSE_TAGS
            ]
            weights = dict(zip(containers, (1, 0.5))) | {
                c: _ARTICLE_WEIGHT for c in containers if c.tag == "article"
            }
            for container, weight in weights.items():
                regions[self._slots[container]][container] += weight * (
                    len(leaf.text) - leaf.linked_chars
                )
        return regions

    def _article(self, page: Node) -> Iterator[Node]:
        """Yield the page's nodes in the slot that scores highest across pages, plus siblings continuing the article."""
        if not (regions := self._regions[page]):
            return
        containers = regions[
            max(regions, key=lambda slot: sum(slot.prose) / (len(slot.prose) + 1))
        ]
        yield from containers
        first = next(iter(containers))
        if first.parent and first.tag not in ("article", "main"):
            for sibling in first.parent.children:
                matches_label = (
                    sibling.label == first.label
                    and first.label not in _GENERIC_CONTAINER_TAGS
                )
                if (
                    matches_label
                    or sibling.tag in PROSE_TAGS
                    and first.parent is not page
                ):
                    yield sibling
