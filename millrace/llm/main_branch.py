"""Prune a page to its main content using the node statistics in its host's style tree.

The tree is used in two ways. Node importance separates template text from text that varies between pages. Typical
length multiplied by importance gives each subtree a weight, and the main branch is found by descending from the root
into the dominant child. Both statistics are per host, so a page with a very short article or many comments is pruned
consistently with the other pages.

Entropy cannot distinguish reader comments or rotating adverts from an article, and gives no signal for single-page
hosts. The markup serves as a prior for these cases: elements marked as boilerplate (`is_furniture`) or lying outside
the marked article are down-weighted to 5%. The tree can override this prior: a marked article that is template text is
ignored, a down-weighted subtree that still dominates becomes the main branch, and a down-weighted top-level heading
that varies between pages is treated as the title.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from millrace.llm.html_marks import ANYWHERE, IN_ARTICLE, IN_MAIN
from millrace.llm.html_tree import TOP_HEADING_RANK, Element

# Weight multiplier for elements that the markup suggests are not content.
_UNCERTAINTY_MARGIN = 0.05
# A subtree with more than this fraction of the total weight of itself and its siblings is taken to hold the article.
_DOMINANCE_THRESHOLD = 0.8


class Node(NamedTuple):
    """A node in a host's style tree: the `importance` of its own text and its typical per-page `n_prose` and `bulk`."""

    n_pages: int
    importance: float
    n_prose: float
    bulk: float


def select_content_elements(
    elements: Sequence[Element], tree: Mapping[int, Node], min_importance: float
) -> list[bool]:
    """Return a mask of the elements whose own text is part of the article.

    Nodes missing from the tree are treated as unique to this page. Text is classified as template if its importance is
    below `min_importance` times that of the page's highest-weighted text.
    """
    return _TreePruner(elements, tree, min_importance).kept()


class _TreePruner:
    """Pruning state for one page. All lists are indexed by element position."""

    def __init__(
        self,
        elements: Sequence[Element],
        tree: Mapping[int, Node],
        min_importance: float,
    ) -> None:
        self.elements = elements
        self.all = range(len(elements))
        self.nodes = [
            tree.get(element.node) or Node(1, 1.0, element.n_prose, element.bulk)
            for element in elements
        ]
        self.substance = [node.importance * node.n_prose for node in self.nodes]

        wrappers = self._wrappers()
        self.is_furniture = [
            elements[i].is_furniture and i not in wrappers for i in self.all
        ]
        in_boilerplate = self._inherited(self.is_furniture)
        heaviest = max(
            self.all,
            key=lambda i: self.substance[i]
            * (_UNCERTAINTY_MARGIN if in_boilerplate[i] else 1),
        )
        self.least = min_importance * self.nodes[heaviest].importance
        self.varies = [
            elements[i].n_chars > 0 and 0 < self.nodes[i].importance >= self.least
            for i in self.all
        ]

        innermost = max(wrappers)
        in_wrappers = self._inherited(i == innermost for i in self.all)
        candidates = [
            i
            for i in self.all
            if self.varies[i] and in_wrappers[i] and not in_boilerplate[i]
        ]
        self.marked = {i for i in candidates if elements[i].scope != ANYWHERE}
        scope = self._believed_scope()
        self.is_doubted = [
            element.scope < scope or element.is_menu for element in elements
        ]

        self.titles = self._titles(
            [in_boilerplate[i] or self.is_doubted[i] for i in self.all]
        )
        self.n_titles = self._totals(i in self.titles for i in self.all)
        for i in self.all:
            self.is_furniture[i] &= not self.n_titles[i]
            self.is_doubted[i] &= i not in self.titles
        self.is_text = [self.varies[i] and not self.is_doubted[i] for i in self.all]

    def kept(self) -> list[bool]:
        """Return a keep mask for the main branch, pruning low-importance subtrees unless they contain article prose."""
        lengths = self._totals(node.n_prose for node in self.nodes)
        weighted_lengths = self._totals(self.substance)
        n_prose_elements = self._totals(
            self.is_text[i] and _is_prose(self.elements[i]) for i in self.all
        )
        retained = {main := self._main_branch()}
        for i, element in enumerate(self.elements):
            is_important = (
                n_prose_elements[i] or weighted_lengths[i] >= self.least * lengths[i]
            )
            if element.parent in retained and is_important and not self.is_furniture[i]:
                retained.add(i)
        is_kept = [i in retained and self.is_text[i] for i in self.all]
        n_kept = self._totals(is_kept)

        def is_kept_section_heading(i: int) -> bool:
            """Check for the heading of a kept section, which is retained even if it appears on every page."""
            element = self.elements[i]
            is_section = i != main and i in retained and not self.n_titles[i]
            return (
                is_section
                and n_kept[i] > 0
                and 0 < element.heading < TOP_HEADING_RANK
                and not element.has_paragraphs
            )

        return [is_kept[i] or is_kept_section_heading(i) for i in self.all]

    def _main_branch(self) -> int:
        """Descend while one child dominates, stopping at a text block or before losing a title or marked article."""
        children: list[list[int]] = [[] for _ in self.all]
        for i in self.all[1:]:
            children[self.elements[i].parent].append(i)
        weights = self._masses()
        n_marked = self._totals(i in self.marked for i in self.all)
        n_headings = self._totals(element.heading > 0 for element in self.elements)

        def is_text_block(i: int) -> bool:
            parts = (
                child
                for child in children[i]
                if self.elements[child].is_part and not self.is_furniture[child]
            )
            has_parts = any(
                self.is_text[part] and _is_prose(self.elements[part]) for part in parts
            )
            return self.is_text[i] or has_parts or self.elements[i].scope == IN_ARTICLE

        def can_be_main_branch(i: int) -> bool:
            is_eligible = (
                not self.is_furniture[i] or n_headings[i] or self.nodes[i].n_pages > 1
            )
            return (
                is_eligible
                and self.n_titles[i] == len(self.titles)
                and (n_marked[i] or not self.marked)
            )

        main = 0
        while children[main] and not is_text_block(main):
            heaviest = max(children[main], key=weights.__getitem__)
            if weights[heaviest] <= _DOMINANCE_THRESHOLD * sum(
                weights[i] for i in children[main]
            ) or not can_be_main_branch(heaviest):
                break
            main = heaviest
        return main

    def _masses(self) -> list[float]:
        """Return each subtree's weight: its typical `bulk` times its mean importance after markup penalties."""
        weighted = [
            self.substance[i] * (_UNCERTAINTY_MARGIN if self.is_doubted[i] else 1)
            for i in self.all
        ]
        for i in reversed(self.all[1:]):
            weighted[i] *= _UNCERTAINTY_MARGIN if self.is_furniture[i] else 1
            weighted[self.elements[i].parent] += weighted[i]
        lengths = self._totals(node.n_prose for node in self.nodes)
        return [
            self.nodes[i].bulk * weighted[i] / lengths[i] if lengths[i] else 0.0
            for i in self.all
        ]

    def _wrappers(self) -> set[int]:
        """Return the root and the elements that contain most of the text and a landmark, regardless of their names."""

        def is_landmark(element: Element) -> bool:
            is_main = (
                element.scope == IN_MAIN
                and self.elements[element.parent].scope == ANYWHERE
            )
            return is_main or element.heading == TOP_HEADING_RANK

        weighted_lengths = self._totals(self.substance)
        n_landmarks = self._totals(map(is_landmark, self.elements))
        n_paragraphs = self._totals(element.has_paragraphs for element in self.elements)
        candidates = (
            i for i in self.all if 2 * weighted_lengths[i] > weighted_lengths[0]
        )
        return {0} | {i for i in candidates if n_landmarks[i] and n_paragraphs[i]}

    def _believed_scope(self) -> int:
        """Return the scope of the marked, non-template prose with the highest heading rank, or `ANYWHERE` if none."""
        texts = filter(_is_prose, (self.elements[i] for i in self.marked))
        return max(
            ((text.heading, text.scope) for text in texts), default=(0, ANYWHERE)
        )[1]

    def _titles(self, is_penalized: Sequence[bool]) -> set[int]:
        """Return the highest-ranked non-template headings.

        A penalized heading qualifies only if it is top-level and its node appears on more than one page.
        """
        ranks = {
            i: (element.heading, not is_penalized[i])
            for i, element in enumerate(self.elements)
            if element.heading and self.varies[i]
            if not is_penalized[i]
            or (element.heading == TOP_HEADING_RANK and self.nodes[i].n_pages > 1)
        }
        max_rank = max(ranks.values(), default=None)
        return {i for i, rank in ranks.items() if rank == max_rank}

    def _totals(self, values: Iterable[float]) -> list[float]:
        """Sum the values over each element's subtree."""
        totals = list(values)
        for i in reversed(self.all[1:]):
            totals[self.elements[i].parent] += totals[i]
        return totals

    def _inherited(self, flags: Iterable[bool]) -> list[bool]:
        """Return whether each element or any of its ancestors is flagged."""
        inherited = list(flags)
        for i in self.all[1:]:
            inherited[i] |= inherited[self.elements[i].parent]
        return inherited


def _is_prose(element: Element) -> bool:
    return element.has_paragraphs or element.heading > 0
