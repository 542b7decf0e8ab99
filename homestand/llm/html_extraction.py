"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decaying weights.
An element's score is discounted by its link density. The highest-scoring element is kept, along with siblings that
score nearly as well or are plain prose. Boilerplate is excluded from both scoring and output.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from homestand.llm.arrays import map_texts
from homestand.llm.html_furniture import PageLayout
from homestand.llm.html_tree import HEADING_TAGS, Element, Page, decode_references

_PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
# Labels shown above adverts in English, German, French and Spanish.
_ADVERT_LABELS = frozenset(
    "advertisement sponsored anzeige werbung publicité publicidad".split()
)
_COMMAS = ",،、，"

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2


class _Paragraph(NamedTuple):
    block: Element
    text: str
    link_chars: int


def extract_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's main text as ``output_col``, replacing any column of that name. Requires no shuffle.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Pages are parsed in full regardless of length or nesting depth, malformed
    markup is repaired, and null, empty or boilerplate-only pages produce an empty string. Ties between containers
    are broken by document order.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(markup or "") for markup in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(output_col, map_texts(extract_batch, "string", html_col))


def html_to_main_text(markup: str) -> str:
    page = Page(markup)
    layout = PageLayout(page)
    paragraphs = [
        paragraph
        for run in page.runs
        if (paragraph := _build_paragraph(run, layout.furniture))
    ]
    return (
        "\n\n".join(_ScoredPage(page, paragraphs, layout.promoted).article())
        if paragraphs
        else ""
    )


def _build_paragraph(
    run: list[tuple[Element, str]], boilerplate: set[Element]
) -> _Paragraph | None:
    fragments = [
        (element, decode_references(text))
        for element, text in run
        if element not in boilerplate
    ]
    text = " ".join("".join(fragment for _, fragment in fragments).split())
    if not text or (
        fragments[0][0].block.tag == "div" and text.lower() in _ADVERT_LABELS
    ):
        return None
    link_chars = sum(
        len(" ".join(fragment.split()))
        for element, fragment in fragments
        if element.in_link
    )
    return _Paragraph(fragments[0][0].block, text, link_chars)


def _score_paragraph(text: str) -> float:
    """Score 1, plus 1 per comma and up to 3 for length. Short text gets a fractional score to avoid empty output."""
    if len(text) < _FULL_PARAGRAPH_CHARS:
        return len(text) / 100
    return 1 + sum(map(text.count, _COMMAS)) + min(len(text) // 100, 3)


class _ScoredPage:
    """Content scores for a page's containers: block elements, such as ``div`` or ``td``, that can hold paragraphs."""

    def __init__(
        self, page: Page, paragraphs: list[_Paragraph], promoted: set[Element]
    ):
        self._page, self._paragraphs = page, paragraphs
        self._chars = page.subtree_totals(
            (paragraph.block, len(paragraph.text)) for paragraph in paragraphs
        )
        link_chars = page.subtree_totals(
            (paragraph.block, paragraph.link_chars) for paragraph in paragraphs
        )
        self._unlinked = [
            1 - n_link_chars / max(n_chars, 1)
            for n_link_chars, n_chars in zip(link_chars, self._chars)
        ]
        self._containers: list[Element] = []
        for element in page.elements:
            is_container = element.block is element and element.tag not in _PROSE_TAGS
            self._containers.append(
                element if is_container else self._containers[element.parent.index]
            )

        self._scores = Counter()
        for paragraph in paragraphs:
            score = _score_paragraph(paragraph.text)
            for weight, ancestor in zip(
                _ANCESTOR_WEIGHTS, self._containers[paragraph.block.index].lineage()
            ):
                self._scores[ancestor] += (
                    weight * score * self._unlinked[ancestor.index]
                )

        def ranking_key(element: Element) -> tuple[float, int]:
            bonus = (
                _CONTENT_BONUS * self._unlinked[element.index]
                if element in promoted
                else 0
            )
            return self._scores[element] + bonus, -element.index

        self._best = max(self._scores, key=ranking_key)

    def article(self) -> Iterator[str]:
        """Return the paragraph texts of the best container and its selected siblings, excluding menu items."""
        selected = self._page.within(self._chosen_siblings())
        return (
            para.text
            for para in self._paragraphs
            if para.block in selected and not self._is_menu_item(para)
        )

    def _chosen_siblings(self) -> Iterator[Element]:
        """Yield the enclosing ``article`` (else the outermost same-text wrapper), its headline and related siblings."""
        article = next(
            (element for element in self._best.lineage() if element.tag == "article"),
            None,
        )
        *_, wrapper = (
            e
            for e in self._best.lineage()
            if self._chars[e.index] == self._chars[self._best.index]
        )
        root = article or wrapper
        yield root
        yield from self._headline_before(root)
        for element in self._page.elements:
            if (
                element.parent is root.parent
                and not self._is_mostly_links(element)
                and self._continues(element, root)
            ):
                yield element

    def _headline_before(self, root: Element) -> list[Element]:
        """Return the last link-free ``h1`` before ``root`` within its parent, unless ``root`` starts with a heading."""
        first_block = next(
            para.block for para in self._paragraphs if para.block.index >= root.index
        )
        if first_block.tag in HEADING_TAGS or root.parent in (
            None,
            self._page.elements[0],
        ):
            return []
        headlines = (
            para.block
            for para in self._paragraphs
            if para.block.tag == "h1" and not para.link_chars
        )
        return [
            headline
            for headline in headlines
            if root.parent.index < headline.index < root.index
        ][-1:]

    def _continues(self, sibling: Element, root: Element) -> bool:
        meets_threshold = (
            self._scores[sibling] >= _SIBLING_SCORE_RATIO * self._scores[root]
        )
        if root.tag == "article":
            return sibling.tag == "article" and meets_threshold
        if meets_threshold or sibling.tag in _PROSE_TAGS:
            return True
        sibling_class, root_class = (
            element.attributes().get("class") for element in (sibling, root)
        )
        return (
            sibling.tag == root.tag
            and sibling_class == root_class
            and (root.tag == "section" or bool(root_class))
        )

    def _is_mostly_links(self, element: Element) -> bool:
        return self._unlinked[element.index] <= 0.5

    def _is_menu_item(self, paragraph: _Paragraph) -> bool:
        container = self._containers[paragraph.block.index]
        is_label = (
            container is not self._best and len(paragraph.text) < _FULL_PARAGRAPH_CHARS
        )
        return self._is_mostly_links(container) and (
            is_label or 2 * paragraph.link_chars >= len(paragraph.text)
        )
