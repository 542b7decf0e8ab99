"""Lenient, linear-time parsing of HTML into elements and text runs."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

# Tag categories from the HTML standard: block (breaks text flow), void (no end tag) and raw text (no nested markup).
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Maps each tag with an optional end tag to (open tags it implicitly closes, tags that bound the search scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Document-level tags are implicit: their content is attached to the root element.
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python refuses to parse integers with thousands of digits. Eight digits already make a character reference invalid.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element. ``block`` is the nearest enclosing block element, which may be the element itself."""

    __slots__ = ("index", "tag", "parent", "block", "in_link", "_markup")

    def __init__(self, index: int, tag: str, markup: str, parent: "Element | None"):
        self.index = index
        self.tag = tag
        self.parent = parent
        self._markup = markup
        self.block = self if tag in BLOCK_TAGS else parent.block
        self.in_link = (tag == "a" and "href" in markup.lower()) or (
            parent is not None and parent.in_link
        )

    def attributes(self) -> dict[str, str]:
        return {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(self._markup)
        }

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors."""
        element = self
        while element is not None:
            yield element
            element = element.parent


class Page:
    """A parsed page: ``elements`` in document order (root first) and text ``runs`` split at block boundaries.

    Each run is a list of ``(containing element, raw text)`` pairs. Unmatched end tags are ignored and missing
    end tags are inferred.
    """

    def __init__(self, markup: str):
        self.elements = [Element(0, "body", "", None)]
        self.runs: list[list[tuple[Element, str]]] = [[]]
        self._open = [self.elements[0]]
        self._depths = defaultdict(list)
        position = 0
        while match := _MARKUP.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_END:
                position = _RAW_TEXT_END[tag].search(markup, position).end()
            elif tag and tag not in _DOCUMENT_TAGS:
                self._start(tag, match[3])
        self._add_text(markup[position:])

    def within(self, roots: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        subtree_elements = set(roots)
        for element in self.elements if subtree_elements else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def subtree_totals(
        self, element_values: Iterable[tuple[Element, int]]
    ) -> list[int]:
        """Return the sum of values over each element and its descendants, indexed by ``Element.index``."""
        totals = [0] * len(self.elements)
        for element, value in element_values:
            totals[element.index] += value
        for element in self.elements[:0:-1]:
            totals[element.parent.index] += totals[element.index]
        return totals

    def _add_text(self, text: str) -> None:
        if text:
            self.runs[-1].append((self._open[-1], text))

    def _end_run(self) -> None:
        if self.runs[-1]:
            self.runs.append([])

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _start(self, tag: str, markup: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_run()
            self._close(self._depth("p"))
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._depth(*tags_to_close)) and depth > self._depth(
                *scope_tags
            ):
                self._close(depth)
        if tag == "br":
            self._add_text(" ")
        elif tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not markup.endswith("/")
        ):
            self.elements.append(
                Element(len(self.elements), tag, markup, self._open[-1])
            )
            self._depths[tag].append(len(self._open))
            self._open.append(self.elements[-1])

    def _end(self, tag: str) -> None:
        depth = self._depth(tag)
        if tag in HEADING_TAGS:
            self._close(self._depth(*HEADING_TAGS))
        elif (
            tag in BLOCK_TAGS
            or tag in ("template", "svg", "button", "select", "object")
            or "-" in tag
        ):
            self._close(depth)
        elif self._open[depth].block is self._open[-1].block or tag == "a":
            self._close(depth)

    def _close(self, depth: int) -> None:
        """Close the open element at ``depth`` and its descendants. The root is never closed."""
        while 0 < depth < len(self._open):
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._end_run()


def decode_references(text: str) -> str:
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
