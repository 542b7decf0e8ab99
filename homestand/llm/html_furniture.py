"""Separate boilerplate, such as menus, notices, adverts and reader comments, from candidate article content.

Tags, roles and comment headings are treated as reliable signals. A class or id is only a hint, because a name like
"sidebar" may appear on the wrapper of a whole page as well as on the sidebar itself.
"""

import re

from homestand.llm.html_tree import HEADING_TAGS, Element, Page, decode_references

# Boilerplate indicators: tags, ARIA roles, and keywords in a class, id or microdata property.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie "
    "cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply".split()
)
# Attribute keywords that indicate the article itself, or content in general.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("blog body content main text".split())
_CONTENT_TAGS = frozenset(("article", "main"))

# Comment section headings in English, German, French and Spanish.
_COMMENT_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|(?:leser)?kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:replies|reply|responses?)|leave a (?:comment|reply)"
)
# Modifiers such as "has-sidebar" or "category-social" do not describe the element's own role.
_MODIFIER = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|topic|with|without)[-_]\S+", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class PageLayout:
    """A page's boilerplate subtrees (``furniture``) and its likely content by tag or attribute (``promoted``)."""

    def __init__(self, page: Page):
        self._page = page
        self._attributes = {
            element: attrs
            for element in page.elements
            if (attrs := element.attributes())
        }
        # Ignore classes inside code blocks, where they are used for syntax highlighting.
        in_code = page.within(
            {element for element in page.elements if element.tag in ("pre", "code")}
        )
        self._names = {
            e: _extract_name_words(e.tag, attrs)
            for e, attrs in self._attributes.items()
            if e not in in_code
        }
        self.promoted = {e for e in page.elements if e.tag in _CONTENT_TAGS}
        self.promoted |= {
            e for e, attrs in self._attributes.items() if attrs.get("role") == "main"
        }
        self._in_content = page.within(self.promoted)
        self.promoted |= {
            element for element, words in self._names.items() if words & _CONTENT_WORDS
        }

        explicit_boilerplate = page.within(
            self._declared() | _find_comment_sections(page)
        )
        suspected = self._suspects()
        self.furniture = explicit_boilerplate | page.within(
            suspected - self._wrappers(suspected, explicit_boilerplate)
        )

    def _declared(self) -> set[Element]:
        by_attribute = {
            element
            for element, attrs in self._attributes.items()
            if _has_boilerplate_attributes(attrs)
        }
        return by_attribute | {
            element
            for element in self._page.elements
            if element.tag in _BOILERPLATE_TAGS
            or (element.tag == "header" and not self._is_of_article(element))
        }

    def _suspects(self) -> set[Element]:
        return {element for element in self._page.elements if element.tag == "form"} | {
            element
            for element, words in self._names.items()
            if words & _BOILERPLATE_WORDS
            or words & _COMMENT_WORDS
            or ("header" in words and not self._is_of_article(element))
        }

    def _is_of_article(self, header: Element) -> bool:
        words = self._names.get(header, set())
        return "site" not in words and (
            header in self._in_content or bool(words & _ARTICLE_WORDS)
        )

    def _wrappers(
        self, suspected: set[Element], explicit_boilerplate: set[Element]
    ) -> set[Element]:
        """Return suspected boilerplate that wraps an article landmark and most of the non-comment text."""
        page = self._page
        comments = {
            e
            for e, words in self._names.items()
            if words & _COMMENT_WORDS and not words & _CONTENT_WORDS
        }
        ignored = explicit_boilerplate | page.within(comments)
        landmarks = {
            e for e in page.elements if e.tag == "h1" or e.tag in _CONTENT_TAGS
        } - ignored
        landmarks = landmarks or self.promoted - suspected - ignored
        n_landmarks = page.subtree_totals((element, 1) for element in landmarks)
        wrappers = {
            element
            for element in suspected
            if n_landmarks[element.index] > (element in landmarks)
        }
        if not wrappers:
            return wrappers
        chars = page.subtree_totals(
            (e, len(text.strip()))
            for run in page.runs
            for e, text in run
            if e not in ignored
        )
        return {
            element
            for element in wrappers
            if element.tag in _CONTENT_TAGS or 2 * chars[element.index] > chars[0]
        }


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    # Ignore the id of a heading, since it only repeats the heading text.
    attr_keys = (
        ("class", "itemprop") if tag in HEADING_TAGS else ("class", "itemprop", "id")
    )
    names = _MODIFIER.sub("", " ".join(attributes.get(key, "") for key in attr_keys))
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
        or ("style" in attributes and _HIDDEN_STYLE.search(attributes["style"]))
    )


def _find_comment_sections(page: Page) -> set[Element]:
    """Return each comment heading and its following siblings, up to the next heading of the same or a higher level.

    A heading with plain prose on both sides is treated as an article section heading, regardless of its text.
    """
    headings = {
        run[0][0].block
        for run in page.runs
        if run
        and run[0][0].block.tag in HEADING_TAGS
        and run[0][0].block.tag != "h1"
        and _is_comment_heading(run)
    }
    children_by_parent = {heading.parent: [] for heading in headings}
    for element in page.elements:
        if element.parent in children_by_parent:
            children_by_parent[element.parent].append(element)

    comments = set()
    for siblings in children_by_parent.values():
        heading_level = None
        tags = [None, *(sibling.tag for sibling in siblings), None]
        for prev_tag, sibling, next_tag in zip(tags, siblings, tags[2:]):
            if sibling in headings and not {prev_tag, next_tag} <= {"p", "pre"}:
                heading_level = sibling.tag
            elif (
                heading_level
                and sibling.tag in HEADING_TAGS
                and sibling.tag <= heading_level
            ):
                heading_level = None
            if heading_level:
                comments.add(sibling)
    return comments


def _is_comment_heading(run: list[tuple[Element, str]]) -> bool:
    text = decode_references("".join(fragment for _, fragment in run))
    return bool(_COMMENT_HEADING.fullmatch(" ".join(text.lower().split())))
