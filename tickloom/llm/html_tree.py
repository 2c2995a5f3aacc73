"""A lenient HTML parser that keeps only what text extraction needs: block elements and text runs."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import xxhash

# Standard HTML tags, grouped by how the parser handles them.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th caption figcaption".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup legend main menu "
    "nav ol section summary table tbody tfoot thead tr ul".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_NO_SUBTREE_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Generic words for a container's type or position. A boilerplate word still counts when combined with these.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container content entry form icons inline item left "
    "links list main page panel post posts primary reader right secondary section site slot stories story thread top "
    "unit user wrap wrapper".split()
)
# Names starting with one of these describe an element's topic or state rather than its purpose.
_TOPIC_WORDS = frozenset("cat category has is no tag topic with without".split())
_ARTICLE_WORDS = frozenset("article entry post section story".split())
# Tags never flagged as boilerplate by class, id or role, followed by tags used for page layout.
_NAME_EXEMPT_TAGS = frozenset(
    "h1 h2 h3 h4 h5 h6 caption thead tbody tfoot tr th".split()
)
_CONTAINER_TAGS = frozenset("div dl ol table td ul".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element and its subtree, spanning the page's text runs in ``[start, end)``."""

    def __init__(
        self, tag: str, attributes: str, parent: Element | None, start: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.start = start
        self.end = start
        self.classes, self.is_main = "", tag == "main"
        #: Whether this element is inside an ``<article>`` or a main landmark.
        self.in_article = parent is not None and (
            parent.in_article or parent.is_main or parent.tag == "article"
        )
        self.is_furniture = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and self.in_article
        )
        #: Hash of the tags and text in the subtree; 0 if it has no text.
        self.digest = 0
        self.content: list[str] = []
        if attributes:
            attrs = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_RE.findall(attributes)
            }
            self.classes = attrs.get("class", "")
            self.is_main |= attrs.get("role") == "main"
            names = (
                f"{self.classes} {attrs.get('id', '')} {attrs.get('role', '')}".split()
            )
            is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
            is_hidden |= _HIDDEN_STYLE_RE.search(attrs.get("style", "")) is not None
            self.is_furniture |= is_hidden or any(map(self._is_furniture_name, names))

    def holds(self, other: Element) -> bool:
        """Return whether this subtree contains all the text of ``other``."""
        return self.start <= other.start and other.end <= self.end

    def _is_furniture_name(self, name: str) -> bool:
        """Return whether a class, id or role name indicates boilerplate.

        The name needs a boilerplate word, and any other words must be layout words, so ``share-buttons``
        matches but ``share-price`` does not. For containers outside the article, one boilerplate word is enough.
        """
        words = [word.lower() for word in _WORD_RE.findall(name)]
        if (
            self.tag in _NAME_EXEMPT_TAGS
            or self.tag == "td"
            and self.in_article
            or not words
            or words[0] in _TOPIC_WORDS
        ):
            return False
        matched_words = _BOILERPLATE_WORDS.intersection(words)
        if self.in_article or not _ARTICLE_WORDS.isdisjoint(words):
            matched_words -= {"header"}
        is_outer_container = self.tag in _CONTAINER_TAGS and not self.in_article
        return bool(matched_words) and (
            is_outer_container
            or _LAYOUT_WORDS.issuperset(set(words) - _BOILERPLATE_WORDS)
        )


class TextRun(NamedTuple):
    """Decoded text between two tags. Runs with the same ``block`` number belong to one block."""

    text: str
    block: int
    element: Element
    in_link: bool


class Page:
    """A parsed page: its text ``runs`` and its non-empty ``elements`` in pre-order."""

    def __init__(self, html: str) -> None:
        self.runs: list[TextRun] = []
        self.root = Element("", "", None, 0)
        self.elements = [self.root]
        self._current = self.root
        self._n_open = {}
        self._block = 0
        self._in_link = False
        parts = _MARKUP_RE.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._current:
            self._close()
        self.elements = [element for element in self.elements if element.digest]

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text))
        self.runs.append(TextRun(text, self._block, self._current, self._in_link))
        if trimmed := text.strip():
            self._current.content.append(trimmed)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if self._n_open.get("p"):
                self._end_tag("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
                self._close()
            self._block += 1
            self._open(Element(tag, attributes, self._current, len(self.runs)))
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self._block += 1
        elif tag not in _NO_SUBTREE_TAGS and not attributes.endswith("/"):
            # Track inline elements only if they are boilerplate or are needed to match end tags inside boilerplate.
            element = Element(tag, attributes, self._current, len(self.runs))
            if (
                element.is_furniture and not self._n_open.get("pre")
            ) or self._n_open.get(tag):
                self._open(element)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open.get(tag):
            while self._close().tag != tag:
                pass
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._block += 1
            self._in_link = False

    def _open(self, element: Element) -> None:
        self.elements.append(element)
        self._current = element
        self._n_open[element.tag] = self._n_open.get(element.tag, 0) + 1

    def _close(self) -> Element:
        element = self._current
        element.end, self._current = len(self.runs), element.parent
        self._n_open[element.tag] = self._n_open.get(element.tag, 1) - 1
        if element.content:
            element.digest = (
                xxhash.xxh3_64_intdigest(
                    "\0".join([element.tag, *element.content]).encode()
                )
                >> 1
                | 1
            )
            if element.parent:
                element.parent.content.append(str(element.digest))
        return element
