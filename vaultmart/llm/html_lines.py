"""Event-based HTML parsing that splits a page into text lines with markup counts."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that start a new line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements, ARIA roles, and words in classes or ids that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar signup "
    "social sponsor sponsored subscribe topbar".split()
)
# A class such as "has-sidebar" describes the layout, not the element.
_LAYOUT_WORDS = frozenset("has no with without".split())
# The open elements that a start tag implicitly closes, unless a list or table was opened in between.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """An element spanning lines ``first`` to ``end`` (exclusive).

    Descendants inherit its ``unseen`` (hidden or non-text) and ``furniture`` (boilerplate) flags.
    """

    tag: str
    first: int = 0
    end: int = 0
    block: str = ""
    unseen: bool = False
    furniture: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, tag and markup counts. ``furniture`` flags it as boilerplate."""

    text: str
    block: str
    tags: int
    link_chars: int
    furniture: bool


class PageLineParser(HTMLParser):
    """Parses a possibly malformed page into ``lines`` and the ``elements`` that contain them.

    ``suspects`` holds boilerplate candidates: forms, and elements whose class or id suggests
    boilerplate. Either can wrap a whole page, so they are classified once their content is known.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self.suspects: list[Element] = []
        self._open = [Element("")]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = self._link_chars = 0
        # The trailing space flushes any buffered text. An unterminated tag or comment is dropped,
        # as in a browser; ``close`` would reparse it from every "<", in quadratic time.
        self.feed(f"{html} ")
        self._end_line()
        self._close("")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while self._open[-1].block == "p" or self._open[
                -1
            ].block in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(self._open[-1].block)
        elif tag == "a" and self._open_tags["a"]:
            self._close("a")
        self._tags += 1
        if tag not in VOID_TAGS:
            self._open.append(self._new_element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._tags += 1
            if tag in BLOCK_TAGS:
                self._end_line()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._text.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises an error for unknown kinds."""
        return self.parse_bogus_comment(i, report)

    def _new_element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        is_block = tag in BLOCK_TAGS
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        name_matches = _find_boilerplate_names(attributes) if attributes else set()
        tag_matches = {tag} & BOILERPLATE_TAGS
        if self._open_tags["article"] or self._open_tags["main"]:
            # A header inside the content holds the article's headline, not the site banner.
            name_matches = name_matches - {"header"}
            tag_matches = tag_matches - {"header"}
        element = Element(
            tag,
            first=len(self.lines),
            block=tag if is_block or tag in NON_TEXT_TAGS else parent.block,
            unseen=parent.unseen or tag in NON_TEXT_TAGS or bool(hidden),
            furniture=parent.furniture
            or bool(tag_matches)
            or attributes.get("role") in BOILERPLATE_ROLES,
        )
        if tag == "form" or (
            name_matches and tag not in ("html", "body", "main", *HEADING_TAGS)
        ):
            self.suspects.append(element)
        return element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.end = len(self.lines)
            if element.end > element.first:
                self.elements.append(element)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        """Flush the current block as a line. An empty block's tags count towards the next line."""
        if text := " ".join("".join(self._text).split()):
            innermost = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            self.lines.append(
                Line(text, innermost.block, self._tags, link_chars, innermost.furniture)
            )
            self._tags = self._link_chars = 0
        self._text.clear()


def _find_boilerplate_names(attributes: dict[str, str | None]) -> set[str]:
    matches = set()
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if not words & _LAYOUT_WORDS:
            matches |= words & BOILERPLATE_NAMES
    return matches
