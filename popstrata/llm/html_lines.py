"""Parse HTML into lines of text using the standard library's event-based parser, without building a DOM tree.

Real pages are often a single line of source, so lines here follow browser rendering: a line is the text between
two block-level tags or line breaks.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Block elements end a line, void elements have no content, and skipped elements never contain prose.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps an open element to the start tags that implicitly close it when its end tag is omitted.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class or id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORD_PATTERN = re.compile(
    r"""ads?(?:box|slot|unit)? | aside | consent | copyright | disclaimer | discussion | foot | header | masthead
    | modal | notices? | pagination | popup | promo | related | replies | reply | share | side | social | subscribe
    | toolbar | topbar | widgets? | \w*(?:nav|menu)(?:bar|igation|list)?
    | \w*(?:advert|banner|breadcrumb|comment(?!ary)|cookie|footer|newsletter|sidebar|sponsor)\w*""",
    re.VERBOSE,
)
# A header with one of these words in its class or id is part of the article.
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
# A class or id with one of these words (e.g. "has-sidebar") describes the layout, not the element itself.
_LAYOUT_WORDS = frozenset({"has", "no", "with", "without"})
_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references far outside the Unicode range. The standard library raises if one has thousands of digits.
_OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_FEED_CHARS = 1 << 20


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its classification flags and the range of lines it contains."""

    tag: str
    parent: "Element | None"
    first_line: int
    end_line: int = 0
    is_furniture: bool = False
    is_article: bool = False
    is_unread: bool = False


@dataclass(slots=True)
class Line:
    """A line of text with its tag count since the previous line, link character count and enclosing block."""

    text: str
    n_tags: int
    n_link_chars: int
    block: Element


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '') if tag not in HEADING_TAGS else ''}".split()
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    words = set().union(
        *(word_set for word_set in word_sets if word_set.isdisjoint(_LAYOUT_WORDS))
    )
    markers = {tag} & _BOILERPLATE_TAGS | {attributes.get("role")} & _BOILERPLATE_ROLES
    markers |= set(filter(_BOILERPLATE_WORD_PATTERN.fullmatch, words))
    # An article's header contains its title, so it is not boilerplate.
    return bool(
        markers - {"header"} if in_article or words & _ARTICLE_WORDS else markers
    )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("", None, 0)]
        self._block = self.blocks[0]
        self._open: list[Element] = []
        self._n_open: Counter[str] = Counter()
        self._n_unread = self._n_articles = self._n_tags = self._n_link_chars = 0
        self._parts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and not self._n_unread:
            self._end_line()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
            self._close(self._block.tag)
        self._n_tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        element = Element(tag, self._block, len(self.lines))
        element.is_furniture = _is_boilerplate(tag, attributes, self._n_articles > 0)
        element.is_article = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        # Inline boilerplate can't be classified at line level, so skip it while parsing.
        element.is_unread = (
            tag in _SKIPPED_TAGS
            or is_hidden
            and tag != "body"
            or element.is_furniture
            and not is_block
        )
        self._open.append(element)
        self._count(element, +1)
        if is_block:
            self.blocks.append(element)
            self._block = element

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in _BLOCK_TAGS and not self._n_unread:
            self._end_line()
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._n_unread:
            self._parts.append(data)
            if self._n_open["a"]:
                self._n_link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # The base method raises on a malformed "<![", which browsers treat as a comment.
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in (self.blocks[0], *self._open):
            element.end_line = len(self.lines)

    def _count(self, element: Element, delta: int) -> None:
        self._n_open[element.tag] += delta
        self._n_unread += delta * element.is_unread
        self._n_articles += delta * element.is_article

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._count(element, -1)
            if element is self._block:
                self._end_line()
                element.end_line, self._block = len(self.lines), element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._n_tags, self._n_link_chars, self._block))
            self._n_tags = 0
        self._parts, self._n_link_chars = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's non-empty lines and its blocks, parents before children. The first block is the page root."""
    parser = _LineParser()
    html = _OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    return parser.lines, parser.blocks
