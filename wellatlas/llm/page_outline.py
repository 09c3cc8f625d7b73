"""Single-pass HTML parser that extracts a page's text blocks and scores their containers."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])[0-9a-f]*\d[0-9a-f]*$|\d{3,}")

# HTML tags, grouped by how the parser handles them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr
    ul""".split()
)
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form label menu nav object select svg template
    video""".split()
)
IMPLICITLY_CLOSED_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or a header.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
HEADER_WORDS = frozenset("header masthead".split())
# Keywords that indicate a header belongs to the article, as in "entry-header".
ARTICLE_WORDS = frozenset("article entry post story".split())
# Class names with these prefixes describe a state or a topic, as in "has-sidebar" or "tag-social".
MODIFIER_PREFIXES = ("has-", "no-", "with-", "without-", "is-", "tag-", "category-")

MAX_PATH_DEPTH = 8
# Multiplier applied to a text's score for each further enclosing container that is not just a wrapper.
SCORE_DECAY = 0.5
# Score multiplier for an article element, and for the smallest container of both headline and text.
ARTICLE_BONUS = 3.0
MIN_MENU_LINKS = 3
MIN_ARTICLE_CHARS = 150


class Container(NamedTuple):
    """A candidate article element, spanning ``count`` blocks starting at index ``first``."""

    path: str
    score: float
    first: int
    count: int


class Outline(NamedTuple):
    """A page's text blocks in order, excluding boilerplate, and their enclosing containers."""

    blocks: list[str]
    containers: list[Container]


def parse_outline(html: str) -> Outline:
    """Parse a page into an outline, tolerating malformed HTML. The last container is the page itself."""
    parser, offset = _OutlineParser(), 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            parser.text(html[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if tag and closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[offset:])
    return parser.finish()


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's normalized path segment, whether it is boilerplate, and whether it is a page header."""
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = f"{attr_values.get('class', '')} {attr_values.get('id', '')} {attr_values.get('role', '')}".split()
    names = [name for name in names if not name.startswith(MODIFIER_PREFIXES)]
    # A heading's id is usually generated from its text, so it says nothing about the element's role.
    keyword_source = (
        attr_values.get("class", "") if re.fullmatch("h[1-6]", tag) else " ".join(names)
    )
    keywords = {word.lower() for word in NAME_PART_PATTERN.findall(keyword_source)}
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    path_segment = ".".join(
        [tag, *sorted({SERIAL_NUMBER_PATTERN.sub("#", name) for name in names})]
    )
    is_boilerplate = (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or not keywords.isdisjoint(BOILERPLATE_WORDS)
    )
    is_header = tag == "header" or not keywords.isdisjoint(HEADER_WORDS)
    return (
        path_segment,
        is_boilerplate,
        is_header and keywords.isdisjoint(ARTICLE_WORDS),
    )


@dataclass(slots=True)
class _Element:
    """An open element, with the parser's offsets at its start tag and running totals for its content."""

    tag: str
    path: tuple[str, ...]
    block: str
    is_furniture: bool = False
    first_block: int = 0
    first_piece: int = 0
    first_container: int = 0
    score: float = 0.0
    best_inner: float = 0.0
    links: int = 0
    headline: float = 0.0
    wraps_article: bool = False


class _OutlineParser:
    """Tracks the stack of open elements. Closing a boilerplate element discards everything parsed inside it."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self.containers: list[Container] = []
        self.pieces: list[str] = []
        self.stack = [_Element("body", ("body",), "body")]
        self.open: Counter[str] = Counter()

    def text(self, raw_text: str) -> None:
        self.pieces.append(unescape(raw_text))
        if not self.open["a"] or self.open["h1"]:
            self.stack[-1].score += len(raw_text.strip(" \t\r\n|·•»/-"))

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while self.stack[-1].block == "p" or self.stack[
                -1
            ].block in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close()
            self._end_block()
        elif tag in IMPLICITLY_CLOSED_TAGS:
            self.end(tag)
        elif tag == "br":
            self.pieces.append(" ")
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag, attributes[-1:]) == ("svg", "/")
        ):
            return
        path_segment, is_boilerplate, is_header = _classify_element(tag, attributes)
        parent = self.stack[-1]
        self.stack.append(
            _Element(
                tag,
                (
                    (*parent.path, path_segment)[-MAX_PATH_DEPTH:]
                    if tag in CONTAINER_TAGS
                    else parent.path
                ),
                tag if tag in BLOCK_TAGS else parent.block,
                is_boilerplate
                or (is_header and not (self.open["article"] or self.open["main"])),
                len(self.blocks),
                len(self.pieces),
                len(self.containers),
            )
        )
        self.open[tag] += 1

    def end(self, tag: str) -> None:
        if self.open[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> Outline:
        while len(self.stack) > 1:
            self._close()
        self._end_block()
        self._rate(self.stack[0])
        return Outline(self.blocks, self.containers)

    def _end_block(self) -> None:
        if self.pieces:
            if words := "".join(self.pieces).split():
                self.blocks.append(" ".join(words))
            self.pieces.clear()

    def _close(self) -> str:
        element = self.stack.pop()
        tag, parent = element.tag, self.stack[-1]
        self.open[tag] -= 1
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag == "h1":
            element.headline = element.score
        if tag in CONTAINER_TAGS:
            self._rate(element)
        is_menu = tag != "p" and element.links >= MIN_MENU_LINKS and not element.score
        if is_menu or (element.is_furniture and not element.wraps_article):
            in_same_block = len(self.blocks) == element.first_block
            del self.pieces[element.first_piece if in_same_block else 0 :]
            del self.blocks[element.first_block :]
            del self.containers[element.first_container :]
            return tag
        decay = (
            SCORE_DECAY
            if tag in CONTAINER_TAGS and element.score > element.best_inner
            else 1
        )
        parent.score += decay * element.score
        parent.headline += decay * element.headline
        inner_score = (
            decay * element.score if tag in CONTAINER_TAGS else element.best_inner
        )
        parent.best_inner = max(parent.best_inner, inner_score)
        parent.links += element.links + (tag == "a")
        parent.wraps_article |= element.wraps_article
        return tag

    def _rate(self, element: _Element) -> None:
        has_headline_and_body = 0 < 2 * element.headline < element.score
        bonus = (
            ARTICLE_BONUS if has_headline_and_body or element.tag == "article" else 1
        )
        block_count = len(self.blocks) - element.first_block
        path = ">".join(element.path)
        self.containers.append(
            Container(path, bonus * element.score, element.first_block, block_count)
        )
        # An article's wrapper can look like boilerplate: it may be named after its sidebar, and some
        # sites put the whole page in a form.
        is_article = has_headline_and_body and (
            element.tag == "article" or element.score > MIN_ARTICLE_CHARS
        )
        element.wraps_article |= is_article or element.tag == "main"
        if has_headline_and_body:
            element.headline = 0.0
