"""Parse possibly malformed HTML into leaf text blocks and their ancestor tag paths."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

TOKEN_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?:[!?]|/(?![a-zA-Z])) [^>]*+ >?
      | <(/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{8})\d*")

# HTML element categories: inline, void (no content), raw text (content is not markup) and non-text (no visible text).
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
NON_TEXT_TAGS = frozenset("audio canvas object svg template video".split())
NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop"])

# Maps each page section to the tags and class name keywords that commonly identify it.
PAGE_SECTIONS = {
    "article": (
        "article article article main",
        "article post entry story content main text body prose",
    ),
    "header": ("header", "header masthead topbar branding logo"),
    "menu": (
        "nav nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tags toolbar skip",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside rail widget related popular recommended trending complementary",
    ),
    "notice": (
        "dialog aside",
        "cookie cookies consent gdpr notice alert popup modal banner disclaimer paywall",
    ),
    "advert": (
        "aside",
        "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    ),
    "sharing": ("footer nav aside", "share sharing social byline meta"),
    "form": ("form", "form newsletter subscribe signup search login"),
    "comments": (
        "",
        "comment comments discussion replies reply responses respond disqus feedback",
    ),
    "footer": ("footer", "footer foot bottom copyright legal colophon contentinfo"),
}
SECTION_BY_WORD = {
    word: section
    for section, (_, words) in PAGE_SECTIONS.items()
    for word in words.split()
}

RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}

# Open elements that each start tag implicitly closes. Every block-level tag also closes an open <p> or <head>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}


@dataclass
class Page:
    """The text blocks of a page in document order. Every list except ``path`` has one entry per block.

    ``path`` holds (name, first block, exclusive end block) for the tag names and class words of the blocks' ancestors.
    Class words and form tags that enclose the headline and most of the text get a ``page`` prefix, since a class such
    as ``has-sidebar`` at that level describes the page rather than the blocks.

    ``containers`` holds the ID of the parent of each block's element. ``closed`` and ``opened`` count the elements
    closed and opened since the previous block.
    """

    texts: list[str] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    containers: list[int] = field(default_factory=list)
    closed: list[int] = field(default_factory=list)
    opened: list[int] = field(default_factory=list)
    path: list[tuple[str, int, int]] = field(default_factory=list)


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the dot-prefixed words in an element's class, id, role and itemprop, and whether it is hidden.

    A keyword that identifies a page section also adds that section's name, so that rare synonyms share an embedding.
    """
    words, hidden = [], False
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in NAMING_ATTRIBUTES:
            words += map(str.lower, NAME_WORD_PATTERN.findall(value))
        elif name == "hidden" or name == "style" and HIDDEN_STYLE_PATTERN.search(value):
            hidden = True
    words += [
        f"any {SECTION_BY_WORD[word]}" for word in words if word in SECTION_BY_WORD
    ]
    return [f".{word}" for word in words], hidden


class _Element(NamedTuple):
    tag: str
    number: int
    class_words: list[str]
    first_block: int
    hidden: bool


class _BlockParser:
    """Tracks the stack of open elements and flushes the current text block at block-level tags."""

    def __init__(self):
        self._page = Page()
        # Two sentinel elements act as the element and the parent container of text outside any tag.
        self._stack = [_Element("", 0, [], 0, False)] * 2
        self._open_tags: Counter[str] = Counter()
        self._elements = self._link_chars = 0
        self._last_depth = self._least_depth = len(self._stack)
        self._parts: list[str] = []
        self._in_link = False
        self._hidden_inline: list[str] = []

    def text(self, content: str) -> None:
        if self._stack[-1].hidden or self._hidden_inline:
            return
        if "&" in content:
            content = html.unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", content))
        self._parts.append(content)
        self._link_chars += self._in_link * len(content)

    def start(self, tag: str, attributes: str) -> None:
        class_words, hidden = (
            _parse_attributes(attributes) if attributes else ([], False)
        )
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a"
            if (hidden or self._hidden_inline[-1:] == [tag]) and tag not in VOID_TAGS:
                self._hidden_inline.append(tag)
            return
        if tag not in NON_TEXT_TAGS:
            self._end_block()
            while self._stack[-1].tag in ("p", "head", *IMPLIED_END_TAGS.get(tag, ())):
                self._pop()
        hidden = hidden or tag in NON_TEXT_TAGS or self._stack[-1].hidden
        if tag not in VOID_TAGS and not (hidden and attributes.endswith("/")):
            self._open_tags[tag] += 1
            self._elements += 1
            self._stack.append(
                _Element(
                    tag, self._elements, class_words, len(self._page.texts), hidden
                )
            )

    def end(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link &= tag != "a"
            if self._hidden_inline[-1:] == [tag]:
                self._hidden_inline.pop()
            return
        self._end_block()
        while self._open_tags[tag] and self._pop() != tag:
            self._end_block()

    def finish(self) -> Page:
        self._end_block()
        while len(self._stack) > 2:
            self._pop()
            self._end_block()
        page = self._page
        char_offsets = list(accumulate(map(len, page.texts), initial=0))
        h1_counts = list(accumulate((tag == "h1" for tag in page.tags), initial=0))
        for index, (name, start, end) in enumerate(page.path):
            if 2 * (char_offsets[end] - char_offsets[start]) > char_offsets[-1] and (
                name == "form" or name[0] == "."
            ):
                if (
                    h1_counts[end] > h1_counts[start]
                    or end - start == len(page.texts) > 2
                ):
                    page.path[index] = (f"page {name}", start, end)
        return page

    def _pop(self) -> str:
        tag, _, class_words, start, _ = self._stack.pop()
        self._open_tags[tag] -= 1
        self._least_depth = min(self._least_depth, len(self._stack))
        if start < (end := len(self._page.texts)):
            self._page.path += [(name, start, end) for name in (tag, *class_words)]
        return tag

    def _end_block(self) -> None:
        self._hidden_inline.clear()
        if not self._parts or self._stack[-1].hidden:
            return
        if text := " ".join("".join(self._parts).split()):
            page, depth = self._page, len(self._stack)
            page.texts.append(text)
            page.tags.append(self._stack[-1].tag)
            page.link_chars.append(self._link_chars)
            page.containers.append(self._stack[-2].number)
            page.closed.append(self._last_depth - self._least_depth)
            page.opened.append(depth - self._least_depth)
            self._last_depth = self._least_depth = depth
        self._parts, self._link_chars = [], 0


def parse_blocks(source: str | None) -> Page:
    """Parse HTML into visible text blocks, decoding character references and collapsing whitespace.

    Scripts, styles, comments and hidden elements are skipped. Unclosed elements end with their parent or the page.
    """
    parser = _BlockParser()
    source = source or ""
    position = 0
    while token := TOKEN_PATTERN.search(source, position):
        start, end = token.span()
        if start > position:
            parser.text(source[position:start])
        position = end
        closing_slash, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parser.text(" ")
        elif closing_slash:
            parser.end(tag)
        elif tag not in RAW_TEXT_END_PATTERNS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
    parser.text(source[position:])
    return parser.finish()
