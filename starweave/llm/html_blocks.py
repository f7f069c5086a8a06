"""Parse HTML into a sequence of leaf text blocks, each linked to its containing element."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Tags that delimit a block. All other tags are inline, unless their name contains a hyphen.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol option p pre section select summary table tbody td template tfoot th thead tr
    ul""".split()
)

# Inline elements treated as blocks when their attributes indicate an advert or a notice.
INLINE_CONTAINER_TAGS = frozenset({"ins", "small", "span"})

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Open elements that each start tag implicitly closes, in addition to an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Semantic hints and the class, id or role keywords that indicate them.
HINT_WORDS = {
    "story": "article body content entry main post prose story text",
    "links": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toolbar",
    "masthead": "brand header logo masthead topbar",
    "imprint": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement adverts banner promo sponsor sponsored",
    "signup": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply respond responses thread",
    "credits": "author byline meta share sharing social tags",
    "unseen": "hidden",
}
HINTS = {word: hint for hint, words in HINT_WORDS.items() for word in words.split()}

# Matches one markup token. Comments, declarations and non-text elements are matched in full.
MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|noscript|iframe|svg)
             (?:(?:\s[^<>]*)?/>|(?=[\s>]).*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with statistics aggregated over its subtree."""

    tag: str
    hints: frozenset[str]
    parent: "Element | None"
    depth: int
    n_chars: int = 0
    n_link_chars: int = 0
    has_title: bool = False
    has_children: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries.

    ``fork`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: Element
    n_link_chars: int
    fork: int
    after_rule: bool


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Parse HTML into blocks in document order and elements in pre-order. Accepts any string.

    Character references are decoded, whitespace is collapsed, and blocks that are empty after
    trimming are dropped. A single ``<br>`` is treated as whitespace; two in a row end a block.
    """
    parser, position = _BlockParser(), 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        if match[3]:
            parser.add_tag(match[3].lower(), bool(match[2]), match[4])
    parser.add_text(html[position:])
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.n_chars += element.n_chars
        element.parent.n_link_chars += element.n_link_chars
        element.parent.has_title |= element.has_title
    return parser.blocks, parser.elements


class _BlockParser:
    """Parser that tracks open elements and buffers text since the last block boundary."""

    def __init__(self):
        self.current = Element("html", frozenset(), None, 0)
        self.elements, self.blocks = [self.current], []
        self._n_open = Counter()
        self._texts = []
        self._n_link_chars = 0
        self._fork = 0
        self._after_break = self._after_rule = False
        self._link_holder: Element | None = None

    def add_text(self, text: str) -> None:
        self._texts.append(unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text)))
        self._after_break = self._after_break and text.isspace()
        if self._link_holder is not None:
            self._n_link_chars += len(text.strip())

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            is_link = not is_end_tag and (
                not attributes or "href" in attributes.lower()
            )
            self._link_holder = self.current if is_link else None
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._texts.append(" ")
            self._after_break = True
        elif (
            tag in BLOCK_TAGS
            or "-" in tag
            or self._stands_apart(tag, is_end_tag, attributes)
        ):
            self.end_block()
            self._after_rule |= tag == "hr"
            if is_end_tag:
                self._close(tag)
            elif tag not in ("html", "body", "hr"):
                self._open(tag, attributes)

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            n_link_chars = min(self._n_link_chars, len(text))
            block = Block(
                text, self.current, n_link_chars, self._fork, self._after_rule
            )
            self.blocks.append(block)
            self.current.n_chars += len(text)
            self.current.n_link_chars += n_link_chars
            self._fork, self._after_rule = self.current.depth, False
        self._texts, self._n_link_chars = [], 0

    def _stands_apart(self, tag: str, is_end_tag: bool, attributes: str) -> bool:
        """Return whether the tag opens or closes an inline advert or notice element."""
        if is_end_tag or tag not in INLINE_CONTAINER_TAGS:
            return self._n_open[tag] > 0
        return self.current.tag != "p" and not _extract_hints(attributes).isdisjoint(
            ("advert", "notice")
        )

    def _open(self, tag: str, attributes: str) -> None:
        while self.current.tag == "p" or self.current.tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._leave()
        parent = self.current
        self.current = Element(
            tag, _extract_hints(attributes), parent, parent.depth + 1
        )
        self.current.has_title, parent.has_children = tag == "h1", True
        self.elements.append(self.current)
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._leave()

    def _leave(self) -> None:
        if self._link_holder is self.current:
            self._link_holder = None
        self._n_open[self.current.tag] -= 1
        self.current = self.current.parent
        self._fork = min(self._fork, self.current.depth)


@lru_cache(maxsize=1024)
def _extract_hints(attributes: str) -> frozenset[str]:
    words = []
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words += NAME_PART_PATTERN.findall(value)
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            words.append("hidden")
    return frozenset(HINTS[word] for word in map(str.lower, words) if word in HINTS)
