"""Parse an HTML page, even if malformed, into text pieces and the elements that span them."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b

# Matches a comment, a non-content element (script, style, etc.), a declaration or an ordinary tag.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
# Blocks with an optional end tag, mapped to the start tags that implicitly close them.
_ENDED_BY = {
    "p": BLOCKS,
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr", "tbody", "tfoot"}),
    "tr": {"tr", "tbody", "tfoot"},
}


@dataclass(eq=False)
class Element:
    """An HTML element spanning the pieces from ``start`` (inclusive) to ``end`` (exclusive).

    A block that contains text has a ``fingerprint``: a hash of its subtree's block structure and
    text. Attributes, inline tags and whitespace are excluded because they vary within a template.
    """

    tag: str
    attributes: str
    start: int
    end: int = 0
    fingerprint: int | None = None
    content: list[str] = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or is contained in it."""
        return self.start <= other.start and other.end <= self.end


class Page:
    """A parsed page: decoded text ``pieces``, with None at block boundaries, and ``elements``."""

    def __init__(self, source: str):
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self._open_blocks: list[Element] = []
        self._open_tags: Counter[str] = Counter()

        self._begin("html", "")
        offset = 0
        for match in _MARKUP.finditer(source):
            self._text(source[offset : match.start()])
            offset = match.end()
            _, closing, tag, attributes = match.groups()
            # As in browsers, html and body tags neither end the document nor start a new one.
            if tag and (tag := tag.lower()) not in ("html", "body"):
                self._end_tag(tag) if closing else self._start_tag(tag, attributes)
        self._text(source[offset:])
        self._end_tag("html")

    def _text(self, raw: str) -> None:
        if raw:
            self.pieces.append(_decoded(raw))
            self._open_blocks[-1].content.append(self.pieces[-1])

    def _start_tag(self, tag: str, attributes: str) -> None:
        while tag in _ENDED_BY.get(self._open_blocks[-1].tag, ()):
            self._end_tag(self._open_blocks[-1].tag)
        if tag == "br":
            self._text(" ")
        elif tag == "hr":
            self.pieces.append(None)
        elif tag not in _VOID and (tag in BLOCKS or not attributes.endswith("/")):
            self._begin(tag, attributes)

    def _begin(self, tag: str, attributes: str) -> None:
        element = Element(tag, attributes, len(self.pieces))
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCKS:
            self._open_blocks.append(element)
            self.pieces.append(None)

    def _end_tag(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        if tag == "p" and not self._open_tags[tag]:
            self.pieces.append(None)
        # A mismatched inline end tag must not close a block.
        while self._open_tags[tag] and (
            tag in BLOCKS or self._open[-1].tag not in BLOCKS
        ):
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCKS:
                self._end_block()
            element.end = len(self.pieces)
            self.elements.append(element)
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        block = self._open_blocks.pop()
        self.pieces.append(None)
        content = "".join(block.content).encode().translate(None, b" \t\n\r\f")
        if content:
            digest = blake2b(
                block.tag.encode() + b">" + content, digest_size=8
            ).digest()
            block.fingerprint = int.from_bytes(digest, "big", signed=True)
            if self._open_blocks:
                self._open_blocks[-1].content.append(f"<{block.fingerprint}>")


def _decoded(raw: str) -> str:
    if "&" not in raw:
        return raw
    # Truncate decimal character references to eight digits, which is already out of Unicode range,
    # because Python raises an error when parsing integers with thousands of digits.
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw) if "&#" in raw else raw
    )
