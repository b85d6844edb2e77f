"""A lenient HTML parser that turns web pages into trees of block elements and text runs."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from duebook.llm.markup import KIND_BITS, TAG_BITS, read_attributes

_CONTAINER_TAGS = {"", "div", "section", "article", "main"}
# Elements that can be block-level or inline. Custom elements are handled the same way.
_INLINE_OR_BLOCK_TAGS = {"span", "ins", "small"}
# Inline elements of these kinds are skipped.
_HIDDEN_OR_AD_MASK = KIND_BITS["hidden"] | KIND_BITS["advert_word"]
_FORM_FIELD_TAGS = {"input", "select", "textarea"}
_IGNORED_INPUT_PATTERN = re.compile(
    r"""type\s*=\s*["']?(?:checkbox|hidden)""", re.IGNORECASE
)
# Elements whose content is never rendered as text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in (
        "audio canvas iframe noscript object script select style svg template textarea title video"
    ).split()
}
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)


@dataclass
class Forest:
    """The nodes of a batch of pages in document order, stored as one list per property.

    A node's subtree spans from its own index up to, but excluding, its entry in ``ends``. A page's
    root is its own parent. Text runs are leaves, and the only nodes with non-empty ``texts``.
    """

    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    annotated: list[bool] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)

    def add(
        self,
        parent: int,
        kinds: int,
        annotated: bool,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a node that has no descendants yet, and return its index."""
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.kinds.append(kinds)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.annotated.append(annotated)
        return len(self.parents) - 1


def parse_pages(pages: list[str]) -> Forest:
    """Parse HTML pages of any size and nesting depth in linear time."""
    forest = Forest()
    for html in pages:
        _PageParser(forest).read(html)
    return forest


class _PageParser:
    def __init__(self, forest: Forest):
        self._forest = forest
        forest.roots.append(forest.add(len(forest.parents), 0, False))
        self._open = [("", forest.roots[-1])]
        self._open_tags = Counter()
        self._run = []
        self._link_chars = 0
        self._in_link = False
        self._line_has_text = False
        # The tag of the element being skipped, repeated once per nesting level.
        self._muted = []

    def read(self, html: str) -> None:
        position, unclosed_tags = 0, set()
        while markup_match := _MARKUP_PATTERN.search(html, position):
            if markup_match.start() > position:
                self._text(html[position : markup_match.start()])
            position = markup_match.end()
            closing_slash, tag, attributes = markup_match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end_tag(tag)
                continue
            self._start_tag(tag, attributes)
            if tag in _SKIPPED_TAG_END_PATTERNS and not (
                attributes.endswith("/") or tag in unclosed_tags
            ):
                if end_match := _SKIPPED_TAG_END_PATTERNS[tag].search(html, position):
                    position = end_match.end()
                elif tag in ("script", "style"):
                    position = len(html)
                else:
                    unclosed_tags.add(tag)
        self._text(html[position:])
        self._end_run()
        while self._open:
            self._end()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in TAG_BITS:
            self._start(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _INLINE_OR_BLOCK_TAGS or "-" in tag:
            self._start_versatile(tag, attributes)
        elif tag == "br" and (self._line_has_text or self._muted):
            self._run.append(" ")
            self._line_has_text = False
        elif tag in ("br", "hr"):
            self._end_run()
        elif tag == "button":
            self._forest.kinds[self._open[-1][1]] |= KIND_BITS["button"]
            self._muted = self._muted or [tag]
        elif tag in _FORM_FIELD_TAGS and not _IGNORED_INPUT_PATTERN.search(attributes):
            self._forest.kinds[self._open[-1][1]] |= KIND_BITS["field"]
        elif tag == "body":
            self._forest.annotated[self._open[0][1]] = bool(
                read_attributes(tag, attributes)[1]
            )

    def _start_versatile(self, tag: str, attributes: str) -> None:
        """Handle the start tag of an element that can be block-level or inline.

        It is a block if it appears outside of text and has a recognized kind or a custom tag.
        """
        if attributes.endswith("/"):
            return
        parent_tag = self._open[-1][0]
        kinds = read_attributes(tag, attributes)[0]
        is_standalone = (
            parent_tag in _CONTAINER_TAGS or "-" in parent_tag
        ) and not self._line_has_text
        if self._muted:
            self._muted += [tag] * (self._muted[-1] == tag)
        elif parent_tag == tag or is_standalone and (kinds or "-" in tag):
            self._start(tag, attributes)
        elif kinds & _HIDDEN_OR_AD_MASK:
            self._muted = [tag]

    def _end_tag(self, tag: str) -> None:
        if self._muted and self._muted[-1] == tag:
            self._muted.pop()
        elif tag in _INLINE_OR_BLOCK_TAGS and self._open[-1][0] != tag:
            return
        elif self._open_tags[tag]:
            self._end_run()
            while self._end() != tag:
                pass
        elif tag in TAG_BITS:
            self._end_run()

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._muted:
            self._run.append(text := unescape(raw_text))
            self._link_chars += self._in_link * len(text)
            self._line_has_text = self._line_has_text or not text.isspace()

    def _end_run(self) -> None:
        if self._run:
            forest, parent = self._forest, self._open[-1][1]
            if text := " ".join("".join(self._run).split()):
                link_chars = min(self._link_chars, len(text))
                forest.add(
                    parent,
                    forest.kinds[parent],
                    forest.annotated[parent],
                    text,
                    link_chars,
                )
        self._run, self._link_chars, self._line_has_text, self._muted = [], 0, False, []

    def _start(self, tag: str, attributes: str) -> None:
        self._end_run()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end()
        parent = self._open[-1][1]
        kinds, annotated = read_attributes(tag, attributes)
        annotated = self._forest.annotated[parent] if annotated is None else annotated
        node = self._forest.add(
            parent, kinds | TAG_BITS.get(tag, KIND_BITS["box"]), annotated
        )
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _end(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._forest.ends[node] = len(self._forest.ends)
        self._in_link = False
        return tag
