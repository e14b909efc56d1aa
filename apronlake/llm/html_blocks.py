"""Split HTML into leaf text blocks, each with its ancestor path.

The single-pass parser accepts any input. Unclosed elements are closed implicitly as in browsers,
unmatched end tags are ignored, and a tag or comment truncated by the end of input is dropped.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Inline elements do not break the text flow; void elements have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Words in class names that describe an element's contents or topic rather than its role.
_CONTENT_MODIFIER_WORDS = frozenset("category has layout no tag with".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Block(NamedTuple):
    """A text segment delimited by block-level element boundaries."""

    text: str
    # Ancestor tags up to <main>, plus a ``name_mark`` token per word in their class, id or role.
    path: frozenset[str]
    link_share: float
    # Counts of block elements closed and opened since the previous block, and the container's id.
    closed: int
    opened: int
    container: int


class _Element(NamedTuple):
    tag: str
    path: frozenset[str]
    # The tag, id and depth of the innermost block element, and the id of its parent.
    block_tag: str
    block: int
    depth: int
    container: int


def name_mark(word: str) -> str:
    """Convert a class, id or role word to a path token: prefix a dot and strip a trailing "s"."""
    return "." + word.removesuffix("s")


def _get_path_tokens(tag: str, attributes: str) -> set[str]:
    """Return an element's path tokens, ignoring page-level attributes on <html> and <body>."""
    tokens = {tag}
    if not attributes or tag in ("html", "body"):
        return tokens
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role"):
            for name in value.split():
                words = [word.lower() for word in _NAME_WORD.findall(name)]
                if _CONTENT_MODIFIER_WORDS.isdisjoint(words[:-1]):
                    tokens.update(map(name_mark, words))
        elif key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        ):
            tokens.add(".hidden")
    return tokens


class _BlockSplitter:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("", frozenset(), "", 0, 0, 0)]
        self._open_tags = Counter()
        self._elements = 0
        self._pieces: list[tuple[str, _Element]] = []
        self._last_depth = self._least_depth = 0
        self._after_break = False

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append((text, self._open[-1]))
        self._after_break &= text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self.text(" ")
            self._after_break = True
        elif tag not in _INLINE_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return

        parent = self._open[-1]
        tokens = _get_path_tokens(tag, attributes)
        inherited_path = frozenset() if tag == "main" else parent.path
        path = inherited_path if tokens <= inherited_path else inherited_path | tokens
        self._elements += 1
        block_info = (tag, self._elements, parent.depth + 1, parent.block)
        self._open.append(
            _Element(tag, path, *(parent[2:] if tag in _INLINE_TAGS else block_info))
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        while self._open_tags[tag] and (
            tag not in _INLINE_TAGS or self._open[-1].tag in _INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._least_depth = min(self._least_depth, self._open[-1].depth)

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        visible = [(len(text), element) for text, element in fragments if text.strip()]
        if not visible:
            return
        first = visible[0][1]
        link_chars = sum(size for size, element in visible if "a" in element.path)
        self.blocks.append(
            Block(
                text=" ".join("".join(text for text, _ in fragments).split()),
                path=first.path.intersection(
                    *(element.path for _, element in visible[1:])
                ),
                link_share=link_chars / sum(size for size, _ in visible),
                closed=self._last_depth - self._least_depth,
                opened=first.depth - self._least_depth,
                container=first.container,
            )
        )
        self._last_depth = self._least_depth = first.depth


def split_blocks(html: str) -> list[Block]:
    """Return visible text blocks in document order, with entities decoded and whitespace collapsed.

    A single ``<br>`` is treated as whitespace; two consecutive ones end a block.
    """
    splitter, position = _BlockSplitter(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            splitter.text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            splitter.end(tag.lower())
        elif tag:
            splitter.start(tag.lower(), attributes)
    splitter.text(html[position:])
    splitter.end_block()
    return splitter.blocks
