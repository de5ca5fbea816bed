"""Tokenize HTML into block elements and text nodes for template inference.

A token's id is a hash of its path from the root. The same tag or text at two positions in a layout
therefore gets different ids, while at the same position on two pages it gets the same id.
"""

import re
from collections import Counter
from functools import cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

ROOT = 0

# Token kinds. Values >= BOX are container elements that can hold a full article.
TEXT, BLOCK, HEADING, HEADLINE, BOX, TABLE, MAIN, ARTICLE = range(8)

# Token kind of each block-level element. All other elements are inline.
_KINDS = {
    **dict.fromkeys(
        "address blockquote caption dd details dl dt fieldset figcaption figure".split(),
        BLOCK,
    ),
    **dict.fromkeys("hgroup legend li ol p pre summary ul".split(), BLOCK),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), HEADING),
    **dict.fromkeys(
        "aside center dialog div footer form header menu nav section".split(), BOX
    ),
    **dict.fromkeys("table tbody td tfoot th thead tr".split(), TABLE),
    "h1": HEADLINE,
    "main": MAIN,
    "article": ARTICLE,
}

# Void or structurally irrelevant elements, and end-tag patterns for raw text elements.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in (
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    )
}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)

# A class with one of these qualifiers, like "has-sidebar" or "tag-social", describes the page, not the element.
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")


class Token(NamedTuple):
    """One occurrence of an element or text node. ``furniture`` is true if the markup identifies it as boilerplate."""

    id: int
    parent: int
    depth: int
    kind: int
    furniture: bool
    text: str = ""


class _Element(NamedTuple):
    """An entry on the stack of open elements. For an inline element, ``block`` is the enclosing block."""

    tag: str
    block: Token
    furniture: bool
    in_article: bool
    inline: bool = False


def _hash_path(parent_id: int, name: str) -> int:
    return xxh64_intdigest(name.encode(), parent_id) >> 1


def _describe(tag: str, written: str) -> tuple[int | None, str, bool, bool]:
    """Return ``(kind, name, is_boilerplate, is_header)`` for a tag and its raw attribute string, ``written``."""
    attributes = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(written)
    }
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    name_parts = [[part.lower() for part in _NAME_PART.findall(name)] for name in names]
    words = {
        word for name in name_parts if _QUALIFIERS.isdisjoint(name) for word in name
    }
    kind = MAIN if attributes.get("role") == "main" else _KINDS.get(tag)
    is_hidden = "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or kind != MAIN
        and not words.isdisjoint(_BOILERPLATE_WORDS)
    )
    return (
        kind,
        "-".join(name_parts[0]) if name_parts else "",
        is_boilerplate,
        tag == "header" or "header" in words,
    )


class PageReader:
    """A lenient HTML tokenizer that, like a browser, tolerates missing, unmatched and misnested end tags."""

    def __init__(self):
        self._describe = cache(_describe)

    def tokens(self, html: str) -> list[Token]:
        """Return the page's tokens in document order, with text unescaped and trimmed and whitespace collapsed."""
        self._found: list[Token] = []
        self._open = [_Element("", Token(ROOT, ROOT, 0, BOX, False), False, False)]
        self._open_tags, self._siblings = Counter(), Counter()
        self._pieces, self._in_link, self._only_links = [], False, True
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position, (closing, tag, attributes) = match.end(), match.groups()
            if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag in ("br", "hr"):
                self._add_text(" ")
            elif closing:
                self._end(tag)
            elif tag not in _RAW_TEXT_ENDS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        self._add_text(html[position:])
        self._end_text()
        return self._found

    def _add_text(self, chunk: str) -> None:
        element = self._open[-1]
        if chunk and not (element.inline and element.furniture):
            self._pieces.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", chunk))
                if "&" in chunk
                else chunk
            )
            self._only_links &= self._in_link or chunk.isspace()

    def _end_text(self) -> None:
        """Flush buffered text. Link-only text counts as navigation unless it is in an article, paragraph or heading."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            tag, block, _, in_article, _ = self._open[-1]
            is_navigation = (
                self._only_links
                and not in_article
                and tag != "p"
                and block.kind not in (HEADING, HEADLINE)
            )
            token_id = _hash_path(block.id, f"'{text}")
            self._found.append(
                Token(
                    token_id,
                    block.id,
                    block.depth + 1,
                    TEXT,
                    block.furniture or is_navigation,
                    text,
                )
            )
        self._pieces, self._only_links = [], True

    def _start(self, tag: str, attributes: str) -> None:
        kind, name, is_boilerplate, is_header = self._describe(tag, attributes)
        self._in_link |= tag == "a"
        if kind is None:
            if (is_boilerplate or self._open_tags[tag]) and not attributes.endswith(
                "/"
            ):
                self._push(
                    self._open[-1]._replace(tag=tag, furniture=True, inline=True)
                )
            return
        self._end_text()
        if self._open_tags["p"]:
            self._end("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        parent = self._open[-1]
        token_id = _hash_path(parent.block.id, f"<{tag} {name}")
        if not name and tag in ("div", "td"):
            self._siblings[token_id] += 1
            token_id = _hash_path(token_id, str(self._siblings[token_id]))
        is_boilerplate = (
            is_boilerplate
            or kind != MAIN
            and (parent.furniture or is_header and not parent.in_article)
        )
        token = Token(
            token_id, parent.block.id, parent.block.depth + 1, kind, is_boilerplate
        )
        self._found.append(token)
        self._push(
            _Element(tag, token, is_boilerplate, parent.in_article or kind >= MAIN)
        )

    def _end(self, tag: str) -> None:
        if tag in _KINDS:
            self._end_text()
        self._in_link &= tag != "a" and tag not in _KINDS
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        if not self._open[-1].inline:
            self._end_text()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag
