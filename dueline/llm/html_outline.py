"""Parse HTML, including malformed markup, into a tree of sections and their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe|template)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Matches the words in ids and classes, skipping modifiers such as "has-sidebar" that describe related content.
_NAME_WORDS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*|([a-z]+)")

# HTML tags grouped by role.
_CONTAINER_TAGS = frozenset(
    """article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table
    td ul""".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th tr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and keywords in roles, ids and classes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disclaimer footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())


@dataclass(slots=True)
class Section:
    """A container, or a paragraph with an id or class. Plain paragraphs belong to the enclosing section."""

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    is_furniture: bool = False
    is_landmark: bool = False
    has_title: bool = False
    # Tags of the direct child blocks, with consecutive duplicates collapsed.
    layout: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


class _OpenElement(NamedTuple):
    """An element on the open-element stack, with the state that its children inherit."""

    tag: str
    section: int
    block: int
    hidden: bool
    in_link: bool


class Outline:
    """A parsed page: its ``sections``, parents first, and its ``blocks`` in document order as (section, text).

    Character references are decoded, and whitespace within a block, including line breaks, collapses to
    one space. Text in scripts, styles, controls and hidden elements is ignored.
    """

    def __init__(self, html: str) -> None:
        self.sections = [Section(0, "body")]
        self.blocks: list[tuple[int, str]] = []
        self._open = [_OpenElement("body", 0, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._pending = [unescape(parts[0])]
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not (element := self._open[-1]).hidden:
                self._pending.append(unescape(text))
                if element.in_link:
                    self.sections[element.section].link_chars += len(text.strip())
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._end_block()
            while (
                enclosing_tag := self._open[self._open[-1].block].tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(enclosing_tag, ()):
                self._close(self._open[-1].block)
        elif tag == "br":
            self._pending.append(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and attributes.endswith(('"/', "'/", " /"))
        ):
            return
        _, section, block, parent_hidden, in_link = self._open[-1]
        names, is_hidden = (
            _parse_attributes(attributes) if attributes and tag != "a" else ((), False)
        )
        if tag in _BLOCK_TAGS:
            section = self._enter(section, tag, names)
            block = len(self._open)
        else:
            is_hidden = (
                is_hidden or tag in _CONTROL_TAGS or self._is_inline_furniture(names)
            )
        self._depths[tag].append(len(self._open))
        is_link = tag == "a" and "href" in attributes
        self._open.append(
            _OpenElement(
                tag, section, block, parent_hidden or is_hidden, in_link or is_link
            )
        )

    def _enter(self, parent: int, tag: str, names: tuple[str, ...]) -> int:
        """Record a block in its parent section and return the index of the section that owns its text."""
        layout = self.sections[parent].layout
        section = parent
        if not layout or layout[-1] != tag:
            layout.append(tag)
        if tag in _CONTAINER_TAGS or names:
            boilerplate_markers = _BOILERPLATE_WORDS.intersection(names) | (
                _BOILERPLATE_TAGS & {tag}
            )
            if (
                self._depths["article"]
                or self._depths["main"]
                or not _ARTICLE_WORDS.isdisjoint(names)
            ):
                # An article's own header contains its title, so it is not boilerplate.
                boilerplate_markers -= {"header"}
            # Treat a nested article as a user comment.
            is_boilerplate = bool(
                boilerplate_markers or (tag == "article" and self._depths["article"])
            )
            is_landmark = tag in ("article", "main") or set(names) - {"content"} == {
                "main"
            }
            section = len(self.sections)
            self.sections.append(
                Section(parent, tag, names, is_boilerplate, is_landmark)
            )
        self.sections[section].has_title |= tag == "h1"
        return section

    def _is_inline_furniture(self, names: tuple[str, ...]) -> bool:
        return not (
            _BOILERPLATE_WORDS.isdisjoint(names)
            or self._depths["pre"]
            or self._depths["code"]
        )

    def _end(self, tag: str) -> None:
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depths and (tag in _BLOCK_TAGS or depths[-1] > self._open[-1].block):
            self._close(depths[-1])

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            section = self._open[-1].section
            self.blocks.append((section, text))
            self.sections[section].chars += len(text)
        self._pending.clear()


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the words in an element's role, id and class, and whether it is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = _NAME_WORDS.findall(
        " ".join(values.get(name, "") for name in ("role", "id", "class"))
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return tuple(filter(None, names)), bool(is_hidden)
