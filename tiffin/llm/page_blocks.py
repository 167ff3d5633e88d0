"""Cut an HTML page into leaf blocks: stretches of text that no block element interrupts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

#: A quote opens a value only behind ``=``; elsewhere it is part of a name or of an unquoted value, so no text is lost to it.
_ATTRIBUTES = r"""(?:[\s/]|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?+)?+)*+"""
#: The last form, group 4, is a tag that never ends: there is none behind it, so the rest of the page is text.
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>|(<)(?=[!?/]?[a-zA-Z])",
                    re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|data-part)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[a-z]+")
#: Elements whose content is never text of the page.
_UNSEEN = frozenset("script style noscript template title svg math iframe object canvas select textarea head".split())
#: Unseen elements that may close themselves with ``/>``; the others stay open whatever their tag ends in.
_SELF_CLOSING = frozenset(("svg", "math"))
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr br img".split())
_CLOSED_BY_SIBLING = frozenset("p li dt dd tr td th option".split())
#: Words in the class, id or role of an inline element that make it an advert, which is a block of its own.
_ADVERT = frozenset(".ad .ads .adsbygoogle .advert .adverts .advertisement .advertising .promo .promotion .sponsor "
                    ".sponsored".split())
#: Elements nested deeper than this stand beside each other, as in browsers.
_DEEPEST = 512


@dataclass(slots=True)
class Block:
    """A leaf block: its text, how much of that is links, and the names of the elements around it."""

    text: str
    linked: int
    around: frozenset[str]
    part: str


def _names(tag: str, attributes: str) -> tuple[tuple[str, ...], str]:
    """The tag and the words in its class, id and role; and the value of a ``data-part`` mark, if any."""
    names, part = [tag], ""
    for m in _ATTRIBUTE.finditer(attributes) if attributes and "=" in attributes else ():
        value = m[2] or m[3] or m[4] or ""
        if m[1].lower() == "data-part":
            part = value
        else:
            names += ["." + word for word in _NAME_PART.findall(value.lower())]
    return tuple(names), part


def _end_of(html: str, tag: str, start: int) -> int:
    """Where the content of an unseen element ends; the end of the page if it's never closed."""
    found = re.compile(rf"</{re.escape(tag)}\b", re.IGNORECASE).search(html, start)
    return found.start() if found else len(html)


class _OpenElements:
    """The elements around the current place of a page, innermost last."""

    def __init__(self) -> None:
        self._open: list[tuple[str, frozenset[str], str]] = []
        self.count: Counter[str] = Counter()

    @property
    def around(self) -> tuple[frozenset[str], str]:
        """The names of all open elements, and the innermost ``data-part`` mark."""
        return self._open[-1][1:] if self._open else (frozenset(), "")

    def enter(self, tag: str, names: Iterable[str], part: str) -> None:
        if len(self._open) == _DEEPEST:
            self._leave(_DEEPEST - 1)
        all_names, outer = self.around
        self._open.append((tag, all_names if all_names.issuperset(names) else all_names.union(names), part or outer))
        self.count[tag] += 1

    def close(self, tag: str) -> None:
        """Leave the innermost ``tag`` and all in it; nothing happens if none is open."""
        if self.count[tag]:
            self._leave(next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag))

    def close_sibling(self, tag: str) -> None:
        """Leave ``tag`` if it is the innermost block element."""
        place = len(self._open) - 1
        while place >= 0 and self._open[place][0] in _INLINE:
            place -= 1
        if place >= 0 and self._open[place][0] == tag:
            self._leave(place)

    def _leave(self, place: int) -> None:
        self.count.subtract(tag for tag, _, _ in self._open[place:])
        del self._open[place:]


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's blocks in order, white space collapsed, blocks without text left out.

    The time grows with the length of the page, also where tags, quotes or elements are never closed.
    """
    html = html or ""
    blocks: list[Block] = []
    inside = _OpenElements()
    pieces: list[str] = []
    linked, links, place, size, body_ahead = 0, 0, 0, len(html), True

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, linked, *inside.around))
        pieces.clear()
        linked = 0

    while place < size:
        token = _TOKEN.search(html, place)
        if token and token[4]:
            token = None
        text = html[place:token.start() if token else size]
        if text:
            pieces.append(unescape(text) if "&" in text else text)
            linked += len(text) if links else 0
        if not token:
            break
        place = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        if tag == "a":
            links = 0 if token[1] else 1
        if tag in _INLINE:
            if token[1]:
                if inside.count[tag]:
                    flush()
                    inside.close(tag)
            elif tag not in _EMPTY and ("=" in token[3] or inside.count[tag]):
                names, part = _names(tag, token[3])
                if not _ADVERT.isdisjoint(names):
                    flush()
                    inside.enter(tag, (*names, ".ad"), part)
                elif inside.count[tag]:   # inside an advert of the same name, whose end comes later
                    inside.enter(tag, names, part)
            continue
        flush()
        if token[1]:
            inside.close(tag)
        elif tag == "head":
            body = re.compile(r"</head\b|<body\b", re.IGNORECASE).search(html, place) if body_ahead else None
            body_ahead = body is not None
            place = body.start() if body else place
        elif tag in _UNSEEN:
            if tag not in _SELF_CLOSING or not token[3].endswith("/"):
                place = _end_of(html, tag, place)
        elif tag not in _EMPTY and not token[3].endswith("/"):
            if tag in _CLOSED_BY_SIBLING:
                inside.close_sibling(tag)
            inside.enter(tag, *_names(tag, token[3]))
    flush()
    return blocks
