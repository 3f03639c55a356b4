"""Web pages as sequences of text blocks with the tags around them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Quotes count only after an equals sign.  Whatever starts like a tag or comment is one, if need be up to the end of the
# page; so nothing is read twice, however broken the page.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that don't interrupt the text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template textarea select svg iframe object title".split())
DEEPEST = 512  # elements nested deeper than browsers keep them count as lying side by side
# Elements that are closed by the next one of their kind.
SELF_CLOSING = {"p": "p", "li": "li", "dt": "dt", "dd": "dd", "tr": "tr", "td": "td", "th": "th", "option": "option"}


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # tags and names of the elements around the text, outermost first
    linked: int  # characters inside links


def blocks(page: str) -> list[Block]:
    """Text blocks in page order; scripts, styles, comments and markup are left out."""
    out: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append(Block(text, tuple(name for _, name in stack), linked))
        parts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        linked += len(piece) if links else 0

    while found := TAG.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        closing, tag = bool(found[1]), found[2].lower()
        if tag in HIDDEN and not closing and not found[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
        elif tag in VOID:
            if tag in ("br", "hr"):
                flush()
        elif closing:
            flush()
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        else:
            flush()
            if stack and SELF_CLOSING.get(tag) == stack[-1][0]:
                stack.pop()
            if len(stack) >= DEEPEST:
                stack.pop()
            names = " ".join(x for m in NAMES.findall(found[3]) for x in m if x)
            stack.append((tag, f"{tag} {names}".strip()))
    add(page[at:])
    flush()
    return out
