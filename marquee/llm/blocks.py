"""Cut a web page into leaf blocks: runs of text that no block element interrupts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# A quote opens a value only right after "="; anywhere else it is a character like others.
VALUE = r"=\s*(?:\"[^\"]*\"|'[^']*')"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:{VALUE}|[^>/]|/(?!>))*+/>"
    r"|<(script|style|noscript|template|textarea|select|svg|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)((?:{VALUE}|[^>])*+)>|<[!?][^>]*>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_WORD = re.compile(r"[a-z]+")
# Elements that begin and end a block; all others stand in a line of text. Controls count as
# blocks where they hold text of their own.
BLOCK = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html "
    "iframe legend li main menu nav noframes ol optgroup option p pre search section summary table "
    "tbody td tfoot th thead tr ul".split())
# Elements that never hold any text.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element on the left ends when one on the right opens beside it.
ENDED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 "
                           "h4 h5 h6 header hr main nav ol p pre section table ul".split()),
            "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
            "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]),
            "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}


@dataclass
class Block:
    """Text with white space made single, the names around it and how much is linked."""

    text: str
    path: tuple[str, ...]
    linked: float


def leaf_blocks(html: str | None) -> list[Block]:
    """All non-empty blocks in page order. Elements left open or closed twice do no harm."""
    html, found, parts, linked = html or "", [], [], 0
    stack: list[tuple[str, tuple[str, ...]]] = []
    links = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            path = tuple(dict.fromkeys(n for tag, names in stack for n in names))
            found.append(Block(text, path, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text := unescape(text))
            linked += links and len(text)

    at = 0
    for token in TOKEN.finditer(html):
        read(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in BLOCK:
            close()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in EMPTY:
            if tag in BLOCK:
                for i in range(len(stack) - 1, -1, -1):
                    if tag in ENDED_BY.get(stack[i][0], ()):
                        del stack[i:]
                        break
                    if stack[i][0] in BLOCK:
                        break
            names = [tag]
            if "=" in token[4]:
                names += [w for found_names in NAMES.findall(token[4])
                          for w in NAME_WORD.findall("".join(found_names).lower())]
            stack.append((tag, tuple(names)))
        links = sum(name == "a" for name, _ in stack)
    read(html[at:])
    close()
    return found
