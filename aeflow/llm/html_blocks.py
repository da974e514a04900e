"""Cut an HTML page into its leaf blocks of text."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_NAME = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_WORD = re.compile(r"[a-z]+")
# Elements that are never shown as text of the page.
_UNSEEN = frozenset("head script style noscript template textarea select svg math iframe object".split())
# Of these, what holds no markup: without an end tag it takes the rest of the page.
_RAW = frozenset("script style noscript textarea iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark "
                    "output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img br".split())
# A start tag of the second kind ends an open element of the first.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}


@dataclass(frozen=True)
class Block:
    text: str
    path: tuple[tuple[str, tuple[str, ...], bool], ...]
    """Open elements from the outside in: tag, words of its class, id and role, and whether it is marked main."""
    linked: int
    """Characters that stand in links."""


def _ends(page: str, tag: str) -> dict[int, int]:
    """Where each closed element of this tag ends, by the end of its start tag."""
    ends: dict[int, int] = {}
    opened: list[int] = []
    for m in re.compile(rf"(?i)<(?=/?{tag}[\s/>])").finditer(page):
        if not (m := _TAG.match(page, m.start())):
            continue
        if not m.group(1):
            if not _closes_itself(m):
                opened.append(m.end())
        elif opened:
            ends[opened.pop()] = m.end()
    return ends


def _closes_itself(m: re.Match[str]) -> bool:
    return m.group(2).lower() in ("svg", "math") and m.group(3).endswith("/")


def blocks(page: str | None) -> list[Block]:
    """The page's texts between block-level tags, in order, with white space collapsed.

    Broken markup never fails: an end tag without its start is ignored, what is
    never closed ends with the page, and a lone ``<`` is text.
    """
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool]] = []
    parts: list[str] = []
    linked, links = 0, 0
    closed: dict[str, dict[int, int]] = {}
    page = page or ""

    def finish() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            out.append(Block(text, tuple(stack), linked))
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        links -= sum(e[0] == "a" for e in stack[depth:])
        del stack[depth:]

    at, size = 0, len(page)
    while at < size:
        start = page.find("<", at)
        text = page[at:start] if start >= 0 else page[at:]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if start < 0:
            break
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else size
            continue
        if page[start + 1:start + 2] in ("!", "?"):
            end = page.find(">", start)
            at = end + 1 if end >= 0 else size
            continue
        m = _TAG.match(page, start)
        if not m:
            parts.append("<")
            at = start + 1
            continue
        at, tag = m.end(), m.group(2).lower()
        if tag in _UNSEEN and not m.group(1):
            if tag in _RAW or tag == "head":
                end = re.compile(rf"(?i)</{tag}\s*>").search(page, at)
                at = end.end() if end else (at if tag == "head" else size)
            elif not _closes_itself(m):
                if tag not in closed:
                    closed[tag] = _ends(page, tag)
                at = closed[tag].get(at, at)
            continue
        if tag not in _INLINE:
            finish()
        elif tag == "br":
            parts.append(" ")
        if m.group(1):
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
        elif tag not in _VOID:
            if tag not in _INLINE:
                ends = _ENDED_BY.get(tag, {"p"})
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in ends or stack[i][0] == "p":
                        close(i)
                        break
                    if stack[i][0] not in _INLINE and stack[i][0] not in ends:
                        break
            words = tuple(w for name in _NAME.findall(m.group(3)) for w in _WORD.findall(name.lower()))
            stack.append((tag, words, "data-main" in m.group(3)))
            links += tag == "a"
    finish()
    return out
