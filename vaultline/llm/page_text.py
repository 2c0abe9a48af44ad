"""The main text of web pages, separated from everything around it by a minimum cut.

A page becomes a row of text blocks. A classifier's costs tie each block to "content" or "boilerplate". Blocks are tied to
their neighbours on the page, the more so within one element, and to the block before in the same part of the element
tree. The cheapest cut gives the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultline.llm.minimum_cut import minimum_cut

_TAG = re.compile(r"""<(?:!--.*?(?:-->|$)|[!?][^>]*(?:>|$)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|$))""", re.S)
_HINT = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Elements whose content is no text of the page.
_SKIPPED = frozenset("script style noscript template textarea select option svg iframe object canvas button title "
                     "head datalist audio video annotation annotation-xml".split())
#: Elements whose content browsers don't parse.
_RAW = frozenset("script style textarea title noscript iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr br input "
                    # parts of formulas
                    "math semantics annotation annotation-xml mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot "
                    "mover munder munderover mstyle mpadded mphantom mfenced menclose mtable mtr mtd merror".split())
#: What an element says about its text, in bits for content.
_ELEMENTS = {"nav": -12, "footer": -12, "aside": -12, "form": -12, "menu": -12, "dialog": -12, "header": -5,
             "article": 7, "main": 5, "p": 1, "h1": 3, "blockquote": 1, "pre": 1, "li": -0.5, "fieldset": -12}
#: The same for words of class, id and role.
_HINTS = dict.fromkeys(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promoted promotion banner cookie cookies "
    "consent gdpr notice notices alert popup modal newsletter subscribe signup nav navigation navbar menu breadcrumb "
    "breadcrumbs pagination pager sidebar aside widget related recommended recommendations share sharing social "
    "comment comments reply replies disqus footer masthead toolbar login search complementary contentinfo".split(), -12) | {
    "header": -5, "topbar": -12, "article": 6, "content": 4, "post": 4, "entry": 4, "story": 5, "body": 3, "text": 3, "main": 4}
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: In a name like has-sidebar or comments-open these say how a page is laid out, not what the element is.
_STATES = frozenset("has no not with without is hide show open closed enabled disabled active layout".split())
_WRAPPERS = frozenset("wrap wrapper container inner outer row grid".split())
#: Elements and names that some pages also give to what spans the whole page.
_SPANNING = frozenset("form fieldset header sidebar banner topbar nav navigation navbar menu search login signup widget toolbar "
                      "masthead promo".split())
#: Bits for content that the elements around a block can add up to; comments within an article are still comments.
_MOST = 8
#: Blocks with this many characters outside links are running text.
_RUNNING = 80


def _name_hint(name: str) -> tuple[float, bool]:
    """What one class, id or role says, in bits for content, and whether such a name may also span a page."""
    words = [w.lower() for w in _HINT_WORD.findall(name)]
    found = {w: _HINTS[w] for w in words if w in _HINTS}
    against, favour = min(found.values(), default=0), max(found.values(), default=0)
    if against >= 0:
        return favour, False
    if len(words) > 1 and (words[0] in _STATES or words[-1] in _STATES or favour > 0 and words[-1] in _WRAPPERS):
        return 0, False
    return against, all(w in _SPANNING for w, bits in found.items() if bits < 0)


def _hints(attributes: str) -> tuple[float, bool]:
    if "=" not in attributes and "hidden" not in attributes:
        return 0, False
    found = [_name_hint(name) for m in _HINT.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
    hidden = bool(_HIDDEN.search(attributes))
    against = [x for x in found if x[0] < 0]
    if against or hidden:
        return min(against, default=(0, False))[0] - 12 * hidden, not hidden and all(x[1] for x in against)
    return max(found, default=(0, False))[0], False


@dataclass(frozen=True)
class Block:
    """A text block with the share of its text in links and what the elements around it say."""

    text: str
    linked: float
    bits: float
    #: Numbers of the innermost block element and the one around it.
    owner: int
    parent: int
    #: Elements that speak against the block: number, bits, and whether they may span a page.
    against: tuple[tuple[int, float, bool], ...]


@dataclass(frozen=True)
class _Open:
    name: str
    bits: float
    number: int
    parent: int
    article: bool
    skipped: bool
    against: tuple[tuple[int, float, bool], ...]


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page, in page order."""
    blocks: list[Block] = []
    stack = [_Open("", 0.0, 0, 0, False, False, ())]
    parts: list[str] = []
    linked = links = made = 0
    owner = stack[0]

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, min(1.0, linked / len(text)), owner.bits, owner.number, owner.parent, owner.against))
            parts.clear()
        linked = 0

    at = 0
    while at < len(html):
        tag = _TAG.search(html, at)
        # A "<" that opens no tag is text.
        end = tag.start() if tag else len(html)
        if end > at and not stack[-1].skipped:
            if not parts:
                owner = next(x for x in reversed(stack) if x.name not in _INLINE)
            parts.append(html[at:end])
            linked += (end - at) * (links > 0)
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close()
        elif name == "br" and parts:
            parts.append(" ")
        if tag[1]:
            found = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            # An inline end tag closes nothing beyond its block.
            if found and not (name in _INLINE and any(x.name not in _INLINE for x in stack[found:])):
                links -= sum(x.name == "a" for x in stack[found:])
                del stack[found:]
            continue
        if name in _VOID:
            continue
        if name not in _INLINE or name == "a":
            # A paragraph, an item or a link ends where the next begins.
            ends = {"li": ("li",), "a": ("a",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "dt": ("dt", "dd"),
                    "dd": ("dt", "dd")}.get(name, ("p",))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name in ends:
                    links -= sum(x.name == "a" for x in stack[i:])
                    del stack[i:]
                    break
                if stack[i].name not in _INLINE and stack[i].name != "p":
                    break
        around = stack[-1]
        own, (hint, spanning) = _ELEMENTS.get(name, 0), _hints(tag[3]) if name not in ("html", "body") else (0, False)
        if name == "header" and around.article:  # an article's own header holds its title
            own, hint = 0, 0 if hint == -5 else hint
        made += 1
        against = around.against
        if own < 0:
            against += ((made, own, name in _SPANNING),)
        if hint < 0:
            against += ((made, hint, spanning),)
        parent = next(x.number for x in reversed(stack) if x.name not in _INLINE)
        stack.append(_Open(name, around.bits + max(own, 0) + max(hint, 0), made, parent,
                           around.article or name in ("article", "main"), around.skipped or name in _SKIPPED, against))
        links += name == "a"
        if name in _RAW:
            over = re.compile(f"</{name}", re.I).search(html, at)
            at = over.start() if over else len(html)
    close()
    return blocks


def _page_wide(blocks: list[Block]) -> set[int]:
    """Elements that speak against most of the running text, if they speak against all of it: they span the page."""
    running = [b for b in blocks if len(b.text) * (1 - b.linked) >= _RUNNING]
    if any(not b.against for b in running):
        return set()
    size: dict[int, int] = {}
    for b in running:
        for number in {number for number, _, spanning in b.against if spanning}:
            size[number] = size.get(number, 0) + len(b.text)
    return {number for number, n in size.items() if 2 * n > sum(len(b.text) for b in running)}


def main_text(html: str) -> str:
    """Blocks of the main text, one a line; white space within a block becomes one blank."""
    blocks = page_blocks(html)
    wide = _page_wide(blocks)
    around = [min(b.bits, _MOST) + sum(bits for number, bits, _ in b.against if number not in wide) for b in blocks]
    bias = [bits + 1 - 5 * b.linked + min(len(b.text), 300) / 150
            - 1.5 * ("©" in b.text or "|" in b.text and len(b.text) < 100) for b, bits in zip(blocks, around)]
    # Neighbours pull on each other, twice as much if one element holds both.
    edges = {(i - 1, i): 1.0 + (blocks[i].owner == blocks[i - 1].owner or around[i] == around[i - 1])
             for i in range(1, len(blocks))}
    before: dict[int, int] = {}
    for i, b in enumerate(blocks):
        if b.parent in before:
            edges[before[b.parent], i] = edges.get((before[b.parent], i), 0) + 0.5
        before[b.parent] = i
    return "\n".join(b.text for b, kept in zip(blocks, minimum_cut(bias, edges)) if kept)


def extract_text(html: Column) -> Column:
    """The main text of each page; null and empty pages give an empty text."""
    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(page.as_py() or "") for page in batch], pa.string())

    return extract(html)
