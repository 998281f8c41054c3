"""Cut an HTML page into blocks of text with what their surroundings say."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "title", "svg", "xmp", "noframes"}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
#: Elements that flow within a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr", "br",
}
#: Elements and class words that hold something other than the article.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "fieldset"}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "replies", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Of these, what may also stand around a whole article.
WRAPPERS = {
    "banner", "dialog", "fieldset", "form", "header", "modal", "notice", "notices", "popup", "promo", "search", "share",
    "sharing", "sidebar", "signup", "social", "subscribe", "widget",
}
#: Wrappers in which an article element is often a teaser of another page.
TEASERS = {"promo", "sidebar"}
ARTICLE = {"article", "main"}
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
PAGE = {"html", "body"}


@dataclass
class Block:
    """A run of text without a block border inside.  ``zone`` is -1 within page
    furniture, 1 within an article and 0 elsewhere; ``furniture`` names the elements
    and class words that make it furniture; ``home`` numbers the element that holds
    the block."""

    zone: int
    furniture: frozenset[str]
    home: int
    heading: bool
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


Place = tuple[int, frozenset[str]]


def _place(tag: str, attributes: str, around: Place) -> Place:
    """The zone inside an element, furniture aside, and the furniture it stands in."""
    zone, furniture = around
    named = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
    if "hidden" in named or named.get("aria-hidden", "").lower() == "true" or _NOT_SHOWN.search(named.get("style", "")):
        return zone, furniture | {"hidden"}
    if tag in FURNITURE or tag == "header" and zone == 0:
        return zone, furniture | {tag}
    words: set[str] = set()
    if attributes and tag not in PAGE:
        for name in ("class", "id", "role", "itemprop"):
            words.update(w.lower() for w in _NAME.findall(named.get(name, "")))
    comment = bool(words & {"comment", "comments"})
    if tag in ARTICLE and not comment:
        return 1, furniture & {"hidden"} if tag == "main" else furniture - (WRAPPERS - TEASERS)
    if words & FURNITURE_WORDS:
        return (zone, furniture) if words & ARTICLE_WORDS and not comment else (zone, furniture | words & FURNITURE_WORDS)
    return 1 if tag in ARTICLE or words & ARTICLE_WORDS else zone, furniture


def _set_zones(blocks: list[Block]) -> None:
    """Mark furniture.  A wrapper around most of the page's text tells nothing."""
    visible = [block for block in blocks if block.furniture <= WRAPPERS]
    held = Counter()
    for block in visible:
        held.update(dict.fromkeys(block.furniture, len(block.text)))
    half = sum(len(block.text) for block in visible) / 2
    around_all = {name for name, chars in held.items() if chars > half}
    for block in blocks:
        if block.furniture - around_all:
            block.zone = -1


class _Page:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.stack: list[tuple[str, Place, int]] = [("", (0, frozenset()), 0)]
        self.open: dict[str, int] = {}
        self.elements = 0
        self.current: Block | None = None

    def end_block(self) -> None:
        self.current = None

    def add_text(self, text: str) -> None:
        if self.current is None:
            if text.isspace():
                return
            _, place, home = self.stack[-1]
            heading = any(self.open.get(f"h{i}") for i in range(1, 7))
            self.current = Block(*place, home, heading)
            self.blocks.append(self.current)
        self.current.parts.append(text)
        if self.open.get("a"):
            self.current.link_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self.current is not None:
                self.current.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            if self.open.get("p"):
                self.end("p")
            if tag in ("li", "option", "dt", "dd", "tr", "td", "th") and self.stack[-1][0] == tag:
                self.end(tag)
        if tag in VOID or attributes.endswith("/") and tag in RAW:
            return
        _, place, home = self.stack[-1]
        inside = _place(tag, attributes, place)
        if inside != place:
            self.end_block()
        if tag not in INLINE and tag != "p" and not re.fullmatch("h[1-6]", tag):
            self.elements += 1
            home = self.elements
        self.stack.append((tag, inside, home))
        self.open[tag] = self.open.get(tag, 0) + 1

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.open.get(tag):
            return
        while True:
            closed, place, _ = self.stack.pop()
            self.open[closed] -= 1
            if place != self.stack[-1][1]:
                self.end_block()
            if closed == tag:
                return


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded, white
    space turned into single spaces, and empty blocks left out.

    Unclosed elements end with the element around them.  What follows an
    unclosed comment or script belongs to it, as in browsers.
    """
    state = _Page()
    position, last_end = 0, page.rfind(">")
    while position < len(page):
        opening = page.find("<", position)
        stop = len(page) if opening < 0 else opening
        if stop > position:
            state.add_text(page[position:stop])
        if opening < 0:
            break
        if page.startswith("<!--", opening):
            closing = page.find("-->", opening + 4)
            position = len(page) if closing < 0 else closing + 3
            continue
        if page[opening + 1 : opening + 2] in ("!", "?"):
            closing = page.find(">", opening)
            position = len(page) if closing < 0 else closing + 1
            continue
        # Behind the last ">" no tag can end, and looking for one each time would take long.
        tag = (_TAG.match(page, opening) or _LOOSE_TAG.match(page, opening)) if opening < last_end else None
        if tag is None:
            state.add_text("<")
            position = opening + 1
            continue
        position = tag.end()
        name = tag[2].lower()
        if tag[1]:
            state.end(name)
        elif name in RAW and not tag[3].endswith("/"):
            closing = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, position)
            position = closing.end() if closing else len(page)
        else:
            state.start(name, tag[3])
    for block in state.blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    blocks = [block for block in state.blocks if block.text]
    _set_zones(blocks)
    return blocks
