"""The main text of a web page, found by scoring the page's tree.

Every paragraph gives its ancestors points for its length and commas; text inside
links counts against it. The container with the most points is the article, and
its siblings join it unless they are mostly links. Menus, adverts and the like
are left out before scoring, by element, and by class or id unless the article is inside.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_SKIPPED = {"script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select", "textarea",
            "iframe", "object", "svg", "foreignobject", "canvas", "dialog", "head", "title", "menu"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Skipped elements that stand in a line of text and don't end it.
_IN_LINE = {"script", "style", "noscript", "template", "button", "select", "textarea", "iframe", "object", "svg", "canvas"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Names for which a part of a line is left out; others may stand for what the text is about.
_ADVERT_NAMES = {"ad", "ads", "advert", "advertisement", "promo", "share", "sponsor", "sponsored"}
_TITLE = re.compile(r"(<title\b[^>]*>).*?(</title)", re.IGNORECASE | re.DOTALL)
#: Drawings and formulas: in their content the browser builds no paragraphs of the page around them.
_FOREIGN = {"svg", "math"}
_IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
_BLOCKS = {"address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
           "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "html", "li", "main", "ol", "p", "pre", "section",
           "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that end at the start of the next one of their set, if their end tag is missing.
_SELF_CLOSING = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"})
#: Elements whose start ends an open paragraph.
_ENDS_PARAGRAPH = _BLOCKS | {"aside", "dialog", "footer", "form", "hr", "menu", "nav"}
_PARAGRAPHS = {"p", "pre", "blockquote", "li", "dd", "dt", "td", "th", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"}
_WHOLE = {"article", "main"}
_SKIPPED_ROLES = {"navigation", "banner", "complementary", "contentinfo", "dialog", "alert", "search", "menu"}
_SKIPPED_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar"}
_NAME = re.compile(r"[a-z]+")
_COMMAS = re.compile("[,،、，]")
#: Shares of a paragraph's points that its nearest ancestors get.
_ANCESTOR_SHARES = (1.0, 0.5, 1 / 3)


class Page(HTMLParser):
    """A page's elements and text blocks; ``parents[0]`` is the root's own number.

    Elements end where a browser ends them, also without an end tag. ``skipped``
    tells which are left out with all they hold.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.skipped = ["html"], [0], [False]
        self.named = [0]  # has a class or id of menus, adverts and the like: 2 by all its words, 1 by some
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._open = [0]
        self._open_tags = Counter(["html"])
        self._links = 0
        self._text: list[str] = []
        self._linked = 0
        # A comment without an end reaches to the end of the page.
        html = _TITLE.sub(r"\1\2", html, count=1)  # a title is plain text, whatever it looks like
        self.feed(html + "-->" if html.rfind("<!--") > html.rfind("-->") else html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            # Text before a skipped element belongs to what is around that.
            self.blocks.append((next(e for e in reversed(self._open) if not self.skipped[e]), text, self._linked))
        self._text, self._linked = [], 0

    def _close(self, depth: int) -> None:
        element = self._open[depth]
        if not self.skipped[element] or not (self.tags[element] in _IN_LINE or self.skipped[self.parents[element]]):
            self._end_block()
        self._open_tags.subtract(self.tags[e] for e in self._open[depth:])
        del self._open[depth:]

    def _close_within(self, tags: set[str], limits: set[str]) -> None:
        """End the nearest open element of ``tags``, looking no further than ``limits``."""
        if not any(self._open_tags[t] for t in tags):
            return None
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                return self._close(depth)
            if tag in limits:
                return None
        return None

    def _is_skipped(self, tag: str, named: dict[str, str]) -> bool:
        if tag in _SKIPPED:
            return True
        if tag in ("html", "body", *_WHOLE):
            return False
        if tag == "header":
            return not any(self.tags[e] in _WHOLE for e in self._open)
        return "hidden" in named or named.get("role", "") in _SKIPPED_ROLES

    def _start(self, tag: str, skipped: bool, named: int) -> None:
        if not self.skipped[self._open[-1]] and not (skipped and tag in _IN_LINE):
            self._end_block()
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.skipped.append(skipped or self.skipped[self._open[-1]])
        self.named.append(named)
        self._open.append(len(self.tags) - 1)
        self._open_tags[tag] += 1

    def _name_of(self, tag: str, values: dict[str, str]) -> int:
        words = [_NAME.findall(w) for w in f"{values.get('class', '')} {values.get('id', '')}".split()]
        if tag not in _ENDS_PARAGRAPH:
            return 2 if any(len(w) == 1 and w[0] in _ADVERT_NAMES for w in words) else 0
        sure = any(w and _SKIPPED_NAMES.issuperset(w) for w in words)
        return 2 if sure else int(any(not _SKIPPED_NAMES.isdisjoint(w) for w in words))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD and self.tags[self._open[-1]] == "head":
            self._close(len(self._open) - 1)
        if tag in _ENDS_PARAGRAPH:
            self._close_within(_FOREIGN, _BLOCKS | _SKIPPED - _FOREIGN)
            self._close_within({"p"}, _BLOCKS | _SKIPPED)
        if tag == "br" or tag == "hr":
            self._text.append(" ")
        if tag in _VOID:
            return
        for group in _SELF_CLOSING:
            if tag in group:
                self._close_within(group, {"ul", "ol", "dl", "table", "article", "main", "menu", "select"})
        values = {k: (v or "").lower() for k, v in attrs}
        skipped = self._is_skipped(tag, values)
        named = 0 if tag in ("html", "body", "main", *_HEADINGS) else self._name_of(tag, values)
        if tag in _BLOCKS:
            self._links = 0
        if tag in _BLOCKS or skipped or named or (tag not in ("a", "html") and self._open_tags[tag]):
            self._start(tag, skipped, named)
        elif tag == "a" and not self.skipped[self._open[-1]]:
            self._links += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only drawings and formulas have elements that "/>" ends.
        if tag not in _FOREIGN and not any(self._open_tags[t] for t in _FOREIGN):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS or tag in _SKIPPED:
            self._close_within({tag}, set())
        elif self._open_tags[tag]:
            self._close_within({tag}, _BLOCKS | _SKIPPED)
        elif tag == "a" and not self.skipped[self._open[-1]]:
            self._links = max(0, self._links - 1)

    def handle_data(self, data: str) -> None:
        if self.tags[self._open[-1]] == "head" and data.strip():
            self._close(len(self._open) - 1)
        if not self.skipped[self._open[-1]]:
            self._text.append(data)
            if self._links:
                self._linked += len(data)


def _without_named(page: Page) -> list[tuple[int, str, int]]:
    """The page's blocks without those in elements that are named like menus or adverts.

    A layout's wrapper can have such a name as well ("has-sidebar"). It stays if it holds
    the page's only main element, or if hardly any running text is outside such elements.
    Inside an article, an element of which the name only partly says so ("share-price") stays
    unless it is mostly links.
    """
    tags, parents = page.tags, page.parents
    if 1 in page.named:
        length, in_links = _sizes(page, page.blocks)
        within = [False] * len(tags)
        for e in range(1, len(tags)):
            within[e] = within[parents[e]] or tags[parents[e]] == "article"
            if page.named[e] == 1 and within[e] and 2 * in_links[e] < length[e]:
                page.named[e] = 0
    # Nearest element with such a name that can be left out, nearest one with such a name, nearest article or main.
    owner, inner, whole = [0] * len(tags), [0] * len(tags), [0] * len(tags)
    for e in range(1, len(tags)):  # parents come before their children
        is_whole = tags[e] in _WHOLE
        owner[e] = e if page.named[e] and not is_whole else owner[parents[e]]
        inner[e] = e if page.named[e] else inner[parents[e]]
        whole[e] = e if is_whole and not page.named[e] else whole[parents[e]]
    if not any(owner):
        return page.blocks
    own, articles = Counter(), Counter()
    for e, text, linked in page.blocks:
        own[inner[e] if owner[e] else 0] += max(0, len(text) - linked)
        if whole[e] and owner[whole[e]] == owner[e]:
            articles[whole[e]] += len(text)
    wrapper = 0
    if articles:
        if all(owner[a] for a in articles):
            best = max(articles, key=lambda a: (tags[a] == "main", articles[a]))
            wrapper = owner[best] if tags[best] == "main" or articles[best] > own[0] else 0
    else:
        most = max(own, key=own.__getitem__, default=0)
        wrapper = most if own[most] > 4 * own[0] else 0
    stays = {0}
    while wrapper:
        stays.add(wrapper)
        wrapper = owner[parents[wrapper]]
    hidden = [False] * len(tags)
    for e in range(1, len(tags)):
        hidden[e] = hidden[parents[e]] or (owner[e] == e and e not in stays)
    return [b for b in page.blocks if not hidden[b[0]]]


def _sizes(page: Page, blocks: list[tuple[int, str, int]]) -> tuple[list[int], list[int]]:
    """Characters of text, and of text in links, that each element holds."""
    length, in_links = [0] * len(page.tags), [0] * len(page.tags)
    for element, text, linked in blocks:
        length[element] += len(text)
        in_links[element] += linked
    for e in range(len(page.tags) - 1, 0, -1):
        length[page.parents[e]] += length[e]
        in_links[page.parents[e]] += in_links[e]
    return length, in_links


def _points(text: str, linked: int) -> float:
    density = min(1.0, linked / len(text))
    return (1 + len(_COMMAS.findall(text)) + min(3.0, len(text) / 100)) * (1 - density)


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by line breaks.

    Character references are decoded and white space inside a block becomes one
    space. A page without text outside menus and the like gives an empty string.
    """
    page = Page(html)
    parents, tags, blocks = page.parents, page.tags, _without_named(page)
    scores = [0.0] * len(tags)
    for element, text, linked in blocks:
        container = parents[element] if tags[element] in _PARAGRAPHS else element
        for share in _ANCESTOR_SHARES:
            scores[container] += share * _points(text, linked)
            if container == 0:
                break
            container = parents[container]
    if not blocks:
        return ""
    best = max(range(len(tags)), key=scores.__getitem__)
    # An article or main element marks the whole text, of which the best container may be a section.
    inside, e = best, best
    while e:
        inside = e if tags[e] in _WHOLE else inside
        e = parents[e]
    # What lies beside it is text as well, also a heading or a short section, unless it is mostly links.
    beside = parents[inside] if inside and tags[inside] not in _WHOLE else None
    length, in_links = _sizes(page, blocks)
    keep = [inside == 0] * len(tags)
    for e in range(1, len(tags)):  # parents come before their children
        keep[e] = keep[parents[e]] or e == inside or (parents[e] == beside and 2 * in_links[e] < length[e])
    return "\n".join(text for element, text, linked in blocks
                     if keep[element] or (element == beside and 2 * linked < len(text)))


def extracted(html: Column) -> Column:
    """The main text of a column of pages; null and empty pages give an empty string."""
    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(lambda p: main_text(p or ""))

    return text(html)
