"""The main text of web pages, by a tree-structured graphical model over their elements.

Each block element is content or not. How an element looks gives one potential, and how the labels of a
parent and its child go together another. Messages pass from the leaves to the root and back, which gives
every element's exact chance of being content. The weights are trained on ``labelled_pages.html``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from math import exp, log1p
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag without its end reaches to the end of the page, as in browsers, so no place is searched twice.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MAIN_MARK = re.compile(r'data-main="([01])"')
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br input link meta".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("script style head title noscript template textarea select button svg iframe object".split())
RAW = {"script", "style", "title", "textarea"}
#: All that a head can hold; anything else ends it, with or without its closing tag.
IN_HEAD = set("html head base basefont bgsound link meta title noscript noframes script style template".split())
#: Elements that a new one of the same group ends.
ENDS_WITH_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDS = {"ul", "ol", "dl", "table", "body", "html"}
_CAN_END = HOLDS | {"p", *ENDS_WITH_NEXT}
#: Words of class names, ids and roles; "football" and "platform" hold none of them.
NAMED_ASIDE = re.compile(
    r"(?<![a-z])(?:(?:site|page|main|top|sub|global)?(?:nav|navbar|navigation|menu|header|footer|foot|banner)|breadcrumbs?|masthead|top-?bar|logo|contentinfo|side-?bar|complementary|"
    r"widgets?|notices?|cookies?|consent|alerts?|popup|modal|ads?|advert(?:s|isement|isements|ising)?|promos?|promotions?|sponsor(?:s|ed)?|related|recommend(?:ed|ations?)|share|sharing|social|"
    r"newsletter|subscri(?:be|ption)|comments?|discussion|repl(?:y|ies)|forms?|search|login|pager|pagination)(?![a-z])"
)
NAMED_MAIN = re.compile(r"(?<![a-z])(?:article|main|post|entry|story)?(?:article|main|contents?|post|entry|story|body|text)(?![a-z])")
_NEW_WORD = re.compile(r"(?<=[a-z])(?=[A-Z])")
FEATURES = ["bias", "named_aside", "named_main", "aside_tag", "main_tag", "heading", "paragraph", "list", "links", "no_text", "short", "long"]


class Page:
    """Block elements in page order (``parent``, ``features``, ``marks``) and the text blocks they hold."""

    def __init__(self, html: str):
        self.parent, self.marks, self.blocks = [-1], [None], []
        self.looks: list[list] = [["html", ""]]
        self.chars, self.linked = [0], [0]
        self.in_main = [False]  # whether an article or main element is around: its header holds its heading
        self._read(html)
        self.features = [self._features(i) for i in range(len(self.parent))]

    def _read(self, html: str) -> None:
        open_tags, node, pieces, hidden, links, at = [("html", 0)], 0, [], 0, 0, 0
        opened = Counter()  # open tags by name
        can_end = []  # places in open_tags of those that a new tag may end, or that shield them

        def text(upto: int) -> None:
            if open_tags[-1][0] == "head" and html[at:upto].strip():
                close(len(open_tags) - 1)
            if upto > at and not hidden:
                piece = html[at:upto]
                pieces.append(piece)
                if links:
                    self.linked[node] += len(piece)

        def end_block() -> None:
            if pieces:
                whole = " ".join(unescape("".join(pieces)).split())
                if whole:
                    self.blocks.append((node, whole))
                    self.chars[node] += len(whole)
                pieces.clear()

        def close(depth: int) -> None:
            nonlocal node, hidden, links
            for tag, _ in open_tags[depth:]:
                opened[tag] -= 1
                hidden -= tag in HIDDEN
                links -= tag == "a"
            if any(tag not in INLINE for tag, _ in open_tags[depth:]):
                end_block()
            del open_tags[depth:]
            while can_end and can_end[-1] >= depth:
                can_end.pop()
            node = open_tags[-1][1]

        while found := _MARKUP.search(html, at):
            text(found.start())
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                if opened[tag]:
                    close(next(k for k in range(len(open_tags) - 1, 0, -1) if open_tags[k][0] == tag))
                continue
            if tag == "body" or open_tags[-1][0] == "head" and tag not in IN_HEAD:
                if opened["head"]:
                    close(next(k for k, (name, _) in enumerate(open_tags) if name == "head"))
            if tag == "br":
                pieces.append(" ")
            if tag not in INLINE:
                ends = ENDS_WITH_NEXT.get(tag, set()) | {"p"}
                for k in reversed(can_end):
                    if open_tags[k][0] in ends:
                        close(k)
                    elif open_tags[k][0] in HOLDS:
                        break
                end_block()
            if tag in VOID or found[3].endswith("/") and tag == "svg":
                continue
            if tag in RAW:
                closing = re.compile(f"</{tag}", re.I).search(html, at)
                at = closing.start() if closing else len(html)
            if tag not in INLINE and tag not in HIDDEN:
                mark = _MAIN_MARK.search(found[3]) if "data-main" in found[3] else None
                self.parent.append(node)
                self.marks.append(mark and int(mark[1]))
                self.looks.append([tag, _NEW_WORD.sub("-", " ".join(a or b or c for a, b, c in _NAMES.findall(found[3]))).lower()])
                self.in_main.append(self.in_main[node] or self.looks[node][0] in ("article", "main"))
                self.chars.append(0)
                self.linked.append(0)
                node = len(self.parent) - 1
            hidden += tag in HIDDEN
            links += tag == "a"
            opened[tag] += 1
            if tag in _CAN_END:
                can_end.append(len(open_tags))
            open_tags.append((tag, node))
        text(len(html))
        end_block()

    def _features(self, i: int) -> list[int]:
        """Numbers of the ``FEATURES`` that an element has."""
        (tag, names), chars = self.looks[i], self.chars[i]
        on = [0]
        if names:
            on += [1] * bool(NAMED_ASIDE.search(names)) + [2] * bool(NAMED_MAIN.search(names))
        if tag in ("nav", "footer", "aside", "form", "dialog", "menu") or tag == "header" and not self.in_main[i]:
            on.append(3)
        elif tag in ("article", "main"):
            on.append(4)
        elif tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
            on.append(5)
        elif tag in ("p", "pre", "blockquote"):
            on.append(6)
        elif tag in ("li", "ul", "ol", "dl", "dt", "dd"):
            on.append(7)
        if not chars:
            return [*on, 9]
        return on + [8] * (2 * self.linked[i] > chars) + [10 if chars < 40 else 11] * (chars < 40 or chars > 120)


class ElementModel:
    """Binary labels on a tree: ``weights`` of features, and ``moves`` for each parent and child label."""

    def __init__(self):
        self.weights = [0.0] * len(FEATURES)
        self.moves = [[0.0, 0.0], [0.0, 0.0]]

    def content(self, page: Page) -> tuple[list[float], list[float]]:
        """Each element's chance of being content, and the log odds that it sends to its parent's side."""
        parent, (away, into) = page.parent, self.moves
        below = [sum([self.weights[f] for f in on]) for on in page.features]  # log odds from the element and all under it
        up = [0.0] * len(parent)
        for i in range(len(parent) - 1, 0, -1):
            up[i] = _sent(below[i], away[0], away[1], into[0], into[1])
            below[parent[i]] += up[i]
        odds = below[:]
        for i in range(1, len(parent)):
            rest = odds[parent[i]] - up[i]
            odds[i] = below[i] + _sent(rest, away[0], into[0], away[1], into[1])
        return [_chance(x) for x in odds], [odds[p] - u for p, u in zip(parent, up)]

    def fit(self, pages: list[tuple[Page, list[int]]], steps: int = 500, rate: float = 1.5, penalty: float = 0.0005) -> ElementModel:
        """Gradient ascent on the mean log-likelihood of labelled pages."""
        total = sum(len(y) for _, y in pages)
        for _ in range(steps):
            up_w, up_m = [-penalty * w for w in self.weights], [[-penalty * m for m in row] for row in self.moves]
            for page, labels in pages:
                chances, rest = self.content(page)
                below = self._below(page)
                for i, (chance, y) in enumerate(zip(chances, labels)):
                    for f in page.features[i]:
                        up_w[f] += (y - chance) / total
                    if i:
                        up_m[labels[page.parent[i]]][y] += 1 / total
                        joint = np.exp([[self.moves[a][b] + a * rest[i] + b * below[i] for b in (0, 1)] for a in (0, 1)])
                        joint /= joint.sum() * total
                        for a in (0, 1):
                            for b in (0, 1):
                                up_m[a][b] -= float(joint[a, b])
            self.weights = [w + rate * u for w, u in zip(self.weights, up_w)]
            self.moves = [[m + rate * u for m, u in zip(*rows)] for rows in zip(self.moves, up_m)]
        return self

    def _below(self, page: Page) -> list[float]:
        below = [sum([self.weights[f] for f in on]) for on in page.features]
        (a, b), (c, d) = self.moves
        for i in range(len(below) - 1, 0, -1):
            below[page.parent[i]] += _sent(below[i], a, b, c, d)
        return below


def _chance(odds: float) -> float:
    return 1 / (1 + exp(-odds)) if odds > -700 else 0.0


def _plus(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return a + log1p(exp(b - a)) if a > b else b + log1p(exp(a - b))


def _sent(odds: float, no_no: float, no_yes: float, yes_no: float, yes_yes: float) -> float:
    """Log odds at one end of a link, from those at the other end; potentials by this end's label, then the other's."""
    return _plus(yes_no, yes_yes + odds) - _plus(no_no, no_yes + odds)


def _filled(html: str) -> str:
    """A labelled page with ``~n`` replaced by n words."""
    words = "the river rose in spring and people from every village came to see how far water had gone over their fields".split()
    return re.sub(r"~(\d+)", lambda m: " ".join(words[(m.start() + k) % len(words)] for k in range(int(m[1]))), html)


@lru_cache(maxsize=1)
def trained_model() -> ElementModel:
    """The model fitted to ``labelled_pages.html``: one page a line; an element's ``data-main`` holds for all in it."""
    pages = []
    for line in Path(__file__).with_name("labelled_pages.html").read_text(encoding="utf-8").strip().split("\n"):
        page, labels = Page(_filled(line)), []
        for mark, parent in zip(page.marks, page.parent):
            labels.append(mark if mark is not None else labels[parent] if labels else 0)
        pages.append((page, labels))
    return ElementModel().fit(pages)


def main_text(html: str | None, model: ElementModel) -> str:
    """A page's content blocks in page order, one a line; empty without any."""
    if not html:
        return ""
    page = Page(html)
    chances = model.content(page)[0]
    return "\n".join(text for node, text in page.blocks if chances[node] > 0.5)


def with_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the main text of each page's whole markup; null and empty pages have an empty one.

    A column named ``text_column`` is replaced; all others, and repeated rows, stay as they are.
    """
    model = trained_model()

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h, model) for h in batch], dtype=object)

    return pages.withColumn(text_column, extracted(F.col(html_column)))
