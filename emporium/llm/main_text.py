"""The main text of web pages, from a graphical model over the tree of page elements.

Each block element and each run of text is a node that is article or not. Its
tag, class names, length and links, and how much of the page's text it holds,
speak for one or the other, and neighbours in the tree tend to agree. Messages
passed from the leaves to the root and back give each node's exact probability.
All weights are learnt from labelled pages, so that these probabilities fit
the labels best.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from html import unescape
from math import exp, log, sqrt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.llm.page_examples import examples

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S)
#: Elements whose content is no text of the page and is skipped up to their end tag; without one, nothing after them is shown.
UNSEEN = {"script", "style", "title", "template", "textarea", "noscript", "iframe"}
#: Elements whose text is left out; without an end tag they end with the element around them.
HIDDEN = {"svg", "select", "button"}
#: Tags where quotes mean nothing, for pages on which a quote is left open.
PLAIN_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
UNSEEN_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in UNSEEN}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
         "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p",
         "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that a new one of the same group closes, up to the nearest container.
CLOSED_BY_NEXT = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                  "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PART_OF_NAME = re.compile(r"[a-z]{2,}")


class Page:
    """The block elements and runs of text of a page; parents come before their children."""

    def __init__(self, html: str):
        self.parents, self.features, self.texts, self.marks = [-1], [["tag:root"]], [None], [None]
        self.stack, self.run, self.linked, self.in_link = [(0, "root")], [], 0, 0
        self.hidden: list[str] = []  # the open hidden element and the elements open in it
        self.open = Counter()  # the names in the stack
        self.lengths, self.link_lengths = [0], [0]
        # No tag ends after the last ">", so what follows is not searched for one again and again.
        at, last, tag = 0, html.rfind(">") + 1, TAG
        while match := tag.search(html, at, last):
            self._text(html[at : match.start()])
            at = match.end()
            if at == last and html.startswith("<!--", match.start()) and not match[0].endswith("-->"):
                at = len(html)
            closing, name, rest = match[1], match[2], match[3]
            if tag is TAG and match[5]:
                closing, name, rest, tag = match[4], match[5], match[6], PLAIN_TAG
            if name:
                name = name.lower()
                closes_itself = rest.endswith("/") and (name == "svg" or self.hidden[:1] == ["svg"])
                if self.hidden and self._is_hidden(name, bool(closing), closes_itself) or closes_itself:
                    continue
                if closing:
                    self._close(name)
                elif name in UNSEEN:
                    end = UNSEEN_END[name].search(html, at, last)
                    at = end.end() if end else len(html)
                elif name in HIDDEN:
                    self.hidden = [name]
                else:
                    self._open(name, rest)
        self._text(html[at:])
        self._end_run()
        self._describe_contents()

    def _describe_contents(self) -> None:
        """Features of whole elements: their share of the page's text outside links, and how much of their own text is links."""
        for i in range(len(self.parents) - 1, 0, -1):
            self.lengths[self.parents[i]] += self.lengths[i]
            self.link_lengths[self.parents[i]] += self.link_lengths[i]
        total = self.lengths[0] - self.link_lengths[0]
        for features, text, length, linked in zip(self.features, self.texts, self.lengths, self.link_lengths):
            if text is None and length:
                share = next(i for i, most in enumerate((0.05, 0.25, 0.5, 0.8, 1)) if length - linked <= most * total)
                features += [f"share:{share}", f"within:{min(3, 4 * linked // length)}"]

    def _is_hidden(self, name: str, closing: bool, closes_itself: bool) -> bool:
        """Does a tag belong to the open hidden element? If not, that element ends before it."""
        if name in UNSEEN and not closing:
            return closes_itself
        if closing:
            if name in self.hidden:
                del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(name) :]
                return True
            if name not in BLOCK or not self.open[name]:
                return True
        elif name == self.hidden[0] != "svg":  # buttons and lists of options hold none of their kind
            self.hidden = [name]
            return True
        elif self.hidden[0] != "svg" or name not in BLOCK or "foreignobject" in self.hidden:
            if not closes_itself and (name in BLOCK or name in HIDDEN or name == "foreignobject") and name not in VOID:
                self.hidden.append(name)
            return True
        self.hidden = []
        return False

    def _text(self, text: str) -> None:
        if text and not self.hidden:
            self.run.append(text)
            self.linked += len(text) * (self.in_link > 0)

    def _end_run(self) -> None:
        """What was read since the last block border becomes a node, if it is not blank."""
        raw = "".join(self.run)
        text = " ".join(unescape(raw).split())
        if text:
            size = next(i for i, most in enumerate((20, 80, 300, 1 << 62)) if len(text) <= most)
            links = 2 * self.linked > len(raw)
            self._node([f"size:{size}", f"links:{links}"], text)
            self.lengths[-1], self.link_lengths[-1] = len(text), len(text) if links else 0
        self.run, self.linked = [], 0

    def _node(self, features: list[str], text: str | None, mark: bool | None = None) -> None:
        self.parents.append(self.stack[-1][0])
        self.features.append(features)
        self.texts.append(text)
        self.marks.append(mark)
        self.lengths.append(0)
        self.link_lengths.append(0)

    def _leave(self, depth: int) -> None:
        """Close the element at a depth of the stack and all within it."""
        self.open.subtract(name for _, name in self.stack[depth:])
        del self.stack[depth:]

    def _open(self, name: str, rest: str) -> None:
        if name not in BLOCK:
            self.in_link += name == "a"
            if name == "br":
                self.run.append(" ")
            return
        self._end_run()
        if name in CLOSED_BY_NEXT:
            closed, within = CLOSED_BY_NEXT[name]
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth][1] in closed:
                    self._leave(depth)
                elif self.stack[depth][1] in within:
                    break
        elif self.stack[-1][1] == "p":
            self._leave(len(self.stack) - 1)
        if name in VOID:
            return
        names = {p for m in NAMES.finditer(rest) for p in PART_OF_NAME.findall((m[1] or m[2] or m[3] or "").lower())}
        mark = True if re.search(r"\skeep\b", rest) else False if re.search(r"\sdrop\b", rest) else None
        self._node([f"tag:{name}", *(f"name:{n}" for n in sorted(names))], None, mark)
        self.stack.append((len(self.parents) - 1, name))
        self.open[name] += 1

    def _close(self, name: str) -> None:
        if name not in BLOCK:
            self.in_link = max(0, self.in_link - (name == "a"))
            return
        self._end_run()
        self.in_link = 0
        if self.open[name]:
            self._leave(next(depth for depth in range(len(self.stack) - 1, 0, -1) if self.stack[depth][1] == name))


def limited(x: float) -> float:
    return max(-30.0, min(30.0, x))


def chance(odds: float) -> float:
    return 1 / (1 + exp(-limited(odds)))


class MainTextModel:
    """Weights: log odds for article from each feature, and how strongly an element or a text agrees with the element around it."""

    def __init__(self, pages: list[str] | None = None, rounds: int = 40, rate: float = 0.5, shrink: float = 0.002):
        self.weights: dict[str, float] = defaultdict(float, {"agree:block": 1.0, "agree:text": 2.0})
        labelled = [self._labelled(Page(html)) for html in (examples() if pages is None else pages)]
        steps: dict[str, float] = defaultdict(lambda: 1e-6)
        for _ in range(rounds):
            # The likelihood grows where a feature's count in the labels exceeds the count that the model expects.
            slope = defaultdict(float, {name: -shrink * weight * len(labelled) for name, weight in self.weights.items()})
            for page, states in labelled:
                odds, agree = self.messages(page)
                for i, (features, state) in enumerate(zip(page.features, states)):
                    missed = state - chance(odds[i])
                    for feature in features:
                        slope[feature] += missed
                    for bond in self.bonds(page, i) if i else ():
                        slope[bond] += (state == states[page.parents[i]]) - agree[i]
            for name, value in slope.items():
                steps[name] += value * value
                self.weights[name] += rate * value / sqrt(steps[name])
        self.weights = dict(self.weights)

    @staticmethod
    def _labelled(page: Page) -> tuple[Page, list[int]]:
        states: list[int] = []
        for parent, mark in zip(page.parents, page.marks):
            states.append(int(mark) if mark is not None else states[parent] if parent >= 0 else 0)
        return page, states

    @staticmethod
    def bonds(page: Page, node: int) -> tuple[str, ...]:
        """Weights for how far a node agrees with its parent: paragraphs nearly always do, a footer may not."""
        return ("agree:text",) if page.texts[node] is not None else ("agree:block", f"agree:{page.features[node][0]}")

    def messages(self, page: Page) -> tuple[list[float], list[float]]:
        """Each node's log odds of being article, and its chance to agree with its parent: messages up to the root, then down."""
        weight, parents, count = self.weights.get, page.parents, len(page.parents)
        odds = [limited(sum(weight(f, 0.0) for f in features)) for features in page.features]
        bonds = [exp(sum(weight(bond, 0.0) for bond in self.bonds(page, i))) for i in range(count)]
        upward, agree = [0.0] * count, [1.0] * count
        for i in range(count - 1, 0, -1):
            ratio = exp(limited(odds[i]))
            upward[i] = log((1 + bonds[i] * ratio) / (bonds[i] + ratio))
            odds[parents[i]] += upward[i]
        for i in range(1, count):
            own, around = exp(limited(odds[i])), exp(limited(odds[parents[i]] - upward[i]))
            same = bonds[i] * (1 + own * around)
            agree[i] = same / (same + own + around)
            odds[i] += log((1 + bonds[i] * around) / (bonds[i] + around))
        return odds, agree

    def extract(self, html: str | None) -> str:
        page = Page(html or "")
        return "\n\n".join(t for t, odds in zip(page.texts, self.messages(page)[0]) if t and odds >= 0)


@cache
def trained_model() -> MainTextModel:
    return MainTextModel()


def main_text(html: Column) -> Column:
    """The article of each page without menus, notices, adverts, forms, comments and markup.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line. A null or empty page, and a
    page without an article, gives an empty text.
    """
    model = trained_model()

    def run(pages: pd.Series) -> pd.Series:
        return pages.map(model.extract, na_action=None).astype(object)

    return F.pandas_udf(run, "string")(html)
