"""Main text of web pages by a graphical model on the document tree.

Every element is either main text or not.  Its own look (tag, words in class
and id, share of text in links, length) speaks for one or the other, and
parents and children tend to agree.  Sum-product messages passed up and down
the tree turn both into one probability per element, so a paragraph counts
less inside a comment list and more inside an article.  All potentials are
learned from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from curricula.llm.columns import add_columns
from curricula.llm.logistic import fit_logistic
from curricula.llm.page_samples import labelled_pages

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br img".split())
UNSEEN = frozenset("head script style noscript template iframe object svg select button textarea title".split())
#: Start tags that end an open element of the same group.
ENDS = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}
CLOSE_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                    "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
NAMES = re.compile(r"[a-z]+")


@dataclass
class Element:
    tag: str
    parent: int
    names: list[str]
    unseen: bool
    main: bool = False
    text: int = 0
    linked: int = 0


@dataclass
class Page(HTMLParser):
    """Block elements in page order, and the text between their boundaries as (element, text)."""

    elements: list[Element] = field(default_factory=lambda: [Element("", -1, [], False)])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("", 0)]
        self.counts: Counter[str] = Counter()
        self.words: list[str] = []
        self.links = 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.blocks.append((self.open[-1][1], text))
        self.words = []

    def _close(self, tags: tuple[str, ...] | frozenset, until: frozenset = frozenset()) -> None:
        """Close the innermost open element of ``tags`` and all inside it, unless one of ``until`` is in between."""
        if not any(self.counts[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                if any(tag not in INLINE for tag, _ in self.open[i:]):
                    self._end_block()
                self.links -= sum(tag == "a" for tag, _ in self.open[i:])
                self.counts.subtract(tag for tag, _ in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag in CLOSE_P:
            self._close(("p",), CLOSE_P - {"p"})
        if tag in ENDS:
            self._close(ENDS[tag], frozenset(("ul", "ol", "dl", "table", "select", "div")))
        at = self.open[-1][1]
        if tag not in INLINE:
            self._end_block()
            if tag == "hr":
                return
            found = dict(attrs)
            names = NAMES.findall(f"{found.get('class') or ''} {found.get('id') or ''} {found.get('role') or ''}".lower())
            self.elements.append(Element(tag, at, names, self.elements[at].unseen or tag in UNSEEN, "main" in found))
            at = len(self.elements) - 1
        self.links += tag == "a"
        self.counts[tag] += 1
        self.open.append((tag, at))

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close((tag,))

    def handle_data(self, data: str) -> None:
        element = self.elements[self.open[-1][1]]
        if not element.unseen:
            self.words.append(data)
            element.text += len(data)
            element.linked += len(data) * (self.links > 0)

    @classmethod
    def of(cls, html: str) -> Page:
        page = cls()
        page.feed(html)
        page.close()
        page._end_block()
        for element in reversed(page.elements[1:]):  # children come after their parents
            above = page.elements[element.parent]
            above.text, above.linked = above.text + element.text, above.linked + element.linked
        return page


def clues(element: Element) -> list[str]:
    return [f"<{element.tag}>", *sorted(set(element.names))]


def added_links(elements: list[Element]) -> list[float]:
    """How much more of each element's text lies in links than of its parent's, so that a list of links counts once."""
    share = [e.linked / max(e.text, 1) for e in elements]
    return [own - (share[e.parent] if e.parent >= 0 else 0.0) for own, e in zip(share, elements, strict=True)]


@dataclass
class TreeModel:
    """Learned potentials: what an element's look says and how parent and child agree."""

    #: Log odds of main text per tag and name, for text in links, and for any element.
    clues: dict[str, float]
    links: float
    constant: float
    #: agree[p][c]: how much likelier a child is c under a parent that is p than by its look alone.
    agree: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, page: Page) -> list[float]:
        """Probability of main text for every element, by one pass up the tree and one down."""
        (oo, om), (mo, mm) = self.agree
        belief = []
        for e, links in zip(page.elements, added_links(page.elements), strict=True):
            odds = self.constant + self.links * links + sum(self.clues.get(c, 0.0) for c in clues(e))
            belief.append(1 / (1 + exp(-max(-12.0, min(12.0, odds)))))
        up = [0.5] * len(belief)
        for i in range(len(belief) - 1, 0, -1):  # children come after their parents
            main = belief[i]
            other, same = oo * (1 - main) + om * main, mo * (1 - main) + mm * main
            up[i] = same / (other + same)
            belief[page.elements[i].parent] = _both(belief[page.elements[i].parent], up[i])
        for i in range(1, len(belief)):
            above = _both(belief[page.elements[i].parent], 1 - up[i])  # without what this child said
            other, same = oo * (1 - above) + mo * above, om * (1 - above) + mm * above
            belief[i] = _both(belief[i], same / (other + same))
        return belief


def _both(p: float, q: float) -> float:
    """Two independent opinions as one probability, kept off 0 and 1."""
    yes, no = p * q, (1 - p) * (1 - q)
    return min(max(yes / (yes + no), 1e-9), 1 - 1e-9)


def fit(pages: list[str], least: int = 3) -> TreeModel:
    """Learn from pages whose main elements carry the attribute ``main``."""
    trees = [Page.of(p).elements for p in pages]
    everything = [e for tree in trees for e in tree]
    seen = Counter(c for e in everything for c in clues(e))
    words = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= least))}
    x = np.zeros((len(everything), len(words) + 1))
    x[:, -1] = [links for tree in trees for links in added_links(tree)]
    for row, e in zip(x, everything, strict=True):
        row[[words[c] for c in clues(e) if c in words]] = 1
    weights = fit_logistic(x, np.array([e.main for e in everything], dtype=float), ridge=1.0).tolist()
    pairs = np.full((2, 2), 0.5)
    for tree in trees:
        for element in tree[1:]:
            pairs[int(tree[element.parent].main), int(element.main)] += 1
    agree = pairs / pairs.sum(axis=1, keepdims=True) / (pairs.sum(axis=0) / pairs.sum())
    return TreeModel({w: weights[i] for w, i in words.items()}, weights[-2], weights[-1],
                     tuple(map(tuple, agree.tolist())))


@cache
def default_model() -> TreeModel:
    return fit(labelled_pages())


def main_text(html: str, model: TreeModel) -> str:
    """Text of the main elements: one line per block, white space collapsed, references decoded."""
    page = Page.of(html)
    if not page.blocks:
        return ""
    main = model.marginals(page)
    return "\n".join(text for element, text in page.blocks if main[element] >= 0.5)


def add_main_text(pages: DataFrame, model: TreeModel | None = None, name: str = "text",
                  drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the main text of the column ``html``; null, empty and text-free pages give an empty string."""
    model = model or default_model()
    return add_columns(pages, "html", lambda found: [[main_text((h or b"").decode("utf-8", "replace"), model)
                                                      for h in found]], {name: (StringType(), pa.string())}, drop)
