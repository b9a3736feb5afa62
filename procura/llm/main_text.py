"""Extracts the main text of web pages with a graphical model over the tree of their elements.

Every block element and every run of text is a node that is either main text or not.  What a node
looks like (its tag, the words in its class and id, how long its text is and how much of it is
links) speaks for one or the other, and potentials between parents and children make neighbours in the
tree agree unless their looks say otherwise.  Messages passed up and then down the tree give each node's
exact marginal probability.  All weights are fitted to labelled pages: layouts whose main text is
marked, filled with text of the pages at hand.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.columns import read_table
from procura.llm.page_layouts import LAYOUTS

#: The weights are fitted on the layouts filled with text of at most this many pages, the first in the order of a hash.
TRAINING_PAGES = 60
PIECE_PAGES = 256

#: Comments, declarations and tags; what is left open runs to the end of the page, so no part of a page is read twice.
MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<(?:[!?]|/(?![a-z]))[^>]*+(?:>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S | re.I
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
RAW = frozenset("script style title textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript title textarea select button svg math iframe object audio video canvas".split())
BLOCKS = (
    "address article aside blockquote caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "li main menu nav ol p pre section summary table td th tr ul"
).split()
#: Elements that end when one of their kind starts, unless an element of the second set lies between.
ENDED_BY_NEXT = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
#: Words in a class, id or role that tell what an element is for; the first group speaks for main text.
PURPOSES = {
    "main": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toc",
    "header": "banner header logo masthead topbar",
    "footer": "contentinfo copyright footer imprint legal",
    "side": "aside complementary more recommended related sidebar tags widget",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice notification overlay popup subscribe warning",
    "advert": "ad ads advert advertisement advertising adverts promo promotion sponsor sponsored",
    "form": "form login register search signup",
    "comment": "comment commentlist comments disqus discussion replies reply respond",
    "share": "follow share sharing social",
}
PURPOSE_OF = {word: purpose for purpose, words in PURPOSES.items() for word in words.split()}
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LOOKS = {name: i for i, name in enumerate([
    *BLOCKS, "other tag", *(f"for {p}" for p in PURPOSES), "text", "words 1", "words 2", "words 3", "words 4", "words 5", "some links", "mostly links", "sentence", "sign",
])}

#: Elements that say what they are for; how they lean tells little about what they stand in.
OUTSPOKEN = np.array([name in ("aside", "footer", "form", "header", "nav") or name.startswith("for ") for name in LOOKS])


class _Page:
    """The nodes of one page: for each its parent, its looks, its text (None for elements) and its label in a labelled page."""

    def __init__(self, page: str):
        self.parents, self.looks, self.texts, self.labels = [], [], [], []
        self.open, self.within, self.hidden, self.links = [("", -1, 0)], Counter(), [], 0  # open: tag, node and label
        self.run, self.linked = [], 0
        place = 0
        while markup := MARKUP.search(page, place):
            self._data(page[place : markup.start()])
            place, (closes, tag, attributes) = markup.end(), markup.groups()
            if tag and closes:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
                if tag.lower() in RAW:  # its text holds no markup but its own end
                    end = re.compile(f"</{tag}", re.I).search(page, place)
                    place = end.start() if end else len(page)
        self._data(page[place:])
        self._end_run()

    def _add(self, looks: list[int], text: str | None, label: int) -> int:
        self.parents.append(self.open[-1][1])
        self.looks.append(looks)
        self.texts.append(text)
        self.labels.append(label)
        return len(self.parents) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            words, linked = text.count(" ") + 1, self.linked / len(text)
            looks = ["text", f"words {1 + sum(words >= n for n in (3, 8, 20, 60))}"]
            looks += ["mostly links"] if linked > 0.5 else ["some links"] if linked else []
            looks += ["sentence"] if text[-1] in ".!?…:;\"'”»" else []
            looks += ["sign"] if text[0] in "©®" else []
            self._add([LOOKS[x] for x in looks], text, self.open[-1][2])
        self.run, self.linked = [], 0

    def _close(self, first: int) -> None:
        self.within.subtract(tag for tag, _, _ in self.open[first:])
        del self.open[first:]

    def _start(self, tag: str, attributes: str) -> None:
        if self.hidden or tag in HIDDEN:
            if tag not in VOID and (not self.hidden or tag == self.hidden[0]):
                self.hidden.append(tag)
            return
        if tag in ("br", "hr", "img"):
            self.run.append(" ")
        if tag in VOID:
            return
        self.links += tag == "a"
        words = NAME_WORD.findall(" ".join(NAMES.findall(attributes))) if attributes else ()
        purposes = {p for w in words if (p := PURPOSE_OF.get(w.lower()))}
        if tag not in LOOKS and not purposes - {"main"}:
            return  # part of the running text
        self._end_run()
        if self.open[-1][0] == "p" and tag in LOOKS:
            self._close(len(self.open) - 1)
        ended, kept = ENDED_BY_NEXT.get(tag, ((), ()))
        for i in range(len(self.open) - 1, 0, -1) if any(self.within[t] for t in ended) else ():
            if self.open[i][0] in kept:
                break
            if self.open[i][0] in ended:
                self._close(i)
                break
        label = 0 if "data-other" in attributes else 1 if "data-main" in attributes else self.open[-1][2]
        looks = [LOOKS.get(tag, LOOKS["other tag"]), *(LOOKS[f"for {p}"] for p in sorted(purposes))]
        self.open.append((tag, self._add(looks, None, label), label))
        self.within[tag] += 1

    def _end(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[0]:
                self.hidden.pop()
            return
        self.links -= tag == "a" and self.links > 0
        if tag in LOOKS:
            self._end_run()
        for i in range(len(self.open) - 1, 0, -1) if self.within[tag] else ():
            if self.open[i][0] == tag:
                self._end_run()
                self._close(i)
                break
            if self.open[i][0] in LOOKS and tag not in LOOKS:
                break

    def _data(self, data: str) -> None:
        if data and not self.hidden:
            data = unescape(data)
            self.run.append(data)
            self.linked += len(data) if self.links else 0


class _Forest:
    """The trees of several pages side by side, so that each level of all of them is one numpy step."""

    def __init__(self, pages: list[_Page]):
        starts = np.cumsum([0, *(len(p.parents) for p in pages)])
        self.parent = np.array([x + int(s) if x >= 0 else -1 for p, s in zip(pages, starts) for x in p.parents], int)
        looks = [x for p in pages for x in p.looks]
        self.node, self.look = np.repeat(np.arange(len(looks)), np.array([len(x) for x in looks], int)), np.array([i for x in looks for i in x], int)
        is_text = np.array([t is not None for p in pages for t in p.texts], bool)
        outspoken = np.bincount(self.node, OUTSPOKEN[self.look], len(looks)) > 0
        self.kind = np.where(is_text, 0, np.where(outspoken, 2, 1))
        depth = np.zeros(len(looks), int)
        for i, parent in enumerate(self.parent.tolist()):  # parents come before their children
            if parent >= 0:
                depth[i] = depth[parent] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])

    def marginals(self, weights: np.ndarray, potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's log-odds of being main text, and the joint probabilities of (parent, child) for each node but the roots.

        ``potentials`` are logarithms by (kind of child: text, element, outspoken element; parent is main; child is main)."""
        odds = np.bincount(self.node, weights[self.look], len(self.parent))
        table, up = potentials[self.kind], np.zeros(len(self.parent))
        for level in self.levels[:0:-1]:
            below, t = odds[level], table[level]
            up[level] = np.logaddexp(t[:, 1, 1] + below, t[:, 1, 0]) - np.logaddexp(t[:, 0, 1] + below, t[:, 0, 0])
            np.add.at(odds, self.parent[level], up[level])
        joint = table.copy()
        for level in self.levels[1:]:
            above, t = odds[self.parent[level]] - up[level], table[level]
            joint[level, 1, :] += above[:, None]
            joint[level, :, 1] += odds[level][:, None]
            odds[level] += np.logaddexp(t[:, 1, 1] + above, t[:, 0, 1]) - np.logaddexp(t[:, 1, 0] + above, t[:, 0, 0])
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        return odds, joint / joint.sum(axis=(1, 2), keepdims=True)


def _labelled(html: list[str], seed: int = 5) -> list[_Page]:
    """Every layout filled with text of each page."""
    made, pick = [], random.Random(seed)
    for page in html:
        texts = [t for t in _Page(page).texts if t] or ["No text here."]
        words = " ".join(texts).split()[:2000]
        some = lambda low, high: " ".join(pick.choices(words, k=pick.randint(low, high))).replace("<", "&lt;")
        paragraph = lambda: some(1, 6) + "." if pick.random() < 0.1 else some(8, 90) + "."
        slots = {
            "{t}": lambda: some(2, 12), "{s}": lambda: some(1, 12) + pick.choice(["", "."]), "{q}": paragraph,
            "{p}": lambda: "".join(f"<p>{paragraph()}</p>" for _ in range(pick.randint(1, 8))),
            "{m}": lambda: "".join(f'<li><a href="/">{some(1, 2)}</a></li>' for _ in range(pick.randint(2, 8))),
        }
        made += [_Page(re.sub(r"\{\w\}", lambda slot: slots[slot[0]](), layout)) for layout in LAYOUTS]
    return made


def _fit(html: list[str], steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights and potentials that make the labels of the labelled pages likeliest, found by gradient steps."""
    pages = _labelled(html)
    forest = _Forest(pages)
    label = np.array([x for p in pages for x in p.labels])
    inner = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros((len(label), 2, 2))
    seen[inner, label[forest.parent[inner]], label[inner]] = 1
    sizes = [len(LOOKS), 12]
    both, speed, size = np.zeros(sum(sizes)), np.zeros(sum(sizes)), np.zeros(sum(sizes))
    for step in range(1, steps + 1):
        odds, joint = forest.marginals(both[: sizes[0]], both[sizes[0] :].reshape(3, 2, 2))
        missed = label - 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        edges = [(seen - joint)[inner][forest.kind[inner] == kind].sum(axis=0).ravel() for kind in range(3)]
        gradient = np.concatenate([np.bincount(forest.look, missed[forest.node], sizes[0]), *edges]) / len(label) - 1e-5 * both
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient**2
        both = both + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return both[: sizes[0]], both[sizes[0] :].reshape(3, 2, 2)


def fitted_weights(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> list[float]:
    """The model's weights, fitted in one task on text of at most ``training_pages`` pages."""

    def fit(batches: Iterator) -> Iterator:
        html = [h for frame in batches for h in frame["html"]]
        yield pd.DataFrame({"weights": [np.concatenate([w.ravel() for w in _fit(html or [""])]).tolist()]})

    chosen = pages.where("html is not null").select("html").orderBy(F.xxhash64("html"), "html").limit(training_pages)
    return chosen.coalesce(1).mapInPandas(fit, "weights array<double>").first()[0]


def main_texts(pages: DataFrame, weights: list[float]) -> DataFrame:
    """``pages`` with two more columns: text, the main text of ``html``, and n_chars, its length in code points.

    Columns of ``pages`` with these names are replaced.  Blocks stand in page order, joined by one space, with white space inside
    them reduced to one space.  A page that is null, empty or without main text has the text "".  Pages are judged
    one by one, so repeated rows have equal texts.  A page is held in memory as a whole."""
    columns = [c for c in pages.columns if c not in ("text", "n_chars")]

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        looks, potentials = np.array(weights[: len(LOOKS)]), np.array(weights[len(LOOKS) :]).reshape(3, 2, 2)
        found = []
        for start in range(0, len(html), PIECE_PAGES):
            piece = [_Page(h or "") for h in html[start : start + PIECE_PAGES]]
            main, first = _Forest(piece).marginals(looks, potentials)[0] > 0, 0
            for page in piece:
                found.append(" ".join(t for t, keep in zip(page.texts, main[first:]) if keep and t))
                first += len(page.texts)
        return pd.Series(found, dtype=object)

    return pages.select(*columns, extract("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of the pages table."""
    pages = read_table(spark, tables_dir, "pages")
    return main_texts(pages, fitted_weights(pages)).select("page_id", "url", "text", "n_chars")
