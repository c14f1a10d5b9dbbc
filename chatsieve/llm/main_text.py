"""Extracting the main text of web pages from flat text blocks.

A page becomes a flat list of blocks.  Each is described by its place, its word
count and link density and those of its neighbours.  A decision tree, trained
on the small labelled table below, tells main text from the rest.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.common import map_texts, read_table

HIDDEN = set("script style template noscript head title svg math canvas object iframe "
             "select option textarea button".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
             "q s samp small span strike strong sub sup time tt u var wbr br".split())
# Elements that never hold main text, and words that say the same of an element in
# its class, id or role.  A name counts if all its words are listed here, so
# "share-links" does and "market-share" doesn't.
CHROME = set("nav aside footer form menu dialog".split())
CHROME_WORDS = set(
    "ad ads advert adverts advertisement sponsored sponsor promo banner cookie cookies consent "
    "notice popup modal nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header "
    "masthead toolbar share sharing social related newsletter subscribe pagination pager "
    "contentinfo complementary search".split())
COMMENT_WORDS = set("comment comments commentlist disqus replies respond".split())
LAYOUT_WORDS = set(
    "area bar block bottom box button buttons container content form global group icons inner item "
    "left link links list main module outer overlay page panel posts primary right secondary section "
    "signup site slot stories text thread top unit user widget wrap wrapper".split())
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
PARAGRAPHS = set("p h1 h2 blockquote pre".split())

# The places of a block.  A wrapper's own text is no main text; an article in it may be.
MAIN, PARAGRAPH, PLAIN, WRAPPER, OTHER = 3, 2, 1, 0, -1


def says(names: list[str], wanted: set[str]) -> bool:
    """Whether a name consists of wanted words and words of page layout."""
    parts = [{w.lower() for w in NAME_WORD.findall(name)} for name in names]
    return any(p & wanted and p <= wanted | LAYOUT_WORDS for p in parts)


class BlockParser(HTMLParser):
    """Cuts a page into blocks: ``place, text, link characters``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int]] = []
        self.open: list[tuple[str, int]] = []  # open elements and the place outside them
        self.place, self.hidden, self.links = PLAIN, 0, 0
        self.text: list[str] = []
        self.linked = 0

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.place, text, self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") \
                and self.open and self.open[-1][0] == tag:
            self.handle_endtag(tag)
        self.open.append((tag, self.place))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"
        if tag not in INLINE and tag not in ("html", "body"):
            self.place = self.place_in(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("p", "div", "article", "section"):
            self.handle_endtag(tag)

    def place_in(self, tag, attrs) -> int:
        names = [n for name, value in attrs if name in ("class", "id", "role") and value for n in value.split()]
        if self.place == OTHER or tag in CHROME or says(names, COMMENT_WORDS):
            return OTHER
        if says(names, CHROME_WORDS) or tag == "header" and self.place != MAIN:
            return OTHER if self.place == MAIN else WRAPPER
        if tag in ("article", "main") or "main" in names and tag != "header":
            return MAIN
        if self.place in (PLAIN, PARAGRAPH):
            return PARAGRAPH if tag in PARAGRAPHS else PLAIN
        return self.place

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        depth = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if depth is None or tag in INLINE and any(t not in INLINE for t, _ in self.open[depth:]):
            return
        self.place = self.open[depth][1]
        for name, _ in self.open[depth:]:
            self.hidden -= name in HIDDEN
            self.links -= name == "a"
        del self.open[depth:]

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            if self.links > 0:
                self.linked += len(data.strip())


def page_blocks(html: str) -> list[tuple[int, str, int]]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


FEATURES = ("place", "words", "links", "words before", "links before", "words after", "links after")


def features(blocks: list[tuple[int, str, int]]) -> np.ndarray:
    """A row of ``FEATURES`` per block; beyond the page's ends all are 0."""
    own = np.zeros((len(blocks) + 2, 2))
    own[1:-1] = [(text.count(" ") + 1, min(1.0, linked / len(text))) for _, text, linked in blocks]
    place = np.array([[max(place, WRAPPER)] for place, _, _ in blocks])
    return np.hstack([place, own[1:-1], own[:-2], own[2:]])


# Invented example blocks: the features in the order above, then 1 for main text.
LABELLED_BLOCKS = np.array([
    # inside an article: headings, paragraphs of any length, links and lists of references
    (3, 8, 0.0, 6, 0.1, 60, 0.0, 1), (3, 1, 0.0, 40, 0.0, 35, 0.0, 1), (3, 60, 0.0, 8, 0.0, 45, 0.1, 1),
    (3, 3, 0.0, 1, 0.0, 2, 0.0, 1), (3, 120, 0.2, 60, 0.0, 0, 0.0, 1), (3, 2, 0.0, 0, 0.0, 0, 0.0, 1),
    (3, 15, 0.6, 50, 0.0, 30, 0.1, 1), (3, 4, 1.0, 45, 0.0, 50, 0.0, 1), (3, 5, 1.0, 70, 0.1, 4, 0.0, 1),
    (3, 1, 0.0, 1, 1.0, 12, 0.0, 1), (3, 30, 0.0, 12, 0.9, 3, 1.0, 1), (3, 6, 1.0, 2, 0.0, 80, 0.0, 1),
    (3, 4, 1.0, 5, 1.0, 6, 1.0, 1), (3, 6, 1.0, 4, 1.0, 3, 1.0, 1), (3, 1, 1.0, 1, 1.0, 1, 1.0, 1),
    (3, 12, 1.0, 9, 1.0, 10, 1.0, 1), (3, 2, 1.0, 0, 0.0, 3, 1.0, 1), (3, 25, 0.8, 12, 0.9, 14, 1.0, 1),
    # paragraphs and titles outside an article element, whatever is beside them
    (2, 45, 0.0, 5, 0.0, 60, 0.0, 1), (2, 80, 0.1, 40, 0.0, 3, 1.0, 1), (2, 25, 0.0, 3, 1.0, 2, 1.0, 1),
    (2, 14, 0.0, 4, 0.9, 50, 0.0, 1), (2, 6, 0.0, 2, 1.0, 3, 1.0, 1), (2, 1, 0.0, 1, 1.0, 1, 1.0, 1),
    (2, 4, 0.0, 40, 0.0, 45, 0.0, 1), (2, 60, 0.0, 1, 0.0, 3, 1.0, 1), (2, 5, 0.0, 2, 1.0, 0, 0.0, 1),
    (2, 9, 0.4, 35, 0.0, 28, 0.0, 1), (2, 18, 0.3, 22, 0.0, 0, 0.0, 1), (2, 2, 0.0, 0, 0.0, 0, 0.0, 1),
    # paragraphs that are only links
    (2, 4, 1.0, 5, 1.0, 3, 1.0, 0), (2, 2, 0.9, 30, 0.0, 1, 1.0, 0), (2, 9, 1.0, 12, 1.0, 0, 0.0, 0),
    # other blocks outside an article element: long texts, and short lines among texts
    (1, 45, 0.0, 5, 0.0, 60, 0.0, 1), (1, 80, 0.1, 1, 1.0, 3, 1.0, 1), (1, 25, 0.0, 2, 1.0, 1, 1.0, 1),
    (1, 14, 0.0, 4, 0.9, 50, 0.0, 1), (1, 60, 0.0, 1, 0.0, 2, 1.0, 1), (1, 4, 0.0, 40, 0.0, 45, 0.0, 1),
    (1, 9, 0.1, 35, 0.0, 28, 0.0, 1), (1, 18, 0.2, 22, 0.0, 0, 0.0, 1), (1, 13, 0.0, 0, 0.0, 4, 1.0, 1),
    # menus, labels and copyright lines outside an article element
    (1, 1, 1.0, 1, 1.0, 1, 1.0, 0), (1, 2, 1.0, 0, 0.0, 3, 1.0, 0), (1, 3, 0.9, 40, 0.0, 2, 1.0, 0),
    (1, 12, 1.0, 9, 1.0, 10, 1.0, 0), (1, 25, 0.8, 12, 0.9, 14, 1.0, 0), (1, 5, 0.0, 2, 1.0, 1, 1.0, 0),
    (1, 6, 0.0, 3, 1.0, 0, 0.0, 0), (1, 2, 0.0, 4, 0.0, 3, 0.0, 0), (1, 4, 0.5, 2, 0.0, 2, 1.0, 0),
    # menus, notices, adverts, forms, footers and comments, however long
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 9, 0.0, 1, 1.0, 12, 0.0, 0), (0, 60, 0.0, 5, 0.0, 70, 0.0, 0),
    (0, 25, 0.1, 80, 0.0, 0, 0.0, 0), (0, 4, 0.0, 50, 0.0, 6, 0.0, 0), (0, 2, 0.0, 0, 0.0, 30, 0.0, 0),
    (0, 120, 0.0, 40, 0.0, 45, 0.0, 0), (0, 14, 0.5, 3, 0.0, 2, 0.0, 0), (0, 35, 0.0, 90, 0.0, 20, 0.0, 0),
])


def grow(rows: np.ndarray, least: int = 1):
    """A decision tree by Gini impurity: ``(feature, cut, low, high)`` or a leaf
    0 or 1.  Rows below the cut go to ``low``; the last column is the label."""
    labels = rows[:, -1]
    best = (labels.var() * len(rows), None, None)
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < cut
            if min(low.sum(), (~low).sum()) >= least:
                impurity = labels[low].var() * low.sum() + labels[~low].var() * (~low).sum()
                if impurity < best[0] - 1e-9:
                    best = (impurity, feature, cut)
    if best[1] is None:
        return int(labels.mean() >= 0.5)
    low = rows[:, best[1]] < best[2]
    return best[1], best[2], grow(rows[low], least), grow(rows[~low], least)


def classify(tree, rows: np.ndarray) -> np.ndarray:
    """The leaf of every row."""
    if isinstance(tree, int):
        return np.full(len(rows), tree)
    feature, cut, low, high = tree
    return np.where(rows[:, feature] < cut, classify(low, rows), classify(high, rows))


def main_text(html: str, tree) -> str:
    blocks = page_blocks(html)
    if not blocks:
        return ""
    kept = classify(tree, features(blocks))
    return "\n".join(text for (_, text, _), keep in zip(blocks, kept) if keep)


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    A null or blank page has the empty text.  Repeated rows and null ids stay.
    """
    def make():
        tree = grow(LABELLED_BLOCKS)

        def compute(pages):
            texts = [main_text(p.decode("utf-8", "replace"), tree) for p in pages]
            return texts, [len(t) for t in texts]
        return compute

    return map_texts(pages.select(F.col(id_col).alias("page_id"), "url", F.col(html_col).alias("html")),
                     "html", "text string, n_chars long", make)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract(read_table(spark, folder, "pages"))
