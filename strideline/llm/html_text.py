"""Main text of web pages, by classifying flat blocks of text.

A page is read as a flat list of text blocks.  For each block, its word count
and link density and those of the blocks before and after it are known, and in
what kind of element it stands.  A decision tree trained on a small table of
labelled blocks tells the article from menus, notices and other matter.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import read_corpus_table, text_of

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "aside", "article", "heading")

#: Labelled blocks: the features in the order above, then 1 for article text.
#: Link density is from 0 to 1; the last three features say whether the block
#: stands in matter around the article, in an article element, or is a heading.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 1 0 0 0
2 1.0 1 1.0 1 1.0 1 0 0 0
1 1.0 2 1.0 9 0.0 1 0 0 0
6 0.0 1 1.0 8 0.0 1 0 0 0
14 0.0 1 1.0 9 0.0 1 0 0 0
20 0.2 60 0.0 12 0.0 1 0 0 0
12 0.1 90 0.0 0 0.0 1 0 0 0
35 0.0 80 0.0 25 0.0 1 1 0 0
60 0.0 40 0.0 70 0.0 1 1 0 0
8 0.0 120 0.0 35 0.0 1 1 1 0
5 0.0 35 0.0 60 0.0 1 1 0 0
90 0.0 5 0.0 4 0.0 1 0 0 0
3 0.0 4 0.0 2 0.0 1 0 1 0
25 0.6 70 0.0 10 1.0 1 1 0 0
40 0.0 12 0.0 25 0.0 1 0 0 0
25 0.0 40 0.0 80 0.1 1 0 0 0
80 0.1 25 0.0 15 0.0 1 0 0 0
15 0.0 80 0.1 33 0.0 1 1 0 0
33 0.0 15 0.0 50 0.0 1 1 0 0
50 0.0 33 0.0 6 0.0 1 1 0 0
2 0.0 50 0.0 3 0.0 1 1 0 0
110 0.0 3 0.0 95 0.0 1 0 0 0
9 0.0 10 0.0 14 0.0 0 1 1 1
1 0.0 1 0.0 1 0.0 0 1 0 1
2 0.0 3 0.0 1 1.0 0 1 0 1
3 0.0 2 1.0 4 1.0 0 1 0 1
5 0.2 1 1.0 2 0.0 0 1 0 1
6 0.0 4 0.0 0 0.0 0 1 0 1
4 0.0 0 0.0 3 0.0 0 1 1 1
22 0.1 3 0.0 1 0.0 0 1 0 1
3 0.0 10 0.0 2 1.0 0 1 0 1
12 0.0 30 0.0 4 1.0 0 1 0 1
7 0.0 2 1.0 3 1.0 0 1 0 1
2 1.0 9 0.0 2 1.0 0 1 0 1
1 1.0 1 1.0 40 0.0 0 0 0 0
2 1.0 1 1.0 22 0.0 0 0 0 0
3 1.0 2 1.0 70 0.0 0 0 0 0
1 0.0 0 0.0 0 0.0 0 0 0 0
3 0.0 5 0.0 2 0.0 0 0 0 0
2 0.0 3 0.0 6 0.0 0 0 0 0
6 0.0 2 0.0 4 0.0 0 0 0 0
4 0.0 6 0.0 0 0.0 0 0 0 0
5 0.0 0 0.0 7 0.2 0 0 0 0
10 0.0 6 0.0 80 0.0 0 1 1 1
4 0.0 70 0.0 90 0.0 0 1 1 1
14 0.0 9 0.0 120 0.0 0 1 0 1
120 0.0 14 0.0 60 0.1 0 1 0 1
60 0.1 120 0.0 2 0.0 0 1 0 1
2 0.0 60 0.1 45 0.0 0 1 0 1
45 0.0 2 0.0 12 0.2 0 1 0 1
8 0.5 45 0.0 30 0.0 0 1 0 1
3 1.0 50 0.0 40 0.0 0 1 0 1
7 0.0 3 0.0 6 0.0 0 1 0 1
1 0.0 40 0.0 12 0.0 0 1 0 1
1 1.0 0 0.0 2 1.0 0 0 0 0
2 1.0 1 1.0 3 1.0 0 0 0 0
3 0.9 2 1.0 11 0.0 0 0 0 0
6 1.0 70 0.0 5 1.0 0 0 0 0
12 0.8 6 1.0 9 1.0 0 0 0 0
4 0.0 2 1.0 3 1.0 0 0 0 0
5 0.0 1 1.0 1 1.0 0 0 0 0
7 0.0 3 1.0 2 0.5 0 0 0 0
3 0.0 5 0.5 0 0.0 0 0 0 0
8 0.1 6 1.0 0 0.0 0 0 0 0
9 0.0 2 1.0 65 0.0 0 0 1 1
6 0.0 55 0.0 75 0.0 0 0 1 1
4 0.0 1 1.0 22 0.0 0 0 1 1
3 0.0 4 0.3 40 0.0 0 0 1 1
5 0.0 80 0.0 30 0.0 0 0 1 1
2 0.0 30 0.0 3 1.0 0 0 1 0
2 0.0 1 1.0 2 1.0 0 0 1 0
80 0.0 4 0.0 60 0.0 0 0 0 1
22 0.0 4 0.0 22 0.0 0 0 0 1
45 0.0 5 0.0 6 0.0 0 0 0 1
30 0.0 2 1.0 40 0.0 0 0 0 1
35 0.0 1 0.0 3 0.0 0 0 0 1
25 0.1 3 0.0 9 0.0 0 0 0 1
70 0.0 9 0.0 50 0.0 0 0 0 1
50 0.1 70 0.0 11 0.0 0 0 0 1
11 0.0 50 0.1 90 0.0 0 0 0 1
90 0.1 11 0.0 3 1.0 0 0 0 1
30 0.0 90 0.1 6 1.0 0 0 0 1
28 0.0 8 0.0 24 0.1 0 0 0 1
5 0.0 48 0.0 62 0.0 0 0 0 1
"""

#: What follows is text up to the end tag, whatever it looks like.
RAW = frozenset("script style textarea title".split())
#: Left out from start tag to end tag; without an end tag, what follows is part of the page.
SKIPPED = frozenset("noscript template iframe object svg math select button canvas audio video".split())
AROUND = frozenset("nav footer aside form menu dialog".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt rtc s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose class, id and role say nothing about the text behind them.
UNNAMED = SKIPPED | {"head", "body", "html"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Whole names in class, id or role that mark matter around the article, with
#: hyphens for underscores and between words written together.
AROUND_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies disclaimer "
                         "footer masthead menu nav navbar navigation newsletter notice notification popup promo promoted related "
                         "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget alert modal login search "
                         "complementary contentinfo ad-slot ad-container ad-banner advert-box cookie-notice cookie-banner cookie-bar cookie-consent site-header "
                         "site-footer page-footer main-menu main-nav main-navigation site-navigation nav-menu nav-links post-navigation "
                         "related-posts related-articles share-buttons social-links social-share "
                         "newsletter-signup newsletter-form search-form search-box left-sidebar right-sidebar sidebar-left sidebar-right "
                         "primary-sidebar widget-area promo-box".split())
#: Names of reader comments, but not of what only says whether there are any.
COMMENT = re.compile(r"comments?|repl(?:y|ies)|respond|discussion|disqus|comments?-(?:area|author|body|box|content|form|item|list|section|text|thread|wrap|wrapper|\d+)|"
                     r"(?!(?:no|has|with|without|show|hide|allow|close|closed|open)-)[a-z]+-comments?")
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)(?:>|$)", re.S)
#: An unquoted value at the end of a tag; a slash at its end belongs to the value.
UNQUOTED_END = re.compile(r"=\s*[^\s\"']+\Z")
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Block:
    text: str
    linked: int
    aside: bool
    article: bool
    heading: bool


@dataclass(eq=False, slots=True)
class Element:
    """An element, with how many blocks and whether a link were before it."""

    name: str
    parent: Element | None
    around: bool  # by its kind
    named: bool  # around the article by its class, id or role
    main: Element | None  # the main element that it is or stands in
    article: Element | None  # the outermost article that it is or stands in
    form: Element | None  # the outermost form that it is or stands in
    comment: bool  # a reader comment by its name, or in one
    heading: bool
    drawing: bool
    blocks: int
    links: int


def _self_closed(attributes: str) -> bool:
    return attributes.endswith("/") and not UNQUOTED_END.search(attributes)


def _names(attributes: str) -> set[str]:
    """Whole names in class, id and role."""
    return {re.sub(r"([a-z])([A-Z])", r"\1-\2", name).replace("_", "-").lower() for found in NAMES.findall(attributes) for name in "".join(found).split()}


def _unmark_article(texts: list[tuple[str, int, Element]]) -> None:
    """Names don't count on the main element, the longest article that is no
    comment, and what holds them.  A form that holds them or most of the page
    is no form around the article, but the frame of the page."""
    sizes, forms = Counter(), Counter()
    for text, _, element in texts:
        if element.article:
            sizes[element.article] += len(text)
        if element.form:
            forms[element.form] += len(text)
    longest = max(sizes, key=lambda e: (not e.comment, sizes[e]), default=None)
    for element in {e.main for _, _, e in texts if e.main} | ({longest} if longest else set()):
        while element:
            element.named = False
            element.around = element.around and element.name != "form"
            element = element.parent
    whole = sum(len(text) for text, _, _ in texts)
    for form, size in forms.items():
        if size * 2 > whole:
            form.named = form.around = False


def text_blocks(page: str) -> list[Block]:
    """The page's text in blocks: runs of text between elements that start a line."""
    blocks: list[tuple[str, int, Element]] = []
    parts: list[tuple[str, bool]] = []
    open_ = [Element("", None, False, False, None, None, None, False, False, False, 0, 0)]
    elements = open_[:]
    links = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
        if text:
            linked = len(" ".join(html.unescape("".join(t for t, link in parts if link)).split()).split())
            blocks.append((text, linked, open_[-1]))
        parts.clear()

    at = 0
    while at < len(page):
        found = TOKEN.search(page, at)
        if (start := found.start() if found else len(page)) > at:
            parts.append((page[at:start], links > 0))
        if not found:
            break
        at = found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append((" ", links > 0))
        if name == "a":
            links = 0 if closing else 1
        if closing:
            if name not in INLINE and any(o.name == name for o in open_):
                while (ended := open_.pop()).name != name:
                    pass
                if name in SKIPPED:
                    del blocks[ended.blocks:]
                    links = ended.links
            continue
        drawing = name in ("svg", "math") or open_[-1].drawing
        if drawing and _self_closed(attributes):
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and name not in INLINE:
            if name == "p" and open_[-1].name == "p":
                open_.pop()  # a paragraph ends where the next begins
            parent = open_[-1]
            names = _names(attributes) if name not in UNNAMED else set()
            comment = any(map(COMMENT.fullmatch, names))
            element = Element(name, parent, name in AROUND or name == "header" and not (parent.main or parent.article),
                              comment or bool(names & AROUND_NAMES), parent.main, parent.article, parent.form, comment or parent.comment,
                              parent.heading or name in HEADINGS, drawing, len(blocks), links)
            if name == "main":
                element.main = element
            elif name == "article" and not parent.article:
                element.article = element
            elif name == "form" and not parent.form:
                element.form = element
            open_.append(element)
            elements.append(element)
    end_block()
    _unmark_article(blocks)
    for element in elements[1:]:  # parents come first
        element.around = element.around or element.named or element.parent.around
    return [Block(text, linked, e.around, bool(e.main or e.article), e.heading) for text, linked, e in blocks]


def block_features(blocks: list[Block]) -> np.ndarray:
    counts = np.array([[0.0, 0.0], *([len(b.text.split()), b.linked / len(b.text.split())] for b in blocks), [0.0, 0.0]])
    kind = np.array([[b.aside, b.article, b.heading] for b in blocks], float).reshape(-1, 3)
    return np.hstack([counts[1:-1], counts[:-2], counts[2:], kind])


Tree = tuple  # (feature, cut, tree up to the cut, tree above it) or (label,)


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """A binary decision tree that splits where Gini impurity falls most."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return (bool(share >= 0.5),)
    best = (share * (1 - share) * len(labels), None, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= cut
            impurity = sum(p.mean() * (1 - p.mean()) * len(p) for p in (labels[low], labels[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, cut)
    if best[1] is None:
        return (bool(share >= 0.5),)
    low = rows[:, best[1]] <= best[2]
    return best[1], float(best[2]), train_tree(rows[low], labels[low], depth - 1), train_tree(rows[~low], labels[~low], depth - 1)


def classify(tree: Tree, row: np.ndarray) -> bool:
    while len(tree) > 1:
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree[0]


def default_tree() -> Tree:
    table = np.array([line.split() for line in LABELLED_BLOCKS.split("\n") if line], float)
    return train_tree(table[:, :-1], table[:, -1])


def main_text(page: str, tree: Tree) -> str:
    """The article's blocks, joined by an empty line."""
    blocks = text_blocks(page)
    return "\n\n".join(b.text for b, row in zip(blocks, block_features(blocks), strict=True) if classify(tree, row)) if blocks else ""


def _extract(batches: Iterator[pa.RecordBatch], tree: Tree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.as_py(), tree) for h in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each row of ``pages``.

    Null or empty pages, and pages without an article, have an empty text.
    Repeated rows are extracted each; other columns are not read."""
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", text_of("html").alias("html")).mapInArrow(
        partial(_extract, tree=tree or default_tree()), "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
