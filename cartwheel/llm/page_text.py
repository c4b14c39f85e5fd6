"""Main text of web pages: flat text blocks classified by a decision tree.

Markup is cut into blocks at block-level tags.  A block is described by its words and link density,
those of the blocks before and after it, and whether an enclosing element is furniture (navigation,
footer, advert, comments and the like) by its tag or name.  Furniture is passed over when the
neighbours of other blocks are looked up, so a linked footer says nothing about the paragraph before
it.  An element around the page's main element, or its first article if it has none, is not furniture.
A small labelled table trains the tree.

Null and empty pages have an empty text.  Unclosed and stray tags are tolerated.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.texts import map_batches, read

#: A tag by HTML's rules: a quote opens a value only right after an equals sign.
_TAG = re.compile(
    r"""<(/?)([a-z][^\s/>]*+)((?:[\s/]++|=?[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++)?+)?+|=)*+)>""", re.IGNORECASE
)
#: A tag on a page where one was never closed.
_SHORT_TAG = re.compile(r"<(/?)([a-z][^\s/<>]*+)([^<>]*+)>", re.IGNORECASE)
#: Elements that are passed over with all they hold.
_SKIPPED = {name: re.compile(rf"</{name}\s*+>", re.IGNORECASE) for name in "script style noscript template title svg select button textarea iframe".split()}
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr img".split())
_CONTAINERS = frozenset("nav header footer aside form div section article main ul ol dl table body figure dialog menu".split())
_FURNITURE_TAGS = frozenset("nav header footer aside form dialog menu".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login masthead menu modal"
    " nav navbar navigation newsletter notice pagination popup promo related replies search share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside furniture words in one name, as in site-footer.
_NEUTRAL_NAMES = frozenset("area articles bar block bottom box buttons container form icons inner items links list main page posts section site slot top wrapper".split())
#: Furniture words that also belong to articles, as in article-header.
_SHARED_NAMES = frozenset("banner header search".split())

#: Blocks by hand: words and link density of the block, of the one before and of the one after,
#: 1 inside furniture, and 1 for main text.  Missing neighbours have no words and no links.
LABELLED = [
    (45, 0.0, 60, 0.0, 52, 0.0, 0, 1), (120, 0.02, 80, 0.0, 64, 0.0, 0, 1), (30, 0.1, 55, 0.0, 41, 0.05, 0, 1), (8, 0.0, 1, 1.0, 50, 0.0, 0, 1),
    (1, 0.0, 40, 0.0, 33, 0.0, 0, 1), (3, 0.0, 25, 0.0, 9, 0.0, 0, 1), (12, 0.0, 70, 0.0, 0, 0.0, 0, 1), (60, 0.2, 35, 0.0, 48, 0.1, 0, 1),
    (5, 0.0, 2, 1.0, 4, 0.0, 0, 1), (200, 0.0, 0, 0.0, 0, 0.0, 0, 1), (18, 0.3, 44, 0.0, 30, 0.0, 0, 1), (2, 0.0, 12, 0.0, 12, 0.0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (2, 1.0, 1, 1.0, 8, 0.0, 0, 0), (4, 1.0, 50, 0.0, 3, 1.0, 0, 0), (14, 0.9, 6, 1.0, 9, 0.8, 0, 0),
    (6, 0.7, 3, 1.0, 2, 1.0, 0, 0), (30, 0.8, 4, 1.0, 22, 0.9, 0, 0), (3, 0.0, 2, 1.0, 2, 1.0, 0, 0), (5, 0.0, 3, 1.0, 4, 1.0, 0, 0),
    (9, 0.0, 1, 1.0, 12, 0.0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0), (40, 0.0, 60, 0.0, 35, 0.0, 1, 0), (12, 0.1, 45, 0.0, 0, 0.0, 1, 0),
    (25, 0.0, 14, 0.0, 30, 0.0, 1, 0), (3, 0.0, 80, 0.0, 7, 0.0, 1, 0), (70, 0.05, 20, 0.0, 66, 0.0, 1, 0), (6, 0.0, 30, 0.0, 0, 0.0, 1, 0),
    # text before or between links
    (60, 0.0, 0, 0.0, 3, 1.0, 0, 1), (35, 0.0, 50, 0.0, 4, 1.0, 0, 1), (90, 0.0, 45, 0.0, 2, 1.0, 0, 1), (25, 0.1, 60, 0.0, 12, 0.9, 0, 1),
    (40, 0.0, 2, 1.0, 3, 1.0, 0, 1), (18, 0.0, 1, 1.0, 5, 1.0, 0, 1), (15, 0.0, 40, 0.0, 3, 1.0, 0, 1), (6, 0.0, 55, 0.0, 4, 1.0, 0, 1),
    (5, 0.0, 20, 0.0, 2, 1.0, 0, 1), (8, 0.0, 0, 0.0, 6, 1.0, 0, 1), (10, 0.0, 2, 1.0, 3, 0.7, 0, 1), (50, 0.4, 30, 0.1, 45, 0.3, 0, 1),
    # headings of link lists, and links between paragraphs
    (2, 0.0, 50, 0.0, 4, 1.0, 0, 0), (2, 0.0, 18, 0.0, 7, 1.0, 0, 0), (5, 1.0, 60, 0.0, 45, 0.0, 0, 0), (12, 0.9, 30, 0.0, 0, 0.0, 0, 0),
    # linked sentences within the text, and lists of linked teasers
    (18, 1.0, 60, 0.0, 45, 0.0, 0, 1), (25, 1.0, 20, 0.0, 24, 0.0, 0, 1), (17, 1.0, 35, 0.0, 0, 0.0, 0, 1), (40, 0.9, 28, 0.1, 16, 0.0, 0, 1),
    (24, 1.0, 24, 0.0, 24, 1.0, 0, 0), (24, 1.0, 24, 1.0, 24, 1.0, 0, 0), (24, 1.0, 24, 1.0, 0, 0.0, 0, 0), (18, 1.0, 60, 0.0, 17, 1.0, 0, 0),
    (40, 1.0, 45, 1.0, 30, 0.9, 0, 0), (17, 1.0, 20, 1.0, 50, 0.0, 0, 0), (26, 0.9, 70, 0.0, 31, 1.0, 0, 0), (45, 1.0, 19, 0.9, 0, 0.0, 0, 0),
    # furniture beside text
    (10, 0.0, 1, 1.0, 80, 0.0, 1, 0), (30, 0.0, 0, 0.0, 45, 0.0, 1, 0), (90, 0.0, 60, 0.0, 70, 0.0, 1, 0), (15, 0.2, 50, 0.0, 60, 0.1, 1, 0),
]


@dataclass
class Element:
    """An open container; ``furniture`` is its own at first, and that of all elements around it too in the end."""

    name: str
    parent: Element | None
    furniture: bool

    def around(self) -> Iterator[Element]:
        element = self.parent
        while element:
            yield element
            element = element.parent


@dataclass
class Block:
    text: str
    words: int
    linked: int
    furniture: bool


def names_furniture(attributes: str) -> bool:
    """Whether a class, id or role is made of furniture words and neutral ones, or ends in one as user-comments does.

    Names such as no-sidebar and has-comments are not furniture.
    """
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = re.split("[_-]+", name.strip("_-"))
            if _FURNITURE_NAMES.isdisjoint(words) or not {"has", "no", "with"}.isdisjoint(words):
                continue
            if words[-1] in _FURNITURE_NAMES - _SHARED_NAMES or _FURNITURE_NAMES | _NEUTRAL_NAMES >= set(words):
                return True
    return False


def find_tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and attributes of each tag; comments and skipped elements have no name.

    Every character is passed a fixed number of times, however broken the page is: once a tag turns
    out never to end, tags are taken to end at the next bracket.
    """
    pattern, at = _TAG, page.find("<")
    while at >= 0:
        kind, end, name, closes, attributes = page[at + 1 : at + 2], at + 1, "", False, ""
        if page.startswith("<!--", at):
            last = page.find("-->", at + 4)
            end = last + 3 if last >= 0 else len(page)
        elif kind in ("!", "?"):
            end = page.find(">", at) + 1
            if not end:
                return
        else:
            tag = pattern.match(page, at)
            if not tag and pattern is _TAG and re.match("/?[a-zA-Z]", page[at + 1 : at + 3]):
                pattern = _SHORT_TAG
                tag = pattern.match(page, at)
            if tag:
                end, name, closes, attributes = tag.end(), tag[2].lower(), bool(tag[1]), tag[3]
                if name in _SKIPPED:
                    if not closes and not (name == "svg" and attributes.endswith("/")):
                        closing = _SKIPPED[name].search(page, end)
                        end = closing.end() if closing else len(page)
                    name = ""
        if end > at + 1:
            yield at, end, name, closes, attributes
        at = page.find("<", end)


def _settle_furniture(elements: list[Element]) -> None:
    """Clear the elements around the main text, then hand furniture down to all elements within; parents come first."""
    mains = [e for e in elements if e.name == "main"]
    if not mains:
        # articles in an aside or a footer are teasers
        aside = _FURNITURE_TAGS - {"form"}
        mains = [e for e in elements if e.name == "article" and not any(a.name in aside for a in e.around())][:1]
    for main in mains:
        for element in main.around():
            element.furniture = False
    for element in elements:
        element.furniture |= element.parent is not None and element.parent.furniture


def split_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, references decoded and white space made single."""
    blocks: list[Block] = []
    within: list[Element | None] = []
    parts: list[tuple[str, bool]] = []
    elements: list[Element] = []
    stack: list[Element] = []
    links = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
        if text:
            linked = sum(len(html.unescape(t).split()) for t, in_link in parts if in_link)
            blocks.append(Block(text, text.count(" ") + 1, linked, False))
            within.append(stack[-1] if stack else None)
        parts.clear()

    page, at = page or "", 0
    for start, end, name, closes, attributes in find_tags(page):
        if start > at:
            parts.append((page[at:start], links > 0))
        at = end
        if not name:
            continue
        if name == "a":
            links = 0 if closes else 1
        elif name == "br":
            parts.append((" ", False))
        elif name not in _INLINE:
            close()
            links = 0
        if name in _CONTAINERS:
            if not closes:
                # an article within another is a comment or a teaser if its name says so
                text = name in ("body", "main") or name == "article" and all(e.name != "article" for e in stack)
                stack.append(Element(name, stack[-1] if stack else None, name in _FURNITURE_TAGS or not text and names_furniture(attributes)))
                elements.append(stack[-1])
            elif any(e.name == name for e in stack):
                while stack.pop().name != name:
                    pass
    if at < len(page):
        parts.append((page[at:], links > 0))
    close()
    _settle_furniture(elements)
    for block, element in zip(blocks, within):
        block.furniture = element is not None and element.furniture
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block, as in the labelled table without its last column."""
    rows = np.zeros((len(blocks), 7))
    for furniture in (False, True):
        own = [(b.words, b.linked / b.words) for b in blocks if b.furniture == furniture]
        around = [(0, 0.0), *own, (0, 0.0)]
        at = [i for i, b in enumerate(blocks) if b.furniture == furniture]
        rows[at] = np.array([[*around[i + 1], *around[i], *around[i + 2], furniture] for i in range(len(own))], float).reshape(-1, 7)
    return rows


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 5):
    """A tree of (column, threshold, tree for at most it, tree above it) and leaves 0 or 1, by Gini impurity."""
    if depth == 0 or len(set(y)) == 1:
        return int(y.mean() >= 0.5)
    best = None
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = x[:, column] <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, column, threshold, low)
    if best is None:
        return int(y.mean() >= 0.5)
    _, column, threshold, low = best
    return column, threshold, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def is_main(tree, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        column, threshold, low, high = tree
        tree = low if row[column] <= threshold else high
    return bool(tree)


def main_text(page: str | None, tree) -> str:
    blocks = split_blocks(page)
    return " ".join(b.text for b, row in zip(blocks, features(blocks)) if is_main(tree, row))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page."""
    table = np.array(LABELLED, float)
    tree = grow_tree(table[:, :-1], table[:, -1])

    def make():
        def step(batch):
            texts = [main_text(page.as_py(), tree) for page in batch.column("html")]
            return pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

        return step

    return map_batches(pages.select(F.col("page_id").cast("long"), "url", "html"), make, "page_id long, url string, text string")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page with its length in code points."""
    return extract_pages(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
