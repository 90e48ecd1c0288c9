"""Main text of web pages: boosted trees over the nodes of the DOM, decoded as a tree.

Every element gets features of its subtree (text, link and punctuation density), its
attributes' words, its depth and its siblings. Gradient-boosted trees give each element
the log-odds of belonging to the article. A page's elements are then chosen together: an
element can only be kept if its parent is, and among all such choices the one with the
largest sum of log-odds wins. So no paragraph survives inside a dropped menu, and an odd
short paragraph stays inside a kept article.

The trees learn from pages that mark their article with ``article`` or ``main``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from html.parser import HTMLParser
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import pieces, read_table, stored
from leadflow.session import new_run_dir

#: Pages used for the fit, on average. It reads no more, however many there are.
TRAINING_PAGES = 400
TREES, DEPTH = 20, 4
#: Log-odds by which dropping an element from a kept parent must win; keeps odd short paragraphs.
DROP_COST = 1.5

#: Elements that never end (HTML standard), that hold no readable text, and that part blocks.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = frozenset("button form head iframe noscript object script select style svg template textarea".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul".split())
#: Elements that can stand in a head. Any other ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())
#: Words in tag names, classes and ids that speak against and for an article.
NOISE_WORDS = frozenset(
    "ad ads advert aside banner breadcrumb comment comments cookie disqus footer header login menu modal nav "
    "newsletter notice pagination popup promo related share sidebar social sponsor subscribe widget".split())
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    words: frozenset[str]
    children: list[int] = field(default_factory=list)
    length: int = 0  # characters of text in the subtree, and those in links
    linked: int = 0
    marks: int = 0  # full stops and commas in the subtree


class Page(HTMLParser):
    """The elements of a page in order, and its pieces of text with the element each is in."""

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, 0, frozenset())]
        self.texts: list[tuple[int, int, str]] = []  # element, block number, text
        self._open, self._block, self._skipped = [0], 0, 0
        self.feed(html or "")
        self.close()
        for i in range(len(self.nodes) - 1, 0, -1):
            node, parent = self.nodes[i], self.nodes[self.nodes[i].parent]
            parent.length += node.length
            parent.linked += node.length if node.tag == "a" else node.linked
            parent.marks += node.marks

    def _end_head(self) -> None:
        if self.nodes[self._open[-1]].tag == "head":
            self._close(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS or tag in SKIPPED:
            self._block += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        if tag in SELF_CLOSING or tag in BLOCKS:
            # A new paragraph ends one that is still open, unless a list or table stands between.
            ends = tag if tag in SELF_CLOSING else "p"
            for at in range(len(self._open) - 1, 0, -1):
                open_tag = self.nodes[self._open[at]].tag
                if open_tag == ends:
                    self._close(at)
                    break
                if open_tag in BLOCKS:
                    break
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        words = named.lower().replace("-", " ").replace("_", " ").split()
        parent = self._open[-1]
        self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, frozenset([tag, *words])))
        self.nodes[parent].children.append(len(self.nodes) - 1)
        self._open.append(len(self.nodes) - 1)
        self._skipped += tag in SKIPPED

    def _close(self, at: int) -> None:
        self._skipped -= sum(self.nodes[i].tag in SKIPPED for i in self._open[at:])
        del self._open[at:]
        self._block += 1

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self.nodes[self._open[at]].tag == tag:
                if tag in BLOCKS or tag in SKIPPED:
                    self._close(at)
                else:
                    del self._open[at:]
                break
            if self.nodes[self._open[at]].tag in BLOCKS and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self._skipped or not data:
            return
        node = self.nodes[self._open[-1]]
        self.texts.append((self._open[-1], self._block, data))
        node.length += len(data)
        node.marks += data.count(".") + data.count(",")

    def noise(self) -> list[int]:
        """For each element, the words against it on itself and around it, inside the nearest article or body.

        What stands in a comment section or an advert is recognised by this even if it reads like an article.
        """
        found = []
        for n in self.nodes:
            if n.tag in ("html", "body", "article", "main"):
                found.append(0)
            else:
                found.append(len(n.words & NOISE_WORDS) + found[n.parent])
        return found

    def features(self) -> np.ndarray:
        """One row per element."""
        rows, whole, noise = [], max(1, self.nodes[0].length), self.noise()
        same = Counter((n.parent, n.tag) for n in self.nodes)
        for i, n in enumerate(self.nodes):
            beside = len(self.nodes[n.parent].children) if i else 1
            text = max(1, n.length)
            rows.append((
                n.depth, len(n.children), beside, same[n.parent, n.tag], log1p(n.length), n.length / whole,
                n.linked / text, n.marks / text, len(n.children) / text,
                len(n.words & NOISE_WORDS), len(n.words & ARTICLE_WORDS), n.tag == "p", n.tag == "a",
                n.tag in ("li", "ul", "ol"), n.tag[0] == "h" and n.tag[1:].isdigit(), noise[i]))
        return np.array(rows, np.float64)

    def marked(self) -> list[int] | None:
        """For each element, whether it is in or around the marked article; None without a mark.

        Comments, adverts and the like inside an article are no part of it.
        """
        label = [int(n.tag in ("article", "main")) for n in self.nodes]
        if not any(label):
            return None
        around = [i for i, x in enumerate(label) if x]
        noise = self.noise()
        for i, n in enumerate(self.nodes[1:], 1):
            label[i] |= label[n.parent] and not noise[i]
        for i in around:
            while (i := self.nodes[i].parent) >= 0:
                label[i] = 1
        return label

    def text(self, odds: np.ndarray) -> str:
        """The text of the best choice of elements, given each one's log-odds.

        Elements within a line, such as links and bold words, go with the block around them.
        """
        worth = np.where([n.tag in BLOCKS for n in self.nodes], odds, 0.0)
        for i in range(len(self.nodes) - 1, 0, -1):
            worth[self.nodes[i].parent] += max(-DROP_COST, worth[i])
        kept = worth > -DROP_COST
        kept[0] = worth[0] > 0
        for i, n in enumerate(self.nodes[1:], 1):
            kept[i] &= kept[n.parent]
        blocks: dict[int, list[str]] = {}
        for node, block, data in self.texts:
            if kept[node]:
                blocks.setdefault(block, []).append(data)
        joined = (" ".join("".join(b).split()) for b in blocks.values())
        return "\n\n".join(b for b in joined if b)


@dataclass
class Trees:
    """Boosted trees as arrays: one row per tree, one column per node. Leaves have feature -1."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # times the tree's weight

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for feature, limit, left, right, value in zip(self.feature, self.limit, self.left, self.right, self.value):
            at = np.zeros(len(x), int)
            for _ in range(DEPTH):
                down = np.where(x[np.arange(len(x)), feature[at]] <= limit[at], left[at], right[at])
                at = np.where(feature[at] < 0, at, down)
            total += value[at]
        return 2 * total


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        features, labels = [], []
        for html in piece.column("html").to_pylist():
            page = Page(html)
            if (marked := page.marked()) is not None:
                features += page.features().tolist()
                labels += marked
        yield pa.RecordBatch.from_arrays(
            [pa.array(labels, pa.float64()), pa.array(features, pa.list_(pa.float64()))], ["label", "x"])


def fit_trees(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> Trees:
    """Learn from about ``training_pages`` of ``pages`` (``page_id``, ``html``), chosen by a hash of the id.

    If none of them marks an article, every element that can hold text is taken for one.
    """
    share = training_pages / max(1, pages.count())
    drawn = F.pmod(F.xxhash64("page_id", F.lit(3)), F.lit(1 << 30)) / (1 << 30)
    examples = stored(pages.where(drawn < share).select("html")
                      .mapInArrow(_examples, "label double, x array<double>"), "examples")
    if examples.select("label").distinct().count() < 2:
        return Trees(*(np.full((1, 1), v) for v in (-1, 0.0, 0, 0, 1.0)))
    training = examples.select("label", array_to_vector("x").alias("features"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(training)
    path = new_run_dir(pages.sparkSession, "trees")
    model.save(path)
    nodes = pages.sparkSession.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    shape = (len(model.treeWeights), 1 + max(n.id for n in nodes))
    trees = Trees(np.full(shape, -1), np.zeros(shape), np.zeros(shape, int), np.zeros(shape, int), np.zeros(shape))
    for n in nodes:
        at = n.treeID, n.id
        trees.value[at] = n.prediction * model.treeWeights[n.treeID]
        if n.leftChild >= 0:
            trees.feature[at], trees.limit[at] = n.split.featureIndex, n.split.leftCategoriesOrThreshold[0]
            trees.left[at], trees.right[at] = n.leftChild, n.rightChild
    return trees


def _extract(batches: Iterator[pa.RecordBatch], trees: Trees) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, 64):
        pages = [Page(h) for h in piece.column("html").to_pylist()]
        odds = trees.log_odds(np.concatenate([p.features() for p in pages]))
        ends = np.cumsum([len(p.nodes) for p in pages])
        texts = [p.text(o) for p, o in zip(pages, np.split(odds, ends[:-1]))]
        yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"),
                                          pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Blocks are
    joined by an empty line, white space inside a block is one space. NULL and empty pages,
    and pages without an article, have an empty text. Broken markup is read as far as it goes.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html")
            .mapInArrow(partial(_extract, trees=trees), f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("bigint")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_trees(pages))
