"""Main text of web pages, by boosted trees over the elements of a page.

Every element is described by its text and link density, its place among its
siblings, its depth and the words of its attributes. Gradient-boosted trees,
learned from pages that mark their article, say how likely an element belongs
to the main text. Decoding then picks the likeliest choice for the whole tree
in which nothing is kept inside an element that is dropped.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import as_bytes, read_table, with_columns

# Pages that the trees are learned from, picked by a hash; all pages are extracted.
TRAINING_PAGES = 200
TREES = 10
TREE_DEPTH = 4

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+(?:>|\Z)|[^>]*(?:>|\Z))
      | <[!?/][^>]*(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section
    select summary table tbody td tfoot th thead title tr ul""".split()
)
# Elements that an opening one of the same group ends, up to the nearest container.
ENDED_BY_NEXT = {
    "li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",),
}
CONTAINERS = frozenset("ul ol dl table select".split())

# Tags and attribute words of main text, and of what surrounds it.
MAIN_WORDS = frozenset("article main".split())
SIDE_WORDS = frozenset(
    """ad ads advert advertisement advertisements adverts aside banner banners breadcrumb breadcrumbs button comment
    comments consent contentinfo cookie cookies dialog disqus footer form head header menu menus modal nav navbar
    navigation newsletter notice notices pagination popup promo promotion promotions related replies reply search
    select share sharing sidebar sidebars skip social sponsor sponsored subscribe toolbar widget widgets""".split()
)


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    words: frozenset
    children: list[int] = field(default_factory=list)
    text: int = 0
    linked: int = 0
    sentences: int = 0
    tags: int = 1


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, parents first, and its texts in order with their element.

    A block's border is a text of one line feed. Tags may be missing, badly
    nested or cut off.
    """
    elements = [Element("", -1, 0, frozenset())]
    texts: list[tuple[int, str]] = []
    stack, at = [0], 0

    def add_text(raw: str) -> None:
        if raw:
            texts.append((stack[-1], html.unescape(raw).replace("\n", " ")))

    def close(tags: tuple[str, ...], within: frozenset = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if elements[stack[i]].tag in tags:
                del stack[i:]
                return
            if elements[stack[i]].tag in within:
                return

    for found in TOKEN.finditer(page):
        add_text(page[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag == "br":
            texts.append((stack[-1], " "))
            continue
        if tag in BLOCKS:
            texts.append((stack[-1], "\n"))
        if found["end"]:
            close((tag,))
            continue
        if tag in ENDED_BY_NEXT:
            close(ENDED_BY_NEXT[tag], CONTAINERS)
        elif tag in BLOCKS:
            close(("p",), BLOCKS - {"p"})
        if tag in VOID or not found["attributes"].endswith(">") or found["attributes"].endswith("/>") and tag not in BLOCKS:
            continue
        words = {tag, *(w for a in ATTRIBUTE.findall(found["attributes"]) for w in WORD.findall(a.lower()))}
        parent = stack[-1]
        elements[parent].children.append(len(elements))
        stack.append(len(elements))
        elements.append(Element(tag, parent, elements[parent].depth + 1, frozenset(words)))
    add_text(page[at:])
    return elements, texts


FEATURES = (
    "in_main", "in_side", "depth", "text", "text_density", "link_density", "sentence_density", "siblings",
    "place_among_siblings", "share_of_parent", "is_paragraph",
)


def describe(elements: list[Element], texts: list[tuple[int, str]]) -> np.ndarray:
    """The features of every element."""
    for i, text in texts:
        size = len(text.strip())
        elements[i].text += size
        elements[i].sentences += text.count(". ") + text.endswith(".")
        elements[i].linked += size if elements[i].tag == "a" else 0
    for e in reversed(elements[1:]):
        above = elements[e.parent]
        above.text += e.text
        above.sentences += e.sentences
        above.tags += e.tags
        above.linked += e.text if e.tag == "a" else e.linked
    rows = np.zeros((len(elements), len(FEATURES)))
    place = {child: i for e in elements for i, child in enumerate(e.children)}
    for i, e in enumerate(elements):
        above = elements[e.parent] if i else e
        beside = max(1, len(above.children))
        rows[i] = (
            rows[e.parent][0] or bool(e.words & MAIN_WORDS) if i else 0,
            rows[e.parent][1] or bool(e.words & SIDE_WORDS) if i else 0,
            e.depth,
            math.log1p(e.text),
            math.log1p(e.text / e.tags),
            min(1, e.linked / max(1, e.text)),
            e.sentences / (1 + e.text) * 100,
            beside,
            place.get(i, 0) / beside,
            e.text / max(1, above.text),
            e.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"),
        )
    return rows


def training_rows(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels (1: main text or around it) of elements whose page marks its article.

    Pages may lack such marks or place side matter inside the article, so
    elements also take part without their marks, and side matter as if inside.
    """
    rows, labels = [np.zeros((0, len(FEATURES)))], [np.zeros(0)]
    for page in pages:
        elements, texts = parse(page)
        found = describe(elements, texts)
        around = np.zeros(len(elements), bool)
        for i in range(len(elements) - 1, 0, -1):
            if found[i, 0] and not found[i, 1] or around[i]:
                around[i] = around[elements[i].parent] = True
        if around.any():
            side = found[:, 1] == 1
            for chosen, marks, label in (
                (around, None, 1), (around, (0, 0), 1), (side, None, 0), (side, (0, 0), 0), (side, (1, 1), 0),
            ):
                part = found[chosen]
                if marks:
                    part[:, :2] = marks
                rows.append(part)
                labels.append(np.full(len(part), label))
    return np.concatenate(rows), np.concatenate(labels)


@dataclass
class BoostedTrees:
    """Trees as arrays: the feature and threshold of each node, its children, and its value at a leaf."""

    weights: list[float]
    trees: list[np.ndarray]

    def likelihood(self, rows: np.ndarray) -> np.ndarray:
        """How likely each element belongs to the main text."""
        total = np.zeros(len(rows))
        for weight, tree in zip(self.weights, self.trees):
            at = np.zeros(len(rows), np.int64)
            for _ in range(TREE_DEPTH):
                node = tree[at]
                left = rows[np.arange(len(rows)), node["feature"]] <= node["threshold"]
                at = np.where(left, node["left"], node["right"])
            total += weight * tree[at]["value"]
        return 1 / (1 + np.exp(-2 * total))


NODE = np.dtype([("feature", "i8"), ("threshold", "f8"), ("left", "i8"), ("right", "i8"), ("value", "f8")])


def _as_array(root) -> np.ndarray:
    nodes: list = []

    def add(node) -> int:
        i = len(nodes)
        nodes.append(None)
        if node.subtreeDepth():
            split = node.split()
            nodes[i] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0)
        else:
            nodes[i] = (0, 0, i, i, node.prediction())
        return i

    add(root)
    return np.array(nodes, NODE)


def sample_pages(pages: DataFrame, html_column: str) -> list[str]:
    """The TRAINING_PAGES pages of lowest hash. They are chosen by hash alone, so that only they reach the driver."""
    page = F.col(html_column)
    hashed = pages.where(page.isNotNull()).select(F.xxhash64(page).alias("hash"), page.alias("page"))
    chosen = [r[0] for r in hashed.select("hash").orderBy("hash").limit(TRAINING_PAGES).collect()]
    # Copies of a page share a hash; one of them is fetched for all.
    fetched = dict(map(tuple, hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("page")).collect()))
    return [fetched[h] for h in chosen]


def fit_trees(pages: DataFrame, html_column: str = "html") -> BoostedTrees | None:
    """Learns the trees from at most TRAINING_PAGES pages; None if none of them marks its article."""
    rows, labels = training_rows(sample_pages(pages, html_column))
    if len(set(labels)) < 2:
        return None
    table = pages.sparkSession.createDataFrame(
        [(x, float(y)) for x, y in zip(rows.tolist(), labels)], "features array<double>, label double"
    )
    table = table.coalesce(1).select(array_to_vector("features").alias("features"), "label")
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=1).fit(table)
    return BoostedTrees(list(model.treeWeights), [_as_array(t._java_obj.rootNode()) for t in model.trees])


def kept_elements(elements: list[Element], likelihood: np.ndarray) -> np.ndarray:
    """The likeliest choice of kept elements in which every kept one lies in kept ones only."""
    keep, drop = np.log(np.clip(likelihood, 1e-9, 1)), np.log(np.clip(1 - likelihood, 1e-9, 1))
    for i in range(len(elements) - 1, 0, -1):  # children stand after their parent
        parent = elements[i].parent
        keep[parent] += max(keep[i], drop[i])
        drop[parent] += drop[i]
    kept = keep >= drop
    kept[0] = True
    for i in range(1, len(elements)):
        kept[i] &= kept[elements[i].parent]
    return kept


def extract(pages: list[str], trees: BoostedTrees | None) -> Iterator[str]:
    """The main text of each page: a line per block, white space in a block turned into single spaces."""
    parsed = [parse(p) for p in pages]
    rows = [describe(*p) for p in parsed]
    every = np.concatenate([np.zeros((0, len(FEATURES))), *rows])
    likelihood = trees.likelihood(every) if trees else 1.0 - every[:, 1]
    at = 0
    for elements, texts in parsed:
        kept = kept_elements(elements, likelihood[at : at + len(elements)])
        at += len(elements)
        blocks = "".join(t for i, t in texts if t == "\n" or kept[i]).split("\n")
        yield "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def extract_main_text(pages: DataFrame, trees: BoostedTrees | None, html_column: str = "html") -> DataFrame:
    """Replaces each page's HTML by `text`, its main text; it is empty for a null or empty page."""
    schema = pages.drop("text").withColumn("text", F.lit("")).drop(html_column).schema

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                texts = extract([p.decode() for p in as_bytes(part.column(html_column))], trees)
                rest = part.select([c for c in part.schema.names if c not in (html_column, "text")])
                yield with_columns(rest, {"text": pa.array(texts, pa.string())})

    return pages.mapInArrow(per_batch, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    texts = extract_main_text(pages, fit_trees(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
