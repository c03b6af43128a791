"""The main text of web pages, without menus, adverts, notices and the like.

A page is read once, from left to right, into flat blocks of text: inline markup
stays inside a block, every other tag begins a new one. A block is described by
its number of words and the share of them that stands in links, the same two
figures of the blocks before and after it, whether it is a heading, and what the
innermost telling element around it says: part of an article, or a menu, header,
footer, sidebar, notice, advert, form or comment (by tag, or by words in ``class``,
``id`` and ``role``). A decision tree, trained on the labelled blocks of
:data:`~stockpulse.llm.page_examples.PAGES`, decides which blocks are main text.

To mend a mistake on some kind of page, add a short example of it there.

Defined results: a null or empty page, and one without main text, gives an empty
text. Markup that is cut off or never closed is read as far as it goes. Equal
pages and repeated rows give equal texts; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.page_examples import PAGES
from stockpulse.llm.text_arrays import slices

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Nothing inside these is text of the page. Their content is read up to the end tag, whatever it holds.
UNREAD = frozenset("script style title noscript template textarea select button iframe object svg math audio video canvas datalist".split())
# What an element is by its tag alone.
ARTICLE_TAGS = frozenset(["article", "main"])
FURNITURE_TAGS = frozenset("nav header footer aside form dialog menu fieldset".split())
# Words in names of elements.
ARTICLE_WORDS = frozenset("article articlebody main content post entry story body text".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navigation navbar menu breadcrumb "
    "breadcrumbs pagination pager header masthead footer colophon copyright sidebar aside widget related recommended recommendations "
    "trending popular cookie cookies consent gdpr notice alert modal popup overlay newsletter subscribe subscription signup login search "
    "form share sharing social comment comments respond reply replies disqus discussion tags toolbar complementary contentinfo "
    "skip skiplink legal disclaimer".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""\shidden(?=[\s=/>]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
TAG = re.compile(r"/?([a-zA-Z][^\s/>]*)")
FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "heading", "article", "furniture"]


@dataclass
class Block:
    """A run of text between tags that break it, and where it stands."""

    text: str
    words: int
    linked: int
    heading: bool
    article: bool
    furniture: bool
    wanted: bool


def _kind(tag: str, attributes: str, inside: str) -> str:
    """What an element says about the text in it: ``article``, ``furniture``, or what the element around it says."""
    if attributes and HIDDEN.search(attributes):
        return "furniture"
    named = {w.lower() for m in NAMES.finditer(attributes) for w in WORDS.findall(m[1] or m[2] or m[3] or "")} if attributes else set()
    if tag in ("html", "body"):  # their names describe the whole page
        return inside
    if tag in ARTICLE_TAGS:
        return "furniture" if inside == "furniture" or named & {"comment", "comments", "reply"} else "article"
    # An article may have a header of its own, with its title.
    if tag in FURNITURE_TAGS and not (tag == "header" and inside == "article"):
        return "furniture"
    if named & FURNITURE_WORDS and not (tag == "header" or named & {"has", "with", "no"}):
        return "furniture"
    return "article" if named & ARTICLE_WORDS and inside != "furniture" else inside


def _tags(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Each tag's name, its attributes, whether it closes, and the text before it; at last the text after all tags."""
    lower, at, begin, size = html.lower(), 0, 0, len(html)
    while True:
        opened = html.find("<", at)
        if opened < 0:
            break
        if html.startswith("<!--", opened):
            end = html.find("-->", opened + 4)
            yield "", "", False, html[begin:opened]
            begin = at = size if end < 0 else end + 3
            continue
        name = TAG.match(html, opened + 1)
        if not name and html[opened + 1:opened + 2] not in ("!", "?"):
            at = opened + 1  # a plain sign
            continue
        end = opened + 1
        while True:  # a sign > inside quotes doesn't end the tag
            close = html.find(">", end)
            if close < 0:
                break
            quote = re.search(r"""=\s*(["'])""", html[end:close])
            if not quote:
                break
            after = html.find(quote[1], end + quote.end())
            if after < 0:
                break
            end = after + 1
        close = size if close < 0 else close
        yield (name[1].lower() if name else ""), html[name.end():close] if name else "", html[opened + 1:opened + 2] == "/", html[begin:opened]
        begin = at = close + 1
        if name and name[1].lower() in UNREAD and html[opened + 1] != "/" and html[close - 1:close] != "/":
            end = lower.find(f"</{name[1].lower()}", begin)
            begin = at = size if end < 0 else end
    yield "", "", False, html[begin:]


def blocks(html: str) -> list[Block]:
    """A page's blocks of text in page order, white space made single spaces."""
    found: list[Block] = []
    # Open elements: tag, what it says, whether examples mark it as main text.
    around: list[tuple[str, str, bool]] = [("", "", False)]
    unclosed: Counter[str] = Counter()
    parts: list[str] = []
    linked, link, heading = 0, False, False

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            _, kind, wanted = around[-1]
            found.append(Block(text, text.count(" ") + 1, linked, heading, kind == "article", kind == "furniture", wanted))
        parts.clear()
        linked = 0

    for tag, attributes, closes, before in _tags(html):
        if before:
            text = unescape(before)
            parts.append(text)
            if link:
                linked += len(text.split())
        if not tag:
            continue
        if tag == "a":
            link = not closes
        if tag in INLINE and not NAMES.search(attributes):
            continue
        if tag not in INLINE:
            finish()
            heading = not closes if len(tag) == 2 and tag[0] == "h" and tag[1].isdigit() else heading
        if closes:
            if unclosed[tag]:
                place = next(k for k in range(len(around) - 1, 0, -1) if around[k][0] == tag)
                if any(x[1:] != around[place - 1][1:] for x in around[place:]):
                    finish()
                unclosed.subtract(x[0] for x in around[place:])
                del around[place:]
        elif tag not in VOID and tag not in UNREAD and not attributes.endswith("/"):
            if around[-1][0] == tag and tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
                unclosed[around.pop()[0]] -= 1  # these end where the next one begins
            _, kind, wanted = around[-1]
            told = _kind(tag, attributes, kind)
            if told != kind:
                finish()
            unclosed[tag] += 1
            around.append((tag, told, wanted or attributes.endswith(" keep")))
    finish()
    return found


def describe(page: list[Block]) -> list[list[float]]:
    """Every block's :data:`FEATURES`."""
    sizes = [(0.0, 0.0), *((float(b.words), min(b.linked / b.words, 1.0)) for b in page), (0.0, 0.0)]
    return [[*sizes[k + 1], *sizes[k], *sizes[k + 2], float(b.heading), float(b.article), float(b.furniture)] for k, b in enumerate(page)]


def labelled_blocks() -> list[list[float]]:
    """The features of all blocks of the example pages, and at last 1 for main text or 0."""
    out = []
    for page in PAGES:
        full = blocks(re.sub(r"\{(\d+)\}", lambda m: "word " * int(m[1]), page))
        out += [[*row, float(b.wanted)] for row, b in zip(describe(full), full, strict=True)]
    return out


def train(spark: SparkSession) -> tuple:
    """The decision tree as nested (feature, threshold, left, right), with True or False at the ends."""
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = spark.createDataFrame(labelled_blocks(), [*FEATURES, "label"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=8, maxBins=64, seed=1).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))

    def read(node) -> tuple | bool:
        if node.numDescendants() == 0:
            return node.prediction() == 1.0
        return node.split().featureIndex(), node.split().threshold(), read(node.leftChild()), read(node.rightChild())
    return read(model._java_obj.rootNode())


def choose(tree: tuple | bool, features: list[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def extract(html: str, tree: tuple | bool) -> str:
    """The main text of one page: the chosen blocks, joined by single spaces."""
    page = blocks(html)
    return " ".join([b.text for b, row in zip(page, describe(page), strict=True) if choose(tree, row)])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id``, the columns named in ``keep``, and ``text`` of every page."""
    tree = train(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [extract(html, tree) for html in batch.column("html").to_pylist()]
            yield pa.record_batch([*(batch.column(c) for c in ("id", *keep)), pa.array(texts, pa.string())], names=["id", *keep, "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), *(F.col(c).cast("string").alias(c) for c in keep),
                        F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(run, ", ".join(["id long", *(f"{c} string" for c in keep), "text string"]))
