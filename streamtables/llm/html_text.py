"""Main text of web pages: boosted trees judge every block element, then the whole tree decides.

A judgement on one element can contradict those on the elements around it.  Decoding picks
the likeliest set of elements in which everything inside a dropped one is dropped too.
"""

from __future__ import annotations

import re
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.boosted_trees import BoostedTrees
from streamtables.llm.page_layouts import LABEL, MAIN, PARTS, training_pages
from streamtables.llm.workers import share
from streamtables.sources.tables import table_path

TRAINING_PAGES = 600

#: Elements that are part of the text around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements whose content is never shown as text.
HIDDEN = set("script style noscript template head title svg math iframe object video audio canvas select option textarea button".split())
#: What a head can hold; anything else ends a head that has no end tag.
IN_HEAD = set("html head title base basefont bgsound link meta style script noscript noframes template".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag ends an open element of these in the same list, table or text.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPE = set("ul ol dl table body html article section div aside nav main".split())

_TAG_GROUPS = ["nav menu", "header", "footer", "aside", "form fieldset", "article main", "div section", "p", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tbody tr td th", "blockquote pre figure"]
_TAG_GROUP = {tag: i for i, tags in enumerate(_TAG_GROUPS) for tag in tags.split()}
_NAME_GROUP = {word: i for i, names in enumerate([MAIN, *PARTS.values()]) for name in names for word in [name, *name.split("-")[:1]]}
_GROUPS = len(_TAG_GROUPS) + 1 + len(PARTS)
_NAME = re.compile(r"[a-z]+(?:-[a-z]+)*")


class _Tree(HTMLParser):
    """Block elements of a page in page order, each with its own runs of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.groups, self.label = [-1], ["html"], [0], [False]
        self.texts: list[list] = []  # [element, pieces, characters in links]
        self.open, self.hidden, self.link, self.fresh = [0], [], False, True

    def _end_hidden(self, tag):
        """End an innermost hidden element that may go without its end tag."""
        while self.hidden and self.hidden[-1] == tag:
            self.hidden.pop()

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_hidden("head")
        if tag in ("option", "optgroup", "hr"):
            self._end_hidden("option")
        # what is opened in an option is noted too, to tell its end tags from those of elements around the option
        if tag in HIDDEN or self.hidden[:1] == ["option"] and tag not in EMPTY and tag != "body":
            self.hidden.append(tag)
        if self.hidden:
            if tag == "body":  # an unclosed head
                self.hidden.clear()
            else:
                return
        if tag in INLINE:
            if tag == "a":
                self.link = True
            elif tag in ("br", "img") and self.texts:
                self.texts[-1][1].append(" ")
            return
        self.fresh, self.link = True, False
        if tag in EMPTY or tag in ("html", "body"):
            return
        if self.tag[self.open[-1]] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") and len(self.open) > 1:
            self.open.pop()  # these hold no block
        for i in range(len(self.open) - 1, 0, -1):
            name = self.tag[self.open[i]]
            if name in _ENDS.get(tag, ()):
                del self.open[i:]
                if tag != "tr":
                    break
            elif name in _SCOPE:
                break
        groups = 1 << _TAG_GROUP[tag] if tag in _TAG_GROUP else 0
        label = False
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                for word in _NAME.findall(value.lower()):
                    group = _NAME_GROUP.get(word, _NAME_GROUP.get(word.split("-")[0]))
                    if group is not None:
                        groups |= 1 << len(_TAG_GROUPS) + group
            elif name == LABEL:
                label = True
        self.parent.append(self.open[-1])
        self.tag.append(tag)
        self.groups.append(groups)
        self.label.append(label)
        self.open.append(len(self.tag) - 1)

    def handle_endtag(self, tag):
        if self.hidden:
            if tag in HIDDEN and tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
                return
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
                return
            if self.hidden[0] != "option" or all(self.tag[i] != tag for i in self.open[1:]):
                return
            self.hidden.clear()  # the element around an open option ends
        if tag == "a":
            self.link = False
        if tag in INLINE:
            return
        self.fresh = True
        for i in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[i]] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if data.strip():
            self._end_hidden("head")
        if self.hidden:
            return
        if self.fresh:
            if not data.strip():
                return
            self.texts.append([self.open[-1], [], 0])
            self.fresh = False
        self.texts[-1][1].append(data)
        if self.link:
            self.texts[-1][2] += len(data)


def parse(html: str) -> _Tree:
    """The tree of a page; text is whole however broken the markup is."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return tree


def features(tree: _Tree) -> np.ndarray:
    """A row for each element: size, density and links of its subtree, place, siblings, tag and names."""
    n = len(tree.tag)
    parent = tree.parent
    own, marks, links, nodes, runs = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n
    start, seen = [None] * n, 0
    for element, pieces, linked in tree.texts:
        text = "".join(pieces)
        if start[element] is None:
            start[element] = seen
        seen += len(text)
        own[element] += len(text)
        links[element] += linked
        marks[element] += text.count(".") + text.count(",")
        runs[element] += 1
    chars = own[:]
    children = [0] * n
    for i in range(n - 1, 0, -1):
        p = parent[i]
        chars[p] += chars[i]
        links[p] += links[i]
        marks[p] += marks[i]
        nodes[p] += nodes[i]
        runs[p] += runs[i]
        children[p] += 1
        if start[i] is not None and (start[p] is None or start[i] < start[p]):
            start[p] = start[i]
    depth, above, place, alike = [0] * n, [0] * n, [0] * n, [0] * n
    count: dict = {}
    for i in range(1, n):
        p = parent[i]
        depth[i] = depth[p] + 1
        above[i] = above[p] | tree.groups[p]
        place[i] = count[p] = count.get(p, 0) + 1
        count[p, tree.tag[i]] = count.get((p, tree.tag[i]), 0) + 1
    for i in range(1, n):
        alike[i] = count[parent[i], tree.tag[i]]
    up = np.maximum(parent, 0)
    a = {k: np.array(v, float) for k, v in dict(chars=chars, own=own, links=links, marks=marks, nodes=nodes, runs=runs, depth=depth, place=place, alike=alike, children=children).items()}
    total = max(1, seen)
    size = np.maximum(a["chars"], 1)
    numbers = [
        np.log1p(a["chars"]), np.log1p(a["own"]), a["links"] / size, a["marks"] / size, np.log1p(a["chars"] / a["nodes"]), np.log1p(a["chars"] / np.maximum(a["runs"], 1)),
        a["chars"] / total, np.array([seen if s is None else s for s in start]) / total, a["depth"], a["place"], a["alike"], a["children"], a["children"][up],
        a["chars"] / size[up], np.log1p(a["chars"][up] / a["nodes"][up]),
    ]
    bits = np.arange(_GROUPS)
    groups, inherited = (np.array(g)[:, None] >> bits & 1 for g in (tree.groups, above))
    return np.hstack([np.stack(numbers, axis=1), groups, inherited])


def decode(parent: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements to keep in which nothing is kept inside a dropped one.

    The odds of an element are those of being kept if the one around it is.
    """
    gain, all_dropped = np.array(log_odds, float), -np.logaddexp(0, log_odds)
    for i in range(len(parent) - 1, 0, -1):
        gain[parent[i]] += max(gain[i], 0) + all_dropped[i]
    kept = gain > 0
    kept[0] = True
    for i in range(1, len(parent)):
        kept[i] &= kept[parent[i]]
    return kept


def text_of(tree: _Tree, kept: np.ndarray) -> str:
    """The kept elements' text: white space is one space, and an empty line parts the blocks."""
    blocks = (" ".join("".join(pieces).split()) for element, pieces, _ in tree.texts if kept[element])
    return "\n\n".join(b for b in blocks if b)


@cache
def train(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Trees trained on labelled layouts, on the elements whose parent is main text or the page; the same ones each time."""
    rows, labels = [], []
    for tree in map(parse, training_pages(pages)):
        label, parent = np.array(tree.label), np.array(tree.parent)
        asked = (parent == 0) | label[parent] & (parent > 0)
        rows.append(features(tree)[asked])
        labels.append(label[asked])
    return BoostedTrees.train(np.vstack(rows), np.concatenate(labels).astype(float))


def extract(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of every page; empty for null."""
    out = []
    for begin in range(0, len(pages), 200):
        trees = [parse(p or "") for p in pages[begin : begin + 200]]
        odds = np.split(model.log_odds(np.vstack([features(t) for t in trees])), np.cumsum([len(t.tag) for t in trees])[:-1])
        out += [text_of(t, decode(t.parent, o)) for t, o in zip(trees, odds, strict=True)]
    return out


def main_text(html: Column, spark: SparkSession) -> Column:
    """Main text of each page; null and pages without any are empty."""
    share(spark)
    model = spark.sparkContext.broadcast(train())

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array(extract(column.to_pylist(), model.value), pa.string())

    return run.asNondeterministic()(html.cast("string"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, text and n_chars, the text's code points."""
    texts = pages.select("page_id", "url", main_text(F.col("html"), pages.sparkSession).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_pages(spark.read.parquet(table_path(base_dir, "pages")))
