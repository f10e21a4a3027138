"""The main text of web pages, without menus, adverts, comments and the like.

A page becomes a tree of its block elements. Boosted trees give each element
the odds that it belongs to the main text, from its tag, what the words of its
attributes stood for in the examples, its depth, its place, its siblings and
how dense text and links are below it.
The choice is then made for the whole tree at once: what lies inside a dropped
element is dropped too, and of all choices that keep to this, the likeliest is
taken. So no part of an advert survives because it reads like prose.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.boosting import BoostedTrees
from casebook.llm.page_examples import made_up_pages
from casebook.llm.tables import read_table

TRAINING_PAGES = 1000
_NODES_AT_ONCE = 100_000

_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts closes an open one of its kind, unless one of these lies between.
_CLOSES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
           "th": {"tr", "table"}, "option": {"select"}}
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+(?<=/)>"
    r"|<(script|style|template|noscript|svg|textarea|title|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+[\"']?)>"
    r"|<[!?][^<>]*>"
    r"|<\Z", re.S | re.I)  # the last is a page that breaks off where a tag starts
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")  # mainMenu is two words
_ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+)", re.I)


class Page:
    """Block elements in page order, and the blocks of text that lie directly in them."""

    def __init__(self, html: str):
        self.tags, self.parents, self.words, self.marks = ["#"], [0], [()], [""]
        self.blocks: list[tuple[int, str]] = []
        self.linked = [0]  # characters of links directly in each element
        path, open_tags, at, text, link = [0], Counter(), 0, [], 0

        def end_block():
            if text:
                joined = " ".join(unescape("".join(text)).split())
                if joined:
                    self.blocks.append((path[-1], joined))
                text.clear()

        def close(tag):
            end_block()
            while open_tags[tag]:
                gone = self.tags[path.pop()]
                open_tags[gone] -= 1
                if gone == tag:
                    break

        for m in _TAG.finditer(html):
            if m.start() > at:
                text.append(html[at: m.start()])
                if link:
                    self.linked[path[-1]] += m.start() - at
            at = m.end()
            tag = (m[3] or "").lower()
            if not tag:
                continue
            if tag in _INLINE:
                if tag == "a":
                    link = not m[2]
            elif tag == "br":
                text.append(" ")
            elif m[2]:
                close(tag)
                link = 0
            else:
                end_block()
                link = 0
                if tag in _VOID:
                    continue
                if open_tags["p"] and self.tags[path[-1]] == "p":
                    close("p")
                if open_tags[tag] and tag in _CLOSES:
                    inner = next(t for t in (self.tags[n] for n in reversed(path)) if t == tag or t in _CLOSES[tag] or t == "#")
                    if inner == tag:
                        close(tag)
                self.tags.append(tag)
                self.parents.append(path[-1])
                self.linked.append(0)
                attributes = m[4]
                # The names of html and body speak of the whole page ("comments-open").
                named = "=" in attributes and tag not in ("html", "body")
                self.words.append(tuple(w.lower() for w in _WORD.findall(" ".join(_ATTRIBUTE.findall(attributes)))) if named else ())
                self.marks.append(attributes[-4:])
                path.append(len(self.tags) - 1)
                open_tags[tag] += 1
        text.append(html[at:])
        end_block()


class Features:
    """Rows of numbers for the elements of pages, given which elements of some pages are kept."""

    def __init__(self, pages: list[Page], kept: list[bool], least: int = 5):
        tags = Counter(t for p in pages for t in p.tags)
        self.tags = {t: i for i, t in enumerate(sorted(t for t, n in tags.items() if n >= least))}
        seen, good = Counter(), Counter()
        for words, own in zip((w for p in pages for w in p.words), kept):
            seen.update(set(words))
            if own:
                good.update(set(words))
        # Log odds that an element with this word is kept.
        self.words = {w: float(np.log((good[w] + 1) / (n - good[w] + 1))) for w, n in seen.items() if n >= least}

    def of(self, page: Page) -> np.ndarray:
        n, parents = len(page.tags), page.parents
        own, marks, links, inside, children = [0] * n, [0] * n, page.linked[:], [1] * n, [0] * n
        for node, text in page.blocks:
            own[node] += len(text)
            marks[node] += text.count(",") + text.count(".")
        below, signs = own[:], marks[:]
        depth, order = [0] * n, [0] * n
        worst, best, path = [0.0] * n, [0.0] * n, [0.0] * n
        for i in range(1, n):
            up = parents[i]
            depth[i] = depth[up] + 1
            order[i] = children[up]
            children[up] += 1
            if page.words[i]:
                known = [self.words[w] for w in page.words[i] if w in self.words]
                if known:
                    worst[i], best[i] = min(known), max(known)
            path[i] = min(path[up], worst[i] + best[i])
        for i in range(n - 1, 0, -1):
            for sums in (below, signs, links, inside):
                sums[parents[i]] += sums[i]
        hot = np.zeros((n, len(self.tags)), np.float32)
        for i, tag in enumerate(page.tags):
            if tag in self.tags:
                hot[i, self.tags[tag]] = 1
        before = np.cumsum(own) - own
        own, below, signs, links, inside, children, depth, order, up, worst, best, path = (
            np.array(v, np.float32) for v in (own, below, signs, links, inside, children, depth, order, parents, worst, best, path))
        up = up.astype(int)
        return np.column_stack([
            own, below, below / inside, links / (below + 1), signs, signs / (below + 1), inside, children, np.minimum(depth, 12), order,
            children[up], below / (below[up] + 1), below / (below[0] + 1), links[up] / (below[up] + 1), before / (below[0] + 1),
            worst, best, path, worst[up], best[up], hot, hot[up]])


def likeliest(parents: list[int], odds: list[float]) -> list[bool]:
    """Which elements to keep, given log odds, when all inside a dropped one is dropped.

    The first element is the page and always kept.
    """
    worth = list(odds)  # of keeping an element over dropping it, with the best choice below
    for i in range(len(worth) - 1, 0, -1):
        if worth[i] > 0:
            worth[parents[i]] += worth[i]
    keep = [True] * len(worth)
    for i in range(1, len(worth)):
        keep[i] = keep[parents[i]] and worth[i] > 0
    return keep


class MainText:
    """Features and trees fitted to labelled pages."""

    def __init__(self, examples: list[str]):
        pages = [Page(html) for html in examples]
        kept: list[bool] = []
        for page in pages:
            own: list[bool] = []
            for mark, parent in zip(page.marks, page.parents):
                own.append(mark == "keep" or mark != "drop" and bool(own) and own[parent])
            for i in range(len(own) - 1, 0, -1):  # what holds main text is kept as well
                own[page.parents[i]] |= own[i]
            kept += own
        self.features = Features(pages, kept)
        self.trees = BoostedTrees().fit(np.vstack([self.features.of(p) for p in pages]), np.array(kept, float))

    def extract(self, html: list[str | None]) -> list[str]:
        """The main text of each page, its blocks parted by empty lines."""
        out, pages, nodes = [], [], 0

        def finish():
            odds = self.trees.score(np.vstack([self.features.of(p) for p in pages])).tolist() if pages else []
            at = 0
            for page in pages:
                keep = likeliest(page.parents, odds[at: at + len(page.tags)])
                at += len(page.tags)
                out.append("\n\n".join(text for node, text in page.blocks if keep[node]))
            pages.clear()

        for text in html:
            pages.append(Page(text or ""))
            nodes += len(pages[-1].tags)
            if nodes > _NODES_AT_ONCE:
                finish()
                nodes = 0
        finish()
        return out


@cache
def default_model() -> MainText:
    return MainText(made_up_pages(TRAINING_PAGES))


def extract_main_text(pages: DataFrame, model: MainText | None = None) -> DataFrame:
    """page_id, url and text of each page.

    A block is the text between two block elements, with its white space turned
    into single spaces; blocks are joined by an empty line. Text outside all
    elements is main text. The text is empty
    for a page that is null, empty or has no main text. An empty table gives an
    empty result; other columns are ignored.
    """
    model = model or default_model()

    def of(batches):
        for batch in batches:
            text = model.extract(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(text, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        of, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
