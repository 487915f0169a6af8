"""Main text of web pages by differencing against the page with the nearest URL.

Pages are sorted by host and URL path, so neighbours tend to come from one template. The text lines of each are
aligned with its nearest neighbour's by longest common subsequence, and shared lines, the template's own, are
deleted. Lines inside an article or main element stay even so: two articles may share a sentence.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflow.llm.columns import numbered, stored

#: A page that shares more of its text than this with its neighbour is a copy, not a sibling.
COPY_SHARE = 0.8

#: Elements whose text is no part of an article.
DROPPED = frozenset("head title nav header footer aside form button select menu dialog iframe object svg "
                    "canvas audio video template noscript script style textarea".split())
#: Elements that hold raw text up to their end tag.
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Words of an element's class, id or role that mark what surrounds an article.
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disclaimer footer header menu nav navbar navigation newsletter notice popup promo promoted "
                  "promotion related replies reply respond share sharing sidebar social sponsor sponsored subscribe "
                  "toolbar widget".split())

_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
#: One attribute with its value, or only what stands between two. An open quote reaches to the end of the page.
_ATTRIBUTE = re.compile(r"""[\s/]*(?:([^\s/>][^\s/>=]*)\s*(?:=\s*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s>]*)))?)?""")
_WORD = re.compile(r"[a-z]+")
#: Pages are differenced in blocks of this many neighbours.
BLOCK_PAGES = 256


@dataclass
class Page:
    """A page's place on the web, and its text lines as hashes with their lengths."""
    place: tuple[str, str]
    lines: list[int]
    sizes: list[int]


def _marks(names: list[str]) -> set[str]:
    """What an element's class names, id and role say about it. A name counts if it holds nothing but marks: of
    ``share-price`` the second word is none, so it says nothing."""
    found = set()
    for name in names:
        words = set(_WORD.findall(name.lower()))
        if words <= MARKS:
            found |= words
    return found


def _markup(source: str, at: int) -> tuple[int, str, bool, bool, list[str]] | None:
    """The markup that begins with the ``<`` at ``at``: its end, name (empty for comments), whether it closes an
    element, whether it closes itself, and the names it gives. None if the ``<`` is text."""
    tag = _TAG.match(source, at + 1)
    if not tag:
        if source[at + 1:at + 2] not in ("!", "?", "/"):
            return None
        comment = source.startswith("<!--", at)
        end = source.find("-->" if comment else ">", at + 2)
        return (len(source) if end < 0 else end + (3 if comment else 1)), "", False, False, []
    end, names = tag.end(), []
    while end < len(source) and source[end] != ">":
        part = _ATTRIBUTE.match(source, end)
        end = part.end()
        if part[1] and part[1].lower() in ("class", "id", "role"):
            names += (part[2] or part[3] or part[4] or "").split()
    return min(end + 1, len(source)), tag[2].lower(), bool(tag[1]), source[end - 1:end] == "/", names


def text_lines(source: str) -> tuple[list[str], list[bool]]:
    """The lines of a page outside dropped elements, one for each block, and whether an article holds them.

    The page is read forward once, so the time grows with its length, whatever its markup.
    """
    lines, vouched, words = [], [], []
    stack: list[tuple[str, bool, bool]] = []  # name, dropped, in an article
    still_open: Counter[str] = Counter()
    dropped = article = False

    def close_line() -> None:
        line = " ".join(html.unescape("".join(words)).split())
        if line:
            lines.append(line)
            vouched.append(article)
        words.clear()

    def close_elements(name: str) -> None:
        while still_open[name]:
            last = stack.pop()[0]
            still_open[last] -= 1
            if last == name:
                break

    at = 0
    while at < len(source):
        start = source.find("<", at)
        if start < 0:
            start = len(source)
        if not dropped:
            words.append(source[at:start])
        if start == len(source):
            break
        found = _markup(source, start)
        if not found:
            if not dropped:
                words.append("<")
            at = start + 1
            continue
        at, name, closes, closed, names = found
        if not name:
            continue
        if name == "br" and not dropped:
            words.append(" ")
        elif name not in INLINE and not dropped:
            close_line()
        if closes:
            close_elements(name)
            _, dropped, article = stack[-1] if stack else ("", False, False)
        elif name not in VOID and not closed:
            if name == "p" and stack and stack[-1][0] == "p":
                close_elements("p")  # a paragraph ends where the next begins
                _, dropped, article = stack[-1] if stack else ("", False, False)
            marks = _marks(names)
            dropped = dropped or name in DROPPED or (name not in ("html", "body", "article", "main") and bool(marks)) \
                or (name == "article" and bool(marks & {"comment", "comments", "reply", "related", "ad", "promo"}))
            article = article or (name in ("article", "main") and not dropped)
            stack.append((name, dropped, article))
            still_open[name] += 1
            if name in RAW:
                end = re.compile(rf"</{name}\b", re.I).search(source, at)
                at = end.start() if end else len(source)
    if not dropped:
        close_line()
    return lines, vouched


def common_lines(a: list, b: list) -> list[bool]:
    """Which lines of ``a`` belong to a longest common subsequence with ``b``.

    The table of lengths is kept as one bit row for each line of ``a``.
    """
    where: dict = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row, rows = full, []
    for line in a:
        hits = row & where.get(line, 0)
        row = ((row + hits) | (row - hits)) & full
        rows.append(row)
    shared, j = [False] * len(a), len(b)
    for i in range(len(a) - 1, -1, -1):
        while j and rows[i] >> (j - 1) & 1:  # the last line of b adds nothing here
            j -= 1
        if not j:
            break
        if i == 0 or rows[i - 1] >> (j - 1) & 1:
            shared[i], j = True, j - 1
    return shared


def own_lines(page: Page, neighbour: Page | None) -> list[bool] | None:
    """Which of the page's lines its neighbour does not share; None without a neighbour or if that is a copy."""
    if not neighbour:
        return None
    shared = common_lines(page.lines, neighbour.lines)
    if sum(size for size, s in zip(page.sizes, shared) if s) > COPY_SHARE * sum(page.sizes):
        return None
    return [not s for s in shared]


def nearest(page: Page, before: Page | None, after: Page | None) -> Page | None:
    """The neighbour on the same host whose URL path shares the longest beginning."""
    near = [p for p in (before, after) if p and p.place[0] == page.place[0]]
    return max(near, key=lambda p: len(os.path.commonprefix([p.place[1], page.place[1]])), default=None)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's lines, and which of them an article holds; a few pages at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            lines, article = zip(*(text_lines(source.as_py() or "") for source in part.column(3)))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], pa.array(lines, pa.list_(pa.string())), pa.array(article, pa.list_(pa.bool_()))],
                ["row", "page_id", "url", "lines", "article"])


def _differenced(block: pa.Table) -> pa.Table:
    """Which lines of a block's pages are their own; pages that only stand at its edges are neighbours."""
    block = block.sort_by("__node")
    pages = [Page((host, path), lines, sizes) for host, path, lines, sizes in zip(
        *(block[c].to_pylist() for c in ("host", "path", "prints", "sizes")))]
    own = [own_lines(page, nearest(page, before, after)) for before, page, after, inside in zip(
        [None, *pages], pages, [*pages[1:], None], block["inside"].to_pylist()) if inside]
    return pa.table({"row": block.filter(block["inside"])["row"], "own": pa.array(own, pa.list_(pa.bool_()))})


def extract(pages: DataFrame, url: str = "url", source: str = "html", key: str = "page_id") -> DataFrame:
    """For each page its key, URL, main ``text`` and ``n_chars``.

    Null pages are empty. Pages without a URL are compared with each other, and repeated rows are one page.
    Pages are numbered over all hosts and differenced in blocks, to which the pages on either side come as
    neighbours. So a host may have any number of pages, and the result is the same however they are dealt to
    tasks. Only hashes of lines are sorted; the texts are read again once it is known which lines stay. Where no
    neighbour tells the template apart, an article is the main text, or all lines if there is none.
    """
    rows = pages.select(F.col(key).cast("bigint").alias("page_id"), F.col(url).alias("url"), F.col(source).alias("html"))
    rows = rows.select(F.xxhash64("page_id", F.isnull("url"), "url", "html").alias("row"), "*")
    read = rows.mapInArrow(_read, "row bigint, page_id bigint, url string, lines array<string>, article array<boolean>")
    parts = [F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")).alias("host"),
             F.coalesce(F.regexp_extract("url", r"^(?:(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*)?([^?#]*)", 1), F.lit("")).alias("path")]
    prints = read.select("row", "page_id", "url", *parts, F.transform("lines", lambda x: F.xxhash64(x)).alias("prints"),
                         F.transform("lines", lambda x: F.length(x)).alias("sizes"), F.lit(0).alias("web"))
    placed = numbered(stored(prints.dropDuplicates(["row"]), "page-prints"), "web", ["host", "path", "page_id", "url", "prints"])
    block = F.floor(F.col("__node") / BLOCK_PAGES)
    beside = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: F.floor(
        (F.col("__node") + step) / BLOCK_PAGES)))
    dealt = placed.withColumn("block", F.explode(beside)).withColumn("inside", F.col("block") == block)
    differenced = dealt.groupBy("block").applyInArrow(_differenced, "row bigint, own array<boolean>")

    has_article = F.exists("article", lambda x: x)
    kept = F.filter("lines", lambda _, i: F.get("article", i) | F.coalesce(F.get("own", i), ~has_article))
    return (read.join(differenced, "row").select("page_id", "url", F.array_join(kept, "\n").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
