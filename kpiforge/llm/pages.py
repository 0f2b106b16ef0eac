"""Main text of web pages: markup gives the article, repetition over each host gives its boilerplate.

Menus, adverts and notices recur on a host's pages; articles don't.  The words outside articles are
taken in runs of eight, by their hashes.  Runs that distinct pages of a host share, however many pages it has,
are boilerplate, and blocks that they cover are dropped.  Paragraphs inside an article element are never
dropped for being repeated, since pages may quote or copy one another.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.frequency import count_items, map_of, on_map
from kpiforge.llm.storage import written
from kpiforge.llm.textbytes import Hasher, mix, slices, words as words_of

#: Words that distinct pages must share in a row.
SHARED_WORDS = 8

#: Elements whose content is never text of the page.
HIDDEN = set("noscript template iframe svg select textarea button object canvas title".split())
#: Elements that hold something else than the main text.
ASIDE = set("nav footer aside form menu dialog".split())
#: Elements that start a new block of text.
BLOCKS = set("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark an element as something else than the main text.
CUES = """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related respond share
sharing sidebar social sponsored subscribe toolbar widget"""
CUE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"(?:[^"]*\s)?|'(?:[^']*\s)?|)(?:%s)(?=["'\s/]|\Z)"""
                 % "|".join(CUES.split()), re.I)
#: Scripts and styles go as far as their end tag or the page, whatever they hold.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
                 r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)>|<[!?][^>]*>", re.I | re.S)

PAGE = "page_id bigint, url string, host bigint, page bigint, source bigint, texts array<string>, kinds array<int>"
#: Blocks hold single spaces only.
SPACE = np.arange(256) == ord(" ")
#: Text of an article, other text in question, and text known to be no main text.
ARTICLE, LOOSE, OTHER = 0, 1, 2


def own_ends(tags: list[re.Match]) -> dict[int, int]:
    """The end tag of each start tag that has one, both by their place in ``tags``."""
    found: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for i, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if not name or name in VOID:
            continue
        if not tag[2]:
            if not tag[4].endswith("/"):
                opened.setdefault(name, []).append(i)
        elif opened.get(name):
            start = opened[name].pop()
            found[start] = i
            if name in HIDDEN:
                # What is left open in there is not closed by a later tag.
                for starts in opened.values():
                    while starts and starts[-1] > start:
                        starts.pop()
    return found


def blocks(html: str) -> list[tuple[str, int]]:
    """The page's blocks of text in order, white space made single spaces, each with its kind."""
    found: list[tuple[str, int]] = []
    words: list[str] = []
    inside = 0                # depth of article and main elements
    aside = 0                 # end tag of the element that is left out
    hidden = -1               # end tag of the element that has no text of the page
    at = 0

    def close() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            found.append((text, OTHER if aside else ARTICLE if inside else LOOSE))
        words.clear()

    tags = list(TAG.finditer(html))
    end_of = own_ends(tags)
    articles = [i for i, tag in enumerate(tags) if not tag[2] and (tag[3] or "").lower() in ("article", "main")]
    for i, tag in enumerate(tags):
        if i > hidden:
            words.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if i <= hidden and i != aside or not name:
            continue
        ends = bool(tag[2])
        if name in HIDDEN:
            hidden = max(hidden, end_of.get(i, -1))
        elif name in BLOCKS:
            close()
        elif name == "br":
            words.append(" ")
        if aside:
            if i == aside:
                close()
                aside = 0
        # An element that is never closed can't say where the rest of the page begins.
        elif i in end_of and name not in ("html", "body", "main") and (
                name in ASIDE or name == "header" and not inside or CUE.search(tag[4])) and (
                # What holds an article is a frame around the main text, whatever it is called.
                bisect(articles, i) == bisect(articles, end_of[i])):
            close()
            aside = end_of[i]
        elif name in ("article", "main"):
            inside = max(0, inside + (-1 if ends else 1))
    words.append(html[at:])
    close()
    return found


def main_part(page: list[tuple[str, int]]) -> str:
    """What tells a page from others: its article, or all its text if the article is the smaller part of it."""
    article = "\n".join(text for text, kind in page if kind == ARTICLE)
    whole = "\n".join(text for text, kind in page if kind != OTHER)
    return article if 2 * len(article) >= len(whole) else whole


def split_pages(pages: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(html.as_py() or "") for html in batch.column("html")]
            source = [blake2b(main_part(page).encode(), digest_size=8).digest() for page in found]
            yield pa.record_batch({
                **{name: batch.column(name) for name in ("page_id", "url", "host", "page")},
                "source": pa.array(np.frombuffer(b"".join(source), np.int64)),
                "texts": pa.array([[text for text, _ in page] for page in found], pa.list_(pa.string())),
                "kinds": pa.array([[kind for _, kind in page] for page in found], pa.list_(pa.int32()))})

    return pages.select("page_id", "url", "host", "page", "html").mapInArrow(split, PAGE)


def runs(data: np.ndarray, offsets: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and number of the first word of every run of ``shared`` words."""
    starts, ends, rows = words_of(data, offsets, SPACE)
    first = np.flatnonzero(rows[:max(0, len(rows) - shared + 1)] == rows[shared - 1:])
    return (Hasher(data).of(starts[first], ends[first + shared - 1]), rows[first],
            first - np.searchsorted(rows, rows[first]))


def shared_runs(found: DataFrame, shared: int) -> DataFrame:
    """For each page with text in question, by its hash, the first words of all runs that distinct pages of its host share.

    Every page can tell boilerplate, also one that holds the same words in a menu or footer and has no text in question.
    """
    outside = found.select("host", "page", "source", F.array_contains("kinds", LOOSE).cast("int").alias("asks"), F.array_join(
        F.filter("texts", lambda _, i: F.get("kinds", i) != ARTICLE), " ").alias("text"))
    asking = outside.filter("asks = 1")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                yield pa.record_batch({"run": runs(data, offsets, shared)[0].view(np.int64)})

    # Runs that no page asks about are left out before anything is counted or sent.
    context = found.sparkSession.sparkContext
    wanted = context.broadcast(map_of(asking.select("text").mapInArrow(hashes, "run bigint"), "run"))

    def asked_about(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        run = runs(data, offsets, shared)[0]
        return run[on_map(wanted.value, run.view(np.int64))]

    total = asking.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    held = context.broadcast(count_items(outside, asked_about, total // 6))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch, "text"):
                run, row, at = runs(data, offsets, shared)
                take = np.flatnonzero(held.value.frequency(run))
                column = lambda name: part.column(name).to_numpy()[row[take]]
                yield pa.record_batch({"run": mix(run[take] ^ column("host").view(np.uint64)).view(np.int64),
                                       "page": column("page"), "source": column("source"), "asks": column("asks"),
                                       "at": at[take].astype(np.int32)})

    places = outside.mapInArrow(find, "run bigint, page bigint, source bigint, asks int, at int")
    repeated = written(places.groupBy("run").agg(F.min("source").alias("least"), F.max("source").alias("most"))
                       .filter("least != most").select("run"), "shared-runs")
    return places.filter("asks = 1").join(repeated, "run").groupBy("page").agg(F.collect_set("at").alias("starts"))


def main_text(page: list[tuple[str, int]], starts: list[int], shared: int) -> str:
    """The page's text without blocks that the runs from ``starts`` on cover by half or more."""
    ends = np.cumsum([0] + [0 if kind == ARTICLE else text.count(" ") + 1 for text, kind in page])
    change = np.zeros(ends[-1] + 1, np.int64)
    first = np.array(starts, np.int64)
    change[first] += 1
    change[first + shared] -= 1
    covered = np.concatenate(([0], np.cumsum(np.cumsum(change) > 0)))[ends]
    return "\n\n".join(text for (text, kind), size, part in zip(page, np.diff(ends), np.diff(covered))
                       if kind == ARTICLE or kind == LOOSE and 2 * part < size)


def extract_text(pages: DataFrame, shared: int = SHARED_WORDS) -> DataFrame:
    """page_id, url and main text of every row of ``pages`` (page_id, url, html).

    Blocks are joined by an empty line.  A page without main text, or with null html, has the empty
    text.  Pages without a host in their url count as one host; repeated rows each give a row.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    found = written(split_pages(pages.select(
        F.col("page_id").cast("long"), "url", "html", F.xxhash64(host).alias("host"),
        F.xxhash64(host, "html").alias("page"))), "page-blocks")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(list(zip(texts, kinds)), starts or [], shared) for texts, kinds, starts in zip(
                *(batch.column(name).to_pylist() for name in ("texts", "kinds", "starts")))]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string())})

    return (found.join(written(shared_runs(found, shared), "page-runs"), "page", "left")
            .select("page_id", "url", "texts", "kinds", "starts").mapInArrow(choose, "page_id bigint, url string, text string"))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
