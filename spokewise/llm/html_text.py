"""Main text of web pages, from the containers that a host's pages agree on.

Pages of a host share a template.  Each page scores its containers by the
text they hold outside links and votes for the best one, named by its path of
tags and classes with numbers generalised.  Spark counts the votes of each
host, and every page is read again with its host's winning path, so a page
with little text or a long sidebar is cut like its neighbours.  A page
without that container falls back on its own best one.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments are left out wherever they stand.

Odd input: a null or empty page has an empty text; a null URL counts as a host
of its own; broken markup is read as far as it goes; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.joins import join_small
from spokewise.session import join_path, work_dir

#: Elements that can hold an article; their paths are voted on.
CONTAINERS = frozenset("body article main section div td center".split())
#: Elements whose content is never part of the article.
SKIPPED = frozenset("""head script style noscript template nav footer aside form button select textarea
svg iframe object canvas dialog menu""".split())
#: Elements within a block; all others end the block before them.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label
mark q s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements without text of their own, which do not end a block.
UNSEEN = frozenset("script style template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements of a head; any other ends it.
HEAD = frozenset("head title meta link base style script noscript template".split())
#: Parts of names that tell what an element has or lacks, such as has-sidebar or ad-free.
ABOUT = frozenset("has have is no non not with without free enabled disabled off on".split())
#: Words in classes, ids and roles of what surrounds an article.
AROUND = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices popup
promo promoted promotion related reply replies respond share sharing sidebar social sponsor sponsored
subscribe""".split())


def surrounds(names: list[str], whole: bool = False) -> bool:
    """Whether classes, ids or roles name something around an article: as a
    whole, or by one of their words if these say nothing else about it."""
    parts = ([name] if whole else re.findall(r"[a-z]+", name) for name in names)
    return any(not AROUND.isdisjoint(p) and ABOUT.isdisjoint(p) for p in parts)


class Blocks(HTMLParser):
    """Collects the text blocks of a page as (path of containers, text, characters in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[tuple[str, ...], str, int]] = []
        self._open: list[tuple[str, str | None]] = []  # element, its name in the path
        self._path: tuple[str, ...] = ()
        self._skipping = 0  # depth in _open at which the skipped element stands
        self._maybe = False  # whether an article within the skipped element is read all the same
        self._aside: list[str] = []  # open inline elements from a skipped one on
        self._text: list[str] = []
        self._linked, self._in_link = 0, False

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.found.append((self._path, text, self._linked))
            self._text, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
        if tag in INLINE:
            if tag not in VOID and (self._aside or surrounds(names, whole=True)):
                self._aside.append(tag)
            self._in_link = tag == "a" or self._in_link
            if tag == "br" and not self._skipping and not self._aside:
                self._text.append(" ")
            return
        if tag not in UNSEEN:
            self._end_block()
            self._aside.clear()
        if tag in VOID:
            return
        if self._open and self._open[-1][0] == "head" and tag not in HEAD:
            self.handle_endtag("head")
        article = tag in ("article", "main")
        if article and self._maybe and not surrounds(names, whole=True):
            self._skipping, self._maybe = 0, False
        in_article = any(t in ("article", "main") for t, _ in self._open)
        if not self._skipping and (tag in SKIPPED or tag == "header" and not in_article
                                   or surrounds(names, whole=article) and tag != "body"
                                   or any(k == "hidden" for k, _ in attrs)):
            self._open.append((tag, None))
            self._skipping = len(self._open)
            self._maybe = tag == "form" or tag not in SKIPPED and not surrounds(names, whole=True)
        elif self._skipping or tag not in CONTAINERS:
            if tag not in ("p", "li", "dt", "dd", "tr", "option"):  # these may stay open
                self._open.append((tag, None))
        else:
            kind = dict(attrs).get("class") or ""
            name = ".".join([tag, *sorted(re.sub(r"\d+", "#", kind).split())])
            self._open.append((tag, name))
            self._path += (name,)

    def handle_endtag(self, tag):
        if tag in INLINE:
            self._in_link = self._in_link and tag != "a"
            if tag in self._aside:
                del self._aside[len(self._aside) - 1 - self._aside[::-1].index(tag):]
            return
        if tag not in UNSEEN:
            self._end_block()
            self._aside.clear()
        at = next((k for k in range(len(self._open) - 1, -1, -1) if self._open[k][0] == tag), None)
        if at is not None and (at + 1 >= self._skipping):
            closed = sum(name is not None for _, name in self._open[at:])
            self._path = self._path[:len(self._path) - closed]
            del self._open[at:]
            if len(self._open) < self._skipping:
                self._skipping, self._maybe = 0, False

    def handle_data(self, data):
        if not self._skipping and not self._aside:
            self._text.append(data)
            if self._in_link:
                self._linked += len(data)

    def close(self):
        super().close()
        self._end_block()
        return self.found


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    parser = Blocks()
    parser.feed(html or "")
    return parser.close()


def best_container(found: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, int]:
    """(path, score) of the container with the most text outside links.

    Text counts in full for its own container and for an ``article`` or
    ``main`` around it, and less for each other level further out.
    """
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    for path, text, linked in found:
        share = float(max(0, len(text) - 2 * linked))
        for depth in range(len(path), 0, -1):
            strong = path[depth - 1].split(".")[0] in ("article", "main")
            scores[path[:depth]] += 1.5 * max(0, len(text) - 2 * linked) if strong else share
            share *= 0.8
    if not scores:
        return "", 0
    path = max(scores, key=lambda p: (scores[p], p))
    return ">".join(path), int(scores[path])


def text_under(found: list[tuple[tuple[str, ...], str, int]], winner: str | None) -> str:
    """The blocks within the container ``winner``, or else in the page's own best one."""
    for path in (winner, best_container(found)[0]):
        parts = tuple((path or "").split(">"))
        if kept := [text for at, text, _ in found if at[:len(parts)] == parts]:
            return "\n".join(kept)
    return "\n".join(text for _, text, _ in found)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text``: the article of each page, a line per block."""
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"://([^/?#]*)", 1), F.lit("")))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         F.col(html_col).alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], int] = defaultdict(int)
            for at, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                path, score = best_container(blocks(html))
                votes[at, path] += score > 0
            yield pa.record_batch([pa.array([k[0] for k in votes], pa.string()),
                                   pa.array([k[1] for k in votes], pa.string()),
                                   pa.array(votes.values(), pa.int64())], names=["host", "path", "votes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_under(blocks(html), winner) for html, winner in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    winners = (pages.select("host", "html").mapInArrow(vote, "host string, path string, votes long")
               .groupBy("host", "path").agg(F.sum("votes").alias("votes")).where("votes > 0")
               .groupBy("host").agg(F.max(F.struct("votes", "path")).alias("best"))
               .select("host", F.col("best.path").alias("winner")))
    # A row per host: where hosts are few they go to the pages, which then stay where they are.
    path = join_path(work_dir(pages.sparkSession, "page-hosts"), "winners")
    winners.write.parquet(path)
    winners = pages.sparkSession.read.schema("host string, winner string").parquet(path)
    kinds = dict(pages.dtypes)
    return (join_small(pages, winners, "host", "left").select("page_id", "url", "html", "winner")
            .mapInArrow(read, f"page_id {kinds['page_id']}, url string, text string"))
