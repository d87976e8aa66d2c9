"""Main text of web pages, with container paths agreed on by all pages of a host.

Each page scores its containers by the text they hold and names the smallest one that
holds nearly all of it, as a path of tags and classes without numbers. Spark counts these
votes per host, and the pages are read again with their host's winning path. The winner
tells where the article is, not where it ends: titles, leads and further sections beside it
are kept, and only parts that consist mostly of links are left out there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.session import materialize

# A tag that is never closed reaches to the end of the page, as in browsers, so no character is looked at twice.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"""
    r"""<(/?)([a-zA-Z][\w:-]*+)((?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Elements whose content is not markup and never text of the page.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
#: Elements that hold blocks and have an end tag.
CONTAINERS = set(
    "html body main article section div nav header footer aside form ul ol dl table blockquote figure fieldset "
    "dialog details menu template noscript button select svg math".split()
)
#: Elements that start a new block of text.
BLOCKS = CONTAINERS | set(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption thead tbody tfoot pre hr address figcaption summary legend option head".split()
)
#: Elements that are never part of the article.
BOILERPLATE = set("nav footer aside form dialog menu template noscript button select svg math head".split())
#: Words in a class, id or role that mark such parts.
_BOILERPLATE_NAME = re.compile(
    r"(?:^|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[\s_-])(?:nav|navbar|navigation|menu|sidebar|footer|masthead|ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|"
    r"consent|notices?|alert|comments?|disqus|replies|reply|share|sharing|social|related|recommended|breadcrumbs?|subscribe|"
    r"newsletter|signup|login|popup|modal|overlay|widget|pagination|pager|toolbar|search|complementary|contentinfo)(?=$|[\s_-])"
    r"|(?:^|[\s_-])(?:site|page|top)[_-]?header(?=$|[\s_-])",
    re.I,
)
_NUMBER = re.compile(r"\d+")


@dataclass
class Container:
    """An open element: its tag, path and whether its text is boilerplate.

    ``named`` lists the containers around it that only their names mark as boilerplate.
    """

    tag: str
    path: str
    dropped: bool
    inside: tuple[int, ...]
    article: bool = False
    named: tuple[int, ...] = ()


@dataclass
class Page:
    """Blocks of text in page order, each with the containers around it."""

    paths: list[str] = field(default_factory=list)
    blocks: list[tuple[str, int, tuple[int, ...]]] = field(default_factory=list)
    headings: set[str] = field(default_factory=set)

    def share(self, path: str) -> float:
        """Share of the text that the containers with this path hold."""
        wanted = {i for i, p in enumerate(self.paths) if p == path}
        held = sum(len(text) for text, _, inside in self.blocks if wanted.intersection(inside))
        return held / max(1, sum(len(text) for text, _, _ in self.blocks))

    def text(self, path: str | None) -> str:
        """All blocks but the lists of links beside the containers with this path; all blocks for None.

        What lies beside them is judged by its outermost container as a whole, so that a
        section of text keeps its paragraphs with many links.
        """
        wanted = {i for i, p in enumerate(self.paths) if p == path}
        around = {i for _, _, inside in self.blocks if wanted.intersection(inside) for i in inside}
        if not around:
            return "\n".join(text for text, _, _ in self.blocks)
        parts: list[tuple[str, int] | None] = []
        balance: Counter[tuple[str, int]] = Counter()
        for n, (text, linked, inside) in enumerate(self.blocks):
            part = None
            if not wanted.intersection(inside):
                outermost = next((i for i in inside if i not in around), None)
                part = ("block", n) if outermost is None else ("container", outermost)
                balance[part] += len(text) - 2 * linked
            parts.append(part)
        blocks = Counter(parts)
        return "\n".join(
            text for (text, _, _), part in zip(self.blocks, parts)
            # A single heading is a title, even if it links to its own page; several are a list.
            if part is None or balance[part] > 0 or blocks[part] == 1 and text in self.headings
        )

    def best_path(self, most: float = 0.9) -> tuple[str | None, float]:
        """Path of the smallest container with ``most`` of the text outside links, and its share."""
        held = [0.0] * len(self.paths)
        total = 0.0
        for text, linked, inside in self.blocks:
            weight = max(0.0, len(text) - 2.0 * linked)
            total += weight
            for i in inside:
                held[i] += weight
        if not total:
            return None, 0.0
        enough = [i for i, weight in enumerate(held) if weight >= most * total]
        named = [i for i in enough if re.search(r"/(?:article|main)[^/]*$", self.paths[i])]
        best = max(named or enough, key=lambda i: (self.paths[i].count("/"), -i), default=None)
        return (None, 0.0) if best is None else (self.paths[best], held[best] / total)


def read_page(html: str | None) -> Page:
    """Split a page into blocks of text, without boilerplate; broken markup is fine."""
    page, html = Page(), html or ""
    stack = [Container("", "", False, ())]
    parts: list[str] = []
    at, link_depth, linked, block_dropped, headline = 0, 0, 0, False, 0
    set_aside: dict[int, list[tuple[str, int, tuple[int, ...]]]] = {}

    def flush() -> None:
        nonlocal linked, block_dropped, headline
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text and not block_dropped and not stack[-1].dropped:
                # A headline is text even if it links to its own page.
                block = (text, 0 if headline == 1 else linked, stack[-1].inside)
                if headline:
                    page.headings.add(text)
                if not stack[-1].named:
                    page.blocks.append(block)
                elif len(stack[-1].named) == 1:
                    set_aside.setdefault(stack[-1].named[0], []).append(block)
            parts.clear()
        linked, block_dropped, headline = 0, False, 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) if link_depth else 0

    while match := _TAG.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            continue
        tag = name.lower()
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*+(?:>|\\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag == "a":
            link_depth = 0 if closing else 1
        elif tag == "br":
            add(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if attributes else {}
        names = " ".join(found.get(k, "") for k in ("class", "id", "role"))
        hidden = "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", ""))
        own = tag in BOILERPLATE or bool(hidden)
        named = bool(names.strip() and _BOILERPLATE_NAME.search(names))
        top = stack[-1]
        if tag in ("html", "body", "article", "main"):
            own, named = bool(hidden), False
        elif tag == "header" and not top.article:
            own = True
        if tag not in CONTAINERS:
            block_dropped, headline = own or named, int(tag[1]) if re.fullmatch("h[1-6]", tag) else 0
        elif not attributes.endswith("/"):
            label = ".".join([tag, *sorted(_NUMBER.sub("", found.get("class", "")).split())])
            path = f"{top.path}/{label}" if tag not in ("html", "body") else f"/{tag}"
            page.paths.append(path)
            number = len(page.paths) - 1
            stack.append(
                Container(
                    tag, path, top.dropped or own, (*top.inside, number), top.article or tag in ("article", "main"),
                    (*top.named, number) if named else top.named,
                )
            )
    add(html[at:])
    flush()
    if not page.blocks and set_aside:
        # A name such as "banner-page" around the whole article says nothing about it.
        page.blocks = max(set_aside.values(), key=lambda blocks: sum(len(text) - 2 * linked for text, linked, _ in blocks))
    return page


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url", min_share: float = 0.5) -> DataFrame:
    """``pages`` with the column ``text``, the main text of every page (empty if none).

    Character references are decoded, white space within a block becomes one space and
    blocks are joined by a line feed. A host's path is used on the pages that have it and
    hold at least ``min_share`` of their text there; other pages, and those without a host,
    use their own best container. Text beside the container is kept, lists of links are not. Null or empty pages have an empty text. A column of
    ``pages`` named ``text`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"^[^:]*://([^/?#]*)", 1))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [read_page(html).best_path() for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in best], pa.string()), pa.array([s for _, s in best], pa.float64())],
                names=["host", "path", "share"],
            )

    votes = pages.select(host.alias("host"), F.col(html_col).cast("string").alias("html")).filter("host != '' and html != ''")
    winners = materialize(
        votes.mapInArrow(vote, "host string, path string, share double")
        .filter("path is not null").groupBy("host", "path").agg(F.sum("share").alias("votes"))
        .groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("host_path")),
        "host-paths",
    )

    @F.pandas_udf("string")
    def read(html, path):
        return html.combine(path, lambda h, p: _with_host_path(h, p, min_share))

    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), F.col(html_col).cast("string").alias("html"))
    keep = [F.col(f"row.`{c}`") for c in pages.columns if c.lower() != "text"]
    return rows.join(winners, "host", "left").select(*keep, read("html", "host_path").alias("text"))


def _with_host_path(html: str | None, host_path: str | None, min_share: float) -> str:
    page = read_page(html)
    if host_path is not None and page.share(host_path) >= min_share:
        return page.text(host_path)
    return page.text(page.best_path()[0])
