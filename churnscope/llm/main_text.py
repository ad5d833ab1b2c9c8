"""Main text of web pages by wrapper induction.

Pages of one host are cut from the same template.  All pages of a host are dealt
into small groups, whose element trees are aligned by simple tree matching: nodes
that read the same on several pages are template, nodes that vary are content
slots.  What the groups find is added up per host.  Every page then gives its
blocks of text in order, without the host's template texts and without elements
whose name or class says that they are page furniture.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.texts import read_texts
from churnscope.session import stored_copy

#: Pages of a host that are aligned with each other.
GROUP_PAGES = 8

#: Pages that must agree on a template text, or all where there are fewer, and
#: their least share of the host's pages.  A host may mix several templates, so not
#: every page has each text.
AGREEING_PAGES, AGREEING_SHARE = 3, 0.05

#: Most hosts whose sizes or templates are broadcast; more are joined by a shuffle.
BROADCAST_HOSTS = 100_000

#: Levels of the element trees; what is nested deeper is aligned as if it stood on the last one.
DEPTH = 100

#: Elements that start and end a block of text; all others are inline.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end an open one of the same row.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
VOID = frozenset({"hr"})

#: Elements and class or id words of page furniture.
FURNITURE = frozenset({"nav", "menu", "aside", "footer", "form", "dialog"})
FURNITURE_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|side-?bar|comments?|replies|cookies?|consent|notices?|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|masthead|share|social|related|newsletter|subscribe|popup|modal)(?:$|[\s_-])"
)
#: Elements that hold an article's content whatever their names say.
CONTENT = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote dl dt dd table thead tbody tfoot tr td th figure figcaption caption".split())
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
MARKUP = re.compile(
    r"""(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|button|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*)>|<[!?][^>]*>"""
)


class Block(NamedTuple):
    """A block's text, its element path, and whether it lies in page furniture
    or inside an article."""

    text: str
    path: tuple[str, ...]
    furniture: bool
    article: bool


def blocks(page: str) -> Iterator[Block]:
    """The blocks of a page in order, blank ones left out."""
    open_, names_open, parts, last = [("", (), False, False)], Counter(), [], 0

    def block() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield Block(text, *open_[-1][1:])

    for tag in MARKUP.finditer(page):
        parts.append(page[last : tag.start()])
        last = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        yield from block()
        if tag[2]:
            closed = names_open[name] > 0
            while closed:
                ended = open_.pop()[0]
                names_open[ended] -= 1
                closed = ended != name
        elif name not in VOID:
            if open_[-1][0] in CLOSES.get(name, ()):
                names_open[open_.pop()[0]] -= 1
            _, path, furniture, article = open_[-1]
            names = " ".join(filter(None, (part for found in NAMES.findall(tag[4]) for part in found))) if tag[4] else ""
            article = article or name in ("article", "main")
            furniture = furniture or name in FURNITURE or name == "header" and not article
            named = names and name not in ("body", "html", "article", "main") and not (article and name in CONTENT)
            furniture = furniture or bool(named and FURNITURE_NAMES.search(names))
            names_open[name] += 1
            open_.append((name, (*path, f"{name}.{names}") if len(path) < DEPTH else path, furniture, article))
    parts.append(page[last:])
    yield from block()


class Node(NamedTuple):
    texts: set[str]
    children: dict[str, "Node"]


def tree(page: str) -> Node:
    """The element tree over a page's blocks; siblings with the same label are
    one node, so that lists of any length align."""
    root = Node(set(), {})
    for block in blocks(page):
        node = root
        for label in block.path:
            node = node.children.setdefault(label, Node(set(), {}))
        node.texts.add(block.text)
    return root


def align(left: Node, right: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most nodes that can be paired in order, with
    equal labels and paired parents, and those pairs.

    A node has one possible partner among the siblings opposite, so the best
    pairing is the heaviest chain of partners in rising order.
    """
    place = {label: k for k, label in enumerate(right.children, 1)}
    heaviest, ends = np.zeros(len(place) + 1, dtype=np.int64), {}
    for label, node in left.children.items():
        if k := place.get(label):
            size, pairs = align(node, right.children[label])
            before = int(heaviest[:k].argmax())
            heaviest[k], ends[k] = heaviest[before] + size, (before, pairs)
    k, found = int(heaviest.argmax()), [(left, right)]
    size = int(heaviest[k]) + 1
    while k:
        k, pairs = ends[k]
        found += pairs
    return size, found


def agreeing_pages(pages: list[str]) -> dict[str, int]:
    """Texts that read the same at the same place on several pages, and on how
    many.

    Two pages with most of their text in common are copies rather than cut from
    one template, so they tell nothing about it.
    """
    trees = [tree(page) for page in pages]
    lengths = [Counter() for _ in pages]
    for length, page in zip(lengths, pages):
        for block in blocks(page):
            length[block.text] += len(block.text)
    agreeing = defaultdict(set)
    for i, j in combinations(range(len(pages)), 2):
        same = {text for a, b in align(trees[i], trees[j])[1] for text in a.texts & b.texts}
        if all(2 * sum(lengths[k][text] for text in same) < lengths[k].total() for k in (i, j)):
            for text in same:
                agreeing[text] |= {i, j}
    return {text: len(where) for text, where in agreeing.items()}


def template_texts(pages: list[str]) -> list[str]:
    """The template texts of a host with just these pages."""
    return sorted(text for text, n in agreeing_pages(pages).items() if n >= min(AGREEING_PAGES, len(pages)))


def main_text(page: str | None, template: set[str]) -> str:
    """The blocks outside page furniture, one per line.  Template texts are
    left out unless an article or main element encloses them."""
    return "\n".join(b.text for b in blocks(page or "") if not b.furniture and (b.article or b.text not in template))


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def _aligned(rows: pd.DataFrame) -> pd.DataFrame:
    found = agreeing_pages(rows["html"].drop_duplicates().tolist())
    return pd.DataFrame({"host": rows["host"].tolist()[:1] * len(found), "text": list(found), "agreeing": list(found.values())}, dtype=object)


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, for hosts that have template texts.

    Every page takes part; copies of a page fall into one group and count once.
    """
    hosted = pages.select(_host(F.col("url")).alias("host"), "html", F.xxhash64("html").alias("drawn")).where("host != '' and html is not null")
    hosts = stored_copy(hosted.groupBy("host").agg(F.approx_count_distinct("drawn").alias("n_pages")).where("n_pages > 1"), "hosts")
    sized = _broadcast_hosts(hosts)
    group = F.pmod("drawn", F.ceil(F.col("n_pages") / GROUP_PAGES)).alias("group")
    found = hosted.join(sized, "host").select("host", "html", group).groupBy("host", "group").applyInPandas(_aligned, "host string, text string, agreeing long")
    least = F.greatest(F.least(F.lit(AGREEING_PAGES), "n_pages"), AGREEING_SHARE * F.col("n_pages"))
    texts = found.groupBy("host", "text").agg(F.sum("agreeing").alias("agreeing")).join(sized, "host").where(F.col("agreeing") >= least)
    return texts.groupBy("host").agg(F.collect_list("text").alias("template"))


def _broadcast_hosts(hosts: DataFrame) -> DataFrame:
    return F.broadcast(hosts) if hosts.count() <= BROADCAST_HOSTS else hosts


def _extract(pages: pd.Series, templates: pd.Series) -> pd.Series:
    return pd.Series([main_text(page, set() if template is None else set(template)) for page, template in zip(pages, templates)], dtype=object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row.

    Null and blank pages have an empty text; pages without a host are read
    without a template; repeated rows are extracted each.
    """
    templates = _broadcast_hosts(stored_copy(host_templates(pages), "templates"))
    rows = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))
    return rows.join(templates, "host", "left").select("page_id", "url", F.pandas_udf(_extract, "string")("html", "template").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(read_texts(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
