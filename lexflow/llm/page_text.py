"""The main text of web pages.

A page is cut into lines at its block elements, without menus, forms, adverts and other parts that their
tags or class names give away. Then each page is compared with its neighbours by path on the same host: lines
that both have, in the same order (the longest common subsequence), belong to the site. Where the page marks its
article, the marks correct this: the article keeps lines that other pages quote, and nothing around it stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from ..session import materialize, run_location
from ..tables import load
from .url_rules import url_host, url_path
from .words import use_small_batches

#: Elements that are never part of the text, with all that they hold.
DROPPED = set("nav aside form button select option dialog menu template noscript object iframe svg canvas audio video".split())
#: Elements whose content is not markup.
RAW = set("script style title textarea xmp noembed noframes".split())
#: Elements that stand inside a line.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta "
             "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Start tags that end an open paragraph.
ENDS_P = set("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
#: Elements that a start tag ends, and those that it doesn't look beyond.
ENDS = {name: (set(ended.split()), set(within.split())) for names, ended, within in (
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("option", "option", "select"), ("td th", "td th", "tr table"),
    ("tr", "tr", "table"), ("tbody thead tfoot", "tbody thead tfoot", "table")) for name in names.split()}
ENDS |= {name: ({"p"}, set("td th caption table button object template".split())) for name in ENDS_P - set(ENDS)}
IN_HEAD = set("base link meta noscript script style template title".split())
#: A class, id or role that marks what is around an article: such words alone, or with words for a box.
AROUND = re.compile(
    r"(?:(?:container|wrapper|wrap|box|block|area|section|list|\d+)[-_]+)*"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|"
    r"subscribe|sidebar|side-bar|menu|navbar|nav|navigation|breadcrumbs?|masthead|site-header|page-header|footer|"
    r"comments?|commentlist|respond|replies|disqus\w*|share|sharing|social|related|widget|pagination|toolbar|"
    r"complementary|contentinfo)"
    r"(?:[-_]+(?:ads?|banner|consent|notices?|popup|modal|sidebar|menu|nav|links|buttons?|bar|form|"
    r"container|wrapper|wrap|box|block|area|section|list|\d+))*", re.I)
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Element:
    """An element of a page and the parts of the page's text that it holds, from ``start`` up to ``end``."""

    def __init__(self, name: str, attributes: str, start: int):
        self.name, self.attributes, self.start, self.end = name, attributes, start, -1

    def is_around(self) -> bool:
        """Whether its class, id or role says that it is no part of an article."""
        return self.name not in ("html", "body", "article", "main") and any(
            AROUND.fullmatch(word) for found in _NAMES.findall(self.attributes) for word in "".join(found).split())


def read_elements(html: str) -> tuple[list[str | None], list[Element]]:
    """The text of a page in parts, with None where a line ends, and its elements in order.

    Elements without an end tag end where HTML ends them: before the next item or block, or with their parent.
    """
    parts: list[str | None] = []
    elements: list[Element] = []
    inside: list[Element] = []
    at, articles = 0, len(re.findall("</(?:article|main)", html, re.I))

    def end_from(i: int) -> None:
        for e in inside[i:]:
            e.end = len(parts)
        del inside[i:]

    def end_open(names: set[str], within: set[str]) -> None:
        for i in range(len(inside) - 1, -1, -1):
            if inside[i].name in names:
                return end_from(i)
            if inside[i].name in within:
                return

    while at < len(html):
        m = _TAG.search(html, at)
        parts.append(html[at:m.start() if m else len(html)])
        if not m:
            break
        at, closes, name = m.end(), m[1], (m[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            parts.append(None)
        elif name == "br":
            parts.append(" ")
        if closes:
            # An end tag too many must not end an article whose own end tag is still to come.
            articles -= name in ("article", "main")
            for i in range(len(inside) - 1, -1, -1):
                if inside[i].name == name:
                    end_from(i)
                    break
                if name in INLINE and inside[i].name not in INLINE or articles > 0 and inside[i].name in ("article", "main"):
                    break
            continue
        if inside and inside[-1].name == "head" and name not in IN_HEAD:
            end_from(len(inside) - 1)
        if name in ENDS:
            end_open(*ENDS[name])
            if name in ("li", "dt", "dd"):
                end_open(*ENDS["div"])
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}", re.I).search(html, at)
            at = end.start() if end else len(html)
        elif name not in VOID:
            elements.append(Element(name, m[3], len(parts)))
            inside.append(elements[-1])
    end_from(0)
    return parts, elements


def page_lines(html: str) -> tuple[list[str], list[str]]:
    """The lines inside the page's article and those elsewhere, both without dropped elements.

    What holds the page's article (the longest, if there are several) is only dropped if it is one of DROPPED
    other than a form.
    """
    parts, elements = read_elements(html)
    before = [0, *accumulate(len(p or "") for p in parts)]
    marked = [e for e in elements if e.name == "article"] or [e for e in elements if e.name == "main"]
    main = max(marked, key=lambda e: before[e.end] - before[e.start], default=None)
    place, article_end, dropped_end = bytearray(len(parts)), 0, 0  # 0: elsewhere, 1: in an article, 2: dropped
    for e in elements:
        if e.start < dropped_end:
            continue
        holds = main is not None and e.start <= main.start and main.end <= e.end
        if e.name == "head" or e.name in DROPPED and not (holds and e.name == "form") or not holds and (
                e.name == "footer" or e.name == "header" and e.start >= article_end or e.is_around()):
            dropped_end = e.end
            place[e.start:e.end] = b"\2" * (e.end - e.start)
        elif e.name in ("article", "main") and e.end > article_end:
            article_end = e.end
            place[e.start:e.end] = b"\1" * (e.end - e.start)

    lines: tuple[list[str], list[str]] = ([], [])
    held: list[str] = []
    last = 0
    for part, now in [*zip(parts, place), (None, 0)]:
        if part is None or now != last:
            line = " ".join(unescape("".join(held)).split())
            if line:
                lines[last].append(line)
            held.clear()
        last = now if now < 2 else last
        if part and now < 2:
            held.append(part)
    return lines[1], lines[0]


def shared_lines(a: list, b: list) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both."""
    where: dict[object, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        where.setdefault(b[j], []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in where.get(line, ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k:k + 1], chains[k:k + 1] = [j], [chain]
    out, chain = set(), chains[-1] if chains else None
    while chain:
        out.add(chain[0])
        chain = chain[1]
    return out


def main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``pages`` without the html but with ``text`` (lines joined by a line feed), ``n_chars`` and ``n_site_lines``.

    ``n_site_lines`` counts the page's lines that a neighbour has too, wherever they stand.
    Null or empty pages, and pages without main text, get an empty text. A page whose host has no other page
    loses no shared lines. Equal addresses are neighbours in any order. Cut-off pages are read to their end.
    """
    use_small_batches(pages.sparkSession)
    columns = [c for c in pages.columns if c not in (html_col, "text", "n_chars", "n_site_lines")]

    @F.pandas_udf("article array<string>, other array<string>")
    def read(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([page_lines(h or "") for h in html], columns=["article", "other"])

    @F.pandas_udf("article array<int>, other array<int>")
    def compare(own: pd.DataFrame, before: pd.DataFrame, after: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({part: [
            sorted(set().union(*(shared_lines(list(lines), list(near)) for near in pair if near is not None)))
            for lines, *pair in zip(own[part], before[part], after[part])] for part in ("article", "other")})

    rows = materialize(pages.select(*columns, F.monotonically_increasing_id().alias("_row"),
                                    url_host(F.col(url_col)).alias("_host"), url_path(F.col(url_col)).alias("_path"),
                                    read(F.col(html_col)).alias("_lines")))
    # Pages are compared by hashes of their lines, which are much smaller.
    hashes = F.struct(*(F.transform(f"_lines.{part}", lambda x: F.xxhash64(x)).alias(part) for part in ("article", "other")))
    placed = number_rows(rows.select("_row", "_host", "_path", hashes.alias("_own")), ["_host", "_path", "_row"], "_n").drop("_path")
    near = placed
    for step, name in ((1, "_before"), (-1, "_after")):
        near = near.join(placed.select("_host", (F.col("_n") + step).alias("_n"), F.col("_own").alias(name)), ["_n", "_host"], "left")
    path = run_location(pages.sparkSession, "page_text")
    near.select("_row", compare("_own", "_before", "_after").alias("_shared")).write.parquet(path, compression="zstd")

    own = F.filter("_lines.other", lambda x, i: ~F.array_contains("_shared.other", i))
    text = F.array_join(F.when(F.size("_lines.article") > 0, F.col("_lines.article")).otherwise(own), "\n")
    found = rows.join(pages.sparkSession.read.parquet(path), "_row")
    return found.select(*columns, text.alias("text"), F.length(text).cast("long").alias("n_chars"),
                        (F.size("_shared.article") + F.size("_shared.other")).cast("long").alias("n_site_lines"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its address, main text and the text's length."""
    return main_text(load(spark, data_dir, "pages").select("page_id", "url", "html"))
