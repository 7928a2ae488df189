"""Main text of web pages, separated from boilerplate by a minimum cut.

A page is read into blocks of text.  A classifier's cost for calling a block content or
boilerplate becomes a capacity to either terminal; neighbours in the page and in the
element tree are tied by smoothness edges.  The minimum cut gives the labelling with the
least total cost, so a two-word paragraph stays with the article around it.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm.common import read
from duesbook.llm.logistic import Logistic, fit_logistic

MAX_TRAINING_PAGES = 1_000

# Elements that end the text before and after them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section
summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is never text of the page.
UNREAD = frozenset("script style noscript template svg math iframe object select textarea button title head".split())
IN_HEAD = frozenset("base basefont bgsound link meta".split())  # besides those in RAW
IN_SELECT = frozenset("option hr".split())
RAW = frozenset("script style noscript template iframe textarea title svg math".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog header".split())
BOILERPLATE_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?<!\bhas-)(?<!\bno-)(?<!\bwith-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|replies|respond|sidebar|side|widget|menu|nav\w*|breadcrumbs?|footer|header|masthead|related|"
    r"recommended|share|social|login|search|copyright|toolbar|pagination|skip)(?=$|[\s_-])")
# Names of places with prose, even articles, that is not the page's own.
OTHER_PROSE = re.compile(
    r"(?i)(?:^|[\s_-])(?<!\bhas-)(?<!\bno-)(?<!\bwith-)(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|replies|respond|"
    r"related|recommended)(?=$|[\s_-])")
HOLDS_TEXT = frozenset(("article", "main"))

# A quote opens a value only right after the equals sign; elsewhere it is a sign like any other.
TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++)?)*+)>""")
TAG_START = re.compile(r"</?[A-Za-z]")
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")

HINT = 4.0  # weight of what the elements around a block say
NAMED = 0.7  # part of it that a class name or id has: sure signs of content outweigh it
SAME_PARENT, OTHER_PARENT = 1.5, 0.25


@dataclass
class Block:
    text: str
    parent: int  # number of the element that holds it
    hint: float  # 1 inside an article, -1 inside boilerplate, -NAMED if only a name says so, 0 if neither
    heading: bool
    linked: int  # characters inside links


def _with_end(html: str, name: str) -> set[int]:
    """Where elements of this name start that have an end tag of their own; of these only objects nest."""
    found, opened = set(), []
    for tag in re.compile(rf"<(/?){name}[\s/>]", re.I).finditer(html):
        if not tag[1]:
            if name != "object":
                opened.clear()
            opened.append(tag.start())
        elif opened:
            found.add(opened.pop())
    return found


def read_blocks(html: str) -> list[Block]:
    """Blocks in page order, entities decoded, each run of white space one space."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, float]] = [("", 0, 0)]  # element, its number, its hint
    pieces: list[str] = []
    leaf, links, linked, elements = "", 0, 0, 0
    unread, ends = "", True  # the open element that is not read, and whether its end tag is there
    with_end: dict[str, set[int]] = {}

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, stack[-1][1], stack[-1][2], leaf[:1] == "h" and leaf[1:].isdigit(), linked))
        pieces.clear()
        linked = 0

    at, end = 0, len(html)
    while at < end:
        sign = html.find("<", at)
        piece = html[at:sign if sign >= 0 else end]
        if unread == "head" and piece.strip():  # text ends a head
            unread = ""
        if piece and not unread:
            pieces.append(piece)
            linked += len(piece) if links else 0
        if sign < 0:
            break
        if html.startswith("<!--", sign):
            close = html.find("-->", sign + 4)
            at = close + 3 if close >= 0 else end
            continue
        tag = TAG.match(html, sign)
        if not tag:
            if TAG_START.match(html, sign):  # a tag that never ends takes the rest of the page with it
                break
            declared = html[sign + 1:sign + 2] in ("!", "?", "/")
            close = html.find(">", sign) if declared else -1
            if not declared and not unread:
                pieces.append("<")
            at = close + 1 if close >= 0 else end if declared else sign + 1
            continue
        closing, name, at = tag[1] == "/", tag[2].lower(), tag.end()
        if name in RAW and not closing:
            close = re.compile(rf"</{re.escape(name)}[\s/>]", re.I).search(html, at)
            at = close.start() if close else end
            continue
        if name in RAW:
            continue
        if name in UNREAD:
            if closing:
                unread = "" if name == unread else unread
            elif not unread or unread == "head" or not ends:
                if name not in with_end:
                    with_end[name] = _with_end(html, name)
                unread, ends = name, name == "head" or sign in with_end[name]
            continue
        if (name == "body" or unread == "head" and name not in IN_HEAD
                or not ends and name in BLOCKS and not (unread == "select" and name in IN_SELECT)):
            unread, ends = "", True
        if name == "a":
            links = 0 if closing else 1
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            finish()
            leaf = "" if closing else name
            if name in ("p", "hr") or leaf[:1] == "h" and leaf[1:].isdigit():
                continue
            if closing:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == name:
                        del stack[depth:]
                        break
            else:
                elements += 1
                stack.append((name, elements, _hint(name, tag[3], stack)))
    finish()
    return blocks


def _hint(name: str, attributes: str, stack: list[tuple[str, int, float]]) -> float:
    above = stack[-1][2]
    named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
    if above == -1 or name in BOILERPLATE and not (name == "header" and above > 0):  # an article's own header holds its title
        return -1
    if name in HOLDS_TEXT:  # whatever the wrappers around it are called
        return 1
    if named and name not in ("html", "body") and BOILERPLATE_NAMES.search(named):
        return -1 if OTHER_PROSE.search(named) else -NAMED
    return above


def block_features(block: Block) -> list[float]:
    text = block.text
    ends = text[-1] in ".!?:;\"'”»…"
    return [min(block.linked / len(text), 1.0), min(np.log(len(text)), 7.0), float(ends), float(block.heading),
            (text.count(",") + text.count(".")) / len(text), float("©" in text)]


N_FEATURES = 6


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels with the least total cost.

    A node is True (content) unless that costs more than it saves: ``costs[i]`` is lost when
    node i is False if positive, when it is True if negative, and each edge's weight when its
    ends differ.  Maximum flow in levels (Dinic); the True side is what the source still reaches.
    """
    n = len(costs)
    source, sink = n, n + 1
    ends: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, forth: float, back: float) -> None:
        out[a].append(len(ends))
        out[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((forth, back))

    for i, c in enumerate(costs):
        if c > 0:
            connect(source, i, c, 0.0)
        elif c < 0:
            connect(i, sink, -c, 0.0)
    for a, b, w in edges:
        connect(a, b, w, w)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-12 and level[ends[e]] < 0:
                    level[ends[e]] = level[a] + 1
                    queue.append(ends[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        a = source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                first = next(i for i, e in enumerate(path) if room[e] <= 1e-12)
                a = ends[path[first] ^ 1]
                del path[first:]
            elif tried[a] < len(out[a]):
                e = out[a][tried[a]]
                if room[e] > 1e-12 and level[ends[e]] == level[a] + 1:
                    path.append(e)
                    a = ends[e]
                else:
                    tried[a] += 1
            elif path:
                a = ends[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(html: str | None, model: Logistic) -> str:
    """The article's blocks joined by empty lines; empty for null and for pages without text."""
    blocks = read_blocks(html or "")
    if not blocks:
        return ""
    p = np.clip(model.probability(np.array([block_features(b) for b in blocks])), 0.05, 0.95)
    costs = (np.log(p / (1 - p)) + HINT * np.array([b.hint for b in blocks])).tolist()
    edges, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            edges.append((i - 1, i, SAME_PARENT if blocks[i - 1].parent == b.parent else OTHER_PARENT))
        if last.get(b.parent, i - 1) != i - 1:
            edges.append((last[b.parent], i, SAME_PARENT))
        last[b.parent] = i
    return "\n\n".join(b.text for b, keep in zip(blocks, minimum_cut(costs, edges)) if keep)


def fit(pages: DataFrame, key: str = "url", max_pages: int = MAX_TRAINING_PAGES) -> Logistic:
    """Learn what content looks like from blocks that the page's own elements give away."""
    fields = "x array<double>, hint double"

    def known(batches):
        for batch in batches:
            blocks = [b for h in batch["html"] for b in read_blocks(h or "") if b.hint]
            yield pd.DataFrame({"x": [block_features(b) for b in blocks], "hint": [b.hint for b in blocks]})

    # The pages with the smallest key hashes; only hashes are sorted, never pages.
    rank = F.xxhash64(F.col(key))
    last = pages.select(rank.alias("rank")).orderBy("rank").limit(max_pages).agg(F.max("rank")).first()[0]
    chosen = pages.where(rank <= F.lit(last).cast("long")).select("html").limit(max_pages)
    rows = chosen.mapInPandas(known, fields).toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, N_FEATURES)
    return fit_logistic(x, (rows["hint"] > 0).to_numpy(dtype=float))


def extract_text(pages: DataFrame, **settings) -> DataFrame:
    """Each page as struct ``page`` with its main ``text``."""
    model = fit(pages, **settings)

    @F.pandas_udf("string")
    def text(pages_html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, model) for h in pages_html], dtype=object)

    return pages.select(F.struct(*pages.columns).alias("page"), text("html").alias("text"))


def page_texts(spark: SparkSession, data_root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(read(spark, data_root, "pages")).select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
