"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read into blocks of text with their path of elements. A classifier on words, links and
element names says how much each block looks like content; that difference ties the block to one
of two terminals. Neighbouring blocks are tied to each other, more tightly the more of their path
they share. The cheapest cut that parts the terminals labels all blocks at once, so a short line
amid an article stays with it and a long sentence in a footer goes with the footer.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.batches import slices
from eventide.session import ship_package
from eventide.sources.tables import load

#: Elements whose text is no page text at all.
SILENT = {"script", "style", "noscript", "template", "head", "title", "iframe", "object", "svg", "canvas", "annotation", "annotation-xml", "select", "textarea", "button"}
#: Elements that never have an end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a block; all others begin and end blocks.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          # formulas
          "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "msup", "msub", "msubsup", "mfrac", "msqrt", "mroot", "mover", "munder",
          "munderover", "mstyle", "mspace", "mpadded", "mphantom", "menclose", "mfenced", "mtable", "mtr", "mtd",
          "annotation", "annotation-xml"}
#: What may stand in a page's head; any other start tag ends it.
HEAD_ONLY = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Start tags that end an open element of the same kind first.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
                  "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}

#: How strongly element names speak for content (positive) or boilerplate, in log odds.
ELEMENT_WEIGHT = {"article": 4.0, "main": 3.0, "h1": 2.0, "h2": 1.0, "h3": 1.0, "nav": -8.0, "aside": -7.0, "footer": -8.0, "header": -5.0, "form": -7.0, "menu": -8.0, "dialog": -7.0}
#: The same for words in class, id and role attributes.
NAME_WEIGHT = {
    "article": 3.0, "body": 1.0, "content": 2.0, "entry": 2.0, "main": 2.0, "post": 2.0, "story": 2.0, "text": 1.0,
    "ad": -8.0, "ads": -8.0, "advert": -8.0, "advertisement": -8.0, "banner": -7.0, "breadcrumb": -7.0, "breadcrumbs": -7.0, "comment": -9.0,
    "comments": -9.0, "consent": -8.0, "contentinfo": -7.0, "cookie": -8.0, "cookies": -8.0, "copyright": -6.0, "discussion": -7.0, "disqus": -9.0,
    "footer": -8.0, "form": -6.0, "header": -4.0, "legal": -6.0, "login": -7.0, "menu": -8.0, "modal": -7.0, "nav": -8.0, "navbar": -8.0,
    "navigation": -8.0, "newsletter": -7.0, "notice": -7.0, "notification": -7.0, "pagination": -7.0, "popup": -7.0, "promo": -7.0, "promoted": -7.0,
    "related": -6.0, "replies": -8.0, "reply": -8.0, "respond": -8.0, "search": -7.0, "share": -7.0, "sharing": -7.0, "sidebar": -8.0, "signup": -7.0,
    "social": -7.0, "sponsor": -8.0, "sponsored": -8.0, "subscribe": -7.0, "tags": -5.0, "toolbar": -7.0, "widget": -6.0,
}

TOKEN = regex.compile(r"""<!--.*?-->|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", regex.S)
NAMES = regex.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", regex.I)
#: A class such as has-comments or no-sidebar tells what is around, not what an element is.
ABOUT_OTHERS = regex.compile(r"(?<![^\s])(?:has|have|with|without|no|show|hide|enable|disable)[-_][^\s]+", regex.I)
NAME_WORDS = regex.compile(r"[a-z]+|[A-Z][a-z]*")
HIDDEN = regex.compile(r"""(?:^|\s)(?:hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", regex.I)


#: Where the elements end whose text holds no tags.
RAW_END = {tag: regex.compile(rf"</{tag}\b[^>]*>?", regex.I) for tag in ("script", "style", "textarea", "title")}


class Element(NamedTuple):
    tag: str
    silent: bool
    number: int


class Block(NamedTuple):
    text: str
    linked: int
    path: tuple[int, ...]
    weight: float


def blocks(html: str) -> list[Block]:
    """Text blocks in page order, white space made single, with the elements around each.

    An element that looks like boilerplate but holds most of the page's text, and an article or a main
    heading, is a wrapper around the page; its looks don't count. Nor do those of a form around most text.
    """
    out: list[Block] = []
    open_: list[Element] = [Element("", False, 0)]
    looks = [0.0]  # log odds by element
    wraps: set[int] = set()  # elements that hold an article or a main heading
    forms: set[int] = set()
    parts: list[str] = []
    links = linked = count = 0

    def finish() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                around = [e for e in open_ if e.tag not in INLINE]
                out.append(Block(text, linked, tuple(e.number for e in around), 0.0))
            parts.clear()
        linked = 0

    def close(tag: str, within: Iterable[str] = ()) -> None:
        """Ends the innermost open element of this name, and what is open inside it."""
        for k in range(len(open_) - 1, 0, -1):
            if open_[k].tag == tag:
                if any(e.tag not in INLINE for e in open_[k:]):
                    finish()
                del open_[k:]
                return
            if open_[k].tag in within:
                return

    position, end, last_tag_end = 0, len(html), html.rfind(">")
    while position < end:
        found = TOKEN.search(html, position) if position <= last_tag_end else None
        if not open_[-1].silent:
            text = html[position:found.start() if found else end]
            if text:
                parts.append(text)
                linked += len(text) if links else 0
        if not found:
            break
        position = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if found[1] or found[4]:
            if tag == "a":
                links = 0
            close(tag, () if tag not in INLINE else ("td", "th", "li", "div", "article", "section"))
            continue
        attributes = found[3] or found[6] or ""
        if tag in EMPTY:
            if tag == "hr":
                finish()
            elif tag == "br":
                parts.append(" ")
            continue
        if tag not in HEAD_ONLY and open_[-1].tag == "head":
            open_.pop()
        if tag not in INLINE:
            finish()
        if tag in ENDS_PARAGRAPH:
            close("p", ("td", "th", "li", "div", "article", "section"))
        elif tag in SELF_CLOSING:
            close(tag, ("ul", "ol", "dl", "table"))
        # The header of an article holds its headline; other headers are the page's.
        weight = 0.0 if tag == "header" and any(e.tag == "article" for e in open_) else ELEMENT_WEIGHT.get(tag, 0.0)
        if attributes and tag not in ("html", "body") and "=" in attributes:
            named = {w.lower() for m in NAMES.finditer(attributes) for w in NAME_WORDS.findall(ABOUT_OTHERS.sub("", m[1] or m[2] or m[3] or ""))}
            weight += min((NAME_WEIGHT[w] for w in named if NAME_WEIGHT.get(w, 0) < 0), default=max((NAME_WEIGHT.get(w, 0) for w in named), default=0))
        silent = open_[-1].silent or tag in SILENT or (bool(attributes) and bool(HIDDEN.search(attributes)))
        count += 1
        looks.append(weight)
        if tag in ("article", "main", "h1") and weight >= 0:
            wraps.update(e.number for e in open_)
        elif tag == "form":
            forms.add(count)
        open_.append(Element(tag, silent, count))
        links += tag == "a"
        if tag in RAW_END:
            stop = RAW_END[tag].search(html, position)
            position = stop.end() if stop else end
            open_.pop()
    finish()
    held = [0] * (count + 1)
    for block in out:
        for number in block.path:
            held[number] += len(block.text)
    for number in wraps | forms:
        if looks[number] < 0 and held[number] > (0.5 if number in wraps else 0.8) * held[0]:
            looks[number] = 0.0
    return [block._replace(weight=sum(looks[number] for number in block.path)) for block in out]


def content_odds(block: Block) -> float:
    """Log odds that a block is content, by its length, its links and the elements around it."""
    n = len(block.text)
    share = min(1.0, block.linked / n)
    return block.weight + 0.6 * math.log(n / 40) + (0.5 if block.text[-1] in ".!?…。\"'”’" else -0.3) - 5 * share


def nearness(a: Block, b: Block) -> float:
    """How much it costs to part two neighbouring blocks: more, the more of their paths they share."""
    shared = next((k for k, (x, y) in enumerate(zip(a.path, b.path)) if x != y), min(len(a.path), len(b.path)))
    apart = len(a.path) + len(b.path) - 2 * shared
    return 1.0 / (1 + max(0, apart - 2)) if shared > 1 else 0.2


def minimum_cut(to_content: list[float], to_rest: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the content side of a cheapest cut: a largest flow, found in layers of equally short paths."""
    n = len(to_content)
    source, sink = n, n + 1
    leaving: list[list[int]] = [[] for _ in range(n + 2)]
    target: list[int] = []
    room: list[float] = []

    def connect(a: int, b: int, forth: float, back: float) -> None:
        for start, end, size in ((a, b, forth), (b, a, back)):  # an edge and its reverse differ in the last bit
            leaving[start].append(len(target))
            target.append(end)
            room.append(size)

    for k in range(n):
        through = min(to_content[k], to_rest[k])  # flows straight through and never matters
        if to_content[k] > through:
            connect(source, k, to_content[k] - through, 0.0)
        elif to_rest[k] > through:
            connect(k, sink, to_rest[k] - through, 0.0)
    for a, b, cost in edges:
        connect(a, b, cost, cost)
    while True:
        layer = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in leaving[a]:
                if room[e] > 1e-9 and target[e] not in layer:
                    layer[target[e]] = layer[a] + 1
                    queue.append(target[e])
        if sink not in layer:
            return [k in layer for k in range(n)]
        untried = [iter(e) for e in leaving]
        path: list[int] = []
        a = source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                a = target[path[full] ^ 1]
                del path[full:]
            step = next((e for e in untried[a] if room[e] > 1e-9 and layer.get(target[e]) == layer[a] + 1), None)
            if step is not None:
                path.append(step)
                a = target[step]
            elif path:
                a = target[path.pop() ^ 1]
            else:
                break


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line; empty for a null or empty page."""
    found = blocks(html or "")
    odds = [content_odds(b) for b in found]
    if all(o > 0 for o in odds) or all(o <= 0 for o in odds):
        keep = [o > 0 for o in odds]
    else:
        edges = [(k, k + 1, nearness(a, b)) for k, (a, b) in enumerate(zip(found, found[1:]))]
        last: dict[int, int] = {}
        for k, block in enumerate(found):  # blocks of one parent belong together, also when others stand between them
            parent = block.path[-2] if len(block.path) > 1 else 0
            if parent in last and last[parent] < k - 1:
                edges.append((last[parent], k, 0.7))
            last[parent] = k
        keep = minimum_cut([max(0.0, o) for o in odds], [max(0.0, -o) for o in odds], edges)
    return "\n".join(b.text for b, kept in zip(found, keep) if kept)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All other columns of `pages` and, in `text_col`, the page's main text.

    A null or empty page gives an empty text, and so does one without content. Repeated rows stay.
    A column that is already called `text_col` gives way.
    """
    ship_package(pages.sparkSession)
    others = [f for f in pages.schema.fields if f.name not in (html_col, text_col)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            texts = pa.array([main_text(x) for x in batch.column(html_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), texts], [*(f.name for f in others), text_col])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return pages.select(*(F.col(f"`{f.name}`") for f in others), F.col(f"`{html_col}`")).mapInArrow(run, f"{fields}`{text_col}` string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(load(spark, data_dir, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
