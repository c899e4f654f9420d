"""Main text of web pages: a minimum cut separates the article from menus, adverts and other boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import hashed_sample, stored

# Elements whose text isn't shown as text, and controls of forms.
_UNSEEN = set(
    "audio button canvas head iframe noscript object option script select style svg template textarea title video".split()
)
_IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that don't end the block they stand in.
_INLINE = (_UNSEEN - {"head"}) | (_EMPTY - {"hr"}) | set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark math q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_DEEPEST = 512  # elements nested deeper are taken for text of the one around them
# An element that an opening tag ends, and the elements that shield it from that.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}
_CHROME_TAGS = set("aside dialog footer form header menu nav".split())
# Words in the class, id or role of elements that stand beside an article.
_CHROME_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog discussion disqus footer form gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice notices overlay pagination popup privacy promo promoted promotion recommended "
    "related replies reply respond responses search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget widgets".split()
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
# A comment, a tag with its attributes, a declaration, or a tag cut off by the end of the page.
_MARK = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?/][^>]*+>"""
    r"""|<[a-zA-Z!?/][^>]*+\Z""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_RAW = {t: re.compile(f"</{t}(?=[\\s/>])", re.I) for t in ("script", "style", "textarea", "title")}


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    names: frozenset[str] = frozenset()
    hidden: bool = False
    depth: int = 0
    size: int = 0  # characters of all text in it
    heading: int = 9  # highest level of heading in it
    beside: bool = False  # it, or one that holds it, stands beside the article

    def line(self) -> Iterator[_Element]:
        """The element and all that hold it, innermost first."""
        at = self
        while at:
            yield at
            at = at.parent


def _named(e: _Element) -> bool:
    """Whether tag or names tell that an element stands beside an article."""
    return e.tag in _CHROME_TAGS or not e.names.isdisjoint(_CHROME_NAMES)


@dataclass
class _Block:
    """Text that no block element interrupts."""

    text: str
    holder: _Element
    linked: int  # characters inside links


class _Page:
    """Blocks of a page in order, with the elements that hold them."""

    def __init__(self, html: str):
        self.at = _Element("html", None)
        self.elements = [self.at]
        self.blocks: list[_Block] = []
        self.parts: list[str] = []
        self.open = Counter()  # open elements by tag
        self.unseen = self.links = self.linked = 0
        end = 0
        while found := _MARK.search(html, end):
            if found.start() > end:
                self._add_text(html[end : found.start()])
            end = found.end()
            slash, tag, attributes = found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if slash:
                if self.open[tag]:
                    self._close_first({tag})
                continue
            self._open(tag, attributes)
            if tag in _RAW:  # what follows is no markup up to the closing tag
                stop = _RAW[tag].search(html, end)
                end = stop.start() if stop else len(html)
        self._add_text(html[end:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self.unseen:
            text = unescape(text) if "&" in text else text
            self.parts.append(text)
            self.linked += len(text) if self.links else 0

    def _end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            holder = self.at
            while holder.tag in _INLINE:
                holder = holder.parent
            self.blocks.append(_Block(text, holder, self.linked))
            for e in holder.line():
                e.size += len(text)
        self.parts, self.linked = [], 0

    def _close_first(self, tags: set[str], shields: set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, and all in it, unless one of ``shields`` is met before."""
        found = self.at
        while found.tag not in tags:
            if found.tag in shields or not found.parent:
                return
            found = found.parent
        while self.at is not found.parent:
            tag = self.at.tag
            if tag not in _INLINE:
                self._end_block()
            self.open[tag] -= 1
            self.unseen -= tag in _UNSEEN
            self.links -= tag == "a"
            self.at = self.at.parent

    def _open(self, tag: str, attributes: str) -> None:
        if self.open["head"] and tag not in _IN_HEAD:
            self._close_first({"head"})
        if tag not in _INLINE:
            self._end_block()
            if self.open["p"]:
                self._close_first({"p"}, {"table", "td", "th", "caption"})
        if tag in _ENDS:
            self._close_first(*_ENDS[tag])
        if tag == "br":
            self.parts.append(" ")
        if tag in _EMPTY or tag == "html" or (self.at.depth >= _DEEPEST and tag not in _UNSEEN):
            return
        self.at = _Element(tag, self.at, depth=self.at.depth + 1)
        if attributes:
            have = {k.lower(): x or y or z for k, x, y, z in _ATTRIBUTE.findall(attributes)}
            names = " ".join(have.get(k, "") for k in ("class", "id", "role"))
            self.at.names = frozenset(p.lower() for p in _NAME_PART.findall(names))
            self.at.hidden = "hidden" in have or bool(_NO_DISPLAY.search(have.get("style", "")))
        self.elements.append(self.at)
        self.open[tag] += 1
        self.unseen += tag in _UNSEEN
        self.links += tag == "a"
        if tag in _HEADINGS:
            for e in self.at.line():
                e.heading = min(e.heading, int(tag[1]))

    def article(self) -> _Element | None:
        """The element that holds the article: the largest article, or the main element around much more.

        Articles in a small part of the page with another purpose, such as comments, don't count.
        """
        total = self.elements[0].size
        other = {e for e in self.elements if _named(e) and 2 * e.size < total}
        best = {}
        for e in self.elements:
            if e.tag in ("article", "main") and other.isdisjoint(e.line()):
                best[e.tag] = max(best.get(e.tag, e), e, key=lambda x: x.size)
        article, main = best.get("article"), best.get("main")
        return main if main and (not article or 2 * article.size < main.size) else article

    def features(self) -> list[list[float]]:
        """``FEATURES`` of every block."""
        article = self.article()
        around = set(article.line()) if article else set()
        for e in self.elements[1:]:  # those that hold others come first
            titled = e.heading == 1 and not article
            if e.tag == "header" or "header" in e.names:  # the head of an article or of a section in it
                titled |= e.heading < 9 and article in e.line()
            free = e in around or e.tag == "body" or titled
            e.beside = e.parent.beside or e.hidden or (_named(e) and not free)
        found = []
        for b in self.blocks:
            inside = article is not None and article in b.holder.line()
            found.append(
                [
                    float(inside and not b.holder.beside),
                    float(article is not None and not inside and not b.holder.beside),
                    float(b.holder.beside),
                    min(1.0, b.linked / len(b.text)),
                    math.log(1 + b.text.count(" ")),
                    float(b.text[-1] in ".!?:;…\"”»"),
                    float(any(e.tag in _HEADINGS for e in b.holder.line())),
                ]
            )
        return found


FEATURES = ("inside", "outside", "beside", "linked", "length", "sentence", "heading")


@dataclass
class TextModel:
    """Log odds that a block belongs to the main text, and how strongly close blocks hold together."""

    weights: list[float] = field(default_factory=lambda: [6.0, -6.0, -8.0, -3.0, 0.8, 1.0, 1.5])
    intercept: float = -1.5
    bond: float = 1.0


def content_side(gains: list[int], bonds: list[tuple[int, int, int]]) -> list[bool]:
    """Minimum cut by maximum flow: which nodes stay with the source.

    A positive gain is what it costs to cut a node from the source, a negative one what it costs to
    keep it there; each bond ``(a, b, cost)`` is paid if its ends are parted. Shortest paths are
    filled together, level by level, until none is left.
    """
    source, sink = len(gains), len(gains) + 1
    ends: list[int] = []
    room: list[int] = []
    arcs: list[list[int]] = [[] for _ in range(len(gains) + 2)]

    def join(a: int, b: int, there: int, back: int) -> None:  # arc k and its reverse k ^ 1
        arcs[a].append(len(ends))
        arcs[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((there, back))

    tied = [0] * len(gains)
    for a, b, cost in bonds:
        tied[a] += cost
        tied[b] += cost
    if all(abs(gain) > t for gain, t in zip(gains, tied, strict=True)):
        return [gain > 0 for gain in gains]  # no bond is worth changing a side
    for k, gain in enumerate(gains):
        join(source, k, gain, 0) if gain > 0 else join(k, sink, -gain, 0)
    for a, b, cost in bonds:
        join(a, b, cost, cost)
    while True:
        level = [-1] * len(arcs)
        level[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for k in arcs[a]:
                if room[k] and level[ends[k]] < 0:
                    level[ends[k]] = level[a] + 1
                    queue.append(ends[k])
        if level[sink] < 0:
            return [x >= 0 for x in level[:-2]]
        left = [list(x) for x in arcs]  # arcs not yet found useless on this level
        path: list[int] = []
        while True:
            at = ends[path[-1]] if path else source
            if at == sink:
                flow = min(room[k] for k in path)
                for k in path:
                    room[k] -= flow
                    room[k ^ 1] += flow
                del path[next(n for n, k in enumerate(path) if not room[k]) :]
                continue
            while left[at] and not (room[left[at][-1]] and level[ends[left[at][-1]]] == level[at] + 1):
                left[at].pop()
            if left[at]:
                path.append(left[at][-1])
            elif path:
                left[ends[path.pop() ^ 1]].pop()
            else:
                break


def _distance(a: _Element, b: _Element) -> int:
    """Steps in the page's tree from one element to the other."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def main_text(html: str | None, model: TextModel) -> str:
    """Main text of one page: its blocks, one to a line, with white space made single blanks."""
    page = _Page(html or "")
    gains = [model.intercept + sum(map(float.__mul__, model.weights, f)) for f in page.features()]
    bonds, last = [], {}
    for k, block in enumerate(page.blocks):
        # The block before it, and the last one with the same parent if others stand between them.
        for other in {k - 1, last.get(block.holder.parent, k - 1)} - {-1}:
            bonds.append((other, k, round(1000 * model.bond / (1 + _distance(page.blocks[other].holder, block.holder)))))
        last[block.holder.parent] = k
    kept = content_side([round(1000 * g) for g in gains], bonds)
    return "\n".join(b.text for b, keep in zip(page.blocks, kept, strict=True) if keep)


def fit_text_model(pages: DataFrame, max_pages: int = 2_000, html_col: str = "html") -> TextModel:
    """Learn the log odds from pages that mark their article, about ``max_pages`` of them at most.

    Each page is seen three times: whole, without its article mark, and without any sign of where a block
    stands. So the model also judges pages that lack those. Pages without marked
    articles teach nothing; if no page has one, the default weights stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for html in batch.column(0).to_pylist():
                page = _Page(html)
                if page.article():
                    for f in page.features():
                        rows += [(f[0], f), (f[0], [0.0, 0.0, *f[2:]]), (f[0], [0.0, 0.0, 0.0, *f[3:]])]
            labels, features = zip(*rows, strict=True) if rows else ((), ())
            columns = [pa.array(labels, pa.float64()), pa.array(features, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "features"])

    html = pages.select(F.col(html_col).cast("string").alias("html")).dropna()
    picked = hashed_sample(html, max_pages, "html").distinct()
    rows = stored(picked.mapInArrow(run, "label double, features array<double>"), "page_blocks")
    if rows.select("label").distinct().count() < 2:
        return TextModel()
    fitted = LogisticRegression(regParam=0.001, maxIter=50).fit(rows.select("label", array_to_vector("features").alias("features")))
    return TextModel([float(w) for w in fitted.coefficients], float(fitted.intercept))


def extract_main_text(pages: DataFrame, model: TextModel | None = None, html_col: str = "html") -> DataFrame:
    """Replace every page's markup by its main ``text`` and ``n_chars``, its length in characters.

    The text has the article's headings, paragraphs, lists, tables and captions, without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and reader comments. Null or empty pages, and
    pages without an article, have an empty text. Columns named like results are replaced,
    all others kept; repeated rows stay.
    """
    model = model or TextModel()
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    rows = pages.select(*kept, F.col(html_col).cast("string").alias(html_col))
    schema = rows.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, model) for h in batch.column(len(kept)).to_pylist()]
            lengths = pa.array([len(t) for t in texts], pa.int64())
            columns = [*batch.columns[: len(kept)], pa.array(texts, pa.string()), lengths]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "text", "n_chars"])

    return rows.mapInArrow(run, schema)
