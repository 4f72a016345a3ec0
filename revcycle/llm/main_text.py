"""The main text of web pages by minimum cut over their blocks.

A page is cut into blocks of text.  Each block gets the log-odds of being content
from its surroundings, its links and its length; they become its capacity to the
source (content) or the sink (boilerplate).  Neighbouring blocks are joined by
smoothness edges, stronger the closer they are in the page's tree, so that a
short paragraph within an article stays with it.  The minimum cut then labels
all blocks of the page at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revcycle.llm.words import slices

# Elements whose text is never shown as text.
HIDDEN = {"script", "style", "head", "title", "template", "noscript", "iframe", "svg", "object", "canvas", "math",
          "select", "button", "textarea", "audio", "video", "map", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# An element that a new one of the same kind ends.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}

# Log-odds of content for text inside these elements, or under these words in class, id or role.
ELEMENTS = {"article": 4.0, "main": 2.0, "p": 1.5, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "header": -5.0, "menu": -8.0,
            "dialog": -8.0, "address": -2.0, "h1": 1.0}
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "author", "banner", "bio", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "discussion", "disqus", "footer", "gdpr", "header",
    "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
    "recommended", "related", "replies", "reply", "responses", "search", "share", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "tags", "toolbar", "widget"}
# Words in a name before what an element has or lacks, not what it is; and elements that hold whole pages.
STATES = {"has", "is", "no", "not", "with", "without"}
WRAPPERS = {"html", "body", "main", "article"}
CONTENT_HINT, BOILERPLATE_HINT = 2.0, -8.0
ALONE, PER_WORD, MOST_WORDS, LINKED = -1.5, 0.1, 40, -4.0
NEXT_TO, SAME_PARENT = 0.5, 1.0

_words = re.compile(r"[a-z]+")


def hint(names: str) -> float:
    """The log-odds that a class, id or role gives the text of its element; names of both kinds say nothing."""
    content = boilerplate = False
    for name in names.split():
        words = _words.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        own = set(takewhile(lambda word: word not in STATES, words))
        boilerplate |= not own.isdisjoint(BOILERPLATE_WORDS)
        content |= own.isdisjoint(BOILERPLATE_WORDS) and not own.isdisjoint(CONTENT_WORDS)
    return CONTENT_HINT * content if not boilerplate else 0.0 if content else BOILERPLATE_HINT


class Block(NamedTuple):
    """text; path: numbers of the elements around it; odds: of those elements; linked: share of letters in links."""

    text: str
    path: tuple[int, ...]
    odds: float
    linked: float


class _Blocks(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, float]] = [("", 0, 0.0)]  # tag, number, log-odds of all around
        self.count = self.hidden = self.links = 0
        self.texts: list[str] = []
        self.letters = self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            if tag != "br":
                self.finish()
                self._end_before(tag)
            else:
                self.texts.append(" ")
        if tag in VOID:
            return
        odds = ELEMENTS.get(tag, 0.0)
        for name, value in attrs:
            if value and name in ("class", "id", "role"):
                odds += max(hint(value), 0.0) if tag in WRAPPERS else hint(value)
            elif name in ("hidden", "aria-hidden") and value != "false":
                odds += BOILERPLATE_HINT
        self.count += 1
        around = 0.0 if tag == "main" else self.open[-1][2]  # a page's main part is so wherever it stands
        self.open.append((tag, self.count, around + odds))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash ends no element in HTML

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![` and what follows up to the next `>`, as browsers do."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _end_before(self, tag: str) -> None:
        """End what a new block element ends without a tag: an open paragraph, or a sibling of its kind."""
        ends = SELF_CLOSING.get(tag, set()) | {"p"}
        for k in range(len(self.open) - 1, 0, -1):
            name = self.open[k][0]
            if name in ends:
                self._end(k)
                return
            if name not in INLINE:
                return

    def _end(self, k: int) -> None:
        for name, _, _ in self.open[k:]:
            self.hidden -= name in HIDDEN
            self.links -= name == "a"
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                if tag not in INLINE:
                    self.finish()
                self._end(k)
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.texts.append(data)
            self.letters += len(data)
            self.linked += len(data) if self.links else 0

    def finish(self) -> None:
        """Close the block at hand."""
        if self.texts:
            text = " ".join("".join(self.texts).split())
            if text:
                path = tuple(number for tag, number, _ in self.open if tag not in INLINE)
                self.blocks.append(Block(text, path, self.open[-1][2], self.linked / max(1, self.letters)))
            self.texts = []
            self.letters = self.linked = 0


def blocks_of(html: str) -> list[Block]:
    """The blocks of text on a page, in order; scripts, styles and markup have none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish()
    return parser.blocks


def log_odds(block: Block) -> float:
    """How much likelier a block is content than boilerplate, taken alone."""
    words = min(MOST_WORDS, block.text.count(" ") + 1)
    return ALONE + block.odds + PER_WORD * words + LINKED * block.linked


def closeness(a: Block, b: Block) -> float:
    """The cost of labelling two neighbouring blocks differently."""
    shared = 0
    for x, y in zip(a.path, b.path):
        if x != y:
            break
        shared += 1
    apart = len(a.path) + len(b.path) - 2 * shared
    return NEXT_TO / (1 + apart) + (SAME_PARENT if apart <= 2 else 0.0)


def minimum_cut(odds: list[float], edges: list[float]) -> list[bool]:
    """Which blocks stay with the source when odds are terminal capacities and edges join neighbours.

    A block with positive odds is tied to the source, one with negative odds to the
    sink.  Blocks form a chain, so one pass finds the most that can flow up to each
    block, which is the least to cut for either side of it, and a pass back reads off
    the sides.
    """
    kept = dropped = 0.0  # the cheapest cut of the blocks so far if the last one stays with the source, or the sink
    turns = []
    for own, edge in zip(odds, [0.0, *edges]):
        turns.append((dropped + edge < kept, kept + edge < dropped))  # whether the block before is better off on the other side
        kept, dropped = min(kept, dropped + edge) + max(-own, 0.0), min(dropped, kept + edge) + max(own, 0.0)
    sides = []
    stays = kept < dropped
    for after_kept, after_dropped in reversed(turns):
        sides.append(stays)
        stays ^= after_kept if stays else after_dropped
    return sides[::-1]


def main_text(html: str | None) -> str:
    """The blocks labelled content, joined by one space."""
    blocks = blocks_of(html or "")
    if not blocks:
        return ""
    stays = minimum_cut([log_odds(b) for b in blocks], [closeness(a, b) for a, b in zip(blocks, blocks[1:])])
    return " ".join(b.text for b, own in zip(blocks, stays) if own)


def extract_text(pages: DataFrame) -> DataFrame:
    """Keep all columns but html and add text, the page's main text.

    `pages` needs html; a column named text is replaced.  A null, empty or textless
    page has an empty text.
    """
    names = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(texts, pa.string())], [*names, "text"])

    schema = ", ".join(f"`{c}` {t}" for c, t in pages.select(names).dtypes)
    return pages.select(*names, "html").mapInArrow(extract, f"{schema}{', ' if schema else ''}text string")


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all `pages`, with its length in code points."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).selectExpr("page_id", "url", "text", "cast(char_length(text) as long) as n_chars")
