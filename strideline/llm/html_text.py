"""Main text of web pages, by page structure and text repeated across a host.

Elements say most: what stands in an article belongs to the text, menus and the
like do not.  Blocks outside both are compared across their host: whole blocks and
long runs of words that stand on several pages with other text of their own are
boilerplate.  Phrases, quotations and mirrored pages stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.common import WordRuns, id_key, join_hot, key_to_id
from strideline.llm.url_filter import host_and_path
from strideline.sources.tables import read_table

# Elements that never hold text to keep, and those whose text is no text at all.
BOILERPLATE = frozenset("nav header footer aside form menu dialog button select fieldset".split())
UNSEEN = frozenset("head title script style noscript template iframe object svg math canvas audio video textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
MAIN = frozenset(("article", "main"))
# Elements whose end tag may be missing: what a start tag closes, and the elements it does not look beyond.
CELLS, LISTS = frozenset(("td", "th")), frozenset("ul ol menu td th table".split())
CLOSES = {
    "li": (frozenset(("li",)), LISTS),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl", "td", "th", "table")))),
    **dict.fromkeys(("td", "th"), (CELLS, frozenset(("tr", "table")))),
    "tr": (frozenset(("tr",)), frozenset(("table",))),
}
ENDS_P = frozenset(
    "address article aside blockquote center details dialog dd dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main menu nav ol p pre search section summary table ul".split()
)
P_ENDED = (frozenset(("p",)), frozenset(("button", "caption", "marquee", "object", "table", "td", "template", "th")))
# A name falls into parts at marks, digits and where capitals begin.
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Parts of classes, ids and roles that mark an element as boilerplate, and those that only lay out a page, as in "has-sidebar".
LAYOUT = frozenset("content has layout no with without".split())
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)


@lru_cache(maxsize=1 << 14)
def is_mark(name: str) -> bool:
    """Whether a class, id or role such as ``comment-list`` or ``siteFooter`` marks boilerplate."""
    parts = {p.lower() for p in NAME_PART.findall(name)}
    return bool(parts & MARKS) and not parts & LAYOUT


class _Blocks(HTMLParser):
    """Splits a page into blocks of text, each from an article (``main``), from boilerplate or from neither.

    Elements marked by name only are ``marked``, and articles inside them ``nested``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.blocks: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.zone = "other"

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        self.parts = []
        if words and self.zone != "unseen":
            self.blocks.append((self.zone, " ".join(words)))

    def enter(self, zone: str) -> None:
        if zone != self.zone:
            self.end_block()
            self.zone = zone

    def close_open(self, closed: frozenset[str], barriers: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in closed:
                self.enter(self.open[i][1])
                del self.open[i:]
                return
            if self.open[i][0] in barriers:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in ENDS_P:
            self.close_open(*P_ENDED)
        if tag in CLOSES:
            self.close_open(*CLOSES[tag])
        if tag in VOID:
            return
        zone = self.zone
        if zone != "unseen":
            marked = any(is_mark(w) for name, value in attrs if name in ("class", "id", "role") for w in (value or "").split())
            hidden = any(name == "hidden" for name, _ in attrs)
            if tag in UNSEEN or hidden:
                zone = "unseen"
            elif tag in BOILERPLATE:
                zone = "boilerplate"
            elif marked and tag not in ("html", "body"):
                zone = "marked" if zone in ("other", "marked") else "boilerplate"
            elif tag in MAIN and zone == "marked":
                zone = "nested"
            elif tag in MAIN and zone == "other":
                zone = "main"
        self.open.append((tag, self.zone))
        self.enter(zone)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Outside SVG and the like a closing slash means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.enter(self.open[i][1])
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """Zone and text of each block, in page order: ``main``, ``boilerplate`` or ``other``.

    An article inside a marked element is a teaser or a comment where the page has
    another article.  Where it has none, the element only lays out the page.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    has_main = any(zone == "main" for zone, _ in parser.blocks)
    names = {"marked": "boilerplate", "nested": "boilerplate" if has_main else "main"}
    return [(names.get(zone, zone), text) for zone, text in parser.blocks]


def page_parts(words: list[str], sizes: list[int], block_words: int, run_words: int) -> list[tuple[int, int]]:
    """Start and end of what may repeat on other pages: whole blocks and runs of ``run_words`` inside a block.

    A block with fewer than ``block_words`` words counts together with those after it.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    starts = ends - sizes
    last = np.searchsorted(ends, starts + block_words)
    parts = [(int(a), int(ends[k])) for a, k in zip(starts, last) if k < len(ends)]
    return parts + [(k, k + run_words) for a, b in zip(starts.tolist(), ends.tolist()) for k in range(a, b - run_words + 1)]


def _on_several_pages(parts: DataFrame) -> DataFrame:
    """The parts that stand on pages with different ids and different texts."""
    ranges = [f(c).alias(f"{n}{c}") for c in ("_page", "_version") for f, n in ((F.min, "_least"), (F.max, "_most"))]
    return parts.groupBy("_part").agg(*ranges).where("_least_page < _most_page AND _least_version < _most_version").select("_part")


def _covered(spans: list | None) -> set[int]:
    return {k for start, end in (() if spans is None else spans) for k in range(start, end)}


def repeated_spans(streams: DataFrame, block_words: int, run_words: int) -> DataFrame:
    """Boilerplate by repetition: ``_row`` and ``_spans``, pairs of start and end in the page's words.

    A part is boilerplate where it stands on several pages that also have text which
    no other page repeats.  Copies of a page have none, and so keep theirs.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, page, version, host, words, sizes in batch.itertuples(index=False):
                runs, site = WordRuns([w.encode("utf-8", "surrogatepass") for w in words]), f"{host or ''} ".encode("utf-8", "surrogatepass")
                for start, end in page_parts(words, sizes, block_words, run_words):
                    out.append((row, page, version, start, end, xxhash.xxh3_128_digest(site + runs.text[runs.starts[start] : runs.ends[end - 1]])))
            yield pd.DataFrame(out, columns=["_row", "_page", "_version", "_start", "_end", "_part"])

    def with_own_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = []
            for is_article, is_open, spans in zip(batch["_article"], batch["_open"], batch["_spans"]):
                gone = set() if is_article else _covered(spans)
                own.append(bool(is_article) or any(o and k not in gone for k, o in enumerate(is_open)))
            yield batch.loc[own, ["_row"]]

    spans = F.collect_list(F.array("_start", "_end")).alias("_spans")
    parts = streams.select("_row", "_page", "_version", "_host", "_words", "_sizes").mapInPandas(
        cut, "_row long, _page long, _version long, _start long, _end long, _part binary"
    )
    repeated = join_hot(parts, _on_several_pages(parts), ["_part"]).checkpoint()
    judged = streams.select("_row", "_article", "_open").join(repeated.groupBy("_row").agg(spans), "_row")
    owners = judged.mapInPandas(with_own_text, "_row long")
    boilerplate = _on_several_pages(repeated.join(owners, "_row"))
    return join_hot(repeated, boilerplate, ["_part"]).groupBy("_row").agg(spans)


def extract_main_text(pages: DataFrame, block_words: int = 6, run_words: int = 50, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id_col``, ``url`` and ``text``.

    The text is that of the page's articles, without menus, headers, footers,
    sidebars, notices, adverts, forms, comments, scripts and styles.  A page without
    an article gives the blocks that no element marks as boilerplate, less whole blocks
    of ``block_words`` words or more and runs of ``run_words`` that pages of the host
    with different text of their own repeat outside articles.
    White space in a block becomes one space, and so does the border between blocks.

    * Articles may repeat on a host; their text always stays whole, and such pages
      are never shuffled.
    * A missing page is empty, and so is its text.  Pages with a missing URL share
      the empty host.
    * Rows that repeat an id each get a row and do not repeat each other.
    """
    keyed = pages.select(id_key(id_col).alias("_page"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("_html"))

    def outside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Words outside articles, and which of them may belong to the text."""
        for batch in batches:
            blocks = [page_blocks(html) for html in batch.pop("_html")]
            words = [[(w, zone == "other") for zone, text in b if zone != "main" for w in text.split()] for b in blocks]
            has_article = [any(zone == "main" for zone, _ in b) for b in blocks]
            kept = [" ".join(text for zone, text in b if zone != "boilerplate").encode("utf-8", "surrogatepass") for b in blocks]
            version = np.array([xxhash.xxh3_64_intdigest(k) for k in kept], np.uint64).view(np.int64)
            sizes = [[len(text.split()) for zone, text in b if zone != "main"] for b in blocks]
            yield batch.assign(_article=has_article, _version=version, _sizes=sizes, _words=[[w for w, _ in x] for x in words], _open=[[o for _, o in x] for x in words])

    def articles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [[text for zone, text in page_blocks(html) if zone == "main"] for html in batch.pop("_html")]
            yield batch.assign(text=[" ".join(p) for p in parts])[[bool(p) for p in parts]]

    def unique_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for words, is_open, spans in zip(batch.pop("_words"), batch.pop("_open"), batch.pop("_spans")):
                gone = _covered(spans)
                out.append(" ".join(w for k, (w, o) in enumerate(zip(words, is_open)) if o and k not in gone))
            yield batch.assign(text=out)

    host, _ = host_and_path(F.col("url"))
    streams = keyed.select(F.monotonically_increasing_id().alias("_row"), "_page", "url", host.alias("_host"), "_html").mapInPandas(
        outside, "_row long, _page long, url string, _host string, _article boolean, _version long, _sizes array<int>, _words array<string>, _open array<boolean>"
    ).checkpoint()
    texts = "_page long, url string, text string"
    repeated = repeated_spans(streams, block_words, run_words)
    plain = streams.where("NOT _article").select("_row", "_page", "url", "_words", "_open").join(repeated, "_row", "left").drop("_row").mapInPandas(unique_runs, texts)
    return keyed.mapInPandas(articles, texts).union(plain).select(key_to_id("_page", id_col), "url", "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
