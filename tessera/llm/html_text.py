"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags.  The first pass decides what it can:
blocks inside boilerplate elements (menus, footers, forms, adverts, comments, ...) and
blocks that are mostly links are dropped (in an article only list items), blocks with enough running text are kept.
Running text shows by its length and its share of stop words; inside an article or
main element length alone is enough.  A page whose text has hardly any of the listed stop words is in another language; there,
long blocks with a sentence's end count as running text.  What is left are short blocks.  The second pass
gives each the label of the nearest decided block, within the article if it lies in one.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import text_blocks
from tessera.session import table_path

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Their content is never text of the page.
SILENT_TAGS = frozenset("head script style noscript template svg math iframe object select button textarea audio video canvas".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form dialog menu".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark boilerplate elements.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|"
    r"nav(?:bar|igation)?|newsletter|notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
#: As the element, a header's name marks boilerplate outside of articles only, where it is the site's.
HEADER_NAMES = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from had has have he in is it not of on or that the this to was were which with you "
    "als auf auch aus bei das dem den der des die ein eine für ist im mit nicht sich sie und von war werden zu "
    "au aux avec ce dans du elle est et il la le les ne pas par pour que qui sur un une "
    "al como con de del el en es las lo los más no para pero por se su una y".split())

SENTENCE_END = re.compile(r"[.!?…。！？।။។]")
#: Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
LETTERS_A_WORD = 2

#: Where a tag, comment or declaration starts.
MARKUP_START = re.compile("<[A-Za-z/!?]")

LONG_WORDS = 25
SHORT_WORDS = 8
STOP_SHARE = 0.2
LINK_SHARE = 0.5
#: Pages with a smaller share of stop words are in a language that STOP_WORDS does not cover.
LEAST_STOP_SHARE = 0.05


@dataclass
class _Block:
    text: str
    link_share: float
    region: int  # number of the article element around the block, 0 outside
    excluded: bool
    listed: bool  # inside a list

    def __post_init__(self) -> None:
        words = self.text.lower().split()
        self.n_words = len(words) + len(UNSPACED.findall(self.text)) // LETTERS_A_WORD
        self.n_stop = sum(w.strip(".,;:!?") in STOP_WORDS for w in words)


class _Blocks(HTMLParser):
    """Collects a page's blocks; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.open: list[tuple[str, bool, bool, int]] = []  # tag, silent, excluded, region
        self.n_open: Counter[str] = Counter()  # how often each tag is in self.open
        self.silent = self.excluded = False
        self.region = self.regions = 0
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0

    def cut(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(_Block(text, self.linked / len(text), self.region, self.excluded, self.n_open["li"] > 0))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.cut()
        elif tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links += 1
        if tag in VOID_TAGS or tag not in BLOCK_TAGS and tag not in SILENT_TAGS and tag not in BOILERPLATE_TAGS:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.leave(len(self.open) - 1)
        self.open.append((tag, self.silent, self.excluded, self.region))
        self.n_open[tag] += 1
        self.silent |= tag in SILENT_TAGS or any(k == "hidden" for k, _ in attrs)
        named = any(k in ("class", "id", "role") and v and (BOILERPLATE_NAMES.search(v) or not self.region and HEADER_NAMES.search(v)) for k, v in attrs)
        if tag in ("article", "main") and not self.region:
            self.regions += 1
            self.region = self.regions
        elif tag not in ("html", "body"):
            self.excluded |= named or tag in BOILERPLATE_TAGS or tag == "header" and not self.region

    def leave(self, depth: int) -> None:
        _, self.silent, self.excluded, self.region = self.open[depth]
        self.n_open.subtract(tag for tag, *_ in self.open[depth:])
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.cut()
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.n_open[tag]:
            depth = len(self.open) - 1
            while self.open[depth][0] != tag:
                depth -= 1
            self.leave(depth)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as ``<![if IE]>`` as a browser does, whatever they hold."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def _first_pass(block: _Block, known_language: bool) -> bool | None:
    """True: main text; False: boilerplate; None: too short to tell."""
    if block.excluded or block.link_share > LINK_SHARE and (block.listed or not block.region):
        return False
    if block.region:
        return True if block.n_words >= SHORT_WORDS else None
    if block.n_words >= LONG_WORDS:
        return block.n_stop >= STOP_SHARE * block.n_words if known_language else SENTENCE_END.search(block.text) is not None
    return None


def _second_pass(blocks: list[_Block], labels: list[bool | None]) -> Iterator[bool]:
    """Give undecided blocks the label of the nearest decided block of their article, or outside of articles.

    Boilerplate inside an article says nothing about the text around it.  In a tie, and where
    nothing is decided, blocks in articles are text and others are not.
    """
    decided: dict[int, list[int]] = {}
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label or label is False and not block.region:
            decided.setdefault(block.region, []).append(i)
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label is None:
            in_article, places = block.region > 0, decided.get(block.region, [])
            at = bisect(places, i)
            near = min(places[max(0, at - 1):at + 1], key=lambda j: (abs(i - j), labels[j] != in_article), default=None)
            label = in_article if near is None else labels[near]
        yield bool(label)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty for null and empty pages."""
    html = html or ""
    # Markup that the page's end cuts off is no text; the parser would search the whole rest for its end again and again.
    unfinished = MARKUP_START.search(html, html.rfind(">") + 1)
    parser = _Blocks()
    parser.feed(html[:unfinished.start()] if unfinished else html)
    parser.close()
    parser.cut()
    long = [b for b in parser.blocks if b.n_words >= LONG_WORDS and not b.excluded]
    known_language = sum(b.n_stop for b in long) >= LEAST_STOP_SHARE * sum(b.n_words for b in long)
    labels = [_first_pass(b, known_language) for b in parser.blocks]
    return "\n".join(b.text for b, keep in zip(parser.blocks, _second_pass(parser.blocks, labels)) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for each row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Null and empty
    pages, and pages without an article, have an empty text.  Repeated rows are extracted each.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "html"):
                texts = [main_text(html) for html in block.column("html").to_pylist()]
                yield pa.record_batch({"page_id": block.column("page_id"), "url": block.column("url"),
                                       "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
