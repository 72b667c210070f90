"""The main text of web pages, by differencing of neighbouring pages and markup.

A page's text is cut into blocks. Every page is set beside the page of the same
host whose URL path is nearest: the blocks of both are aligned by their longest
common subsequence, and the shared ones are the template. Markup protects an
article: its blocks are never template. It also has the last word on what is
left: menus, footers, adverts and other marked furniture go even where no
other page shares them, and so does text beside an article that holds most of it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from html.parser import HTMLParser
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdnlens.llm.shared import stored
from cdnlens.llm.slices import text_slices
from cdnlens.sources.tables import read_table

#: Elements that never hold article text.
FURNITURE = frozenset(
    "head nav footer aside form button select textarea script style noscript template "
    "iframe object svg canvas menu dialog".split()
)
#: Words that mark furniture when a class, id or role consists of them.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice popup promo promoted related search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in such a name, as in "site-footer".
FILLER_WORDS = frozenset(
    "area bar block bottom box btn button buttons container content global group header inner item "
    "left links list main outer page primary right row secondary section site top wrap wrapper".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option "
    "p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


def marks_furniture(name: str) -> bool:
    """Whether a class, id or role names furniture: "cookie-notice" does, "social-security" does not."""
    words = set(re.split(r"[^a-z]+", name.lower())) - {""}
    return bool(words & FURNITURE_WORDS) and words <= FURNITURE_WORDS | FILLER_WORDS


class _Blocks(HTMLParser):
    """Collects ``(text, in_article, in_furniture)`` for every block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, bool, bool]] = []
        self._stack: list[tuple[str, bool, bool]] = []
        self._parts: list[str] = []
        self._furniture: list[str] = []

    def _state(self) -> tuple[bool, bool]:
        return self._stack[-1][1:] if self._stack else (False, False)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.found.append((text, self._state()[1], False))
        if text := " ".join("".join(self._furniture).split()):
            self.found.append((text, False, True))
        self._parts, self._furniture = [], []

    def _close(self, tag: str) -> None:
        for k in range(len(self._stack) - 1, -1, -1):
            if self._stack[k][0] == tag:
                del self._stack[k:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            # A paragraph ends where another block starts, with what was opened in it.
            open_tags = [t for t, *_ in self._stack]
            if "p" in open_tags and not BLOCKS.intersection(
                open_tags[len(open_tags) - open_tags[::-1].index("p") :]
            ):
                self._close("p")
        elif tag == "br":
            self._parts.append(" ")
        if tag in VOID:
            return
        furniture, article = self._state()
        # Headings of an article have ids of their own, made from what they say.
        kinds = ("class", "role") if article else ("class", "role", "id")
        names = [n for kind, value in attrs if kind in kinds and value for n in value.split()]
        furniture = (
            furniture
            or tag in FURNITURE
            or any(map(marks_furniture, names))
            or (tag == "header" and not article)
        )
        article = article or tag in ("article", "main") or "main" in names
        self._stack.append((tag, furniture, article))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        (self._furniture if self._state()[0] else self._parts).append(data)


class Page(NamedTuple):
    """The blocks of a page, and which of them are in a marked article or in furniture."""

    blocks: list[str]
    in_article: list[bool]
    in_furniture: list[bool]

    @property
    def settled(self) -> bool:
        """Whether the article holds most of the text, so that nothing beside it is main text."""
        sizes = [0 if f else len(x) for x, f in zip(self.blocks, self.in_furniture)]
        return 2 * sum(n for n, inside in zip(sizes, self.in_article) if inside) > sum(sizes)

    def outside(self) -> list[str]:
        return [x for x, inside in zip(self.blocks, self.in_article) if not inside]

    def text(self, template: set[int]) -> str:
        """The main text; ``template`` numbers the blocks outside the article that are not part of it."""
        outside = iter(range(len(self.blocks)))
        own = [inside or next(outside) not in template for inside in self.in_article]
        if self.settled:
            own = [x and inside for x, inside in zip(own, self.in_article)]
        content = [not furniture for furniture in self.in_furniture]
        blocks = [x for x, *stays in zip(self.blocks, own, content) if all(stays)]
        # A page that shares everything is a copy of its neighbour, not a template.
        return "\n\n".join(blocks or [x for x, stays in zip(self.blocks, content) if stays])


def read_page(html: str | None) -> Page:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return Page(*([block[k] for block in parser.found] for k in range(3)))


def _rows_of_bits(a: Sequence, b: Sequence) -> Iterator[int]:
    """For each prefix of ``b``: bit i is 0 where ``a[i]`` lengthens the common subsequence."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for x in b:
        hit = row & places.get(x, 0)
        row = ((row + hit) | (row - hit)) & every
        yield row


def shared_lines(a: Sequence, b: Sequence, most_bits: int = 1 << 28) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    The table of the usual recurrence is kept as one bit per cell. Above
    ``most_bits`` cells ``a`` is halved and ``b`` cut where both halves
    together stay longest, so memory stays bounded.
    """
    if not a or not b:
        return set()
    if len(a) * len(b) > most_bits and len(a) > 1:
        half = len(a) // 2

        def lengths(x: Sequence, y: Sequence) -> np.ndarray:
            return np.array([0] + [len(x) - row.bit_count() for row in _rows_of_bits(x, y)])

        front, back = lengths(a[:half], b), lengths(a[half:][::-1], b[::-1])
        cut = int((front + back[::-1]).argmax())
        late = shared_lines(a[half:], b[cut:], most_bits)
        return shared_lines(a[:half], b[:cut], most_bits) | {half + i for i in late}
    rows = [(1 << len(a)) - 1, *_rows_of_bits(a, b)]
    found, i, j = set(), len(a) - 1, len(b)
    while i >= 0 and j > 0:
        if rows[j] >> i & 1:
            i -= 1
        elif not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.add(i)
            i, j = i - 1, j - 1
    return found


def _digest(line: str) -> int:
    return int.from_bytes(hashlib.blake2b(line.encode(), digest_size=8).digest(), "big", signed=True)


def _outline(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each page outside its article, as hashes."""
    for batch in text_slices(batches, "html"):
        found = [read_page(html) for html in batch.column("html").to_pylist()]
        lines = [[_digest(x) for x in page.outside()] for page in found]
        yield pa.record_batch(
            [
                *(batch.column(c) for c in ("page", "host", "path")),
                pa.array(lines, pa.list_(pa.int64())),
            ],
            ["page", "host", "path", "lines"],
        )


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("lines").to_pylist(), batch.column("others").to_pylist())
        found = [sorted(shared_lines(a, b)) for a, b in pairs]
        yield pa.record_batch(
            [batch.column("page"), pa.array(found, pa.list_(pa.int32()))], ["page", "template"]
        )


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        pairs = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
        texts = [read_page(html).text(set(template or ())) for html, template in pairs]
        yield pa.record_batch(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
            ["page_id", "url", "text"],
        )


def _neighbours(outlines: DataFrame) -> DataFrame:
    """``page, other``: the page of the same host that is next to each one by path.

    That is the one before, unless only the one after is in the same folder.
    Pages are dealt out in ranges of that order, so a large host is spread over
    tasks. Each range is told the last page of the one before and the first of
    the one after.
    """
    keys = ["host", "path", "page"]
    ranges = outlines.select(*keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = stored(
        ranges.select(
            F.struct("host", F.regexp_extract("path", "^.*/", 0).alias("folder"), "page").alias("here"),
            F.monotonically_increasing_id().alias("row"),
            F.spark_partition_id().alias("range"),
        ),
        "pages-in-order",
    )
    # One row per range; their number does not depend on the number of pages.
    in_order = Window.orderBy("range")
    ends = ranges.groupBy("range").agg(
        F.min(F.struct("row", "here")).alias("first"), F.max(F.struct("row", "here")).alias("last")
    ).select(
        "range",
        F.lag("last.here").over(in_order).alias("range_before"),
        F.lead("first.here").over(in_order).alias("range_after"),
    )
    near = Window.partitionBy("range").orderBy("row")
    placed = ranges.select(
        "range",
        "here",
        F.lag("here").over(near).alias("before"),
        F.lead("here").over(near).alias("after"),
    ).join(F.broadcast(ends), "range")
    here = F.col("here")
    before, after = F.coalesce("before", "range_before"), F.coalesce("after", "range_after")

    def beside(other: Column, *keys: str) -> Column:
        return reduce(and_, [other[k] == here[k] for k in keys])

    other = (
        F.when(beside(before, "host", "folder"), before["page"])
        .when(beside(after, "host", "folder"), after["page"])
        .when(beside(before, "host"), before["page"])
        .when(beside(after, "host"), after["page"])
    )
    return placed.select(F.col("here.page").alias("page"), other.alias("other")).where("other IS NOT NULL")


def _addressed(pages: DataFrame) -> DataFrame:
    """``pages`` with a key for each different page, its host and its path."""
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[a-z]+://|[?#].*$", "")
    return pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        "html",
        F.xxhash64("page_id", "url", "html").alias("page"),
        F.lower(F.substring_index(address, "/", 1)).alias("host"),
        F.regexp_replace(address, r"^[^/]*", "").alias("path"),
    )


def _templates(addressed: DataFrame) -> DataFrame:
    """``page, template``: the lines outside its article that each page shares with its nearest one."""
    outlines = stored(
        addressed.select("page", "host", "path", "html").mapInArrow(
            _outline, "page bigint, host string, path string, lines array<bigint>"
        ),
        "page-outlines",
    )
    lines = outlines.dropDuplicates(["page"]).select("page", "lines")
    pairs = lines.join(_neighbours(outlines), "page").join(
        lines.select(F.col("page").alias("other"), F.col("lines").alias("others")), "other"
    )
    return stored(
        pairs.select("page", "lines", "others").mapInArrow(_shared, "page bigint, template array<int>"),
        "page-templates",
    )


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Blocks are separated by an empty line. Pages with null or empty html have
    an empty text. Pages without a URL are neighbours of each other. Rows stay
    as they are, repeated or not, and equal rows have equal texts; other
    columns are ignored.
    """
    addressed = _addressed(pages)
    found = addressed.join(_templates(addressed), "page", "left")
    return found.select("page_id", "url", "html", "template").mapInArrow(
        _extract, "page_id bigint, url string, text string"
    ).withColumn("n_chars", F.length("text").cast("long"))


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return main_text(read_table(spark, data_dir, "pages"))
