"""The main text of web pages.

The standard library's parser streams through a page and gives its text blocks as lines,
each with the element it stands in and the tags that it holds. The ratio of text to tags,
smoothed over neighbouring lines, rises where the content is: lines above a threshold form
regions. If the region with the most text stands in articles, the content is that of all
articles of about its length, else that of the nearest element around all regions. The page's text is
all that stands there, without menus, forms, adverts, comments and the like. A form that
holds most of a page's text is no form to fill in, and counts as a plain element.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
LEFT_OUT = frozenset("""head title script style noscript template nav footer aside button select option textarea
 input iframe svg canvas object audio video dialog menu""".split())
#: Words in a class, id or role that mark the same.
MARKED = re.compile(r"""(?:^|[-_\s])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|
 nav(?:bar|igation)?|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget|
 complementary|contentinfo|search)(?:$|[-_\s])""", re.I | re.X)
#: Elements that begin a new block of text.
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3
 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content, which never stay open.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold an article's parts together: content grows to the nearest of these.
HOLDERS = frozenset("article main section div body td".split())
#: An open element that ends where one of these begins.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
        "option": {"option"}}
#: Of several articles side by side, those with at least this share of the longest one's text count.
LEAST_SHARE = 0.3
#: Width of the smoothing, in lines.
SPREAD = 1.0


class _Lines(HTMLParser):
    """Collects ``lines`` of (text, tags, path of open elements), and the numbers of ``forms``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, int, bool]] = []  # name, number, left out
        self.names: list[str] = []
        self.forms: list[int] = []
        self.parts: list[str] = []
        self.tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, tuple(n for _, n, _ in self.open)))
            self.tags = 0
        self.parts = []

    def _close(self, depth: int) -> None:
        if any(name in BLOCKS or name == "form" or out for name, _, out in self.open[depth:]):
            self._end_line()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS and tag != "html":
            self._end_head()
        if tag in BLOCKS:
            for depth in range(len(self.open) - 1, -1, -1):
                name = self.open[depth][0]
                if tag in ENDS.get(name, ()):
                    self._close(depth)
                    break
                if name in HOLDERS or name in ("ul", "ol", "table", "dl"):
                    break
            self._end_line()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        above = bool(self.open) and self.open[-1][2]
        banner = tag == "header" and not any(name in ("article", "main") for name, _, _ in self.open)
        out = above or tag in LEFT_OUT or banner or tag not in ("html", "body", "article", "main") and bool(marks and MARKED.search(marks))
        if out and not above:
            self._end_line()
        self.names.append(tag)
        self.open.append((tag, len(self.names) - 1, out))
        if tag == "form":
            self._end_line()
            self.forms.append(len(self.names) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return

    def _end_head(self) -> None:
        """A page may leave out the end of its head, which is where its body begins."""
        for depth, (name, _, _) in enumerate(self.open[:2]):
            if name == "head":
                self._close(depth)
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)


def content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines belong to content: those whose text-to-tag ratio, smoothed by a Gaussian
    over the neighbours, exceeds the threshold that splits the page's ratios best in two."""
    ratio = lengths / np.maximum(1, tags)
    reach = np.arange(-int(3 * SPREAD), int(3 * SPREAD) + 1)
    weights = np.exp(-(reach**2) / (2 * SPREAD**2))
    smooth = np.convolve(ratio, weights, "full")[len(reach) // 2:][:len(ratio)]
    smooth /= np.convolve(np.ones(len(ratio)), weights, "full")[len(reach) // 2:][:len(ratio)]
    low, high = smooth.min(), smooth.max()
    for _ in range(20):  # two clusters by their means
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    return upper


def _around(paths: list[tuple[int, ...]]) -> tuple[int, ...]:
    """The open elements that all paths have in common."""
    low, high = min(paths), max(paths)
    return low[:next((k for k, (x, y) in enumerate(zip(low, high)) if x != y), len(low))]


def _outside_forms(parser: _Lines) -> list[tuple[str, int, tuple[int, ...]]]:
    """The lines that don't stand in a form, unless that holds most of the text. The tags of
    those left out count for the next line."""
    total, sizes = sum(len(t) for t, _, _ in parser.lines), dict.fromkeys(parser.forms, 0)
    for text, _, path in parser.lines:
        for number in sizes.keys() & set(path):
            sizes[number] += len(text)
    forms, lines, tags = {n for n, size in sizes.items() if 2 * size <= total}, [], 0
    for text, more, path in parser.lines:
        tags += more
        if forms.isdisjoint(path):
            lines.append((text, tags, path))
            tags = 0
    return lines


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, white space as single blanks. A null
    or empty page, and one without an article, gives an empty text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    lines = _outside_forms(parser) if parser.forms else parser.lines
    if not lines:
        return ""
    lengths, tags = np.array([len(t) for t, _, _ in lines]), np.array([n for _, n, _ in lines])
    chosen = content_lines(lengths, tags)
    cuts = np.flatnonzero(np.diff(np.concatenate(([0], chosen.astype(np.int8), [0]))))
    first, end = max(zip(cuts[::2], cuts[1::2]), key=lambda r: lengths[r[0]:r[1]].sum())
    paths = [path for _, _, path in lines]
    outermost = lambda path: next((n for n in path if parser.names[n] in ("article", "main")), None)
    apart = sum(int(lengths[k]) for k in range(first, end) if outermost(paths[k]) is None)
    if 2 * apart < lengths[first:end].sum():
        sizes: dict[int | None, int] = {}
        for path, length in zip(paths, lengths.tolist()):
            sizes[outermost(path)] = sizes.get(outermost(path), 0) + length
        sizes.pop(None, None)
        held = {n for n, size in sizes.items() if size >= LEAST_SHARE * max(sizes.values())}
    else:
        holders = [n for n in _around([paths[k] for k in np.flatnonzero(chosen)]) if parser.names[n] in HOLDERS]
        held = set(holders[-1:])
    return " ".join(text for text, _, path in lines if not held or not held.isdisjoint(path))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the html replaced by the main text of the whole page as ``text_col``."""
    columns = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = pa.array([main_text(h.as_py()) for h in part.column(len(columns))], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], names=[*columns, text_col])

    rows = pages.select(*columns, F.col(html_col).alias(text_col))
    return rows.mapInArrow(extract, rows.schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
