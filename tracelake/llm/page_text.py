"""Main text of web pages, by page structure and by differences between neighbouring pages.

Elements such as menus, footers, forms or adverts are left out by their tag, role or class, and so is
everything outside the articles if a page marks any.  Then every page is compared with the pages whose URL
paths come right before and after its own on the same host: lines are aligned by their longest common
subsequence, and shared lines belong to the site, not to the page.  A marked article is judged as a whole, as
genuine articles share lines too: it belongs to the site, like a teaser, if all its lines are shared.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.texts import materialize, sendable, stored
from tracelake.session import ensure_utc

# Elements without text of the page's own.
DROPPED = frozenset("script style noscript template head title nav footer aside form button select textarea dialog iframe object "
                    "svg canvas audio video menu datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
                   "header hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a form holds only if it is put around a whole page.
PAGE_PARTS = frozenset("article main nav header footer h1".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
# Class names and ids that mark what does not belong to an article.  The listed word comes last (site-header), but for words of
# layout and numbers (sidebar-left, comment-12); has-sidebar or social-science mark nothing.
_MARKED = re.compile(
    r"(?:^|\s)(?!(?:has|have|no|not|with|without|is|hide|show)[_-])(?:[^\s_-]+[_-]+)*(?:ads?|adverts?|advertisements?|adsense|sponsor(?:ed|s)?|promo(?:tion)?s?|banner|nav(?:bar|igation)?|menu|breadcrumbs?|"
    r"header|masthead|footer|side-?bar|cookies?|consent|gdpr|notices?|alert|pop-?up|modal|overlay|newsletter|subscribe|subscription|"
    r"comments?|commentlist|disqus|respond|replies|reviews|share|sharing|social|related|recommended|pagination|pager|login|signup|"
    r"search|toolbar|widgets?|skip-link)"
    r"(?:[_-]+(?:\d+|left|right|top|bottom|main|primary|secondary|inner|outer|wrap|wrapper|container|content|box|bar|block|area|section|list|items?|"
    r"links?|slot|unit|body|text|form|buttons?|icons?|posts?|articles?|inline))*(?=$|\s)")
_ARTICLE = re.compile(r"(?:^|\s)(?:article|post|entry|main)-?(?:body|content|text)(?:$|\s)")

LINES = "array<struct<text:string,hash:bigint,article:bigint>>"


class _Page(HTMLParser):
    """Collects the text blocks of the kept elements, and the number of the article that each stands in (or 0).

    ``wrappers`` are the numbers of start tags that are kept whatever they are called.  ``holders`` become those of
    the elements that are put around an article or a whole page.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.holders: set[int] = set()
        self.numbers: list[int] = []                     # of the open start tags
        self.started = 0
        self.open: list[tuple[str, bool, int]] = []      # tag, left out, number of the article around it
        self.lines: list[tuple[str, int]] = []
        self.parts: list[str] = []

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append((text, self.open[-1][2] if self.open else 0))
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in BLOCKS:
                self.end_block()
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag in BLOCKS or tag in DROPPED:
            self.end_block()
        self.started += 1
        _, out, article = self.open[-1] if self.open else ("", False, 0)
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()                              # a paragraph ends where the next begins
            self.numbers.pop()
            _, out, article = self.open[-1] if self.open else ("", False, 0)
        main = tag in ("article", "main")
        if out and tag in PAGE_PARTS:
            self.holders.update(n for n, x in zip(self.numbers, self.open) if x[0] == "form" or main and x[0] not in DROPPED)
        if not out or tag in HEADINGS and article and self.header_only():
            out = tag in DROPPED or tag == "header"
            if attrs:
                given = dict(attrs)
                names = f"{given.get('class') or ''} {given.get('id') or ''}".lower()
                out = (out or given.get("role") in ROLES or "hidden" in given
                       or tag not in ("html", "body", "main") and bool(_MARKED.search(names)) and not _ARTICLE.search(names))
                main = main or bool(_ARTICLE.search(names)) or given.get("role") in ("main", "article")
            out = out and self.started not in self.wrappers
            article = article or (self.started if main and not out else 0)
        self.open.append((tag, out, article))
        self.numbers.append(self.started)

    def header_only(self) -> bool:
        """Is the header of an article all that leaves this place out?  Its headings belong to the text."""
        first = next(i for i, x in enumerate(self.open) if x[1])
        return self.open[first][0] == "header" and self.open[first][2] > 0

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:], self.numbers[i:]
                break
            if self.open[i][0] in ("article", "main", "body", "table") and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[str, int]]:
    """The text blocks left after leaving out marked elements, with the numbers of their articles (0 if none is marked).

    If no article is left, elements around one (or around a whole page, as some forms are) are kept whatever
    their names, provided that this gives more text.
    """
    def read(wrappers: frozenset[int]) -> tuple[list[tuple[str, int]], set[int]]:
        page = _Page(wrappers)
        page.feed(html or "")
        page.close()
        page.end_block()
        return [line for line in page.lines if line[1]] or page.lines, page.holders

    size = lambda lines: sum(len(text) for text, _ in lines)
    lines, holders = read(frozenset())
    if holders and not (lines and lines[0][1]):
        more, _ = read(frozenset(holders))
        if size(more) > size(lines):
            return more
    return lines


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """The texts of ``page_blocks``, and whether they stand in marked articles."""
    blocks = page_blocks(html)
    return [text for text, _ in blocks], any(article for _, article in blocks)


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def article_hashes(blocks: list[tuple[str, int]]) -> list[int]:
    """For each block, the hash of the whole marked article that it stands in, or 0."""
    texts = defaultdict(list)
    for text, article in blocks:
        texts[article].append(text)
    hashes = {article: _hash("\n".join(parts)) if article else 0 for article, parts in texts.items()}
    return [hashes[article] for _, article in blocks]


def common_lines(a: list[int], b: list[int]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def site_lines(page: list[int], neighbour: list[int]) -> set[int]:
    """Hashes of the lines that a page shares with its neighbour; none if it has no others, as it is then a copy."""
    shared = common_lines(page, neighbour)
    return set() if len(shared) == len(page) else {page[i] for i in shared}


def site_parts(lines: list[int], articles: list[int], shared: set[int]) -> set[int]:
    """What belongs to the site: shared lines or, if articles are marked, those of which all lines are shared."""
    if not any(articles):
        return shared
    own = {article for line, article in zip(lines, articles) if line not in shared}
    return set(articles) - own if own else set()


def parsed_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page, address, marked, lines): every page's text blocks with their hashes."""
    chosen = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("address"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [page_blocks(html.as_py()) for html in part.column(2)]
                texts = [text for blocks in found for text, _ in blocks]
                articles = [x for blocks in found for x in article_hashes(blocks)]
                lines = pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(map(_hash, texts), pa.int64()), pa.array(articles, pa.int64())],
                                                   ["text", "hash", "article"])
                ends = pa.array([0, *accumulate(map(len, found))], pa.int32())
                marked = pa.array([any(article for _, article in blocks) for blocks in found], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), marked, pa.ListArray.from_arrays(ends, lines)],
                    ["page", "address", "marked", "lines"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema if f.name != "html")
    return chosen.mapInArrow(run, f"{fields}, marked boolean, lines {LINES}")


def template_lines(parsed: DataFrame) -> DataFrame:
    """(page, marked, shared): the hashes of lines, or of whole marked articles, that belong to the site of parsed pages.

    Pages with marked articles are compared with each other, and so are those without.  They are sorted by host and path over all partitions, so a host of any size is spread out.  Each page is
    compared with the nearest ones before and after it that are not equal to it.  The first and last page of each
    partition are known to all partitions.
    """
    url = F.coalesce(F.col("address"), F.lit(""))
    host = F.concat(F.col("marked").cast("string"), F.lit(" "), F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://([^/?#]*)", 1))).alias("host")
    path = F.regexp_extract(url, r"^[a-zA-Z]+://[^/?#]*([^?#]*)", 1).alias("path")
    rows = (parsed.select("page", host, path, F.col("lines.hash").alias("lines"), F.col("lines.article").alias("articles"), "marked")
            .repartitionByRange("host", "path", "page").sortWithinPartitions("host", "path", "page"))
    rows = materialize(rows.withColumn("part", F.spark_partition_id()))
    key = F.struct("host", "path", F.col("page").cast("string"))
    end = F.struct("host", "lines", "articles")
    ends = rows.groupBy("part").agg(F.min_by(end, key).alias("first"), F.max_by(end, key).alias("last")).orderBy("part").collect()
    edges = [(r.part, (end.host, list(end.lines), list(end.articles))) for r in ends for end in (r["first"], r["last"])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = now = kind = None
        equal: list = []                                 # ids of the pages like the present one

        def compared(after: tuple | None) -> list[tuple]:
            near = [site_lines(now[1], x[1]) for x in (before, after) if x and x[0] == now[0]]
            shared = sorted(site_parts(now[1], now[2], set().union(*near)))
            return [(page, any(now[2]), shared) for page in equal] if shared else []

        for batch in batches:
            out, kind = [], batch.schema.field(0).type
            for page, *row, part in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3, 4, 6))):
                row = tuple(row)
                if row != now:
                    if now is None:
                        before = next((x for p, x in reversed(edges) if p < part and x != row), None)
                    else:
                        out += compared(row)
                        before = now
                    now, equal = row, []
                equal.append(page)
            yield _shared(out, kind)
        if now is not None:
            yield _shared(compared(next((x for p, x in edges if p > part and x != now), None)), kind)

    return rows.mapInArrow(run, f"page {rows.schema['page'].dataType.simpleString()}, marked boolean, shared array<bigint>")


def _shared(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.bool_()),
                                       pa.array([r[2] for r in rows], pa.list_(pa.int64()))], ["page", "marked", "shared"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``url_col`` and ``text``, its blocks joined by line breaks.

    A null or empty page has the empty text.  Pages without URL share a host without name.  If a page's id
    is repeated, lines that any of its rows shares with a neighbour are left out of all.  Likewise marked articles
    that belong to the site, unless nothing else is left.
    """
    ensure_utc(pages.sparkSession)
    parsed = stored(parsed_pages(pages, id_col, url_col, html_col), "page-lines")
    shared = materialize(template_lines(parsed).groupBy("page", "marked").agg(F.flatten(F.collect_list("shared")).alias("shared")))

    def texts(marked: bool, part: str) -> DataFrame:
        # Where few pages lose anything, the texts need not be shuffled.
        lost = sendable(shared.where(F.col("marked") == marked).select("page", "shared"), 32 + 8 * F.size("shared"))
        own = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("shared", x[part]), F.lit(False)))
        kept = F.when(F.size(own) > 0, own).otherwise(F.col("lines")) if marked else own
        text = F.array_join(F.transform(kept, lambda x: x["text"]), "\n").alias("text")
        return (parsed.where(F.col("marked") == marked).drop("marked").join(lost, "page", "left")
                .select(F.col("page").alias(id_col), F.col("address").alias(url_col), text))

    return texts(True, "article").unionByName(texts(False, "hash"))
